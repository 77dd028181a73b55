"""Builders for synthetic element sets, downloads and catalog pages used in tests."""

import json
from datetime import date, datetime, timedelta

NEW_YEAR = datetime(2022, 1, 1)


def hours(offset: float) -> datetime:
    return NEW_YEAR + timedelta(hours=offset)


def with_checksum(line: str) -> str:
    return line + str(sum(int(c) if c.isdigit() else c == "-" for c in line) % 10)


def element_set(
    gp_id: int,
    hour: float,
    number: int = 1,
    *,
    motion=15.1,
    eccentricity=0.001,
    drag=" 10000-3",
    **columns,
):
    """Build an element set row with a polar-orbit TLE whose epoch is ``hour`` hours into 2022."""
    epoch = hours(hour)
    day_of_year = 1 + (epoch - datetime(epoch.year, 1, 1)) / timedelta(days=1)
    mean_anomaly = hour * motion * 15 % 360
    line1 = f"1 {number:05d}U 22001A   {epoch.year % 100:02d}{day_of_year:012.8f}  .00000100  00000-0 {drag} 0  999"
    eccentricity_field = f"{round(eccentricity * 1e7):07d}"
    line2 = f"2 {number:05d}  97.5000  60.0000 {eccentricity_field}  90.0000 {mean_anomaly:8.4f} {motion:11.8f}  100"
    tle_lines = {"tle_line1": with_checksum(line1), "tle_line2": with_checksum(line2)}
    return {
        "gp_id": gp_id,
        "norad_cat_id": number,
        "epoch": epoch,
        **tle_lines,
        **columns,
    }


def payload(
    entry_id: int, launch_id: str, satno: int, cosparid: str | None = None, **columns
):
    identifiers = {
        "entry_id": entry_id,
        "launch_id": launch_id,
        "satno": satno,
        "cosparid": cosparid,
    }
    return {**identifiers, "objectclass": "Payload", **columns}


def download(download_id: int, body: str | list[dict] | None, **columns):
    """Build a download row. ``body`` is raw text or a list of element sets to serialise as CSV."""
    if isinstance(body, list):
        field_names = [
            "gp_id",
            "norad_cat_id",
            "epoch",
            "tle_line1",
            "tle_line2",
            "object_name",
        ]
        records = (
            ",".join(f'"{row.get(name, "")}"' for name in field_names) for row in body
        )
        body = "\n".join([",".join(field_names).upper(), *records])
    request = {
        "norad_cat_id": 1,
        "launch_id": "A",
        "window_start": date(2022, 1, 1),
        "window_end": date(2023, 1, 1),
    }
    return {
        "download_id": download_id,
        **request,
        "fetched_at": NEW_YEAR,
        "http_status": 200,
        "body": body,
        **columns,
    }


def page(
    page_id: int,
    launch_id: str,
    body: str | list[dict] | None,
    *,
    total_pages: int = 1,
    **columns,
):
    """Build a catalog response row. ``body`` is raw text or a list of payload attributes to serialise as JSON."""
    if isinstance(body, list):
        data = [
            {"attributes": {"objectClass": "Payload", **attributes}}
            for attributes in body
        ]
        body = json.dumps(
            {"data": data, "meta": {"pagination": {"totalPages": total_pages}}}
        )
    request = {"fetch_id": 1, "launch_id": launch_id, "page_number": 1}
    return {
        "page_id": page_id,
        **request,
        "fetched_at": NEW_YEAR,
        "http_status": 200,
        "body": body,
        **columns,
    }
