"""Build a deliberately skewed and corrupted copy of the sample tables as synthetic test data.

One object, one launch and one name each account for about a third of their table, one set is
duplicated hundreds of times, and every nullable column contains nulls, NaNs or empty strings.
"""

import math
import random
from datetime import datetime, time
from pathlib import Path

from orbitgauge.schemas import INPUT_TABLES
from tests.support import read_rows, write_tables

HOT_OBJECT = 40217
EDGE_CASE_TEXTS = [
    'a,"b"',
    "back\\slash\\",
    " padded ",
    "two\nlines",
    "cr\rlf\r\n",
    "é",
    "\U0001f6f0",
    "#1",
    '"',
    "\t",
]


def build(source_dir: str, out_dir: Path) -> str:
    tables = {name: read_rows(source_dir, name) for name in INPUT_TABLES}
    rng = random.Random(7)
    hot_entry = next(
        row for row in tables["space_objects"] if row["satno"] == HOT_OBJECT
    )
    tables["element_sets"] = _element_sets(tables["element_sets"], hot_entry, rng)
    _corrupt_objects(tables["space_objects"], hot_entry, rng)
    for request in tables["refresh_requests"]:
        if rng.random() < 0.35:
            request["launch_id"] = hot_entry["launch_id"]
    for download in tables["element_files"]:
        _blank_random_fields(download, ["launch_id"], rng, 0.2)
    for band in tables["band_ranges"]:
        _blank_random_fields(band, ["lower_bound", "upper_bound"], rng, 0.2)
    tables["band_ranges"][0]["measure"] = "Mass"
    tables["ignored_objects"].append({"norad_cat_id": None})
    tables["field_notes"] += [
        {"field_name": name, "field_group": group}
        for name, group in [
            ("epoch", "residual"),
            ("rcs_size", "residual"),
            ("MASS", "physical"),
            ("cosparid", "?"),
        ]
    ]
    return write_tables(out_dir, **tables)


def _element_sets(rows: list[dict], hot_entry: dict, rng: random.Random) -> list[dict]:
    sets = list({row["gp_id"]: row for row in rows}.values())
    remapped_ids = set(rng.sample(sorted({row["norad_cat_id"] for row in sets}), 50))
    for row in sets:
        if row["norad_cat_id"] in remapped_ids:
            row.update(norad_cat_id=HOT_OBJECT, object_id=hot_entry["cosparid"])
        if rng.random() < 0.02:
            row["epoch"] = datetime.combine(row["epoch"].date(), time())
        _blank_random_fields(
            row,
            [name for name in row if name not in ("gp_id", "norad_cat_id", "epoch")],
            rng,
            0.02,
        )
        if rng.random() < 0.02:
            row["object_name"] = rng.choice(EDGE_CASE_TEXTS)
    sets_with_duplicates = (
        sets + rng.choices(sets, k=200) + [sets[len(sets) // 2]] * 500
    )
    rng.shuffle(sets_with_duplicates)
    return sets_with_duplicates


def _corrupt_objects(rows: list[dict], hot_entry: dict, rng: random.Random) -> None:
    for row in rows:
        if row is not hot_entry:
            _blank_random_fields(
                row, [name for name in row if name != "entry_id"], rng, 0.03
            )
            row["name"] = rng.choices(
                [row["name"], hot_entry["name"], rng.choice(EDGE_CASE_TEXTS)], [5, 3, 2]
            )[0]
    launch_ids = [row["launch_id"] for row in rows]
    for i, row in enumerate(rng.sample(rows, 20)):
        launch_id = rng.choice([row["launch_id"], rng.choice(launch_ids)])
        rows.append(
            {
                **row,
                "entry_id": row["entry_id"] + rng.choice([-1, 1]),
                "launch_id": launch_id,
                "mass": i,
            }
        )


def _blank_random_fields(
    row: dict, field_names: list[str], rng: random.Random, probability: float
) -> None:
    for name in field_names:
        if rng.random() < probability:
            row[name] = rng.choice(
                [None, {float: math.nan, str: ""}.get(type(row[name]))]
            )
