"""Parse and validate the fixed-width lines of a two-line element set (TLE)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_LENGTH = 69

# TLE epochs have a resolution of 1e-8 day (one tick).
MICROS_PER_TICK = 864

# Required prefix of each line. (?d) lets "." match anything but a line feed.
_ANGLE_PATTERN = r"(?:  \d| \d\d|\d{3})\.\d{4}"
_LINE1_PATTERN = r"(?d)^1 .{16}\d{5}\.\d{8} [ +-]\.\d{8}(?: [ +-]\d{5}[+-]\d){2} .{7}"
_LINE2_PATTERN = rf"(?d)^2 .{{5}} {_ANGLE_PATTERN} {_ANGLE_PATTERN} \d{{7}} {_ANGLE_PATTERN} {_ANGLE_PATTERN} (?![ 0]0\.0{{8}})[ \d]\d\.\d{{8}}.{{6}}"


def _substring_sql(line_number: int, start: int, end: int) -> str:
    return f"substr({{line{line_number}}}, {start}, {end - start + 1})"


def _parse_exponential_sql(start: int) -> str:
    """Build SQL to parse a sign, five digits after an implied decimal point and an exponent: -12345-3 is -0.12345e-3."""
    sign = _substring_sql(1, start, start)
    mantissa = _substring_sql(1, start + 1, start + 5)
    exponent = _substring_sql(1, start + 6, start + 7)
    return f"double(concat({sign}, '.', {mantissa}, 'e', {exponent}))"


def _parse_counter_sql(field_sql: str) -> str:
    return rf"if({field_sql} RLIKE r'^ *\d+\z', bigint({field_sql}), NULL)"


# Two-digit years map to 1957-2056, and day 1.0 is the start of 1 January.
_YEAR_START_SQL = (
    f"unix_date(make_date(1957 + (int({_substring_sql(1, 19, 20)}) + 43) % 100, 1, 1))"
)
_EPOCH_TICKS_SQL = f"({_YEAR_START_SQL} + bigint({_substring_sql(1, 21, 23)}) - 1) * 100000000 + bigint({_substring_sql(1, 25, 32)})"

# SQL expression for each field, located by line number and inclusive start and end positions.
_FIELD_EXPRESSIONS = {
    "epoch_micros": f"({_EPOCH_TICKS_SQL}) * {MICROS_PER_TICK}",
    "mean_motion_dot": f"double({_substring_sql(1, 34, 43)})",
    "mean_motion_ddot": _parse_exponential_sql(45),
    "bstar": _parse_exponential_sql(54),
    "element_set_no": _parse_counter_sql(_substring_sql(1, 65, 68)),
    "inclination": f"double({_substring_sql(2, 9, 16)})",
    "ra_of_asc_node": f"double({_substring_sql(2, 18, 25)})",
    "eccentricity": f"int({_substring_sql(2, 27, 33)}) / 1e7",
    "arg_of_pericenter": f"double({_substring_sql(2, 35, 42)})",
    "mean_anomaly": f"double({_substring_sql(2, 44, 51)})",
    "mean_motion": f"double({_substring_sql(2, 53, 63)})",
    "rev_at_epoch": _parse_counter_sql(_substring_sql(2, 64, 68)),
}
ALL_FIELDS = tuple(_FIELD_EXPRESSIONS)
MODEL_FIELDS = (
    "epoch_micros",
    "bstar",
    "inclination",
    "ra_of_asc_node",
    "eccentricity",
    "arg_of_pericenter",
    "mean_anomaly",
    "mean_motion",
)


def well_formed(line1: str = "tle_line1", line2: str = "tle_line2") -> Column:
    """Return whether both lines match the TLE format and the mean motion is nonzero; never null."""
    return F.expr(
        f"({line1} RLIKE r'{_LINE1_PATTERN}' AND {line2} RLIKE r'{_LINE2_PATTERN}') IS TRUE"
    )


def decode(
    line1: str = "tle_line1",
    line2: str = "tle_line2",
    fields: Sequence[str] = MODEL_FIELDS,
) -> Column:
    """Parse two TLE line columns into a struct, or null if either line is malformed.

    Angles are in degrees and mean motion is in revolutions per day. ``epoch_micros`` is Unix time;
    integer microseconds represent a TLE epoch exactly, unlike a Julian date stored as a double.
    """
    fields_sql = ", ".join(
        f"{_FIELD_EXPRESSIONS[name].format(line1=line1, line2=line2)} AS {name}"
        for name in fields
    )
    return F.when(well_formed(line1, line2), F.expr(f"struct({fields_sql})"))


def may_be_high_orbit(line2: str = "tle_line2") -> Column:
    """Return a cheap prefilter that matches every deep-space TLE: mean motion < 7 rev/day or eccentricity >= 0.9."""
    whole_revolutions, eccentricity_tenths = (
        _substring_sql(2, *span).format(line2=line2) for span in ((53, 54), (27, 27))
    )
    return F.expr(
        f"{whole_revolutions} RLIKE '^[ 0][0-6]' OR {eccentricity_tenths} = '9'"
    )


def has_valid_checksum(line: str) -> Column:
    """Validate the modulo-10 checksum of a line truncated to ``LINE_LENGTH``; a minus sign counts as 1."""
    char_values = {"-": 1, **{str(digit): digit for digit in range(1, 10)}}
    digit_sum_sql = " + ".join(
        f"{value} * (octet_length({line}) - octet_length(replace({line}, '{character}')))"
        for character, value in char_values.items()
    )
    # The sum includes the check digit, so it must equal twice that digit modulo 10.
    return F.expr(
        f"(({digit_sum_sql}) % 10 = 2 * try_cast(substr({line}, {LINE_LENGTH}) AS INT) % 10) IS TRUE"
    )
