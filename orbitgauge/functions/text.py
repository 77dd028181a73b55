"""Split and cast the fields of CSV records whose schema is only known from their header."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orbitgauge.schemas import DATE, DOUBLE, TEXT, TIME

# Matches a comma followed by either a quoted field or an unquoted field up to the next comma.
_CSV_FIELD_PATTERN = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)[^,]*+'

# Spark's casts also accept strings such as "2022", "1d" or "NaN", which are invalid here.
_ISO_TIME_PATTERN = r"^ *\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?Z?)? *\z"
_NUMBER_PATTERN = r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
_PATTERNS_BY_TYPE = {
    TIME: _ISO_TIME_PATTERN,
    DATE: _ISO_TIME_PATTERN,
    DOUBLE: _NUMBER_PATTERN,
}


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, stripping enclosing quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )


def cast_csv_field(column: str, data_type: DataType) -> Column:
    """Cast a column containing a field from ``split_csv_line``; empty or invalid values become null."""
    if data_type == TEXT:
        return F.expr(f"""if(`{column}` = '', NULL, replace(`{column}`, '""', '"'))""")
    is_valid_sql = (
        f"`{column}` RLIKE r'{_PATTERNS_BY_TYPE[data_type]}'"
        if data_type in _PATTERNS_BY_TYPE
        else f"`{column}` != ''"
    )
    return F.expr(
        f"if({is_valid_sql}, try_cast(`{column}` AS {data_type.simpleString()}), NULL)"
    )
