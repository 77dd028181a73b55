"""Read and write the pandas-style CSV cache format, which has a header and an unnamed leading index column."""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.slicing import shuffle_partitions
from orbitgauge.schemas import DOUBLE, TEXT, schema_of
from orbitgauge.sources.scratch import materialize

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROW_INDEX_MASK = (1 << 33) - 1

# Files above this size are never loaded as a single value.
MAX_WHOLE_FILE_BYTES = 4 * 2**20

# "Regular" CSV has no BOM or NULs, and quotes only around whole cells. The line and cell patterns assume regular CSV.
_REGULAR_CSV_PATTERN = (
    r'\A(?!\x{FEFF})(?:(?:(?:"[^"\x00]*+")++\r?+|[^",\n\x00]*+)(?:[,\n]|\z))*+\z'
)
_LINE_PATTERN = r'(?:"[^"]*+"|[^"\n]++)++'
_CELL_PATTERN = r'((?:"[^"]*+")++|[^",]*+)\r?+,'


def write(df: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write rows in their current order. All values round-trip except empty strings, which read back as null."""
    index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    writer = (
        df.select(index.alias(""), "*").write.partitionBy(*folders).options(**_DIALECT)
    )
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path, header=True, quoteAll=True
    )


def read(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    wanted: Column | None = None,
    **options,
) -> DataFrame:
    """Read CSV files with any column count and LF or CRLF line endings into ``schema``.

    Adds ``source_file`` and ``line_order``, which increases monotonically within each file.

    Args:
        wanted: A predicate on ``source_file``. Files that do not match are not opened.
    """
    cells = _read_cells_at_max_width(
        spark, paths, F.lit(True) if wanted is None else wanted, **options
    )
    return match_headers(
        cells.withColumn("line_order", F.monotonically_increasing_id()), schema
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Eagerly list all CSV files under ``folder``, returning ``source_file``, ``file_size`` and ``content``."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files.selectExpr(
        "_metadata.file_path AS source_file", "_metadata.file_size", "content"
    )


def read_listed(files: DataFrame, schema: StructType) -> DataFrame:
    """Read the files returned by ``list_files``, with the same output as ``read``.

    Each new reader lists its files again, sending one entry per file to the driver. To avoid this, small files
    are parsed from the existing listing. Only large or irregular files are passed to the CSV reader by path.
    """
    spark = files.sparkSession
    is_small = F.col("file_size") <= MAX_WHOLE_FILE_BYTES
    text_df = (
        files.where(is_small)
        .selectExpr("source_file", "string(content) AS text")
        .coalesce(shuffle_partitions(spark))
    )
    is_regular = F.is_valid_utf8("text") & F.col("text").rlike(_REGULAR_CSV_PATTERN)
    lines = F.explode_outer(
        F.when(is_regular, F.regexp_extract_all("text", F.lit(_LINE_PATTERN), 0))
    ).alias("line")
    cells = text_df.select("source_file", lines).select(
        _split_cells(F.col("line")).alias("cells"), "source_file"
    )
    cells = materialize(
        cells.withColumn("line_order", 2 * F.monotonically_increasing_id())
    )

    fallback_files = files.where(~is_small)[["source_file"]].union(
        cells.where("cells IS NULL")[["source_file"]]
    )
    if paths := [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(row.source_file))
        for row in fallback_files.collect()
    ]:
        fallback_cells = _read_cells_at_max_width(spark, paths, F.lit(True))
        cells = cells.union(
            fallback_cells.withColumn(
                "line_order", 2 * F.monotonically_increasing_id() + 1
            )
        )
    return match_headers(cells, schema)


def read_cells(
    spark: SparkSession,
    paths: Sequence[str],
    width: int,
    folders: Mapping[str, DataType],
    **options,
) -> DataFrame:
    """Read each line, including headers, into a ``cells`` array of the index plus ``width`` values.

    Also returns ``source_file`` and the partition columns declared in ``folders``.
    """
    names = [f"_c{index}" for index in range(1 + width)]
    reader = spark.read.schema(schema_of(**dict.fromkeys(names, TEXT), **folders))
    # An explicit line separator preserves line breaks inside quoted values.
    lines = reader.options(
        **{**_DIALECT, "multiLine": True, "lineSep": "\n", **options}
    ).csv(list(paths))
    return lines.selectExpr(
        f"array({', '.join(names)}) AS cells",
        "_metadata.file_path AS source_file",
        *folders,
    )


def match_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``read_cells`` output to ``schema``, matching columns by case-insensitive name. Missing columns are null.

    Spark applies a CSV schema by position, so each line is instead joined to its file's header,
    identified by a blank index cell. In CRLF files, the last cell of each input line still ends in CR.
    """
    column_names_sql = ", ".join(f"'{name.lower()}'" for name in schema.names)
    position_sql = r"int(array_position(transform(cells, cell -> lower(rtrim('\r', cell))), name)) - 1"
    headers = lines.where("cells[0] IS NULL AND get(cells, 1) IS NOT NULL").selectExpr(
        "source_file",
        f"transform(array({column_names_sql}), name -> {position_sql}) AS places",
        r"array_position(transform(cells, cell -> endswith(cell, '\r')), true) - 1 AS before_return",
    )
    records = lines.where(r"cells[0] != '\r'")
    return (
        LookupTable(headers.distinct())
        .join(records, ["source_file"], spread_by="cells[0]")
        .selectExpr(
            *map(_typed_cell, range(len(schema)), schema),
            "* EXCEPT (cells, places, before_return)",
        )
    )


def _read_cells_at_max_width(
    spark: SparkSession, paths: Sequence[str], wanted: Column, **options
) -> DataFrame:
    """Call ``read_cells`` with the column count of the widest header."""
    lines = (
        spark.read.options(**options)
        .text(list(paths))
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
    headers = lines.where(wanted & F.col("value").rlike('^("")?,'))
    width = headers.selectExpr("coalesce(max(regexp_count(value, ',')), 0)").first()[0]
    return read_cells(spark, paths, width, {}, **options).where(wanted)


def _split_cells(line: Column) -> Column:
    """Split a regular CSV line into cells. As in the CSV reader, quotes are stripped and empty cells are null."""

    def unquote_cell(cell: Column) -> Column:
        unescaped = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(cell.isin("", '""'), None)
            .when(cell.startswith('"'), unescaped)
            .otherwise(cell)
        )

    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), 1
    )
    return F.transform(
        F.when(line.contains('"'), raw_cells).otherwise(F.split(line, ",")),
        unquote_cell,
    )


def _typed_cell(index: int, field: StructField) -> str:
    value = f"get(cells, places[{index}])"
    if field.dataType == TEXT:
        value = rf"nullif(if(places[{index}] = before_return, regexp_replace({value}, r'\r\z', ''), {value}), '')"
    if isinstance(field.dataType, IntegralType):
        # pandas writes integers as floats ("12.0") when the column contains nulls.
        value = f"try_cast({value} AS DECIMAL(19, 0))"
    value = f"try_cast({value} AS {field.dataType.simpleString()})"
    if field.dataType == DOUBLE:
        value = f"nanvl({value}, NULL)"
    return f"{value} AS `{field.name}`"
