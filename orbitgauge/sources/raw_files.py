"""Read API responses saved as files into the schemas of the raw response tables.

Files are stored in ``<folder>/<launch>/``. The last number in a file name, excluding the launch ID,
is the NORAD ID for a ``.csv`` file and the page number for a ``.json`` file. A response's ID is a hash of
its path relative to the folder, so it is stable across copies of the folder and does not indicate recency.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitgauge.operators.joins import LookupTable
from orbitgauge.schemas import INPUT_TABLES, INT, schema_of, types_of
from orbitgauge.sources.files import Folder, path_part
from orbitgauge.sources.scratch import materialize

HTTP_OK = 200

# CSV files above this size are never loaded as a single value.
MAX_WHOLE_FILE_BYTES = 2**20
LINES_PER_PART = 1000

# A download may span multiple rows, each with a 0-based part index and the line number of its first data line.
SINGLE_PART = {"part": 0, "first_line": 2}

_FILE_KEY = ["file_path", "file_modification_time"]
_BLOCK_KEY = ["file_path", "file_block_start"]


def read_element_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files as ``element_files`` rows, with a request window that covers all epochs.

    A small file becomes one row. A large file is read line by line, with one task per block, and
    becomes one row per ``part``, whose body is the header plus the lines starting at ``first_line``.
    """
    is_large = F.col("file_size") > MAX_WHOLE_FILE_BYTES
    bodies = with_default_part(
        _read_texts(spark, folder, "csv", wholetext=True).filter(~is_large)
    )
    # Spark strips the byte order mark only when reading line by line.
    bodies = bodies.select(
        *_FILE_KEY, *SINGLE_PART, F.ltrim("body", F.lit("\ufeff")).alias("body")
    )
    lines = _read_texts(spark, folder, "csv", lineSep="\n").filter(is_large)
    if not lines.isEmpty():
        bodies = bodies.unionByName(_group_into_parts(_with_line_numbers(lines)))
    return (
        _with_file_metadata(bodies, folder)
        .withColumnsRenamed({"path_id": "download_id", "number": "norad_cat_id"})
        .withColumns(
            {
                "window_start": F.expr("DATE '1900-01-01'"),
                "window_end": F.expr("DATE '9999-01-01'"),
            }
        )
        .to(
            schema_of(
                **types_of(INPUT_TABLES["element_files"]),
                **dict.fromkeys(SINGLE_PART, INT),
            )
        )
    )


def read_catalog_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read each JSON file as a ``catalog_pages`` row, with one fetch per launch. Unnumbered files default to page 1."""
    page_number = F.expr("coalesce(try_cast(number AS INT), 1)")
    return (
        _with_file_metadata(_read_texts(spark, folder, "json", wholetext=True), folder)
        .withColumns(
            {
                "page_id": F.col("path_id"),
                "fetch_id": F.lit(0),
                "page_number": page_number,
            }
        )
        .to(INPUT_TABLES["catalog_pages"])
    )


def with_default_part(downloads: DataFrame) -> DataFrame:
    """Add single-part defaults for the ``part`` and ``first_line`` columns if they are missing."""
    return downloads.withColumns(
        {
            name: F.lit(value)
            for name, value in SINGLE_PART.items()
            if name not in downloads.columns
        }
    )


def _read_texts(
    spark: SparkSession, folder: str, extension: str, **options
) -> DataFrame:
    text_df = spark.read.text(
        str(folder),
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{extension}",
        **options,
    )
    metadata_cols = (
        f"_metadata.{name}" for name in (*_FILE_KEY, "file_size", "file_block_start")
    )
    return text_df.select(F.col("value").alias("body"), *metadata_cols)


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add 1-based line numbers within each file and the file's ``header``. Only per-block counts are sorted."""
    # Each block is read sequentially by one task, so its lines get consecutive IDs.
    indexed_df = materialize(lines.withColumn("place", F.monotonically_increasing_id()))
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    blocks = (
        indexed_df.groupBy(*_BLOCK_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.max("place").alias("last"),
            F.min_by("body", "place").alias("opening"),
        )
        .select(
            *_BLOCK_KEY,
            (F.sum("lines").over(cumulative_window) - F.col("last")).alias("shift"),
            F.first("opening").over(cumulative_window).alias("header"),
        )
    )
    return (
        LookupTable(blocks)
        .join(indexed_df, _BLOCK_KEY, spread_by="place")
        .withColumn("line", F.expr("place + shift"))
    )


def _group_into_parts(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive numbered lines into one body per part.

    Part 0 starts at the file's first record and is emitted even if the file has no records.
    """
    first_record_line = F.min(
        F.when((F.col("line") > 1) & ~F.col("body").isin("", "\r"), F.col("line"))
    )
    start_lines = LookupTable(
        lines.groupBy("file_path").agg(
            F.coalesce(first_record_line, F.lit(2)).alias("start")
        )
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.when(F.col("line") > 1, F.struct("line", "body")))
    )["body"]
    return (
        start_lines.join(lines, ["file_path"], spread_by="line")
        .filter("line = 1 OR line >= start")
        .withColumn("part", F.expr(f"greatest(line - start, 0) div {LINES_PER_PART}"))
        .groupBy(
            *_FILE_KEY,
            "part",
            F.expr(f"start + part * {LINES_PER_PART}").alias("first_line"),
        )
        .agg(
            F.concat_ws("\n", F.first("header"), sorted_lines, F.lit("")).alias("body")
        )
    )


def _with_file_metadata(bodies: DataFrame, folder: str) -> DataFrame:
    """Add response metadata derived from each file's path and modification time."""
    path = F.col("file_path")
    depth = Folder(bodies.sparkSession, str(folder)).depth()
    launch_id = path_part(path, -2)
    return bodies.withColumns(
        {
            "http_status": F.lit(HTTP_OK),
            "path_id": F.xxhash64(
                F.regexp_replace(path, rf"^[^/]*(//[^/]*)?+(/[^/]+){{{depth}}}", "")
            ),
            "launch_id": launch_id,
            "number": F.regexp_extract(
                F.replace(path_part(path, -1), launch_id), r"(\d+)\D*$", 1
            ).try_cast("bigint"),
            "fetched_at": F.expr("convert_timezone('UTC', file_modification_time)"),
        }
    )
