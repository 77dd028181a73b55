"""Parse raw CSV downloads of element sets. Each body has its own header, so columns are matched by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.functions.columns import all_of, prevent_inlining
from orbitgauge.functions.text import split_csv_line, cast_csv_field
from orbitgauge.schemas import ELEMENT_SETS
from orbitgauge.sources.raw_files import HTTP_OK, with_default_part
from orbitgauge.sources.store import Table

REJECTED_RECORDS = Table("rejected_records", key=("download_id", "line_number"))

REQUIRED_COLUMNS = ("gp_id", "norad_cat_id", "epoch")

# When there is no data, the service returns only a line terminator or a pair of quotes.
EMPTY_BODY_LENGTH = 2

# Lines from bodies above this size are repartitioned before parsing. Other bodies are parsed without a shuffle.
REPARTITION_THRESHOLD_BYTES = 2**20


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse downloads into one row per record, plus one row for each download with no records.

    Each row has ``download_id``, the download's ``request``, ``line_number``, the typed element-set
    columns and a rejection ``reason``, which is null for valid records. Invalid records keep their
    ``raw_line`` and get ``open_quote``, ``field_count`` or ``unreadable_key``. Rejected downloads have
    a null line number and get ``http_error``, ``empty``, ``bad_header`` or ``no_records``. The output
    is the same whether or not ``read_element_files`` split a download into parts.
    """
    # Appending a comma adds an empty last field, unless the record was truncated inside quotes.
    padded_line = F.concat("raw_line", F.lit(","))
    split_df = _distribute_record_lines(with_default_part(downloads)).withColumn(
        "fields", prevent_inlining(split_csv_line(padded_line))
    )
    untyped_df = split_df.selectExpr(
        "*",
        *(
            f"get(fields, places[{index}]) AS {name}"
            for index, name in enumerate(ELEMENT_SETS.names)
        ),
    )
    typed_df = untyped_df.withColumns(
        {
            field.name: cast_csv_field(field.name, field.dataType)
            for field in ELEMENT_SETS
        }
    )
    reason = (
        F.when(
            F.col("line_number").isNull(), F.coalesce("refusal", F.lit("no_records"))
        )
        .when(F.element_at("fields", -1) != "", "open_quote")
        .when(F.array_size("fields") != F.col("width") + 1, "field_count")
        .when(
            ~all_of(F.col(name).isNotNull() for name in REQUIRED_COLUMNS),
            "unreadable_key",
        )
    )
    validated_df = typed_df.withColumn("reason", reason).drop(
        "fields", "places", "width", "refusal"
    )
    return validated_df.withColumn(
        "raw_line", F.expr("if(reason IS NULL, NULL, raw_line)")
    )


def good_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason", "raw_line")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return invalid records and rejected downloads for the ``REJECTED_RECORDS`` quarantine table."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "download_id", "line_number", "raw_line", "reason"
    )


def audit_downloads(parsed_df: DataFrame) -> DataFrame:
    """Summarize each download's outcome, valid and invalid record counts, and epoch range of valid records."""
    valid_epoch = F.when(F.col("reason").isNull(), F.col("epoch"))
    download_stats = parsed_df.groupBy("download_id", "request.norad_cat_id").agg(
        F.max(F.when(F.col("line_number").isNull(), F.col("reason"))).alias("outcome"),
        F.count(valid_epoch).alias("good_records"),
        F.count_if(F.expr("reason IS NOT NULL AND line_number IS NOT NULL")).alias(
            "bad_records"
        ),
        F.min(valid_epoch).alias("first_epoch"),
        F.max(valid_epoch).alias("last_epoch"),
    )
    outcome_from_counts = F.expr("""CASE WHEN good_records = 0 THEN 'no_records'
        WHEN bad_records > 0 THEN 'partial' ELSE 'ok' END""")
    return download_stats.withColumn(
        "outcome", F.coalesce("outcome", outcome_from_counts)
    )


def _distribute_record_lines(downloads: DataFrame) -> DataFrame:
    is_large = F.expr(f"(octet_length(body) > {REPARTITION_THRESHOLD_BYTES}) IS TRUE")
    repartitioned_lines = _explode_record_lines(downloads.filter(is_large)).repartition(
        "download_id", "line_number"
    )
    return _explode_record_lines(downloads.filter(~is_large)).union(repartitioned_lines)


def _explode_record_lines(downloads: DataFrame) -> DataFrame:
    """Explode each body into its non-empty data lines, with the header's column count and column positions."""
    column_names_sql = ", ".join(f"'{name}'" for name in ELEMENT_SETS.names)
    rejection_reason = (
        F.when(F.col("http_status") != HTTP_OK, "http_error")
        .when(F.coalesce(F.length("body"), F.lit(0)) <= EMPTY_BODY_LENGTH, "empty")
        .when(
            ~all_of(F.array_contains("header", name) for name in REQUIRED_COLUMNS),
            "bad_header",
        )
    )
    lines_sql = "transform(lines, (line, i) -> named_struct('line_number', first_line + i - 1, 'raw_line', line))"
    is_record = "refusal IS NULL AND r.line_number >= first_line AND r.raw_line != ''"
    return (
        downloads.withColumn("lines", F.split("body", r"\r?\n"))
        .withColumn("header", split_csv_line(F.lower(F.get("lines", 0))))
        .withColumns(
            {
                "request": F.struct(
                    "norad_cat_id", "launch_id", "window_start", "window_end"
                ),
                "refusal": rejection_reason,
                "width": F.array_size("header"),
                "places": F.expr(
                    f"transform(array({column_names_sql}), name -> int(array_position(header, name)) - 1)"
                ),
            }
        )
        .selectExpr(
            "download_id",
            "request",
            "refusal",
            "width",
            "places",
            "part",
            f"inline_outer(filter({lines_sql}, r -> {is_record}))",
        )
        .filter("line_number IS NOT NULL OR part = 0")
        .drop("part")
    )
