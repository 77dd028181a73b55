"""Parse and audit paginated JSON responses from the object catalog."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orbitgauge.functions.columns import prevent_inlining
from orbitgauge.operators.joins import LookupTable
from orbitgauge.schemas import ATTRIBUTES, INT, SERVICE_ATTRIBUTES, TEXT, schema_of
from orbitgauge.sources.raw_files import HTTP_OK

FETCH_KEY = ["fetch_id", "launch_id"]

# Parse each object and the page metadata separately, so a type mismatch nulls only that value
# instead of invalidating the page.
_PAGE = schema_of(data=ArrayType(TEXT), meta=TEXT)
_OBJECT = schema_of(attributes=SERVICE_ATTRIBUTES)
_META = schema_of(pagination=schema_of(totalPages=INT))

# Spark's parser stops after the first JSON value. Wrapping the body in an envelope makes trailing content an error.
# The sentinel field name is random, so a body cannot close the envelope early and inject another.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"
_ENVELOPE = schema_of(**{_SENTINEL_FIELD: ArrayType(_PAGE)}, damage=TEXT)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_responses(pages: DataFrame) -> DataFrame:
    """Add ``objects`` (JSON strings), ``total_pages`` and a rejection ``reason`` (null if valid) to each response."""
    wrapped_body = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}": ['),
        "body",
        F.lit(f', {{"meta": "{_SENTINEL_FIELD}"}}]}}'),
    )
    is_single_object = F.expr(
        f"(parsed.damage IS NULL AND get(parsed.{_SENTINEL_FIELD}, 1).meta = '{_SENTINEL_FIELD}') IS TRUE"
    )
    page = F.get(f"parsed.{_SENTINEL_FIELD}", 0)
    reason = (
        F.when(F.col("http_status") != HTTP_OK, "http_error")
        .when(F.expr("coalesce(trim(body), '') = ''"), "empty")
        .when(~is_single_object, "malformed")
        .when(page["data"].isNull(), "no_data")
    )
    total_pages = F.from_json(page["meta"], _META, _STRICT_JSON_OPTIONS)["pagination"][
        "totalPages"
    ]
    return (
        pages.withColumn(
            "parsed",
            prevent_inlining(
                F.from_json(wrapped_body, _ENVELOPE, _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumns(
            {"reason": reason, "objects": page["data"], "total_pages": total_pages}
        )
        .drop("parsed")
    )


def flatten_objects(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one typed row per object, with its position on the page."""
    attributes = F.from_json("object", _OBJECT, _STRICT_JSON_OPTIONS)["attributes"]
    return (
        responses.filter("reason IS NULL")
        .select(
            "page_id",
            *FETCH_KEY,
            "page_number",
            F.posexplode("objects").alias("position", "object"),
        )
        .withColumn("attributes", prevent_inlining(attributes))
        .selectExpr(
            "page_id",
            "position",
            *FETCH_KEY,
            "page_number",
            *(f"attributes.{name} AS {name}" for name in ATTRIBUTES),
        )
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return invalid responses for a quarantine table."""
    return responses.filter("reason IS NOT NULL").drop("objects", "total_pages")


def audit_fetches(responses: DataFrame) -> DataFrame:
    """Compare each fetch's valid page count with its reported total. ``responses`` should be materialized."""
    is_valid = F.col("reason").isNull()
    fetch_stats = responses.groupBy(*FETCH_KEY).agg(
        F.count("*").alias("answers"),
        F.count("reason").alias("failed_answers"),
        F.max(F.when(is_valid, F.col("total_pages"))).alias("total_pages"),
    )
    fetches = LookupTable(fetch_stats)
    pages = responses.filter(is_valid).select(*FETCH_KEY, "page_number").distinct()
    page_counts = (
        fetches.join(pages, FETCH_KEY, spread_by="page_number")
        .filter("page_number BETWEEN 1 AND total_pages")
        .groupBy(*FETCH_KEY)
        .agg(F.count("*").alias("pages_present"))
    )
    return (
        fetches.table.join(page_counts, FETCH_KEY, "left")
        .fillna(0, ["pages_present"])
        .withColumn(
            "complete",
            F.expr("(total_pages >= 1 AND total_pages = pages_present) IS TRUE"),
        )
    )
