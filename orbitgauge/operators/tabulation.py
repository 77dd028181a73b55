"""Build report tables with a fixed set of rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.functions.columns import array_of_structs


def tabulate(df: DataFrame, row_specs: Iterable[Mapping[str, object]]) -> DataFrame:
    """Build one row per spec, where each spec maps column names to literals or aggregates over all of ``df``.

    All values are computed in a single aggregation, and every row is emitted even if no input contributes to it.
    """
    # inline_outer stops the optimizer from inferring an empty-array filter, which is slow with many expressions.
    return df.agg(array_of_structs(row_specs).alias("rows")).select(
        F.inline_outer("rows")
    )
