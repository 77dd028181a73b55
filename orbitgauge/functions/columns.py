"""General column helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def vector_length(components: Iterable[str]) -> Column:
    return F.sqrt(sum_columns(F.col(name) * F.col(name) for name in components))


def root_mean_square(column: str) -> Column:
    return F.sqrt(F.avg(F.col(column) * F.col(column)))


def array_of_structs(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an array with one struct per mapping of field names to columns or literals."""
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so downstream filters reuse it instead of inlining it."""
    return F.explode(F.array(expr))
