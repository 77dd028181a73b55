"""Gaussian kernel density estimation with Scott's bandwidth. Both estimators scan their input twice, so materialize it."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.functions.columns import array_of_structs
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.slicing import group_sizes, shuffle_partitions
from orbitgauge.sources.scratch import materialize

GRID_POINTS = 200
VALUES_PER_CHUNK = 2_000

# Lengths in kernel standard deviations: the grid margin around the data, the width of the
# cells used to bin rows, and the distance at which the kernel is truncated to zero.
GRID_MARGIN = 3
CELL_SIZE = 0.125
KERNEL_CUTOFF = 5.5

# Below this fraction of unexplained variance, two columns are collinear to within rounding error.
SINGULARITY_TOLERANCE = 1e-12


def estimate_density_curves(
    df: DataFrame, column: str, key: str = "name", num_points: int = GRID_POINTS
) -> DataFrame:
    """Compute the exact KDE of a column for each key, on a per-key grid. Constant groups are skipped."""
    values = df.select(key, F.col(column).alias("value")).dropna()
    grids = (
        values.groupBy(key)
        .agg(
            F.count("*").alias("n"),
            F.stddev_samp("value").alias("spread"),
            *_min_max_aggregates("value"),
        )
        .filter("min_value < max_value AND spread > 0")
        .withColumn("h_value", F.expr("spread * pow(n, -1 / 5)"))
        .selectExpr(key, "n", "h_value AS h", *_grid_axis_sql("value", num_points))
    )
    # Salt large groups across tasks; a small group stays in one task and is summed before the shuffle.
    # The partition count is fixed so that Spark does not coalesce partitions just before the grid explode.
    salt = F.expr(f"pmod(xxhash64(value), ceil(n / {VALUES_PER_CHUNK}))")
    value_counts = values.groupBy(key, "value").agg(F.count("*").alias("weight"))
    return (
        LookupTable(grids)
        .join(value_counts, [key], spread_by="value", sizes=group_sizes(values, [key]))
        .repartition(shuffle_partitions(df.sparkSession), key, salt)
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("x", F.expr("start_value + point * step_value"))
        .withColumn("z", F.expr("(x - value) / h"))
        .groupBy(key, "point", "x")
        .agg(
            F.expr(
                f"sum(exp(-z * z / 2) * weight / (n * h)) / {math.sqrt(2 * math.pi)}D AS density"
            )
        )
    )


def estimate_density_surfaces(
    df: DataFrame,
    surfaces: Mapping[str, tuple[str, str]],
    num_points: int = GRID_POINTS,
) -> DataFrame:
    """Estimate the joint density of each named column pair on a square grid. Collinear pairs are skipped.

    Rows are binned into small cells in whitened coordinates. Each cell is reduced to its centroid and
    contributes only to grid points within the kernel cutoff, so after one aggregation the cost is
    independent of the row count. The approximation error stays under 1% of the peak density.
    """
    pairs = array_of_structs(
        {"surface": name, "x": F.col(x).cast("double"), "y": F.col(y).cast("double")}
        for name, (x, y) in surfaces.items()
    )
    values = df.select(F.inline(pairs)).dropna()
    kernels = materialize(_compute_kernel_params(values, num_points))
    broadcast_kernels = F.broadcast(kernels)
    cells = (
        values.join(broadcast_kernels, "surface")
        .withColumn("cell_u", F.expr(f"floor(x / h_x / {CELL_SIZE})"))
        .withColumn("cell_v", F.expr(f"floor((y - slope * x) / h_rest / {CELL_SIZE})"))
        .groupBy("surface", "cell_u", "cell_v")
        .agg(F.count("*").alias("weight"), F.avg("x").alias("x"), F.avg("y").alias("y"))
    )
    kernel_sums = (
        cells.repartition(shuffle_partitions(df.sparkSession), "cell_u", "cell_v")
        .join(broadcast_kernels, "surface")
        .withColumn(
            "i",
            F.expr(
                _explode_nearby_indices_sql(
                    "x", "x", f"{KERNEL_CUTOFF} * h_x", num_points
                )
            ),
        )
        .withColumn("u", F.expr("(start_x + i * step_x - x) / h_x"))
        .withColumn("ridge", F.expr("y + slope * u * h_x"))
        .withColumn(
            "j",
            F.expr(
                _explode_nearby_indices_sql(
                    "y",
                    "ridge",
                    f"sqrt(greatest({KERNEL_CUTOFF**2} - u * u, 0)) * h_rest",
                    num_points,
                )
            ),
        )
        .withColumn("v", F.expr("(start_y + j * step_y - ridge) / h_rest"))
        .groupBy("surface", "i", "j")
        .agg(F.expr("sum(weight * exp(-(u * u + v * v) / 2)) AS mass"))
    )
    grid_index = F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    return (
        kernels.withColumn("i", grid_index)
        .withColumn("j", grid_index)
        .join(kernel_sums, ["surface", "i", "j"], "left")
        .selectExpr(
            "surface",
            "i",
            "j",
            "start_x + i * step_x AS x",
            "start_y + j * step_y AS y",
            "coalesce(mass, 0) / (2 * pi() * n * h_x * h_rest) AS density",
        )
    )


def _compute_kernel_params(values: DataFrame, num_points: int) -> DataFrame:
    """Return one row per surface with its grid, x bandwidth, and the slope and bandwidth of y given x."""
    return (
        values.groupBy("surface")
        .agg(
            F.count("*").alias("n"),
            F.var_samp("x").alias("var_x"),
            F.var_samp("y").alias("var_y"),
            F.covar_samp("x", "y").alias("cov"),
            *_min_max_aggregates("x"),
            *_min_max_aggregates("y"),
        )
        .filter(
            f"n >= 3 AND min_x < max_x AND min_y < max_y AND var_x * var_y - cov * cov > {SINGULARITY_TOLERANCE} * var_x * var_y"
        )
        .selectExpr(
            "*",
            "sqrt(var_x) * pow(n, -1 / 6) AS h_x",
            "sqrt(var_y) * pow(n, -1 / 6) AS h_y",
            "sqrt(var_y - cov * cov / var_x) * pow(n, -1 / 6) AS h_rest",
            "cov / var_x AS slope",
        )
        .selectExpr(
            "surface",
            "n",
            "h_x",
            "h_rest",
            "slope",
            *_grid_axis_sql("x", num_points),
            *_grid_axis_sql("y", num_points),
        )
    )


def _min_max_aggregates(column: str) -> list:
    return [F.min(column).alias(f"min_{column}"), F.max(column).alias(f"max_{column}")]


def _grid_axis_sql(axis: str, num_points: int) -> list[str]:
    return [
        f"min_{axis} - {GRID_MARGIN} * h_{axis} AS start_{axis}",
        f"(max_{axis} - min_{axis} + {2 * GRID_MARGIN} * h_{axis}) / {num_points - 1} AS step_{axis}",
    ]


def _explode_nearby_indices_sql(
    axis: str, centre: str, radius: str, num_points: int
) -> str:
    """Build SQL that explodes the grid indices from ``centre - radius`` to ``centre + radius``, rounded outwards."""
    first = f"floor(({centre} - {radius} - start_{axis}) / step_{axis})"
    last = f"ceil(({centre} + {radius} - start_{axis}) / step_{axis})"
    first, last = (
        f"int(least(greatest({index}, 0), {num_points - 1}))" for index in (first, last)
    )
    return f"explode(sequence({first}, {last}))"
