"""Top-k, running totals, quantiles and row numbers that never sort a whole group in one task."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylink.scratch import Workspace

NUMBERING_RANGES = 2_048


def top_k(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank as ``rank_no``.

    For a filter on ``row_number`` Spark keeps only ``k`` rows per group and task before the
    shuffle, so group size does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank_no", row_number).filter(F.col("rank_no") <= k)


def first_row_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, group, order, 1).drop("rank_no")


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's non-null count ``n_values`` and its quantiles at rank ``ceil(q * n)``.

    Only a histogram is sorted, so the values should have low cardinality, such as delays in whole
    minutes. ``extra_aggs`` are evaluated over that histogram: the value and its count ``n``.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group, value_col)
        .agg(F.count("*").alias("n"))
    )
    group_window = Window.partitionBy(*group)
    cumulative = histogram.withColumns(
        {
            "last_place": F.sum("n").over(group_window.orderBy(value_col)),
            "total": F.sum("n").over(group_window),
        }
    )

    def value_at_quantile(q: Fraction) -> Column:
        reaches_rank = (
            F.col("last_place") * q.denominator >= F.col("total") * q.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    quantile_aggs = [value_at_quantile(q).alias(name) for name, q in quantiles.items()]
    return cumulative.groupBy(*group).agg(
        F.sum("n").alias("n_values"), *quantile_aggs, *extra_aggs
    )


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    section: Column,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace the ``sums`` and ``maxima`` columns with their running values, ordered by ``order``.

    ``order`` must be unique within a group. ``section`` is a bucketing expression that must be
    non-decreasing in ``order``, such as a timestamp truncated to the hour. Each bucket of a group
    is accumulated independently and then combined with the totals of the preceding buckets.
    """
    df = df.withColumn("_section", section)
    keys = [*group, "_section"]
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggregates = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    totals = df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    preceding_totals = totals.select(
        *keys,
        *(
            agg_fn(name).over(preceding_window).alias(f"_{name}")
            for name, agg_fn in aggregates.items()
        ),
    )
    running_columns = {
        **{
            name: F.sum(name).over(running_window) + F.coalesce(f"_{name}", F.lit(0))
            for name in sums
        },
        **{
            name: F.greatest(F.max(name).over(running_window), f"_{name}")
            for name in maxima
        },
    }
    temp_columns = ["_section", *(f"_{name}" for name in aggregates)]
    return (
        df.join(preceding_totals, keys).withColumns(running_columns).drop(*temp_columns)
    )


def compute_range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return boundaries that split a numeric column into ranges of roughly equal row count."""
    quantiles = [i / NUMBERING_RANGES for i in range(1, NUMBERING_RANGES)]
    # Passing the quantiles as SQL text takes one JVM call instead of thousands.
    boundaries = F.percentile_approx(
        column, F.expr(f"array{tuple(quantiles)}"), 4 * NUMBERING_RANGES
    )
    return sorted(
        {float(boundary) for boundary in df.select(boundaries).first()[0] or [0]}
    )


def number_rows(
    df: DataFrame, order: Sequence[str], boundaries: Sequence[float], output_col: str
) -> DataFrame:
    """Assign consecutive 1-based row numbers by ``order``, which must uniquely identify a row.

    ``boundaries`` split the first order column into ranges. Each range is numbered independently
    and offset by the row count of the preceding ranges. The offset table has at most
    ``len(boundaries) + 1`` rows.
    """
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=order[0], outputCol="_range"
    )
    df = bucketizer.transform(df).withColumn("_range", F.col("_range").cast("int"))
    return _number_rows_by_range(df, order, output_col)


def number_sorted_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, workspace: Workspace
) -> DataFrame:
    """Like ``number_rows``, but for sort keys of any type.

    Spark chooses the range partitions, which are materialized in ``workspace``.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    return _number_rows_by_range(workspace.hold(partitioned), order, output_col)


def _number_rows_by_range(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    n_preceding = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = df.groupBy("_range").count().select("_range", n_preceding.alias("_shift"))
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = df.join(F.broadcast(offsets), "_range").withColumn(
        output_col, F.col("_shift") + row_number
    )
    return numbered.drop("_range", "_shift")
