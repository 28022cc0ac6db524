"""Percentiles, lag and running totals that avoid sorting an entire group or table in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.session import checkpoint


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute each group's row count (``size``) and exact nearest-rank percentiles.

    Rows are first counted per distinct value, so the window runs over a histogram. This suits fixed-precision
    values, such as minutes or cents, whose cardinality does not grow with the size of a skewed group.
    """
    window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(window.orderBy(value_col)),
                "size": F.sum("count").over(window),
            }
        )
    )
    percentiles = [
        F.min(
            F.when(F.col("reached") * 100 >= F.col("size") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return histogram.groupBy(*keys).agg(F.max("size").alias("size"), *percentiles)


def with_previous_row(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in a total order over the table (null for the first row)."""
    row = F.struct(*order_by, *[name for name in df.columns if name not in order_by])
    local_lag = F.lag(row).over(Window.partitionBy("range").orderBy(*order_by))
    partitioned = _partition_by_range(df, order_by, F.max(row), F.array_max)
    return partitioned.select(
        *df.columns, F.coalesce(local_lag, "handed_on").alias("previous")
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of an integer column in a total order over the table."""
    local_sum = F.sum(value_col).over(Window.partitionBy("range").orderBy(*order_by))
    partitioned = _partition_by_range(df, order_by, F.sum(value_col), _array_sum)
    return partitioned.select(
        *df.columns, (local_sum + F.col("handed_on")).alias("running_total")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _partition_by_range(
    df: DataFrame,
    order_by: Sequence[str],
    agg_expr: Column,
    combine: Callable[[Column], Column],
) -> DataFrame:
    """Range-partition a DataFrame evenly so that a window per ``range`` can replace a global window.

    Each range is aggregated with ``agg_expr``. The ``handed_on`` column holds the combined aggregates of all
    preceding ranges.
    """
    # Range boundaries are sampled, so checkpoint to ensure every use below sees the same partitioning.
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    range_aggs = partitioned.groupBy("range").agg(agg_expr.alias("summary"))
    all_ranges = range_aggs.agg(F.collect_list(F.struct("range", "summary"))).scalar()
    preceding_ranges = F.filter("all_ranges", lambda x: x["range"] < F.col("range"))
    prefix_agg = combine(preceding_ranges["summary"]).alias("handed_on")
    return partitioned.join(
        range_aggs.withColumn("all_ranges", all_ranges).select("range", prefix_agg),
        "range",
    )
