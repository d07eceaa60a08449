"""Running aggregates, row numbers and exact quantiles that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfward.functions.parsing import as_column
from shelfward.scale.scratch import materialize

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
_POSITION_BITS = 33


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column | str,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the cumulative ``agg_func`` of ``value`` per group, including the current row.

    Equivalent to a window aggregate, but scales to groups of any size. Rows are range-partitioned, each
    partition is aggregated independently, and the aggregate of preceding partitions is prepended as one
    carry-over row. ``agg_func`` must be able to combine its own partial results, like ``F.sum``, ``F.min``
    and ``F.max``, and ``order`` must have no ties within a group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumns(
            {
                output_col: as_column(value),
                "_range": F.spark_partition_id(),
                "_carried": F.lit(False),
            }
        )
    )
    # Only this window spans an entire group (or all data, without keys), and it has just one row per range.
    preceding_window = (
        Window.partitionBy(*keys, "_carried")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        partitioned_df.groupBy(*keys, "_carried", "_range")
        .agg(agg_func(output_col).alias(output_col))
        .withColumns(
            {
                output_col: agg_func(output_col).over(preceding_window),
                "_carried": F.lit(True),
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(F.desc("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn(output_col, agg_func(output_col).over(running_window))
        .filter(~F.col("_carried"))
        .drop("_range", "_carried")
    )


def with_row_numbers(df: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from 1 as ``output_col``, and return the result with its row count.

    The rows are not shuffled. They are checkpointed first so numbering is stable if a task is recomputed.
    """
    df = materialize(df)
    sizes = dict(df.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    position = F.col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    indexed_df = df.withColumn(output_col, F.monotonically_increasing_id())
    return indexed_df.withColumn(
        output_col, F.get(offset_array, partition_id) + position
    ), sum(sizes.values())


def histogram_quantile(
    quantile: float, value_col: str, running_count_col: str, total_count_col: str
) -> Column:
    """Build an aggregate that computes an exact, linearly interpolated quantile from a cumulative histogram.

    Expects one row per distinct value of ``value_col``, with its inclusive cumulative count and the group's
    total count. Spark's ``percentile`` would hold all of a group's values in one task.
    """
    position = (F.col(total_count_col) - 1) * float(quantile)
    lower = F.min(
        F.when(F.col(running_count_col) > F.floor(position), F.col(value_col))
    )
    upper = F.min(F.when(F.col(running_count_col) > F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * F.max(position - F.floor(position))
