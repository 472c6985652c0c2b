"""Deduplication, top-N selection and row numbering without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from stormkin.functions.constants import POSITION_BITS, array_literal
from stormkin.scratch import checkpointed, materialize_with_metrics


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "line_no"
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in (*keys, order_by)]
    latest_values = [max_by(name, order_by).alias(name) for name in value_cols]
    return df.groupBy(*keys).agg(*latest_values, F.max(order_by).alias(order_by))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit map-side, so even a hot key sends only ``count`` rows
    per input partition to its reducer.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= count)


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows, with their 1-based rank in ``place``. The limit precedes the window."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).withColumn("place", rank)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` and add 1-based row numbers without a single-partition window.

    The sort is range-partitioned; a row's number is its position within its partition plus the sizes
    of all preceding partitions. The result stays sorted, so it can be written in order.
    """
    partition_id = shiftright(output_col, POSITION_BITS).cast("int")
    position = col(output_col) % 2**POSITION_BITS
    with_ids = df.orderBy(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )
    sorted_df, metrics = materialize_with_metrics(
        with_ids, checkpointed, last_partition=F.max(partition_id)
    )
    offsets = [1]
    if metrics["last_partition"]:
        partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
        for index in range(metrics["last_partition"]):
            offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    return sorted_df.withColumn(
        output_col, array_literal(offsets, "ARRAY<BIGINT>")[partition_id] + position
    )
