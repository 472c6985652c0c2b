"""Densification of sparse values for reports. This is an intentional cross join of row and column keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    struct,
    try_element_at,
)

from stormkin.operators.spread import explode_buckets, hash_bucket
from stormkin.session import get_parallelism
from stormkin.side_tables import SideTable

_COLUMNS_PER_BLOCK = 32


def fill_grid(
    values: DataFrame, row_keys: DataFrame, column_keys: SideTable, value_column: str
) -> DataFrame:
    """Return one row per combination of the distinct ``row_keys`` and ``column_keys``, with its value or null.

    ``values`` must have both sets of keys and at most one row per cell. Only these sparse values are
    shuffled, by row key and column block. The cells are generated after the shuffle, evenly across tasks.
    """
    (key_column,) = column_keys.rows.columns
    num_blocks = max(1, math.ceil(column_keys.count / _COLUMNS_PER_BLOCK))
    block = hash_bucket(num_blocks, key_column).alias("block")
    entries = values.select(
        *row_keys.columns, block, struct(key_column, value_column).alias("entry")
    )
    row_blocks = (
        entries.unionByName(
            row_keys.withColumn("block", explode_buckets(num_blocks)),
            allowMissingColumns=True,
        )
        .repartition(get_parallelism(row_keys.sparkSession), *row_keys.columns, "block")
        .groupBy(*row_keys.columns, "block")
        .agg(map_from_entries(collect_list("entry")).alias("entries"))
    )
    cells = row_blocks.join(
        column_keys.bounding(column_keys.rows.select(key_column, block), numbers=1),
        "block",
    )
    return cells.select(
        *row_keys.columns,
        key_column,
        try_element_at("entries", col(key_column)).alias(value_column)
    )
