"""Size-aware broadcasting for the small side of a join. All of the library's broadcast hints are here.

A table with one row per airport grows with the square root of the matrix size. Broadcasting it avoids
shuffling the matrix, which is worthwhile well above Spark's auto-broadcast threshold. The size of such
tables is therefore estimated first, with a fallback to a shuffle join above ``BROADCAST_BYTES``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length

from stormkin.scratch import keep_small, materialize, materialize_with_metrics

BROADCAST_BYTES = 256 * 2**20

# Per-row and per-field overhead in a join's hash table, excluding string data.
ROW_BYTES = 40
FIELD_BYTES = 8


@dataclass(frozen=True)
class SideTable:
    """A materialized table of string and numeric columns, with its row count and estimated size."""

    rows: DataFrame
    count: int
    size_bytes: int
    limit_bytes: int

    @classmethod
    def of(cls, df: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> "SideTable":
        """Materialize ``df`` and estimate its size in one pass; ``limit_bytes`` can lower the broadcast limit."""
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        text_bytes = F.sum(octet_length(concat_ws("", *string_cols)))
        rows, metrics = materialize_with_metrics(
            df, keep_small, count=F.count("*"), text_bytes=text_bytes
        )
        fixed_bytes = metrics["count"] * (ROW_BYTES + FIELD_BYTES * len(df.columns))
        size_bytes = fixed_bytes + (metrics["text_bytes"] or 0)
        return cls(
            rows, metrics["count"], size_bytes, min(limit_bytes, BROADCAST_BYTES)
        )

    def _may_broadcast(self, size_bytes: int) -> bool:
        threshold = self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        return size_bytes <= self.limit_bytes and not threshold.startswith("-")

    @property
    def is_broadcast(self) -> bool:
        return self._may_broadcast(self.size_bytes)

    def for_join(self) -> DataFrame:
        """Return the rows, with a broadcast hint if they are small enough."""
        return broadcast(self.rows) if self.is_broadcast else self.rows

    def bounding(self, derived_df: DataFrame, numbers: int) -> DataFrame:
        """Broadcast or materialize ``derived_df`` for a join, inferring a size bound from this table.

        ``derived_df`` must have at most one row per row of this table, with ``numbers`` extra numeric columns.
        """
        max_size_bytes = self.size_bytes + self.count * numbers * FIELD_BYTES
        return (
            broadcast(derived_df)
            if self._may_broadcast(max_size_bytes)
            else materialize(derived_df)
        )


def side_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small enough."""
    return SideTable.of(df).for_join()


def airport_set(df: DataFrame) -> SideTable:
    """Return the distinct ``airport`` codes in ``df`` as a side table."""
    return SideTable.of(df.select("airport").distinct())
