"""Hash bucketing helpers that distribute work evenly when the output is larger than the input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Return the 0-based bucket that the keys hash to."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def explode_buckets(num_buckets: Column | int) -> Column:
    """Return an expression that replicates a row to every bucket."""
    return explode(sequence(lit(0).cast("bigint"), lit(num_buckets) - 1))


def bucket_pair_index(bucket_a: Column, bucket_b: Column) -> Column:
    """Map an unordered pair of buckets to a contiguous 0-based index."""
    max_bucket = greatest(bucket_a, bucket_b)
    return shiftright(max_bucket * (max_bucket + 1), 1) + least(bucket_a, bucket_b)
