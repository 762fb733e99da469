"""Deduplicate DataFrames, keeping one complete row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, pmod, struct, xxhash64

_NUM_BUCKETS = 4096
_SKEW_FACTOR = 4


def group_by_hashed_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys`, with their hash (`_key_hash`) as the first grouping column.

    Struct and array aggregates sort their input, and Spark's sort is only fast when the first
    eight bytes of the keys differ. Ids and object keys share common prefixes; their hashes do not.
    """
    return df.groupBy(xxhash64(*keys).alias("_key_hash"), *keys)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the minimum row per key and add the key's row count as `copies`.

    The result does not depend on row order, so task retries are deterministic. Using an aggregate instead of
    a window collapses the duplicates of a hot key before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduped_df = group_by_hashed_keys(df, keys).agg(
        F.min(struct(*value_cols)).alias("kept"), count("*").alias("copies")
    )
    return deduped_df.select(
        *[name if name in keys else f"kept.{name}" for name in df.columns], "copies"
    )


def deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], partition_keys: Sequence[str]
) -> DataFrame:
    """Apply `deduplicate_by_key` only to rows with hot `partition_keys`, making the result safe to shuffle by them.

    `partition_keys` is a subset of `keys`. Rows are counted per hash bucket, and a bucket is hot if it is several
    times the average size. `df` is read three times, so it should be a table or a checkpoint.
    """
    bucket = pmod(xxhash64(*partition_keys), lit(_NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = _SKEW_FACTOR * sum(bucket_sizes.values()) / _NUM_BUCKETS
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    return df.filter(~is_hot).union(
        deduplicate_by_key(df.filter(is_hot), keys).drop("copies")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key, defined as the one with the greatest `order_by` value."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = group_by_hashed_keys(df, keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("kept")
    )
    return latest_df.select(
        *[name if name in keys else f"kept.{name}" for name in df.columns]
    )
