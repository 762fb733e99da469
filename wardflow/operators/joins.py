"""Join helpers for skewed keys and for small updates to large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_BYTES = 32 * 1024**2
_BYTES_PER_ROW = 32


def join_dimension(
    df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to `dim_df`, which must have one row per key and matching key types.

    Spark broadcasts a small dimension and otherwise uses a skew join to split a hot key across tasks. That requires
    both sides to come directly from a shuffle, which a freshly deduplicated dimension does not, because the join
    would reuse its partitioning. Adding the key hash to the join keys forces a separate shuffle.
    """
    hash_col = {"_join_hash": xxhash64(*keys)}
    return (
        df.withColumns(hash_col)
        .join(dim_df.withColumns(hash_col), [*hash_col, *keys], how)
        .drop(*hash_col)
    )


def flag_members(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in `keys_df`, a DataFrame of distinct keys."""
    joined_df = join_dimension(
        df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns
    )
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return a superset of the rows of `df` matching `keys_df`, a checkpointed DataFrame with one string column.

    Spark does not know the size of an intermediate result, so it shuffles a whole table even to join it to a few
    rows. This estimates the size of the keys first. If they are small enough, a broadcast semi join drops all other
    rows right after the scan; otherwise the table is returned unfiltered for the caller's join to shuffle.
    """
    (key,) = keys_df.columns
    n_bytes = (
        keys_df.select(F.sum(zeroifnull(octet_length(key)) + _BYTES_PER_ROW)).first()[0]
        or 0
    )
    return df.join(broadcast(keys_df), key, "left_semi") if n_bytes <= max_bytes else df
