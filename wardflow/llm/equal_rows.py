"""Skew handling for identical rows, of which a corpus may contain any number.

Hash partitioning cannot spread identical rows across tasks. Operators therefore aggregate them to counts before any
shuffle, work on the counts, and expand these back into rows at the end, in bounded batches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    zeroifnull,
)

from wardflow.llm.frames import get_shuffle_partitions, unique_column_name

BATCH_ROWS = 10_000


def split_into_batches(
    df: DataFrame, count_col: str, batch_col: str, batch_rows: int
) -> DataFrame:
    """Split each row's positive `count_col` into counts of at most `batch_rows`, numbered from 0 in `batch_col`."""
    batched = df.withColumn(
        batch_col, explode(sequence(lit(0), ceil(col(count_col) / batch_rows) - 1))
    )
    return batched.withColumn(
        count_col, least(col(count_col) - col(batch_col) * batch_rows, lit(batch_rows))
    )


def replicate_rows(
    docs: DataFrame,
    key_expr: Column,
    copy_counts: DataFrame,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replicate rows of `docs`, unchanged, as many times as `copy_counts` specifies.

    `copy_counts` has one row per value of `key_expr`: the `key`, its input count `n_rows`, and the number of `copies`
    to return. If several rows share a key, all copies come from the first when ordered by the non-`text` columns.
    """
    key_col, copies_col, index_col = (
        unique_column_name(docs, name) for name in ("key", "copies", "number")
    )
    max_rows, max_copies = copy_counts.select(
        zeroifnull(F.max("n_rows")), zeroifnull(F.max("copies"))
    ).first()
    keyed = docs.withColumn(key_col, key_expr)
    if max_rows > 1:
        # Spark also applies the rank limit within each input partition, so each one shuffles only one row per key.
        sort_cols = [
            col(f"`{name.replace('`', '``')}`").cast("string")
            for name in docs.columns
            if name != "text"
        ]
        rank = row_number().over(Window.partitionBy(key_col).orderBy(*sort_cols))
        keyed = keyed.withColumn(index_col, rank).filter(col(index_col) == 1)
    selected = keyed.join(
        copy_counts.filter("copies > 0")
        .select("key", "copies")
        .toDF(key_col, copies_col),
        key_col,
    )
    if max_copies > batch_rows:
        selected = split_into_batches(selected, copies_col, index_col, batch_rows)
        selected = selected.repartition(
            get_shuffle_partitions(docs.sparkSession), key_col, index_col
        )
    return selected.withColumn(index_col, explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col, index_col
    )
