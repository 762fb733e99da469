"""DataFrame and column helpers, and temporary storage for operators' intermediate results."""

import json
import math
import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    pmod,
    transform,
    xxhash64,
)

from wardflow.session import new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_cols,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Assign rows to buckets by hashing `keys`, so that the assignment is deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(
    df: DataFrame, key: str, n_groups: int, groups_per_task: int
) -> GroupedData:
    """Group by `key`, an index over about `n_groups` similarly sized groups, assigning groups to tasks round-robin.

    Hash partitioning would give some tasks several times the average load. The session's shuffle partition count is
    exceeded where needed to stay within `groups_per_task`, because Spark never adds partitions itself.
    """
    n_tasks = max(
        min(get_shuffle_partitions(df.sparkSession), n_groups),
        math.ceil(n_groups / groups_per_task),
    )
    return (
        df.withColumn(key, col(key).cast("int"))
        .repartitionById(n_tasks, key)
        .groupBy(key)
    )


def sample_by_hash(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Sample about `n_rows` rows by hashing `keys`. A plain top-k would collect k rows from every partition."""
    return df.filter(hash_bucket(max(df.count(), 1), *keys) < n_rows)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON. Spark parses it once, during plan optimisation."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it at each use inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, so that executors need not install this package."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class Workspace:
    """A new folder under `spark.checkpoint.dir` for one operator's intermediate tables, removed on leaving the block.

    Whatever the operator returns must be checkpointed before then, or not depend on these tables.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "corpus")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise `df` as Parquet so that it survives executor loss, and clean up its shuffle files."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with _enable_shuffle_cleanup(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


class _PickledByValue:
    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
