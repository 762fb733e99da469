"""Spark session setup and the shared checkpoint folder for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Static configs that can only be set at application startup.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The defaults below never override cluster or launcher configs. Streams apply STREAM_DEFAULTS in any session.
STREAM_DEFAULTS = {
    # A placeholder patient can account for a third of a table: split the skewed join partition even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so their state never expires and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SQL_DEFAULTS = {
    **STREAM_DEFAULTS,
    "spark.sql.session.timeZone": "UTC",
    # Prevents sketches grouped by department and month from falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Allows smaller files to be split across cores, one row group each.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    app_name: str = "wardflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with this library's defaults; the launcher configures the master and resources."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply defaults for config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results once all have finished."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder inside `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset. It then gets a temporary folder that goes away with the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, "")
    current_dir = sc.getCheckpointDir()
    if (
        current_dir is None
        or urlsplit(configured_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _get_temp_folder(spark))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _get_temp_folder(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="wardflow-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
