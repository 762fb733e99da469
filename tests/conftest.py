from collections.abc import Callable, Iterator
from datetime import datetime
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward_tables import EdgeCaseTableGenerator, write_table_folder
from tests.support import executed_plan
from wardflow.session import build_session
from wardflow.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("wardflow-tests", settings)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[list[dict], StructType | str], DataFrame]:
    """Build a DataFrame from dicts, filling missing fields with null."""

    def create_df(rows: list[dict], schema: StructType | str) -> DataFrame:
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture
def checkpoint_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the plan of every DataFrame checkpointed during a test, since checkpointing truncates lineage."""
    plans = []
    df_class = type(spark.range(0))
    capture_lock = Lock()
    original_checkpoint = df_class.checkpoint

    def capture_and_checkpoint(df: DataFrame) -> DataFrame:
        with capture_lock:
            plans.append(executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", capture_and_checkpoint)
    return plans


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), clock=lambda: datetime(2026, 4, 21, 12)
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_table_folder(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_table_folder(tmp_path_factory.mktemp("empty"), {})
