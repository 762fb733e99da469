import random
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


@pytest.fixture
def documents(frame) -> Callable[[list], DataFrame]:
    """Build documents from texts or dicts, with IDs from 0 and extra columns to expose column name collisions."""

    def create_documents(entries: list) -> DataFrame:
        rows = [
            {"doc_id": n, **(e if isinstance(e, dict) else {"text": e})}
            for n, e in enumerate(entries)
        ]
        return frame(rows, DOCUMENT_SCHEMA).select(
            "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
        )

    return create_documents
