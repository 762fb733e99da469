"""Tests for corpora skewed by one heavily duplicated row. All texts are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    length,
    lit,
    sequence,
    size,
    spark_partition_id,
    when,
)

from tests.llm.corpus import generate_text
from tests.support import executed_plan
from wardflow.llm import mixing
from wardflow.llm.blocks import TextBlocks
from wardflow.llm.equal_rows import BATCH_ROWS, replicate_rows
from wardflow.llm.frames import Workspace
from wardflow.llm.packing import pack_pieces
from wardflow.llm.repeated_passages import find_repeated_passages
from wardflow.llm.weighted_minhash import drop_near_duplicates
from wardflow.session import checkpointed

N_REPEATS = 2 * BATCH_ROWS


@pytest.fixture
def crowded(documents, draw):
    """Return 20 documents plus N_REPEATS rows with a null ID and the first document's text."""
    texts = [generate_text(draw, 40) for _ in range(20)]
    docs = documents(
        [
            *({"text": text, "source": "a"} for text in texts),
            {"doc_id": None, "text": texts[0]},
        ]
    )
    n_copies = when(col("doc_id").isNull(), N_REPEATS).otherwise(1)
    return checkpointed(
        docs.withColumn("time", explode(sequence(lit(1), n_copies)))
        .drop("time")
        .repartition(4)
    )


def test_text_blocks_deduplicate_identical_rows(spark, crowded):
    with Workspace(spark) as workspace:
        corpus = TextBlocks.of(crowded, workspace)
        assert corpus.docs.count() == 21
        assert Counter(row.n_rows for row in corpus.rows.collect()) == {
            1: 20,
            N_REPEATS: 1,
        }


def test_detects_every_occurrence_of_a_duplicate(crowded):
    assert sorted(
        row.doc_id for row in drop_near_duplicates(crowded).collect()
    ) == list(range(20))
    outcomes = find_repeated_passages(crowded).groupBy(
        isnull("doc_id"), size("spans"), length("kept") > 0
    )
    assert sorted(outcomes.count().collect()) == [
        (False, 0, True, 20),
        (True, 1, False, N_REPEATS),
    ]


def test_rows_are_pruned_before_shuffle_and_replicated_across_tasks(frame, crowded):
    copy_counts = [(-1, N_REPEATS, 2050), (3, 1, 2), (4, 1, 0)]
    copies_df = frame(
        [dict(zip(("key", "n_rows", "copies"), row)) for row in copy_counts],
        "key long, n_rows long, copies long",
    )
    replicated_df = replicate_rows(
        crowded, coalesce("doc_id", lit(-1)), copies_df, batch_rows=100
    )

    assert replicated_df.columns == crowded.columns
    assert Counter(row.doc_id for row in replicated_df.collect()) == {None: 2050, 3: 2}
    assert "row_number(), 1, Partial" in executed_plan(replicated_df)
    assert (
        max(n for _, n in replicated_df.groupBy(spark_partition_id()).count().collect())
        < 1500
    )


def test_rate_rounding_respects_task_row_limit_with_duplicates(crowded, monkeypatch):
    original_round_rates = mixing._round_rates

    def round_with_row_limit(table: pa.Table) -> pa.Table:
        rounded = original_round_rates(table)
        if len(rounded) > 1000:
            raise MemoryError(f"{len(rounded)} rows in one task")
        return rounded

    monkeypatch.setattr(mixing, "_round_rates", round_with_row_limit)
    settings = mixing.MixSettings(budget=1.5, task_rows=1000)
    mixed_df = mixing.mix_sources(
        crowded, mixing.cyclic_weights(crowded, (1,)), settings
    )
    expected = {"a": 60, None: pytest.approx(1.5 * (N_REPEATS + 20) - 60, rel=1e-3)}
    assert dict(mixed_df.groupBy("source").count().collect()) == expected


def test_duplicate_chunks_get_distinct_positions(spark):
    chunks_df = spark.range(N_REPEATS).selectExpr(
        "CAST(NULL AS LONG) AS doc_id", "0 AS piece", "512 AS length"
    )
    positions = pack_pieces(chunks_df).select("sequence_id", "offset").collect()
    assert sorted(positions) == [(n // 4, n % 4 * 512) for n in range(N_REPEATS)]
