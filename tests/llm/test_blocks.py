from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import generate_text
from tests.support import executed_plan
from wardflow.llm import blocks
from wardflow.llm.frames import Workspace, group_round_robin
from wardflow.llm.words import hash_strings, split_words


@pytest.mark.parametrize("blocks_per_task", [2, blocks.BLOCKS_PER_TASK])
@pytest.mark.parametrize("max_direct_blocks", [1, blocks.MAX_DIRECT_BLOCKS])
def test_blocks_receive_exact_global_counts_directly_and_via_relays(
    spark, documents, draw, monkeypatch, max_direct_blocks, blocks_per_task
):
    def hash_words(texts):
        words = split_words(texts)
        return hash_strings(words.vocabulary)[words.codes]

    def get_word_counts(block, counts):
        words = split_words(block["text"]).vocabulary
        return pa.table({"word": words, "n": counts.of(hash_strings(words))})

    monkeypatch.setattr(blocks, "MAX_DIRECT_BLOCKS", max_direct_blocks)
    monkeypatch.setattr(blocks, "BLOCKS_PER_TASK", blocks_per_task)
    texts = [generate_text(draw, 40) for _ in range(60)]
    expected = Counter(" ".join(texts).split())
    with Workspace(spark) as workspace:
        corpus = blocks.TextBlocks.of(
            documents([*texts, *texts[:20], None]), workspace, block_bytes=1_000
        )
        repeated_keys_df = workspace.table(corpus.repeated_keys(hash_words))
        counts_df = corpus.apply(
            repeated_keys_df, get_word_counts, "word string, n long"
        )

        assert corpus.n_blocks > 20
        assert set(counts_df.collect()) == set(expected.items())
        assert "hashpartitioning(block" not in executed_plan(counts_df)
        assert counts_df.rdd.getNumPartitions() >= corpus.n_blocks // blocks_per_task
        assert repeated_keys_df.select(F.sum("occurrences")).first()[0] == sum(
            n for n in expected.values() if n > 1
        )


@pytest.mark.parametrize(
    "n_groups, groups_per_task, shares",
    [(3, 4, [1] * 3), (16, 4, [2] * 8), (30, 3, [3] * 10)],
)
def test_groups_are_evenly_distributed_across_partitions(
    spark, n_groups, groups_per_task, shares
):
    groups_df = group_round_robin(
        spark.range(n_groups), "id", n_groups, groups_per_task
    ).count()
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in groups_df.select(spark_partition_id()).collect()
    )
    assert list(partition_sizes.values()) == shares
