import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    reference_components,
    apply_random_edits,
    generate_text,
    shingles,
)
from tests.support import rows_of
from wardflow.llm.components import connected_components
from wardflow.llm.frames import Workspace
from wardflow.llm.weighted_minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_clusters,
    draw_weighted_samples,
)


def brute_force_clusters(texts, threshold=0.8):
    shingle_counts = {
        text: Counter(shingles(text)) for text in {text or "" for text in texts}
    }
    doc_frequency = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1
        + math.log((1 + len(shingle_counts)) / (1 + n), 1 + len(shingle_counts))
        for shingle, n in doc_frequency.items()
    }
    vectors = {
        text: Counter({shingle: n * idf[shingle] for shingle, n in counts.items()})
        for text, counts in shingle_counts.items()
    }

    def is_near_duplicate(left, right):
        overlap = (vectors[left] & vectors[right]).total()
        return left == right or (
            overlap > 0
            and overlap >= threshold * (vectors[left] | vectors[right]).total()
        )

    ids = range(len(texts))
    return reference_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if is_near_duplicate(texts[a] or "", texts[b] or "")
        ],
    )


@pytest.fixture
def texts(draw):
    originals = [generate_text(draw, 150) for _ in range(12)]
    variants = [apply_random_edits(draw, originals[n % 3], n % 6) for n in range(90)]
    edit_chain = [originals[3]]
    for _ in range(15):
        edit_chain.append(apply_random_edits(draw, edit_chain[-1], 2))
    repetitive_texts = ["ka ti mo ru sa " * n for n in (50, 52, 100)]
    edge_cases = [
        None,
        "",
        " ",
        "\n",
        "two words",
        "Two\twords",
        "other words",
        "ka " * 50_000,
    ]
    corpus = originals + variants + edit_chain + repetitive_texts + edge_cases
    draw.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "settings",
    [MinHashSettings(), MinHashSettings(block_bytes=20_000, task_shingles=5_000)],
)
def test_clusters_match_brute_force_regardless_of_partitioning(
    documents, texts, settings
):
    expected = brute_force_clusters(texts)
    assert 20 < len(set(expected.values())) < 80
    actual = find_near_duplicate_clusters(documents(texts), settings).collect()
    assert sorted(actual) == [
        (doc_id, root, doc_id == root) for doc_id, root in sorted(expected.items())
    ]


def test_finds_near_duplicates_that_dominate_the_corpus(documents, draw):
    original = generate_text(draw, 100)
    texts = [
        *[generate_text(draw, 100) for _ in range(100)],
        *[apply_random_edits(draw, original, 1) for _ in range(900)],
        original,
    ]
    clusters_df = find_near_duplicate_clusters(documents(texts))
    assert dict(clusters_df.groupBy("class_id").count().collect()) == {
        **dict.fromkeys(range(100), 1),
        100: 901,
    }


def test_dedup_keeps_one_full_row_per_cluster_with_null_or_duplicate_ids(
    documents, draw
):
    first, second, third = (generate_text(draw, 200) for _ in range(3))
    retained_rows = [(3, first), (3, second), (None, third), (5, None)]
    duplicate_rows = [
        (3, first),
        (4, apply_random_edits(draw, first, 1)),
        (None, second),
        (6, ""),
    ]
    docs_df = documents(
        [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in retained_rows + duplicate_rows
        ]
    )
    assert sorted(map(str, rows_of(drop_near_duplicates(docs_df)))) == sorted(
        map(str, rows_of(docs_df)[: len(retained_rows)])
    )


def test_sample_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2**63, 300).astype(np.uint64)
    weights_a, weights_b = rng.uniform(0.2, 9, (2, 300))
    collision_rate = np.mean(
        draw_weighted_samples(features, weights_a, 4000)
        == draw_weighted_samples(features[::-1], weights_b[::-1], 4000)
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.025,
    )


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark, frame, draw):
    chain = draw.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 160)],
        (7, 7),
        (500, 501),
        (501, 500),
    ]
    with Workspace(spark) as workspace:
        edges_df = frame(
            [{"node": node, "root": root} for node, root in edges],
            "node long, root long",
        )
        actual = connected_components(edges_df, workspace, links_per_task=25).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
