import numpy as np
import pytest

from tests.llm.corpus import reference_components
from wardflow.llm.projection_forest import ForestSettings, embedding_components

VECTOR_SCHEMA = (
    "vec_id long, embedding array<float>, label int, copies string, point string"
)


def make_vectors_with_similarity(rng, vectors, cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.fixture
def compare(frame):
    def run(vectors, labels, settings):
        vectors = vectors.astype(np.float32).astype(float)
        rows = [
            {"vec_id": n, "embedding": v, "label": int(labels[n])}
            for n, v in enumerate(vectors.tolist())
        ]
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        adjacency = (
            (unit_vectors @ unit_vectors.T >= 0.93)
            & np.equal.outer(labels, labels)
            & ~np.eye(len(rows), dtype=bool)
        )
        return (
            sorted(
                embedding_components(frame(rows, VECTOR_SCHEMA), settings).collect()
            ),
            adjacency,
        )

    return run


def test_recall_of_near_threshold_pairs_with_multi_pass_trees(compare):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((700, 48))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_with_similarity(rng, base_vectors, 0.931),
            make_vectors_with_similarity(rng, base_vectors[:100], 0.929),
        ]
    )
    actual, adjacency = compare(
        vectors, np.zeros(len(vectors)), ForestSettings(leaf_size=24, sample_size=512)
    )

    n_links = np.array([row.n_links for row in actual])
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() >= 0.98 * adjacency.sum() >= 1_300


def test_link_counts_are_exact_for_dense_cluster_and_duplicates_across_tiles(compare):
    rng = np.random.default_rng(2)
    random_vectors = rng.standard_normal((200, 16))
    cluster = make_vectors_with_similarity(
        rng, np.tile(random_vectors[0], (150, 1)), 0.999
    )
    vectors = np.vstack(
        [
            random_vectors,
            cluster,
            np.tile(cluster[0], (60, 1)),
            3 * random_vectors[1:20],
        ]
    )
    labels = np.arange(len(vectors)) % 5 == 4
    actual, adjacency = compare(
        vectors, labels, ForestSettings(leaf_size=32, task_rows=40)
    )

    roots = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    assert actual == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_invalid_and_incomparable_vectors_are_singletons(frame):
    isolated_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2 + [[1.0, 2.0, 0.0]]
    rows = [
        {"vec_id": n, "embedding": vector, "label": 1}
        for n, vector in enumerate(isolated_vectors)
    ]
    rows += [
        {"vec_id": n, "embedding": [1.0, 2.0], "label": label}
        for n, label in [(20, None), (21, None), (22, 2)]
    ]
    linked_rows = [
        {"vec_id": n, "embedding": [n * 1e30, n * 2e30], "label": 1}
        for n in (31, 30, 30)
    ]
    actual = embedding_components(
        frame(
            [*rows, *linked_rows, {"embedding": [1.0, 2.0], "label": 1}], VECTOR_SCHEMA
        )
    ).collect()
    singletons = {
        (row["vec_id"], 0, row["vec_id"], True) for row in [*rows, {"vec_id": None}]
    }
    assert len(actual) == len(singletons) + 2 and set(actual) == {
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    }
