import math
from collections import Counter

import pytest

from tests.support import rows_of
from wardflow.llm.mixing import MixSettings, cyclic_weights, mix_sources, plan_mix

WEIGHT_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_null_last(documents):
    docs = documents(
        [{"source": source} for source in ("b", None, "😀", "B", "Ａ", "b", "")]
    )
    assert dict(cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "Ａ": 5,
        "😀": 2,
        None: 1,
    }


def test_sampling_rates_are_exponentially_tilted_and_meet_capped_targets(
    documents, frame, draw
):
    n_docs = {"hot": 600, None: 60, "tiny": 5, "unweighted": 20}
    rows = [
        {"source": name, "text": "w " * draw.randint(1, 200)}
        for name, n in n_docs.items()
        for _ in range(n)
    ]
    rows += [{"source": "hot"}, {"source": "blank", "text": " "}]
    weights = [
        {"source": name, "weight": n}
        for name, n in {"hot": 3, None: 1, "tiny": 9, "blank": 9}.items()
    ]
    plan = rows_of(
        plan_mix(
            documents(rows), frame(weights, WEIGHT_SCHEMA), MixSettings(task_rows=250)
        )
    )

    by_source = {
        name: [row for row in plan if rows[row["doc_id"]]["source"] == name]
        for name in [*n_docs, "blank"]
    }
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in by_source.items()
    }
    remaining_budget = sum(sizes.values()) - 3 * sizes["tiny"]
    targets = {
        "hot": remaining_budget * 3 / 4,
        None: remaining_budget / 4,
        "tiny": 3 * sizes["tiny"],
        "unweighted": 0,
        "blank": 0,
    }
    assert len(plan) == len(rows) and 2.5 < targets[None] / sizes[None] < 3
    for name, source_rows in by_source.items():
        assert all(
            (row["source_size"], row["target"])
            == pytest.approx((sizes[name], targets[name]))
            for row in source_rows
        )
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            targets[name], rel=2e-4
        )
        assert sum(row["copies"] * row["size"] for row in source_rows) == pytest.approx(
            targets[name], rel=3e-3
        )
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
            for row in source_rows
        )
        multipliers = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if row["size"] and 0 < row["rate"] < 3
        ]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))


def test_sampling_rate_is_uniform_within_source_without_length_tilt(documents, frame):
    docs = documents(
        [{"source": "only", "text": "w " * size} for size in (1, 10, 100_000)]
    )
    weights_df = frame([{"source": "only", "weight": 1}], WEIGHT_SCHEMA)
    plan_df = plan_mix(docs, weights_df, MixSettings(budget=1.5, length_tilt=0))
    assert [row.rate for row in plan_df.collect()] == pytest.approx([1.5] * 3)


def test_mix_replicates_full_rows_as_planned_regardless_of_partitioning(
    documents, draw
):
    rows = [
        {"source": "abc"[n % 3], "text": "w " * draw.randint(1, 50)} for n in range(90)
    ]
    rows += [{"doc_id": 0, **rows[0]}] * 5 + [
        {"doc_id": None, "source": "a", "text": "no id"},
        {"text": "w " * 900},
    ]
    docs = documents(rows)
    weights_df = cyclic_weights(docs, (5, 2, 1))
    planned_copies = Counter()
    for row in plan_mix(docs, weights_df).collect():
        planned_copies[row.doc_id] += row.copies

    mixed_rows = rows_of(mix_sources(docs.repartition(3), weights_df))
    assert Counter(row["doc_id"] for row in mixed_rows) == planned_copies
    assert set(map(str, mixed_rows)) <= set(map(str, rows_of(docs)))
