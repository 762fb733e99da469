import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    sha1,
    spark_partition_id,
    struct,
    when,
)

from tests.support import collect_by_key, executed_plan, rows_of
from wardflow.operators import ordering, paging
from wardflow.operators.dedup import latest_per_key, deduplicate_by_key
from wardflow.operators.joins import flag_members, prefilter_by_keys
from wardflow.operators.ordering import with_ordered_windows, with_position


@pytest.mark.parametrize("one_task_rows", [0, ordering.ONE_TASK_ROWS])
def test_ordered_windows_match_sequential_scan(frame, monkeypatch, one_task_rows):
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", one_task_rows)
    rng = random.Random(7)
    rows = [
        {
            "id": i,
            "team": rng.choice(["hot", "hot", None, f"rare-{i % 50}"]),
            "word": rng.choice([None, "", "a", "é", "😀", "Ａ"]),
            "amount": rng.randrange(9),
            "note": rng.choice([None, "x", "y"]),
        }
        for i in range(1500)
    ]
    windowed_df = with_ordered_windows(
        frame(
            rows, "id int, team string, word string, amount int, note string"
        ).repartition(5),
        ["word", -col("id")],
        within=["team"],
        running={"so_far": col("amount")},
        totals={"overall": col("amount")},
        following={"next_note": col("note")},
    )
    actual = collect_by_key(windowed_df, "id")

    assert len(actual) == len(rows)
    for team in {row["team"] for row in rows}:
        team_rows = [row for row in rows if row["team"] == team]
        team_rows.sort(
            key=lambda row: (row["word"] is not None, row["word"] or "", -row["id"])
        )
        running_totals = list(accumulate(row["amount"] for row in team_rows))
        next_notes = [row["note"] for row in team_rows[1:]] + [None]
        for row, running_total, next_note in zip(team_rows, running_totals, next_notes):
            assert actual[row["id"]] == {
                **row,
                "so_far": running_total,
                "overall": running_totals[-1],
                "next_note": next_note,
            }


def test_row_numbering_splits_single_group_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(40_000).select(
        lit("only").alias("team"), format_string("HOSP-%09d", "id").alias("key")
    )
    numbered_df = with_position(df, ["key"], within=["team"])
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("position"))
        .collect()
    )

    assert sum(position_sum for _, _, position_sum in partition_stats) == sum(
        range(40_001)
    )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 40_000 / 3


def test_plan_size_is_bounded_with_many_shuffle_partitions(spark, configure, tmp_path):
    spark.range(30_000).select(
        struct("id", lit("unused")).alias("nested")
    ).write.parquet(str(tmp_path / "rows"))
    configure({"spark.sql.shuffle.partitions": "2000"})
    numbered_df = with_position(
        spark.read.parquet(str(tmp_path / "rows")).select("nested.id"), ["id"]
    )

    assert len(executed_plan(numbered_df)) < 1_000_000
    assert numbered_df.filter("position = id + 1").count() == 30_000


def test_skew_join_splits_hot_key_with_deduplicated_dimension(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 90_000, 1, 4).select(
        join_key, sha1(col("id").cast("string")).alias("payload")
    )
    flagged_df = flag_members(
        skewed_df,
        spark.range(100).select((col("id") % 3).alias("key")).distinct(),
        "known",
    )

    assert sum(row.known for row in flagged_df.collect()) == 30_002
    assert "skew=true" in executed_plan(flagged_df)


def test_keys_are_broadcast_only_within_size_limit(spark):
    df = spark.range(1_000).select(col("id").cast("string"))
    keys_df = df.filter("id LIKE '%7'")
    assert prefilter_by_keys(df, keys_df).count() == 100
    assert prefilter_by_keys(df, keys_df, max_bytes=1_000) is df


def test_deduplication_keeps_one_whole_row_per_key(frame):
    df = frame(
        [
            {"k": "a", "x": 1, "y": 9},
            {"k": "a", "x": 2, "y": None},
            {"k": "a", "x": 1, "y": 9},
            {"x": 5, "y": 5},
        ],
        "k string, x int, y int",
    )
    assert collect_by_key(deduplicate_by_key(df, ["k"]), "k") == {
        "a": {"k": "a", "x": 1, "y": 9, "copies": 3},
        None: {"k": None, "x": 5, "y": 5, "copies": 1},
    }
    assert collect_by_key(latest_per_key(df, ["k"], ["x"]), "k")["a"] == {
        "k": "a",
        "x": 2,
        "y": None,
    }


@pytest.mark.parametrize(
    "offset", [0, paging.MAX_TOP_K - 10, paging.MAX_TOP_K, 2_995, 3_000]
)
def test_page_order_is_consistent_across_offsets(spark, offset):
    page_df = paging.take_page(spark.range(3_000), [-col("id")], 10, offset)
    positions = range(offset + 1, min(offset + 10, 3_000) + 1)
    assert rows_of(page_df) == [
        {"id": 3_000 - position, "position": position} for position in positions
    ]


@pytest.mark.parametrize("limit, offset", [(0, 0), (501, 0), (10, -1)])
def test_page_bounds_are_validated(spark, limit, offset):
    with pytest.raises(ValueError):
        paging.take_page(spark.range(1), ["id"], limit, offset)
