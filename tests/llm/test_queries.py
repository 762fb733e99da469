"""Tests for the named queries and the corpus pipeline on sample and empty tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, generate_text
from tests.support import collect_by_key, rows_of, get_sample_folder, read_table_rows
from wardflow.llm import queries
from wardflow.session import checkpointed, get_shared_folder
from wardflow.sources.tables import table_path
from wardflow.sql_statements import load_statement
from wardflow.storage.folder import Folder


@pytest.fixture(scope="module")
def tables():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="module")
def no_rows(tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-rows"))
    for name in ("documents", "embeddings", "labels"):
        pq.write_table(
            pq.read_table(table_path(tables, name)).slice(0, 0),
            table_path(folder, name),
        )
    return folder


@pytest.mark.parametrize(
    "query, sql_name",
    [
        (queries.document_likelihoods, "word_baseline_scores"),
        (queries.source_mix, "source_targets"),
    ],
)
def test_query_matches_reference_sql_on_shared_columns(spark, tables, query, sql_name):
    connection = duckdb.connect()
    connection.read_parquet(table_path(tables, "documents")).create_view("documents")
    expected = connection.sql(load_statement(sql_name)).to_arrow_table()
    actual = collect_by_key(
        query(spark, tables).select(expected.column_names), "doc_id"
    )
    assert actual == {
        row["doc_id"]: pytest.approx(row, rel=1e-9) for row in expected.to_pylist()
    }


@pytest.mark.parametrize(
    "query, table, truth, answer",
    [
        (queries.document_languages, "documents", "lang", "lang_pred"),
        (queries.document_quality, "labels", "quality", "predicted"),
    ],
)
def test_held_out_accuracy(spark, tables, query, table, truth, answer):
    predictions = collect_by_key(query(spark, tables).filter("held_out"), "doc_id")
    labelled_rows = [
        row for row in read_table_rows(tables, table) if row["doc_id"] in predictions
    ]
    is_correct = [
        row[truth] == predictions[row["doc_id"]][answer] for row in labelled_rows
    ]
    assert len(is_correct) > 50 and sum(is_correct) >= 0.97 * len(is_correct)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.document_languages,
        queries.similar_embeddings,
        queries.document_likelihoods,
        queries.document_quality,
        queries.document_licenses,
        queries.source_mix,
        queries.repeated_passages,
        queries.packed_sequences,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows_and_cleans_up_intermediate_tables(
    spark, no_rows, query
):
    assert query(spark, no_rows).collect() == []
    assert not list(Path(Folder(get_shared_folder(spark)).path).glob("corpus-*"))


def test_each_stage_transforms_previous_stage_output(spark, documents, draw):
    clean_texts = [generate_text(draw, 150) for _ in range(40)]
    passage = generate_text(draw, 60)
    dirty_texts = [
        None,
        "12 34",
        "αβγδ εζηθ",
        clean_texts[0],
        apply_random_edits(draw, clean_texts[1], 1),
    ]
    texts_with_passage = [f"{generate_text(draw, 100)} {passage}" for _ in range(2)]
    rows = [
        {"text": text, "source": "abc"[n % 3]}
        for n, text in enumerate(clean_texts + texts_with_passage + dirty_texts)
    ]
    docs_df = documents(
        [{**row, "lang": "xa" if n < 30 else None} for n, row in enumerate(rows)]
    )
    docs_df, stage_outputs = docs_df.withColumn("n_chars", docs_df.doc_id), []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            checkpointed(
                stage(spark, stage_outputs[-1] if stage_outputs else docs_df, "unused")
            )
        )
    language_filtered, deduplicated, passages_removed, mixed, packed = map(
        rows_of, stage_outputs
    )

    assert all(df.columns == docs_df.columns for df in stage_outputs[:-1])
    assert sorted(row["doc_id"] for row in language_filtered) == [*range(42), 45, 46]
    assert sorted(row["doc_id"] for row in deduplicated) == list(range(42))
    assert [row["doc_id"] for row in passages_removed if passage in row["text"]] == [40]
    assert {row["text"] for row in passages_removed} > set(clean_texts) and all(
        row["n_chars"] == len(row["text"]) for row in passages_removed
    )
    word_counts = Counter(
        source for row in mixed for source in [row["source"]] * len(row["text"].split())
    )
    assert [
        word_counts[source] / word_counts.total() for source in "abc"
    ] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.03)
    assert Counter(row["doc_id"] for row in packed) == Counter(
        row["doc_id"] for row in mixed
    )
