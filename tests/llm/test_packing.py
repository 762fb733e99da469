from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import generate_text
from tests.support import rows_of
from wardflow.llm import tokenization
from wardflow.llm.packing import assemble_sequences, pack_pieces, plan_sequences
from wardflow.llm.queries import PACKING_TOKENIZER
from wardflow.llm.tokenization import tokenize_into_chunks, resolve_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "^ a^ ^^ 2^3",
    "It's DON'T 'll  2024!?\r\n<|endoftext|>x <|startoftext|>",
    "é ́e ΟΔΟΣ İ ß 😀 a\x1cb\x85c\vd\0",
]


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop(0))
        if paired_length := next(
            (length for length in large_lengths if loads[-1] + length <= capacity), 0
        ):
            large_lengths.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_sequential_packing(histogram):
    loads, packed_counts = defaultdict(int), Counter()
    for length, first_id, n_sequences, chunks_per_sequence, offset in plan_sequences(
        histogram, 30
    ):
        for sequence_id in range(first_id, first_id + n_sequences):
            assert loads[sequence_id] == offset
            loads[sequence_id] += length * chunks_per_sequence
            packed_counts[length] += chunks_per_sequence
    assert packed_counts == Counter(histogram) and sorted(loads) == list(
        range(len(loads))
    )
    assert sorted(loads.values()) == pack_sequentially(
        list(packed_counts.elements()), 30
    )


def test_plan_stays_small_for_billions_of_chunks(draw):
    assert (
        len(
            plan_sequences(
                {length: draw.randrange(10**8) for length in range(1, 2049)}, 2048
            )
        )
        < 50_000
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_full_text_tokenization(
    documents, draw, monkeypatch, name
):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 1_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(draw, 30_000, "xb") + " " * 5_000_000,
        generate_text(draw, 500, "xb"),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = [
            token_ids[start : start + 64] for start in range(0, len(token_ids), 64)
        ]
        expected += [
            (doc_id, index, index * 64, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    chunks_df = tokenize_into_chunks(
        documents(texts).coalesce(1), resolve_tokenizer_path(name), max_tokens=64
    )
    assert sorted(chunks_df.collect()) == expected


def test_assembled_sequences_contain_every_chunk_without_gaps(documents, draw):
    texts = [
        generate_text(draw, draw.randrange(60)) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    docs = documents(
        [
            *texts,
            *[{"doc_id": 0, "text": texts[0]}] * 9,
            {"doc_id": None, "text": "no id"},
        ]
    )
    chunks_df = tokenize_into_chunks(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), max_tokens=64
    )
    chunks_df = chunks_df.withColumns(
        {name: lit("extra") for name in ("position", "order", "row", "offset")}
    )
    packed_df = pack_pieces(chunks_df, 64)
    packed_rows = rows_of(packed_df)
    sequences = rows_of(assemble_sequences(packed_df))

    assert Counter(packed_df.drop("sequence_id", "offset").collect()) == Counter(
        chunks_df.drop("offset").collect()
    )
    assert len(sequences) <= 1.02 * sum(row["length"] for row in packed_rows) / 64
    for sequence in sequences:
        sequence_rows = [
            row for row in packed_rows if row["sequence_id"] == sequence["sequence_id"]
        ]
        sequence_rows.sort(key=lambda row: row["offset"])
        *offsets, end = accumulate((row["length"] for row in sequence_rows), initial=0)
        assert sequence["offsets"] == offsets and end <= 64
        assert sequence["ids"] == b"".join(row["ids"] for row in sequence_rows)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_chunk_length(frame, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack_pieces(
            frame([{"length": length}], "doc_id long, piece int, length long"), 64
        )
