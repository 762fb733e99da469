import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import apply_random_edits, generate_text
from tests.support import rows_of
from wardflow.llm.arrays import unpack_binary
from wardflow.llm.repeated_passages import (
    PassageSettings,
    _group_windows_by_anchor,
    find_repeated_passages,
    remove_repeated_passages,
)
from wardflow.llm.suffix_array import compute_lcp_array, sort_suffixes


def brute_force_dedup(texts, window_size):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if content[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(content[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(content),
                spans,
                bytes(
                    b for b, is_removed in zip(content, removal_mask) if not is_removed
                ),
            )
        )
    return results


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffixes_are_sorted_to_the_given_depth(content, depth):
    data = np.frombuffer(content, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    prefixes = [content[start : start + depth] for start in suffix_array]

    assert sorted(suffix_array) == list(range(len(content))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "chosen", [PassageSettings(), PassageSettings(block_bytes=30_000, task_segments=16)]
)
def test_removed_spans_match_brute_force_regardless_of_partitioning(
    documents, draw, chosen
):
    passage = generate_text(draw, 80, "xc")
    long_text = generate_text(draw, 20_000)
    lines = [generate_text(draw, 40)[:size] for size in (60, 90, 99, 100, 101)]
    texts = [
        f"{generate_text(draw, 20)}{n}{lines[n % 5]}{n}{generate_text(draw, 20)}"
        for n in range(150)
    ]
    texts += [
        f"{generate_text(draw, n)} {passage} {generate_text(draw, 30 - n)}"
        for n in range(30)
    ]
    texts += [
        long_text,
        long_text,
        apply_random_edits(draw, long_text, 900),
        passage[:40],
        passage[40:80],
        *lines,
        *lines,
    ]
    texts += [
        None,
        "",
        "a" * 100,
        "b" * 101,
        "abc" * 50,
        "\0" * 70_000,
        "é" * 49 + "x" + "é" * 70,
    ]
    draw.shuffle(texts)
    assert sorted(
        find_repeated_passages(documents(texts), chosen).collect()
    ) == brute_force_dedup(texts, 100)


def test_anchors_are_evenly_distributed_across_bucket_key_ranges(draw):
    texts = pa.array([generate_text(draw, 500) for _ in range(100)])
    anchors = np.unique(
        _group_windows_by_anchor(*unpack_binary(texts), PassageSettings(), level=0)[0]
    )
    bucket_counts = np.bincount((anchors >> np.uint64(60)).astype(int), minlength=16)
    assert bucket_counts.max() < 1.2 * bucket_counts.mean()


def test_short_windows_match_brute_force_on_binary_alphabet(documents, draw):
    texts = ["".join(draw.choices("ab", k=draw.randrange(60))) for _ in range(80)]
    actual_df = find_repeated_passages(
        documents(texts), PassageSettings(min_bytes=12, task_segments=64)
    )
    assert sorted(actual_df.collect()) == brute_force_dedup(texts, 12)


def test_removal_preserves_other_columns_and_utf8_boundaries_and_drops_emptied_rows(
    documents, draw
):
    passage = generate_text(draw, 40)
    original = f"{passage}é"
    input_rows = [
        (0, original),
        (0, original),
        (1, f"ñ {passage}è!"),
        (2, passage),
        (None, original),
        (3, None),
    ]
    docs_df = documents(
        [{"doc_id": doc_id, "text": text} for doc_id, text in input_rows]
    )
    before = rows_of(docs_df)
    after = sorted(
        rows_of(remove_repeated_passages(docs_df)), key=lambda row: row["doc_id"]
    )
    assert after == [before[0], before[1], {**before[2], "text": "ñ !"}, before[5]]
