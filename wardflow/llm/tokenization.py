"""Tokenize documents into chunks of token ids using a pretrained tokenizer."""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardflow.llm.arrays import (
    lengths_to_offsets,
    owners,
    pack_binary,
    index_in,
    concat_ranges,
    slice_batches,
)
from wardflow.llm.frames import broadcast_model, select_id_and_text
from wardflow.llm.words import split_words

_CACHE_BYTES = 64 * 1024**2
_SLICE_BYTES = 4 * 1024**2
_WORD_BATCH_SIZE = 128
_WORD_SEPARATOR = "^"
_WHITESPACE_PROBE = " It's  a\ttest,\r\nof 12 spaces . "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, *, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return one row per chunk: `doc_id`, `piece` (0-based), `start`, `length` and `ids` (little-endian uint32).

    Each text is encoded in full without special tokens and terminated with `end_id`, so a null or empty text yields
    one single-token chunk. Only documents longer than `max_tokens` are split, into full chunks plus a remainder.
    Duplicate rows yield duplicate chunks. The tokenizer, a `tokenizers` JSON file, only needs to exist on the driver.
    """
    encoder = broadcast_model(
        docs.sparkSession, _CachingEncoder(Tokenizer.from_file(tokenizer_path))
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            n_tokens = np.diff(offsets) + 1
            n_chunks = -(-n_tokens // max_tokens)
            row_idx = owners(lengths_to_offsets(n_chunks))
            chunk_idx = concat_ranges(0, n_chunks)
            lengths = np.minimum(n_tokens[row_idx] - chunk_idx * max_tokens, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_tokens,
                    "length": lengths,
                    "ids": pack_binary(
                        np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
                        lengths_to_offsets(lengths),
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class _CachingEncoder:
    """Cache token ids by word on each worker if the tokenizer drops whitespace and so encodes words independently."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(_WHITESPACE_PROBE) == list(
            chain(*map(self._ids, _WHITESPACE_PROBE.split()))
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            ids = pa.array(
                [self._ids(text) for text in texts.to_pylist()], self._word_ids.type
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = split_words(texts.cast(pa.string()))
        ids = self._recall(words.vocabulary).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._words, self._word_ids = (
                self._words[: len(self._words) // 2],
                self._word_ids[: len(self._words) // 2],
            )
        cache_indices = np.full(len(words), -1)
        word_indices = index_in(self._words, words)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *self._encode_words(cache_misses)]
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.LargeListArray]:
        """Encode words in separator-joined batches, falling back to one at a time if the separator is ambiguous."""
        separator_ids = self._ids(_WORD_SEPARATOR)
        batch_offsets = [*range(0, len(words), _WORD_BATCH_SIZE), len(words)]
        lines = pc.binary_join(
            pa.ListArray.from_arrays(batch_offsets, words), f" {_WORD_SEPARATOR} "
        ).to_pylist()
        for start, end, line in zip(batch_offsets, batch_offsets[1:], lines):
            ids = np.array(self._ids(f"{line} {_WORD_SEPARATOR}"), np.uint32)
            word_ends = (
                np.flatnonzero(ids == separator_ids[0])
                if len(separator_ids) == 1
                else ()
            )
            if len(word_ends) == end - start:
                yield pa.LargeListArray.from_arrays(
                    np.append(0, word_ends - np.arange(len(word_ends))),
                    np.delete(ids, word_ends),
                )
            else:
                yield pa.array(
                    map(self._ids, words[start:end].to_pylist()), self._word_ids.type
                )
