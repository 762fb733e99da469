"""Words and characters of many texts at once, for code inside tasks.

Words repeat, so operators do their costly work once per distinct word and gather the results.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.arrays import (
    mix64,
    lengths_to_offsets,
    reduce_lists,
    concat_ranges,
    unpack_binary,
    combine_chunks,
)

_HASH_BASE = np.uint64(0xD1342543DE82EF95)


class Words(NamedTuple):
    """Text `i` consists of `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Sum a value of the vocabulary's words over each text."""
        return reduce_lists(per_word[self.codes], self.offsets)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts without nulls at ASCII white space."""
    return dictionary_encode_tokens(pc.ascii_split_whitespace(combine_chunks(texts)))


def dictionary_encode_tokens(parts: pa.ListArray) -> Words:
    """Number the distinct strings of these lists, leaving out the empty ones."""
    flat = parts.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(filled).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(filled)[parts.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    data, offsets = unpack_binary(strings)
    placed = concat_ranges(0, np.diff(offsets)).view(np.uint64) << np.uint64(8) | data
    return mix64(reduce_lists(mix64(placed), offsets))


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of `width` words, with offsets by text. A shorter text is one shingle, an empty one has none."""
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = hash_strings(
        words.vocabulary
    )[words.codes]
    rolled = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolled *= _HASH_BASE
        rolled += padded[shift : shift + len(rolled)]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return mix64(
        rolled[concat_ranges(padded_offsets[:-1], n_shingles)]
    ), lengths_to_offsets(n_shingles)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the strings, with offsets."""
    joined = unpack_binary(strings)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def in_categories(points: np.ndarray, *categories: str) -> np.ndarray:
    """Whether each code point is in one of these Unicode categories, such as `L` or `Lu`."""
    table = np.zeros(int(points.max(initial=0)) + 1, bool)
    table[points] = True
    present = np.flatnonzero(table)
    table[present] = [
        unicodedata.category(chr(point)).startswith(categories) for point in present
    ]
    return table[points]
