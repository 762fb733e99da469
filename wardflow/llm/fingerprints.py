"""Compact document fingerprints using one-permutation MinHash, implemented with built-in Spark functions only.

Each word shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li,
Owen and Zhang, 2012). Optimal densification (Shrivastava, 2017) fills each empty bin from the first non-empty bin
in its own random probe sequence. Only a few low bits of each bin are stored, and `likeness` corrects for the
resulting random collisions (b-bit MinHash; Li and Koenig, 2010).

Fingerprints are row-level expressions, so they need no shuffle and are unaffected by skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_min,
    array_position,
    bit_count,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardflow.llm.frames import WORD_PATTERN, bind_once

_N_PROBES = 4


@dataclass(frozen=True)
class Fingerprinter:
    """MinHash encoder. The defaults use 128 bytes per document, with a Jaccard standard error under 0.045."""

    shingle_words: int = 5
    n_bins: int = 128
    bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.n_bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.n_bins * self.bits < 64
        ):
            raise ValueError(
                "n_bins and bits must be powers of two that fill 64 bits, with 32 bits at most"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text as an array of 64-bit words, normalising case and whitespace.

        A text shorter than a shingle counts as one shingle. Null, empty and blank texts have the same fingerprint.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        min_hashes = bind_once(
            sort_array(bind_once(words, self._hash_shingles)), self._least_of_each_bin
        )
        return bind_once(bind_once(min_hashes, self._densify), self._pack)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))

        def count_mismatched_bins(diff: Column) -> Column:
            for step in range(self.bits.bit_length() - 1):
                diff = diff.bitwiseOR(shiftrightunsigned(diff, 2**step))
            return bit_count(diff.bitwiseAND(low_bit_mask) if self.bits > 1 else diff)

        diffs = zip_with(
            left, right, lambda left_word, right_word: left_word.bitwiseXOR(right_word)
        )
        n_mismatches = aggregate(
            diffs, lit(0), lambda acc, word: acc + count_mismatched_bins(word)
        )
        estimate = 1 - n_mismatches / (self.n_bins * (1 - 0.5**self.bits))
        return bind_once(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _bin(self, hashed: Column) -> Column:
        return (
            shiftright(hashed, 65 - self.n_bins.bit_length()) + self.n_bins // 2
        ).cast("int")

    def _hash_shingles(self, words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *[get(words, start + i) for i in range(self.shingle_words)]
            ),
        )

    def _least_of_each_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda hashed, i: ~self._bin(hashed).eqNullSafe(
                self._bin(get(sorted_hashes, i - 1))
            ),
        )

    def _densify(self, min_hashes: Column) -> Column:
        """Return one value per bin, rehashed with the bin id to keep random collisions of copied values independent."""

        def fill_bin(filled_bins: Column, bin_id: Column) -> Column:
            probes = [
                pmod(F.hash(bin_id, lit(attempt)), lit(self.n_bins))
                for attempt in range(_N_PROBES)
            ]
            hits = [
                when(array_contains(filled_bins, probe), probe)
                for probe in (bin_id, *probes)
            ]
            # Further probing would pick a filled bin uniformly at random. Ranking them by hash does so in one step.
            ranks = transform(
                filled_bins,
                lambda other: xxhash64(bin_id, other).bitwiseAND(-self.n_bins) + other,
            )
            source_bin = coalesce(
                *hits, pmod(array_min(ranks), lit(self.n_bins)).cast("int")
            )
            return xxhash64(
                element_at(
                    min_hashes, array_position(filled_bins, source_bin).cast("int")
                ),
                bin_id,
            )

        all_bins = sequence(lit(0), lit(self.n_bins - 1))
        return bind_once(
            transform(min_hashes, self._bin),
            lambda filled_bins: transform(
                all_bins, lambda bin_id: fill_bin(filled_bins, bin_id)
            ),
        )

    def _pack(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits
        mask = 2**self.bits - 1
        return transform(
            sequence(lit(1), lit(self.n_bins), lit(bins_per_word)),
            lambda start: aggregate(
                F.slice(values, start, bins_per_word),
                lit(0).cast("long"),
                lambda word, value: shiftleft(word, self.bits).bitwiseOR(
                    value.bitwiseAND(mask)
                ),
            ),
        )


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, replacing any existing column of that name."""
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(col("text")))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
