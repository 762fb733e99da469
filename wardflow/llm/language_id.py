"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters share the same hash functions, and each slot is
stored as a bitmask with one bit per language, so a bitwise AND of a few slots yields every language that contains
an n-gram. A text's hits are counted per language and corrected for that filter's false positive rate, which would
otherwise bias predictions towards the languages with the most saturated filters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, map_from_arrays

from wardflow.llm.arrays import (
    mix64,
    owners,
    reduce_lists,
    concat_ranges,
    slice_bounds,
    slice_batches,
)
from wardflow.llm.frames import Workspace, broadcast_model, sanitized_text
from wardflow.llm.words import code_points, in_categories, split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_ORDER = 4
_N_HASHES = 3


@dataclass(frozen=True)
class LanguageFilters:
    """Fixed-size Bloom filters, one per language. Bit `i % 8` of `masks[i // 8, slot]` belongs to `languages[i]`."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def containing(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a membership array per language: 1 where its filter contains the n-gram, otherwise 0."""
        slots = _bloom_indices(ngrams, self.masks.shape[1])
        for start, masks in zip(range(0, len(self.languages), 8), self.masks):
            matches = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
            for bit in range(min(8, len(self.languages) - start)):
                yield matches >> bit & 1

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's best-matching language and its n-gram coverage, corrected for false positives."""
        words = split_words(texts)
        points, offsets = _letter_code_points(words.vocabulary)
        has_letter = words.total(reduce_lists(in_categories(points, "L"), offsets)) > 0
        ngram_counts = np.zeros(len(texts))
        hits = np.zeros((len(self.languages), len(texts)))
        for ngrams, is_ngram_start in _hash_ngrams(points):
            word_offsets = np.append(
                0, np.cumsum(reduce_lists(is_ngram_start, offsets))
            )
            ngram_counts += words.total(np.diff(word_offsets))
            for language_index, matches in enumerate(self.containing(ngrams)):
                hits[language_index] += words.total(reduce_lists(matches, word_offsets))

        fp_rates = self.false_positive_rates[:, None]
        coverage = (hits / np.maximum(ngram_counts, 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        # Append a fallback row for "undetermined", selected only if the text has no letters or there are no languages.
        coverage = np.vstack(
            [np.where(has_letter, coverage.clip(0, 1), -np.inf), np.zeros(len(texts))]
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(
            coverage.argmax(axis=0)
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(coverage.max(axis=0))], ["lang_pred", "score"]
        )


def train_language_filters(
    docs: DataFrame,
    *,
    min_share: float = 5e-6,
    min_ratio: float = 0.1,
    n_slots: int = 2**21,
) -> LanguageFilters:
    """Train on the `text` and `lang` of all rows with a non-null `lang`, including duplicate rows.

    An n-gram is added to a language's filter if its relative frequency is at least `min_share`, which caps a filter
    at `1 / min_share` n-grams, and at least `min_ratio` times its frequency in any other language, which excludes
    quoted foreign passages. The model uses `n_slots` bits per language, for up to MAX_LANGUAGES languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram long, n long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.table(counts)
        totals = dict(
            counts.groupBy("lang")
            .agg(F.sum("n"))
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        totals_map = map_from_arrays(
            lit(list(totals)).cast("array<string>"), lit(list(totals.values()))
        )
        shares = counts.withColumn("share", col("n") / totals_map[col("lang")]).filter(
            col("share") >= min_share
        )
        with_max_share = shares.withColumn(
            "highest", F.max("share").over(Window.partitionBy("gram"))
        )
        typical_ngrams = (
            with_max_share.filter(col("share") >= min_ratio * col("highest"))
            .select("lang", "gram")
            .groupBy("lang")
        )
        filters = dict(
            typical_ngrams.applyInArrow(
                lambda ngrams: _fill(ngrams, n_slots), "lang string, bits binary"
            ).collect()
        )

    # Prediction ties go to the first language, so sort by descending frequency.
    languages = sorted(filters, key=lambda language: (-totals[language], language))
    masks = np.zeros(((len(languages) + 7) // 8, n_slots), np.uint8)
    fp_rates = np.zeros(len(languages))
    for index, language in enumerate(languages):
        bits = np.unpackbits(np.frombuffer(filters[language], np.uint8), count=n_slots)
        masks[index // 8] |= bits << index % 8
        fp_rates[index] = bits.mean() ** _N_HASHES
    return LanguageFilters(tuple(languages), masks, fp_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language from its full text alone, returning `doc_id`, `lang_pred` and a `score` from 0 to 1.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties, such as for a text in an unknown script, go to the language with the most training text.
    """
    return docs.select(
        "doc_id", _predict_language(docs, filters).alias("prediction")
    ).select("doc_id", "prediction.*")


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Filter to rows in a language the model knows. If it has no languages, keep all rows that contain a letter."""
    if not filters.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    prediction = _predict_language(docs, filters)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    broadcast_filters = broadcast_model(docs.sparkSession, filters)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_filters.value.predict(texts[start:end])
                for start, end in slice_bounds(texts)
            ]
        )

    return arrow_udf(predict, "struct<lang_pred: string, score: double>")(
        sanitized_text()
    )


def _letter_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's lowercase code points, zero-padded at both ends, with all but letters and marks zeroed."""
    points, offsets = code_points(pc.utf8_lower(words))
    padded_offsets = offsets + 2 * np.arange(len(offsets))
    padded = np.zeros(padded_offsets[-1], np.uint32)
    padded[concat_ranges(padded_offsets[:-1] + 1, np.diff(offsets))] = (
        points * in_categories(points, "L", "M")
    )
    return padded, padded_offsets


def _hash_ngrams(points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and a start-position mask for each order. Padding is allowed only at an n-gram's ends."""
    size = len(points)
    padded = np.pad(points, (0, _MAX_NGRAM_ORDER))
    is_letter = [padded[shift : shift + size] > 0 for shift in range(_MAX_NGRAM_ORDER)]
    hashes = np.zeros(size, np.uint64)
    for order in range(1, _MAX_NGRAM_ORDER + 1):
        hashes = mix64(hashes ^ padded[order - 1 : order - 1 + size])
        is_ngram_start = (
            np.any(is_letter[:order], axis=0)
            if order <= 2
            else np.all(is_letter[1 : order - 1], axis=0)
        )
        yield hashes[is_ngram_start], is_ngram_start


def _bloom_indices(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    start = ngrams.astype(np.uint32)
    stride = (ngrams >> np.uint64(32)).astype(np.uint32) | 1
    return [(start + probe * stride) % n_slots for probe in range(_N_HASHES)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for batch_slice in slice_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                words = split_words(batch_slice["text"])
                points, offsets = _letter_code_points(words.vocabulary)
                weights = np.bincount(words.codes)[owners(offsets)]
                for ngrams, is_ngram_start in _hash_ngrams(points):
                    encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
                    counts = np.bincount(
                        encoded.indices.to_numpy(), weights[is_ngram_start]
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "gram": encoded.dictionary,
                            "n": counts,
                        }
                    )


def _fill(ngrams: pa.Table, n_slots: int) -> pa.Table:
    bits = np.zeros(n_slots, bool)
    bits[
        np.concatenate(
            _bloom_indices(ngrams["gram"].to_numpy().view(np.uint64), n_slots)
        )
    ] = True
    return pa.table({"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})
