"""Score document quality with an additive model over text features.

Each text is read once and reduced to a few numeric features. Training and scoring use only these, so text is never
shuffled. Each of the model's tables can be inspected independently to see how a feature contributes to the score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from wardflow.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from wardflow.llm.arrays import owners, reduce_lists, run_offsets, slice_batches
from wardflow.llm.frames import select_id_and_text, sample_by_hash
from wardflow.llm.words import (
    code_points,
    dictionary_encode_tokens,
    hash_shingles,
    in_categories,
    split_words,
)

MAX_TRAINING_ROWS = 100_000

FEATURES = (
    "n_words",
    "mean_word_length",
    "longest_word",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "white_space_share",
    "short_word_share",
    "letterless_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
)

_SHORT_WORD_LENGTH = 3
_SENTENCE_ENDS = [ord(mark) for mark in ".!?。"]


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the FEATURES of each row's full text. All features are 0 for null or empty text."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features = _compute_features(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **{n: features[n].astype(float) for n in FEATURES},
                }
            )

    return select_id_and_text(docs).mapInArrow(
        featurize_batches,
        ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)]),
    )


def train_quality_model(
    doc_features: DataFrame,
    labels: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    max_rows: int = MAX_TRAINING_ROWS,
) -> AdditiveModel:
    """Fit a model to the `quality` labels on a deterministic random sample of at most `max_rows` labelled documents.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Labels are not deduplicated.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("double")
    )
    labelled = sample_by_hash(
        doc_features.select("doc_id", *FEATURES).join(valid_labels, "doc_id"),
        2 * max_rows,
        "doc_id",
    )
    sample = labelled.orderBy(xxhash64("doc_id"), "quality").limit(max_rows).toArrow()
    feature_matrix = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_additive_model(feature_matrix, sample["quality"].to_numpy(), settings)


def score_quality(doc_features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's `doc_id`, `score` (the probability of label 1) and `predicted` (1 if `score` >= 0.5)."""

    def predict_probability(*features: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(
                np.column_stack([feature.to_numpy() for feature in features])
            )
        )

    scored = doc_features.select(
        "doc_id", arrow_udf(predict_probability, "double")(*FEATURES).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _compute_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = dictionary_encode_tokens(pc.split_pattern(texts, "\n"))
    char_codes, offsets = code_points(words.vocabulary)
    lengths = np.diff(offsets)
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    n_word_chars = words.total(lengths)
    n_chars = pc.utf8_length(texts).to_numpy()

    def count_chars_in(*categories: str) -> np.ndarray:
        return reduce_lists(in_categories(char_codes, *categories), offsets)

    is_consecutive_repeat = np.diff(words.codes, prepend=-1) == 0
    is_consecutive_repeat[words.offsets[:-1][n_words > 0]] = False
    n_distinct, top_word_counts = _distinct_and_mode_counts(words.codes, words.offsets)
    trigrams, trigram_offsets = hash_shingles(words, 3)
    n_trigrams = np.diff(trigram_offsets)
    return {
        "n_words": n_words,
        "mean_word_length": _safe_divide(n_word_chars, n_words),
        "longest_word": reduce_lists(lengths[words.codes], words.offsets, np.maximum),
        "upper_case_share": _safe_divide(
            words.total(count_chars_in("Lu")), n_word_chars
        ),
        "digit_share": _safe_divide(words.total(count_chars_in("N")), n_word_chars),
        "symbol_share": _safe_divide(
            words.total(count_chars_in("P", "S", "C")), n_word_chars
        ),
        "white_space_share": _safe_divide(n_chars - n_word_chars, n_chars),
        "short_word_share": _safe_divide(
            words.total(lengths <= _SHORT_WORD_LENGTH), n_words
        ),
        "letterless_word_share": _safe_divide(
            words.total(count_chars_in("L") == 0), n_words
        ),
        "sentence_end_share": _safe_divide(
            words.total(np.isin(char_codes[offsets[1:] - 1], _SENTENCE_ENDS)), n_words
        ),
        "distinct_word_share": _safe_divide(n_distinct, n_words),
        "top_word_share": _safe_divide(top_word_counts, n_words),
        "stutter_share": _safe_divide(
            reduce_lists(is_consecutive_repeat, words.offsets), n_words
        ),
        "repeated_trigram_share": _safe_divide(
            n_trigrams - _distinct_and_mode_counts(trigrams, trigram_offsets)[0],
            n_trigrams,
        ),
        "words_per_line": _safe_divide(n_words, n_lines),
        "repeated_line_share": _safe_divide(
            n_lines - _distinct_and_mode_counts(lines.codes, lines.offsets)[0], n_lines
        ),
    }


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _distinct_and_mode_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's distinct count and the frequency of its mode, comparing values by their low 32 bits."""
    runs = run_offsets(np.sort(owners(offsets) << 32 | values.astype(np.uint32)))
    runs_by_list = np.searchsorted(runs, offsets)
    return np.diff(runs_by_list), reduce_lists(np.diff(runs), runs_by_list, np.maximum)
