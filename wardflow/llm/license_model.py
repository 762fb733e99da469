"""Train the licence paragraph classifier: a sparse multinomial logistic regression on unigrams and bigrams.

Labelled notices are scarce, so they are augmented by dropping n-grams and mixing in background text. The `unknown`
class is trained on that background text and on notices with their distinctive n-grams removed. A quarter of the
examples is held out to calibrate the probabilities with temperature scaling and an offset for `unknown`.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise, product

import numpy as np

from wardflow.llm.license_notices import COPYRIGHT_LINES, NON_LICENSE_SENTENCES

UNKNOWN = "unknown"

_EXAMPLES_PER_FAMILY = 160
_DROPOUT_RATE = 0.15
_N_STEPS = 200
_STEP_SIZE = 4.0
_L1_PENALTY = 2e-5


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier. `weights` maps n-grams to per-class coefficients, omitting all-zero entries.

    A template splits a notice's bigrams into up to two parts: boilerplate shared by most families, and the rest.
    """

    classes: tuple[str, ...]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[list[str]]]]


def extract_unigrams_and_bigrams(paragraph: str) -> tuple[list[str], list[str]]:
    """Return the distinct unigrams and bigrams of the paragraph's lowercased alphanumeric tokens."""
    words = re.findall(r"[^\W_]+", paragraph.lower().replace("licenc", "licens"))
    return sorted(set(words)), sorted(
        {f"{first} {second}" for first, second in pairwise(words)}
    )


def fit_license_model(
    notices: Mapping[str, Sequence[str]], background_texts: Sequence[str], seed: int = 0
) -> LicenseModel:
    """Fit a classifier on `notices`, using the `background_texts` that contain no complete notice as negatives."""
    classes = (UNKNOWN, *notices)
    rng = np.random.default_rng(seed)
    notice_texts = [notice for texts in notices.values() for notice in texts]
    ngrams = sorted(
        {
            ngram
            for text in (*notice_texts, *NON_LICENSE_SENTENCES)
            for part in extract_unigrams_and_bigrams(text)
            for ngram in part
        }
    )

    notice_features, background = _ngram_presence_matrix(
        notice_texts, ngrams
    ), _ngram_presence_matrix(background_texts, ngrams)
    background = background[
        (background @ notice_features.T < notice_features.sum(axis=1)).all(axis=1)
    ]
    family_features = [
        _ngram_presence_matrix(texts, ngrams) for texts in notices.values()
    ]
    is_common = np.sum(
        [matrix.any(axis=0) for matrix in family_features], axis=0
    ) > max(len(notices) / 2, 1)
    common_ngrams = set(compress(ngrams, is_common))
    templates = {
        family: [_build_template(notice, common_ngrams) for notice in texts]
        for family, texts in notices.items()
    }
    hard_negatives = np.tile(
        _ngram_presence_matrix(NON_LICENSE_SENTENCES, ngrams), (8, 1)
    )
    examples = [np.vstack([background, hard_negatives, notice_features * is_common])]
    examples += [
        _augment_notices(
            matrix, background, _ngram_presence_matrix(COPYRIGHT_LINES, ngrams), rng
        )
        for matrix in family_features
    ]

    features = np.vstack(examples)
    labels = np.repeat(np.arange(len(classes)), [len(part) for part in examples])
    is_holdout = rng.random(len(features)) < 0.25
    weights, intercepts = _fit_softmax(
        features[~is_holdout],
        np.eye(len(classes), dtype=np.float32)[labels[~is_holdout]],
    )
    logit_scale, offset = _calibrate(
        features[is_holdout] @ weights + intercepts, labels[is_holdout]
    )
    intercepts = logit_scale * intercepts + offset * (np.arange(len(classes)) == 0)
    # Put frequent n-grams first, because Spark map lookups are linear scans.
    active_indices = [
        index
        for index in np.argsort(-background.sum(axis=0), kind="stable")
        if weights[index].any()
    ]
    scaled_weights = (logit_scale * weights.astype(float)).round(4)
    return LicenseModel(
        classes,
        intercepts.tolist(),
        {ngrams[index]: scaled_weights[index].tolist() for index in active_indices},
        templates,
    )


def _build_template(notice: str, common_ngrams: set[str]) -> list[list[str]]:
    unigrams, bigrams = extract_unigrams_and_bigrams(notice)
    ngrams = set(bigrams or unigrams)
    return [
        sorted(part)
        for part in (ngrams & common_ngrams, ngrams - common_ngrams)
        if part
    ]


def _ngram_presence_matrix(paragraphs: Sequence[str], ngrams: list[str]) -> np.ndarray:
    columns = {ngram: column for column, ngram in enumerate(ngrams)}
    matrix = np.zeros((len(paragraphs), len(ngrams)), np.float32)
    for row, paragraph in zip(matrix, paragraphs):
        row[
            [
                columns[ngram]
                for part in extract_unigrams_and_bigrams(paragraph)
                for ngram in part
                if ngram in columns
            ]
        ] = 1
    return matrix


def _augment_notices(
    notices: np.ndarray,
    background: np.ndarray,
    copyright_lines: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    augmented = np.resize(
        notices, (max(_EXAMPLES_PER_FAMILY, len(notices)), notices.shape[1])
    )
    augmented *= rng.random(augmented.shape) > _DROPOUT_RATE
    for context in (background, copyright_lines):
        indices = (
            np.flatnonzero(rng.random(len(augmented)) < 0.3) if len(context) else []
        )
        augmented[indices] = np.maximum(
            augmented[indices], rng.choice(context, len(indices))
        )
    return augmented


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _fit_softmax(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by accelerated proximal gradient descent. The L1 penalty zeroes the weights of uninformative n-grams."""
    features = np.column_stack([features, np.ones(len(features), np.float32)])
    weights = lookahead = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    for step in range(_N_STEPS):
        updated = lookahead - _STEP_SIZE / len(features) * (
            features.T @ (np.exp(_log_softmax(features @ lookahead)) - targets)
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - _STEP_SIZE * _L1_PENALTY, 0
        )
        weights, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - weights
        )
    return weights[:-1], weights[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and `unknown` class offset that maximise the holdout log-likelihood."""
    is_unknown = np.arange(logits.shape[1]) == 0

    def log_likelihood(params: tuple[float, float]) -> float:
        return _log_softmax(params[0] * logits + params[1] * is_unknown)[
            np.arange(len(labels)), labels
        ].sum()

    return max(
        product(np.geomspace(0.5, 2, 9), np.linspace(-3, 3, 13)), key=log_likelihood
    )
