import numpy as np
import pytest

from tests.llm.corpus import generate_text
from tests.support import rows_of
from wardflow.llm.additive_model import BoostingSettings, fit_additive_model
from wardflow.llm.quality import (
    FEATURES,
    extract_text_features,
    score_quality,
    train_quality_model,
)

LABEL_SCHEMA = "doc_id long, quality int, n_words string"


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (6_000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    baseline_model, pairwise_model = (
        fit_additive_model(
            features[:4_000], labels[:4_000], BoostingSettings(n_pairs=n)
        )
        for n in (0, 1)
    )
    accuracies = [
        np.mean((model.probabilities(features[4_000:]) >= 0.5) == labels[4_000:])
        for model in (baseline_model, pairwise_model)
    ]
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.6 and accuracies[1] > 0.93


def test_text_features_match_hand_computed_values(documents):
    text_row, null_row, empty_row = rows_of(
        extract_text_features(
            documents(["Go go go 42!\nGo go go 42!\n\nÉlan", None, ""])
        )
    )
    assert [text_row[name] for name in FEATURES] == pytest.approx(
        [
            9,
            22 / 9,
            4,
            3 / 22,
            4 / 22,
            2 / 22,
            9 / 31,
            8 / 9,
            2 / 9,
            2 / 9,
            4 / 9,
            4 / 9,
            2 / 9,
            2 / 7,
            3,
            1 / 3,
        ]
    )
    assert {row[name] for row in (null_row, empty_row) for name in FEATURES} == {0}


def test_model_trained_on_capped_sample_classifies_held_out_documents(
    documents, frame, draw
):
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: " ".join(sorted(text.split()[:9] * 9)),
    ]
    texts = [generate_text(draw, draw.randint(30, 200)) for _ in range(300)]
    texts = [
        corruptions[n % 2](text) if n % 3 == 0 else text for n, text in enumerate(texts)
    ]
    labels = [{"doc_id": n, "quality": int(n % 3 > 0)} for n in range(200)]
    labels += [
        labels[0],
        {"doc_id": 250},
        {"doc_id": 251, "quality": 7},
        {"quality": 1},
        {"doc_id": 999, "quality": 0},
    ]
    features_df = extract_text_features(
        documents([*texts, None, "", " ", generate_text(draw, 500_000)])
    )

    model = train_quality_model(features_df, frame(labels, LABEL_SCHEMA), max_rows=120)
    scored_rows = sorted(score_quality(features_df, model).collect())
    assert [row.predicted for row in scored_rows[200:300]] == [
        int(n % 3 > 0) for n in range(200, 300)
    ]
    assert len(scored_rows) == 304 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([{"doc_id": 0, "quality": 0}], 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    documents, frame, labels, score
):
    features_df = extract_text_features(documents(["some words", None]))
    scored_df = score_quality(
        features_df, train_quality_model(features_df, frame(labels, LABEL_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score, score])
