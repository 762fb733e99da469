import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, generate_text
from tests.support import rows_of
from wardflow.llm.language_id import (
    identify_languages,
    keep_known_languages,
    train_language_filters,
)


@pytest.fixture
def labelled(documents, draw):
    rows = [
        {"text": generate_text(draw, 200, lang), "lang": lang}
        for lang in [*SYLLABLES, "xa"] * 5
    ]
    return documents(
        [*rows, {"text": "αβγ δεζ"}, {"lang": "xa"}, {"text": "123", "lang": "digits"}]
    )


def test_language_id_handles_unseen_and_edge_case_texts(documents, labelled, draw):
    filters = train_language_filters(labelled)
    known_cases = [
        (generate_text(draw, n_words, lang), lang)
        for lang in SYLLABLES
        for n_words in (3, 50)
    ]
    known_cases += [
        (generate_text(draw, 20, "xb").upper() + "!!", "xb"),
        (f"{generate_text(draw, 9)} {generate_text(draw, 400_000, 'xc')}", "xc"),
    ]
    edge_cases = [None, "", " \n", "12 + 3 😀", "\N{COMBINING ACUTE ACCENT}", "αβγ δεζ"]
    docs = documents([text for text, _ in known_cases] + edge_cases)

    predictions = sorted(identify_languages(docs, filters).collect())
    assert [
        (row.lang_pred, 0.9 < row.score <= 1) for row in predictions[: len(known_cases)]
    ] == [(lang, True) for _, lang in known_cases]
    assert [row[1:] for row in predictions[len(known_cases) :]] == [("und", 0)] * 5 + [
        ("xa", 0)
    ]
    assert (
        rows_of(keep_known_languages(docs.union(docs), filters))
        == rows_of(docs)[: len(known_cases)] * 2
    )


def test_high_false_positive_rate_does_not_inflate_scores(labelled, draw):
    filters = train_language_filters(labelled, n_slots=1024)
    unknown_lang_text = " ".join(
        "".join(draw.choices("αβγδεζηθικλμνξοπρστυφχψω", k=30)) for _ in range(2_000)
    )
    predictions = filters.predict(
        pa.array([unknown_lang_text, generate_text(draw, 300)])
    ).to_pylist()
    assert filters.false_positive_rates.max() > 0.3
    assert predictions[0]["score"] < 0.1 and predictions[1]["lang_pred"] == "xa"


def test_bitmasks_support_more_than_eight_languages(documents, draw):
    alphabets = {
        f"l{n:02d}": [chr(0x4E00 + 10 * n + letter) for letter in range(10)]
        for n in range(19)
    }
    rows = [
        {"text": "".join(draw.choices(letters, k=500)), "lang": lang}
        for lang, letters in alphabets.items()
    ]
    filters = train_language_filters(documents(rows), n_slots=2**16)
    predictions = filters.predict(
        pa.array(
            ["".join(draw.choices(letters, k=20)) for letters in alphabets.values()]
        )
    )
    assert filters.masks.shape == (3, 2**16) and filters.masks.dtype == np.uint8
    assert predictions.field("lang_pred").to_pylist() == list(alphabets)


def test_without_labels_predicts_undetermined_and_drops_only_rows_without_letters(
    documents,
):
    docs = documents(["some words", "123", None])
    filters = train_language_filters(docs)
    assert {row[1:] for row in identify_languages(docs, filters).collect()} == {
        ("und", 0)
    }
    assert [row.doc_id for row in keep_known_languages(docs, filters).collect()] == [0]
