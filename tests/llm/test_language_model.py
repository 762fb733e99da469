import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text
from tests.support import rows_of
from wardflow.llm.language_model import score_documents, train_language_model
from wardflow.llm.lattice import Lattice, PieceModel, PieceTrie
from wardflow.llm.queries import SCORING_VOCABULARY
from wardflow.llm.tokenization import resolve_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return PieceModel.from_sentencepiece(resolve_tokenizer_path(SCORING_VOCABULARY))


def segmentations(word, piece_ids):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in piece_ids:
            yield from (
                [piece_ids[word[:size]], *rest]
                for rest in segmentations(word[size:], piece_ids)
            )


def test_forward_backward_matches_brute_force_enumeration(vocabulary):
    words = ["a", "the", "nothing", "Größe", "жило", "😀x", "\0"]
    counts = np.arange(1, 8)
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    log_likelihoods = []
    expected_counts = np.zeros(len(vocabulary.log_probs))
    for word, count in zip(words, counts):
        paths = list(segmentations(f" {word}".encode(), piece_ids))
        weights = np.exp([vocabulary.log_probs[path].sum() for path in paths])
        log_likelihoods.append(math.log(weights.sum()))
        for path, weight in zip(paths, weights):
            np.add.at(expected_counts, path, count * weight / weights.sum())

    lattice = Lattice(pa.array(words), PieceTrie.of(vocabulary.pieces))
    assert np.exp(vocabulary.log_probs).sum() == pytest.approx(1)
    assert lattice.log_likelihoods(vocabulary.log_probs) == pytest.approx(
        log_likelihoods
    )
    assert np.allclose(
        lattice.expected_counts(vocabulary.log_probs, counts), expected_counts
    )


@pytest.mark.parametrize("broadcast_words", [3, 1_000])
def test_scores_match_reference_regardless_of_broadcast_size(
    documents, draw, vocabulary, broadcast_words
):
    train_texts = [
        generate_text(draw, 80),
        "KA\vka\N{NO-BREAK SPACE}ti É é",
        "x" * 200,
        None,
        "",
    ]
    texts = [
        *train_texts,
        generate_text(draw, 30),
        generate_text(draw, 30, "xb"),
        "y" * 70_000,
    ]
    model = train_language_model(documents(train_texts), vocabulary)
    docs = documents([*texts, {"doc_id": 0, "text": texts[0]}])
    scored_rows = rows_of(score_documents(docs, model, broadcast_words))

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    trie = PieceTrie.of(vocabulary.pieces)
    assert (model.n_tokens, model.n_types, len(scored_rows)) == (
        counts.total(),
        len(counts),
        len(texts) + 1,
    )
    for row in scored_rows:
        *words, _ = tokens = tokenize(texts[row["doc_id"]])
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        word_log_probs = Lattice(pa.array(words, pa.binary()), trie).log_likelihoods(
            model.pieces.log_probs
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(base_score)
        assert row["score"] == pytest.approx(
            (word_log_probs.sum() + model.pieces.log_probs[-1]) / math.log(10)
        )


def test_training_increases_likelihood_of_held_out_in_domain_text(
    documents, draw, vocabulary
):
    held_out_docs = documents(
        [generate_text(draw, 200), generate_text(draw, 200, "xb")]
    )
    untrained = train_language_model(documents([]), vocabulary)
    trained = train_language_model(documents([generate_text(draw, 5_000)]), vocabulary)
    before, after = (
        sorted(score_documents(held_out_docs, model).collect())
        for model in (untrained, trained)
    )

    assert (
        np.allclose(untrained.pieces.log_probs, vocabulary.log_probs)
        and before[0].base_score == 0
    )
    assert (
        after[0].score > before[0].score and after[0].perplexity < after[1].perplexity
    )
