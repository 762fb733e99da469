"""Subword segmentation lattices and the forward-backward algorithm over them (Kudo, 2018)."""

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from wardflow.llm.arrays import owners, run_offsets, unpack_binary

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE, _BARRIER = ord(" "), 256
_N_SYMBOLS = _BARRIER + 1


@dataclass(frozen=True)
class PieceModel:
    """Natural log-probabilities of `pieces`, followed by that of the end-of-text token.

    Pieces are byte strings; a leading space marks a word start. Every byte is a piece, so any word can be segmented.
    """

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the vocabulary and scores from a SentencePiece model file.

        A unigram model's scores are log-probabilities. A BPE model's scores are merge ranks, which are converted
        to probabilities using Zipf's law. Fallback bytes and the end-of-text token get the lowest piece score.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            index
            for index in range(len(model))
            if not any(is_special(index) for is_special in special_checks)
        ]
        scores = np.array([model.get_score(index) for index in normal_ids], np.float64)
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.minimum(-scores, len(model)))
        piece_scores = {
            model.id_to_piece(index).replace(_WORD_START, " ").encode(): score
            for index, score in zip(normal_ids, scores)
        }
        piece_scores = {
            bytes([byte]): scores.min() for byte in range(256)
        } | piece_scores
        return cls(tuple(piece_scores), np.empty(0)).with_counts(
            np.exp([*piece_scores.values(), scores.min()])
        )

    def with_counts(self, counts: np.ndarray) -> Self:
        """Return a copy of the model with probabilities proportional to `counts`."""
        return replace(self, log_probs=np.log(counts / counts.sum()))


class PieceTrie(NamedTuple):
    """An array-backed trie of subword pieces.

    Transition `moves[i]`, encoded as `state * 257 + byte`, leads to state `i + 1`. `spelled[i]` is the ID of the
    piece that ends at that state, or -1 if there is none.
    """

    moves: np.ndarray
    spelled: np.ndarray

    @classmethod
    def of(cls, pieces: tuple[bytes, ...]) -> Self:
        """Build the trie. States are numbered breadth-first, which keeps the transitions sorted."""
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(1, len(piece) + 1)}
        )
        prefixes.sort(key=len)
        states = {prefix: state for state, prefix in enumerate([b"", *prefixes])}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        transitions = [
            states[prefix[:-1]] * _N_SYMBOLS + prefix[-1] for prefix in prefixes
        ]
        return cls(
            np.array(transitions, np.int32),
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes], np.int32),
        )


class Lattice:
    """A segmentation lattice for a batch of words, where each piece match is an edge between two byte positions.

    Each pass is vectorised across all words, so it takes one step per byte of the longest word.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = unpack_binary(words)
        space_prefixed = np.insert(data.astype(np.int32), offsets[:-1], _SPACE)
        symbols = np.insert(
            space_prefixed, offsets[1:] + np.arange(1, len(offsets)), _BARRIER
        )
        self._offsets = offsets + 2 * np.arange(len(offsets))
        self._word = owners(self._offsets)
        self._depth = np.arange(len(symbols)) - self._offsets[self._word]

        edges = []
        starts = np.arange(len(symbols), dtype=np.int32)
        ends = starts
        states = np.zeros(len(symbols), np.int32)
        while len(starts) or not edges:
            transition_keys = states * _N_SYMBOLS + symbols[ends]
            indices = (
                np.searchsorted(trie.moves, transition_keys)
                .clip(max=len(trie.moves) - 1)
                .astype(np.int32)
            )
            is_match = trie.moves[indices] == transition_keys
            starts = starts[is_match]
            ends = ends[is_match] + 1
            states = indices[is_match] + 1
            piece_ids = trie.spelled[states - 1]
            edges.append(np.stack([starts, ends, piece_ids])[:, piece_ids >= 0])
        self._starts, self._ends, self._pieces = np.concatenate(edges, axis=1)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word, marginalised over all its segmentations."""
        return self._forward(log_probs)[self._offsets[1:] - 1]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by probability and words by `word_counts`."""
        word_ends = self._offsets[1:] - 1
        edge_word_ids = self._word[self._starts]
        forward = self._forward(log_probs)
        distance_to_end = word_ends[self._word] - np.arange(len(self._word))
        backward = _log_sum_paths(
            self._ends, self._starts, log_probs[self._pieces], distance_to_end
        )
        log_posteriors = (
            forward[self._starts]
            + log_probs[self._pieces]
            + backward[self._ends]
            - forward[word_ends][edge_word_ids]
        )
        return np.bincount(
            self._pieces,
            np.exp(log_posteriors) * word_counts[edge_word_ids],
            len(log_probs),
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return _log_sum_paths(
            self._starts, self._ends, log_probs[self._pieces], self._depth
        )


def _log_sum_paths(
    sources: np.ndarray, targets: np.ndarray, weights: np.ndarray, distance: np.ndarray
) -> np.ndarray:
    """Return the log-sum-exp of all path weights to each position from its word's origin, where `distance` is 0."""
    steps = distance[sources].astype(np.min_scalar_type(distance.max(initial=0)))
    order = np.argsort(steps, kind="stable")
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    totals = np.where(distance == 0, 0.0, -np.inf)
    for start, end in pairwise(run_offsets(steps[order]).tolist()):
        # Edges within a step differ in word or in length, so their targets are unique.
        step_targets = targets[start:end]
        totals[step_targets] = np.logaddexp(
            totals[step_targets], totals[sources[start:end]] + weights[start:end]
        )
    return totals
