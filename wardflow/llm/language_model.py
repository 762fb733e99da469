"""Score documents with a unigram subword language model, marginalising over all segmentations.

The subword pieces and their initial scores come from a fixed, pretrained vocabulary. Training adapts the scores
to the corpus by expectation-maximisation (EM) over its word counts. Pieces never cross word boundaries, so a
document's log-probability is the sum of the log-probabilities of its words and the end-of-text token.

A word-level model with add-one smoothing provides a baseline score. Its counts grow with the corpus and stay
distributed. The most frequent words are broadcast, which also keeps hot keys out of the join for the remaining words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from wardflow.llm.arrays import (
    lengths_to_offsets,
    index_in,
    slice_bounds,
    slice_batches,
    combine_chunks,
)
from wardflow.llm.frames import (
    Workspace,
    broadcast_model,
    select_id_and_text,
    sanitized_text,
)
from wardflow.llm.lattice import Lattice, PieceModel, PieceTrie
from wardflow.llm.words import split_words
from wardflow.operators.joins import join_dimension
from wardflow.session import checkpointed

# At most 16 MiB of words are broadcast.
BROADCAST_WORDS = 2**18
_BROADCAST_WORD_BYTES = 64

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_LATTICE_BYTES = 128 * 1024
_COUNT_BUFFER_ROWS = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """A subword model and its training token counts (`word`, `n`), with `n_tokens` total and `n_types` distinct."""

    pieces: PieceModel
    word_counts: DataFrame
    n_tokens: int
    n_types: int


def train_language_model(
    docs: DataFrame,
    vocabulary: PieceModel,
    *,
    n_iterations: int = 2,
    prior_pieces: float = 10_000,
) -> LanguageModel:
    """Count the tokens in all rows, including duplicates, and fit the vocabulary's scores to those counts.

    Tokens are the ASCII-lowercased words plus one end-of-text token per text. The vocabulary's scores act as a
    prior worth `prior_pieces` pseudo-counts, so they are unchanged if there are no training rows or iterations.
    """
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        _count_tokens, "word string, n long"
    )
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.table(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
        n_tokens, n_types, n_texts = counts.select(
            zeroifnull(F.sum("n")),
            count("*"),
            zeroifnull(F.sum(when(col("word") == _END_TOKEN, col("n")))),
        ).first()
        model, prior = vocabulary, prior_pieces * np.exp(vocabulary.log_probs)
        prior[-1] += n_texts
        trie = PieceTrie.of(vocabulary.pieces)
        for _ in range(n_iterations):
            model = model.with_counts(
                prior
                + _expected_piece_counts(
                    counts.filter(col("word") != _END_TOKEN), trie, model
                )
            )
        return LanguageModel(model, checkpointed(counts), n_tokens, n_types)


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score`, `score` and `perplexity` per row.

    Both scores are log10 probabilities of the full text, and the per-token perplexity is derived from `score`.
    A null or empty text contains only the end-of-text token.
    """
    # At most 16 * `broadcast_words` words can meet this threshold, which bounds the input to the top-k.
    is_common = col("n") >= model.n_tokens / (16 * broadcast_words)
    is_end_token = col("word") == _END_TOKEN
    is_short = octet_length("word") <= _BROADCAST_WORD_BYTES
    candidates = model.word_counts.filter(is_end_token | (is_common & is_short))
    frequent_words = (
        candidates.orderBy(~is_end_token, desc("n"), "word")
        .limit(broadcast_words)
        .toArrow()
    )
    broadcast_scorer = broadcast_model(
        docs.sparkSession, _Scorer(model.pieces, frequent_words)
    )
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<string>"
    partial_scores = select_id_and_text(docs).mapInArrow(
        lambda batches: map(broadcast_scorer.value.score, slice_batches(batches)),
        schema,
    )

    with Workspace(docs.sparkSession) as workspace:
        partial_scores = workspace.table(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_counts = join_dimension(
            partial_scores.select("row", explode("rare").alias("word")),
            model.word_counts,
            ["word"],
            "inner",
        )
        rare_totals = rare_counts.groupBy("row").agg(
            count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
        )
        log_total = math.log10(model.n_tokens + model.n_types + 1)
        scores = partial_scores.join(rare_totals, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
            (
                col("log_counts") + zeroifnull("log_rare") - col("n_tokens") * log_total
            ).alias("base_score"),
            "score",
            F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
        )
        return checkpointed(scores)


class _Scorer:
    """Computes each text's full `score` and a partial baseline from frequent words, listing other words in `rare`."""

    def __init__(self, piece_model: PieceModel, frequent_words: pa.Table) -> None:
        self._trie = PieceTrie.of(piece_model.pieces)
        self._log_probs = piece_model.log_probs
        self._words = combine_chunks(frequent_words["word"])
        self._counts = np.append(frequent_words["n"].to_numpy(), 0)
        self._n_ends = self._counts[index_in(pa.array([_END_TOKEN]), self._words)[0]]
        self._likelihoods = np.full(len(self._counts), np.nan)

    def score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(pc.ascii_lower(batch["text"]))
        indices = index_in(words.vocabulary, self._words)
        counts = self._counts[indices]
        is_rare = (indices < 0)[words.codes]
        rare_words = words.vocabulary.take(words.codes[is_rare]).cast(pa.string())
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(words.offsets) + 1,
                "n_known": words.total(counts > 0) + (self._n_ends > 0),
                "log_counts": words.total(np.log10(counts + 1))
                + np.log10(self._n_ends + 1),
                "score": (
                    words.total(self._spell(words.vocabulary, indices))
                    + self._log_probs[-1]
                )
                / math.log(10),
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(is_rare)[words.offsets], rare_words
                ),
            }
        )

    def _spell(self, words: pa.Array, indices: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, caching the results for frequent words on the worker."""
        log_likelihoods = self._likelihoods[indices]
        cache_misses = np.flatnonzero(np.isnan(log_likelihoods))
        uncached_words = words.take(cache_misses)
        for start, end in slice_bounds(uncached_words, _LATTICE_BYTES):
            log_likelihoods[cache_misses[start:end]] = Lattice(
                uncached_words[start:end], self._trie
            ).log_likelihoods(self._log_probs)
        self._likelihoods[indices[indices >= 0]] = log_likelihoods[indices >= 0]
        return log_likelihoods


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns(["word", "n"]).to_batches()

    buffer = []
    for batch in slice_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        tokens = pa.concat_arrays(
            [words.vocabulary.cast(pa.string()), pa.array([_END_TOKEN])]
        )
        buffer.append(
            pa.table(
                {"word": tokens, "n": np.append(np.bincount(words.codes), len(batch))}
            )
        )
        if sum(map(len, buffer)) >= _COUNT_BUFFER_ROWS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _expected_piece_counts(
    word_counts: DataFrame, trie: PieceTrie, model: PieceModel
) -> np.ndarray:
    broadcast_params = broadcast_model(
        word_counts.sparkSession, (trie, model.log_probs)
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_trie, log_probs = broadcast_params.value
        piece_counts = np.zeros(len(log_probs))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            piece_counts += Lattice(batch["word"], piece_trie).expected_counts(
                log_probs, batch["n"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    totals = (
        word_counts.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(model.log_probs))
