"""Language identification with unigram models over subword pieces, marginalized over all segmentations.

Each language has its own piece probabilities over a shared, fixed vocabulary, trained by expectation-maximization
(EM). Pieces never cross word boundaries, so a text's likelihood is the product of its word likelihoods, and the
forward algorithm runs once per distinct word.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.llm.columns import unit_hash, with_struct_fields
from locusmill.llm.segmentation import PieceTrie
from locusmill.llm.spans import Spans, byte_class
from locusmill.llm.workers import (
    BroadcastModel,
    WordCache,
    map_texts,
    iter_text_slices,
    sanitize_text,
)
from locusmill.runtime.arrow import map_batches, to_vector
from locusmill.runtime.scratch import materialize
from locusmill.runtime.sizing import (
    collect_with_limit,
    get_default_parallelism,
    create_literal_df,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"
WORD_BYTES = byte_class(string.ascii_letters)
# Scripts without spaces produce very long runs of letters, which are split into words of this many bytes.
MAX_WORD_LENGTH = 240
# Bounds the size of the broadcast model, which is a piece-by-language matrix.
MAX_LANGUAGES = 1000
# Maximum cells (lattice nodes times languages) held in memory by one run of the forward algorithm.
FORWARD_CELLS = 1 << 21
# Interpolation weight of the background distribution over all languages, so that no piece has zero probability.
SMOOTHING = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``log_probabilities`` has one row per piece in ``trie`` and one column per entry in the sorted ``languages``.
    An extra final column holds a uniform distribution that represents any language not seen in training.
    """

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray
    cache: WordCache = field(default_factory=WordCache)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and the same columns as ``log_probabilities``."""
        words = _split_words(texts)
        distinct, inverse = words.distinct()
        scores = np.frombuffer(b"".join(self.cache.get(distinct, self._score))).reshape(
            -1, len(self.languages) + 1
        )
        text_indices = words.owners()
        return np.column_stack(
            [
                np.bincount(text_indices, column[inverse], len(texts))
                for column in scores.T
            ]
        )

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = to_vector(pc.match_substring_regex(texts, LETTER))
            log_likelihoods = self.log_likelihoods(texts)[has_letter]
            predictions[has_letter] = np.array(self.languages, object)[
                log_likelihoods[:, :-1].argmax(axis=1)
            ]
            posterior = np.exp(
                log_likelihoods[:, :-1].max(axis=1)
                - np.logaddexp.reduce(log_likelihoods, axis=1)
            )
            scores[has_letter] = posterior.clip(np.finfo(float).tiny, 1)
        return {"lang_pred": predictions, "score": scores}

    def _score(self, words: list[bytes]) -> list[bytes]:
        if (
            len(words) > 1
            and (sum(map(len, words)) + 2 * len(words)) * len(self.languages)
            > FORWARD_CELLS
        ):
            return self._score(words[: len(words) // 2]) + self._score(
                words[len(words) // 2 :]
            )
        scores = self.trie.lattice(_add_space_prefix(words)).log_likelihoods(
            self.log_probabilities
        )
        return scores.view(f"V{scores[0].nbytes}").ravel().tolist()


def train_language_model(
    labelled: DataFrame,
    pieces: Iterable[str],
    documents_per_language: int = 4000,
    iterations: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train per-language probabilities for ``pieces``, in which a space marks the start of a word.

    Languages with more than ``documents_per_language`` rows are hash-sampled down to about that many full texts.
    Words are counted once; each EM iteration then sums the expected piece counts over the distinct words.
    Rows with a null language or no words are ignored. If no rows remain, the model has no languages.
    """
    spark = labelled.sparkSession
    trie = PieceTrie(piece.encode() for piece in pieces)
    examples = labelled.select(
        F.col(lang).cast("string").alias("lang"),
        unit_hash(doc_id, text).alias("draw"),
        sanitize_text(text).alias("text"),
    )
    doc_counts = sorted(
        collect_with_limit(
            examples.groupBy("lang").count().dropna(), MAX_LANGUAGES, "languages"
        )
    )
    fractions = [
        (name, index, documents_per_language / n_docs)
        for index, (name, n_docs) in enumerate(doc_counts)
    ]
    fraction_lookup = F.broadcast(
        create_literal_df(spark, fractions, "lang string, language int, share double")
    )
    sample = (
        examples.join(fraction_lookup, "lang")
        .where("draw < share")
        .select("language", "text")
    )
    partial_counts = map_batches(
        sample, _count_words, "language int, word binary, n long"
    )
    word_counts = materialize(
        partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    )

    counts = np.ones((len(trie.pieces), len(doc_counts)))
    for _ in range(iterations):
        counts = _expected_counts(
            word_counts, trie, _smoothed_log_probabilities(counts)
        )
    trained_indices = np.flatnonzero(counts.any(axis=0))
    log_probs = np.column_stack(
        [
            _smoothed_log_probabilities(counts[:, trained_indices]),
            np.full(len(counts), -np.log(len(counts))),
        ]
    )
    return LanguageModel(
        trie, [doc_counts[index].lang for index in trained_indices], log_probs
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    The prior is uniform over the trained languages plus an unknown-language class, so text in an unseen script
    scores near 0. Ties go to the language whose name sorts first.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Predictions depend only on the row's untruncated text and need no shuffle, so other columns may be null and
    duplicate rows get identical results. Empty input produces empty output, and result columns overwrite input
    columns with the same name.
    """
    broadcast = BroadcastModel(documents.sparkSession, model)
    prediction = map_texts(
        lambda texts: broadcast.get().predict(texts),
        "lang_pred string, score double",
        sanitize_text(text),
    )
    return with_struct_fields(documents, prediction)


def _split_words(texts: pa.Array) -> Spans:
    """Split texts into lowercase words, dropping ASCII digits and punctuation.

    Case, digits and punctuation carry little language signal and would let markup dominate the score.
    """
    return Spans.of_runs(pc.utf8_lower(texts), WORD_BYTES).cut(MAX_WORD_LENGTH)


def _add_space_prefix(words: Iterable[bytes]) -> list[bytes]:
    return [b" " + word for word in words]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            words = _split_words(batch["text"][row_slice])
            pairs = pa.table(
                {
                    "language": batch["language"][row_slice].take(words.owners()),
                    "word": words.values(),
                }
            )
            word_counts = pairs.group_by(
                ["language", "word"], use_threads=False
            ).aggregate([([], "count_all")])
            for chunk in word_counts.to_batches():
                yield {
                    "language": chunk["language"],
                    "word": chunk["word"],
                    "n": chunk["count_all"],
                }


def _expected_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one E-step, collecting at most one row per (piece, language) pair to the driver."""
    broadcast = BroadcastModel(
        word_counts.sparkSession, (trie, np.ascontiguousarray(log_probabilities.T))
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        vocabulary, log_probs = broadcast.get()
        totals = np.zeros_like(log_probs)
        for batch in batches:
            languages, words, frequencies = (
                to_vector(batch[name]) for name in ("language", "word", "n")
            )
            for language in np.unique(languages):
                lattice = vocabulary.lattice(
                    _add_space_prefix(words[languages == language])
                )
                totals[language] += lattice.expected_counts(
                    log_probs[language], frequencies[languages == language]
                )
        nonzero = totals.nonzero()
        yield {"language": nonzero[0], "piece": nonzero[1], "n": totals[nonzero]}

    partial_counts = map_batches(
        word_counts.repartition(get_default_parallelism(word_counts)),
        run_e_step,
        "language int, piece int, n double",
    )
    aggregated = (
        partial_counts.groupBy("piece", "language").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros_like(log_probabilities)
    counts[to_vector(aggregated["piece"]), to_vector(aggregated["language"])] = (
        to_vector(aggregated["n"])
    )
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    unsmoothed = counts / np.maximum(counts.sum(axis=0), 1)
    background = (unsmoothed.sum(axis=1, keepdims=True) + 1 / len(counts)) / (
        unsmoothed.sum() + 1
    )
    return np.ascontiguousarray(
        np.log((1 - SMOOTHING) * unsmoothed + SMOOTHING * background)
    )
