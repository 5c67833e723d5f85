"""Exact SentencePiece token counts, computed with pre-token lookups instead of encoding every text.

A pre-token is a run of spaces plus the characters up to the next space. No piece spans two pre-tokens, so a text's
token count is the sum of their counts. Frequent pre-tokens are looked up in a broadcast hash table; each worker
encodes and caches the rest. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.llm.columns import text_or_empty, with_derived_columns
from locusmill.llm.hashing import NOT_FOUND, HashTable
from locusmill.llm.spans import PACKED_BYTES, Spans, lengths_to_offsets, text_bytes
from locusmill.llm.vocabularies import SPACE_MARKER, text_pieces
from locusmill.llm.workers import (
    BroadcastModel,
    WordCache,
    map_texts,
    iter_text_slices,
    sanitize_text,
)
from locusmill.runtime.arrow import map_batches

SPACE = ord(" ")
# Number of sampling tasks. Each reports the most frequent pre-tokens in its partition.
SAMPLE_TASKS = 8
# A string that any normalisation would change: extra spaces, a tab, a ligature, a capital and a combining accent.
NORMALISATION_PROBE = "  a \tﬁ  É "


def count_tokens(
    documents: DataFrame,
    model_file: str | Path,
    max_tokens: int = 4096,
    table_entries: int = 130_000,
    sample_size: int = 8000,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` (excluding BOS and EOS) and ``over_limit`` (``n_tokens > max_tokens``).

    The lookup table holds up to ``table_entries`` frequent pre-tokens from about ``sample_size`` sampled documents.
    Both settings affect only performance: counts are always exact, and long text is never truncated.

    Null or empty text has zero bytes and zero tokens. Counts depend only on the text, so other columns may be null
    and duplicate rows get identical results. Empty input returns an empty DataFrame. Output columns overwrite input
    columns with the same name.
    """
    top_pre_tokens = frequent_pre_tokens(
        documents.select(F.col(text_col).alias("text")), table_entries, sample_size
    )
    broadcast_counter = BroadcastModel(
        documents.sparkSession,
        TokenCounter(Path(model_file).read_bytes(), top_pre_tokens),
    )
    n_tokens = map_texts(
        lambda texts: {"n": broadcast_counter.get().count(texts)},
        "n long",
        sanitize_text(text_col),
    )["n"]
    n_bytes = F.octet_length(text_or_empty(text_col)).cast("long")
    return with_derived_columns(
        documents,
        n_tokens,
        lambda n: {"n_bytes": n_bytes, "n_tokens": n, "over_limit": n > max_tokens},
    )


def frequent_pre_tokens(texts: DataFrame, top_k: int, sample_size: int) -> list[bytes]:
    """Return up to ``top_k`` frequent short pre-tokens from a sample. Collects at most ``top_k`` rows per task."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                spans = _pre_tokens(batch["text"][rows])
                short_pre_tokens = spans.values(
                    np.flatnonzero(spans.ends - spans.starts <= PACKED_BYTES)
                )
                counts.update(short_pre_tokens.to_numpy(zero_copy_only=False).tolist())
                if len(counts) > 4 * top_k:
                    counts = Counter(dict(counts.most_common(2 * top_k)))
        top_counts = dict(counts.most_common(top_k))
        yield {"pre_token": list(top_counts), "n": list(top_counts.values())}

    sample = texts.sample(
        min(1.0, sample_size / max(1, texts.count())), seed=0
    ).repartition(SAMPLE_TASKS)
    partial_counts = map_batches(
        sample.select(sanitize_text("text").alias("text")),
        count_pre_tokens,
        "pre_token binary, n long",
    ).toArrow()
    totals = partial_counts.group_by("pre_token", use_threads=False).aggregate(
        [("n", "sum")]
    )
    return totals.sort_by([("n_sum", "descending")])["pre_token"][:top_k].to_pylist()


class TokenCounter:
    """Counts tokens with a precomputed lookup table, falling back to a per-worker cache.

    The SentencePiece model must not normalise text and must prepend a space (the dummy prefix).
    """

    def __init__(self, model: bytes, top_pre_tokens: Sequence[bytes]):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        expected = f" {NORMALISATION_PROBE}".replace(" ", SPACE_MARKER)
        if self._processor.normalize(NORMALISATION_PROBE) != expected:
            raise ValueError(
                "the model must not normalise text, and must start it with a space"
            )
        if any(" " in piece.lstrip(" ") for piece in text_pieces(model)):
            raise ValueError("no piece of the model may reach across words")

        data, offsets = text_bytes(pa.array(top_pre_tokens, pa.binary()))
        entries = Spans(data, offsets[:-1], offsets[1:], np.arange(len(offsets)))
        self._table = HashTable(entries.packed(), self._encoded_lengths(top_pre_tokens))
        self._cache = WordCache()

    def count(self, texts: pa.Array) -> np.ndarray:
        spans = _pre_tokens(texts)
        lengths = self._table.get(*spans.packed())
        misses = np.flatnonzero(lengths == NOT_FOUND)
        distinct, inverse_indices = spans.distinct(misses)
        cached = self._cache.get(
            distinct,
            lambda uncached: self._encoded_lengths(uncached).view("V4").tolist(),
        )
        lengths[misses] = np.frombuffer(b"".join(cached), np.int32)[inverse_indices]
        return np.diff(lengths_to_offsets(lengths)[spans.bounds])

    def _encoded_lengths(self, pre_tokens: Sequence[bytes]) -> np.ndarray:
        """Return the token count of each pre-token.

        The first space is stripped because SentencePiece adds it back. It does not do so for empty input, so the
        count is clamped to at least one token to cover a lone space.
        """
        encoded = self._processor.encode(
            [pre_token[1:].decode() for pre_token in pre_tokens], num_threads=1
        )
        return np.maximum(np.fromiter(map(len, encoded), np.int32, len(encoded)), 1)


def _pre_tokens(texts: pa.Array) -> Spans:
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
    )
    data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    return Spans.between(data, offsets, is_boundary, None)
