"""Removal of benchmark passages from training text, so that a model is not tested on what it was trained on."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.llm.columns import unique_column_name
from locusmill.llm.hashing import NOT_FOUND
from locusmill.llm.spans import (
    Spans,
    byte_class,
    list_array,
    sorted_distinct,
    text_bytes,
)
from locusmill.llm.suffix_automaton import SuffixAutomaton
from locusmill.llm.workers import BroadcastModel, map_texts, sanitize_text
from locusmill.runtime.arrow import to_vector
from locusmill.runtime.scratch import materialize
from locusmill.runtime.sizing import SizeLimit, num_chunks

WORD_BYTES = byte_class(string.ascii_letters + string.digits)
# Bytes of benchmark text in one automaton. It is about 15 times as large when broadcast, and 100 while it is built.
AUTOMATON_TEXT_BYTES = SizeLimit("spark.locmusill.automatonTextBytes", 4 << 20)

SCAN_STATE_SCHEMA = "longest_match long, item_ids array<string>, spans array<struct<first_word: long, end_word: long>>"
SCAN_RESULT_SCHEMA = f"{SCAN_STATE_SCHEMA}, n_words long, n_hit long, cut_text string"


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Find and cut out every run of at least ``window`` words of a benchmark item, and every shorter item as a whole.

    A word is a run of letters, digits and characters beyond ASCII, with A-Z in lower case. Adds ``n_words``;
    ``longest_match``, in words; the ``spans`` of matched words and their total ``n_hit``; the sorted ``item_ids``
    that matched, as text; ``clean_text``, without the spans; and ``kept``, which is false if they cover more than
    ``max_coverage`` of the words.

    The corpus is streamed through a broadcast suffix automaton and never shuffled. A benchmark beyond
    ``AUTOMATON_TEXT_BYTES`` is divided, and each part takes one more pass, with the same result.

    A null or empty text has no words, stays as it is and is kept; texts of any length are read whole. Each row is
    judged by its text alone, so repeated rows get equal results. An item without words matches nothing, one without
    an id is cut out but not listed, and a repeated id is listed once. An empty corpus gives an empty table, an empty
    benchmark changes nothing, and result columns replace input columns of their names.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col(item_id).cast("string").alias("item_id"),
        sanitize_text(item_text).alias("text"),
    )
    name = unique_column_name(documents, "found")
    found = F.col(name)
    scanned = documents.withColumn(
        name,
        F.struct(F.lit(0), F.array(), F.array()).cast(f"struct<{SCAN_STATE_SCHEMA}>"),
    )
    for number, part in enumerate(_chunk_benchmark_items(items)):
        shared = BroadcastModel(documents.sparkSession, BenchmarkIndex(part, window))
        scanned = (materialize(scanned) if number else scanned).withColumn(
            name, _scan(shared, text, found)
        )

    results = {
        field: found[field]
        for field in ("n_words", "longest_match", "spans", "n_hit", "item_ids")
    }
    results["clean_text"] = F.coalesce(found["cut_text"], text)
    results["kept"] = found["n_hit"] <= max_coverage * found["n_words"]
    return scanned.withColumns(results).drop(name)


def _chunk_benchmark_items(items: DataFrame) -> Iterator[pa.Table]:
    """The distinct items, in parts that each fit one automaton."""
    distinct = items.distinct()
    (n_bytes,) = distinct.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    n_parts = num_chunks(n_bytes or 0, AUTOMATON_TEXT_BYTES.of(items))
    for part in range(n_parts):
        yield distinct.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part
        ).toArrow()


def _scan(shared: BroadcastModel, text: str, so_far: Column) -> Column:
    earlier = (so_far[field] for field in ("longest_match", "item_ids", "spans"))
    return map_texts(
        lambda *columns: shared.get().scan(*columns),
        SCAN_RESULT_SCHEMA,
        sanitize_text(text),
        *earlier,
    )


class BenchmarkIndex:
    """The automaton of some items, with their ids and the numbering of their words."""

    def __init__(self, items: pa.Table, window: int):
        words = _split_words(items["text"].combine_chunks())
        numbered = words.values().dictionary_encode()
        numbers = numbered.indices.to_pylist()
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = numbered.dictionary
        self._automaton = SuffixAutomaton(
            [numbers[start:end] for start, end in pairwise(words.bounds)], window
        )

    def scan(
        self,
        texts: pa.Array,
        longest: pa.Array,
        item_ids: pa.ListArray,
        spans: pa.ListArray,
    ) -> dict:
        """The columns of ``FINDINGS``: what these items match, added to what earlier items did."""
        words = _split_words(texts)
        owners = words.owners()
        numbers = to_vector(
            pc.index_in(words.values(), self._vocabulary).fill_null(NOT_FOUND)
        ).astype(np.int64)
        states, lengths = self._automaton.longest_matches(numbers, words.bounds)
        longest = to_vector(longest).copy()
        np.maximum.at(longest, owners, lengths)

        last_words, windows = self._automaton.occurrences(states, lengths)
        bases = np.repeat(words.bounds[:-1], to_vector(spans.value_lengths()))
        earlier_firsts, earlier_ends = (
            bases + to_vector(column) for column in spans.flatten().flatten()
        )
        firsts = np.concatenate(
            [earlier_firsts, last_words + 1 - self._automaton.window_lengths[windows]]
        )
        firsts, ends = _merge_ranges(
            firsts, np.concatenate([earlier_ends, last_words + 1]), owners
        )
        span_bounds, bases = (
            np.searchsorted(firsts, words.bounds),
            words.bounds[owners[firsts]],
        )
        united = pa.StructArray.from_arrays(
            [firsts - bases, ends - bases], ["first_word", "end_word"]
        )
        return {
            "longest_match": longest,
            "item_ids": self._matched_ids(
                owners[last_words], windows, item_ids.to_pylist()
            ),
            "spans": list_array(span_bounds, united),
            "n_words": words.counts(),
            "n_hit": np.bincount(owners[firsts], ends - firsts, len(texts)).astype(
                np.int64
            ),
            "cut_text": _remove_byte_ranges(
                texts, words.starts[firsts], words.ends[ends - 1], span_bounds
            ),
        }

    def _matched_ids(
        self, rows: np.ndarray, windows: np.ndarray, listed: list[list[str]]
    ) -> list[list[str]]:
        rows, windows = np.divmod(sorted_distinct(rows << 32 | windows), 1 << 32)
        bounds = np.searchsorted(rows, np.arange(len(listed) + 1))
        for row in np.flatnonzero(np.diff(bounds)):
            holders = self._automaton.holders(windows[bounds[row] : bounds[row + 1]])
            listed[row] = sorted(
                {*listed[row], *(self._item_ids[holder] for holder in holders)} - {None}
            )
        return listed


def _split_words(texts: pa.Array) -> Spans:
    return Spans.of_runs(pc.ascii_lower(texts), WORD_BYTES)


def _merge_ranges(
    firsts: np.ndarray, ends: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the ranges of words that overlap or touch within a text."""
    firsts, ends = np.sort(firsts), np.sort(ends)
    apart = np.ones(len(firsts) + 1, bool)
    apart[1:-1] = (firsts[1:] > ends[:-1]) | (owners[firsts[1:]] != owners[firsts[:-1]])
    return firsts[apart[:-1]], ends[apart[1:]]


def _remove_byte_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> list[str | None]:
    """Each text without its ranges of bytes. One that has none gives null, so that it need not travel back."""
    data, offsets = text_bytes(texts)
    cut: list[str | None] = [None] * len(texts)
    for row in np.flatnonzero(np.diff(bounds)):
        own = slice(bounds[row], bounds[row + 1])
        remaining = zip(
            [offsets[row], *ends[own]], [*starts[own], offsets[row + 1]], strict=True
        )
        cut[row] = b"".join(data[start:end] for start, end in remaining).decode()
    return cut
