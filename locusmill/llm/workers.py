"""Run vectorised functions on text columns with bounded memory, loading models once per Python worker."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from locusmill.llm.columns import text_or_empty
from locusmill.llm.spans import run_starts

# Target bytes of text per vectorised call. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 19
# Size limit of a worker's word cache, and Python's overhead per entry.
CACHE_BYTES = 32 << 20
CACHE_ENTRY_BYTES = 120


def sanitize_text(col_name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(col_name))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``SLICE_BYTES`` of text each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(run_starts(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_texts(
    func: Callable[..., dict[str, Any]], schema: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` to each slice of ``text`` and ``extra_cols``, returning its results as a struct column.

    Other columns never leave the JVM. The UDF is marked non-deterministic only to stop Spark from evaluating it
    a second time for a filter on its result.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def to_struct_array(results: dict[str, Any]) -> pa.Array:
        arrays = [pa.array(results[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def apply(*arrays):
        chunks = [
            to_struct_array(func(*(array[rows] for array in arrays)))
            for rows in iter_text_slices(arrays[0])
        ]
        return pa.concat_arrays(chunks) if chunks else pa.array([], pa.struct(fields))

    return F.arrow_udf(apply, return_type).asNondeterministic()(text, *extra_cols)


class BroadcastModel:
    """A model that is broadcast once, deserialised once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, model: Any):
        # Cloudpickle serialises the model's classes too, so executors do not need this package installed.
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(model)}
        )

    def get(self) -> Any:
        cache = self._broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache["packed"])
            del cache["packed"]
        return cache["model"]


class WordCache:
    """A per-worker cache of serialised results keyed by word. It is cleared whenever it exceeds its size limit."""

    def __init__(self, most_bytes: int = CACHE_BYTES):
        self._most_bytes = most_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def get(
        self, words: list[bytes], compute: Callable[[list[bytes]], list[bytes]]
    ) -> list[bytes]:
        """Return the result for each of the distinct ``words``, passing all cache misses to one ``compute`` call."""
        results = list(map(self._known.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        if miss_indices:
            uncached_words = [words[index] for index in miss_indices]
            computed = compute(uncached_words)
            for index, result in zip(miss_indices, computed, strict=True):
                results[index] = result
            self._remember(uncached_words, computed)
        return results

    def _remember(self, words: list[bytes], results: list[bytes]) -> None:
        self._bytes += (
            sum(map(len, words))
            + sum(map(len, results))
            + CACHE_ENTRY_BYTES * len(words)
        )
        if self._bytes > self._most_bytes:
            self._known, self._bytes = {}, 0
        else:
            self._known.update(zip(words, results, strict=True))
