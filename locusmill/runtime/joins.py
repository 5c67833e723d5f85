"""Skew-resistant joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.runtime.scratch import materialize
from locusmill.runtime.sizing import BROADCAST_BYTES, SizeLimit

# Broadcast threshold for lookup tables, in bytes. Kept low because several may be in use at once.
LOOKUP_BYTES = SizeLimit("spark.locusmill.lookupBytes", 48 << 20)
# Maximum rows per join key in one task before the key is salted.
MAX_ROWS_PER_KEY = SizeLimit("spark.locusmill.keyRows", 1000)
# Estimated size of a row of a few numbers or hashes in a broadcast hash table.
NARROW_ROW_BYTES = 96
# The same estimate for a row containing only a variant index.
VARIANT_ROW_BYTES = 64

SAMPLED_ROWS_PER_SALT = 10
MAX_HOT_KEYS = 20_000
MAX_SALTS = 4096


def join_lookup(
    frame: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    max_lookup_rows: int,
    spread: Column | str | None = None,
    how: str = "inner",
    row_bytes: float = NARROW_ROW_BYTES,
    budget: SizeLimit = LOOKUP_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Join ``frame`` with a lookup table that has at most ``max_lookup_rows`` rows and few rows per key.

    A small lookup table is broadcast, and a large one is shuffled. If ``frame`` may be skewed, set ``spread`` to a
    column that varies within each key; it is used to salt hot keys. All join strategies return the same result.

    Set ``decoded`` if tasks decode ``frame``: Spark would underestimate its size from the source and may broadcast it.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if max_lookup_rows * row_bytes <= budget.of(frame):
        return frame.join(F.broadcast(lookup), keys, how)
    if spread is None:
        return frame.join(lookup.hint("merge") if decoded else lookup, keys, how)
    hot_keys = F.broadcast(_estimate_hot_keys(frame, keys))
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = frame.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread), n_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    replicated = (
        replicated.drop("_salts").hint("merge")
        if decoded
        else replicated.drop("_salts")
    )
    return salted.drop("_salts").join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_samples(
    calls: DataFrame, samples: DataFrame, n_samples: int, how: str = "inner"
) -> DataFrame:
    """Join calls with one narrow row per sample. Batch shuffle joins salt poorly called samples by variant."""
    row_bytes = 32 + 8 * len(samples.columns)
    salt_column = None if calls.isStreaming else "variant_idx"
    return join_lookup(
        calls,
        samples,
        "sample_idx",
        n_samples,
        salt_column,
        how,
        row_bytes,
        BROADCAST_BYTES,
    )


def join_variants(
    calls: DataFrame,
    variants: DataFrame,
    n_variants: int,
    how: str = "inner",
    row_bytes: float = VARIANT_ROW_BYTES,
) -> DataFrame:
    """Join calls with a few rows per variant. Shuffle joins salt common variants by sample."""
    return join_lookup(
        calls,
        variants,
        "variant_idx",
        n_variants,
        "sample_idx",
        how,
        row_bytes,
        BROADCAST_BYTES,
    )


def _estimate_hot_keys(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate the most frequent keys and their salt counts from a sample. The estimate only affects partitioning."""
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / MAX_ROWS_PER_KEY.of(frame))
    n_salts = F.least(
        F.ceil(F.count("*") / (fraction * MAX_ROWS_PER_KEY.of(frame))), F.lit(MAX_SALTS)
    )
    salt_counts = (
        frame.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(n_salts.alias("_salts"))
    )
    return materialize(
        salt_counts.where("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS)
    )
