"""Score tests for sparse genotype columns: single variants or mask burdens.

Every test input is a sum over a column's stored calls, so zeros are never materialised and the cost scales only
with the number of calls. Missing calls are aggregated separately and imputed once the mean is known.

Calls are shuffled to their samples' tiles, then sent in batches (*pieces*) to the task that runs their column's final
aggregation. Columns with many calls in a tile are pre-aggregated map-side; the remaining calls are sent with their
samples' model values. Whole tiles are never sent to tasks that need only a few of their samples, so shuffle size
also scales only with the number of calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.functions.probability import chi2_log10p
from locusmill.operators.cohort import Cohort, trait_name
from locusmill.operators.null_models import NullFit, NullModels
from locusmill.operators.results import CASE_CONTROL_COUNTS
from locusmill.operators.tiles import hashed_tile, locate_samples
from locusmill.operators.variant_qc import Genotypes
from locusmill.runtime.arrow import (
    Output,
    map_groups,
    to_matrix,
    pack,
    stream_groups,
    to_vector,
)
from locusmill.runtime.joins import join_lookup, join_samples, join_variants
from locusmill.runtime.scratch import materialize_with_count
from locusmill.runtime.sizing import CELL_CALLS, MODEL_BYTES, STEP_CALLS, num_chunks

# Columns with a minor allele count below this among a trait's samples are not tested.
DEFAULT_TEST_MAC = 5
# A column with less information than this is effectively constant after adjusting for covariates.
MIN_INFORMATION = 1e-8

# Derive counts and frequencies from a column's aggregates and the trait's sample and case counts.
_FREQUENCY_EXPRS = (
    "n_samples - n_missing AS n",
    "all_cases - missing_cases AS n_cases",
    "n - n_cases AS n_controls",
    "try_divide(ac, 2 * n) AS a1freq",
    "try_divide(ac_cases, 2 * n_cases) AS a1freq_cases",
    "try_divide(ac - ac_cases, 2 * n_controls) AS a1freq_controls",
)
_SCORED_SCHEMA = (
    "phenotype string, trait int, column_id bigint, stratum int, n_samples bigint, all_cases bigint, ac bigint, "
    "ac_cases bigint, n_missing bigint, missing_cases bigint, score double, information double, dispersion double, "
    "loadings array<double>"
)
# Grouping keys and schema for a column's sums over its non-missing or missing calls; see :func:`_sum_piece`.
_KEYS = ("column_id", "stratum", "missing")
_SUMS_SCHEMA = (
    "trait int, column_id bigint, stratum int, missing int, sums array<double>"
)
# Attaching a sample's design row makes each call larger, so a column partition holds a fraction of a cell's calls.
_PARTS_PER_CELL = 4
# With at least this many calls in a tile, a column's sums take less space than its calls plus their sample data.
_PREAGGREGATION_THRESHOLD = 12
# This many calls have roughly the same shuffle size as one sample in a tile with polygenic offsets.
_CALLS_PER_SAMPLE = 10


@dataclass(frozen=True)
class SparseColumns:
    """Up to ``n_columns`` sparse genotype columns, stored in approximately ``n_calls`` rows.

    Each row has ``column_id``, ``chrom``, ``sample_idx`` and ``dosage``. An optional ``cluster`` ID co-locates
    columns that share many carriers, so they are aggregated together and each carrier is shuffled only once.
    """

    calls: DataFrame
    n_calls: int
    n_columns: int

    @classmethod
    def of_variants(
        cls, calls: DataFrame, variants: DataFrame, n_variants: int, n_calls: int
    ) -> SparseColumns:
        """Build columns from the calls of ``variants``, using ``variant_idx`` as the column ID."""
        variant_calls = join_variants(
            calls, variants.select("variant_idx", "chrom"), n_variants
        )
        return cls(
            variant_calls.withColumnRenamed("variant_idx", "column_id"),
            n_calls,
            n_variants,
        )

    @property
    def together(self) -> str:
        """Name of the partition key that co-locates calls for the final aggregation."""
        return "cluster" if "cluster" in self.calls.columns else "column_id"

    def split(self, n_splits: int) -> list[SparseColumns]:
        """Hash-partition the columns into ``n_splits`` subsets of roughly equal size."""
        if n_splits == 1:
            return [self]
        bucket = F.expr(f"pmod(hash({self.together}), {n_splits})")
        n_calls = num_chunks(self.n_calls, n_splits)
        return [
            SparseColumns(self.calls.where(bucket == i), n_calls, self.n_columns)
            for i in range(n_splits)
        ]


def count_scoring_passes(columns: SparseColumns, null_models: NullModels) -> int:
    """Return the number of scoring passes needed to limit disk usage.

    Each pass copies the tiles, so it must process enough calls to amortise that cost.
    """
    n_samples = max((fit.n for fit in null_models.fits), default=0)
    return num_chunks(
        columns.n_calls,
        max(STEP_CALLS.of(columns.calls), _CALLS_PER_SAMPLE * n_samples),
    )


def score_columns(columns: SparseColumns, null_models: NullModels) -> DataFrame:
    """Score every column against every trait's null model.

    Each row contains counts and frequencies, the ``score`` and ``information`` of the covariate-adjusted column,
    the model's ``dispersion`` and the column's ``loadings`` on the model's basis. ``information`` is null if
    the column cannot be tested.
    """
    return _with_frequencies(
        _aggregate_column_sums(columns, null_models, _finalize_scores, _SCORED_SCHEMA)
    )


def score_combinations(
    columns: SparseColumns, terms: DataFrame, n_terms: int, null_models: NullModels
) -> DataFrame:
    """Score signed combinations of columns, with the same output as :func:`score_columns`.

    Each row of ``terms`` adds the calls of a ``column_id`` to a ``combination``, or subtracts them if ``sign`` is -1.
    Each sample must end up with at most one call. Columns shared by multiple combinations are aggregated only once.
    """
    sums, n_sums = materialize_with_count(
        _aggregate_column_sums(columns, null_models, _as_rows, _SUMS_SCHEMA)
    )
    signed_sums = join_lookup(
        terms,
        sums,
        "column_id",
        n_sums,
        "combination",
        row_bytes=_sum_bytes(null_models),
    ).selectExpr(
        "trait",
        "combination AS column_id",
        "stratum",
        "missing",
        "transform(sums, total -> sign * total) AS sums",
    )
    return _score_sums(signed_sums, n_terms, null_models)


def _sum_bytes(null_models: NullModels) -> int:
    return 8 * (len(null_models.tiles.terms) + 12)


def _count_column_partitions(n_columns: int, null_models: NullModels) -> int:
    """Return the partition count that lets a task hold a few copies of its columns' sums for all traits."""
    return num_chunks(
        4 * n_columns * len(null_models.fits) * _sum_bytes(null_models),
        MODEL_BYTES.of(null_models.tiles.table),
    )


def _aggregate_column_sums(
    columns: SparseColumns,
    null_models: NullModels,
    finalize_fn: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Aggregate each trait's sums over all samples and apply ``finalize_fn``, one column partition at a time."""
    tiles, fits = null_models.tiles, null_models.fits
    n_shards = tiles.shards(columns.n_calls)
    n_partitions = n_shards * num_chunks(
        _PARTS_PER_CELL * columns.n_calls, n_shards * CELL_CALLS.of(tiles.table)
    )

    def partition_calls(tile: SimpleNamespace, calls: pa.Table) -> Output:
        return (
            {"part": partition_id, "packed": pack(piece)}
            for partition_id, piece in _partition_tile_calls(tile, calls, fits)
        )

    def finalize_partition(_: int, pieces: Iterator[SimpleNamespace]) -> Output:
        merged = _concat_pieces(pieces)
        return (
            finalize_fn(merged.keys, _sum_piece(merged, fit_idx), fit)
            for fit_idx, fit in enumerate(fits)
        )

    partition_id = F.expr(
        f"int(pmod(xxhash64({columns.together}), {n_partitions})) AS part"
    )
    partition_cols = partition_id, hashed_tile(tiles.count).alias("tile")
    rows = columns.calls.select(
        "column_id", tiles.stratum(), "sample_idx", "dosage", *partition_cols
    )
    pieces = tiles.meet(
        rows, F.col("part"), n_shards, partition_calls, "part int, packed binary"
    )
    return stream_groups(
        pieces,
        "part",
        n_partitions,
        finalize_partition,
        schema,
        per_task=_PARTS_PER_CELL,
    )


def _as_rows(keys: np.ndarray, sums: np.ndarray, fit: NullFit) -> dict:
    return {"trait": fit.trait, "sums": sums} | dict(zip(_KEYS, keys.T, strict=True))


def _score_sums(sums: DataFrame, n_rows: int, null_models: NullModels) -> DataFrame:
    """Aggregate partial sums and compute scores. ``n_rows`` is the approximate row count per trait."""
    fits = null_models.fits
    n_partitions = _count_column_partitions(n_rows, null_models)

    def finalize_partition(_: int, rows: pa.Table) -> Output:
        for fit in fits:
            if len(trait_rows := rows.filter(pc.equal(rows["trait"], fit.trait))):
                yield _finalize_scores(
                    np.column_stack([to_vector(trait_rows[name]) for name in _KEYS]),
                    to_matrix(trait_rows["sums"]),
                    fit,
                )

    keyed_sums = sums.withColumn(
        "part", F.pmod(F.xxhash64("column_id"), F.lit(n_partitions))
    )
    return _with_frequencies(
        map_groups(keyed_sums, "part", n_partitions, finalize_partition, _SCORED_SCHEMA)
    )


def _with_frequencies(scores: DataFrame) -> DataFrame:
    return scores.selectExpr(
        "* EXCEPT (n_samples, all_cases, n_missing, missing_cases, ac_cases)",
        *_FREQUENCY_EXPRS,
        "least(ac, 2 * n - ac) AS mac",
    )


def _partition_tile_calls(
    tile: SimpleNamespace, calls: pa.Table, fits: Sequence[NullFit]
) -> Iterator[tuple[int, SimpleNamespace]]:
    """Split a tile's calls by column partition (``part``), yielding ``(partition_id, piece)`` pairs.

    A piece has unique ``keys`` of (column, stratum, missing flag). Each call has a ``key`` index, its carrier's
    ``row`` index and a ``value``, which is 1 for missing calls. Each carrier, a (sample, stratum) pair, has a
    ``design`` row and, per trait, ``flags`` (trait observed, is a case) and ``model`` values (residual, weight).
    The keys indexed by ``summed`` are pre-aggregated and have per-trait ``sums`` instead of individual calls.
    """
    matched, sample_pos = locate_samples(
        tile.sample_idx, to_vector(calls["sample_idx"])
    )
    if not fits or not len(sample_pos):
        return
    partition_id, column_id, stratum, dosage = (
        to_vector(calls[name])[matched] for name in ("part", *_KEYS[:2], "dosage")
    )
    traits = [fit.trait for fit in fits]
    n_strata = tile.offsets.shape[2]
    order = np.argsort(partition_id, kind="stable")
    flags = np.dstack([tile.has[:, traits], tile.y[:, traits] == 1])
    model = np.empty((len(flags), n_strata, len(fits), 2))
    for fit_idx, fit in enumerate(fits):
        model[:, :, fit_idx, 1], model[:, :, fit_idx, 0] = fit.weights_and_residuals(
            tile
        )

    def build_piece(
        call_idx: np.ndarray, keys: np.ndarray, key_idx: np.ndarray
    ) -> SimpleNamespace:
        carriers, carrier_idx = np.unique(
            sample_pos[call_idx] * n_strata + stratum[call_idx], return_inverse=True
        )
        carrier_sample, carrier_stratum = np.divmod(carriers, n_strata)
        return SimpleNamespace(
            keys=keys,
            key=key_idx.astype(np.min_scalar_type(len(keys))),
            row=carrier_idx.astype(np.min_scalar_type(len(carriers))),
            value=np.nan_to_num(dosage[call_idx], nan=1).astype(float),
            design=tile.x[carrier_sample],
            flags=flags[carrier_sample],
            model=model[carrier_sample, carrier_stratum],
            summed=np.zeros(0, int),
            sums=np.zeros((0, len(fits), 4 + tile.x.shape[1])),
        )

    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(partition_id[order])) + 1, len(order)]
    ):
        call_idx = order[start:end]
        keys, key_idx = _deduplicate_keys(
            np.column_stack(
                [column_id[call_idx], stratum[call_idx], np.isnan(dosage[call_idx])]
            )
        )
        is_frequent_key = np.bincount(key_idx) >= _PREAGGREGATION_THRESHOLD
        preagg_mask = is_frequent_key[key_idx]
        piece = build_piece(call_idx[~preagg_mask], keys, key_idx[~preagg_mask])
        if preagg_mask.any():
            preagg_piece = build_piece(
                call_idx[preagg_mask],
                keys[is_frequent_key],
                (is_frequent_key.cumsum() - 1)[key_idx[preagg_mask]],
            )
            piece.summed = np.flatnonzero(is_frequent_key)
            piece.sums = np.stack(
                [_sum_piece(preagg_piece, fit_idx) for fit_idx in range(len(fits))],
                axis=1,
            )
        yield partition_id[call_idx[0]], piece


def _deduplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys and each input key's index into them. Assumes one stratum per column."""
    column_idx = np.unique(keys[:, 0], return_inverse=True)[1]
    _, first_idx, inverse_idx = np.unique(
        2 * column_idx + keys[:, 2], return_index=True, return_inverse=True
    )
    return keys[first_idx], inverse_idx


def _concat_pieces(pieces: Iterator[SimpleNamespace]) -> SimpleNamespace:
    """Concatenate pieces and deduplicate their keys. The resulting ``summed`` may contain repeated key indices."""
    fields, n_keys, n_carriers = {}, 0, 0
    for piece in pieces:
        piece.key, piece.row = (
            piece.key.astype(int) + n_keys,
            piece.row.astype(int) + n_carriers,
        )
        piece.summed = piece.summed + n_keys
        n_keys = n_keys + len(piece.keys)
        n_carriers = n_carriers + len(piece.design)
        for name, values in vars(piece).items():
            fields.setdefault(name, []).append(values)
    merged = SimpleNamespace(
        **{name: np.concatenate(values) for name, values in fields.items()}
    )
    merged.keys, inverse_idx = _deduplicate_keys(merged.keys)
    merged.key, merged.summed = inverse_idx[merged.key], inverse_idx[merged.summed]
    return merged


def _sum_piece(piece: SimpleNamespace, fit_idx: int) -> np.ndarray:
    """Return one row of sums per key for the trait at ``fit_idx``.

    Each row sums the dosage multiplied by, in order: 1, the case indicator, the residual, the weighted dosage, and
    each weighted term of the design matrix.
    """
    observed_dosage, case_dosage = piece.flags[piece.row, fit_idx].T * piece.value
    residual, weight = piece.model[piece.row, fit_idx].T * piece.value
    base_products = (observed_dosage, case_dosage, residual, weight * piece.value)
    products = chain(
        base_products, (weight * term[piece.row] for term in piece.design.T)
    )
    sums = np.zeros((len(piece.keys), piece.sums.shape[2]))
    for i, product in enumerate(products):
        sums[:, i] = np.bincount(piece.key, product, len(sums))
    np.add.at(sums, piece.summed, piece.sums[:, fit_idx])
    return sums


def _finalize_scores(keys: np.ndarray, sums: np.ndarray, fit: NullFit) -> dict:
    """Aggregate each column's sums, mean-impute missing calls, and adjust for covariates."""
    column_id, first_idx, column_idx = np.unique(
        keys[:, 0], return_index=True, return_inverse=True
    )
    stratum = keys[first_idx, 1]
    bin_idx = keys[:, 2] * len(first_idx) + column_idx
    called, missing = np.split(
        np.stack(
            [np.bincount(bin_idx, values, 2 * len(first_idx)) for values in sums.T]
        ),
        2,
        axis=1,
    )
    mean_dosage = called[0] / np.maximum(fit.n - missing[0], 1)
    imputed = called + mean_dosage * missing
    unadjusted = called[3] + mean_dosage**2 * missing[3]

    loadings = np.zeros((len(first_idx), len(imputed) - 4))
    for stratum_id in np.unique(stratum):
        loadings[stratum == stratum_id, : fit.rank] = (
            imputed[4:, stratum == stratum_id].T @ fit.basis[stratum_id]
        )
    information = unadjusted - (loadings**2).sum(axis=1)
    # The relative bound covers rounding error in the subtraction, which exceeds MIN_INFORMATION in cohorts of millions.
    is_testable = information >= np.maximum(MIN_INFORMATION, 1e-12 * unadjusted)
    return {
        "phenotype": fit.phenotype,
        "trait": fit.trait,
        "column_id": column_id,
        "stratum": stratum,
        "n_samples": fit.n,
        "all_cases": fit.n_cases,
        "ac": called[0],
        "ac_cases": called[1],
        "n_missing": missing[0],
        "missing_cases": missing[1],
        "score": imputed[2],
        "information": np.where(is_testable, information, np.nan),
        "dispersion": fit.dispersion[stratum],
        "loadings": loadings,
    }


def with_score_test(scores: DataFrame) -> DataFrame:
    """Add the score test columns ``beta``, ``se``, ``chisq`` and ``log10p``."""
    return scores.selectExpr(
        "*",
        "score / information AS beta",
        "sqrt(dispersion / information) AS se",
        "try_divide(score * score, dispersion * information) AS chisq",
    ).withColumn("log10p", chi2_log10p("chisq"))


def case_control_counts(
    genotypes: Genotypes, cohort: Cohort, traits: Sequence[str]
) -> DataFrame:
    """Return each variant's allele frequency and called sample count in the cases and controls of each binary trait."""
    trait_cols = (
        cohort.trait_value(name).alias(f"y{i}") for i, name in enumerate(traits)
    )
    statuses = cohort.table.select("sample_idx", *trait_cols)
    trait_ids = range(len(traits))
    sample_counts = statuses.selectExpr(
        *(f"struct(count(y{i}), count_if(y{i} = 1))" for i in trait_ids)
    ).first()
    agg_templates = {
        "ac": "sum(if({} IS NOT NULL, dosage, 0))",
        "ac_cases": "sum(if({} = 1, dosage, 0))",
        "n_missing": "count_if({} IS NOT NULL AND dosage IS NULL)",
        "missing_cases": "count_if({} = 1 AND dosage IS NULL)",
    }
    variant_counts = (
        join_samples(genotypes.calls, statuses, cohort.size)
        .groupBy("variant_idx")
        .agg(
            *(
                F.expr(f"{template.format(f'y{i}')} AS {name}{i}")
                for i in trait_ids
                for name, template in agg_templates.items()
            )
        )
    )
    trait_structs = (
        f"struct({i} AS trait, {n}L AS n_samples, {n_cases}L AS all_cases, "
        f"{', '.join(f'zeroifnull({name}{i}) AS {name}' for name in agg_templates)})"
        for i, (n, n_cases) in enumerate(sample_counts)
    )
    return (
        genotypes.variants.join(variant_counts, "variant_idx", "left")
        .selectExpr("variant_idx", f"inline(array({', '.join(trait_structs)}))")
        .selectExpr("*", *_FREQUENCY_EXPRS)
        .select(trait_name(traits), "variant_idx", *CASE_CONTROL_COUNTS)
    )
