"""Null covariance matrices for *families* of scores, such as the columns of a mask or the burdens of a gene.

The covariance of two adjusted columns is their cross product over shared carriers minus the product of their
loadings. Scoring already provides the loadings, so only the cross product needs the calls. It is aggregated per
sample tile and stored sparsely: column pairs with no shared carrier produce no row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusmill.operators.association import SparseColumns
from locusmill.operators.null_models import NullFit, NullModels
from locusmill.operators.tiles import Tiles, hashed_tile, locate_samples
from locusmill.runtime.arrow import (
    Output,
    map_batches,
    to_matrix,
    pack,
    unpacked,
    to_vector,
)
from locusmill.runtime.joins import join_lookup
from locusmill.runtime.scratch import materialize_with_count
from locusmill.runtime.sizing import (
    BROADCAST_BYTES,
    CELL_CALLS,
    get_default_parallelism,
    num_chunks,
)

FAMILY_KEY = ["trait", "family"]
# Families up to this width are processed in one vectorised pass; wider ones each use a dense matrix product.
NARROW_FAMILY_WIDTH = 16
# Allele count per gene and tile above which the gene's families are salted by sample across several tasks.
FAMILY_ALLELES = 20_000
# Maximum number of elements in one batch of dense matrices.
_BATCH_ELEMENTS = 500_000

type FamilyTest = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], dict]


def map_covariances(
    families: DataFrame,
    slots: DataFrame | Sequence[DataFrame],
    columns: SparseColumns,
    null: NullModels,
    test_fn: FamilyTest,
    output_schema: str,
) -> DataFrame:
    """Apply ``test_fn(families, scores, covariances)`` to batches of equal ``width``, adding ``output_schema`` columns.

    ``slots`` holds scored columns with their family's key, ``width`` and ``set_alleles``. Each column is scaled by
    ``coefficient`` and added to one ``slot`` of its family. A slot's variance is the mean ``variance`` of its columns.
    In families wider than :data:`NARROW_FAMILY_WIDTH`, leave it null for the last slot to compute the exact variance.
    ``slots`` may also be several DataFrames with disjoint families, each aggregated on its existing partitioning.
    """
    slot_dfs = [slots] if isinstance(slots, DataFrame) else slots
    loadings_sql = ", ".join(
        f"sum(coefficient * loadings[{term}])" for term in range(len(null.tiles.terms))
    )
    summary_sql = f"""struct(
        slot, sum(coefficient * score / sqrt(dispersion)) AS score, avg(variance) AS variance,
        array({loadings_sql}) AS loadings
    ) AS summary"""
    shared_sql = "struct(cell, sum(product) AS product) AS shared"
    summaries = reduce(
        DataFrame.union,
        (df.groupBy(*FAMILY_KEY, "slot").agg(F.expr(summary_sql)) for df in slot_dfs),
    )
    products = _compute_cross_products(
        reduce(DataFrame.unionByName, slot_dfs), columns, null
    )
    combined = (
        families.select(*FAMILY_KEY, F.struct("*").alias("own"))
        .unionByName(summaries, allowMissingColumns=True)
        .unionByName(
            products.groupBy(*FAMILY_KEY, "cell").agg(F.expr(shared_sql)), True
        )
    )
    n_partitions = max(
        get_default_parallelism(combined),
        num_chunks(columns.n_calls * len(null.fits), CELL_CALLS.of(combined)),
    )
    grouped = (
        combined.repartition(n_partitions, *FAMILY_KEY)
        .groupBy(*FAMILY_KEY)
        .agg(
            *(F.collect_list(name).alias(name) for name in ("own", "summary", "shared"))
        )
        .selectExpr("inline(own)", "summary", "shared")
    )
    family_cols = families.columns

    def run_tests(batches: Iterator[pa.RecordBatch]) -> Output:
        for group in (group for batch in batches for group in _batch_by_width(batch)):
            yield {name: group[name] for name in family_cols} | test_fn(
                group, *_scores_and_covariances(group)
            )

    return map_batches(
        grouped, run_tests, f"{families.schema.toNullable().toDDL()}, {output_schema}"
    )


def assign_dedicated_slots(
    columns: DataFrame, n_slots: int, weight_expr: str = "variance"
) -> DataFrame:
    """Assign one slot each to a family's top ``n_slots`` columns by weight. Spark also ranks before the shuffle."""
    weight_window = Window.partitionBy(FAMILY_KEY).orderBy(
        F.expr(weight_expr).desc(), "role", "member"
    )
    ranked = columns.withColumn("slot", F.row_number().over(weight_window)).where(
        F.col("slot") <= n_slots
    )
    return ranked.withColumn("slot", F.col("slot") - 1)


def assign_sketch_slots(
    columns: DataFrame, n_columns: int, calls: DataFrame, sketch_size: int
) -> DataFrame:
    """Compress families of any width into ``sketch_size`` + 1 slots without dropping any column.

    Columns that drive the largest eigenvalues get dedicated slots: those with high variance, or whose carriers
    also carry many other columns. The rest are hashed with random signs into the remaining slots, which preserves
    the sum of squares of their covariances. The last slot holds the sum of all columns.
    """
    n_dedicated = sketch_size // 2
    join_keys = [*FAMILY_KEY, "column_id"]
    with_linkage = columns.join(_estimate_linkage(columns, n_columns, calls), join_keys)
    dedicated = assign_dedicated_slots(
        with_linkage, n_dedicated, "variance * linkage"
    ).select(*join_keys, "slot")
    slot_exprs = {
        "slot": F.expr(
            f"coalesce(slot, int({n_dedicated} + pmod(xxhash64(role, member), {sketch_size - n_dedicated})))"
        ),
        "coefficient": F.expr(
            "if(slot IS NULL AND hash(role, member) < 0, -coefficient, coefficient)"
        ),
    }
    total_slot = columns.withColumns(
        {"slot": F.lit(sketch_size), "variance": F.lit(None).cast("double")}
    )
    return (
        columns.join(dedicated, join_keys, "left")
        .withColumns(slot_exprs)
        .unionByName(total_slot)
    )


def _estimate_linkage(
    columns: DataFrame, n_columns: int, calls: DataFrame
) -> DataFrame:
    """Estimate how many columns in its family each column is correlated with, including itself."""
    members = columns.select(*FAMILY_KEY, "column_id", "n_alleles", "n")
    entries = join_lookup(
        calls.where("dosage > 0"),
        members,
        "column_id",
        n_columns,
        budget=BROADCAST_BYTES,
    )
    burdens = entries.groupBy(*FAMILY_KEY, "sample_idx").agg(
        F.sum("dosage").alias("burden")
    )
    return (
        entries.join(burdens, [*FAMILY_KEY, "sample_idx"])
        .groupBy(*FAMILY_KEY, "column_id")
        .agg(F.expr("greatest(1D, avg(burden - n_alleles / n)) AS linkage"))
    )


def _compute_cross_products(
    slots: DataFrame, columns: SparseColumns, null: NullModels
) -> DataFrame:
    """Compute partial sums of each family's weighted upper-triangle products, by ``cell`` = row * width + column.

    Traits share the family key, so each call is shuffled once per family, along with its column's ``uses``.
    """
    tiles = null.tiles
    fits = null.fits
    join_keys = ["family", "column_id"]
    salts = F.expr(f"1 + set_alleles div {FAMILY_ALLELES * tiles.count} AS salts")
    uses = F.expr(
        "collect_list(struct(trait, width, slot, coefficient, 2 * a1freq AS fill)) AS uses"
    )
    assignments, n_assignments = materialize_with_count(
        slots.where("width > 1").groupBy(*join_keys, "stratum", salts).agg(uses)
    )
    paired, n_paired = materialize_with_count(
        _paired_calls(assignments, n_assignments, columns)
    )
    entries = join_lookup(
        paired,
        assignments,
        join_keys,
        n_assignments,
        "sample_idx",
        row_bytes=96 + 56 * len(fits),
    ).select(
        *("family", "sample_idx", "stratum", "dosage", "uses"),
        F.expr("int(pmod(hash(sample_idx), salts)) AS salt"),
        hashed_tile(tiles.count).alias("tile"),
    )
    return _weight_tiles(null).meet(
        entries,
        F.xxhash64("family", "salt"),
        tiles.shards(n_paired * len(fits)),
        lambda tile, rows: _compute_tile_products(tile, rows, fits),
        "trait int, family bigint, cell int, product double",
    )


def _paired_calls(
    assignments: DataFrame, n_assignments: int, columns: SparseColumns
) -> DataFrame:
    """Filter each family's calls to those that can contribute to a cross product, before the rows are widened.

    Most rare-variant carriers have a single call per family, which forms no pair unless its column is in two slots.
    """
    in_two_slots = "size(uses) > size(array_distinct(uses.trait))"
    members = assignments.selectExpr(
        "column_id", "family", f"{in_two_slots} AS in_two_slots"
    )
    calls = columns.calls.select("column_id", "sample_idx", "dosage")
    carrier_key = ["family", "sample_idx"]
    n_partitions = max(
        get_default_parallelism(calls),
        num_chunks(columns.n_calls, CELL_CALLS.of(calls)),
    )
    return (
        join_lookup(
            calls,
            members,
            "column_id",
            n_assignments,
            "sample_idx",
            budget=BROADCAST_BYTES,
        )
        .repartition(n_partitions, *carrier_key)
        .withColumn("n_calls", F.count("*").over(Window.partitionBy(carrier_key)))
        .where("n_calls > 1 OR in_two_slots")
        .select("family", *calls.columns)
    )


def _weight_tiles(null: NullModels) -> Tiles:
    """Reduce tiles to ``weights``, a samples-by-strata matrix per trait. Linear models use a single shared stratum."""
    fits = null.fits

    def get_weights(tile: SimpleNamespace, fit: NullFit) -> np.ndarray:
        return (
            fit.weights_and_residuals(tile)[0]
            if fit.is_logistic
            else tile.has[:, [fit.trait]]
        )

    def pack_weights(batches: Iterator[pa.RecordBatch]) -> Output:
        for batch in batches:
            for tile_id, tile in zip(
                batch["tile"].to_pylist(), unpacked(batch), strict=True
            ):
                weights = {fit.trait: get_weights(tile, fit) for fit in fits}
                yield {
                    "tile": tile_id,
                    "packed": pack(
                        SimpleNamespace(sample_idx=tile.sample_idx, weights=weights)
                    ),
                }

    return Tiles(
        map_batches(null.tiles.table, pack_weights, "tile int, packed binary"),
        null.tiles.count,
    )


def _compute_tile_products(
    tile: SimpleNamespace, calls: pa.Table, fits: Sequence[NullFit]
) -> Output:
    repeated = calls.drop_columns("uses").take(pc.list_parent_indices(calls["uses"]))
    entries = repeated.append_column("use", pc.list_flatten(calls["uses"])).flatten()
    names = (
        "family",
        "stratum",
        "dosage",
        "use.width",
        "use.slot",
        "use.coefficient",
        "use.fill",
    )
    for fit in fits:
        trait_entries = entries.filter(pc.equal(entries["use.trait"], fit.trait))
        found, sample_pos = locate_samples(
            tile.sample_idx, to_vector(trait_entries["sample_idx"])
        )
        family, stratum, dosage, width, slot, coefficient, fill = (
            to_vector(trait_entries[name])[found] for name in names
        )
        weight = tile.weights[fit.trait][
            sample_pos, stratum if fit.is_logistic else 0
        ].astype(float)
        value = coefficient * np.where(np.isnan(dosage), fill, dosage) * np.sqrt(weight)
        families, family = np.unique(family, return_inverse=True)
        carrier = family * len(tile.sample_idx) + sample_pos
        order = np.argsort(carrier * width.max(initial=1) + slot)
        same_carrier = np.diff(carrier[order], prepend=-1, append=-1) == 0
        shared = order[(same_carrier[1:] | same_carrier[:-1]) & (value[order] != 0)]

        narrow = shared[width[shared] <= NARROW_FAMILY_WIDTH]
        wide = shared[width[shared] > NARROW_FAMILY_WIDTH]
        first, second = _same_carrier_pairs(narrow, carrier)
        pair_id = (
            family[first] * NARROW_FAMILY_WIDTH**2
            + slot[first] * width[first]
            + slot[second]
        )
        unique_pairs, pair_id = np.unique(pair_id, return_inverse=True)
        family_idx, cell = np.divmod(unique_pairs, NARROW_FAMILY_WIDTH**2)
        product = np.bincount(pair_id, value[first] * value[second], len(unique_pairs))
        yield {
            "trait": fit.trait,
            "family": families[family_idx],
            "cell": cell,
            "product": product,
        }

        for rows in (
            np.split(wide, np.flatnonzero(np.diff(family[wide])) + 1)
            if len(wide)
            else ()
        ):
            product = _dense_products(
                carrier[rows], slot[rows], value[rows], width[rows[0]]
            )
            cell = np.flatnonzero(product)
            yield {
                "trait": fit.trait,
                "family": families[family[rows[0]]],
                "cell": cell,
                "product": product[cell],
            }


def _same_carrier_pairs(
    rows: np.ndarray, carrier: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of ``rows`` that share a carrier. ``rows`` must be sorted by carrier."""
    carrier = carrier[rows]
    matches_by_lag = [
        np.flatnonzero(carrier[lag:] == carrier[:-lag])
        for lag in range(1, NARROW_FAMILY_WIDTH)
    ]
    return (
        rows[np.concatenate(matches_by_lag)],
        rows[np.concatenate([idx + lag for lag, idx in enumerate(matches_by_lag, 1)])],
    )


def _dense_products(
    carrier: np.ndarray, slot: np.ndarray, value: np.ndarray, width: int
) -> np.ndarray:
    """Return a family's flattened Gram matrix, zeroing all but the strict upper triangle and last diagonal entry."""
    row = np.unique(carrier, return_inverse=True)[1]
    chunk_size = _BATCH_ELEMENTS // width
    gram = np.zeros((width, width))
    for chunk in np.split(
        np.arange(len(row)),
        np.searchsorted(row, np.arange(chunk_size, row[-1] + 1, chunk_size)),
    ):
        local_row = row[chunk] % chunk_size
        dense = np.bincount(
            local_row * width + slot[chunk], value[chunk], (local_row[-1] + 1) * width
        ).reshape(-1, width)
        gram += dense.T @ dense
    return np.append(np.triu(gram, 1).ravel()[:-1], gram[-1, -1])


def _batch_by_width(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    widths = to_vector(batch["width"])
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        batch_size = max(1, _BATCH_ELEMENTS // (width * max(width, 128)))
        yield from (
            batch.take(rows[start : start + batch_size])
            for start in range(0, len(rows), batch_size)
        )


def _scores_and_covariances(families: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    n_families = len(families)
    width = families["width"][0].as_py()
    summary, shared = (
        pc.list_flatten(families[name]) for name in ("summary", "shared")
    )
    summary_parents, shared_parents = (
        to_vector(pc.list_parent_indices(families[name]))
        for name in ("summary", "shared")
    )

    def scatter_to_slots(values: np.ndarray) -> np.ndarray:
        dense = np.zeros((n_families, width, *values.shape[1:]))
        dense[summary_parents, to_vector(summary.field("slot"))] = values
        return dense

    upper = np.zeros((n_families, width, width))
    upper[shared_parents, *np.divmod(to_vector(shared.field("cell")), width)] = (
        to_vector(shared.field("product"))
    )
    loadings = scatter_to_slots(to_matrix(summary.field("loadings")))
    variance = scatter_to_slots(to_vector(summary.field("variance")))
    covariance = upper + np.triu(upper, 1).mT - loadings @ loadings.mT
    family_idx, slot_idx = np.nonzero(~np.isnan(variance))
    covariance[family_idx, slot_idx, slot_idx] = variance[family_idx, slot_idx]
    return scatter_to_slots(to_vector(summary.field("score"))), covariance
