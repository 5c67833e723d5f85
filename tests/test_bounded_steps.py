"""Tests that peak disk usage and Python worker memory stay bounded regardless of study size."""

import threading
import tracemalloc
from contextlib import contextmanager
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from locusmill.operators import burden, cohort_tiles, firth, tiles
from locusmill.operators.association import (
    SparseColumns,
    score_columns,
    count_scoring_passes,
)
from locusmill.operators.burden import MaskRules
from locusmill.operators.cohort import StudyDesign
from locusmill.operators.gene_tests import GeneScores, KernelSets
from locusmill.operators.masks import MaskBundle
from locusmill.operators.null_models import NullModels, fit_least_squares
from locusmill.operators.variant_qc import Genotypes
from locusmill.plans import gene_study
from locusmill.queries import gene_tests
from locusmill.runtime import arrow
from locusmill.runtime.sizing import BROADCAST_BYTES, CELL_CALLS, STEP_CALLS
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows
from tests.test_cohort import build_cohort
from tests.test_large_models import create_session


@pytest.mark.parametrize("n_calls, in_turn", [(100, False), (101, True)])
def test_large_study_runs_gene_tests_sequentially(spark, monkeypatch, n_calls, in_turn):
    df = create_session(spark, {"spark.locusmill.stepCalls": 100}).range(1)
    threads = []

    def record_thread():
        threads.append(threading.current_thread())
        return df

    def abort(*_):
        raise InterruptedError

    columns = SimpleNamespace(genotypes=SparseColumns(df, n_calls, 1))
    scores = SimpleNamespace(
        table=df,
        columns=columns,
        burden_tests=record_thread,
        same_sign_tests=record_thread,
    )
    monkeypatch.setattr(
        KernelSets, "of", lambda _: SimpleNamespace(all_tests=record_thread)
    )
    monkeypatch.setattr(gene_study, "omnibus_tests", abort)
    with pytest.raises(InterruptedError):
        gene_study._run_tests(scores, "qt", gene_study.GeneStudyOptions())
    assert [thread is threading.current_thread() for thread in threads] == [in_turn] * 3


def make_six_gene_dataset(spark):
    """Build genotypes, a cohort and masks for 10,000 samples. Each of 18 variants has 8, 9 or 30 carriers and 30 missing calls."""
    samples = pd.DataFrame({"level": np.random.default_rng(0).normal(size=10_000)})
    cohort = build_cohort(spark, samples, StudyDesign(("level",)))
    variants = spark.range(18).selectExpr(
        "id variant_idx",
        "'1' chrom",
        "id pos",
        "string(id) variant_id",
        "'A' ref",
        "'C' alt",
        "'PASS' filter_status",
    )
    rows = [
        (variant, 5 * variant + i, 1 if i >= 30 else None)
        for variant in range(18)
        for i in range(30 + (8, 9, 30)[variant // 6])
    ]
    calls = spark.createDataFrame(rows, "variant_idx long, sample_idx long, dosage int")
    annotations = variants.selectExpr(
        "string(variant_idx % 6) gene", "chrom", "variant_id", "'lof' category"
    )
    return (
        Genotypes(variants, cohort.table, calls),
        cohort,
        MaskBundle(None, annotations, {"M": ("lof",)}),
    )


@pytest.fixture(scope="module")
def genes(spark):
    return make_six_gene_dataset(spark.newSession())


@pytest.fixture(scope="module")
def scores(genes):
    columns = gene_study.gene_columns(*genes, "qt", MaskRules(), for_kernels=True)
    return GeneScores.compute(columns, NullModels.fit(genes[1], ["level"]))


def test_batched_scoring_matches_single_pass(spark, scores):
    columns, null_models = scores.columns, scores.null
    batch_sizes = [batch.calls.count() for batch in columns.genotypes.split(3)]
    assert max(batch_sizes) < sum(batch_sizes) == columns.genotypes.n_calls
    batched_scores = GeneScores.compute(columns, null_models, waves=3)
    assert_same_rows(
        batched_scores.table.drop("loadings"), scores.table.drop("loadings")
    )
    calls = create_session(spark, {STEP_CALLS.setting: 1}).range(1)
    assert [
        count_scoring_passes(SparseColumns(calls, n_calls, 1), null_models)
        for n_calls in (0, 100_000, 300_000)
    ] == [1, 1, 3]


@pytest.mark.parametrize("own, most", [(None, 3), ("512k", 1)])
def test_fold_limits_arrow_batch_size_for_large_rows(spark, own, most):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = create_session(spark, {config_key: own} if own else {})
    large_rows = session.range(16, numPartitions=1).selectExpr(
        "binary(repeat(string(id % 10), 1000000)) AS packed"
    )
    batch_sizes = tiles.Tiles(large_rows, 16, unpack=lambda batch: [len(batch)]).fold(
        lambda n: {"rows": [n]}, 100
    )["rows"]
    assert sum(batch_sizes) == 16 and max(batch_sizes) <= most
    assert session.conf.get(config_key, None) == own


@contextmanager
def allocating_less_than(n_bytes):
    tracemalloc.start()
    try:
        yield
        assert tracemalloc.get_traced_memory()[1] < n_bytes
    finally:
        tracemalloc.stop()


def test_offset_packing_avoids_full_copies(genes, monkeypatch):
    """Sample 0 has no LOCO predictions."""
    n, cohort = 50_000, genes[1]
    monkeypatch.setattr(cohort_tiles, "map_cogroups", lambda *args: args[4])
    monkeypatch.setattr(cohort_tiles, "checkpointed", lambda build_tile: build_tile)
    monkeypatch.setattr(cohort_tiles, "pack", lambda tile: tile)
    loco = cohort.table.selectExpr(
        "sample_idx", "'level' AS phenotype", "array(0D) AS loco"
    )
    build_tile = cohort_tiles.CohortTiles.hashed(cohort, ["level"], loco).table
    samples = pa.table({"sample_idx": np.arange(n), "x": [[1.0]] * n})
    values = {
        "y": [2.0] * n + [None] * n,
        "loco": [[]] * n + [None] + [[22.0] * 23] * (n - 1),
    }
    rows = pa.table(
        {"sample_idx": np.arange(2 * n) % n, "trait": np.zeros(2 * n, int)} | values
    )
    with allocating_less_than(1.5 * 8 * 24 * n):
        (tile,) = (row["packed"] for row in build_tile(0, samples, rows))
    assert (tile.y == 2).all() and tile.has_offsets.ravel().tolist() == [False] + [
        True
    ] * (n - 1)
    assert (tile.offsets[0] == 0).all() and (tile.offsets[1:] == [22] * 23 + [23]).all()


def test_firth_refit_uses_small_arrow_batches(scores, monkeypatch):
    def raise_with_batch_size(pending, *_):
        raise InterruptedError(pending.sparkSession.conf.get(arrow.BATCH_BYTES_SETTING))

    monkeypatch.setattr(firth, "_refit", raise_with_batch_size)
    with pytest.raises(InterruptedError, match=f"^{arrow.SMALL_BATCH_SIZE}$"):
        firth.with_firth_refit(
            scores.table, scores.columns.genotypes.calls, SimpleNamespace(fits=[])
        )


def test_packed_matrix_output_is_zero_copy():
    packed = arrow.pack(np.arange(1000.0))
    schema = pa.schema({"packed": pa.binary()})
    matrix_batch, empty_bytes_batch = arrow._as_batches(
        [{"packed": packed}, {"packed": b""}], schema
    )
    assert matrix_batch["packed"].to_pylist() == [packed] and empty_bytes_batch[
        "packed"
    ].to_pylist() == [b""]
    assert matrix_batch["packed"].buffers()[2].address == pa.py_buffer(packed).address


def test_scoring_partitions_are_sized_by_cell_call_limit(scores):
    session = scores.table.sparkSession
    calls = scores.columns.genotypes.calls
    session.conf.set(CELL_CALLS.setting, 10)
    try:
        scored = score_columns(SparseColumns(calls, 200, 30), scores.null)
        assert scored.rdd.getNumPartitions() == 20
    finally:
        session.conf.unset(CELL_CALLS.setting)


def test_tile_factorisation_avoids_full_copies(spark):
    n, slopes = 100_000, np.arange(10.0)
    x, noise = np.split(np.random.default_rng(0).normal(size=(n, 11)), [10], axis=1)
    y = x @ slopes[:, None] + noise
    is_observed = np.arange(n)[:, None] % 7 > 0
    tile = SimpleNamespace(
        x=x, y=y, has=is_observed, has_offsets=is_observed, offsets=np.zeros((n, 1, 1))
    )
    layout = {
        "table": spark.range(1),
        "terms": list("abcdefghij"),
        "traits": ["level"],
        "strata": 1,
    }
    with allocating_less_than(x.nbytes / 2):
        (fit,) = fit_least_squares(
            SimpleNamespace(**layout, fold=lambda summarise, *_: summarise(tile))
        )
    assert fit.n == is_observed.sum()
    assert_allclose(
        fit.coefficients[0],
        np.linalg.lstsq(x[is_observed[:, 0]], y[is_observed])[0],
        atol=1e-10,
    )


def test_releases_cell_memory_before_reading_next_cell(spark, monkeypatch):
    monkeypatch.setattr(
        tiles, "map_batches", lambda _, process_partition, __: process_partition
    )
    df = spark.range(1).selectExpr("0 AS tile", "binary('') AS packed")
    allocated_bytes = []
    n_rows = 10_000
    rows = df.select("tile")
    process_partition = tiles.Tiles(df, 1).meet(
        rows, rows["tile"], 2, lambda tile, cell: [(len(tile), len(cell))], ""
    )

    def generate_batches():
        baseline_bytes = pa.total_allocated_bytes()
        yield pa.record_batch({"shard": [-1], "packed": [arrow.pack(bytes(5_000_000))]})
        for shard in [0] * 20 + [1] * 20:
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.record_batch(
                {"shard": [shard] * n_rows, "packed": pa.nulls(n_rows)}
            )

    assert list(process_partition(generate_batches())) == [(5_000_000, 20 * n_rows)] * 2
    assert max(allocated_bytes[20:]) < 1.25 * 8 * 20 * n_rows


def test_kernel_tests_collapse_only_required_aaf_bin(genes, scores, monkeypatch):
    monkeypatch.setattr(gene_tests, "_coding_masks", lambda _: genes)
    monkeypatch.setattr(NullModels, "fit", lambda *_, **__: scores.null)
    single_bin_sets = gene_tests._build_kernel_sets(scores.table.sparkSession, "")
    assert len({*collect_sorted_rows(scores.table, "aaf_bin")}) == 2 and {
        *collect_sorted_rows(single_bin_sets.scores.table, "aaf_bin")
    } == {("0.01",)}
    result_columns = (
        "gene",
        "n_variants",
        "n_columns",
        "q_skat",
        "q_burden",
        "skato_log10p",
    )
    assert single_bin_sets.n_sets == 6
    assert_same_rows(
        *(
            sets.kernel_tests().select(*result_columns)
            for sets in (single_bin_sets, KernelSets.of(scores))
        )
    )


def capture_collapse_args(genes, monkeypatch):
    """Return the calls that a gene test passes to ``collapse_calls`` and the call count used to size its tasks."""

    def raise_with_args(calls, _, __, n_calls, ___):
        raise RuntimeError(calls, n_calls)

    monkeypatch.setattr(burden, "collapse_calls", raise_with_args)
    with pytest.raises(RuntimeError) as exc_info:
        gene_study.gene_columns(
            *genes, "qt", MaskRules(aaf_bins=(0.01,)), for_kernels=False
        )
    return exc_info.value.args


def test_filters_out_calls_outside_masks_without_extra_shuffle(spark, monkeypatch):
    genotypes, cohort, bundle = make_six_gene_dataset(
        create_session(spark, {BROADCAST_BYTES.setting: 0})
    )
    single_gene_bundle = MaskBundle(
        None, bundle.listed.where("gene = '0'"), bundle.masks
    )
    calls, _ = capture_collapse_args(
        (genotypes, cohort, single_gene_bundle), monkeypatch
    )
    assert collect_sorted_rows(calls.groupBy("variant_idx").count()) == [
        (0, 38),
        (12, 60),
        (6, 39),
    ]
    assert "Exchange" not in get_query_plan(calls)


def test_collapse_task_sizing_includes_missing_calls(genes, monkeypatch):
    assert capture_collapse_args(genes, monkeypatch)[1] == 6 * (38 + 39 + 60)
