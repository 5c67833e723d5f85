"""Disk usage, shuffle volume and task memory stay proportional to the input size."""

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from locusmill.operators import covariance, firth
from locusmill.operators.array_matrix import ArrayMatrix
from locusmill.operators.association import SparseColumns, score_columns
from locusmill.operators.burden import burden_dosages
from locusmill.operators.cohort import StudyDesign
from locusmill.operators.masks import MaskBundle, count_sequenced
from locusmill.operators.null_models import NullModels
from locusmill.operators.stacking import StackedModel
from locusmill.operators.tiles import tree_reduce_units
from locusmill.plans.whole_genome import WholeGenomeModel
from locusmill.queries.cohort import assemble_cohort
from locusmill.runtime.arrow import pack, unpacked
from locusmill.runtime.commits import CommittedFolder
from locusmill.runtime.sizing import (
    CELL_CALLS,
    PREDICTION_BYTES,
    SORTED_ROWS,
    create_literal_df,
)
from locusmill.sources.tables import StudyTables
from tests.support import (
    as_pandas,
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
)
from tests.test_cohort import build_cohort


def get_shuffle_bytes(df):
    """Return the total bytes shuffled by a DataFrame's executed plan. The DataFrame must be collected first."""

    def sum_exchange_bytes(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_exchange_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def list_traits_on_disk(folder):
    """Return the sorted traits that have prediction files under a folder."""
    return sorted(
        {
            path.parent.name.removeprefix("phenotype=")
            for path in folder.glob("**/*.parquet")
        }
    )


@pytest.fixture
def tight_disk(spark):
    """Return a session whose disk budget limits block predictions to one trait at a time."""
    session = spark.newSession()
    session.conf.set(PREDICTION_BYTES.setting, 1)
    return session


@pytest.fixture
def blocks_at_level_one(tmp_path, monkeypatch):
    """Record which traits have block predictions on disk at the start of each level 1 fit."""
    traits_per_fit = []
    original_fit = StackedModel.fit

    def spy_fit(*args):
        traits_per_fit.append(list_traits_on_disk(tmp_path / "block_predictions"))
        return original_fit(*args)

    monkeypatch.setattr(StackedModel, "fit", spy_fit)
    return traits_per_fit


def test_level_one_reads_saved_predictions_in_place(spark, small_study, tmp_path):
    tables = StudyTables(spark, small_study)
    cohort = assemble_cohort(tables)
    array = tables["array_genotypes"]
    loco = (
        WholeGenomeModel.prepare(cohort, array, ["height"], str(tmp_path))
        .stack()
        .loco()
    )
    saved_files = {
        path.name for path in tmp_path.glob("block_predictions/**/*.parquet")
    }
    assert (
        saved_files and {Path(path).name for path in loco.inputFiles()} == saved_files
    )
    assert "Exchange" not in get_query_plan(
        loco
    ) and "ExistingRDD" not in get_query_plan(loco)
    with pytest.raises(Exception, match="of other samples or markers"):
        WholeGenomeModel.prepare(
            cohort, array.where("chrom != '1'"), ["height"], str(tmp_path)
        ).stack()


def test_tree_reduce_limits_partial_sums_per_task(spark):
    partial_sums = create_literal_df(
        spark, [(unit, pack(unit)) for unit in range(60)], "unit int, packed binary"
    )
    reduced = tree_reduce_units(partial_sums, 2, 30).toArrow().sort_by("group")
    assert reduced["group"].to_pylist() == [0, 1]
    assert list(unpacked(reduced)) == [sum(range(30)), sum(range(30, 60))]


def test_firth_maximisation_over_many_tiles_has_low_peak_memory():
    """The Fisher information is constant here, so each estimate is the score divided by the information."""
    n_columns, n_tiles, length = 1000, 100, 60
    values = np.tile(np.eye(length)[0], n_columns * n_tiles)
    series = pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, np.int32), values
    )
    series = pa.ListArray.from_arrays(
        np.arange(0, len(series) + 1, n_tiles, np.int32), series
    )
    score = np.linspace(-50, 50, n_columns)
    ones = np.ones(n_columns)
    columns = {
        "trait": ones,
        "column_id": np.arange(n_columns),
        "score": score,
        "low": -ones,
        "high": ones,
    }
    batch = pa.record_batch(columns | {"series": series})
    tracemalloc.start()
    try:
        beta = np.concatenate(
            [fitted["beta"] for fitted in firth._maximise_likelihoods(iter([batch]))]
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert_allclose(beta, score / n_tiles, atol=1e-10)
    assert peak_bytes < values.nbytes / 2


def test_cohort_is_not_replicated_per_column_partition(spark):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    n_samples = 2000
    covariates = tuple("abcdefgh")
    samples = pd.DataFrame(
        rng.normal(size=(n_samples, 9)), columns=["level", *covariates]
    )
    null_models = NullModels.fit(
        build_cohort(session, samples, StudyDesign(("level",), covariates=covariates)),
        ["level"],
    )
    calls = session.range(n_samples).selectExpr(
        "if(id < 100, 0, id div 4) AS column_id",
        "'1' AS chrom",
        "id AS sample_idx",
        "int(nullif(id % 3, 0)) AS dosage",
    )
    coarse_df = score_columns(SparseColumns(calls, n_samples, 500), null_models)
    session.conf.set(CELL_CALLS.setting, 50)
    fine_df = score_columns(SparseColumns(calls, n_samples, 500), null_models)
    assert_same_rows(
        *(as_pandas(scores).drop(columns="loadings") for scores in (fine_df, coarse_df))
    )
    assert 0 < get_shuffle_bytes(fine_df) < 1.5 * get_shuffle_bytes(coarse_df)


def test_count_sequenced_limits_rows_per_partition(spark):
    session = spark.newSession()
    session.conf.set(SORTED_ROWS.setting, 100)
    annotations = session.range(500).selectExpr(
        "'G' gene", "'1' chrom", "string(id % 400) variant_id", "'lof' category"
    )
    variants = session.range(300).selectExpr("string(2 * id) AS variant_id")
    counts_df = count_sequenced(
        MaskBundle(None, annotations, {"M1": ("lof",), "M2": ("lof", "other")}),
        variants,
    )
    assert re.search(
        r"hashpartitioning\(variant_id#\d+, 13\)", get_query_plan(counts_df)
    )
    assert collect_sorted_rows(counts_df) == [
        ("G", "1", "M1", 400, 200),
        ("G", "1", "M2", 400, 200),
    ]


def test_burden_dosages_limits_calls_per_partition(spark):
    session = spark.newSession()
    session.conf.set(CELL_CALLS.setting, 20)
    cohort = build_cohort(
        session, pd.DataFrame({"level": np.arange(20.0)}), StudyDesign(("level",))
    )
    members = session.range(13).selectExpr(
        "'G' gene",
        "'1' chrom",
        "'M' mask_name",
        "'0.01' aaf_bin",
        "id variant_idx",
        "20L mac",
    )
    calls = session.range(260).selectExpr(
        "id div 20 AS variant_idx", "id % 20 AS sample_idx", "1 AS dosage"
    )
    burdens = burden_dosages(calls, members, cohort)
    assert re.search(
        r"hashpartitioning\(gene#\d+, chrom#\d+, sample_idx#\d+L, 13\)",
        get_query_plan(burdens),
    )
    assert collect_sorted_rows(burdens, "max_dosage", "sum_dosage") == [(1, 13)] * 20


def test_cleanup_preserves_commits_from_other_runs(spark, tmp_path):
    first_writer, second_writer = (
        CommittedFolder(spark, str(tmp_path)) for _ in range(2)
    )
    for folder in (first_writer, second_writer):
        with folder.commit() as commit:
            Path(commit.path("rows")).mkdir(parents=True)
    first_commit = first_writer.commits()[0]
    second_writer.discard_own("rows")
    assert second_writer.commits() == [first_commit]
    assert list((tmp_path / "rows").iterdir()) == [Path(first_commit.path("rows"))]


def compute_products(spark, n_covariates, calls, n_samples=2000):
    """Compute the cross products for a single family in which columns 0 and 1 each have their own slot."""
    names = tuple(f"x{i}" for i in range(n_covariates))
    samples = pd.DataFrame(
        np.random.default_rng(0).normal(size=(n_samples, 1 + len(names))),
        columns=["level", *names],
    )
    null_models = NullModels.fit(
        build_cohort(spark, samples, StudyDesign(("level",), covariates=names)),
        ["level"],
    )
    slots = spark.range(2).selectExpr(
        *(
            "0 trait",
            "7L family",
            "2 width",
            "10L set_alleles",
            "id column_id",
            "0 stratum",
            "int(id) slot",
        ),
        *("double(id + 2) coefficient", "0.25D a1freq"),
    )
    return covariance._compute_cross_products(
        slots, SparseColumns(calls, calls.count(), 2), null_models
    )


def test_covariance_computation_does_not_shuffle_covariates(spark):
    calls = spark.range(20).selectExpr(
        "id % 2 AS column_id", "id div 2 AS sample_idx", "1 AS dosage"
    )
    baseline_df, many_covariates_df = (
        compute_products(spark, n_covariates, calls) for n_covariates in (1, 20)
    )
    assert [
        sum(row.product for row in df.collect())
        for df in (baseline_df, many_covariates_df)
    ] == [60, 60]
    assert (
        0 < get_shuffle_bytes(many_covariates_df) < 1.1 * get_shuffle_bytes(baseline_df)
    )


def test_packed_rows_are_shuffled_only_by_cell(spark, small_study, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = StudyTables(session, small_study)
    model = WholeGenomeModel.prepare(
        assemble_cohort(tables), tables["array_genotypes"], ["gout"], str(tmp_path)
    )
    matrix = ArrayMatrix.decode(
        model.packed_rows,
        model.panel,
        model.panel.slabs(100),
        model.layout,
        model.tiles.table,
    )
    assert not re.search(
        r"hashpartitioning\((marker_id|array_batch)", get_query_plan(matrix.cells)
    )


def test_unpaired_calls_are_not_shuffled_to_tiles(spark):
    paired = spark.range(4).selectExpr(
        "id % 2 AS column_id", "id div 2 AS sample_idx", "if(id < 3, 1, NULL) AS dosage"
    )
    unpaired = spark.range(2, 2000).selectExpr(
        "id % 2 AS column_id", "id AS sample_idx", "1 AS dosage"
    )
    baseline_df, all_calls_df = (
        compute_products(spark, 1, calls) for calls in (paired, paired.union(unpaired))
    )
    assert [
        sum(row.product for row in df.collect()) for df in (baseline_df, all_calls_df)
    ] == [9, 9]
    assert 0 < get_shuffle_bytes(all_calls_df) < 1.1 * get_shuffle_bytes(baseline_df)
