"""Variant set tests materialize and shuffle only the rows and columns they need."""

import re

import numpy as np
import pandas as pd
import pytest

from locusmill.operators import covariance
from locusmill.operators.burden import GeneColumns, MaskRules
from locusmill.operators.cohort import StudyDesign
from locusmill.operators.gene_maps import GeneMap
from locusmill.operators.gene_tests import GeneScores, KernelSets
from locusmill.operators.null_models import NullModels
from locusmill.queries import gene_tests
from locusmill.runtime.joins import LOOKUP_BYTES
from locusmill.runtime.sizing import BROADCAST_BYTES
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows
from tests.test_cohort import build_cohort
from tests.test_large_models import create_session
from tests.test_scratch_and_memory import get_shuffle_bytes


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    return create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(scope="module")
def columns_and_null(session):
    """Return gene columns and null models for two genes with three variants each and twenty carriers per variant."""
    samples = pd.DataFrame({"level": np.random.default_rng(0).normal(size=200)})
    members = session.range(6).selectExpr(
        "string(id % 2) gene",
        "'1' chrom",
        "'M' mask_name",
        "'0.01' aaf_bin",
        "id variant_idx",
        "20L mac",
    )
    calls = session.range(120).selectExpr(
        "id div 20 AS variant_idx", "id % 70 AS sample_idx", "1 AS dosage"
    )
    null_models = NullModels.fit(
        build_cohort(session, samples, StudyDesign(("level",))), ["level"]
    )
    return (
        GeneColumns.collapse(calls, members, MaskRules(), for_kernels=True),
        null_models,
    )


def test_columns_are_joined_to_sets_and_ranked_in_one_shuffle(
    session, columns_and_null
):
    sets = KernelSets.of(GeneScores.compute(*columns_and_null))
    session.conf.set(LOOKUP_BYTES.setting, 0)
    try:
        plan = get_query_plan(sets.kernel_tests())
    finally:
        session.conf.unset(LOOKUP_BYTES.setting)
    assert len(re.findall(r"\) Exchange\nInput .*loadings#", plan)) == 1


def test_wide_set_linkage_does_not_shuffle_calls_from_other_sets(session):
    members = session.range(2).selectExpr(
        "0 trait", "7L family", "id column_id", "20L n_alleles", "100L n"
    )
    calls = session.range(5000).selectExpr(
        "id div 10 AS column_id", "id % 10 AS sample_idx", "1 AS dosage"
    )
    baseline_df, all_calls_df = (
        covariance._estimate_linkage(members, 2, df)
        for df in (calls.where("column_id < 2"), calls)
    )
    assert (
        collect_sorted_rows(baseline_df)
        == collect_sorted_rows(all_calls_df)
        == [(0, 7, column, pytest.approx(1.8)) for column in (0, 1)]
    )
    assert 0 < get_shuffle_bytes(all_calls_df) == get_shuffle_bytes(baseline_df)


@pytest.mark.parametrize("budget", [BROADCAST_BYTES.default, 0])
def test_scores_of_large_protein_do_not_cause_partition_skew(spark, budget):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    session = create_session(spark, settings | {BROADCAST_BYTES.setting: budget})
    scores = session.range(40_000, numPartitions=4).selectExpr(
        "id AS pos", "if(id < 10, NULL, 'P1') AS uniprot_id"
    )
    gene_map = GeneMap.by_protein(
        session.range(3).selectExpr("'P' || id AS entry", "'G' || id AS gene_names")
    )
    assigned_df = gene_map.assign(scores).selectExpr(
        "gene", "spark_partition_id() AS task"
    )
    genes, sizes = zip(
        *collect_sorted_rows(
            assigned_df.groupBy("gene", "task").count(), "gene", "count"
        ),
        strict=True,
    )
    assert set(genes) == {"G1"} and sum(sizes) == 39_990 and max(sizes) < 20_000


def test_acatv_does_not_materialize_loadings(session, columns_and_null, monkeypatch):
    (columns, null_models), stored_columns, original_of = (
        columns_and_null,
        [],
        KernelSets.of,
    )
    expected_df = (
        original_of(GeneScores.compute(columns, null_models))
        .acatv_tests()
        .withColumnRenamed("acatv_log10p", "log10p")
    )
    monkeypatch.setattr(gene_tests, "_coding_masks", lambda _: (None, None, None))
    monkeypatch.setattr(gene_tests, "gene_columns", lambda *_: columns)
    monkeypatch.setattr(NullModels, "fit", lambda *_, **__: null_models)
    monkeypatch.setattr(
        KernelSets,
        "of",
        lambda scores: stored_columns.extend(scores.table.columns)
        or original_of(scores),
    )
    actual_df = gene_tests.acatv_test(session, "")
    assert (
        "score" in stored_columns
        and "loadings" not in stored_columns
        and actual_df.count() == 2
    )
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))
