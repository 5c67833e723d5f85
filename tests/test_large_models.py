"""Correctness and query plan scalability for wide design matrices, large marker panels and large cohorts."""

import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from locusmill.operators import ancestry
from locusmill.operators.array_matrix import ArrayMatrix
from locusmill.operators.association import case_control_counts
from locusmill.operators.block_ridge import BLOCK_PREDICTIONS_SCHEMA
from locusmill.operators.burden import MaskRules, mask_members
from locusmill.operators.cohort import StudyDesign
from locusmill.operators.cohort_tiles import CohortTiles
from locusmill.operators.null_models import NullModels, fit_least_squares
from locusmill.operators.stacking import StackedModel
from locusmill.operators.variant_qc import compute_allele_statistics
from locusmill.queries import gene_tests, genotypes
from locusmill.runtime import sizing
from locusmill.runtime.sizing import create_literal_df
from locusmill.sources.tables import StudyTables
from tests.dense_study import BINARY, inverse, logistic
from tests.statistical_checks import components_span_the_leading_eigenvalues
from tests.support import as_pandas, get_query_plan
from tests.test_cohort import build_cohort


def create_session(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def test_null_model_fits_wide_design_matrix(spark):
    rng = np.random.default_rng(0)
    samples = pd.DataFrame(
        {"site": np.arange(4200) % 140, "age": rng.normal(size=4200)}
    )
    samples["ill"] = 1 * (rng.logistic(size=4200) < samples.age / 2)
    cohort = build_cohort(
        spark,
        samples,
        StudyDesign(binary=("ill",), covariates=("age",), categorical=("site",)),
    )
    (fit,) = NullModels.fit(cohort, ["ill"]).fits
    indicators = [samples.site == int(level) for level in cohort.levels["site"][1:]]
    x = np.column_stack([np.ones(4200), samples.age, *indicators])
    assert len(cohort.terms) == 141
    assert_allclose(fit.coefficients[0], logistic(x, samples.ill.to_numpy()), atol=1e-7)


@pytest.mark.slow
def test_stacked_model_fits_thousands_of_predictors(spark):
    """With few samples, each leave-one-out fit is cheap to recompute in its dual form."""
    rng = np.random.default_rng(1)
    n_samples = 40
    n_blocks = 1650
    values = rng.normal(size=(n_blocks, 5, n_samples))
    chroms = np.repeat(["1", "2"], n_blocks // 2)
    cohort = build_cohort(
        spark,
        pd.DataFrame({"level": values[:9].sum(axis=(0, 1))}),
        StudyDesign(("level",)),
    )
    tiles = CohortTiles.pack(
        replace(
            cohort,
            table=cohort.table.withColumns({"tile": F.lit(0), "training": F.lit(True)}),
        ),
        *(["level"], 1, ["training"]),
    )
    fits = fit_least_squares(tiles)
    samples = np.arange(n_samples).tobytes()
    rows = [
        (chroms[block], block, 0, samples, values[block].tobytes(), "level")
        for block in range(n_blocks)
    ]
    model = StackedModel.fit(
        create_literal_df(spark, rows, BLOCK_PREDICTIONS_SCHEMA),
        n_blocks,
        tiles,
        fits,
        grid=(0.5,),
    )

    z = values.reshape(-1, n_samples).T
    z = (z - z.mean(axis=0)) / z.std(axis=0, ddof=1)
    y = as_pandas(cohort.responses(["level"])).sort_values("sample_idx").y.to_numpy()
    expected = []
    for sample in range(n_samples):
        z_train = np.delete(z, sample, axis=0)
        y_train = np.delete(y - y.mean(), sample)
        terms = z[sample] * (
            z_train.T
            @ inverse(z_train @ z_train.T + z.shape[1] * np.eye(n_samples - 1))
            @ y_train
        )
        expected.append([terms[np.repeat(chroms != chrom, 5)].sum() for chrom in "123"])
    assert model.n_predictors == 8250
    assert_allclose(
        np.stack(as_pandas(model.loco()).sort_values("sample_idx").loco)[:, :3],
        expected,
        atol=1e-10,
    )


def test_pca_with_small_subspace_converges_or_raises(
    spark, small_study, dense, monkeypatch
):
    tables = StudyTables(
        create_session(spark, {sizing.TILE_BYTES.setting: 1}), small_study
    )
    matrix = ArrayMatrix.of_all_samples(
        tables["array_genotypes"], tables["cohort_samples"]
    )
    monkeypatch.setattr(ancestry, "EXTRA_DIRECTIONS", 28)
    components_span_the_leading_eigenvalues(
        as_pandas(ancestry.principal_components(matrix)), dense
    )
    monkeypatch.setattr(ancestry, "MOST_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        ancestry.principal_components(matrix)


def test_passes_over_cached_array_shuffle_only_models(spark, small_study):
    tables = StudyTables(spark, small_study)
    with ArrayMatrix.of_all_samples(
        tables["array_genotypes"], tables["cohort_samples"]
    ).kept_by_band() as matrix:
        models = create_literal_df(spark, [(0, b"")], "slab int, packed binary")
        plan_tree = get_query_plan(
            matrix.apply(lambda *_: (), "n int", models)
        ).partition("\n\n")[0]
    plan_above_cache, cache_scan, _ = plan_tree.partition("InMemoryTableScan")
    assert cache_scan and "Exchange" not in plan_above_cache


def test_calls_are_not_shuffled_by_sample(spark, small_study):
    tables = StudyTables(
        create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), small_study
    )
    calls, cohort, bundle = gene_tests._coding_masks(tables)
    members = mask_members(calls, cohort, bundle, MaskRules())
    for df in (
        compute_allele_statistics(calls),
        case_control_counts(calls, cohort, BINARY),
        members,
    ):
        assert not re.search(r"hashpartitioning\(sample_idx", get_query_plan(df))
    # The plan tree lists the aggregation above the semi join that filters calls to annotated variants.
    assert re.search(
        r"HashAggregate.*BroadcastHashJoin LeftSemi",
        get_query_plan(members).partition("\n\n")[0],
        re.S,
    )
