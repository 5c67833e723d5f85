"""Optimisations for large cohorts and very large genes match the direct computation."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from locusmill.numerics import cones
from locusmill.numerics.logistic import expit
from locusmill.numerics.normal import LN10, log_chi2_tails
from locusmill.operators import firth
from locusmill.operators.association import (
    SparseColumns,
    score_columns,
    with_score_test,
)
from locusmill.operators.cohort import StudyDesign
from locusmill.operators.null_models import NullModels
from locusmill.queries import gene_tests
from locusmill.runtime.scratch import materialize
from tests.dense_study import QUANTITATIVE, DenseStudy, cauchy, covariance_sqrt
from tests.statistical_checks import GENE, SBAT_TOLERANCE, assert_close, join_expected
from tests.support import as_pandas, assert_same_rows
from tests.test_cohort import build_cohort

N_SAMPLES = 60_000


def create_carriers_df(spark, carriers, key_column):
    pairs = [
        (column, sample)
        for column, samples in enumerate(carriers)
        for sample in samples
    ]
    calls = spark.createDataFrame(
        pd.DataFrame(pairs, columns=[key_column, "sample_idx"])
    )
    return materialize(
        calls.selectExpr(
            "*", "if(sample_idx % 41 = 0, NULL, 1 + int(sample_idx % 13 = 0)) AS dosage"
        )
    )


@pytest.fixture(scope="module")
def people():
    rng = np.random.default_rng(0)
    age = rng.normal(size=N_SAMPLES)
    level = rng.normal(age)
    is_case = rng.uniform(size=N_SAMPLES) < expit(age / 2 - 3)
    return pd.DataFrame({"age": age, "level": level, "ill": 1 * is_case})


@pytest.fixture(scope="module")
def cohort(spark, people):
    return build_cohort(spark, people, StudyDesign(("level",), ("ill",), ("age",)))


def test_firth_refit_strategies_agree(spark, people, cohort, monkeypatch):
    rng = np.random.default_rng(1)
    odds = [1 + (ratio - 1) * people.ill for ratio in (0.01, 4, 1e6)]
    counts = (6, 15, 40, 150, 2000)
    carriers = [
        rng.choice(N_SAMPLES, count, False, weights / weights.sum())
        for count in counts
        for weights in odds
    ]
    calls = create_carriers_df(spark, carriers, "column_id")
    null_models = NullModels.fit(cohort, ["ill"], firth=True)
    scores_df = materialize(
        with_score_test(score_columns(SparseColumns(calls, 7000, 15), null_models))
    )

    def refit():
        refitted_df = firth.with_firth_refit(scores_df, calls, null_models).where(
            "refitted"
        )
        return as_pandas(
            refitted_df.select("column_id", "beta", "se", "chisq", "extra")
        )

    def spy_baselines(df, moments):
        baseline_counts.append(df.count())
        return original_baselines(df, moments)

    with monkeypatch.context() as patch:
        patch.setattr(firth, "MOMENT_TOLERANCE", 0)
        expected = refit()
    assert len(expected) >= 8 and expected.extra.isna().all()

    baseline_counts = []
    original_baselines = firth._baselines
    monkeypatch.setattr(firth, "_baselines", spy_baselines)
    assert_same_rows(refit(), expected, rtol=1e-7)
    assert 0 < baseline_counts[0] < len(expected)

    monkeypatch.setattr(firth, "MOST_FIRST_REACH", 2)
    assert_same_rows(refit(), expected, rtol=1e-7)

    monkeypatch.setattr(firth, "MOST_WIDENINGS", 0)
    failed = refit().dropna(subset="extra")
    assert set(failed.extra) == {firth.NO_FINITE_MAXIMUM} and failed.beta.isna().all()


def test_same_sign_query_handles_gene_with_fifteen_independent_burdens(
    spark, small_study, tmp_path
):
    """The gene's variants cover all three categories in every frequency bin and have overlapping carriers."""
    for path in Path(small_study).iterdir():
        (tmp_path / path.name).write_bytes(path.read_bytes())
    rng = np.random.default_rng(3)
    positions = 1000 + np.arange(270)
    samples = rng.permutation(
        pd.read_parquet(tmp_path / "cohort_samples.parquet").sample_idx
    )[:250]
    variants = pd.DataFrame(
        {
            "variant_idx": positions,
            "chrom": "1",
            "pos": positions,
            "ref": "A",
            "alt": "G",
        }
    )
    variants = variants.assign(
        variant_id=[f"DRAGEN:chr1:{pos}:A:G" for pos in positions], filter_status="PASS"
    )
    calls = [
        (pos, sample)
        for pos in positions
        for sample in rng.choice(samples, (1, 3, 6)[pos % 3], replace=False)
    ]
    excluded_sample = (
        pd.read_parquet(tmp_path / "cohort_samples.parquet")
        .query("psam_line == ''")
        .sample_idx.item()
    )
    calls += [(pos, excluded_sample) for pos in positions]
    protein = {"chrom": "chr1", "uniprot_id": "PWIDE", "transcript_id": "T"}
    tables = {
        "seq_variants": variants,
        "genotype_calls": pd.DataFrame(
            calls, columns=["variant_idx", "sample_idx"]
        ).assign(dosage=np.int32(1)),
        "missense_scores": variants.iloc[:, 2:5].assign(
            **protein, am_pathogenicity=np.float32([0.4, 0.9] * 135)
        ),
        "plof_variants": variants[["variant_id"]][:90].assign(gene="WIDE"),
    }
    for name, table in tables.items():
        table.to_parquet(tmp_path / f"{name}.parquet", index=False)

    actual = as_pandas(gene_tests.same_sign_burden_test(spark, str(tmp_path)))
    expected = DenseStudy(str(tmp_path)).genes(QUANTITATIVE)
    assert (actual.n_masks == 15).all()
    assert_close(actual.drop(columns="log10p"), expected)
    for gene in join_expected(actual, expected, GENE).itertuples():
        draws = rng.standard_normal((40_000, 15)) @ covariance_sqrt(gene.covariance).T
        n_positive = (
            cones.nonnegative_fit(
                draws, np.broadcast_to(gene.covariance, (len(draws), 15, 15))
            )
            > 0
        ).sum(1)
        tails = np.exp(log_chi2_tails(np.array([gene.stat_up, gene.stat_down]), 15))
        simulated = cauchy(
            -np.log10(tails @ np.bincount(n_positive, minlength=16)[1:] / len(draws))
        )
        assert_allclose(gene.got_log10p, simulated, **SBAT_TOLERANCE)
