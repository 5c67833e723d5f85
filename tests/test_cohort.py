"""Tests for sample files, cohort reports, and null models with degenerate traits and designs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from locusmill.operators.association import (
    SparseColumns,
    score_columns,
    with_score_test,
)
from locusmill.operators.cohort import Cohort, StudyDesign
from locusmill.operators.null_models import NullModels
from locusmill.operators.stacking import LOCO_SCHEMA
from locusmill.plans.study import check_traits
from locusmill.queries.cohort import DESIGN, assemble_cohort, analysis_cohort
from locusmill.runtime.sizing import create_literal_df
from locusmill.sources.sample_files import (
    read_sample_attributes,
    read_sample_sheet,
    write_sample_sheet,
)
from locusmill.sources.tables import StudyTables
from tests.dense_study import logistic
from tests.support import (
    read_output_lines,
    read_latest_report,
    collect_sorted_rows,
    write_text_file,
)


def build_cohort(spark, samples, design):
    df = spark.createDataFrame(
        samples.assign(sample_idx=samples.index, iid=samples.index.astype(str))
    )
    df = df.withColumn("fid", df.iid)
    return Cohort.assemble(df.select("sample_idx", "iid"), df, df, design)


@pytest.mark.parametrize(
    ("layout", "lines"),
    [
        ("headerless", ["7 8 0 0 2 -9", " -03\t1 "]),
        ("headered", ["#IID SEX", "7\t2", "-03"]),
    ],
)
def test_sample_sheet_repair_preserves_row_order(spark, tmp_path, layout, lines):
    sample_sheet = read_sample_sheet(
        spark, write_text_file(tmp_path / "raw.psam", *lines), layout
    )
    write_sample_sheet(sample_sheet, f"{tmp_path}/repaired.psam")
    assert collect_sorted_rows(sample_sheet) == [
        (0, "7", "7", "2"),
        (1, "-03", "-03", None),
    ]
    assert read_output_lines(tmp_path / "repaired.psam") == [
        "#FID IID SEX",
        "7 7 2",
        "-03 -03 NA",
    ]


def test_assembles_cohort_from_text_files(spark, tmp_path):
    sample_sheet = read_sample_sheet(spark, write_text_file(tmp_path / "s", *"abcde"))
    pheno_path = write_text_file(
        tmp_path / "p",
        "#FID IID fev1.pct",
        "a a 1",
        "b  b\t5",
        "c c 5",
        "d d 9",
        "e e 2",
    )
    covar_path = write_text_file(
        tmp_path / "c",
        "FID IID Age site",
        "a a 4 2",
        "b b 5 10",
        "c c 6 2",
        "d d 7 2",
        "e e NA 3",
    )
    phenotypes = read_sample_attributes(spark, pheno_path)
    covariates = read_sample_attributes(spark, covar_path)
    design = StudyDesign(
        quantitative=("fev1.pct",), covariates=("Age", "site"), categorical=("site",)
    )

    cohort = Cohort.assemble(sample_sheet, phenotypes, covariates, design)
    assert (cohort.terms, cohort.excluded) == (
        ["intercept", "Age", "site=2"],
        {"incomplete covariates": 1},
    )
    z_scores = [
        y
        for _, y in collect_sorted_rows(
            cohort.responses(design.traits), "sample_idx", "y"
        )
    ]
    assert z_scores == pytest.approx([-1.049131, 0, 0, 1.049131], abs=1e-6)
    with pytest.raises(ValueError, match="lacks the covariates .'weight'"):
        Cohort.assemble(
            sample_sheet,
            phenotypes,
            covariates,
            replace(design, covariates=("weight",)),
        )


def test_reports_exclusions_and_quarantines_conflicting_ids(
    spark, small_study, tmp_path
):
    analysis_cohort(spark, small_study, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/conflicting_ids")) == [
        ("p16", "phenotypes"),
        ("p19", "covariates"),
    ]
    assert read_latest_report(tmp_path, "cohort")["excluded"] == {
        "no phenotype row": 4,
        "no covariate row": 1,
        "conflicting phenotype rows": 1,
        "conflicting covariate rows": 1,
        "incomplete covariates": 3,
    }


def test_rejects_binary_trait_coded_as_one_and_two(spark, small_study, tmp_path):
    design = replace(DESIGN, binary=("gout", "statin_use"), refuse_invalid_traits=True)
    cohort = replace(assemble_cohort(StudyTables(spark, small_study)), design=design)
    with pytest.raises(ValueError, match=r"\['statin_use'\]"):
        check_traits(cohort, design.traits, str(tmp_path))


def test_handles_degenerate_traits_and_collinear_covariates(spark, caplog):
    rng = np.random.default_rng(0)
    age = rng.normal(50, 9, 300)
    in_small_group = np.arange(300) < 3
    samples = pd.DataFrame(
        {
            "age": age,
            "seconds": 3e7 * age,
            "zero": 0.0,
            "group": np.where(in_small_group, "few", "many"),
        }
    )
    samples = samples.assign(
        plain=rng.normal(size=300),
        constant=4.0,
        scarce=np.where(np.arange(300) < 2, age, np.nan),
    )
    samples = samples.assign(
        ordinary=np.arange(300) % 2, separated=1 * (age > 50), empty=np.nan
    )
    samples["no_case_in_group"] = samples.ordinary * ~in_small_group
    binary_traits = ("ordinary", "separated", "no_case_in_group", "empty")
    design = StudyDesign(
        ("plain", "constant", "scarce"),
        binary_traits,
        ("age", "seconds", "zero"),
        ("group",),
    )

    null_models = NullModels.fit(build_cohort(spark, samples, design), design.traits)
    assert [(fit.phenotype, fit.rank, fit.exists) for fit in null_models.fits] == [
        ("plain", 3, True),
        ("ordinary", 3, True),
        ("separated", 3, False),
        ("no_case_in_group", 3, False),
    ]
    assert null_models.not_converged() == {
        "separated": ["all"],
        "no_case_in_group": ["all"],
    }
    assert (
        "separated did not converge" in caplog.text
        and "constant is left out" in caplog.text
    )

    calls = spark.range(0, 300, 9).selectExpr(
        "1L AS column_id", "'1' AS chrom", "id AS sample_idx", "1 AS dosage"
    )
    results = with_score_test(score_columns(SparseColumns(calls, 34, 34), null_models))
    assert collect_sorted_rows(results.where("log10p IS NULL"), "phenotype", "n") == [
        ("no_case_in_group", 300),
        ("separated", 300),
    ]


def test_trait_without_finite_fit_does_not_require_loco_predictions(spark):
    samples = pd.DataFrame(
        {
            "age": np.arange(60.0),
            "ill": 1 * (np.arange(60) > 40),
            "odd": np.arange(60) % 2,
        }
    )
    cohort = build_cohort(
        spark, samples, StudyDesign(binary=("ill", "odd"), covariates=("age",))
    )
    empty_predictions = create_literal_df(spark, [], LOCO_SCHEMA)
    assert (
        NullModels.fit(cohort, ["ill"], empty_predictions, firth=True)
        .coefficient_table()
        .isEmpty()
    )
    with pytest.raises(ValueError, match="lack 60 of odd's 60 samples"):
        NullModels.fit(cohort, ["odd"], empty_predictions)


def test_firth_null_model_converges_when_offsets_cause_near_separation(spark):
    rng = np.random.default_rng(4)
    samples = (
        pd.DataFrame(rng.normal(size=(180, 12)))
        .add_prefix("x")
        .assign(ill=1 * (np.arange(180) < 30))
    )
    offset = 5 * samples.ill + rng.normal(0, 1.8, 180)
    loco = pd.DataFrame(
        {
            "phenotype": "ill",
            "sample_idx": samples.index,
            "loco": [[value] * 23 for value in offset],
        }
    )
    cohort = build_cohort(
        spark,
        samples,
        StudyDesign(binary=("ill",), covariates=tuple(samples.columns[:-1])),
    )

    (fit,) = NullModels.fit(
        cohort, ["ill"], spark.createDataFrame(loco), firth=True
    ).fits
    x = np.column_stack([np.ones(180), samples.iloc[:, :-1]])
    expected = logistic(x, samples.ill.to_numpy(), offset.to_numpy(), firth=True)
    assert fit.firth_coefficients[0] == pytest.approx(expected, abs=1e-7)
