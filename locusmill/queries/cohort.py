"""Queries on cohort samples, traits and covariates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusmill.operators.cohort import (
    Cohort,
    StudyDesign,
    repair_sample_sheet,
    trait_name,
)
from locusmill.operators.cohort_tiles import CohortTiles
from locusmill.operators.null_models import fit_least_squares, compute_residuals
from locusmill.plans.study import audit_cohort
from locusmill.runtime.scratch import resolve_output_folder
from locusmill.sources.sample_files import write_sample_sheet
from locusmill.sources.tables import StudyTables

# Study design for the built-in queries. Adjusts for sex, age and ten genetic principal components.
DESIGN = StudyDesign(
    quantitative=("height", "ldl_adj", "crp"),
    binary=("diabetes", "gout"),
    covariates=("sex", "age_at_recruitment", *(f"gpc{i}" for i in range(1, 11))),
    categorical=("sex",),
    refuse_invalid_traits=False,
)


def assemble_cohort(tables: StudyTables) -> Cohort:
    return Cohort.assemble(
        tables["cohort_samples"], tables["phenotypes"], tables["covariates"], DESIGN
    )


def sample_sheet_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the raw sample sheet as FID, IID and sex, preserving the sample order the genotypes depend on."""
    sample_sheet = repair_sample_sheet(StudyTables(spark, data_dir)["cohort_samples"])
    write_sample_sheet(
        sample_sheet, f"{resolve_output_folder(spark, out_dir)}/samples.psam"
    )
    return sample_sheet.select("sample_idx", "fid", "iid", "sex")


def analysis_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the samples that have one row of traits and one of complete covariates, and report the others."""
    tables = StudyTables(spark, data_dir)
    cohort_inputs = (
        tables[name] for name in ("cohort_samples", "phenotypes", "covariates")
    )
    cohort = audit_cohort(*cohort_inputs, DESIGN, resolve_output_folder(spark, out_dir))
    return cohort.table.select(
        "sample_idx",
        "iid",
        "covariates.sex",
        "covariates.age_at_recruitment",
        *(cohort.trait_value(name).alias(name) for name in DESIGN.quantitative),
        *(cohort.trait_value(name).cast("int").alias(name) for name in DESIGN.binary),
    )


def trait_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each phenotype column is a valid binary or quantitative trait."""
    return assemble_cohort(StudyTables(spark, data_dir)).validate_traits()


def rank_inverse_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average ranks and rank-based inverse normal scores for each quantitative trait."""
    z_scores = (
        assemble_cohort(StudyTables(spark, data_dir))
        .responses(DESIGN.quantitative)
        .withColumnRenamed("y", "z")
    )
    return z_scores.select(
        trait_name(DESIGN.quantitative), "sample_idx", "raw_value", "avg_rank", "z"
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the covariate design matrix, with one row per analysed sample and model term."""
    return assemble_cohort(StudyTables(spark, data_dir)).design_matrix()


def trait_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trait's raw and scaled residuals from a least-squares fit on the design matrix."""
    tiles = CohortTiles.hashed(
        assemble_cohort(StudyTables(spark, data_dir)), DESIGN.traits
    )
    return compute_residuals(tiles, fit_least_squares(tiles))
