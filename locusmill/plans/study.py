"""Inputs, cohort assembly and null models shared by single-variant and gene studies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.operators.cohort import Cohort, StudyDesign, find_conflicting_ids
from locusmill.operators.firth import DEFAULT_REFIT_P_THRESHOLD
from locusmill.operators.markers import DEFAULT_BLOCK_SIZE
from locusmill.operators.null_models import NullModels
from locusmill.operators.results import BINARY, QUANTITATIVE
from locusmill.operators.variant_qc import Genotypes
from locusmill.plans.whole_genome import DEFAULT_TRAITS_PER_COMMIT, fit_loco
from locusmill.runtime.files import StoredPath
from locusmill.runtime.parallel import run_concurrently
from locusmill.runtime.reports import warn_if_any, write_report
from locusmill.runtime.sizing import COMMIT_CALLS, collect_with_limit, num_chunks
from locusmill.sources.text_files import write_table

# Marker file that records which version of the results a merged table contains. Spark's readers ignore it.
_COVERED = "_covered"


@dataclass(frozen=True)
class CohortInputs:
    """Input tables for a study's null models. ``array`` is optional if saved ``loco`` predictions are provided.

    Imported predictions may cover only ``loco_chromosomes``, in which case the other chromosomes are not tested.
    """

    samples: DataFrame
    phenotypes: DataFrame
    covariates: DataFrame
    array: DataFrame | None = None
    loco: DataFrame | None = None
    loco_chromosomes: Sequence[str] | None = None

    def cohort(self, design: StudyDesign) -> Cohort:
        return Cohort.assemble(self.samples, self.phenotypes, self.covariates, design)

    def predicts(self, chrom: str) -> bool:
        return self.loco_chromosomes is None or chrom in self.loco_chromosomes

    def fingerprinted_cohort(
        self, design: StudyDesign, kind: str
    ) -> tuple[Cohort, dict[str, int | None]]:
        """Return the cohort and fingerprints of all null model inputs, which must match when a run is resumed."""
        if self.loco is not None:
            source = self.loco.where(
                F.col("phenotype").isin(*get_traits_of_kind(design, kind))
            )
        elif (source := self.array) is None:
            raise ValueError("a study needs array genotypes or saved predictions")
        hash_df = source.select(F.bit_xor(F.xxhash64(*sorted(source.columns))))
        cohort, (source_hash,) = run_concurrently(
            source.sparkSession, lambda: self.cohort(design), hash_df.first
        )
        return cohort, {"cohort": cohort.fingerprint, "predictions": source_hash}


@dataclass(frozen=True, kw_only=True)
class StudyInputs(CohortInputs):
    """Cohort inputs plus the samples' sequence ``genotypes``."""

    genotypes: Genotypes

    @classmethod
    def of(
        cls, genotypes: Genotypes, *tables: DataFrame, **first_stage_inputs: Any
    ) -> StudyInputs:
        return cls(
            genotypes.samples, *tables, **first_stage_inputs, genotypes=genotypes
        )


@dataclass(frozen=True, kw_only=True)
class StudyOptions:
    """Options common to all studies.

    A run commits its progress every ``traits_per_commit`` traits in the first stage, and then every
    ``units_per_commit`` chunks or chromosomes, which by default is derived from the number of calls. ``merge`` also
    writes all results as one Parquet table.
    """

    block_size: int = DEFAULT_BLOCK_SIZE
    refit_below: float = DEFAULT_REFIT_P_THRESHOLD
    merge: bool = False
    units_per_commit: int | None = None
    traits_per_commit: int = DEFAULT_TRAITS_PER_COMMIT

    def commit_size(self, n_units: int, calls: DataFrame) -> int:
        return self.units_per_commit or num_chunks(
            n_units, num_chunks(calls.count(), COMMIT_CALLS.of(calls))
        )

    def settings(self, design: StudyDesign, kind: str) -> dict:
        """Return the settings that affect the results and must therefore match when a run is resumed."""
        excluded = ("merge", "units_per_commit", "traits_per_commit")
        model = {
            "traits": get_traits_of_kind(design, kind),
            "numeric": design.numeric,
            "categorical": design.categorical,
        }
        return (
            {
                name: value
                for name, value in asdict(self).items()
                if name not in excluded
            }
            | model
            | {"kind": kind}
        )


def get_traits_of_kind(design: StudyDesign, kind: str) -> tuple[str, ...]:
    traits = {QUANTITATIVE: design.quantitative, BINARY: design.binary}.get(kind)
    if not traits:
        raise ValueError(
            f"the design has no traits of kind {kind!r}; the kinds are {QUANTITATIVE!r} and {BINARY!r}"
        )
    return traits


def check_traits(cohort: Cohort, traits: Sequence[str], out_dir: str) -> None:
    """Write the cohort report, and raise or warn if a trait's values are invalid for its kind."""
    spark = cohort.table.sparkSession
    design = cohort.design
    invalid = sorted(
        row.phenotype
        for row in collect_with_limit(
            cohort.validate_traits(traits), len(traits), "traits"
        )
        if not (
            row.valid_binary
            if row.phenotype in design.binary
            else row.valid_quantitative
        )
    )
    write_report(
        spark,
        out_dir,
        "cohort",
        analysed=cohort.size,
        excluded=cohort.excluded,
        invalid_traits=invalid,
    )
    message = f"traits are binary but not coded 0/1, or quantitative with fewer than three values: {invalid}"
    if invalid and design.refuse_invalid_traits:
        raise ValueError(f"{len(invalid)} {message}")
    warn_if_any(len(invalid), message)


def run_with_trait_checks[T](
    cohort: Cohort, traits: Sequence[str], out_dir: str, func: Callable[[], T]
) -> T:
    """Run ``func`` after :func:`check_traits`, or concurrently with it if invalid traits cannot fail the job."""
    if cohort.design.refuse_invalid_traits:
        check_traits(cohort, traits, out_dir)
        return func()
    return run_concurrently(
        cohort.table.sparkSession, func, lambda: check_traits(cohort, traits, out_dir)
    )[0]


def fit_and_report_null_models(
    cohort: Cohort, traits: Sequence[str], loco: DataFrame, out_dir: str, firth: bool
) -> NullModels:
    """Fit a null model per trait and chromosome, and report those that do not converge."""
    null_models = NullModels.fit(cohort, traits, loco, firth)
    write_report(
        loco.sparkSession,
        out_dir,
        "null_models",
        not_converged=null_models.not_converged(),
    )
    return null_models


def polygenic_null(
    cohort: Cohort, inputs: CohortInputs, kind: str, out_dir: str, options: StudyOptions
) -> NullModels:
    """Validate the traits, fit or load their LOCO predictions, and fit a null model per trait and chromosome."""
    traits = get_traits_of_kind(cohort.design, kind)

    def fit_null_models() -> NullModels:
        loco = inputs.loco
        if loco is None:
            sizes = options.block_size, options.traits_per_commit
            loco = fit_loco(
                cohort, inputs.array, traits, out_dir, *sizes, keep_blocks=False
            )
        return fit_and_report_null_models(
            cohort, traits, loco, out_dir, firth=kind == BINARY
        )

    return run_with_trait_checks(cohort, traits, out_dir, fit_null_models)


def write_merged(results: DataFrame, version: str, path: str) -> None:
    """Write ``results`` as one Parquet table partitioned by phenotype, unless the table is already at ``version``.

    A table with a different version is moved to a hidden path once the new one is complete.
    """
    target = StoredPath(results.sparkSession, path)
    has_version_file = target.child(_COVERED).exists()
    if has_version_file and target.child(_COVERED).read_text() == version:
        return
    staging = target.hidden_sibling()
    results.hint("rebalance", "phenotype").write.parquet(
        staging.location, partitionBy="phenotype"
    )
    staging.child(_COVERED).write_text(version)
    if has_version_file:
        target.rename(target.hidden_sibling("superseded"))
    staging.rename(target)


def audit_cohort(
    samples: DataFrame,
    phenotypes: DataFrame,
    covariates: DataFrame,
    design: StudyDesign,
    out_dir: str,
) -> Cohort:
    """Assemble the cohort, set conflicting ids aside in ``<out_dir>/conflicting_ids`` and report the exclusions."""
    cohort, _ = run_concurrently(
        samples.sparkSession,
        lambda: Cohort.assemble(samples, phenotypes, covariates, design),
        lambda: write_table(
            find_conflicting_ids(phenotypes, covariates), f"{out_dir}/conflicting_ids"
        ),
    )
    write_report(
        samples.sparkSession,
        out_dir,
        "cohort",
        analysed=cohort.size,
        excluded=cohort.excluded,
    )
    return cohort
