"""Build the analysis cohort: sample selection, trait values and the design matrix."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.functions.probability import normal_quantile
from locusmill.functions.text import split_on_whitespace
from locusmill.operators.ordering import running_total
from locusmill.runtime.joins import join_lookup
from locusmill.runtime.parallel import run_concurrently
from locusmill.runtime.scratch import materialize_with_count, materialize_with_metrics
from locusmill.runtime.sizing import create_literal_df

type SheetLayout = Literal["headerless", "headered"]
# Zero-based index of the sex field in each sample sheet layout.
_SEX_FIELD = {"headerless": 4, "headered": 1}

# Sample exclusion reasons and their SQL conditions. The first matching rule determines the reason.
_EXCLUSION_RULES = {
    "no phenotype row": "traits_conflict IS NULL",
    "no covariate row": "covariates_conflict IS NULL",
    "conflicting phenotype rows": "traits_conflict",
    "conflicting covariate rows": "covariates_conflict",
    "incomplete covariates": "NOT covariates_complete",
}
# Blom's offset for rank-based normal scores.
RANK_OFFSET = 3 / 8


@dataclass(frozen=True)
class StudyDesign:
    """The traits of a study and the covariates that all its models adjust for.

    A covariate named in both lists is categorical. With ``refuse_invalid_traits``, a job fails before fitting
    if a binary trait isn't coded 0/1 or a quantitative one has fewer than three distinct values; otherwise it warns.
    """

    quantitative: tuple[str, ...] = ()
    binary: tuple[str, ...] = ()
    covariates: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    refuse_invalid_traits: bool = True

    @property
    def traits(self) -> tuple[str, ...]:
        return (*self.quantitative, *self.binary)

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.covariates if name not in self.categorical)


def repair_sample_sheet(
    samples: DataFrame, layout: SheetLayout = "headerless"
) -> DataFrame:
    """Replace ``psam_line`` with parsed ``fid``, ``iid`` and ``sex`` columns. Both IDs come from the first field."""
    fields = split_on_whitespace("psam_line")
    columns = {
        "fid": F.get(fields, 0),
        "iid": F.get(fields, 0),
        "sex": F.get(fields, _SEX_FIELD[layout]),
    }
    return samples.withColumns(columns).drop("psam_line")


def align_samples(
    samples: DataFrame,
    phenotypes: DataFrame,
    covariates: DataFrame,
    design: StudyDesign,
) -> DataFrame:
    """Left-join ``traits`` and ``covariates`` structs onto a repaired sample sheet and add any ``exclusion`` reason."""
    _require_columns(phenotypes, design.traits, "traits")
    _require_columns(covariates, (*design.numeric, *design.categorical), "covariates")
    completeness_checks = [
        f"{_finite_or_null_sql(_covariate_sql(name))} IS NOT NULL"
        for name in design.numeric
    ]
    completeness_checks += [
        f"{_covariate_sql(name)} IS NOT NULL" for name in design.categorical
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _EXCLUSION_RULES.items()
    )
    return (
        samples.join(_deduplicate_by_iid(phenotypes, "traits"), "iid", "left")
        .join(_deduplicate_by_iid(covariates, "covariates"), "iid", "left")
        .withColumn(
            "covariates_complete", F.expr(" AND ".join(completeness_checks) or "true")
        )
        .withColumn("exclusion", F.expr(f"CASE {when_clauses} END"))
        .drop("traits_conflict", "covariates_conflict", "covariates_complete")
    )


def find_conflicting_ids(phenotypes: DataFrame, covariates: DataFrame) -> DataFrame:
    """Return each ``iid`` that has conflicting rows, with the ``source`` table that contains them."""
    phenotype_conflicts, covariate_conflicts = (
        _deduplicate_by_iid(df, source)
        .where(f"{source}_conflict")
        .select("iid", F.lit(source).alias("source"))
        for df, source in ((phenotypes, "phenotypes"), (covariates, "covariates"))
    )
    return phenotype_conflicts.unionByName(covariate_conflicts)


@dataclass(frozen=True)
class Cohort:
    """The materialized table of analysed samples and its row count.

    ``excluded`` counts the excluded samples by reason. ``fingerprint`` changes with any sample's traits or covariates.
    """

    table: DataFrame
    design: StudyDesign
    size: int
    excluded: dict[str, int]
    fingerprint: int | None
    # Cache of results derived from the samples, shared with copies of the cohort that add columns to the table.
    _derived: dict[Hashable, Any] = field(default_factory=dict, repr=False)

    @classmethod
    def assemble(
        cls,
        samples: DataFrame,
        phenotypes: DataFrame,
        covariates: DataFrame,
        design: StudyDesign,
    ) -> Cohort:
        """Build a cohort. ``samples`` must have either a raw ``psam_line`` or an ``iid`` column."""
        sample_sheet = (
            repair_sample_sheet(samples) if "psam_line" in samples.columns else samples
        )
        # xxhash64 skips nulls, so include explicit null flags in the fingerprint.
        null_flags = "".join(
            f", {_trait_sql(name)} IS NULL"
            for name in phenotypes.drop("fid", "iid").columns
        )
        aligned, (fingerprint, size, *counts) = materialize_with_metrics(
            align_samples(sample_sheet, phenotypes, covariates, design),
            f"bit_xor(xxhash64(sample_idx, traits, covariates, exclusion{null_flags}))",
            "count_if(exclusion IS NULL)",
            *(f"count_if(exclusion = '{reason}')" for reason in _EXCLUSION_RULES),
        )
        excluded = {
            reason: count
            for reason, count in sorted(zip(_EXCLUSION_RULES, counts, strict=True))
            if count
        }
        return cls(
            aligned.where("exclusion IS NULL").drop("exclusion"),
            design,
            size,
            excluded,
            fingerprint,
        )

    @property
    def levels(self) -> dict[str, list[str]]:
        """The sorted levels of each categorical covariate. Computed lazily, as only the design matrix needs them."""
        names = self.design.categorical
        level_exprs = [
            f"sort_array(collect_set(string({_covariate_sql(name)})))" for name in names
        ]
        level_lists = (
            self._once("levels", lambda: self.table.selectExpr(*level_exprs).first())
            if names
            else ()
        )
        return dict(zip(names, level_lists, strict=True))

    @property
    def terms(self) -> list[str]:
        """The design matrix column names. Each categorical covariate's first level is omitted as the reference."""
        return [
            "intercept",
            *self.design.numeric,
            *(f"{name}={level}" for name, level in self._indicators()),
        ]

    def design_row(self) -> Column:
        """Return an array column with each sample's values for :attr:`terms`."""
        numeric_sql = ", ".join(
            ["1D", *(f"double({_covariate_sql(name)})" for name in self.design.numeric)]
        )
        indicators = (
            F.expr(f"string({_covariate_sql(name)})") == level
            for name, level in self._indicators()
        )
        return F.concat(
            F.expr(f"array({numeric_sql})"), F.array(*indicators).cast("array<double>")
        )

    def design_matrix(self) -> DataFrame:
        """Return the design matrix in long format: ``sample_idx``, ``term``, ``x``."""
        values_by_term = F.map_from_arrays(F.lit(self.terms), self.design_row())
        return self.table.select(
            "sample_idx", F.explode(values_by_term).alias("term", "x")
        )

    def trait_value(self, name: str) -> Column:
        """Return the cleaned trait value: null if it is not finite or, for a binary trait, not 0 or 1."""
        value = _finite_or_null_sql(_trait_sql(name))
        return F.expr(
            f"if({value} IN (0D, 1D, -0D), abs({value}), NULL)"
            if name in self.design.binary
            else value
        )

    def responses(self, traits: Sequence[str], *extra_cols: str) -> DataFrame:
        """Return ``raw_value`` and the response ``y`` per sample and non-missing ``trait`` (a zero-based index).

        Quantitative traits are transformed to their :meth:`normal_scores`.
        """
        observed = self._values(traits, *extra_cols)
        is_ranked = self._is_ranked(traits)
        dfs = []
        if scores_and_count := self.normal_scores(traits):
            scores, n_scores = scores_and_count
            dfs.append(
                join_lookup(
                    observed.where(is_ranked),
                    scores,
                    ["trait", "raw_value"],
                    n_scores,
                    "sample_idx",
                )
            )
        if set(traits) & set(self.design.binary):
            dfs.append(observed.where(~is_ranked).withColumn("y", F.col("raw_value")))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def normal_scores(self, traits: Sequence[str]) -> tuple[DataFrame, int] | None:
        """Compute the exact ``avg_rank`` and normal score ``y`` for each quantitative ``trait`` and ``raw_value``.

        Ties are aggregated before ranking, so a floor value shared by a third of the cohort is sorted as one row.
        The table is materialized once for all models. Returns it with its row count, or None if no trait is
        quantitative.
        """

        def compute_scores() -> tuple[DataFrame, int]:
            value_counts = (
                self._values(traits)
                .where(self._is_ranked(traits))
                .groupBy("trait", "raw_value")
                .count()
            )
            ranks = running_total(
                value_counts, ["trait"], ["raw_value"], self.size, weight="count"
            ).selectExpr(
                "trait",
                "raw_value",
                "running - (count - 1) / 2 AS avg_rank",
                f"(avg_rank - {RANK_OFFSET}D) / (overall + 1 - 2 * {RANK_OFFSET}D) AS share",
            )
            return materialize_with_count(
                ranks.withColumn("y", normal_quantile("share")).drop("share")
            )

        return (
            None
            if set(traits) <= set(self.design.binary)
            else self._once(tuple(traits), compute_scores)
        )

    def prepare_models(self, traits: Sequence[str]) -> None:
        """Precompute the categorical levels and the traits' normal scores concurrently."""
        run_concurrently(
            self.table.sparkSession,
            lambda: self.levels,
            lambda: self.normal_scores(traits),
        )

    def validate_traits(self, traits: Sequence[str] | None = None) -> DataFrame:
        """Return raw value statistics and validity flags per trait. Defaults to every phenotype column."""
        traits = list(traits or self.table.schema["traits"].dataType.names)
        values = F.expr(
            f"array({', '.join(_finite_or_null_sql(_trait_sql(name)) for name in traits)})"
        )
        unpivoted = self.table.select(
            F.explode(F.map_from_arrays(F.lit(traits), values)).alias(
                "phenotype", "value"
            )
        )
        # Add a null-valued row per trait so that every trait is reported even for an empty cohort.
        placeholder_rows = create_literal_df(
            self.table.sparkSession, zip(traits), "phenotype string"
        )
        return (
            unpivoted.unionByName(placeholder_rows, allowMissingColumns=True)
            .groupBy("phenotype")
            .agg(
                F.expr("count(value) AS n_present"),
                F.expr(f"{self.size}L - count(value) AS n_missing"),
                F.expr("count(DISTINCT value) AS n_distinct"),
                F.expr("min(value) AS min_value"),
                F.expr("max(value) AS max_value"),
            )
            .selectExpr(
                "*",
                "n_distinct = 2 AND min_value = 0 AND max_value = 1 AS valid_binary",
                "n_distinct > 2 AS valid_quantitative",
            )
        )

    def _once[T](self, key: Hashable, compute: Callable[[], T]) -> T:
        if key not in self._derived:
            self._derived[key] = compute()
        return self._derived[key]

    def _values(self, traits: Sequence[str], *extra_cols: str) -> DataFrame:
        values = F.posexplode(F.array(*map(self.trait_value, traits))).alias(
            "trait", "raw_value"
        )
        return self.table.select("sample_idx", *extra_cols, values).where(
            "raw_value IS NOT NULL"
        )

    def _is_ranked(self, traits: Sequence[str]) -> Column:
        return F.col("trait").isin(
            [idx for idx, name in enumerate(traits) if name not in self.design.binary]
        )

    def _indicators(self) -> list[tuple[str, str]]:
        return [
            (name, level)
            for name, levels in self.levels.items()
            for level in levels[1:]
        ]


def trait_name(traits: Sequence[str]) -> Column:
    """Map a row's ``trait`` index to its ``phenotype`` name."""
    return F.lit(list(traits)).cast("array<string>")[F.col("trait")].alias("phenotype")


def _deduplicate_by_iid(df: DataFrame, alias: str) -> DataFrame:
    """Return one row struct per ``iid``, flagging a conflict when its minimum and maximum structs differ."""
    row = F.expr(
        f"struct({', '.join(_quote_identifier(column) for column in df.drop('fid', 'iid').columns) or 'iid'})"
    )
    return (
        df.where("fid = iid")
        .groupBy("iid")
        .agg(
            F.min(row).alias(alias),
            (F.min(row) != F.max(row)).alias(f"{alias}_conflict"),
        )
    )


def _require_columns(df: DataFrame, required_cols: Iterable[str], label: str) -> None:
    available_cols = {column.lower() for column in df.columns}
    if missing_cols := [
        name for name in required_cols if name.lower() not in available_cols
    ]:
        raise ValueError(f"the input lacks the {label} {missing_cols}")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _trait_sql(name: str) -> str:
    return f"traits.{_quote_identifier(name)}"


def _covariate_sql(name: str) -> str:
    return f"covariates.{_quote_identifier(name)}"


def _finite_or_null_sql(value: str) -> str:
    """Return SQL that casts a value to double, mapping NaN, infinities and unparseable text to null."""
    return f"if(abs(try_cast({value} AS double)) < double('inf'), try_cast({value} AS double), NULL)"
