"""The first stage of a study: the whole-genome model and its leave-one-chromosome-out (LOCO) predictions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cache, cached_property, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusmill.operators.array_matrix import POSITION_COLUMNS, ArrayLayout, ArrayMatrix
from locusmill.operators.block_ridge import (
    HERITABILITY_GRID,
    TILE_PREDICTIONS_SCHEMA,
    block_predictions,
)
from locusmill.operators.cohort import Cohort
from locusmill.operators.cohort_tiles import CohortTiles
from locusmill.operators.markers import DEFAULT_BLOCK_SIZE, MarkerPanel
from locusmill.operators.null_models import NullFit, fit_least_squares, fit_logistic
from locusmill.operators.stacking import LOCO_SCHEMA, StackedModel
from locusmill.runtime.arrow import use_small_batches
from locusmill.runtime.commits import Commit, CommittedFolder, ResumableOutput
from locusmill.runtime.parallel import run_concurrently
from locusmill.runtime.reports import JobResult, write_report
from locusmill.runtime.scratch import materialize
from locusmill.runtime.sizing import (
    MODEL_BYTES,
    PREDICTION_BYTES,
    SLAB_MARKERS,
    TILE_SAMPLES,
    collect_with_limit,
)

DEFAULT_TRAITS_PER_COMMIT = 8
# Full-precision predictions compress poorly, so skip the cost of compression and dictionary encoding.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
# Readers load a whole row group into memory. Rows can be megabytes each, so check the group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.column.statistics.enabled": "false",
}


@dataclass(frozen=True)
class WholeGenomeModel:
    """A model of selected cohort traits, tiled to align with the array genotypes. Writes its outputs to ``out_dir``."""

    cohort: Cohort
    packed_rows: DataFrame
    panel: MarkerPanel
    layout: ArrayLayout
    tiles: CohortTiles
    fits: list[NullFit]
    block_size: int
    saved: ResumableOutput
    out_dir: str

    @classmethod
    def prepare(
        cls,
        cohort: Cohort,
        packed_rows: DataFrame,
        traits: Sequence[str],
        out_dir: str,
        block_size: int = DEFAULT_BLOCK_SIZE,
        held_out: Column | None = None,
    ) -> WholeGenomeModel:
        """Prepare the model inputs. Samples matching ``held_out`` get predictions but do not affect the weights."""
        spark = packed_rows.sparkSession

        def tile_and_fit_covariates() -> tuple[ArrayLayout, CohortTiles, list[NullFit]]:
            layout, _ = run_concurrently(
                spark,
                lambda: ArrayLayout.of(cohort.table, cohort.size),
                lambda: cohort.prepare_models(traits),
            )
            is_training = (
                F.lit(True) if held_out is None else ~held_out.eqNullSafe(True)
            )
            tiled_cohort = replace(
                cohort,
                table=layout.assign(cohort.table).withColumn("training", is_training),
            )
            tiles = CohortTiles.pack(
                tiled_cohort, traits, layout.count, (*POSITION_COLUMNS, "training")
            )
            return layout, tiles, fit_least_squares(tiles)

        panel, model_inputs = run_concurrently(
            spark,
            lambda: MarkerPanel.of(packed_rows, block_size),
            tile_and_fit_covariates,
        )
        if not panel.blocks:
            raise ValueError("the whole-genome model needs at least one array marker")
        settings = get_model_settings(cohort, block_size) | {
            "tile": TILE_SAMPLES.of(packed_rows),
            "unseen": str(held_out),
        }
        output = ResumableOutput(
            spark, f"{out_dir}/block_predictions", settings | {"rows": "by tile"}
        )
        return cls(
            cohort, packed_rows, panel, *model_inputs, block_size, output, out_dir
        )

    @cached_property
    def stacked_on(self) -> dict[str, NullFit]:
        """The level 1 covariate models, keyed by trait: linear for quantitative traits, then logistic for binary."""
        binary = [
            fit for fit in self.fits if fit.phenotype in self.cohort.design.binary
        ]
        linear = [
            fit for fit in self.fits if fit.phenotype not in self.cohort.design.binary
        ]
        return {fit.phenotype: fit for fit in linear + fit_logistic(self.tiles, binary)}

    def block_predictions(self) -> DataFrame:
        """Compute and save the level 0 predictions per trait, reusing any saved by an earlier run."""
        with ExitStack() as exit_stack:
            return self._block_predictions(
                self._array_on_demand(exit_stack, len(self.fits))
            )

    def stack(self) -> StackedModel:
        """Fit the level 1 model. Binary traits whose covariate model has no finite fit are reported and skipped."""
        model = self._stack(self.block_predictions())
        self._report([model], self.tiles.traits)
        return model

    def stack_in_waves[T](
        self, process_batch: Callable[[Sequence[str], StackedModel], T]
    ) -> list[T]:
        """Fit both levels in batches of traits to limit the disk space used by block predictions.

        ``process_batch`` receives each batch's traits and model, and must persist what it needs: the block
        predictions this run saved for the batch are deleted when it returns. The array is decoded only once.
        """
        bytes_per_trait = (
            8
            * len(HERITABILITY_GRID)
            * len(self.panel.blocks)
            * max(1, self.cohort.size)
        )
        batch_size = max(1, PREDICTION_BYTES.of(self.packed_rows) // bytes_per_trait)
        processed_traits, models, results = [], [], []
        with ExitStack() as exit_stack:
            get_array = self._array_on_demand(
                exit_stack, min(batch_size, len(self.fits))
            )
            for traits in batched(self.tiles.traits, batch_size):
                batch_model = replace(
                    self, fits=[fit for fit in self.fits if fit.phenotype in traits]
                )
                predictions = batch_model._block_predictions(get_array)
                processed_traits += traits
                if len(processed_traits) == len(self.tiles.traits):
                    exit_stack.close()
                models.append(batch_model._stack(predictions))
                self._report(models, processed_traits)
                results.append(process_batch(traits, models[-1]))
                self.saved.discard_own("predictions")
        return results

    def _array_on_demand(
        self, exit_stack: ExitStack, n_traits: int
    ) -> Callable[[], ArrayMatrix]:
        """Return a lazy loader for the decoded array, which is cached on the executors until ``exit_stack`` closes."""

        def decode() -> ArrayMatrix:
            marker_limit = MODEL_BYTES.of(self.packed_rows) // (
                32 * self.block_size * n_traits
            )
            slabs = self.panel.slabs(
                min(SLAB_MARKERS.of(self.packed_rows), marker_limit)
            )
            matrix = ArrayMatrix.decode(
                self.packed_rows, self.panel, slabs, self.layout, self.tiles.table
            )
            return exit_stack.enter_context(matrix.kept_by_band())

        return cache(decode)

    def _block_predictions(self, get_array: Callable[[], ArrayMatrix]) -> DataFrame:
        def write_predictions(phenotypes: Sequence[str], commit: Commit) -> None:
            fits = [fit for fit in self.fits if fit.phenotype in phenotypes]
            predictions = block_predictions(
                get_array(),
                self.tiles,
                fits,
                [self.stacked_on[fit.phenotype] for fit in fits],
            )
            writer = predictions.write.options(
                **_UNCOMPRESSED_WRITE_OPTIONS, **_LARGE_ROW_WRITE_OPTIONS
            )
            with use_small_batches(predictions.sparkSession):
                writer.parquet(commit.path("predictions"), partitionBy="phenotype")

        self.saved.complete([fit.phenotype for fit in self.fits], write_predictions)
        return self.saved.read("predictions", TILE_PREDICTIONS_SCHEMA).drop("commit")

    def _stack(self, predictions: DataFrame) -> StackedModel:
        fits = [
            fit for fit in self.stacked_on.values() if fit.exists or not fit.is_logistic
        ]
        return StackedModel.fit(predictions, len(self.panel.blocks), self.tiles, fits)

    def _report(self, models: Sequence[StackedModel], traits: Sequence[str]) -> None:
        heritability_by_trait = {
            name: h for model in models for name, h in model.chosen.items()
        }
        write_report(
            self.packed_rows.sparkSession,
            self.out_dir,
            "whole_genome_model",
            chosen_h=heritability_by_trait,
            not_converged=[
                key
                for model in models
                for key, loss in model.losses.items()
                if loss is None
            ],
            traits_without_model=[
                name for name in traits if name not in heritability_by_trait
            ],
        )


def get_model_settings(cohort: Cohort, block_size: int) -> dict:
    """Return the settings that must match for saved predictions to be reused."""
    return {
        "terms": cohort.terms,
        "cohort": cohort.fingerprint,
        "block_size": block_size,
    }


def fit_loco(
    cohort: Cohort,
    packed_rows: DataFrame,
    traits: Sequence[str],
    out_dir: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
    traits_per_commit: int = DEFAULT_TRAITS_PER_COMMIT,
    keep_blocks: bool = True,
) -> DataFrame:
    """Write the traits' LOCO predictions under ``out_dir``, skipping any already saved, and read them back.

    If ``keep_blocks`` is false, a trait's block predictions are deleted once its LOCO predictions are committed.
    """
    spark = packed_rows.sparkSession
    output = ResumableOutput(
        spark, f"{out_dir}/loco", get_model_settings(cohort, block_size)
    )

    def write_loco(fitted_traits: Sequence[str], stacked: StackedModel) -> None:
        writer = (
            stacked.loco()
            .write.options(**_UNCOMPRESSED_WRITE_OPTIONS)
            .partitionBy("phenotype")
        )
        with use_small_batches(spark):
            output.complete(
                fitted_traits,
                lambda _, commit: writer.parquet(commit.path("predictions")),
            )

    for pending in batched(
        output.pending(traits), traits_per_commit or max(1, len(traits))
    ):
        model = WholeGenomeModel.prepare(
            cohort, packed_rows, pending, out_dir, block_size
        )
        if keep_blocks:
            write_loco(pending, model.stack())
        else:
            model.stack_in_waves(write_loco)
    return read_loco(spark, out_dir).where(F.col("phenotype").isin(*traits))


def read_loco(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the predictions saved by :func:`fit_loco`: one array over chromosomes 1 to 22 and X per trait and sample."""
    return (
        CommittedFolder(spark, f"{out_dir}/loco")
        .read("predictions", LOCO_SCHEMA)
        .drop("commit")
    )


def predict_held_out(
    cohort: Cohort,
    packed_rows: DataFrame,
    held_out: Column,
    out_dir: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> JobResult:
    """Fit the quantitative traits without the ``held_out`` samples, then predict those samples and report accuracy."""
    traits = cohort.design.quantitative
    model = WholeGenomeModel.prepare(
        cohort, packed_rows, traits, out_dir, block_size, held_out
    )
    batch_predictions = model.stack_in_waves(
        lambda _, stacked: materialize(stacked.held_out_predictions())
    )
    predictions = reduce(DataFrame.union, batch_predictions)
    accuracy = predictions.groupBy("phenotype").agg(
        F.expr(
            "try_divide(pow(covar_pop(observed, predicted), 2), var_pop(observed) * var_pop(predicted))"
        )
    )
    r2 = dict(collect_with_limit(accuracy, len(traits), "traits"))
    return JobResult(
        predictions,
        write_report(
            packed_rows.sparkSession, out_dir, "holdout", squared_correlation=r2
        ),
    )
