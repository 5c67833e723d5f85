"""Level 1 of the whole-genome model: a ridge regression of each trait on all its block predictions.

Quantitative traits use squared error. Binary traits use the logistic likelihood, with the covariates' log odds
as an offset. In both cases, one Newton step from the full fit gives each sample's leave-one-out weights. The result
is exact for quantitative traits and approximate for binary traits.

Each pass iterates over *frames*. A frame holds all predictors of one trait for the samples of one tile, and is read
from the persisted level 0 output. Information matrices are aggregated, inverted and applied as row panels on the
executors. Only vectors are collected to the driver, plus the inverses if their total size fits in one panel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from types import SimpleNamespace
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.functions.identifiers import NUMBERED_CHROMOSOMES
from locusmill.numerics.logistic import bernoulli_variance, expit, log_likelihood
from locusmill.numerics.optimise import Evaluation, maximise_quasi_newton, maximise
from locusmill.operators.block_ridge import (
    HERITABILITY_GRID,
    group_predictions_by_tile,
    prediction_mismatch_error,
    pack_sample_indices,
    ridge_penalty,
    unpack_predictions,
)
from locusmill.operators.cohort_tiles import CohortTiles
from locusmill.operators.null_models import NullFit
from locusmill.operators.panels import Panel, PanelLayout, create_panel
from locusmill.operators.tiles import Tiles, add_up, replicate_tiles
from locusmill.runtime.arrow import (
    Output,
    map_batches,
    pack,
    use_small_batches,
    choose_task_count,
    unpacked,
)
from locusmill.runtime.parallel import run_concurrently
from locusmill.runtime.reports import LOG
from locusmill.runtime.scratch import checkpointed
from locusmill.runtime.sizing import (
    MODEL_BYTES,
    PANEL_BYTES,
    get_default_parallelism,
    split_into_batches,
    create_literal_df,
    num_chunks,
)

# Allow one gradient step per this many predictors, since the relative cost of an information matrix grows with them.
PREDICTORS_PER_GRADIENT_STEP = 16
# One row per trait and sample, with an array over the numbered chromosomes.
LOCO_SCHEMA = "sample_idx bigint, loco array<double>, phenotype string"

# Weight vectors keyed by candidate ID. A candidate is a (trait, heritability grid value) pair.
type Points = dict[int, np.ndarray]


class PredictorScaling(NamedTuple):
    """A trait's training sample count, and each predictor's training mean and inverse standard deviation.

    ``blocks`` approximates the information matrix within each marker block, whose predictors are nearly collinear.
    """

    n: int
    mean: np.ndarray
    scale: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(
        cls, n: int, total_weight: float, sums: np.ndarray, products: np.ndarray
    ) -> PredictorScaling:
        """Compute the scaling from aggregated moments. Constant predictors get a scale of 0."""
        centred = products - sums[:, :, None] * sums[:, None, :] / n
        centred_ss, raw_ss = (
            np.diagonal(matrix, axis1=1, axis2=2) for matrix in (centred, products)
        )
        scale = np.sqrt(
            (n - 1) / np.where(centred_ss > 1e-12 * raw_ss, centred_ss, np.inf)
        )
        return cls(
            n,
            sums.ravel() / n,
            scale.ravel(),
            total_weight / n * centred * scale[:, :, None] * scale[:, None, :],
        )

    def apply(self, predictors: np.ndarray) -> np.ndarray:
        return (predictors - self.mean) * self.scale


@dataclass(frozen=True)
class StackedModel:
    """A fitted level 1 model, with mean leave-one-out ``losses`` by (phenotype, h) and each trait's ``chosen`` h.

    ``outcomes`` holds the frames with their predictors replaced by ``fits``, the per-sample predictions keyed by h.
    """

    n_predictors: int
    outcomes: Tiles
    losses: dict[tuple[str, float], float | None]
    chosen: dict[str, float]

    @classmethod
    def fit(
        cls,
        predictions: DataFrame,
        n_blocks: int,
        tiles: CohortTiles,
        fits: Sequence[NullFit],
        grid: Sequence[float] = HERITABILITY_GRID,
    ) -> StackedModel:
        """Fit each trait at every h in ``grid`` and select the h with the lowest leave-one-out loss.

        ``fits`` are the null models fitted on ``tiles``: linear for quantitative traits and logistic for binary ones.
        ``predictions`` is either already persisted with ``TILE_PREDICTIONS_SCHEMA``, or has
        ``BLOCK_PREDICTIONS_SCHEMA``, in which case it is first regrouped by tile and checkpointed.
        """
        if "block_id" in predictions.columns:
            predictions = checkpointed(
                group_predictions_by_tile(predictions, n_blocks, tiles, fits)
            )
        n_predictors = n_blocks * len(HERITABILITY_GRID)
        frames = _frames(predictions, n_blocks, tiles.count, fits)
        moments = _compute_validated_moments(frames, n_predictors, tiles, fits)
        scalings = {
            trait: PredictorScaling.of(*sums)
            for trait, sums in sorted(moments.items())
            if sums[0] >= 2
        }
        problem = _Ridge(
            scalings,
            grid,
            PanelLayout.of(n_predictors, len(fits) * len(grid), predictions),
        )
        solver = _Solver(problem, frames, len(fits))
        linear_ids, logistic_ids = (
            [
                cid
                for trait in scalings
                if fits[trait].is_logistic == is_logistic
                for cid in problem.candidates(trait)
            ]
            for is_logistic in (False, True)
        )
        weights = solver.linear_weights(linear_ids) | solver.logistic_weights(
            logistic_ids
        )
        get_outcomes = solver.outcomes(weights)

        loss_sums = get_outcomes(weights).fold(_get_losses, 1 << 10)
        losses, best_h = {}, {}
        for trait, scaling in scalings.items():
            phenotype, converged = fits[trait].phenotype, [
                h for h in grid if (trait, h) in loss_sums
            ]
            losses |= {
                (phenotype, h): (
                    loss_sums[trait, h] / scaling.n if h in converged else None
                )
                for h in grid
            }
            if converged:
                best_h[phenotype] = min(converged, key=lambda h: losses[phenotype, h])
            if failed := [h for h in grid if h not in converged]:
                LOG.warning(
                    "the stacked model of %s did not converge at h in %s",
                    phenotype,
                    failed,
                )
        best_ids = [
            cid
            for cid in weights
            if best_h[fits[cid // len(grid)].phenotype] == grid[cid % len(grid)]
        ]
        return cls(n_predictors, get_outcomes(best_ids), losses, best_h)

    def penalty_table(self) -> DataFrame:
        """Return one row per trait and h, with the penalty, mean leave-one-out ``loss`` and ``chosen`` flag."""
        n_predictors = self.n_predictors
        best = self.chosen.items()
        rows = [
            (*key, n_predictors, ridge_penalty(n_predictors, key[1]), loss, key in best)
            for key, loss in self.losses.items()
        ]
        schema = "phenotype string, h double, n_predictors int, penalty double, loss double, chosen boolean"
        return create_literal_df(self.outcomes.table.sparkSession, rows, schema)

    def loco(self) -> DataFrame:
        """Return each sample's leave-one-chromosome-out predictions, in log odds or the trait's rank-normal units."""
        best_h = self.chosen

        def predict_loco(frame: SimpleNamespace) -> Output:
            if frame.phenotype in best_h:
                yield vars(frame) | {
                    "loco": frame.fits[best_h[frame.phenotype]].loco * frame.unit
                }

        return self.outcomes.map(predict_loco, LOCO_SCHEMA)

    def held_out_predictions(self) -> DataFrame:
        """Return the whole-genome prediction and scaled residual of each held-out sample."""
        best_h = self.chosen

        def predict(frame: SimpleNamespace) -> Output:
            if h := best_h.get(frame.phenotype):
                columns = {
                    "sample_idx": frame.sample_idx,
                    "observed": frame.y,
                    "predicted": frame.fits[h].predicted,
                }
                yield vars(frame) | {"h": h} | {
                    name: column[~frame.training] for name, column in columns.items()
                }

        schema = "phenotype string, sample_idx bigint, h double, observed double, predicted double"
        return self.outcomes.map(predict, schema)


@dataclass(frozen=True)
class _Ridge:
    """The ridge problem definition sent to executor tasks, and its per-frame computations."""

    standards: dict[int, PredictorScaling]
    grid: Sequence[float]
    layout: PanelLayout

    @property
    def size(self) -> int:
        return self.layout.rows[-1].stop

    def candidates(self, trait: int) -> range:
        return range(trait * len(self.grid), (trait + 1) * len(self.grid))

    def standard(self, candidate_id: int) -> PredictorScaling:
        return self.standards[candidate_id // len(self.grid)]

    def penalty(self, candidate_id: int) -> float:
        return ridge_penalty(self.size, self.grid[candidate_id % len(self.grid)])

    def evaluation(
        self, candidate_id: int, point: np.ndarray, objective: float, score: np.ndarray
    ) -> Evaluation:
        penalty = self.penalty(candidate_id)
        n = self.standard(candidate_id).n
        return Evaluation(
            (objective - penalty * point @ point / 2) / n, (score - penalty * point) / n
        )

    def score_sums(self, points: Points, frame: SimpleNamespace) -> dict[int, tuple]:
        """Return the frame's contribution to each candidate's unpenalised objective and gradient."""
        return {
            cid: (objective, residual @ z)
            for cid, z, objective, residual, _ in self._at(points, frame)
        }

    def panel_sums(
        self, points: Points, units: Sequence[int], frame: SimpleNamespace
    ) -> dict[int, tuple]:
        """Return the frame's contribution to the objective, gradient and information matrix rows of each panel."""
        sums = {}
        for cid, z, objective, residual, weight in self._at(points, frame):
            for unit, rows in enumerate(self.layout.rows, cid * len(self.layout.rows)):
                if unit in units:
                    sums[unit] = (
                        objective,
                        residual @ z[:, rows],
                        z[:, rows].T * weight @ z,
                    )
        return sums

    def penalised(
        self, candidate_id: int, panel_idx: int, point: np.ndarray, sums: tuple
    ) -> Panel:
        """Build one panel of the penalised linear system for a candidate's Newton step."""
        (objective, score, information), rows, penalty = (
            sums,
            self.layout.rows[panel_idx],
            self.penalty(candidate_id),
        )
        augmented = np.column_stack([information, score - penalty * point[rows]])
        augmented[:, rows] += penalty * np.eye(len(score))
        return create_panel(candidate_id, panel_idx, augmented, (objective, score))

    def outcomes(
        self, frames: list[SimpleNamespace], points: Points, inverses: Iterable[Panel]
    ) -> SimpleNamespace:
        """Compute leave-one-out predictions for frames of one trait.

        The inverse panels are streamed to accumulate each sample's influence on each prediction.
        """
        trait, chrom = frames[0].trait, frames[0].chrom
        # One mask column per chromosome excludes that chromosome's predictors. The last column includes all predictors.
        loco_mask = np.column_stack(
            [
                chrom[:, None] != np.array(NUMBERED_CHROMOSOMES, object),
                np.ones(len(chrom)),
            ]
        )
        z = self.standards[trait].apply(
            np.vstack([vars(frame).pop("predictors") for frame in frames])
        )
        influences = {}
        for panel in inverses:
            rows = self.layout.rows[panel.number]
            influences = add_up(
                influences,
                {
                    panel.system: z[:, rows]
                    * (z @ panel.values[:, :-1].T)
                    @ loco_mask[rows]
                },
            )

        sample_fields = ("sample_idx", "training", "y", "offset")
        concatenated = {
            name: np.concatenate([getattr(frame, name) for frame in frames])
            for name in sample_fields
        }
        frame = SimpleNamespace(**vars(frames[0]) | concatenated, fits={})
        for cid, influence in influences.items():
            fitted = z @ (points[cid][:, None] * loco_mask)
            _, residual, weight = _evaluate_objective(frame, fitted[:, -1])
            loo_predictions = (
                fitted
                - influence * (residual / (1 - weight * influence[:, -1]))[:, None]
            )
            loss = -2 * _evaluate_objective(frame, loo_predictions[:, -1])[0]
            fit = SimpleNamespace(
                predicted=fitted[:, -1], loco=loo_predictions[:, :-1], loss=loss
            )
            frame.fits[self.grid[cid % len(self.grid)]] = fit
        return frame

    def _at(self, points: Points, frame: SimpleNamespace) -> Iterator[tuple]:
        if candidate_ids := [
            cid for cid in self.candidates(frame.trait) if cid in points
        ]:
            z = self.standards[frame.trait].apply(frame.predictors)
            yield from (
                (cid, z, *_evaluate_objective(frame, z @ points[cid]))
                for cid in candidate_ids
            )


class _Solver:
    """Runs the distributed passes over the frames and tracks each candidate's latest inverse information matrix."""

    def __init__(self, problem: _Ridge, frames: Tiles, n_traits: int):
        self._problem = problem
        self._frames = frames
        self._n_traits = max(1, n_traits)
        self._inverses: dict[int, DataFrame] = {}

    def linear_weights(self, candidate_ids: Sequence[int]) -> Points:
        """Fit the linear candidates with a single Newton step, which is exact for squared error."""
        evaluations = (
            self._newton(dict.fromkeys(candidate_ids, np.zeros(self._problem.size)))
            if candidate_ids
            else {}
        )
        return {cid: evaluation.step for cid, evaluation in evaluations.items()}

    def logistic_weights(self, candidate_ids: Sequence[int]) -> Points:
        """Fit the logistic candidates by Newton's method after a gradient-only warm start. Failed fits are omitted."""
        problem = self._problem

        def compute_gradients(points: Points) -> dict[int, Evaluation]:
            sums = self._frames.fold(
                partial(problem.score_sums, points), 8 * problem.size * len(points)
            )
            return {
                cid: problem.evaluation(cid, points[cid], *sums[cid]) for cid in points
            }

        def precondition(candidate_id: int, gradient: np.ndarray) -> np.ndarray:
            n, _, _, blocks = problem.standard(candidate_id)
            penalised_blocks = blocks + problem.penalty(candidate_id) * np.eye(
                blocks.shape[1]
            )
            return np.linalg.solve(
                penalised_blocks, n * gradient.reshape(len(blocks), -1, 1)
            ).ravel()

        initial = dict.fromkeys(candidate_ids, np.zeros(problem.size))
        warm_starts = maximise_quasi_newton(
            initial,
            compute_gradients,
            precondition,
            problem.size // PREDICTORS_PER_GRADIENT_STEP,
        )
        return {
            cid: optimum.point
            for cid, optimum in maximise(warm_starts, self._newton).items()
        }

    def outcomes(self, weights: Points) -> Callable[[Iterable[int]], Tiles]:
        """Return a function that maps fitted candidate IDs to their leave-one-out predictions.

        Small inverses are collected and sent to the tasks, which avoids shuffling and checkpointing the frames.
        """
        problem = self._problem
        n_panels = len(self._problem.layout.rows)
        inverse_dfs = []
        for df, ids in groupby(
            sorted(weights, key=lambda cid: id(self._inverses[cid])), self._inverses.get
        ):
            inverse_dfs.append(df.where(F.expr(f"unit div {n_panels}").isin(*ids)))
        if 8 * problem.size**2 * len(weights) > PANEL_BYTES.of(self._frames.table):
            persisted_outcomes = self._outcomes_by_band(weights, inverse_dfs)
            return lambda _: persisted_outcomes
        panels = (
            list(
                unpacked(reduce(DataFrame.union, inverse_dfs).toArrow().sort_by("unit"))
            )
            if inverse_dfs
            else []
        )

        def get_outcomes(candidate_ids: Iterable[int]) -> Tiles:
            selected_ids = set(candidate_ids)
            inverses = [panel for panel in panels if panel.system in selected_ids]

            def predict(frame: SimpleNamespace) -> SimpleNamespace:
                trait_panels = [
                    panel
                    for panel in inverses
                    if panel.system in problem.candidates(frame.trait)
                ]
                return (
                    problem.outcomes([frame], weights, trait_panels)
                    if trait_panels
                    else SimpleNamespace(**vars(frame), fits={})
                )

            return self._frames.through(predict)

        return get_outcomes

    def _outcomes_by_band(
        self, weights: Points, inverse_dfs: Sequence[DataFrame]
    ) -> Tiles:
        """Compute outcomes by partitioning each trait's frames into bands and replicating its inverses to each band."""
        problem = self._problem
        frames_df = self._frames.table
        n_panels = len(problem.layout.rows)
        n_tiles = max(1, self._frames.count // self._n_traits)
        n_bytes = (
            8
            * problem.size
            * max((scaling.n for scaling in problem.standards.values()), default=0)
        )
        n_bands = min(
            n_tiles,
            max(
                num_chunks(n_bytes, MODEL_BYTES.of(frames_df)),
                get_default_parallelism(frames_df) // self._n_traits,
            ),
        )

        def assign_band(frame: SimpleNamespace) -> Output:
            yield {
                "band": frame.trait * n_bands + frame.tile % n_bands,
                "turn": 0,
                "packed": pack(frame),
            }

        banded_df = self._frames.map(
            assign_band, "band bigint, turn int, packed binary"
        )
        for inverse_df in inverse_dfs:
            replicas = replicate_tiles(
                inverse_df.withColumnRenamed("unit", "tile"),
                problem.layout.n_units,
                n_bands,
            )
            band_expr = f"tile div {n_panels * len(problem.grid)} * {n_bands} + copy"
            banded_df = banded_df.union(replicas.selectExpr(band_expr, "1", "packed"))

        def process_band(batches: Iterator[pa.RecordBatch]) -> Output:
            frames = []
            values = (value for batch in batches for value in unpacked(batch))
            for is_frame_group, group in groupby(
                values, lambda value: hasattr(value, "predictors")
            ):
                if is_frame_group:
                    frames = list(group)
                elif frames:
                    yield {"packed": pack(problem.outcomes(frames, weights, group))}

        shuffled_df = banded_df.repartitionById(
            self._n_traits * n_bands, F.col("band").cast("int")
        ).sortWithinPartitions("turn")
        return Tiles(
            checkpointed(map_batches(shuffled_df, process_band, "packed binary")),
            self._n_traits * n_bands,
        )

    def _newton(self, points: Points) -> dict[int, Evaluation]:
        """Compute the Newton steps. Candidates with the same trait and weights share one information matrix."""
        problem = self._problem
        layout = self._problem.layout
        n_panels = len(self._problem.layout.rows)
        ids_by_point: dict[tuple, list[int]] = {}
        for cid, point in points.items():
            ids_by_point.setdefault(
                (cid // len(problem.grid), point.tobytes()), []
            ).append(cid)
        groups = {ids[0]: ids for ids in ids_by_point.values()}

        def build_panels(unit: int, partial_sums: pa.Table) -> Iterator[Panel]:
            (first_id, panel_idx), sums = divmod(unit, n_panels), reduce(
                add_up, unpacked(partial_sums)
            )
            return (
                problem.penalised(cid, panel_idx, points[cid], sums)
                for cid in groups[first_id]
            )

        units = [
            first_id * n_panels + panel_idx
            for first_id in groups
            for panel_idx in range(n_panels)
        ]
        unit_batches = split_into_batches(units, layout.panel_bytes, self._frames.table)
        passes = [
            partial(problem.panel_sums, {cid: points[cid] for cid in groups}, batch)
            for batch in unit_batches
        ]
        with use_small_batches(self._frames.table.sparkSession):
            result = layout.solve(
                self._frames.sum_by_group(passes, layout.n_units), "group", build_panels
            )
        self._inverses |= dict.fromkeys(points, result.table)

        def build_evaluation(candidate_id: int) -> Evaluation:
            objectives, scores = zip(*result.notes[candidate_id], strict=True)
            evaluation = problem.evaluation(
                candidate_id,
                points[candidate_id],
                objectives[0],
                np.concatenate(scores),
            )
            return evaluation._replace(step=result.solutions[candidate_id])

        return {cid: build_evaluation(cid) for cid in points}


def _evaluate_objective(
    frame: SimpleNamespace, predicted: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the training log likelihood and each sample's residual and weight (both 0 for held-out samples)."""
    fitted = frame.offset + predicted
    is_training = frame.training
    if not frame.binary:
        residual = is_training * (frame.y - fitted)
        return -residual @ residual / 2, residual, 1.0 * is_training
    objective = log_likelihood(frame.y[is_training], fitted[is_training])
    return (
        objective,
        is_training * (frame.y - expit(fitted)),
        is_training * bernoulli_variance(fitted),
    )


def _get_losses(frame: SimpleNamespace) -> dict:
    return {(frame.trait, h): fit.loss for h, fit in frame.fits.items()}


def _compute_validated_moments(
    frames: Tiles, n_predictors: int, tiles: CohortTiles, fits: Sequence[NullFit]
) -> dict[int, tuple]:
    """Aggregate each trait's moments for :class:`PredictorScaling`. Raise if the frames' and tiles' samples differ."""

    def summarise_frame(frame: SimpleNamespace) -> dict:
        x_train = frame.predictors[frame.training].T
        by_block = x_train.reshape(
            len(x_train) // len(HERITABILITY_GRID),
            len(HERITABILITY_GRID),
            x_train.shape[1],
        )
        total_weight = _evaluate_objective(frame, np.zeros(len(frame.y)))[2].sum()
        sums = (
            x_train.shape[1],
            total_weight,
            by_block.sum(axis=2),
            by_block @ by_block.mT,
        )
        return {frame.trait: (crc32(frame.sample_idx.tobytes()), sums)}

    def compute_tile_checksums(tile: SimpleNamespace) -> dict:
        return {
            trait: crc32(pack_sample_indices(tile, fit))
            for trait, fit in enumerate(fits)
        }

    summaries, expected_checksums = run_concurrently(
        frames.table.sparkSession,
        lambda: frames.fold(
            summarise_frame, 8 * n_predictors * (1 + len(HERITABILITY_GRID)) * len(fits)
        ),
        lambda: tiles.fold(compute_tile_checksums, 1 << 10),
    )
    for trait, checksum in expected_checksums.items():
        if trait not in summaries or summaries[trait][0] != checksum:
            raise prediction_mismatch_error(fits[trait])
    return {trait: sums for trait, (_, sums) in summaries.items()}


def _frames(
    predictions: DataFrame, n_blocks: int, n_tiles: int, fits: Sequence[NullFit]
) -> Tiles:
    """Return a lazy view of the persisted predictions as frames. A frame's ``trait`` is its index in ``fits``."""
    trait_indices = {fit.phenotype: idx for idx, fit in enumerate(fits)}
    n_frames = len(fits) * n_tiles

    def to_frame(row: SimpleNamespace) -> SimpleNamespace:
        fit, (training, y, offset) = fits[trait_indices[row.phenotype]], row.responses
        if len(row.chroms) != n_blocks:
            raise prediction_mismatch_error(fit)
        return SimpleNamespace(
            phenotype=fit.phenotype,
            trait=trait_indices[fit.phenotype],
            tile=row.tile,
            binary=fit.is_logistic,
            unit=1.0 if fit.is_logistic else fit.scale,
            sample_idx=row.samples,
            training=training > 0,
            y=y,
            offset=offset,
            predictors=row.predictions.reshape(
                n_blocks * len(HERITABILITY_GRID), len(y)
            ).T.copy(),
            chrom=np.repeat(np.array(row.chroms, object), len(HERITABILITY_GRID)),
        )

    filtered_df = predictions.where(
        F.col("phenotype").isin(list(trait_indices))
    ).coalesce(choose_task_count(predictions, n_frames))
    return Tiles(filtered_df, n_frames, unpack=unpack_predictions).through(to_frame)
