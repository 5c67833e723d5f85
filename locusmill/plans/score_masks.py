"""Build the annotation, set and mask files for a gene study from missense scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from locusmill.functions.identifiers import DEFAULT_ID_PREFIX
from locusmill.operators.gene_maps import GeneMap
from locusmill.operators.masks import SCORE_DIALECT, find_non_autosomal_sets
from locusmill.operators.scores import (
    DEFAULT_THRESHOLDS,
    annotate_scores,
    is_valid_loss_of_function,
    build_threshold_masks,
)
from locusmill.runtime.parallel import run_concurrently
from locusmill.runtime.reports import JobResult, warn_if_any, write_report
from locusmill.runtime.scratch import materialize, materialize_with_count
from locusmill.sources.annotation_files import UNREADABLE
from locusmill.sources.mask_files import write_bundle
from locusmill.sources.text_files import write_table


def build_score_masks(
    scores: DataFrame,
    out_dir: str,
    gene_map: GeneMap | None = None,
    loss_of_function: DataFrame | None = None,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    id_prefix: str = DEFAULT_ID_PREFIX,
) -> JobResult:
    """Write the annotation, set and mask files to ``<out_dir>/bundle`` and return the annotations.

    Without a ``gene_map``, protein accessions are used as gene ids. Loss-of-function rows without a gene or a valid
    id are quarantined in ``<out_dir>/invalid_loss_of_function``, and malformed score file lines in
    ``<out_dir>/unreadable_scores``.
    """
    spark = scores.sparkSession
    gene_map = gene_map or GeneMap.by_accession()
    masks = build_threshold_masks(
        thresholds, with_loss_of_function=loss_of_function is not None
    )
    n_malformed = 0
    if UNREADABLE in scores.columns:
        parsed = materialize(scores)
        n_malformed = write_table(
            parsed.select(UNREADABLE).dropna(), f"{out_dir}/unreadable_scores"
        ).count()
        scores = parsed.where(f"{UNREADABLE} IS NULL").drop(UNREADABLE)

    def quarantine_invalid_rows() -> int:
        if loss_of_function is None:
            return 0
        invalid = loss_of_function.where(~is_valid_loss_of_function())
        return write_table(invalid, f"{out_dir}/invalid_loss_of_function").count()

    (annotations, n_annotations), n_unmapped, n_invalid = run_concurrently(
        spark,
        lambda: materialize_with_count(
            annotate_scores(scores, gene_map, thresholds, loss_of_function, id_prefix)
        ),
        gene_map.unmapped(scores).count,
        quarantine_invalid_rows,
    )
    _, n_skipped = run_concurrently(
        spark,
        lambda: write_bundle(annotations, masks, f"{out_dir}/bundle", SCORE_DIALECT),
        find_non_autosomal_sets(annotations).count,
    )

    warn_if_any(n_malformed, "score lines are unreadable and were set aside")
    warn_if_any(
        n_unmapped, f"{gene_map.route} keys have no gene, so their scores are left out"
    )
    warn_if_any(n_invalid, "loss-of-function rows are invalid and were set aside")
    warn_if_any(n_skipped, "gene sets lie outside the autosomes and were skipped")
    report = write_report(
        spark,
        out_dir,
        "score_masks",
        annotations=n_annotations,
        unreadable_score_lines=n_malformed,
        unmapped_keys=n_unmapped,
        invalid_loss_of_function_rows=n_invalid,
        skipped_sets=n_skipped,
    )
    return JobResult(annotations, report)
