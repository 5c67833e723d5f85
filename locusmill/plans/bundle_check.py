"""Validate a bundle of annotation, set and mask files before running a study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.operators.masks import count_sequenced
from locusmill.runtime.parallel import run_concurrently
from locusmill.runtime.reports import JobResult, warn_if_any, write_report
from locusmill.sources.mask_files import BundleFiles, read_bundle
from locusmill.sources.text_files import write_table


def check_bundle(files: BundleFiles, variants: DataFrame, out_dir: str) -> JobResult:
    """Count the sequenced variant IDs in each mask, and report inconsistencies between the three files.

    Listed IDs with no annotation are written to ``<out_dir>/unannotated_ids``.
    """
    spark = variants.sparkSession
    bundle = read_bundle(spark, files).stored()
    mask_categories = sorted(
        {category for categories in bundle.masks.values() for category in categories}
    )
    unannotated = bundle.listed.where("category IS NULL").drop("category")
    n_unannotated, (used_categories,) = run_concurrently(
        spark,
        lambda: write_table(unannotated, f"{out_dir}/unannotated_ids").count(),
        bundle.listed.where(F.col("category").isin(mask_categories))
        .agg(F.collect_set("category"))
        .first,
    )

    unused = sorted(set(mask_categories) - set(used_categories))
    warn_if_any(n_unannotated, "listed ids have no annotation")
    warn_if_any(len(unused), f"mask categories belong to no variant: {unused}")
    report = write_report(
        spark,
        out_dir,
        "bundle_check",
        unannotated_ids=n_unannotated,
        unused_categories=unused,
    )
    return JobResult(count_sequenced(bundle, variants), report)
