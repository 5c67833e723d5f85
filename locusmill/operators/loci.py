"""Distance-based clumping of significant variants into loci.

The most significant remaining hit becomes a lead and all hits within its window join its clump, until none remain.
This greedy algorithm is sequential, but a hit that outranks all others within its window is always a lead.
These local peaks are extracted iteratively with joins while any chromosome has too many sites for one task.
The remaining sites are then clumped sequentially within a task. Both methods produce the same leads.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.runtime.scratch import materialize, materialize_with_count
from locusmill.runtime.sizing import SORTED_ROWS

DEFAULT_WINDOW = 500_000
_CLUMP_KEY = ["kind", "phenotype", "chrom"]
# Sort key that orders sites from most to least significant, breaking ties by lowest position.
_RANK = "struct(-log10p AS weakness, pos, id)"


def clump_hits(hits: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return one row per lead, with the count and position range of the hits in its clump."""
    sites, n_sites = materialize_with_count(
        hits.groupBy(*_CLUMP_KEY, "pos").agg(
            F.count("*").alias("n_hits"),
            F.max("log10p").alias("log10p"),
            F.expr("min(struct(-log10p, id)).id AS id"),
        )
    )
    return (
        _join_within_window(sites, _find_leads(sites, n_sites, window), window)
        .groupBy(*_CLUMP_KEY, "pos", "n_hits")
        .agg(F.min("other").alias("lead"))
        .groupBy(*_CLUMP_KEY, "lead")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            F.min("pos").alias("start_pos"),
            F.max("pos").alias("end_pos"),
        )
        .selectExpr(
            *_CLUMP_KEY,
            "lead.id",
            "lead.pos",
            "-lead.weakness AS log10p",
            "n_hits",
            "start_pos",
            "end_pos",
        )
    )


def _find_leads(sites: DataFrame, n_sites: int, window: int) -> DataFrame:
    max_rows = SORTED_ROWS.of(sites)
    leads = []
    while (
        n_sites > max_rows
        and not sites.groupBy(*_CLUMP_KEY)
        .count()
        .where(F.col("count") > max_rows)
        .isEmpty()
    ):
        leads.append(materialize(_find_local_peaks(sites, window)))
        clumped_sites = _join_within_window(sites, leads[-1], window)
        sites, n_sites = materialize_with_count(
            sites.join(clumped_sites, [*_CLUMP_KEY, "pos"], "left_anti")
        )

    def select_leads(chrom_sites: pa.Table) -> pa.Table:
        chrom_sites = chrom_sites.sort_by("pos")
        pos = chrom_sites["pos"].to_numpy()
        is_clumped = np.zeros(len(pos), bool)
        lead_indices = []
        for site in np.argsort(-chrom_sites["log10p"].to_numpy(), kind="stable"):
            if not is_clumped[site]:
                lead_indices.append(site)
                is_clumped[
                    slice(
                        *np.searchsorted(
                            pos, [pos[site] - window, pos[site] + window + 1]
                        )
                    )
                ] = True
        return chrom_sites.take(lead_indices)

    return reduce(
        DataFrame.unionByName,
        leads,
        sites.groupBy(*_CLUMP_KEY).applyInArrow(select_leads, sites.schema),
    )


def _find_local_peaks(sites: DataFrame, window: int) -> DataFrame:
    """Return sites that outrank all others within the window. Only the top site of a window-sized bin can qualify."""
    top_per_bin = (
        sites.groupBy(*_CLUMP_KEY, F.expr(f"pos div {window + 1}"))
        .agg(F.expr(f"min_by(struct(pos, n_hits, log10p, id), {_RANK}) AS site"))
        .select(*_CLUMP_KEY, "site.*")
    )
    outranked = (
        _join_within_window(sites, top_per_bin, window)
        .where(f"{_RANK} < other")
        .select(*_CLUMP_KEY, "other.pos")
        .distinct()
    )
    return top_per_bin.join(outranked, [*_CLUMP_KEY, "pos"], "left_anti")


def _join_within_window(
    sites: DataFrame, other_sites: DataFrame, window: int
) -> DataFrame:
    """Join each site to the ``other_sites`` within the window, adding their sort key as ``other``.

    Each bin holds at most one of ``other_sites``, so a site has at most three matches.
    """
    bin_expr = f"pos div {window + 1}"
    neighbour_bins = f"sequence({bin_expr} - 1, {bin_expr} + 1)"
    binned_others = other_sites.selectExpr(
        *_CLUMP_KEY, f"{_RANK} AS other", f"explode({neighbour_bins}) AS bin"
    )
    candidates = sites.withColumn("bin", F.expr(bin_expr)).join(
        binned_others, [*_CLUMP_KEY, "bin"]
    )
    return candidates.where(f"abs(pos - other.pos) <= {window}")
