"""Parquet genotype stores for decoded array calls and quality-controlled sequence calls.

A store has three tables: markers or variants, samples, and calls. Writing to an existing store overwrites all of
its contents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusmill.operators.array_matrix import ArrayMatrix
from locusmill.operators.marker_qc import to_sparse_calls
from locusmill.operators.markers import MARKER_COLUMNS
from locusmill.operators.variant_qc import Genotypes, count_dosages
from locusmill.runtime.commits import CommittedFolder
from locusmill.runtime.joins import join_variants
from locusmill.runtime.parallel import run_concurrently
from locusmill.runtime.reports import JobResult, write_report
from locusmill.runtime.scratch import materialize_with_count
from locusmill.runtime.sizing import SORTED_ROWS, get_default_parallelism, num_chunks


def ingest_array(packed_rows: DataFrame, samples: DataFrame, out_dir: str) -> JobResult:
    """Decode two-bit packed rows into a store of sparse calls, and compute per-sample call counts from the store.

    The calls are partitioned by chromosome and sorted by position.
    """
    spark = samples.sparkSession
    matrix = ArrayMatrix.of_all_samples(packed_rows, samples)
    _replace_store(
        out_dir,
        to_sparse_calls(matrix),
        markers=matrix.panel.table.select(*MARKER_COLUMNS),
        samples=samples,
    )

    n_markers = matrix.panel.size
    counts = count_dosages(read_table(spark, out_dir, "calls"), "sample_idx")
    sample_stats = (
        read_table(spark, out_dir, "samples")
        .select("sample_idx")
        .join(counts, "sample_idx", "left")
        .fillna(0)
        .withColumn(
            "call_rate", F.expr(f"try_divide({n_markers}L - n_missing, {n_markers}L)")
        )
    )
    return JobResult(
        sample_stats,
        write_report(
            spark, out_dir, "ingest", markers=n_markers, samples=matrix.n_samples
        ),
    )


def store_filtered_variants(
    genotypes: Genotypes, passing_variants: DataFrame, out_dir: str
) -> JobResult:
    """Store ``passing_variants`` and their calls, including missing calls, and report how many variants were removed.

    Both tables are partitioned by chromosome and sorted by position.
    """
    spark = passing_variants.sparkSession
    (passing_variants, n_passing), n_variants = run_concurrently(
        spark,
        lambda: materialize_with_count(passing_variants),
        genotypes.variants.count,
    )
    loci = passing_variants.select("variant_idx", "chrom", "pos")
    # Rebalance to handle skew: large chromosomes are split across tasks and small ones are coalesced.
    calls = join_variants(
        genotypes.calls_of_samples(), loci, n_passing, row_bytes=80
    ).hint("rebalance", "chrom")
    variants = passing_variants.repartitionByRange(
        max(
            get_default_parallelism(passing_variants),
            num_chunks(n_passing, SORTED_ROWS.of(passing_variants)),
        ),
        "chrom",
        "pos",
    )
    calls, variants = (
        table.sortWithinPartitions("chrom", "pos", "variant_idx")
        for table in (calls, variants)
    )
    _replace_store(out_dir, calls, variants=variants, samples=genotypes.samples)
    return JobResult(
        passing_variants,
        write_report(
            spark, out_dir, "variant_qc", kept=n_passing, removed=n_variants - n_passing
        ),
    )


def store_genotypes(genotypes: Genotypes, store_dir: str, source: str) -> None:
    """Store genotypes unchanged, without shuffling the calls. ``source`` identifies the input they were read from."""
    _replace_store(
        store_dir,
        genotypes.stored_calls,
        source,
        variants=genotypes.variants,
        samples=genotypes.samples,
    )


def read_store_source(spark: SparkSession, store_dir: str) -> str | None:
    """Return the ``source`` that :func:`store_genotypes` recorded for the store's current contents, if any."""
    return next(
        (
            commit.notes.get("source")
            for commit in CommittedFolder(spark, store_dir).commits()
        ),
        None,
    )


def read_genotypes(spark: SparkSession, store_dir: str) -> Genotypes:
    """Read the sequence genotypes from a store."""
    variants, samples, calls = (
        read_table(spark, store_dir, name) for name in ("variants", "samples", "calls")
    )
    records = variants.select(
        "variant_idx", "chrom", "pos", "variant_id", "ref", "alt", "filter_status"
    )
    return Genotypes(records, samples, calls)


def read_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """Read the current version of one table from a store."""
    store = CommittedFolder(spark, store_dir)
    if not (commits := store.commits()):
        raise FileNotFoundError(f"{store_dir} holds no genotypes")
    return store.read(name, commits[-1].notes["schemas"][name]).drop("commit")


def _replace_store(
    store_dir: str,
    calls: DataFrame,
    source: str | None = None,
    **other_tables: DataFrame,
) -> None:
    spark = calls.sparkSession
    tables = {"calls": calls} | other_tables
    schemas = {
        name: table.schema.toNullable().toDDL() for name, table in tables.items()
    }
    partition_columns = {
        "calls": "chrom" if "chrom" in calls.columns else None,
        "variants": "chrom",
    }
    with CommittedFolder(spark, store_dir).commit(
        replaces_all=True, schemas=schemas, source=source
    ) as commit:
        writes = (
            partial(
                table.write.parquet,
                commit.path(name),
                partitionBy=partition_columns.get(name),
            )
            for name, table in tables.items()
        )
        run_concurrently(spark, *writes)
