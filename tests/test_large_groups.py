"""Operators that split skewed groups return the same results as the single-task implementation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from locusmill.operators.findings import rank_genes
from locusmill.operators.intervals import join_coverage, join_intervals
from locusmill.operators.loci import clump_hits
from locusmill.operators.ordering import compute_order_statistics, running_total
from locusmill.operators.results import SLICE_LINES, get_latest_results
from locusmill.operators.tiles import Tiles
from locusmill.queries import annotation, genotypes, results
from locusmill.runtime.arrow import pack
from locusmill.runtime.sizing import create_literal_df
from locusmill.sources.tables import SCHEMAS, StudyTables
from tests.small_study import timestamp_for_day
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


def test_running_totals_span_range_partitions(splitting_spark):
    rng = np.random.default_rng(0)
    keys = rng.choice(3, 3000, p=[0.9, 0.099, 0.001])
    rows = pd.DataFrame(
        {"key": keys, "at": range(3000), "w": rng.integers(9, size=3000)}
    )
    totals = running_total(
        splitting_spark.createDataFrame(rows), ["key"], ["at"], len(rows), weight="w"
    )
    by_key = rows.groupby("key").w
    assert_same_rows(
        totals, rows.assign(running=by_key.cumsum(), overall=by_key.transform("sum"))
    )


@pytest.mark.parametrize(
    "values", [[1, 2, 3, 10], [5], [-3, -2], [7] * 700 + list(range(1501))]
)
def test_median_is_exact(splitting_spark, values):
    df = splitting_spark.createDataFrame(pd.DataFrame({"x": values}))
    assert collect_sorted_rows(compute_order_statistics(df, [], "x")) == [
        (len(values), min(values), np.median(values), max(values))
    ]


def test_gene_ranks_do_not_depend_on_partitioning(spark, splitting_spark):
    log10p = np.random.default_rng(1).exponential(2, 1500) // 0.25
    genes = pd.DataFrame(
        {"phenotype": "t", "chrom": "chr1", "test": "GENE_P", "log10p": log10p}
    )
    genes["id"] = genes.index.astype(str)
    assert_same_rows(
        *(
            rank_genes(session.createDataFrame(genes))
            for session in (splitting_spark, spark)
        )
    )


def test_distributed_clumping_matches_sequential_clumping(spark, splitting_spark):
    rng = np.random.default_rng(2)
    pos = rng.integers(3000, size=2500)
    hits = pd.DataFrame(
        {
            "kind": "qt",
            "phenotype": "t",
            "chrom": "chr1",
            "pos": pos,
            "id": map(str, range(len(pos))),
        }
    )
    hits["log10p"] = rng.integers(8, 14, len(pos)) + pos % 900 // 100 * 1.0
    assert_same_rows(
        *(
            clump_hits(session.createDataFrame(hits), window=70)
            for session in (splitting_spark, spark)
        )
    )


def test_interval_joins_match_naive_join_for_all_widths(spark):
    rng = np.random.default_rng(3)
    first = rng.integers(-3000, 70_000, 150)
    last = first + rng.choice(
        [-5, -1, 0, 1, 1023, 1024, 65_535, 65_536, 10**7, 10**18], 150
    )
    intervals = pd.DataFrame(
        {"chrom": rng.choice(["1", "2"], 150), "first": first, "last": last}
    )
    intervals["label"] = rng.integers(40, size=150)
    intervals = pd.concat([intervals, intervals[:50]])
    points = pd.DataFrame(
        {
            "chrom": "1",
            "pos": np.unique([first - 1, first, last, last + 1, first // 1024 * 1024]),
        }
    )
    expected = points.merge(intervals).query("first <= pos <= last")[
        ["chrom", "pos", "label"]
    ]

    points = spark.createDataFrame(points)
    intervals = spark.createDataFrame(intervals)
    assert_same_rows(join_intervals(points, intervals), expected)
    assert_same_rows(
        join_coverage(points, intervals, ["label"]), expected.drop_duplicates()
    )


@pytest.mark.parametrize("shards", [1, 7, 1100])
def test_each_row_joins_its_tile_once_without_splitting_cells(spark, shards):
    tiles = Tiles(
        create_literal_df(
            spark, [(0, pack("first")), (2, pack("third"))], "tile int, packed binary"
        ),
        3,
    )
    df = spark.range(90_000).withColumn("tile", F.expr("int(id % 3)"))

    def count_rows(tile, cell):
        yield {"name": tile, "shard": cell["shard"][0].as_py(), "count": len(cell)}

    counts_df = tiles.meet(
        df, F.col("id"), shards, count_rows, "name string, shard bigint, count bigint"
    )
    labelled_df = df.where("tile != 1").selectExpr(
        "if(tile = 0, 'first', 'third') AS name", f"id % {shards} AS shard"
    )
    assert_same_rows(counts_df, labelled_df.groupBy("name", "shard").count())


def test_large_result_file_is_parsed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    delivery = (
        "results/qt/chunk_1_t.assoc.gz",
        timestamp_for_day(0),
        "GENPOS\n" + "1\n" * 20 * SLICE_LINES,
    )
    lines = get_latest_results(
        create_literal_df(session, [delivery] * 2, SCHEMAS["run_files"]), ["qt"]
    )
    partition_sizes = [
        size
        for (size,) in collect_sorted_rows(
            lines.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert (
        sum(partition_sizes) == 20 * SLICE_LINES
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_study):
    plan = get_query_plan(
        annotation.build_score_annotations(StudyTables(spark, small_study))
    )
    assert (
        "GreaterThanOrEqual(am_pathogenicity,0.34)" in plan
        and "transcript_id" not in plan
    )
    plan = get_query_plan(results.approx_qq_quantiles(spark, small_study))
    assert "ReadSchema: struct<file_path:string,landed_at:timestamp>" in plan


@pytest.mark.parametrize(
    "query",
    [
        annotation.regulatory_bed_boundaries,
        genotypes.chunk_assignment,
        results.missing_result_chunks,
    ],
)
def test_range_lookups_use_equi_joins_without_python_udfs(spark, small_study, query):
    plan = get_query_plan(query(spark, small_study))
    assert not any(
        operator in plan for operator in ("NestedLoop", "Cartesian", "Python", "Arrow")
    )
