"""Test merging result files from folders, into a store, and as streams. The malformed lines are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from locusmill.operators.results import get_result_deliveries
from locusmill.plans.merge import ResultStore
from locusmill.queries import results, streams
from locusmill.runtime.sizing import create_literal_df
from locusmill.sources.tables import SCHEMAS
from locusmill.streaming import live_table
from locusmill.streaming import results as streamed_results
from tests.small_study import timestamp_for_day, table
from tests.sql_statements import SQL_BY_QUERY
from tests.support import assert_same_rows, get_file_mtimes, collect_sorted_rows


def test_rejected_lines_are_quarantined_with_line_number_and_reason(
    spark, small_study, tmp_path
):
    results.result_file_audit(spark, small_study, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_lines").where(
        "file_path LIKE '%chunk_7_ldl_adj%'"
    )
    assert sorted(collect_sorted_rows(rejected_df, "line_no", "reason")) == [
        (4, "unreadable number"),
        (5, "unreadable position or count"),
        (6, "unreadable number"),
        (7, "unreadable position or count"),
        (12, "wrong number of fields"),
    ]


def test_store_keeps_latest_delivery_per_file(spark, tmp_path):
    def create_deliveries(*deliveries):
        rows = [
            (
                f"results/qt/chunk_{n}_t.assoc.gz",
                timestamp_for_day(day),
                f"GENPOS\n{lines}",
            )
            for n, day, lines in deliveries
        ]
        return get_result_deliveries(
            create_literal_df(spark, rows, SCHEMAS["run_files"])
        )

    store = ResultStore(spark, str(tmp_path))
    assert (
        store.merge(
            create_deliveries((1, 5, "10\n11\nbad"), (2, 5, "20"), (3, 5, "30"))
        )["rejected_lines"]
        == 1
    )

    updates_df = create_deliveries((1, 6, "12"), (2, 4, "21"), (3, 6, ""))
    with pytest.raises(Exception, match="lost"):
        store.merge(
            updates_df.selectExpr(
                "* EXCEPT (content)", "string(raise_error('lost')) AS content"
            )
        )
    assert collect_sorted_rows(store.lines(), "pos") == [(10,), (11,), (20,), (30,)]

    store.merge(updates_df)
    mtimes_before = get_file_mtimes(tmp_path)
    store.merge(updates_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    store.compact()
    store.merge(create_deliveries((3, 5, "30")))
    assert collect_sorted_rows(store.lines(), "pos") == [(12,), (20,)]


@pytest.mark.parametrize(
    ("query", "streamed"),
    [
        (streams.stream_allele_counts, "genotype_calls"),
        (streams.stream_regulatory_annotation, "seq_variants"),
        (streams.stream_result_merge, "run_files"),
        (streams.stream_run_progress, "run_files"),
    ],
)
def test_streams_resume_without_loss_or_duplicates(
    spark, small_study, dense, tmp_path, monkeypatch, query, streamed
):
    monkeypatch.setattr(live_table, "COMPACT_AFTER", 1)
    source_dir = tmp_path / f"{streamed}.parquet"
    source_dir.mkdir()
    for path in Path(small_study).iterdir():
        if path.name != source_dir.name:
            (tmp_path / path.name).symlink_to(path)
    rows = pq.read_table(f"{small_study}/{source_dir.name}")
    first_half, second_half = np.array_split(np.arange(len(rows)), 2)

    pq.write_table(rows.take(first_half), source_dir / "early.parquet")
    query(spark, str(tmp_path), f"{tmp_path}/out")
    # Delete the checkpoint's commit log so the stream replays the first batch, as it would after a crash.
    for commit_file in (tmp_path / "out/progress/commits").iterdir():
        commit_file.unlink()
    duplicates = first_half[:0] if streamed == "genotype_calls" else first_half
    pq.write_table(
        rows.take(np.append(second_half, duplicates)), source_dir / "late.parquet"
    )
    assert_same_rows(
        query(spark, str(tmp_path), f"{tmp_path}/out"), dense.sql(SQL_BY_QUERY[query])
    )


def test_long_running_stream_compacts_commits_and_cleans_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(streamed_results, "COMPACT_AFTER", 2)
    (tmp_path / "in").mkdir()
    for day in range(12):
        delivery = (
            f"results/qt/chunk_{day % 2}_t.assoc.gz",
            timestamp_for_day(day),
            f"GENPOS\n{day}",
        )
        pq.write_table(
            table([delivery], "file_path landed_at content", "sts"),
            tmp_path / f"in/{day}.parquet",
        )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.glob("scratch-*"))
    stream_df = (
        spark.readStream.schema(SCHEMAS["run_files"])
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/in")
    )
    streamed_results.start_results_stream(
        stream_df, ["qt"], f"{tmp_path}/out"
    ).awaitTermination()
    assert collect_sorted_rows(
        ResultStore(spark, f"{tmp_path}/out").lines(), "pos"
    ) == [(10,), (11,)]
    assert set(checkpoint_dir.glob("scratch-*")) == scratch_before
    assert all(
        len(list(tmp_path.glob(f"out/{pattern}"))) <= 6
        for pattern in ("lines/*", "deliveries/*", "_commits/*.json")
    )
