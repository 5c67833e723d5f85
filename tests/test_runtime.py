"""Tests for atomic writes, scratch space and size checks."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from locusmill.runtime.commits import CommittedFolder, ResumableOutput
from locusmill.runtime.files import published
from locusmill.runtime.joins import join_lookup
from locusmill.runtime.scratch import materialize_with_count, get_shared_folder
from locusmill.runtime.sizing import broadcast_if_small, collect_with_limit
from locusmill.sources.text_files import read_numbered_lines, write_lines
from tests.support import (
    read_output_lines,
    get_query_plan,
    collect_sorted_rows,
    write_text_file,
)


def test_existing_output_raises_and_is_not_overwritten(spark, tmp_path):
    path = write_text_file(tmp_path / "kept.txt", "precious")
    with pytest.raises(FileExistsError):
        write_lines(spark.range(3), path, ["id"])
    assert read_output_lines(path) == ["precious"]


def test_failed_write_publishes_no_output(spark, tmp_path):
    with pytest.raises(InterruptedError), published(
        spark, f"{tmp_path}/out"
    ) as staging:
        staging.write_text("half")
        raise InterruptedError
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("name", "n_lines", "n_parts"),
    [("a b.gz", 500, 12), ("b%.txt", 500, 120), ("c.gz", 0, 3)],
)
def test_writes_single_text_file_for_any_partition_count(
    spark, tmp_path, name, n_lines, n_parts
):
    write_lines(
        spark.range(n_lines, numPartitions=n_parts),
        f"{tmp_path}/my folder/{name}",
        ["id"],
    )
    assert read_output_lines(tmp_path / "my folder" / name) == [
        str(number) for number in range(n_lines)
    ]
    assert not list(tmp_path.rglob("_staging*"))


def test_line_numbers_do_not_depend_on_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    lines = [
        "x" * (number % 7) + ("y" * 1500 if number == 90 else "")
        for number in range(400)
    ]
    paths = [
        write_text_file(tmp_path / name, *lines)
        for name in ("a b+%.txt", "c.txt", "d.txt.gz")
    ]
    expected = [
        (f"file:{path}", number, line)
        for path in paths
        for number, line in enumerate(lines, 1)
    ]
    assert collect_sorted_rows(read_numbered_lines(session, str(tmp_path))) == sorted(
        expected, key=repr
    )


def test_commits_are_atomic(spark, tmp_path):
    folder = CommittedFolder(spark, str(tmp_path))

    def commit_row(value, replaces_all=False, fail=False):
        with folder.commit(replaces_all) as commit:
            spark.range(value, value + 1).write.parquet(commit.path("rows"))
            if fail:
                raise InterruptedError

    assert collect_sorted_rows(folder.read("rows", "id bigint")) == []
    commit_row(1)
    with pytest.raises(InterruptedError):
        commit_row(2, replaces_all=True, fail=True)
    commit_row(3)
    assert collect_sorted_rows(folder.read("rows", "id bigint"), "id") == [(1,), (3,)]
    commit_row(4, replaces_all=True)
    assert collect_sorted_rows(folder.read("rows", "id bigint"), "id") == [(4,)]


def test_writer_deletes_only_its_own_superseded_commits(spark, tmp_path):
    def commit_and_clean_up(folder, value):
        with folder.commit(replaces_all=value % 10 == 9) as commit:
            write_text_file(Path(commit.path("rows"), "part.txt"), value)
        folder.discard_superseded("rows")

    commit_and_clean_up(CommittedFolder(spark, str(tmp_path)), 0)
    second_writer = CommittedFolder(spark, str(tmp_path))
    for value in range(1, 102):
        commit_and_clean_up(second_writer, value)
    assert sorted(
        int(read_output_lines(part)[0]) for part in tmp_path.glob("rows/*/part.txt")
    ) == [0, *range(89, 102)]
    assert collect_sorted_rows(
        second_writer.read("rows", "value string", "text"), "value"
    ) == [("100",), ("101",), ("99",)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join_and_distributes_skewed_key(
    splitting_spark, how
):
    skewed_df = splitting_spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 1, nullif(id % 500, 7)) AS key"
    )
    lookup_df = splitting_spark.range(400).selectExpr("id % 300 AS key", "id AS value")
    joined_df = join_lookup(skewed_df, lookup_df, "key", 400, "id", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert re.search(r"hashpartitioning\(key#\d+L, _salt", get_query_plan(joined_df))


def test_restart_runs_only_pending_units_and_requires_same_settings(spark, tmp_path):
    def fail_on_unit_three(units, _):
        if 3 in units:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        ResumableOutput(spark, str(tmp_path), {"bins": (1, 2)}).complete(
            [1, 2, 3, 4, 5], fail_on_unit_three, per_commit=2
        )
    resumed = ResumableOutput(spark, str(tmp_path), {"bins": (1, 2)})
    assert resumed.complete([1, 2, 3, 4, 5], lambda *_: None) == [3, 4, 5]
    assert resumed.complete([1, 2, 3, 4, 5], fail_on_unit_three) == []
    with pytest.raises(ValueError, match="other settings"):
        ResumableOutput(spark, str(tmp_path), {"bins": (1,)}).pending([1])


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, n_rows = materialize_with_count(spark.range(7))
    assert n_rows == 7
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert (
        materialize_with_count(
            materialized_df.where("id > 9").join(materialized_df, "id").distinct()
        )[1]
        == 0
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def create_stub_session(master):
        dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: dirs[-1],
            setCheckpointDir=dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    assert Path(get_shared_folder(create_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(create_stub_session("yarn"))


def test_collect_and_broadcast_enforce_size_limits(spark):
    assert len(collect_with_limit(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="more than 4 rows"):
        collect_with_limit(spark.range(5), 4, "rows")
    large_df = spark.range(1 << 30)
    assert "Broadcast" in get_query_plan(
        large_df.join(broadcast_if_small(large_df, 1 << 20), "id")
    )
    assert "Broadcast" not in get_query_plan(
        large_df.join(broadcast_if_small(large_df, 1 << 40), "id")
    )
