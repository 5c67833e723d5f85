"""Test that a study keeps shuffle files on disk only for steps that are still running."""

import time
from pathlib import Path

import pytest

from locusmill.plans import gene_study
from locusmill.queries import gene_tests
from locusmill.runtime.scratch import SHUFFLE_CLEANUP_SETTING, eager_shuffle_cleanup


def create_shuffle_files(spark):
    """Run a shuffle and return the data files that remain after waiting for cleanup.

    The DataFrame stays referenced while polling so that garbage collection cannot remove the files.
    """
    shuffled_df = spark.range(100, numPartitions=2).repartition(3)
    shuffled_df.collect()
    stage = (
        shuffled_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]
    for _ in range(50):
        remaining_files = [
            path
            for local_dir in local_dirs
            for path in local_dir.glob(
                f"*/shuffle_{stage.shuffle().shuffleId()}_*.data"
            )
        ]
        if not remaining_files:
            break
        time.sleep(0.1)
    return remaining_files


def assert_releases_shuffles(query, plan_module, spark, data_dir, monkeypatch):
    """Assert that shuffle files are removed during a study and cleanup is disabled afterwards.

    Null model fitting is replaced with a stub that runs a small shuffle and aborts the study.
    """
    remaining_files_per_call = []

    def shuffle_and_abort(*_):
        remaining_files_per_call.append(create_shuffle_files(spark))
        raise InterruptedError

    monkeypatch.setattr(plan_module, "polygenic_null", shuffle_and_abort)
    with pytest.raises(InterruptedError):
        query(spark, data_dir)
    assert remaining_files_per_call == [[]]
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_shuffle_files_are_retained_outside_study(spark):
    assert len(create_shuffle_files(spark)) == 2


@pytest.mark.parametrize("own", ["true", "false"])
def test_last_cleanup_context_to_exit_restores_setting(spark, own):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_SETTING, own)
    first_context = eager_shuffle_cleanup(session)
    second_context = eager_shuffle_cleanup(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == own


def test_gene_study_cleans_up_shuffle_files(spark, small_study, monkeypatch):
    assert_releases_shuffles(
        gene_tests.regulatory_gene_study, gene_study, spark, small_study, monkeypatch
    )
