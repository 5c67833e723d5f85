import os
from contextlib import chdir
from pathlib import Path

import pytest

from locusmill.runtime import joins, sizing
from locusmill.runtime.session import build_session
from tests.dense_study import DenseStudy
from tests.small_study import write_small_study

# Size limits low enough for the small study to exercise all the partitioning logic that a large one would.
TINY_BUDGETS = {
    sizing.SORTED_ROWS: 400,
    sizing.TILE_SAMPLES: 200,
    sizing.SLAB_MARKERS: 6,
    sizing.TILE_BYTES: 400_000,
    sizing.CELL_CALLS: 1_000,
    sizing.MODEL_BYTES: 400_000,
    sizing.BROADCAST_BYTES: 0,
    sizing.BAND_TILES: 3,
    sizing.PANEL_BYTES: 1_200,
    sizing.KERNEL_SLOTS: 16,
    joins.LOOKUP_BYTES: 0,
    joins.MAX_ROWS_PER_KEY: 50,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Python workers inherit this working directory, so they cannot import the package, just as on a cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that forces fine-grained partitioning and disables broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for limit, value in TINY_BUDGETS.items():
        session.conf.set(limit.setting, value)
    return session


@pytest.fixture(scope="session")
def small_study(tmp_path_factory):
    return write_small_study(tmp_path_factory.mktemp("small_study"))


@pytest.fixture(scope="session")
def dense(small_study):
    return DenseStudy(small_study)


@pytest.fixture(scope="session")
def example_study():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
