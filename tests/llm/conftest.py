import pytest

from locusmill.llm.decontamination import AUTOMATON_TEXT_BYTES
from locusmill.llm.near_duplicates import BLOCK_SETS, BLOCK_SHINGLES
from locusmill.runtime.joins import MAX_ROWS_PER_KEY, LOOKUP_BYTES

TINY_BUDGETS = {
    LOOKUP_BYTES: 0,
    MAX_ROWS_PER_KEY: 3,
    AUTOMATON_TEXT_BYTES: 400,
    BLOCK_SHINGLES: 150,
    BLOCK_SETS: 4,
}


@pytest.fixture(scope="session")
def sharding_spark(spark):
    """Return a session with limits low enough to force key salting, shuffle joins and index sharding."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    for budget, limit in TINY_BUDGETS.items():
        session.conf.set(budget.setting, limit)
    return session


@pytest.fixture(params=["spark", "sharding_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)
