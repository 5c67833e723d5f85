"""Test each built-in query against its reference SQL statement or dense linear algebra implementation."""

import pytest

from locusmill.queries import cohort, genotypes
from tests.sql_statements import SQL_BY_QUERY
from tests.statistical_checks import CHECKS
from tests.support import assert_same_rows, running_together, get_selected_queries


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def check_query_result(query, rows, dense):
    assert len(rows)
    if query in SQL_BY_QUERY:
        assert_same_rows(rows, dense.sql(SQL_BY_QUERY[query]))
    else:
        CHECKS[query](rows, dense)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, small_study):
    with running_together(
        spark, get_selected_queries(request, test_on_odd_rows), small_study
    ) as futures:
        yield futures


@parametrize_queries([*CHECKS, *SQL_BY_QUERY])
def test_on_odd_rows(query, on_odd_rows, dense):
    check_query_result(query, on_odd_rows[query].result(), dense)
