"""Helpers for running queries and comparing tables and files."""

import gzip
import io
import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir, sql):
    """Register each Parquet table in ``data_dir`` as a DuckDB view of the same name and return the result of ``sql``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(sql).to_arrow_table().to_pandas()


def as_pandas(df):
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-12):
    """Assert that two DataFrames have the same rows in any order, with a tolerance on floating-point columns."""
    actual, expected = as_pandas(actual), as_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    actual, expected = (
        df.sort_values(sort_columns, ignore_index=True) for df in (actual, expected)
    )
    for df in (actual, expected):
        for name in df.select_dtypes("datetimetz"):
            df[name] = df[name].dt.tz_convert(None)
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, check_exact=False, rtol=rtol, atol=atol
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=repr,
    )


@contextmanager
def running_together(spark, queries, data_dir):
    """Yield a dict of result futures by query. Queries run concurrently because scheduling overhead dominates small jobs."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            query: pool.submit(lambda query=query: as_pandas(query(spark, data_dir)))
            for query in queries
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_queries(request, test_func):
    """Return the queries selected for a parametrised test in the current pytest session."""
    return [
        item.callspec.params["query"]
        for item in request.session.items
        if getattr(item, "function", None) is test_func
    ]


def read_output_lines(path):
    """Read the lines of a text output, which must be a single file."""
    content = Path(path).read_bytes()
    return (
        (gzip.decompress(content) if Path(path).suffix == ".gz" else content)
        .decode()
        .splitlines()
    )


def write_text_file(path, *lines):
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def get_file_mtimes(directory):
    """Return the modification time of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_latest_report(out_dir, report_name):
    """Read the latest JSON job report with the given name."""
    return json.loads(
        max(Path(out_dir, "reports").glob(f"{report_name}-*.json")).read_text()
    )
