"""Helpers for verifying results independently of the code under test."""

import csv
import math
from collections import Counter
from pathlib import Path

import duckdb

from grantmill.plans import sql as database_sql
from grantmill.plans.database import OUTPUTS

OUTPUT_SQL = {name: getattr(database_sql, name.upper()) for name in OUTPUTS}

csv.field_size_limit(1 << 30)


def run_duckdb_query(sql, tables_dir):
    """Run ``sql`` in DuckDB, registering the Parquet files it references as views."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql, tables_dir):
    return _to_tuples(run_duckdb_query(sql, tables_dir))


def collect_rows(df):
    return _to_tuples(df.toArrow())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance for differences in summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df, sql, tables_dir):
    expected = run_duckdb_query(sql, tables_dir)
    assert df.columns == expected.column_names, df.columns
    assert_same_rows(collect_rows(df), _to_tuples(expected))


def read_exported_files(output_dir):
    """Return the records of each part file, header included, with files ordered by name."""
    files = []
    for path in sorted(Path(output_dir).glob("part-*")):
        with open(path, encoding="utf-8", newline="") as file:
            files.append([tuple(record) for record in csv.reader(file, delimiter="\t")])
    return files


def assert_exported(output_dir, columns, rows):
    """Assert that the export contains exactly ``rows`` and that every part file has the header."""
    files = read_exported_files(output_dir)
    assert {file[0] for file in files} == {tuple(columns)}, output_dir
    expected_counts = Counter(
        tuple("" if value is None else str(value) for value in row) for row in rows
    )
    assert (
        Counter(record for file in files for record in file[1:]) == expected_counts
    ), output_dir


def file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def initial_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return initial_plan(df).split("== Initial Plan ==")[0]


def shuffle_metrics(df, metric="shuffleRecordsWritten"):
    """Execute ``df`` and return ``metric`` for each shuffle, starting with the last shuffle."""

    def iter_exchange_metrics(plan):
        leaves = plan.collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().endswith("QueryStage"):
                if leaf.plan().nodeName() == "Exchange":
                    yield leaf.plan().metrics().apply(metric).value()
                yield from iter_exchange_metrics(leaf.plan())

    df.collect()
    return list(
        iter_exchange_metrics(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def count_scanned_rows(df):
    """Execute ``df`` and return the number of rows read from files. The plan must not contain a shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def _to_tuples(table):
    columns = [column.to_pylist() for column in table.columns]
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in zip(*columns)
    ]


def _sort_key(row):
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other
