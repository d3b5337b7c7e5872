"""Helpers for building small inputs and comparing results."""

import io
import random
import re
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from samecar.runtime import create_literal_df, new_temp_path

EDGE_SCHEMA = "driver_id long, rival_id long, laps long, delta_per_lap double"


def make_df(spark, rows, schema):
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def add_reverse_edges(pairings):
    """Return each (driver, rival, laps, delta_per_lap) edge along with its reverse, which negates the delta."""
    return [
        row
        for a, b, laps, delta in pairings
        for row in ((a, b, laps, float(delta)), (b, a, laps, -float(delta)))
    ]


def make_random_pairings(seed, num_graphs, drivers_per_graph, density_range):
    """Generate disjoint random graphs with many tied lap counts and shuffled ids, at least one of them negative."""
    rng = random.Random(seed)
    ids = rng.sample(range(-1000, 10**12), num_graphs * drivers_per_graph - 1) + [-7]
    pairings = {}
    for offset in range(0, len(ids), drivers_per_graph):
        for _ in range(int(drivers_per_graph * rng.uniform(*density_range))):
            a, b = sorted(rng.sample(ids[offset : offset + drivers_per_graph], 2))
            pairings[a, b] = (
                a,
                b,
                rng.choice([5, 5, 10, 20, 35, 80]),
                rng.uniform(-900, 900),
            )
    return list(pairings.values())


def run_duckdb_query(root, sql):
    """Run DuckDB SQL over the tables under `root`."""
    connection = duckdb.connect()
    for path in Path(root).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(sql)


def assert_same_rows(actual, expected, tolerance=1e-6):
    """Assert that two collections of rows are equal, ignoring order; floats may differ by `tolerance`."""

    def sort_rows(rows):
        return sorted(
            map(tuple, rows),
            key=lambda row: [repr(v) for v in row if not isinstance(v, float)],
        )

    def to_approx_row(row):
        return tuple(
            pytest.approx(v, rel=1e-9, abs=tolerance) if isinstance(v, float) else v
            for v in row
        )

    assert sort_rows(actual) == [to_approx_row(row) for row in sort_rows(expected)]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_columns_per_shuffle(df):
    """Return the input column names of each shuffle in the physical plan of `df`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan.getvalue())
    ]


def capture_shuffled_columns(monkeypatch, module):
    """Spy on `module.materialize_measured` and return a list that records each call's shuffled column names."""
    original_materialize = module.materialize_measured
    shuffled_columns = []

    def materialize_spy(df, *args, **metrics):
        shuffled_columns.append(set().union(*get_columns_per_shuffle(df)))
        return original_materialize(df, *args, **metrics)

    monkeypatch.setattr(module, "materialize_measured", materialize_spy)
    return shuffled_columns


def get_file_mtimes(directory):
    """Map each file under `directory` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def stored_steps(spark):
    """Yield a list that is populated on exit with the tables the block left in the shared temp directory."""

    def list_table_dirs():
        return {
            path.parent
            for path in Path(new_temp_path(spark).removeprefix("file:")).parent.rglob(
                "part-*.parquet"
            )
        }

    existing_dirs, new_tables = list_table_dirs(), []
    yield new_tables
    new_tables += [
        pq.read_table(table_dir) for table_dir in list_table_dirs() - existing_dirs
    ]
