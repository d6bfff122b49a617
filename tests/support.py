"""Helpers for building small inputs and comparing results."""

from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscore import Scorecard
from shelfscore.queries import definitions, resolve_dependencies
from shelfscore.sources.schemas import SCHEMAS


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_raw_table(spark, table_name, rows):
    """Create a DataFrame with the raw table's schema, defaulting each row's market to 'M'."""
    return make_df(
        spark, SCHEMAS[table_name], [{"global_entity_id": "M", **row} for row in rows]
    )


def collect_as_dict(df, key_expr, value_expr):
    """Collect two SQL expressions over `df` into a dict, asserting that the keys are unique."""
    pairs = df.selectExpr(key_expr, value_expr).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_physical_plan(df):
    """Return the physical plan as text. After an action on `df`, it reflects AQE decisions."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Count the rows decoded by Parquet scans to compute `df`. The plan must have no shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def list_partition_files(table, *prefix):
    """Return the published files of partitions whose leading partition values equal `prefix`."""
    return set(table.read(lambda *values: values[: len(prefix)] == prefix).inputFiles())


def copy_with_modified_table(source_dir, target_dir, table_name, transform):
    """Write one raw table to `target_dir` with `transform` applied, and symlink the others."""
    target_dir.mkdir()
    for other in SCHEMAS.keys() - {table_name}:
        (target_dir / f"{other}.parquet").symlink_to(source_dir / f"{other}.parquet")
    pq.write_table(
        transform(pq.read_table(source_dir / f"{table_name}.parquet")),
        target_dir / f"{table_name}.parquet",
    )
    return target_dir


def with_run_date(scorecard, run_date, **overrides):
    """Copy `scorecard` with a new run date, reusing its product master to avoid a rebuild."""
    settings = replace(scorecard.settings, run_date=run_date, **overrides)
    return Scorecard(
        scorecard.spark, scorecard.raw.folder, settings, scorecard.products
    )


class SqlResults:
    """Evaluates the SQL definitions in DuckDB over a directory of raw tables, caching each result.

    Orders ingested after the `ingestion_cutoff` date are excluded. `dates` maps date literals in
    the definitions to their replacements.
    """

    def __init__(self, data_dir, ingestion_cutoff="9999-12-31", dates=None):
        self.connection = duckdb.connect()
        self.done = set()
        self.dates = dates or {}
        for table in SCHEMAS:
            path = data_dir / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            predicate = (
                f"ingested_at::DATE <= '{ingestion_cutoff}'"
                if table == "customer_orders"
                else "true"
            )
            self.connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{files}' WHERE {predicate}"
            )

    def assume(self, name, statement):
        """Materialize `statement` as the result of the definition `name`."""
        self.connection.execute(f"CREATE TABLE {name} AS {statement}")
        self.done.add(name)

    def __getitem__(self, name):
        for step in () if name in self.done else (*resolve_dependencies(name), name):
            if step not in self.done:
                statement = definitions()[step]
                for old_date, new_date in self.dates.items():
                    statement = statement.replace(old_date, new_date)
                self.assume(step, statement)
        return pa.table(self.connection.sql(f"SELECT * FROM {name}"))


def assert_same_rows(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and allowing a float tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = in_order(actual), in_order(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-8, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = enumerate(zip(actual_col.to_pylist(), expected_col.to_pylist()))
            mismatch_index = next(i for i, (a, b) in pairs if a != b)
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            ), name


def in_order(table):
    """Sort an Arrow table by its non-float columns, then by its float columns."""
    non_float_cols = [
        f'"{f.name}"' for f in table.schema if not pa.types.is_floating(f.type)
    ]
    float_cols = [
        f'"{f.name}"::FLOAT' for f in table.schema if pa.types.is_floating(f.type)
    ]
    with duckdb.connect() as connection:
        connection.register("rows", table)
        return pa.table(
            connection.sql(
                f"SELECT * FROM rows ORDER BY {', '.join(non_float_cols + float_cols)}"
            )
        )
