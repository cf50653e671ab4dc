"""Helpers for comparing a Spark query with its reference SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadtally.crosscheck import get_reference_sql
from roadtally.sources.tables import TABLES
from tests import plain

UNWANTED_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


def normalize_table(table):
    """Sort rows, make all fields nullable and cast timestamps to timezone-naive UTC."""
    fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    table = table.cast(pa.schema(field.with_nullable(True) for field in fields))
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in fields
            if not pa.types.is_floating(field.type)
        ]
    )


def run_sql(statement, data_dir):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.from_arrow(pq.read_table(table.path(data_dir))).create(table.name)
        return conn.sql(statement).to_arrow_table()


def assert_equals_sql(spark, query, data_dir):
    """Assert that rows and schema match the reference SQL, and that the plan has no cross joins or Python UDFs."""
    result = query(spark, data_dir)
    actual = normalize_table(result.toArrow())
    expected = normalize_table(run_sql(get_reference_sql(query), data_dir))

    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field in expected.schema:
        values = expected[field.name].to_pylist()
        expected_values = (
            pytest.approx(values, rel=1e-9, abs=1e-300)
            if pa.types.is_floating(field.type)
            else values
        )
        assert actual[field.name].to_pylist() == expected_values, field.name
    plan = plain.get_physical_plan(result)
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
