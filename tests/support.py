"""Test helpers for building small tables, computing reference results and injecting failures."""

import io
import json
import re
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from depotflow.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

parse_ts = datetime.fromisoformat


def create_arrow_table(rows, schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    fields = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def create_df(spark, rows, schema: str):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def add_parquet_file(data_dir, table_name: str, rows) -> None:
    """Add a Parquet file with the given rows to an input table."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(create_arrow_table(rows, INPUT_SCHEMAS[table_name]), temp_file)
    temp_file.rename(table_dir / temp_file.name[1:])


def collect_row_counts(df) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"create view {name} as from read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, sql: str, data_dir) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing doubles with a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        if not actual[field.name].equals(expected[field.name]):
            expected_values = expected[field.name].to_pylist()
            if field.type == pa.float64():
                expected_values = [
                    value and pytest.approx(value, rel=1e-9)
                    for value in expected_values
                ]
            for index, pair in enumerate(
                zip(actual[field.name].to_pylist(), expected_values)
            ):
                assert pair[0] == pair[1], (
                    field.name,
                    pair,
                    actual.slice(index, 1).to_pylist(),
                )


@contextmanager
def with_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def generate_mutations(
    texts: list[str], tokens: list[str], n_mutations: int
) -> list[str]:
    """Generate fuzzed strings by inserting or substituting tokens at random positions."""
    rng = Random(0)
    mutated = []
    for text in rng.choices(texts, k=n_mutations):
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randrange(2) :]
            )
        mutated.append(text)
    return mutated


def parse_strict_json(text: str):
    """Parse a JSON string. Also raises `ValueError` for NaN, which Python accepts by default."""
    return json.loads(text, parse_constant=int)


def parse_strict_timestamp(
    text, pattern: str = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{3})?"
) -> datetime | None:
    with suppress(ValueError):
        if isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII):
            return parse_ts(text)
    return None


def parse_strict_integer(value, bits: int = 64, quoted: bool = False) -> int | None:
    if quoted and isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value):
        value = int(value)
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_share(df) -> float:
    """Return the fraction of a DataFrame's rows in its largest partition."""
    with with_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = collect_row_counts(df.selectExpr("spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


class InjectedFailure(Exception):
    """Raised by tests to simulate a crash."""


@contextmanager
def crashing_after(target, method: str):
    """Patch a method to raise after it completes, and assert that the failure propagates."""
    original = getattr(target, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise InjectedFailure("planned crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(target, method, call_then_raise)
        yield
