"""Test helpers for building small tables, comparing results and simulating job failures."""

import csv
import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from itertools import count, zip_longest
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockflow.sources.schemas import TABLES
from dockflow.storage.files import Folder
from dockflow.storage.outputs import OutputFolder

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
BASE_TIMESTAMP = datetime(2024, 3, 4, 8)
# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and single-partition windows.
UNSCALABLE_OPERATOR_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Window .*\n.*\n.*SinglePartition"


def at(seconds: float | None) -> datetime | None:
    """Return :data:`BASE_TIMESTAMP` plus ``seconds``, or None if ``seconds`` is None."""
    return None if seconds is None else BASE_TIMESTAMP + timedelta(seconds=seconds)


def scan(scan_id, load, seconds, product_id=10, client_id=1, quantity=1) -> tuple:
    """Build a row for the scan table."""
    return (scan_id, load, product_id, client_id, quantity, at(seconds), BASE_TIMESTAMP)


def make_delivery_row(entrega_id, dock=1, seconds=0, **values) -> tuple:
    """Build a row for the delivery table; ``values`` sets additional columns by name."""
    row = {"id": entrega_id, "doca_id": dock, "data_agendamento": at(seconds), **values}
    return tuple(row.get(name) for name in TABLES["entrega"])


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows of an input table as one Parquet file."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every source table to ``folder``; those missing from ``tables`` are written empty."""
    for table in TABLES:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_hot_key_tables(spark: SparkSession, size: int) -> dict[str, DataFrame]:
    """Build ``size`` loads and deliveries, each with a unique join key and a shared hot key."""
    base_df = spark.range(2 * size).selectExpr(
        "id", "id div 2 AS n", "if(id % 2 = 0, 'placeholder', string(id)) AS key"
    )

    def make_table(name: str, *exprs: str) -> dict[str, DataFrame]:
        padded = zip_longest(exprs, TABLES[name], fillvalue="NULL")
        return {
            name: base_df.selectExpr(
                *(f"{expr} AS {column}" for expr, column in padded)
            )
        }

    timestamp_expr = "TIMESTAMP_NTZ '2024-03-04' + make_dt_interval(0, 0, 0, n % 1000 + 2 * (id % 2))"
    return {
        **make_table("load_verification", "id", "n", "n", "1", "1", timestamp_expr),
        **make_table("product_doc", "id", "id", "concat('goods ', id)"),
        **make_table("inv_received_load", "id", "n", "key"),
        **make_table("nota_fiscal", "id", "key"),
        **make_table(
            "nota_fiscal_item", "id", "id", "concat('GOODS ', n)", "NULL", "1"
        ),
        **make_table("entrega_nota_fiscal", "n", "id"),
        **make_table("entrega", "id", "id"),
    }


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a source folder."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _nulls_first_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, [_nulls_first_key(element) for element in value])
    return (0, 0) if value is None else (1, value)


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted nulls first with floating-point columns compared last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [_nulls_first_key(row[index]) for index in column_order]
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_results_equal(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == schema.simpleString()
    actual_rows = to_sorted_rows(result_df)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after ``collect`` this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that no operator in the plan matches :data:`UNSCALABLE_OPERATOR_PATTERN`."""
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(df))


def inject_column_failure(df: DataFrame, column: str) -> DataFrame:
    """Return ``df`` with ``column`` changed to raise an error when evaluated."""
    return df.withColumn(column, F.coalesce(F.raise_error("made-up failure"), column))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(
    folder_name: str, number: int = 1, after: bool = False
) -> Iterator[None]:
    """Simulate a crash just before or ``after`` commit ``number`` (1-based) to ``folder_name``."""
    original_commit = OutputFolder.commit
    commit_counter = count(1)

    def commit_with_crash(output: OutputFolder, *args, **kwargs) -> None:
        should_crash = (
            Path(output.path).name == folder_name and next(commit_counter) == number
        )
        if after or not should_crash:
            original_commit(output, *args, **kwargs)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with mock.patch.object(OutputFolder, "commit", commit_with_crash):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stopping_at_rename(number: int) -> Iterator[None]:
    """Simulate a crash just before file rename ``number`` (1-based)."""
    original_rename = Folder.rename
    rename_counter = count(1)

    def rename_with_crash(folder: Folder, name: str, new_name: str) -> None:
        if next(rename_counter) == number:
            raise SimulatedCrash("stopped by the test")
        original_rename(folder, name, new_name)

    with mock.patch.object(Folder, "rename", rename_with_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write made within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def list_csv_files(target: str) -> list[Path]:
    """List the CSV files visible to external readers at ``target``."""
    return sorted(Path(target).glob("*.csv"))


def read_csv_records(target: str) -> list[dict[str, str]]:
    """Read a published CSV output with Python's standard ``csv`` parser."""
    texts = (file.read_bytes().decode("utf-8-sig") for file in list_csv_files(target))
    return [
        record
        for text in texts
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]
