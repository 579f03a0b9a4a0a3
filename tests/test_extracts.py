"""Tests for extracting source data by key, time period and key range.

No database is started. The generated statements and predicates are plain SQL and are evaluated
against Parquet files, like all other SQL in these tests.
"""

import re
from collections import Counter
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from unittest import mock

import pytest
from dockflow.plans.ingest.ranged import RANGE_KEYS, ranged_table_extract
from dockflow.sources.database import Database, build_partition_predicates
from dockflow.sources.documents import DocumentStore
from dockflow.sources.schemas import TABLES
from dockflow.sources.tables import load_table, read_table
from dockflow.storage.outputs import OutputFolder
from tests.support import (
    assert_results_equal,
    to_sorted_rows,
    run_sql,
    scan,
    stopping_at_commit,
)


@dataclass
class FakeLiveSource:
    """Test double for a live source system."""

    path: str
    is_live: bool = True

    def load(self, spark, table):
        return load_table(spark, self.path, table)


class FakeJdbcDatabase(Database):
    """Test double that runs JDBC queries against the Parquet folder at ``url``."""

    def query(self, spark):
        return partial(answer, self.url)

    def load_where(self, spark, table, predicates):
        (predicate,) = predicates
        ids = [row[0] for row in answer(self.url, f"FROM {table} WHERE {predicate}")]
        df = read_table(spark, self.url, table)
        return df.filter(df[0].isin(ids))


def answer(folder: str, statement: str) -> list[tuple]:
    return to_sorted_rows(run_sql(statement, folder))


def make_receipt_store(spark, folder, load_id_expr: str, **options) -> DocumentStore:
    fields = [f"{load_id_expr} AS recLoadId", "string(id) AS nfKey", "id AS nfId"]
    spark.range(5000).selectExpr("id AS _id", *fields).write.parquet(
        f"{folder}/receipts"
    )
    return DocumentStore("parquet", {"path": f"{folder}/receipts"}, **options)


def skewed_tables(tables) -> str:
    """Create tables with skewed load IDs (a third identical, a fifth null) and keys that need escaping."""
    suffixes = [
        "'",
        "''",
        "\\",
        "${x}",
        " ",
        "\n",
        "é",
        "Z",
        "z",
        "\N{PACKAGE}",
        "￮",
        "%",
    ]
    return tables(
        load_verification=[
            scan(n, None if n % 5 == 0 else 9999 if n % 12 < 5 else n**5, n)
            for n in range(1200)
        ],
        nota_fiscal=[
            (n, f"{'aB'[n % 2]}{n // 7}{suffixes[n % 12]}") for n in range(599)
        ]
        + [(599, None), (600, "")],
        nota_fiscal_item=[
            (n, n, None, None, n, Decimal(n * n - 900) / 100) for n in range(300)
        ],
    )


@pytest.mark.parametrize(
    ("relation", "keys"),
    [
        ("load_verification", ["rec_load_id", "scan_id"]),
        ("load_verification", ["coll_date_time"]),
        ("nota_fiscal", ["chave"]),
        (
            "(SELECT id, chave COLLATE NOCASE AS chave FROM nota_fiscal) cased",
            ["chave"],
        ),
        ("nota_fiscal_item", ["valor_embalagem"]),
        ("entrega", ["status"]),
    ],
)
def test_partition_predicates_are_balanced_and_match_each_row_once(
    tables, relation, keys
):
    query = partial(answer, skewed_tables(tables))
    predicates = list(build_partition_predicates(query, relation, keys, 12))
    partitions = [
        query(f"FROM {relation} WHERE {predicate}") for predicate in predicates
    ]
    all_rows = query(f"FROM {relation}")
    assert Counter(row for partition in partitions for row in partition) == Counter(
        all_rows
    )
    assert len(partitions) <= 16 and max(map(len, partitions)) <= 0.2 * len(all_rows)


@pytest.mark.parametrize("split_by", [{}, {"nota_fiscal": ["id"]}])
def test_jdbc_read_with_string_key_uses_one_connection_per_predicate(split_by):
    session = mock.MagicMock()
    reader = session.read.format.return_value
    reader.options.return_value = reader
    reader.load.return_value.first.return_value = ("a", "z")
    reader.load.return_value.collect.side_effect = [[(9, 9)], [(2, "z"), (1, "d'x")]]
    # The URL and password are dummy values.
    database = Database(
        "jdbc:example://host", {"password": "x9"}, connections=2, split_by=split_by
    )
    database.load(session, "nota_fiscal")
    jdbc_call = session.read.jdbc.call_args
    assert jdbc_call.args == (database.url, "nota_fiscal")
    assert jdbc_call.kwargs["properties"]["password"] == "x9"
    assert [
        predicate.removeprefix("1 = 1 AND ")
        for predicate in jdbc_call.kwargs["predicates"]
    ] == [
        "id IS NULL",
        "id <= 'd''x'",
        "id > 'd''x'",
    ]


def assert_balanced_copy(
    spark, range_stats_df, folder: str, target: str, share: float = 1 / 8
) -> None:
    """Assert that extracts are complete, ranges are ordered and balanced, and range stats are correct."""
    expected = []
    for table, key in RANGE_KEYS.items():
        assert_results_equal(
            read_table(spark, target, table), run_sql(f"FROM {table}", folder)
        )
        extracted_rows = to_sorted_rows(
            load_table(spark, target, table).select("range_no", key)
        )
        assert [row[1:] for row in extracted_rows] == answer(
            folder, f"SELECT {key} FROM {table}"
        )
        assert all(
            (range_no == 0) == (value is None) for range_no, value in extracted_rows
        )
        assert len(set(extracted_rows)) == len({value for _, value in extracted_rows})
        range_numbers = sorted({range_no for range_no, _ in extracted_rows})
        assert (
            set(range_numbers) | {0} == set(range(range_numbers[-1] + 1))
            and range_numbers[-1] <= 16
        )
        for range_no in range_numbers:
            values = [
                value
                for row_range_no, value in extracted_rows
                if row_range_no == range_no
            ]
            assert len(values) - max(Counter(values).values()) <= share * len(
                extracted_rows
            )
            bounds = (
                str(value) if range_no else None for value in (values[0], values[-1])
            )
            expected.append((table, range_no, *bounds, len(values)))
    assert to_sorted_rows(range_stats_df) == sorted(expected)


def test_ranged_extract_is_balanced_and_overwrites_previous_output(
    spark, medium_tables, odd_tables, empty_tables, target
):
    for folder in (medium_tables, odd_tables):
        assert_balanced_copy(
            spark, ranged_table_extract(spark, folder, target), folder, target
        )
    assert ranged_table_extract(spark, empty_tables, target).isEmpty()


def test_resumed_extract_reuses_plan_and_fetches_only_remaining_ranges(
    spark, tables, target, reported
):
    folder = skewed_tables(tables)
    with stopping_at_commit("nota_fiscal.parquet", 2):
        ranged_table_extract(spark, folder, target)
    completed_batches = len(reported("ranges copied"))
    range_stats_df = ranged_table_extract(spark, folder, target, ranges=2)
    assert_balanced_copy(spark, range_stats_df, folder, target)
    assert [
        batch["ranges"] for batch in reported("ranges copied")[completed_batches:]
    ] == [list(range(9, 17))]
    extracted_df, source_df = (
        load_table(spark, path, "nota_fiscal") for path in (target, folder)
    )
    predicates_by_table = OutputFolder(spark, f"{target}/_plan").notes["conditions"]
    for range_no, predicate in enumerate(predicates_by_table["nota_fiscal"]):
        range_df = extracted_df.filter(extracted_df.range_no == range_no).select(
            *TABLES["nota_fiscal"]
        )
        assert to_sorted_rows(source_df.filter(predicate)) == to_sorted_rows(range_df)


def test_jdbc_extract_uses_ranges_computed_by_database(spark, odd_tables, target):
    range_stats_df = ranged_table_extract(
        spark, FakeJdbcDatabase(odd_tables), target, ranges=4
    )
    assert_balanced_copy(spark, range_stats_df, odd_tables, target, share=1 / 4)


def test_extract_rejects_source_folder_as_target(spark, tables):
    folder = tables()
    with pytest.raises(FileExistsError, match="not written by"):
        ranged_table_extract(spark, folder, folder)
