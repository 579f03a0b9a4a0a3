"""Test reading input tables from each source type."""

import codecs
import json
import random
from datetime import datetime
from unittest import mock

import pytest
from dockflow.sources.database import Database
from dockflow.sources.documents import DocumentDump, DocumentStore
from dockflow.sources.schemas import COLLECTIONS, TABLES
from dockflow.sources.tables import MissingColumnsError, read_table
from tests.support import at, get_physical_plan, to_sorted_rows, run_sql


def test_read_table_raises_on_missing_column(spark):
    with pytest.raises(MissingColumnsError, match="nota_fiscal lacks chave"):
        read_table(spark, {"nota_fiscal": spark.range(1)}, "nota_fiscal")


def test_read_table_conforms_columns_to_declared_schema(spark):
    source_df = spark.sql("""
        SELECT 'extra', 2 AS REC_LOAD_ID, 1 AS scan_id, 3 AS prod_id, 4L AS BUS_UN, '5' AS qtt_chek,
               TIMESTAMP '2024-03-10 02:30:00Z' AS coll_date_time,
               '2024-03-10T02:00:00-03:00' AS load_cr_date_time
        """)
    scans_df = read_table(spark, {"load_verification": source_df}, "load_verification")
    assert scans_df.dtypes == list(TABLES["load_verification"].items())
    timestamps = datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 5)
    assert to_sorted_rows(scans_df) == [(1, 2, 3, 4, 5, *timestamps)]


@pytest.mark.parametrize("table", COLLECTIONS)
def test_table_round_trips_through_document_dump(spark, odd_tables, tmp_path, table):
    collection, fields = COLLECTIONS[table]
    rows = to_sorted_rows(run_sql(f"FROM {table}", odd_tables))
    lines = [
        json.dumps({**dict(zip(fields, row)), "extra": [1]}, default=str)
        for row in rows
    ]
    (tmp_path / f"{collection}.json").write_text("\n".join(lines))
    assert to_sorted_rows(read_table(spark, DocumentDump(str(tmp_path)), table)) == rows


def test_nested_fields_are_read_as_json_and_empty_collections_keep_columns(
    spark, tmp_path
):
    document = {
        "_id": "a1",
        "seq": 1,
        "prodId": 7,
        "familyName": "Arroz",
        "supp": [{"suppId": 2}],
    }
    (tmp_path / "product.json").write_text(json.dumps(document))
    (tmp_path / "supplier.json").write_text("")

    def iter_connectors(collection: str):
        path = str(tmp_path / f"{collection}.json")
        yield DocumentDump(str(tmp_path), order_field="seq")
        yield DocumentStore("json", {"path": path}, order_field="seq")

    for connector in iter_connectors("product"):
        *scalars, nested_json = read_table(spark, connector, "product_doc").first()
        assert (scalars, json.loads(nested_json)) == ([1, 7, "Arroz"], document["supp"])
    for connector in iter_connectors("supplier"):
        empty_df = read_table(spark, connector, "supplier_doc")
        assert empty_df.isEmpty() and empty_df.columns == list(TABLES["supplier_doc"])


def test_object_ids_are_renumbered_and_extended_json_dates_are_parsed(spark, tmp_path):
    documents = [
        {
            "_id": {"$oid": f"{number:024x}"},
            "collDateTime": {"$date": f"{at(number).isoformat()}Z"},
        }
        for number in (255, 9, 16)
    ]
    (tmp_path / "loadVerificationPrd.json").write_text(
        "\n".join(map(json.dumps, documents))
    )
    scans_df = read_table(
        spark, DocumentDump(str(tmp_path), renumber=True), "load_verification"
    )
    actual = to_sorted_rows(scans_df.select("scan_id", "coll_date_time"))
    assert actual == [(0, at(9)), (1, at(16)), (2, at(255))]


@pytest.mark.parametrize(
    ("time_format", "bare"),
    [(None, "2024-03-04 08:00:00"), ("yyyyMMddHHmm", "202403040800")],
)
def test_document_dump_unwraps_each_timestamp_once(spark, tmp_path, time_format, bare):
    millis = 1_709_539_200_000
    dates = [
        {"$numberLong": str(millis)},
        millis,
        f"{at(0)}Z",
        "2024-03-04T05:00:00-03:00",
    ]
    timestamps = [bare, *({"$date": date} for date in dates)]
    lines = [
        json.dumps(
            {"_id": {"$numberInt": "1"}, "collDateTime": timestamp},
            separators=separators,
        )
        for timestamp in timestamps
        for separators in [(",", ":"), (" , ", " : ")]
    ]
    (tmp_path / "loadVerificationPrd.json").write_text("\n".join(lines))
    scans_df = DocumentDump(str(tmp_path), time_format=time_format).load(
        spark, "load_verification"
    )
    assert to_sorted_rows(scans_df.select("scan_id", "coll_date_time")) == [
        (1, at(0))
    ] * len(lines)
    assert get_physical_plan(scans_df.select("coll_date_time")).count("$date") == 1


def test_jdbc_read_is_partitioned_by_key_range():
    mock_spark = mock.MagicMock()
    reader = mock_spark.read.format.return_value
    reader.options.return_value = reader
    reader.load.return_value.first.return_value = (5, 900)
    # The JDBC URL and password are dummy test values.
    database = Database(
        "jdbc:example://host", {"password": "x9"}, {"nota_fiscal_item": "item"}, 4
    )
    database.load(mock_spark, "nota_fiscal_item")
    options = {
        name: value
        for call in reader.options.mock_calls
        for name, value in call[2].items()
    }
    assert (
        options["query"]
        == "SELECT min(item_id) AS lowest, max(item_id) AS highest FROM item"
    )
    names = [
        "dbtable",
        "partitionColumn",
        "lowerBound",
        "upperBound",
        "numPartitions",
        "password",
    ]
    assert [options[name] for name in names] == ["item", "item_id", 5, 900, 4, "x9"]
    assert "x9" not in repr(database) and "host" not in repr(database)
