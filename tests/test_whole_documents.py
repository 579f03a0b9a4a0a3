"""Test that documents are stored in full and their flattened values match Python's JSON parser.

The malformed and edge-case documents are synthetic test data.
"""

import json
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import pytest

from dockflow.cli import main
from dockflow.plans.ingest.whole_documents import whole_document_import
from dockflow.sources.collections import read_documents
from dockflow.sources.documents import DocumentStore
from tests.support import to_sorted_rows, run_sql, stopping_at_commit

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
}
JSON_SOURCE_COLUMNS = {
    "scan_export": "line_no, raw_line",
    "product_doc": "doc_id, supp",
}
EDGE_CASE_DOCUMENTS = [
    '{"a/b": {"~": [[], {}, null, true]}, "": {"": "\\u00e9\\n\\"1e5"}, "A": "7", "a": false}',
    '[1e2, 1.20E+1, 125e-2, -0, -0.0, 7.000, 0e99, 1e37, 1e38, 1e400, 1e-400, 0.5, 1e-7, "2"]',
    f"[{'9' * 38}, {'9' * 39}, {'9' * 38}.0, 1.{'0' * 40}1, 1.2345678901234567890123e30]",
    "[7.0, 0.0000000001, -9223372036854775809, 100.50, 0.00]",
    "[" * 40 + '{"deep": 1}' + "]" * 40,
    json.dumps({str(number): number for number in range(300)}),
    *(
        ' "text" ',
        "null",
        "12",
        "",
        " ",
        "1 2",
        "1,2",
        "[1,]",
        "NaN",
        "01",
        '"\t"',
        "{}]",
        None,
    ),
]


def values(path: str, value) -> Iterator[tuple]:
    json_type = JSON_TYPE_NAMES.get(type(value), "null")
    number = value if isinstance(value, Decimal) else None
    is_integer = (
        number is not None and number == int(number) and abs(int(number)) < 10**38
    )
    children = (
        dict(enumerate(value))
        if json_type == "array"
        else value if json_type == "object" else None
    )
    yield (
        path,
        json_type,
        {"string": value, "boolean": str(value).lower()}.get(json_type),
        None if number is None else float(number),
        int(number) if is_integer else None,
        None if children is None else len(children),
    )
    for key, child in (children or {}).items():
        yield from values(
            f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}", child
        )


def iter_expected_json_nodes(folder: str) -> Iterator[tuple]:
    parser = json.JSONDecoder(
        parse_int=Decimal, parse_float=Decimal, parse_constant=int
    )
    for table, columns in JSON_SOURCE_COLUMNS.items():
        for row_id, text in to_sorted_rows(
            run_sql(f"SELECT {columns} FROM {table}", folder)
        ):
            try:
                document = parser.decode(text or "")
            except ValueError:
                yield table, row_id, "", "unreadable", None, None, None, None
            else:
                yield from ((table, row_id, *node) for node in values("", document))


@pytest.mark.parametrize("name", ["medium_tables", "odd_tables", "empty_tables"])
def test_import_returns_every_json_node(spark, request, name):
    folder = request.getfixturevalue(name)
    assert Counter(to_sorted_rows(whole_document_import(spark, folder))) == Counter(
        iter_expected_json_nodes(folder)
    )


def test_import_handles_edge_case_documents_after_crash(
    spark, tables, target, reported
):
    folder = tables(scan_export=enumerate(EDGE_CASE_DOCUMENTS))
    with stopping_at_commit("documents"):
        whole_document_import(spark, folder, target)
    nodes_df = whole_document_import(spark, folder, target)
    assert Counter(to_sorted_rows(nodes_df)) == Counter(
        iter_expected_json_nodes(folder)
    )
    quarantine_df = spark.read.parquet(f"{target}/scan_export/quarantine")
    assert to_sorted_rows(quarantine_df) == list(enumerate(EDGE_CASE_DOCUMENTS))[9:]
    assert {"name": "scan_export", "documents": 9, "quarantined": 10} in reported(
        "collection"
    )
    assert spark.read.parquet(f"{target}/product_doc/documents").isEmpty()


def test_undeclared_fields_of_any_collection_can_be_queried(spark, tmp_path, target):
    documents = [
        {"_id": "a", "device": {"tags": [4, 5]}},
        {"_id": "b"},
        {"_id": "c", "device": {}},
    ]
    file = tmp_path / "handhelds.json"
    file.write_text("\n".join(map(json.dumps, documents)))
    cli_args = [
        "--documents",
        str(tmp_path),
        "--collections",
        "handhelds",
        "--target",
        target,
    ]
    main(["whole_document_import", *cli_args], spark)
    source_df = read_documents(
        spark, DocumentStore("json", {"path": str(file)}), "handhelds"
    )
    for df in (spark.read.parquet(f"{target}/handhelds/documents"), source_df):
        tags_df = df.selectExpr(
            "row_id", "variant_get(document, '$.device.tags[1]', 'int')"
        )
        assert to_sorted_rows(tags_df) == [(1, 5), (2, None), (3, None)]
