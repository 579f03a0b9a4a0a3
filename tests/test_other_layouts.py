"""Test input formats from other systems, such as string IDs and custom timestamp formats."""

import json
from datetime import datetime

import pytest
from dockflow.functions.times import parse_time
from dockflow.sources.documents import DocumentDump
from dockflow.sources.tables import read_scans
from dockflow.streaming.timelines import stream_unload_times
from tests.support import at, to_sorted_rows

DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm:ss"


@pytest.mark.parametrize(
    ("text", "pattern"),
    [
        ("10/03/2024 02:30:00", DAY_FIRST_FORMAT),
        ("09.03.24 at 23:30-0300", "dd.MM.yy 'at' HH:mmZ"),
    ],
)
def test_custom_time_formats_ignore_session_timezone(spark, text, pattern):
    raw_df = spark.createDataFrame([(text,), (None,)], "text string")
    parsed_df = raw_df.select(parse_time("text", pattern))
    assert to_sorted_rows(parsed_df) == [(None,), (datetime(2024, 3, 10, 2, 30),)]


def test_document_dump_supports_string_ids_and_custom_time_format(spark, tmp_path):
    document = {
        "_id": 1,
        "recLoadId": "L-007",
        "qttChek": 2,
        "collDateTime": "04/03/2024 08:00:09",
    }
    (tmp_path / "loadVerificationPrd.json").write_text(json.dumps(document))
    dump = DocumentDump(str(tmp_path), text_ids=True, time_format=DAY_FIRST_FORMAT)
    assert to_sorted_rows(read_scans(spark, dump)) == [
        (1, "L-007", None, None, 2, at(9), None)
    ]
