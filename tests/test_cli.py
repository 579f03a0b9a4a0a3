"""Test that the CLI passes paths and options to jobs."""

from datetime import date
from pathlib import Path

import pytest

from dockflow.cli import build_parser, main
from dockflow.jobs import JOBS
from dockflow.plans.performance.sql import DAILY_UNLOAD_TREND
from dockflow.storage.tables import Table
from tests.support import (
    assert_results_equal,
    list_csv_files,
    read_csv_records,
    make_delivery_row,
    run_sql,
)


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    def parse(line: str):
        return build_parser().parse_args(line.split())

    assert parse("unload_fact_table --target t --dates 2024-03-05").dates == [
        date(2024, 3, 5)
    ]
    assert parse("whole_load_sample --fraction 0.5").fraction == 0.5
    assert parse("parse_scan_times --strict").strict is True
    assert parse("publish_all_outputs --target t --run-id 7").run_id == "7"


@pytest.mark.parametrize("line", ["unload_time_mart --source tables", "scan_durations"])
def test_path_arguments_are_required(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())


def test_report_is_printed_and_written_to_parquet_and_csv(
    spark, tables, tmp_path, capsys
):
    source = tables(entrega=[make_delivery_row(1), make_delivery_row(2, seconds=5400)])
    parquet_path = str(tmp_path / "parquet")
    csv_path = str(tmp_path / "csv")
    command = ["booking_conflicts", "--source", source, "--minutes", "120"]
    main([*command, "--parquet", parquet_path, "--csv", csv_path, "--show", "1"], spark)
    assert "lowest_other_id" in capsys.readouterr().out
    assert (
        Table(spark, parquet_path).read().count()
        == len(read_csv_records(csv_path))
        == 2
    )
    main(["locate", csv_path], spark)
    assert list(map(Path, capsys.readouterr().out.split())) == list_csv_files(csv_path)


def test_report_runs_from_gap_table_without_source_scans(
    spark, odd_tables, tmp_path, target
):
    main(["scan_gap_table", "--source", odd_tables, "--target", target], spark)
    main(
        ["daily_unload_trend", "--gaps", target, "--parquet", str(tmp_path / "trend")],
        spark,
    )
    assert_results_equal(
        Table(spark, tmp_path / "trend").read(), run_sql(DAILY_UNLOAD_TREND, odd_tables)
    )
