"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from starload import cli
from starload.jobs import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_options_are_parsed_to_job_parameter_types():
    arguments = "sales_fact_append --source-dir in --load-dates 2024-01-01 2024-02-01"
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.source_dir, options.load_dates) == (
        "in",
        [date(2024, 1, 1), date(2024, 2, 1)],
    )


def test_connection_config_is_loaded_from_file(tmp_path):
    # Dummy credentials for testing.
    connection_file = tmp_path / "connection.json"
    connection_file.write_text(
        json.dumps(
            {
                "url": "jdbc:example:store",
                "properties": {"user": "loader", "password": "none"},
            }
        )
    )
    arguments = f"warehouse_from_database --connection {connection_file} --target-dir out --load-date 2025-01-01"
    assert (
        cli.build_parser().parse_args(arguments.split()).connection.properties["user"]
        == "loader"
    )


def test_job_writes_output_to_result_dir(spark, small_store, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    cli.main(
        [
            "latest_sales",
            "--source-dir",
            small_store,
            "--count",
            "3",
            "--result-dir",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_failed_command_exits_with_error_message(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    with pytest.raises(SystemExit, match="there is no warehouse"):
        cli.main(["warehouse_check", "--warehouse-dir", str(tmp_path)])
