"""Tests for the command-line interface."""

from datetime import UTC, datetime, timedelta

import pytest

from feedscope import cli
from feedscope.jobs import JOBS
from feedscope.plans.experiments.diagnostics import split_balance_check
from feedscope.sources.outbox import read_outbox
from feedscope.sources.settings import Experiment
from tests.support import (
    make_feed_row,
    assert_same_rows,
    create_data_folder,
    parse_date,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)


def test_passes_options_to_job_and_prints_result(awkward_dir, capsys):
    cli.main(
        [
            "audience_dynamics",
            awkward_dir,
            "--run-time",
            "2023-07-20T01:00+03:00",
            "--keep-zeros",
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "2023-07-05" in stdout and "2023-07-18" in stdout and "2023-07-19" not in stdout
    )


def test_poll_defaults_to_current_time_and_mentions_addressee(spark, tmp_path):
    feed = [
        make_feed_row(1, datetime.now(UTC) - timedelta(hours=hours))
        for hours in (3, 2, 1, 1, 1)
    ]
    options = [
        "--outbox",
        f"{tmp_path}/outbox",
        "--addressee",
        "@on-duty",
        "--link",
        "https://charts.example/a%20b",
    ]
    cli.main(["alert_report", create_data_folder(tmp_path, feed), *options])
    (alert,) = read_outbox(spark, f"{tmp_path}/outbox").collect()
    assert alert.message.startswith("@on-duty Alert: views") and alert.message.endswith(
        options[-1]
    )


def test_parses_json_settings_and_refuses_to_overwrite_output(
    spark, awkward_dir, tmp_path
):
    output = str(tmp_path / "result")
    experiments_json = '[["mine", 0, 3, "2023-08-01", "2023-08-09"]]'
    command = [
        "split_balance_check",
        awkward_dir,
        "--experiments",
        experiments_json,
        "--output",
        output,
    ]
    cli.main(command)
    experiment = Experiment(
        "mine", 0, 3, parse_date("2023-08-01"), parse_date("2023-08-09")
    )
    assert_same_rows(
        spark.read.parquet(output),
        split_balance_check(spark, awkward_dir, experiments=[experiment]),
    )
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)


@pytest.mark.parametrize(
    "arguments", [["--arms", "[1]"], ["--first-day", "soon"], ["--seed", "x"]]
)
def test_parse_error_names_invalid_option(capsys, arguments):
    with pytest.raises(SystemExit):
        cli.main(["ab_test_readout", "data", *arguments])
    assert f"{arguments[0]}: cannot read" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    for command in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*command, "--help"])
    assert "--poll-time" in capsys.readouterr().out
