"""Tests for the CLI commands, using synthetic API responses and files."""

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.site import Deployment
from tests.odd_tables import make_csv_line, make_load_run
from tests.support import day, make_snapshot, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_exit_code_indicates_whether_marts_were_blocked(tmp_path):
    root_args = ["--root", str(tmp_path)]
    landing_dir = tmp_path / "inbox" / f"landing_date={day(0)}"
    landing_dir.mkdir(parents=True)
    (landing_dir / "twice.csv").write_text(
        "header\n" + 2 * (make_csv_line(make_snapshot(0, "A")) + "\n")
    )

    assert main(["load-files", *root_args, str(landing_dir.parent)]) == 0
    assert main(["refresh", *root_args]) == 1
    assert main(["refresh", *root_args, "--quarantine"]) == 0


def test_reports_rejected_loads_and_applies_valid_loads(odd_dir, tmp_path, capsys):
    assert main(["apply-loads", "--root", str(tmp_path), odd_dir]) == 1

    report = capsys.readouterr().out
    assert (report.count("wrong_day"), report.count("empty")) == (2, 1)
    assert (
        tmp_path / "dev" / "raw_snapshots.parquet" / f"snapshot_date={day(30)}"
    ).is_dir()


def test_large_report_is_stored_without_truncation(spark, tmp_path):
    runs = [make_load_run(load_id, 0, hour=1) for load_id in range(1_200)]
    data_dir = write_tables(tmp_path, load_runs=runs)

    assert main(["apply-loads", "--root", str(tmp_path), data_dir]) == 1

    assert (
        Deployment.for_target(spark, str(tmp_path))
        .warehouse.table("load_verdicts")
        .count()
        == 1_200
    )


def test_undated_file_requires_day_option(tmp_path):
    root_args = ["--root", str(tmp_path / "site")]
    path = tmp_path / "countries.csv"
    path.write_text(f"header\n{make_csv_line(make_snapshot(0, 'A'))}\n")

    assert main(["load-files", *root_args, str(path)]) == 1
    assert main(["load-files", *root_args, str(path), "--day", str(day(0))]) == 0


def test_ingest_rejects_empty_watchlist(odd_dir, tmp_path, caplog):
    (tmp_path / "names.txt").write_text("\n")
    responses_path = f"{odd_dir}/api_responses.parquet"
    input_args = ["--watchlist", f"{tmp_path}/names.txt", "--responses", responses_path]

    assert main(["ingest", "--root", str(tmp_path), *input_args]) == 1
    assert "lists no country" in caplog.text
