import pytest

from tests.support import collect_rows
from tillworks import cli
from tillworks.sources.warehouse import Warehouse


def test_every_job_is_a_documented_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_cli_options_are_passed_to_job(spark, sources, capsys):
    sql = "SELECT log_id FROM agent_activity_log WHERE log_id LIKE :start ORDER BY 1"
    args = ["--sql", sql, "--parameters", '{"start": "id2_"}', "--first-row"]
    assert cli.main(["run_sql", "--source", sources["awkward"], *args]) == 0
    stdout = capsys.readouterr().out
    assert "id20" in stdout and "id21" not in stdout


def test_quality_gate_failure_returns_nonzero_exit_code(spark, built, capsys):
    source, warehouse = built("empty")
    assert cli.main(["report_gate", "--source", source, "--warehouse", warehouse]) == 1
    assert "row_count_between" in capsys.readouterr().err


def test_csv_export_round_trips_through_ingest(spark, sources, tmp_path, warehouse):
    feed = "raw_market_orders"
    source = sources["awkward"]
    landing_dir = str(tmp_path / "landing")
    export_args = ["--export", f"{landing_dir}/{feed}", "--format", "csv"]
    assert (
        cli.main(
            [
                "run_sql",
                "--source",
                source,
                "--sql",
                f"SELECT * FROM {feed}",
                *export_args,
            ]
        )
        == 0
    )
    assert cli.main(["ingest", "--landing", landing_dir, "--warehouse", warehouse]) == 0
    original_df = Warehouse(spark, source=source).read(feed)
    assert collect_rows(Warehouse(spark, warehouse).read(feed)) == collect_rows(
        original_df
    )
