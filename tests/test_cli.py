import pyarrow.parquet as pq
import pytest

from tests.helpers import HEADER, arrow_table, line, with_line_ids, rows
from tillbook import cli
from tillbook.jobs.daily_summary import DailySummary
from tillbook.streaming.resends import ResendDeduplicator


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_strict_dashboard_reports_unparseable_date(tmp_path):
    (tmp_path / "sales.csv").write_text(f"{HEADER}\nT1,Polo,01/21/2023,60,20,5\n")
    with pytest.raises(ValueError, match="01/21/2023"):
        cli.main(
            [
                "dashboard",
                f"{tmp_path}/sales.csv",
                f"{tmp_path}/out",
                "My shop",
                "--strict",
            ]
        )
    assert not (tmp_path / "out").exists()


def test_lists_and_runs_queries_and_rejects_existing_output_path(
    odd_dir, tmp_path, capsys
):
    cli.main(["queries"])
    cli.main(["query", "average_sale", odd_dir])
    stdout = capsys.readouterr().out
    assert "units_ranking: All products" in stdout and "avg_sale_rounded" in stdout
    with pytest.raises(Exception, match="already exists"):
        cli.main(["query", "average_sale", odd_dir, "--output", str(tmp_path)])


def test_refresh_summary_advances_to_cutoff(spark, odd_dir, tmp_path):
    cli.main(["refresh-summary", odd_dir, str(tmp_path), "--until", "2022-06-02"])
    assert (
        str(DailySummary(spark, str(tmp_path)).covered_until) == "2022-06-02 00:00:00"
    )


def test_drop_resends_stream_deduplicates_lines(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        arrow_table("invoice_lines", with_line_ids([line(), line()])),
        tmp_path / "inbox" / "lines.parquet",
    )
    cli.main(["stream", "drop-resends", f"{tmp_path}/inbox", f"{tmp_path}/job"])
    assert rows(
        ResendDeduplicator(spark, f"{tmp_path}/job").kept_lines(), "line_id"
    ) == [(1,)]
