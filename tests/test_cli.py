import pytest

from emberline import cli
from emberline.shop import sql
from tests.support import assert_matches_sql, read_output_lines


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_query_result_is_saved(spark, odd_dir, tmp_path):
    cli.main(["shop.funnel", odd_dir, "--save", str(tmp_path / "funnel")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "funnel")), sql.FUNNEL, odd_dir
    )


def test_job_accepts_paths_and_typed_options(tmp_path, capsys):
    (tmp_path / "phone.log").write_text("02-29 09:00:01.000 1 1 I A: y\n")
    for year in ("2023", "2024"):
        cli.main(
            [
                "logs.count_by_calendar",
                str(tmp_path / "phone.log"),
                str(tmp_path),
                "--year",
                year,
                "--overwrite",
            ]
        )
    assert read_output_lines(tmp_path / "by_hour") == ["('2024-02-29 09', 1)"]
    assert "line_count" in capsys.readouterr().out
