import pytest

from halfstar import cli
from halfstar.sources.releases import get_current_release


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_prints_result_to_stdout(small_dir, capsys):
    cli.main(["ratings_by_month", "--data", small_dir, "--time-zones", "Asia/Tokyo"])
    assert "Asia/Tokyo" in capsys.readouterr().out


def test_applies_job_parameter_and_saves_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "ratings_preview",
            "--data",
            small_dir,
            "--n",
            "3",
            "--save",
            str(tmp_path / "preview"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 3


def test_publishes_tables_to_output_dir(spark, small_dir, tmp_path):
    cli.main(["load_movie_catalog", "--data", small_dir, "--output-dir", str(tmp_path)])
    assert get_current_release(spark, str(tmp_path)).has("movies")
