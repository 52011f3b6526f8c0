import re
from pathlib import Path

from tracklake import cli
from tracklake.llm.jobs import JOBS


def test_corpus_job_runs_from_cli(spark, sample_source, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(
        ["page_texts", "--source", sample_source, "--output", str(tmp_path / "texts")],
        JOBS,
    )
    texts_df = spark.read.parquet(str(tmp_path / "texts"))
    pages_df = spark.read.parquet(f"{sample_source}/pages.parquet")
    assert texts_df.count() == pages_df.count() > 0


def test_readme_lists_every_corpus_job():
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    assert set(JOBS) <= set(re.findall(r"`(\w+)`", readme))
