import re
from pathlib import Path

import pytest

from tests.support.files import read_parquet_rows
from tests.support.rows import chart_row, date_at
from tracklake import cli
from tracklake.jobs import JOBS
from tracklake.plans.tables import FORMATTED_TABLES
from tracklake.sources.feeds import CHART


def test_job_uses_lake_days_and_config_arguments(
    spark, deliver, lake, tmp_path, monkeypatch
):
    spark_conf = {}
    monkeypatch.setattr(
        cli,
        "build_session",
        lambda name, master, overrides: spark_conf.update(overrides) or spark,
    )
    source_dir = deliver(
        chart_tracks=[chart_row("Rain", "Ana"), chart_row("Sun", "Bo", on=1)]
    )
    path_args = [
        "--source",
        source_dir,
        "--lake",
        lake.root,
        "--output",
        str(tmp_path / "result"),
    ]
    cli.main(
        [
            "format_chart",
            *path_args,
            "--days",
            str(date_at(1)),
            "--s3-endpoint",
            "http://store.test",
            "--conf",
            "a=b=c",
        ]
    )

    assert lake.table(FORMATTED_TABLES[CHART]).days() == [date_at(1)]
    assert [row["track_name"] for row in read_parquet_rows(tmp_path / "result")] == [
        "Sun"
    ]
    assert (
        spark_conf["a"] == "b=c"
        and spark_conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    )


def test_run_day_requires_lake_and_day_arguments(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run_day", "--source", "deliveries"])
    assert "--lake, --day" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(JOBS) <= set(re.findall(r"`(\w+)`", readme))
