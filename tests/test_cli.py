"""End-to-end CLI tests using synthetic source files."""

import json
from pathlib import Path

import pytest

from earshot.cli import main
from earshot.enrichment.services import DEFAULT_LOOKUP_URL
from earshot.jobs import JOBS
from earshot.schemas import SOURCE_TABLES
from tests.support import rows


def test_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_pipeline_runs_end_to_end_from_csv_and_remote_service(
    spark, tmp_path, monkeypatch
):
    def fetch(url: str) -> str:
        document = {
            "collectionId": url[-2:],
            "artistName": "A",
            "contentAdvisoryRating": "Clean",
        }
        return json.dumps({"results": [document]})

    monkeypatch.setattr("earshot.cli.http_client", lambda: lambda: fetch)
    csv_lines = {
        "reviews": [
            "p1,t,c,5,a1,2021-01-01",
            'p1,"",c,2,a2,2021-01-02',
            "p1,t,c,,a3,2021-01-03",
        ],
        "podcasts": ["p1,07,slug,url,Title"],
        "categories": [],
    }
    for name, lines in csv_lines.items():
        header = ",".join(SOURCE_TABLES[name].columns)
        (tmp_path / f"{name}.csv").write_text("\n".join([header, *lines]))

    source, staging, warehouse, output = (
        f"{tmp_path}/{d}" for d in ("in", "mid", "out", "avg")
    )
    main(["snapshot", str(tmp_path), source])
    main(
        [
            "refresh",
            source,
            staging,
            warehouse,
            "--strict",
            "--lookup-url",
            DEFAULT_LOOKUP_URL,
        ]
    )
    main(["run", "avg_rating_by_advisory", warehouse, "--save", output])
    assert rows(spark.read.parquet(output)) == [("Clean", 3.5)]


@pytest.mark.usefixtures("spark")
def test_missing_warehouse_fails_instead_of_reading_as_empty(tmp_path):
    for command, argument in (("sql", "SELECT * FROM f_reviews"), ("views", "reports")):
        with pytest.raises(SystemExit, match="holds no warehouse"):
            main([command, str(tmp_path / "nowhere"), argument])


@pytest.mark.usefixtures("spark")
def test_load_appends_on_rerun_but_watch_is_idempotent(tmp_path, capsys):
    (tmp_path / "new_categories.csv").write_text("p1;sea\np2;food\n")
    for command in ("load", "load", "watch", "watch"):
        main([command, "categories", str(tmp_path), str(tmp_path / command)])
    assert [line.split()[2] for line in capsys.readouterr().out.splitlines()] == list(
        "2422"
    )
