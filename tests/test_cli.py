"""Tests that the CLI exposes every job and forwards options as job arguments."""

import inspect
import re
from pathlib import Path

import pytest

from claimscope import cli
from claimscope.jobs import JOBS
from claimscope.streaming.runtime import Pace


def test_list_command_prints_all_jobs(capsys):
    cli.main(["list"])
    assert {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    } == set(JOBS)


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert re.findall(
        r"^\| `(\w+)` \|", readme.partition("\n## Jobs\n")[2], re.MULTILINE
    ) == list(JOBS)


def test_result_is_printed_or_saved(spark, awkward_book, tmp_path, capsys):
    cli.main(["open_claim_ageing", awkward_book, "--as-of", "1960-01-01"])
    stdout = capsys.readouterr().out
    assert "future" in stdout and "0-89" not in stdout

    cli.main(
        [
            "preview_claims",
            awkward_book,
            "--rows",
            "3",
            "--save-as",
            str(tmp_path / "preview"),
        ]
    )
    cli.main(["preview_claims", awkward_book, "--save-as", "default.preview"])
    assert (
        spark.read.parquet(str(tmp_path / "preview")).count(),
        spark.table("default.preview").count(),
    ) == (3, 10)


@pytest.mark.parametrize(
    ("name", "options", "settings"),
    [
        (
            "tune_gbt",
            ["--depths", "2", "4"],
            {"depths": [2, 4], "tree_counts": (10, 20), "output_dir": None},
        ),
        (
            "assign_cohorts",
            ["--shares", '{"a": 1, "b": 3}'],
            {"shares": {"a": 1, "b": 3}},
        ),
        (
            "score_new_claims",
            ["--version", "2", "--output-dir", "./store"],
            {"version": 2, "output_dir": "./store"},
        ),
        (
            "stream_store_bursts",
            ["--every", "1 minute"],
            {"pace": Pace("1 minute"), "gap_minutes": 60},
        ),
    ],
)
def test_options_are_parsed_into_typed_job_arguments(
    spark, monkeypatch, name, options, settings
):
    captured_kwargs = {}

    def fake_job(session, **kwargs):
        captured_kwargs.update(kwargs)
        return session.range(0)

    fake_job.__signature__ = inspect.signature(JOBS[name])
    monkeypatch.setitem(JOBS, name, fake_job)
    cli.main([name, "./book", *options])
    assert captured_kwargs["source"] == "./book"
    assert {setting: captured_kwargs[setting] for setting in settings} == settings
