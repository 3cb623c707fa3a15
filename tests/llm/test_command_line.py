"""Tests for the training-data jobs CLI."""

import runpy
import sys
from pathlib import Path

from clubstats.catalog import get_area_jobs
from clubstats.sources.stored import StoredTable
from tests.llm.support import write_data_dir, make_document_table
from tests.support.tables import tuples


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_area_jobs("llm") if f"`{name}`" not in readme] == []


def test_cli_writes_job_output(spark, tmp_path, out, monkeypatch):
    data_dir = write_data_dir(tmp_path, documents=make_document_table([(1, None)]))
    monkeypatch.setattr(
        sys, "argv", ["clubstats", "fingerprint_documents", data_dir, "--out-dir", out]
    )
    runpy.run_module("clubstats.llm", run_name="__main__")
    assert tuples(StoredTable(spark, f"{out}/fingerprint_documents").read()) == [
        (1, "f" * 1024)
    ]
