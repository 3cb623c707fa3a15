"""Tests for the CLI and the README's job list."""

from pathlib import Path

import pytest

from clubstats import cli
from clubstats.catalog import get_all_jobs
from clubstats.sources.stored import StoredTable
from tests.support.tables import tuples


@pytest.mark.parametrize("name", get_all_jobs())
def test_job_is_documented_in_help_and_readme(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0
    assert get_all_jobs()[name].__doc__.split()[0] in capsys.readouterr().out
    assert f"`{name}`" in (Path(__file__).parents[1] / "README.md").read_text(
        encoding="utf-8"
    )


def test_report_is_printed_and_stored(spark, awkward_dir, out, capsys):
    cli.main(["top_classes", awkward_dir, "--k", "2", "--out-dir", out])
    assert "popularity_rank" in capsys.readouterr().out
    assert tuples(
        StoredTable(spark, f"{out}/top_classes")
        .read()
        .select("popularity_rank")
        .distinct()
    ) == [(1,), (2,)]


def test_masking_requires_secret_env_var(spark, awkward_dir, out, monkeypatch):
    monkeypatch.delenv(cli.SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        cli.main(["mask_sensitive", awkward_dir])
    # Dummy secret for testing.
    monkeypatch.setenv(cli.SECRET_ENV_VAR, "made-up-key")
    cli.main(["mask_sensitive", awkward_dir, "--out-dir", out, "--show", "0"])
    assert StoredTable(spark, f"{out}/masked_members").exists()
