"""Command-line interface: one subcommand per job, with an option for each parameter of a supported type."""

import argparse
import inspect
import os
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from clubstats.catalog import Job, get_all_jobs
from clubstats.session import build_session
from clubstats.sources.stored import publish

# Secrets come from the environment, because command lines are visible to other users.
SECRET_ENV_VAR = "CLUBSTATS_SECRET"

# Maps a job parameter's type annotation to its add_argument() keyword arguments.
OPTION_KWARGS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"type": str, "nargs": "+"},
    Sequence[int] | None: {"type": int, "nargs": "+"},
}


def _add_job_subcommand(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job).replace("``", "`")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.add_argument(
        "data_dir", help="the folder that holds <table>.parquet for each table"
    )
    subparser.add_argument(
        "--out-dir", help="where tables are stored; use the same folder again to resume"
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation in OPTION_KWARGS_BY_TYPE and parameter.name not in (
            "data_dir",
            "out_dir",
            "secret",
        ):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **OPTION_KWARGS_BY_TYPE[parameter.annotation],
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job. If it has no ``out_dir`` parameter, ``--out-dir`` writes its result to ``<out-dir>/<job>``."""
    jobs = jobs or get_all_jobs()
    parser = argparse.ArgumentParser(
        prog="clubstats", description="Run a job on the club's tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_subcommand(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    n_preview_rows = options.pop("show")
    parameters = inspect.signature(jobs[name]).parameters
    if "secret" in parameters:
        options["secret"] = os.environ.get(SECRET_ENV_VAR) or parser.error(
            f"{name} needs {SECRET_ENV_VAR} to be set"
        )
    result_dir = None if "out_dir" in parameters else options.pop("out_dir")

    result = jobs[name](build_session(), **options)
    if result_dir:
        result = publish(result, result_dir, name)
    if n_preview_rows:
        result.show(n_preview_rows, truncate=40)
