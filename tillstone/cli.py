"""Command-line interface: ``python -m tillstone JOB --data-dir ... --warehouse-dir ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstone.jobs import JOB_MODULES, all_jobs
from tillstone.plans.refresh import catch_up, refresh
from tillstone.quality.suite import run_suite
from tillstone.session import build_session
from tillstone.sources.database import Database
from tillstone.sources.shop import Shop
from tillstone.streaming.runner import Pace

# Jobs that finish even when loads or assertions fail, and report failure through the exit status.
STATUS_RUNNERS = {
    "quality_suite": run_suite,
    "full_refresh": refresh,
    "resume_refresh": refresh,
    "incremental_refresh": catch_up,
}

# Maps JDBC properties to environment variables, to keep credentials off the command line.
CREDENTIAL_ENV_VARS = {
    "user": "TILLSTONE_DATABASE_USER",
    "password": "TILLSTONE_DATABASE_PASSWORD",
}


def _database(url: str) -> Database:
    credentials = {
        name: os.environ[var]
        for name, var in CREDENTIAL_ENV_VARS.items()
        if var in os.environ
    }
    return Database(url, credentials)


# Maps a job parameter's type annotation to its argparse options.
OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "tuple[str, ...]": {"nargs": "+"},
    "Database": {"type": _database, "metavar": "JDBC_URL"},
    "Pace": {"type": lambda interval: Pace(interval=interval), "metavar": "INTERVAL"},
}


def build_parser(modules: Sequence[str] = JOB_MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per supported job parameter."""
    parser = argparse.ArgumentParser("tillstone", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            options = OPTIONS_BY_TYPE.get(parameter.annotation.removesuffix(" | None"))
            if options is not None:
                required = parameter.default is parameter.empty
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **options
                )
        command.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    return parser


def run(
    spark: SparkSession, job: Callable[..., DataFrame], output: str | None, **kwargs
) -> int:
    """Run a job, write its result to Parquet or show the first rows, and return the exit status."""
    if job.__name__ in STATUS_RUNNERS:
        outcome = STATUS_RUNNERS[job.__name__](Shop(spark, **kwargs))
        result, ok = outcome.report, outcome.ok
    else:
        result, ok = job(spark, **kwargs), True
    if output:
        result.write.parquet(output)
    else:
        result.show(50, truncate=60)
    return 0 if ok else 1


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_MODULES
) -> int:
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return run(build_session(f"tillstone {args.job.__name__}"), **vars(args))
