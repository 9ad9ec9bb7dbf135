"""Run any job from the command line."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from siftmill.plans.evaluation import scores, trials
from siftmill.plans.intake import jobs as intake
from siftmill.plans.news import jobs as news
from siftmill.plans.news import validation as news_validation
from siftmill.plans.photos import jobs as photos
from siftmill.plans.policies import filters, matrices, models, profiles, validation
from siftmill.plans.tweets import (
    classifiers,
    encoding,
    rows,
    scoring,
    streams,
    text,
    tuning,
)
from siftmill.session import build_session
from siftmill.sources.inputs import Locations
from siftmill.sources.outputs import JobOutput
from siftmill.sources.schemas import SchemaError

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    *(
        intake,
        rows,
        text,
        encoding,
        classifiers,
        tuning,
        scoring,
        streams,
        news,
        news_validation,
    ),
    *(profiles, filters, matrices, models, validation, photos, scores, trials),
)


def _assignment(argument: str) -> tuple[str, str]:
    name, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {argument!r}")
    return name, value


def _get_default_settings(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="siftmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        settings_help = [
            (
                f"  {setting} (required)"
                if default is inspect.Parameter.empty
                else f"  {setting}={default!r}"
            )
            for setting, default in _get_default_settings(job).items()
        ]
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog="\n".join(["settings:", *settings_help]) if settings_help else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        assignment_kwargs = {"type": _assignment, "action": "append", "default": []}
        subparser.add_argument(
            "--data", metavar="FOLDER", help="the folder that holds the inputs"
        )
        subparser.add_argument(
            "--input",
            metavar="NAME=LOCATION",
            help="an input that lies elsewhere",
            **assignment_kwargs,
        )
        subparser.add_argument(
            "--output", metavar="FOLDER", help="where to store the results"
        )
        subparser.add_argument(
            "--set",
            metavar="NAME=VALUE",
            help="a setting, or a field as boosting.trees=50",
            **assignment_kwargs,
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="how many result rows to print",
        )
    return parser


def parse_settings(job: Job, assignments: Sequence[tuple[str, str]]) -> dict[str, Any]:
    """Convert ``NAME=VALUE`` pairs to the job's keyword arguments.

    Values are parsed as JSON where possible, unless the setting's default is a string.
    """
    defaults = _get_default_settings(job)
    settings = {}
    for path, raw_value in assignments:
        name, _, field = path.partition(".")
        if name not in defaults:
            raise ValueError(
                f"unknown setting {name}; this job has: {', '.join(defaults) or 'none'}"
            )
        try:
            value = (
                raw_value if isinstance(defaults[name], str) else json.loads(raw_value)
            )
        except json.JSONDecodeError:
            value = raw_value
        settings[name] = (
            dataclasses.replace(settings.get(name, defaults[name]), **{field: value})
            if field
            else value
        )
    required = {
        name for name, default in defaults.items() if default is inspect.Parameter.empty
    }
    if missing := required - settings.keys():
        raise ValueError(f"missing settings: {', '.join(sorted(missing))}")
    return settings


def _run_job(job: Job, args: argparse.Namespace, settings: dict[str, Any]) -> DataFrame:
    spark = build_session()
    inputs = Locations(args.data, dict(args.input))
    if "output" in inspect.signature(job).parameters:
        return job(spark, inputs, args.output, **settings)
    if args.output:
        return JobOutput(spark, args.job, args.output).table(
            "result", job(spark, inputs, **settings)
        )
    return job(spark, inputs, **settings)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the arguments, run the job and print the first rows of its result."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        settings = parse_settings(job, args.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("siftmill").setLevel(logging.INFO)
    try:
        result_df = _run_job(job, args, settings)
    except (FileExistsError, FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    if args.show:
        result_df.show(args.show)
