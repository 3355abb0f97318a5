"""Command-line interface: ``python -m legwork JOB DATA_DIR [options]``. Job parameters are exposed as options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame

from legwork import plans
from legwork.plans.daily import RUN_TIME_FORMAT
from legwork.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Find the public functions in :mod:`legwork.plans` whose first parameters are ``spark`` and ``data_dir``."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(plans.__path__, "legwork.plans.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, default: object
) -> None:
    """Add a CLI option for a job parameter. Object parameters, such as a service, can only be passed from Python."""
    add_argument = partial(
        subparser.add_argument,
        "--" + parameter.name.replace("_", "-"),
        help="default: %(default)s",
    )
    option_type = (
        get_args(parameter.annotation)[0] if default is None else type(default)
    )
    if option_type is bool:
        add_argument(action=argparse.BooleanOptionalAction, default=default)
    elif issubclass(option_type, Mapping):
        add_argument(type=json.loads, default=dict(default), metavar="JSON")
    elif option_type in (str, int, float):
        add_argument(type=option_type, default=default)


def build_jobs_parser(
    jobs: Jobs, program: str, description: str, **defaults: object
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``defaults`` overrides job parameter defaults by name."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(
                subparser, parameter, defaults.get(parameter.name, parameter.default)
            )
    return parser


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build the main parser, defaulting ``run_time`` and ``search_date`` to ``now`` for scheduled runs."""
    time_defaults = {
        "run_time": now.strftime(RUN_TIME_FORMAT),
        "search_date": now.date().isoformat(),
    }
    return build_jobs_parser(
        discover_jobs(),
        "legwork",
        "Flight searches turned into published itineraries.",
        **time_defaults
    )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser(datetime.now(UTC))).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("legwork").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
