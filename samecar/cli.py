"""Command-line interface with one subcommand per job. Job parameters become arguments and options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from samecar.models import ageing, circuits, duels, expected_laps, styles
from samecar.plans import (
    audits,
    careers,
    comparisons,
    downloads,
    estimates,
    gaps,
    identities,
    incidents,
    matrices,
    networks,
    publishing,
    rankings,
    ratings,
    streams,
    upkeep,
)
from samecar.session import build_session, build_local_session
from samecar.sources.tables import save_table

TABLE_JOBS = (downloads, identities, audits, incidents, upkeep, publishing, streams)
PACE_JOBS = (
    gaps,
    careers,
    comparisons,
    matrices,
    rankings,
    networks,
    ratings,
    estimates,
)
MODEL_JOBS = (ageing, duels, expected_laps, styles, circuits)
JOB_MODULES = (*TABLE_JOBS, *PACE_JOBS, *MODEL_JOBS)
# Maps the parameter annotations supported by the CLI to argparse types.
ARGUMENT_TYPES = {"str": str, "str | None": str, "int": int, "float": float}
PREVIEW_ROWS = 40
PROGRAM = "samecar"
PURPOSE = "Rank racing drivers by their pace against teammates."


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` that take `spark` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
        and inspect.signature(function).return_annotation == "DataFrame"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
    program: str = PROGRAM,
    purpose: str = PURPOSE,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per discovered job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog=program, description=purpose)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="ROOT",
            help="store the whole result under ROOT, named after the job",
        )
        subparser.add_argument(
            "--local",
            metavar="CORES",
            type=int,
            help="run on this machine, with settings to suit",
        )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add the job's required parameters as positional arguments and its optional parameters as options."""
    for parameter in inspect.signature(job).parameters.values():
        arg_type = ARGUMENT_TYPES.get(parameter.annotation)
        if arg_type and parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        elif arg_type:
            option = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    program: str = PROGRAM,
    purpose: str = PURPOSE,
) -> None:
    """Run one job and either save its result or print the first rows."""
    arguments = vars(build_parser(modules, program, purpose).parse_args(argv))
    job_name, save_root, cores = (
        arguments.pop(key) for key in ("job", "save", "local")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("samecar").setLevel(logging.INFO)
    spark = spark or (build_local_session(cores) if cores else build_session())
    result_df = discover_jobs(modules)[job_name](spark, **arguments)
    if save_root:
        save_table(result_df, save_root, job_name)
    else:
        result_df.show(PREVIEW_ROWS, truncate=False)
