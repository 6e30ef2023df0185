"""Command-line interface for listing jobs and running them on a directory of input tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from quotemill.plans import (
    history,
    ingest,
    market,
    models,
    quality,
    reports,
    series,
    serving,
    steps,
    streams,
    warehouse,
)
from quotemill.session import start_session
from quotemill.sources.outputs import write_csv, write_parquet

_MODULES = (
    warehouse,
    serving,
    ingest,
    reports,
    quality,
    history,
    market,
    series,
    models,
    streams,
    steps,
)

# Help text for optional job parameters. Each becomes a CLI option on the jobs that accept it.
_OPTIONS = {
    "batches": "into how many batches the updates are divided",
    "database": "the catalog database in which the tables are registered",
    "documents_dir": "a folder of raw JSON documents to load instead of the responses",
    "late_after_seconds": "the delay beyond which an update is late",
    "output_dir": "where the job keeps its tables; without it, a new scratch folder",
    "recent_months": "how many of the latest months are recent",
    "run_date": "the nightly run, as yyyy-mm-dd",
    "seed": "which sample is drawn",
    "window": "how many bars of each symbol are kept for serving",
}


def jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` by name (default: the market jobs)."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _MODULES,
    meanings: Mapping[str, str] = _OPTIONS,
) -> None:
    """Run the selected job, then show its first rows or write the result to Parquet or CSV."""
    options = vars(_parser(modules, meanings).parse_args(argv))
    job, parquet_path, csv_path = (
        options.pop(name) for name in ("job", "parquet", "csv")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)

    result_df = job(start_session(), **options)
    if parquet_path:
        write_parquet(result_df, parquet_path)
    elif csv_path:
        write_csv(result_df, csv_path)
    else:
        result_df.show()


def _parser(
    modules: Sequence[ModuleType], meanings: Mapping[str, str]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quotemill", description="A warehouse of daily stock prices."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_parameter_option(
                subparser, parameter, meanings.get(parameter.name, "")
            )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--parquet", metavar="PATH", help="store the result as Parquet"
        )
        output_group.add_argument(
            "--csv", metavar="PATH", help="store the result as CSV"
        )
    return parser


def _add_parameter_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str
) -> None:
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    default_note = "" if parameter.default is None else " (default: %(default)s)"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=date.fromisoformat if arg_type is date else arg_type,
        default=parameter.default,
        help=help_text + default_note,
    )
