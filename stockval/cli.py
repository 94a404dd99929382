"""Run a job from the command line, exposing its keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from stockval.functions.draws import ValueRange
from stockval.plans import (
    audit,
    incremental,
    loading,
    models,
    quality,
    reports,
    storage,
    streams,
    valuation,
)
from stockval.schema import COST_WORKLIST
from stockval.session import build_session
from stockval.sources.external import from_rows
from stockval.sources.jdbc import Database

Job = Callable[..., DataFrame]

_MODULES = (
    valuation,
    audit,
    reports,
    quality,
    loading,
    incremental,
    storage,
    streams,
    models,
)
JOBS: Mapping[str, Job] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def id_list(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


def item_list(text: str) -> list[tuple[int]]:
    return [(item,) for item in id_list(text)]


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# Maps each option type to its argparse converter and metavar.
_OPTION_TYPES: Mapping[type, tuple[Callable[[str], object], str]] = {
    int: (int, "N"),
    float: (float, "X"),
    str: (str, "NAME"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    ValueRange: (ValueRange.parse, "LOW:HIGH:whole|cents"),
    tuple[int, ...]: (id_list, "ID,ID,..."),
    DataFrame: (item_list, "ITEM,ITEM,..."),
    Database: (Database, "JDBC_URL"),
}


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + name.replace("_", "-")
        if hints[name] is bool:
            subparser.add_argument(flag, action="store_true")
            continue
        converter, metavar = (
            _OPTION_TYPES.get(hints[name]) or _OPTION_TYPES[get_args(hints[name])[0]]
        )
        default = parameter.default
        help_text = None if default is None else f"default: {default}"
        metavar = (
            "FOLDER" if name in ("folder", "warehouse", "ledger", "feeds") else metavar
        )
        subparser.add_argument(
            flag, type=converter, default=default, metavar=metavar, help=help_text
        )
        if converter is Database:
            _add_connection_options(subparser)


def _add_connection_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--connections", type=int, default=Database.connections, metavar="N"
    )
    subparser.add_argument(
        "--property", type=assignment, action="append", metavar="KEY=VALUE"
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockval", description="FIFO stock valuation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="a Parquet folder, a warehouse or catalog:DATABASE"
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new folder for the result; default: show 20 rows",
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    data_dir = options.pop("data_dir")
    output = options.pop("output")
    if "database" in options:
        connections = options.pop("connections")
        properties = dict(options.pop("property") or ())
        if database := options["database"]:
            options["database"] = replace(
                database, connections=connections, properties=properties
            )
    logging.basicConfig()
    logging.getLogger("stockval").setLevel(logging.INFO)
    spark = spark or build_session()
    if options.get("worklist"):
        options["worklist"] = from_rows(spark, COST_WORKLIST, options["worklist"])

    result = job(spark, data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
