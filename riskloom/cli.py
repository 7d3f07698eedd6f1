"""Run any report or job from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.catalogue import EntryPoint, entry_points
from riskloom.runtime import build_session
from riskloom.schemas import SchemaMismatchError
from riskloom.sources.backups import BackupExistsError
from riskloom.sources.database import Database
from riskloom.sources.outputs import OutputConflictError, OutputStore
from riskloom.sources.tables import CatalogSource, TableLoadError, TableSourceLike


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return the exit code."""
    registry = entry_points()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.name is None:
        for name, function in sorted(registry.items()):
            print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")
        return 0
    if args.name not in registry:
        parser.error(
            f"there is no report or job called {args.name}; run without arguments for the list"
        )

    entry_point = registry[args.name]
    if args.describe:
        defaults = ", ".join(
            f"{name}={default}"
            for name, default in _get_parameter_defaults(entry_point).items()
        )
        print(f"{inspect.getdoc(entry_point)}\n\nParameters: {defaults or 'none'}")
        return 0
    if not (args.tables or args.connection or args.database):
        parser.error("give the input with --tables, --connection or --database")
    if unknown_params := [
        name for name, _ in args.set if name not in _get_parameter_defaults(entry_point)
    ]:
        parser.error(f"{args.name} has no parameter {', '.join(unknown_params)}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        result_df = _run_entry_point(build_session(args.master), entry_point, args)
    except (
        BackupExistsError,
        TableLoadError,
        OutputConflictError,
        SchemaMismatchError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    result_df.show(args.show)
    return 0


def _run_entry_point(
    spark: SparkSession, entry_point: EntryPoint, args: argparse.Namespace
) -> DataFrame:
    """Run an entry point. With ``--output``, jobs publish their own results and reports are published here."""
    run = partial(entry_point, spark, _resolve_source(spark, args), **dict(args.set))
    if args.output is None:
        return run()
    if "output" in _get_parameter_defaults(entry_point):
        return run(output=args.output)
    return OutputStore(spark, args.output).stage(args.name, run)


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> TableSourceLike:
    if args.connection:
        config = json.loads(args.connection.read_text(encoding="utf-8"))
        database_kwargs = {
            name: config.pop(name)
            for name in ("url", "split_column", "readers")
            if name in config
        }
        return Database(spark, options=config, **database_kwargs)
    return CatalogSource(spark, args.database) if args.database else args.tables


def _get_parameter_defaults(entry_point: EntryPoint) -> dict[str, Any]:
    """Map each parameter after ``spark`` and ``tables`` to its default value."""
    return {
        param.name: param.default
        for param in list(inspect.signature(entry_point).parameters.values())[2:]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "name", nargs="?", help="the report or job; leave out to list them all"
    )
    parser.add_argument(
        "--describe",
        action="store_true",
        help="explain the report or job instead of running it",
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--tables", metavar="FOLDER", help="the folder that holds the input tables"
    )
    source_group.add_argument(
        "--connection",
        metavar="FILE",
        type=Path,
        help="a JSON file with the url and options of a JDBC source",
    )
    source_group.add_argument(
        "--database", metavar="NAME", help="a database in Spark's catalog"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="where to publish the results"
    )
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a parameter of the job",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't name one"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="how many rows to print"
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
