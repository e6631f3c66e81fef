"""Command-line interface. Each query and file job is a ``SUBJECT.NAME`` command with its parameters as options."""

import argparse
import dataclasses
import importlib
import importlib.util
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from emberline.session import build_session
from emberline.sources.sinks import write_parquet

DOMAINS = "shop logs trees reviews cities rates forum quotes tweets text images vectors engagement examples".split()


def discover_commands(
    subjects: Sequence[str] = DOMAINS,
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in each domain's ``queries`` and ``jobs`` that take ``spark`` and return a DataFrame."""
    commands = {}
    for subject in subjects:
        for module in filter(
            importlib.util.find_spec,
            (f"emberline.{subject}.queries", f"emberline.{subject}.jobs"),
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module), inspect.isfunction
            ):
                signature = inspect.signature(function)
                is_local_public = function.__module__ == module and not name.startswith(
                    "_"
                )
                if (
                    is_local_public
                    and "spark" in signature.parameters
                    and signature.return_annotation is DataFrame
                ):
                    commands[f"{subject}.{name}"] = function
    return commands


def _apply_overrides(settings: Any, changes: str) -> Any:
    """Return a copy of a settings dataclass with overrides such as ``forest_trees=50,forest_depth=8`` applied."""
    overrides = dict(change.split("=") for change in changes.split(","))
    return dataclasses.replace(
        settings, **{name: int(value) for name, value in overrides.items()}
    )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif dataclasses.is_dataclass(default):
        parser.add_argument(
            option,
            default=default,
            type=partial(_apply_overrides, default),
            help=f"NAME=N,... over {default}",
        )
    elif default is False:
        parser.add_argument(option, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(option, nargs="*", default=default)
    else:
        parser.add_argument(
            option, default=default, type=str if default is None else type(default)
        )


def _parser(subjects: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberline", description="Run an analytics job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands(subjects).items():
        description = inspect.getdoc(function)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(command, parameter)
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the resulting table as Parquet instead of showing its head",
        )
        command.set_defaults(function=function)
    return parser


def _stop_streams_on_signal(spark: SparkSession) -> None:
    """Stop active streaming queries on SIGINT or SIGTERM so the job can flush and shut down gracefully."""

    def stop_streams() -> None:
        for query in spark.streams.active:
            query.stop()

    for signum in (signal.SIGINT, signal.SIGTERM):
        # Stop the queries from a separate thread, as the interrupted one may be in the middle of a JVM call.
        signal.signal(signum, lambda *_: threading.Thread(target=stop_streams).start())


def main(argv: Sequence[str] | None = None, subjects: Sequence[str] = DOMAINS) -> None:
    options = vars(_parser(subjects).parse_args(argv))
    function = options.pop("function")
    save_path = options.pop("save")
    logging.basicConfig()
    logging.getLogger("emberline").setLevel(logging.INFO)
    spark = build_session()
    if options.get("interval"):
        _stop_streams_on_signal(spark)
    result = function(spark, **options)
    if save_path:
        write_parquet(result, save_path, options.get("overwrite", False))
    else:
        result.show(truncate=40)
