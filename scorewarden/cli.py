"""Run a job from the command line. Every keyword argument of the job is an option."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any, get_args

from pyspark.sql import DataFrame

from scorewarden import plans, streaming
from scorewarden.session import session_builder

Job = Callable[..., DataFrame]

_MAX_DISPLAY_ROWS = 40


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_args(argv: Sequence[str] | None) -> tuple[Job, dict[str, Any], str | None]:
    """Parse the command line into the selected job, its keyword arguments and an optional output path."""
    parser = argparse.ArgumentParser(prog="scorewarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        if any(
            dataclasses.is_dataclass(param.default)
            for param in _get_job_parameters(job)
        ):
            subparser.add_argument(
                "--full-size",
                action="store_true",
                help="train at production size, unless a flag says otherwise",
            )
        for param in _get_job_parameters(job):
            _add_option(subparser, param.name, param.default, param.annotation)
    args = vars(parser.parse_args(argv))
    job_kwargs = {
        p.name: _resolve_option_value(args, p.name, p.default)
        for p in _get_job_parameters(args["job"])
    }
    return args["job"], {"data_dir": args["data_dir"], **job_kwargs}, args["save"]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    job, job_kwargs, output_path = parse_args(argv)
    logging.basicConfig()
    logging.getLogger("scorewarden").setLevel(logging.INFO)
    result = job(session_builder(job.__name__).getOrCreate(), **job_kwargs)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, path: str, default: Any, value_type: Any
) -> None:
    """Add a CLI flag, or one per field of a dataclass: ``options.folds.trees`` becomes ``--folds-trees``."""
    flag = "--" + path.split(".", 1)[-1].replace(".", "-").replace("_", "-")
    value_type = (
        (*get_args(value_type), value_type)[0] if default is None else type(default)
    )
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(
                parser, f"{path}.{field.name}", getattr(default, field.name), field.type
            )
    elif value_type is bool:
        parser.add_argument(flag, dest=path, action="store_true")
    else:
        parser.add_argument(
            flag,
            dest=path,
            type=_instant if value_type is datetime else value_type,
            default=argparse.SUPPRESS,
            metavar=value_type.__name__.upper(),
            help=f"default: {default}",
        )


def _resolve_option_value(args: dict[str, Any], path: str, default: Any) -> Any:
    if not dataclasses.is_dataclass(default):
        return args.get(path, default)
    if args["full_size"] and hasattr(default, "at_full_size"):
        default = default.at_full_size()
    fields = {
        name: _resolve_option_value(args, f"{path}.{name}", value)
        for name, value in vars(default).items()
    }
    return dataclasses.replace(default, **fields)


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
