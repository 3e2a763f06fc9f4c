"""Run one job from the command line: ``python -m titlemill JOB DATA_DIR [options]``.

A job's keyword arguments become its CLI options, and the first line of its docstring becomes its
help text. Dataclass arguments expand to one option per field.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from titlemill.operators.transformer import TransformerEncoder
from titlemill.plans import (
    classification,
    cleaned_csv,
    cleaning,
    clustering,
    collection,
    csv_files,
    discovery,
    end_to_end,
    experiments,
    features,
    landing,
    monitoring,
    search,
    statistics,
    topic_report,
    topics,
)
from titlemill.session import build_session
from titlemill.streaming import ingest, metrics

_JOB_MODULES = (
    end_to_end,
    landing,
    collection,
    csv_files,
    cleaning,
    statistics,
    features,
    search,
    clustering,
    discovery,
    topic_report,
    cleaned_csv,
    topics,
    classification,
    experiments,
    monitoring,
    ingest,
    metrics,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported by the modules, keyed by name."""
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


def _optional_parameters(target: Callable) -> Iterator[inspect.Parameter]:
    params = inspect.signature(target, eval_str=True).parameters.values()
    return (param for param in params if param.default is not param.empty)


def _make_converter(annotation: Any) -> Callable[[str], Any]:
    """Build a converter to the annotation's first type; optional types also accept ``"None"``."""
    allowed_types = get_args(annotation) or (annotation,)

    def convert(text: str) -> Any:
        return (
            None
            if text == "None" and type(None) in allowed_types
            else allowed_types[0](text)
        )

    return convert


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for param in _optional_parameters(target):
        flag = f"--{param.name.replace('_', '-')}"
        common_kwargs = {"default": param.default, "help": "default: %(default)s"}
        if is_dataclass(param.annotation):
            _add_options(parser, param.annotation)
        elif param.name == "encoder":
            parser.add_argument(flag, help="folder with a transformer's ONNX export")
        elif param.annotation is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        elif get_origin(param.annotation) is Sequence:
            item_converter = _make_converter(*get_args(param.annotation))
            parser.add_argument(flag, type=item_converter, nargs="+", **common_kwargs)
        else:
            parser.add_argument(
                flag, type=_make_converter(param.annotation), **common_kwargs
            )


def _resolve_arguments(
    spark: SparkSession, target: Callable, given: Mapping[str, Any]
) -> dict[str, Any]:
    def resolve(param: inspect.Parameter) -> Any:
        if is_dataclass(param.annotation):
            return param.annotation(
                **_resolve_arguments(spark, param.annotation, given)
            )
        if param.name == "encoder" and given["encoder"]:
            return TransformerEncoder(spark, given["encoder"])
        return given[param.name]

    return {param.name: resolve(param) for param in _optional_parameters(target)}


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="titlemill", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input")
        subparser.add_argument(
            "--result", help="new folder for the returned rows, as Parquet"
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    args = _build_parser(modules).parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("titlemill").setLevel(logging.INFO)
    spark = build_session()
    result_df = args.job(
        spark, args.data_dir, **_resolve_arguments(spark, args.job, vars(args))
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)
