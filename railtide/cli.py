"""Run a job from the command line: ``python -m railtide JOB --data-dir FOLDER ...``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

import railtide
from railtide.plans import (
    calendar,
    capacity,
    encoding,
    evaluation,
    forecasting,
    history,
    ingestion,
    lifecycle,
    maintenance,
    network,
    quality,
    reports,
    requests,
    spatial,
    training,
)
from railtide.session import get_or_create_session
from railtide.sources.workspace import scratch_scope
from railtide.streaming import counts, feed, scoring

_JOB_MODULES = (
    training,
    forecasting,
    evaluation,
    lifecycle,
    ingestion,
    requests,
    network,
    spatial,
    calendar,
    history,
    encoding,
    maintenance,
    reports,
    capacity,
    quality,
    counts,
    feed,
    scoring,
)

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES, package: ModuleType = railtide
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data-dir", default=".", help="folder of the input tables"
        )
        subparser.add_argument(
            "--result", help="write the whole result to this new folder"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if (kwargs := _argument_options(param)) is not None:
                subparser.add_argument(f"--{param.name.replace('_', '-')}", **kwargs)
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    package: ModuleType = railtide,
) -> None:
    options = vars(build_parser(modules, package).parse_args(argv))
    job_name, data_dir, result_dir = (
        options.pop(key) for key in ("job", "data_dir", "result")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger(railtide.__name__).setLevel(logging.INFO)
    spark = get_or_create_session(f"railtide {job_name}")
    with scratch_scope(spark):
        result_df = discover_jobs(modules)[job_name](spark, data_dir, **options)
        if result_dir:
            result_df.write.parquet(result_dir)
        else:
            result_df.show()


def _argument_options(param: inspect.Parameter) -> dict[str, Any] | None:
    """Return the ``add_argument`` kwargs for ``param``, or None if the CLI cannot parse its type."""
    param_type, kwargs = param.annotation, {}
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        param_type, kwargs["nargs"] = get_args(param_type)[0], "+"
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type not in _PARSERS:
        return None
    # Require model_dir: otherwise the model is lost on exit and later commands cannot load it.
    if param.default is param.empty or param.name == "model_dir":
        return {**kwargs, "type": _PARSERS[param_type], "required": True}
    display_default = (
        " ".join(map(str, param.default)) if "nargs" in kwargs else param.default
    )
    help_text = None if display_default is None else f"default: {display_default}"
    return {
        **kwargs,
        "type": _PARSERS[param_type],
        "default": param.default,
        "help": help_text,
    }
