"""CLI that exposes each job and operation as a subcommand, with its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from freightloom import catalog
from freightloom.session import build_session


class _ListOrNoneAction(argparse.Action):
    """Store None for an option passed without values, which clears a slicer's filter."""

    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, values or None)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser for the given jobs, defaulting to those of the supply-chain warehouse."""
    jobs = jobs or catalog.jobs() | catalog.get_public_functions(
        "freightloom.operations"
    )
    parser = argparse.ArgumentParser(
        prog="freightloom", description="Data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_get_argument_options(parameter)
            )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit doesn't set one"
        )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Derive ``add_argument`` keyword arguments from a parameter's annotation and default."""
    arg_type = parameter.annotation
    is_nullable = False
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
        is_nullable = True
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if arg_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if get_origin(arg_type) is Sequence:
        options |= {
            "nargs": "*",
            "action": _ListOrNoneAction if is_nullable else "store",
        }
        (arg_type,) = get_args(arg_type)
    return options | {"type": date.fromisoformat if arg_type is date else arg_type}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job: Callable = options.pop("job")
    output_path = options.pop("save")
    master = options.pop("master")
    result = job(build_session(master), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
