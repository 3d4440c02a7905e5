"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType
from typing import Literal, get_args, get_origin

from starload.jobs import JOBS, OPERATIONS
from starload.operators.dimensions import StaleLoadError
from starload.plans.warehouse import IntegrityError
from starload.session import get_session
from starload.sources.database import Connection
from starload.sources.layouts import LayoutError

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Connection: Connection.from_file,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starload").setLevel(
        logging.WARNING if options.pop("quiet") else logging.INFO
    )
    try:
        result = job(get_session(), **options)
    except (
        FileExistsError,
        FileNotFoundError,
        IntegrityError,
        LayoutError,
        StaleLoadError,
    ) as error:
        raise SystemExit(f"starload: {error}") from error
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starload", description="Load, check and query the store's warehouse."
    )
    parser.add_argument(
        "--quiet", action="store_true", help="don't log each table that is stored"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*OPERATIONS, *JOBS.values()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--result-dir", help="a new folder to write the whole result to, as Parquet"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        annotation = parameter.annotation
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or parameter.default is None
                else f"default: {_format_default(parameter.default)}"
            ),
            **_argparse_kwargs(annotation),
        )


def _argparse_kwargs(annotation: type) -> dict:
    """Return the `add_argument` kwargs for a scalar, optional, tuple, bool or `Literal` type annotation."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    value_type = next(
        (arg for arg in get_args(annotation) if arg is not NoneType), annotation
    )
    return {
        "type": _PARSERS.get(value_type, value_type),
        "nargs": "+" if get_origin(annotation) is tuple else None,
    }


def _format_default(default: object) -> str:
    return " ".join(map(str, default)) if isinstance(default, tuple) else str(default)
