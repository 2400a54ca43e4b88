"""Command-line interface. Each public function in the ``commands`` modules is a subcommand."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from ledgersift import commands
from ledgersift.discovery import get_public_functions
from ledgersift.reporting import log
from ledgersift.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, logging to stderr."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    options.pop("command")(build_session(), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Keyword-only command parameters become options; the rest are positional."""
    parser = argparse.ArgumentParser(prog="ledgersift", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in get_public_functions(commands.MODULES).items():
        doc = inspect.getdoc(command)
        summary = doc.splitlines()[0]
        subparser = subparsers.add_parser(
            _to_kebab_case(name), help=summary, description=doc
        )
        _add_parameters(subparser, command)
    return parser


def _add_parameters(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    parser.set_defaults(command=command)
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = f"--{_to_kebab_case(parameter.name)}"
        default = parameter.default
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if parameter.kind is not parameter.KEYWORD_ONLY:
            is_list = get_origin(parameter.annotation) is list
            parser.add_argument(parameter.name, nargs="+" if is_list else None)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option, type=arg_type, default=default, help=f"default: {default!r}"
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
