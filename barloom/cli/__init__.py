"""Command-line interface: ``python -m barloom COMMAND --data FOLDER --out FOLDER``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from barloom.cli.commands import COMMANDS
from barloom.cli.options import OPTIONS, Invocation
from barloom.session import build_session

PREVIEW_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="barloom", description="Index-level trading signals from price bars."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and show the first rows of its result, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    result_df = handler(Invocation(build_session(), args))
    if result_df is not None:
        result_df.show(PREVIEW_ROWS, truncate=False)
