"""Publish hourly top-page reports, maintain the related tables, or run any query by name."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from viewcrest.cli import dumps, queries, tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewcrest").setLevel(logging.INFO)
    return args.run(args) or 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = ArgumentParser(
        "viewcrest",
        description=__doc__,
        epilog="@FILE reads arguments, such as those of one environment, from the lines of a file.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (dumps, tables, queries):
        module.add_commands(subparsers)
    return parser
