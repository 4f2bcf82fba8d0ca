"""Commands that list and run the queries."""

from argparse import Namespace

from viewcrest.cli.common import (
    add_command,
    add_location_option,
    add_result_options,
    add_top_n_option,
    write_or_show,
    get_command_session,
)
from viewcrest.plans.report import build_report_sql
from viewcrest.queries import build_query_catalog


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    query_parser = add_command(subparsers, "query", _cmd_query)
    query_parser.add_argument(
        "name", choices=list(build_query_catalog()), metavar="NAME", help="see: list"
    )
    add_location_option(query_parser, "--data", "folder of the input tables")
    add_result_options(query_parser)

    add_command(subparsers, "list", _cmd_list)
    add_top_n_option(add_command(subparsers, "sql", _cmd_sql))


def _cmd_query(args: Namespace) -> None:
    """Run a query over the input tables."""
    write_or_show(
        build_query_catalog()[args.name](get_command_session(args), args.data), args
    )


def _cmd_list(_args: Namespace) -> None:
    """List the queries."""
    for name, query in build_query_catalog().items():
        print(f"{name:38}{query.__doc__.splitlines()[0]}")


def _cmd_sql(args: Namespace) -> None:
    """Print the report as one SQL statement."""
    print(build_report_sql(top_n=args.top))
