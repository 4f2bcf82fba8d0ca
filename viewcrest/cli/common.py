"""Shared CLI helpers for options, Spark sessions and output."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewcrest.jobs.arguments import checked_location, format_hour, parse_hour
from viewcrest.plans.report import TOP_N
from viewcrest.session import create_session

# Exit status when a requested hour was not published or the compared reports differ.
EXIT_INCOMPLETE = 1


def add_command(
    subparsers, name: str, handler: Callable[[Namespace], int | None]
) -> ArgumentParser:
    """Register `handler` as a subcommand, using its docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    add_key_value_option(parser, "--conf", "a Spark setting")
    return parser


def add_location_option(
    parser: ArgumentParser, option: str, help_text: str, required: bool = True
) -> None:
    """Add an option that takes a path or URI."""
    parser.add_argument(
        option,
        required=required,
        type=make_argument_type(checked_location),
        help=help_text,
    )


def add_key_value_option(parser: ArgumentParser, option: str, help_text: str) -> None:
    """Add a repeatable NAME=VALUE option."""
    parser.add_argument(
        option,
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help=help_text,
    )


def add_range_options(parser: ArgumentParser, required: bool) -> None:
    """Add options for the start (inclusive) and end (exclusive) of an hour range."""
    hour_type = make_argument_type(lambda text: format_hour(parse_hour(text)))
    start_help = "first hour, as yyyy-MM-dd-HH in UTC"
    end_help = "the hour after the last"
    if not required:
        start_help = f"{start_help}; default: this hour yesterday"
        end_help = f"{end_help}; default: the start plus one"
    parser.add_argument(
        "-s", "--start-date", required=required, type=hour_type, help=start_help
    )
    parser.add_argument(
        "-e",
        "--end-date",
        required=required,
        type=lambda text: text and hour_type(text),
        help=end_help,
    )


def add_top_n_option(parser: ArgumentParser) -> None:
    """Add the `--top` option, which sets the number of pages per ranking."""
    parser.add_argument(
        "--top", type=positive, default=TOP_N, help="default: %(default)s places"
    )


def add_result_options(parser: ArgumentParser) -> None:
    """Add the `--output` option, which writes the result instead of printing its first rows."""
    add_location_option(
        parser, "--output", "new Parquet folder; else print some rows", required=False
    )


def make_argument_type(converter: Callable[[str], str]) -> Callable[[str], str]:
    """Wrap `converter` as an argparse type that shows its ValueError in the usage message."""

    def parse_argument(text: str) -> str:
        try:
            return converter(text)
        except ValueError as error:
            raise ArgumentTypeError(str(error)) from error

    return parse_argument


def positive(text: str) -> int:
    """Parse a positive integer argument."""
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"Expected a whole number of at least 1, not {text!r}.")
    return int(text)


def get_command_session(args: Namespace) -> SparkSession:
    """Return a Spark session configured with the command's `--conf` settings."""
    return create_session(dict(args.conf))


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write `df` as Parquet if `--output` is set (see `add_result_options`), otherwise show it."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise ArgumentTypeError(f"Expected NAME=VALUE, not {text!r}.")
    return key, value
