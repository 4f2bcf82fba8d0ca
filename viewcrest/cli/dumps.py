"""Commands that download and process the hourly dump files."""

import logging
from argparse import ArgumentParser, Namespace

from viewcrest.cli.common import (
    EXIT_INCOMPLETE,
    add_command,
    add_location_option,
    add_range_options,
    add_top_n_option,
    make_argument_type,
    positive,
    get_command_session,
)
from viewcrest.jobs.arguments import bucket_location
from viewcrest.jobs.hourly_report import (
    ExistingOutputPolicy,
    MissingInputError,
    backfill,
    run_report,
)
from viewcrest.jobs.landing import ingest_dumps, get_landing_table
from viewcrest.jobs.mirror import DEFAULT_CONNECTIONS, mirror_dumps
from viewcrest.jobs.quality_gate import run_gated_report
from viewcrest.plans.line_quality import MAX_INVALID_RATIO
from viewcrest.streaming.report import start_report_stream

log = logging.getLogger(__name__)


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    fetch_parser = add_command(subparsers, "fetch", _cmd_fetch)
    add_location_option(
        fetch_parser, "--origin", "web address of the publisher's dump folders"
    )
    _add_source_option(fetch_parser)
    add_range_options(fetch_parser, required=False)
    fetch_parser.add_argument(
        "--connections", type=positive, default=DEFAULT_CONNECTIONS
    )

    report_parser = add_command(subparsers, "report", _cmd_report)
    _add_report_options(report_parser)
    add_range_options(report_parser, required=False)
    _add_existing_option(report_parser)
    report_parser.add_argument(
        "--stop-at-missing",
        action="store_true",
        help="write no hour after one without a dump",
    )

    gated_parser = add_command(subparsers, "gated-report", _cmd_gated_report)
    _add_report_options(gated_parser)
    add_range_options(gated_parser, required=False)
    _add_existing_option(gated_parser)
    add_location_option(
        gated_parser, "--audit", "where invalid lines and their shares go"
    )
    gated_parser.add_argument(
        "--max-invalid-share", type=float, default=MAX_INVALID_RATIO
    )

    backfill_parser = add_command(subparsers, "backfill", _cmd_backfill)
    _add_report_options(backfill_parser)
    add_range_options(backfill_parser, required=True)

    follow_parser = add_command(subparsers, "follow", _cmd_follow)
    _add_report_options(follow_parser)
    follow_parser.add_argument(
        "--every", help='such as "5 minutes"; without it, end when caught up'
    )

    land_parser = add_command(subparsers, "land", _cmd_land)
    _add_source_option(land_parser)
    add_location_option(land_parser, "--table", "folder of the stored table")
    add_range_options(land_parser, required=True)


def _add_source_option(parser: ArgumentParser) -> None:
    add_location_option(
        parser, "--source", "root of the dump folders on shared storage"
    )


def _add_report_options(parser: ArgumentParser) -> None:
    _add_source_option(parser)
    add_location_option(parser, "--blacklist", "text file of pages, or its web address")
    output_group = parser.add_mutually_exclusive_group(required=True)
    add_location_option(
        output_group, "--output", "folder of the hour folders", required=False
    )
    output_group.add_argument(
        "-b",
        "--bucket-name",
        dest="output",
        metavar="BUCKET",
        type=make_argument_type(bucket_location),
        help="short for --output s3a://BUCKET/pageviews",
    )
    add_top_n_option(parser)


def _add_existing_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--existing",
        choices=[policy.value for policy in ExistingOutputPolicy],
        default=ExistingOutputPolicy.SKIP,
        help="what to do with an hour that has a folder; default: skip",
    )


def _get_locations(args: Namespace) -> tuple[str, str, str]:
    return args.source, args.blacklist, args.output


def _get_date_range(args: Namespace) -> tuple[str | None, str | None]:
    return args.start_date, args.end_date


def _cmd_fetch(args: Namespace) -> int:
    """Download the dumps that are missing from shared storage."""
    result = mirror_dumps(
        get_command_session(args),
        args.origin,
        args.source,
        *_get_date_range(args),
        connections=args.connections,
    )
    return 0 if result.is_complete else EXIT_INCOMPLETE


def _cmd_report(args: Namespace) -> int:
    """Publish the report for each requested hour that does not have one yet."""
    try:
        result = run_report(
            get_command_session(args),
            *_get_locations(args),
            *_get_date_range(args),
            top_n=args.top,
            existing=args.existing,
            stop_at_missing=args.stop_at_missing,
        )
    except MissingInputError as error:
        log.error("Stopped. %s", error)
        return EXIT_INCOMPLETE
    return 0 if result.is_complete else EXIT_INCOMPLETE


def _cmd_gated_report(args: Namespace) -> int:
    """Publish the report from valid lines only, and fail hours with too many invalid lines."""
    result = run_gated_report(
        get_command_session(args),
        *_get_locations(args),
        args.audit,
        *_get_date_range(args),
        top_n=args.top,
        existing=args.existing,
        max_invalid_share=args.max_invalid_share,
    )
    return (
        EXIT_INCOMPLETE if result.missing or result.unreadable or result.failed else 0
    )


def _cmd_backfill(args: Namespace) -> int:
    """Publish every incomplete hour in a range and print the status of each hour."""
    status_df = backfill(
        get_command_session(args),
        *_get_locations(args),
        *_get_date_range(args),
        top_n=args.top,
    )
    status_rows = sorted(status_df.collect())
    for line in (status_df.columns, *status_rows):
        print(*line, sep="\t")
    return (
        0
        if all(row.status in ("done", "skipped") for row in status_rows)
        else EXIT_INCOMPLETE
    )


def _cmd_follow(args: Namespace) -> None:
    """Publish each hour's report as its dump arrives."""
    query = start_report_stream(
        get_command_session(args),
        *_get_locations(args),
        top_n=args.top,
        every=args.every,
    )
    query.awaitTermination()


def _cmd_land(args: Namespace) -> int:
    """Load dumps into a typed table partitioned by hour."""
    result = ingest_dumps(
        get_landing_table(get_command_session(args), args.table),
        args.source,
        *_get_date_range(args),
    )
    return 0 if result.is_complete else EXIT_INCOMPLETE
