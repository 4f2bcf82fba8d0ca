"""Commands that read the stored tables or update them from the input tables."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from viewcrest.cli.common import (
    EXIT_INCOMPLETE,
    add_command,
    add_location_option,
    add_key_value_option,
    add_range_options,
    add_result_options,
    add_top_n_option,
    write_or_show,
    positive,
    get_command_session,
)
from viewcrest.jobs import (
    blacklist_table,
    daily_merges,
    landing,
    report_history,
    report_table,
)
from viewcrest.jobs.export import export_records
from viewcrest.sinks.table import PartitionedTable
from viewcrest.sources.tables import read_table, read_tables, stream_table
from viewcrest.storage import cached
from viewcrest.streaming import feeds, totals

log = logging.getLogger(__name__)


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""

    def add_write_command(
        name: str, handler: Callable[[Namespace], None]
    ) -> ArgumentParser:
        parser = add_command(subparsers, name, handler)
        add_location_option(parser, "--data", "folder of the input tables")
        add_location_option(parser, "--table", "folder of the stored table")
        return parser

    add_top_n_option(add_write_command("store-report", _cmd_store_report))
    add_top_n_option(add_write_command("restate-report", _cmd_restate_report))
    add_top_n_option(add_write_command("refresh-report", _cmd_refresh_report))

    revise_parser = add_write_command("revise-report", _cmd_revise_report)
    revise_parser.add_argument(
        "--before", type=date.fromisoformat, help="first day to leave; default: today"
    )
    add_top_n_option(revise_parser)

    history_parser = add_command(subparsers, "report-history", _cmd_report_history)
    add_location_option(history_parser, "--table", "folder of the revised report")
    history_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="give just this day's report"
    )
    add_result_options(history_parser)

    lookup_parser = add_command(subparsers, "lookup", _cmd_lookup)
    add_location_option(lookup_parser, "--table", "folder of the stored report")
    add_range_options(lookup_parser, required=True)
    add_result_options(lookup_parser)

    compare_parser = add_command(subparsers, "compare", _cmd_compare)
    add_location_option(compare_parser, "--production", "folder of one stored report")
    add_location_option(compare_parser, "--staging", "folder of the other")
    add_result_options(compare_parser)

    merge_parser = add_write_command("merge", _merge)
    merge_parser.add_argument(
        "kind", choices=["report", "page-totals", "latest-records"]
    )
    batch_group = merge_parser.add_mutually_exclusive_group()
    batch_group.add_argument(
        "--before",
        type=date.fromisoformat,
        help="first day of arrival to leave; default: today",
    )
    batch_group.add_argument(
        "--batch-id",
        help="merge all records as one batch; yyyy-MM-dd.SUFFIX adds to a merged day",
    )
    add_top_n_option(merge_parser)

    add_write_command("merge-blacklist", _cmd_merge_blacklist)
    add_write_command("compact", _cmd_compact).add_argument(
        "kind", choices=["series", "sketches"]
    )

    stream_parser = add_write_command("stream", _cmd_stream)
    stream_parser.add_argument(
        "kind", choices=["totals", "leaderboard", "periods", "unique", "routes"]
    )
    stream_parser.add_argument(
        "--every", help='such as "5 minutes"; without it, end when caught up'
    )

    export_parser = add_command(subparsers, "export", _cmd_export)
    add_location_option(export_parser, "--data", "folder of the input tables")
    add_location_option(export_parser, "--output", "new folder for the files")
    export_parser.add_argument(
        "--files", type=positive, required=True, help="most files to write"
    )
    add_key_value_option(export_parser, "--option", "an option of Spark's CSV writer")


def _cmd_store_report(args: Namespace) -> None:
    """Write the report for every hour in page_views to a Parquet table."""
    _run_report_table_job(args, report_table.store_report, "page_views", "blacklist")


def _cmd_restate_report(args: Namespace) -> None:
    """Overwrite the stored hours that are redelivered in restated_views."""
    _run_report_table_job(
        args, report_table.overwrite_restated, "restated_views", "blacklist"
    )


def _cmd_refresh_report(args: Namespace) -> None:
    """Recompute the stored rankings affected by blacklist_edits."""
    table_names = ("page_views", "blacklist", "blacklist_edits")
    _run_report_table_job(args, report_table.refresh_after_edits, *table_names)


def _run_report_table_job(
    args: Namespace, job: Callable[..., object], *table_names: str
) -> None:
    spark = get_command_session(args)
    table = report_table.get_report_table(spark, args.table)
    job(table, *read_tables(spark, args.data, *table_names), top_n=args.top)


def _cmd_revise_report(args: Namespace) -> None:
    """Add a report revision for each completed day of new records, restatements and edits."""
    spark = get_command_session(args)
    table_names = ("page_views", "restated_views", "blacklist", "blacklist_edits")
    revised_days = report_history.revise_report(
        report_history.get_revisions_table(spark, args.table),
        report_history.ReportSources(*read_tables(spark, args.data, *table_names)),
        before=args.before or datetime.now(UTC).date(),
        top_n=args.top,
    )
    log.info("Applied %d revisions: %s", len(revised_days), ", ".join(revised_days))


def _cmd_report_history(args: Namespace) -> None:
    """Show which page held each rank of a revised report, and on which days."""
    table = report_history.get_revisions_table(get_command_session(args), args.table)
    if not table.partitions():
        raise FileNotFoundError(f"No revisions are stored at {args.table}.")
    if args.as_of:
        write_or_show(report_history.read_report_as_of(table, args.as_of), args)
    else:
        write_or_show(report_history.build_rank_history(table), args)


def _require_report_table(args: Namespace, location: str) -> PartitionedTable:
    """Return the report table, raising if it has no partitions to catch mistyped paths."""
    table = report_table.get_report_table(get_command_session(args), location)
    if not table.partitions():
        raise FileNotFoundError(f"No report is stored at {location}.")
    return table


def _cmd_lookup(args: Namespace) -> None:
    """Show which pages are ranked in a stored report within an hour range, and how often."""
    table = _require_report_table(args, args.table)
    write_or_show(
        report_table.find_ranked_pages_between(table, args.start_date, args.end_date),
        args,
    )


def _cmd_compare(args: Namespace) -> int:
    """List the rows that differ between two stored reports, and fail if there are any."""
    versions = [
        _require_report_table(args, location)
        for location in (args.production, args.staging)
    ]
    with cached(report_table.diff_report_versions(*versions)) as diff_df:
        write_or_show(diff_df, args)
        return 0 if diff_df.isEmpty() else EXIT_INCOMPLETE


def _merge(args: Namespace) -> None:
    """Merge each completed arrival day in page_views that is not yet in the table."""
    spark = get_command_session(args)
    records_df = read_table(spark, args.data, "page_views")
    if args.kind == "report":
        table = daily_merges.get_running_report_table(spark, args.table)
        blacklist_df = read_table(spark, args.data, "blacklist")
        merge_fn = partial(
            daily_merges.merge_report_rows, blacklist=blacklist_df, top_n=args.top
        )
    elif args.kind == "page-totals":
        table = daily_merges.get_page_totals_table(spark, args.table)
        merge_fn = daily_merges.merge_page_totals
    else:
        table = daily_merges.get_latest_records_table(spark, args.table)
        quarantine_table = daily_merges.get_null_key_records_table(
            spark, f"{args.table}-quarantine"
        )
        merge_fn = partial(
            daily_merges.merge_latest_records, quarantine=quarantine_table
        )
    batch_ids = merge_fn(
        table, records_df, args.batch_id, before=args.before or datetime.now(UTC).date()
    )
    log.info("Merged %d batches: %s", len(batch_ids), ", ".join(batch_ids))


def _cmd_merge_blacklist(args: Namespace) -> None:
    """Merge blacklist and blacklist_edits into the stored blacklist."""
    spark = get_command_session(args)
    table = blacklist_table.get_blacklist_table(spark, args.table)
    blacklist_table.seed_blacklist(table, read_table(spark, args.data, "blacklist"))
    blacklist_table.merge_edits(table, read_table(spark, args.data, "blacklist_edits"))


def _cmd_compact(args: Namespace) -> None:
    """Compact each day in page_views into one series per page or one sketch per domain."""
    spark = get_command_session(args)
    records_df = read_table(spark, args.data, "page_views")
    if args.kind == "series":
        landing.compact_days(
            landing.get_daily_series_table(spark, args.table), records_df
        )
    else:
        landing.write_daily_sketches(
            landing.get_page_sketch_table(spark, args.table), records_df
        )


def _cmd_stream(args: Namespace) -> None:
    """Stream new page_views files and update a table incrementally."""
    spark = get_command_session(args)
    trigger_interval = args.every
    stream_df = stream_table(spark, args.data, "page_views")
    if args.kind == "totals":
        table = totals.get_domain_totals_table(spark, args.table)
        query = totals.start_domain_totals(stream_df, table, every=trigger_interval)
    elif args.kind == "unique":
        table = feeds.get_deduplicated_table(spark, args.table)
        query = feeds.start_deduplication(stream_df, table, every=trigger_interval)
    else:
        start_query, sink = {
            "leaderboard": (
                totals.start_leaderboard,
                totals.get_leaderboard_table(spark, args.table),
            ),
            "periods": (
                totals.start_busy_periods,
                totals.get_busy_periods_table(spark, args.table),
            ),
            "routes": (feeds.start_routing, args.table),
        }[args.kind]
        query = start_query(
            stream_df,
            read_table(spark, args.data, "blacklist"),
            sink,
            every=trigger_interval,
        )
    query.awaitTermination()


def _cmd_export(args: Namespace) -> None:
    """Write page_views as sorted, compressed delimited files to a new folder."""
    export_records(
        get_command_session(args), args.data, args.output, args.files, dict(args.option)
    )
