"""Command-line interface for schedulers and spark-submit."""

import argparse
import logging
from collections.abc import Sequence

from dealhouse.definitions import all_queries
from dealhouse.forecasting.publishing import (
    refresh_forecast,
    refresh_organization_forecasts,
)
from dealhouse.ingest.staging import remove_copies
from dealhouse.maintenance import (
    duplicates,
    history,
    links,
    owners,
    repairs,
    updates,
    withdrawals,
)
from dealhouse.plans.backfill import backfill, failed_days
from dealhouse.plans.daily import UnusableDeliveryError, parse_day, run_day
from dealhouse.plans.publication import publish_star
from dealhouse.reports.mart import publish_mart
from dealhouse.session import build_session
from dealhouse.sources.deliveries import DeliveryFolder
from dealhouse.sources.store import Store
from dealhouse.streaming import forecasts, loads, monitors
from dealhouse.warehouse.dimensions import CALENDAR_START
from dealhouse.warehouse.star import create_warehouse, load_staged_rows

logger = logging.getLogger(__name__)

JOBS = {
    "compact-staging": remove_copies,
    "upsert-facts": lambda store: updates.upsert_facts(store, store.staged()),
    "repair-keys": repairs.repair_keys,
    "merge-copies": duplicates.merge_copies,
    "split-owners": owners.split_shared_keys,
    "sync-links": lambda store: links.sync_links(store, store.staged()),
    "deal-mart": publish_mart,
    "organization-history": history.publish_history,
    "next-day-forecast": lambda store: refresh_forecast(
        store, store.latest_staged_date()
    ),
    "organization-forecasts": refresh_organization_forecasts,
}
STREAMS = {
    "star-load": loads.start_star_load,
    "deal-states": monitors.start_deal_states,
    "daily-won-value": monitors.start_daily_won_value,
    "region-activity": monitors.start_region_activity,
    "forecast-refresh": forecasts.start_forecast_refresh,
}

_DELIVERIES_HELP = "folder tree with the deals_YYYY-MM-DD.xlsx files"
_TIME_FORMAT_HELP = "a further way in which the files write times, such as 'dd.MM.yyyy HH:mm'; may be repeated"
_INTERVAL_HELP = "how often to look for input, such as '1 minute'; without it, what has arrived is handled once"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dealhouse").setLevel(logging.INFO)
    args.action(Store(build_session(), args.warehouse), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="dealhouse", description="Load, query and forecast a sales-deal warehouse."
    )
    parser.add_argument("warehouse", help="folder that holds the warehouse's tables")
    subparsers = parser.add_subparsers(dest="command", required=True)

    setup_parser = subparsers.add_parser(
        "setup", help="create the star tables and the forecast row"
    )
    setup_parser.set_defaults(action=lambda store, _: create_warehouse(store))

    run_parser = subparsers.add_parser(
        "run", help="stage one date's workbooks, load them and forecast the next day"
    )
    run_parser.add_argument("--deliveries", required=True, help=_DELIVERIES_HELP)
    run_parser.add_argument(
        "--date", required=True, type=parse_day, help="the date to run, as YYYY-MM-DD"
    )
    run_parser.add_argument(
        "--include-raw-batch",
        action="store_true",
        help="forecast from the facts plus the staged rows",
    )
    run_parser.add_argument(
        "--time-format", action="append", default=[], help=_TIME_FORMAT_HELP
    )
    run_parser.set_defaults(action=_run_pipeline)

    backfill_parser = subparsers.add_parser(
        "backfill", help="load every folder up to its first missing or broken workbook"
    )
    backfill_parser.add_argument("--deliveries", required=True, help=_DELIVERIES_HELP)
    backfill_parser.add_argument(
        "--time-format", action="append", default=[], help=_TIME_FORMAT_HELP
    )
    backfill_parser.set_defaults(action=_backfill)

    load_parser = subparsers.add_parser(
        "load", help="load dates that are already staged"
    )
    load_parser.add_argument(
        "--first", type=parse_day, help="first date, by default the earliest"
    )
    load_parser.add_argument(
        "--last", type=parse_day, help="last date, by default the latest"
    )
    load_parser.add_argument(
        "--calendar-start",
        type=parse_day,
        default=CALENDAR_START,
        help="by default %(default)s",
    )
    load_parser.set_defaults(action=_load)

    withdraw_parser = subparsers.add_parser(
        "withdraw", help="take a date back out of staging, the facts and the bridge"
    )
    withdraw_parser.add_argument(
        "--date",
        required=True,
        type=parse_day,
        help="the date to withdraw, as YYYY-MM-DD",
    )
    withdraw_parser.set_defaults(action=_withdraw)

    publish_parser = subparsers.add_parser(
        "publish",
        help="forecast the next day and export the star schema as plain Parquet",
    )
    publish_parser.add_argument(
        "--target",
        required=True,
        help="folder in which readers find the tables under current/",
    )
    publish_parser.set_defaults(action=_publish)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query; the warehouse is not changed"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; without it, a preview is shown",
    )
    query_parser.set_defaults(action=_query)

    apply_parser = subparsers.add_parser(
        "apply", help="repair the warehouse or rebuild a published table"
    )
    apply_parser.add_argument("job", choices=JOBS)
    apply_parser.set_defaults(action=lambda store, args: JOBS[args.job](store))

    watch_parser = subparsers.add_parser("watch", help="stage workbooks as they arrive")
    watch_parser.add_argument("--deliveries", required=True, help=_DELIVERIES_HELP)
    watch_parser.add_argument("--interval", help=_INTERVAL_HELP)
    watch_parser.add_argument(
        "--time-format", action="append", default=[], help=_TIME_FORMAT_HELP
    )
    watch_parser.set_defaults(action=_watch_folder)

    stream_parser = subparsers.add_parser(
        "stream", help="keep tables current as rows arrive in staging"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("--interval", help=_INTERVAL_HELP)
    stream_parser.set_defaults(action=_run_stream)
    return parser


def _run_pipeline(store: Store, args: argparse.Namespace) -> None:
    folder = DeliveryFolder(store.spark, args.deliveries)
    try:
        result = run_day(
            store, folder, args.date, args.include_raw_batch, args.time_format
        )
    except UnusableDeliveryError as error:
        raise SystemExit(str(error)) from error
    for reason, file_count in sorted(
        result.upload.skipped.groupBy("reason").count().collect()
    ):
        logger.warning(
            "Files skipped as %s: %d. The table skipped_files lists them.",
            reason,
            file_count,
        )


def _backfill(store: Store, args: argparse.Namespace) -> None:
    backfill_log = backfill(
        store, DeliveryFolder(store.spark, args.deliveries), args.time_format
    )
    if failed_count := failed_days(backfill_log).count():
        raise SystemExit(
            f"Folders stopped by a missing or broken workbook: {failed_count}. See the table backfill_log."
        )


def _load(store: Store, args: argparse.Namespace) -> None:
    load_staged_rows(store, store.staged(args.first, args.last), args.calendar_start)


def _withdraw(store: Store, args: argparse.Namespace) -> None:
    for action, fact_count in sorted(
        withdrawals.withdraw_date(store, args.date).groupBy("action").count().collect()
    ):
        logger.info("Facts %s: %d", action, fact_count)


def _publish(store: Store, args: argparse.Namespace) -> None:
    if store.holds("staging_deals"):
        refresh_forecast(store, store.latest_staged_date())
    publish_star(store, args.target)


def _query(store: Store, args: argparse.Namespace) -> None:
    result = all_queries()[args.name](store.spark, store.root)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _watch_folder(store: Store, args: argparse.Namespace) -> None:
    folder = DeliveryFolder(store.spark, args.deliveries)
    loads.start_workbook_ingest(
        store, folder, args.interval, time_formats=args.time_format
    ).awaitTermination()


def _run_stream(store: Store, args: argparse.Namespace) -> None:
    STREAMS[args.name](
        store, store.table("staging_deals"), args.interval
    ).awaitTermination()
