"""Command-line interface: ``python -m barlake COMMAND --lake FOLDER ...``.

Command handler docstrings are used at runtime as the ``--help`` text.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.errors import LakeError
from barlake.functions.calendars import DayRange
from barlake.lake import Lake
from barlake.plans.backfill import backfill
from barlake.plans.derive import derive_bars
from barlake.plans.export import export_bars
from barlake.plans.export_audit import COUNT_COLUMNS, audit_export
from barlake.plans.feeds import FAILED, Feed, WideQuoteFeed
from barlake.plans.ingest import add_source, refresh_sources, update_source
from barlake.plans.markets import load_markets
from barlake.plans.migrate import migrate_lake
from barlake.plans.sync import sync_lake
from barlake.plans.warehouse import JdbcWarehouse, ParquetWarehouse, Warehouse
from barlake.schemas import BAR_TYPES
from barlake.session import build_session
from barlake.sources.archives import DEFAULT_MARKET, MARKET_FOLDERS
from barlake.sources.landing import Landing

Command = Callable[[Lake, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the request was rejected or a source failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.command(Lake(spark or build_session(), args.lake), args)
    except (LakeError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _add(lake: Lake, args: argparse.Namespace) -> None:
    """Register a new source and load its bars."""
    _print_outcomes(
        add_source(
            lake, _create_landing(lake, args), _resolve_feed(args), args.start, args.end
        ).outcomes
    )


def _update(lake: Lake, args: argparse.Namespace) -> None:
    """Refresh a registered source."""
    options = {"symbols": args.symbols, "asset_type": args.asset_type}
    _print_outcomes(
        update_source(
            lake,
            _create_landing(lake, args),
            _resolve_feed(args),
            args.start,
            args.end,
            **options,
        ).outcomes
    )


def _refresh(lake: Lake, args: argparse.Namespace) -> None:
    """Refresh every registered source that has a feed; one that fails does not stop the others."""
    outcomes = refresh_sources(lake, _create_landing(lake, args), args.start, args.end)
    _print_outcomes(outcomes)
    if not outcomes.where(F.col("status") == FAILED).isEmpty():
        raise LakeError("some sources failed; the load log says why")


def _load_markets(lake: Lake, args: argparse.Namespace) -> None:
    """Add or refresh markets of the zip exchange, by default for all days that have landed."""
    _print_outcomes(
        load_markets(
            lake, _create_landing(lake, args), args.markets, args.start, args.end
        )
    )


def _backfill(lake: Lake, args: argparse.Namespace) -> None:
    """Load a long range in steps, carrying on where an earlier attempt stopped."""
    date_range = DayRange.of(args.start, args.end)
    _print_outcomes(
        backfill(
            lake,
            _create_landing(lake, args),
            _resolve_feed(args),
            date_range,
            args.days_per_step,
        )
    )


def _derive(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild the hour and day bars that are derived from the minute bars."""
    _print_summary(
        derive_bars(lake)
        .groupBy("source", "bar_type")
        .agg(F.count("*").alias("n_bars"))
    )


def _delete(lake: Lake, args: argparse.Namespace) -> None:
    """Take a source's menu and bars out of the lake."""
    if orphaned_paths := lake.drop_source(args.source, confirm=args.yes):
        print(
            "These folders are no longer part of the lake and can be deleted:",
            *orphaned_paths,
            sep="\n",
        )


def _show_info(lake: Lake, args: argparse.Namespace) -> None:
    """Show the instruments per asset type and the period held."""
    _print_summary(lake.summary(args.source, args.bar_type, args.derived))


def _list_features(lake: Lake, args: argparse.Namespace) -> None:
    """List the stored features, and how many instruments and day bars a screen by each keeps."""
    _print_summary(lake.feature_catalog())


def _sync(lake: Lake, args: argparse.Namespace) -> None:
    """Make a second copy of the lake equal to it, transferring only what differs."""
    units = sync_lake(lake.spark, args.lake, args.to).units
    _print_summary(units.groupBy("source", "status").agg(F.count("*").alias("n_units")))


def _export(lake: Lake, args: argparse.Namespace) -> None:
    """Append the bars that a star schema lacks."""
    if args.source is not None:
        lake.require_source(args.source)
    bars = lake.bars(args.source, args.bar_type, args.start, derived=args.derived)
    n_skipped = export_bars(
        bars, lake.universe(), _create_warehouse(lake, args), args.source, args.bar_type
    )
    print(f"{n_skipped} bars were left out because they lack a price")


def _audit_export(lake: Lake, args: argparse.Namespace) -> None:
    """Count the bars that a star schema lacks, has with other values, or still has though the lake does not."""
    bars = lake.bars(args.source, args.bar_type, derived=args.derived)
    monthly_counts = audit_export(
        bars, lake.universe(), _create_warehouse(lake, args), args.source, args.bar_type
    )
    _print_summary(
        monthly_counts.groupBy("source", "bar_type").agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
        )
    )


def _migrate_legacy_lake(lake: Lake, args: argparse.Namespace) -> None:
    """Take over the menus, bars and features of an older, file-per-instrument lake."""
    legacy_files = Landing(lake.spark, args.landing, args.loose_files).table(
        "legacy_files"
    )
    n_failed_files = (
        migrate_lake(lake, legacy_files, args.old_lake)
        .select("path")
        .distinct()
        .count()
    )
    print(
        f"{n_failed_files} files were left out, wholly or in part; the lake's failed files say why"
    )


def _compact(lake: Lake, args: argparse.Namespace) -> None:
    """Unite the small files that inserts and logs pile up."""
    lake.compact()


def _list_unused_paths(lake: Lake, args: argparse.Namespace) -> None:
    """List the paths that replaced partitions and stopped runs have left behind."""
    for path in lake.unused_paths():
        print(path)


def _resolve_feed(args: argparse.Namespace) -> str | Feed:
    return WideQuoteFeed(args.source) if args.wide_quotes else args.source


def _create_landing(lake: Lake, args: argparse.Namespace) -> Landing:
    return Landing(lake.spark, args.landing, args.loose_files, args.unpacked_trades)


def _create_warehouse(lake: Lake, args: argparse.Namespace) -> Warehouse:
    return (JdbcWarehouse if args.to.startswith("jdbc:") else ParquetWarehouse)(
        lake.spark, args.to
    )


def _print_outcomes(outcomes: DataFrame) -> None:
    totals = [
        F.count("*").alias("n_entries"),
        F.sum("n_bars").alias("n_bars"),
        F.sum("n_dropped").alias("n_dropped"),
    ]
    _print_summary(outcomes.groupBy("source", "status").agg(*totals))


def _print_summary(summary: DataFrame) -> None:
    """Collect and print a summary table, which should have only a few rows per source."""
    print(
        summary.orderBy(*summary.columns).toArrow().to_pandas().to_string(index=False)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlake", description="Load and manage a lake of market-data bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument("--lake", required=True, help="the lake's folder")
        subparser.set_defaults(command=handler)
        return subparser

    landing_options, load_options, source_options, filter_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    landing_options.add_argument(
        "--landing", required=True, help="the folder of landed data"
    )
    landing_options.add_argument(
        "--loose-files",
        action="store_true",
        help="files lie there as delivered, not in tables",
    )
    load_options.add_argument(
        "--unpacked-trades",
        action="store_true",
        help="load exchanges from trade tables, not archives",
    )
    load_options.add_argument(
        "--start",
        type=date.fromisoformat,
        help="the first day (default: 3,650 days before the end)",
    )
    load_options.add_argument(
        "--end", type=date.fromisoformat, help="the last day (default: today)"
    )
    source_options.add_argument("--source", required=True)
    source_options.add_argument(
        "--wide-quotes",
        action="store_true",
        help="load downloads with columns for each ticker",
    )
    filter_options.add_argument(
        "--derived",
        action="store_true",
        help="take the bars that were derived from minute bars",
    )
    filter_options.add_argument("--source", help="default: all")
    filter_options.add_argument("--bar-type", choices=BAR_TYPES, help="default: all")

    add_command("add", _add, source_options, landing_options, load_options)
    update_parser = add_command(
        "update", _update, source_options, landing_options, load_options
    )
    update_parser.add_argument(
        "--symbols",
        type=lambda text: text.split(","),
        help="only these, separated by commas",
    )
    update_parser.add_argument(
        "--asset-type",
        help="the type under which the broker's new symbols are added (default: stock)",
    )
    add_command("refresh", _refresh, landing_options, load_options)
    markets_parser = add_command(
        "markets", _load_markets, landing_options, load_options
    )
    markets_parser.add_argument(
        "--markets", nargs="+", choices=list(MARKET_FOLDERS), default=[DEFAULT_MARKET]
    )
    backfill_parser = add_command(
        "backfill", _backfill, source_options, landing_options, load_options
    )
    backfill_parser.add_argument(
        "--days-per-step",
        type=int,
        default=30,
        help="the days that are published together",
    )
    add_command("derive", _derive)
    add_command("delete", _delete, source_options).add_argument(
        "--yes", action="store_true", help="confirm the deletion"
    )
    add_command("info", _show_info, filter_options)
    add_command("features", _list_features)
    add_command("sync", _sync).add_argument(
        "--to", required=True, help="the folder of the replica"
    )
    export_parser = add_command("export", _export, filter_options)
    export_parser.add_argument("--to", required=True, help="a folder or a JDBC URL")
    export_parser.add_argument(
        "--start", type=date.fromisoformat, help="the first day (default: all history)"
    )
    add_command("audit-export", _audit_export, filter_options).add_argument(
        "--to", required=True, help="a folder or a JDBC URL"
    )
    migrate_parser = add_command("migrate", _migrate_legacy_lake, landing_options)
    migrate_parser.add_argument(
        "--old-lake", required=True, help="its folder in the landing area"
    )
    add_command("compact", _compact)
    add_command("unused", _list_unused_paths)
    return parser
