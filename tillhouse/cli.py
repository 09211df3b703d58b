"""Build, maintain and query a lake of retail order lines."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.catalog import all_queries, all_reports
from tillhouse.functions.dates import DOTTED, ISO, US
from tillhouse.operators.cleaning import CleaningPolicy
from tillhouse.plans import incremental
from tillhouse.plans.bronze import read_export_lines
from tillhouse.plans.dashboard import publish_dashboard
from tillhouse.plans.feeds import REPORT_YEARS
from tillhouse.plans.gold import build_gold
from tillhouse.plans.refresh import inventory, run_medallion
from tillhouse.plans.retention import anonymise_inactive
from tillhouse.plans.silver import UnreadableShipDateError, store_quarantine
from tillhouse.plans.star import StarSchema
from tillhouse.plans.upkeep import update_lake
from tillhouse.quality.profiles import audit_files
from tillhouse.quality.reconciliation import reconcile
from tillhouse.quality.rejects import validate_deliveries
from tillhouse.quality.repairs import recover_quarantine
from tillhouse.schema import MONTH_KEY, MissingColumnsError
from tillhouse.session import build_session
from tillhouse.sources.exports import read_text_lines
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import TARGET_FILE_BYTES, LayoutError, Table
from tillhouse.streaming import corrections, ingest, totals
from tillhouse.streaming.inbox import CORRECTIONS, DELIVERIES
from tillhouse.streaming.running import await_streams

_MAX_REJECTIONS_SHOWN = 20

_DATE_STYLES = {style.name: style for style in (ISO, US, DOTTED)}
_STREAMS = {
    "silver": (DELIVERIES, ingest.ingest_silver),
    "rejects": (DELIVERIES, ingest.monitor_rejects),
    "daily-sales": (DELIVERIES, totals.keep_daily_sales),
    "best-sellers": (DELIVERIES, totals.keep_best_sellers),
    "kpis": (DELIVERIES, totals.keep_kpis),
    "corrections": (CORRECTIONS, corrections.keep_corrected_orders),
}


def _lake(options: Namespace) -> Lake:
    return Lake(build_session(), options.base)


def _build_cleaning_policy(options: Namespace) -> CleaningPolicy:
    styles = tuple(_DATE_STYLES[name] for name in options.date_styles)
    return CleaningPolicy(date_styles=styles, strict_ship_date=options.strict_ship_date)


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _run(options: Namespace) -> None:
    """rebuild silver, gold and the dashboard data from BASE/bronze"""
    stored = run_medallion(
        build_session(),
        options.base,
        policy=_build_cleaning_policy(options),
        years=options.years,
        infer_types=options.infer_types,
        by_month=options.by_month,
        version=options.version,
    )
    stored.orderBy("table_name").show(truncate=False)


def _publish(options: Namespace) -> None:
    """rebuild gold and the dashboard data from the stored silver"""
    lake = _lake(options)
    build_gold(lake)
    publish_dashboard(lake, options.years)
    inventory(lake).orderBy("table_name").show(truncate=False)


def _append(options: Namespace) -> None:
    """add the delivered lines that silver does not hold yet"""
    lake = _lake(options)
    deliveries = Table(lake.spark, options.deliveries).read()
    if options.screen:
        deliveries, verdicts = validate_deliveries(deliveries)
        refused = verdicts.where("NOT accepted").drop("accepted")
        report = lake.table("reports", "refused_deliveries").overwrite(refused)
        for row in refused.orderBy("delivery_id").take(_MAX_REJECTIONS_SHOWN):
            print(
                f"Refused delivery {row.delivery_id}: ship date {row.first_bad_value!r}"
            )
        print(f"All refused deliveries are listed in {report.path}")
    silver = lake.silver(partition_by=MONTH_KEY)
    incremental.append_deliveries(
        deliveries, silver, options.load_run, _build_cleaning_policy(options)
    )


def _correct(options: Namespace) -> None:
    """replace, insert or delete the orders in silver that were restated"""
    lake = _lake(options)
    restated = Table(lake.spark, options.corrections).read()
    incremental.apply_corrections(
        restated, lake.silver(partition_by=MONTH_KEY), _build_cleaning_policy(options)
    )


def _update(options: Namespace) -> None:
    """apply deliveries and corrections, and update gold from the months that changed"""
    lake = _lake(options)
    paths = (options.deliveries, options.corrections)
    offered = (path and Table(lake.spark, path).read() for path in paths)
    settings = {
        "load_run": options.load_run,
        "policy": _build_cleaning_policy(options),
        "years": options.years,
    }
    for folder in update_lake(lake, *offered, **settings):
        print(f"Totalled {folder}")


def _star(options: Namespace) -> None:
    """publish silver as a star schema, and from then on add deliveries to that"""
    lake = _lake(options)
    star = StarSchema(lake)
    star.load_history(lake.silver().read())
    if options.deliveries:
        star.load_deliveries(
            Table(lake.spark, options.deliveries).read(), options.load_run
        )


def _backfill(options: Namespace) -> None:
    """reload some months of silver from BASE/bronze"""
    lake = _lake(options)
    bronze = read_export_lines(lake.spark, lake.bronze_folder, options.infer_types)
    silver = lake.silver(partition_by=MONTH_KEY)
    incremental.backfill_months(
        bronze, silver, options.first, options.last, _build_cleaning_policy(options)
    )


def _anonymise(options: Namespace) -> None:
    """remove from silver the personal data of customers who stopped buying"""
    anonymise_inactive(
        _lake(options).silver(partition_by=MONTH_KEY), options.inactive_since
    )


def _quarantine(options: Namespace) -> None:
    """store the rejected rows of BASE/bronze, and those that a repair wins back"""
    lake = _lake(options)
    store_quarantine(
        read_export_lines(lake.spark, lake.bronze_folder),
        lake,
        _build_cleaning_policy(options),
    )
    _output_result(recover_quarantine(lake, _build_cleaning_policy(options)), options)


def _compact(options: Namespace) -> None:
    """merge the small files that appends and corrections left in silver"""
    silver = _lake(options).silver(partition_by=MONTH_KEY)
    for folder in sorted(silver.compact(options.target_bytes)):
        print(f"Compacted {folder}")


def _reconcile(options: Namespace) -> None:
    """account for every row of BASE/bronze as rejected or stored, by month"""
    lake = _lake(options)
    bronze = read_export_lines(lake.spark, lake.bronze_folder, options.infer_types)
    _output_result(
        reconcile(bronze, lake, _build_cleaning_policy(options)).orderBy(*MONTH_KEY),
        options,
    )


def _audit(options: Namespace) -> None:
    """check a folder of CSV exports without loading it"""
    _output_result(
        audit_files(read_text_lines(build_session(), options.folder)), options
    )


def _stream(options: Namespace) -> None:
    """process the files that arrive in BASE/inbox"""
    inbox, job = _STREAMS[options.job]
    lake = Lake(
        build_session(), options.base, options.state_partitions, options.spread_copies
    )
    await_streams(job(inbox.read(lake), lake, options.every))


def _report(options: Namespace) -> None:
    """run a report or model on the stored silver"""
    report = all_reports()[options.name]
    takes_a_day = "as_of" in inspect.signature(report).parameters
    if options.as_of and not takes_a_day:
        raise SystemExit(
            f"tillhouse: {options.name} covers all of silver and takes no --as-of"
        )
    parameters = {"as_of": options.as_of or date.today()} if takes_a_day else {}
    _output_result(report(_lake(options).silver().read(), **parameters), options)


def _query(options: Namespace) -> None:
    """run a ready-made query on a folder of input tables"""
    _output_result(
        all_queries()[options.name](build_session(), options.data_dir), options
    )


def _list(options: Namespace) -> None:
    """list the ready-made queries, or the reports"""
    for name, job in (all_reports() if options.reports else all_queries()).items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def day(text: str) -> date:
    """A day written as ``2025-10-31``."""
    return date.fromisoformat(text)


def month(text: str) -> date:
    """The first day of a month written as ``2025-10``."""
    return date.fromisoformat(f"{text}-01")


def _make_parent_parser(name: str, **details) -> ArgumentParser:
    holder = ArgumentParser(add_help=False)
    holder.add_argument(name, **details)
    return holder


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Namespace], None], *arguments: ArgumentParser
    ) -> None:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=arguments
        )
        added.set_defaults(action=action)

    def switch(name: str, purpose: str) -> ArgumentParser:
        return _make_parent_parser(name, action="store_true", help=purpose)

    base = _make_parent_parser("base", help="the lake's base folder")
    years = _make_parent_parser(
        "--years", nargs="+", type=int, default=REPORT_YEARS, help="report years"
    )
    inferring = switch("--infer-types", "infer column types before cleaning")
    cleaning = (
        _make_parent_parser(
            "--date-styles", nargs="+", choices=_DATE_STYLES, default=[ISO.name]
        ),
        switch("--strict-ship-date", "fail on an unreadable ship date"),
    )
    result = (
        _make_parent_parser(
            "--output", help="write the whole result as Parquet to this new folder"
        ),
        _make_parent_parser(
            "--rows", type=int, default=20, help="how many rows to print otherwise"
        ),
    )
    by_month = switch(
        "--by-month", "store silver by month, for append, correct and backfill"
    )
    version = _make_parent_parser(
        "--version", help="name this version of the data, to make a rerun resume"
    )
    load_run = _make_parent_parser(
        "--load-run", type=int, required=True, help="marks the lines added"
    )
    months = [
        _make_parent_parser(end, type=month, help="a month as 2025-10")
        for end in ("first", "last")
    ]
    deliveries = _make_parent_parser("deliveries", help="a Parquet table")
    screening = switch(
        "--screen", "leave out each delivery that has an unreadable ship date"
    )
    as_of = _make_parent_parser(
        "--as-of", type=day, help="the day to look back from; today by default"
    )
    offered = [
        _make_parent_parser(flag, help="Parquet rows")
        for flag in ("--deliveries", "--corrections")
    ]
    target = _make_parent_parser(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="of each file"
    )
    state = _make_parent_parser(
        "--state-partitions", type=int, help="fixed at the stream's first start"
    )
    spread = _make_parent_parser(
        "--spread-copies", action="store_true", help="for lines sent very often"
    )

    command(_run, base, *cleaning, inferring, years, by_month, version)
    command(_publish, base, years)
    command(_append, base, deliveries, load_run, screening, *cleaning)
    command(
        _correct,
        base,
        _make_parent_parser("corrections", help="a Parquet table"),
        *cleaning,
    )
    command(_update, base, *offered, load_run, *cleaning, years)
    command(_star, base, offered[0], load_run)
    command(_backfill, base, *months, *cleaning, inferring)
    command(
        _anonymise,
        base,
        _make_parent_parser("inactive_since", type=day, help="a day as 2023-01-01"),
    )
    command(_compact, base, target)
    command(_quarantine, base, *cleaning, *result)
    command(_reconcile, base, *cleaning, inferring, *result)
    command(_audit, _make_parent_parser("folder"), *result)
    every = _make_parent_parser(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command(
        _stream,
        _make_parent_parser("job", choices=_STREAMS),
        base,
        every,
        state,
        spread,
    )
    command(
        _report,
        _make_parent_parser("name", choices=all_reports(), metavar="name"),
        base,
        as_of,
        *result,
    )
    query = _make_parent_parser("name", choices=all_queries(), metavar="name")
    command(_query, query, _make_parent_parser("data_dir"), *result)
    command(_list, switch("--reports", "list the reports"))
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command. Missing or unfit input ends the process with a message and status 1."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.action(options)
    except (
        FileNotFoundError,
        LayoutError,
        MissingColumnsError,
        UnreadableShipDateError,
    ) as error:
        raise SystemExit(f"tillhouse: {error}") from error
