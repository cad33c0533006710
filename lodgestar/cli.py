"""The command line: ``python -m lodgestar <command>``, also under ``spark-submit``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from lodgestar.documents.ingest import ingest_receipts
from lodgestar.documents.mirror import mirror_tables, verify_mirror
from lodgestar.functions.dates import DateRange
from lodgestar.governance.load_state import upsert_load_state, read_logged_load_state
from lodgestar.governance.reports import build_rule_scorecard, build_run_evidence
from lodgestar.plans import dashboards, open_dataset, refresh
from lodgestar.quality.privacy import PrivacyError
from lodgestar.quality.profile import describe_columns, describe_tables
from lodgestar.quality.warehouse_rules import validate_warehouse
from lodgestar.reports.stored import (
    STORED_REPORTS,
    UnknownReportError,
    run_stored_report,
)
from lodgestar.session import build_session
from lodgestar.sources.schemas import HOTEL_TABLES
from lodgestar.sources.store import ConcurrentWriteError, MissingTableError, TableStore
from lodgestar.sources.systems import FILE_FORMATS, Sources
from lodgestar.streaming import daily, facts
from lodgestar.streaming.feeds import Feed
from lodgestar.warehouse import compaction
from lodgestar.warehouse.audit import latest_run_outcome, revenue_by_load
from lodgestar.warehouse.reconcile import reconcile_facts
from lodgestar.warehouse.schemas import STAR_TABLE_SCHEMAS
from lodgestar.warehouse.summary import merge_batch, read_monthly_summary
from lodgestar.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "customers",
    "documents",
    "governance",
    "models",
    "plans",
    "quality",
    "reports",
    "warehouse",
)
MAX_DISPLAY_ROWS = 100

# Each stream's starter, and the source tables whose landing folders it follows.
STREAMS = {
    "revenue": (facts.start_revenue_load, ["transaction_line"]),
    "gift-sales": (facts.start_gift_sales_load, ["gift_transactions"]),
    "movements": (daily.start_daily_movements, ["hotel_event"]),
    "takings": (daily.start_daily_takings, ["transact", "gift_transactions"]),
}
FOLDER_HELP = {
    "sources": "folder with one file or folder per source table",
    "warehouse": "folder of the warehouse, created on first use",
    "output": "folder in which the results are stored",
    "export": "file or folder of JSON Lines receipts",
    "delivery": "file or folder of bill lines that the summary doesn't hold yet",
    "landing": "folder with one subfolder per source table, into which files arrive",
}


class CommandError(RuntimeError):
    """A command was used wrongly, or found a problem that should fail the job."""


HANDLED_ERRORS = (
    CommandError,
    ConcurrentWriteError,
    MissingTableError,
    PrivacyError,
    UnknownReportError,
    compaction.CompactionError,
    open_dataset.BrokenDatasetError,
    refresh.LoadRefusedError,
)


def load(spark: SparkSession, args: Namespace) -> None:
    """Bring the warehouse up to date, or rebuild it, as one logged and validated run."""
    options = refresh.RunOptions(
        args.full, args.watermarks_only, args.in_order, not args.no_validation
    )
    refresh.refresh_warehouse(
        Warehouse(spark, args.warehouse), _build_sources(spark, args), options
    )
    status(spark, args)


def rebuild_hotel_stars(spark: SparkSession, args: Namespace) -> None:
    """Replace the revenue and check-in facts and their dimensions."""
    refresh.rebuild_hotel_stars(
        Warehouse(spark, args.warehouse), _build_sources(spark, args)
    )
    status(spark, args)


def rebuild_gift_star(spark: SparkSession, args: Namespace) -> None:
    """Replace the gift sales fact, its shops and its products. Hotels must be loaded already."""
    refresh.rebuild_gift_star(
        Warehouse(spark, args.warehouse), _build_sources(spark, args)
    )
    status(spark, args)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Run the four data-quality rules on the stored warehouse and log their results."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.log.run("validation") as run:
        validate_warehouse(warehouse, _build_sources(spark, args), run)


def status(spark: SparkSession, args: Namespace) -> None:
    """Show the warehouse's row counts, load state and latest runs."""
    warehouse = Warehouse(spark, args.warehouse)
    _show(warehouse.status(STAR_TABLE_SCHEMAS))
    _show(warehouse.load_states().orderBy("target_table"))
    _show(warehouse.log.runs().drop("notes").orderBy("run_id", ascending=False))


def audit(spark: SparkSession, args: Namespace) -> None:
    """Show the evidence in the warehouse's own log, and the days on which revenue arrived late."""
    warehouse = Warehouse(spark, args.warehouse)
    _show(latest_run_outcome(warehouse))
    _show(build_rule_scorecard(warehouse.log.entries()))
    _show(build_run_evidence(warehouse.log.entries()))
    _show(revenue_by_load(warehouse).filter("late_lines > 0").orderBy("date_key"))


def merge_summary(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet delivery of new bill lines into the monthly revenue summary, once per path."""
    lines = spark.read.schema(HOTEL_TABLES["transaction_line"]).parquet(args.delivery)
    store = TableStore(spark, args.output)
    merge_batch(
        store, _build_sources(spark, args), lines, delivery=args.delivery.rstrip("/")
    )
    _show(read_monthly_summary(store).groupBy("last_action").count())


def apply_load_log(spark: SparkSession, args: Namespace) -> None:
    """Upsert the loads in the sources' etl_log into a table with one row per source and target."""
    store = TableStore(spark, args.output)
    upsert_load_state(store, _build_sources(spark, args)["etl_log"])
    _show(read_logged_load_state(store))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files that frequent loads have left in the warehouse's tables."""
    warehouse = Warehouse(spark, args.warehouse)
    replaced = compaction.compact_warehouse(warehouse, args.file_mb * 2**20)
    _show(compaction.storage_summary(warehouse, STAR_TABLE_SCHEMAS))
    logger.info(
        "%d folders are no longer used; list-obsolete names them", len(replaced)
    )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare the stored facts with the sources, and show the days with lost or doubled rows."""
    days = reconcile_facts(
        Warehouse(spark, args.warehouse), _build_sources(spark, args), args.repair
    )
    _show(
        days.filter("missing_rows + surplus_rows > 0").orderBy(
            "target_table", "date_key"
        )
    )


def list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the data folders and manifests that are no longer used, for a retention job to delete."""
    store = TableStore(spark, args.folder)
    for path in (*store.obsolete_paths(), *store.obsolete_manifests()):
        print(path)


def mirror(spark: SparkSession, args: Namespace) -> None:
    """Copy the relational tables into document collections, and fail if the counts differ."""
    store = TableStore(spark, args.output)
    tables = _build_sources(spark, args).tables(HOTEL_TABLES)
    mirror_tables(store, tables, args.clean)
    counts = verify_mirror(store, tables)
    _show(counts)
    if not counts.first().all_match:
        raise CommandError(
            "some collections don't hold as many documents as their table has rows"
        )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Read an export of till receipts into a staging table, setting unreadable lines aside."""
    ingest_receipts(TableStore(spark, args.output), args.export)


def explore(spark: SparkSession, args: Namespace) -> None:
    """Show each source table's size, time span, columns and types."""
    tables = _build_sources(spark, args).tables()
    _show(describe_tables(tables))
    _show(describe_columns(tables))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Store the dashboard's panels and cards for a choice of filters."""
    output = TableStore(spark, args.output)
    dashboards.refresh_dashboard(
        Warehouse(spark, args.warehouse), output, **_get_filters(args)
    )
    _show(dashboards.panel_totals(output))


def bi_report(spark: SparkSession, args: Namespace) -> None:
    """Store the BI report's yearly measures and unfiltered panels."""
    output = TableStore(spark, args.output)
    dashboards.refresh_bi_report(Warehouse(spark, args.warehouse), output)
    _show(output.read(dashboards.YEARLY_MEASURES).orderBy("period"))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish gift shop sales as a folder for outsiders and print its path, unless a privacy check fails."""
    print(
        open_dataset.publish_gift_sales(
            Warehouse(spark, args.warehouse), args.output, args.scan_values
        ).path
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Follow landing folders and keep a fact or a daily table of the warehouse current."""
    start, tables = STREAMS[args.name]
    feeds = [Feed(f"{args.landing}/{table}", args.format) for table in tables]
    start(
        Warehouse(spark, args.warehouse),
        _build_sources(spark, args),
        *feeds,
        args.interval,
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one report, check or model on Parquet sources or a warehouse, and show or store its result."""
    function = discover_queries()[args.name]
    options = _get_filters(args) | (
        {"payment_methods": args.payment_method} if args.payment_method else {}
    )
    unknown = sorted(options.keys() - inspect.signature(function).parameters.keys())
    if unknown:
        raise CommandError(f"{args.name} takes no {', '.join(unknown)}")
    if args.warehouse:
        result = run_stored_report(
            Warehouse(spark, args.warehouse), args.name, **options
        )
    else:
        result = function(spark, args.sources, **options)
    _show(
        TableStore(spark, args.output).save(args.name, result)
        if args.output
        else result
    )


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of all ``queries`` modules, by name."""
    modules = [
        import_module(f"lodgestar.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lodgestar", description="Hotel chain warehouse and analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable[[SparkSession, Namespace], None], *folders: str
    ) -> ArgumentParser:
        summary = handler.__doc__
        options = commands.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        options.set_defaults(handler=handler)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, help=FOLDER_HELP[folder])
        if "sources" in folders:
            options.add_argument(
                "--format",
                choices=FILE_FORMATS,
                default="parquet",
                help="of the sources",
            )
        return options

    options = command(load, "sources", "warehouse")
    options.add_argument(
        "--full", action="store_true", help="rebuild everything, keys restarting at 1"
    )
    options.add_argument(
        "--watermarks-only", action="store_true", help="leave late rows to a later run"
    )
    options.add_argument(
        "--in-order", action="store_true", help="load one fact at a time"
    )
    options.add_argument(
        "--no-validation", action="store_true", help="skip the data-quality rules"
    )
    command(rebuild_hotel_stars, "sources", "warehouse")
    command(rebuild_gift_star, "sources", "warehouse")
    command(validate, "sources", "warehouse")
    command(status, "warehouse")
    command(audit, "warehouse")
    command(merge_summary, "sources", "delivery", "output")
    command(apply_load_log, "sources", "output")
    options = command(compact, "warehouse")
    options.add_argument(
        "--file-mb",
        type=int,
        default=compaction.TARGET_FILE_BYTES >> 20,
        help="to aim at",
    )
    options = command(reconcile, "sources", "warehouse")
    options.add_argument(
        "--repair",
        action="store_true",
        help="add missing rows and remove surplus copies",
    )
    command(list_obsolete).add_argument(
        "folder", help="a warehouse or an output folder"
    )

    options = command(mirror, "sources", "output")
    options.add_argument(
        "--clean",
        action="store_true",
        help="replace the collections instead of appending",
    )
    command(ingest, "export", "output")
    command(explore, "sources")

    _add_filter_arguments(command(dashboard, "warehouse", "output"))
    command(bi_report, "warehouse", "output")
    options = command(publish, "warehouse", "output")
    options.add_argument(
        "--scan-values", action="store_true", help="check text values as well as names"
    )

    options = command(stream, "sources", "warehouse", "landing")
    options.add_argument("name", choices=STREAMS)
    options.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )

    options = command(query)
    origin = options.add_mutually_exclusive_group(required=True)
    origin.add_argument("--sources", help=FOLDER_HELP["sources"])
    origin.add_argument(
        "--warehouse", help="a loaded warehouse, for the reports marked * below"
    )
    options.epilog, options.formatter_class = (
        _format_query_list(),
        RawDescriptionHelpFormatter,
    )
    options.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see the list below",
    )
    options.add_argument("--output", help=FOLDER_HELP["output"])
    options.add_argument("--payment-method", action="append", help="may be repeated")
    _add_filter_arguments(options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it refuses to go on or finds a mismatch."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "period", None) and args.period[0] > args.period[1]:
        parser.error("the period must not end before it starts")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lodgestar").setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), args)
    except HANDLED_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0


def _format_query_list() -> str:
    lines = [
        f"{'*' if name in STORED_REPORTS else ' '} {name:32}{function.__doc__.splitlines()[0]}"
        for name, function in sorted(discover_queries().items())
    ]
    return "\n".join(["queries:", *lines])


def _add_filter_arguments(options: ArgumentParser) -> None:
    options.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="days as yyyy-mm-dd",
    )
    options.add_argument(
        "--hotel", action="append", help="a hotel name; may be repeated; all by default"
    )
    options.add_argument(
        "--top", type=int, choices=dashboards.TOP_N_CHOICES, metavar="N", help="5 to 30"
    )


def _get_filters(args: Namespace) -> dict[str, object]:
    """The filters that were given, so that each job keeps its own defaults for the others."""
    given = {
        "period": args.period and DateRange(*args.period),
        "hotel_names": args.hotel,
        "top_n": args.top,
    }
    return {name: value for name, value in given.items() if value is not None}


def _build_sources(spark: SparkSession, args: Namespace) -> Sources:
    return Sources(spark, args.sources, args.format)


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=False)
