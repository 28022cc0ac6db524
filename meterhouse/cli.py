"""Command-line interface: ``python -m meterhouse COMMAND``. Exits with status 1 if a load or a check fails."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from posixpath import basename

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import WarehouseError
from meterhouse.models import queries as model_queries
from meterhouse.plans import (
    audit,
    gold,
    loading,
    maintenance,
    setup,
    summary,
    undo,
    zone_history,
)
from meterhouse.plans import queries as plan_queries
from meterhouse.quality import queries as quality_queries
from meterhouse.reports import queries as report_queries
from meterhouse.schemas import (
    FACTS,
    LOAD_LOG,
    MINUTES,
    PAYMENT_TYPES,
    RATE_CODES,
    STAR_TABLES,
    SUMMARY,
    WAREHOUSE_TABLES,
)
from meterhouse.session import build_session
from meterhouse.sources.snapshot import Snapshot
from meterhouse.sources.trip_files import read_trip_files
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming import demand, monitoring
from meterhouse.streaming import queries as stream_queries
from meterhouse.streaming.facts import start_fact_load, start_file_load

# Tables that accumulate small files with every load or streaming micro-batch.
_APPEND_TABLES = (
    MINUTES,
    LOAD_LOG,
    *demand.DEDUP_STATE_TABLES.values(),
    monitoring.ACCEPTED_ARRIVALS,
    monitoring.REJECTED_ARRIVALS,
)
_OVERWRITE_TABLES = (
    summary.STAR_VIEW,
    zone_history.ZONE_EDITIONS,
    zone_history.ZONE_HISTORY,
    *demand.DEDUP_STATE_TABLES,
    monitoring.REJECT_RATES,
    monitoring.LOAD_DURATIONS,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries by name. Each takes a SparkSession and a directory of tables."""
    return {
        name: function
        for module in (
            plan_queries,
            quality_queries,
            report_queries,
            stream_queries,
            model_queries,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(args)
    except (WarehouseError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _setup(args: argparse.Namespace) -> None:
    """Create a warehouse and seed the payment type and rate code dimensions from CSV files of IDs and names."""
    warehouse = Warehouse(build_session(), args.warehouse)
    payment_types_df, rate_codes_df = (
        warehouse.spark.read.csv(
            path, schema=spec.schema, header=True, escape='"', mode="FAILFAST"
        )
        for path, spec in (
            (args.payment_types, PAYMENT_TYPES),
            (args.rate_codes, RATE_CODES),
        )
    )
    setup.initialize_warehouse(warehouse, payment_types_df, rate_codes_df, args.reset)


def _adopt(args: argparse.Namespace) -> None:
    """Create a warehouse from the star schema in a snapshot directory, without copying its data files."""
    snapshot = Snapshot(build_session(), args.snapshot)
    for spec in STAR_TABLES:
        print(f"{spec.name}: {snapshot.read(spec).count()} rows")
    Warehouse.copy_of(snapshot, STAR_TABLES, args.warehouse).create_tables()


def _load_zones(args: argparse.Namespace) -> None:
    """Overwrite the zone dimension from a zone file."""
    print(f"{setup.load_zones(_open_warehouse(args), args.file).count()} zones")


def _load_files(args: argparse.Namespace) -> None:
    """Load a zone file and trip files as one unaudited batch, and rebuild the summary."""
    loading.load_files(
        _open_warehouse(args), _index_paths_by_name(args.files), args.zones, args.year
    ).show(truncate=False)


def _load_month(args: argparse.Namespace) -> None:
    """Load one monthly trip file with an audit trail."""
    file_name = basename(args.file.rstrip("/"))
    _report_load_results(
        [
            loading.load_month(
                _open_warehouse(args), args.year, args.month, args.file, file_name
            )
        ]
    )


def _load_year(args: argparse.Namespace) -> None:
    """Load a directory's monthly trip files in order, continuing if a month fails."""
    _report_load_results(
        loading.load_year(_open_warehouse(args), args.folder, args.year, args.months)
    )


def _stream(args: argparse.Namespace) -> None:
    """Stream staged Parquet files or raw CSV files from an input directory, and keep the summary up to date."""
    start = start_file_load if args.csv else start_fact_load
    start(
        _open_warehouse(args),
        args.inbox,
        args.year,
        keep_summary=True,
        every=args.every,
    ).awaitTermination()


def _summarize(args: argparse.Namespace) -> None:
    """Merge the facts loaded since the last run into the summary, or rebuild it."""
    update_fn = summary.refresh_summary if args.rebuild else summary.update_summary
    warehouse = _open_warehouse(args)
    print(
        f"{update_fn(warehouse).count()} summary rows in {warehouse.table(SUMMARY).current_path()}"
    )


def _publish(args: argparse.Namespace) -> None:
    """Rebuild the dashboard tables, register them in a catalog database and print their paths."""
    for table_name, path in summary.publish_dashboard(
        _open_warehouse(args), args.database
    ).items():
        print(f"{args.database}.{table_name} {path}")


def _undo(args: argparse.Namespace) -> None:
    """Roll back one audited load, keeping trips that also appear in files loaded after it."""
    warehouse = _open_warehouse(args)
    later_trips_df = read_trip_files(
        warehouse.spark, _index_paths_by_name(args.files), skip_refused=True
    )
    undo.roll_back_load(warehouse, args.load_id, later_trips_df, args.year).groupBy(
        "undo_action"
    ).count().show()


def _zone_edition(args: argparse.Namespace) -> None:
    """Add an effective-dated zone file to the zone label history."""
    print(
        f"{zone_history.apply_zone_editions(_open_warehouse(args), {args.date: args.file}).count()} zone versions"
    )


def _correct(args: argparse.Namespace) -> None:
    """Upsert trips from corrected files, replacing the matching stored trips."""
    warehouse = _open_warehouse(args)
    maintenance.apply_corrections(warehouse, _clean_files(warehouse, args)).groupBy(
        "merge_action"
    ).count().show()


def _restate(args: argparse.Namespace) -> None:
    """Overwrite entire pickup months with the trips from reissued files."""
    warehouse = _open_warehouse(args)
    month_filter = f"month(pickup_datetime) IN ({', '.join(map(str, args.months))})"
    maintenance.restate_months(
        warehouse, _clean_files(warehouse, args).filter(month_filter)
    ).show()


def _check(args: argparse.Namespace) -> None:
    """Validate the keys and foreign keys of all stored facts."""
    warehouse = _open_warehouse(args)
    gold.validate_facts(warehouse, warehouse.read(FACTS))
    print("all facts are valid")


def _tidy(args: argparse.Namespace) -> None:
    """Close abandoned loads, compact small files, and list unused directories."""
    warehouse = _open_warehouse(args)
    audit.close_abandoned_loads(warehouse)
    for spec in _APPEND_TABLES:
        maintenance.compact_small_files(warehouse.table(spec))
    if args.facts:
        maintenance.compact_facts(warehouse)
    for spec in dict.fromkeys((*WAREHOUSE_TABLES, *_APPEND_TABLES, *_OVERWRITE_TABLES)):
        for unused_dir in warehouse.table(spec).unused_folders():
            print(unused_dir)


def _list(args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in get_named_queries().items():
        print(f"{name:30} {query.__doc__}")


def _query(args: argparse.Namespace) -> None:
    """Run a predefined query against a directory of tables."""
    result_df = get_named_queries()[args.name](build_session(), args.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(build_session(), args.warehouse)
    if not warehouse.exists():
        raise WarehouseError(
            f"there is no warehouse at {warehouse.root}; create one with setup or adopt"
        )
    return warehouse


def _index_paths_by_name(paths: Sequence[str]) -> dict[str, str]:
    paths_by_name = {basename(path.rstrip("/")): path for path in paths}
    if len(paths_by_name) < len(paths):
        raise WarehouseError("the trip files of one batch must have different names")
    return paths_by_name


def _clean_files(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return loading.write_silver(
        warehouse,
        read_trip_files(warehouse.spark, _index_paths_by_name(args.files)),
        args.year,
    )


def _report_load_results(results: Sequence[loading.LoadResult]) -> None:
    for result in results:
        print(
            f"load {result.load_id}: {result.status}, {result.error or f'{result.facts_added} facts added'}"
        )
    if failure_count := sum(bool(result.error) for result in results):
        raise WarehouseError(f"{failure_count} of {len(results)} loads failed")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterhouse", description="A warehouse for cab trips on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, warehouse: bool = True, year: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        if warehouse:
            sub.add_argument("warehouse", help="the warehouse's root folder")
        if year:
            sub.add_argument(
                "--year",
                type=int,
                required=True,
                help="only pickups in this year are loaded",
            )
        return sub

    sub = add_command("setup", _setup)
    sub.add_argument("--payment-types", required=True)
    sub.add_argument("--rate-codes", required=True)
    sub.add_argument(
        "--reset", action="store_true", help="start all nine tables over, empty"
    )

    add_command("adopt", _adopt).add_argument("snapshot")
    add_command("load-zones", _load_zones).add_argument("file")

    sub = add_command("load-files", _load_files, year=True)
    sub.add_argument("--zones", required=True, help="the zone file")
    sub.add_argument("files", nargs="+")

    sub = add_command("load-month", _load_month, year=True)
    sub.add_argument("--month", type=int, required=True)
    sub.add_argument("file")

    sub = add_command("load-year", _load_year, year=True)
    sub.add_argument("folder")
    sub.add_argument("--months", type=int, nargs="+", default=range(1, 13))

    sub = add_command("stream", _stream, year=True)
    sub.add_argument("inbox")
    sub.add_argument(
        "--csv", action="store_true", help="the inbox receives raw CSV files"
    )
    sub.add_argument(
        "--every",
        help="keep running and look for files this often, such as '5 minutes'",
    )

    add_command("summarize", _summarize).add_argument("--rebuild", action="store_true")
    add_command("publish", _publish).add_argument("--database", required=True)
    add_command("correct", _correct, year=True).add_argument("files", nargs="+")

    sub = add_command("restate", _restate, year=True)
    sub.add_argument("files", nargs="+")
    sub.add_argument(
        "--months",
        type=int,
        nargs="+",
        required=True,
        help="the months that the files hold in full",
    )

    sub = add_command("undo", _undo, year=True)
    sub.add_argument("--load-id", type=int, required=True)
    sub.add_argument(
        "--files",
        nargs="*",
        required=True,
        help="the trip files that were loaded after it, if any",
    )

    sub = add_command("zone-edition", _zone_edition)
    sub.add_argument("file")
    sub.add_argument(
        "--date",
        type=date.fromisoformat,
        required=True,
        help="the day on which it takes effect",
    )

    add_command("check", _check)
    add_command("tidy", _tidy).add_argument(
        "--facts", action="store_true", help="also rewrite the whole fact table"
    )
    add_command("list", _list, warehouse=False)

    sub = add_command("query", _query, warehouse=False)
    sub.add_argument("name", choices=get_named_queries(), metavar="NAME")
    sub.add_argument(
        "folder", help="a snapshot or, for a query that only reads, a warehouse root"
    )
    sub.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser
