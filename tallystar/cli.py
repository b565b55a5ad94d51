"""Load a time-tracking warehouse from a project tracker, and report on it."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.hooks import purge_vanished
from tallystar.plans.adoption import adopt_warehouse
from tallystar.plans.database import adopt_database, publish_warehouse, refresh_database
from tallystar.plans.refresh import (
    HOURS_VIEW,
    open_hours_view,
    publish_in_catalog,
    refresh_warehouse,
)
from tallystar.plans.warehouse import WAREHOUSE_TABLES
from tallystar.queries.catalog import all_queries
from tallystar.session import build_session
from tallystar.sources.export import TrackerExport
from tallystar.sources.jdbc import Database
from tallystar.sources.store import TableStore

_EXPORT_HELP = "folder with the tracker's six tables as <table>.parquet"
_WAREHOUSE_HELP = "folder of the warehouse"
_DATABASE_HELP = (
    'JSON file with "url", and optionally "properties", "connections" and "batch_size"'
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Spark configuration, such as the master, comes from spark-submit."""
    args = _build_parser().parse_args(argv)
    if args.run is _list_queries:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Upsert a Parquet export into a Parquet warehouse, which is created on first use."""
    source = TrackerExport.from_parquet(spark, args.source)
    store = refresh_warehouse(
        source, args.target, args.load_time, after_load=args.purge
    )
    if args.catalog_view:
        publish_in_catalog(store, args.catalog_view)


def _run_refresh_database(spark: SparkSession, args: Namespace) -> None:
    """Upsert a tracker's database into a warehouse database, and replace its view."""
    refresh_database(
        _load_database(spark, args.source),
        _load_database(spark, args.target),
        args.load_time,
        source_tables=dict(args.table),
        after_load=args.purge,
        view_name=args.view,
    )


def _run_migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a legacy loader's database tables, in place or to a Parquet warehouse."""
    legacy_db = _load_database(spark, args.old)
    source = TrackerExport.from_parquet(spark, args.source)
    if args.target:
        tables = {
            spec.table: legacy_db.scan_table(spec.table, ["id"])
            for spec in WAREHOUSE_TABLES
        }
        adopt_warehouse(tables, source, args.target, datetime.now())
    else:
        adopt_database(source, legacy_db, datetime.now())


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    """Copy a Parquet warehouse's three tables and its view to a database."""
    publish_warehouse(
        TableStore(spark, args.source), _load_database(spark, args.target), args.view
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on a Parquet warehouse's tables and its view v_hours."""
    store = TableStore(spark, args.target)
    for name in store:
        store.read(name).createOrReplaceTempView(name)
    open_hours_view(spark, args.target)
    _write_or_show(spark.sql(args.statement), args.output)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of exports."""
    _write_or_show(all_queries()[args.name](spark, args.folder), args.output)


def _list_queries() -> None:
    """List the named queries."""
    print(
        "\n".join(f"{name}: {query.__doc__}" for name, query in all_queries().items())
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallystar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    load_options = ArgumentParser(add_help=False)
    load_options.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    load_options.add_argument(
        "--purge",
        action="store_const",
        const=purge_vanished,
        help="delete what left the source",
    )
    view_options = ArgumentParser(add_help=False)
    view_options.add_argument("--view", default=HOURS_VIEW, help="default: %(default)s")
    output_options = ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="new folder for the result; default: show its start"
    )

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", _run_refresh, load_options)
    refresh_parser.add_argument("source", help=_EXPORT_HELP)
    refresh_parser.add_argument("target", help=_WAREHOUSE_HELP)
    refresh_parser.add_argument(
        "--catalog-view", help="name for the hours view in Spark's catalog"
    )

    refresh_db_parser = add_command(
        "refresh-database", _run_refresh_database, load_options, view_options
    )
    refresh_db_parser.add_argument("source", help=_DATABASE_HELP)
    refresh_db_parser.add_argument("target", help=_DATABASE_HELP)
    refresh_db_parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="the source's name for a tracker table, as in: --table tracker_users users",
    )

    adopt_parser = add_command("adopt", _run_migrate)
    adopt_parser.add_argument("old", help=_DATABASE_HELP)
    adopt_parser.add_argument("source", help=f"{_EXPORT_HELP}, as last loaded")
    adopt_parser.add_argument(
        "target", nargs="?", help=f"{_WAREHOUSE_HELP}; default: in place"
    )

    publish_parser = add_command("publish", _run_publish, view_options)
    publish_parser.add_argument("source", help=_WAREHOUSE_HELP)
    publish_parser.add_argument("target", help=_DATABASE_HELP)

    sql_parser = add_command("sql", _sql, output_options)
    sql_parser.add_argument("target", help=_WAREHOUSE_HELP)
    sql_parser.add_argument("statement")

    query_parser = add_command("query", _run_query, output_options)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "folder", help=f"{_EXPORT_HELP}, and last month's as <table>_prev.parquet"
    )

    add_command("queries", _list_queries)
    return parser


def _load_database(spark: SparkSession, config_path: str) -> Database:
    return Database(spark, **json.loads(Path(config_path).read_text()))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
