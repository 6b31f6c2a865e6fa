"""Load, check and analyse the results of scenario runs."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gridloom.operators.options import ALIGNED, DEFAULT_OPTIONS, MULTISET, ReadOptions
from gridloom.plans.ingest import ingest_folder
from gridloom.queries.catalog import all_queries
from gridloom.schemas import REPLACE, SKIP
from gridloom.session import build_session
from gridloom.storage.connection import Connection
from gridloom.storage.database import Database
from gridloom.storage.store import Store, write_snapshot
from gridloom.storage.warehouse import Warehouse
from gridloom.streaming.folder import watch_folder

PASSWORD_ENV_VAR = "GRIDLOOM_DB_PASSWORD"


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridloom").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _ingest(args: argparse.Namespace) -> None:
    """Load a folder of result files, skipping or replacing the runs that are loaded already."""
    spark = build_session()
    replies = None
    if args.replace:
        answers = [(name, "r") for name in sorted(set(args.replace))]
        replies = spark.createDataFrame(answers, "file_name string, reply string")
    run = ingest_folder(
        args.folder,
        _create_store(spark, args),
        export_dir=args.export_dir,
        replies=replies,
        on_existing=args.on_existing,
        options=_build_read_options(args),
        portions=args.portions,
    )
    run.summary().show()
    run.scan.rejects().drop("file_id").show(truncate=False)


def _watch(args: argparse.Namespace) -> None:
    """Load each result file once, as it appears in a folder."""
    warehouse = Warehouse(build_session(), args.warehouse)
    watch_folder(
        args.folder,
        warehouse,
        args.newest_wins,
        options=_build_read_options(args),
        every=args.every,
    ).awaitTermination()


def _compact(args: argparse.Namespace) -> None:
    """Rewrite a warehouse in scenario order, and list the folders that it no longer needs."""
    warehouse = Warehouse(build_session(), args.warehouse)
    warehouse.compact()
    print(*warehouse.unused_folders(), sep="\n")


def _snapshot(args: argparse.Namespace) -> None:
    """Write the current dimension and facts as plain Parquet tables, for queries and other tools."""
    write_snapshot(_create_store(build_session(), args), args.data_dir)


def _run(args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    result = all_queries()[args.query](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _list(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {query.__doc__.splitlines()[0]}")


def _create_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    if args.jdbc_url is None:
        return Warehouse(spark, args.warehouse)
    connection = Connection(args.jdbc_url, args.user, os.environ.get(PASSWORD_ENV_VAR))
    return Database(spark, connection, side_path=args.warehouse)


def _build_read_options(args: argparse.Namespace) -> ReadOptions:
    return ReadOptions(
        sep=args.sep,
        start_date=args.start_date,
        remove_duplicates=not args.keep_duplicates,
        remove_zeros=not args.keep_constants,
        match=args.match,
        multi_line=args.multi_line,
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse, database, reading = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the Parquet warehouse"
    )
    database.add_argument("--jdbc-url", help="keep the facts in this database instead")
    database.add_argument(
        "--user", help=f"the database user; the password is ${PASSWORD_ENV_VAR}"
    )
    reading.add_argument("folder", help="the folder that holds the CSV files")
    reading.add_argument(
        "--sep", default=DEFAULT_OPTIONS.sep, help="the field separator"
    )
    reading.add_argument(
        "--start-date", default=DEFAULT_OPTIONS.start_date, help="when Time is 0"
    )
    reading.add_argument(
        "--keep-duplicates", action="store_true", help="keep duplicate series"
    )
    reading.add_argument(
        "--keep-constants", action="store_true", help="keep all-0 and all-1 series"
    )
    reading.add_argument(
        "--match", choices=(MULTISET, ALIGNED), default=DEFAULT_OPTIONS.match
    )
    reading.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in quoted cells"
    )

    parser = argparse.ArgumentParser(prog="gridloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[..., None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), parents=parents, help=action.__doc__
        )
        added.set_defaults(command=action)
        return added

    ingest = command(_ingest, reading, warehouse, database)
    ingest.add_argument("--export-dir", help="also export this run's rows as CSV")
    ingest.add_argument("--on-existing", choices=(SKIP, REPLACE), default=SKIP)
    ingest.add_argument(
        "--replace", action="append", metavar="FILE", help="reload this file's run"
    )
    ingest.add_argument(
        "--portions", type=int, default=1, help="commit in this many steps"
    )

    watch = command(_watch, reading, warehouse)
    watch.add_argument(
        "--newest-wins", action="store_true", help="keep only each run's newest file"
    )
    watch.add_argument(
        "--every", help="an interval such as '1 minute'; by default catch up and stop"
    )

    command(_compact, warehouse)
    command(_snapshot, warehouse, database).add_argument(
        "data_dir", help="the folder to write"
    )

    run = command(_run)
    run.add_argument("query", choices=all_queries(), metavar="query")
    run.add_argument("data_dir", help="the folder of Parquet tables")
    run.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )

    command(_list)
    return parser
