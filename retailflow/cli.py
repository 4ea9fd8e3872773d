"""Run the jobs of a deployment, or any query on an export."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans import (
    archive,
    bronze,
    corrections,
    french_views,
    gold,
    medallion,
    silver,
)
from retailflow.plans.warehouse import Warehouse
from retailflow.queries.index import all_queries
from retailflow.settings import load_settings
from retailflow.streaming import layers, live

JOBS = {
    "run": medallion.run,
    "bronze": bronze.run,
    "silver": silver.run,
    "gold": gold.run,
    "status": medallion.status,
    "replay": medallion.replay,
    "rebuild": medallion.rebuild,
    "restore-archive": archive.restore,
    "recover-refused": bronze.recover_refused,
    "admit-recovered": bronze.admit_recovered,
    "screen-feeds": silver.screen_feeds,
    "repair-quarantine": corrections.repair_quarantined,
    "relabel": silver.relabel,
    "compact": medallion.compact,
    "french-views": french_views.create_views,
}
STREAMS = {
    "bronze": layers.start_bronze,
    "silver": layers.start_silver,
    "store-revenue": live.start_store_revenue,
    "load-monitor": live.start_load_monitor,
    "top-products": live.start_top_products,
    "revenue-windows": live.start_revenue_windows,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the command. Spark configuration is left to spark-submit."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("retailflow").setLevel(logging.INFO)
    options.command(options)


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--settings", required=True, help="a TOML, JSON or YAML file"
    )
    common_parser.add_argument(
        "--generation", help="use the separate set of tables with this label"
    )

    parser = argparse.ArgumentParser(prog="retailflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=_get_docstring_summary(job)
        )
        job_parser.set_defaults(command=_run_job, job=job)

    withdraw_parser = subparsers.add_parser(
        "withdraw",
        parents=[common_parser],
        help=_get_docstring_summary(corrections.withdraw_files),
    )
    withdraw_parser.add_argument("store_id")
    withdraw_parser.add_argument("file_names", nargs="+", metavar="file_name")
    withdraw_parser.set_defaults(command=_run_withdraw)

    serve_parser = subparsers.add_parser(
        "serve", parents=[common_parser], help=_get_docstring_summary(medallion.serve)
    )
    serve_parser.add_argument("label", help="the generation that a replay has built")
    serve_parser.set_defaults(
        command=lambda options: medallion.serve(
            _create_warehouse(options), options.label
        )
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[common_parser], help="Run a streaming job."
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running, with a batch every so often: "5 minutes"'
    )
    stream_parser.set_defaults(command=_run_stream)

    query_parser = subparsers.add_parser(
        "query", help="Run a report, or rehearse a job, on an export."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("export_folder")
    query_parser.add_argument(
        "--output", help="write all rows as Parquet to this new folder"
    )
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser("queries", help="List the queries.").set_defaults(
        command=_list_queries
    )
    return parser


def _run_job(options: argparse.Namespace) -> None:
    result = options.job(_create_warehouse(options))
    if isinstance(result, DataFrame):
        result.show(truncate=False)


def _run_withdraw(options: argparse.Namespace) -> None:
    warehouse = _create_warehouse(options)
    store_filter = (
        F.col("store_id") == warehouse.settings.store(options.store_id).store_id
    )
    corrections.withdraw_files(
        warehouse, store_filter & F.col("source_file").isin(options.file_names)
    )


def _run_stream(options: argparse.Namespace) -> None:
    STREAMS[options.name](_create_warehouse(options), options.every).awaitTermination()


def _run_query(options: argparse.Namespace) -> None:
    result_df = all_queries()[options.name](_get_spark_session(), options.export_folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:28} {_get_docstring_summary(query)}")


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    settings = load_settings(options.settings)
    if options.generation:
        settings = settings.generation(options.generation)
    return Warehouse(_get_spark_session(), settings)


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("retailflow")
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]
