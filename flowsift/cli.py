"""Train a year's models, deploy an exported bundle, score flows with one, or run a query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flowsift.catalog import YEARS
from flowsift.config import Settings
from flowsift.errors import FlowsiftError
from flowsift.jobs.alerts import save_verdicts
from flowsift.jobs.deployment import deploy
from flowsift.jobs.export import load_bundle
from flowsift.jobs.stages import STAGES, TrainingRun
from flowsift.jobs.workspace import Workspace
from flowsift.plans.index import all_queries
from flowsift.runtime import files
from flowsift.runtime.frames import repartition_if_small, write_and_reload
from flowsift.runtime.reporting import log
from flowsift.runtime.session import build_session
from flowsift.sources.capture_folders import read_capture_folder
from flowsift.sources.captures import Captures
from flowsift.sources.tables import read_table
from flowsift.streaming.feeds import read_parquet_stream
from flowsift.streaming.ingest import start_scoring


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        options.command(spark, options)
    except FlowsiftError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowsift", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    train_parser = subparsers.add_parser(
        "train", help="take a year's captures through the training stages"
    )
    train_parser.set_defaults(command=_train)
    train_parser.add_argument("--year", type=int, choices=YEARS, required=True)
    train_parser.add_argument(
        "--out-dir", required=True, help="workspace; each year gets a subfolder"
    )
    source_group = train_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--raw-dir", help="folder with one subfolder of CSV captures per year"
    )
    source_group.add_argument(
        "--data-dir", help="folder with the capture tables, instead of CSV files"
    )
    train_parser.add_argument(
        "--stages", nargs="+", choices=STAGES, default=STAGES, help="default: all"
    )
    train_parser.add_argument(
        "--redo", action="store_true", help="also run stages that are finished"
    )
    train_parser.add_argument(
        "--settings", help='JSON file of changes, such as {"forest": {"trees": 50}}'
    )
    train_parser.add_argument(
        "--model-id", type=int, default=1, help="id of the exported bundle"
    )

    deploy_parser = subparsers.add_parser(
        "deploy", help="make an exported bundle the current one"
    )
    deploy_parser.set_defaults(command=_deploy)
    deploy_parser.add_argument(
        "--bundle", required=True, help="folder of an exported bundle"
    )
    deploy_parser.add_argument(
        "--model-dir", required=True, help="folder of the three model tables"
    )

    score_parser = subparsers.add_parser(
        "score", help="give flows a verdict with an exported bundle"
    )
    score_parser.set_defaults(command=_score)
    score_parser.add_argument(
        "--bundle", required=True, help="folder of an exported bundle"
    )
    score_parser.add_argument(
        "--flows", required=True, help="Parquet flows with flow_id and the features"
    )
    score_parser.add_argument(
        "--out-dir", required=True, help="workspace for the verdict table"
    )
    score_parser.add_argument(
        "--stream", action="store_true", help="score only files not seen before"
    )
    score_parser.add_argument(
        "--every", help="keep streaming at this interval, such as '1 minute'"
    )

    summaries = (
        f"{name}\n    {q.__doc__.splitlines()[0]}" for name, q in all_queries().items()
    )
    query_parser = subparsers.add_parser(
        "query",
        help="run one of the ready-made queries on a folder of tables",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(command=_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list below"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder with the input tables"
    )
    query_parser.add_argument(
        "--out-dir", help="workspace for the result; without it, a part is shown"
    )
    return parser


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = {}
    if options.data_dir:
        captures = Captures.from_tables(spark, options.data_dir)
        families = read_table(spark, options.data_dir, "label_families")
        inputs = {
            "captures": captures,
            "families": families,
            "catalog": captures.catalog,
        }
    elif options.raw_dir and "preprocess" in options.stages:
        inputs = {"captures": read_capture_folder(spark, options.raw_dir, options.year)}

    overrides = files.read_json(spark, options.settings) if options.settings else {}
    training_run = TrainingRun(
        year=options.year,
        workspace=Workspace(spark, options.out_dir).for_year(options.year),
        settings=Settings().changed(**overrides),
        model_id=options.model_id,
        **inputs,
    )
    log.info(
        "Finished stages: %s", ", ".join(training_run.run(options.stages, options.redo))
    )


def _deploy(spark: SparkSession, options: argparse.Namespace) -> None:
    deploy(spark, options.bundle, options.model_dir)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    bundle = load_bundle(spark, options.bundle)
    workspace = Workspace(spark, options.out_dir)
    if options.stream or options.every:
        flows = read_parquet_stream(spark, options.flows, "live_flows")
        start_scoring(flows, bundle, workspace, options.every).awaitTermination()
    else:
        verdicts = save_verdicts(
            repartition_if_small(spark.read.parquet(options.flows)), bundle, workspace
        )
        flows, alerts = verdicts.selectExpr("count(*)", "count_if(is_anomaly)").first()
        log.info("Scored %d flows, of which %d are anomalous.", flows, alerts)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result = query(
        spark,
        options.data_dir,
        **({"out_dir": options.out_dir} if accepts_out_dir else {}),
    )
    if options.out_dir:
        path = Workspace(spark, options.out_dir).output("results", options.name)
        log.info("Wrote %d rows to %s.", write_and_reload(result, path).count(), path)
    else:
        result.show()
