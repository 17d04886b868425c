"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staycast.model.churn_model import ChurnModel
from staycast.model.reasons import top_reasons
from staycast.model.training import TrainingSettings
from staycast.plans import (
    accounts,
    audit,
    datasets,
    end_to_end,
    evaluation,
    experiments,
    ingest,
    pipeline,
    promotion,
    scoring,
    training,
)
from staycast.queries import get_all_queries
from staycast.session import build_session
from staycast.sources.folders import Folder
from staycast.sources.inputs import read_source
from staycast.sources.tables import VersionedTable
from staycast.streaming import monitors
from staycast.streaming.feed import TriggerConfig
from staycast.streaming.ingest import start_ingest
from staycast.streaming.learning import OnlineTraining
from staycast.streaming.scoring import start_risk_tracking, start_scoring
from staycast.subscribers import SUBSCRIBERS

MAX_DISPLAY_ROWS = 40

REQUIRED_OPTIONS = {
    "source": "subscriber rows: CSV with a header, Parquet, or another job's table",
    "export": "the labelled export: CSV with a header, Parquet, or another job's table",
    "old": "the earlier export",
    "new": "the later export",
    "accounts": "the open accounts",
    "updates": "the stored account changes",
    "feed": "the folder in which Parquet files of account changes arrive",
    "landing": "the folder in which CSV exports arrive",
    "model": "a saved model's folder, or a table of models of which the newest is taken",
    "logits": "the logits that training runs logged",
    "runs": "the settings of those runs",
    "name": "the query; they are listed below",
    "data": "the folder that holds the input tables as <table>.parquet",
    "output": "the folder to write to",
}
# Optional job-specific parameters, mapped to their argparse keyword arguments.
EXTRA_OPTIONS = {
    "profiled": {"nargs": "+", "help": "the columns whose churn rates are reported"},
    "rare_share": {"type": float, "help": "a category under this share is rare"},
    "test_share": {"type": float, "help": "the share of the rows for the test set"},
    "val_share": {
        "type": float,
        "help": "the share of the rows for the validation set",
    },
    "min_test_rows": {
        "type": int,
        "help": "the fewest test rows that justify a promotion",
    },
    "parts": {"type": int, "help": "into how many parts a new table is divided"},
}


def _run_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a predefined query against a folder of tables."""
    if name not in get_all_queries():
        raise ValueError(f"There is no query {name}; --help lists them")
    return VersionedTable(Folder(spark, output)).write(
        get_all_queries()[name](spark, data)
    )


def _prepare(
    spark: SparkSession, source: str, output: str, test_share=0.2, val_share=0.2
) -> DataFrame:
    """Write the encoded train, validation and test sets, and their feature state."""
    split_fractions = {"test_share": test_share, "val_share": val_share}
    return datasets.prepare_datasets(spark, source, output, **split_fractions).rows


def _explain(spark: SparkSession, accounts: str, model: str, output: str) -> DataFrame:
    """Write the three features that raise each account's score the most."""
    reasons_df = top_reasons(
        read_source(spark, accounts), ChurnModel.load(spark, model), SUBSCRIBERS
    )
    return VersionedTable(Folder(spark, output)).write(reasons_df)


def _train(
    spark: SparkSession, source: str, output: str, settings=TrainingSettings()
) -> DataFrame:
    """Train, evaluate and save a model, resuming from the last epoch on restart."""
    return training.train_model(spark, source, output, settings).metrics.read()


def _monitor_model(
    spark: SparkSession, feed: str, model: str, output: str, pace=TriggerConfig()
) -> StreamingQuery:
    """Incrementally update a model's weekly confusion matrix, F1 and loss."""
    return monitors.model_monitor(ChurnModel.load(spark, model)).start(
        spark, feed, output, pace
    )


def _monitor_quality(
    spark: SparkSession, feed: str, output: str, pace=TriggerConfig()
) -> StreamingQuery:
    """Incrementally update daily data quality counts."""
    return monitors.QUALITY_MONITOR.start(spark, feed, output, pace)


def _monitor_profiles(
    spark: SparkSession, feed: str, output: str, pace=TriggerConfig()
) -> StreamingQuery:
    """Incrementally update monthly churn rates by category."""
    return monitors.PROFILE_MONITOR.start(spark, feed, output, pace)


def _learn(
    spark: SparkSession, feed: str, model: str, output: str, pace=TriggerConfig()
) -> StreamingQuery:
    """Train a saved model online as new labels arrive."""
    return OnlineTraining(spark, model, output).start(feed, pace)


COMMANDS: dict[str, Callable[..., DataFrame | StreamingQuery]] = {
    "run": end_to_end.csv_to_model,
    "ingest": ingest.ingest_csv,
    "clean": ingest.clean_export,
    "validate": ingest.validate_export,
    "audit": audit.audit_export,
    "compare": audit.compare_exports,
    "prepare": _prepare,
    "train": _train,
    "train-and-score": pipeline.train_and_score,
    "search": experiments.search_settings,
    "fine-tune": training.fine_tune,
    "retrain": promotion.retrain_and_promote,
    "evaluate": evaluation.evaluate_runs,
    "calibrate": evaluation.calibrate_runs,
    "score": scoring.score_accounts,
    "explain": _explain,
    "rescore": scoring.rescore_changed,
    "merge": accounts.merge_monthly,
    "stream-ingest": start_ingest,
    "stream-quality": _monitor_quality,
    "stream-profiles": _monitor_profiles,
    "stream-metrics": _monitor_model,
    "stream-scores": start_scoring,
    "stream-risk": start_risk_tracking,
    "stream-train": _learn,
    "query": _run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from job signatures. Inputs are required; settings and triggers are optional."""
    parser = argparse.ArgumentParser(
        "staycast", description="Subscriber churn jobs on Spark."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, on so many cores"
    )
    parser.add_argument(
        "--memory", help="with --cores, the memory for Spark, such as 8g"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is _run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in filter(REQUIRED_OPTIONS.get, parameters):
            subparser.add_argument(
                f"--{option}", required=True, help=REQUIRED_OPTIONS[option]
            )
        for option in filter(EXTRA_OPTIONS.get, parameters):
            flag = "--" + option.replace("_", "-")
            default = parameters[option].default
            subparser.add_argument(flag, default=default, **EXTRA_OPTIONS[option])
        if "settings" in parameters:
            _add_settings_options(subparser, parameters["settings"].default)
        if "pace" in parameters:
            subparser.add_argument(
                "--every", help="keep running at an interval such as '1 minute'"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and preview its result. On invalid input, print an error and return exit code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staycast").setLevel(logging.INFO)
    conf = {"spark.driver.memory": args.memory} if args.memory else {}
    spark = SparkSession.getActiveSession() or build_session(
        local_cores=args.cores, conf=conf
    )
    try:
        result = COMMANDS[args.command](spark, **_build_job_arguments(args))
    except (FileNotFoundError, ValueError) as exc:
        print(f"staycast {args.command}: {exc}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(q)}" for name, q in get_all_queries().items()
    )


def _add_settings_options(
    subparser: argparse.ArgumentParser, defaults: TrainingSettings
) -> None:
    subparser.set_defaults(settings=defaults)
    for name, default in (vars(defaults) | vars(defaults.rule)).items():
        if name != "rule":
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )


def _build_job_arguments(args: argparse.Namespace) -> dict:
    cli_args = vars(args)
    job_params = inspect.signature(COMMANDS[args.command]).parameters
    job_kwargs = {name: value for name, value in cli_args.items() if name in job_params}
    if "settings" in cli_args:

        def apply_overrides(defaults):
            return replace(
                defaults,
                **{key: cli_args[key] for key in vars(defaults) if key in cli_args},
            )

        rule = apply_overrides(args.settings.rule)
        job_kwargs["settings"] = replace(apply_overrides(args.settings), rule=rule)
    if "every" in cli_args:
        job_kwargs["pace"] = TriggerConfig(every=args.every)
    return job_kwargs
