"""Command-line interface: ``python -m clickwise <command> ...``. Master and resources come from the Spark config.

Each command is a function that takes a SparkSession first. Its remaining positional parameters become CLI
arguments, keyword-only parameters become options, and its docstring becomes the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickwise.errors import InputError
from clickwise.jobs.backtest import backtest_days
from clickwise.jobs.common import open_log
from clickwise.jobs.comparison import write_comparison
from clickwise.jobs.explain import explain_worst_errors
from clickwise.jobs.imbalance import compare_imbalance_strategies
from clickwise.jobs.ingest import ImpressionTable, ingest_files
from clickwise.jobs.profile import profile_log
from clickwise.jobs.release import release_best_model
from clickwise.jobs.sample import stored_sample
from clickwise.jobs.scoring import score_requests
from clickwise.jobs.search import search_log
from clickwise.jobs.study import STAGES, Study
from clickwise.jobs.training import refresh_saved_model
from clickwise.models.saved import load_model
from clickwise.plans.catalog import get_named_queries
from clickwise.schema import IMPRESSIONS, REQUESTS, TABLES
from clickwise.settings import SettingsError, load_settings
from clickwise.sources.log_files import LineFormat
from clickwise.sources.tables import read_table, write_parquet
from clickwise.streaming.jobs import (
    HourlyClickRates,
    LogIngest,
    ModelMonitor,
    RequestScoring,
    TargetLookup,
)
from clickwise.streaming.runtime import await_all, read_line_stream, read_stream


def ingest(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quotes: bool = False,
    unlabelled: bool = False,
) -> None:
    """Load raw log files into a typed table and quarantine malformed lines."""
    ingest_files(
        spark,
        source,
        output,
        LineFormat(REQUESTS if unlabelled else IMPRESSIONS, quotes),
    )


def merge(spark: SparkSession, source: str, table: str) -> None:
    """Merge unprocessed files into the impression table."""
    print(
        f"Applied {ImpressionTable(spark, table).merge_new_files(source)} new file(s)"
    )


def profile(spark: SparkSession, log: str, output: str) -> None:
    """Write a data profiling report for a log."""
    profile_log(spark, log, output)


def sample(
    spark: SparkSession, log: str, output: str, *, size: int = 1_000_000
) -> None:
    """Write a stratified training sample, unless a usable one already exists."""
    stored_sample(spark, log, f"{output}/sample", size)


def study(
    spark: SparkSession, settings: str, *, stage: str | None = None
) -> DataFrame | None:
    """Run a study, or one stage and its dependencies, from a settings file. Completed stages are skipped."""
    study_job = Study(spark, load_settings(settings))
    stages = [stage] if stage else list(STAGES)
    study_job.run(stages)
    return study_job.comparison() if "comparison" in stages else None


def search(spark: SparkSession, settings: str, *, metric: str = "roc_auc") -> DataFrame:
    """Cross-validate hyperparameters sampled from a settings file on the full log. Interrupted searches resume."""
    return search_log(spark, load_settings(settings), metric)


def release(spark: SparkSession, settings: str, model: str, requests: str) -> DataFrame:
    """Tune a new model, release it if it outperforms the saved one on the latest day, and score the requests."""
    return release_best_model(spark, load_settings(settings), model, requests)


def backtest(
    spark: SparkSession, settings: str, *, dates: str | None = None
) -> DataFrame:
    """Backtest each of the comma-separated dates (default: the last three), training on all earlier days."""
    test_dates = (
        [date.fromisoformat(date_str) for date_str in dates.split(",")]
        if dates
        else None
    )
    return backtest_days(spark, load_settings(settings), test_dates)


def rebalance(spark: SparkSession, settings: str) -> DataFrame:
    """Compare baseline, class-weighted and oversampled networks, each at its optimal threshold."""
    return compare_imbalance_strategies(spark, load_settings(settings))


def score(spark: SparkSession, requests: str, model: str, output: str) -> None:
    """Score unlabelled requests with a saved model."""
    score_requests(spark, requests, model, output)


def explain(spark: SparkSession, log: str, model: str, output: str) -> DataFrame:
    """Explain a saved model's largest prediction errors on a log."""
    return explain_worst_errors(load_model(spark, model), open_log(spark, log), output)


def refresh(
    spark: SparkSession, log: str, model: str, output: str, *, steps: int = 100
) -> DataFrame:
    """Continue training a table-backed model and save the result as a new model."""
    return refresh_saved_model(open_log(spark, log), model, output, steps)


def compare(
    spark: SparkSession, predictions: str, metrics: str, output: str
) -> DataFrame:
    """Compare models using their stored predictions and metrics."""
    predictions_df = read_table(spark, predictions, TABLES["stored_predictions"])
    return write_comparison(
        predictions_df, read_table(spark, metrics, TABLES["model_metrics"]), output
    )


def stream_ingest(
    spark: SparkSession, source: str, output: str, *, interval: str | None = None
) -> None:
    """Deduplicate records from incoming log files and append them to a typed table."""
    await_all(LogIngest(spark, output).start(read_line_stream(spark, source), interval))


def stream_hourly(
    spark: SparkSession, log: str, output: str, *, interval: str | None = None
) -> DataFrame:
    """Incrementally update traffic and click rate by hour and banner position."""
    job = HourlyClickRates(spark, output)
    await_all(job.start(read_stream(spark, log, IMPRESSIONS), interval))
    return job.read()


def stream_encoding(
    spark: SparkSession, log: str, output: str, *, interval: str | None = None
) -> DataFrame:
    """Incrementally update the smoothed click rate per category for high-cardinality columns."""
    job = TargetLookup(spark, output)
    await_all(job.start(read_stream(spark, log, IMPRESSIONS), interval))
    return job.read()


def stream_score(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    *,
    interval: str | None = None,
) -> None:
    """Score each incoming request once with a saved model."""
    request_stream = read_stream(spark, requests, REQUESTS)
    await_all(
        RequestScoring(spark, output).start(
            request_stream, load_model(spark, model), interval
        )
    )


def stream_monitor(
    spark: SparkSession,
    predictions: str,
    log: str,
    output: str,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Join the prediction and outcome streams and update each model's daily quality metrics."""
    job = ModelMonitor(spark, output)
    prediction_stream = read_stream(spark, predictions, TABLES["stored_predictions"])
    await_all(
        job.start(prediction_stream, read_stream(spark, log, IMPRESSIONS), interval)
    )
    return job.read()


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run a named query on a directory of standard tables, optionally writing the result to the output directory."""
    if name not in get_named_queries():
        raise InputError(f"There is no query {name!r}; 'query --help' lists them")
    result_df = get_named_queries()[name](spark, data_dir)
    return write_parquet(result_df, f"{output}/{name}") if output else result_df


DATA_JOBS = (ingest, merge, profile, sample)
MODEL_JOBS = (
    study,
    search,
    release,
    backtest,
    rebalance,
    score,
    explain,
    refresh,
    compare,
)
STREAM_JOBS = (
    stream_ingest,
    stream_hourly,
    stream_encoding,
    stream_score,
    stream_monitor,
)


def _build_parser() -> argparse.ArgumentParser:
    epilogs = {
        study: f"The stages are {', '.join(STAGES)}.",
        query: "\n".join(
            f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}"
            for name, query_fn in get_named_queries().items()
        ),
        **dict.fromkeys(
            STREAM_JOBS,
            "Without an interval such as '1 minute', the job ends once it has caught up.",
        ),
    }
    parser = argparse.ArgumentParser(
        prog="clickwise", description="Click-through-rate jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in (*DATA_JOBS, *MODEL_JOBS, *STREAM_JOBS, query):
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilogs.get(command),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.annotation is bool:
                subparser.add_argument(f"--{name}", action="store_true")
            elif parameter.kind is parameter.KEYWORD_ONLY:
                arg_type = int if parameter.annotation is int else str
                subparser.add_argument(
                    f"--{name}", type=arg_type, default=parameter.default
                )
            else:
                subparser.add_argument(name)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickwise").setLevel(logging.INFO)
    try:
        result_df = command(
            SparkSession.builder.appName(f"clickwise {command.__name__}").getOrCreate(),
            **args,
        )
    except (InputError, SettingsError) as error:
        parser.exit(2, f"clickwise: {error}\n")
    if result_df is not None:
        result_df.show(truncate=False)
