"""Streaming jobs that incrementally update tables from incoming logs.

``start`` returns a job's running queries. With a trigger ``interval`` such as '1 minute' they run until
stopped; without one they process the available data and terminate. Results are independent of arrival
order and micro-batch boundaries, and late data is never dropped.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.calendar import add_time_features, has_valid_hour
from clickwise.functions.metrics import (
    CONFUSION_CELLS,
    METRIC_EXPRS,
    confusion_counts,
    is_binary,
    smoothed_rate,
)
from clickwise.functions.sql import (
    aggregate,
    as_text,
    to_ddl,
    with_column_exprs,
    quoted,
)
from clickwise.models.classifier import ClickModel
from clickwise.operators.columns import filter_labelled
from clickwise.operators.counts import aggregate_by_category
from clickwise.schema import IMPRESSIONS, ROLES, ColumnRoles, TableSchema
from clickwise.sources.incremental import IncrementalTable
from clickwise.sources.log_files import get_malformed_lines, parse_valid_records
from clickwise.streaming.runtime import (
    start_append_stream,
    start_merge_stream,
    deduplicate_stream,
)


@dataclass(frozen=True)
class _StreamJob:
    spark: SparkSession
    folder: str

    def _append(
        self, stream: DataFrame, name: str, interval: str | None
    ) -> StreamingQuery:
        return start_append_stream(
            stream,
            f"{self.folder}/{name}",
            f"{self.folder}/checkpoints/{name}",
            interval,
        )

    def _appended(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


class _CountingJob(_StreamJob):
    """Base class for running totals: ``_count`` computes each batch's ``COUNTS`` by ``KEY``, which are then summed."""

    KEY: TableSchema
    COUNTS: tuple[str, ...]

    def _count(self, batch_df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _table(self) -> IncrementalTable:
        sum_counts = partial(
            aggregate,
            by=list(self.KEY),
            expressions={name: f"sum({name})" for name in self.COUNTS},
        )
        schema = {**self.KEY, **dict.fromkeys(self.COUNTS, "bigint")}
        return IncrementalTable(self.spark, f"{self.folder}/counts", schema, sum_counts)

    def _start(self, stream: DataFrame, interval: str | None) -> list[StreamingQuery]:
        return [
            start_merge_stream(
                stream,
                self._count,
                self._table(),
                f"{self.folder}/checkpoints/counts",
                interval,
            )
        ]


class LogIngest(_StreamJob):
    """Parses logs into typed, deduplicated ``impressions`` and writes malformed lines to ``quarantine``."""

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        # Fields are never empty and contain no commas, so this string identifies the record. Hashing keeps state small.
        record_expr = (
            f"array_join(array({', '.join(map(as_text, IMPRESSIONS))}), ',', '')"
        )
        deduped_df = deduplicate_stream(
            with_column_exprs(
                parse_valid_records(lines),
                {"_digest": f"unhex(sha2({record_expr}, 256))"},
            ),
            ["_digest"],
        )
        return [
            self._append(deduped_df.drop("_digest"), "impressions", interval),
            self._append(get_malformed_lines(lines), "quarantine", interval),
        ]

    def read(self) -> DataFrame:
        """Return the deduplicated records ingested so far."""
        return self._appended("impressions", to_ddl(IMPRESSIONS))

    def quarantine(self) -> DataFrame:
        return self._appended(
            "quarantine", "file_name string, raw_line string, reason string"
        )


class RequestScoring(_StreamJob):
    """Scores incoming requests with a model and writes one row per id to ``predictions``."""

    def start(
        self, requests: DataFrame, model: ClickModel, interval: str | None = None
    ) -> list[StreamingQuery]:
        scored_df = add_time_features(model.transform(requests), ["event_timestamp"])
        predictions = deduplicate_stream(
            scored_df.select("id", "event_timestamp", "score", "prediction"), ["id"]
        )
        return [self._append(predictions, "predictions", interval)]

    def read(self) -> DataFrame:
        """Return the predictions written so far."""
        return self._appended(
            "predictions",
            "id string, event_timestamp timestamp_ntz, score double, prediction int",
        )


class HourlyClickRates(_CountingJob):
    """Computes impression counts and click rate per event hour and banner position, deduplicating by id."""

    KEY = {"event_timestamp": "timestamp_ntz", "banner_pos": "int"}
    COUNTS = ("row_count", "volume", "positives")

    def start(
        self, impressions: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        timestamped_df = add_time_features(
            impressions.filter(has_valid_hour()), ["event_timestamp"]
        )
        return self._start(
            deduplicate_stream(timestamped_df.select("id", "click", *self.KEY), ["id"]),
            interval,
        )

    def _count(self, batch_df: DataFrame) -> DataFrame:
        count_exprs = {
            "row_count": "count(*)",
            "volume": "count(click)",
            "positives": "count_if(click = 1)",
        }
        return aggregate(batch_df, list(self.KEY), count_exprs)

    def read(self) -> DataFrame:
        """Return the current counts and ``ctr`` for each hour and banner position."""
        return with_column_exprs(
            self._table().read(), {"ctr": "try_divide(positives, volume)"}
        )


@dataclass(frozen=True)
class TargetLookup(_CountingJob):
    """Maintains per-category target encodings. Only counts are stored, so every encoding uses the latest prior."""

    roles: ColumnRoles = ROLES

    KEY = {"column_name": "string", "category": "string"}
    COUNTS = ("row_count", "positives")

    def start(
        self, impressions: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        labelled_df = filter_labelled(impressions, self.roles.label)
        return self._start(
            labelled_df.select(
                *map(quoted, [self.roles.label, *self.roles.target_encoded])
            ),
            interval,
        )

    def _count(self, batch_df: DataFrame) -> DataFrame:
        count_exprs = {
            "row_count": "count(*)",
            "positives": f"count_if({quoted(self.roles.label)} = 1)",
        }
        return aggregate_by_category(batch_df, self.roles.target_encoded, count_exprs)

    def read(self) -> DataFrame:
        """Return the current counts and ``encoded`` value for each category."""
        counts = self._table().read()
        with_prior = counts.withColumn(
            "prior",
            counts.selectExpr("try_divide(sum(positives), sum(row_count))").scalar(),
        )
        return with_column_exprs(
            with_prior, {"encoded": smoothed_rate("row_count", "positives", "prior")}
        ).drop("prior")


class ModelMonitor(_CountingJob):
    """Computes daily metrics per model by matching predictions to outcomes, which may arrive in either order.

    The state holds one row per id with its outcome and each model's predicted class, all tagged with their arrival
    batch. A prediction-outcome pair is counted in the batch in which the later of the two arrives.
    """

    KEY = {"model_name": "string", "event_date": "date"}
    COUNTS = tuple(CONFUSION_CELLS)

    def start(
        self,
        predictions: DataFrame,
        impressions: DataFrame,
        interval: str | None = None,
    ) -> list[StreamingQuery]:
        # In a streaming query this is the micro-batch timestamp, which is stable across replays.
        batch_ts = "current_timestamp()"
        valid_predictions = predictions.filter(is_binary("y_pred")).select(
            "id", "model_name", "y_pred"
        )
        labelled_df = add_time_features(
            filter_labelled(impressions).filter(has_valid_hour()), ["event_date"]
        )
        prediction_events = deduplicate_stream(
            valid_predictions, ["id", "model_name"]
        ).selectExpr("id", f"struct({batch_ts} AS batch, model_name, y_pred) AS guess")
        outcome_events = labelled_df.selectExpr(
            "id", f"struct({batch_ts} AS batch, event_date, click) AS outcome"
        )
        events = prediction_events.unionByName(outcome_events, allowMissingColumns=True)
        state_df = aggregate(
            events,
            ["id"],
            {"outcome": "min(outcome)", "guesses": "collect_list(guess)"},
        )
        pairs = state_df.filter("outcome IS NOT NULL").selectExpr(
            "outcome", "explode(guesses) AS guess"
        )
        new_pairs = pairs.filter(f"{batch_ts} IN (guess.batch, outcome.batch)")
        matches = new_pairs.select(
            "guess.model_name", "guess.y_pred", "outcome.event_date", "outcome.click"
        )
        return self._start(matches, interval)

    def _count(self, batch_df: DataFrame) -> DataFrame:
        return aggregate(batch_df, list(self.KEY), confusion_counts(actual="click"))

    def read(self) -> DataFrame:
        """Return the current confusion counts, accuracy, precision and recall for each model and date."""
        return with_column_exprs(self._table().read(), METRIC_EXPRS).drop("f1")
