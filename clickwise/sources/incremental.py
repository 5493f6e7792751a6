"""A keyed, merge-on-read Parquet table that supports incremental updates without full rewrites."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickwise.execution import run_concurrently
from clickwise.functions.sql import to_ddl, quoted
from clickwise.schema import TableSchema
from clickwise.sources.buckets import (
    get_default_bucket_count,
    read_buckets,
    write_buckets,
)
from clickwise.sources.files import read_json_metadata, write_note
from clickwise.sources.tables import create_small_df

# Every 8th update compacts the previous 7, every 64th the previous 63, and so on. This keeps both the rewrites
# per row and the directories opened per read logarithmic in the number of updates.
FAN_IN = 8

_COMMITTED = "_COMMITTED"


@dataclass(frozen=True)
class IncrementalTable:
    """A table stored as numbered updates, one Parquet directory each, that ``merge`` reduces to one row per key.

    ``merge`` must be commutative and associative, like sum or max.
    Updates are atomic and idempotent: each becomes visible only once committed, and rewriting a committed number
    is a no-op, so an interrupted job can safely retry its last update. Concurrent writers are not supported.

    If ``bucketed_by`` is set, all updates are bucketed identically by that key column, so merging them on read
    needs no shuffle. The first update fixes the bucket count based on its session's parallelism.
    """

    spark: SparkSession
    path: str
    layout: TableSchema
    merge: Callable[[DataFrame], DataFrame]
    bucketed_by: str | None = None

    def version(self) -> int:
        """Return the latest committed update number, or 0 if there is none."""
        last_committed, step = 0, 1
        while step:
            if self._is_committed(last_committed + step):
                last_committed = last_committed + step
                step = step * 2
            else:
                step //= 2
        return last_committed

    def update(
        self,
        number: int,
        changes_df: DataFrame,
        concurrent_writes: Sequence[Callable[[], object]] = (),
    ) -> bool:
        """Commit ``changes_df``, one row per key, as update ``number``. Return False if it is already committed.

        Update numbers must be consecutive, starting at 1. ``concurrent_writes`` run in parallel with the table
        write, and the update is committed only after they have all finished.
        """
        if self._is_committed(number):
            return False
        df = changes_df.select(*self.layout)
        updates_to_compact = _get_covering_updates(
            number - 1, after=number - _update_span(number)
        )
        num_buckets = (
            self._buckets() if number > 1 else get_default_bucket_count(self.spark)
        )
        run_concurrently(
            self.spark,
            [
                partial(self._write, df, number, updates_to_compact, num_buckets),
                *concurrent_writes,
            ],
        )
        write_note(
            self.spark, f"{self._folder(number)}/{_COMMITTED}", {"buckets": num_buckets}
        )
        return True

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot of the table, or the snapshot as of ``version``."""
        update_numbers = _get_covering_updates(
            self.version() if version is None else version
        )
        if not update_numbers:
            return create_small_df(self.spark, [], to_ddl(self.layout))
        df = self._read(list(map(_update_folder_name, update_numbers)), self._buckets())
        return df if len(update_numbers) == 1 else self.merge(df).select(*self.layout)

    def superseded_folders(self) -> list[str]:
        """Return the directories needed only by earlier versions, so callers can apply a retention policy."""
        version = self.version()
        active_updates = set(_get_covering_updates(version))
        return [
            self._folder(number)
            for number in range(1, version + 1)
            if number not in active_updates
        ]

    def _folder(self, number: int) -> str:
        return f"{self.path}/{_update_folder_name(number)}"

    def _is_committed(self, number: int) -> bool:
        return (
            read_json_metadata(self.spark, f"{self._folder(number)}/{_COMMITTED}")
            is not None
        )

    def _buckets(self) -> int:
        return read_json_metadata(self.spark, f"{self._folder(1)}/{_COMMITTED}")[
            "buckets"
        ]

    def _read(self, folder_names: Sequence[str], num_buckets: int) -> DataFrame:
        path_glob = f"{self.path}/{{{','.join(folder_names)}}}"
        if self.bucketed_by:
            return read_buckets(
                self.spark,
                path_glob,
                to_ddl(self.layout),
                self.bucketed_by,
                num_buckets,
            )
        return self.spark.read.schema(to_ddl(self.layout)).parquet(path_glob)

    def _write(
        self,
        df: DataFrame,
        number: int,
        updates_to_compact: Sequence[int],
        num_buckets: int,
    ) -> None:
        if self.bucketed_by:
            df = df.repartition(num_buckets, quoted(self.bucketed_by))
        if updates_to_compact:
            df = self.merge(
                df.union(
                    self._read(
                        list(map(_update_folder_name, updates_to_compact)), num_buckets
                    )
                )
            ).select(*self.layout)
        if self.bucketed_by:
            write_buckets(df, self._folder(number), self.bucketed_by, num_buckets)
        else:
            df.write.parquet(self._folder(number), mode="overwrite")


def _update_folder_name(number: int) -> str:
    return f"update-{number:09d}"


def _update_span(number: int) -> int:
    """Return how many updates are compacted into the directory for update ``number``, including itself."""
    span = 1
    while number % (span * FAN_IN) == 0:
        span *= FAN_IN
    return span


def _get_covering_updates(last: int, after: int = 0) -> list[int]:
    """Return the update numbers whose directories cover updates ``after + 1`` through ``last`` exactly once."""
    update_numbers = []
    while last > after:
        update_numbers.append(last)
        last -= _update_span(last)
    return update_numbers
