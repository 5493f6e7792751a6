"""Data quality summaries and record previews for incoming log files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from clickwise.execution import checkpoint_frame
from clickwise.functions.calendar import has_valid_hour
from clickwise.functions.sql import aggregate, with_column_exprs, literal, over
from clickwise.operators.columns import downcast_columns
from clickwise.schema import IMPRESSIONS, TableSchema
from clickwise.sources.log_files import FEED_FORMAT, STATUSES
from clickwise.sources.tables import create_small_df
from clickwise.sources.text import LINES_PER_BLOCK

_BLOCK_KEY = ["file_name", "block"]


def summarize_file_quality(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines by status, and its accepted lines with an invalid hour or a duplicate id.

    The first occurrence of an id is attributed to the earliest file containing it. A file's duplicate count
    is then its accepted lines minus its first occurrences, which avoids a window partitioned by id.
    """
    hour_expr = "substring_index(substring_index(raw_line, ',', 3), ',', -1)"
    agg_exprs = {
        "line_count": "count(*)",
        **{status: f"count_if(status = '{status}')" for status in STATUSES},
        "invalid_hours": f"count_if(status = 'accepted' AND NOT {has_valid_hour('hour')})",
    }
    file_stats_df = aggregate(
        with_column_exprs(
            lines_df, {"status": FEED_FORMAT.status(), "hour": hour_expr}
        ),
        ["file_name"],
        agg_exprs,
    )
    ids_df = with_column_exprs(
        lines_df.filter(FEED_FORMAT.is_record()),
        {"id": "substring_index(raw_line, ',', 1)"},
    )
    first_seen_df = aggregate(
        ids_df, ["id"], {"file_name": "min(struct(received_at, file_name)).file_name"}
    )
    new_id_counts_df = aggregate(first_seen_df, ["file_name"], {"new_ids": "count(*)"})
    return file_stats_df.join(new_id_counts_df, "file_name", "left").selectExpr(
        "file_name", *agg_exprs, "accepted - coalesce(new_ids, 0) AS seen_before"
    )


def preview_records(
    lines_df: DataFrame,
    limit: int = 100_000,
    columns: Sequence[str] | None = None,
    types: TableSchema | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Parse the first ``limit`` records, ordered by file name and line number, and add a 1-based ``row_no``.

    ``types`` overrides column types in the log schema, and ``narrow`` then downcasts the numeric columns.
    Lines are counted per block first, so only the blocks that overlap the preview are parsed and sorted.
    """
    schema = {
        name: (types or {}).get(name, IMPRESSIONS.get(name, "string"))
        for name in columns or IMPRESSIONS
    }
    records_df, blocks = _get_first_records(
        with_column_exprs(lines_df, {"block": f"line_no DIV {LINES_PER_BLOCK}"}), limit
    )
    offsets_df = create_small_df(
        lines_df.sparkSession,
        blocks,
        "file_name string, block bigint, size bigint, through bigint",
    )
    row_no_expr = f"through - size + row_number() {over(_BLOCK_KEY, 'line_no')}"
    numbered_df = with_column_exprs(
        records_df.join(broadcast(offsets_df), _BLOCK_KEY), {"row_no": row_no_expr}
    )
    preview_df = FEED_FORMAT.fields(
        numbered_df.filter(f"row_no <= {limit}"), schema, keep=("row_no",)
    )
    return downcast_columns(checkpoint_frame(preview_df)) if narrow else preview_df


def _get_first_records(lines_df: DataFrame, limit: int) -> tuple[DataFrame, list[Row]]:
    """Return a superset of the first ``limit`` records, and the blocks containing those ``limit`` records.

    The blocks covering the first ``2 * limit`` lines are validated first. The full input is validated only
    if they contain too few valid records or the input is shorter than that.
    """
    candidate_blocks = _get_first_blocks(lines_df, 2 * limit)
    if candidate_blocks and candidate_blocks[-1].through >= 2 * limit:
        last_file = literal(candidate_blocks[-1].file_name)
        last_block = candidate_blocks[-1].block
        candidates_df = lines_df.filter(
            f"file_name < {last_file} OR (file_name = {last_file} AND block <= {last_block})"
        )
        records_df = candidates_df.filter(FEED_FORMAT.is_record())
        blocks = _get_first_blocks(records_df, limit)
        if blocks and blocks[-1].through >= limit:
            return records_df, blocks
    records_df = lines_df.filter(FEED_FORMAT.is_record())
    return records_df, _get_first_blocks(records_df, limit)


def _get_first_blocks(lines_df: DataFrame, limit: int) -> list[Row]:
    """Return the blocks containing the first ``limit`` lines, in order.

    Blocks are never empty, so at most ``limit`` of them are needed.
    """
    block_sizes_df = (
        aggregate(lines_df, _BLOCK_KEY, {"size": "count(*)"})
        .orderBy(*_BLOCK_KEY)
        .limit(limit)
    )
    cumulative_df = with_column_exprs(
        block_sizes_df, {"through": f"sum(size) {over([], ', '.join(_BLOCK_KEY))}"}
    )
    return sorted(
        cumulative_df.filter(f"through - size < {limit}").collect(),
        key=lambda block: block.through,
    )
