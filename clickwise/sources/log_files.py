"""Read raw log files as lines, then parse them permissively or validate them strictly.

Every job that ingests a CSV log uses these validation rules. Headers can appear on any line because files
may have been concatenated.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from clickwise.execution import new_run_dir
from clickwise.functions.sql import (
    aggregate,
    to_ddl,
    with_column_exprs,
    literal,
    literals,
    quoted,
)
from clickwise.schema import CODE_COLUMNS, IMPRESSIONS, TABLES, TableSchema
from clickwise.sources.files import get_folder_depth, is_parquet_source
from clickwise.sources.tables import read_table, write_parquet
from clickwise.sources.text import LINE_NO, is_oversized_expr, repartition_lines

_ID_PATTERN = {"id": "[0-9]{1,20}+"}
_CLICK_PATTERN = {"click": "[01]"}
_CODE_PATTERNS = dict.fromkeys(CODE_COLUMNS, "(?:-?[0-9]{1,9}+)?+")

# Each line is assigned the first status that applies.
STATUSES = ("skipped", "bad_width", "bad_id", "bad_click", "bad_code", "accepted")

_IS_BLANK = "trim(raw_line) = ''"
IS_SKIPPED = f"(startswith(raw_line, 'id,') OR {_IS_BLANK})"


@dataclass(frozen=True)
class LineFormat:
    """The schema and CSV dialect of a log's lines.

    The default matches the feed: every comma is a delimiter and quotes are ordinary characters. With
    ``quotes``, fields may be double-quoted, in which case commas are literal and quotes are escaped by doubling.
    """

    layout: TableSchema = field(default_factory=lambda: IMPRESSIONS)
    quotes: bool = False

    def is_record(self) -> str:
        return self._fields_match(_ID_PATTERN | _CLICK_PATTERN | _CODE_PATTERNS)

    def status(self) -> str:
        return f"""CASE
            WHEN {self.is_record()} THEN 'accepted'
            WHEN {IS_SKIPPED} THEN 'skipped'
            WHEN NOT {self._fields_match({})} THEN 'bad_width'
            WHEN NOT {self._fields_match(_ID_PATTERN)} THEN 'bad_id'
            WHEN NOT {self._fields_match(_CLICK_PATTERN)} THEN 'bad_click'
            ELSE 'bad_code' END"""

    def fields(
        self,
        lines_df: DataFrame,
        output_schema: TableSchema | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Select ``keep``, then all parsed fields or those in ``output_schema``. Empty or missing fields are null."""
        output_schema = output_schema or self.layout
        if unknown_columns := [
            name for name in output_schema if name not in self.layout
        ]:
            raise ValueError(f"The log has no column(s) {', '.join(unknown_columns)}")
        if self.quotes:
            split_expr = f"from_csv(raw_line, '{to_ddl(dict.fromkeys(self.layout, 'string'))}', map('escape', '\"'))"
            field_exprs = {name: f"_fields.{quoted(name)}" for name in self.layout}
        else:
            split_expr = "split(raw_line, ',')"
            field_exprs = {
                name: f"get(_fields, {index})" for index, name in enumerate(self.layout)
            }
        cast_exprs = [
            f"TRY_CAST(nullif({field_exprs[name]}, '') AS {dtype}) AS {quoted(name)}"
            for name, dtype in output_schema.items()
        ]
        return with_column_exprs(lines_df, {"_fields": split_expr}).selectExpr(
            *map(quoted, keep), *cast_exprs
        )

    def _fields_match(self, patterns: dict[str, str]) -> str:
        def build_field_pattern(name: str) -> str:
            unquoted_pattern = patterns.get(name, "[^,]*+")
            quoted_pattern = patterns.get(name, '(?:[^"]++|"")*+')
            return (
                f'(?:"{quoted_pattern}"|(?!"){unquoted_pattern})'
                if self.quotes
                else unquoted_pattern
            )

        return "raw_line RLIKE " + literal(
            rf"\A{','.join(map(build_field_pattern, self.layout))}\z"
        )


FEED_FORMAT = LineFormat()


def read_lines(
    spark: SparkSession,
    path: str,
    file_names: Sequence[str] | None = None,
    spread: bool = True,
) -> DataFrame:
    """Read lines from plain or gzip log files, or from a Parquet archive with one row per line.

    Returns ``file_name``, ``line_no``, ``received_at`` and ``raw_line``. For text files, ``file_name`` is
    relative to the source directory, ``received_at`` is the modification time, and ``line_no`` increases within
    a file but may have gaps, which lets tasks read one large file in parallel. If ``file_names`` is set, other
    files are not opened. Lines from very large gzip files are repartitioned before parsing;
    disable ``spread`` when previewing only the first few lines.
    """
    if is_parquet_source(spark, path):
        return read_table(spark, path, TABLES["log_lines"]).filter(
            _file_filter_expr("file_name", file_names)
        )
    text_df = spark.read.text(path, recursiveFileLookup=True)
    oversized_expr = is_oversized_expr(spark)
    metadata_exprs = file_metadata_exprs(spark, path)

    def select_lines(file_predicate: str) -> DataFrame:
        filtered_df = text_df.filter(
            f"{file_predicate} AND {_file_filter_expr(metadata_exprs['file_name'], file_names)}"
        )
        return with_column_exprs(
            filtered_df, {**metadata_exprs, "line_no": LINE_NO, "raw_line": "value"}
        ).select(*TABLES["log_lines"])

    return (
        select_lines(f"NOT {oversized_expr}").union(
            repartition_lines(select_lines(oversized_expr))
        )
        if spread
        else select_lines("TRUE")
    )


def _file_filter_expr(file_name_expr: str, file_names: Sequence[str] | None) -> str:
    return (
        "TRUE"
        if file_names is None
        else f"{file_name_expr} IN ({literals(file_names)})"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_name`` and ``received_at`` for each file ``read_lines`` would read, without reading its lines."""
    if is_parquet_source(spark, path):
        source_df = read_lines(spark, path)
    else:
        source_df = with_column_exprs(
            spark.read.load(path, "binaryFile", recursiveFileLookup=True),
            file_metadata_exprs(spark, path),
        )
    return aggregate(source_df, ["file_name"], {"received_at": "min(received_at)"})


def file_metadata_exprs(spark: SparkSession, source_path: str) -> dict[str, str]:
    """Return SQL expressions for the ``file_name`` and ``received_at`` (UTC) of rows read from ``source_path``."""
    base_dir_pattern = literal(
        f"^[^:]*:(?://[^/]*)?(?:/[^/]+){{{get_folder_depth(spark, source_path)}}}/"
    )
    modified_micros = "unix_micros(_metadata.file_modification_time)"
    return {
        "file_name": f"url_decode(replace(regexp_replace(_metadata.file_path, {base_dir_pattern}, ''), '+', '%2B'))",
        "received_at": f"TIMESTAMP_NTZ'1970-01-01' + {modified_micros} * INTERVAL '0.000001' SECOND",
    }


def read_log(
    spark: SparkSession, path: str, form: LineFormat = FEED_FORMAT, spread: bool = True
) -> DataFrame:
    """Read a Parquet log, or parse valid records from plain or gzip CSV files, failing on a header mismatch."""
    if is_parquet_source(spark, path):
        return read_table(spark, path, form.layout)
    return parse_valid_records(
        validate_headers(read_lines(spark, path, spread=spread), form), form=form
    )


def validate_headers(lines_df: DataFrame, form: LineFormat = FEED_FORMAT) -> DataFrame:
    """Return the lines with a lazy check that fails if a header lists log columns that do not match ``form``."""
    column_pattern = f"(?:{'|'.join(IMPRESSIONS)})"
    normalized_line = "replace(lower(raw_line), '\"')"
    is_header = "raw_line RLIKE " + literal(
        rf'(?i)\A"?{column_pattern}"?(?:,"?{column_pattern}"?)+\z'
    )
    is_mismatch = f"{is_header} AND NOT contains({literal(','.join(form.layout))}, {normalized_line})"
    error_expr = "raise_error(concat('The header differs from the columns expected of this log: ', file_name))"
    return with_column_exprs(
        lines_df, {"raw_line": f"IF({is_mismatch}, {error_expr}, raw_line)"}
    )


def parse_lines(lines_df: DataFrame, infer: bool = False) -> DataFrame:
    """Parse all lines except headers and blanks, without validation. Columns are strings unless ``infer`` is set."""
    parsed_df = FEED_FORMAT.fields(
        lines_df.filter(f"NOT {IS_SKIPPED}"), dict.fromkeys(IMPRESSIONS, "string")
    )
    return infer_types(parsed_df) if infer else parsed_df


def parse_lines_by_header(lines_df: DataFrame) -> DataFrame:
    """Parse like ``parse_lines``, using each file's first line as its header. ``header_width`` is its column count.

    Name matching is ASCII case-insensitive. Unknown columns are ignored, and duplicates use the first occurrence.
    Blank lines and repeated headers are skipped. The input is scanned twice.
    """
    names_expr = (
        f"split(translate(header, '{ascii_uppercase}', '{ascii_lowercase}'), ',')"
    )
    positions_expr = f"transform(array({literals(IMPRESSIONS)}), name -> INT(array_position({names_expr}, name)) - 1)"
    first_lines_df = aggregate(
        lines_df, ["file_name"], {"header": "min_by(raw_line, line_no)"}
    )
    # Materialize the headers so Spark knows their size: it broadcasts them if small, and otherwise splits large files.
    headers_df = with_column_exprs(
        first_lines_df,
        {"header_width": f"size({names_expr})", "_places": positions_expr},
    )
    headers_df = write_parquet(
        headers_df, new_run_dir(lines_df.sparkSession, "headers")
    )
    data_lines_df = lines_df.join(headers_df, "file_name").filter(
        f"raw_line != header AND NOT {_IS_BLANK}"
    )
    field_exprs = [
        f"nullif(get(_fields, _places[{index}]), '') AS {quoted(name)}"
        for index, name in enumerate(IMPRESSIONS)
    ]
    return with_column_exprs(
        data_lines_df, {"_fields": "split(raw_line, ',')"}
    ).selectExpr("header_width", *field_exprs)


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first of int, bigint and double that fits all its values.

    A column stays a string if it is all null or if casting would lose precision, as with long IDs.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]

    def build_type_expr(column: str) -> str:
        type_checks = {
            dtype: f"count(TRY_CAST({column} AS {dtype})) = count({column})"
            for dtype in ("INT", "BIGINT", "DOUBLE")
        }
        type_checks[
            "DOUBLE"
        ] += f" AND NOT bool_or({column} RLIKE {literal('^[-+]?[0-9]{16}|[dfDF]$')})"
        cases = " ".join(
            f"WHEN {condition} THEN '{dtype}'"
            for dtype, condition in type_checks.items()
        )
        return f"CASE WHEN count({column}) = 0 THEN 'STRING' {cases} ELSE 'STRING' END"

    inferred_types = (
        df.selectExpr(
            *(build_type_expr(quoted(name)) for name in string_columns)
        ).first()
        if string_columns
        else ()
    )
    return with_column_exprs(
        df,
        {
            name: f"CAST({quoted(name)} AS {dtype})"
            for name, dtype in zip(string_columns, inferred_types, strict=True)
        },
    )


def with_status(lines_df: DataFrame, form: LineFormat = FEED_FORMAT) -> DataFrame:
    """Add a validation ``status`` column if it is missing. Cache the result to avoid revalidating on each use."""
    return (
        lines_df
        if "status" in lines_df.columns
        else with_column_exprs(lines_df, {"status": form.status()})
    )


def parse_valid_records(
    lines_df: DataFrame, keep: Sequence[str] = (), form: LineFormat = FEED_FORMAT
) -> DataFrame:
    """Parse well-formed lines into typed columns, preceded by the input columns listed in ``keep``."""
    return form.fields(
        with_status(lines_df, form).filter("status = 'accepted'"), keep=keep
    )


def get_malformed_lines(
    lines_df: DataFrame,
    keep: Sequence[str] = ("file_name",),
    form: LineFormat = FEED_FORMAT,
) -> DataFrame:
    """Return the ``keep`` columns, raw text and first failed validation rule for each malformed line."""
    rejected_df = with_status(lines_df, form).filter("startswith(status, 'bad')")
    return rejected_df.selectExpr(*map(quoted, keep), "raw_line", "status AS reason")
