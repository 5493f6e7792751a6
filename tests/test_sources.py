import gzip
import math
import os
import struct
from datetime import datetime
from functools import partial

import pytest

from clickwise.errors import InputError
from clickwise.functions.sql import aggregate, to_ddl
from clickwise.operators.log_quality import preview_records
from clickwise.schema import IMPRESSIONS, REQUESTS, TABLES
from clickwise.sources.files import read_json_metadata, write_note
from clickwise.sources.incremental import IncrementalTable
from clickwise.sources.log_files import (
    LineFormat,
    infer_types,
    list_files,
    read_lines,
    read_log,
    parse_lines,
    parse_lines_by_header,
)
from clickwise.sources.predictions import read_predictions, write_predictions
from clickwise.sources.tables import (
    load,
    read_csv,
    read_table,
    create_small_df,
    write_csv,
)
from tests.made_up import HEADER, make_impression, line
from tests.support import assert_rows_equal, largest_task_share, collect_sorted_rows


@pytest.fixture
def delivered(tmp_path):
    (tmp_path / "a+1 %41.csv").write_text(
        "\n".join([HEADER, line(make_impression(1, id="007")), "", "1,2", HEADER])
    )
    extra_field_csv = f"{HEADER}\r\n{line(make_impression(2, c14=None))},extra\r\n"
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(extra_field_csv.encode()))
    os.utime(tmp_path / "b.csv.gz", (0, 86400))
    return str(tmp_path)


def test_permissive_parsing_handles_plain_and_gzip_files(spark, delivered):
    parsed_df = parse_lines(read_lines(spark, delivered)).select(
        "id", "click", "c14", "c21"
    )
    assert_rows_equal(
        parsed_df,
        [("007", "0", "1", "1"), ("1", "2", None, None), ("2", "0", None, "1")],
    )


def test_parse_lines_can_infer_types(spark, delivered):
    assert dict(
        parse_lines(read_lines(spark, delivered), infer=True).dtypes
    ).items() >= {("c14", "int"), ("app_id", "string")}


def test_files_are_listed_and_selected_by_exact_name(spark, delivered):
    mtimes = dict(list_files(spark, delivered).collect())
    assert mtimes.keys() == {"a+1 %41.csv", "b.csv.gz"} and mtimes[
        "b.csv.gz"
    ] == datetime(1970, 1, 2)
    assert read_lines(spark, delivered, ["a+1 %41.csv"]).count() == 5


def test_unselected_files_are_not_opened(spark, delivered, tmp_path):
    (tmp_path / "broken.csv.gz").write_text("Made up for the test: this is not gzip.")
    assert len(read_lines(spark, delivered, ["b.csv.gz"]).collect()) == 2


def test_line_numbers_increase_monotonically_across_partitions(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "500")
    (tmp_path / "long.csv").write_text(
        "\n".join(line(make_impression(i)) for i in range(200))
    )
    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 8
    preview_df = preview_records(
        lines_df, 150, columns=["id", "c1"], types={"id": "bigint"}
    )
    assert preview_df.dtypes == [("row_no", "bigint"), ("id", "bigint"), ("c1", "int")]
    assert_rows_equal(preview_df, [(i + 1, i, 1) for i in range(150)])


def test_short_preview_is_prefix_of_longer_preview(spark, odd_dir):
    lines_df = load(spark, odd_dir, "log_lines")
    assert collect_sorted_rows(preview_records(lines_df, 131)) == collect_sorted_rows(
        preview_records(lines_df).filter("row_no <= 131")
    )


def test_preview_reads_more_files_when_first_file_is_mostly_malformed(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Made up for the test: not a record.\n" * 50 + line(make_impression(1))
    )
    (tmp_path / "b.csv").write_text(
        "\n".join(line(make_impression(i)) for i in range(2, 9))
    )
    assert_rows_equal(
        preview_records(read_lines(spark, str(tmp_path)), 3, columns=["id"]),
        [(1, "1"), (2, "2"), (3, "3")],
    )


def test_type_inference_is_lossless(spark):
    rows = [
        ("1", "3000000000", "1.5", "18446744073709551615", "1234567f", None),
        (None, "1", "2", "1", "1", None),
    ]
    inferred_df = infer_types(
        create_small_df(spark, rows, ", ".join(f"c{n} string" for n in range(6)))
    )
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]


def test_gzip_log_is_read_with_schema_and_case_insensitive_header(spark, tmp_path):
    row = make_impression(1, id="007", site_id='"x,""y"""')
    (tmp_path / "log.csv.gz").write_bytes(
        gzip.compress(f"{HEADER.upper()}\n{line(row)}\n".encode())
    )
    log_df = read_log(spark, str(tmp_path / "log.csv.gz"), LineFormat(quotes=True))
    assert log_df.dtypes == list(IMPRESSIONS.items())
    assert log_df.first().asDict() == row | {"site_id": 'x,"y"'}


@pytest.mark.parametrize(
    ("quotes", "expected"), [(False, ['"open', '"b"']), (True, ["b", "c,d"])]
)
def test_unclosed_quote_does_not_consume_remaining_fields(
    spark, tmp_path, quotes, expected
):
    sites = ['"open', '"b"', '"c,d"']
    (tmp_path / "log.csv").write_text(
        "\n".join(line(make_impression(1, site_id=site)) for site in sites)
    )
    log_df = read_log(spark, str(tmp_path), LineFormat(quotes=quotes))
    assert_rows_equal(log_df.select("site_id", "c21"), [(site, 1) for site in expected])


def test_unlabelled_file_requires_header_parsing_or_matching_schema(spark, tmp_path):
    (tmp_path / "requests.csv").write_text(
        f"{','.join(REQUESTS)}\n{line(make_impression(7)).replace(',0,', ',', 1)}"
    )
    lines_df = read_lines(spark, str(tmp_path))
    row = ("7", "23032410")
    assert_rows_equal(
        parse_lines_by_header(lines_df).select("header_width", "click", "id", "hour"),
        [(23, None, *row)],
    )
    assert_rows_equal(
        read_log(spark, str(tmp_path), LineFormat(REQUESTS)).select("id", "hour"), [row]
    )
    with pytest.raises(Exception, match="header differs.*requests.csv"):
        read_log(spark, str(tmp_path)).collect()


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "100")
    header = "Hour,extra,ID,id,clic\N{KELVIN SIGN}"
    (tmp_path / "a.csv").write_text(
        "\n".join([header, *["h,x,1,2,k"] * 50, " ", header, '"h', ",, 3 ,4,k,more"])
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f"click,id\n1,5\n{header}".encode())
    )
    parsed_df = parse_lines_by_header(read_lines(spark, str(tmp_path))).select(
        "header_width", "id", "click", "hour"
    )
    other_rows = [
        (5, None, None, '"h'),
        (5, " 3 ", None, None),
        (2, "5", "1", None),
        (2, "extra", "Hour", None),
    ]
    assert_rows_equal(parsed_df, [(5, "1", None, "h")] * 50 + other_rows)


def test_preview_can_downcast_types(spark, delivered):
    preview_df = preview_records(
        read_lines(spark, delivered), columns=["id", "c14"], narrow=True
    )
    assert preview_df.dtypes == [
        ("row_no", "tinyint"),
        ("id", "string"),
        ("c14", "tinyint"),
    ]


def test_read_table_rejects_malformed_csv_value(spark, tmp_path):
    (tmp_path / "report.csv").write_text("name,N\na,1\nb,many")
    with pytest.raises(Exception, match="many"):
        read_table(spark, str(tmp_path), {"n": "int"}).collect()


def test_missing_inputs_and_columns_raise_descriptive_errors(
    spark, small_dir, tmp_path
):
    with pytest.raises(InputError, match="no input at"):
        read_lines(spark, str(tmp_path / "absent"))
    with pytest.raises(InputError, match="no input at"):
        read_table(spark, str(tmp_path), IMPRESSIONS)
    with pytest.raises(InputError, match="lacks the column.* click"):
        read_table(spark, f"{small_dir}/ad_requests.parquet", IMPRESSIONS)


def test_csv_round_trip_preserves_precision(spark, tmp_path):
    schema = {"n": "bigint", "x": "double", "name": "string"}
    rows = [(2**62 + 1, 0.1 + 0.2, ' a,"b" '), (None, math.inf, None), (-1, None, "ñ")]
    write_csv(create_small_df(spark, rows, to_ddl(schema)), str(tmp_path / "report"))
    assert set(
        map(tuple, read_csv(spark, str(tmp_path / "report"), schema).collect())
    ) == set(rows)


def test_predictions_round_trip_exactly_and_are_overwritten_per_model(
    spark, odd_dir, tmp_path
):
    def serialize_rows(df):
        return sorted(
            repr((*row[:4], row[4] is None or struct.pack("d", row[4])))
            for row in df.collect()
        )

    store_path = str(tmp_path / "store")
    predictions_df = load(spark, odd_dir, "stored_predictions")
    write_predictions(predictions_df, store_path)
    assert serialize_rows(read_predictions(spark, store_path)) == serialize_rows(
        predictions_df
    )

    updated_df = create_small_df(
        spark, [("wide", "1", 1, 1, 0.9)], to_ddl(TABLES["stored_predictions"])
    )
    write_predictions(updated_df, store_path)
    assert serialize_rows(
        read_predictions(spark, store_path, "wide")
    ) == serialize_rows(updated_df)
    assert serialize_rows(read_predictions(spark, store_path)) == serialize_rows(
        predictions_df.filter("model_name != 'wide'").union(updated_df)
    )


def test_truncated_metadata_file_is_treated_as_missing(spark, tmp_path):
    metadata_path = tmp_path / "note.json"
    assert read_json_metadata(spark, str(metadata_path)) is None
    write_note(spark, str(metadata_path), {"name": "otoño"})
    assert read_json_metadata(spark, str(metadata_path)) == {"name": "otoño"}
    metadata_path.write_bytes(metadata_path.read_bytes()[:5])
    assert read_json_metadata(spark, str(metadata_path)) is None


@pytest.mark.parametrize("bucketed_by", [None, "key"])
def test_incremental_table_merges_compacts_and_ignores_uncommitted_updates(
    spark, tmp_path, monkeypatch, bucketed_by
):
    monkeypatch.setattr("clickwise.sources.incremental.FAN_IN", 2)
    schema = {"key": "int", "n": "bigint"}
    sum_by_key = partial(aggregate, by=["key"], expressions={"n": "sum(n)"})
    table = IncrementalTable(spark, str(tmp_path), schema, sum_by_key, bucketed_by)
    assert table.read().count() == 0
    for version in range(1, 8):
        assert table.update(
            version, create_small_df(spark, [(version % 2, version)], to_ddl(schema))
        )
        assert table.version() == version
    assert not table.update(7, create_small_df(spark, [(1, 100)], to_ddl(schema)))
    assert_rows_equal(table.read(), [(0, 12), (1, 16)])
    assert_rows_equal(table.read(version=3), [(0, 2), (1, 4)])
    assert [int(directory[-9:]) for directory in table.superseded_folders()] == [
        1,
        2,
        3,
        5,
    ]

    (tmp_path / "update-000000007" / "_COMMITTED").unlink()
    assert_rows_equal(table.read(), [(0, 12), (1, 9)])


@pytest.fixture
def large_gzip(tmp_path, setting, monkeypatch):
    """Return a directory with a small uncompressed CSV and a gzip file that exceeds the maximum partition size."""
    setting("spark.sql.files.maxPartitionBytes", "1k")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("clickwise.sources.text.LINES_PER_BLOCK", 20)
    lines = [
        HEADER.upper(),
        *(line(make_impression(i, c14=None)) for i in range(1, 3000)),
        "",
    ]
    lines.append(line(make_impression(3000, app_id='"a,""b"')))
    (tmp_path / "large.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    (tmp_path / "small.csv").write_text(f"{HEADER}\n{line(make_impression(0))}")
    return str(tmp_path)


@pytest.mark.parametrize(
    "read",
    [partial(read_log, form=LineFormat(quotes=True)), read_lines],
    ids=["table", "lines"],
)
def test_large_gzip_file_is_repartitioned_without_changing_rows(
    spark, large_gzip, setting, read
):
    repartitioned_df = read(spark, large_gzip).drop("line_no")
    assert largest_task_share(repartitioned_df) < 1 / 4
    actual = collect_sorted_rows(repartitioned_df)
    setting("spark.sql.files.maxPartitionBytes", "1g")
    assert (
        actual == collect_sorted_rows(read(spark, large_gzip).drop("line_no"))
        and len(actual) > 3000
    )


def test_large_gzip_file_with_mismatched_header_is_rejected(
    spark, large_gzip, tmp_path
):
    content = gzip.decompress((tmp_path / "large.csv.gz").read_bytes())
    (tmp_path / "other.csv.gz").write_bytes(
        gzip.compress(content.replace(b"ID,CLICK", b"CLICK,ID")[:-20_000])
    )
    with pytest.raises(Exception, match="header differs"):
        read_log(spark, large_gzip).collect()
