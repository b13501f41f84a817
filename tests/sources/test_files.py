"""Tests for reading and writing files. All malformed files are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from martspark.plans.upkeep.tables import csv_load, json_load
from martspark.sources import files
from martspark.sources.inputs import read_input
from tests.awkward_inputs import TEXTS
from tests.helpers import collect_sorted_rows

ORDER_SCHEMA = "id int, day date, name string, price decimal(10,2)"
HEADER = "id;day;name;price"


@pytest.fixture
def load(spark, warehouse, tmp_path):
    """Return a function that runs a job to load the files in ``tmp_path`` into the ``loaded`` table."""
    return lambda job, **options: job(
        spark, warehouse.root, source=str(tmp_path), table="loaded", **options
    )


@pytest.mark.parametrize(
    "file_format",
    [files.CSV, files.JSON_LINES, files.PARQUET],
    ids=["csv", "jsonl", "parquet"],
)
def test_round_trip_preserves_all_values(spark, frame, tmp_path, file_format):
    schema = "id int, text string, at timestamp_ntz, number double"
    numbers = [math.nan, -math.inf, 0.1 + 0.2, None]
    dst_gap_ts = datetime(2026, 3, 8, 2, 30, 0, 1)
    source_df = frame(
        [
            (i, text, dst_gap_ts, numbers[i % 4])
            for i, text in enumerate([*TEXTS, None])
        ],
        schema,
    )
    files.write_files(source_df, str(tmp_path / "copy"), file_format)
    round_trip_df = files.read_files(spark, str(tmp_path / "copy"), schema, file_format)
    assert repr(collect_sorted_rows(round_trip_df)) == repr(
        collect_sorted_rows(source_df)
    )


def test_loads_typed_rows_from_csv_with_legacy_encoding_and_crlf(load, spark, tmp_path):
    text = f'{HEADER}\r\n1;2026-01-02;"Šõdur; ""Ž""";1.50\r\n2;;"";\r\n'
    (tmp_path / "orders.csv").write_bytes(text.encode("cp1257"))
    for _ in range(2):
        orders_df = load(
            csv_load, schema=ORDER_SCHEMA, separator=";", encoding="windows-1257"
        )
    assert collect_sorted_rows(orders_df) == [
        (1, date(2026, 1, 2), 'Šõdur; "Ž"', Decimal("1.50")),
        (2, None, "", None),
    ]
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\nx;;;",
        f"{HEADER}\n1;;",
        f"{HEADER}\n1;;;;",
        f"{HEADER}\n1;2026-02-30;;",
        "id;name;day;price\n1;;;",
    ],
    ids=["not_a_number", "too_short", "too_long", "impossible_date", "wrong_header"],
)
def test_malformed_csv_fails_entire_load(load, warehouse, tmp_path, text):
    (tmp_path / "good.csv").write_text(f"{HEADER}\n1;;;\n")
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(csv_load, schema=ORDER_SCHEMA, separator=";")
    assert not warehouse.table("loaded").exists()


def test_json_load_accepts_top_level_array_object_or_null(load, tmp_path):
    documents = [
        '[\n{"id": 1, "name": "Õ"},\n{"id": 1, "name": "Õ"},\n{}\n]',
        '{\n"id": 2\n}',
        " null\n",
        "[]",
    ]
    for i, document in enumerate(documents):
        (tmp_path / f"{i}.json").write_text(document, encoding="utf-8")
    assert collect_sorted_rows(load(json_load, schema="id int, name string")) == [
        (1, "Õ"),
        (1, "Õ"),
        (2, None),
    ]


@pytest.mark.parametrize("document", ['[{"id": 1}, {"id"', '{"id": "one"}'])
def test_malformed_json_fails_load_with_file_name_in_error(load, tmp_path, document):
    (tmp_path / "damaged.json").write_text(document)
    with pytest.raises(Exception, match="Malformed JSON document in .*damaged.json"):
        load(json_load, schema="id int")


def test_query_csv_infers_schema_with_column_type_overrides(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "id,day,amount\n1,2026-01-02,1234567890123456.78\n"
    )
    df = files.query_csv(spark, str(tmp_path), {"amount": "decimal(18,2)"})
    assert collect_sorted_rows(df) == [
        (1, date(2026, 1, 2), Decimal("1234567890123456.78"))
    ]
    with pytest.raises(ValueError, match="no column"):
        files.query_csv(spark, str(tmp_path), {"total": "double"})


def test_read_input_detects_file_format(spark, tmp_path):
    (tmp_path / "shop_stores.csv").write_text(
        "line_no,store_id,store_name,store_city,store_region\n1,S,Kiosk,,North\n"
    )
    assert collect_sorted_rows(read_input(spark, str(tmp_path), "shop_stores")) == [
        (1, "S", "Kiosk", None, "North")
    ]
    with pytest.raises(FileNotFoundError, match="shop_products"):
        read_input(spark, str(tmp_path), "shop_products")
