"""Test Parquet, JDBC and CSV sources and JSON payload decoding. Malformed input is synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, spark_partition_id

from reelhouse.loading.uploads import land_upload_files
from reelhouse.operators.frames import create_literal_df
from reelhouse.plans.queries import read_source
from reelhouse.schema import (
    BIGINT,
    FILMS,
    ORDER_UPLOADS_SCHEMA,
    TICKET_ORDERS,
    struct_of,
)
from reelhouse.sources.base import MissingColumnsError
from reelhouse.sources.csv_files import write_csv
from reelhouse.sources.feed import decode_payload, json_content, payload_fields
from reelhouse.sources.folder import ParquetFolder
from reelhouse.sources.jdbc import JdbcDatabase
from reelhouse.storage.tables import AtomicTable
from tests.support import collect_sorted_rows


@pytest.fixture
def database(spark) -> JdbcDatabase:
    """Return an embedded in-memory Derby database (bundled with Spark; no server or open port)."""
    return JdbcDatabase(
        spark, f"jdbc:derby:memory:{uuid4().hex};create=true", readers=4
    )


def uppercase_column_names(df):
    """Uppercase column names to match how Derby normalizes unquoted identifiers."""
    return df.toDF(*map(str.upper, df.columns))


@pytest.mark.parametrize("readers", ["1", "5"])
def test_jdbc_and_parquet_sources_return_same_rows(spark, awkward, database, readers):
    parquet_df = read_source(spark, awkward)
    database.overwrite("ticket_orders", uppercase_column_names(parquet_df))
    jdbc_df = read_source(spark, database.url, numPartitions=readers)
    assert jdbc_df.dtypes == parquet_df.dtypes
    assert jdbc_df.rdd.getNumPartitions() == int(readers)
    assert collect_sorted_rows(jdbc_df) == collect_sorted_rows(parquet_df)


@pytest.mark.parametrize(
    ("keys", "largest_share"),
    [
        ([-(2**63), *range(-400, 400), 2**63 - 1, None], 0.35),
        ([7] * 300 + list(range(0, 6000, 10)), 0.45),
        ([7, 7], 1),
        ([None], 1),
    ],
)
def test_jdbc_partitions_balance_sparse_and_duplicate_keys(
    spark, database, keys, largest_share
):
    source_df = create_literal_df(spark, zip(keys), "ID bigint")
    database.overwrite("things", source_df)
    jdbc_df = database.read("things", struct_of(id=BIGINT))
    assert collect_sorted_rows(jdbc_df) == collect_sorted_rows(source_df)
    partition_sizes = jdbc_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= largest_share * len(keys)


def test_missing_column_error_names_table_and_column(
    spark, awkward, database, tmp_path
):
    incomplete_df = uppercase_column_names(
        read_source(spark, awkward).drop("total_price").limit(0)
    )
    ParquetFolder(spark, str(tmp_path)).overwrite("ticket_orders", incomplete_df)
    database.overwrite("ticket_orders", incomplete_df)
    for source in (str(tmp_path), database.url):
        with pytest.raises(MissingColumnsError, match="ticket_orders.*total_price"):
            read_source(spark, source)


def test_jdbc_repr_omits_credentials(spark):
    # Dummy password used only in this test.
    database = JdbcDatabase(
        spark, "jdbc:x://host?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)


@pytest.mark.parametrize("files", [1, 7])
def test_csv_round_trip_preserves_all_upload_fields(spark, awkward, tmp_path, files):
    uploads_df = ParquetFolder(spark, awkward)["order_uploads"]
    write_csv(uploads_df.repartition(files), f"{tmp_path}/files")
    landed_df = land_upload_files(spark, f"{tmp_path}/files", f"{tmp_path}/table")
    assert collect_sorted_rows(landed_df) == collect_sorted_rows(uploads_df)


@pytest.mark.parametrize(
    "flaw",
    [("full_name,email", "email,full_name"), (",payment_status", ""), ("\n", "\r\n")],
)
def test_invalid_csv_header_rejects_upload_and_preserves_table(spark, tmp_path, flaw):
    csv_dir = tmp_path / "files"
    table_path = f"{tmp_path}/table"
    csv_dir.mkdir()
    csv_text = (
        ",".join(ORDER_UPLOADS_SCHEMA.names)
        + '\n1,1,2025-03-09T02:30:00,,,"",,,,,NULL,\n'
    )
    (csv_dir / "good.csv").write_text(csv_text)
    expected = [
        (1, 1, datetime(2025, 3, 9, 2, 30), None, None, "", *[None] * 4, "NULL", None)
    ]
    assert (
        collect_sorted_rows(land_upload_files(spark, str(csv_dir), table_path))
        == expected
    )

    (csv_dir / "flawed.csv").write_text(csv_text.replace(*flaw))
    with pytest.raises(Exception, match="flawed.csv"):
        land_upload_files(spark, str(csv_dir), table_path)
    assert (
        collect_sorted_rows(AtomicTable(spark, table_path, ORDER_UPLOADS_SCHEMA).read())
        == expected
    )


def make_feed_df(spark, payloads):
    return create_literal_df(spark, enumerate(payloads), "lsn bigint, payload string")


def test_payload_must_be_single_valid_json_object(spark):
    valid = '{"order_id":1}'
    invalid = [
        None,
        "",
        "null",
        "1",
        '"x"',
        "[]",
        f"[{valid}]",
        valid[:-1],
        "{'order_id':1}",
    ]
    invalid += [
        valid + tail for tail in ("x", "}", "]", valid, f",{valid}", ',"more":2')
    ]
    invalid += [
        valid[:-1] + tail for tail in (",}", ',"a":NaN}', ',"a":"\\x"}', ',"a":{"b":1}')
    ]
    feed_df = make_feed_df(spark, invalid)
    decoded_df = decode_payload(feed_df, TICKET_ORDERS.pick("order_id"))
    assert collect_sorted_rows(decoded_df.select("readable", "order_id")) == [
        (False, None)
    ] * len(invalid)
    assert payload_fields(feed_df).count() == 0


def test_type_mismatch_nulls_only_affected_field(spark):
    fields = TICKET_ORDERS.pick(
        "number_of_tickets", "total_price", "order_time", "payment_status"
    )
    valid_row = (2, Decimal("99999.99"), datetime(2025, 3, 9, 2, 30, 0, 1), "")
    cases = {
        ("2", "99999.99", '"2025-03-09T02:30:00.000001"', '""'): valid_row,
        ('"2"', '"1.50"', "20250309", '"PAID"'): (None, None, None, "PAID"),
        ("2.5", "7", '"2025-02-30T00:00:00"', "5"): (None, Decimal(7), None, None),
        ("2147483648", "100000", '"2025"', '{"a":"b"}'): (None, None, None, None),
        ('{"a":[1]}', "true", "null", '"null"'): (None, None, None, "null"),
    }
    payloads = (
        " {"
        + ",".join(f'"{field.name}":{value}' for field, value in zip(fields, inputs))
        + "}\n"
        for inputs in cases
    )
    decoded_df = decode_payload(make_feed_df(spark, payloads), fields).drop("payload")
    assert collect_sorted_rows(decoded_df) == [
        (lsn, True, *row) for lsn, row in enumerate(cases.values())
    ]


def test_duplicate_json_keys_are_readable_regardless_of_selected_fields(spark):
    payloads = [
        '{"order_id":0,"number_of_tickets":"2","x":1,"x":null}',
        '{"g":{"a":1,"a":2},"order_id":1}',
        '{"payment_status":[{"a":1,"a":2},3],"total_price":{"a":{"b":1,"b":2}},"order_id":2}',
        '{"order_id":9,"payment_status":"PAID","payment_status":null,"order_id":3}',
    ]
    feed_df = make_feed_df(spark, payloads)
    for fields in (TICKET_ORDERS.pick("order_id"), TICKET_ORDERS.fields):
        decoded_df = decode_payload(feed_df, fields).drop("payload")
        assert collect_sorted_rows(decoded_df) == [
            (n, True, n, *[None] * (len(fields) - 1)) for n in range(4)
        ]
    fields_df = (
        payload_fields(feed_df)
        .where("lsn < 2")
        .select("field", json_content(col("value")))
    )
    assert collect_sorted_rows(fields_df) == [
        ("g", '{"a":1,"a":2}'),
        ("number_of_tickets", "2"),
        ("order_id", "0"),
        ("order_id", "1"),
        ("x", None),
    ]


def test_date_or_timestamp_with_trailing_characters_decodes_to_null(spark):
    payloads = [
        '{"release_date":"2025-03-09 junk","created_at":"2025-03-09T02:30:00+07:00"}',
        '{"release_date":"2025-03-09T02:30:00","created_at":"2025-03-09T02:30:00 junk"}',
    ]
    decoded_df = decode_payload(
        make_feed_df(spark, payloads), FILMS.pick("release_date", "created_at")
    )
    assert (
        collect_sorted_rows(decoded_df.drop("lsn", "payload"))
        == [(True, None, None)] * 2
    )
