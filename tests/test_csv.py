"""CSV loading on invented rows (made up for the test), including awkward text."""

import os
import tempfile
from decimal import Decimal

import pytest

from sellerlens.sources import csv

ID = "f" * 32


def _write(folder, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_sellers_round_trip_keeps_text_exactly(spark):
    folder = _write(tempfile.mkdtemp(prefix="csv-"), "seller_id,seller_zip_code_prefix,seller_city,seller_state\r\n"
                    f'{ID},01234,"campo, velho / qp",QP\r\n'
                    f'{"e" * 32},,"o ""velho""  xano",RJ\r\n'
                    f'{"d" * 32},12345,"",\r\n'
                    f'{"c" * 32},54321,são jose´,SP\r\n')
    rows = sorted(csv.read_csv(spark, folder, "sellers").collect())
    assert rows == sorted([(ID, "01234", "campo, velho / qp", "QP"), ("e" * 32, None, 'o "velho"  xano', "RJ"),
                           ("d" * 32, "12345", "", None), ("c" * 32, "54321", "são jose´", "SP")])
    target = tempfile.mkdtemp(prefix="refresh-")
    csv.full_refresh(csv.read_csv(spark, folder, "sellers"), target)
    csv.full_refresh(csv.read_csv(spark, folder, "sellers"), target)
    assert spark.read.parquet(target).count() == 4


def test_bad_price_fails_a_full_read(spark):
    folder = _write(tempfile.mkdtemp(prefix="csv-"),
                    "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
                    f"{ID},1,{ID},{ID},2018-01-02 03:04:05,12.50,1.00\n"
                    f"{ID},2,{ID},{ID},2018-01-02 03:04:05,abc,1.00\n")
    with pytest.raises(Exception):
        csv.validated(csv.read_csv(spark, folder, "order_items"))


def test_items_parse_typed_values(spark):
    folder = _write(tempfile.mkdtemp(prefix="csv-"),
                    "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
                    f"{ID},1,{ID},{ID},2018-01-02 03:04:05,12.50,\n")
    row = csv.validated(csv.read_csv(spark, folder, "order_items")).first()
    assert (row["order_item_id"], row["price"], row["freight_value"]) == (1, Decimal("12.50"), None)


def test_create_tables_is_idempotent(spark):
    location = tempfile.mkdtemp(prefix="tables-")
    csv.create_tables(spark, location)
    csv.create_tables(spark, location)
    assert {"sellers", "order_headers", "order_items"} <= {t.name for t in spark.catalog.listTables()}
