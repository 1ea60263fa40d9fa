"""Upload parsing on invented CSV lines (made up for the test, including broken ones)."""

from decimal import Decimal

from sellerlens.sources import upload

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
ID = "a" * 32


def _lines(spark, files):
    rows = [(name, n + 1, line) for name, lines in files.items() for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_quoting_nulls_and_line_ends(spark):
    lines = _lines(spark, {"sellers_001.csv": [
        SELLER_HEADER + "\r",
        f'{ID},01234,"campo, velho",QP\r',
        f'{"b" * 32},,"o ""velho"" xano",QP',
        f'{"c" * 32},12345,"",',
        "",
    ]})
    report = upload.file_report(lines).collect()
    assert [(r["loaded"], r["data_rows"]) for r in report] == [(True, 3)]
    rows = sorted(upload.loaded_rows(lines, "sellers").collect())
    assert rows[0] == (ID, "01234", "campo, velho", "QP")
    assert rows[1] == ("b" * 32, None, 'o "velho" xano', "QP")
    assert rows[2] == ("c" * 32, "12345", "", None)


def test_bad_lines_reject_the_whole_file(spark):
    item_header = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value"
    good = f"{ID},1,{ID},{ID},2018-01-02 03:04:05,10.50,1.00"
    lines = _lines(spark, {
        "order_items_001.csv": [item_header, good,
                                f"{ID},2,{ID},{ID},2018-02-30 00:00:00,1.00,1.00",      # impossible date
                                f"{ID},3,{ID},{ID},2018-01-02 03:04:05,100000000.00,1.00",  # too wide
                                f"{ID},4,{ID},{ID},2018-01-02 03:04:05,abc,1.00",        # not a number
                                f"{ID},5,{ID},{ID},2018-01-02 03:04:05,1.00",            # missing field
                                f",6,{ID},{ID},2018-01-02 03:04:05,1.00,1.00",           # null key
                                f"{ID}x,7,{ID},{ID},2018-01-02 03:04:05,1.00,1.00"],     # id too long
        "order_items_002.csv": [item_header, good, good.replace(",10.50,", ",11.00,")],  # repeated key
        "order_items_003.csv": [item_header],
        "order_items_004.csv": [item_header, good],
    })
    bad = {(r["line_no"], r["reason"], r["column_name"]) for r in upload.bad_lines(lines).collect()}
    assert bad == {(3, "bad_value", "shipping_limit_date"), (4, "bad_value", "price"), (5, "bad_value", "price"),
                   (6, "field_count", None), (7, "null_key", "order_id"), (8, "too_long", "order_id")}
    report = {r["file_name"]: (r["loaded"], r["data_rows"]) for r in upload.file_report(lines).collect()}
    assert report == {"order_items_001.csv": (False, 7), "order_items_002.csv": (False, 2),
                      "order_items_003.csv": (True, 0), "order_items_004.csv": (True, 1)}
    rows = upload.loaded_rows(lines, "order_items").collect()
    assert len(rows) == 1 and rows[0]["price"] == Decimal("10.50")
