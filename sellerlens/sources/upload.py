"""Parse uploaded CSV files, stored one line per row, into the typed tables.

A file's lines in line_no order form one CSV text whose name prefix
(``sellers_``, ``orders_``, ``order_items_``) names the target table; fields
bind by position and line 1 is the header. Parsing is per line with JVM-side
expressions (a field-splitting regular expression and higher-order
functions), so files of any size parse in parallel and no file passes
through one task or the driver. Per-file verdicts are plain aggregates.

Field rules: an empty unquoted field is NULL, a quoted one the empty string;
doubled quotes inside quotes stand for one quote. A data line is bad when its
field count is wrong, a key is NULL, text is wider than declared, or a value
does not parse or has an unclosed quote. A file with a bad line, or with a key repeated inside it,
loads nothing; every line of the other files loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.sources.tables import ITEMS_SCHEMA, ORDERS_SCHEMA, SELLERS_SCHEMA

# One field after its comma: a quoted run (doubled quotes allowed) that ends
# the field, or any run without commas. The line gets a leading comma, so every
# match is at least one character long and empty fields are never skipped.
# The possessive runs keep the match from nesting, so a field may be very long.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'
QUOTED_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"$'
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
INT_PATTERN = r"^[0-9]+$"
PRICE_PATTERN = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?$"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str            # "text", "int", "time" or "price"
    width: int | None = None
    key: bool = False


# Target tables in column order, with the widths and keys the loader enforces.
TARGETS = {
    "sellers": (SELLERS_SCHEMA, [
        Field("seller_id", "text", 32, True), Field("seller_zip_code_prefix", "text", 5),
        Field("seller_city", "text", 50), Field("seller_state", "text", 2)]),
    "orders": (ORDERS_SCHEMA, [
        Field("order_id", "text", 32, True), Field("customer_id", "text", 32),
        Field("order_status", "text", 20), Field("order_purchase_timestamp", "time"),
        Field("order_approved_at", "time"), Field("order_delivered_carrier_date", "time"),
        Field("order_delivered_customer_date", "time"), Field("order_estimated_delivery_date", "time")]),
    "order_items": (ITEMS_SCHEMA, [
        Field("order_id", "text", 32, True), Field("order_item_id", "int", None, True),
        Field("product_id", "text", 32), Field("seller_id", "text", 32),
        Field("shipping_limit_date", "time"), Field("price", "price"), Field("freight_value", "price")]),
}

def target_of_file() -> Column:
    """Target table named by the file name prefix; empty for other files."""
    return F.regexp_extract(F.col("file_name"), r"^(sellers|orders|order_items)_", 1)


def raw_fields(line: Column) -> Column:
    """Array of field texts as they stand in the line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def split_fields(raw: Column) -> Column:
    """Array of field values: quotes removed, ``""`` unescaped, empty unquoted -> NULL."""
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    ).when(f == "", F.lit(None).cast("string")).otherwise(f))


def _parsed(value: Column, field: Field) -> Column:
    if field.kind == "int":
        return F.when(value.rlike(INT_PATTERN), value.try_cast("int"))
    if field.kind == "time":
        return F.when(value.rlike(TIME_PATTERN), value.try_cast("timestamp_ntz"))
    if field.kind == "price":
        return F.when(value.rlike(PRICE_PATTERN), value.try_cast("decimal(10,2)"))
    return value


def _problem(value: Column, field: Field) -> Column:
    """Why this field makes the line bad, or NULL."""
    checks = []
    if field.key:
        checks.append((value.isNull(), "null_key"))
    if field.width is not None:
        checks.append((F.char_length(value) > field.width, "too_long"))
    if field.kind != "text":
        checks.append((value.isNotNull() & _parsed(value, field).isNull(), "bad_value"))
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def data_lines(upload_lines: DataFrame) -> DataFrame:
    """Non-empty data lines with their target table and split fields."""
    line = F.regexp_replace(F.col("line"), "\r$", "")
    return (upload_lines
            .withColumn("target_table", target_of_file())
            .filter((F.col("target_table") != "") & (F.col("line_no") > 1))
            .withColumn("line", line)
            .filter(F.col("line") != "")
            .withColumn("raw", raw_fields(F.col("line")))
            .withColumn("fields", split_fields(F.col("raw"))))


def check_lines(lines: DataFrame, target: str) -> DataFrame:
    """Lines of one target table with ``reason`` / ``column_name`` (NULL when good),
    the typed columns and the key, from parsed values, used to find keys repeated in a file."""
    _, fields = TARGETS[target]
    values = [F.get(F.col("fields"), i) for i in range(len(fields))]
    problems = []
    for i, (value, field) in enumerate(zip(values, fields)):
        raw = F.get(F.col("raw"), i)
        unclosed = raw.startswith('"') & ~raw.rlike(QUOTED_PATTERN)
        reason = F.when(unclosed, "bad_value").otherwise(_problem(value, field))
        problems.append(F.when(reason.isNotNull(), F.struct(reason.alias("reason"), F.lit(field.name).alias("column_name"))))
    arity_ok = F.size("fields") == len(fields)
    first = F.coalesce(*problems)
    verdict = F.when(~arity_ok, F.struct(F.lit("field_count").alias("reason"),
                                         F.lit(None).cast("string").alias("column_name"))).otherwise(first)
    key = F.concat_ws("|", *[_parsed(v, f).cast("string") for v, f in zip(values, fields) if f.key])
    typed = [_parsed(v, f).alias(f.name) for v, f in zip(values, fields)]
    return (lines.filter(F.col("target_table") == target)
            .select("file_name", "line_no", "target_table", verdict.alias("_bad"), key.alias("_key"), *typed)
            .select("file_name", "line_no", "target_table", F.col("_bad.reason").alias("reason"),
                    F.col("_bad.column_name").alias("column_name"), "_key",
                    *[f.name for f in fields]))


def all_checked(upload_lines: DataFrame) -> dict[str, DataFrame]:
    lines = data_lines(upload_lines)
    return {t: check_lines(lines, t) for t in TARGETS}


def bad_lines(upload_lines: DataFrame, checked: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every bad data line with its reason and first failing column."""
    checked = checked or all_checked(upload_lines)
    parts = [c.filter(F.col("reason").isNotNull())
             .select("file_name", "line_no", "reason", "column_name")
             for c in checked.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_report(upload_lines: DataFrame, checked: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per upload file: target table, whether it loads, and its data rows."""
    files = (upload_lines.withColumn("target_table", target_of_file())
             .filter(F.col("target_table") != "")
             .groupBy("file_name", "target_table")
             .agg(F.count_if((F.col("line_no") > 1)
                             & (F.regexp_replace(F.col("line"), "\r$", "") != "")).alias("data_rows")))
    rejected = None
    for lines in (checked or all_checked(upload_lines)).values():
        bad = lines.filter(F.col("reason").isNotNull()).select("file_name")
        repeated = (lines.filter(F.col("reason").isNull())
                    .groupBy("file_name", "_key").count().filter(F.col("count") > 1).select("file_name"))
        part = bad.unionByName(repeated)
        rejected = part if rejected is None else rejected.unionByName(part)
    rejected = rejected.distinct().withColumn("_rejected", F.lit(True))
    return (files.join(rejected, "file_name", "left")
            .select("file_name", "target_table", F.col("_rejected").isNull().alias("loaded"),
                    F.col("data_rows").cast("long").alias("data_rows")))


def loaded_rows(upload_lines: DataFrame, target: str, report: DataFrame | None = None,
                with_source: bool = False, checked: dict[str, DataFrame] | None = None) -> DataFrame:
    """Typed rows of the accepted files of one target table, one per data line."""
    schema, fields = TARGETS[target]
    report = report if report is not None else file_report(upload_lines, checked)
    accepted = report.filter("loaded").select("file_name")
    lines = checked[target] if checked else check_lines(data_lines(upload_lines), target)
    rows = lines.join(accepted, "file_name", "left_semi")
    cols = [F.col(f.name).cast(schema[f.name].dataType) for f in fields]
    extra = ["file_name", "line_no"] if with_source else []
    return rows.select(*extra, *cols)
