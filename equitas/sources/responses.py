"""Stored data-request responses -> typed feed rows, and the responses that cannot be used.

Each body is parsed once into a VARIANT (``try_parse_json``): an unparsable
body becomes NULL instead of failing the job, so one bad response never stops
the other symbols.  Records are then read field by field against declared
types, so one odd field nulls only itself.  The work is per response and per
record, with no shuffle; a large body is one row, parsed where it lies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equitas import config
from equitas.functions.numeric import parse_number, strip_space
from equitas.operators.bars import parse_feed_date
from equitas.operators.revenue import month_start

TAIWAN_DATASETS = ("tw_price", "tw_income", "tw_balance", "tw_month_revenue")
US_PRICE = "us_price"

REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
#: The item that is put after each body when it is parsed.
AFTER_BODY = "end of the response body"

# Declared record schemas, field names as the feeds send them.  Each record is
# read field by field against these types, so a field that does not fit its
# type becomes NULL alone instead of voiding the whole response.
TW_PRICE_RECORD = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("Trading_Volume", T.LongType()),
    ]
)
US_PRICE_RECORD = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("changePercent", T.DoubleType()),
        T.StructField("vwap", T.DoubleType()),
    ]
)
# ``value`` is a JSON number or text; it is read by ``statement_value``.
STATEMENT_RECORD = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", T.VariantType()),
    ]
)
REVENUE_RECORD = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("revenue_month", T.IntegerType()),
        T.StructField("revenue_year", T.IntegerType()),
    ]
)


def _field(record: Column, name: str, type_: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", type_)


def _typed(record: Column, schema: T.StructType) -> dict[str, Column]:
    """The record's fields read against ``schema``, one column per field."""
    return {f.name: _field(record, f.name, f.dataType.simpleString()) for f in schema.fields}


def _parsed(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the body as VARIANT, NULL if not JSON) and ``lead`` (first non-blank character).

    The parser ignores what follows a complete value.  Each body is therefore
    parsed as the first of two items of an array: whatever follows the value in
    the body either breaks the array or keeps the second item from its place.
    Of a key that comes twice in an object the last value counts, which the
    session has to allow.  The result passes through ``inline``, which keeps it
    as a column: later steps read it instead of parsing again.
    """
    responses.sparkSession.conf.set(REPEATED_KEYS_CONF, True)
    body = F.col("body")
    parsed = F.struct(
        F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{AFTER_BODY}"]'))).alias("_items"),
        F.regexp_extract(body, r"^[ \t\r\n]*(.)", 1).alias("lead"),
    )
    whole = F.try_variant_get("_items", "$[1]", "string") == AFTER_BODY
    doc = F.when(whole, F.try_variant_get("_items", "$[0]", "variant"))
    kept = [name for name in responses.columns if name != "body"]
    return responses.select(*kept, F.inline(F.array(parsed))).withColumn("doc", doc).drop("_items")


def _records(doc: Column, taiwan: bool) -> Column:
    """The record array: ``$.data`` of a Taiwan envelope or the whole body of a US array."""
    path = "$.data" if taiwan else "$"
    return F.try_variant_get(doc, path, "array<variant>")


def _rejection(dataset: Column, doc: Column, lead: Column, records_tw: Column, records_us: Column) -> Column:
    """Reason a response is unusable, first that applies, or NULL."""
    taiwan = dataset.isin(*TAIWAN_DATASETS)
    us = dataset == US_PRICE
    missing_field = F.exists(
        records_tw,
        lambda r: _field(r, "revenue", "variant").isNull() | _field(r, "revenue_month", "variant").isNull(),
    )
    return (
        F.when(~(taiwan | us), F.lit(None).cast("string"))
        .when(doc.isNull(), "unparsable")
        .when(taiwan & (lead != "{"), "wrong_shape")
        .when(us & (lead != "["), "wrong_shape")
        .when(taiwan & records_tw.isNull(), "no_data")
        .when(taiwan & (F.size(records_tw) == 0), "empty")
        .when(us & (F.size(records_us) == 0), "empty")
        .when((dataset == "tw_month_revenue") & missing_field, "missing_field")
    )


def classify(responses: DataFrame) -> DataFrame:
    """Every response with its record array and ``reason`` (NULL when usable)."""
    parsed = _parsed(responses)
    records_tw = _records(F.col("doc"), taiwan=True)
    records_us = _records(F.col("doc"), taiwan=False)
    records = F.when(F.col("dataset") == US_PRICE, records_us).otherwise(records_tw)
    reason = _rejection(F.col("dataset"), F.col("doc"), F.col("lead"), records_tw, records_us)
    return parsed.select(
        "response_id", "symbol", "dataset", "requested_at", records.alias("records"), reason.alias("reason")
    )


def payload_rejects(responses: DataFrame) -> DataFrame:
    """One row per unusable response: ``(response_id, symbol, dataset, reason)``."""
    return classify(responses).where(F.col("reason").isNotNull()).select("response_id", "symbol", "dataset", "reason")


def _usable(responses: DataFrame, dataset: str) -> DataFrame:
    """Usable responses of one dataset, exploded to one row per record with its 1-based ``seq``."""
    ok = classify(responses.where(F.col("dataset") == dataset)).where(F.col("reason").isNull())
    return ok.select(
        "response_id", "symbol", "requested_at", F.posexplode("records").alias("pos", "r")
    ).withColumn("seq", (F.col("pos") + 1).cast("bigint"))


def _record_date(floor: dt.date | None) -> tuple[Column, Column]:
    date = parse_feed_date(_field(F.col("r"), "date", "string"))
    cond = date.isNotNull()
    if floor is not None:
        cond = cond & (date >= F.lit(floor))
    return date, cond


def ingest_prices_envelope(responses: DataFrame, floor: dt.date = config.PRICE_FLOOR) -> DataFrame:
    """Taiwan daily-price envelopes -> one row per record dated on or after ``floor``; no dedup."""
    rows = _usable(responses, "tw_price")
    date, keep = _record_date(floor)
    f = _typed(F.col("r"), TW_PRICE_RECORD)
    return rows.where(keep).select(
        "response_id",
        "symbol",
        date.alias("date"),
        f["open"].alias("open"),
        f["max"].alias("high"),
        f["min"].alias("low"),
        f["close"].alias("close"),
        f["Trading_Volume"].alias("volume"),
    )


def ingest_prices_array(responses: DataFrame) -> DataFrame:
    """US daily-price arrays -> typed rows with the extra fields; symbol trimmed and upper-cased."""
    rows = _usable(responses, US_PRICE)
    date, keep = _record_date(None)
    f = _typed(F.col("r"), US_PRICE_RECORD)
    return rows.where(keep).select(
        "response_id",
        F.upper(strip_space(F.col("symbol"))).alias("symbol"),
        date.alias("date"),
        *[f[c].alias(c) for c in ("open", "high", "low", "close", "volume", "change")],
        f["changePercent"].alias("change_percent"),
        f["vwap"].alias("vwap"),
        "requested_at",
        "seq",
    )


def statement_value(raw: Column) -> Column:
    """A JSON number as is; a JSON string by the strict plain-number rule; anything else NULL."""
    kind = F.schema_of_variant(raw)
    as_text = F.try_variant_get(raw, "$", "string")
    is_number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return F.when(kind == "STRING", parse_number(as_text)).when(is_number, F.try_variant_get(raw, "$", "double"))


def ingest_statement(responses: DataFrame, dataset: str, floor: dt.date = config.STATEMENT_FLOOR) -> DataFrame:
    """Statement responses -> long rows ``(response_id, symbol, date, type, value, seq)``."""
    rows = _usable(responses, dataset)
    date, keep = _record_date(floor)
    f = _typed(F.col("r"), STATEMENT_RECORD)
    return rows.where(keep).select(
        "response_id",
        "symbol",
        date.alias("date"),
        f["type"].alias("type"),
        statement_value(f["value"]).alias("value"),
        "seq",
    )


def ingest_income(responses: DataFrame) -> DataFrame:
    return ingest_statement(responses, "tw_income")


def ingest_balance(responses: DataFrame) -> DataFrame:
    return ingest_statement(responses, "tw_balance")


def ingest_monthly_revenue(responses: DataFrame) -> DataFrame:
    """Monthly-revenue responses -> one row per record with a valid month and year."""
    rows = _usable(responses, "tw_month_revenue")
    f = _typed(F.col("r"), REVENUE_RECORD)
    revenue_date = month_start(f["revenue_year"], f["revenue_month"])
    return rows.select(
        "response_id",
        "symbol",
        revenue_date.alias("revenue_date"),
        f["revenue"].alias("revenue"),
        parse_feed_date(f["date"]).alias("published"),
    ).where(F.col("revenue_date").isNotNull())
