"""Company lists: the exchanges' published lists as tables, or as headed CSV files.

Codes and names are kept as text exactly as published: codes such as ``0050``
must never become numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header labels of the published CSV lists: company code and company name.
CSV_CODE_HEADER = "公司代號"
CSV_NAME_HEADER = "公司名稱"
# Column -> header of the published CSV lists.
PUBLISHED_HEADERS = {
    "company_code": CSV_CODE_HEADER,
    "report_date": "出表日期",
    "company_name": CSV_NAME_HEADER,
    "short_name": "公司簡稱",
    "industry": "產業別",
    "founded_date": "成立日期",
    "listing_date": "上市日期",
    "paid_in_capital": "實收資本額",
    "par_value": "普通股每股面額",
}
_BOM = "﻿"


def read_company_csv(
    spark: SparkSession,
    path: str,
    market: str,
    code_header: str = CSV_CODE_HEADER,
    name_header: str = CSV_NAME_HEADER,
) -> DataFrame:
    """Read one market's headed company-list CSV into ``(market, code, name)``.

    Every column is read as text (no inference), and a byte-order mark before
    the first header is ignored.  Other columns of the file are dropped.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8").csv(path)
    renamed = raw.toDF(*[c.lstrip(_BOM) for c in raw.columns])
    return renamed.select(
        F.lit(market).alias("market"), F.col(code_header).alias("code"), F.col(name_header).alias("name")
    )


def read_listings(spark: SparkSession, path: str, market: str) -> DataFrame:
    """Read one market's published CSV list with all its columns, found by header name.

    Text comes back exactly as published, with blanks, quotes and line breaks;
    only an empty short name becomes NULL.  A line break inside a field means
    that a file is read by one task; a list has a row per company.
    """
    options = {"header": True, "encoding": "UTF-8", "multiLine": True, "escape": '"'}
    raw = spark.read.options(**options).csv(path)
    raw = raw.toDF(*[c.lstrip(_BOM) for c in raw.columns])
    texts = {name: F.coalesce(F.col(header), F.lit("")) for name, header in PUBLISHED_HEADERS.items()}
    texts["short_name"] = F.nullif(texts["short_name"], F.lit(""))
    texts["paid_in_capital"] = texts["paid_in_capital"].try_cast("bigint")
    return raw.select(F.lit(market).alias("market"), *[column.alias(name) for name, column in texts.items()])
