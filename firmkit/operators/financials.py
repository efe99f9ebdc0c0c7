"""Financial history of companies from the statement tables on their profile pages.

A table names years in its first row; later rows hold a metric and its amounts. Pages
are parsed into cell texts only; the grid is read in native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmkit.functions import rules as R
from firmkit.functions.markup import parse_statements

YEAR = r"^[0-9]{4}\z"
#: Digits, plain or in threes after dots, and up to two decimals after a comma.
AMOUNT = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,2})?\z"


def statement_amount(text: Column) -> Column:
    """Amount in local notation as decimal(38,2); NULL for other texts."""
    return F.when(text.rlike(AMOUNT), F.translate(text, ",.", ".").try_cast("decimal(38,2)"))


def statement_cells(pages: DataFrame) -> DataFrame:
    """Every amount on every page: url, page_id, fetched_at, place, metric, year, amount.

    ``place`` (table, row, position) grows in reading order within a page.
    """
    tables = pages.select("url", "page_id", "fetched_at", F.posexplode(parse_statements("html")).alias("table", "rows"))
    years = F.transform(F.get("rows", 0), lambda c: R.strip_ws(c))
    rows = tables.select("url", "page_id", "fetched_at", "table", years.alias("years"), F.posexplode("rows").alias("row", "cells")).where("row > 0")
    cells = rows.select("*", R.strip_ws(F.get("cells", 0)).alias("metric"), F.posexplode("cells").alias("position", "text"))
    year = F.get("years", F.col("position"))
    found = cells.where((F.col("position") > 0) & year.rlike(YEAR)).select(
        "url", "page_id", "fetched_at", F.struct("table", "row", "position").alias("place"), "metric",
        year.cast("int").alias("year"), statement_amount(R.strip_ws("text")).alias("amount"),
    )
    return found.where(F.col("amount").isNotNull())


def company_financials(pages: DataFrame) -> DataFrame:
    """Per profile URL, metric and year: the amount on the newest capture that has one.

    A maximum over captures, so their order of arrival does not matter. Within a
    page the first amount counts.
    """
    cells = statement_cells(pages.where(F.col("url").contains(R.PROFILE_MARKER) & F.col("html").isNotNull()))
    first = [(-F.col(f"place.{c}")).alias(c) for c in ("table", "row", "position")]
    newest = cells.groupBy("url", "metric", "year").agg(F.max(F.struct("fetched_at", "page_id", *first, "amount")).alias("c"))
    return newest.select("url", "metric", "year", "c.amount", "c.page_id")
