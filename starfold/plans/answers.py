"""The standing business questions, answered in one table from a star that is already loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.plans import reports
from starfold.plans.star import Star

QUESTIONS = {
    "stores_by_country": lambda star: reports.stores_by_country(star.stores),
    "top_localities": lambda star: reports.top_localities(star.stores),
    "top_sales_months": reports.top_sales_months,
    "sales_by_channel": reports.sales_by_channel,
    "sales_share_by_store_type": reports.sales_share_by_store_type,
    "top_year_months": reports.top_year_months,
    "staff_by_country": lambda star: reports.staff_by_country(star.stores),
    "country_sales_by_store_type": reports.country_sales_by_store_type,
    "sales_velocity": lambda star: reports.sales_velocity(star.date_times),
}


def as_cells(name: str, report: DataFrame) -> DataFrame:
    """One row per cell of a sorted report: ``report``, ``line`` (from 1), ``column_name`` and ``value`` as text."""
    # A report has a row per country, store type or month, so numbering it in one task is cheap.
    lines = report.withColumn("_order", F.monotonically_increasing_id())
    numbered = lines.withColumn("line", F.row_number().over(Window.orderBy("_order")))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in report.columns])
    return numbered.select(F.lit(name).alias("report"), "line", F.inline(cells))


def business_answers(star: Star) -> DataFrame:
    """All of ``QUESTIONS``, answered from the tables of ``star``."""
    return reduce(DataFrame.unionByName, [as_cells(name, ask(star)) for name, ask in QUESTIONS.items()])
