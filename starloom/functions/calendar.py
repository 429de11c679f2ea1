"""Calendar attributes of a date column, with Portuguese labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names, January to December, as shown in reports.
MONTH_NAMES = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho",
               "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"]

# Weekday names, Monday to Sunday (ISO day 1 to 7).
DAY_NAMES = ["Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo"]


def month_name(month: Column) -> Column:
    """Portuguese name of a month number 1–12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)


def iso_weekday(d: Column) -> Column:
    """ISO day of week, Monday = 1 … Sunday = 7."""
    return F.weekday(d) + 1


def day_name(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in DAY_NAMES]), iso_weekday(d))


def date_key(d: Column) -> Column:
    """Smart surrogate key of a calendar day: ``yyyymmdd`` as a bigint.

    A day's key is fixed by the day itself, so it is unique and permanent and
    every fact can derive its date link without a lookup.
    """
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def month_key(d: Column) -> Column:
    """``yyyymm`` of a date, the fact's partition value."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """The calendar dimension's attributes of day ``d`` in declared order."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(F.month(d)).alias("month_name"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_name"),
        (iso_weekday(d) >= 6).alias("is_weekend"),
    ]
