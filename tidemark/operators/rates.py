"""Exchange rates in both directions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import round_ratio

RATE_TYPE = "decimal(18,8)"


def reciprocal(rate: str, scale: int = 8) -> F.Column:
    """``1 / rate`` rounded once to ``scale`` decimals, half away from zero; NULL for 0 or NULL."""
    return round_ratio(F.lit(1).cast("decimal(1,0)"), rate, factor=1, scale=scale, result_type=RATE_TYPE)


def with_inverse_rates(rates: DataFrame, base: str = "base_currency",
                       target: str = "target_currency", rate: str = "exchange_rate") -> DataFrame:
    """Every quote as (from=base, to=target, rate, inverse_rate=1/rate), plus the
    reversed row (from=target, to=base, rate=1/rate, inverse_rate=rate) when both
    codes are present and differ.  Duplicates stay (bag semantics).

    Plan: one scan; each row explodes into one or two rows, no union of two scans.
    """
    inverse = reciprocal(rate)
    forward = F.struct(F.col(base).alias("from_currency"), F.col(target).alias("to_currency"),
                       F.col(rate).cast(RATE_TYPE).alias("rate"), inverse.alias("inverse_rate"))
    reverse = F.when(
        F.col(base).isNotNull() & F.col(target).isNotNull() & (F.col(base) != F.col(target)),
        F.struct(F.col(target).alias("from_currency"), F.col(base).alias("to_currency"),
                 inverse.alias("rate"), F.col(rate).cast(RATE_TYPE).alias("inverse_rate")))
    exploded = rates.select("rate_date", "source_system",
                            F.explode(F.array(forward, reverse)).alias("_dir"))
    return exploded.where(F.col("_dir").isNotNull()).select(
        "rate_date", "_dir.from_currency", "_dir.to_currency", "_dir.rate", "_dir.inverse_rate",
        "source_system")


def into_currency(rate: str, target: str, currency: str = "currency_code") -> F.Column:
    """The rate to use for a row: 1 where its amount is in ``target`` already."""
    return F.when(F.col(currency) == target, F.lit(1)).otherwise(F.col(rate)).cast(RATE_TYPE)


def converted(amount: str, rate: str = "rate") -> F.Column:
    """``amount * rate`` rounded once to two decimals, half away from zero."""
    return F.round(F.col(amount) * F.col(rate), 2).cast("decimal(28,2)")


def _quarter_end(day: str) -> F.Column:
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def quotes_into(rates_latest: DataFrame, target: str) -> DataFrame:
    """Dated rates above zero from other currencies into ``target``, quoted in either direction."""
    direct = F.col("target_currency") == target
    into = rates_latest.where((direct | (F.col("base_currency") == target)) & (F.col("base_currency") != F.col("target_currency"))).select(
        F.when(direct, F.col("base_currency")).otherwise(F.col("target_currency")).alias("currency_code"), "rate_date",
        F.when(direct, F.col("exchange_rate")).otherwise(reciprocal("exchange_rate")).alias("rate"), direct.alias("direct"))
    return into.where((F.col("rate") > 0) & F.col("rate_date").isNotNull())


def rates_on(rates_latest: DataFrame, day: F.Column, target: str) -> DataFrame:
    """Each currency's latest rate into ``target`` on or before ``day``; a direct quote beats a reversed one."""
    return quotes_into(rates_latest, target).where(F.col("rate_date") <= day).groupBy("currency_code").agg(
        F.max_by("rate", F.struct("rate_date", "direct", "rate")).alias("rate"))


def rates_at_quarter_ends(rates_latest: DataFrame, wanted: DataFrame, target: str) -> DataFrame:
    """The latest rate into ``target`` on or before the end of each wanted quarter.

    ``wanted`` has ``currency_code`` and ``quarter_end``, a calendar quarter's last day. Quotes in
    either direction count, if their rate is above zero. On one date a direct quote beats a
    reversed one. The result adds ``rate_date`` and ``rate``.

    Each quarter keeps its latest quote, and quarters without one take that of the quarter
    before. So a currency needs one row a quarter, not one for every quote and quarter.
    """
    quote = F.struct("rate_date", "direct", "rate")
    quarterly = quotes_into(rates_latest, target).groupBy(
        "currency_code", _quarter_end("rate_date").alias("quarter_end")).agg(F.max(quote).alias("quote"))
    asked = wanted.where(F.col("currency_code").isNotNull() & F.col("quarter_end").isNotNull()).select(
        "currency_code", "quarter_end", F.lit(None).cast(quarterly.schema["quote"].dataType).alias("quote"), F.lit(True).alias("asked"))
    both = quarterly.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("currency_code", "quarter_end").agg(
        F.max("quote").alias("quote"), F.max("asked").alias("asked"))
    until = Window.partitionBy("currency_code").orderBy("quarter_end")
    filled = both.withColumn("quote", F.last("quote", ignorenulls=True).over(until))
    return filled.where("asked").select("currency_code", "quarter_end", "quote.rate_date", "quote.rate")
