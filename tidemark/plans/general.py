"""General reference models: calendar, countries and two-way exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.calendar import CALENDAR_COLUMNS, date_spine, fiscal_calendar

from tidemark.functions.exprs import concat_or_null, sort_asc, sort_desc
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.keys import dense_key
from tidemark.operators.rates import with_inverse_rates

COUNTRY_COLUMNS = [
    "country_code_iso2", "country_code_iso3", "country_name", "continent", "region",
    "sub_region", "currency_code", "currency_name",
]
LATEST_LOAD = ("load_ts", "raw_sk")


def v_date_dimension(date_dimension_raw: DataFrame) -> DataFrame:
    """Latest load of every calendar day, stored values unchanged."""
    return latest_per_key(date_dimension_raw, ["date_key"], LATEST_LOAD).select(*CALENDAR_COLUMNS)


def v_country_codes(country_codes_raw: DataFrame) -> DataFrame:
    """Latest active load of every ISO2 code.

    Inactive rows are filtered before deduplication, so a country whose latest
    load deactivates it keeps its last active row.
    """
    latest = latest_per_key(country_codes_raw, ["country_code_iso2"], LATEST_LOAD,
                            where=F.col("active_flag") == F.lit(True))
    return latest.select(*COUNTRY_COLUMNS, F.col("active_flag").alias("is_active"))


def v_currency_rates_latest(currency_rates_raw: DataFrame) -> DataFrame:
    """Latest quote per rate date and ordered currency pair."""
    latest = latest_per_key(currency_rates_raw, ["rate_date", "base_currency", "target_currency"],
                            LATEST_LOAD)
    return latest.select("rate_date", "base_currency", "target_currency", "exchange_rate",
                         "source_system")


def v_currency_rates_with_inverse(rates_latest: DataFrame) -> DataFrame:
    """Both directions of every latest quote, each with its reciprocal."""
    return with_inverse_rates(rates_latest)


def month_flags(calendar: DataFrame) -> DataFrame:
    """Month-start and month-end flags from the stored day of month; never NULL."""
    dom = F.col("day_of_month")
    return calendar.withColumns({
        "is_month_start": F.coalesce(dom == 1, F.lit(False)),
        "is_month_end": F.coalesce(dom == F.dayofmonth(F.last_day("full_date")), F.lit(False)),
    })


def d_date(date_dimension: DataFrame) -> DataFrame:
    """Date dimension: the latest calendar rows with month flags."""
    return month_flags(date_dimension).select(*CALENDAR_COLUMNS, "is_month_start", "is_month_end")


def generated_calendar(date_dimension_raw: DataFrame, fiscal_start_month: int = 4) -> DataFrame:
    """The calendar generated by rule over the span of the loaded calendar's dates.

    The span (earliest and latest ``full_date``) is one aggregate row; the
    days between are generated in parallel and their columns derived, so the
    result depends on the loaded rows only through their first and last date.
    """
    spark = date_dimension_raw.sparkSession
    span = date_dimension_raw.agg(F.min("full_date").alias("lo"),
                                  F.max("full_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        days = spark.range(0).select(F.lit(None).cast("date").alias("full_date"))
    else:
        days = date_spine(spark, span["lo"], span["hi"])
    return fiscal_calendar(days, fiscal_start_month=fiscal_start_month)


# Stored calendar columns checked against the rule (all but the date itself).
CHECKED_COLUMNS = [c for c in CALENDAR_COLUMNS if c != "full_date"]


def calendar_drift(date_dimension_raw: DataFrame, generated: DataFrame) -> DataFrame:
    """Every loaded calendar row whose stored values differ from the rule for its date.

    Each load is compared, column by column and NULL-safely, with the generated
    row of its ``full_date``; ``mismatched_columns`` lists the differing columns
    in calendar order.  A load without a date, or with a date outside the
    generated span, mismatches in every column it cannot be checked on.  The
    generated side is one row per day of the span, joined on the date.
    """
    rule = generated.select(F.col("full_date").alias("_rule_date"),
                            *[F.col(c).alias(f"_rule_{c}") for c in CHECKED_COLUMNS])
    joined = date_dimension_raw.join(rule, F.col("full_date") == F.col("_rule_date"), "left")
    flags = [F.when(~F.col(c).eqNullSafe(F.col(f"_rule_{c}")), F.lit(c)) for c in CHECKED_COLUMNS]
    missing = F.when(F.col("_rule_date").isNull(), F.lit("full_date"))
    mismatched = F.array_compact(F.array(missing, *flags))
    return (joined.select("raw_sk", "date_key", "full_date", "load_ts",
                          mismatched.alias("mismatched_columns"))
            .where(F.size("mismatched_columns") > 0))


def d_country(country_codes: DataFrame) -> DataFrame:
    """Active countries keyed 1..N in ISO2 code-point order."""
    return dense_key(country_codes.select(*COUNTRY_COLUMNS), sort_asc("country_code_iso2"),
                     "country_key")


def vw_country_directory(country_dim: DataFrame) -> DataFrame:
    """Countries by continent and name with a 'CODE (Name)' currency label."""
    return country_dim.select(
        "country_name",
        F.col("country_code_iso2").alias("iso2"),
        "continent",
        "region",
        concat_or_null("currency_code", F.lit(" ("), "currency_name", F.lit(")")).alias("currency"),
    ).orderBy(*sort_asc("continent", "country_name"))


def vw_currency_rates_summary(rates_with_inverse: DataFrame) -> DataFrame:
    """Rates in both directions labelled FROM/TO, newest first."""
    return rates_with_inverse.select(
        "rate_date",
        concat_or_null("from_currency", F.lit("/"), "to_currency").alias("currency_pair"),
        "rate",
        "source_system",
    ).orderBy(*sort_desc("rate_date"), *sort_asc("currency_pair"))
