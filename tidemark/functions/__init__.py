"""Column expressions shared by the models.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from tidemark.functions.exprs import (
    END_OF_TIME_DATE,
    END_OF_TIME_TS,
    end_of_time_date,
    end_of_time_ts,
    change_hash,
    concat_or_null,
    first_char_mask,
    flag_yn,
    midnight,
    minus_one_second,
    round_ratio,
    sort_asc,
    sort_desc,
    title_case,
    year_boundaries,
)

__all__ = [
    "END_OF_TIME_DATE", "END_OF_TIME_TS", "end_of_time_date", "end_of_time_ts", "change_hash", "concat_or_null", "first_char_mask",
    "flag_yn", "midnight", "minus_one_second", "round_ratio", "sort_asc", "sort_desc",
    "title_case", "year_boundaries",
]
