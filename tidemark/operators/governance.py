"""Personal-data tags, masking by access level, and effective access from role grants.

Masking is a data transformation applied last, after every hash and join, so it
never hides a change from the histories.  It is not access control: anyone who
can read the underlying files bypasses it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.exprs import first_char_mask

CONFIDENTIAL = "CONFIDENTIAL"
SENSITIVE = "SENSITIVE"
FULL, PARTIAL, NONE = "FULL", "PARTIAL", "NONE"
LEVELS = (FULL, PARTIAL, NONE)
LEVEL_RANK = {NONE: 0, PARTIAL: 1, FULL: 2}

TAG_NAMES = ("PII_CATEGORY", "PII_CLASSIFICATION")

# Column tags on the raw tables: (category, classification) per column.
RAW_TAGS: dict[str, dict[str, tuple[str, str]]] = {
    "employees_raw": {
        "first_name": ("NAME", CONFIDENTIAL),
        "last_name": ("NAME", CONFIDENTIAL),
        "email": ("EMAIL", CONFIDENTIAL),
        "date_of_birth": ("SENSITIVE_DATE", SENSITIVE),
        "gender": ("NAME", SENSITIVE),
        "ethnicity": ("NAME", SENSITIVE),
    },
    "compensation_events_raw": {
        "salary_amount": ("FINANCIAL_PROFILE", SENSITIVE),
        "bonus_target_pct": ("FINANCIAL_PROFILE", SENSITIVE),
    },
}

# Classification of personal-data columns wherever they appear, raw or derived.
COLUMN_CLASSIFICATION: dict[str, str] = {
    "first_name": CONFIDENTIAL, "last_name": CONFIDENTIAL, "email": CONFIDENTIAL,
    "employee_name": CONFIDENTIAL, "manager_name": CONFIDENTIAL,
    "current_manager_name": CONFIDENTIAL,
    "date_of_birth": SENSITIVE, "gender": SENSITIVE, "ethnicity": SENSITIVE,
    "salary_amount": SENSITIVE, "bonus_target_pct": SENSITIVE,
    "current_salary_amount": SENSITIVE, "current_bonus_target_pct": SENSITIVE,
    "avg_salary": SENSITIVE, "min_salary": SENSITIVE, "max_salary": SENSITIVE,
}


def tag_columns(df: DataFrame, tags: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Attach the category and classification to tagged columns, and remove tags from all others.

    Tags are column metadata, which Parquet files keep, so they are there when a stored table
    is read back.
    """
    for field in df.schema.fields:
        kept = {key: value for key, value in field.metadata.items() if key not in TAG_NAMES}
        fresh = kept | dict(zip(TAG_NAMES, tags.get(field.name, ())))
        if fresh != field.metadata:
            df = df.withMetadata(field.name, fresh)
    return df


def tags_of(df: DataFrame) -> dict[str, tuple[str, str]]:
    """The category and classification of every tagged column."""
    return {f.name: tuple(f.metadata[name] for name in TAG_NAMES) for f in df.schema.fields
            if all(name in f.metadata for name in TAG_NAMES)}


def mask_by_tags(df: DataFrame, level: str) -> DataFrame:
    """Mask a table at an access level by the tags found on its columns. Untagged columns stay clear."""
    return mask_columns(df, {name: classification for name, (_, classification) in tags_of(df).items()}, level)


def mask_columns(df: DataFrame, classification: Mapping[str, str], level: str) -> DataFrame:
    """Mask classified columns at an access level, keeping every row, column and type.

    FULL leaves values clear.  PARTIAL turns CONFIDENTIAL text into its first
    character and '***' and SENSITIVE values into NULL.  NONE turns CONFIDENTIAL
    text into '***' and SENSITIVE values into NULL.  NULL stays NULL.
    """
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}")
    if level == FULL:
        return df
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        kind = classification.get(field.name)
        if kind == CONFIDENTIAL and isinstance(field.dataType, T.StringType):
            masked = first_char_mask(c) if level == PARTIAL else F.when(c.isNotNull(), F.lit("***"))
            out.append(masked.alias(field.name, metadata=field.metadata))
        elif kind in (CONFIDENTIAL, SENSITIVE):
            out.append(F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata))
        else:
            out.append(c)
    return df.select(*out)


def tag_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per tag found on a column: tag_name, tag_value, column_name, object_name."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, value, column, table) for table, df in tables.items()
            for column, values in tags_of(df).items() for name, value in zip(TAG_NAMES, values)]
    found = spark.createDataFrame(rows, "tag_name string, tag_value string, column_name string, object_name string")
    return found.orderBy("column_name", "tag_name")
