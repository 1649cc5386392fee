"""Locating and reading raw tables.

Two layouts are supported: a flat folder holding ``<table>.parquet`` for every
table (how landing extracts are delivered), and a deployed warehouse root holding
``<root>/<DOMAIN>/<LAYER>/<table>`` folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.schemas import RAW_SCHEMAS, ROLE_GRANTS_SCHEMA, TABLE_DOMAIN
from tidemark.sources.store import current_version, version_paths

Locator = Callable[[str], str | list[str]]


def flat_layout(root: str) -> Locator:
    """``root/<table>.parquet`` for every table."""
    base = root.rstrip("/")
    return lambda table: f"{base}/{table}.parquet"


def layer_path(root: str, domain: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{domain}/{layer}/{name}"


def raw_table_base(root: str, table: str) -> str:
    """Folder of one raw table of a deployed warehouse: ``root/<DOMAIN>/RAW/<table>``."""
    return layer_path(root, TABLE_DOMAIN[table], "RAW", table)


def deployed_layout(spark: SparkSession, root: str) -> Locator:
    """Raw tables of a deployed warehouse, each read from its current committed version."""

    def locate(table: str) -> list[str]:
        base = raw_table_base(root, table)
        version = current_version(spark, base)
        if version is None:
            raise FileNotFoundError(f"raw table {table} has no committed version under {base}")
        return version_paths(spark, base, version, table)

    return locate


def read_raw(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Scan one raw table, in one or several folders, with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(*([path] if isinstance(path, str) else path))


def read_role_grants(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROLE_GRANTS_SCHEMA).parquet(path)
