"""Post-deployment checks: objects and rows per domain and layer, and a cheap raw audit."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.operators.governance import RAW_TAGS, tags_of
from tidemark.plans.warehouse import LAYERS, OBJECTS, Warehouse
from tidemark.sources.schemas import BUSINESS_KEYS, DOMAIN_TABLES, DOMAINS
from tidemark.sources.store import stored_once

# HLL sketch size: 2^14 registers give a standard error near 0.8 %, so about
# 99 % of estimates fall within 2 % of the exact count.
SKETCH_LG_K = 14


def all_objects(domains: Sequence[str] = DOMAINS) -> list[tuple[str, str, str]]:
    """(domain, layer, object) for every object of the given domains, in layer order."""
    return [(domain, layer, name) for domain in domains for layer in LAYERS
            for name in OBJECTS[domain][layer]]


def object_row_counts(wh: Warehouse, objects: Iterable[tuple[str, str, str]]) -> DataFrame:
    """One row per object: domain, layer, object_name, row_count.

    All counts run as one query: a union of one-row aggregates.  Subplans the
    objects share (histories, events) are identical and their shuffles are
    reused, and keyed marts are read from their checkpoints.
    """
    parts = [wh.model(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(domain).alias("domain"), F.lit(layer).alias("layer"),
        F.lit(name).alias("object_name"), "row_count")
        for domain, layer, name in objects]
    return reduce(DataFrame.unionByName, parts)


def layer_audit(counts: DataFrame) -> DataFrame:
    """Objects and total rows per (domain, layer)."""
    return (counts.groupBy("domain", "layer")
            .agg(F.count(F.lit(1)).cast("int").alias("object_count"),
                 F.sum("row_count").cast("bigint").alias("row_count")))


def raw_audit_approx(wh: Warehouse, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact row counts and sketched distinct business keys of every raw table.

    Each business key (composite keys as a struct) is hashed to 64 bits, so a
    NULL, or a composite with a NULL part, counts as one value.  The hashes feed
    a mergeable HLL sketch: one pass over the key columns, partial sketches per
    task, and no shuffle of rows.
    """
    parts = []
    for domain in DOMAINS:
        for table in DOMAIN_TABLES[domain]:
            key = F.xxhash64(F.struct(*[F.col(c) for c in BUSINESS_KEYS[table]]))
            parts.append(wh.raw(table).agg(
                F.count(F.lit(1)).alias("row_count"),
                F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("approx_distinct_keys"),
            ).select(F.lit(table).alias("table_name"), "row_count", "approx_distinct_keys"))
    audit = reduce(DataFrame.unionByName, parts)
    return audit.withColumn(
        "duplicate_share",
        F.when(F.col("row_count") > 0,
               F.lit(1.0) - F.col("approx_distinct_keys") / F.col("row_count")).cast("double"))


# Columns that name rows of a master table: (model, column, master table, id column).
REFERENCES = (
    ("v_employee_job_events", "employee_id", "employees_raw", "employee_id"),
    ("v_employee_job_events", "manager_employee_id", "employees_raw", "employee_id"),
    ("v_employee_job_events", "job_id", "jobs_raw", "job_id"),
    ("v_employee_job_events", "department_id", "departments_raw", "department_id"),
    ("v_compensation_events", "employee_id", "employees_raw", "employee_id"),
    ("v_budget_items", "cost_center_id", "cost_centers_raw", "cost_center_id"),
    ("v_budget_items", "account_id", "gl_accounts_raw", "account_id"),
)


def unresolved_references(wh: Warehouse) -> DataFrame:
    """Ids that events or budget lines refer to but no master table holds, with the rows affected.

    References of all columns and the ids of all master tables form one tagged union, counted
    per master table and id. So one shuffle serves every check, and it moves one partial count
    per id and task, however many rows a hot id has.
    """
    models = {model: wh.model(model) for model, *_ in REFERENCES}
    masters = dict.fromkeys((master, key) for *_, master, key in REFERENCES)
    numbers = {model: [(i, column, master) for i, (own, column, master, _) in enumerate(REFERENCES) if own == model]
               for model in models}
    uses = [rows.select(F.inline(F.array(*[
        F.struct(F.lit(master).alias("master"), F.col(column).alias("id"), F.lit(i).alias("check"))
        for i, column, master in numbers[model]]))) for model, rows in models.items()]
    known = [wh.raw(master).select(F.lit(master).alias("master"), F.col(key).alias("id"), F.lit(-1).alias("check"))
             for master, key in masters]
    union = reduce(DataFrame.unionByName, [*uses, *known]).where(F.col("id").isNotNull())
    tallies = [F.count(F.when(F.col("check") == i, 1)).alias(f"n{i}") for i in range(len(REFERENCES))]
    missing = union.groupBy("master", "id").agg(F.max(F.col("check") == -1).alias("known"), *tallies).where("NOT known")
    findings = F.array(*[F.struct(F.lit(model).alias("model_name"), F.lit(column).alias("column_name"),
                                  F.col("id").alias("missing_id"), F.col(f"n{i}").alias("row_count"))
                         for i, (model, column, *_) in enumerate(REFERENCES)])
    return missing.select(F.inline(findings)).where("row_count > 0")


def _words(text: str) -> Column:
    """Lower-cased words of a text, split at any Unicode white space. NULL has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s+"), lambda word: word != "")


def personal_values(employees_raw: DataFrame) -> DataFrame:
    """Every email address and full name with the employees it belongs to: ``value``, ``length``, ``employee_id``.

    Values are words joined by one space, and ``length`` counts them.
    """
    first, last = _words("first_name"), _words("last_name")
    name = F.when((F.size(first) > 0) & (F.size(last) > 0), F.concat(first, last))
    values = employees_raw.select("employee_id", F.explode(F.array(name, _words("email"))).alias("words"))
    return values.where(F.size("words") > 0).select(
        F.array_join("words", " ").alias("value"), F.size("words").alias("length"), "employee_id").distinct()


def untagged_texts(wh: Warehouse) -> tuple[list[tuple[str, str]], DataFrame]:
    """Text columns without a tag, and their different texts: ``column``, ``text``, ``rows``.

    ``column`` is the place in the list of (table, column). Most texts are short ids, so a name
    beside each would make up most of what is shuffled.
    """
    names, parts = [], []
    for table in (t for domain in DOMAINS for t in DOMAIN_TABLES[domain]):
        rows = wh.raw(table)
        tagged = RAW_TAGS.get(table, {}).keys() | tags_of(rows).keys()
        columns = [f.name for f in rows.schema.fields if isinstance(f.dataType, StringType) and f.name not in tagged]
        parts.append(rows.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("column"), F.col(c).alias("text")) for i, c in enumerate(columns, len(names))]))))
        names += [(table, c) for c in columns]
    texts = reduce(DataFrame.unionByName, parts).where(F.col("text").isNotNull())
    return names, texts.groupBy("column", "text").agg(F.count(F.lit(1)).alias("rows"))


def untagged_personal_data(wh: Warehouse) -> DataFrame:
    """Text columns without a tag that hold names or email addresses of employees.

    Equal texts of a column are counted first, so a text that fills a third of a table is searched once.
    Each text then gives its runs of words, of the lengths that personal values have, and these meet the
    values in an ordinary join on equality. Both declared tags and those found on stored columns count.
    """
    people = personal_values(wh.raw("employees_raw"))
    # One number for each different count of words in a name.
    lengths = sorted(row["length"] for row in people.select("length").distinct().collect())
    names, texts = untagged_texts(wh)
    words = F.col("words")

    def runs(length: Column) -> Column:
        starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
        return F.coalesce(F.transform(starts, lambda at: F.array_join(F.slice(words, at, length), " ")),
                          F.array().cast("array<string>"))

    found = texts.select("column", "rows", F.unhex(F.md5("text")).alias("text_id"), _words("text").alias("words")).select(
        "column", "rows", "text_id",
        F.explode(F.array_distinct(F.flatten(F.transform(F.lit(lengths).cast("array<int>"), runs)))).alias("value"))
    found = stored_once(found.join(people.select("value").distinct(), "value"), "personal-values-found")
    matching = found.select("column", "text_id", "rows").distinct().groupBy("column").agg(F.sum("rows").alias("matching_rows"))
    named = (found.select("column", "value").distinct().join(people, "value")
             .groupBy("column").agg(F.countDistinct("employee_id").alias("people_named")))
    name = lambda part: F.get(F.array(*[F.lit(pair[part]) for pair in names]), F.col("column"))
    return matching.join(named, "column").select(
        name(0).alias("table_name"), name(1).alias("column_name"), "matching_rows", "people_named")
