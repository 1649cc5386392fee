"""Operational jobs: landing raw files, refreshing marts, snapshots, deployment and audits.

Each job takes a session and ``root``, the folder of landing extracts
(``<root>/<table>.parquet``).  Jobs that write take an output root; when none
is given they write under a new folder of the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.operators.access import effective_access as access_of
from tidemark.operators.governance import COLUMN_CLASSIFICATION, RAW_TAGS, mask_columns, tag_columns, tags_of
from tidemark.operators.governance import tag_references
from tidemark.plans.audit import all_objects, layer_audit as audit_layers, object_row_counts
from tidemark.plans.audit import raw_audit_approx
from tidemark.plans.hr import DEFAULT_AS_OF
from tidemark.plans.warehouse import LAYERS, MARTS, OBJECTS, SHARED, Warehouse
from tidemark.session import scratch_path
from tidemark.sources.ingest import LANDED, LANDED_SCHEMA, ingest_tables
from tidemark.sources.raw import (
    deployed_layout,
    flat_layout,
    layer_path,
    raw_table_base,
    read_raw,
    read_role_grants,
)
from tidemark.sources.schemas import DOMAIN_TABLES, DOMAINS, FINANCE, GENERAL, HR
from tidemark.sources.store import (
    at_once,
    current_version,
    publish_version,
    read_current,
    read_version,
    same_contents,
)

REFRESH_SCHEMA = "table_name string, row_count bigint"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# ------------------------------------------------------------------ ingest

def raw_ingest(spark: SparkSession, root: str, domain: str, warehouse_root: str | None = None,
               load_ts: dt.datetime | None = None, only_new: bool = False) -> DataFrame:
    """Land a domain's raw files from ``root`` into the raw tables of ``warehouse_root``.

    With ``only_new``, files that were landed there before are skipped.
    """
    warehouse_root = warehouse_root or scratch_path(spark, "warehouse")
    landing = {t: flat_layout(root)(t) for t in DOMAIN_TABLES[domain]}
    targets = {t: raw_table_base(warehouse_root, t) for t in DOMAIN_TABLES[domain]}
    quarantine = layer_path(warehouse_root, domain, "RAW", "_quarantine")
    return ingest_tables(spark, landing, targets, quarantine, load_ts or _now(), only_new)


def hr_raw_ingest(spark: SparkSession, root: str, warehouse_root: str | None = None,
                  load_ts: dt.datetime | None = None) -> DataFrame:
    """Land the five HR raw files; HR columns have no length limit."""
    return raw_ingest(spark, root, HR, warehouse_root, load_ts)


def finance_raw_ingest(spark: SparkSession, root: str, warehouse_root: str | None = None,
                       load_ts: dt.datetime | None = None) -> DataFrame:
    """Land the three finance raw files, quarantining currency codes over 3 characters."""
    return raw_ingest(spark, root, FINANCE, warehouse_root, load_ts)


def general_raw_ingest(spark: SparkSession, root: str, warehouse_root: str | None = None,
                       load_ts: dt.datetime | None = None) -> DataFrame:
    """Land calendar, country and rate files, quarantining rows that break code lengths."""
    return raw_ingest(spark, root, GENERAL, warehouse_root, load_ts)


# ------------------------------------------------------------------ marts

def marts_refresh(spark: SparkSession, wh: Warehouse, domain: str, store_root: str) -> DataFrame:
    """Build a domain's marts and publish them together as one new version.

    The HR marts share their histories, which are built and stored once.
    """
    if domain == HR:
        wh.store_histories()
    tables = {name: wh.model(name) for name in MARTS[domain]}
    _, counts = publish_version(spark, layer_path(store_root, domain, "DM", ""), tables)
    return spark.createDataFrame([(name, counts[name]) for name in tables], REFRESH_SCHEMA)


def hr_marts_refresh(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF,
                     store_root: str | None = None) -> DataFrame:
    """Full refresh of the five HR marts as one version (keys from one build)."""
    return marts_refresh(spark, Warehouse(spark, root, as_of=as_of), HR,
                         store_root or scratch_path(spark, "marts"))


def finance_marts_refresh(spark: SparkSession, root: str,
                          store_root: str | None = None) -> DataFrame:
    """Full refresh of the cost-center dimension and the budget-variance fact."""
    return marts_refresh(spark, Warehouse(spark, root), FINANCE,
                         store_root or scratch_path(spark, "marts"))


def general_marts_refresh(spark: SparkSession, root: str,
                          store_root: str | None = None) -> DataFrame:
    """Full refresh of the date and country dimensions."""
    return marts_refresh(spark, Warehouse(spark, root), GENERAL,
                         store_root or scratch_path(spark, "marts"))


# ------------------------------------------------------------------ snapshots

SNAPSHOT_SCHEMA = "table_name string, rows_source bigint, rows_copy bigint, identical boolean"


def snapshot_domain(spark: SparkSession, domain: str, live: dict[str, DataFrame], target: str,
                    warehouse_root: str | None = None) -> DataFrame:
    """Copy a domain's raw tables (``live``) to ``target``.

    From a deployed ``warehouse_root``, the lists of landed files and the current marts are copied too.
    """
    rows, target = [], target.rstrip("/")
    for table, source in live.items():
        source.write.mode("overwrite").parquet(f"{target}/{table}")
        copy = spark.read.parquet(f"{target}/{table}")
        rows.append((table, source.count(), copy.count(), same_contents(source, copy)))
        if warehouse_root:
            read_current(spark, raw_table_base(warehouse_root, table), LANDED).write.mode("overwrite").parquet(f"{target}/landed/{table}")
    marts_base = warehouse_root and layer_path(warehouse_root, domain, "DM", "")
    if marts_base and current_version(spark, marts_base):
        for mart in MARTS[domain]:
            read_current(spark, marts_base, mart).write.mode("overwrite").parquet(f"{target}/marts/{mart}")
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def _read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def restore_domain(spark: SparkSession, domain: str, warehouse_root: str, snapshot: str) -> DataFrame:
    """Make a snapshot's contents the current version of a deployed domain's tables.

    Each raw table gets a new committed version holding the copy and its list of landed
    files; earlier versions stay on storage untouched, and readers switch at the commit.
    Files landed after the snapshot count as new again. A snapshot of landing extracts has no
    such lists, and then all files do.
    """
    rows, snapshot = [], snapshot.rstrip("/")
    for table in DOMAIN_TABLES[domain]:
        copy = spark.read.parquet(f"{snapshot}/{table}")
        landed = _read_if_there(spark, f"{snapshot}/landed/{table}") or spark.createDataFrame([], LANDED_SCHEMA)
        base = raw_table_base(warehouse_root, table)
        version, counts = publish_version(spark, base, {table: copy, LANDED: landed})
        restored = read_version(spark, base, version, table)
        rows.append((table, copy.count(), counts[table], same_contents(copy, restored)))
    marts = {mart: _read_if_there(spark, f"{snapshot}/marts/{mart}") for mart in MARTS[domain]}
    if None not in marts.values():
        publish_version(spark, layer_path(warehouse_root, domain, "DM", ""), marts)
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def domain_snapshot(spark: SparkSession, root: str, domain: str = HR, target: str | None = None,
                    direction: str = "snapshot", warehouse_root: str | None = None) -> DataFrame:
    """Copy one domain's tables to a sandbox or rollback location, or restore from one.

    ``root`` holds the landing extracts; with ``warehouse_root`` the live tables
    are those of a deployed warehouse instead, including its stored marts.
    """
    target = target or scratch_path(spark, f"snapshot-{domain.lower()}")
    if direction == "restore":
        if not warehouse_root:
            raise ValueError("restore needs the deployed warehouse_root to restore into")
        return restore_domain(spark, domain, warehouse_root, target)
    if direction != "snapshot":
        raise ValueError("direction must be 'snapshot' or 'restore'")
    locate = deployed_layout(spark, warehouse_root) if warehouse_root else flat_layout(root)
    live = {t: read_raw(spark, locate(t), t) for t in DOMAIN_TABLES[domain]}
    return snapshot_domain(spark, domain, live, target, warehouse_root)


# ------------------------------------------------------------------ audits

def layer_audit(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF,
                side_table: str | None = None) -> DataFrame:
    """Objects and rows per domain and layer over raw tables and every model.

    Models that others build on are built and stored once. Per-object counts are kept as a side table (``side_table``, by default a new
    folder of the work area) and the audit is aggregated from it.
    """
    wh = Warehouse(spark, root, as_of=as_of)
    wh.store_histories(with_events=True)
    wh.store_models(SHARED)
    side_table = side_table or scratch_path(spark, "object-counts")
    object_row_counts(wh, all_objects()).write.mode("overwrite").parquet(side_table)
    return audit_layers(spark.read.parquet(side_table))


def layer_audit_approx(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and sketched distinct business keys of the eleven raw tables."""
    return raw_audit_approx(Warehouse(spark, root))


# ------------------------------------------------------------------ governance

def effective_access(spark: SparkSession, root: str) -> DataFrame:
    """Readable layers and personal-data level of every role after inheritance."""
    return access_of(read_role_grants(spark, flat_layout(root)("role_grants")))


def mask_employees(spark: SparkSession, root: str, level: str = "PARTIAL") -> DataFrame:
    """The employee raw table with its personal-data columns masked at ``level``."""
    raw = read_raw(spark, flat_layout(root)("employees_raw"), "employees_raw")
    classes = {c: cls for c, (_, cls) in RAW_TAGS["employees_raw"].items()}
    return mask_columns(raw, classes, level)


def _stored_tagged(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """The stored tables with personal data, with the tags that their files hold."""
    return {table: read_current(spark, raw_table_base(warehouse_root, table), table) for table in RAW_TAGS}


def apply_column_tags(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Store the raw tables that hold personal data with their tags on the columns.

    Reports the tagged columns and rows found on reading the tables back. ``mask_by_tags`` masks
    such a table by what it finds there.
    """
    warehouse_root = warehouse_root or scratch_path(spark, "tagged")
    for table, tags in RAW_TAGS.items():
        rows = read_raw(spark, flat_layout(root)(table), table)
        publish_version(spark, raw_table_base(warehouse_root, table), {table: tag_columns(rows, tags)})
    found = [(table, len(tags_of(df)), df.count()) for table, df in _stored_tagged(spark, warehouse_root).items()]
    return spark.createDataFrame(found, "table_name string, tagged_columns int, row_count bigint")


def column_tags(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Every personal-data tag found on the columns of stored raw tables, by column and tag.

    Landing extracts carry no tags. Without a ``warehouse_root`` they are stored with theirs first.
    """
    if not warehouse_root:
        warehouse_root = scratch_path(spark, "tagged")
        apply_column_tags(spark, root, warehouse_root)
    return tag_references(_stored_tagged(spark, warehouse_root))


PUBLISH_SCHEMA = "table_name string, domain string, layer string, row_count bigint"


def publish_for_role(spark: SparkSession, root: str, role: str = "PROD_HR_MANAGER",
                     environment: str = "PROD", out_root: str | None = None,
                     as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Masked extracts of exactly the objects ``role`` may read in ``environment``.

    The readable (domain, layer) pairs and levels come from ``effective_access``;
    every object of a readable layer is written once, masked at its domain's
    level (raw and derived personal-data columns alike), and counted from the
    written files.
    """
    out_root = out_root or scratch_path(spark, f"extracts-{role.lower()}")
    access = access_of(read_role_grants(spark, flat_layout(root)("role_grants"))).where(
        (F.col("role") == role) & (F.col("environment") == environment)).collect()
    wh = Warehouse(spark, root, as_of=as_of)
    if any(grant["domain"] == HR for grant in access):
        wh.store_histories(with_events=True)
    extracts = []
    for grant in sorted(access, key=lambda r: (r["domain"], LAYERS.index(r["layer"])
                                               if r["layer"] in LAYERS else 99)):
        domain, layer, level = grant["domain"], grant["layer"], grant["pii_level"]
        for name in OBJECTS.get(domain, {}).get(layer, ()):
            extracts.append((name, domain, layer, mask_columns(wh.model(name), COLUMN_CLASSIFICATION, level)))

    def publish(name: str, domain: str, layer: str, masked: DataFrame) -> tuple[str, str, str, int]:
        path = layer_path(out_root, domain, layer, name)
        masked.write.mode("overwrite").parquet(path)
        return name, domain, layer, spark.read.parquet(path).count()

    rows = at_once(spark, [partial(publish, *extract) for extract in extracts])
    return spark.createDataFrame(rows, PUBLISH_SCHEMA)


# ------------------------------------------------------------------ deployment

DEPLOY_SCHEMA = "layer string, object_name string, materialized boolean, row_count bigint"


def _with_stored_marts(wh: Warehouse, domain: str) -> Warehouse:
    """Let the models of a deployed domain read its stored marts."""
    for mart in MARTS[domain]:
        wh.__dict__[mart] = read_current(wh.spark, layer_path(wh.root, domain, "DM", ""), mart)
    return wh


def _object_counts(wh: Warehouse, domain: str) -> DataFrame:
    return object_row_counts(wh, all_objects([domain]))


def _checks_base(warehouse_root: str, domain: str) -> str:
    """Where a deployment keeps the row counts of its checks."""
    return layer_path(warehouse_root, domain, "RPT", "_checks")


def _state(spark: SparkSession, warehouse_root: str, domain: str) -> str:
    """The current versions of a deployed domain's raw tables and marts. A version never changes."""
    bases = [raw_table_base(warehouse_root, table) for table in DOMAIN_TABLES[domain]]
    bases.append(layer_path(warehouse_root, domain, "DM", ""))
    return " ".join(at_once(spark, [lambda base=base: str(current_version(spark, base)) for base in bases]))


def deployed_counts(spark: SparkSession, warehouse_root: str, domain: str, as_of: dt.date | str) -> DataFrame:
    """Rows of every object of a deployed domain, counted anew if its tables changed since the last deployment's checks."""
    checks = _checks_base(warehouse_root, domain)
    if current_version(spark, checks):
        counts = read_current(spark, checks, "row_counts")
        if counts.first()["state"] == _state(spark, warehouse_root, domain):
            return counts.drop("state")
    wh = Warehouse(spark, warehouse_root, locate=deployed_layout(spark, warehouse_root), as_of=as_of)
    if domain == HR:
        wh.store_histories(with_events=True)
    return _object_counts(_with_stored_marts(wh, domain), domain)


def deploy_domain(spark: SparkSession, root: str, domain: str, warehouse_root: str,
                  as_of: dt.date | str = DEFAULT_AS_OF,
                  load_ts: dt.datetime | None = None, register_views: bool = True) -> DataFrame:
    """Deploy one domain under ``warehouse_root`` and run the post-deployment checks.

    Creates the five layer folders (each holds a catalog of its objects), lands
    the raw files, stores the marts as one version, registers every view under
    its declared name (staging and integration views over the stored raw
    tables, reports over the stored marts) and counts every object. The counts are
    stored with the domain. Files that an earlier deployment landed are not landed again.
    """
    objects = OBJECTS[domain]
    catalog = spark.createDataFrame(
        [(layer, name, layer in ("RAW", "DM")) for layer in LAYERS for name in objects[layer]],
        "layer string, object_name string, materialized boolean")
    for layer in LAYERS:
        catalog.where(F.col("layer") == layer).coalesce(1).write.mode("overwrite").parquet(
            layer_path(warehouse_root, domain, layer, "_objects"))

    raw_ingest(spark, root, domain, warehouse_root, load_ts, only_new=True)
    wh = Warehouse(spark, warehouse_root, locate=deployed_layout(spark, warehouse_root), as_of=as_of)
    if domain == HR:
        wh.store_histories(with_events=True)
    marts_refresh(spark, wh, domain, warehouse_root)
    _with_stored_marts(wh, domain)
    if register_views:
        for layer in ("STG", "INT", "RPT"):
            for name in objects[layer]:
                wh.model(name).createOrReplaceTempView(name)
    state = _state(spark, warehouse_root, domain)
    checks = _object_counts(wh, domain).withColumn("state", F.lit(state))
    publish_version(spark, _checks_base(warehouse_root, domain), {"row_counts": checks})
    counts = read_current(spark, _checks_base(warehouse_root, domain), "row_counts")
    return counts.join(catalog, ["layer", "object_name"]).select("layer", "object_name", "materialized", "row_count")


def copy_domain(spark: SparkSession, domain: str, source_root: str, target_root: str) -> None:
    """Copy a deployed domain, marts and lists of landed files included, as a domain of its own."""
    for table in DOMAIN_TABLES[domain]:
        source, target = (raw_table_base(root, table) for root in (source_root, target_root))
        publish_version(spark, target, {name: read_current(spark, source, name) for name in (table, LANDED)})
    source, target = (layer_path(root, domain, "DM", "") for root in (source_root, target_root))
    publish_version(spark, target, {mart: read_current(spark, source, mart) for mart in MARTS[domain]})


def try_deployment(spark: SparkSession, root: str, domain: str, live_root: str, clone_root: str,
                   rollback_root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Try out a deployment on a copy of a live domain and compare the rows of every object.

    The live domain under ``live_root`` is copied to a clone and to a rollback copy. The files
    in ``root`` that the live domain has not landed go into the clone, and all its layers are
    built anew. Nothing here writes to the live domain, whatever fails.
    """
    at_once(spark, [partial(copy_domain, spark, domain, live_root, target) for target in (rollback_root, clone_root)])
    clone = deploy_domain(spark, root, domain, clone_root, as_of, register_views=False)
    live = deployed_counts(spark, live_root, domain, as_of)
    return live.select("layer", "object_name", F.col("row_count").alias("rows_live")).join(
        clone.select("object_name", F.col("row_count").alias("rows_clone")), "object_name").select(
        "layer", "object_name", "rows_live", "rows_clone")


def domain_deploy(spark: SparkSession, root: str, domain: str = HR,
                  warehouse_root: str | None = None,
                  as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Deploy one domain (HR, FINANCE or GENERAL) from the landing extracts in ``root``."""
    if domain not in DOMAINS:
        raise ValueError(f"domain must be one of {DOMAINS}")
    return deploy_domain(spark, root, domain, warehouse_root or scratch_path(spark, "deploy"),
                         as_of)
