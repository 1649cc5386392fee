"""Effective access: what each role can read after role inheritance to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.governance import LEVEL_RANK, NONE
from tidemark.session import work_dir


def inheritance_closure(edges: DataFrame, roles: DataFrame) -> DataFrame:
    """All (role, inherits) pairs reachable over ``edges`` (role → inherited role),
    each role reaching itself.

    Each round joins the pairs found so far with themselves, which doubles the
    length of the paths covered, until a round finds no new pair.  So the number
    of rounds grows with the logarithm of the depth, which has no limit, and
    cycles end because no pair is ever new twice.  Each round's pairs are
    checkpointed to the shared folder, which keeps the lineage short.
    """
    work_dir(roles.sparkSession)  # checkpoints need the shared folder
    own = roles.select(F.col("role"), F.col("role").alias("inherits"))
    reach = own.unionByName(edges.select("role", "inherits")).distinct().checkpoint()
    known = reach.count()
    while True:
        onward = reach.select(F.col("role").alias("_via"), F.col("inherits").alias("_next"))
        reach = (reach.join(onward, reach["inherits"] == onward["_via"])
                 .select("role", F.col("_next").alias("inherits")).distinct().checkpoint())
        before, known = known, reach.count()
        if known == before:
            return reach


def effective_access(grants: DataFrame) -> DataFrame:
    """Readable (environment, domain, layer) and the personal-data level per role.

    A ROLE grant makes the grantee inherit everything of the granted role.  A
    role reads a layer if it or an inherited role holds a SCHEMA grant on it;
    its level in an (environment, domain) is the highest PII grant among them,
    NONE without one.  Grants with a NULL needed field are ignored; repeated
    grants change nothing.
    """
    kind = F.col("grant_kind")
    edges = grants.where((kind == "ROLE") & F.col("grantee_role").isNotNull()
                         & F.col("granted_role").isNotNull()).select(
        F.col("grantee_role").alias("role"), F.col("granted_role").alias("inherits"))
    names = grants.select(F.col("grantee_role").alias("role")).unionByName(
        edges.select(F.col("inherits").alias("role")))
    roles = names.where(F.col("role").isNotNull()).distinct()
    reach = inheritance_closure(edges, roles)

    schema = grants.where((kind == "SCHEMA") & F.col("grantee_role").isNotNull()
                          & F.col("environment").isNotNull() & F.col("domain").isNotNull()
                          & F.col("layer").isNotNull()).select(
        F.col("grantee_role").alias("_holder"), "environment", "domain", "layer").distinct()
    rank = F.create_map(*[x for name, r in LEVEL_RANK.items() for x in (F.lit(name), F.lit(r))])
    pii = grants.where((kind == "PII") & F.col("grantee_role").isNotNull()
                       & F.col("environment").isNotNull() & F.col("domain").isNotNull()
                       & F.col("pii_level").isin(*LEVEL_RANK)).select(
        F.col("grantee_role").alias("_holder"), "environment", "domain",
        rank[F.col("pii_level")].alias("_rank"))

    readable = (reach.join(schema, reach["inherits"] == schema["_holder"])
                .select("role", "environment", "domain", "layer").distinct())
    levels = (reach.join(pii, reach["inherits"] == pii["_holder"])
              .groupBy("role", "environment", "domain").agg(F.max("_rank").alias("_rank")))
    name_of = F.create_map(*[x for name, r in LEVEL_RANK.items() for x in (F.lit(r), F.lit(name))])
    return (readable.join(levels, ["role", "environment", "domain"], "left")
            .select("role", "environment", "domain", "layer",
                    F.coalesce(name_of[F.col("_rank")], F.lit(NONE)).alias("pii_level")))
