"""Mixing domains to target weights when documents belong to them only in part.

A classifier learned from labelled documents gives each document a probability for
every domain. From these, an expected number of tokens follows for each domain. Each
document then gets a rate, which says how often it should appear in the mix. The
rates are nonnegative and make the expected totals match the targets. They come from
projected-gradient least squares: an iteration sums one number per domain over the
corpus, and only those few sums reach the driver.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import stored, varied_sample

GRAM = 3  # characters of a marker
PIECE = 4096  # characters read at once when markers are learned


@dataclass
class DomainModel:
    """Marker strings of three characters, the share of each domain, and how often documents of each domain hold each marker."""

    domains: list[str]
    markers: list[str]
    priors: list[float]
    rates: dict[tuple[str, str], float]

    def evidence(self, text: Column) -> Column:
        """The positions of the markers that a text holds."""
        held = [F.when(F.contains(text, F.lit(marker)), F.lit(i)) for i, marker in enumerate(self.markers)]
        return F.array_compact(F.array(*held).cast("array<int>"))

    def posteriors(self, evidence: Column) -> Column:
        """The probability of every domain, given the markers present (naive Bayes)."""
        logs = [[log(self.rates[domain, marker]) for domain in self.domains] for marker in self.markers]
        table = F.array(*map(_numbers, logs or [[0.0] * len(self.domains)]))
        add = lambda scores, i: F.zip_with(scores, F.get(table, i), lambda a, b: a + b)
        scores = F.aggregate(evidence, _numbers([log(prior) for prior in self.priors]), add)
        raised = lambda s: _bind(F.array_max(s), lambda top: F.transform(s, lambda x: F.exp(x - top)))
        shares = lambda r: _bind(_sum(r), lambda total: F.transform(r, lambda x: x / total))
        return _bind(_bind(scores, raised), shares)


def _numbers(values: list[float]) -> Column:
    """An array of constants as a single expression, however many there are."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _bind(value: Column, function: Callable[[Column], Column]) -> Column:
    """Apply a function that names its argument several times, and evaluate the argument once."""
    return F.transform(F.array(value), function)[0]


def learn_domains(labelled: DataFrame, text_col: str, domain_col: str, sample: int = 1000, per_domain: int = 6) -> DomainModel | None:
    """Learn from at most ``sample`` different texts of every domain, each read in full.

    The markers of a domain are strings of three characters that many of its documents
    hold and few others do. They need no words, so any script will do. Rows without text or domain are ignored. Without any other row there
    is no model. There may be any number of domains.
    """
    rows = (labelled.filter(F.col(text_col).isNotNull() & F.col(domain_col).isNotNull())
            .select(F.col(text_col).alias("text"), F.col(domain_col).cast("string").alias("label"), F.xxhash64(text_col).alias("order")))
    rows = stored(varied_sample(rows, sample), "domain-sample")
    sizes = rows.groupBy("label").agg(F.count("*").alias("texts"), F.sum("stands_for").alias("documents"))
    known = {r["label"]: r for r in sizes.orderBy("label").collect()}
    if not known:
        return None
    held = _grams(rows).groupBy("label", "gram").count().join(F.broadcast(sizes), "label")
    held = stored(held.select("gram", "label", ((F.col("count") + 0.5) / (F.col("texts") + 1)).alias("share")), "domain-grams")
    # A string leads in a domain by its share there less its highest share in any other.
    ranked = held.groupBy("gram").agg(F.sort_array(F.collect_list(F.struct("share", "label")), asc=False).alias("all"))
    other = F.when(F.col("own.label") == F.col("top.label"), F.coalesce("next.share", F.lit(0.0))).otherwise(F.col("top.share"))
    ranked = ranked.select("gram", F.col("all")[0].alias("top"), F.get("all", F.lit(1)).alias("next"), F.explode("all").alias("own"))
    leads = ranked.select("gram", "own.label", (F.col("own.share") - other).alias("lead"))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("lead"), "gram"))
    best = leads.withColumn("place", place).filter(F.col("place") <= per_domain).select("gram").distinct()
    markers = sorted(r["gram"] for r in best.collect())
    rates = {(d, m): 0.5 / (r["texts"] + 1) for d, r in known.items() for m in markers}
    rates |= {(r["label"], r["gram"]): r["share"] for r in held.filter(F.col("gram").isin(markers)).collect()}
    total = sum(r["documents"] for r in known.values())
    return DomainModel(list(known), markers, [r["documents"] / total for r in known.values()], rates)


def _grams(rows: DataFrame) -> DataFrame:
    """Every string of three characters that a text holds, once per text: ``label, order, gram``.

    Texts are read in pieces that overlap by two characters, so long ones need little memory and lose no string.
    """
    piece = F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{1,{PIECE + GRAM - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    grams = F.regexp_extract_all("piece", F.lit(f"(?s)(?=(.{{{GRAM}}}))"), F.lit(1))
    pieces = rows.select("label", "order", F.explode(piece).alias("piece"))
    return pieces.select("label", "order", F.explode(F.array_distinct(grams)).alias("gram")).distinct()


def token_count(text: Column) -> Column:
    """Words of a text, as a stand-in for its tokens."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


@dataclass
class Fit:
    """The slopes of each step of a fit, and the tokens of every domain: present, wanted and reached.

    ``rates`` turns the slopes into the rate of any document.
    """

    slopes: list[list[float]]
    present: list[float]
    wanted: list[float]
    reached: list[float]

    @property
    def off_target(self) -> float:
        """The greatest distance of a domain's share of tokens from its target."""
        shares = [[x / (sum(totals) or 1.0) for x in totals] for totals in (self.reached, self.wanted)]
        return max(abs(r - w) for r, w in zip(*shares))


def fit_rates(members: DataFrame, model: DomainModel, targets: list[float] | None, least: float, steps: int = 40,
              tolerance: float = 1e-3) -> Fit:
    """Fit rates at which the expected tokens of every domain match the targets, or come as near as ``least`` lets them.

    ``members`` has ``evidence`` and ``tokens``. Documents with the same evidence share
    one rate, so the fit runs over evidence patterns, not documents.
    """
    patterns = stored(members.groupBy("evidence").agg(F.sum("tokens").alias("tokens")), "evidence")
    patterns = stored(patterns.withColumn("p", model.posteriors(F.col("evidence"))), "posteriors")
    domains = range(len(model.domains))
    totals = lambda rate: [float(x or 0) for x in patterns.select(rate.alias("r"), "tokens", "p").agg(
        *[F.sum(F.col("r") * F.col("tokens") * F.col("p")[d]) for d in domains]).first()]
    available = totals(F.lit(1.0))
    if not sum(available):
        return Fit([], available, available, available)
    if targets is None:  # a flatter version of what there is
        flat = [(a / sum(available)) ** 0.7 for a in available]
        targets = [f / sum(flat) for f in flat]
    # The smallest total at which no domain has to give documents up.
    size = max(a / t for a, t in zip(available, targets) if t > 0) if least else sum(available)
    wanted, slopes, reached = [size * t for t in targets], [], available
    for _ in range(steps):
        slopes.append([(r - w) / max(a, 1e-9 * size) for r, w, a in zip(reached, wanted, available)])
        before, reached = reached, totals(rates(F.col("p"), slopes, least))
        if max(abs(r - b) for r, b in zip(reached, before)) <= tolerance * size:
            break
    return Fit(slopes, available, wanted, reached)


def rates(posteriors: Column, slopes: list[list[float]], least: float) -> Column:
    """Follow the steps of the fit from a rate of 1, each time back to at least ``least``."""
    if not slopes:
        return F.lit(1.0)
    path = F.array(*map(_numbers, slopes))

    def step(rate: Column, slope: Column, p: Column) -> Column:
        return F.greatest(F.lit(float(least)), rate - _sum(F.zip_with(p, slope, lambda a, b: a * b)))

    return _bind(posteriors, lambda p: F.aggregate(path, F.lit(1.0), lambda rate, slope: step(rate, slope, p)))


@dataclass
class Mix:
    """A fitted mix: it gives the rate and the number of copies of any document from its text and id."""

    model: DomainModel
    fit: Fit
    least: float

    def rate(self, posteriors: Column) -> Column:
        return rates(posteriors, self.fit.slopes, self.least)

    def copies(self, rate: Column, draw: Column) -> Column:
        """The rate, rounded up or down by the draw, so that the expected number of copies equals the rate."""
        return F.floor(rate + F.pmod(draw, F.lit(1 << 20)) / float(1 << 20)).cast("int")


def _draw(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(11), F.col(id_col), F.col(text_col))


def _members(docs: DataFrame, model: DomainModel, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), token_count(text).alias("tokens"), model.evidence(text).alias("evidence"),
                       _draw(id_col, text_col).alias("draw"))


def document_rates(docs: DataFrame, domain_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                   targets: dict[str, float] | None = None, least: float = 1.0) -> DataFrame:
    """How often each document should appear: ``doc_id, tokens, domains, rate, copies, off_target``.

    ``domains`` holds the probability of each domain. ``targets`` gives the share of
    tokens each domain should get. By default that is its present share to the power
    0.7, which lifts small domains. ``least`` is the lowest rate allowed. At 1 every
    document stays and small domains are repeated. At 0 the mix keeps its size, and
    large domains lose documents. ``off_target`` is the same in every row: how far the
    share of some domain still is from its target, at most.

    Each input row gives one row, repeated or not. Null and empty texts have no tokens
    and the overall shares as probabilities. Where no row has a text and a domain, all
    rates are 1.
    """
    model = learn_domains(docs, text_col, domain_col) or DomainModel(["all"], [], [1.0], {})
    members = stored(_members(docs, model, id_col, text_col), "members")
    goal = targets and [targets.get(d, 0.0) for d in model.domains]
    fitted = Mix(model, fit_rates(members, model, goal, least), least)
    weighed = members.withColumn("p", model.posteriors(F.col("evidence"))).withColumn("rate", fitted.rate(F.col("p")))
    return weighed.select("doc_id", "tokens", F.map_from_arrays(F.array(*map(F.lit, model.domains)), F.col("p")).alias("domains"),
                          "rate", fitted.copies(F.col("rate"), F.col("draw")).alias("copies"), F.lit(fitted.fit.off_target).alias("off_target"))


def mix(docs: DataFrame, domain_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
        targets: dict[str, float] | None = None, least: float = 1.0) -> DataFrame:
    """The documents, each as often as ``document_rates`` says, all columns unchanged. No text is shuffled."""
    model = learn_domains(docs, text_col, domain_col)
    if model is None:
        return docs
    goal = targets and [targets.get(d, 0.0) for d in model.domains]
    fitted = Mix(model, fit_rates(_members(docs, model, id_col, text_col), model, goal, least), least)
    rate = fitted.rate(model.posteriors(model.evidence(F.coalesce(F.col(text_col), F.lit("")))))
    copies = F.array_repeat(F.lit(0), fitted.copies(rate, _draw(id_col, text_col)))
    many = docs.select(F.struct("*").alias("row"), F.explode(copies))
    return many.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def source_mixing(spark, sf_dir: str) -> DataFrame:
    """The rate of every document in a mix that lifts the smaller languages."""
    return document_rates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
