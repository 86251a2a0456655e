"""Mixing documents to target domain weights with soft membership.

A document may belong to several domains in part.  A classifier fitted on a
table of labelled documents gives each document a probability per domain.
Every document then gets a rate, the expected number of times it is used,
such that the expected tokens of each domain meet their targets.  The rates
solve a non-negative least-squares problem by projected gradient steps; each
step is one aggregate over all documents, and a document's rate follows from
its own probabilities and the steps so far, so no rate is ever moved.

Everything runs as DataFrame and ML operations in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.exact_dedup import WHITE_SPACE_RUN

TERM_BUCKETS = 1 << 12


def _with_terms(rows: DataFrame) -> DataFrame:
    """Rows with a ``text`` get their ``words`` and hashed ``terms``; null is empty."""
    trimmed = F.btrim(F.lower(F.coalesce("text", F.lit(""))), F.lit(" \t\n\v\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE_RUN))
    terms = HashingTF(numFeatures=TERM_BUCKETS, binary=True, inputCol="words", outputCol="terms")
    return terms.transform(rows.withColumn("words", words))


@dataclass(frozen=True)
class DomainClassifier:
    """Domain probabilities of texts; ``model`` is None when only one domain is known."""

    domains: list[str]
    model: LogisticRegressionModel | None

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add ``n_tokens`` (words between white space) and ``membership`` (a probability per domain) to rows with a ``text``."""
        named = _with_terms(rows).withColumn("n_tokens", F.size("words").cast("long")).drop("words")
        if self.model is None:
            return named.drop("terms").withColumn("membership", F.array(*[F.lit(1.0) for _ in self.domains]))
        scored = self.model.transform(named).withColumn("membership", vector_to_array("probability"))
        return scored.drop("terms", "rawPrediction", "probability", "prediction")


def fit_domains(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, most_rows: int = 4_000
) -> DomainClassifier:
    """Learn domains from ``labelled`` (id, domain), of which at most ``most_rows`` are used.

    The sample is fixed by a hash of the id.  Rows with a null id or domain
    are not used.
    """
    sample = (
        labelled.select(F.col(id_col).alias("id"), F.col("domain").cast("string").alias("domain"))
        .where("id is not null and domain is not null")
        .orderBy(F.xxhash64("id"), "id", "domain")
        .limit(most_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # The sample has at most ``most_rows`` rows of two short columns.
    rows = _with_terms(texts.join(F.broadcast(sample), "id")).select("domain", "terms").checkpoint()
    domains = sorted(r["domain"] for r in rows.select("domain").distinct().collect())
    if len(domains) < 2:
        return DomainClassifier(domains, None)
    order = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc")
    fitted = LogisticRegression(featuresCol="terms", maxIter=40, regParam=0.002, family="multinomial")
    return DomainClassifier(domains, fitted.fit(order.fit(rows).transform(rows)))


def rate(membership: Column, steps: list[list[float]], max_rate: float) -> Column:
    """Rate after projected steps from 1: each adds the membership times the step, kept within bounds."""
    start = F.lit(float(min(1.0, max_rate)))
    if not steps:
        return start

    def moved(value: Column, step: Column) -> Column:
        move = sum((membership[i] * step[i] for i in range(len(steps[0]))), F.lit(0.0))
        return F.least(F.greatest(value + move, F.lit(0.0)), F.lit(float(max_rate)))

    return F.aggregate(F.array(*[F.array(*map(F.lit, step)) for step in steps]), start, moved)


def wanted_tokens(
    supply: np.ndarray, weights: np.ndarray, limited: np.ndarray, *, max_rate: float, total_tokens: float | None = None
) -> np.ndarray | None:
    """Tokens to use of each domain; None if there is nothing to choose between.

    Without ``limited`` domains the default total is the largest that needs no
    domain more often than it occurs.  With them it is the smallest at which
    every other domain that has a weight is used whole; what a scarce domain
    then lacks is not taken from the others.  A limited domain gets its share
    of the tokens used, or all it has if that is less.
    """
    weights = weights / weights.sum()
    if not limited.any():
        return weights * (total_tokens or min(s / w for s, w in zip(supply, weights, strict=True) if w))
    free = ~limited & (weights > 0) & (supply > 0)
    if not free.any():
        return None
    total = total_tokens or (supply[free] / weights[free]).max()
    wanted = np.where(free, np.minimum(weights * total, supply * max_rate), 0.0)
    most = wanted.sum() / weights[~limited].sum() * weights
    return np.where(limited, np.minimum(most, supply * min(1.0, max_rate)), wanted)


def fit_rates(
    scored: DataFrame,
    targets: list[float],
    *,
    max_rate: float,
    total_tokens: float | None = None,
    limited: list[bool] | None = None,
    most_steps: int = 30,
    tolerance: float = 1e-3,
) -> list[list[float]]:
    """Steps whose rates bring the expected tokens per domain to ``wanted_tokens``.

    ``scored`` has n_tokens and membership.  When bounds make a target
    unreachable, the steps end where they no longer change the totals, near the
    least-squares solution.
    """
    n = len(targets)
    p, tokens = [F.col("membership")[i] for i in range(n)], F.col("n_tokens")
    cross = scored.agg(*[F.sum(tokens * p[i] * p[j]).alias(f"m{i}_{j}") for i in range(n) for j in range(n)], *[F.sum(tokens * x) for x in p]).first()
    spread = np.array([x or 0.0 for x in cross[: n * n]]).reshape(n, n)
    supply = np.array([x or 0.0 for x in cross[n * n :]])
    if not supply.sum():
        return []
    bounds = np.array(limited or [False] * n)
    wanted = wanted_tokens(supply, np.array(targets), bounds, max_rate=max_rate, total_tokens=total_tokens)
    if wanted is None:
        return []
    metric, steps, before = np.linalg.pinv(spread), [], np.full(n, np.inf)
    while len(steps) < most_steps:
        used = scored.select("membership", (rate(F.col("membership"), steps, max_rate) * tokens).alias("used"))
        got = np.array([x or 0.0 for x in used.agg(*[F.sum(F.col("used") * x) for x in p]).first()])
        if min(np.abs(wanted - got).max(), 10 * np.abs(before - got).max()) <= tolerance * wanted.sum():
            break
        steps.append((metric @ (wanted - got)).tolist())
        before = got
    return steps


def mix_documents(
    docs: DataFrame,
    labelled: DataFrame,
    target_weights: dict[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    max_rate: float = 1.0,
    total_tokens: float | None = None,
    limited: frozenset[str] = frozenset(),
    seed: int = 42,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, domain, membership, rate and copies.

    ``domain`` is the likeliest one, the first by name on a tie, and
    ``membership`` maps each domain to its probability.  ``copies`` is the whole
    number of times to use the document: the rate rounded up or down by a hash
    of the id, right on average.  Domains without a target weight get weight
    zero; targets for domains that no labelled document has are left out.
    The weights of ``limited`` domains are upper limits: then documents of other
    domains stay, and only what a limited domain has beyond its share goes.
    Null texts count as empty and have no tokens.  Without labelled documents
    every rate is 1 and the domain is null.  Rows that share an id, or have
    none, share their rounding.  Other columns of ``docs`` are not read.
    """
    classifier = fit_domains(docs, labelled, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    scored = classifier.classify(rows).select("doc_id", "n_tokens", F.col("membership").cast("array<double>").alias("membership")).checkpoint()
    targets = [float(target_weights.get(d, 0.0)) for d in classifier.domains]
    bounds = [d in limited for d in classifier.domains]
    steps = fit_rates(scored, targets, max_rate=max_rate, total_tokens=total_tokens, limited=bounds) if sum(targets) else []
    names = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    likeliest = F.array_position("membership", F.array_max("membership")).cast("int")
    rounding = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return scored.withColumn("rate", rate(F.col("membership"), steps, max_rate)).select(
        "doc_id",
        "n_tokens",
        F.try_element_at(names, F.coalesce(likeliest, F.lit(1))).alias("domain"),
        F.map_from_arrays(names, "membership").alias("membership"),
        "rate",
        F.floor(F.col("rate") + rounding).cast("int").alias("copies"),
    )
