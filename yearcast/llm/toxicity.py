"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its lower-cased words and their first letters, so that
inflected and compounded forms share evidence.  Terms are hashed to buckets,
and buckets that occur clearly more or less often in toxic texts than in
others become inputs.  A factorization machine gives each input a weight and a
short vector; the inner products of the vectors weigh pairs of terms, such as
an insult next to the mention of a group, which a sum of single weights
cannot.

The machine is fitted on a bounded sample of labelled rows.  Scoring is a
column function: it reads whole texts where they are and moves no data.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as terms.
BEGINNINGS = (4, 5, 6)
BUCKETS = 1 << 22
#: Words whose inputs a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def term_buckets(word: str) -> set[int]:
    """Hash buckets of a word and its beginnings."""
    terms = {word, *(f"{word[:n]}~" for n in BEGINNINGS if len(word) >= n)}
    return {zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in terms}


def text_buckets(text: str | None) -> set[int]:
    """Hash buckets of all terms of a text; none for a null text."""
    return set().union(*map(term_buckets, set(WORD.findall((text or "").lower()))))


@dataclass(frozen=True)
class FactorizationMachine:
    """``inputs`` maps a term's bucket to its row in ``weights`` and ``factors``."""

    inputs: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, rows: list[int]) -> float:
        """Probability of a text with these inputs being toxic."""
        v = self.factors[rows]
        pairs = 0.5 * float((v.sum(axis=0) ** 2).sum() - (v**2).sum())
        return float(_sigmoid(self.bias + float(self.weights[rows].sum()) + pairs))


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40.0, 40.0)))


def informative_buckets(texts: DataFrame, most_inputs: int = 1024, least_texts: int = 5) -> list[int]:
    """Buckets most associated with the label, by chi-squared; weak ones are left out.

    ``texts`` has toxic (0 or 1) and the distinct ``buckets`` of each text.
    """
    n, ones = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    seen = texts.select("toxic", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).cast("double").alias("total"), F.sum("toxic").cast("double").alias("both")
    )
    total, both = F.col("total"), F.col("both")
    spread = total * (n - total) * float(ones) * float(n - ones)
    chi2 = F.when(spread > 0, n * F.pow(n * both - total * ones, F.lit(2)) / spread)
    # 15 is about the one in ten thousand level for one degree of freedom.
    best = seen.where(total >= least_texts).select("bucket", chi2.alias("chi2")).where("chi2 > 15")
    return [r["bucket"] for r in best.orderBy(F.desc("chi2"), "bucket").limit(most_inputs).collect()]


def fit_machine(
    inputs: list[int],
    texts: list[list[int]],
    toxic: np.ndarray,
    row_weight: np.ndarray,
    *,
    factor_size: int = 4,
    steps: int = 300,
    penalty: float = 1e-5,
    seed: int = 42,
) -> FactorizationMachine:
    """Fit by Adam on the weighted logistic loss of all texts, each given by its inputs' buckets."""
    column = {bucket: i for i, bucket in enumerate(inputs)}
    x = np.zeros((len(toxic), len(inputs)), dtype=np.float32)
    for row, buckets in enumerate(texts):
        x[row, [column[b] for b in buckets]] = 1.0
    share = (row_weight / row_weight.sum()).astype(np.float32)
    start = np.random.default_rng(seed).normal(0, 0.01, (len(inputs), factor_size)).astype(np.float32)
    values = [np.zeros(1, np.float32), np.zeros(len(inputs), np.float32), start]
    mean, square = [np.zeros_like(p) for p in values], [np.zeros_like(p) for p in values]
    for step in range(1, steps + 1):
        bias, weights, factors = values
        sums = x @ factors
        score = bias + x @ weights + 0.5 * ((sums**2).sum(axis=1) - x @ (factors**2).sum(axis=1))
        error = share * (_sigmoid(score) - toxic).astype(np.float32)
        of_inputs = error @ x
        slopes = [error.sum(keepdims=True), of_inputs, x.T @ (error[:, None] * sums) - of_inputs[:, None] * factors]
        for i, slope in enumerate(slopes):
            slope = slope + penalty * values[i] * (i > 0)
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope**2
            move = (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
            values[i] = values[i] - 0.05 * move
    return FactorizationMachine(column, float(values[0][0]), values[1], values[2])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    *,
    rows_per_class: int = 3_000,
) -> FactorizationMachine:
    """Learn from at most ``rows_per_class`` labelled texts of each class.

    ``labels`` has one row per labelled document, ``label_col`` being 0 or 1;
    rows with a null id or label are not used.  The sample is fixed by a hash
    of the id; rows are weighted back to the share of their class in
    ``labels``.  Without any labelled text every score is 0.5.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where(
        "doc_id is not null and toxic in (0, 1)"
    )
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = None
    for value in totals:
        drawn = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        sample = drawn if sample is None else sample.unionByName(drawn)
    if sample is None:
        return FactorizationMachine({}, 0.0, np.zeros(0), np.zeros((0, 1)))
    buckets = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(text_buckets(t))), "array<int>")
    # The sample has at most 2 * rows_per_class rows of two numbers.
    texts = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select("toxic", buckets("text").alias("buckets"))
        .checkpoint()
    )
    inputs = informative_buckets(texts)
    # Only the chosen buckets of the sampled texts reach the Spark driver.
    chosen = F.array(*map(F.lit, inputs)).cast("array<int>")
    rows = texts.select("toxic", F.array_intersect("buckets", chosen).alias("buckets")).collect()
    if not rows:
        return FactorizationMachine({}, 0.0, np.zeros(0), np.zeros((0, 1)))
    toxic = np.array([r["toxic"] for r in rows], dtype=np.float64)
    weight = np.where(toxic == 1, totals.get(1, 0) / max(1, (toxic == 1).sum()), totals.get(0, 0) / max(1, (toxic == 0).sum()))
    return fit_machine(inputs, [r["buckets"] for r in rows], toxic, weight)


def toxicity_score(text: Column, machine: FactorizationMachine) -> Column:
    """Probability from 0 to 1 that a text is toxic; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[int, ...]] = {}

        def inputs_of(word: str) -> tuple[int, ...]:
            if word not in known:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                known[word] = tuple(machine.inputs[b] for b in term_buckets(word) if b in machine.inputs)
            return known[word]

        def one(value: str | None) -> float:
            return machine.probability(sorted(set().union(*map(inputs_of, set(WORD.findall((value or "").lower()))))))

        for texts in batches:
            yield texts.map(one).astype("float64")

    return score(text.cast("string"))
