"""Text quality from rules that vote, weighed by how often each is right.

Each rule looks at one statistic of a text and says good, bad or nothing.  No
labels are needed: expectation-maximisation estimates how often each rule
recognises good and bad texts from how the rules agree over all documents.  A
document's quality is then the probability of being good, given its votes.

Documents with equal votes are alike to the estimate, so it works on the counts
of vote patterns, of which there are at most three to the power of the rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.words import in_repeated_windows, numbered_words, words_of

#: Characters that prose has few of.
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
SENTENCE_MARKS = b".!?"
#: All characters of ASCII but letters and white space.
NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha() and c not in WHITE_SPACE)
HAS_WORD = re.compile(rb"[^\x20\x09-\x0D]")

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_marks", "n_digits", "n_lettered")


@dataclass(frozen=True)
class Rule:
    """Votes good where ``value`` (SQL over the statistics) is in one range, bad outside another, else abstains."""

    name: str
    value: str
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        value = F.expr(self.value)
        return F.when(value.between(*self.good), 1).when(~value.between(*self.fair), 0)


#: Usual limits for prose in languages with an alphabet; between them a rule abstains.
RULES = (
    Rule("word length", "try_divide(word_chars, n_words)", (3.0, 7.5), (2.5, 10.0)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0.0, 0.02), (0.0, 0.1)),
    Rule("letters", "try_divide(n_letters, word_chars)", (0.9, 1.0), (0.75, 1.0)),
    Rule("words with letters", "try_divide(n_lettered, n_words)", (0.9, 1.0), (0.8, 1.0)),
    Rule("repeated lines", "try_divide(n_dup_lines, n_lines)", (0.0, 0.1), (0.0, 0.3)),
    Rule("repeated words", "try_divide(n_repeat_words, n_words)", (0.0, 0.1), (0.0, 0.3)),
    Rule("capitals", "try_divide(n_upper, n_letters)", (0.0, 0.15), (0.0, 0.4)),
    Rule("sentences", "try_divide(n_marks, n_words)", (0.02, 0.3), (0.005, 0.6)),
    Rule("digits", "try_divide(n_digits, word_chars)", (0.0, 0.1), (0.0, 0.25)),
)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    upper = np.arange(ord("A"), ord("Z") + 1)
    within = lambda counts, chars: int(counts[list(chars)].sum())
    for batch in batches:
        rows = []
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            text = text or b""
            counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            words = words_of(text)
            lines = [line for line in text.split(b"\n") if HAS_WORD.search(line)]
            continued = int(counts[0x80:0xC0].sum())
            n_upper = int(counts[upper].sum())
            rows.append((
                len(words),
                len(text) - continued - within(counts, WHITE_SPACE),
                within(counts, SYMBOLS),
                len(lines) - len(set(lines)),
                int(in_repeated_windows(numbered_words(words)).sum()),
                len(lines),
                n_upper,
                n_upper + int(counts[upper + 32].sum() + counts[0x80:].sum()) - continued,
                within(counts, SENTENCE_MARKS),
                within(counts, b"0123456789"),
                len(words_of(text.translate(None, NO_LETTERS))),
            ))
        columns = np.array(rows, dtype=np.int64).reshape(len(rows), len(STATISTICS)).T
        yield pa.record_batch([batch.column(0), *map(pa.array, columns)], names=["id", *STATISTICS])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and counts of every text, null counting as empty.

    ``word_chars`` are the characters in words, ``n_dup_lines`` the lines with
    a word that equal an earlier one, ``n_repeat_words`` the words in windows of
    three that the text has twice or more, ``n_lines`` the lines with a word and
    ``n_lettered`` the words with a letter.  All characters beyond ASCII count as
    letters; capitals, sentence marks and digits are those of ASCII.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_counted, f"id {kind}, " + ", ".join(f"{name} long" for name in STATISTICS))


@dataclass
class VoteModel:
    """What expectation-maximisation found: the share of good texts, and how often each rule is right on each kind."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def evidence(self) -> np.ndarray:
        """Log odds of being good that a bad vote (row 0) and a good vote (row 1) add, per rule."""
        return np.log([(1 - self.right_on_good) / self.right_on_bad, self.right_on_good / (1 - self.right_on_bad)])

    def probability(self, votes: list[Column]) -> Column:
        """Probability of being good, given the rules' votes (1, 0 or null)."""
        total = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for vote, (bad, good) in zip(votes, self.evidence().T.tolist(), strict=True):
            total = total + F.when(vote == 1, good).when(vote == 0, bad).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_votes(votes: np.ndarray, counts: np.ndarray, *, rounds: int = 500, prior: float = 20.0) -> VoteModel:
    """Expectation-maximisation over vote patterns: rows of 1, 0 and NaN, and how many documents have each.

    It starts from what a filter would say that all rules must pass.  ``prior``
    documents on which a rule was right four times in five stand for the belief
    that rules are of use; they hardly matter beside many documents.
    """
    good, bad = votes == 1, votes == 0
    cast = good | bad
    chance = np.where(bad.any(axis=1), 0.1, 0.9)
    model = None
    for _ in range(rounds):
        of_good, of_bad = counts * chance, counts * (1 - chance)
        last, model = model, VoteModel(
            (of_good.sum() + 0.8 * prior) / (counts.sum() + prior),
            (of_good @ good + 0.8 * prior) / (of_good @ cast + prior),
            (of_bad @ bad + 0.8 * prior) / (of_bad @ cast + prior),
        )
        if last and np.abs(last.evidence() - model.evidence()).max() < 1e-9:
            break
        odds = np.log(model.good_share / (1 - model.good_share)) + good @ model.evidence()[1] + bad @ model.evidence()[0]
        chance = 1 / (1 + np.exp(-odds))
    return model


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: the id, the statistics and ``quality``, the probability of being good.

    The rules' accuracies are estimated from all texts with a word.  Texts
    without one get no vote, and the share of good texts as their quality; so
    does every text of a table without words.  Repeated rows and rows without an
    id count like any other; other columns are not read.
    """
    judged = text_statistics(docs, id_col, text_col)
    ballots = [rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules)]
    judged = judged.select("*", *ballots).checkpoint()
    votes = [F.col(f"vote_{i}") for i in range(len(rules))]
    patterns = judged.where("n_words > 0").groupBy(*votes).count().collect()
    table = np.array([tuple(row) for row in patterns], dtype=float).reshape(len(patterns), len(rules) + 1)
    model = fit_votes(table[:, :-1], table[:, -1])
    return judged.select(F.col("id").alias(id_col), *STATISTICS, model.probability(votes).alias("quality"))
