"""Quality from voting rules: statistics by their definitions, accuracies from known ones, verdicts from labels."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from yearcast.llm.jobs import quality_verdicts, read
from yearcast.llm.quality_rules import fit_votes, judge_quality


def counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) for k in range(3) if windows.count(w) > 1}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_their_definitions(spark):
    rng = random.Random(5)
    rows = [None, "", " \n\t", "a\n\na\n b \n b ", "é漢字 x # <b>\x0b|y", "the cat sat on the cat sat on"]
    rows += [" ".join(rng.choices("a b c dd\n e# $".split(" "), k=rng.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i // 2 or None, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, n_words int")
    got = judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i // 2 or None, *counts(t))) for i, t in enumerate(rows))
    assert judge_quality(docs.limit(0)).count() == 0


def test_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(6)
    good = rng.random(40_000) < 0.7
    right = np.array([[0.95, 0.7, 0.8, 0.9, 0.6], [0.6, 0.9, 0.75, 0.85, 0.8]])
    correct = rng.random((40_000, 5)) < np.where(good[:, None], right[0], right[1])
    votes = np.where(correct, good[:, None], ~good[:, None]).astype(float)
    votes[rng.random(votes.shape) < 0.3] = np.nan
    model = fit_votes(votes, np.ones(len(votes)))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose([model.right_on_good, model.right_on_bad], right, atol=0.03)


def test_verdicts_agree_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where("label is not null")
    judged = quality_verdicts(spark, folder).where("not base_failed").join(labels, "doc_id")
    share = {r.label: r.kept for r in judged.groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.1
