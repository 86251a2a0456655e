"""The dataset manifest, compared with trees built in one piece."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from yearcast.llm.manifest import audit_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, tree long"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of a list of digests, and for each one the digests beside its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, node in enumerate(at):
            first = node // 3 * 3
            paths[i].append((nodes[first:node], nodes[node + 1 : first + 3]))
            at[i] = node // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    """doc_id -> (leaf, subroot, root, proof, folded root) for rows with distinct ids."""
    of = {}
    for row in sorted(rows, key=lambda r: r[0]):
        of.setdefault(row[1], []).append(row)
    sources = sorted(of, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf_of(*r[:5]) for r in of[s]]) for s in sources}
    root, above = climb([trees[s][0] for s in sources])
    out = {}
    for s, beyond in zip(sources, above, strict=True):
        for row, path in zip(of[s], trees[s][1], strict=True):
            folded = leaf_of(*row[:4], row[4] and row[4].replace("\n", ""))
            for left, right in path + beyond:
                folded = digest("".join([*left, folded, *right]))
            proof = digest("".join(d for left, right in path + beyond for d in left + right))
            out[row[0]] = (leaf_of(*row[:5]), trees[s][0], root, proof, folded)
    return out


@pytest.mark.parametrize("levels", [9, 2])
def test_entries_match_trees_built_in_one_piece(spark, levels):
    rng = random.Random(levels)
    ids = rng.sample(range(-50_000, 200_000), 250) + [2**62, -(2**61), 2**41, 2**41 + 1, 0]
    sources = ["a", "a", "a", "é", None, "", "b"] + [f"s{i}" for i in range(12)]
    rows = [(i, rng.choice(sources), rng.choice(["en", None]), rng.randrange(99), rng.choice(["x\ny", "é", "", None, "long " * 3000]), "p", 1) for i in ids]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = audit_documents(docs, {"text": F.replace("text", F.lit("\n"), F.lit(""))}, levels=levels).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in got} == expected(rows)
    assert {r.doc_id: r.verified for r in got} == {r[0]: "\n" not in (r[4] or "") for r in rows}
    assert {r.doc_id: r.source for r in got} == {r[0]: r[1] for r in rows}


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "a", "en", 1, f"text {i}", "p", 1) for i in range(30)] + [(5, "a", "en", 1, "same", "p", 1)] * 2
    rows += [(7, "a", "en", 1, "one", "p", 1), (7, "a", "en", 1, "other", "p", 1)]
    got = audit_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 34 and len({r.root for r in got}) == 1
    assert sorted(r.verified for r in got if r.doc_id == 7) == [False, True]
    assert all(r.verified for r in got if r.doc_id != 7)
    assert audit_documents(spark.createDataFrame([], SCHEMA)).count() == 0
