"""Operators on document texts, compared with brute force on small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yearcast.llm import golay
from yearcast.llm.components import connected_components
from yearcast.llm.exact_dedup import deduplicate_exact
from yearcast.llm.licences import find_licences
from yearcast.llm.line_dedup import _band_keys, deduplicate_lines, jaccard, similar_lines
from yearcast.llm.mixing import mix_documents
from yearcast.llm.packing import pack_documents
from yearcast.llm.simhash import fingerprint, fuzzy_keys, simhash_groups
from yearcast.llm.toxicity import fit_toxicity, toxicity_score

# The extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, component_id string, digest string, row string, band string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, "y", None) for i, t in rows], SCHEMA)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (5, "one"), (None, "one"), (None, None), (6, words(1, 30_000))]


def test_components_of_a_path_a_star_and_repeated_links(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    links = path + [(7, i) for i in range(8, 20)] + [(8, 7), (3, 3), (None, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 20)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_of_random_links_match_brute_force(spark):
    rng = random.Random(11)
    links = [(rng.randrange(600), rng.randrange(600)) for _ in range(330)]
    links += [(1000 + rng.randrange(40), 1000 + rng.randrange(40)) for _ in range(200)] + [(2000, i) for i in range(1900, 2000)]
    smallest = {x: x for link in links if link[0] != link[1] for x in link}
    for _ in smallest:
        for a, b in links:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == smallest and len(got) == len(smallest)


def test_line_dedup_broadcasts_no_table_of_lines(spark):
    # Made-up lines, each in a second version that differs in its last word.
    lines = [words(i, 12) for i in range(60)]
    docs = documents(spark, [(i, f"{line} one\n{line} two") for i, line in enumerate(lines)])
    limit = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        got = {r.doc_id: r.text for r in deduplicate_lines(docs).collect()}
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", limit)
    assert got == {i: f"{line} one" for i, line in enumerate(lines)}


def test_exact_groups_match_brute_force(spark):
    rows = ODD + [(9, "a  b"), (8, "a\tb"), (7, "a b "), (10, "a b")]
    key = lambda t: hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", t or "").encode()).hexdigest()
    groups = {}
    for i, t in rows:
        groups.setdefault(key(t), []).append(i)
    want = [(i, min((x for x in groups[key(t)] if x is not None), default=None), len(groups[key(t)]), key(t)) for i, t in rows]
    got = deduplicate_exact(documents(spark, rows)).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    assert deduplicate_exact(documents(spark, [])).count() == 0


def test_fingerprint_matches_its_definition():
    text = "The the cat\n sat ON Ünder the cat sat on"
    w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64(" ".join(w[i : i + 3]).encode(), seed=42).intdigest() for i in range(len(w) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) == want
    assert fingerprint(b" \n") == 0


def test_fuzzy_keys_find_all_fingerprints_two_bits_apart():
    assert np.bincount(golay.error_patterns()[1]).tolist() == [0, 277, 0, 0, 0, 0, 1771]
    rng = np.random.default_rng(0)
    a = rng.integers(-(2**63), 2**63 - 1, 2000, dtype=np.int64)
    b = a ^ (np.int64(1) << rng.integers(0, 64, 2000)) ^ (np.int64(1) << rng.integers(0, 64, 2000))
    keys = [set(map(tuple, np.stack(fuzzy_keys(x)).T.tolist())) for x in (a, b)]
    assert len({row for row, _ in keys[0] & keys[1]}) == 2000


def test_simhash_components_match_brute_force(spark):
    base = words(3, 400).split()
    rows = ODD + [(100 + i, " ".join(base[:i] + ["zz"] + base[i + 1 :])) for i in range(60)]
    prints = [(i, fingerprint((t or "").encode())) for i, t in rows]
    parent = list(range(len(rows)))
    for _ in rows:
        for x, (_, p) in enumerate(prints):
            parent[x] = min(parent[y] for y, (_, q) in enumerate(prints) if (p ^ q).bit_count() <= 2)
    smallest = {g: min((i for (i, _), h in zip(prints, parent) if h == g and i is not None), default=None) for g in parent}
    want = sorted(str((i, f"{p:016x}", smallest[g])) for (i, p), g in zip(prints, parent))
    assert want == sorted(str(tuple(r)) for r in simhash_groups(documents(spark, rows)).collect())
    assert simhash_groups(documents(spark, [])).count() == 0


def test_packed_pieces_give_the_documents_back(spark):
    rows = [(i, t) for i, t in enumerate([t for _, t in ODD] + [words(s, s * 7) for s in range(80)] + ["<|endoftext|> é 漢字"])]
    pieces = pack_documents(documents(spark, rows), VOCABULARY, capacity=256).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256
    assert sum(sequences.values()) > 0.9 * 256 * len(sequences)
    assert pack_documents(documents(spark, []), VOCABULARY).count() == 0


def test_line_matrix_is_exact():
    rng = random.Random(4)
    base = words(5, 40)
    lines = ["".join(rng.choice("xyz") if rng.random() < 0.01 else c for c in base) for _ in range(40)] + ["another line of text"]
    sets = [{line[i : i + 8] for i in range(len(line) - 7)} for line in lines]
    exact = [[len(a & b) / len(a | b) for b in sets] for a in sets]
    assert [jaccard([line] * len(lines), lines, 8).tolist() for line in lines] == exact
    assert similar_lines(lines, 8, 0.8).tolist() == [[x >= 0.8 for x in row] for row in exact]


def test_repeated_lines_stay_once(spark):
    notice = words(6, 60)
    edited = notice.replace(notice.split()[30], "changed", 1)
    own = [words(10 + i, 30) for i in range(4)]
    rows = ODD + [(20, f"{own[0]}\n{notice}\nshort"), (21, f"{edited}\n{own[1]}\nshort"), (22, f"{own[2]}\n\n{notice}"), (23, own[3])]
    out = deduplicate_lines(documents(spark, rows))
    assert out.columns == documents(spark, rows).columns
    got = {r.doc_id: r.text for r in out.where("doc_id >= 20").collect()}
    assert got == {20: rows[-4][1], 21: own[1], 22: f"{own[2]}\n", 23: own[3]}
    rest = sorted(str((r.doc_id, r.text)) for r in out.where("doc_id is null or doc_id < 20").collect())
    assert rest == sorted(str((i, "" if t == "one" and i != 4 else t)) for i, t in ODD)
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_lines_found_nowhere_else_stay(spark):
    # Rows without an id, rows that share one, and a row that is stored twice.
    only = ["words that stand nowhere else", "another line found only here", "a third line of its own"]
    rows = [(None, only[0]), (None, "said twice"), (7, "said twice\nfirst text of id seven"), (7, f"second text of id seven\n{only[1]}")]
    rows += [(9, f"{only[2]}\n\nsaid twice")] * 2
    got = [(r.doc_id, r.text) for r in deduplicate_lines(documents(spark, rows)).collect()]
    want = [(None, only[0]), (None, ""), rows[2], rows[3], (9, f"{only[2]}\n"), (9, "")]
    assert sorted(map(str, got)) == sorted(map(str, want))


def brute_force_lines(rows, shingle, least):
    """Texts without repeated lines, from all pairs of distinct lines; ids are unique."""
    sets = {line: {line[i : i + shingle] for i in range(len(line) - shingle + 1)} for _, t in rows for line in t.split("\n") if line.strip()}
    group = {line: {line} for line in sets}
    for a, x in sets.items():
        for b, y in sets.items():
            if x and y and group[a] is not group[b] and len(x & y) >= least * len(x | y):
                group[a] |= group[b]
                for line in group[b]:
                    group[line] = group[a]
    seen, out = set(), {}
    for i, t in sorted(rows):
        left = []
        for line in t.split("\n"):
            if not line.strip() or id(group[line]) not in seen:
                left.append(line)
            if line.strip():
                seen.add(id(group[line]))
        out[i] = "\n".join(left)
    return out


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(8)
    pool = [words(100 + i, rng.randint(1, 25)) for i in range(150)]
    # A family of many variants, each a few letters from another one.
    family = [words(99, 30)]
    for _ in range(150):
        changed = list(rng.choice(family))
        changed[rng.randrange(len(changed))] = rng.choice("XYZ")
        family.append("".join(changed))
    edit = lambda line: line.replace(rng.choice(line), rng.choice("xyz"), 1)
    lines = lambda: [edit(rng.choice(pool)) if rng.random() < 0.5 else rng.choice(pool + family + ["", " "]) for _ in range(rng.randint(1, 6))]
    rows = [(i, "\n".join(lines())) for i in range(400)]
    got = {r.doc_id: r.text for r in deduplicate_lines(documents(spark, rows)).collect()}
    want = brute_force_lines(rows, 8, 0.8)
    assert sum(got[i] != want[i] for i in want) <= 2


def test_bands_find_lines_of_the_least_similarity():
    rng = random.Random(9)
    pairs = []
    while len(pairs) < 3000:
        line = "".join(rng.choices("abcdefgh ", k=200))
        other = list(line)
        for at in rng.sample(range(200), 2):
            other[at] = "X"
        pairs.append((line, "".join(other)))
    alike = np.concatenate([jaccard(*zip(*pairs[i : i + 1000], strict=True), 8) for i in range(0, 3000, 1000)])
    assert 0.80 < np.median(alike) < 0.87
    a, b = (_band_keys(list(lines), 8, 7, 3) for lines in zip(*pairs, strict=True))
    close = alike < 0.85
    assert (a == b).any(axis=1)[close].mean() > 0.99


def test_long_lines_are_hashed_in_pieces(monkeypatch):
    lines = [words(1, 500), "short line", words(2, 90)]
    whole = _band_keys(lines, 8, 8, 3)
    monkeypatch.setattr("yearcast.llm.line_dedup.CHARACTERS_AT_ONCE", 300)
    assert (_band_keys(lines, 8, 8, 3) == whole).all()


def test_toxicity_generalises_and_handles_odd_rows(spark):
    # Made-up insults, used only here.
    rows = [(i, words(i, 50) + (f" {('blargface', 'snorkbrain')[i % 2]}" if i % 4 == 0 else "")) for i in range(400)]
    docs = documents(spark, rows + [(900, None), (901, ""), (None, "x")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    machine = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_score(F.col("text"), machine).alias("s")).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]
    assert sum(right) >= 95
    assert scores[900] == scores[901] < 0.5
    assert toxicity_score(F.col("text"), fit_toxicity(docs, labels.limit(0))) is not None


def test_mixing_meets_its_targets(spark):
    of = {"a": "alpha beta gamma", "b": "one two three"}
    rows = [(i, " ".join(random.Random(i).choices(of["ab"[i % 4 == 0]].split(), k=20))) for i in range(400)]
    labelled = spark.createDataFrame([(i, "ab"[i % 4 == 0]) for i in range(100)], "doc_id long, domain string")
    mixed = mix_documents(documents(spark, rows), labelled, {"a": 0.5, "b": 0.5}).collect()
    used = {d: sum(r.n_tokens * r.rate for r in mixed if r.domain == d) for d in "ab"}
    assert len(mixed) == 400 and used["a"] == pytest.approx(used["b"], rel=0.05)
    odd = mix_documents(documents(spark, ODD), labelled.limit(0), {"a": 1.0}).collect()
    assert len(odd) == len(ODD) and {r.copies for r in odd} == {1}


def test_words_end_at_any_white_space(spark):
    labelled = spark.createDataFrame([], "doc_id long, domain string")
    rows = [(1, "one\ntwo\tthree  four\r\n"), (2, " \n"), (3, None), (4, "one two")]
    mixed = mix_documents(documents(spark, rows), labelled, {"a": 1.0}).collect()
    assert {r.doc_id: r.n_tokens for r in mixed} == {1: 4, 2: 0, 3: 0, 4: 2}


def test_licence_notices_are_found(spark):
    rows = ODD + [(30 + i, words(i, 40) + "\n" + words(i + 50, 9)) for i in range(50)]
    rows += [(100, words(1, 9) + "\nReleased under the MIT License."), (101, "We lost the license plate of the car.")]
    found = find_licences(documents(spark, rows)).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(100, 1, "MIT")]


def test_short_licence_notices_are_found(spark):
    rows = [(30 + i, words(i, 40) + "\n" + words(i + 50, 9)) for i in range(50)]
    rows += [(1, "Text available under CC BY 4.0."), (2, "Published under CC BY-NC 4.0.")]
    found = {(r.doc_id, r.paragraph, r.family) for r in find_licences(documents(spark, rows)).collect()}
    assert found == {(1, 0, "CC-BY"), (2, 0, "CC-BY-NC")}


def test_wrapped_licence_notices_are_found(spark):
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    rows = [(30 + i, words(i, 40) + "\n" + words(i + 50, 9)) for i in range(50)]
    rows += [(1, "Text available under CC BY 4.0."), (2, "Published under CC BY-NC 4.0."), (3, f"{words(1, 9)}\n\n{gpl}\n{words(2, 9)}\n\n{gpl}"), (4, f"{bsd}\n\n{words(3, 9)}")]
    rows += [(5, "Released under the MIT License.\nReleased under the MIT License."), (6, gpl.replace("\n", "\n\n"))]
    found = sorted((r.doc_id, r.paragraph, r.family) for r in find_licences(documents(spark, rows)).collect())
    assert found == [(1, 0, "CC-BY"), (2, 0, "CC-BY-NC"), (3, 2, "GPL"), (3, 6, "GPL"), (4, 0, "BSD"), (5, 0, "MIT"), (5, 1, "MIT")]


def test_relatives_of_a_licence_are_told_apart(spark):
    rows = [(100 + i, words(i, 40) + "\n" + words(i + 50, 9)) for i in range(50)]
    free = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by"
    notices = {
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA",
        "Text available under CC BY-ND 4.0.": "CC-BY-ND",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA",
        "Licensed under CC BY 3.0.": "CC-BY",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND",
        "This work is licensed under a Creative Commons Attribution-SomethingElse 4.0 International License.": "unknown",
        free.format(""): "GPL",
        free.format("Lesser "): "LGPL",
        free.format("Affero "): "AGPL",
        free.format("Library "): "unknown",
        "Licensed under the Apache License, Version 2.0 (the License).": "Apache-2.0",
        "Licensed under the Apache License, Version 1.1.": "unknown",
    }
    found = find_licences(documents(spark, rows + list(enumerate(notices)))).collect()
    assert {r.doc_id: r.family for r in found} == dict(enumerate(notices.values()))


def test_digest_runs_are_merged_in_order(spark):
    plan = deduplicate_exact(documents(spark, ODD))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == plan.count("Sort [run") == 3
