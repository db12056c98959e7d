"""Near-copy groups against all pairs, and the parts they are made of."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import circulant_minhash, jaccard_join, set_links
from tessera.llm.jaccard_keys import set_keys

LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, cluster int, N_Shingles int"


def all_pairs_groups(rows, width, share):
    """Set size and smallest reachable id of every id, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * common >= share * (len(sets[i]) + len(sets[j]) - common):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: families of many near copies, exact copies and odd rows."""
    rng = random.Random(5)
    words = [f"Wort{i}ß" if i % 5 == 0 else f"word{i}" for i in range(500)]
    texts = []
    for length, copies, edits in ((4, 5, 1), (60, 40, 6), (150, 60, 12), (1500, 6, 60), (9, 12, 1)):
        base = rng.choices(words, k=length)
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(edits + 1)):
                copy[rng.randrange(length)] = rng.choice(words)
            texts.append(rng.choice([" ", "\n"]).join(copy))
    texts += [texts[-1]] * 30 + [None, "", " \t\n", "one", "ONE", "one two", "y" * 50_000, "中文 " * 400]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_near_copies_match_all_pairs(spark, rows):
    documents = spark.createDataFrame([(i, t, 1, 1) for i, t in rows], DOCS).repartition(5)
    expected = all_pairs_groups(rows, 3, 85)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in circulant_minhash.near_copies(documents).collect()}
    assert got == {i: (n, c, i == c) for i, (n, c) in expected.items()}
    assert len({c for _, c in expected.values()}) < len(rows) - 60


def test_many_small_blocks_give_the_same_groups(spark, rows, monkeypatch):
    monkeypatch.setattr(set_links, "OPEN_SHINGLES", 500)
    monkeypatch.setattr(set_links, "PASSING_SHINGLES", 2000)
    documents = spark.createDataFrame([(i, t, 1, 1) for i, t in rows], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(documents, 3, 85).collect()}
    assert got == all_pairs_groups(rows, 3, 85)


def test_repeated_and_missing_ids(spark):
    text, other = "a b c d e f", "p q r s t u"
    odd = spark.createDataFrame(
        [(4, text, 0, 0), (4, other, 0, 0), (7, other, 0, 0), (9, text, 0, 0), (9, text, 0, 0), (None, text, 0, 0), (None, None, 0, 0)], DOCS)
    got = sorted(map(tuple, circulant_minhash.near_copies(odd).collect()), key=str)
    assert got == sorted([(4, 4, 4, True), (4, 4, 4, True), (7, 4, 4, False), (9, 4, 4, False), (9, 4, 4, False),
                          (None, 4, None, True), (None, 0, None, True)], key=str)
    assert circulant_minhash.near_copies(odd.where("false")).count() == 0


def test_signature_estimates_similarity():
    rng = np.random.default_rng(2)
    tokens = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    rows = circulant_minhash.signatures([np.sort(tokens[:2000]), np.sort(tokens[1000:]), np.sort(tokens[:2000])], 2000)
    assert abs((rows[0] == rows[1]).mean() - 1 / 3) < 0.04  # 1000 of 3000 in common
    assert (rows[0] == rows[2]).all()


def test_links_do_not_grow_with_buckets(spark, rows):
    documents = spark.createDataFrame([(i, t, 1, 1) for i, t in rows], DOCS)
    keys_of = lambda sets: [np.unique(set_keys(s, 85)[1]) for s in sets]
    facts = set_links.describe_sets(documents, 4, keys_of).cache()
    nodes = set_links.distinct_sets(facts, jaccard_join.FIRST_KEYS).cache()
    few, many = (jaccard_join.candidate_links(facts, nodes, 85, buckets).where("a <> b").count() for buckets in (8, 64))
    assert facts.agg(F.sum(F.size("keys"))).first()[0] > 4000
    assert many <= 1.1 * few


def test_sets_within_reach_share_most_shingles(spark):
    """Against plain counts, and every shingle leaves its task once, however many sets have it."""
    rng = random.Random(9)
    family = list(range(1000, 1040))
    made = [(c, i, sorted({*rng.sample(family, rng.randrange(1, 40)), *rng.sample(range(9000), rng.randrange(12))})) for c in (1, 2) for i in range(30)]
    made += [(2, 3, [1, 2, 3]), (2, 90, [4, 5]), (2, 91, [4, 5])]
    seen = {}
    for c, i, own in made:
        again = sum(sum(d == c and s in other for d, _, other in made) > 1 for s in own)
        seen[c, i, len(own)] = seen.get((c, i, len(own)), 0) + again
    expected = {(c, i) for (c, i, n), again in seen.items() if 100 * again >= 80 * n}
    sets = spark.createDataFrame(made, "cluster long, node long, shingles array<long>")
    found = set_links._within_reach(sets, 80)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert 0 < len(expected) < 62
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "token" in line]


def test_common_counts_match_set_intersections():
    rng = random.Random(4)
    left, right = ([np.array(sorted(rng.sample(range(3000), rng.randrange(1, 1500))), dtype=np.uint64) for _ in range(n)] for n in (5, 9))
    assert set_links.common_counts(left, right).tolist() == [[len(set(a.tolist()) & set(b.tolist())) for b in right] for a in left]


@pytest.mark.parametrize("share", [80, 85])
def test_similar_sets_meet_by_few_keys(share):
    rng = np.random.default_rng(6)
    for n in (60, 150, 400, 1000):
        tokens = rng.integers(0, 1 << 63, 2 * n).astype(np.uint64)
        own, apart = tokens[:n], int(n * (100 - share) / (100 + share))
        other = np.concatenate([own[apart:], tokens[n : n + apart]])
        keys = [np.unique(set_keys(np.sort(s), share)[1]) for s in (own, other)]
        assert len(np.intersect1d(*keys))
        assert share > 80 or len(keys[0]) < n / 2
