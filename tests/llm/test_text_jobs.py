"""Document jobs against brute-force versions over small rows, odd ones included."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tessera.llm import boosted_trees, decontamination, jaccard_join, packing, packing_plan, substring_dedup, toxicity
from tessera.llm.suffix_index import SuffixIndex
from tessera.llm.tokens import SentenceTokenizer, WordTokenizer

LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, TEXT_LENGTH int"


def made_up_texts(seed=3, families=12):
    """Invented texts: families of near copies, exact copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=20))
    texts = []
    for family in range(families):
        base = rng.choices(words, k=rng.choice([3, 7, 13, 14, 16, 40, 200, 900]))
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            text = " ".join(copy)
            texts.append(f"{text}\n{passage}" if rng.random() < 0.3 else text)
    texts += [None, "", " \n\t", "one", "one", "One two", texts[0], "x" * 3000, "naïve 中文 😀 " * 30]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, 0) for i, t in rows], DOCS).repartition(3)


@pytest.mark.parametrize("width,share", [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(documents, rows, width, share):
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
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.similar_groups(documents, width, share).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_strings_match_byte_windows(documents, rows):
    earlier, expected = {}, {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if earlier.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = True
        expected[i] = (bytes(np.frombuffer(data, np.uint8)[~gone]), len(data), int(gone.sum()))
    cut = substring_dedup.remove_repeated_strings(documents).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed) for r in cut} == expected
    texts = substring_dedup.remove_repeated_strings(documents, as_text=True).collect()
    assert {r.doc_id: r.kept for r in texts} == {i: e[0].decode(errors="ignore") for i, e in expected.items()}


def test_suffix_levels_remember_every_batch():
    rng = random.Random(1)
    index, seen = SuffixIndex(4), {}
    for owner in range(40):
        text = bytes(rng.choices(b"ab\x00", k=rng.randrange(4, 30)))
        found = index.add([text], np.array([owner]))[0]
        assert found.tolist() == [seen.get(text[k : k + 4], owner) < owner for k in range(len(text) - 3)]
        for k in range(len(text) - 3):
            seen.setdefault(text[k : k + 4], owner)


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_benchmark_windows_match_a_scan(spark, documents, rows, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    long_text = next(t for _, t in rows if t and len(t.split()) == 200)
    items = [(1, " ".join(long_text.split()[20:45]).upper()), (2, "one two!"), (3, None), (4, "..."), (10, "absent " * 12)]
    pattern, windows = re.compile(decontamination.WORD), {}
    split = lambda text: pattern.findall((text or "").translate(LOWER))
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item))
    expected = {}
    for i, text in rows:
        words, hit, held = split(text), set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    held |= names
        expected[i] = (len(words), len(hit), sorted(held))
    found = decontamination.find_benchmark_windows(documents, spark.createDataFrame(items, "item_id int, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, list(r.item_ids)) for r in found.collect()} == expected
    assert any(hit for _, hit, _ in expected.values())


def test_anchors_do_not_depend_on_neighbours():
    """A string has the same anchors alone and among other texts."""
    rng = np.random.default_rng(4)
    own, other = (rng.integers(97, 101, n).astype(np.uint8) for n in (500, 300_000))
    alone = substring_dedup.anchor_runs(own, np.array([0, len(own)]))
    among = substring_dedup.anchor_runs(np.concatenate([other, own]), np.array([0, len(other), len(other) + len(own)]))
    last = among[1] == 1
    assert alone[0].tolist() == among[0][last].tolist() and alone[2].tolist() == (among[2][last] - len(other)).tolist()


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_repeated_and_nameless_rows_stay(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    odd = spark.createDataFrame([(1, "a b c d", 0), (1, "a b c d", 0), (None, "a b c d", 0), (None, None, 0)], DOCS)
    benchmark = spark.createDataFrame([(1, "b c")], "item_id int, text string")
    found = decontamination.find_benchmark_windows(odd, benchmark).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in found) == [
        ("1", 4, 2, ["1"]), ("1", 4, 2, ["1"]), ("None", 0, 0, []), ("None", 4, 2, ["1"])]
    assert sorted(map(str, jaccard_join.similar_groups(odd).collect())) == sorted(map(str, [
        "Row(doc_id=1, n_shingles=1, component_id=1)"] * 2 + [
        "Row(doc_id=None, n_shingles=1, component_id=None)", "Row(doc_id=None, n_shingles=0, component_id=None)"]))
    assert substring_dedup.remove_repeated_strings(odd).count() == 4
    empty = odd.limit(0)
    assert decontamination.find_benchmark_windows(empty, benchmark).count() == 0
    assert jaccard_join.similar_groups(empty).count() == 0
    assert substring_dedup.remove_repeated_strings(empty).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def mixed_texts():
    """Random strings made up of characters that tokenizers treat in different ways."""
    rng = random.Random(0)
    parts = [" ", "  ", "\n", "\t", "'", "'s", "'ll", "'r", "a", "re", "é", "中", "1", "²", "!", "\x85", "😀", "<|endoftext|>", "<|", "Ⅷ", "</s>"]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]


@pytest.mark.parametrize("plain", [False, True])
def test_word_tokenizer_equals_the_library(vocabulary, plain):
    from tokenizers import Tokenizer

    library, texts = Tokenizer.from_file(vocabulary), mixed_texts()
    if plain:
        library.encode_special_tokens = True
    ids, offsets, exact = WordTokenizer(vocabulary, plain).encode_checked(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]
    assert exact.all()


def test_sentence_tokenizer_equals_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [t for t in mixed_texts() if t] + ["ab\u2581 c", "\u2581", "  a   b  ", "\x00"]
    ids, offsets, exact = SentenceTokenizer(path).encode_checked([" " + t for t in texts])
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert exact.tolist() == ["\u2581" not in t for t in texts]


def test_packed_sequences_hold_every_token(documents, rows, vocabulary):
    packed = packing.pack_documents(documents, vocabulary, capacity=64, with_ids=True).toPandas()
    encoder = WordTokenizer(vocabulary)
    for i, text in rows:
        own = packed[packed.doc_id == i].sort_values("piece")
        assert [t for ids in own.ids for t in ids] == [*encoder.encode([text or ""])[0].tolist(), packing.END_OF_TEXT]
        assert (own.length.iloc[1:] == 64).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 64


def test_packing_plan_is_close_to_the_bound():
    rng = np.random.default_rng(0)
    lengths = np.clip(rng.lognormal(5, 1, 20_000).astype(int), 1, 1024)
    counts = np.bincount(lengths, minlength=1025)
    plan = packing_plan.plan_packing(counts, 1024)
    assert plan["sequence"].max() + 1 <= 1.01 * lengths.sum() / 1024 + 1
    assert len(packing_plan.plan_packing(np.zeros(9, int), 8)["rank"]) == 0


def test_maximal_segments_match_the_recursive_definition():
    def split(scores, start, end):
        best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(start, end) for b in range(a + 1, end + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = best[3:]
        return [*split(scores, start, a), (a, b - 1, best[0]), *split(scores, b, end)]

    rng = random.Random(5)
    for _ in range(200):
        scores = [rng.choice([-1, -1, -1, 2, 3, -4]) for _ in range(rng.randrange(12))]
        own = [(i, s) for i, s in enumerate(scores) if s != -1]
        places, values = np.array([i for i, _ in own], int), np.array([s for _, s in own], float)
        found = toxicity.maximal_segments(places, values, -1.0)
        assert sum(s for *_, s in found) == sum(s for *_, s in split(scores, 0, len(scores)))
        assert max([s for *_, s in found], default=0) == max([s for *_, s in split(scores, 0, len(scores))], default=0)


def test_trees_learn_a_rule_and_survive_no_rows():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    forest = boosted_trees.fit(x[:1500], y[:1500])
    assert ((forest.predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert boosted_trees.fit(np.zeros((0, 3)), np.zeros(0)).predict(x).tolist() == [0.5] * 2000


def test_digests_are_of_the_kept_bytes(spark, tmp_path):
    spark.createDataFrame([(5, "é" * 40, 0), (6, None, 0)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in substring_dedup.repeated_strings(spark, str(tmp_path)).collect()}
    assert got == {5: hashlib.sha256(("é" * 40).encode()).hexdigest(), 6: hashlib.sha256(b"").hexdigest()}
