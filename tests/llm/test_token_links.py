"""Aligned tokens against the plain tokenizers and a comparison of all token pairs."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from tessera.llm import token_links

HOME = os.environ.get("TOKENIZER_DIR", "")
WORDS, SENTENCES = os.path.join(HOME, "byte_bpe_50k.json"), os.path.join(HOME, "piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(8)
    parts = ["straightforward", " tokens", " ", "  ", "\n", "é", "中文", "😀", "<|endoftext|>", "</s>", "don't", "1234", "A", ".", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(150)]
    return [*texts, texts[0], None, "", " ", "a▁b", "x" * 5000, "word " * 60_000]


def spans(ids, sizes):
    ends = np.cumsum([sizes[i] for i in ids]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def plain_alignment(texts):
    """Groups and links of every text by the libraries' own ids and all pairs of neighbouring tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(WORDS), SentencePieceProcessor(model_file=SENTENCES)
    a_model.encode_special_tokens = True
    a_sizes, b_sizes = (list(map(len, t.token_bytes)) for t in token_links.tokenizer_pair(WORDS, SENTENCES))
    for text in texts:
        if not text or "▁" in text:
            yield [], [], "", []
            continue
        a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
        a_spans, b_spans = spans(a, a_sizes), spans(b, b_sizes)
        assert a_spans[-1] == (a_spans[-1][0], len(text.encode()) + 1) and b_spans[-1][1] == a_spans[-1][1]
        links, first = [], 0
        for i, (start, end) in enumerate(a_spans):
            while b_spans[first][1] <= start:
                first += 1
            j = first
            while j < len(b) and b_spans[j][0] < end:
                links.append((a[i], b[j]))
                j += 1
        common = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        named, i, j = [], 0, 0
        for end in common:
            left, right = [], []
            while i < len(a) and a_spans[i][1] <= end:
                left.append(str(a[i]))
                i += 1
            while j < len(b) and b_spans[j][1] <= end:
                right.append(str(b[j]))
                j += 1
            named.append(f"{','.join(left)}|{','.join(right)}")
        yield a, b, ";".join(named), links


@pytest.mark.parametrize("pairs_per_slice", [10_000_000, 150])
def test_links_match_all_pairs(spark, pairs_per_slice):
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, N_A int").repartition(4)
    plain = list(plain_alignment(texts))
    counts = Counter(pair for *_, links in plain for pair in set(links))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    expected = {i: (len(a), len(b), groups.count("|"), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), groups)
                for i, (a, b, groups, links) in enumerate(plain)}
    found = token_links.link_tokens(documents, WORDS, SENTENCES, pairs_per_slice)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_empty_table_and_rows_without_id(spark):
    documents = spark.createDataFrame([(None, "one"), (None, None), (3, "one"), (3, "one")], "doc_id long, text string")
    rows = token_links.link_tokens(documents, WORDS, SENTENCES).collect()
    assert sorted((r.doc_id is None, r.n_a, r.count_sum) for r in rows) == [(False, 1, 3), (False, 1, 3), (True, 0, 0), (True, 1, 3)]
    assert token_links.link_tokens(documents.where("false"), WORDS, SENTENCES).count() == 0


def test_gallop_finds_ranks_from_any_guess():
    rng = np.random.default_rng(1)
    ends = np.unique(rng.integers(0, 5000, 900))
    values = np.sort(rng.integers(0, ends[-1] + 1, 400))
    guesses = rng.integers(0, len(ends), 400)
    assert (token_links.gallop(values, ends, guesses) == np.searchsorted(ends, values)).all()


def test_each_word_is_aligned_once(monkeypatch):
    aligned = []
    align = token_links.align_texts
    monkeypatch.setattr(token_links, "align_texts", lambda words, *files: aligned.extend(words) or align(words, *files))
    memory = token_links.AlignedWords(WORDS, SENTENCES)
    first, _ = memory.read(["one two one", None, "two  three"])
    again, bounds = memory.read(["three two", "one two one", "one a▁b"])
    assert sorted(aligned) == sorted([" one", " two", "  three", " three", " a", "▁b"])
    assert bounds.tolist() == [0, 2, 5, 5] and again[2:].tolist() == first[:3].tolist()
