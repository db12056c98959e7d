"""Per-pair text-overlap statistics used by the generation metrics.

These are small per-row helpers run inside Arrow-batched pandas UDFs; the
corpus-level sums and means are done by Spark aggregates.

* ROUGE-L (Lin 2004): lower-case, tokens are runs of [a-z0-9], tokens longer
  than three characters are Porter-stemmed; F = 2 LCS / (|pred| + |ref|).
  The LCS length uses the bit-parallel recurrence of Allison and Dix (1986)
  and Hyyrö (2004), so a pair costs O(|pred|) big-integer operations.
* chrF++ (Popović 2015, 2017): character 1..6-grams with white space removed
  and word 1..2-grams with one edge punctuation mark split off.
"""

from __future__ import annotations

import re
from collections import Counter

from tessera.functions.stemmer import stem

_NON_ALNUM = re.compile(r"[^a-z0-9]+")

CHAR_ORDER = 6
WORD_ORDER = 2
# Punctuation marks split off the edge of a word for chrF++ word n-grams.
PUNCTUATION = frozenset('!"#$%&\'()*+,-./:;<=>?@[\\]^_`{|}~')


def rouge_tokens(text: str | None) -> list[str]:
    if not text:
        return []
    tokens = _NON_ALNUM.sub(" ", text.lower()).split()
    return [stem(t) if len(t) > 3 else t for t in tokens]


def lcs_length(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence of two token lists."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, tok in enumerate(b):
        masks[tok] = masks.get(tok, 0) | (1 << i)
    full = (1 << len(b)) - 1
    v = full
    for tok in a:
        m = masks.get(tok, 0)
        u = v & m
        v = ((v + u) | (v - u)) & full
    return len(b) - bin(v).count("1")


def rouge_l_f1(prediction: str | None, reference: str | None) -> float:
    p, r = rouge_tokens(prediction), rouge_tokens(reference)
    lcs = lcs_length(p, r)
    if lcs == 0:
        return 0.0
    return 2.0 * lcs / (len(p) + len(r))


def _char_ngrams(text: str, n: int) -> Counter:
    s = "".join(text.split())
    return Counter(s[i:i + n] for i in range(len(s) - n + 1))


def _chrf_words(text: str) -> list[str]:
    out: list[str] = []
    for w in text.split():
        if len(w) == 1:
            out.append(w)
        elif w[-1] in PUNCTUATION:
            out += [w[:-1], w[-1]]
        elif w[0] in PUNCTUATION:
            out += [w[0], w[1:]]
        else:
            out.append(w)
    return out


def _word_ngrams(words: list[str], n: int) -> Counter:
    return Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1))


def chrf_stats(hypothesis: str | None, reference: str | None) -> list[int]:
    """[hyp, ref, match] counts per order: char orders 1..6, then word orders 1..2.

    A hypothesis count is dropped (set to 0) when the reference has no n-gram of
    that order, so the corpus sums follow the chrF++ convention.
    """
    hyp, ref = hypothesis or "", reference or ""
    stats: list[int] = []
    grams = [(_char_ngrams(hyp, n), _char_ngrams(ref, n)) for n in range(1, CHAR_ORDER + 1)]
    hw, rw = _chrf_words(hyp), _chrf_words(ref)
    grams += [(_word_ngrams(hw, n), _word_ngrams(rw, n)) for n in range(1, WORD_ORDER + 1)]
    for h, r in grams:
        n_ref = sum(r.values())
        n_hyp = sum(h.values()) if n_ref > 0 else 0
        match = sum(min(c, r[g]) for g, c in h.items() if g in r) if n_ref > 0 else 0
        stats += [n_hyp, n_ref, match]
    return stats
