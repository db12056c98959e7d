"""Jobs without an SQL statement of their result, checked against brute force."""

import math

import numpy as np
import pytest
from tessera.operators import classify
from tessera.plans import spells_jobs
from tests.conftest import data_folder


def _newton_logistic(x, y, steps=50):
    """Minimize 0.5 |w|^2 + sum log-loss (intercept unpenalized) by Newton's method."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    reg = np.diag([1.0] * x.shape[1] + [0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + reg @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_regression_matches_newton(spark):
    folder = data_folder("sf0.01")
    z = classify.standardize(spells_jobs._split(spark, folder))
    train = z.where("split = 'train'").select("z1", "z2", "label").collect()
    x = np.array([[r["z1"], r["z2"]] for r in train])
    y = np.array([r["label"] for r in train], dtype=float)
    w = _newton_logistic(x, y)
    got = {r["id"]: r["prob"] for r in spells_jobs.logistic_regression(spark, folder).collect()}
    hold = z.where("split = 'holdout'").select("id", "z1", "z2").collect()
    for r in hold:
        want = 1 / (1 + math.exp(-(w[0] * r["z1"] + w[1] * r["z2"] + w[2])))
        assert got[r["id"]] == pytest.approx(want, abs=1e-4)


def _dp_lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev = 0
        for j, y in enumerate(b):
            cur = row[j + 1]
            row[j + 1] = prev + 1 if x == y else max(row[j + 1], row[j])
            prev = cur
    return row[-1]


def _chrf_by_hand(pairs):
    """Corpus chrF++ computed directly from n-gram counters, one model."""
    from collections import Counter
    puncts = set('!"#$%&\'()*+,-./:;<=>?@[\\]^_`{|}~')

    def words(t):
        out = []
        for w in t.split():
            if len(w) > 1 and w[-1] in puncts:
                out += [w[:-1], w[-1]]
            elif len(w) > 1 and w[0] in puncts:
                out += [w[0], w[1:]]
            else:
                out.append(w)
        return out

    def grams(t):
        s = "".join(t.split())
        ws = words(t)
        out = [Counter(s[i:i + n] for i in range(len(s) - n + 1)) for n in range(1, 7)]
        out += [Counter(tuple(ws[i:i + n]) for i in range(len(ws) - n + 1)) for n in (1, 2)]
        return out

    hyp, ref, match = [0] * 8, [0] * 8, [0] * 8
    for h, r in pairs:
        for o, (hg, rg) in enumerate(zip(grams(h or ""), grams(r or ""))):
            if sum(rg.values()) == 0:
                continue
            hyp[o] += sum(hg.values())
            ref[o] += sum(rg.values())
            match[o] += sum((hg & rg).values())
    used = [o for o in range(8) if hyp[o] > 0 and ref[o] > 0]
    if not used:
        return 0.0
    p = sum(match[o] / hyp[o] for o in used) / len(used)
    r = sum(match[o] / ref[o] for o in used) / len(used)
    return 0.0 if p + r == 0 else 100 * 5 * p * r / (4 * p + r)
