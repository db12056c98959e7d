"""Align the tokens that two tokenizers cut from the same texts, and rate the alignments by corpus counts.

Tokens never reach across a place where both tokenizers cut every text, so each different word between such
places is aligned once, and a text's groups and links are those of its words.

Both tokenizers cover the same bytes, so their tokens are compared by where they end.  The shorter list
of ends drives a galloping search in the longer one: equal ends cut the tokens into groups, and the
difference of neighbouring ranks is the run of tokens that one token overlaps.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import small_batches, text_chunks
from tessera.llm.tokens import piece_hashes, text_codes, tokenizer_pair
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: Pairs of token ids whose counts a task holds at once (17 bytes each).
PAIRS_PER_SLICE = 4_000_000
#: Pairs that a task counts before it hands them on.
PAIRS_PER_TASK = 2_000_000
#: Links of the words that one worker process remembers; beyond that its memory starts anew.
REMEMBERED_LINKS = 4_000_000
_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def gallop(values: np.ndarray, ends: np.ndarray, guesses: np.ndarray) -> np.ndarray:
    """For every value how many of the ascending ``ends`` are smaller; the last end is at least each value.

    From its guess, each search doubles its steps until it has passed the value, then halves the rest.
    """
    low, high = np.zeros(len(values), np.int64), np.full(len(values), len(ends) - 1)
    smaller = ends[guesses] < values
    low[smaller] = guesses[smaller] + 1
    high[~smaller] = guesses[~smaller]
    for upwards in (True, False):
        active, step = np.flatnonzero(smaller == upwards), 1
        while len(active):
            probe = np.minimum(low[active] + step, high[active]) if upwards else np.maximum(high[active] - step, low[active])
            less = ends[probe] < values[active]
            low[active[less]] = probe[less] + 1
            high[active[~less]] = probe[~less]
            go_on = (less if upwards else ~less) & (low[active] < high[active])
            active, step = active[go_on], 2 * step
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        less = ends[middle] < values[active]
        low[active[less]] = middle[less] + 1
        high[active[~less]] = middle[~less]
        active = active[low[active] < high[active]]
    return low


@dataclass
class Alignment:
    """Tokens of several texts; offsets tell where each text's tokens, groups and links start."""

    a: np.ndarray
    b: np.ndarray
    a_offsets: np.ndarray
    b_offsets: np.ndarray
    #: Tokens up to the end of every group, on both sides.
    a_groups: np.ndarray
    b_groups: np.ndarray
    #: The pair of ids of every link, as ``a * vocabulary of b + b``, and its text.
    pairs: np.ndarray
    owners: np.ndarray


def align_texts(texts: list[str], words: str, sentences: str) -> Alignment:
    """Tokenize texts that start with a blank both ways and align the tokens.

    Texts that are not given back exactly by both tokenizers have no tokens.
    """
    both = tokenizer_pair(words, sentences)
    sides = [t.encode_checked(texts) for t in both]
    exact = sides[0][2] & sides[1][2]
    if not exact.all():
        texts = [t if ok else "" for t, ok in zip(texts, exact.tolist())]
        sides = [t.encode_checked(texts) for t in both]
    (a, a_offsets, _), (b, b_offsets, _) = sides
    none = np.zeros(0, np.int64)
    if not len(a):
        return Alignment(a, b, a_offsets, b_offsets, none, none, none, none)
    a_ends, b_ends = (np.cumsum(_sizes(t)[ids]) for t, ids in zip(both, (a, b)))
    swap = len(b) < len(a)
    (ends, offsets), (others, other_offsets) = ((b_ends, b_offsets), (a_ends, a_offsets)) if swap else ((a_ends, a_offsets), (b_ends, b_offsets))
    # A token's guess has the same place among its text's tokens as the token itself.
    counts, other_counts = np.diff(offsets), np.diff(other_offsets)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(ends)) - offsets[owner]
    ranks = gallop(ends, others, other_offsets[owner] + place * other_counts[owner] // counts[owner])
    equal = others[ranks] == ends
    # A token overlaps the others from the first that ends after its start to the first that ends after it.
    first = np.concatenate(([0], (ranks + equal)[:-1]))
    run = ranks - first + 1
    token = np.repeat(np.arange(len(ends)), run)
    other = np.arange(len(token)) + np.repeat(first - np.cumsum(run) + run, run)
    left, right = (a[other], b[token]) if swap else (a[token], b[other])
    groups = np.flatnonzero(equal) + 1, ranks[equal] + 1
    return Alignment(a, b, a_offsets, b_offsets, *(groups[::-1] if swap else groups),
                     left.astype(np.int64) * len(both[1].token_bytes) + right, owner[token])


def _sizes(tokenizer) -> np.ndarray:
    return np.fromiter(map(len, tokenizer.token_bytes), np.int64, len(tokenizer.token_bytes))


def group_texts(found: Alignment) -> Iterator[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, ids in decimal."""
    a_last, b_last = np.zeros(len(found.a), bool), np.zeros(len(found.b), bool)
    a_last[found.a_groups - 1] = b_last[found.b_groups - 1] = True
    # A token stands behind the other side's tokens of earlier groups, and b behind a within a group.
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    written = np.empty(len(found.a) + len(found.b), dtype=np.int64)
    written[np.arange(len(found.a)) + np.concatenate(([0], found.b_groups))[a_group]] = found.a.astype(np.int64) * 4 + a_last
    written[np.arange(len(found.b)) + found.a_groups[b_group] if len(found.b) else []] = found.b.astype(np.int64) * 4 + 2 + b_last
    values, at = np.unique(written, return_inverse=True)
    names = [b"%d%c" % (v >> 2, b",|,;"[v & 3]) for v in values.tolist()]
    at, bounds = at.tolist(), (found.a_offsets + found.b_offsets).tolist()
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield b"".join([names[i] for i in at[start:end]])[:-1]


class Numbering:
    """Numbers for distinct values, in the order in which they first come."""

    def __init__(self, kind: type):
        self._known, self._numbers = np.zeros(0, kind), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._known)

    def number(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each of the distinct ``values``, and which of them are new."""
        at = np.searchsorted(self._known, values)
        new = np.ones(len(values), bool)
        inside = np.flatnonzero(at < len(self._known))
        new[inside] = self._known[at[inside]] != values[inside]
        numbers = np.empty(len(values), np.int64)
        numbers[~new] = self._numbers[at[~new]]
        numbers[new] = len(self) + np.arange(np.count_nonzero(new))
        order = np.argsort(values[new])
        self._known = np.insert(self._known, at[new][order], values[new][order])
        self._numbers = np.insert(self._numbers, at[new][order], numbers[new][order])
        return numbers, np.flatnonzero(new)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[offsets])


class AlignedWords:
    """The alignments of all different words that this worker process has met."""

    def __init__(self, words: str, sentences: str):
        self._files = words, sentences
        self._forget()

    def _forget(self) -> None:
        self._words, self._pairs = Numbering(np.uint64), Numbering(np.int64)
        #: Tokens a, tokens b, groups and links of every word.
        self.sizes = np.zeros((0, 4), np.int64)
        self.groups = pa.array([], pa.string())
        #: The different pairs of ids, and by number those that each word links.
        self.pairs = np.zeros(0, np.int64)
        self._links, self._starts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def links(self, words: np.ndarray) -> np.ndarray:
        """The numbers of the pairs that the words link, word by word."""
        return self._links[_ranges(self._starts[words], self.sizes[words, 3])]

    def _learn(self, words: list[str]) -> None:
        found = align_texts(words, *self._files)
        n_groups = np.diff(np.searchsorted(found.a_groups, found.a_offsets, side="right"))
        n_links = np.bincount(found.owners, minlength=len(words))
        pairs, at = np.unique(found.pairs, return_inverse=True)
        numbers, new = self._pairs.number(pairs)
        self.pairs = np.concatenate([self.pairs, pairs[new]])
        self._starts = np.concatenate([self._starts, len(self._links) + np.cumsum(n_links) - n_links])
        self._links = np.concatenate([self._links, numbers[at]])
        self.sizes = np.concatenate([self.sizes, np.stack([np.diff(found.a_offsets), np.diff(found.b_offsets), n_groups, n_links], axis=1)])
        self.groups = pa.concat_arrays([self.groups, pa.array([g.decode() for g in group_texts(found)], pa.string())])

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words of a blank and each text, and the offsets of the texts in them.

        Texts that are NULL, empty, or not given back exactly by both tokenizers have no words.
        """
        whole, codes, offsets = text_codes([" " + t if t else "" for t in texts])
        if not len(codes):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        if len(self._links) > REMEMBERED_LINKS:
            self._forget()
        a_starts, starts = (t.starts(codes, offsets, whole) for t in tokenizer_pair(*self._files))
        cut = np.zeros(len(codes), bool)
        cut[a_starts] = True
        starts = starts[cut[starts]]
        different = pa.array(piece_hashes(codes, starts)).dictionary_encode()
        at = different.indices.to_numpy()
        numbers, new = self._words.number(different.dictionary.to_numpy())
        if len(new):
            first = np.empty(len(numbers), np.int64)
            first[at[::-1]] = np.arange(len(at))[::-1]
            ends = np.append(starts[1:], len(codes))
            self._learn([whole[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        found, bounds = numbers[at], np.searchsorted(starts, offsets)
        exact = self.sizes[found, 0] > 0
        if not exact.all():
            counts = np.diff(bounds)
            whole_texts = _sums(exact, bounds) == counts
            found = found[np.repeat(whole_texts, counts)]
            bounds = np.concatenate(([0], np.cumsum(counts * whole_texts)))
        return found, bounds


@lru_cache(maxsize=1)
def aligned_words(words: str, sentences: str) -> AlignedWords:
    """The memory of this worker process; it lasts from task to task."""
    return AlignedWords(words, sentences)


def _distinct(owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of an owner and a value, in order."""
    width = int(values.max(initial=0)) + 1
    pairs = np.sort(owners * width + values)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], width)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)


def count_pairs(documents: DataFrame, words: str, sentences: str) -> DataFrame:
    """``pair, n, best``: in how many texts each pair of ids is linked, and whether no pair of its a has more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = aligned_words(words, sentences)
        pairs, counts, size = [], [], 0

        def merged() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in _merged(pairs, counts)], names=["pair", "n"])

        for batch in batches:
            for first, _, offsets in text_chunks(batch["text"]):
                found, bounds = memory.read(batch["text"].slice(first, len(offsets) - 1).to_pylist())
                # Each text counts once for a pair.
                owners, found = _distinct(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), found)
                _, linked = _distinct(np.repeat(owners, memory.sizes[found, 3]), memory.links(found))
                n = np.bincount(linked, minlength=len(memory.pairs))
                ids = np.flatnonzero(n)
                pairs.append(memory.pairs[ids])
                counts.append(n[ids])
                size += len(ids)
                if size > PAIRS_PER_TASK:
                    last = merged()
                    pairs, counts, size = [last["pair"].to_numpy()], [last["n"].to_numpy()], len(last)
                    if size > PAIRS_PER_TASK // 2:
                        yield last
                        pairs, counts, size = [], [], 0
        if pairs:
            yield merged()

    width = len(tokenizer_pair(words, sentences)[1].token_bytes)
    counted = documents.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counted = cut_lineage(counted.withColumn("a", F.floor(F.col("pair") / width)))
    highest = counted.groupBy("a").agg(F.max("n").alias("most"))
    return counted.join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_tokens(documents: DataFrame, words: str, sentences: str, pairs_per_slice: int = PAIRS_PER_SLICE) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for every row (``doc_id``, ``text``).

    ``words`` and ``sentences`` are the files of tokenizers a and b, which read a blank and the text; special
    tokens in it are plain text.  ``groups`` lists the ids between common ends, as ``a1,a2|b1;a3|b2,b3``.
    Tokens whose bytes overlap are linked.  A pair of ids counts the texts that link it; ``count_sum`` adds
    these counts over the links, and ``n_best`` are the links whose pair has the highest count of its a.
    NULL and empty texts, and texts that a tokenizer does not give back exactly, have no tokens.  Repeated
    rows count as texts of their own, NULL ids stay, an empty table gives an empty one.

    The counts are held by the tasks in slices of a fixed number of pairs; the vocabularies limit how many.
    """
    counts = cut_lineage(count_pairs(documents, words, sentences))
    slices = max(1, math.ceil(counts.count() / pairs_per_slice))
    context = documents.sparkSession.sparkContext

    def held(number: int):
        own = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == number).toArrow().sort_by("pair")
        return context.broadcast(tuple(own[c].to_numpy() for c in ("pair", "n", "best")))

    def rated(memory: AlignedWords, found: np.ndarray, bounds: np.ndarray, table) -> list[np.ndarray]:
        """Links of each text with the highest count, and the sum of counts, as far as the slice knows."""
        pair, n, best = table.value
        if not len(pair) or not len(found):
            return [np.zeros(len(bounds) - 1, np.int64)] * 2
        place = np.minimum(np.searchsorted(pair, memory.pairs), len(pair) - 1)
        known = pair[place] == memory.pairs
        words = np.unique(found)
        links, ends = memory.links(words), np.concatenate(([0], np.cumsum(memory.sizes[words, 3])))
        sums = []
        for values in (best, n):
            of_word = np.zeros(len(memory.sizes), np.int64)
            of_word[words] = _sums((values[place] * known).astype(np.int64)[links], ends)
            sums.append(_sums(of_word[found], bounds))
        return sums

    def add(table, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            memory = aligned_words(words, sentences)
            for batch in small_batches(batches):
                for first, _, offsets in text_chunks(batch["text"]):
                    part = batch.slice(first, len(offsets) - 1)
                    found, bounds = memory.read(part["text"].to_pylist())
                    sums = [pa.array(old.to_numpy() + new) for old, new in zip(part.columns[2:], rated(memory, found, bounds, table))]
                    if not last:
                        yield pa.RecordBatch.from_arrays([*part.columns[:2], *sums], names=part.schema.names)
                        continue
                    sizes = [pa.array(_sums(memory.sizes[found, i], bounds)) for i in range(4)]
                    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), memory.groups.take(pa.array(found))), ";")
                    yield pa.RecordBatch.from_arrays([part["doc_id"], *sizes, *sums, groups], names=["doc_id", *_COUNTS, "groups"])
        return run

    zero = F.lit(0).cast("long")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", zero.alias("n_best"), zero.alias("count_sum"))
    for number in range(slices - 1):
        rows = rows.mapInArrow(add(held(number), False), rows.schema)
    return rows.mapInArrow(add(held(slices - 1), True), "doc_id long, " + "".join(f"{c} long, " for c in _COUNTS) + "groups string")


def linked_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document.

    Both files lie in the folder ``tokenizers``, by default the one that ``TOKENIZER_DIR`` names.
    """
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    found = link_tokens(read_table(spark, folder, "documents", ["doc_id", "text"]),
                        os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", *_COUNTS, digest.alias("groups_sha256"))
