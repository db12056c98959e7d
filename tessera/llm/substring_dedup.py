"""Remove long strings from documents that an earlier document already holds.

Equal strings of ``MATCH_BYTES`` contain the same anchor: the piece of ``ANCHOR_BYTES`` with the
smallest hash.  Anchors are first counted as compact fingerprints.  Only text around anchors that
several documents share is then dealt out by anchor, so that all places where a string could match
meet in one task, whose suffix arrays find the exact matches.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import mix, small_batches, text_chunks
from tessera.llm.suffix_index import SuffixIndex
from tessera.sources.tables import read_table

MATCH_BYTES = 50
ANCHOR_BYTES = 16
#: Documents whose texts, anchors or matches one bucket holds, on average.
DOCUMENTS_PER_BUCKET = 2000
#: Bytes that enter the suffix index at once.
BATCH_BYTES = 8 << 20
_PACKED = "bucket int, docs binary, starts binary, ends binary, body binary"
_NAMES = ["bucket", "docs", "starts", "ends", "body"]


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of matchable strings with a common anchor: anchor hash, text number, first and last start.

    Starts are positions in ``data``.  Strings never cross the ``offsets`` of the texts.
    """
    size = len(data)
    firsts, lasts = offsets[:-1], offsets[1:] - MATCH_BYTES
    if size < MATCH_BYTES or not (lasts >= firsts).any():
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    data = np.ascontiguousarray(data)
    words = np.ndarray((size - 7,), dtype="<u8", buffer=data, strides=(1,))
    hashes = mix(words[: size - ANCHOR_BYTES + 1] * np.uint64(0x9E3779B97F4A7C15)
                 + words[ANCHOR_BYTES - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F))
    # Half the hash above, position below: the smallest value of a window names its anchor.  Equal strings
    # choose the same one, wherever their texts lie.
    bits = np.uint64(32)
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    span, width = 1, MATCH_BYTES - ANCHOR_BYTES + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    some = np.flatnonzero(lasts >= firsts)
    change = np.zeros(len(least) + 1, dtype=np.int8)
    np.add.at(change, firsts[some], 1)
    np.add.at(change, lasts[some] + 1, -1)
    valid = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    new = np.ones(len(least), dtype=bool)
    new[1:] = least[1:] != least[:-1]
    new[firsts[some]] = True
    starts = np.flatnonzero(new & valid)
    text = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.append(starts[1:], size) - 1
    anchors = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return hashes[anchors], text, starts, np.minimum(ends, lasts[text])


def _bucket_of(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(doc_ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _by_bucket(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Rows of packed columns, one for each bucket number."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield (int(bucket[part[0]]), *[c[part].tobytes() for c in columns])


def _rows(rows: list[tuple]) -> pa.Table:
    types = [pa.int32(), *[pa.binary()] * 4]
    columns = list(zip(*rows)) if rows else [[]] * 5
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)], names=_NAMES)


def _fingerprints(buckets: int):
    """Every anchor of every text as a short fingerprint, its document and its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            doc_ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            parts = []
            for first, data, offsets in text_chunks(batch["text"]):
                keys, text, starts, _ = anchor_runs(data, offsets)
                parts.append((keys, (text + first).astype(np.int32), (starts - offsets[text]).astype(np.int32)))
            keys, row, starts = (np.concatenate(c) for c in zip(*parts)) if parts else [np.zeros(0, np.uint64)] * 3
            # The bucket takes some bits of the hash, the fingerprint another 32.
            bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            ids = zlib.compress(doc_ids.astype(np.int64).tobytes(), 1)
            rows = [(b, ids, s, r, k) for b, s, r, k in _by_bucket(bucket, starts, row.astype(np.int32), keys.astype(np.uint32))]
            yield from _rows(rows).to_batches()
    return run


def _shared(buckets: int):
    """Places of the anchors that several documents hold, dealt out by document."""
    def run(table: pa.Table) -> pa.Table:
        parts = []
        for ids, starts, row, keys in zip(*(table[c].to_pylist() for c in _NAMES[1:])):
            parts.append((np.frombuffer(keys, np.uint32), np.frombuffer(zlib.decompress(ids), np.int64)[np.frombuffer(row, np.int32)],
                          np.frombuffer(starts, np.int32)))
        keys, docs, starts = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(keys, kind="stable")
        keys, docs, starts = keys[order], docs[order], starts[order]
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        several = np.minimum.reduceat(docs, edges) != np.maximum.reduceat(docs, edges)
        keep = np.repeat(several, np.diff(np.append(edges, len(keys))))
        docs, starts = docs[keep], starts[keep]
        return _rows([(b, d, s, b"", b"") for b, d, s in _by_bucket(_bucket_of(docs, buckets), docs, starts)])
    return run


def _unpack(table: pa.Table, *names: str) -> list[np.ndarray]:
    kinds = {"docs": np.int64, "starts": np.int32, "ends": np.int32}
    return [np.concatenate([np.frombuffer(x, kinds[n]) for x in table[n].to_pylist()] or [np.zeros(0, kinds[n])]) for n in names]


def _segments(buckets: int):
    """The text around shared anchors, dealt out by anchor.

    A stretch that a smaller document of the same bucket holds too is known to go: it leaves as a
    match, without its text, so that common passages are sent once per bucket.
    """
    def run(texts: pa.Table, shared: pa.Table) -> pa.Table:
        if not texts.num_rows or not shared.num_rows:
            return _rows([])
        docs, places = _unpack(shared, "docs", "starts")
        texts = texts.filter(pa.compute.is_in(texts["t_doc_id"], value_set=pa.array(np.unique(docs)))).sort_by("t_doc_id")
        pairs = np.zeros(len(docs), dtype=[("d", np.int64), ("s", np.int64)])
        pairs["d"], pairs["s"] = docs, places
        known: dict[bytes, int] = {}
        gone: list[tuple[int, int, int]] = []
        kept: list[tuple[int, int, int, bytes]] = []
        ids = texts["t_doc_id"].to_numpy()
        column = texts["t_text"].combine_chunks()
        for first, data, offsets in text_chunks(column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)):
            keys, text, starts, lasts = anchor_runs(data, offsets)
            at = np.zeros(len(text), dtype=pairs.dtype)
            at["d"], at["s"] = ids[text + first], starts - offsets[text]
            hit = np.flatnonzero(_contains(pairs, at))
            body = data.tobytes()
            for key, doc, place, a, b in zip(keys[hit].tolist(), at["d"][hit].tolist(), at["s"][hit].tolist(),
                                             starts[hit].tolist(), (lasts[hit] + MATCH_BYTES).tolist()):
                stretch = body[a:b]
                if known.setdefault(stretch, doc) < doc:
                    gone.append((doc, place, place + b - a))
                else:
                    kept.append(((key >> 32) % buckets, doc, place, stretch))
        rows = []
        if gone:
            rows.append((int(ids[0]) % buckets, *[np.array(c, t).tobytes() for c, t in zip(zip(*gone), (np.int64, np.int32, np.int32))], None))
        kept.sort(key=lambda k: k[0])
        start = 0
        while start < len(kept):
            end = start
            while end < len(kept) and kept[end][0] == kept[start][0]:
                end += 1
            _, own, place, stretch = zip(*kept[start:end])
            place = np.array(place, np.int32)
            rows.append((kept[start][0], np.array(own, np.int64).tobytes(), place.tobytes(),
                         (place + np.array([len(s) for s in stretch], np.int32)).tobytes(), pa.compress(b"".join(stretch), "zstd", asbytes=True)))
            start = end
        return _rows(rows)
    return run


def _contains(pairs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which (document, place) of ``at`` are among ``pairs``."""
    one = lambda p, base: np.searchsorted(base, p["d"]).astype(np.int64) << 32 | p["s"]
    base = np.unique(pairs["d"])
    return np.isin(one(at, base), one(pairs, base))


def _matches(buckets: int):
    """Exact matches among the stretches of one bucket, dealt out by document."""
    def run(table: pa.Table) -> pa.Table:
        plain = pa.compute.is_null(table["body"])
        docs, starts, ends = _unpack(table.filter(plain), "docs", "starts", "ends")
        found = [np.stack([docs, starts, ends], axis=1)] if len(docs) else []
        rest = table.filter(pa.compute.invert(plain))
        docs, starts, ends = _unpack(rest, "docs", "starts", "ends")
        stretches, offset = [], 0
        for own_starts, own_ends, body in zip(*(rest[c].to_pylist() for c in ("starts", "ends", "body"))):
            cuts = np.concatenate(([0], np.cumsum(np.frombuffer(own_ends, np.int32) - np.frombuffer(own_starts, np.int32)))).tolist()
            body = pa.decompress(body, cuts[-1], "zstd", asbytes=True)
            stretches += [body[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        index, known = SuffixIndex(MATCH_BYTES), {}
        batch: list[int] = []

        def scan() -> None:
            for i, hit in zip(batch, index.add([stretches[i] for i in batch], docs[batch])):
                if hit.any():
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
                    runs = edges.reshape(-1, 2) + starts[i]
                    found.append(np.stack([np.full(len(runs), docs[i]), runs[:, 0], runs[:, 1] - 1 + MATCH_BYTES], axis=1))
            batch.clear()

        whole = []
        for i in np.argsort(docs, kind="stable").tolist():  # earlier documents enter the index first
            if known.setdefault(stretches[i], docs[i]) < docs[i]:
                whole.append(i)
                continue
            batch.append(i)
            offset += len(stretches[i])
            if offset > BATCH_BYTES:
                scan()
                offset = 0
        if batch:
            scan()
        found.append(np.stack([docs[whole], starts[whole], ends[whole]], axis=1))
        every = np.concatenate(found).astype(np.int64)
        return _rows([(b, d, s, e, b"") for b, d, s, e in _by_bucket(
            _bucket_of(every[:, 0], buckets), every[:, 0], every[:, 1].astype(np.int32), every[:, 2].astype(np.int32))])
    return run


def _cut(as_text: bool, carried: list[str]):
    def run(texts: pa.Table, matches: pa.Table) -> pa.Table:
        """Take the matched bytes out of every text of a bucket."""
        docs, starts, ends = _unpack(matches, "docs", "starts", "ends")
        order = np.lexsort((starts, docs))
        docs, starts, ends = docs[order], starts[order], ends[order]
        ids = texts["t_doc_id"].to_numpy()
        lows, highs = np.searchsorted(docs, ids), np.searchsorted(docs, ids, side="right")
        rows = []
        for row, (doc, low, high) in enumerate(zip(ids.tolist(), lows.tolist(), highs.tolist())):
            text = (texts["t_text"][row].as_py() or "").encode()
            spans: list[list[int]] = []
            for a, b in zip(starts[low:high].tolist(), ends[low:high].tolist()):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], b)
                else:
                    spans.append([a, b])
            bounds = [0, *[x for span in spans for x in span], len(text)]
            kept = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            rows.append((doc, kept.decode(errors="ignore") if as_text else kept, len(text), len(text) - len(kept), len(spans)))
        kinds = [pa.int64(), pa.string() if as_text else pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)]
        return pa.table([*columns, *[texts[c] for c in carried]],
                        names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans", *carried])

    return run


def remove_repeated_strings(documents: DataFrame, as_text: bool = False, carried: list[str] | None = None) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every row of ``documents`` (``doc_id``, ``text``).

    ``kept`` are the UTF-8 bytes left after removing each byte that lies in a string of 50 bytes that
    also starts in a document with a smaller id; it may start or end inside a character.  With ``as_text``
    they are a string, without characters that were cut in half.  NULL texts are empty.
    Columns named in ``carried`` pass through.  Repeats within a document stay.  An id names one text: rows that repeat both are all
    cut alike.  Rows with a NULL id keep their text.
    """
    buckets = max(8, math.ceil(documents.count() / DOCUMENTS_PER_BUCKET))
    carried = carried or []
    more = "".join(f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in carried)
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carried)
    named = rows.select("doc_id", "text")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = _bucket_of(batch["doc_id"].to_numpy(), buckets)
            yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), *batch.columns], names=["t_bucket", "t_doc_id", "t_text", *carried])

    texts = rows.mapInArrow(numbered, "t_bucket int, t_doc_id long, t_text string" + more).groupBy("t_bucket")
    shared = named.mapInArrow(_fingerprints(buckets), _PACKED).groupBy("bucket").applyInArrow(_shared(buckets), _PACKED)
    stretches = texts.cogroup(shared.groupBy("bucket")).applyInArrow(_segments(buckets), _PACKED)
    matches = stretches.groupBy("bucket").applyInArrow(_matches(buckets), _PACKED)
    cut = texts.cogroup(matches.groupBy("bucket")).applyInArrow(
        _cut(as_text, carried), f"doc_id long, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long{more}")
    text = F.coalesce("text", F.lit(""))
    zero = F.lit(0).cast("long")
    return cut.union(documents.where("doc_id is null").select(
        F.lit(None).cast("long"), text if as_text else text.cast("binary"), F.octet_length(text).cast("long"), zero, zero, *carried))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of what is left."""
    cut = remove_repeated_strings(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
