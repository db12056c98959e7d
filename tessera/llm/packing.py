"""Pack tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.packing_plan import plan_packing
from tessera.llm.tokens import word_tokenizer
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: Pieces of one length are numbered in lanes of about so many.
ROWS_PER_LANE = 200_000
MIN_LANES = 32
_BATCH_CHARACTERS = 1_500_000


def default_tokenizer() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Tokenize every text, end it with ``END_OF_TEXT`` and cut it into pieces of at most ``capacity``.

    A NULL or empty text is the end mark alone.  Only texts longer than ``capacity`` are cut; their
    first piece takes the remainder.  ``with_ids`` adds the token ids of each piece.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(batch):
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + _BATCH_CHARACTERS, side="right")))
                part = batch.slice(first, last - first)
                ids, offsets = encoder.encode([t or "" for t in part["text"].to_pylist()])
                rows = []
                for doc_id, a, b in zip(part["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(END_OF_TEXT)).astype("<u4")
                    end = len(own) % capacity or min(capacity, len(own))
                    start = piece = 0
                    while start < len(own):
                        tokens = own[start:end]
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(tokens.tobytes()))
                                    + ((tokens.astype(np.int32),) if with_ids else ()))
                        start, end, piece = end, end + capacity, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
                first = last

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, columns)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Only the number of pieces per length reaches the driver, at most ``capacity`` numbers.  Pieces
    are then numbered among those of equal length, and their number looks up their place in the plan.
    Sequences have no gaps between pieces; repeated rows are packed each for itself.
    """
    pieces = cut_lineage(pieces)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = plan_packing(counts, capacity)
    lanes = max(MIN_LANES, math.ceil(int(counts.max()) / ROWS_PER_LANE))
    keyed = pieces.withColumn("_lane", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lanes)).cast("int"))
    before = Window.partitionBy("length").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("length", "_lane").count().select(
        "length", "_lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_lane").orderBy("doc_id", "piece")
    ranked = (
        keyed.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_lane"])
        .withColumn("_rank", (F.col("_rank") + F.col("_before")).cast("long")).select(*pieces.columns, "_rank"))
    # Slots ascend by length and rank, so one number orders them.
    slot_keys = plan["length"] * (1 << 48) + plan["rank"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "_rank"))
            slot = np.searchsorted(slot_keys, length * (1 << 48) + rank, side="right") - 1
            step, place = np.divmod(rank - plan["rank"][slot], plan["each"][slot])
            names = [n for n in batch.schema.names if n != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*[batch[n] for n in names], pa.array(plan["sequence"][slot] + step),
                 pa.array(plan["offset"][slot] + place * length)], names=[*names, "sequence_id", "offset"])

    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return ranked.mapInArrow(look_up, schema)


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Place every document of ``doc_id, text`` in as few sequences of ``capacity`` tokens as possible."""
    return pack_pieces(token_pieces(documents, tokenizer or default_tokenizer(), capacity, with_ids), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of 2,048 tokens packed from all documents."""
    return pack_documents(read_table(spark, folder, "documents", ["doc_id", "text"]))
