"""The streamed counts equal those of all replies at once, whatever stops and repeats."""

import os

from pyspark.sql import functions as F

from tessera.sources.tables import read_table
from tessera.streaming import refusals
from tests.conftest import data_folder


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_stream_equals_one_pass(spark):
    folder = data_folder("sf0.01")
    streamed = refusals.refusal_monitor(spark, folder)
    assert streamed.columns == ["model", "day", "n_replies", "n_refusals", "refusal_rate"]
    replies = read_table(spark, folder, "replies")
    assert rows(streamed) == rows(refusals.daily_refusals(replies))
    assert streamed.agg(F.sum("n_replies")).first()[0] == replies.count()
    assert streamed.agg(F.sum("n_refusals")).first()[0] > 0


def test_late_files_and_a_repeated_batch_count_once(spark, tmp_path):
    replies = read_table(spark, data_folder("sf0.001"), "replies")
    source, target, checkpoint = (str(tmp_path / name) for name in ("replies", "table", "checkpoint"))
    late = F.pmod(F.xxhash64("reply_id"), F.lit(2)) == 0
    replies.where(~late).repartition(3).write.parquet(source)
    refusals.start_monitor(spark, source, target, checkpoint, files_per_batch=1).awaitTermination()
    first = rows(refusals.current_refusals(spark, target))
    # Without its commit mark, the last batch looks as if the job had stopped just before the end.
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    refusals.start_monitor(spark, source, target, checkpoint, files_per_batch=1).awaitTermination()
    assert rows(refusals.current_refusals(spark, target)) == first
    replies.where(late).write.mode("append").parquet(source)
    refusals.start_monitor(spark, source, target, checkpoint, files_per_batch=1).awaitTermination()
    assert rows(refusals.current_refusals(spark, target)) == rows(refusals.daily_refusals(replies))
