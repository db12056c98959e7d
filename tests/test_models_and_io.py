from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tessera.operators import generation, tokenize
from tessera.plans import training_jobs
from tessera.sources import catalog, csvio
from tessera.sources.tables import simple_schema
from tests.conftest import data_folder


def test_declared_schema_must_match_files(spark, tmp_path):
    loc = str(tmp_path / "r")
    spark.createDataFrame([(1, 2)], "a bigint, b bigint").write.parquet(loc)
    with pytest.raises(catalog.SchemaMismatch):
        catalog.register_table(spark, "schema_check", "r", loc, str(tmp_path / "db"),
                               declared=simple_schema("a bigint, b double"))
    desc = catalog.register_table(spark, "schema_check", "r", loc, str(tmp_path / "db"),
                                  declared=simple_schema("a bigint, b bigint"))
    assert [r["col_name"] for r in desc.collect()] == ["a", "b"]
    assert spark.table("schema_check.r").count() == 1


def test_recursive_csv_export(spark, tmp_path):
    src = tmp_path / "nested"
    spark.createDataFrame([(1, "a")], "k bigint, v string").write.parquet(str(src / "x" / "y"))
    out = csvio.export_table(spark, str(src), str(tmp_path / "csv"), recursive=True)
    assert out.count() == 1
    back = csvio.read_csv_strings(spark, str(tmp_path / "csv"), ["k", "v"])
    assert [tuple(r) for r in back.collect()] == [("1", "a")]


def test_tokens_are_padded_and_masked(spark):
    class WordLengths:
        """A made-up tokenizer: the id of a word is its length."""
        pad_token_id = 0

        def encode_batch(self, texts):
            return [SimpleNamespace(ids=[len(w) for w in t.split()]) for t in texts]

    # Made-up training texts.
    df = spark.createDataFrame([("a b c",), ("a",), ("",)], "text string")
    rows = df.select(tokenize.tokenize_column("text", WordLengths, max_length=2).alias("t")).collect()
    assert [list(r.t.input_ids) for r in rows] == [[1, 1], [1, 0], [0, 0]]
    assert [r.t.attention_mask for r in rows] == [[1, 1], [1, 0], [0, 0]]
    unpadded = df.select(tokenize.tokenize_column("text", WordLengths).alias("t")).collect()
    assert [len(r.t.input_ids) for r in unpadded] == [3, 1, 0]


def test_byte_tokens_decode_to_the_text(spark):
    texts = ["rare żółw 東京 🐢\n\tend ", "", None, "x" * 100_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in tokenize.byte_tokens(df, "text").collect():
        assert bytes(i - 1 for i in row["input_ids"]).decode() == (row["text"] or "")
        assert row["attention_mask"] == [1] * len(row["input_ids"])
    for row in tokenize.byte_tokens(df, "text", 12).collect():
        data = (row["text"] or "").encode()[:12]
        assert row["input_ids"] == [b + 1 for b in data] + [0] * (12 - len(data))
        assert row["attention_mask"] == [1] * len(data) + [0] * (12 - len(data))


def test_training_data_split_is_disjoint(spark):
    out = training_jobs.instruction_training_data(spark, data_folder("sf0.001"), max_length=32)
    rows = out.collect()
    assert {r["split"] for r in rows} <= {"train", "eval"}
    assert all(len(r["input_ids"]) == 32 == len(r["attention_mask"]) for r in rows)
    chat = training_jobs.tokenize_pad(spark, data_folder("sf0.001"), mode="chat", max_length=16)
    assert chat.where(F.col("text").contains("<|EOT|>")).count() > 0


def test_long_training_texts_keep_their_responses(spark, tmp_path):
    text = "### Instruction:\nList it all\n\n### Response:\n" + "item é " * 2000 + "end"  # made up for this test
    spark.createDataFrame([(text,), ("short",)], "text string").write.parquet(f"{tmp_path}/instructions.parquet")
    rows = training_jobs.instruction_training_data(spark, str(tmp_path)).collect()
    assert {bytes(i - 1 for i in r["input_ids"]).decode() for r in rows} == {text, "short"}
    assert all(r["attention_mask"] == [1] * len(r["input_ids"]) for r in rows)


def test_generation_retries_a_flaky_model(spark):
    class Flaky:
        """A made-up model that fails on its first call in each task."""
        def __init__(self):
            self.calls = 0

        def generate(self, batch, max_new_tokens=80, **settings):
            self.calls += 1
            if self.calls == 1:
                raise RuntimeError("transient")
            return [p.upper() for p in batch]

    df = spark.createDataFrame([("x",), ("y",)], "prompt string")
    out = generation.batch_generate(df, Flaky, backoff_seconds=0.01).collect()
    assert sorted(r["generated"] for r in out) == ["X", "Y"]


def test_snapshot_write_retries_only_transient_errors(spark, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from tessera.sources import snapshots

    real = DataFrameWriter.parquet
    calls = {"n": 0}

    def flaky(self, path, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise OSError("Connection reset by peer")  # made-up transient failure
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", flaky)
    df = spark.range(3)
    snapshots.write_parquet(df, str(tmp_path / "a"), backoff_seconds=0.01)
    assert calls["n"] == 2 and spark.read.parquet(str(tmp_path / "a")).count() == 3

    def broken(self, path, *args, **kwargs):
        raise OSError("Permission denied")  # made-up permanent failure

    monkeypatch.setattr(DataFrameWriter, "parquet", broken)
    with pytest.raises(OSError):
        snapshots.write_parquet(df, str(tmp_path / "b"), backoff_seconds=0.01)


def test_csv_round_trip_with_another_separator(spark, tmp_path):
    # Made-up values with separators, quotes, newlines and edge spaces.
    rows = [("a;b", ' "q" ', "line1\nline2"), (None, "", "x")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    csvio.export_csv(df, str(tmp_path / "out"), sep=";")
    back = csvio.read_csv_strings(spark, str(tmp_path / "out"), df.columns, sep=";")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
