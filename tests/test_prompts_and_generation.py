import pytest

from tessera.functions.replies import generated_text_of
from tessera.functions.textmetrics import chrf_stats, rouge_l_f1
from tessera.operators import generation


def _one(spark, **cols):
    names = list(cols)
    return spark.createDataFrame([tuple(cols[n] for n in names)], ", ".join(f"{n} string" for n in names))


def test_refusal_examples(spark):
    df = spark.createDataFrame([("I can’t",), ("im sorry",), ("as an aid",), (None,)], "c string")
    got = [r[0] for r in df.select(generation.is_refusal("c")).collect()]
    assert got == [True, True, False, False]


def test_reply_shapes():
    assert generated_text_of('["x"]') == "x"
    assert generated_text_of('{"predictions":[{"generated_text":"x"}]}') == "x"
    assert generated_text_of('{"output":"","text":"y"}') == "y"
    assert generated_text_of("not json") == "not json"
    assert generated_text_of("[]") == "[]"
    assert generated_text_of('{"error":"boom"}') == '{"error":"boom"}'
    assert generated_text_of(None) is None


def test_rouge_l_example():
    assert (rouge_l_f1("a b c", "a c") + rouge_l_f1("x", "")) / 2 == pytest.approx(0.4)
    assert rouge_l_f1("Running fast", "running fast") == pytest.approx(1.0)
