"""Single texts and keys that once broke or stalled whole jobs."""

import time

from tessera.functions import text
from tessera.functions.replies import generated_text_of
from tessera.functions.stemmer import _consonants
from tessera.operators.sequence import running_totals, sliced_positions


def test_strip_is_linear_and_matches_python(spark):
    values = ["a" + " " * 1_000_000 + "b", " \n x y  \x1c", "", "   "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    start = time.monotonic()
    rows = df.select("i", text.strip("v"), text.lstrip("v"), text.rstrip("v")).collect()
    assert time.monotonic() - start < 30
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: (v.strip(), v.lstrip(), v.rstrip()) for i, v in enumerate(values)}


def test_cut_escapes_and_constants_in_reply_bodies():
    # Made-up bodies: half an emoji escape, a whole one, and a constant that JSON does not know.
    assert generated_text_of('"ok \\ud83d"') == "ok �"
    assert generated_text_of('"ok \\ud83d\\ude00"') == "ok \U0001f600"
    assert generated_text_of("[NaN]") == "[NaN]"


def test_long_runs_of_y_have_consonants():
    assert _consonants("y" * 5000)[:3] == (True, False, True)
    assert _consonants("toy") == (True, False, True)


def test_null_groups_keep_their_rows_in_slices(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 1)], "g string, v int")
    assert sorted(map(str, sliced_positions(df, ["g"], ["v"]).select("g", "position").collect())) == [
        "Row(g='a', position=1)", "Row(g=None, position=1)", "Row(g=None, position=2)"]
    assert {(r.g, r.v, r.cum_v) for r in running_totals(df, ["g"], ["v"], ["v"]).collect()} == {(None, 1, 1), (None, 2, 3), ("a", 1, 1)}
