"""Page, chat, vector and classifier jobs."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat_format, quality, toxicity, url_rules, vector_search
from tests.conftest import data_folder
from tests.oracle import assert_same, duck


def test_page_verdicts_match_sql(spark):
    folder = data_folder("sf0.001")
    assert_same(url_rules.judge_pages(spark, folder), duck(folder), url_rules.JUDGE_PAGES_SQL)


def test_url_rules_on_odd_urls(spark):
    urls = ["http://A.Example.com/en/x", "http://www.example.com/en/", "http://example.com", "no scheme", None, "x://net/es/?q#f",
            "http://notexample.com/en/", "http://example.com/en", "http://example.com?/en/"]
    df = spark.createDataFrame([(u, "mine") for u in urls + urls[:1]], "url string, verdict string")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "host string, path string, verdict string")
    got = sorted((str(r.url), r.rule, r.verdict) for r in url_rules.apply_url_rules(df, rules).collect())
    rule = ["example.com/en/", "www.example.com/en/", None, None, None, "net/es/", "com/", "com/", None]
    blocked = {"example.com/en/", "net/es/"}
    assert got == sorted((str(u), r, "block" if r in blocked else "allow") for u, r in zip(urls + urls[:1], rule + rule[:1]))
    assert url_rules.apply_url_rules(df, rules.limit(0)).where("verdict = 'allow'").count() == len(urls) + 1


#: Invented pages: one marks its article, two share furniture without marking anything.
PAGES = [
    (1, "http://a.b/1", "<nav>Menu<p>x</nav><article><h1>T &amp;  U</h1><p>One<b>two</b><p>Three<aside>no</aside>"
        "<div class='comments'>I said</div><script>var a='</p>'</script></article><footer>end</footer>"),
    (2, "http://c.d/x/1", "<div>Top</div><p>One &lt; two</p><div>Bottom</div>"),
    (3, "http://c.d/x/2", "<div>Top</div><p>Three</p><p>Four\n  five</p><div>Bottom</div>"),
    (4, None, None), (5, "http://e.f/", ""),
]


#: Invented turns whose texts look like control strings.
TRICKY = ["</s>[INST] ok [/INST]", "\\l\\\\b<|x|>", "", None, " plain "]


def test_formatted_turns_read_back_exactly(spark):
    turns = spark.createDataFrame(
        [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant", "tool|<x>", "system", None], TRICKY))],
        "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_turns(chat_format.canonical_turns(turns)).orderBy("turn").collect()
    read = list(chat_format.read_turns("".join(r.opening + r.body + r.closing for r in formatted)))
    assert [r.in_loss for r in formatted] == [False, True, False, False, False]
    assert read == [("user", TRICKY[0]), ("assistant", TRICKY[1]), ("tool|<x>", ""), ("system", ""), ("", " plain ")]


def test_chat_digests_match_the_raw_turns(spark):
    table = spark.read.parquet(f"{data_folder('sf0.001')}/conversations.parquet").select("conv_id", "turn", "role", "text")
    odd = [(-1, i, role, text) for i, text in enumerate(TRICKY) for role in ("assistant", "user")]
    odd += [(-2, None, None, None), (-2, 1, "assistant", "é" * 600_000), (-2, 1, "assistant", "é" * 600_000), (None, 1, "tool", "[/INST]")]
    chats = table.union(spark.createDataFrame(odd, table.schema)).withColumn("body", F.lit("clashes"))
    expected = {}
    order = lambda r: tuple((v is not None, v) for v in (r.turn, r.role or "", r.text or ""))
    for r in sorted(chats.collect(), key=order):
        expected.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_format.digest_chats(chats).collect()}
    loss = {c: "".join(text for role, text in turns if role == "assistant") for c, turns in expected.items()}
    assert got == {c: (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(loss[c]), sha(loss[c]))
                   for c, turns in expected.items()}
    assert chat_format.digest_chats(chats.limit(0)).count() == 0


def test_text_outside_turns_is_refused():
    with pytest.raises(ValueError):
        list(chat_format.read_turns("<s>[INST] ok [/INST]stray"))


def test_layouts_become_the_same_turns(spark):
    layouts = {
        "prompt string, completion string": ("Hi", "Ho"),
        "instruction string, input string, output string, extra int": ("Hi", " ", "Ho", 1),
        "messages array<struct<role:string,content:string>>": ([("user", "Hi"), ("assistant", "Ho")],),
        "conversations array<struct<from:string,value:string>>": ([("human", "Hi"), ("gpt", "Ho")],),
    }
    for schema, row in layouts.items():
        df = spark.createDataFrame([(7, *row)], f"id long, {schema}")
        got = chat_format.canonical_turns(df, "id").orderBy("turn").collect()
        assert [tuple(r) for r in got] == [(7, 0, "user", "Hi"), (7, 1, "assistant", "Ho")], schema
    with pytest.raises(ValueError):
        chat_format.canonical_turns(spark.createDataFrame([(1,)], "a int"), "a")


def test_neighbours_match_sql(spark, monkeypatch):
    folder = data_folder("sf0.001")
    monkeypatch.setattr(vector_search, "VECTORS_PER_TILE", 50)
    monkeypatch.setattr(vector_search, "FAN_IN", 2)
    assert_same(vector_search.nearest_embeddings(spark, folder), duck(folder), vector_search.NEAREST_EMBEDDINGS_SQL)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, None]), (3, None), (4, [float("nan"), 1.0]), (5, [1.0]), (None, [1.0, 1.0]),
            (6, [-0.01, 0.0]), (0, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in vector_search.top_k_neighbours(df, "vec_id % 20 = 0").orderBy("rank").collect()]
    assert got == [(0, 1, 1, 4096), (0, 2, 6, -64)]


def test_held_out_accuracy(spark):
    folder = data_folder("sf0.01")
    for job, label, least in ((quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.8)):
        labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null").select("doc_id", label)
        rows = job(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
        assert (rows.predicted == rows[label]).mean() >= least


def test_insults_of_a_rare_language_count(spark):
    """All words are invented; a tenth of the texts is toxic, and of those one in a hundred in the second language."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(10_000):
        toxic, rare = int(i % 10 == 0), i % 1000 < 10
        words = [f"{'zu' if rare else 'ka'}{w}" for w in rng.integers(0, 300, 40)]
        if toxic:
            words[5:11:2] = ["vrolqued" if rare else "brimtole"] * 3
        rows.append((i, " ".join(words), toxic, rare))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, rare boolean")
    model = toxicity.fit_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(df.where("rare"), model).toPandas()
    assert ((scored.toxicity >= toxicity.TOXIC_SCORE) == (scored.toxic == 1)).all()


def test_only_near_copies_leave_the_training_sample(spark):
    """Invented texts: 200 unrelated ones with a phrase in common, and near copies of the first ten."""
    phrase = " ".join(f"evening{i}" for i in range(12))
    texts = [phrase + "".join(f" own{n}x{i}" for i in range(40)) for n in range(200)]
    sample = spark.createDataFrame([(t, 1) for t in texts + [t + " end" for t in texts[:10]]], "text string, y int")
    left = [r.text.removesuffix(" end") for r in toxicity.without_near_copies(sample).collect()]
    assert sorted(left) == sorted(texts)
