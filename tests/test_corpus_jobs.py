import pytest

from tessera.operators import corpus
from tessera.plans import corpus_jobs
from tests.conftest import data_folder
from tests.oracle import assert_same, duck

QUERIES = [
    "text_lengths", "nonblank_filter", "corpus_summary", "duplicate_groups", "length_histogram",
    "top_words", "seeded_sample", "random_split", "build_prompts", "generation_prompts",
    "extract_responses", "eval_pairs",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    folder = data_folder(scale)
    df = getattr(corpus_jobs, name)(spark, folder)
    assert_same(df, duck(folder), getattr(corpus_jobs, name.upper() + "_SQL"))


def _texts(spark, values):
    return spark.createDataFrame([(v, v, v, v) for v in values],
                                 "instruction string, input string, output string, text string")


def test_lengths_and_words(spark):
    rows = corpus.text_lengths(_texts(spark, [None, "", "a b", "a b\n"])).collect()
    assert [r["text_len"] for r in rows] == [0, 0, 3, 4]
    assert [r["text_words"] for r in rows] == [1, 1, 2, 3]


def test_has_input(spark):
    rows = corpus.text_lengths(_texts(spark, [" ", "\n"])).collect()
    assert [r["has_input"] for r in rows] == [False, True]


def test_duplicate_groups_example(spark):
    got = corpus.duplicate_groups(_texts(spark, ["a", "a", "a", "b"])).collect()
    assert [(r["instruction"], r["n"]) for r in got] == [("a", 3)]


def test_split_is_disjoint_and_independent_of_partitioning(spark):
    texts = spark.range(500).selectExpr("concat('text ', id) AS text")
    a = corpus.random_split(texts.repartition(7), 0.1, 42)
    b = corpus.random_split(texts.coalesce(1), 0.1, 42)
    assert a.exceptAll(b).count() == 0 and a.count() == 500
    share = a.where("split = 'eval'").count() / 500
    assert 0.05 < share < 0.15


def test_sample_size_and_seed(spark):
    texts = spark.range(300).selectExpr("concat('t', id) AS text")
    s1 = corpus.seeded_sample(texts, 50, 1)
    assert s1.count() == 50
    assert s1.exceptAll(corpus.seeded_sample(texts.repartition(3), 50, 1)).count() == 0
    assert s1.exceptAll(corpus.seeded_sample(texts, 50, 2)).count() > 0
    assert corpus.seeded_sample(texts, 0, 1).count() == 300
