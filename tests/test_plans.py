"""Checks on physical plans: native text work, pushed filters, pre-shuffle limits."""

import pytest

from tessera.plans import corpus_jobs, ratings_jobs
from tests.conftest import data_folder


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["build_prompts", "parse_prompts", "generation_prompts",
                                  "extract_responses", "chat_messages", "render_chat",
                                  "text_lengths", "top_words"])
def test_text_jobs_run_without_python(spark, capsys, name):
    plan = _plan(getattr(corpus_jobs, name)(spark, data_folder("sf0.001")), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rating_range_reaches_the_scan(spark, capsys):
    plan = _plan(ratings_jobs.top_films(spark, data_folder("sf0.001")), capsys)
    assert "GreaterThanOrEqual(rating,0.5)" in plan and "LessThanOrEqual(rating,5.0)" in plan


def test_per_user_top_k_is_limited_before_the_shuffle(spark, capsys):
    plan = _plan(ratings_jobs.top_k_per_user(spark, data_folder("sf0.001")), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, capsys):
    plan = _plan(corpus_jobs.duplicate_groups(spark, data_folder("sf0.001")), capsys)
    assert "ReadSchema: struct<instruction:string>" in plan
