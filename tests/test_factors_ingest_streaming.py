import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import quality
from tessera.plans import ingest_jobs
from tessera.streaming import upsert
from tests.conftest import data_folder
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["rating_constraint_report", "conform_columns", "register_catalog_table"])
def test_ingest_queries_match_reference_sql(spark, name):
    folder = data_folder("odd")
    df = getattr(ingest_jobs, name)(spark, folder)
    assert_same(df, duck(folder), getattr(ingest_jobs, name.upper() + "_SQL"))


def test_conform_columns_names_missing_target(spark):
    df = spark.createDataFrame([(1, 2)], "USERID bigint, other bigint")
    out = quality.conform_columns(df, [("user_id", ["userId"], "bigint")])
    assert out.columns == ["user_id"]
    with pytest.raises(quality.MissingColumn, match="item_id"):
        quality.conform_columns(df, [("item_id", ["movieId"], "bigint")])


def test_csv_round_trip_is_lossless(spark, tmp_path):
    folder = data_folder("odd")
    out = ingest_jobs.csv_export(spark, folder, output=str(tmp_path))
    for name in ("instructions", "movies"):
        source = spark.read.parquet(f"{folder}/{name}.parquet")
        want = ingest_jobs.row_json_of(source)
        got = out.where(F.col("table_name") == name).select("row_json")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_csv_export_rejects_empty_input(spark, tmp_path):
    src = str(tmp_path / "empty.parquet")
    spark.range(0).write.parquet(src)
    from tessera.sources import csvio
    with pytest.raises(ValueError):
        csvio.export_table(spark, src, str(tmp_path / "out"))


def test_film_ingest_counts_and_rerun(spark, tmp_path):
    folder = data_folder("odd")
    first = {r["table_name"]: r for r in ingest_jobs.film_ratings_ingest(
        spark, folder, output=str(tmp_path / "a")).collect()}
    again = {r["table_name"]: r for r in ingest_jobs.film_ratings_ingest(
        spark, folder, output=str(tmp_path / "a")).collect()}
    assert first == again
    vr = spark.sql(
        "SELECT COUNT(*) FROM films.ratings").first()[0]
    assert vr == first["ratings"]["rows_written"]
    r = first["ratings"]
    assert r["rows_read"] >= r["rows_written"] + r["rows_quarantined"]
    assert spark.sql("SELECT COUNT(*) FROM films.ratings WHERE rating = 10.0").first()[0] == 0


def test_upsert_survives_restart(spark, tmp_path):
    folder = data_folder("sf0.001")
    ratings = spark.read.parquet(f"{folder}/ratings.parquet")
    movies = spark.read.parquet(f"{folder}/movies.parquet")
    source = str(tmp_path / "source")
    parts = ratings.randomSplit([0.3, 0.3, 0.4], seed=7)
    target, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i, part in enumerate(parts):
        part.write.parquet(os.path.join(source, f"part{i}"))
        for q in upsert.start_upsert(spark, os.path.join(source, "*"), movies, target, ckpt):
            q.awaitTermination()
        if i == 1:
            before = upsert.current_table(spark, target)
            assert upsert.compact(spark, target) is not None
            after = upsert.current_table(spark, target)
            assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    got = upsert.current_table(spark, target)
    con = duck(folder)
    assert_same(got, con, upsert.RATINGS_INCREMENTAL_UPSERT_SQL)


def test_typed_csv_routes_malformed_lines_to_rejects(spark, tmp_path):
    from tessera.plans.ingest_jobs import RATINGS_SOURCE_SCHEMA
    from tessera.sources import csvio
    path = tmp_path / "ratings.csv"
    # Made-up lines: one good, one with a NULL rating, one malformed id.
    path.write_text("userId,movieId,rating,timestamp\n1,2,4.5,100\n3,4,,200\nx,5,1.0,300\n")
    rows, rejects = csvio.load_typed_csv(spark, str(path), RATINGS_SOURCE_SCHEMA,
                                         staging=str(tmp_path / "parsed"))
    got = sorted((r["userId"], r["movieId"], None if r["rating"] is None else float(r["rating"]))
                 for r in rows.collect())
    assert got == [(1, 2, 4.5), (3, 4, None)]
    assert [r["line"] for r in rejects.collect()] == ["x,5,1.0,300"]


def test_typed_csv_keeps_order_and_exact_values(spark, tmp_path):
    from tessera.plans.ingest_jobs import RATINGS_SOURCE_SCHEMA
    from tessera.sources import csvio
    header = "userId,movieId,rating,timestamp\n"
    folder = tmp_path / "parts"
    folder.mkdir()
    # Made-up lines: later files are larger, and one rating has a decimal too many.
    for part in range(4):
        lines = [f"{part},{i},4.5,100\n" for i in range(5 + 300 * part)]
        (folder / f"part-{part}.csv").write_text(header + "".join(lines) + ("9,9,4.55,100\n" if part == 2 else ""))
    rows, rejects = csvio.load_typed_csv(spark, str(folder), RATINGS_SOURCE_SCHEMA, staging=str(tmp_path / "a"))
    assert [(r["userId"], r["movieId"]) for r in rows.collect()] == [
        (part, i) for part in range(4) for i in range(5 + 300 * part)]
    assert [r["line"] for r in rejects.collect()] == ["9,9,4.55,100"]
    swapped = tmp_path / "swapped.csv"
    swapped.write_text("movieId,userId,rating,timestamp\n1,2,4.5,100\n")
    with pytest.raises(Exception, match="(?i)header"):
        csvio.load_typed_csv(spark, str(swapped), RATINGS_SOURCE_SCHEMA, staging=str(tmp_path / "b"))
