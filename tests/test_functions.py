import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from rentalmart.functions.charge import charge, days_out
from rentalmart.functions import keys
from rentalmart.functions.keys import assign_keys, rank_by_id
from rentalmart.functions.text import contains_pattern, contains_pattern_col, initcap_words


@pytest.mark.parametrize("text,expected", [
    ("o'NEIL mary-jane", "O'Neil Mary-Jane"),
    ("ÁNGEL de la CRUZ", "Ángel De La Cruz"),
    ("3RD street", "3rd Street"),
    ("", ""),
    (None, None),
    ("  two  spaces ", "  Two  Spaces "),
])
def test_initcap_words(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(initcap_words("s")).first()[0] == expected


def _like(pattern: str, text: str) -> bool:
    """Brute-force LIKE with backslash escapes, ignoring case."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch("".join(out), text, re.S | re.I) is not None


FRAGMENTS = ["red", "a_b", "100%", "50\\%", "a\\_b", "back\\\\slash", "x\\", "\\q", "", "%", "_"]
TITLES = ["Red Dawn", "aXb", "a_b", "100% Love", "50% off", "50X off", "back\\slash", "x\\", "q", "", "Plain"]


@pytest.mark.parametrize("fragment", FRAGMENTS)
def test_contains_pattern_scalar_and_column_agree(spark, fragment):
    pattern = contains_pattern(fragment)
    df = spark.createDataFrame([(fragment, t) for t in TITLES], "q string, title string")
    got = {r.title for r in df.where(F.col("title").ilike(pattern)).collect()}
    by_col = {r.title for r in df.withColumn("pattern", contains_pattern_col(F.col("q")))
              .where(F.expr("title ILIKE pattern")).collect()}
    assert got == by_col
    assert got == {t for t in TITLES if _like(pattern, t)}


def test_contains_pattern_keeps_wildcards_live():
    assert contains_pattern("a_b") == "%a_b%"
    assert contains_pattern("a\\_b") == "%a\\_b%"
    assert contains_pattern("\\q") == "%q%"
    assert contains_pattern("x\\") == "%x\\\\%"


@pytest.mark.parametrize("out_hours,expected_days,expected_amount", [
    (2, 0, 500), (47, 1, 500), (48, 2, 1000), (-60, -2, 500), (24 * 3 + 1, 3, 1500),
])
def test_charge_counts_complete_days(spark, out_hours, expected_days, expected_amount):
    start = dt.datetime(2024, 1, 1, 23, 0)
    end = start + dt.timedelta(hours=out_hours)
    df = spark.createDataFrame([(start, end)], "rental_date timestamp_ntz, return_date timestamp_ntz")
    row = df.select(days_out().alias("d"), charge().alias("a")).first()
    assert (row.d, row.a) == (expected_days, expected_amount)


def test_charge_open_and_missing_start(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), None), (None, dt.datetime(2024, 1, 2))],
                               "rental_date timestamp_ntz, return_date timestamp_ntz")
    assert [r.a for r in df.select(charge().alias("a")).collect()] == [500, None]


def test_assign_keys_dense_unique_and_repeatable(spark):
    rows = [(f"k{i % 97}", i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a string, b int")
    first = assign_keys(df, "key", ["a", "b"], buckets=7)
    keys = sorted(r.key for r in first.collect())
    assert keys == list(range(1, 1001))
    again = assign_keys(df.repartition(5), "key", ["a", "b"], buckets=7)
    assert {(r.a, r.b, r.key) for r in first.collect()} == {(r.a, r.b, r.key) for r in again.collect()}


def test_assign_keys_with_one_hot_value(spark):
    rows = [("hot", i) if i % 3 else ("cold", i) for i in range(300)]
    keyed = assign_keys(spark.createDataFrame(rows, "a string, b int"), "key", ["a", "b"], start=11, buckets=4)
    assert sorted(r.key for r in keyed.collect()) == list(range(11, 311))


def test_rank_by_id_matches_sorted_position(spark):
    ids = [5, 1, 900000, 70000, 65536, 65535, 3, 131072]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r.id: r.rank for r in rank_by_id(df, "id", "rank", block=65536).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(ids))}


def test_assign_keys_keeps_repeated_rows_once(spark):
    rows = [(1, 10, "a"), (1, 10, "a"), (2, 10, "b"), (1, 11, "c"), (2, 10, "b"), (3, 12, None)]
    df = spark.createDataFrame(rows, "rental_id long, film_key long, v string")
    keyed = assign_keys(df, "k", ["rental_id", "film_key"], start=5, buckets=3,
                        distinct_on=["rental_id", "film_key"]).collect()
    assert sorted(r.k for r in keyed) == [5, 6, 7, 8]
    assert sorted((r.rental_id, r.film_key, r.v) for r in keyed) == [
        (1, 10, "a"), (1, 11, "c"), (2, 10, "b"), (3, 12, None)]


def test_assign_keys_gives_tasks_a_bounded_number_of_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 100)
    numbered = assign_keys(spark.range(3000), "key", ["id"], buckets=1000, stage=str(tmp_path / "numbered"),
                           distinct_on=["id"], rows=3000)
    assert sorted(r.key for r in numbered.collect()) == list(range(1, 3001))
    in_tasks = spark.read.parquet(str(tmp_path / "numbered")).groupBy(F.input_file_name()).count()
    assert in_tasks.agg(F.max("count")).first()[0] < 300
