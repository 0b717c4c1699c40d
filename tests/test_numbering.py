"""Row numbering: gap-free, in order, and independent of partitioning."""

import random

from pyspark.sql import functions as F

from aerolake.operators import dedupe_keep_first, first_non_null, first_position_id, first_seen_id, sequence_id


def _data(spark, n=3000, seed=7):
    rng = random.Random(seed)
    # One hot key holds about a third of the rows; the last key column is unique.
    rows = [(0 if rng.random() < 0.34 else rng.randint(1, 40), rng.choice([None, rng.randint(0, 9)]), i) for i in range(n)]
    return spark.createDataFrame(rows, "k int, v int, pos long")


def test_sequence_id_matches_python_and_ignores_partitioning(spark):
    df = _data(spark)
    expected = sorted(df.collect(), key=lambda r: (r.k, r.v is None, r.v if r.v is not None else 0, r.pos))
    expected_ids = {r.pos: i for i, r in enumerate(expected)}
    for parts in (1, 3, 16):
        shuffled = df.repartition(parts * 2)
        numbered = sequence_id(shuffled, ["k", "v", "pos"], "id", num_partitions=parts)
        got = {r.pos: r.id for r in numbered.select("pos", "id").collect()}
        assert got == expected_ids


def test_sequence_id_start_and_descending(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "x int")
    got = sequence_id(df, [F.col("x").desc()], "id", start=1).orderBy("id").collect()
    assert [(r.id, r.x) for r in got] == [(i + 1, 9 - i) for i in range(10)]


def test_first_seen_and_first_position(spark):
    rows = [("b", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5), ("a", 6), (None, 7)]
    df = spark.createDataFrame(rows, "key string, pos long")
    seen = {r.key: r.id for r in first_seen_id(df, ["key"], ["pos"], "id").collect()}
    assert seen == {"b": 1, "a": 2, "c": 3, None: 4}
    positions = {r.key: r.id for r in first_position_id(df, ["key"], ["pos"], "id").collect()}
    assert positions == {"b": 1, "a": 2, "c": 4, None: 5}


def test_first_seen_by_file_and_line_without_a_line_number(spark):
    rows = [("a", "f2", 1), ("a", "f1", 9), ("b", "f1", 3), ("b", "f1", None), ("c", "f1", 2), ("d", None, 5)]
    df = spark.createDataFrame(rows, "key string, file string, pos long")
    seen = {r.key: (r.id, tuple(r.first_pos)) for r in first_seen_id(df, ["key"], ["file", "pos"], "id").collect()}
    assert seen == {"d": (1, (None, 5)), "b": (2, ("f1", None)), "c": (3, ("f1", 2)), "a": (4, ("f1", 9))}


def test_first_non_null_mixes_rows(spark):
    rows = [(1, 1, None, "x"), (1, 2, 5.0, None), (1, 3, 6.0, "y"), (2, 1, None, None)]
    df = spark.createDataFrame(rows, "id int, pos int, lat double, name string")
    got = {r.id: (r.lat, r.name) for r in first_non_null(df, ["id"], ["pos"], ["lat", "name"]).collect()}
    assert got == {1: (5.0, "x"), 2: (None, None)}


def test_dedupe_keep_first(spark):
    rows = [("a", 3, "late"), ("a", 1, "early"), ("b", 2, "only")]
    df = spark.createDataFrame(rows, "k string, pos int, v string")
    got = sorted(tuple(r) for r in dedupe_keep_first(df, ["k"], ["pos"]).collect())
    assert got == [("a", 1, "early"), ("b", 2, "only")]


def test_sequence_id_on_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "x int")
    assert sequence_id(empty, ["x"], "id").count() == 0
    one = spark.createDataFrame([(5,)], "x int")
    assert [tuple(r) for r in sequence_id(one, ["x"], "id", start=3).collect()] == [(5, 3)]


def test_sequence_id_under_many_shuffle_partitions(spark):
    df = _data(spark, n=500)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        got = sorted(r.id for r in sequence_id(df, ["k", "v", "pos"], "id").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == list(range(500))
