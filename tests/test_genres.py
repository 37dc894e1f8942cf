"""Genre tokens, dimension ids and the distributed row numbering."""

from pyspark.sql import functions as F

from reelsmith.operators import genres as G


def test_explode_tags(spark):
    rows = [(1, 1, "A|B"), (2, 2, " A || B "), (3, 3, "A|A"), (4, 4, "a|A"), (5, 5, "(No Genres Listed)"),
            (6, 6, ""), (7, 7, None), (8, 8, "X| (no genres listed) |Y|"), (9, 9, " Sci-Fi　")]
    df = spark.createDataFrame(rows, "seq bigint, movieId bigint, genres string")
    got = {}
    for r in G.explode_tags(df).collect():
        got.setdefault(r.seq, []).append((r.pos, r.name))
    assert got == {1: [(0, "A"), (1, "B")], 2: [(0, "A"), (1, "B")], 3: [(0, "A"), (1, "A")],
                   4: [(0, "a"), (1, "A")], 8: [(0, "X"), (1, "Y")], 9: [(0, "Sci-Fi")]}


def test_sequential_ids_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") * 7919 % 5000).alias("k"))
    got = G.sequential_ids(df, [F.col("k")], "rid", start=11).collect()
    assert sorted((r.k, r.rid) for r in got) == [(k, k + 11) for k in range(5000)]


def test_dimension_extends_existing(spark):
    existing = spark.createDataFrame([(1, "Drama"), (5, "Comedy")], "genre_id bigint, name string")
    tokens = spark.createDataFrame(
        [(10, 0, "Noir"), (10, 1, "Drama"), (11, 0, "Anime"), (9, 2, "Western")],
        "seq bigint, pos int, name string")
    got = sorted(tuple(r) for r in G.build_dimension(tokens, existing).collect())
    assert got == [(1, "Drama"), (5, "Comedy"), (6, "Western"), (7, "Noir"), (8, "Anime")]
