"""Raw CSV feeds: quoting, blank values, typing, and line positions across files."""

from reelsmith.sources import feeds

# Made-up feed lines for the test.
MOVIES_A = '''movieId,title,genres
1,Alpha (1995),Drama|Comedy
2,"Beta, The (Le Beta) (2001)",Drama
3," Alpha (1995)",Horror
4,"Say ""Hi"" (1990)",
x,Bad Id (1999),Drama
'''
MOVIES_B = '''movieId,title,genres
5,"Gamma ",(no genres listed)
6,,Drama
'''
RATINGS = '''userId,movieId,rating,timestamp
10,1,4.0,1000000000
11,2,4.5,
11,2,,1000000120
12,99,abc,1.9
13,5,NaN,99999999999
'''


def test_movie_csv_positions_follow_file_order(spark, tmp_path):
    src = tmp_path / "movies"
    src.mkdir()
    (src / "part-0.csv").write_text(MOVIES_A, encoding="utf-8")
    (src / "part-1.csv").write_text(MOVIES_B, encoding="utf-8")
    df = feeds.read_movies_csv(spark, str(src), str(tmp_path / "staged"))
    got = [tuple(r) for r in df.orderBy("seq").collect()]
    assert [r[0] for r in got] == list(range(7))
    assert [r[1:] for r in got] == [
        (1, "Alpha (1995)", "Drama|Comedy"),
        (2, "Beta, The (Le Beta) (2001)", "Drama"),
        (3, " Alpha (1995)", "Horror"),
        (4, 'Say "Hi" (1990)', None),
        (None, "Bad Id (1999)", "Drama"),
        (5, "Gamma ", "(no genres listed)"),
        (6, None, "Drama"),
    ]


def test_rating_csv_typing(spark, tmp_path):
    src = tmp_path / "ratings"
    src.mkdir()
    (src / "ratings.csv").write_text(RATINGS, encoding="utf-8")
    df = feeds.read_ratings_csv(spark, str(src), str(tmp_path / "staged"))
    got = [tuple(r) for r in df.orderBy("seq").collect()]
    assert [r[0] for r in got] == [0, 1, 2, 3, 4]
    assert got[1][1:] == (11, 2, 4.5, None)
    assert got[2][1:] == (11, 2, None, 1000000120)
    assert got[3][1:] == (12, 99, None, 1)
    assert got[4][3] != got[4][3] and got[4][4] == 99999999999


def test_feeds_without_optional_columns(spark, tmp_path):
    # Made-up feed lines for the test: no genres column, no timestamp column.
    movies = tmp_path / "movies"
    movies.mkdir()
    (movies / "m.csv").write_text("movieId,title\n1,Alpha (1995)\n", encoding="utf-8")
    ratings = tmp_path / "ratings"
    ratings.mkdir()
    (ratings / "r.csv").write_text("userId,movieId,rating\n10,1,4.0\n", encoding="utf-8")
    m = feeds.read_movies_csv(spark, str(movies), str(tmp_path / "s1"))
    r = feeds.read_ratings_csv(spark, str(ratings), str(tmp_path / "s2"))
    assert [tuple(x) for x in m.collect()] == [(0, 1, "Alpha (1995)", None)]
    assert [tuple(x) for x in r.collect()] == [(0, 10, 1, 4.0, None)]


def test_each_file_has_its_own_column_order(spark, tmp_path):
    # Made-up feed lines for the test; file 10 comes after file 9.
    source = tmp_path / "ratings"
    source.mkdir()
    (source / "r-10.csv").write_text("rating,movieId,userId\n2.0,7,12\n", encoding="utf-8")
    (source / "r-9.csv").write_text("movieId,timestamp,userId,rating\n5,60,11,4.5\n6,,11,1.0\n", encoding="utf-8")
    got = feeds.read_ratings_csv(spark, str(source), str(tmp_path / "staged")).orderBy("seq")
    assert [tuple(r) for r in got.collect()] == [(0, 11, 5, 4.5, 60), (1, 11, 6, 1.0, None), (2, 12, 7, 2.0, None)]


def test_text_of_movie_files_is_unchanged(spark, tmp_path):
    titles = ["NA", "null", "", " x ", 'a "b", c', "two\nlines", "back\\slash", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "movieId long, title string")
    out = str(tmp_path / "movies")
    (rows.coalesce(1).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out))
    got = feeds.read_movies_csv(spark, out, str(tmp_path / "staged")).orderBy("seq")
    assert [r.title for r in got.collect()] == titles


def test_files_of_any_width(spark, tmp_path):
    # Made-up columns that the feed doesn't know, with line breaks in names and values.
    for number, width in enumerate((3, 70, 300)):
        names = [f'"x{i}\n"' for i in range(width)]
        values = ['"a\nb"'] * width
        names.insert(width - 1, "title")
        values.insert(width - 1, f"Film {width}")
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"{number}.csv").write_text(",".join([*names, "movieId"]) + "\n" + ",".join([*values, str(width)]) + "\n")
    got = feeds.read_movies_csv(spark, str(tmp_path / "in"), str(tmp_path / "staged")).orderBy("seq").collect()
    assert [tuple(r) for r in got] == [(0, 3, "Film 3", None), (1, 70, "Film 70", None), (2, 300, "Film 300", None)]


def test_lines_are_read_with_as_many_fields_as_the_header_has(spark, tmp_path):
    # Made-up feed lines for the test; the second file is wider than the first.
    source = tmp_path / "ratings"
    source.mkdir()
    (source / "r-1.csv").write_text("userId,movieId,rating\n10,1,4.0\n", encoding="utf-8")
    assert [tuple(r) for r in feeds.read_ratings_csv(spark, str(source), str(tmp_path / "narrow")).collect()] == [(0, 10, 1, 4.0, None)]
    staged = spark.read.parquet(*[str(p) for p in (tmp_path / "narrow").iterdir()])
    assert {len(r["_fields"]) for r in staged.collect()} == {4}
    (source / "r-2.csv").write_text("a,b,c,d,timestamp,rating,movieId,userId\n,,,,60,1.5,2,11\n", encoding="utf-8")
    got = feeds.read_ratings_csv(spark, str(source), str(tmp_path / "wide")).orderBy("seq")
    assert [tuple(r) for r in got.collect()] == [(0, 10, 1, 4.0, None), (1, 11, 2, 1.5, 60)]


def test_lines_are_numbered_where_they_lie(spark, tmp_path):
    (tmp_path / "r.csv").write_text(RATINGS, encoding="utf-8")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = feeds.read_ratings_csv(spark, str(tmp_path / "r.csv"), str(tmp_path / "staged"))
        assert [r.seq for r in df.orderBy("seq").collect()] == [0, 1, 2, 3, 4]
        assert "Exchange hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
