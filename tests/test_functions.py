"""Edge cases of the column functions, on rows built here (odd rows included)."""

import pytest
from pyspark.sql import functions as F

from reelsmith.functions import metadata as M
from reelsmith.functions import text as TX

TITLES = [
    # title, year, decade, lookup title
    ("Alpha (1995)", 1995, "1990s", "Alpha"),
    (" Alpha (1995)", 1995, "1990s", "Alpha"),
    ("Alpha (1995) ", None, None, "Alpha"),
    ("Alpha", None, None, "Alpha"),
    ("Beta (Alias) (2001)", 2001, "2000s", "Beta"),
    ("Gamma (2006-2007)", None, None, "Gamma"),
    ("(500) Days (2009)", 2009, "2000s", "(500) Days"),
    ("Delta(1999)", 1999, "1990s", "Delta(1999)"),
    ("Eps ( 1987 )", 1987, "1980s", "Eps"),
    ("Zeta (12)", 12, "10s", "Zeta"),
    ("Eta (-5)", -5, "-10s", "Eta"),
    ("Theta (0)", 0, "0s", "Theta"),
    ("Iota (1995))", 1995, "1990s", "Iota"),
    ("A (b (c)) (1995)", 1995, "1990s", "A (b"),
    ("Mu  (1995)", 1995, "1990s", "Mu "),
    ("Beta, The (2001)", 2001, "2000s", "Beta, The"),
    ("Tv (TV)", None, None, "Tv"),
    ("Big (99999999999999999999)", None, None, "Big"),
    ("Under (1_999)", None, None, "Under"),
    ("　Wide (2000)　", None, None, "Wide"),
    ("　Wide (2000)", 2000, "2000s", "Wide"),
    ("Tab\t(2000)", 2000, "2000s", "Tab\t(2000)"),
]


def test_title_functions(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TITLES], "title string")
    got = df.select(
        "title", TX.release_year("title").alias("y"), TX.decade(TX.release_year("title")).alias("d"),
        TX.lookup_title("title").alias("l"),
    ).collect()
    expected = {t: (y, d, l) for t, y, d, l in TITLES}
    for r in got:
        assert (r.y, r.d, r.l) == expected[r.title], r.title


def test_decade_extremes(spark):
    df = spark.createDataFrame([(-9223372036854775808,), (9223372036854775807,), (None,)], "y bigint")
    got = [r.d for r in df.select(TX.decade("y").alias("d")).collect()]
    assert got == ["-9223372036854775810s", "9223372036854775800s", None]


def test_strip_is_unicode_white_space(spark):
    df = spark.createDataFrame([("  a b \t\n",), (" ",), (None,)], "s string")
    assert [r.s for r in df.select(TX.strip_ws("s").alias("s")).collect()] == ["a b", "", None]


@pytest.mark.parametrize("text,expected", [
    ("$1,234,567", 1234567), ("$3,000,000,000", 3000000000), ("-$5", -5), ("1234", 1234),
    ("$1,234.50", None), ("£100", None), (" n/a ", None), ("", None), ("N/A", None), (None, None),
    ("$99,999,999,999,999,999,999", None),
])
def test_box_office(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(M.box_office_dollars(F.col("t")).alias("v")).first().v == expected


@pytest.mark.parametrize("text,expected", [
    ("81 min", 81), (" 81 MIN ", 81), ("81", 81), ("81  min", 81), ("81min", None),
    ("1 h 21 min", None), ("1,440 min", None), ("N/A", None), ("", None), (None, None),
])
def test_runtime(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(M.runtime_minutes(F.col("t")).alias("v")).first().v == expected


@pytest.mark.parametrize("text,expected", [
    ("N/A", None), (" n/a ", None), ("", None), ("  ", None), (None, None), (" Ann ", " Ann "),
    ("Ann Lee, Bo Kim", "Ann Lee, Bo Kim"),
])
def test_sentinels(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(M.null_sentinel(F.col("t")).alias("v")).first().v == expected


@pytest.mark.parametrize("seconds,expected", [
    (0, "1970-01-01T00:00:00"), (-1, "1969-12-31T23:59:59"), (1615689000, "2021-03-14T02:30:00"),
    (99999999999, None), (None, None), (9223372036, "2262-04-11T23:47:16"),
    (-9223372036, "1677-09-21T00:12:44"), (9223372037, None), (-62135596801, None),
])
def test_epoch_to_iso(spark, seconds, expected):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(seconds,)], "s bigint")
        assert df.select(TX.epoch_to_iso("s").alias("v")).first().v == expected
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("status,body,expected", [
    (200, '{"Response":"True","Director":"A"}', "ok"),
    (200, '{"Response":"False","Error":"not found"}', "not_found"),
    (200, '{"Response":true}', "not_found"),
    (200, '{"Director":"A"}', "not_found"),
    (500, "", "http_error"),
    (404, "<html></html>", "http_error"),
    (None, None, "exception"),
    (200, None, "exception"),
    (200, '{"Response":"Tr', "exception"),
    (200, "[1, 2]", "exception"),
    (200, '"True"', "exception"),
    (200, '{"Response":"True"} trailing', "exception"),
])
def test_response_class(spark, status, body, expected):
    df = spark.createDataFrame([(status, body)], "status int, body string")
    decoded = M.decode_body("body")
    got = df.select(M.response_class(F.col("status"), F.col("body"), decoded).alias("c")).first().c
    assert got == expected


def test_only_one_strict_json_object_is_a_response(spark):
    # Deliberately malformed bodies, made up for the test.
    bodies = ["{'Response':'True'}", '{"Response":"True","x":NaN}', '{"Response":"True"} {"a":1}', '{"Response":"True"}}',
              '["Response"]', "", '{"Response":"True"', ' {"Response":"True"} ']
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    decoded = M.decode_body("body")
    got = df.select(M.response_class(F.lit(200), F.col("body"), decoded)).collect()
    assert [r[0] for r in got] == ["exception"] * 7 + ["ok"]


@pytest.mark.parametrize("member,expected", [
    ("1.50", "1.50"), ("1e2", "1e2"), (" -0.10 ", "-0.10"), ("12345678901234567890.0", "12345678901234567890.0"),
    ('"a \\" : 1.50, b"', 'a " : 1.50, b'), ("null", None), ("01", "invalid"), ("1.", "invalid"),
])
def test_numbers_in_responses_stay_as_written(spark, member, expected):
    body = f'{{"Response":"True","Plot":": 7.0","BoxOffice":{member},"Runtime":2.0}}'  # made up for the test
    row = spark.createDataFrame([(body,)], "body string").select(M.decode_body("body").alias("d")).first()
    if expected == "invalid":
        assert row.d is None
    else:
        assert (row.d.BoxOffice, row.d.Runtime, row.d.Plot) == (expected, "2.0", ": 7.0")


def test_long_response_texts_are_no_trouble(spark):
    plot = 'word \\" : 1, ' * 20_000
    row = spark.createDataFrame([(f'{{"Plot":"{plot}","Runtime":1.0}}',)], "body string").select(M.decode_body("body").alias("d")).first()
    assert row.d.Runtime == "1.0" and len(row.d.Plot) == 20_000 * 12


@pytest.mark.parametrize("text,expected", [
    ("4", 4.0), (" 4.00\t", 4.0), ("-1e1", -10.0), ("+.5", 0.5), ("4,5", None), ("4.5f", None), ("four", None), ("nan", None),
    ("", None), (None, None), ("1e999", None), ("\uff13.\uff15", None),
])
def test_numbers_from_text(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(TX.parse_number("t")).first()[0] == expected
