"""Title functions on random titles that are put together from known parts."""

import random

from reelsmith.functions import text as TX

STEMS = ["Heat", "Up (", "(500) Days", "A b", "Été", "映画", "x)", "M*A*S*H"]
GROUPS = ["", " (a.k.a. Other)", " (TV)", " (x) (y)"]
YEARS = [(" (1995)", 1995, "1990s"), (" (-5)", -5, "-10s"), (" ( 12 )", 12, "10s"), (" (TV)", None, None), (" (1e3)", None, None)]
OUTER = ["", " ", "\t", "　"]


def test_parts_of_random_titles_are_found(spark):
    rng = random.Random(7)
    rows = []
    for i in range(500):
        stem, group, (year_text, year, decade) = rng.choice(STEMS), rng.choice(GROUPS), rng.choice(YEARS)
        title = rng.choice(OUTER) + stem + group + year_text + rng.choice(OUTER[:1])
        rows.append((i, title, stem, year, decade))
    df = spark.createDataFrame(rows, "i int, title string, stem string, year long, decade string")
    got = df.select("*", TX.release_year("title").alias("y"), TX.decade(TX.release_year("title")).alias("d"),
                    TX.lookup_title("title").alias("l")).collect()
    for r in got:
        assert (r.y, r.d, r.l) == (r.year, r.decade, r.stem), repr(r.title)


def test_a_very_long_group_is_removed(spark):
    df = spark.createDataFrame([("Heat (" + "long words " * 5000 + ")",)], "title string")
    assert df.select(TX.lookup_title("title")).first()[0] == "Heat"
