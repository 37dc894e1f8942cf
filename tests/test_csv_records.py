"""One large CSV file with line breaks in its fields is read by many tasks, with the same rows.  All text is made up."""

import csv
import random

import pytest

from reelsmith.sources import feeds


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_many_tasks_read_the_rows_of_the_csv_module(spark, tmp_path, small_splits):
    rng, expected = random.Random(4), []
    (tmp_path / "in").mkdir()
    for number, ending in ((2, "\n"), (10, "\r\n")):
        with open(tmp_path / "in" / f"movies{number}.csv", "w", newline="") as file:
            writer = csv.writer(file, lineterminator=ending)
            columns = ["movieId", "title", "genres"]
            rng.shuffle(columns)
            writer.writerow([*columns, "x\ny"])
            for i in range(600):
                row = {"movieId": i, "title": "".join(rng.choice(["a", '"', ",", "\n", " ", "é", "b\r\n"]) for _ in range(rng.randint(1, 40))),
                       "genres": rng.choice(["Drama", "a\n\n\nb", '"', ""])}
                writer.writerow([*(row[c] for c in columns), "z\n"])
                expected.append((len(expected), i, row["title"], row["genres"] or None))
    assert spark.read.text(str(tmp_path / "in")).rdd.getNumPartitions() > 10
    got = feeds.read_movies_csv(spark, str(tmp_path / "in"), str(tmp_path / "staged"))
    assert sorted(tuple(r) for r in got.collect()) == expected


def stored_bytes(folder):
    return sum(file.stat().st_size for file in folder.rglob("*.parquet"))


def test_only_the_columns_asked_for_are_stored(spark, tmp_path, small_splits):
    rng = random.Random(7)
    (tmp_path / "in").mkdir()
    with open(tmp_path / "in" / "movies.csv", "w", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(["note", "movieId", "title"])
        writer.writerows([f"{rng.getrandbits(6000):x}\n{rng.getrandbits(6000):x}", i, "Film"] for i in range(200))
    got = feeds.read_movies_csv(spark, str(tmp_path / "in"), str(tmp_path / "staged"))
    assert [tuple(r) for r in got.orderBy("seq").collect()] == [(i, i, "Film", None) for i in range(200)]
    # Records cut by a split are stored as text; with ordinary splits they are few.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    whole = feeds.read_movies_csv(spark, str(tmp_path / "in"), str(tmp_path / "large"))
    assert whole.count() == 200
    assert stored_bytes(tmp_path / "large") < (tmp_path / "in" / "movies.csv").stat().st_size / 5
