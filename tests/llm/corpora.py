"""Small corpora made up for the tests."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, very long and non-ASCII texts, and texts that share passages."""
    rng = random.Random(3)
    words = ["the", "Cat", "sat,", "mat.", "été", "映画", "x1", "won't", "a\x1cb", "###", "Ünder", "of"]
    shared = " ".join(rng.choice(words) for _ in range(60))
    texts = [None, "", " \n\t ", "one", "one two", shared, shared, f"start {shared}\nend of it", f"other words\n{shared}",
             "same " * 70, "x" * 5000, " ".join(rng.choice(words) for _ in range(20_000))]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) + rng.choice(["", "\n", "\nunder the MIT License."])
              for _ in range(40)]
    return texts


def documents(spark, texts=None, **more):
    """Documents with ids from 1 on; ``more`` adds columns with one value for all rows."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, text, None if i == 2 else "en", None if i == 3 else f"s{i % 3}", len(text or "")) for i, text in enumerate(texts, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    for name, value in more.items():
        df = df.withColumn(name, F.lit(value))
    return df
