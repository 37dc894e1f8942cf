"""The sampler against all seatings of a few customers, and the model against a plain version."""

import math
from collections import Counter

import numpy as np
import pytest
from corpora import documents, odd_texts
from pyspark.sql import functions as F

from reelsmith.llm import language_model
from reelsmith.llm.seating import EXACT_CUSTOMERS, draw_tables, expected_tables


def seatings(customers: int):
    """Sizes of the tables in every way to seat the customers."""
    if customers == 0:
        yield []
        return
    for sizes in seatings(customers - 1):
        yield [*sizes, 1]
        for i in range(len(sizes)):
            yield [*sizes[:i], sizes[i] + 1, *sizes[i + 1 :]]


def table_chances(customers: int, opening: float, discount: float) -> np.ndarray:
    """Probability of each number of tables, summed over all seatings."""
    weights = np.zeros(customers + 1)
    for sizes in seatings(customers):
        weights[len(sizes)] += math.prod(opening * math.prod(k - discount for k in range(1, size)) for size in sizes)
    return weights / weights.sum()


@pytest.mark.parametrize("customers", [1, 2, 3, 7])
@pytest.mark.parametrize("opening", [0.01, 1.5, 40.0])
def test_table_counts_have_their_exact_probabilities(customers, opening):
    chances = table_chances(customers, opening, 0.75)
    many = np.full(100_000, customers)
    drawn = draw_tables(many, np.full(len(many), opening), 0.75, np.random.default_rng(0))
    assert np.bincount(drawn, minlength=customers + 1) / len(many) == pytest.approx(chances, abs=0.01)
    expected = expected_tables(many[:1], np.array([opening]), 0.75)
    assert expected[0] == pytest.approx(chances @ np.arange(customers + 1))


@pytest.mark.parametrize("opening", [0.01, 1.0, 20.0, 400.0, 1e6])
def test_the_limit_joins_the_exact_distribution(opening):
    at_limit = np.array([EXACT_CUSTOMERS, EXACT_CUSTOMERS + 1])
    below, above = expected_tables(at_limit, np.full(2, opening), 0.75)
    assert above == pytest.approx(below, rel=0.015)
    drawn = draw_tables(np.full(20_000, at_limit[1]), np.full(20_000, opening), 0.75, np.random.default_rng(0))
    assert drawn.mean() == pytest.approx(above, rel=0.015) and 1 <= drawn.min() and drawn.max() <= at_limit[1]


def plain_scores(texts, training) -> list[float]:
    """Scores after seating each context's customers of a word, and the parent's, at one table."""
    discount, strength = language_model.DISCOUNT, language_model.STRENGTH
    tokens = [[None, *(word.lower() for word in (text or "").split(" ") if word), None] for text in texts]
    pairs = [list(zip(words, words[1:])) for words in tokens]
    n = Counter(pair for some, trains in zip(pairs, training) if trains for pair in some)
    eaters, tables, sent = Counter(), Counter(c for c, _ in n), Counter(w for _, w in n)
    for (context, _), count in n.items():
        eaters[context] += count

    def score(context, word):
        parent = (sent[word] - discount * (word in sent) + (strength + discount * len(sent)) / (len(sent) + 1)) / (strength + len(n))
        opening, count = (strength + discount * tables[context]) * parent, n[context, word]
        seated = table_chances(count, opening, discount) @ np.arange(count + 1)
        return math.log10((count - discount * seated + opening) / (strength + eaters[context]))

    return [sum(score(*pair) for pair in some) for some in pairs]


def test_scores_are_those_of_a_plain_version(spark):
    texts = ["a b a c", "a b", "B a d", None, "", "c a b", "a b e a", "f f f f", "b a new d"]
    training = [i % 4 != 0 for i in range(1, len(texts) + 1)]
    got = language_model.score_texts(documents(spark, texts), F.col("doc_id") % 4 == 0, rounds=0).orderBy("doc_id").collect()
    assert [r.score for r in got] == pytest.approx(plain_scores(texts, training), rel=1e-5)


def test_repeated_rows_are_all_scored_and_null_ids_kept(spark):
    docs = documents(spark, odd_texts()[:14]).withColumn("doc_id", F.when(F.col("doc_id") > 1, F.col("doc_id")))
    got = language_model.score_texts(docs.union(docs), F.lit(False)).collect()
    assert len(got) == 28 and sum(r.doc_id is None for r in got) == 2
    assert len({(r.doc_id, r.n_tokens, r.score) for r in got}) == 14
    assert all(r.n_known == r.n_tokens for r in got)
