"""Graph search against all cosines on small made-up vectors."""

import numpy as np
import pytest

from reelsmith.llm import vector_graph

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def vectors():
    """Spread vectors, a dense group of near copies, equal vectors under many ids, and unusable ones."""
    rng = np.random.default_rng(1)
    spread, centre = rng.normal(size=(900, 16)), rng.normal(size=16)
    dense = centre + 0.02 * rng.normal(size=(450, 16))
    found = [*spread, *dense, *[spread[0]] * 60]
    rows = [(i, [float(np.float32(x)) for x in found[j]], 0, "clash") for i, j in enumerate(rng.permutation(len(found)))]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    return rows + rows[:5] + [(2000 + 50 * i, some, None, None) for i, some in enumerate(odd)] + [(None, [1.0] * 16, 1, "x")]


def true_neighbours(rows, query, nearest):
    usable = {i: np.array(v) for i, v, *_ in rows if i is not None and i < 2000}
    ids = np.array([i for i in usable if i != query])
    found = np.stack([usable[i] for i in ids.tolist()])
    scores = found @ usable[query] / np.linalg.norm(found, axis=1) / np.linalg.norm(usable[query])
    best = np.lexsort((ids, -scores.round(12)))[:nearest]
    return list(zip(ids[best].tolist(), scores[best].tolist()))


@pytest.mark.parametrize("shard, block", [(1 << 14, 1 << 14), (400, 20)])
def test_recall_scores_and_ties(spark, shard, block):
    rows = vectors()
    table = vector_graph.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    index = vector_graph.build_index(table, shard_vectors=shard)
    assert index.selectExpr("max(size(ids))").first()[0] == 6
    found = {}
    for r in sorted(vector_graph.search(index, table.where("vec_id % 10 = 0"), query_block=block).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1410, 10))
    hits = 0
    for query, got in found.items():
        true = true_neighbours(rows, query, 5)
        assert len(got) == 5 and query not in dict(got)
        hits += len(dict(got).keys() & dict(true).keys())
        for vec_id, score in got:
            assert score == pytest.approx(dict(true_neighbours(rows, query, 2000))[vec_id], abs=1e-12)
    assert hits >= 0.95 * 5 * len(found)


def test_equal_vectors_are_answered_by_smallest_ids(spark):
    rows = [(i, [1.0, 2.0], 0, "") for i in range(30, 0, -1)] + [(99, [2.0, -1.0], 0, "")]
    table = vector_graph.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    got = vector_graph.search(vector_graph.build_index(table), table.where("vec_id IN (2, 30)")).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [1, 3, 4, 5, 6, 1, 2, 3, 4, 5]


def test_few_or_no_vectors(spark):
    table = vector_graph.usable_vectors(spark.createDataFrame([(0, [1.0], 0, ""), (1, [1.0, 0.5], 0, ""), (2, [0.0, 1.0], 0, "")], SCHEMA))
    index = vector_graph.build_index(table)
    assert [(r.query_id, r.vec_id) for r in vector_graph.search(index, table).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    none = table.where("vec_id > 5")
    assert vector_graph.search(vector_graph.build_index(none), none).count() == 0
