"""The prefix tree against a version that writes all rebuilt conversations out.  All turns are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from reelsmith.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def turns():
    rng = random.Random(5)
    rows = []
    for conv_id in [*range(-3, 40), 100, *range(103, 130), 205]:
        for turn in range(rng.randint(1, 8) if conv_id != 100 else 2):
            rows.append((conv_id, turn, rng.choice(["user", "bot", None]), rng.choice(["", "hi", "né", None, "x" * 3000])))
    return rows + rows[:9] + [(7, None, "user", "first"), (7, 0, "a", "tie"), (None, 0, "user", "nobody")]


def expected(rows):
    convs, members, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            convs[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    original = {c: [turn[2:] for turn in sorted(found)] for c, found in convs.items()}
    rebuilt = {}
    for c, own in original.items():
        head = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = original.get(c - (c % 100 if c >= 0 else -(-c % 100)), [])[:head] + own[head:]
    for c in sorted(rebuilt):
        for depth in range(len(rebuilt[c]) + 1):
            members[tuple(rebuilt[c][:depth])].append(c)
            if depth:
                children[tuple(rebuilt[c][: depth - 1])].add(rebuilt[c][depth - 1])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    return sorted((found[0], len(node), members[node[:-1]][0] if node else -99, len(found), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in found if len(rebuilt[c]) == len(node)).encode()).hexdigest())
                  for node, found in members.items())


def tree_rows(tree):
    return sorted(tuple(-99 if value is None else value for value in row) for row in tree.collect())


def test_tree_equals_that_of_written_out_conversations(spark, tmp_path):
    spark.createDataFrame(turns(), SCHEMA).withColumn("depth", F.lit("clash")).write.parquet(str(tmp_path / "conversations.parquet"))
    assert tree_rows(prefix_trie.shared_prefixes(spark, str(tmp_path))) == expected(turns())


def test_fingerprints_that_do_not_tell_turns_apart_are_taken_anew(spark, tmp_path, monkeypatch):
    real = prefix_trie.rebuilt_prefixes

    def blind_at_first(turns, base, head, longest, seed):
        found = real(turns, base, head, longest, seed)
        return found if seed else found.withColumn("print", F.col("print") % 2)

    monkeypatch.setattr(prefix_trie, "rebuilt_prefixes", blind_at_first)
    spark.createDataFrame(turns(), SCHEMA).write.parquet(str(tmp_path / "conversations.parquet"))
    assert tree_rows(prefix_trie.shared_prefixes(spark, str(tmp_path))) == expected(turns())


def test_no_conversations_give_no_tree(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_tree(empty, F.col("conv_id"), F.lit(2), 2).count() == 0


def test_ids_are_hashed_as_a_stream_over_batches():
    import pyarrow as pa

    batches = [pa.record_batch({"depth": [1, 1], "print": [5, 5], "ids": ["1", "20"]}), pa.record_batch({"depth": [1, 2], "print": [5, 5], "ids": ["300", "4"]})]
    got = [tuple(row.values()) for batch in prefix_trie._end_digests(iter(batches)) for row in batch.to_pylist()]
    assert got == [(1, 5, hashlib.sha256(b"1,20,300").hexdigest()), (2, 5, hashlib.sha256(b"4").hexdigest())]
