"""Deduplication operators against brute-force versions on small odd corpora."""

import hashlib
import random
import re
from itertools import combinations

import pytest
import xxhash
from corpora import documents, odd_texts

from reelsmith.llm import exact_dedup, line_dedup, simhash, substring_dedup
from reelsmith.session import checkpoint_root
from reelsmith.sources.snapshots import subfolders

WORD = r"[^\x20\x09-\x0D]+"


def words(text):
    return re.findall(WORD, text or "")


def test_repeated_passages_are_cut(spark):
    seen, expected = set(), {}
    for doc_id, text in enumerate(odd_texts(), 1):
        found = words(text)
        keep = [True] * len(found)
        for i in range(len(found) - 19):
            window = tuple(found[i : i + 20])
            if window in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(window)
        expected[doc_id] = (len(found), keep.count(False), " ".join(w for w, k in zip(found, keep) if k))
    got = substring_dedup.remove_repeated_passages(documents(spark, bucket=1, n_words="x")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected
    for row in got:
        assert sum(span.end - span.start for span in row.removed) == row.n_removed


def test_a_row_repeated_as_a_whole_is_no_earlier_copy(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a"), (2, text)], "doc_id long, text string")
    got = substring_dedup.remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 30)]


def test_digest_index_keeps_earlier_documents(spark, tmp_path):
    index = exact_dedup.DigestIndex(spark, "digests_for_test", str(tmp_path / "index"), buckets=4)
    first = {r.doc_id: r for r in index.add(documents(spark, ["a  b", "a\nb", None, "", "c"], digest="x")).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in first.items()} == {
        1: (1, 2, True), 2: (1, 2, False), 3: (3, 2, True), 4: (3, 2, False), 5: (5, 1, True)}
    assert first[1].text_sha256 == hashlib.sha256(b"a b").hexdigest()
    later = spark.createDataFrame([(0, "c"), (9, "d"), (9, "d"), (None, "e")], "doc_id long, text string")
    for _ in range(2):  # adding the same documents again changes nothing
        got = {(r.doc_id, r.keep_id, r.kept) for r in index.add(later).collect()}
        assert got == {(0, 5, False), (9, 9, True), (None, None, True)}
    assert index.entries().count() == 5


def simhash_of(text):
    found = re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(words(text))).split(" ")
    if found == [""]:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 3]), 42) for i in range(max(1, len(found) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_reachable_over_close_fingerprints(spark):
    texts = odd_texts()
    base = [f"word{i}" for i in range(400)]
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 10)]
    prints = {i: simhash_of(text) for i, text in enumerate(texts, 1)}
    group = {i: i for i in prints}
    close = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    for _ in prints:
        for a, b in close:
            group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicates(documents(spark, texts, fingerprint=1, component="x")).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == group
    assert len(set(group.values())) < len(set(prints.values()))


def test_any_three_bits_leave_a_mask_untouched():
    masks = [mask % (1 << 64) for mask in simhash.block_masks(3)]
    assert all(any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks) for a, b, c in combinations(range(64), 3))


def test_later_runs_of_lines_are_deleted(spark):
    passage = "\n".join(" ".join(f"p{line}w{i}" for i in range(12)) for line in range(6))
    short = "\n".join(passage.split("\n")[:2])
    long_line = " ".join(f"q{i}" for i in range(60))
    texts = [f"intro\n{passage}\nend", f"{short}\nnew", f"a b\n\n{passage}\nc", f"{long_line}\nx", None, "", f"y\n{long_line}", f"{passage}\n{passage}"]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents(spark, texts, line=1, runs="x")).collect()}
    assert {i: r.text for i, r in got.items()} == {
        1: texts[0], 2: texts[1], 3: "a b\n\nc", 4: texts[3], 5: None, 6: "", 7: "y", 8: ""}
    assert got[3].removed_lines == [2, 3, 4, 5, 6, 7] and got[3].runs == "x"


def test_all_lines_of_repeated_runs_are_deleted_whatever_surrounds_their_first_places(spark):
    rng = random.Random(5)
    lines = [" ".join(f"l{i}w{j}" for j in range(n)) for i, n in enumerate([30, 22, 8, 60, 3, 17, 45, 1])]
    texts = [lines[0], f"{lines[1]}\n{lines[0]}\nb", f"{lines[1]}\n{lines[0]}\nc"]
    texts += ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts, 1):
        found, removed = text.split("\n"), set()
        for start in range(len(found)):
            for end in range(start + 1, len(found) + 1):
                run = tuple(found[start:end])
                if sum(len(words(line)) for line in run) >= 50:
                    removed |= set(range(start, end)) if run in seen else set()
                    seen.add(run)
        expected[doc_id] = sorted(removed)
    got = {r.doc_id: r.removed_lines for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert got == expected and got[3] == [0, 1]


@pytest.mark.parametrize("operator", [
    substring_dedup.remove_repeated_passages, simhash.near_duplicates, line_dedup.remove_repeated_lines])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_the_index_lies_in_the_shared_folder(spark, tmp_path):
    documents(spark, ["a  b", "c", "a b"]).write.parquet(str(tmp_path / "documents.parquet"))
    before = {t.name for t in spark.catalog.listTables()}
    got = sorted(tuple(r)[:4] for r in exact_dedup.unique_documents(spark, str(tmp_path)).collect())
    assert got == [(1, 1, 2, True), (2, 2, 1, True), (3, 1, 2, False)]
    assert {t.name for t in spark.catalog.listTables()} == before
    (name,) = {n for n in subfolders(spark, checkpoint_root(spark)) if n.startswith("text_digests_")}
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    assert name not in subfolders(spark, warehouse)
