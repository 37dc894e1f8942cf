"""Operators that describe, encode, archive or sample texts."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from corpora import documents, odd_texts
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelsmith.llm import bpe, language_model, license_scan, line_crf, mixture, quality_rules, warc

WORD = r"[^\x20\x09-\x0D]+"


def test_tokens_are_those_of_the_tokenizers_library(spark):
    texts = [*odd_texts(), "aaaaaaaaaaaa", "<|endoftext|>x<|startoftext|>", "ΑΣ Σ", "don't 'S 2024"]
    library = Tokenizer.from_file(bpe.word_tokenizer_file())
    coded = bpe.encode(documents(spark, texts, token_ids="x"), bpe.word_tokenizer_file())
    for row in bpe.decode(coded, bpe.word_tokenizer_file()).collect():
        ids = library.encode(texts[row.doc_id - 1] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)


def test_words_with_any_character_have_the_tokens_of_the_tokenizers_library():
    with open(bpe.word_tokenizer_file(), encoding="utf-8") as file:
        specification = file.read()
    encoder, library = bpe.BytePairEncoder(specification), Tokenizer.from_str(specification)
    library.no_truncation()
    library.no_padding()
    # All characters but surrogates; of private use and of the large ideograph and syllable blocks, every 97th.
    large = [(0x3400, 0xA000), (0xAC00, 0xD7A4), (0xE000, 0xF900), (0x17000, 0x18D00), (0x20000, 0x110000)]
    codes = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c % 97 == 0 or not any(a <= c < b for a, b in large))]
    texts = [f"a{chr(c)}b {chr(c)}" for c in codes]
    expected = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    assert [hex(c) for c, text, ids in zip(codes, texts, expected) if encoder.encode(text) != ids] == []


def test_long_runs_are_not_remembered():
    with open(bpe.word_tokenizer_file(), encoding="utf-8") as file:
        encoder = bpe.BytePairEncoder(file.read())
    assert encoder.encode("映" * 2000)
    assert encoder.encode_run.cache_info().currsize == encoder.encode_word.cache_info().currsize == 0


def test_quality_counts(spark):
    model = line_crf.LineModel(np.zeros(9), np.zeros((2, 2)))
    texts = [*odd_texts(), "a b\na b\n\n \na b c", "| x | y #"]
    for row in quality_rules.apply_quality_rules(documents(spark, texts, words=1), model).collect():
        text = row.text or ""
        words = re.findall(WORD, text)
        lines = Counter(line for line in text.split("\n") if re.search(WORD, line))
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for k in range(3)}
        got = row.quality_rules
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines.total() - len(lines), len(repeated))
        assert got.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and got.kept == (not got.base_failed)


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(0)
    for _ in range(30):
        model, features = line_crf.LineModel(rng.normal(size=3), rng.normal(size=(2, 2))), rng.normal(size=(6, 3))

        def score(labels):
            steps = sum(model.steps[a, b] for a, b in zip(labels, labels[1:]))
            return steps + sum(odds for odds, label in zip(features @ model.weights, labels) if label)

        best = max(([n >> i & 1 for i in range(6)] for n in range(64)), key=score)
        assert model.label(features).tolist() == [bool(x) for x in best]


def test_the_line_labeller_learns_from_labelled_documents(spark):
    good = [" ".join(f"plain{i}x{j} word" for j in range(40)) + f"\nmore text {i}" for i in range(40)]
    bad = [" ".join(f"junk{i}x{j}### |" for j in range(40)) + f"\n$$$ {i}" for i in range(40)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i <= 40)) for i in range(1, 81) if i % 4], "doc_id long, quality int")
    model = quality_rules.train_line_model(docs, labels)
    held_out = quality_rules.apply_quality_rules(docs, model).where("doc_id % 4 = 0").collect()
    assert all(row.quality_rules.kept == (row.doc_id <= 40) for row in held_out)


def test_license_templates():
    automaton = license_scan.Automaton("under the [terms of the] mit license {2} end")
    for text, end in {"under the mit license end": 5, "under the terms of the mit license by me end x": 10,
                      "under the terms mit license end": None, "under the mit license by me too end": None}.items():
        words = text.split()
        assert automaton.match(words.__getitem__, 0, len(words)) == end


def test_license_phrases(spark):
    texts = [*odd_texts(), "Under the MIT\nLicense; apache license, version 2.0 under the mit license", "under the", "mit license"]
    got = {r.doc_id: r.licenses for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    at = len(texts) - 2
    assert (got[at].n_base, got[at].first_word, got[at].last_word, got[at].base_labels) == (3, 0, 9, "apache-2,mit")
    assert got[at + 1].n_base == got[at + 2].n_base == 0  # a phrase does not run over two texts
    assert got[1].n_words == 0 and got[1].first_word is None and got[1].labels == ""


def test_archives_give_back_all_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 300)
    long = "<p>é</p>" * 30
    rows = [(5, "u5", long), (2, "u\r\n2", long), (7, None, long), (1, "u1", "short"), (3, "u3", "short"), (4, "u4", None), (None, "u", "\r\n\r\nx")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    index = warc.write_archive(pages, f"file://{tmp_path}/archive")
    got = {r.page_id: r for r in warc.read_records(index, f"file://{tmp_path}/archive").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        5: ("revisit", 2), 2: ("response", None), 7: ("revisit", 2), **dict.fromkeys([1, 3, 4, None], ("response", None))}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[page_id].payload == (None if page_id in (5, 7) else payload)


def test_size_and_digest_are_those_of_the_payload_read():
    digest = hashlib.sha256(b"a whole page").hexdigest()
    record = warc.pack_record(1, "u", b"a whole page", digest, None, "2024-01-01T00:00:00Z")
    # Both damaged records are made up for the test.
    for damaged, payload in ((record.replace(b"whole", b"wh0le"), b"a wh0le page"), (record[:-8], b"a whole ")):
        got = warc.unpack_record(damaged)
        assert (got["payload_bytes"], got["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    revisit = warc.unpack_record(warc.pack_record(2, "u", b"a whole page", digest, 1, "2024-01-01T00:00:00Z"))
    assert (revisit["payload_bytes"], revisit["payload_digest"], revisit["payload"]) == (12, digest, None)


def test_the_language_model_beats_word_frequencies(spark):
    # Each word leads to one of two others, which word frequencies cannot tell.
    rng, words, texts = np.random.default_rng(1), [f"w{i}" for i in range(20)], []
    for _ in range(200):
        at, text = 0, []
        for _ in range(50):
            at = int(at * 2 + rng.integers(2)) % 20
            text.append(words[at])
        texts.append(" ".join(text))
    texts += [None, "", "neverseen W3"]
    held_out = F.col("doc_id") % 5 == 0
    got = {r.doc_id: r for r in language_model.score_texts(documents(spark, texts, n=1), held_out).collect()}
    known = Counter(w for i, text in enumerate(texts, 1) if i % 5 for w in [*(text or "").lower().split(), None])
    for i, text in enumerate(texts, 1):
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(known[w] > 0 for w in tokens), known.total())
        assert got[i].base_score == pytest.approx(base)
    assert sum(got[i].score for i in range(5, 201, 5)) > 0.6 * sum(got[i].base_score for i in range(5, 201, 5))


def test_raking_meets_all_targets():
    tokens = np.random.default_rng(0).random((4, 3, 2)) * 100
    targets = [np.array([1, 2, 3, 4.0]), np.array([1, 1, 2.0]), np.array([3, 1.0])]
    weights = mixture.rake(tokens, targets)
    for axis, target in enumerate(targets):
        assert weights.sum(axis=tuple({0, 1, 2} - {axis})) == pytest.approx(target / target.sum(), rel=1e-4)
    assert (tokens * mixture.inclusion(tokens, weights, 0.3)).sum() == pytest.approx(0.3 * tokens.sum(), rel=1e-6)


@pytest.mark.parametrize("cells", [mixture.ARRAY_CELLS, 0])
def test_rare_sources_have_target_weights_of_their_own(spark, monkeypatch, cells):
    monkeypatch.setattr(mixture, "ARRAY_CELLS", cells)
    sizes = {None: 9, "large": 40_000, **{f"rare{i}": 4 + i % 9 for i in range(1500)}}
    docs = spark.createDataFrame([(source, "en", n) for source, n in sizes.items()], "source string, lang string, n_tokens long")
    got = mixture.sampling_probabilities(docs, {"source": 0.5, "lang": 0.7}, 0.01).collect()
    weights = {row.source: row.probability * row.n_tokens for row in got}
    scale = 0.01 * sum(sizes.values()) / sum(n**0.5 for n in sizes.values())
    assert weights == pytest.approx({source: scale * n**0.5 for source, n in sizes.items()}, rel=1e-4)


def test_tables_are_scaled_like_arrays(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(f"s{a}", None if b == 1 else f"l{b}", int(rng.integers(0, 900))) for a in range(9) for b in range(4)]
    docs = spark.createDataFrame(rows, "source string, lang string, n_tokens long")
    found = []
    for cells in (mixture.ARRAY_CELLS, 0):
        monkeypatch.setattr(mixture, "ARRAY_CELLS", cells)
        rows = mixture.sampling_probabilities(docs, {"source": 0.1, "lang": 0.3}, 0.8).collect()
        found.append({(row.source, row.lang): row.probability or 0 for row in rows})
    assert found[0] == pytest.approx(found[1], rel=1e-4) and 1 in found[0].values()


def test_mixing_keeps_columns_and_repeats_its_choice(spark):
    docs = documents(spark, cell_0="x", probability=2)
    first, again = (mixture.mix(docs).orderBy("doc_id").collect() for _ in range(2))
    assert first == again and [r.cell_0 for r in first] == ["x"] * len(first)
    assert {r.mixture.sampled for r in first} == {True, False}


@pytest.mark.parametrize("operator", [
    mixture.mix, license_scan.scan_licenses, lambda docs: bpe.encode(docs, bpe.word_tokenizer_file()),
    lambda docs: language_model.score_texts(docs, F.lit(False))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [])).count() == 0
