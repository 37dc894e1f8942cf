"""The chain from raw documents to token ids, on small made-up corpora."""

import pytest
from corpora import documents, odd_texts
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelsmith.llm.bpe import word_tokenizer_file


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(spark, odd_texts() * 2)
    docs.write.parquet(f"{path}/documents.parquet")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_the_columns_and_only_drops_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty(), name


def test_one_of_each_group_of_copies_stays(spark, folder):
    docs = documents(spark, ["a b c d", "a b c d", None, "", "other words are here"])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, folder)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5]


def test_the_last_stage_gives_the_ids_of_the_tokenizer(spark, folder):
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    docs = documents(spark, ["The cat sat.", None, "été 12"])
    got = {r.doc_id: list(r.token_ids) for r in corpus_pipeline.encode_documents(spark, docs, folder).collect()}
    assert got == {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(["The cat sat.", None, "été 12"], 1)}


def test_the_whole_chain(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == ["doc_id", "source", "lang", "token_ids"]
    ids = [r.doc_id for r in got.collect()]
    assert ids and len(ids) == len(set(ids)) and set(ids) <= set(range(1, 2 * len(odd_texts()) + 1))


def test_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
