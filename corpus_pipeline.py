"""From raw documents to the token ids of a training corpus.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the input tables.  ``run`` writes each result to the shared folder before the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.bpe import encode, word_tokenizer_file
from reelsmith.llm.line_dedup import remove_repeated_lines
from reelsmith.llm.mixture import mix
from reelsmith.llm.quality_rules import apply_quality_rules, train_line_model
from reelsmith.llm.simhash import near_duplicates
from reelsmith.session import checkpoint_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = train_line_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return apply_quality_rules(docs, model).where("quality_rules.kept").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; ``n_chars`` follows the text that is left."""
    cut = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.size("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; those without an id stay."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def sample_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target weights."""
    return mix(docs).where("mixture.sampled").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode(docs, word_tokenizer_file()).select("doc_id", "source", "lang", "token_ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_copies),
    ("mixing sources", sample_to_target_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder`` and return the last result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
