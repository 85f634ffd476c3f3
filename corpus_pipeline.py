"""From raw documents to a tokenised training corpus, one Spark job per stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns they were given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas.llm.byte_bpe import RANKS_FILE, encode_texts, read_ranks
from equitas.llm.jaccard import similar_groups
from equitas.llm.language import UNKNOWN, fit_language_model, held_out, identify_language
from equitas.llm.mixture import mix_documents
from equitas.llm.repeated_passages import remove_repeated_passages
from equitas.sources.sinks import checkpoint_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without any letter."""
    model = fit_language_model(docs.where(~held_out()).select("doc_id", "text", "lang"))
    if model is None:  # no labels to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_language(docs, model).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies (five words, 80 %)."""
    kept = similar_groups(docs.select("doc_id", "text")).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which no word is left goes.

    A cut may split a character of several bytes; what is left of it goes as well.
    """
    found = remove_repeated_passages(docs)
    cut = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_spans") > 0, cut).otherwise(F.col("text"))
    changed = found.withColumns({"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes)["n_chars"])})
    return changed.where(F.col("text").rlike(r"\S")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the target weights of domains, languages and sources ask."""
    row = F.struct(*docs.columns).alias("row")
    taken = mix_documents(docs.select("doc_id", "text", "lang", "source", row))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    decoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks, decoded="decoded")
    exact = F.coalesce(F.col("decoded") == F.col("text").cast("binary"), F.lit(False))
    return decoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate groups", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mixture", mixed_sources),
    ("tokenisation", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result stays under the shared checkpoint folder."""
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
