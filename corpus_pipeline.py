"""Turn raw documents into token ids for training, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last
return the columns of ``docs``. ``run`` writes each stage's result to the shared
checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.common import read, saved
from lamina.llm.decontaminate import find_contamination
from lamina.llm.language_id import UNKNOWN, fit_language_network, identify_language
from lamina.llm.line_dedup import dedup_lines
from lamina.llm.near_duplicates import link_components
from lamina.llm.piece_encoding import default_model, encode_texts


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language: no text, or no letter in it.

    Documents without a language get the one that their text is found to be in.
    """
    found = identify_language(docs, fit_language_network(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave passages of 50 words or more in one place; drop documents that held nothing else."""
    found = dedup_lines(docs).where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    changed = F.col("removed_lines") > 0
    return found.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(
        F.col("n_chars"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    extra = link_components(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    return find_contamination(docs, read(spark, sf_dir, "benchmark")).where("not contaminated").select(docs.columns)


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with its source and language."""
    return encode_texts(docs, default_model()).select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_ids"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", remove_repeated_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
