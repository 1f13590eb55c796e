"""Turns raw documents into packed training sequences.

The stages run in order, each on all that the one before it kept: rejected
languages go, shared lines go, one document of each group of near
duplicates stays, documents with benchmark passages go, and the rest is
packed. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import written
from halfstar.llm.decontaminate import find_benchmark_passages
from halfstar.llm.language import fit_languages, identify_languages
from halfstar.llm.lines import drop_shared_lines
from halfstar.llm.packing import pack_documents
from halfstar.llm.simhash import first_of_each_group


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose text has no letter or resembles no language of the labelled ones."""
    found = identify_languages(docs, fit_languages(docs))
    return found.filter("not rejected").select("row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the lines that at least ten documents share; n_chars follows the text, and emptied documents go."""
    found = drop_shared_lines(docs)
    kept = found.filter((F.col("dropped_lines") == 0) | (F.trim("kept_text") != ""))
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    cut = F.col("dropped_lines") > 0
    columns = [F.when(cut, new[c]).otherwise(F.col(f"row.{c}")).alias(c) if c in new else F.col(f"row.{c}") for c in docs.columns]
    return kept.select(*columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked by at most three bits."""
    return first_of_each_group(docs, shingle_words=3, distance=3)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that share ten words in a row with a benchmark item."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.filter("hit_words = 0").select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens; one row per piece, with its token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_languages),
    ("line de-duplication", without_shared_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each stage's result is written and read back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
