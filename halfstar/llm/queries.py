"""The operators applied to whole tables, one function per question.

Each takes ``(spark, data_dir)`` and reads ``documents``, ``benchmark`` or
``embeddings`` there. The operators return texts, spans and files; these
functions reduce them to counts, checksums and digests that can be compared
between runs and systems.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.decontaminate import find_benchmark_passages
from halfstar.llm.encoding import encode_texts
from halfstar.llm.language import fit_languages, identify_languages
from halfstar.llm.lines import drop_shared_lines
from halfstar.llm.neighbours import nearest_neighbours
from halfstar.llm.packing import pack_documents
from halfstar.llm.search import search_documents
from halfstar.llm.sentences import drop_repeated_passages
from halfstar.llm.sharding import assign_shards
from halfstar.llm.simhash import near_duplicates
from halfstar.llm.substrings import drop_repeated_strings

SHARDS = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def _digest(text: str) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_documents(spark, data_dir), tokenizer)
    return pieces.select(
        F.col("document").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.col("document_tokens").alias("doc_tokens"), "sequence_id", "offset",
    )


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide all documents into 16 shards of nearly equal bytes; one row per document."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sharded = assign_shards(
        _documents(spark, data_dir), SHARDS, F.octet_length(text) + 1, carried={"text_crc32": F.crc32(text)}
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of ten words that a benchmark item has too, and of which items."""
    found = find_benchmark_passages(_documents(spark, data_dir), _table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "row.doc_id", F.col("words").alias("n_words"), F.col("hit_words").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.encode(items, "UTF-8"), 256).alias("items_sha256"),
        (F.col("hit_words") > 0).alias("contaminated"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the lines that at least ten documents share; per document, the counts and a digest of what stays."""
    kept = drop_shared_lines(_documents(spark, data_dir))
    return kept.select(
        "row.doc_id", F.col("lines").alias("n_lines"), F.col("dropped_lines").alias("n_dropped"),
        _digest("kept_text").alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and name the group that fingerprints of at most three differing bits link."""
    found = near_duplicates(_documents(spark, data_dir), shingle_words=3, distance=3)
    return found.select(
        F.col("document").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with centroids learned from four fifths of the labelled ones.

    A document is held out of the learning when the CRC-32 of its id is a
    multiple of five, so accuracy can be measured on the held-out rows.
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_languages(documents.filter(~held_out))
    found = identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("row.doc_id", "row.held_out", F.col("language").alias("lang_pred"), "score", "rejected")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings, by cosine, of every embedding whose id is a multiple of 50."""
    found = nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, count=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the sentences of passages seen in an earlier place; per document, the counts and a digest of what stays."""
    kept = drop_repeated_passages(_documents(spark, data_dir))
    size = F.octet_length(F.encode(F.coalesce("row.text", F.lit("")), "UTF-8")).cast("long")
    return kept.select(
        "row.doc_id", size.alias("n_bytes"), F.col("removed_bytes").alias("n_removed"),
        F.col("removed_spans").alias("n_spans"), _digest("kept_text").alias("kept_sha256"),
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte under a string of 200 bytes found more than once; per document, the counts and a digest."""
    kept = drop_repeated_strings(_documents(spark, data_dir), length=200)
    return kept.select(
        "row.doc_id", F.col("bytes").alias("n_bytes"), F.col("removed_bytes").alias("n_removed"),
        F.col("removed_spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; per document, the number of tokens and digests of its ids and decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(_documents(spark, data_dir), tokenizer, decode=True)
    return encoded.select(
        "row.doc_id", F.col("tokens").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        _digest("decoded").alias("decoded_sha256"),
    )


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that score highest for the terms of each benchmark item."""
    found = search_documents(_documents(spark, data_dir), _table(spark, data_dir, "benchmark"), count=50)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("document").alias("doc_id"), "score")
