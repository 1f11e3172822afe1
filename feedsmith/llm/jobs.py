"""The training-data operators over whole tables: each job takes the session
and the folder that holds ``<table>.parquet`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.decontamination import find_benchmark
from feedsmith.llm.language_model import ESTIMATES, HELD_OUT, WEIGHTS, score_texts
from feedsmith.llm.mixing import mix_sources
from feedsmith.llm.packing import pack_documents
from feedsmith.llm.quality import judge_quality
from feedsmith.llm.sharding import assign_shards, even_tree
from feedsmith.llm.shingle_join import join_similar
from feedsmith.llm.token_alignment import align_tokens
from feedsmith.llm.token_store import fetch, fetch_unkeyed, write_store
from feedsmith.llm.vectors import near_vectors
from feedsmith.llm.warc import read_archives, write_archives
from feedsmith.session import new_folder
from feedsmith.sources.files import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The tokenizer that the jobs encode with, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written as token ids and looked up again by its id, if it has one."""
    docs = read_table(spark, data_dir, "documents")
    store = write_store(docs, tokenizer_file(), end_id=2)
    found = fetch(store, docs.select("doc_id")).unionByName(fetch_unkeyed(store))
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, sources weighing 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among eight, its slot there, and its shard among nine."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(docs, "doc_id", even_tree(8), even_tree(9))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page written to archives, repeated bodies as revisits, and read back."""
    folder = new_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    # A page without an id has a name instead of a number.
    number = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its near duplicates of equal label counted and grouped."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a language model of four fifths of them; one of these fifths sets its weights."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    role = F.when(fold == 1, HELD_OUT).when(fold == 2, WEIGHTS).otherwise(ESTIMATES)
    return score_texts(read_table(spark, data_dir, "documents"), "doc_id", "text", role)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return join_similar(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer's tokens line up in every document."""
    return align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten words of a benchmark item, and the items concerned."""
    found = find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
