"""Whole jobs and the stages of the corpus pipeline, on small made-up documents."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.dataset as ds
from pyspark.sql import functions as F

import corpus_pipeline
from feedsmith.llm.corpus_counts import write_chunks
from feedsmith.llm.jobs import token_files, tokenizer_file
from feedsmith.llm.token_alignment import align_tokens
from feedsmith.llm.tokens import WordEncoder
from feedsmith.session import new_folder

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def _folder(spark, rows, labels=()) -> str:
    folder = new_folder(spark, "documents")
    spark.createDataFrame([(i, t, "en", s, None) for i, t, s in rows], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id BIGINT, quality INT").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_token_files_hold_documents_with_and_without_ids(spark):
    rows = [(2, "two words", "a"), (None, "nobody's", "a"), (1, None, "a"), (None, None, "a"), (None, "nobody's", "a"), (7, "", "a")]
    got = sorted(token_files(spark, _folder(spark, rows)).collect(), key=lambda r: r.start)
    encoder = WordEncoder(tokenizer_file()).tokenizer
    ids = [(i, [*encoder.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows]
    expected = Counter((i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == expected
    assert [r.doc_id for r in got] == [None, None, None, 1, 2, 7]
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:k]) for k in range(len(got))]


def test_chunks_of_texts_are_read_a_few_at_a_time(spark):
    """Readers hold a row group at a time, which must not grow with the number of chunks."""
    docs = spark.range(0, 12, 1, 1).select("id", F.lit(0).alias("role"), F.repeat(F.lit("word "), 700_000).alias("text"))
    files = [p.removeprefix("file://") for p in write_chunks(docs).inputFiles()]
    groups = [g.num_rows for f in ds.dataset(files).get_fragments() for g in f.row_groups]
    assert sum(groups) == 12
    assert max(groups) <= 4


def test_chunks_are_packed_tightly(spark):
    """They are most of what the jobs over texts keep on disk."""
    docs = spark.range(0, 3).select("id", F.lit(0).alias("role"), F.lit("some words").alias("text"))
    files = [p.removeprefix("file://") for p in write_chunks(docs).inputFiles()]
    packed = {f.metadata.row_group(0).column(0).compression for f in ds.dataset(files).get_fragments() if f.row_groups}
    assert packed == {"ZSTD"}


def test_aligned_chunks_are_read_a_few_at_a_time(spark):
    docs = spark.range(0, 6, 1, 1).select("id", F.repeat(F.lit("word "), 450_000).alias("text"))
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), "id")
    files = [p.removeprefix("file://") for p in aligned.inputFiles() if "/aligned-" in p]
    groups = [g.num_rows for f in ds.dataset(files).get_fragments() for g in f.row_groups]
    assert sum(groups) == 6
    assert max(groups) <= 4


def test_the_mixing_stage_keeps_the_order_of_the_mix(spark):
    """Source c is a twelfth of the words and is taken three times, spread over the whole mix."""
    rows = [(i, f"w{i} " * 128, "c" if i % 12 == 0 else "ab"[i % 2]) for i in range(2400)]
    folder = _folder(spark, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == docs.columns
    order = [(r.source, r.doc_id) for r in mixed.collect()]
    shares, times = Counter(s for s, _ in order), Counter(order)
    assert max(times.values()) == 3 and abs(shares["c"] - 600) < 60
    for start in range(0, len(order) - 240, 240):
        held = Counter(s for s, _ in order[start : start + 240])
        assert all(abs(held[s] / 240 - n / len(order)) < 0.06 for s, n in shares.items()), start


def test_the_pipeline_drops_junk_and_copies_and_packs_the_rest(spark):
    pick = random.Random(3)
    prose = lambda n: " ".join(f"{pick.choice('abcdefgh')}{pick.randrange(10**5)}" for _ in range(n))
    good = {i: prose(120) for i in range(40)}
    rows = [(i, t, "a") for i, t in good.items()]
    rows += [(100 + i, good[i] + " more", "a") for i in range(10)] + [(200, "too short", "a"), (201, "again " * 50, "a"), (202, None, None)]
    packed = corpus_pipeline.run(spark, _folder(spark, rows)).collect()
    assert {r.doc_id for r in packed} == set(good)
    places = defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        held.sort()
        assert held[0][0] == 0 and sum(n for _, n in held) <= 2048
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:], strict=False))
