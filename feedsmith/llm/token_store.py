"""Documents as token ids in binary files, with keyed access.

A store is a folder of shards and an index:

* ``<name>.ids``: the ids of the shard's documents, one after another, as
  little-endian unsigned numbers and nothing else, of 16 bits if the vocabulary
  allows and else of 32;
* ``<name>.docs``: one ``DOC`` record per document: key, whether it has one,
  and where its ids begin and how many there are;
* ``<name>.index``: for the keys that hash to one bucket, a minimal perfect
  hash and one ``PLACE`` record per key: fingerprint, shard, row, copies.

Shards hold documents in ascending key order, and so do shards among
themselves. To find a key: hash it to its bucket, ask the perfect hash for its
record, compare the fingerprint, read the document's row and its ids. None of
these steps depends on the size of the store. Tasks write files under fresh
names and report them; only files in the written list belong to the store, so
a task that ran twice leaves no copies in it.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.common import bound_batches, stage
from feedsmith.llm.perfect_hash import PerfectHash, mix64
from feedsmith.llm.tokens import encode_documents, vocabulary_size
from feedsmith.session import new_folder

DOC = np.dtype([("key", "<i8"), ("keyed", "u1"), ("offset", "<u8"), ("n", "<u8")])
PLACE = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("row", "<u8"), ("copies", "<u8")])
KEYS_PER_BUCKET = 1 << 18
# Documents without a key are read back this many at a time.
SPAN = 4096


@dataclass
class TokenStore:
    folder: str
    shards: DataFrame  # shard, name, docs, unkeyed (documents without a key), tokens, start (ids in all shards before)
    index: DataFrame  # bucket, name
    buckets: int
    width: int  # bytes of an id


def _write(path: str, data: bytes) -> None:
    system, path = fs.FileSystem.from_uri(path)
    with system.open_output_stream(path) as out:
        out.write(data)


def _read(path: str) -> bytes:
    system, path = fs.FileSystem.from_uri(path)
    with system.open_input_file(path) as f:
        return f.read()


def write_store(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", shard_bytes: int = 32_000_000) -> TokenStore:
    """Encode ``docs`` and write them as a store in the shared work folder.

    ``tokenizer`` is a tokenizer file that every executor can read. A null
    text is empty; every document ends with ``end_id``. Rows without a key are
    stored first; ``fetch_unkeyed`` gives them back. Rows that share a key lie together
    and are found together. An empty table gives a store without shards.
    """
    spark = docs.sparkSession
    bound_batches(docs.sparkSession)
    folder = new_folder(spark, "token_store")
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    width = 2 if max(vocabulary_size(tokenizer), end_id + 1) <= 1 << 16 else 4
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    n_bytes, n_docs = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.lit(1))).first()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, records, at = uuid.uuid4().hex, [], 0
        system, path = fs.FileSystem.from_uri(f"{folder}/{name}.ids")
        with system.open_output_stream(path) as out:
            for rows, ids in encode_documents(batches, "text", tokenizer, end_id):
                n = np.fromiter(map(len, ids), np.int64, len(ids))
                part = np.zeros(len(ids), DOC)
                keys = rows.column("key")
                part["key"], part["keyed"] = keys.fill_null(0).to_numpy(), keys.is_valid().to_numpy(zero_copy_only=False)
                part["offset"], part["n"] = at + np.cumsum(n) - n, n
                records.append(part)
                at += int(n.sum())
                out.write(np.concatenate(ids).astype(f"<u{width}").tobytes())
        if records:
            _write(f"{folder}/{name}.docs", np.concatenate(records).tobytes())
            shard = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"shard": [shard], "name": [name], "docs": [sum(map(len, records))], "unkeyed": [sum(int((r["keyed"] == 0).sum()) for r in records)], "tokens": [at]})

    n_shards = max(1, -(-(n_bytes + DOC.itemsize * n_docs) // shard_bytes))
    # Rows of one key stay together; those without one spread over shards.
    spread = F.when(F.col("key").isNull(), F.xxhash64("text"))
    in_order = docs.repartitionByRange(n_shards, "key", spread).sortWithinPartitions("key")
    written = stage(in_order.mapInArrow(write, "shard long, name string, docs long, unkeyed long, tokens long"), "token_shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    buckets = max(1, -(-n_docs // KEYS_PER_BUCKET))

    def read_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, name in zip(batch.column("shard").to_pylist(), batch.column("name").to_pylist(), strict=True):
                records = np.frombuffer(_read(f"{folder}/{name}.docs"), DOC)
                row = np.flatnonzero(records["keyed"])
                yield pa.RecordBatch.from_pydict({"key": records["key"][row], "shard": np.full(len(row), shard), "row": row})

    def build(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy().astype(np.uint64)
        hashed = PerfectHash.build(keys)
        places = np.zeros(len(keys), PLACE)
        at = hashed.find(keys)
        places["fingerprint"][at] = mix64(keys, -2) >> np.uint64(32)
        for column in ("shard", "row", "copies"):
            places[column][at] = table.column(column).to_numpy()
        name, out = uuid.uuid4().hex, io.BytesIO()
        np.savez(out, sizes=hashed.sizes, words=hashed.words, places=places)
        _write(f"{folder}/{name}.index", out.getvalue())
        return pa.table({"bucket": table.column("bucket")[:1], "name": [name]})

    keys = written.repartition(max(1, written.rdd.getNumPartitions())).mapInArrow(read_keys, "key long, shard long, row long")
    first = (
        keys.groupBy("key")
        .agg(F.min(F.struct("shard", "row")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("key", "first.*", "copies", _bucket(buckets).alias("bucket"))
    )
    index = stage(first.groupBy("bucket").applyInArrow(build, "bucket long, name string"), "token_index")
    return TokenStore(folder, shards, index, buckets, width)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("long")


def fetch(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Look up ``keys`` (one column): ``key, start, n_tokens, ids``.

    ``ids`` are the document's ids as 32-bit numbers, ``start`` counts the ids of all
    documents before it. Keys that the store does not hold and null keys give
    no row; asking twice for a key gives its documents once.
    """
    folder = store.folder
    wanted = keys.toDF("key").filter("key is not null").distinct().withColumn("bucket", _bucket(store.buckets))

    def locate(table: pa.Table) -> pa.Table:
        saved = np.load(io.BytesIO(_read(f"{folder}/{table.column('name')[0].as_py()}.index")))
        asked = table.column("key").to_numpy()
        at = PerfectHash(saved["sizes"], saved["words"]).find(asked.astype(np.uint64))
        places = saved["places"][at]
        known = (at >= 0) & (places["fingerprint"] == mix64(asked.astype(np.uint64), -2) >> np.uint64(32))
        found = places[known]
        return pa.table({"key": asked[known]} | {c: found[c].astype(np.int64) for c in ("shard", "row", "copies")})

    places = (
        wanted.join(store.index, "bucket")
        .groupBy("bucket")
        .applyInArrow(locate, "key long, shard long, row long, copies long")
        .join(store.shards.select("shard", "name", "start"), "shard")
    )
    return _read_places(store, places)


def fetch_unkeyed(store: TokenStore) -> DataFrame:
    """The documents stored without a key, in the columns of ``fetch``; ``key`` is null."""
    row = F.explode(F.sequence(F.lit(0).cast("long"), F.col("unkeyed") - 1, F.lit(SPAN).cast("long")))
    spans = store.shards.filter("unkeyed > 0").withColumn("row", row).withColumn("key", F.lit(None).cast("long"))
    return _read_places(store, spans.withColumn("copies", F.least(F.lit(SPAN), F.col("unkeyed") - F.col("row"))))


def _read_places(store: TokenStore, places: DataFrame) -> DataFrame:
    """Read ``copies`` documents from each ``row`` of a shard on, leaving out those of another key."""
    folder, width = store.folder, store.width

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, ids, records = None, None, None
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for place in batch.to_pylist():
                if place["name"] != name:
                    name = place["name"]
                    system, path = fs.FileSystem.from_uri(f"{folder}/{name}.ids")
                    ids = system.open_input_file(path)
                    records = np.frombuffer(_read(f"{folder}/{name}.docs"), DOC)
                for r in records[place["row"] : place["row"] + place["copies"]]:
                    if place["key"] is not None and r["key"] != place["key"]:  # a key that only shares the fingerprint
                        continue
                    ids.seek(int(r["offset"]) * width)
                    own = np.frombuffer(ids.read(int(r["n"]) * width), f"<u{width}").astype("<u4")
                    rows.append((place["key"], place["start"] + int(r["offset"]), int(r["n"]), own.tobytes()))
                    held += int(r["n"]) * 4
                    if held > 16_000_000:
                        yield _batch(rows)
                        rows, held = [], 0
            if rows:
                yield _batch(rows)

    tasks = max(1, places.sparkSession.sparkContext.defaultParallelism * 2, store.buckets * 4)
    in_order = places.select("key", "shard", "row", "copies", "name", "start").repartitionByRange(tasks, "shard", "row").sortWithinPartitions("shard", "row")
    return in_order.mapInArrow(read, "key long, start long, n_tokens long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows, strict=True), kinds, strict=True)], [n for n, _ in kinds])
