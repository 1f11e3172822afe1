"""Counting keys over a whole corpus and telling each part of it the counts.

Texts are worked on in chunks of a few megabytes. A chunk asks once for each
distinct key it holds (a hash of a word or word sequence) and adds its own
count. Keys travel sorted and compressed, a few bytes each, and the answer
holds counts alone, in the order asked. Per key this moves a small part of what
a join of word rows would, and a frequent key is one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import bound_batches, stage
from feedsmith.llm.perfect_hash import mix64
from feedsmith.llm.tokens import text_slices

CHUNK_BYTES = 3_000_000
CHUNKS = "chunk long, role int, ids array<long>, texts array<string>"
# Text bytes whose distinct keys one task counts at a time.
BYTES_PER_PART = 8_000_000


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased (A-Z) words, one text after another, and the number of words of each text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat, offsets = words.flatten(), words.offsets.to_numpy().astype(np.int64)
    real = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    ends = np.concatenate([[0], np.cumsum(real)])
    coded = flat.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(coded.dictionary))
    return (hashes[coded.indices.to_numpy()] if len(hashes) else hashes)[real], np.diff(ends[offsets - offsets[0]])


def follow(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a word sequence that goes on with ``word``."""
    return mix64(before, 1) ^ word


def write_chunks(docs: DataFrame) -> DataFrame:
    """Write ``id, role, text`` as chunks, each of documents of one role."""
    bound_batches(docs.sparkSession)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        sizes: dict[int, int] = {}
        number = TaskContext.get().partitionId() << 32

        def flush(role: int) -> pa.RecordBatch:
            nonlocal number
            ids, texts = (pa.concat_arrays(c) for c in zip(*held.pop(role), strict=True))
            row = [pa.array([number]), pa.array([role], pa.int32()), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (ids, texts))]
            number, sizes[role] = number + 1, 0
            return pa.RecordBatch.from_arrays(row, ["chunk", "role", "ids", "texts"])

        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                roles = rows.column("role").to_numpy()
                for role in np.unique(roles).tolist():
                    own = pa.array(np.flatnonzero(roles == role))
                    some = texts.take(own)
                    held.setdefault(role, []).append((rows.column("id").take(own), some))
                    sizes[role] = sizes.get(role, 0) + some.nbytes
                    if sizes[role] >= CHUNK_BYTES:
                        yield flush(role)
        for role in list(held):
            yield flush(role)

    rows = docs.select(F.col("id").cast("long").alias("id"), F.col("role").cast("int").alias("role"), "text")
    return stage(rows.mapInArrow(chunks, CHUNKS), "chunks", long_rows=True)


def _pack(values: np.ndarray) -> bytes:
    """Small numbers, or sorted ones as steps, shrink to their lower bytes."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


Asked = dict[str, tuple[np.ndarray, list[np.ndarray]]]


def count_keys(chunks: DataFrame, ask: Callable[[int, pa.Array], Asked]) -> DataFrame:
    """Sum counts per key over all chunks: ``chunk, kind, part, counts, distinct, totals``.

    ``ask(role, texts)`` gives, per kind of key, the chunk's sorted distinct
    keys and arrays of counts. ``distinct`` is the number of keys whose first
    count is not zero and ``totals`` the sums of the counts, each told in one
    row per part only, so that they add up.
    """
    n_bytes = chunks.select(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda a, x: a + F.octet_length(x)))).first()[0] or 0
    parts = max(32, -(-n_bytes // BYTES_PER_PART))

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.array([-(-(p << 64) // parts) for p in range(1, parts)], np.uint64)
        for batch in batches:
            for i in range(len(batch)):
                for kind, (keys, counts) in ask(batch.column("role")[i].as_py(), batch.column("texts")[i].values).items():
                    cuts = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
                    spans = [(p, slice(a, b)) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
                    yield pa.RecordBatch.from_pydict({
                        "chunk": pa.array([batch.column("chunk")[i].as_py()] * len(spans), pa.int64()), "kind": pa.array([kind] * len(spans), pa.string()),
                        "part": pa.array([p for p, _ in spans], pa.int64()), "keys": pa.array([_pack(np.diff(keys[s], prepend=np.uint64(0))) for _, s in spans], pa.binary()),
                        "counts": pa.array([[_pack(c[s]) for c in counts] for _, s in spans], pa.list_(pa.binary())),
                    })

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(k), dtype=np.uint64) for k in table.column("keys").to_pylist()]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = [np.concatenate([_unpack(c) for c in column]) for column in zip(*table.column("counts").to_pylist(), strict=True)]
        sums = [np.bincount(at, weights=c, minlength=len(distinct)).astype(np.int64) for c in counts]
        cuts = np.cumsum([0, *map(len, keys)])
        first = np.arange(len(keys)) == 0
        return pa.table({
            "chunk": table.column("chunk"), "kind": table.column("kind"), "part": table.column("part"),
            "counts": pa.array([[_pack(s[at[a:b]]) for s in sums] for a, b in zip(cuts, cuts[1:], strict=False)], pa.list_(pa.binary())),
            "distinct": np.where(first, np.count_nonzero(sums[0]), 0),
            "totals": pa.array([[int(s.sum()) if f else 0 for s in sums] for f in first], pa.list_(pa.int64())),
        })

    asked = chunks.select("chunk", "role", "texts").mapInArrow(requests, "chunk long, kind string, part long, keys binary, counts array<binary>")
    schema = "chunk long, kind string, part long, counts array<binary>, distinct long, totals array<long>"
    return stage(asked.groupBy("kind", "part").applyInArrow(answer, schema), "key_counts")


def with_counts(chunks: DataFrame, counts: DataFrame) -> DataFrame:
    """Chunks with their answers, for ``told``."""
    told = counts.groupBy("chunk").agg(F.collect_list(F.struct("kind", "part", "counts")).alias("told"))
    return chunks.join(told, "chunk", "left")


def told(row: list[dict] | None) -> dict[str, list[np.ndarray]]:
    """Counts per kind, in the order of the keys that the chunk asked for."""
    parts: dict[str, list] = {}
    for r in sorted(row or [], key=lambda r: r["part"]):
        parts.setdefault(r["kind"], []).append([_unpack(c).astype(np.int64) for c in r["counts"]])
    return {kind: [np.concatenate(c) for c in zip(*p, strict=True)] for kind, p in parts.items()}
