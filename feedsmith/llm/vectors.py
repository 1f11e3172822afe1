"""Near-duplicate vectors by product quantisation.

Unit vectors are dealt to the cells of a coarse codebook, and what the cell's
centre leaves over is coded part by part with small codebooks. A search looks
up distances to codes in tables and reranks what may lie near by exact cosine.

Nothing near is missed: a vector is searched for in every cell that a vector
within the distance could fall in, and a code is only ruled out if its distance
exceeds the threshold by more than its own coding error. Vectors travel in large
blocks and are dealt to cells where two blocks meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import stage
from feedsmith.llm.components import connected, forest

# Vectors compared at a time.
CHUNK = 1024
# Numbers in the vectors of one block.
BLOCK_NUMBERS = 1_000_000


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (centres * centres).sum(1) - 2 * x @ centres.T, 0)


def _kmeans(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        near = _squares(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        n = np.bincount(near, minlength=k)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


@dataclass
class Codebook:
    cells: np.ndarray
    parts: np.ndarray  # part, code, value

    @classmethod
    def fit(cls, x: np.ndarray, cells: int, parts: int = 8, codes: int = 64) -> Codebook:
        centres = _kmeans(x, min(cells, len(x)))
        rest = x - centres[_squares(x, centres).argmin(1)]
        return cls(centres, np.stack([_kmeans(p, min(codes, len(x))) for p in np.split(rest, parts, axis=1)]))

    def encode(self, x: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and how far each vector lies from what its code stands for."""
        rest = np.split(x - self.cells[cell], len(self.parts), axis=1)
        codes = np.stack([_squares(r, p).argmin(1) for r, p in zip(rest, self.parts, strict=True)], axis=1)
        errors = sum(((r - p[c]) ** 2).sum(1) for r, p, c in zip(rest, self.parts, codes.T, strict=True))
        return codes.astype(np.uint8), np.sqrt(errors)

    def probes(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Row and cell of every cell that holds a point within ``reach`` of the row's vector:
        those whose border with the nearest cell is no farther."""
        far = _squares(x, self.cells)
        near = far.argmin(1)
        apart = np.sqrt(_squares(self.cells, self.cells))[near]
        return np.nonzero(far - far[np.arange(len(x)), near][:, None] <= 2 * reach * apart + 1e-9)

    def distances(self, x: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each vector to each code of one cell, by table lookup."""
        rest = np.split(x - self.cells[cell], len(self.parts), axis=1)
        return np.sqrt(sum(_squares(r, p)[:, c] for r, p, c in zip(rest, self.parts, codes.T, strict=True)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors, short ones padded with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _meetings(kinds: DataFrame, size: int) -> DataFrame:
    """Cut every group into blocks of about ``size`` vectors and let each two blocks meet
    once, as ``low`` and ``high``; ``second`` marks the vectors of the higher one.

    A vector is thus sent once per block of its group, in however many cells it is searched for.
    """
    # Few groups have several blocks, so these are few rows however many groups there are.
    large = kinds.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks")).filter("blocks > 1")
    cut = kinds.join(F.broadcast(large), "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    own = F.pmod(F.col("kind"), F.col("blocks"))
    each = cut.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))})
    return each.select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("second"), "kind", "copies", "v")


def _links(met: list[pa.RecordBatch], alone: bool, book: Codebook, width: int, threshold: float) -> pa.RecordBatch:
    """Links between two blocks, or within one that is ``alone``: rows ``a, n`` count the links
    of a vector, copies included, and rows ``a, b`` connect what the links connect."""
    reach = math.sqrt(2 - 2 * threshold) + 1e-6
    x = np.concatenate([_matrix(b.column("v"), width) for b in met])
    kind, copies = (np.concatenate([b.column(c).to_numpy() for b in met]) for c in ("kind", "copies"))
    second = np.concatenate([b.column("second").to_numpy(zero_copy_only=False) for b in met])
    listed = np.flatnonzero(~second)
    asked = listed if alone else np.flatnonzero(second)
    own = np.concatenate([_squares(x[listed[k : k + CHUNK]], book.cells).argmin(1) for k in range(0, len(listed), CHUNK)] or [np.zeros(0, np.int64)])
    order = np.argsort(own, kind="stable")
    listed, own = listed[order], own[order]
    codes, errors = book.encode(x[listed], own)
    starts = np.searchsorted(own, np.arange(len(book.cells) + 1))
    n, a, b = np.zeros(len(x), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(asked), CHUNK):
        row, cell = book.probes(x[asked[at : at + CHUNK]], reach)
        by = np.argsort(cell, kind="stable")
        row, cuts = asked[at + row[by]], np.searchsorted(cell[by], np.arange(len(book.cells) + 1))
        for c in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(starts) > 0)).tolist():
            q = row[cuts[c] : cuts[c + 1]]
            for k in range(starts[c], starts[c + 1], CHUNK):
                there = slice(k, min(k + CHUNK, starts[c + 1]))
                i, j = np.nonzero(book.distances(x[q], c, codes[there]) <= reach + errors[there])
                i, j = q[i], listed[there][j]
                i, j = i[i != j], j[i != j]
                exact = np.concatenate([np.einsum("ij,ij->i", x[i[m : m + 65536]], x[j[m : m + 65536]]) for m in range(0, len(i), 65536)] or [np.zeros(0)])
                i, j = i[exact >= threshold], j[exact >= threshold]
                if not len(i):
                    continue
                np.add.at(n, i, copies[j])
                if not alone:
                    np.add.at(n, j, copies[i])
                a, b = np.concatenate([a, i]), np.concatenate([b, j])
                if len(a) > 4 * len(x):
                    a, b = forest(a, b)
    a, b = forest(a, b)
    hit = np.flatnonzero(n)
    return pa.RecordBatch.from_pydict({
        "a": np.concatenate([kind[hit], kind[a]]), "b": pa.array(np.concatenate([kind[hit], kind[b]]), mask=np.arange(len(hit) + len(a)) < len(hit)),
        "n": np.concatenate([n[hit], np.zeros(len(a), np.int64)]),
    })


def near_vectors(
    df: DataFrame, threshold: float = 0.98, sample: int = 16_384, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", block: int = BLOCK_NUMBERS
) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``threshold``.

    Returns ``vec_id, n_links, component_id, kept``. Vectors that are null,
    empty, zero, of different lengths, or hold null or non-finite numbers link
    with nothing, nor do rows whose label or id is null. Equal vectors are
    compared once. Codebooks are fitted on at most ``sample`` vectors; they
    only decide how fast the search is.
    """
    spark = df.sparkSession
    v = F.col("v")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    usable = v.isNotNull() & F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ~odd & F.exists(v, lambda x: x != 0)
    rows = df.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
    # Scaling by the largest number keeps squares of very large or small ones finite.
    # It is handed on in an array, as it would else be looked for again for each number.
    top = lambda a: F.transform(F.array(F.array_max(F.transform(a, F.abs))), lambda most: F.transform(a, lambda x: x / most))[0]
    kind = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", F.size(v), v))
    members = stage(rows.select("vec_id", "label", "v", kind.alias("kind")), "vector_kinds")
    kinds = stage(
        members.filter("kind is not null").groupBy("kind").agg(F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"), F.first("label").alias("label"))
        .select("kind", "copies", top(F.col("v")).alias("v"), F.xxhash64("label", F.size("v")).alias("group")),
        "vector_classes",
    )
    n, width = kinds.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    alone = members.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not n:
        return alone
    width = -(-width // 8) * 8
    taken = kinds.orderBy("kind").limit(sample).select("v").toArrow().column("v").combine_chunks()
    book = spark.sparkContext.broadcast(Codebook.fit(_matrix(taken, width), min(sample // 16, max(1, n // 256))))

    keys = ["group", "low", "high"]
    met = _meetings(kinds, max(1, block // width)).repartition(*keys).sortWithinPartitions(*keys)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None
        for batch in batches:
            marks = np.stack([batch.column(k).to_numpy() for k in keys])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1).tolist(), len(batch)]
            for lo, hi in zip(cuts, cuts[1:], strict=False):
                if held and tuple(marks[:, lo]) != key:
                    yield _links(held, key[1] == key[2], book.value, width, threshold)
                    held = []
                key = tuple(marks[:, lo])
                held.append(batch.slice(lo, hi - lo))
        if held:
            yield _links(held, key[1] == key[2], book.value, width, threshold)

    found = stage(met.mapInArrow(search, "a long, b long, n long"), "vector_links")
    counts = found.filter("b is null").groupBy(F.col("a").alias("kind")).agg(F.sum("n").alias("others"))
    roots = connected(found.filter("b is not null").select("a", "b")).withColumnRenamed("node", "kind")
    known = (
        kinds.select("kind", "copies").join(counts, "kind", "left").join(roots, "kind", "left")
        .select("kind", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("root", "kind").alias("root"))
    )
    placed = members.select("vec_id", "kind").join(known, "kind", "left")
    first = placed.filter("root is not null").groupBy("root").agg(F.min("vec_id").alias("first"))
    component = F.coalesce("first", "vec_id")
    return placed.join(first, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )
