"""Finding and removing benchmark passages in training documents.

The benchmark's word windows are few enough to be sent to every task, in
portions of bounded size. A task turns its documents into numbers of benchmark
words, looks up the hash of each window that consists of such words, compares
the words themselves where a hash is known, and marks the words of the windows
found. Documents never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import bound_batches, line_positions, stage
from feedsmith.llm.tokens import text_slices

WINDOW = 10
# Benchmark text, in bytes, whose windows every task holds at a time.
PORTION_BYTES = 8_000_000
# Longer benchmark items are cut into overlapping pieces of this many windows.
PIECE_WINDOWS = 50_000

# ASCII digits and letters and all other characters beyond ASCII make words; A-Z count as a-z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What makes a word in lower-cased UTF-8, and a space for every other byte.
WORD_BYTES = bytes(b if b > 127 or chr(b) in "0123456789" + LOWER else ord(" ") for b in range(256))


@dataclass
class Words:
    """The words of some texts, one text after another."""

    distinct: list[bytes]
    at: np.ndarray  # per word its place in ``distinct``
    starts: np.ndarray  # per word its first byte, counted from the first text's start
    ends: np.ndarray  # per text the number of words up to its end


def split_words(texts: pa.Array) -> Words:
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = texts.buffers()[2] if len(texts) else None
    plain = data[offsets[0] : offsets[-1]].to_pybytes().lower().translate(WORD_BYTES) if data else b""
    edges = offsets - offsets[0]
    inside = np.frombuffer(plain, np.uint8) != ord(" ")
    # A word starts where none was before it, or where its text starts.
    before = np.concatenate([[False], inside])
    before[edges] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.concatenate([inside, [False]])
    after[edges] = False
    stops = np.flatnonzero(inside & ~after[1:]) + 1
    # Words and the gaps after them, in turn, cover the bytes from the first word on.
    both = np.stack([starts, stops], 1).ravel().astype(np.int32) if len(starts) else np.zeros(1, np.int32)
    coded = pa.Array.from_buffers(pa.binary(), len(both) - 1, [None, pa.py_buffer(both), pa.py_buffer(plain)]).dictionary_encode()
    return Words(coded.dictionary.to_pylist(), coded.indices.to_numpy()[::2], starts, np.searchsorted(starts, edges[1:]))


@dataclass
class Windows:
    """Distinct windows of one length, sorted by hash, and the items that hold each."""

    seed: int  # one that gives every window a hash of its own
    hashes: np.ndarray
    words: np.ndarray  # one row of word numbers per window
    first: np.ndarray  # where the items of a window start in ``items``; one more at the end
    items: np.ndarray


def _hash(ids: np.ndarray, at: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hashes of the ``length`` words from each place in ``at`` on."""
    total = np.zeros(len(at), np.uint64)
    for k in range(length):
        total = total * np.uint64(6364136223846793005) + ids[at + k].astype(np.uint64) + np.uint64(seed)
    return total ^ (total >> np.uint64(29))


class Benchmark:
    """The windows of some items, ready to be looked up in any text.

    An item of fewer than ``window`` words is one window. Items with the same
    id are one; an item without an id has its words found and is never named.
    """

    def __init__(self, rows: list[tuple[str | None, str]], window: int):
        self.names = sorted({i for i, _ in rows if i is not None})
        number = {name: k for k, name in enumerate(self.names)}
        words = split_words(pa.array([t for _, t in rows], pa.string()))
        self.known = {w: k for k, w in enumerate(words.distinct)}
        counts = np.diff(words.ends, prepend=0)
        owner = np.repeat(np.array([number.get(i, -1) for i, _ in rows], np.int64), counts)
        left = np.repeat(words.ends, counts) - np.arange(len(owner))
        whole = np.repeat(np.minimum(counts, window), counts)
        self.windows = {}
        for length in np.unique(whole).tolist():
            # A short item's only window starts at its first word.
            at = np.flatnonzero((whole == length) & (left >= length))
            self.windows[length] = self._collect(words.at, at, owner[at], length)

    def _collect(self, ids: np.ndarray, at: np.ndarray, owner: np.ndarray, length: int) -> Windows:
        rows, which = np.unique(ids[at[:, None] + np.arange(length)].astype(np.int32), axis=0, return_inverse=True)
        seed = 1
        while len(np.unique(hashes := _hash(rows.ravel(), np.arange(len(rows)) * length, length, seed))) < len(rows):
            seed += 1
        order = np.argsort(hashes)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        pairs = np.unique(np.stack([place[which.ravel()], owner], 1)[owner >= 0], axis=0)
        return Windows(seed, hashes[order], rows[order], np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1)), pairs[:, 1])

    def find(self, words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
        """Which words lie in a window, and per text the numbers of the items found."""
        known = np.fromiter((self.known.get(w, -1) for w in words.distinct), np.int64, len(words.distinct))
        ids = known[words.at] if len(known) else np.zeros(0, np.int64)
        strange = np.concatenate([[0], np.cumsum(ids < 0)])
        text_end = np.repeat(words.ends, np.diff(words.ends, prepend=0))
        edges = np.zeros(len(ids) + 1, np.int64)
        found = []
        for length, own in self.windows.items():
            at = np.arange(max(len(ids) - length + 1, 0))
            at = at[(strange[at + length] == strange[at]) & (text_end[at] - at >= length)]
            hashes = _hash(ids, at, length, own.seed)
            window = np.minimum(np.searchsorted(own.hashes, hashes), len(own.hashes) - 1)
            hit = own.hashes[window] == hashes
            at, window = at[hit], window[hit]
            same = (own.words[window] == ids[at[:, None] + np.arange(length)]).all(1)
            at, window = at[same], window[same]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + length, -1)
            pairs = np.unique(np.stack([np.searchsorted(words.ends, at, "right"), window], 1), axis=0)
            n = own.first[pairs[:, 1] + 1] - own.first[pairs[:, 1]]
            item = np.repeat(own.first[pairs[:, 1]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            found.append(np.stack([np.repeat(pairs[:, 0], n), own.items[item]], 1))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return np.cumsum(edges[:-1]) > 0, np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, len(words.ends))))


def _portions(benchmark: DataFrame, item_id: str, text: str, window: int, portion: int) -> Iterator[Benchmark]:
    """The benchmark's windows, at most ``portion`` bytes of text at a time."""
    words = F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit(WORD), F.lit(0))
    last = F.greatest(F.size("words") - window, F.lit(0))
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), words.alias("words")).filter("size(words) > 0")
    pieces = items.select("item", "words", F.explode(F.sequence(F.lit(0), last, F.lit(PIECE_WINDOWS))).alias("from")).select(
        "item", F.array_join(F.slice("words", F.col("from") + 1, PIECE_WINDOWS + window - 1), " ").alias("text")
    )
    size = F.octet_length("text")
    laid = line_positions(pieces.distinct(), [], F.pmod(F.xxhash64("item", "text"), F.lit(1024)), ["item", "text"], size, "at")
    laid = stage(laid.withColumn("portion", F.floor(F.col("at") / portion)), "benchmark_words")
    for n in range((laid.agg(F.max("portion")).first()[0] or 0) + 1):
        yield Benchmark([(r.item, r.text) for r in laid.filter(F.col("portion") == n).collect()], window)


def _search(rows: DataFrame, benchmark: DataFrame, item_id: str, text: str, window: int, portion: int) -> DataFrame:
    """``row, text`` with the number of words, the places of those in benchmark windows, and the items found."""
    bound_batches(rows.sparkSession)
    found = rows.selectExpr("row", "text", "0L n_words", "cast(array() as array<int>) hits", "cast(array() as array<string>) items")
    for number, windows in enumerate(_portions(benchmark, item_id, text, window, portion)):
        sent = rows.sparkSession.sparkContext.broadcast(windows)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in text_slices(batch, "text"):
                    words = split_words(texts)
                    hit, items = sent.value.find(words)
                    starts = np.concatenate([[0], words.ends])
                    hits = []
                    for i, before in enumerate(part.column("hits").to_pylist()):
                        hit[starts[i] + np.array(before, np.int64)] = True
                        hits.append(np.flatnonzero(hit[starts[i] : starts[i + 1]]).astype(np.int32))
                    named = [sorted({*before, *(sent.value.names[k] for k in new)}) for before, new in zip(part.column("items").to_pylist(), items, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row"), part.column("text"), pa.array(np.diff(starts)), pa.array(hits, pa.list_(pa.int32())), pa.array(named, pa.list_(pa.string()))],
                        ["row", "text", "n_words", "hits", "items"],
                    )

        found = (stage(found, "searched") if number else found).mapInArrow(search, found.schema)
    return found


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, portion: int = PORTION_BYTES
) -> DataFrame:
    """Benchmark items whose wording occurs in each document.

    Returns ``doc_id, n_words, hits, items``: ``hits`` are the places, from 0, of
    the document's words that lie in ``window`` consecutive words of an item, or
    in all words of a shorter one; ``items`` the ids of those items as sorted
    strings. Null and wordless texts have no words and hold nothing; repeated
    rows count each for itself; other columns are left out.
    """
    rows = docs.select(F.struct(F.col(doc_id).alias("doc_id")).alias("row"), F.col(text).alias("text"))
    return _search(rows, benchmark, item_id, item_text, window, portion).select("row.doc_id", "n_words", "hits", "items")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the marked words and what stands between each and the next word."""
    for batch in batches:
        for part, texts in text_slices(batch, "text"):
            words, left = split_words(texts), part.column("text").to_pylist()
            first = byte = 0
            for i, (data, end, hits) in enumerate(zip(texts.cast(pa.binary()).to_pylist(), words.ends.tolist(), part.column("hits").to_pylist(), strict=True)):
                if hits:
                    starts = np.append(words.starts[first:end] - byte, len(data))
                    keep = np.ones(len(data), bool)
                    for k in hits:
                        keep[starts[k] : starts[k + 1]] = False
                    left[i] = np.frombuffer(data, np.uint8)[keep].tobytes().decode()
                first, byte = end, byte + len(data)
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(left, pa.string())], ["row", "text"])


def remove_benchmark(
    docs: DataFrame, benchmark: DataFrame, whole: bool = False, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, portion: int = PORTION_BYTES
) -> DataFrame:
    """Documents without the benchmark's wording, with all their columns.

    Passages are cut out of their texts; with ``whole``, documents that hold any
    are dropped instead. Other texts, null ones included, stay as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = _search(rows, benchmark, item_id, item_text, window, portion)
    if not whole:
        changed = found.mapInArrow(_cut, found.select("row", "text").schema)
        return changed.select(F.col("row").withField(text, F.col("text")).alias("row")).select("row.*")
    return found.filter(F.size("hits") == 0).select("row.*")
