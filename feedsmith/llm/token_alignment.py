"""Aligning the tokens of two tokenizers over the same texts.

A byte-level tokenizer (A) and a piece tokenizer (B) cut a text at different
places. Where a token of each ends at the same byte, all before belongs
together; tokens between two such places form a group and are linked.

1. Each text is encoded whole by both. Shared ends before tokens that begin
   with a space are anchors, and the ids between two anchors make a window.
   Windows repeat as words do, so a window's groups are worked out once and
   remembered by its ids.
2. Texts are worked on in chunks. A chunk tells the corpus once in how many of
   its texts each pair of ids is linked, and is told the sums over all chunks.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import bound_batches, stage
from feedsmith.llm.perfect_hash import mix64
from feedsmith.llm.tokens import text_slices

CHUNK_BYTES = 2_000_000
# Words and windows that a worker process remembers.
REMEMBERED = 200_000
# The tokenizer's own results take far more memory than the ids read from them.
ENCODED_AT_ONCE = 10_000
# A pair of ids is one number: A's id times this, plus B's.
PAIR = 1 << 32
SPACE = ord(" ")
# No id is -1, so it can stand between A's ids and B's.
BETWEEN = b"\xff" * 4


def _byte_letters() -> dict[str, int]:
    """The characters by which a byte-level vocabulary writes bytes: printable
    Latin-1 ones stand for themselves, the rest are numbered from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """Byte-level BPE from a ``tokenizers`` file; strings of special tokens are plain text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        letters = _byte_letters()
        entries = sorted((i, t) for t, i in self.model.get_vocab(with_added_tokens=True).items())
        self.bytes = [b""] * (entries[-1][0] + 1)
        for i, entry in entries:
            self.bytes[i] = bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode()

    def encode(self, words: list[str]) -> list[list[int]]:
        parts = (words[k : k + ENCODED_AT_ONCE] for k in range(0, len(words), ENCODED_AT_ONCE))
        return [e.ids for part in parts for e in self.model.encode_batch_fast(part, add_special_tokens=False)]


class PieceTokenizer:
    """A sentencepiece model that puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode([w[1:] for w in words], num_threads=1)


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, with the white space before them, and how many each text has.

    A space goes before each text. Texts are cut before a space that follows a
    Latin, Greek or Cyrillic letter, a digit or an ASCII sign; no token of
    either kind reaches across such a place, so words encode like whole texts.
    """
    spaced = pa.array([" " + t for t in texts.to_pylist()], pa.string())
    edges = np.frombuffer(spaced.buffers()[1], np.int32)[: len(spaced) + 1]
    data = spaced.buffers()[2]
    byte = np.frombuffer(data, np.uint8)[: edges[-1]]
    cut = byte == SPACE
    before = np.concatenate([[0, 0], byte[:-1]])
    # Two-byte characters from U+00C0 on hold no white space; others are left whole.
    cut &= ((before[1:] > SPACE) & (before[1:] < 128)) | ((before[:-1] >= 0xC3) & (before[:-1] < 0xE0) & (before[1:] >= 128))
    cut[edges[1:] - 1] = False
    cut[edges[:-1]] = True
    starts = np.append(np.flatnonzero(cut), edges[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), data])
    return words, np.diff(np.searchsorted(starts, edges))


def _spread(starts: np.ndarray, n: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places of all members of the lists ``at``, which start at ``starts`` and have ``n`` members."""
    own = n[at]
    return np.repeat(starts[at] - (np.cumsum(own) - own), own) + np.arange(own.sum())


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _lengths(parts: list) -> np.ndarray:
    return np.fromiter(map(len, parts), np.int64, len(parts))


class Lists:
    """Many short lists of numbers in one array, found by their place."""

    def __init__(self, kind: type):
        self.values, self.ends = np.zeros(0, kind), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def keep(self, n: int) -> None:
        self.ends = self.ends[: n + 1]
        self.values = self.values[: self.ends[-1]]

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists at these places, one after another, and their lengths."""
        lengths = np.diff(self.ends)
        return self.values[_spread(self.ends[:-1], lengths, at)], lengths[at]


class Aligner:
    """Encodes texts with both tokenizers and remembers words and windows."""

    def __init__(self, byte_file: str, piece_file: str):
        self.sides = (ByteTokenizer(byte_file), PieceTokenizer(piece_file))
        self.sizes = [_lengths(s.bytes) for s in self.sides]
        self.spaced = [np.array([b[:1] == b" " for b in s.bytes]) for s in self.sides]
        # Every id as text, followed by each sign that can come after it in written groups.
        self.written = pa.array([f"{i}{sign}" for i in range(max(map(len, self.sizes))) for sign in ",|;"])
        self.words: dict[str, int] = {}
        self.word_ids = [Lists(np.int32), Lists(np.int32)]
        self.spelled = np.zeros(0, bool)  # per word whether both sides' tokens spell it
        self.windows: dict[bytes, int] = {}
        self.groups: list[str] = []  # per window its groups as text
        self.pairs = Lists(np.int64)  # per window its linked pairs

    def forget(self) -> None:
        """Drop what was learned last if there is too much; frequent words come early."""
        for memo in (self.words, self.windows):
            while len(memo) > REMEMBERED:
                memo.popitem()
        for lists in (*self.word_ids, self.pairs):
            lists.keep(REMEMBERED)
        self.spelled = self.spelled[:REMEMBERED]
        del self.groups[REMEMBERED:]

    def _learn(self, words: list[str]) -> None:
        data = [w.encode() for w in words]
        same = np.ones(len(words), bool)
        for side, size, known in zip(self.sides, self.sizes, self.word_ids, strict=True):
            ids = side.encode(words)
            n = _lengths(ids)
            flat = np.fromiter(chain.from_iterable(ids), np.int32, n.sum())
            spelled = np.diff(np.concatenate([[0], np.cumsum(size[flat])])[np.cumsum(n)], prepend=0)
            if (spelled != _lengths(data)).any() or b"".join(map(side.bytes.__getitem__, chain.from_iterable(ids))) != b"".join(data):
                same &= [b"".join(map(side.bytes.__getitem__, i)) == d for i, d in zip(ids, data, strict=True)]
            known.add(flat, n)
        self.spelled = np.concatenate([self.spelled, same])
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per tokenizer the ids of all texts, one after another, and how many each text has.

        Texts that are empty, or that either side's tokens do not spell, have none.
        """
        words, counts = spaced_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self.forget()
        self._learn([w for w in distinct if w not in self.words])
        at = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        text = np.repeat(np.arange(len(texts)), counts)
        wrong = np.bincount(text, weights=~self.spelled[at], minlength=len(texts)) > 0
        use = ~(wrong | (pc.binary_length(texts).to_numpy() == 0))[text]
        ids, n_ids = [], []
        for known in self.word_ids:
            own, n = known.take(at[use])
            ids.append(own)
            n_ids.append(np.bincount(text[use], weights=n, minlength=len(texts)).astype(np.int64))
        return ids, n_ids

    def _shared_ends(self, ids: list[np.ndarray]) -> list[np.ndarray]:
        """Per side the places after tokens that end where one of the other side ends."""
        ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, ids, strict=True)]
        cuts = []
        for own, other in (ends, ends[::-1]):
            met = np.zeros(own[-1] + 1 if len(own) else 1, bool)
            met[other] = True
            cuts.append(np.flatnonzero(met[own]) + 1)
        return cuts

    def _align(self, windows: list[tuple[bytes, bytes]]) -> None:
        """Work out the groups of new windows, each given by its ids of both sides."""
        a, b = ids = [np.frombuffer(b"".join(side), np.int32) for side in zip(*windows, strict=True)]
        cuts = self._shared_ends(ids)
        n_a, n_b = (np.diff(cut, prepend=0) for cut in cuts)
        group_a, group_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        # In a group each id of A is linked with all of B.
        pairs = np.repeat(a, n_b[group_a]) * np.int64(PAIR) + b[_spread(cuts[1] - n_b, n_b, group_a)]
        # A group is written as A's ids, then B's; the last of each is followed by another sign.
        codes = np.zeros(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + (cuts[1] - n_b)[group_a]] = a * 3
        codes[np.arange(len(b)) + cuts[0][group_b]] = b * 3
        codes[cuts[0] + cuts[1] - n_b - 1] += 1
        codes[cuts[0] + cuts[1] - 1] += 2
        ends_a, ends_b = (np.cumsum(_lengths(side)) // 4 for side in zip(*windows, strict=True))
        edges = pa.array(np.concatenate([[0], ends_a + ends_b]).astype(np.int32))
        self.groups += pc.binary_join(pa.ListArray.from_arrays(edges, self.written.take(pa.array(codes))), "").to_pylist()
        linked = np.concatenate([[0], np.cumsum(n_b[group_a])])
        self.pairs.add(pairs, np.diff(linked[ends_a], prepend=0))

    def _repeats(self, ids: list[np.ndarray], cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Windows of which each other is a repeat, and for every window its place among them."""
        total = np.zeros(len(cuts[0]), np.uint64)
        sizes = []
        for own, cut in zip(ids, cuts, strict=True):
            n = np.diff(cut, prepend=0)
            place = np.arange(len(own)) - np.repeat(cut - n, n)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix64(own.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32)), len(sizes) + 1))])
            total = mix64(total, 3) ^ (sums[cut] - sums[cut - n])
            sizes.append(n)
        _, first, like = np.unique(total, return_index=True, return_inverse=True)
        same = np.ones(len(total), bool)
        for own, cut, n in zip(ids, cuts, sizes, strict=True):
            same &= n[first][like] == n
            model = _spread(cut - n, n, np.where(same, first[like], np.arange(len(n))))
            wrong = own[model] != own
            same[np.repeat(np.arange(len(n)), n)[wrong]] = False
        # Different windows that share a hash stand for themselves.
        others = np.flatnonzero(~same)
        like[others] = len(first) + np.arange(len(others))
        return np.concatenate([first, others]), like

    def align(self, ids: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The windows of all texts, one text after another, and how many each text has."""
        cuts = self._shared_ends(ids)
        # An anchor is a shared end with a space next on both sides, or the last one.
        anchor = np.ones(len(cuts[0]), bool)
        for own, cut, spaced in zip(ids, cuts, self.spaced, strict=True):
            anchor[:-1] &= spaced[own[cut[:-1]]]
        cuts = [cut[anchor] for cut in cuts]
        first, like = self._repeats(ids, cuts)
        data = [x.tobytes() for x in ids]
        starts, ends = ([(4 * x).tolist() for x in side] for side in zip(*((np.concatenate([[0], cut])[first], cut[first]) for cut in cuts), strict=True))
        numbers, new = np.zeros(len(first), np.int64), []
        for place, (i, j, k, m) in enumerate(zip(starts[0], ends[0], starts[1], ends[1], strict=True)):
            a, b = data[0][i:j], data[1][k:m]
            number = self.windows.setdefault(a + BETWEEN + b, len(self.windows))
            if number == len(self.groups) + len(new):
                new.append((a, b))
            numbers[place] = number
        if new:
            self._align(new)
        windows = numbers[like]
        return windows, np.diff(np.searchsorted(cuts[0], np.cumsum(counts[0]), "right"), prepend=0)


@functools.cache
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    """One for each worker process and pair of files."""
    return Aligner(byte_file, piece_file)


def _chunks(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    """One row per chunk of texts: what is known of each text, its windows, the windows' pairs, and in how many texts each pair is linked."""
    aligner = _aligner(byte_file, piece_file)
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows, texts in text_slices(batch, "text", CHUNK_BYTES):
            ids, counts = aligner.encode(texts)
            windows, n_windows = aligner.align(ids, counts)
            ends = np.cumsum(n_windows)
            words, at = np.unique(windows, return_inverse=True)
            groups = [aligner.groups[w] for w in words.tolist()]
            pairs, n_pairs = aligner.pairs.take(words)
            distinct, place = np.unique(pairs, return_inverse=True)
            text = np.repeat(np.arange(len(texts)), n_windows)
            once = _distinct(text * len(words) + at)
            of_text, of_window = np.divmod(once, max(len(words), 1))
            linked = place[_spread(np.cumsum(n_pairs) - n_pairs, n_pairs, of_window)]
            linked = _distinct(np.repeat(of_text, n_pairs[of_window]) * max(len(distinct), 1) + linked) % max(len(distinct), 1)
            spelled = ["".join([groups[k] for k in at[e - n : e].tolist()])[:-1] for e, n in zip(ends.tolist(), n_windows.tolist(), strict=True)]
            known = {
                "id": rows.column("id"), "n_a": counts[0], "n_b": counts[1],
                "n_groups": [s.count(";") + 1 if s else 0 for s in spelled],
                "n_links": np.bincount(text, weights=n_pairs[at], minlength=len(texts)).astype(np.int64),
                "sha": [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in spelled],
                "n_windows": n_windows,
            }
            texts_known = pa.StructArray.from_arrays([pa.array(v) for v in known.values()], list(known))
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]), whole(texts_known), pa.array([at.astype("<i4").tobytes()]), pa.array([n_pairs.astype("<i4").tobytes()]),
                    pa.array([place.astype("<i4").tobytes()]), whole(distinct), whole(np.bincount(linked, minlength=len(distinct))),
                ],
                ["chunk", "texts", "windows", "n_pairs", "window_pairs", "pairs", "linked"],
            )
            number += 1


CHUNKS = (
    "chunk long, texts array<struct<id: long, n_a: long, n_b: long, n_groups: long, n_links: long, sha: string, n_windows: long>>, "
    "windows binary, n_pairs binary, window_pairs binary, pairs array<long>, linked array<long>"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _sums(chunk: pa.Table, told: pa.Table) -> pa.Table:
    """Add up over each text's windows what the corpus tells of their pairs."""
    row = chunk.combine_chunks()
    texts = row.column("texts")[0].values
    windows, n_pairs, place = (np.frombuffer(row.column(c)[0].as_py(), np.int32) for c in ("windows", "n_pairs", "window_pairs"))
    text = np.repeat(np.arange(len(texts)), texts.field("n_windows").to_numpy())
    order = np.argsort(told.column("pair").to_numpy())
    ends = np.cumsum(n_pairs)
    sums = []
    for name in ("is_best", "texts"):
        before = np.concatenate([[0], np.cumsum(told.column(name).to_numpy()[order][place])])
        per_window = before[ends] - before[ends - n_pairs]
        sums.append(np.bincount(text, weights=per_window[windows], minlength=len(texts)).astype(np.int64))
    known = {c: texts.field(c) for c in ("n_a", "n_b", "n_groups", "n_links")}
    return pa.table({"doc_id": texts.field("id")} | known | {"n_best": sums[0], "count_sum": sums[1], "groups_sha256": texts.field("sha")})


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers line up in each text.

    ``byte_file`` is a ``tokenizers`` file of byte-level BPE (A), ``piece_file`` a
    sentencepiece model (B). Returns ``doc_id``, the numbers of tokens ``n_a`` and
    ``n_b``, of groups and of links, ``n_best`` (links whose pair of ids is, of all
    with the same A id, linked in the most texts of the corpus; ties included),
    ``count_sum`` (texts in which a link's pair is linked, summed over links) and the
    SHA-256 of the groups written as ``a1,a2|b1;a3|b2``. Null and empty texts, and
    those that the tokens of either side do not spell, have no tokens: zeros and an
    empty hash. Repeated rows count each for itself.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    chunks = stage(rows.mapInArrow(lambda batches: _chunks(batches, byte_file, piece_file), CHUNKS), "aligned", long_rows=True)
    asked = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "linked")).alias("x")).select("chunk", "x.pairs", "x.linked")
    counts = stage(asked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("linked").alias("texts")), "pair_counts")
    # One row per id of A's vocabulary at most.
    best = counts.groupBy(F.floor(F.col("pair") / PAIR).alias("a")).agg(F.max("texts").alias("most"))
    judged = counts.join(F.broadcast(best), F.floor(F.col("pair") / PAIR) == F.col("a")).select("pair", "texts", (F.col("texts") == F.col("most")).cast("long").alias("is_best"))
    told = asked.join(judged, F.col("pairs") == F.col("pair")).select(F.col("chunk").alias("asker"), "pair", "texts", "is_best")
    return chunks.drop("pairs", "linked").groupBy("chunk").cogroup(told.groupBy("asker")).applyInArrow(_sums, RESULT)
