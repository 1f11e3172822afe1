"""Grouping spelling variants of a vocabulary.

Two spellings are near if one inserted, deleted or replaced letter turns one
into the other. Such an edit adds one letter at most and takes one off at most, so near
spellings lie within two steps in a space with one axis per letter:

1. For each word length, a k-d tree cuts that space into cells of similar
   numbers of words. Every word goes to its own cell and, as a question, to all
   cells of its length and the next that an edit can lead to.
2. In a cell, a second k-d tree finds the words within reach of each question,
   and a look at the order of the letters settles which are near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import stage

# Letters of the Latin-1 character set, one byte each there.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters are counted on this many axes; those with the same lower bits share one.
AXES = 32
# Letters, over all words, in one cell.
CELL_LETTERS = 200_000
# Words that the cells' borders are drawn by, at most.
SAMPLE_WORDS = 400_000
# Words at the end of one branch of a cell's own tree.
LEAF_WORDS = 12


def letter_matrix(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each row holds the letters of each axis; 255 stands for more as well."""
    counts = np.stack([np.count_nonzero(letters % AXES == axis, axis=1) for axis in range(AXES)], 1)
    return np.minimum(counts, 255).astype(np.int16)


class KdTree:
    """A tree over points whose nodes halve them at the median of the axis on which they differ most."""

    def __init__(self, points: np.ndarray, leaf: int):
        # Per node: the box of counts it covers, the axis it is cut along, its children and its points.
        boxes, axes, children, members = [(np.zeros(AXES, np.int16), np.full(AXES, 255, np.int16))], [0], [(-1, -1)], [np.arange(len(points))]
        todo = [0]
        while todo:
            node = todo.pop()
            rows = members[node]
            if len(rows) <= leaf:
                continue
            axis = int(points[rows].var(0).argmax())
            values = points[rows, axis]
            if values.min() == values.max():
                continue  # no axis tells these points apart
            border = max(int(np.median(values)), int(values.min()) + 1)
            low, high = boxes[node]
            below, above = high.copy(), low.copy()
            below[axis], above[axis] = border - 1, border
            axes[node], children[node], members[node] = axis, (len(boxes), len(boxes) + 1), rows[:0]
            todo += children[node]
            boxes += [(low, below), (above, high)]
            axes += [0, 0]
            children += [(-1, -1)] * 2
            members += [rows[values < border], rows[values >= border]]
        self.low, self.high = (np.stack(b) for b in zip(*boxes, strict=True))
        self.axis, self.children = np.array(axes), np.array(children)
        self.sizes = np.array([len(m) for m in members])
        self.starts, self.members = np.cumsum(self.sizes) - self.sizes, np.concatenate(members)

    def within(self, points: np.ndarray, up: int, down: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a leaf whose box the point reaches by adding up to ``up`` and taking off up to ``down``."""
        found = []
        point = np.arange(len(points))
        node, added, taken = (np.zeros(len(point), np.int64) for _ in range(3))
        while len(point):
            leaf = self.children[node, 0] < 0
            found.append((point[leaf], node[leaf]))
            point, node, added, taken = (x[~leaf] for x in (point, node, added, taken))
            axis = self.axis[node]
            value = points[point, axis]
            next_ = []
            for child in self.children[node].T:
                # Only the cut axis asks for more than it did in the node above.
                more = added + np.maximum(self.low[child, axis] - value, 0) - np.maximum(self.low[node, axis] - value, 0)
                less = taken + np.maximum(value - self.high[child, axis], 0) - np.maximum(value - self.high[node, axis], 0)
                near = (more <= up) & (less <= down)
                next_.append((point[near], child[near], more[near], less[near]))
            point, node, added, taken = (np.concatenate(x) for x in zip(*next_, strict=True))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2

    def points_in(self, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The points of each leaf, one leaf after another, and how many each has."""
        n = self.sizes[leaf]
        return self.members[np.repeat(self.starts[leaf] - (np.cumsum(n) - n), n) + np.arange(n.sum())], n


def one_letter_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of equal length differ in exactly one letter, or those of ``long``, one letter longer, have one added."""
    if short.shape[1] == long.shape[1]:
        return np.count_nonzero(short != long, axis=1) == 1
    front = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return front + back >= short.shape[1]


def _cells(words: DataFrame, cell_letters: int) -> dict[int, KdTree]:
    """Trees that cut the words of each length into cells, for lengths with more letters than one cell takes."""
    length = F.length("word").alias("length")
    sizes = words.groupBy(length).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") * F.col("length") > cell_letters)
    wanted = {r.length: r.n for r in sizes.collect()}
    share = max(1, -(-sum(wanted.values()) // SAMPLE_WORDS))
    if not wanted:
        return {}
    sample = words.filter(length.isin(list(wanted)) & (F.pmod(F.xxhash64("word"), F.lit(share)) == 0)).select("word").toPandas()["word"]
    trees = {}
    for size, own in sample.groupby(sample.str.len()):
        per_cell = max(1, cell_letters // int(size))
        trees[int(size)] = KdTree(letter_counts(letter_matrix(own.tolist())), max(1, per_cell // share))
    return trees


def _send(batches: Iterator[pa.RecordBatch], trees: dict[int, KdTree]) -> Iterator[pa.RecordBatch]:
    """Every word to its own cell, and as a question to the cells that one edit can lead to."""
    for batch in batches:
        words, n = batch.column("word").to_pandas(), batch.column("n").to_numpy()
        for size, own in words.groupby(words.str.len()):
            counts = letter_counts(letter_matrix(own.tolist()))
            # A replaced letter adds one and takes one off; a word with a letter more has one added.
            for length, up, down, asks in ((size, 0, 0, False), (size, 1, 1, True), (size + 1, 1, 0, True)):
                row, leaf = trees[length].within(counts, up, down) if length in trees else (np.arange(len(own)), np.zeros(len(own), np.int64))
                at = own.index.to_numpy()[row]
                yield pa.RecordBatch.from_pydict({
                    "length": pa.array(np.full(len(at), length), pa.int32()), "cell": pa.array(leaf), "asks": pa.array(np.full(len(at), asks)),
                    "word": batch.column("word").take(pa.array(at)), "n": n[at],
                })


def _near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Per word with near words in the cell: how many, and the most frequent of them."""
    # The rank puts frequent words first and equally frequent ones in code-point order.
    cell = cell.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    length = int(cell["length"].iloc[0]) if len(cell) else 0
    held = cell.index[~cell["asks"]].to_numpy()
    letters = letter_matrix(cell["word"][held].tolist()) if len(held) else None
    tree = KdTree(letter_counts(letters), LEAF_WORDS) if len(held) else None
    count, best = np.zeros(len(cell), np.int64), np.full(len(cell), len(cell))
    for size in (length, length - 1) if len(held) else ():
        asking = cell.index[cell["asks"] & (cell["word"].str.len() == size)].to_numpy()
        if not len(asking):
            continue
        questions = letter_matrix(cell["word"][asking].tolist())
        counts = letter_counts(questions)
        step = max(1, 2048 * 16 // length)
        for start in range(0, len(asking), step):
            point, leaf = tree.within(counts[start : start + step], 1, int(size == length))
            other, sizes = tree.points_in(leaf)
            one = np.repeat(point + start, sizes)
            near = one_letter_apart(questions[one], letters[other])
            a, b = asking[one[near]], held[other[near]]
            # Words of equal length ask about each other, so each hears of the other by itself.
            for x, y in ((a, b),) if size == length else ((a, b), (b, a)):
                np.add.at(count, x, 1)
                np.minimum.at(best, x, y)
    some = np.flatnonzero(count)
    top = cell.iloc[best[some]]
    return pd.DataFrame({"word": cell["word"].to_numpy()[some], "n_near": count[some], "near": top["word"].to_numpy(), "near_n": top["n"].to_numpy()})


def near_words(words: DataFrame, cell_letters: int = CELL_LETTERS) -> DataFrame:
    """For every word with near ones: ``n_near``, and ``near`` and ``near_n``, the most frequent (ties: first in code-point order)."""
    trees = _cells(words, cell_letters)
    sent = words.sparkSession.sparkContext.broadcast(trees)
    questions = words.mapInArrow(lambda batches: _send(batches, sent.value), "length int, cell long, asks boolean, word string, n long")
    found = questions.groupBy("length", "cell").applyInPandas(_near_in_cell, "word string, n_near long, near string, near_n long")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", "first.near", (-F.col("first.order")).alias("near_n")
    )


def letter_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 1) -> DataFrame:
    """``doc_id, word`` for every unbroken run of at least ``least`` letters, A-Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def group_variants(runs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10, cell_letters: int = CELL_LETTERS) -> DataFrame:
    """Lead rare spellings back to the frequent ones they are near to.

    ``runs`` holds a ``word`` of letters per row. Words of at least ``least_letters``
    letters that occur ``least_count`` times take part. A word's form is its most
    frequent near word (ties: first in code-point order) if that is at least
    ``times`` as frequent. Returns ``word, form, root, n, n_near, form_n``: the form
    or null, the word at which following forms ends, the word's occurrences, its
    number of near words and the form's occurrences or null. Null words are left out.
    """
    counted = runs.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stage(counted.filter(F.col("n") >= least_count), "spellings")
    close = words.join(near_words(words, cell_letters), "word", "left")
    is_form = F.col("near_n") >= times * F.col("n")
    forms = stage(
        close.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")),
        "spelling_forms",
    )
    # Each step is `times` as frequent as the one before, so few are needed, and every round doubles them.
    ends = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stage(ends.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "spelling_roots")
        ends = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return forms.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
