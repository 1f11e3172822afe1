"""Scoring texts with an interpolated bigram model.

The probability of a word after another mixes three estimates: how often it
followed that word, how often it occurs at all, and an even share for every
word including an unknown one. How far the first can be trusted depends on how
often the word before was seen, so each frequency bucket (by powers of two) has
weights of its own. They are learned by expectation-maximisation on documents
whose counts are deleted from the estimates for that purpose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.corpus_counts import count_keys, follow, told, with_counts, word_hashes, write_chunks

# What documents are for: estimates, estimates and weights, or only scoring.
ESTIMATES, WEIGHTS, HELD_OUT = 0, 1, 2
END = np.uint64(0x5851F42D4C957F2D)
BUCKETS = 64
# Estimates are told apart to a quarter of a power of two when weights are learned.
STEPS, NONE = 4, -10_000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and an end per text; the sequence of each token with the one before
    it (the end of the text before, for a first one); tokens per text."""
    words, counts = word_hashes(texts)
    tokens = np.insert(words, np.cumsum(counts), END)
    before = np.roll(tokens, 1)
    # Eight bits less shorten what is sent; two pairs rarely share the rest.
    return tokens, follow(before, tokens) >> np.uint64(8) << np.uint64(8), counts + 1


def _ask(role: int, texts: pa.Array) -> dict:
    tokens, pairs, _ = _tokens(texts)
    asked = {}
    for kind, keys in (("word", tokens), ("pair", pairs)):
        keys, n = np.unique(keys, return_counts=True)
        asked[kind] = keys, [n * (role != HELD_OUT), n * (role == WEIGHTS)]
    return asked


def _estimates(texts: pa.Array, counts: dict, totals: dict, deleted: bool) -> tuple[np.ndarray, ...]:
    """Per token: bucket of the word before, the three estimates, the word's count; and tokens per text."""
    tokens, pairs, n = _tokens(texts)
    word_at, pair_at = (np.unique(keys, return_inverse=True)[1] for keys in (tokens, pairs))
    word, pair = (counts[k][0] - counts[k][1] * deleted for k in ("word", "pair"))
    seen = word[word_at]
    before = np.roll(seen, 1)
    follows = pair[pair_at] / np.maximum(before, 1)
    bucket = np.ceil(np.log2(before + 1)).astype(np.int64)
    all_tokens = max(1, totals["tokens"] - totals["weights"] * deleted)
    return bucket, follows, seen / all_tokens, 1 / (totals["words"] + 1), seen, n


def learn_weights(rows: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights per bucket from rows of bucket, both estimates relative to an even share, and how often."""
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    weights[0] = [0, 0.9, 0.1]
    for bucket in range(BUCKETS):
        own = rows[rows[:, 0] == bucket]
        if bucket > 1:
            weights[bucket] = weights[bucket - 1]  # where nothing was seen, trust as much as one bucket below
        if not len(own):
            continue
        ratio = np.where(own[:, 1:3] == NONE, 0.0, np.exp2(own[:, 1:3] / STEPS))
        ratio = np.column_stack([ratio, np.ones(len(own))])
        for _ in range(rounds):
            share = ratio * weights[bucket]
            share *= (own[:, 3] / share.sum(1))[:, None]
            mass = share.sum(0) + [bucket > 0, 1, 1]  # no weight falls to zero
            weights[bucket] = mass / mass.sum()
    return weights


def score_texts(docs: DataFrame, doc_id: str, text: str, role: Column) -> DataFrame:
    """Score every text with a model of those whose ``role`` is not HELD_OUT.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, role``; scores are log10 probabilities of the whole text and its end.
    ``base_score`` is that of single words with half a count added. A null text
    is empty; repeated rows are scored each. Without documents to learn from,
    every word has the same probability.
    """
    chunks = write_chunks(docs.select(F.col(doc_id).alias("id"), role.alias("role"), F.col(text).alias("text")))
    counts = count_keys(chunks, _ask)
    sums = counts.filter("kind = 'word'").agg(F.sum("distinct"), F.sum(F.get("totals", F.lit(0))), F.sum(F.get("totals", F.lit(1)))).first()
    totals = dict(zip(("words", "tokens", "weights"), (x or 0 for x in sums), strict=True))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                bucket, follows, alone, even, _, _ = _estimates(batch.column("texts")[i].values, told(batch.column("told")[i].as_py()), totals, True)
                with np.errstate(divide="ignore"):
                    steps = [np.where(p > 0, np.round(STEPS * np.log2(p / even)), NONE).astype(np.int64) for p in (follows, alone)]
                rows, n = np.unique(np.column_stack([bucket, *steps]), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, rows.T), pa.array(n)], ["bucket", "follows", "alone", "n"])

    learned = with_counts(chunks.filter(F.col("role") == WEIGHTS), counts).select("texts", "told")
    tallied = learned.mapInArrow(tally, "bucket long, follows long, alone long, n long").groupBy("bucket", "follows", "alone").agg(F.sum("n"))
    # One row per bucket and pair of rounded estimates: some thousands, whatever the corpus.
    weights = learn_weights(np.array([tuple(r) for r in tallied.collect()], float).reshape(-1, 4))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                bucket, follows, alone, even, seen, n = _estimates(batch.column("texts")[i].values, told(batch.column("told")[i].as_py()), totals, False)
                mixed = np.log10(weights[bucket, 0] * follows + weights[bucket, 1] * alone + weights[bucket, 2] * even)
                base = np.log10((seen + 0.5) / (totals["tokens"] + 0.5 * (totals["words"] + 1)))
                starts, role = np.cumsum(n) - n, batch.column("role")[i].as_py()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("ids")[i].values, "held_out": np.full(len(n), role == HELD_OUT), "n_tokens": n,
                    "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts), "train_tokens": np.full(len(n), totals["tokens"]),
                    "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(mixed, starts), "role": np.full(len(n), role, np.int32),
                })

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, role int"
    return with_counts(chunks, counts).select("role", "ids", "texts", "told").mapInArrow(score, schema)
