"""Encoding texts with a given tokenizer, fast on repeated words."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are encoded in slices of about this many bytes, to bound memory.
SLICE_BYTES = 4_000_000
# Words whose ids a worker process remembers.
REMEMBERED_WORDS = 600_000
# Plain words encoded as one text.
WORDS_PER_RUN = 1000
PUNCTUATION = frozenset(".,;:!?")


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    Only for tokenizers whose tokens never span white space and do not depend
    on neighbouring words; the ids are then those of the whole text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Which ids close a run of letters or of punctuation, if the tokenizer marks those.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closing = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.slots: dict[str, int] = {}
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def _encode_words(self, words: list[str], parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words``, one word after another, and how many each word has.

        The first words, of at least so many ``parts``, are encoded as a few long
        texts, which is faster. Tokens that close a part tell the words apart; if
        there are as many as expected, each word has just its parts.
        """
        plain = len(parts) if self.closing.any() else 0
        runs = [" ".join(words[i : min(i + WORDS_PER_RUN, plain)]) for i in range(0, plain, WORDS_PER_RUN)]
        flat = _flat([e.ids for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)])
        closed = np.flatnonzero(self.closing[flat])
        if len(closed) != parts[:plain].sum():
            plain, flat = 0, flat[:0]
        lengths = np.diff(closed[np.cumsum(parts[:plain]) - 1], prepend=-1)
        single = [e.ids for e in self.tokenizer.encode_batch_fast(words[plain:], add_special_tokens=False)]
        return np.concatenate([flat, _flat(single)]), np.concatenate([lengths, np.fromiter(map(len, single), np.int64, len(single))])

    def _slots(self, words: list[str]) -> np.ndarray:
        """Where the ids of ``words`` are kept; valid until the next call."""
        slots = np.fromiter(map(self.slots.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(slots < 0)
        parts = np.fromiter((_plain_parts(words[i]) for i in unknown.tolist()), np.int64, len(unknown))
        unknown = np.concatenate([unknown[parts > 0], unknown[parts == 0]])
        new = [words[i] for i in unknown.tolist()]
        flat, lengths = self._encode_words(new, parts[parts > 0])
        n = len(self.slots)
        self.starts, self.lengths = (_room(a, n + len(new)) for a in (self.starts, self.lengths))
        self.ids = _room(self.ids, self.used + len(flat))
        self.starts[n : n + len(new)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[n : n + len(new)] = lengths
        self.ids[self.used : self.used + len(flat)] = flat
        slots[unknown] = np.arange(n, n + len(new))
        if n + len(new) <= REMEMBERED_WORDS:
            self.used += len(flat)
            self.slots.update(zip(new, range(n, n + len(new)), strict=True))
        return slots

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, one text after another, and how many each text has."""
        words = pc.ascii_split_whitespace(texts)
        offsets = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        slots = self._slots(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        lengths = self.lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.starts[slots] - ends[:-1], lengths)
        at += np.arange(len(at))
        return self.ids[at], np.diff(ends[offsets - offsets[0]])


def _plain_parts(word: str) -> int:
    """1 for a word of letters A-Z, 2 if a punctuation mark follows them, 0 for any other."""
    if not word.isascii():
        return 0
    return 1 if word.isalpha() else 2 if word[-1:] in PUNCTUATION and word[:-1].isalpha() else 0


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.uint32, sum(map(len, lists)))


def _room(a: np.ndarray, size: int) -> np.ndarray:
    return a if size <= len(a) else np.concatenate([a, np.zeros(max(size - len(a), len(a)), a.dtype)])


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and tokenizer file."""
    return WordEncoder(path)


def vocabulary_size(path: str) -> int:
    return word_encoder(path).tokenizer.get_vocab_size(with_added_tokens=True)


def text_slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows of about ``limit`` text bytes; null texts become empty."""
    texts = pc.fill_null(batch.column(text).cast(pa.string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(at, to - at), texts.slice(at, to - at)
        at = to


def encode_documents(batches: Iterator[pa.RecordBatch], text: str, path: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows with the ids of their text, ``end_id`` appended, as unsigned 32-bit numbers."""
    encoder = word_encoder(path)
    for batch in batches:
        for rows, texts in text_slices(batch, text):
            ids, counts = encoder.encode(texts)
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            yield rows, np.split(ids, (ends + np.arange(1, len(ends) + 1))[:-1])
