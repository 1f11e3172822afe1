"""Spelling variants, token alignment and benchmark passages against plain
brute-force versions. All texts are made up for the tests."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedsmith.llm.decontamination import find_benchmark, remove_benchmark
from feedsmith.llm.jobs import tokenizer_file
from feedsmith.llm.spelling import group_variants, letter_runs
from feedsmith.llm.token_alignment import align_tokens

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(words: list[str], times: int = 10) -> dict[str, tuple]:
    """``form, root, n, n_near, form_n`` of every word, comparing all with all."""
    n = {w: k for w, k in Counter(words).items() if k >= 2 and len(w) >= 7}
    around = {w: [v for v in n if near(w, v)] for w in n}
    first = {w: min(v, key=lambda x: (-n[x], x)) for w, v in around.items() if v}
    form = {w: v for w, v in first.items() if n[v] >= times * n[w]}
    result = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        result[w] = (form.get(w), root, n[w], len(around[w]), n[form[w]] if w in form else None)
    return result


def some_words(count: int) -> list[str]:
    """Frequent words and rare spellings of them, some two and three edits away."""
    pick, words = random.Random(4), []
    for k in range(count):
        word = "".join(pick.choices("aeinorstlé÷ÿ", k=pick.randrange(6, 12)))
        words += [word] * (300 if k % 3 else 2)
        for times in (25, 2, 2, 1):
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "x", word[at] + "e"]) + word[at + 1 :]
            words += [word] * times
    return words


@pytest.mark.parametrize("cell_letters", [200_000, 400])
def test_spellings_lead_back_to_frequent_ones(spark, cell_letters):
    """Small cells spread each length over many."""
    words = some_words(60) + ["a" * 300] * 40 + ["a" * 301] * 3 + ["b" * 299 + "a"] * 2
    rows = spark.createDataFrame([(w, 1) for w in [*words, None]], "word STRING, n INT")
    found = {r.word: tuple(r)[1:] for r in group_variants(rows, cell_letters=cell_letters).collect()}
    expected = variants(words)
    assert found == expected
    assert any(e[1] not in (w, e[0]) for w, e in expected.items())


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Élan VITAL--naïve_x ŁódŹ 3abc×d"), (2, None), (3, "")], "doc_id BIGINT, text STRING")
    assert [tuple(r) for r in letter_runs(docs, least=2).collect()] == [(1, w) for w in ("Élan", "vital", "naïve", "ód", "abc×d")]


def alignment(texts: dict) -> dict:
    """``n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` by walking through both token lists."""
    byte = Tokenizer.from_file(tokenizer_file(BYTE_FILE))
    byte.encode_special_tokens = True
    piece = SentencePieceProcessor(model_file=tokenizer_file(PIECE_FILE))
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as ranks:
        spelled = {int(i): base64.b64decode(t) for t, i in map(bytes.split, ranks)}
    groups = {}
    for key, text in texts.items():
        a = [(i, spelled[i]) for i in byte.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in ((i, piece.id_to_piece(i)) for i in piece.encode(text or ""))]
        groups[key] = []
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            continue
        while a:
            one, other, ahead = [], [], 0
            while not one or ahead:
                side, tokens, sign = (one, a, 1) if ahead <= 0 else (other, b, -1)
                i, x = tokens.pop(0)
                side.append(i)
                ahead += sign * len(x)
            groups[key].append((one, other))
    links = {k: [(x, y) for one, other in g for x in one for y in other] for k, g in groups.items()}
    count = Counter(p for pairs in links.values() for p in set(pairs))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    result = {}
    for k, g in groups.items():
        text = ";".join("|".join(",".join(map(str, x)) for x in group) for group in g)
        sha = hashlib.sha256(text.encode()).hexdigest() if text else ""
        result[k] = (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links[k]),
            sum(count[p] == best[p[0]] for p in links[k]), sum(count[p] for p in links[k]), sha,
        )
    return result


def odd_texts() -> list:
    pick = random.Random(8)
    words = ["the", "réponse", "naïve", "Überraschung", "don't", "x=1;", "…", "日本語", "привет", "1234567", "antidisestablishment", "🙂🙂", "  ", "\n", "\t\t", " ", "　 ", " ", "\x1c", "<|endoftext|>", "</s>", "<0x41>", "\x00"]
    mixed = [" ".join(pick.choices(words, k=pick.randrange(1, 60))) for _ in range(60)]
    return [None, "", " ", "  ", "a ", " a", "\n", "under▁lined text", "ﬁne print", "é", *mixed, mixed[0], "word " * 30_000, "".join(pick.choices(words, k=3000))]


def test_tokens_align_as_a_walk_says(spark):
    texts = dict(enumerate(odd_texts()))
    rows = spark.createDataFrame([(k, t, 1, 2) for k, t in texts.items()], "doc_id BIGINT, text STRING, chunk INT, pair INT").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in align_tokens(rows, tokenizer_file(BYTE_FILE), tokenizer_file(PIECE_FILE)).collect()}
    expected = alignment(texts)
    assert found == expected
    assert expected[7][:2] == (0, 0) and expected[10][0] > 0


def overlap(docs: dict, items: list[tuple], window: int = 10) -> dict:
    """Places of the words found and item ids, comparing every item's windows with every place."""
    split = lambda t: WORD.findall((t or "").translate(LOWER))
    result = {}
    for key, text in docs.items():
        words, hits, names = split(text), set(), set()
        for item, wording in items:
            own = split(wording)
            n = min(window, len(own))
            for i in range(len(own) - n + 1 if own else 0):
                for j in range(len(words) - n + 1):
                    if words[j : j + n] == own[i : i + n]:
                        hits.update(range(j, j + n))
                        names |= {str(item)} - {"None"}
        result[key] = (len(words), sorted(hits), sorted(names))
    return result


def passages() -> tuple[dict, list[tuple]]:
    pick = random.Random(6)
    write = lambda n: [pick.choice(["ka", "Lo", "mi7", "né", "ßu", "ТА", "日本"]) for _ in range(n)]
    items = [(k, " ".join(write(n))) for k, n in ((1, 30), (2, 10), (10, 25), (3, 9), (4, 4))]
    items += [(5, None), (6, " .,"), (1, items[2][1]), (None, "one two three"), (7, items[0][1].upper())]
    docs = [None, "", "...", "mi7", "One--TWO, three", "one two", *(" ".join(write(n)) for n in (3, 50, 400))]
    docs += ["Before; " + items[0][1].replace(" ", ",\n") + " ... after that.", items[1][1] + items[1][1], " ".join(items[2][1].split()[3:14]), "x " * 20_000 + items[0][1], docs[9 - 1]]
    return dict(enumerate(docs)), items


@pytest.mark.parametrize("portion", [8_000_000, 60])
def test_benchmark_passages_are_found(spark, portion):
    """Small portions need several passes over the documents."""
    docs, items = passages()
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    rows = spark.createDataFrame([(k, t, 1, 2) for k, t in docs.items()], "doc_id BIGINT, text STRING, hits INT, row INT")
    found = {r.doc_id: tuple(r)[1:] for r in find_benchmark(rows, benchmark, portion=portion).collect()}
    assert found == overlap(docs, items)


def test_benchmark_passages_are_removed(spark):
    docs, items = passages()
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    rows = spark.createDataFrame([(t, k, 1, 2) for k, t in docs.items()], "text STRING, doc_id BIGINT, hits INT, row INT")
    expected = overlap(docs, items)
    clean = {r.doc_id: r for r in remove_benchmark(rows, benchmark).collect()}
    for k, (_, hits, _) in expected.items():
        words = WORD.findall((docs[k] or "").translate(LOWER))
        left = WORD.findall((clean[k].text or "").translate(LOWER))
        assert left == [w for i, w in enumerate(words) if i not in set(hits)] and tuple(clean[k])[2:] == (1, 2)
        assert hits or clean[k].text == docs[k]
    assert clean[9].text == "Before; after that."
    whole = remove_benchmark(rows, benchmark, whole=True)
    assert whole.columns == rows.columns and {r.doc_id for r in whole.collect()} == {k for k, e in expected.items() if not e[1]}


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([], "item_id BIGINT, text STRING")
    some = spark.createDataFrame([(1, "some words")], "doc_id BIGINT, text STRING")
    assert group_variants(letter_runs(none)).count() == align_tokens(none, tokenizer_file(BYTE_FILE), tokenizer_file(PIECE_FILE)).count() == 0
    assert find_benchmark(none, items).count() == 0 and [tuple(r) for r in find_benchmark(some, items).collect()] == [(1, 2, [], [])]
