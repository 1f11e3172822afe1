"""Each operator against a plain brute-force version, on rows that include
nulls, blank and long texts, repeats and columns with unlucky names, and on
an empty table. All texts are made up for the tests."""

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies
from feedsmith.llm import components, shingle_join
from feedsmith.llm.components import connected
from feedsmith.llm.jobs import archived_pages, tokenizer_file
from feedsmith.llm.language_model import ESTIMATES, HELD_OUT, WEIGHTS, score_texts
from feedsmith.llm.mixing import mix_sources, schedule
from feedsmith.llm.packing import pack_documents
from feedsmith.llm.perfect_hash import PerfectHash
from feedsmith.llm.quality import binomial_tail, judge_quality
from feedsmith.llm.quotes import build_conversations
from feedsmith.llm.sharding import assign_shards, even_tree
from feedsmith.llm.token_store import fetch, write_store
from feedsmith.llm.tokens import WordEncoder
from feedsmith.llm.vectors import _meetings, near_vectors
from feedsmith.llm.warc import read_archives, write_archives
from feedsmith.session import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, size BIGINT, start BIGINT, _bucket INT, part STRING"


def _texts() -> list[str | None]:
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "né", "ßu", "ТА", "x") for b in ("", "n", "rr", "7", ",", ".")]
    long = [" ".join(pick.choices(words, k=n)) for n in (5, 6, 40, 80, 200, 9000)]
    near = long[3].replace(" ", "\n", 3) + " one more"
    return [None, "", " \t\n", "One", "a b  c", "x\x0by\x0cz   w", *long, long[3], near, long[4].upper(), "#* " * 30, "same line\n" * 12]


@pytest.fixture(scope="module")
def docs(spark):
    langs, sources = ["en", None, "fr"], ["b", "a", None, "é"]
    rows = [(i, t, langs[i % 3], sources[i % 4], 1, 2, 3, "p") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _by_id(df, *columns):
    rows = df.select(*columns).collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: tuple(r)[1:] for r in rows}


def test_words_encode_like_whole_texts(texts):
    encoder = WordEncoder(tokenizer_file())
    odd = [*texts.values(), "e ́x", "it's <|endoftext|> I'LL", "a b\u0085c", "ΣΑΣ ΟΔΟΣ", "１２3"]
    ids, counts = encoder.encode(pa.array(odd))
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    assert counts.tolist() == [len(w) for w in whole]
    assert ids.tolist() == [i for w in whole for i in w]


def test_plain_words_are_encoded_together():
    class Counted:
        def __init__(self, real):
            self.real, self.texts = real, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.real.encode_batch_fast(texts, **options)

    encoder = WordEncoder(tokenizer_file())
    counted = encoder.tokenizer = Counted(encoder.tokenizer)
    text = " ".join(f"{'abcdefghij'[i // 100]}Q{'klmnopqrst'[i // 10 % 10]}{'uvwxyzabcd'[i % 10]}{('', ',', '.')[i % 3]}" for i in range(1000)) + " it's"
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == counted.real.encode(text, add_special_tokens=False).ids
    assert counted.texts == 2


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    assert sorted(PerfectHash.build(keys).find(keys)) == list(range(len(keys)))
    assert PerfectHash.build(keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def test_token_store_gives_back_what_was_written(docs, texts, spark):
    encoder = WordEncoder(tokenizer_file()).tokenizer
    extra = spark.createDataFrame([(None, "no key"), (3, "again")], "doc_id BIGINT, text STRING")
    store = write_store(docs.unionByName(extra, allowMissingColumns=True), tokenizer_file(), end_id=2, shard_bytes=20_000)
    found = fetch(store, spark.range(-5, 40)).collect()
    at, expected = len(encoder.encode("no key").ids) + 1, []
    for key in sorted(texts):
        ids = np.array([*encoder.encode(texts[key], add_special_tokens=False).ids, 2], "<u4")
        expected.append((key, len(ids), ids.tobytes()))
    assert sorted((r.key, r.n_tokens, bytes(r.ids)) for r in found if r.key != 3) == [e for e in expected if e[0] != 3]
    assert sorted(bytes(r.ids) for r in found if r.key == 3) == sorted(np.array([*encoder.encode(t).ids, 2], "<u4").tobytes() for t in (texts[3], "again"))
    ordered = sorted((r.start, r.n_tokens) for r in found)
    assert ordered[0][0] == at and all(a + n == b for (a, n), (b, _) in zip(ordered, ordered[1:], strict=False))


def test_packing_is_whole_tight_and_bounded(docs, texts):
    encoder = WordEncoder(tokenizer_file()).tokenizer
    rows = pack_documents(docs, tokenizer_file(), capacity=256, groups=8).collect()
    ids = {i: np.array([*encoder.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    got, filled = defaultdict(int), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.start == r.piece * 256
        got[r.doc_id] += r.length
        filled[r.sequence_id].append((r.offset, r.length))
    assert got == {i: len(x) for i, x in ids.items()}
    for places in filled.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:], strict=False)) and sum(places[-1]) <= 256
    assert len(filled) <= math.ceil(sum(map(len, ids.values())) / 256) + 1


def test_scores_match_counts_and_beat_single_words(docs, texts):
    role = F.when(F.col("doc_id") % 5 == 1, HELD_OUT).when(F.col("doc_id") % 5 == 2, WEIGHTS).otherwise(ESTIMATES)
    tokens = {i: [*WORD.findall(t.translate(LOWER)), None] for i, t in texts.items()}
    seen = Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t)
    total, distinct = sum(seen.values()), len(seen)
    scored = _by_id(score_texts(docs, "doc_id", "text", role), "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for i, t in tokens.items():
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t)
        assert scored[i][:4] == (i % 5 == 1, len(t), sum(seen[w] > 0 for w in t), total)
        assert scored[i][4] == pytest.approx(base) and -math.inf < scored[i][5] < 0
    assert scored[12][5] > scored[12][4]


@pytest.mark.parametrize("block", [shingle_join.BLOCK_SHINGLES, 3000])
def test_similar_texts_are_grouped_exactly(spark, block):
    """Small blocks send groups through every later step."""
    pick = random.Random(9)
    base = [[f"w{pick.randrange(10**6)}" for _ in range(60)] for _ in range(4)]
    rows = [(i, None if i == 0 else " ".join(base[i % 4][: 60 - i % 7] + [f"v{pick.randrange(3)}"] * (i % 3))) for i in range(60)]
    rows += [(100, "few words"), (101, "Few  WORDS"), (102, ""), (103, "few")]
    sets = {}
    for i, t in rows:
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = shingle_join.join_similar(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), block=block)
    assert _by_id(found, "doc_id", "n_shingles", "component_id") == {i: (len(sets[i]), root[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(70, 60), (60, 70)], "a BIGINT, b BIGINT")
    assert _by_id(connected(chain), "node", "root") == {i: (0,) for i in range(1, 51)} | {70: (60,)}


def test_components_of_small_parts_need_few_rounds(spark, monkeypatch):
    """A chain scattered over many partitions: tasks that read several of them join their links."""
    rounds = []
    settled = components._settled
    monkeypatch.setattr(components, "_settled", lambda links: rounds.append(1) or settled(links))
    chain = spark.range(1, 400).select("id", (F.col("id") + 1).alias("next")).repartition(96, "id")
    assert _by_id(connected(chain), "node", "root") == {i: (1,) for i in range(2, 401)}
    assert len(rounds) <= 4


def test_vectors_link_as_brute_force_says(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    vectors = [(centres[i % 6] + rng.normal(size=12) * 0.06).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200 + i, vectors[0], 0) for i in range(4)]
    odd = [None, [], [0.0] * 12, [1.0, None] * 6, [math.nan] * 12, [math.inf] * 12, vectors[0][:11]]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, vectors[0], None)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, k in rows if i < 300}
    label = {i: k for i, _, k in rows}
    links = {i: {j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98} for i in unit}
    got = _by_id(near_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")), "vec_id", "n_links", "component_id", "kept")
    assert {i: g[0] for i, g in got.items()} == {i: len(links.get(i, ())) for i in got} and any(links.values())
    assert all(got[j][1] == got[i][1] for i in links for j in links[i]) and all(g[2] == (g[1] == i) for i, g in got.items())


def test_vectors_are_sent_once_per_block_and_meet_across_blocks(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(2, 12))[np.arange(400) % 2] + rng.normal(size=(400, 12)) * 0.08).tolist()
    df = spark.createDataFrame([(i, v, i % 3 % 2) for i, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")
    columns = ("vec_id", "n_links", "component_id", "kept")
    whole, cut = (_by_id(near_vectors(df, block=b), *columns) for b in (10**6, 16 * 50))
    assert whole == cut and any(links for links, *_ in whole.values())

    kinds = df.select(F.col("vec_id").alias("kind"), F.lit(1).cast("long").alias("copies"), F.col("embedding").alias("v"), F.col("label").cast("long").alias("group"))
    met = _meetings(kinds, 50).groupBy("group").agg(F.count_distinct("kind").alias("vectors"), F.count(F.lit(1)).alias("sent")).collect()
    assert {(r.vectors, r.sent) for r in met} == {(267, 267 * 6), (133, 133 * 3)}


def test_quality_counts_match_plain_loops(docs, texts, spark):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id BIGINT, quality INT")
    got = _by_id(judge_quality(docs, none), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
    for i, t in texts.items():
        w = WORD.findall(t)
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        twice = Counter(windows)
        repeated = len({k + j for k, x in enumerate(windows) if twice[x] > 1 for j in range(5)})
        lines = [x for x in t.split("\n") if WORD.search(x)]
        failed = len(w) < 10 or 100 * repeated > 20 * len(w)
        assert got[i] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), repeated, failed, not failed, "none"), i


def test_few_labels_still_reject_junk(spark):
    """One stratum proves its own rule, two are too small for that and one has no labels."""
    rows = []
    for i in range(1500):
        lang = "en" if i < 1100 else "fr" if i < 1300 else "math" if i < 1400 else None
        junk = i % 10 == 0
        signs = "#$%#$%#$%" if junk else "<" if lang == "math" else ""
        rows.append((i, " ".join(f"w{(i + 1) * k}" for k in range(1, 20)) + signs, lang, None if lang is None else int(not junk)))
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, quality INT")
    got = _by_id(judge_quality(docs, docs.select("doc_id", "quality")), "doc_id", "base_failed", "kept", "rule")
    assert {lang: {got[i][2] for i, _, of, _ in rows if of == lang} for lang in ("en", "fr", "math", None)} == {
        "en": {"own"}, "fr": {"shared"}, "math": {"shared"}, None: {"shared"}
    }
    kept = {lang: Counter((i % 10 == 0, got[i][1]) for i, _, of, _ in rows if of == lang) for lang in ("en", "fr", "math", None)}
    assert not any(base for base, *_ in got.values())
    for lang, found in kept.items():
        assert found[True, True] == 0 and found[False, False] <= 0.01 * found[False, True], lang


def test_binomial_tail(spark):
    cases = [(0, 40), (1, 200), (3, 700), (20, 2500), (90, 10_000)]
    rows = spark.createDataFrame(cases, "k BIGINT, n BIGINT").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for r in rows:
        assert r.p == pytest.approx(sum(math.comb(r.n, j) * 0.01**j * 0.99 ** (r.n - j) for j in range(r.k + 1)), rel=1e-6)


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 50), s) for i in range(900) for s in [["b", "a", None, "c"][min(3, i % 9)]]]
    got = mix_sources(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")).collect()
    assert len(got) == 900 and all(r["size"] == r.doc_id % 50 and 0 <= r.taken <= 3 * r["size"] for r in got)
    source, taken, size, target = {r[0]: r[2] for r in rows}, Counter(), Counter(), {}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r["size"]
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for s, t in target.items():
        assert t <= 3 * size[s] and taken[s] == pytest.approx(t, rel=0.08)


def test_small_sources_get_all_their_slots(spark):
    rows = [(i, 300_000 if i <= 3 else 100, 300_000.0 if i <= 3 else 300.0, 2344 if i <= 3 else 1) for i in range(1, 54)]
    got = schedule(spark.createDataFrame(rows, "source_no INT, source_size BIGINT, target DOUBLE, blocks BIGINT"), 128, 3).collect()
    assert Counter(r.source_no for r in got) == {i: 2344 if i <= 3 else 3 for i in range(1, 54)}
    assert len({r.slot for r in got}) == len(got)


def test_a_new_shard_only_takes_rows(docs):
    rows = assign_shards(docs.unionByName(docs.limit(3)), "doc_id", even_tree(8), even_tree(9)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == docs.count() + 3


def test_archives_round_trip(spark, tmp_path):
    bodies = ["<p>é</p>", None, "", "<p>é</p>", "long " * 20_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i} \r\ny", b) for i, b in enumerate(bodies)], "page_id BIGINT, url STRING, html STRING")
    write_archives(pages, str(tmp_path))
    got = {int(r.record_id.split(":")[-1]): r for r in read_archives(spark, str(tmp_path)).collect()}
    for i, b in enumerate(bodies):
        body, first = (b or "").encode(), next(k for k, x in enumerate(bodies) if (x or "") == (b or ""))
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode() and got[i].payload_bytes == len(body)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", f"urn:page:{first}"))
        assert got[i].payload == (body if first == i else None)
    revisits = read_archives(spark, str(tmp_path), payload=False).filter("record_type = 'revisit' and target_uri like 'http://x/%'")
    assert revisits.count() == 2 and "payload" not in revisits.columns


def test_replies_follow_what_they_quote(spark):
    rows = [
        (5, 1, "Shall we meet?\nOn Monday perhaps."), (7, 2, "Monday is fine.\n\nOn 3 May, Ana wrote:\n> Shall we  meet?\n> On monday perhaps."),
        (6, 3, "> Monday is fine.\n>\n> > Shall we meet? On Monday perhaps.\nGood."), (8, 4, "Thanks"), (9, 5, "Thanks"), (10, 6, "> Thanks\nWelcome"),
        (11, 0, "> Good."), (12, 7, None), (None, 8, "lost"), (12, 7, None),
        (13, 8, "> Good.\nThanks"), (14, 9, "> Thanks\n> > Good.\nYou are welcome"),
    ]
    got = _by_id(build_conversations(spark.createDataFrame(rows, "message_id BIGINT, sent BIGINT, text STRING")), "message_id", "conversation_id", "position", "parent_id", "text")
    assert got[5][:3] == (5, 0, None) and got[7] == (5, 1, 5, "Monday is fine.") and got[6] == (5, 2, 7, "Good.")
    assert got[10] == (9, 1, 9, "Welcome") and got[11] == (11, 0, None, "") and got[12] == (12, 0, None, "") and len(got) == 10
    assert got[13] == (5, 3, 6, "Thanks") and got[14] == (5, 4, 13, "You are welcome")


def test_repeated_words_keep_their_replies(spark):
    """A conversation that occurs twice, and a signature that says less than the words above it."""
    talk = ["Is it open?", "> Is it open?\nFrom nine.", "> From nine.\n> > Is it open?\nThanks"]
    rows = [(10 * copy + i, 10 * copy + i, t) for copy in (1, 2) for i, t in enumerate(talk)]
    signed = "\n\nAna of the long and winding road"
    rows += [(30, 30, "Lunch?" + signed), (31, 31, "Rain." + signed), (32, 32, "> Lunch?\n>\n> Ana of the long and winding road\nYes")]
    rows += [(40, 40, "Hello"), (41, 40, "Hello"), (42, 41, "> Hello\nOne"), (43, 41, "> Hello\nTwo")]
    got = _by_id(build_conversations(spark.createDataFrame(rows, "message_id BIGINT, sent BIGINT, text STRING")), "message_id", "conversation_id", "position", "parent_id")
    assert {i: got[i] for i in range(10, 13)} == {10: (10, 0, None), 11: (10, 1, 10), 12: (10, 2, 11)}
    assert {i: got[i] for i in range(20, 23)} == {20: (20, 0, None), 21: (20, 1, 20), 22: (20, 2, 21)}
    assert got[32] == (30, 1, 30) and got[42] == (41, 1, 41) and got[43] == (41, 2, 41)


def test_near_copies_leave_one_row(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, a), (1, a), (2, a + " more"), (3, b), (3, a + " again"), (4, None), (4, None), (5, None), (None, b), (3, "quite different words")]
    left = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, a), (3, b), (4, None), (5, None), (3, "quite different words")], key=str)


def test_empty_tables_give_empty_results(docs, spark):
    none, labels = docs.filter("doc_id < 0"), spark.createDataFrame([], "doc_id BIGINT, quality INT")
    store = write_store(none, tokenizer_file(), end_id=2)
    results = [
        fetch(store, spark.range(3)), pack_documents(none, tokenizer_file()), score_texts(none, "doc_id", "text", F.lit(0)), judge_quality(none, labels),
        shingle_join.join_similar(none), mix_sources(none), assign_shards(none, "doc_id", even_tree(2)),
        near_vectors(spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")),
        build_conversations(spark.createDataFrame([], "message_id BIGINT, sent BIGINT, text STRING")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_every_stretch_of_the_mix_is_near_the_targets(spark):
    sizes = {1: 40_000, 2: 25_000, 3: 15_000, 4: 5_000}
    sources = spark.createDataFrame([(i, n, float(n), n // 100) for i, n in sizes.items()], "source_no INT, source_size BIGINT, target DOUBLE, blocks BIGINT")
    order = [r.source_no for r in sorted(schedule(sources, 100, 3).collect())]
    for start in range(0, len(order) - 100, 10):
        held = Counter(order[start : start + 100])
        assert all(abs(held[i] - 100 * n / sum(sizes.values())) <= 4 for i, n in sizes.items())


def test_documents_appear_in_balance(spark):
    """Three sources of equal size and weight, each document taken once."""
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('w ', 100) text", "cast(id % 3 as string) source")
    rows = [r for r in mix_sources(docs, weights=(1,)).collect() if r.first_slot is not None]
    assert len(rows) > 2900
    for upto in (200, 600, 1200, 1800):
        seen = Counter(r.doc_id % 3 for r in rows if r.first_slot < upto)
        assert max(seen.values()) - min(seen.values()) <= 8


def test_pages_without_an_id_are_archived(spark):
    folder = new_folder(spark, "pages_job")
    rows = [(1, "http://a", "same"), (2, "http://b", "same"), (None, "http://c", "other"), (3, None, None)]
    spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING").write.parquet(f"{folder}/pages.parquet")
    got = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in archived_pages(spark, folder).collect()), key=str)
    assert got == [(1, 4, "response", None), (2, 4, "revisit", 1), (3, 0, "response", None), (None, 5, "response", None)]
