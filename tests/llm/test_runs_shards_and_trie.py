"""Periodic runs, shards and the conversation trie against brute force.

All texts and chat turns are made up for these tests.
"""

import random
import re
import uuid
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from missive.llm import prefix_trie, queries, sharding
from missive.llm.periodic import periodic_runs
from missive.llm.prefix_trie import conversation_trie
from missive.llm.sharding import minimax_cuts, write_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture
def path(scratch):
    return f"{scratch}/{uuid.uuid4().hex}"


def runs_of(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + q - start >= max(12, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def test_periodic_runs_match_brute_force(spark):
    rng = random.Random(4)

    def looping():
        words = [rng.choice("ab") if rng.random() < 0.5 else f"wörd{rng.randrange(9)}" for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 40)
            for i in range(at + period, min(len(words), at + 5 * period)):
                words[i] = words[i - period]
        return rng.choice([" ", "\n", " \t "]).join(words)

    texts = [None, "", " \n", "one", "a " * 5000, "a b " * 6, "a " * 11, "x y " * 12, *(looping() for _ in range(300))]
    rows = [(i, t, "old", "old") for i, t in enumerate(texts)] + [(4, texts[4], "old", "old"), (None, "z " * 20, "old", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(3)
    got = Counter((r.doc_id, r.text, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs(docs).collect())
    want = Counter()
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        found = runs_of(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for s, n, q in found for k in range(s + q, s + n)}
        want[i, text, len(words), tuple(found), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert got == want
    assert periodic_runs(docs.limit(0)).collect() == []


def test_cuts_have_the_smallest_capacity():
    rng = random.Random(1)

    def least(sizes, shards):
        if not sizes:
            return 0
        if shards == 0:
            return float("inf")
        return min(max(sum(sizes[:n]) if n > 1 else 0, least(sizes[n:], shards - 1)) for n in range(1, len(sizes) + 1))

    for _ in range(300):
        sizes = tuple(rng.choice([1, 2, 3, 9, 40]) for _ in range(rng.randint(0, 8)))
        shards = rng.randint(1, 4)
        ends = minimax_cuts(list(sizes), shards)
        assert len(ends) == shards and ends == sorted(ends) and ends[-1] == len(sizes)
        assert max((sum(sizes[a:b]) for a, b in zip([0, *ends], ends) if b > a + 1), default=0) == least(sizes, shards)


def test_shards_hold_every_row_with_equal_texts_together(spark, path, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", 150)
    rng = random.Random(2)
    texts = [None, "", *("é" * rng.randint(1, 60) + str(i) for i in range(900)), *["a copy that a third of all rows hold"] * 450]
    rows = [(None if i % 97 == 0 else i, t, "old", "old") for i, t in enumerate(texts)] + [(5, texts[5], "old", "old")] * 3
    got = write_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string, slot string"), path, 7)
    assert got.columns == ["doc_id", "text", "slot", "shard"]
    got = got.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    slots, homes, sizes = defaultdict(list), defaultdict(set), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        homes[r.text or ""].add(r.shard)
        sizes[r.shard] += len((r.text or "").encode()) + sharding.ROW_BYTES
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(h) for h in homes.values()} == {1}
    hot, *others = sorted(sizes.values(), reverse=True)
    assert len(others) == 6 and hot >= 450 * (36 + sharding.ROW_BYTES) and others[0] < 1.03 * others[-1]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert write_shards(empty, path + "-empty", 7).collect() == []


def nodes_of(conversations):
    """The trie by brute force; ``conversations`` maps conv_id to its (role, text) turns."""
    members, children, leaves, saved = defaultdict(list), defaultdict(set), {}, {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(WORD.findall(node[-1][1])) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    hashed = lambda node: sha256(",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node)).encode()).hexdigest()
    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], hashed(n))
                   for n, m in members.items())


@pytest.mark.parametrize("task_turns, task_paths", [(300_000, 1_000), (40, 7)])
def test_trie_matches_brute_force(spark, path, monkeypatch, task_turns, task_paths):
    monkeypatch.setattr(prefix_trie, "TASK_TURNS", task_turns)
    monkeypatch.setattr(prefix_trie, "TASK_PATHS", task_paths)
    monkeypatch.setattr(prefix_trie, "HASHED_IDS", 30)
    rng = random.Random(6)
    turns = [("user", "hi there"), ("user", ""), ("bot", "hi there"), ("bot", "so it is")]
    made = {c: tuple(rng.choice(turns) for _ in range(rng.choice([1, 2, 3, 5, 8]))) for c in range(-3, 250)}
    made |= {c: (turns[0], turns[3], turns[0]) for c in range(300, 420)}
    made[500] = tuple(turns[i % 4] for i in range(150))
    made[501] = made[500][:60]
    rows = [(c, i, role, text or None) for c, said in made.items() for i, (role, text) in enumerate(said)] + [(None, 1, "user", "lost")]
    rng.shuffle(rows)
    made |= {600: (), 601: ()}
    got = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), path,
                            spark.createDataFrame([(c,) for c in (None, 1, 600, 601, 601)], "conv_id long"))
    assert Counter(map(tuple, got.collect())) == nodes_of(made)


def test_trie_of_odd_turns(spark, path):
    rows = [(1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 5, "", ""), (2, 7, "user", "b")]
    odd = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    first, second = ("", ""), ("user", "b")
    assert Counter(map(tuple, conversation_trie(odd, path).collect())) == nodes_of({1: (first, second, second), 2: (first, second)})
    assert conversation_trie(odd.limit(0), path + "-empty").collect() == []


def test_query_lists_all_documents_in_shards(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = queries.corpus_shards(spark, folder)
    assert got.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert got.agg(F.min("shard"), F.max("shard")).first() == (0, 39)
