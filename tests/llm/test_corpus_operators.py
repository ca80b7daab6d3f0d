"""Corpus operators against brute force on small rows, odd ones included.

All texts are made up for these tests.
"""

import hashlib
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from missive.llm import language, quality_classifier, quality_rules, repeats, simhash
from missive.llm.conversations import maximal_conversations
from missive.llm.mixing import mix
from missive.llm.near_duplicates import near_duplicates
from missive.llm.packing import pack_documents
from missive.llm.statistics import statistics
from missive.llm.token_ids import WordEncoder, tokenizer_spec
from missive.llm.wavelet import WaveletMatrix, read_documents, write_token_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, size string, score string, node string, part string"


def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgéß", k=rng.randint(2, 8))) for _ in range(300)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = some(120), some(60)
    near = [" ".join(w if rng.random() > 0.02 else "new" for w in base.split()) for _ in range(12)]
    return [None, "", " \n\t", "one two", "One TWO", base, base, *near, some(40) + " " + passage, passage + "\n" + some(30), passage.upper(),
            some(9000), "a" * 3000, "x y\nx y\nx y\n" + some(60), "it's <|endoftext|> 12, ok.", *(some(80) for _ in range(10))]


@pytest.fixture(scope="module")
def rows():
    found = [(i * 7 % 101, text, f"s{i % 4}" if i % 9 else None) for i, text in enumerate(texts())]
    return [*found, found[5], (None, found[6][1], "s1"), (None, None, None), (found[9][0], "same id, another text", "s2")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    clash = ("c",) * 5  # columns named like those that the operators make
    return spark.createDataFrame([(*r, *clash) for r in rows], SCHEMA).repartition(5).cache()


@pytest.fixture
def path(spark, scratch):
    return f"{scratch}/{uuid.uuid4().hex}"


def ids_of(text, end):
    from tokenizers import Tokenizer

    tokenizer = ids_of.__dict__.setdefault("tokenizer", Tokenizer.from_str(tokenizer_spec()))
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], np.uint32)


def test_token_shards_hold_every_id_in_order(spark, docs, rows, path):
    write_token_shards(docs, path, tokenizer_spec(), shard_tokens=3000)
    got = sorted(read_documents(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter(
        (i, len(ids_of(t, 1)), zlib.crc32(ids_of(t, 1))) for i, t, _ in rows)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known)


def test_letters_that_normalising_splits_keep_their_ids():
    words = ["in", "\u0130stanbul", "\u09dc", "\u0958a", "\ufb2a", "stra\u00dfe", "end"]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    ids, _ = WordEncoder(tokenizer_spec()).encode(data, np.array([0, len(data)]), 1)
    assert ids.tolist() == ids_of(" ".join(words), 1).tolist()


@pytest.mark.parametrize("top", [3, 49_000, 70_000])
def test_wavelet_matrix_finds_tokens(top):
    ids = np.random.default_rng(top).integers(0, top, 2000).astype(np.uint32)
    matrix = WaveletMatrix(len(ids), WaveletMatrix.planes(ids))
    assert (matrix.decode() == ids).all()
    for i in range(0, len(ids), 97):
        token = int(ids[i])
        assert matrix.access(i) == token
        assert matrix.count(token, 0, i) == (ids[:i] == token).sum()
        assert matrix.find(token, matrix.count(token, 0, i)) == i
    assert matrix.find(top) == -1


def test_packing_places_each_id_once(docs, rows):
    got = pack_documents(docs, tokenizer_spec(), max_tokens=512, max_segments=6, max_loss_tokens=400).collect()
    whole = Counter((i, zlib.crc32(ids_of(t, 2))) for i, t, _ in rows)
    assert Counter((r.doc_id, r.ids_crc32) for r in got if r.length == r.doc_tokens) <= whole
    assert sum(r.length for r in got) == sum(len(ids_of(t, 2)) for _, t, _ in rows)
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        sequences.setdefault(r.sequence_id, []).append(r)
    for placed in sequences.values():
        assert [r.offset for r in placed] == np.cumsum([0] + [r.length for r in placed])[:-1].tolist()
        assert sum(r.length for r in placed) <= 512 and len(placed) <= 6 and sum(r.loss_tokens for r in placed) <= 400


def left_of(texts_):
    """What is left of (doc_id, bytes) without repeats, by brute force."""
    last = 2**63 - 1
    first = {}
    for i, b in texts_:
        for p in range(len(b) - 49):
            first[b[p:p + 50]] = min(first.get(b[p:p + 50], last), i)
    want = Counter()
    for i, b in texts_:
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < i:
                gone[p:p + 50] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])
        want[(None if i == last else i, int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).digest())] += 1
    return want


def test_repeated_passages_match_brute_force(docs, rows, path):
    want = left_of([(2**63 - 1 if i is None else i, (t or "").encode()) for i, t, _ in rows])
    got = repeats.remove_repeats(docs, path)
    assert got.columns == [c for c in docs.columns if c != "kept"] + ["n_bytes", "n_removed", "n_spans", "kept"]
    assert Counter((r.doc_id, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest()) for r in got.collect()) == want


def test_a_passage_that_many_documents_share_crowds_no_key(spark, path):
    rng = random.Random(8)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, heads = some(130), [some(40) for _ in range(30)]
    made = [(i, some(20) + rng.choice(heads) + passage + some(rng.randint(0, 40)) + "-" * (i % 3 * 60)) for i in range(1500)]
    got = repeats.remove_repeats(spark.createDataFrame(made, "doc_id long, text string").repartition(3), path)
    assert Counter((r.doc_id, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest()) for r in got.collect()) == left_of(
        [(i, t.encode()) for i, t in made])

    sink = pa.BufferOutputStream()
    rows = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in made], "text": [t for _, t in made]})
    with pa.ipc.new_stream(sink, rows.schema) as out:
        out.write_batch(rows)
    chunk = {"chunk": [0], "body": [sink.getvalue().to_pybytes()]}
    answers = repeats._answer(pa.Table.from_batches(repeats._ask(1, 50)([pa.RecordBatch.from_pydict(chunk)]))).to_pylist()
    sent = repeats._send_runs(1, 50)([pa.RecordBatch.from_pydict({**chunk, "copies": [None], "answers": [answers]})])
    runs = Counter(k for batch in sent for r in batch.to_pylist() if r["sizes"] for k in np.frombuffer(r["keys"], np.uint32).tolist())
    assert max(runs.values(), default=0) <= 1000


def test_maximal_repeats_list_all_occurrences():
    runs = np.array([list(b"xabcdefgh-"), list(b"yabcdefgh+"), list(b"zabcdef---")], np.uint8)
    row, offset, found = repeats.maximal_repeats(runs, np.array([10, 10, 10]), 5)
    groups = {(depth, tuple(sorted((int(row[k]), int(offset[k])) for k in range(a, b + 1)))) for depth, a, b in found.tolist()}
    assert groups == {(8, ((0, 1), (1, 1))), (6, ((0, 1), (1, 1), (2, 1)))}


def test_near_duplicates_match_brute_force(docs, rows, path):
    sets = []
    for _, text, _ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group))
    got = near_duplicates(docs, path).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_statistics_match_brute_force(docs, rows):
    want = Counter()
    for i, text, _ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        want[(i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))] += 1
    assert Counter(tuple(r)[:6] for r in statistics(docs).collect()) == want


def test_quality_models_tell_held_out_documents_apart(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    made = [(i, " ".join(w + ("###" if i % 3 == 0 else "") for w in rng.choices(words, k=80)), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(made, "doc_id long, text string, quality int")
    found = statistics(docs).cache()
    scores = {r.doc_id: r.score for r in quality_classifier.score(found, quality_classifier.fit(found, docs)).collect()}
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(found, docs).collect()}
    held_out = [(i, q) for i, _, q in made if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(scores[i] >= 0.3) == q for i, q in held_out]) > 0.95
    assert np.mean([kept[i] == q for i, q in held_out]) > 0.95


def test_trees_respect_their_direction():
    rng = np.random.default_rng(2)
    rows = rng.uniform(size=(2000, len(quality_rules.FEATURES)))
    at = quality_rules.FEATURES.index("symbols")
    trees = quality_rules.fit(rows, (rng.uniform(size=2000) > np.abs(rows[:, at] - 0.5)).astype(float))
    steps = np.repeat(rows[:50], 20, axis=0)
    steps[:, at] = np.tile(np.linspace(0, 1, 20), 50)
    assert (np.diff(trees.predict(steps).reshape(50, 20), axis=1) <= 1e-12).all()


def test_a_word_sums_over_all_its_segmentations():
    model = language.PieceModel(["a", "ab", "b", "▁", "▁a"], ["x"], np.array([[0.2], [0.3], [0.1], [0.15], [0.25], [1e-7]]))
    # ▁|a|b, ▁|ab and ▁a|b
    assert np.exp(model.log_chances(["ab"])[0, 0]) == pytest.approx(0.15 * 0.2 * 0.1 + 0.15 * 0.3 + 0.25 * 0.1)


def test_language_of_odd_texts(spark):
    made = [(i, ("the cat and the dog " if i % 2 else "le chat et le chien ") * 5, "en" if i % 2 else "fr") for i in range(60)]
    docs = spark.createDataFrame([*made, (100, None, "en"), (101, "12 !", None), (102, "THE DOG", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.learn(docs, language.vocabulary())).collect()}
    assert got == {**{i: lang for i, _, lang in made}, 100: "und", 101: "und", 102: "en"}


def test_a_rare_language_is_learnt(spark):
    ids = [r.id for r in spark.range(3000).orderBy(F.xxhash64("id").desc()).collect()]
    made = [(i, "le chat et le chien " if k < 20 else "the cat and the dog ", "fr" if k < 20 else "en") for k, i in enumerate(ids)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.learn(docs, language.vocabulary())).collect()}
    assert got == {i: lang for i, _, lang in made}


def test_mix_reaches_its_targets(spark, docs, rows):
    big = spark.createDataFrame([(i, "w " * (i % 17), f"s{i % 5}") for i in range(3000)], "doc_id long, text string, source string")
    taken = {}
    for r in mix(big).collect():
        assert r.copies <= 3
        taken.setdefault((r.source_size, r.target), []).append(r.copies * r.size)
    assert all(abs(sum(t) - target) < 20 for (_, target), t in taken.items())
    assert Counter(r.doc_id for r in mix(docs).collect()) == Counter(r[0] for r in rows)


def test_fingerprints_and_their_search(spark, docs, rows):
    got = simhash.edit_likeness(docs).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert Counter((r.doc_id, r.n_chars) for r in got) == Counter((i, len(t or "")) for i, t, _ in order)
    rng = random.Random(3)
    made = [rng.getrandbits(128) for _ in range(40)]
    made += [m ^ sum(1 << b for b in rng.sample(range(128), k)) for m in made[:20] for k in (1, 3, 4)]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    prints = spark.createDataFrame([(signed(m & (2**64 - 1)), signed(m >> 64)) for m in made], "low long, high long")
    found = {(r.query_low, r.low) for r in simhash.near_fingerprints(prints, prints, 3).collect()}
    low = lambda m: signed(m & (2**64 - 1))
    assert found == {(low(a), low(b)) for a in made for b in made if (a ^ b).bit_count() <= 3}


def test_only_the_longest_snapshot_of_a_chat_stays(spark):
    chat = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    turns = [(c, k, *t) for c, n in ((1, 2), (2, 3), (3, 3), (4, 1)) for k, t in enumerate(chat[:n])]
    turns += [(5, 0, "user", "hello"), (None, 0, "user", "lost")]
    got = maximal_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: r.n_turns for r in got} == {2: 3, 5: 1}


def test_empty_tables(docs, path):
    none = docs.limit(0)
    for i, df in enumerate((near_duplicates(none, f"{path}/a"), repeats.remove_repeats(none, f"{path}/b"), mix(none), statistics(none),
                            simhash.edit_likeness(none), pack_documents(none, tokenizer_spec()))):
        assert df.count() == 0, i
