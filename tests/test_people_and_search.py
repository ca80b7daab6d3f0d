"""Address book, quotes, search, answers, tones and raw folders on small made-up mail."""

import math
import os
import re

import pytest
from helpers import T0, listing, message

from missive.operators import activity as ACT
from missive.operators import search as SRC
from missive.operators.address_book import address_book
from missive.operators.edges import message_edges
from missive.operators.ingest import ingest_messages
from missive.operators.labels import ingest_labels, sender_tone_timeline
from missive.operators.prediction import FEATURE_COLUMNS, response_classifier, response_features
from missive.operators.quotes import recover_quoted_messages
from missive.operators.responses import answers_per_label, reply_pairs
from missive.plans import queries as Q
from missive.sources.archive import read_archive


def at(day, hour=9, month="Jan", year=2001):
    return f"Mon, {day} {month} {year} {hour:02}:00:00 +0000 (GMT)"


def test_address_book_names_people_by_their_commonest_name(spark):
    files = listing(spark, [
        ("archive/1/1.txt", message(at(1), sender='"Ray, Bo" <Bo@x.example>', to="cy@x.example", cc="CY@x.example")),
        ("archive/1/2.txt", message(at(2), sender="Bo Ray <bo@x.example>", to='" " <cy@x.example>')),
        ("archive/1/3.txt", message(date=None, sender='"Ray, Bo" <Bo@x.example>', to="new@x.example")),
        ("archive/1/3.txt", message(date=None, sender='"Ray, Bo" <Bo@x.example>', to="new@x.example"))])
    book = {r.address: r for r in address_book(ingest_messages(files)).collect()}
    assert {a: (r.display_name, r.n_spellings, r.n_messages) for a, r in book.items()} == {
        "bo@x.example": ("Ray, Bo", 2, 3), "cy@x.example": (" ", 3, 2), "new@x.example": (None, 1, 1)}
    assert (book["bo@x.example"].first_seen_at.day, book["bo@x.example"].last_seen_at.day) == (1, 2)
    assert book["new@x.example"].first_seen_at is None


@pytest.mark.parametrize("crlf", [False, True])
def test_quoted_messages_are_recovered(spark, crlf):
    mark = "-----Original Message-----"
    body = (f"From: not a quote\n\n {mark} \nsubject: first \nFROM: a\nFrom: b\nSent:\n \n\nHello\n\nthere\n{mark}\n\nno headers\n"
            f"{mark}\nTo: only headers\n{mark}")
    files = listing(spark, [("archive/1/1.txt", message(body=body, crlf=crlf)), ("archive/1/2.txt", message(body=f"x {mark}")),
                            ("archive/1/3.txt", "")])
    rows = recover_quoted_messages(files).orderBy("path", "quote_no").collect()
    assert [tuple(r) for r in rows] == [
        ("archive/1/1.txt", 1, "a", None, "", "first", "Hello\n\nthere"),
        ("archive/1/1.txt", 2, None, None, None, None, "no headers"),
        ("archive/1/1.txt", 3, None, "only headers", None, None, ""),
        ("archive/1/1.txt", 4, None, None, None, None, "")]


def test_search_ranks_by_bm25(spark):
    texts = {"archive/1/1.txt": ("Trade", "gas gas power"), "archive/1/2.txt": (None, "gas, and other words here"),
             "archive/1/3.txt": ("none", "nothing"), "archive/1/4.txt": ("Trade", "gas gas power")}
    files = listing(spark, [(p, message(subject=s, body=b)) for p, (s, b) in texts.items()] * 2)
    queries = SRC.query_words(spark.createDataFrame([(1, "Gas trade GAS"), (2, "absent")], "q int, text string"), "text")
    rows = SRC.best_matches(SRC.index_messages(files, ["gas", "trade", "absent"]), queries, 2).collect()
    words = {p: f"{s or ''} {b.replace(',', '')}".lower().split() for p, (s, b) in texts.items()}
    mean = sum(map(len, words.values())) / 4

    def score(path):
        total = 0
        for w in ("gas", "trade"):
            n, f = sum(w in t for t in words.values()), words[path].count(w)
            total += math.log(1 + (4 - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words[path]) / mean))
        return round(total, 6)

    assert sorted(map(tuple, rows)) == [(1, 1, "archive/1/1.txt", score("archive/1/1.txt")), (1, 2, "archive/1/4.txt", score("archive/1/4.txt"))]


def test_search_passes_on_only_the_best_of_each_batch(spark):
    rows = [(f"archive/1/{i:02}.txt", 5, ["gas"] * (1 + i % 3) + ["other"]) for i in range(40)] + [("archive/1/none.txt", 9, [])]
    index = spark.createDataFrame(rows, "path string, length int, hits array<string>").coalesce(2)
    queries = spark.createDataFrame([(None, "gas"), (2, "gas"), (2, "absent"), (3, "absent")], "query int, word string")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "7")
    try:
        best = SRC.best_matches(index, queries, 4)
        found = sorted((r.query or 0, r["rank"], r.path) for r in best.collect())
    finally:
        spark.conf.set(batch, before)
    often = [f"archive/1/{i:02}.txt" for i in (2, 5, 8, 11)]
    assert found == [(q, n, path) for q in (0, 2) for n, path in enumerate(often, 1)]
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(query" in plan and not re.search(r"hashpartitioning\([^)]*path", plan)
    assert SRC.best_matches(index, queries.filter("query = 3"), 4).collect() == []


def correspondence(spark):
    """a asks b twice, b answers the first; a also writes to themselves."""
    return listing(spark, [
        ("archive/1/1.txt", message(at(1), "a@x.example", "b@x.example", subject="Plan")),
        ("archive/1/2.txt", message(at(1, 10), "b@x.example", "a@x.example", subject="Re: Plan")),
        ("archive/1/3.txt", message(at(2), "a@x.example", "b@x.example, c@x.example", subject="Other", body="one two")),
        ("archive/1/4.txt", message(at(2), "a@x.example", "b@x.example", subject="Same time")),
        ("archive/1/5.txt", message(at(3), "a@x.example", "a@x.example", subject="Note")),
        ("archive/1/6.txt", message(at(4), "a@x.example", "a@x.example", subject="To do"))])


def test_features_know_only_earlier_mail(spark, scratch):
    files = correspondence(spark)
    messages = ingest_messages(files)
    edges = message_edges(messages)
    features = response_features(messages, ACT.body_word_counts(files), edges, reply_pairs(edges))
    got = {(r.path[10:11], r.recipient[0]): (r.n_entries, r.subject_length, r.body_words, r.n_prior_sent, r.n_prior_received, r.answered)
           for r in features.select(*FEATURE_COLUMNS).collect()}
    assert got == {("1", "b"): (1, 4, 2, 0, 0, True), ("2", "a"): (1, 8, 2, 0, 1, False), ("3", "b"): (2, 5, 2, 1, 1, False),
                   ("3", "c"): (2, 5, 2, 0, 0, False), ("4", "b"): (1, 9, 2, 1, 1, False),
                   ("5", "a"): (1, 4, 2, 0, 0, False), ("6", "a"): (1, 5, 2, 1, 1, False)}
    nothing_learnt = response_classifier(features, f"{scratch}/model", cutoff=T0.replace(year=1990)).collect()
    assert {r.probability for r in nothing_learnt} == {0.0} and len(nothing_learnt) == 7


def test_answers_and_tones_follow_labels(spark):
    messages = ingest_messages(correspondence(spark))
    edges = message_edges(messages)
    codes = spark.createDataFrame([(3, 1), (4, 1), (4, 2)], "category int, subcategory int")
    labels = ingest_labels(listing(spark, [
        ("archive/1/1.cats", "3,1,1\n3,1,1\n4,2,1\n4,1,1\n"), ("archive/1/3.cats", "3,1,2\n4,2,2\n"), ("archive/9/9.cats", "4,1,4\n")]), codes)
    answers = {(r.category, r.subcategory): tuple(r)[2:] for r in answers_per_label(edges, reply_pairs(edges), labels, codes).collect()}
    assert answers == {(3, 1): (3, 1, 3600.0), (4, 1): (1, 1, 3600.0), (4, 2): (3, 1, 3600.0)}
    tones = sender_tone_timeline(messages, labels).collect()
    assert [(r.sender, str(r.month), *r[2:]) for r in tones] == [("a@x.example", "2001-01-01", 2, 2, 3, None)]


def test_raw_folders_are_read_whole(spark, scratch):
    texts = {"archive/1/1.txt": "a\r\n\r\né\n\n", "archive/1/1.cats": "", "archive/2/1.txt": "no end"}
    for path, text in (texts | {"archive/1/other.log": "not mail", "elsewhere/1/1.txt": "not in the archive"}).items():
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    got = {r.path: (r.kind, r.content, r.size_bytes) for r in read_archive(spark, scratch).collect()}
    assert got == {p: ("message" if p.endswith("txt") else "labels", t, len(t.encode())) for p, t in texts.items()}


def test_many_small_files_are_read_by_few_tasks(spark, scratch):
    os.makedirs(f"{scratch}/archive/1")
    names = [f"archive/1/{i} 100%.txt" for i in range(700)]
    for name in names:
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as out:
            out.write(name)
    files = read_archive(spark, scratch)
    assert files.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted((r.path, r.content) for r in files.collect()) == sorted((name, name) for name in names)


def test_topics_hold_words_used_together(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    topics = {}
    for r in Q.topic_terms(spark, folder).collect():
        topics.setdefault(r.topic, []).append(r.term)
    posts = [set(r.terms) for r in Q.LRN.message_terms(Q.S.read_table(spark, folder, "discussion_files")).collect() if r.terms]
    lifted = 0
    for terms in topics.values():
        for i, one in enumerate(terms):
            for other in terms[:i]:
                a, b, both = (sum(map(w.issubset, posts)) for w in ({one}, {other}, {one, other}))
                lifted += both > 1.5 * a * b / len(posts)
    assert lifted >= 225 and len({t for terms in topics.values() for t in terms}) >= 50
