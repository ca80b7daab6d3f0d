"""What steps over large mail write and move between tasks, on small made-up tables."""

import datetime as dt
import os

from missive.operators import graph as G
from missive.operators import groups as GR
from missive.operators import prediction as P
from missive.operators import responses as R
from missive.operators import similarity as SIM
from missive.plans import jobs as J
from missive.session import stored

START = dt.datetime(2001, 1, 1)
EDGES = "path string, sent_at timestamp, subject string, sender string, recipient string"
PAIRS = "initial_path string, response_path string, initial_sent_at timestamp, response_sent_at timestamp"


def watch(monkeypatch, module):
    """The tables that ``module`` writes from now on, by name."""
    tables = {}

    def write(df, path):
        tables[os.path.basename(path)] = stored(df, path)
        return tables[os.path.basename(path)]

    monkeypatch.setattr(module, "stored", write)
    return tables


def test_links_shrink_while_components_are_found(spark, monkeypatch):
    tables = watch(monkeypatch, G)
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(300)] + [("hub", f"leaf{i:03}") for i in range(200)]
    nodes = sorted({n for link in links for n in link} | {"alone"})
    got = G.component_labels(spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(links, "a string, b string"))
    assert {tuple(r) for r in got.collect()} == {(n, "c000" if n < "d" and n[0] == "c" else n if n == "alone" else "hub") for n in nodes}
    left = [tables[f"links-{i}"].count() for i in range(sum(name.startswith("links-") for name in tables))]
    assert left[0] == 500 and left[-1] == 0 and sum(left) < 3 * left[0]


def test_chain_rounds_read_only_links_that_go_on(spark, monkeypatch):
    tables = watch(monkeypatch, G)
    at = lambda i: START + dt.timedelta(hours=i)
    rows = [(f"m{i}", f"m{i + 1}", at(i), at(i + 1)) for i in range(4)] + [(f"x{i}", f"y{i}", at(0), at(1)) for i in range(20)]
    pairs = spark.createDataFrame(rows, PAIRS)
    got = G.response_chains(pairs, G.reply_threads(pairs))
    assert {r.thread_id: r.max_depth for r in got.collect()} == {"m0": 4, **{f"x{i}": 1 for i in range(20)}}
    assert [tables[f"depth={d}"].count() for d in range(1, 6)] == [24, 3, 2, 1, 0]


def test_core_rounds_move_numbers_not_addresses(spark, monkeypatch):
    tables = watch(monkeypatch, GR)
    edges = spark.createDataFrame([(a, b) for a in "abcd" for b in "abcd" if a < b] + [("d", "e")], "sender string, recipient string")
    assert {tuple(r) for r in GR.core_numbers(edges).collect()} == {("a", 3), ("b", 3), ("c", 3), ("d", 3), ("e", 1)}
    assert {dict(t.dtypes)["node"] for t in tables.values()} == {"bigint"}


def test_near_duplicates_write_each_distinct_body_once(spark, monkeypatch):
    tables = watch(monkeypatch, SIM)
    body = " ".join(f"w{i}" for i in range(60))
    texts = [body, body, body + " more", "something else entirely here now"]
    files = spark.createDataFrame([(f"{i}", f"Subject: x\n\n{text}") for i, text in enumerate(texts)], "path string, content string")
    got = {(r.path_a, r.path_b): round(r.similarity, 6) for r in SIM.near_duplicate_messages(files).collect()}
    assert got == {("0", "1"): 1.0, ("0", "2"): round(56 / 57, 6), ("1", "2"): round(56 / 57, 6)}
    assert tables["sets"].count() == 3 and dict(tables["bands"].dtypes) == {"id": "bigint", "band": "bigint"}


def exchanges(df, capsys) -> list[str]:
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]


def test_substrings_move_without_their_subjects(spark, capsys):
    edges = spark.createDataFrame([("1", START, "a", "x", "y")], EDGES)
    assert any("hashpartitioning(hash#" in line for line in exchanges(R.matching_subjects(edges, edges, 0), capsys))


def test_the_reply_report_is_compressed(spark, scratch):
    row = ("1", "s", "a", "b", "2", 5)
    pairs = spark.createDataFrame([row], "initial_path string, subject string, sender string, recipient string, response_path string, response_seconds long")
    assert [tuple(r) for r in J.write_reply_report(pairs, scratch).collect()] == [row]
    assert [f for f in os.listdir(f"{scratch}/reply_report") if f.startswith("part-") and not f.endswith(".txt.gz")] == []


def test_prior_mail_is_counted_without_subjects(spark, monkeypatch):
    seen, count = [], P.with_prior_mail
    monkeypatch.setattr(P, "with_prior_mail", lambda edges: seen.extend(edges.columns) or count(edges))
    empty = lambda schema: spark.createDataFrame([], schema)
    messages = empty("path string, to_addrs array<string>, cc_addrs array<string>, bcc_addrs array<string>")
    pairs = empty(PAIRS + ", recipient string")
    assert P.response_features(messages, empty("path string, n_words int"), empty(EDGES), pairs).isEmpty()
    assert "subject_length" in seen and "subject" not in seen
