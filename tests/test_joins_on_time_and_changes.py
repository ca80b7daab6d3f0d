"""Time joins, archive states, mailbox files, headers and sketches against
plain-Python versions. Texts and addresses are made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import mail_model
import pyarrow.parquet as pq
import pytest
from helpers import listing

from missive.operators import activity as ACT
from missive.operators import header_table as HT
from missive.operators import responses as R
from missive.operators import sketches as SK
from missive.operators import suggestions as SG
from missive.operators import timejoins as TJ
from missive.operators.changes import archive_changes
from missive.operators.edges import message_edges
from missive.operators.ingest import ingest_messages
from missive.sources.mailbox import read_mailboxes, write_mailboxes

START = dt.datetime(2001, 1, 1)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    """(listing rows, parsed messages as a table, messages by the model)"""
    path = f"{data_dir}/odd/mail_files.parquet"
    rows = pq.read_table(path).to_pylist()
    model = mail_model.ingest((r["path"], r["content"], r["modified_at"]) for r in rows)
    return rows, ingest_messages(spark.read.parquet(path)).cache(), model


@pytest.mark.parametrize("many", [0, 30, 10**6])
def test_subjects_match_by_hash_as_by_comparison(spark, many):
    rng = random.Random(many)
    subject = lambda: rng.choice(["", "Re: "]) + "".join(rng.choices("abä ", k=rng.randint(0, 6)))
    rows = {(i, START, subject(), *rng.choice([("a", "b"), ("b", "a"), ("c", "a"), ("a", "c"), ("a", "a")])) for i in range(400)}
    edges = spark.createDataFrame(sorted(rows), "path string, sent_at timestamp, subject string, sender string, recipient string")
    want = {(s, r, x, y) for _, _, x, s, r in rows for _, _, y, s2, r2 in rows if (s2, r2) == (r, s) and x in y}
    got = R.matching_subjects(edges, edges, many).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == want


def test_every_heavy_recipient_appears(spark):
    rows = [("busy%02d" % (i % 30),) for i in range(3000)] + [("rare%d" % i,) for i in range(100)]
    got = ACT.approx_top_recipients(spark.createDataFrame(rows, "recipient string")).collect()
    assert [r.rank for r in got] == list(range(1, 31)) and {r.recipient for r in got} == {f"busy{i:02d}" for i in range(30)}
    few = ACT.approx_top_recipients(spark.createDataFrame(rows[:5], "recipient string")).collect()
    assert len(few) == 5


def test_latest_event_before_each_row(spark):
    rng = random.Random(3)
    at = lambda: START + dt.timedelta(hours=rng.randint(0, 400))
    rows = [(i, rng.choice(["x", "y", "z", None]), at()) for i in range(300)]
    events = [(rng.choice(["x", "y", "w"]), (at(), f"p{i}", i % 5)) for i in range(120)]
    got = TJ.join_latest_before(spark.createDataFrame(rows, "id long, who string, sent_at timestamp"),
                                spark.createDataFrame(events, "who string, event struct<at: timestamp, path: string, tone: int>"), "who")
    want = {i: max((e for w, e in events if w == who and e[0] < t), default=None) for i, who, t in rows}
    assert {r.id: r.latest and tuple(r.latest) for r in got.collect()} == want and got.count() == len(rows)


def test_last_tone_on_odd_mail(spark, odd):
    _, messages, model = odd
    rng = random.Random(1)
    labels = [(m["message_key"], rng.choice([3, 4, 4]), rng.randint(1, 4), rng.randint(1, 4))
              for m in model.values() for _ in range(rng.randint(0, 3))]
    weights = defaultdict(Counter)
    for key, category, tone, frequency in labels:
        if category == 4:
            weights[key][tone] += frequency
    toned = defaultdict(list)
    for m in model.values():
        if m["sender"] is not None and m["sent_at"] and weights[m["message_key"]]:
            sums = weights[m["message_key"]]
            toned[m["sender"]].append((m["sent_at"], m["path"], min(sums, key=lambda t: (-sums[t], t))))
    want = Counter()
    for e in mail_model.edges(model):
        if e["sent_at"]:
            last = max((t for t in toned[e["recipient"]] if t[0] < e["sent_at"]), default=(None,) * 3)
            want[e["path"], e["recipient"], last[2], last[1], last[0]] += 1
    table = spark.createDataFrame(labels, "message_key string, category int, subcategory int, frequency int")
    got = TJ.recipient_last_tone(message_edges(messages), messages, table)
    assert Counter((r.path, r.recipient, r.last_tone, r.last_tone_path, r.last_tone_at) for r in got.collect()) == want


def test_overlapping_sessions(spark):
    rng = random.Random(5)
    people = "abcdef"
    sessions = []
    for who in people:
        at = START
        for _ in range(rng.randint(1, 60)):
            at += dt.timedelta(minutes=rng.randint(31, 900))
            end = at + dt.timedelta(minutes=rng.choice([0, 0, 29, 60, 1500]))
            sessions.append((who, at, end, 1))
            at = end
    edges = [(a, b) for a in people for b in people if rng.random() < 0.4] * 2
    want = Counter()
    for a, s1, e1, _ in sessions:
        for b, s2, e2, _ in sessions:
            if a < b and ((a, b) in edges or (b, a) in edges) and max(s1, s2) <= min(e1, e2):
                want[a, b, s1, s2, int((min(e1, e2) - max(s1, s2)).total_seconds())] += 1
    got = TJ.overlapping_sessions(
        spark.createDataFrame(sessions, "sender string, session_start timestamp, session_end timestamp, n_messages long"),
        spark.createDataFrame(edges, "sender string, recipient string"))
    assert Counter(map(tuple, got.collect())) == want


def test_changes_between_two_states(spark):
    rng = random.Random(7)
    state = lambda: {f"archive/{rng.randint(1, 3)}/{i}.txt": rng.choice(["", "x", "same", f"text {i}"]) for i in range(200) if rng.random() < 0.7}
    before, after = state(), state()
    lost, new = ({p: c for p, c in a.items() if p not in b} for a, b in ((before, after), (after, before)))
    want = {p: ("unchanged" if before[p] == after[p] else "changed", None) for p in before.keys() & after.keys()}
    for single, others, word in ((lost, new, "removed"), (new, lost, "added")):
        for p, c in single.items():
            home = min((q for q, d in others.items() if d == c), default=None)
            want[p] = ("moved", home) if home else (word, None)
    tables = [spark.createDataFrame(sorted(s.items()), "path string, content string") for s in (before, after)]
    got = archive_changes(*tables).collect()
    assert {r.path: (r.status, r.other_path) for r in got} == want and len(got) == len(want)


def test_mailbox_files_read_back_exactly(spark, odd, scratch):
    rows, _, _ = odd
    odd_ends = ["", "\n", "\n\n", "From me", "From me\n\n", ">From\n>>From x\nFrom ", "a\r\nFrom b\r\n\r\n", "é\n \nFrom\n", "x\rFrom y", "\nFrom z"]
    files = {r["path"]: r["content"] for r in rows} | {f"archive/04/a b%{i}.txt": c for i, c in enumerate(odd_ends)}
    for _ in range(2):  # a second run repeats nothing
        write_mailboxes(spark.createDataFrame(sorted(files.items()), "path string, content string").coalesce(1), f"{scratch}/mail")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_mailboxes(spark, f"{scratch}/mail")
        assert found.rdd.getNumPartitions() > 20  # large files are read in pieces
        got = found.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(files) and {r.path: r.content for r in got} == files
    assert {r.folder for r in got if "a b" in r.path} == {"04"}
    # Between messages, and only there, a line starts with "From ".
    written = "".join(open(os.path.join(at, name), encoding="utf-8", newline="").read()
                      for at, _, names in os.walk(f"{scratch}/mail") for name in names if name.endswith(".txt"))
    assert sum(line.startswith("From ") for line in written.split("\n")) == len(files)


def headers_of(content):
    lines = []
    for line in content.replace("\r\n", "\n").split("\n"):
        if line == "":
            break
        if line[0] in " \t" and lines:
            lines[-1] += " " + line.lstrip(" \t")
        else:
            lines.append(line)
    found = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon and name.strip():
            found.setdefault(name.strip().lower(), []).append(value.strip())
    return found


def test_all_headers_by_name(spark, odd):
    rows, _, _ = odd
    made = ["Received: a\nRECEIVED: b\n\tc\nreceived:\nReceived: a\n\nTo: body", " X : first\nno name\n goes on: too\n: empty\n  more: x\nTo:a:b",
            "", "\nTo: body", "A: 1\r\nB: =?utf-8?Q?=C3=A9?=\r\n\r\nC: 2"]
    newest = {}
    for r in sorted(rows, key=lambda r: r["modified_at"]):
        newest[r["path"]] = r["content"]
    files = {p: c for p, c in newest.items() if p.endswith(".txt")} | {f"archive/9/{i}.txt": c for i, c in enumerate(made)}
    table = HT.message_headers(listing(spark, [(r["path"], r["content"], r["modified_at"]) for r in rows]
                                       + [(f"archive/9/{i}.txt", c) for i, c in enumerate(made)])).cache()
    want = {p: headers_of(c) for p, c in files.items()}
    assert {r.path: r.headers for r in table.collect()} == want
    counts = defaultdict(lambda: [0, 0, 0])
    for path, found in want.items():
        for name, values in found.items():
            for i, counted in enumerate((True, not any(values), len(values) > 1)):
                counts[path.split("/")[1], name][i] += counted
    assert {(r.folder, r.header): [r.n_messages, r.n_empty, r.n_repeated] for r in HT.headers_per_folder(table).collect()} == dict(counts)


def test_rolling_senders_from_daily_sketches(spark, scratch):
    rng = random.Random(9)
    mail = [(START + dt.timedelta(days=rng.choice([*range(40), 90, 91]), hours=rng.randint(0, 23)), f"p{rng.randrange(900)}") for _ in range(5000)]
    table = spark.createDataFrame([*mail, (None, "x"), (START, None)], "sent_at timestamp, sender string")
    SK.daily_sender_sketches(table).write.parquet(f"{scratch}/daily")
    daily = spark.read.parquet(f"{scratch}/daily")
    got = {r.day: r for r in SK.rolling_active_senders(daily).collect()}
    assert got.keys() == {t.date() for t, _ in mail}
    for day, r in got.items():
        inside = [s for t, s in mail if dt.timedelta(0) <= day - t.date() < dt.timedelta(30)]
        exact = len(set(inside))
        assert r.n_messages == len(inside) and abs(r.n_senders_est - exact) <= (0.05 * exact if exact >= 100 else 5)
    silent = spark.createDataFrame([(dt.date(2001, 3, 1), dt.date(2001, 3, 5))], "first date, last date")
    assert SK.senders_in_ranges(daily, silent).collect() == [(dt.date(2001, 3, 1), dt.date(2001, 3, 5), 0, 0)]


def test_forgotten_recipients_are_found_again(spark, scratch):
    rng = random.Random(2)
    team = [f"p{i}" for i in range(30)]
    lists = []
    for i in range(600):
        members = rng.sample(team, rng.randint(2, 6))
        lists.append((f"m{i:03d}", START + dt.timedelta(days=i), rng.choice(team), [*members, f"clerk.{members[0]}"]))
    cutoff = START + dt.timedelta(days=400)
    table = spark.createDataFrame(lists, "path string, sent_at timestamp, sender string, recipients array<string>")
    got = {r.path: r for r in SG.forgotten_recipients(table, str(cutoff), f"{scratch}/rules").collect()}
    later = [r for r in lists if r[1] >= cutoff]
    assert got.keys() == {r[0] for r in later}
    on_lists = Counter(a for r in lists if r[1] < cutoff for a in r[3])
    for path, _, _, members in later:
        r, rest = got[path], members[:-1]
        common = sorted((a for a in on_lists if a not in rest), key=lambda a: (-on_lists[a], a))[:5]
        assert r.hidden == members[-1] and r.baseline_hit == (r.hidden in common) and r.hit == (r.hidden in r.suggested)
        assert len(set(r.suggested)) == len(r.suggested) <= 5 and set(r.suggested) <= on_lists.keys() - set(rest)
    assert sum(r.hit for r in got.values()) > 0.8 * len(later)


def unanswered(rows):
    """Paths left unanswered, from (path, content, modified_at), and when they were due."""
    week = dt.timedelta(days=7)
    first = {}
    for path, content, at in sorted(rows, key=lambda r: r[2]):
        first.setdefault(path, (content, at))
    parsed = {p: mail_model.parse(p, c) for p, (c, _) in first.items() if p.endswith(".txt")}
    newest = max(r[2] for r in rows)
    answered = {i for i, r in mail_model.reply_pairs(mail_model.edges(parsed)) if abs(first[i][1] - first[r][1]) <= week}
    return {p: first[p][1] + week for p, m in parsed.items() if len(m["to_addrs"] + m["cc_addrs"] + m["bcc_addrs"]) == 1
            and None not in (m["sender"], m["subject"], m["sent_at"]) and p not in answered and first[p][1] + week < newest}
