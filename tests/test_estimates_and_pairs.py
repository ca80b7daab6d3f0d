"""Estimates within their stated errors, and summaries of conversations, pairs
and labels, compared with plain Python on a table of odd files."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import mail_model
import pyarrow.parquet as pq
import pytest
from helpers import listing, message

from missive.operators import activity as ACT
from missive.operators import edges as E
from missive.operators import labels as L
from missive.operators import responses as R
from missive.operators.similarity import near_duplicate_messages
from missive.plans.archive import Archive


@pytest.fixture(scope="module")
def archive(spark, data_dir):
    return Archive.open(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def model(data_dir):
    return mail_model.ingest((r["path"], r["content"], r["modified_at"]) for r in pq.read_table(f"{data_dir}/odd/mail_files.parquet").to_pylist())


@pytest.fixture(scope="module")
def sent(model):
    """Edges between different people as (sender, recipient, time)."""
    found = [(mail_model.key(e["sender"]), mail_model.key(e["recipient"]), e["sent_at"]) for e in mail_model.edges(model)]
    return [e for e in found if e[0] != e[1]]


def rank_is_near(values, value, rank, error):
    """Whether ``value`` stands within ``error`` places of ``rank``, counted from 1."""
    values = sorted(values)
    places = [i for i, v in enumerate(values, 1) if v == value]
    return bool(places) and places[0] - error <= rank <= places[-1] + error


def test_conversations_by_subject(archive, model):
    groups = defaultdict(list)
    for m in model.values():
        if m["subject"] is not None:
            base = m["subject"].strip()
            while re.match(r"(re|fwd?):", base, re.I):
                base = base.split(":", 1)[1].strip()
            groups[re.sub(r"\s+", " ", base).lower()].append(m)
    groups.pop("", None)
    got = {r.base_subject: (r.n_messages, r.n_senders) for r in ACT.subject_threads(archive.messages()).collect()}
    assert got == {s: (len(ms), len({m["sender"] for m in ms} - {None})) for s, ms in groups.items()}


def test_pairs_who_write_both_ways(archive, sent):
    n = Counter(e[:2] for e in sent)
    got = {(r.address_a, r.address_b): (r.n_a_to_b, r.n_b_to_a) for r in E.mutual_correspondents(archive.edges()).collect()}
    assert got == {(a, b): (n[a, b], n[b, a]) for a, b in n if a < b and n[b, a]}


def test_recent_mail_weighs_more(archive, sent):
    end = dt.datetime(2002, 7, 1)
    count, score = Counter(), defaultdict(float)
    for a, b, at in sent:
        pair = min(a, b), max(a, b)
        count[pair] += 1
        if at is not None:
            score[pair] += 0.5 ** ((end - at.replace(tzinfo=None)).total_seconds() / 86400 / 90)
    got = {(r.address_a, r.address_b): r for r in E.pair_interaction_strength(archive.edges()).collect()}
    assert {p: r.n_edges for p, r in got.items()} == count
    assert all(math.isclose(r.score or 0.0, score[p], rel_tol=1e-9) for p, r in got.items())


def test_labels_of_each_sender(archive):
    labeled = L.labeled_messages(archive.messages(), archive.label_files())
    sender_of = {(r.path, r.message_key): r.sender for r in labeled.collect()}
    of_key = defaultdict(set)
    for r in archive.labels().collect():
        of_key[r.message_key].add((r.category, r.subcategory))
    total = Counter(sender_of.values())
    want = Counter((sender, *label) for (_, key), sender in sender_of.items() for label in of_key[key])
    got = {(r.sender, r.category, r.subcategory): (r.n_messages, r.share) for r in L.sender_label_profile(labeled, archive.labels()).collect()}
    assert got == {k: (n, pytest.approx(n / total[k[0]])) for k, n in want.items()}


def test_near_copies_of_messages(spark):
    rng = random.Random(5)  # made-up bodies: some differ from another one by a word or two
    bodies = [[f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 30, 80]))] for _ in range(40)]
    for body in list(bodies):
        for edits in (0, 1, 3):
            copy = list(body)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            bodies.append(copy)
    files = {f"archive/1/{i}.txt": body for i, body in enumerate(bodies)}
    sets = {p: {tuple(b[i:i + 5]) for i in range(max(1, len(b) - 4))} for p, b in files.items()}
    exact = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in files for b in files if a < b}
    rows = listing(spark, [(p, message(body=" ".join(b))) for p, b in files.items()])
    got = {(r.path_a, r.path_b): r.similarity for r in near_duplicate_messages(rows, 0.8).collect()}
    assert all(s == pytest.approx(exact[p]) and s >= 0.7 for p, s in got.items())
    true = {p for p, s in exact.items() if s >= 0.8}
    assert len(true & set(got)) >= 0.95 * len(true) > 0


def test_estimated_counts(archive, model):
    recipients, senders, n = defaultdict(set), defaultdict(set), Counter()
    for e in mail_model.edges(model):
        recipients[e["sender"]].add(e["recipient"])
    got = {r.sender: r.n_recipients_est for r in ACT.approx_distinct_correspondents(archive.edges()).collect()}
    assert set(got) == set(recipients)
    near = [abs(got[s] - len(r)) <= (1 if len(r) < 20 else 0.05 * len(r)) for s, r in recipients.items()]
    assert sum(near) >= 0.95 * len(near)
    for m in model.values():
        if m["sender"] is not None and m["sent_at"] is not None:
            senders[m["sent_at"].date()].add(m["sender"])
            n[m["sent_at"].date()] += 1
    days = {r.day: r for r in ACT.approx_distinct_senders_per_day(archive.messages()).collect()}
    assert {d: r.n_messages for d, r in days.items()} == n
    assert all(abs(r.n_senders - len(senders[d])) <= max(5, 0.05 * len(senders[d])) for d, r in days.items())


def test_each_sender_has_one_sketch(spark):
    edges = spark.createDataFrame([("ana", "bo"), ("ana", "cy"), ("ana", "bo"), ("bo", "ana")], "sender string, recipient string")
    estimates = ACT.approx_distinct_correspondents(edges)
    assert {r.sender: r.n_recipients_est for r in estimates.collect()} == {"ana": 2, "bo": 1}
    plan = estimates._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("partial_approx_count_distinct")]


def test_estimated_quantiles(archive, model):
    volumes = Counter(m["sender"] for m in model.values() if m["sender"] is not None).values()
    got = {r.q: r.n_messages for r in ACT.approx_sender_volume_quantiles(archive.messages()).collect()}
    assert set(got) == {0.25, 0.5, 0.75, 0.9, 0.99}
    assert all(rank_is_near(volumes, v, q * len(volumes), max(1, 0.01 * len(volumes))) for q, v in got.items())
    seconds = list(mail_model.reply_pairs(mail_model.edges(model)).values())
    found = R.approx_response_time_quantiles(archive.pairs()).collect()
    assert {r.q for r in found} == {0.5, 0.9, 0.99} and {r.n_pairs for r in found} == {len(seconds)}
    assert all(rank_is_near(seconds, r.value_seconds, math.ceil(r.q * len(seconds)), 0.001 * len(seconds)) for r in found)


def test_audit_sample_repeats_and_keeps_its_share(archive, model):
    def draw(seed):
        return {r.path: r.folder for r in ACT.folder_audit_sample(archive.messages(), 0.2, seed).collect()}

    found = draw(3)
    assert found == draw(3) != draw(4)
    sizes, drawn = Counter(path.split("/")[-2] for path in model), Counter(found.values())
    assert all(abs(drawn[f] - 0.2 * n) <= 4 * math.sqrt(0.2 * n) + 1 for f, n in sizes.items())
