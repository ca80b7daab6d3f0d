"""The three whole jobs and the summaries of traffic, pairs and replies,
compared with the plain-Python model on a table of odd files."""

import statistics
from collections import Counter, defaultdict

import mail_model
import pyarrow.parquet as pq
import pytest

from missive.operators import activity as ACT
from missive.operators import edges as E
from missive.operators import responses as R
from missive.operators import traffic as T
from missive.plans import jobs as J
from missive.plans.archive import Archive


@pytest.fixture(scope="module")
def archive(spark, data_dir):
    return Archive.open(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def model(data_dir):
    return mail_model.ingest((r["path"], r["content"], r["modified_at"]) for r in pq.read_table(f"{data_dir}/odd/mail_files.parquet").to_pylist())


@pytest.fixture(scope="module")
def edges(model):
    return mail_model.edges(model)


@pytest.fixture(scope="module")
def pairs(model, edges):
    by_path = defaultdict(list)
    for e in edges:
        by_path[e["path"]].append(e)
    return [(i, r, s, next(e for e in by_path[i] for a in by_path[r] if (a["sender"], a["recipient"]) == (e["recipient"], e["sender"])))
            for (i, r), s in mail_model.reply_pairs(edges).items()]


def entries(m):
    return m["to_addrs"] + m["cc_addrs"] + m["bcc_addrs"]


def top(counts, k):
    return sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:k]


def rows(df, *columns):
    return Counter(tuple(r[c] for c in columns or df.columns) for r in df.collect())


def test_direct_and_broadcast_job(spark, archive, model, scratch):
    got = J.direct_broadcast_report(archive.mail_files(), scratch).collect()
    direct = top(Counter(entries(m)[0] for m in model.values() if len(entries(m)) == 1), 3)
    broadcast = top(Counter(m["sender"] for m in model.values() if len(entries(m)) > 1 and m["sender"] is not None), 1)
    want = [("direct_recipient", i, *c) for i, c in enumerate(direct, 1)] + [("broadcast_sender", i, *c) for i, c in enumerate(broadcast, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert spark.read.parquet(f"{scratch}/messages").count() == len(model)
    lines = J.read_report(spark, f"{scratch}/ranking_report")
    assert len(lines) == 4 and all(address in line and str(n) in line for (_, _, address, n), line in zip(want, lines))


def test_fastest_responses_job(spark, archive, pairs, scratch):
    got = J.fastest_responses_report(archive.mail_files(), scratch).collect()
    want = sorted((s, i, r) for i, r, s, _ in pairs)[:5]
    assert [(r.response_seconds, r.initial_path, r.response_path) for r in sorted(got, key=lambda r: r["rank"])] == want
    assert rows(spark.read.parquet(f"{scratch}/responses"), "initial_path", "response_path", "response_seconds") == Counter(p[:3] for p in pairs)
    lines = J.read_report(spark, f"{scratch}/fastest_responses_report")
    assert len(lines) == 5 and all(i in line and r in line for (_, i, r), line in zip(want, lines))


def test_labeled_volume_job(spark, archive, model, data_dir, scratch):
    histogram, check = J.labeled_volume_report(archive.mail_files(), archive.label_files(), scratch)
    stems = {p.removesuffix(".cats") for p in pq.read_table(f"{data_dir}/odd/label_files.parquet")["path"].to_pylist() if p.endswith(".cats")}
    counts = Counter(m["sender"] for m in model.values() if m["message_key"] in stems)
    low, high = min(counts.values()), max(counts.values())
    want = Counter(min(int((n - low) * 10 / (high - low)), 9) for n in counts.values())
    buckets = histogram.collect()
    assert [r.n_users for r in buckets] == [want[k] for k in range(10)]
    assert (check["is_empty"], check["n_users"]) == (False, len(counts))
    assert rows(spark.read.parquet(f"{scratch}/labeled_counts"), "sender", "n_messages") == Counter(counts.items())
    lines = J.read_report(spark, f"{scratch}/histogram_report")
    assert len(lines) == 11 and [int(line.rsplit(" ", 1)[1]) for line in lines[1:]] == [r.n_users for r in buckets]


def test_ranking_report_reads_back(spark, archive, model, pairs, scratch):
    got = J.write_ranking_report(archive.mail_files(), scratch).collect()
    direct = top(Counter(entries(m)[0] for m in model.values() if len(entries(m)) == 1), 3)
    assert [tuple(r) for r in got] == [(i, *c) for i, c in enumerate(direct, 1)]
    lines = J.read_report(spark, f"{scratch}/direct_recipient_report")
    assert all(address in line for (address, _), line in zip(direct, lines)) and len(lines) == 3
    assert spark.read.parquet(f"{scratch}/reply_pairs").count() == len(pairs)


def test_traffic_summaries(archive, model):
    messages = archive.messages()
    broadcasts = Counter(m["sender"] for m in model.values() if len(entries(m)) > 1 and m["sender"] is not None)
    assert rows(T.broadcast_sender_counts(messages), "sender", "n_messages") == Counter(broadcasts.items())
    fanout = T.recipient_fanout_distribution(messages)
    assert rows(fanout, *fanout.columns[:2]) == Counter(Counter(len(entries(m)) for m in model.values()).items())
    by_folder = defaultdict(Counter)
    for m in model.values():
        if len(entries(m)) == 1:
            by_folder[m["path"].split("/")[1]][entries(m)[0]] += 1
    want = Counter((f, i, *c) for f, counts in by_folder.items() for i, c in enumerate(top(counts, 3), 1))
    assert rows(T.top_direct_recipients_per_folder(messages), "folder", "rank", "recipient", "n_messages") == want


def test_activity_summaries(archive, model):
    messages = archive.messages()
    dated = [m for m in model.values() if m["sent_at"]]
    kind = lambda m: (len(entries(m)) == 1, len(entries(m)) > 1 and m["sender"] is not None)
    days = defaultdict(list)
    for m in dated:
        days[m["sent_at"].date()].append(kind(m))
    want = Counter((d, len(k), sum(x for x, _ in k), sum(y for _, y in k), k.count((False, False))) for d, k in days.items())
    assert rows(ACT.daily_message_volume(messages), "day", "n_messages", "n_direct", "n_broadcast", "n_other") == want
    hours = Counter((m["sent_at"].isoweekday(), m["sent_at"].hour) for m in dated)
    assert rows(ACT.weekday_hour_volume(messages), "weekday", "hour", "n_messages") == Counter(
        (w, h, hours[w, h]) for w in range(1, 8) for h in range(24))
    months, per_day = defaultdict(Counter), defaultdict(Counter)
    for m in dated:
        if m["sender"] is not None:
            months[m["sent_at"].date().replace(day=1)][m["sender"]] += 1
            per_day[m["sender"]][m["sent_at"].date()] += 1
    assert rows(ACT.monthly_top_senders(messages), "month", "rank", "sender", "n_messages") == Counter(
        (month, i, *c) for month, counts in months.items() for i, c in enumerate(top(counts, 10), 1))
    assert rows(ACT.cumulative_sender_volume(messages), "sender", "day", "n_messages", "cumulative_messages") == Counter(
        (s, d, n, sum(x for e, x in counts.items() if e <= d)) for s, counts in per_day.items() for d, n in counts.items())
    spikes = Counter((s, d, n) for s, counts in per_day.items() if len(counts) >= 5
                     for d, n in counts.items() if n > statistics.fmean(counts.values()) + 3 * statistics.pstdev(counts.values()))
    assert rows(ACT.sender_volume_spikes(messages), "sender", "day", "n_messages") == spikes


def test_pair_summaries(archive, edges):
    table = archive.edges()
    flow = Counter((e["sender"], e["recipient"]) for e in edges)
    people = {tuple(sorted(p)) for p in flow}
    assert rows(E.participant_edges(table)) == Counter((e["path"], e["sender"], e["recipient"], *sorted((e["sender"], e["recipient"]))) for e in edges)
    assert rows(E.pair_message_counts(table), "user1", "user2", "n_forward", "n_backward") == Counter(
        (a, b, flow[a, b], flow[b, a]) for a, b in people)
    domain = lambda a: mail_model.bare(a).rsplit("@", 1)[-1].lower()
    volume = Counter((domain(e["sender"]), domain(e["recipient"])) for e in edges)
    assert rows(E.domain_volume(table), "sender_domain", "recipient_domain", "n_edges") == Counter((*k, n) for k, n in volume.items())


def test_reply_summaries(archive, edges, pairs):
    table, found = archive.edges(), archive.pairs()
    assert rows(R.with_participants(found), "initial_path", "response_path", "user1", "user2") == Counter(
        (i, r, *sorted((e["sender"], e["recipient"]))) for i, r, _, e in pairs)
    by_people, by_responder, answered = defaultdict(list), defaultdict(list), set()
    for i, r, s, e in pairs:
        by_people[tuple(sorted((e["sender"], e["recipient"])))].append((s, i, r))
        by_responder[e["recipient"]].append(s)
        answered.add((i, e["recipient"]))
    assert rows(R.fastest_response_per_pair(found), "user1", "user2", "response_seconds", "initial_path", "response_path", "n_pairs") == Counter(
        (*people, *min(p), len(p)) for people, p in by_people.items())
    assert rows(R.response_time_stats_per_responder(found), "responder", "n_pairs", "min_seconds", "max_seconds") == Counter(
        (who, len(s), min(s), max(s)) for who, s in by_responder.items())
    sent = defaultdict(list)
    for e in edges:
        sent[e["sender"]].append((e["path"], e["recipient"]) in answered)
    assert rows(R.reply_rate_per_sender(table, found), "sender", "n_edges", "n_answered") == Counter((s, len(a), sum(a)) for s, a in sent.items())
    histogram = {r.bucket: r.n_pairs for r in R.response_time_histogram(found).collect()}
    assert {b: n for b, n in histogram.items() if n} == Counter(s.bit_length() for _, _, s, _ in pairs)
