import datetime as dt

import mail_model
from helpers import listing, message

from missive.operators.ingest import ingest_messages, quarantine_bad_messages


def parse_one(spark, content, path="archive/1/1.txt"):
    rows = ingest_messages(listing(spark, [(path, content)])).collect()
    assert len(rows) == 1
    return rows[0]


def test_display_names_and_quoted_commas(spark):
    r = parse_one(spark, message(to='"Doe, B" <b@x.example>, o\'c@x.example'))
    assert list(r.to_addrs) == ['"Doe, B" <b@x.example>', "o'c@x.example"]
    assert r.parse_error is None


def test_x_to_and_body_lines_are_not_recipients(spark):
    content = message(to=None, extra="X-To: someone@x.example", body="To: body@x.example")
    r = parse_one(spark, content)
    assert list(r.to_addrs) == [] and list(r.cc_addrs) == [] and list(r.bcc_addrs) == []


def test_empty_and_missing_subject(spark):
    assert parse_one(spark, message(subject="")).subject == ""
    assert parse_one(spark, message(subject=None)).subject is None


def test_folded_headers_and_crlf(spark):
    content = message(to="bo@x.example,\n\tcy@x.example", subject="Budget\n review", crlf=True)
    r = parse_one(spark, content)
    assert list(r.to_addrs) == ["bo@x.example", "cy@x.example"]
    assert r.subject == "Budget review"


def test_first_occurrence_and_case_insensitive_names(spark):
    content = "DATE: Mon, 1 Jan 2001 09:00:00 -0800 (PST)\nfrom: a@x.example\nFrom: b@x.example\nTO: c@x.example\n\nbody\n"
    r = parse_one(spark, content)
    assert r.sender == "a@x.example" and list(r.to_addrs) == ["c@x.example"]


def test_date_to_utc_and_placeholder(spark):
    assert parse_one(spark, message()).sent_at == dt.datetime(2001, 1, 1, 17, 0, 0)
    r = parse_one(spark, message(date="Mon, 31 Dec 1979 16:00:00 -0800 (PST)"))
    assert r.sent_at == dt.datetime(1980, 1, 1, 0, 0, 0)
    assert parse_one(spark, message(date=None)).sent_at is None
    bad = parse_one(spark, message(date="sometime soon"))
    assert bad.sent_at is None and bad.parse_error.startswith("date")


def test_encoded_subject(spark):
    r = parse_one(spark, message(subject="=?utf-8?Q?Re:_Budget_=C3=A9t=C3=A9?="))
    assert r.subject == "Re: Budget été"
    r = parse_one(spark, message(subject="=?utf-8?B?w6l0w6k=?= =?iso-8859-1?Q?caf=E9?="))
    assert r.subject == "étécafé"


def test_malformed_sender_and_recipients(spark):
    bad_from = parse_one(spark, message(sender="a@@x.example"))
    assert bad_from.sender is None and bad_from.parse_error.startswith("from")
    unclosed = parse_one(spark, message(sender='"x <a@x.example'))
    assert unclosed.sender is None and unclosed.parse_error is not None
    bad_to = parse_one(spark, message(to="b@x.example, <broken", cc="c@x.example"))
    assert list(bad_to.to_addrs) == [] and list(bad_to.cc_addrs) == [] and bad_to.parse_error.startswith("to")
    q = quarantine_bad_messages(ingest_messages(listing(spark, [("archive/1/9.txt", message(to="<broken"))]))).collect()
    assert [(x.path, x.header) for x in q] == [("archive/1/9.txt", "to")]


def test_missing_from_falls_back_to_sender_header(spark):
    r = parse_one(spark, message(sender=None, extra="Sender: desk@x.example"))
    assert r.sender == "desk@x.example"
    assert parse_one(spark, message(sender=None)).sender is None


def test_repeated_listings_collapse_to_latest(spark):
    t1, t2 = dt.datetime(2003, 1, 1), dt.datetime(2003, 2, 1)
    rows = ingest_messages(listing(spark, [
        ("archive/1/1.txt", message(subject="old"), t1),
        ("archive/1/1.txt", message(subject="new"), t2),
        ("archive/1/1.txt", message(subject="new"), t2),
        ("archive/2/1.txt", message(subject="copy"), t1),
        ("archive/1/1.cats", "1,1,1\n", t1),
    ])).orderBy("path").collect()
    assert [(r.path, r.message_key, r.subject) for r in rows] == [
        ("archive/1/1.txt", "archive/1/1", "new"), ("archive/2/1.txt", "archive/2/1", "copy")]


def test_ingest_matches_python_model_on_odd_rows(spark, data_dir):
    import pyarrow.parquet as pq
    table = pq.read_table(f"{data_dir}/odd/mail_files.parquet").to_pylist()
    model = mail_model.ingest((r["path"], r["content"], r["modified_at"]) for r in table)
    got = {r.path: r for r in ingest_messages(spark.read.parquet(f"{data_dir}/odd/mail_files.parquet")).collect()}
    assert set(got) == set(model)
    for path, m in model.items():
        g = got[path]
        assert g.sender == m["sender"], path
        assert g.subject == m["subject"], path
        assert g.sent_at == m["sent_at"], path
        assert (list(g.to_addrs), list(g.cc_addrs), list(g.bcc_addrs)) == (m["to_addrs"], m["cc_addrs"], m["bcc_addrs"])
        assert (g.parse_error is not None) == m["has_error"], path
