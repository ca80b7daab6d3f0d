"""Jobs on input that is long, empty, late or out of range."""

import datetime as dt
import os

from helpers import listing, message

from missive.operators.edges import message_edges
from missive.operators.ingest import ingest_messages
from missive.operators.labels import ingest_labels, quarantine_bad_label_lines
from missive.operators.responses import reply_pairs
from missive.operators.traffic import direct_messages
from missive.plans import jobs as J
from missive.sources.archive import read_corpus
from missive.streaming import jobs as SJ


def test_an_address_entry_may_be_very_long(spark):
    files = listing(spark, [("archive/1/1.txt", message(to="x" * 40_000 + "@example.com")),
                            ("archive/1/2.txt", message(to='"Last, First" <a@example.com>'))])
    found = {r.path: r.recipient for r in direct_messages(ingest_messages(files)).collect()}
    assert len(found["archive/1/1.txt"]) == 40_012
    assert found["archive/1/2.txt"] == '"Last, First" <a@example.com>'


def test_files_without_a_byte_are_read(spark, scratch):
    os.makedirs(f"{scratch}/1")
    for name, text in (("1.cats", "1,1,1\n"), ("2.cats", "")):
        with open(f"{scratch}/1/{name}", "w") as f:
            f.write(text)
    found = {r.path.rsplit("/", 1)[1]: (r.content, r.size_bytes) for r in read_corpus(spark, f"{scratch}/*/*.cats").collect()}
    assert found == {"1.cats": ("1,1,1\n", 6), "2.cats": ("", 0)}


def test_label_numbers_out_of_range_are_quarantined(spark, scratch):
    codes = spark.createDataFrame([(1, 1)], "category int, subcategory int")
    files = listing(spark, [("archive/1/1.cats", "99999999999,1,1\n1,1,2\n")])
    assert [r.frequency for r in ingest_labels(files, codes).collect()] == [2]
    assert [r.line_text for r in quarantine_bad_label_lines(files, codes).collect()] == ["99999999999,1,1"]
    merged = SJ.upsert_label_versions(spark, [files], scratch, codes)
    assert [r.frequency for r in merged.collect()] == [2]


def test_a_message_that_changes_its_month_is_archived_once(spark, scratch):
    january, february = "Mon, 8 Jan 2001 09:00:00 +0000 (GMT)", "Thu, 8 Feb 2001 09:00:00 +0000 (GMT)"
    for dates, want in (((january, january), {"2001-01": 2}), ((january, february), {"2001-01": 1, "2001-02": 1})):
        files = listing(spark, [(f"archive/1/{i}.txt", message(date=d)) for i, d in enumerate(dates)])
        got = J.monthly_message_archive(ingest_messages(files), scratch).collect()
        assert {str(r.month)[:7]: r.n_messages for r in got} == want


def test_hourly_volume_goes_by_the_first_listing(spark, scratch):
    sent = dt.datetime(2001, 1, 1, 17)  # as in the message's Date
    text = message(to="b@example.com")
    batches = [[("archive/1/1.txt", text, sent + dt.timedelta(days=40))], [("archive/1/1.txt", text, sent + dt.timedelta(hours=1))]]
    for i, batch in enumerate(batches):
        listing(spark, batch).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        got = SJ.streaming_hourly_volume(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint").collect()
        assert [(r.n_messages, r.n_late) for r in got] == [(1, 1 - i)]


def test_the_reply_report_reads_back_exactly(spark, scratch):
    subject = 'a "b",\tc \\ é '
    files = listing(spark, [
        ("archive/1/1.txt", message(sender="a@example.com", to="b@example.com", subject=subject)),
        ("archive/1/2.txt", message(sender="b@example.com", to="a@example.com", subject="Re: " + subject)),
        ("archive/1/3.txt", message(sender="a@example.com", to="b@example.com", subject=""))])
    pairs = reply_pairs(message_edges(ingest_messages(files)))
    for _ in range(2):
        got = J.write_reply_report(pairs, scratch)
        assert sorted(got.collect()) == sorted(pairs.select(*got.columns).collect())
    assert got.filter("subject = ''").count() == 1
