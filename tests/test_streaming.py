"""Incremental jobs must end with the same tables as the batch jobs,
whatever the batches, and survive a stop and restart."""

import os

import pyarrow.parquet as pq

from missive.operators import labels as L
from missive.operators import traffic as T
from missive.operators.edges import message_edges
from missive.operators.ingest import ingest_messages
from missive.operators.responses import fastest_responses, reply_pairs
from missive.operators.activity import sender_sessions
from missive.streaming import jobs as SJ


def split_listing(src, dest, parts):
    """Write the rows of a listing table as ``parts`` files (a crawler's drops)."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_incremental_ingest_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    src = f"{data_dir}/odd/mail_files.parquet"
    first, second = f"{scratch}/drop", f"{scratch}/drop"
    table = pq.read_table(src)
    os.makedirs(first, exist_ok=True)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{first}/a.parquet")
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    SJ.incremental_ingest_messages(spark, first, out, cp, max_files_per_trigger=1)
    # a later drop repeats every row of the first one, plus the rest
    pq.write_table(table, f"{second}/b.parquet")
    got = SJ.incremental_ingest_messages(spark, second, out, cp, max_files_per_trigger=1)
    expected = ingest_messages(spark.read.parquet(src))
    assert got.count() == expected.count()
    assert rows(got, "path", "sender", "subject") == rows(expected, "path", "sender", "subject")


def test_streaming_counts_and_rankings_equal_batch(spark, data_dir, scratch):
    src = f"{data_dir}/odd/mail_files.parquet"
    drop = f"{scratch}/drop"
    split_listing(src, drop, 4)
    messages = ingest_messages(spark.read.parquet(src))
    got = SJ.streaming_direct_recipient_counts(spark, drop, f"{scratch}/o1", f"{scratch}/c1", max_files_per_trigger=1)
    assert rows(got, "recipient", "n_messages") == rows(T.direct_recipient_counts(messages), "recipient", "n_messages")
    top = SJ.streaming_top_broadcast_sender(spark, drop, f"{scratch}/o2", f"{scratch}/c2", k=3, max_files_per_trigger=2)
    assert rows(top, "rank", "sender", "n_messages") == rows(T.top_broadcast_senders(messages, 3), "rank", "sender", "n_messages")
    sessions = SJ.streaming_sender_sessions(spark, drop, f"{scratch}/o3", f"{scratch}/c3", max_files_per_trigger=1)
    cols = ("sender", "session_start", "session_end", "n_messages")
    assert rows(sessions, *cols) == rows(sender_sessions(messages), *cols)


def test_streaming_fastest_responses_equal_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/mail_files.parquet"
    drop = f"{scratch}/drop"
    split_listing(src, drop, 3)
    messages = ingest_messages(spark.read.parquet(src))
    expected = fastest_responses(reply_pairs(message_edges(messages)), 5)
    got = SJ.streaming_fastest_responses(spark, drop, f"{scratch}/o", f"{scratch}/c", k=5, max_files_per_trigger=1)
    cols = ("rank", "initial_path", "response_path", "response_seconds")
    assert rows(got, *cols) == rows(expected, *cols)


def test_label_versions_newest_wins_in_any_order(spark, data_dir, scratch):
    listing = spark.read.parquet(f"{data_dir}/odd/label_files.parquet")
    codes = spark.read.parquet(f"{data_dir}/odd/label_codes.parquet")
    expected = rows(L.ingest_labels(listing, codes), "path", "line_no", "category", "subcategory", "frequency")
    newest_first = [listing.filter("hour(modified_at) >= 12"), listing.filter("hour(modified_at) < 12")]
    got = SJ.upsert_label_versions(spark, newest_first + newest_first, f"{scratch}/labels", codes)
    assert rows(got, "path", "line_no", "category", "subcategory", "frequency") == expected
