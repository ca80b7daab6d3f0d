"""Time-series analyses against plain-Python versions on small built rows."""

import datetime as dt
import random

from pyspark.sql import types as T

from missive.operators.activity import sender_sessions

SCHEMA = T.StructType([T.StructField("sender", T.StringType()), T.StructField("sent_at", T.TimestampType())])


def sessions_by_hand(rows, gap):
    by_sender = {}
    for sender, at in rows:
        if sender is not None and at is not None:
            by_sender.setdefault(sender, []).append(at)
    out = set()
    for sender, times in by_sender.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.add((sender, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.add((sender, start, prev, n))
    return out


def test_sender_sessions_match_sequential_scan(spark):
    base = dt.datetime(2001, 5, 1, 9, 0, 0)
    rows = [
        ("ana", base), ("ana", base + dt.timedelta(seconds=1800)),          # exactly the gap: same session
        ("ana", base + dt.timedelta(seconds=3601)),                         # one second over: new session
        ("ana", base + dt.timedelta(seconds=3601)),                         # equal times
        ("bo", dt.datetime(2001, 5, 1, 9, 29, 59)), ("bo", dt.datetime(2001, 5, 1, 9, 30, 1)),  # across a slot edge
        ("bo", dt.datetime(1969, 12, 31, 23, 50)), ("bo", dt.datetime(1970, 1, 1, 0, 10)),     # before 1970
        (None, base), ("cy", None), ("cy", base),
    ]
    rng = random.Random(7)
    t = base
    for _ in range(400):  # one busy sender with gaps around the limit
        t += dt.timedelta(seconds=rng.choice([0, 5, 900, 1799, 1800, 1801, 4000, 86400]))
        rows.append(("hot", t))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.sender, r.session_start, r.session_end, r.n_messages) for r in sender_sessions(df).collect()}
    assert got == sessions_by_hand(rows, 1800)
    assert sender_sessions(df).count() == len(got)
