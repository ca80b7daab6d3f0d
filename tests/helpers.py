"""Small helpers to build listing rows for tests."""

import datetime as dt

from missive.sources.archive import LISTING_SCHEMA

T0 = dt.datetime(2003, 1, 1)


def message(date="Mon, 1 Jan 2001 09:00:00 -0800 (PST)", sender="ana@example.com", to=None, cc=None, bcc=None,
            subject="Plan", extra="", body="hello there", crlf=False):
    lines = []
    if date is not None:
        lines.append(f"Date: {date}")
    if sender is not None:
        lines.append(f"From: {sender}")
    if to is not None:
        lines.append(f"To: {to}")
    if subject is not None:
        lines.append(f"Subject: {subject}")
    if cc is not None:
        lines.append(f"Cc: {cc}")
    if bcc is not None:
        lines.append(f"Bcc: {bcc}")
    if extra:
        lines.append(extra)
    text = "\n".join(lines) + "\n\n" + body + "\n"
    return text.replace("\n", "\r\n") if crlf else text


def listing(spark, files):
    """files: list of (path, content) or (path, content, modified_at)."""
    rows = []
    for f in files:
        path, content = f[0], f[1]
        modified = f[2] if len(f) > 2 else T0
        rows.append((path, content, len(content.encode("utf-8")), modified))
    return spark.createDataFrame(rows, LISTING_SCHEMA)
