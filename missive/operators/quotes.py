"""Earlier messages that survive as quotes in the bodies of later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.headers import body_text, header_value, normalize_newlines, strip_space
from missive.operators.ingest import latest_by_path, message_files

# A line that holds nothing but the mark, and a line end before a blank line.
QUOTE_MARK = r"(?md)^[^\S\n]*-----Original Message-----[^\S\n]*$"
BLANK_LINE = r"\n[^\S\n]*(?=\n|\z)"
HEADERS = ["from", "to", "sent", "subject"]


def recover_quoted_messages(mail_files: DataFrame) -> DataFrame:
    """(path, quote_no, quoted_from, quoted_to, quoted_sent, quoted_subject,
    quoted_text) of each quoted message, the first of a body being number 1.

    A header that is there but empty gives '', a missing one null. Bodies are
    searched where they are read; only what is quoted is shuffled to pick the
    latest listing of a path.
    """
    quoted = F.split(body_text(normalize_newlines(F.col("content"))), QUOTE_MARK, -1)
    found = message_files(mail_files).select(
        "path", "modified_at", F.slice(quoted, 2, F.greatest(F.size(quoted) - 1, F.lit(0))).alias("quotes"))
    rows = latest_by_path(found, ["path", "quotes"]).select("path", F.posexplode("quotes").alias("at", "quote"))
    parts = rows.select("path", (F.col("at") + 1).cast("int").alias("quote_no"), F.split("quote", BLANK_LINE, 2).alias("part"))
    return parts.select(
        "path", "quote_no",
        *(strip_space(header_value(F.col("part")[0], name)).alias(f"quoted_{name}") for name in HEADERS),
        strip_space(F.coalesce(F.get("part", F.lit(1)), F.lit(""))).alias("quoted_text"))
