"""A copy of the mail that can be shared: pseudonyms instead of addresses.

A pseudonym is a keyed SHA-256 of the lower-cased bare address. It depends on the
address and the secret alone, so copies of different archives fit together, and
without the secret nobody can test whose pseudonym it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missive.functions.addresses import address_key
from missive.functions.headers import body_text, normalize_newlines
from missive.operators.ingest import MESSAGE_COLUMNS, latest_by_path, message_files, parse_messages

# An address in running text. It starts where a run of its characters starts or
# where the last address ended, so a long run is read once.
ADDRESS = r"(?:\G|(?<![A-Za-z0-9._%+\-]))[A-Za-z0-9._%+\-]++@[A-Za-z0-9.\-]*[A-Za-z0-9]"


def pseudonym(address: Column, secret: str) -> Column:
    """The pseudonym of a lower-cased bare address; null stays null."""
    keyed = lambda text: F.sha2(F.encode(F.concat(F.lit(secret), text), "UTF-8"), 256)
    return F.concat(F.lit("person-"), keyed(keyed(address)))


def hide_addresses(text: Column, secret: str) -> Column:
    """``text`` with each address in it replaced by its pseudonym."""
    found = F.transform(F.regexp_extract_all(text, F.lit(ADDRESS), 0), lambda a: pseudonym(F.lower(a), secret))
    between = F.split(text, ADDRESS, -1)
    return F.array_join(F.zip_with(between, found, lambda gap, name: F.concat(gap, F.coalesce(name, F.lit("")))), "")


def with_bodies(mail_files: DataFrame) -> DataFrame:
    """The parsed messages with their bodies, one row for each path."""
    body = body_text(normalize_newlines(F.col("content")))
    parsed = parse_messages(message_files(mail_files).withColumn("body", body), keep=("modified_at", "body"))
    return latest_by_path(parsed, [*MESSAGE_COLUMNS, "body", "modified_at"])


def pseudonymised_archive(mail_files: DataFrame, secret: str) -> DataFrame:
    """All messages with pseudonyms for addresses, in headers, subject and body."""
    names = lambda entries: F.transform(entries, lambda e: pseudonym(address_key(e), secret))
    return with_bodies(mail_files).select(
        "path", "sent_at", pseudonym(address_key(F.col("sender")), secret).alias("sender"),
        hide_addresses(F.col("subject"), secret).alias("subject"),
        *(names(F.col(c)).alias(c) for c in ("to_addrs", "cc_addrs", "bcc_addrs")), hide_addresses(F.col("body"), secret).alias("body"))
