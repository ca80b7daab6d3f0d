"""One entry per person, however their address was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missive.functions.addresses import address_key
from missive.functions.headers import strip_space
from missive.operators.ingest import all_entries


def display_name(entry: Column) -> Column:
    """The name before an entry's '<', without the quotes around it, or null."""
    name = F.regexp_replace(strip_space(F.substring_index(entry, "<", 1)), r'(?s)^"(.*)"$', "$1")
    return F.when(entry.contains("<") & (name != ""), name)


def address_book(messages: DataFrame) -> DataFrame:
    """(address, display_name, n_spellings, n_messages, first_seen_at, last_seen_at).

    Senders and recipients count alike. A person goes by the name on most of
    their entries, ties to the smaller name. Entries are counted by spelling
    before anything else, so an address on much of the mail is merged where it
    is read.
    """
    entries = F.filter(F.concat(F.array("sender"), all_entries(messages)), lambda e: e.isNotNull())
    # Each entry as written, and each address of the message once.
    written = F.transform(entries, lambda e: F.struct(address_key(e).alias("address"), e.alias("entry")))
    once = F.transform(F.array_distinct(F.transform(entries, address_key)),
                       lambda a: F.struct(a.alias("address"), F.lit(None).cast("string").alias("entry")))
    spellings = (messages.select("sent_at", F.explode(F.concat(written, once)).alias("e")).groupBy("e.address", "e.entry")
                 .agg(F.count("*").alias("n"), F.min("sent_at").alias("first"), F.max("sent_at").alias("last")))
    names = (spellings.groupBy("address", display_name(F.col("entry")).alias("name"))
             .agg(F.sum("n").alias("n"), F.count("entry").alias("n_spellings"),
                  F.sum(F.when(F.col("entry").isNull(), F.col("n"))).alias("n_messages"),
                  F.min("first").alias("first"), F.max("last").alias("last")))
    commonest = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name")))["name"]
    return names.groupBy("address").agg(
        commonest.alias("display_name"), F.sum("n_spellings").alias("n_spellings"), F.sum("n_messages").alias("n_messages"),
        F.min("first").alias("first_seen_at"), F.max("last").alias("last_seen_at"))
