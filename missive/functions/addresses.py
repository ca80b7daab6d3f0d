"""Column expressions for address headers.

An address header holds comma-separated entries such as
``"Doe, Jo" <jo@x.example>`` or ``jo@x.example``. Commas inside quotes or
angle brackets do not split. Everything here is a built-in Spark
expression, so it runs inside the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from missive.functions.headers import strip_space

# One entry: quoted strings, bracketed addresses and plain characters up to
# the next top-level comma. An unclosed quote or bracket runs to the end of
# the header, so the entry is kept whole (and later flagged as malformed).
# Possessive repeats keep no way back, so an entry may be of any length.
ENTRY_PATTERN = r'(?:"[^"]*+(?:"|$)|<[^>]*+(?:>|$)|[^,"<]++)++'


def split_entries(value: Column) -> Column:
    """Split an address header value into trimmed, non-blank entries.

    Null input gives an empty array, so recipient lists are never null.
    """
    raw = F.regexp_extract_all(F.coalesce(value, F.lit("")), F.lit(ENTRY_PATTERN), 0)
    return F.filter(F.transform(raw, strip_space), lambda e: e != F.lit(""))


def bare_address(entry: Column) -> Column:
    """The address inside angle brackets if present, else the whole entry; trimmed."""
    inside = F.regexp_extract(entry, r"<([^<>]*)>", 1)
    return strip_space(F.when(entry.rlike(r"<[^<>]*>"), inside).otherwise(entry))


def address_key(entry: Column) -> Column:
    """Identity of a person: the bare address, lower-cased."""
    return F.lower(bare_address(entry))


def domain_of(entry: Column) -> Column:
    """Lower-cased part after '@' of the bare address."""
    return F.lower(F.substring_index(bare_address(entry), "@", -1))


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def is_malformed(entry: Column) -> Column:
    """True when an entry has unbalanced quotes or brackets, or its bare
    address does not hold exactly one '@'."""
    odd_quotes = (_count_char(entry, '"') % 2) == 1
    bad_brackets = entry.rlike(r"[<>]") & ~entry.rlike(r"^[^<>]*<[^<>]*>[^<>]*$")
    bare = bare_address(entry)
    wrong_at = _count_char(bare, "@") != 1
    return odd_quotes | bad_brackets | wrong_at


def first_malformed(entries: Column) -> Column:
    """The first malformed entry of an array of entries, or null."""
    return F.get(F.filter(entries, is_malformed), 0)


def distinct_by_address(entries: Column) -> Column:
    """Drop entries naming an address seen earlier in the list.

    Two entries are the same person when their lower-cased bare addresses
    are equal; the first spelling is kept and list order is preserved.
    Sort-based, so a list of thousands of addresses costs n log n.
    """
    keyed = F.transform(entries, lambda e, i: F.struct(address_key(e).alias("k"), i.alias("pos"), e.alias("entry")))
    ordered = F.array_sort(keyed)
    # Pair every element with the key before it; keep the first of each key.
    prev_keys = F.concat(F.array(F.lit(None).cast("string")), F.transform(ordered, lambda x: x["k"]))
    paired = F.zip_with(ordered, prev_keys, lambda x, p: F.struct(x.alias("x"), p.alias("p")))
    firsts = F.filter(paired, lambda y: y["x"].isNotNull() & (y["p"].isNull() | (y["p"] != y["x"]["k"])))
    by_position = F.array_sort(F.transform(
        firsts, lambda y: F.struct(y["x"]["pos"].alias("pos"), y["x"]["entry"].alias("entry"))))
    return F.transform(by_position, lambda y: y["entry"])
