"""Column expressions for RFC 822 style message headers.

The header block is everything before the first empty line. Folded
headers (continuation lines starting with a space or tab) are joined with
one space, header names match case-insensitively, and the first
occurrence of a header wins. ``X-To`` is a different header from ``To``
because names are matched from the start of a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line ends)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def normalize_newlines(text: Column) -> Column:
    """CRLF line ends become LF."""
    return F.replace(text, F.lit("\r\n"), F.lit("\n"))


def header_block(text: Column) -> Column:
    """Unfolded header block of a message with LF line ends.

    A leading newline is added so that a file starting with an empty line
    has an empty header block; the result starts with a newline.
    """
    block = F.substring_index(F.concat(F.lit("\n"), text), "\n\n", 1)
    return F.regexp_replace(block, r"\n[ \t]+", " ")


def body_text(text: Column) -> Column:
    """Everything after the first empty line ('' when there is none)."""
    with_lead = F.concat(F.lit("\n"), text)
    pos = F.instr(with_lead, "\n\n")
    return F.when(pos > 0, F.substring(with_lead, pos + 2, 2147483647)).otherwise(F.lit(""))


def header_value(block: Column, name: str) -> Column:
    """Value of the first ``name`` header in an unfolded block, or null."""
    escaped = name.replace("-", r"\-")
    present = block.rlike(rf"(?imd)^{escaped}:")
    value = F.regexp_extract(block, rf"(?imd)^{escaped}:[ \t]*(.*)$", 1)
    return F.when(present, value)


# RFC 2047 encoded word: =?charset?B|Q?text?=
ENCODED_WORD = r"=\?[^?\s]+\?[BbQq]\?[^?\s]*\?="


def _decode_word(token: Column) -> Column:
    charset = F.lower(F.regexp_extract(token, r"^=\?([^?*]+)", 1))
    encoding = F.upper(F.regexp_extract(token, r"^=\?[^?]+\?([BbQq])\?", 1))
    text = F.regexp_extract(token, r"^=\?[^?]+\?[BbQq]\?([^?]*)\?=$", 1)
    q_hex = F.array_join(F.transform(
        F.regexp_extract_all(text, F.lit(r"=[0-9A-Fa-f]{2}|."), 0),
        lambda t: (F.when((F.length(t) == 3) & t.startswith("="), F.substring(t, 2, 2))
                   .when(t == "_", F.lit("20"))
                   .otherwise(F.hex(F.encode(t, "UTF-8"))))), "")
    raw = F.when(encoding == "B", F.try_to_binary(text, F.lit("base64"))).otherwise(F.unhex(q_hex))
    decoded = (F.when(charset.isin("utf-8", "utf8"), F.make_valid_utf8(raw.cast("string")))
               .when(charset.isin("iso-8859-1", "latin1", "us-ascii", "ascii"), F.decode(raw, "ISO-8859-1")))
    return F.coalesce(decoded, token)


def decode_encoded_words(value: Column) -> Column:
    """Decode RFC 2047 encoded words; white space between two encoded words
    is dropped. Unknown charsets or broken words are left as written."""
    joined = F.regexp_replace(value, r"(\?=)\s+(?==\?[^?\s]+\?[BbQq]\?)", "$1")
    tokens = F.regexp_extract_all(joined, F.lit(ENCODED_WORD + r"|[^=]+|="), 0)
    decoded = F.array_join(F.transform(
        tokens, lambda t: F.when(t.rlike("^" + ENCODED_WORD + "$"), _decode_word(t)).otherwise(t)), "")
    return F.when(value.contains("=?"), decoded).otherwise(value)


# RFC 822 zone names and their offsets.
ZONE_OFFSETS = {
    "UT": "+0000", "UTC": "+0000", "GMT": "+0000", "Z": "+0000",
    "EST": "-0500", "EDT": "-0400", "CST": "-0600", "CDT": "-0500",
    "MST": "-0700", "MDT": "-0600", "PST": "-0800", "PDT": "-0700",
}


def parse_date(value: Column) -> Column:
    """Send time of a Date header as a UTC timestamp, or null.

    The weekday and the trailing zone comment are ignored; the numeric
    offset (or an RFC 822 zone name) fixes the instant.
    """
    squeezed = F.regexp_replace(strip_space(value), r"\s+", " ")
    core = F.regexp_extract(
        squeezed, r"(\d{1,2} [A-Za-z]{3} \d{4} \d{1,2}:\d{2}(?::\d{2})? (?:[+-]\d{4}|[A-Za-z]{1,3}))", 1)
    zone = F.regexp_extract(core, r" ([^ ]+)$", 1)
    offset = F.coalesce(F.create_map(*[x for k, v in ZONE_OFFSETS.items() for x in (F.lit(k), F.lit(v))])
                        [F.upper(zone)], zone)
    stamp = F.concat(F.regexp_replace(core, r" [^ ]+$", ""), F.lit(" "), offset)
    with_seconds = F.try_to_timestamp(stamp, F.lit("d MMM yyyy H:mm:ss Z"))
    without_seconds = F.try_to_timestamp(stamp, F.lit("d MMM yyyy H:mm Z"))
    return F.when(core != "", F.coalesce(with_seconds, without_seconds))
