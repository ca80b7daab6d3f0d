"""A plain-Python model of the parsing and matching rules, used by the tests
as a brute-force check of the Spark jobs on small inputs."""

from __future__ import annotations

import datetime as dt
import re

_ENC = re.compile(r"=\?([^?\s]+)\?([BbQq])\?([^?\s]*)\?=")
_ZONES = {"UT": "+0000", "UTC": "+0000", "GMT": "+0000", "Z": "+0000", "EST": "-0500", "EDT": "-0400",
          "CST": "-0600", "CDT": "-0500", "MST": "-0700", "MDT": "-0600", "PST": "-0800", "PDT": "-0700"}


def strip(s):
    return re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", s)


def headers(content):
    text = content.replace("\r\n", "\n")
    found = {}
    current = None
    lines = []
    for line in text.split("\n"):
        if line == "":
            break
        if line[:1] in (" ", "\t") and lines:
            lines[-1] += " " + line.lstrip(" \t")
        else:
            lines.append(line)
    for line in lines:
        m = re.match(r"([^:\n]*):[ \t]*(.*)$", line)
        if m:
            current = m.group(1).lower()
            found.setdefault(current, m.group(2))
    return found


def split_entries(value):
    if value is None:
        return []
    out, cur, state = [], "", None
    for ch in value:
        if state == '"':
            cur += ch
            if ch == '"':
                state = None
        elif state == "<":
            cur += ch
            if ch == ">":
                state = None
        elif ch == ",":
            out.append(cur)
            cur = ""
        else:
            if ch in '"<':
                state = ch
            cur += ch
    out.append(cur)
    return [strip(e) for e in out if strip(e) != ""]


def bare(entry):
    m = re.search(r"<([^<>]*)>", entry)
    return strip(m.group(1) if m else entry)


def key(entry):
    return bare(entry).lower()


def malformed(entry):
    if entry.count('"') % 2 == 1:
        return True
    if re.search(r"[<>]", entry) and not re.fullmatch(r"[^<>]*<[^<>]*>[^<>]*", entry):
        return True
    return bare(entry).count("@") != 1


def decode_words(value):
    if value is None or "=?" not in value:
        return value
    value = re.sub(r"(\?=)\s+(?==\?[^?\s]+\?[BbQq]\?)", r"\1", value)

    def dec(m):
        charset, enc, text = m.group(1).lower().split("*")[0], m.group(2).upper(), m.group(3)
        if enc == "B":
            import base64
            try:
                raw = base64.b64decode(text)
            except Exception:
                return m.group(0)
        else:
            raw = re.sub(rb"=([0-9A-Fa-f]{2})", lambda x: bytes([int(x.group(1), 16)]),
                         text.replace("_", " ").encode("utf-8"))
        if charset in ("utf-8", "utf8"):
            return raw.decode("utf-8", "replace")
        if charset in ("iso-8859-1", "latin1", "us-ascii", "ascii"):
            return raw.decode("latin-1")
        return m.group(0)
    return _ENC.sub(dec, value)


def parse_date(value):
    if value is None:
        return None
    s = re.sub(r"\s+", " ", strip(value))
    m = re.search(r"(\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))? ([+-]\d{4}|[A-Za-z]{1,3})", s)
    if not m:
        return None
    zone = _ZONES.get(m.group(7).upper(), m.group(7))
    try:
        stamp = dt.datetime.strptime(f"{m.group(1)} {m.group(2).title()} {m.group(3)} {m.group(4)}:{m.group(5)}:"
                                     f"{m.group(6) or '00'} {zone}", "%d %b %Y %H:%M:%S %z")
    except ValueError:
        return None
    return stamp.astimezone(dt.timezone.utc).replace(tzinfo=None)


def parse(path, content):
    h = headers(content)
    origin = split_entries(h.get("from"))
    if not origin:
        origin = split_entries(h.get("sender"))
    lists = {n: split_entries(h.get(n)) for n in ("to", "cc", "bcc")}
    bad_from = any(malformed(e) for e in origin)
    bad_rcpt = any(malformed(e) for n in lists for e in lists[n])
    date = h.get("date")
    sent_at = parse_date(date)
    subject = h.get("subject")
    if subject is not None:
        subject = strip(decode_words(subject))
    errors = bad_from or bad_rcpt or (date is not None and sent_at is None)
    return {
        "message_key": path[:-4] if path.endswith(".txt") else path,
        "path": path,
        "sent_at": sent_at,
        "sender": None if bad_from or not origin else origin[0],
        "subject": subject,
        "to_addrs": [] if bad_rcpt else lists["to"],
        "cc_addrs": [] if bad_rcpt else lists["cc"],
        "bcc_addrs": [] if bad_rcpt else lists["bcc"],
        "has_error": errors,
    }


def ingest(rows):
    """rows: iterable of (path, content, modified_at); latest listing wins."""
    latest = {}
    for path, content, modified in rows:
        if not path.endswith(".txt"):
            continue
        if path not in latest or modified > latest[path][1]:
            latest[path] = (content, modified)
    return {p: parse(p, c) for p, (c, _) in latest.items()}


def edges(messages):
    out = []
    for m in messages.values():
        entries = m["to_addrs"] + m["cc_addrs"] + m["bcc_addrs"]
        if m["sender"] is None or not entries:
            continue
        seen = set()
        for e in entries:
            if key(e) in seen:
                continue
            seen.add(key(e))
            out.append({"path": m["path"], "sent_at": m["sent_at"], "subject": m["subject"],
                        "sender": m["sender"], "recipient": e})
    return out


def reply_pairs(edge_rows):
    by_pair = {}
    for e in edge_rows:
        if e["subject"] is None or e["sent_at"] is None:
            continue
        by_pair.setdefault((e["sender"], e["recipient"]), []).append(e)
    out = {}
    for (s, r), initials in by_pair.items():
        for i in initials:
            for resp in by_pair.get((r, s), []):
                if i is resp or i["subject"] not in resp["subject"]:
                    continue
                if i["subject"] == resp["subject"] and not (
                        (i["sent_at"], i["path"]) < (resp["sent_at"], resp["path"])):
                    continue
                secs = abs(int((resp["sent_at"] - i["sent_at"]).total_seconds()))
                out[(i["path"], resp["path"])] = secs
    return out
