"""Pseudonyms, lookalikes, the spread of news and rising words against
plain-Python versions. Texts and addresses are made up for the tests."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import mail_model
import pyarrow.parquet as pq
from helpers import listing, message

from missive.operators import pseudonyms as PS
from missive.operators.knowledge import who_could_know
from missive.operators.lookalikes import lookalike_addresses
from missive.operators.trends import rising_words

START = dt.datetime(2001, 1, 1)


def name_of(address):
    keyed = lambda text: sha256(f"key{text}".encode()).hexdigest()
    return "person-" + keyed(keyed(address.lower()))


def test_pseudonyms_in_headers_and_texts(spark, data_dir):
    rows = [(r["path"], r["content"], r["modified_at"]) for r in pq.read_table(f"{data_dir}/odd/mail_files.parquet").to_pylist()]
    text = "Ask A.b+c%1@X.example., not @x or b@ or c@-. a@b@c é@d..e@f-g-@h " + "w" * 30000
    rows.append(("archive/9/1.txt", message(to='"B, A" <A@x.example>, a@X.example', subject="for Z@x.", body=text), START))
    address = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]*[A-Za-z0-9]")
    hide = lambda s: None if s is None else address.sub(lambda m: name_of(m.group()), s)
    newest = {p: c for p, c, _ in sorted(rows, key=lambda r: r[2].replace(tzinfo=None)) if p.endswith(".txt")}
    want = {}
    for path, content in newest.items():
        m = mail_model.parse(path, content)
        named = lambda entries: [name_of(mail_model.key(e)) for e in entries]
        body = ("\n" + content.replace("\r\n", "\n")).partition("\n\n")[2]
        want[path] = (m["sent_at"], m["sender"] and name_of(mail_model.key(m["sender"])), hide(m["subject"]),
                      named(m["to_addrs"]), named(m["cc_addrs"]), named(m["bcc_addrs"]), hide(body))
    got = PS.pseudonymised_archive(listing(spark, rows), "key").collect()
    assert len(got) == len(want) and {r.path: tuple(r)[1:] for r in got} == want


def slips(a):
    letters = "abc@é"
    cut = {a[:i] + a[i + 1:] for i in range(len(a))}
    more = {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    other = {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters}
    return cut | more | other | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}


def test_lookalike_addresses(spark):
    rng = random.Random(4)
    book = {"".join(rng.choices("abc@é", k=rng.randint(1, 6))): rng.randint(1, 9) for _ in range(300)}
    got = lookalike_addresses(spark.createDataFrame(sorted(book.items()), "address string, n_messages long")).collect()
    want = {(a, b, book[a], book[b]) for a in book for b in slips(a) & book.keys() if a < b}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_news_travels_forward_in_time(spark):
    rng = random.Random(8)
    rows = [(f"p{i:03d}", rng.choice("abcdefghij"), rng.choice("ABcdefghij"), START + dt.timedelta(hours=rng.randint(-5, 60))) for i in range(60)]
    known = {"a": (START, None)}
    for at in sorted({r[3] for r in rows}):
        told = defaultdict(list)
        for path, src, dst, sent in rows:
            if sent == at > START and src in known and known[src][0] < at:
                told[dst.lower()].append(path)
        known |= {who: (at, min(paths)) for who, paths in told.items() if who not in known}
    edges = spark.createDataFrame(rows, "path string, sender string, recipient string, sent_at timestamp")
    got = who_could_know(edges, "a").collect()
    assert {r.address: (r.known_since, r.message_path) for r in got} == known and len(got) == len(known) > 3


def test_rising_words(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(30)] + ["Été", "x9"]
    mail = [(dt.datetime(2001, rng.randint(1, 5), 3), rng.choice([None, "Plan w1"]), " ".join(rng.choices(words, k=rng.randint(0, 12))) + ".") for _ in range(200)]
    months, used = Counter(), defaultdict(Counter)
    for at, subject, body in mail:
        months[at.month] += 1
        used[at.month].update({w.lower() for w in re.findall(r"\w+", f"{subject or ''} {body}")})
    g = lambda x, e: x * math.log(x / e) if x else 0
    want = {}
    for month in range(2, 6):
        now, before, scores = months[month], sum(months[m] for m in range(1, month)), []
        for word, a in used[month].items():
            b = sum(used[m][word] for m in range(1, month))
            p = (a + b) / (now + before)
            if a * before > b * now:
                scores.append((-round(2 * (g(a, now * p) + g(b, before * p) + g(now - a, now * (1 - p)) + g(before - b, before * (1 - p))), 6), word, a))
        want |= {(month, i): s for i, s in enumerate(sorted(scores)[:10], 1)}
    got = rising_words(spark.createDataFrame([*mail, (None, "lost", "lost")], "sent_at timestamp, subject string, body string")).collect()
    assert {(r.month.month, r.rank): (r.word, r.n_messages) for r in got} == {k: s[1:] for k, s in want.items()}
    assert all(abs(r.score + want[r.month.month, r.rank][0]) < 2e-6 for r in got)
