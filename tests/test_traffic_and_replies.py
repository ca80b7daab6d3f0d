import mail_model
from helpers import listing, message

from missive.operators import responses as R
from missive.operators import traffic as T
from missive.operators.edges import message_edges
from missive.operators.ingest import ingest_messages


def msgs(spark, specs):
    files = [(f"archive/1/{i}.txt", message(**spec)) for i, spec in enumerate(specs, start=1)]
    return ingest_messages(listing(spark, files))


def test_direct_broadcast_counts_entries_not_people(spark):
    m = msgs(spark, [
        dict(to=None, cc="b@x.example", bcc="b@x.example"),      # one person twice: broadcast
        dict(to="B@x.example, b@x.example"),                      # same person by case: broadcast
        dict(to="c@x.example"),                                   # direct
        dict(sender=None, to="c@x.example"),                      # direct without sender
        dict(to=None),                                            # nothing
    ])
    direct = {r.path: r.recipient for r in T.direct_messages(m).collect()}
    assert direct == {"archive/1/3.txt": "c@x.example", "archive/1/4.txt": "c@x.example"}
    b = {r.path: (r.n_entries, r.n_distinct) for r in T.broadcast_messages(m).collect()}
    assert b == {"archive/1/1.txt": (2, 1), "archive/1/2.txt": (2, 1)}
    edges = {(r.path, r.recipient) for r in message_edges(m).collect()}
    assert edges == {("archive/1/1.txt", "b@x.example"), ("archive/1/2.txt", "B@x.example"),
                     ("archive/1/3.txt", "c@x.example")}


def test_top_k_ties_go_to_smaller_address(spark):
    m = msgs(spark, [dict(to=a) for a in ["d@x", "c@x", "b@x", "a@x"]])
    top = [(r.rank, r.recipient, r.n_messages) for r in T.top_direct_recipients(m, 3).collect()]
    assert top == [(1, "a@x", 1), (2, "b@x", 1), (3, "c@x", 1)]


def pairs_of(spark, specs):
    m = msgs(spark, specs)
    return {(r.initial_path.split("/")[-1][:-4], r.response_path.split("/")[-1][:-4]): r.response_seconds
            for r in R.reply_pairs(message_edges(m)).collect()}


def at(seconds):
    minutes, sec = divmod(seconds, 60)
    return f"Mon, 1 Jan 2001 10:{minutes:02d}:{sec:02d} +0000"


def test_reply_chain_pairs(spark):
    got = pairs_of(spark, [
        dict(sender="a@x", to="b@x", subject="Plan", date=at(0)),
        dict(sender="b@x", to="a@x", subject="Re: Plan", date=at(10)),
        dict(sender="a@x", to="b@x", subject="Re: Re: Plan", date=at(20)),
        dict(sender="b@x", to="a@x", subject="Re: Re: Re: Plan", date=at(30)),
    ])
    assert set(got) == {("1", "2"), ("1", "4"), ("2", "3"), ("3", "4")}


def test_earlier_reply_and_equal_subjects(spark):
    assert pairs_of(spark, [dict(sender="a@x", to="b@x", subject="Plan", date=at(100)),
                            dict(sender="b@x", to="a@x", subject="Re: Plan", date=at(40))]) == {("1", "2"): 60}
    assert pairs_of(spark, [dict(sender="a@x", to="b@x", subject="Plan", date=at(100)),
                            dict(sender="b@x", to="a@x", subject="Plan", date=at(40))]) == {("2", "1"): 60}


def test_empty_subject_case_and_third_party(spark):
    assert set(pairs_of(spark, [dict(sender="a@x", to="b@x", subject=""),
                                dict(sender="b@x", to="a@x", subject="Lunch")])) == {("1", "2")}
    assert pairs_of(spark, [dict(sender="a@x", to="b@x", subject="Plan"),
                            dict(sender="b@x", to="a@x", subject="Re: plan")]) == {}
    assert pairs_of(spark, [dict(sender="a@x", to="b@x", subject="Plan"),
                            dict(sender="c@x", to="a@x", subject="Re: Plan")]) == {}
    assert set(pairs_of(spark, [dict(sender="a@x", to="a@x", subject="x"),
                                dict(sender="a@x", to="a@x", subject="xy")])) == {("1", "2")}


def test_only_mail_that_went_both_ways_is_matched(spark):
    edges = spark.createDataFrame([("ana", "bo", 1), ("bo", "ana", 2), ("ana", "cy", 3), ("cy", "di", 4), ("di", "di", 5)],
                                  "sender string, recipient string, id int")
    assert sorted(r.id for r in R.two_way_mail(edges).collect()) == [1, 2, 5]


def test_missing_date_or_subject_never_pairs(spark):
    assert pairs_of(spark, [dict(sender="a@x", to="b@x", subject=None),
                            dict(sender="b@x", to="a@x", subject="Re: Plan", date=None)]) == {}


def test_reply_pairs_match_brute_force_on_odd_rows(spark, data_dir):
    import pyarrow.parquet as pq
    table = pq.read_table(f"{data_dir}/odd/mail_files.parquet").to_pylist()
    model = mail_model.ingest((r["path"], r["content"], r["modified_at"]) for r in table)
    expected = mail_model.reply_pairs(mail_model.edges(model))
    m = ingest_messages(spark.read.parquet(f"{data_dir}/odd/mail_files.parquet"))
    got = {(r.initial_path, r.response_path): r.response_seconds for r in R.reply_pairs(message_edges(m)).collect()}
    assert got == expected
    fastest = R.fastest_responses(R.reply_pairs(message_edges(m)), 5).collect()
    ordered = sorted(expected.items(), key=lambda kv: (kv[1], kv[0][0], kv[0][1]))[:5]
    assert [(r.initial_path, r.response_path, r.response_seconds) for r in fastest] == \
        [(a, b, s) for (a, b), s in ordered]


def test_reply_join_plan_has_no_python_or_nested_loops(spark, data_dir):
    m = ingest_messages(spark.read.parquet(f"{data_dir}/sf0.001/mail_files.parquet"))
    plan = R.reply_pairs(message_edges(m))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
