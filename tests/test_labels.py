import datetime as dt

from helpers import listing, message

from missive.operators import labels as L
from missive.operators.ingest import ingest_messages


def codes(spark):
    rows = [(c, s, "cat", "d") for c, top in [(1, 8), (2, 13), (3, 13), (4, 19)] for s in range(1, top + 1)]
    return spark.createDataFrame(rows, "category int, subcategory int, category_name string, description string")


def test_label_lines_validation(spark):
    # invented label files with good and bad lines
    content = "1,1,1\r\n 3 , 2 ,4\n\n3,,1\n2;4;1\na,b,c\n1,1,1,1\n5,1,1\n1,0,1\n1,9,1\n1,1,9\n1,1,1\n"
    t = dt.datetime(2003, 1, 1)
    files = listing(spark, [("archive/1/7.cats", content, t), ("archive/1/7.cats", "4,4,4\n", t - dt.timedelta(days=1))])
    good = [(r.line_no, r.category, r.subcategory, r.frequency) for r in
            L.ingest_labels(files, codes(spark)).orderBy("line_no").collect()]
    assert good == [(1, 1, 1, 1), (2, 3, 2, 4), (12, 1, 1, 1)]
    bad = {r.line_no: r.problem for r in L.quarantine_bad_label_lines(files, codes(spark)).collect()}
    assert bad == {4: "format", 5: "format", 6: "format", 7: "format", 8: "range", 9: "range", 10: "range",
                   11: "range"}


def test_label_join_needs_same_folder_and_counts_null_sender(spark):
    files = listing(spark, [("archive/1/5.txt", message()), ("archive/2/6.txt", message(sender=None)),
                            ("archive/1/7.txt", message())])
    labels = listing(spark, [("archive/2/5.cats", "1,1,1\n"), ("archive/2/6.cats", ""), ("archive/1/7.cats", "1,1,1\n"),
                             ("archive/1/7.cats", "1,1,1\n")])
    m = ingest_messages(files)
    labeled = {r.path: r.n_label_files for r in L.labeled_messages(m, labels).collect()}
    assert labeled == {"archive/2/6.txt": 1, "archive/1/7.txt": 1}
    cov = L.label_coverage(m, labels).first()
    assert (cov.is_empty, cov.n_users, cov.n_labeled_messages, cov.n_messages, cov.n_orphan_label_files) == \
        (False, 2, 2, 3, 1)
    orphans = [(r.path, r.moved_from) for r in L.orphan_label_files(m, labels).collect()]
    assert orphans == [("archive/2/5.cats", "archive/1/5.txt")]


def hist(spark, values, buckets=10):
    df = spark.createDataFrame([(v,) for v in values], "n_messages bigint")
    return [(r.bucket, r.n_users) for r in L.equal_width_histogram(df, "n_messages", buckets).collect()]


def test_equal_width_histogram_cases(spark):
    assert [n for _, n in hist(spark, [1, 2, 11])] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    assert hist(spark, [3, 3]) == [(0, 2)]
    assert hist(spark, []) == []
    rows = L.equal_width_histogram(spark.createDataFrame([(1,), (398,)], "n_messages bigint")).collect()
    assert rows[0].lower_bound == 1.0 and abs(rows[1].lower_bound - 40.7) < 1e-9 and rows[-1].upper_bound == 398.0


def test_cooccurrence_and_rollup(spark):
    labels = spark.createDataFrame(
        [("m1", "p1", 1, 1, 1, 1), ("m1", "p1", 2, 3, 2, 1), ("m1", "p1", 3, 3, 2, 2), ("m2", "p2", 1, 1, 1, 1)],
        "message_key string, path string, line_no int, category int, subcategory int, frequency int")
    pairs = [tuple(r) for r in L.label_cooccurrence(labels).collect()]
    assert pairs == [(1, 1, 3, 2, 1)]
    roll = {(r.category, r.subcategory): (r.n_lines, r.n_messages) for r in L.label_rollup(labels).collect()}
    assert roll == {(1, 1): (2, 2), (3, 2): (2, 1), (1, None): (2, 2), (3, None): (2, 1), (None, None): (4, 2)}
