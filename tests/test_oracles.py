"""Compare jobs with reference DuckDB statements over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from missive.operators import activity as ACT
from missive.operators import labels as L
from missive.operators import traffic as T
from missive.plans import queries as Q
from missive.sources import archive as S
from missive.streaming import jobs as SJ

CASES = [
    ("current_files", S.CURRENT_FILES_SQL),
    ("message_keys", S.MESSAGE_KEYS_SQL),
    ("ingest_labels", L.INGEST_LABELS_SQL),
    ("quarantine_bad_label_lines", L.QUARANTINE_BAD_LABEL_LINES_SQL),
    ("label_distribution", L.LABEL_DISTRIBUTION_SQL),
    ("label_rollup", L.LABEL_ROLLUP_SQL),
    ("label_cooccurrence", L.LABEL_COOCCURRENCE_SQL),
    ("orphan_label_files", L.ORPHAN_LABEL_FILES_SQL),
    ("cross_folder_copies", T.CROSS_FOLDER_COPIES_SQL),
    ("body_length_stats", ACT.BODY_LENGTH_STATS_SQL),
    ("upsert_label_versions", SJ.MERGED_LABELS_SQL),
    ("streaming_label_ingest", SJ.MERGED_LABELS_SQL),
]


def normal(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, name, sql):
    path = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("mail_files", "label_files", "label_codes"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    expected = sorted((tuple(normal(v) for v in row) for row in result.fetchall()), key=key)
    df = getattr(Q, name)(spark, path)
    assert df.columns == columns
    got = sorted((tuple(normal(v) for v in row) for row in df.collect()), key=key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9)
            else:
                assert a == b
