"""Resolved revisits against a search through all earlier captures."""

import random
from datetime import datetime, timedelta

from regexmine.llm import revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, page string"


def test_revisits_find_the_latest_earlier_response(spark):
    rng = random.Random(6)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(1500):
        # One made-up page has most captures.
        page = "hot" if rng.random() < 0.6 else f"p{rng.randrange(40)}"
        kind = "response" if rng.random() < 0.05 else "revisit"
        headers = {"ETag": rng.choice(["a", "W/a", "b"])} if rng.random() < 0.8 else {"Last-Modified": "m"}
        rows.append((i, f"http{rng.choice(['', 's'])}://Site.org/{page}{rng.choice(['', '/', '#x', '?utm_source=f'])}",
                     start + timedelta(minutes=rng.randrange(3000)), kind, headers, page))
    got = {r.record_id: r for r in revisits.resolve(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == sum(r[3] == "revisit" for r in rows)
    for r in rows:
        if r[3] != "revisit":
            continue
        earlier = [x for x in rows if x[3] == "response" and x[5] == r[5] and x[2] <= r[2]]
        best = max(earlier, key=lambda x: (x[2], x[0]), default=None)
        if best is None:
            status = "orphan"
        elif "ETag" in best[4] and "ETag" in r[4]:
            status = "resolved" if best[4]["ETag"][-1] == r[4]["ETag"][-1] else "changed"
        else:
            status = "resolved" if "Last-Modified" in best[4] and "Last-Modified" in r[4] else "unproven"
        assert got[r[0]].status == status
        assert got[r[0]].response_id == (best[0] if status == "resolved" else None)


def test_headers_merge_and_odd_records_are_orphans(spark):
    t = datetime(2024, 1, 1)
    old = {"ETag": "1", "Content-Type": "text/html", "Expires": "then"}
    new = {"etag": "1", "content-type": "none", "expires": "now", "Age": "3"}
    rows = [(1, "http://a.org/x", t, "response", old, ""), (2, "http://a.org/x", t, "revisit", new, ""),
            (3, None, t, "revisit", new, ""), (4, "http://a.org/x", None, "revisit", None, ""),
            (5, None, t, "response", old, ""), (6, "http://a.org/x", t, "warcinfo", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.record_id: r for r in revisits.resolve(docs).collect()}
    assert {k: r.status for k, r in got.items()} == {2: "resolved", 3: "orphan", 4: "orphan"}
    assert got[2].headers == {"etag": "1", "content-type": "text/html", "expires": "now", "age": "3"}
    assert revisits.resolve(docs.limit(0)).count() == 0


def test_header_names_that_differ_in_case_are_one(spark):
    t = datetime(2024, 1, 1)
    headers = {"Set-Cookie": "a=1", "set-cookie": "b=2", "ETAG": "x"}
    rows = [(1, "http://a.org/", t, "response", headers, None), (2, "http://a.org", t, "revisit", {"etag": "x"}, None)]
    row, = revisits.resolve(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.status == "resolved" and row.headers["set-cookie"] == "a=1, b=2"
