"""Line classification: what becomes an execution, what is dropped, what is rejected."""

import base64

import pytest

from regexmine.operators import corpus, logs


def b64(raw: bytes) -> str:
    return base64.b64encode(raw).decode()


# Made-up log lines for the test: (value, expected status).
CASES = [
    ("RegExp::Exec,YSs=,YWFh,", "execution"),
    ("RegExpImpl::AtomExec,YSs=,YWFh,", "execution"),
    ("RegExpImpl::AtomExecRaw,YSs=,YWFh,gi", "execution"),
    ("RegExp::Exec,YSs=,w6k=,", "execution"),
    ("RegExp::Exec,YSs=,7Z+/,", "execution"),
    ("RegExp::Exec,YSs=,,", "dropped"),
    ("RegExp::Exec,YSs=,7aCA,", "dropped"),
    ("RegExp::Exec,4ICA,YWFh,", "dropped"),
    ("RegExp::Exec,YSs=,/w==,", "invalid_utf8"),
    ("RegExp::Exec,YSs=,!!!!,", "bad_base64"),
    ("RegExp::Exec,YSs=,YQ,", "bad_base64"),
    ("RegExp::Exec,,YWFh,", "no_pattern"),
    ("RegExp::Exec,YSs=,YWFh,,x", "field_count"),
    ("RegExp::Exec,YSs=,YWFh,gRegExp::Exec,YSs=,YWFh,", "field_count"),
    ("RegExp::Exec,YSs=,%s," % b64("tab\there\nnewline 😀".encode()), "execution"),
    ("RegExp::Exec,/w==,,", "invalid_utf8"),
    ("RegExp::Exec,/w==,7aCA,", "invalid_utf8"),
]
NOT_RECORDS = ["", "went to: x", "RegExp::Exec,YSs=", " RegExp::Exec,YSs=,YWFh,",
               "regexp::exec,YSs=,YWFh,"]


@pytest.fixture(scope="module")
def log(spark):
    rows = [("f1", i + 1, v) for i, (v, _) in enumerate(CASES)]
    rows += [("f1", 100 + i, v) for i, v in enumerate(NOT_RECORDS)]
    rows += [("f1", 1, CASES[0][0])]  # a reshipped copy of line 1
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_statuses(log):
    got = {r["line_no"]: r["status"] for r in logs.classify(logs.candidate_lines(log)).collect()}
    assert got == {i + 1: status for i, (_, status) in enumerate(CASES)}


def test_scan_keeps_only_record_lines_once(log):
    assert logs.log_scan(log).count() == len(CASES)


def test_executions_text_and_flags(log):
    rows = logs.executions(log).collect()
    assert len(rows) == sum(1 for _, s in CASES if s == "execution")
    by_line = {r["line_no"]: r for r in rows}
    assert by_line[1]["pattern"] == "a+" and by_line[1]["subject"] == "aaa"
    assert by_line[1]["flags"] == "" and by_line[3]["flags"] == "gi"
    assert by_line[4]["subject"] == "é"
    assert by_line[15]["subject"] == "tab\there\nnewline 😀"


def test_rejects_reasons(log):
    got = {r["line_no"]: r["reject_reason"] for r in logs.log_rejects(log).collect()}
    expected = {i + 1: s for i, (_, s) in enumerate(CASES) if s in logs.REJECT_REASONS}
    assert got == expected


def test_parse_and_decode(log):
    parsed = {r["line_no"]: r for r in logs.log_parse(log).collect()}
    assert parsed[6]["subject_base64"] is None and parsed[1]["flags"] is None
    assert 12 not in parsed and 13 not in parsed
    decoded = {r["line_no"]: r for r in logs.payload_decode(log).collect()}
    assert bytes(decoded[1]["pattern_bytes"]) == b"a+" and decoded[1]["flags"] == ""
    assert 6 not in decoded and 10 not in decoded and 11 not in decoded


def test_counts_pool_sources_and_sum_law(log):
    execs = logs.executions(log)
    pats = {(r["pattern"], r["flags"]): r["count"] for r in corpus.pattern_view(execs).collect()}
    assert pats[("a+", "")] == 5
    pairs = corpus.subject_view(execs).collect()
    for (p, f), n in pats.items():
        assert n == sum(r["count"] for r in pairs if (r["pattern"], r["flags"]) == (p, f))


def test_hashes_are_sha512(log):
    import hashlib
    row = corpus.pattern_counts(logs.executions(log)).filter("pattern = 'a+'").first()
    assert bytes(row["pattern_hash"]) == hashlib.sha512(b"a+").digest()


def test_accounting_law(spark, small_dir):
    from regexmine.operators import reports
    from regexmine.sources import tables
    stats = reports.file_ingest_stats(tables.regex_log(spark, small_dir),
                                      tables.log_files(spark, small_dir)).collect()
    for r in stats:
        assert r["executions"] + r["rejects"] + r["dropped"] == r["candidates"]


def test_counts_take_a_reshipped_line_once(spark, log):
    """Blocks there two, three and five times, over a plain count of distinct lines."""
    lines = [("f2", i, CASES[i % 5][0]) for i in range(1, 60)]
    # "YSt=" and "YW==" end in spare bits and mean "a+" and "a".
    lines += [("f3", 1, "RegExp::Exec,YSt=,YW==,g"), ("f3", 2, "RegExp::Exec,YSs=,YQ==,g"), ("f3", 3, "RegExp::Exec,YSs=,YR==,g")]
    again = lines[10:30] + lines[20:30] + lines[40:41] * 4 + lines[50:55]
    made = log.unionByName(spark.createDataFrame(lines + again, log.schema))
    assert {tuple(r)[1:] for r in logs.repeated_blocks(made).filter("file_name = 'f2'").collect()} == {
        (11, 20, 2), (21, 30, 3), (41, 41, 5), (51, 55, 2)}
    for key in (corpus.PATTERN_KEY, corpus.PAIR_KEY, ["file_name", "source"]):
        expected = logs.executions(made).groupBy(*key).count().collect()
        assert sorted(map(tuple, logs.count_executions(made, key).collect())) == sorted(map(tuple, expected))
    assert logs.count_executions(log.limit(0), ["pattern"]).count() == 0
