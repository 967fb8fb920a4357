"""Cases one engine stopped on its time limit while another finished, on hand-built baselines."""

from regexmine.operators import recorded as rec

BASE = "engine_id string, pattern string, flags string, subject string, error string, duration_us long"


def test_only_cases_both_timed_out_and_finished(spark):
    base = spark.createDataFrame([
        # Timed out on one engine, finished on two others: reported.
        ("a", "(x+)+y", "", "xxxx", "timeout", 1_000_000),
        ("b", "(x+)+y", "", "xxxx", None, 40),
        ("c", "(x+)+y", "", "xxxx", None, 900),
        # Timed out everywhere: not reported.
        ("a", "(a|aa)*b", "", "aaaa", "timeout", 1_000_000),
        ("b", "(a|aa)*b", "", "aaaa", "timeout", 1_000_000),
        # Another error is not a finish.
        ("a", "(z*)*q", "", "zz", "timeout", 1_000_000),
        ("b", "(z*)*q", "", "zz", "invalid regular expression", 3),
        # The same text with other flags is another case.
        ("a", "(x+)+y", "i", "xxxx", "timeout", 1_000_000),
    ], BASE)
    rows = rec.timeout_cases(base).collect()
    assert [(r["pattern"], r["flags"], r["subject"], r["timed_out"], r["finished"], r["max_us"])
            for r in rows] == [("(x+)+y", "", "xxxx", 1, 2, 1_000_000)]
