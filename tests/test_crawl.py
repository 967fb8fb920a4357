"""Sites, shared cases, features and time growth on small hand-made inputs."""

import base64
import random

from regexmine.operators import corpus_runs, crawl, features

b64 = lambda text: base64.b64encode(text.encode()).decode()


def test_shared_cases_are_estimated_within_two_percent(spark):
    rng = random.Random(2)
    # Made-up log lines: three machines that draw from one pool of cases.
    rows, found = [], {"h1": set(), "h2": set(), "h3": set()}
    for k, (host, low, high) in enumerate([("h1", 0, 5000), ("h1", 4000, 6000), ("h2", 3000, 9000), ("h3", 20000, 20010)]):
        for line in range(8000):
            case = rng.randrange(low, high)
            found[host].add(case)
            rows.append((f"f{k}", line, f"RegExp::Exec,{b64('a')},{b64(str(case))},"))
    log = spark.createDataFrame(rows + rows[:500], "file_name string, line_no long, value string")
    files = spark.createDataFrame([("f0", "h1"), ("f1", "h1"), ("f2", "h2"), ("f3", "h3"), ("f9", "h4")],
                                  "file_name string, host string")
    got = {(r.a, r.b): r for r in crawl.crawler_overlap(crawl.case_sketches(log), files).collect()}
    assert set(got) == {("h1", "h2"), ("h1", "h3"), ("h2", "h3")}
    for (a, b), r in got.items():
        error = 0.02 * len(found[a] | found[b]) + 1
        assert abs(r.a_cases - len(found[a])) <= error and abs(r.b_cases - len(found[b])) <= error
        assert abs(r.shared - len(found[a] & found[b])) <= error


def test_features_of_single_patterns(spark):
    known = {"(a)": {"capture"}, "(?:a)": set(), "(?<x>a)": {"named_capture"}, "(?<=a)(?!b)": {"lookahead", "lookbehind"},
             "a|b": {"alternation"}, r"\|\(\^": set(), "^a$": {"anchor"}, "a+?": {"lazy"}, r"a\+?": set(), r"\bx": {"word_boundary"},
             r"[\b]": {"class"}, r"\\b": set(), r"(a)\1": {"capture", "backreference"}, "[(|^$]": {"class"}, r"[\]^]|[": {"class", "alternation"},
             r"[\p{L}]": {"class", "unicode_property"}, r"\P{L}": {"unicode_property"}, "[" + "ab" * 20000 + "]": {"class"}, "\\": set()}
    patterns = spark.createDataFrame([(p, "", 3 + k) for k, p in enumerate(known)], "pattern string, flags string, count long")
    got = {r.feature: (r.patterns, r.executions) for r in features.feature_usage(patterns).collect()}
    assert len(got) == 11
    for feature, numbers in got.items():
        own = [3 + k for k, found in enumerate(known.values()) if feature in found]
        assert numbers == (len(own), sum(own)), feature
    assert features.feature_usage(patterns.limit(0)).count() == 11


def test_growth_tells_patterns_that_blow_up_from_long_text(spark):
    case = lambda pattern, n, us, error=None: ("e", pattern, "", "x" * n, error, us)
    rows = [case("linear", n, 3 * n) for n in (1, 10, 1000, 50000)] + [case("square", n, n * n) for n in (2, 30, 400)]
    rows += [case("square", 5000, 25_000_000, "timeout"), case("one length", 7, 5), case("one length", 7, 9)]
    got = {r.pattern: (r.cases, r.timeouts, r.growth) for r in corpus_runs.time_growth(spark.createDataFrame(
        rows, "engine_id string, pattern string, flags string, subject string, error string, duration_us long")).collect()}
    assert got == {"linear": (4, 0, 1.0), "square": (4, 1, 2.0)}


def test_executions_belong_to_the_next_visit_of_their_file(spark):
    run = lambda pattern: f"RegExp::Exec,{b64(pattern)},{b64('x')},"
    # Made-up log lines: two visits and a rest without one, and another file that visits the first site.
    lines = {"f": [run("a"), run("a"), "went to: s1", run("b"), run("a"), "went to: s2", run("b")],
             "g": [run("a"), "went to: s1"]}
    log = spark.createDataFrame([(name, n, value) for name, rows in lines.items() for n, value in enumerate(rows)] * 2,
                                "file_name string, line_no long, value string")
    sites = crawl.pattern_sites(log)
    assert {tuple(r) for r in sites.collect()} == {("a", "", 4, 2, 3), ("b", "", 2, 1, 1)}
    # Spark goes through the rest of a file again for every line of a frame that reaches to its end.
    assert "unboundedfollowing" not in sites._jdf.queryExecution().executedPlan().toString().lower()
