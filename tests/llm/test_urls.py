"""URL parts and rules against plain string code, and templates of made-up hosts."""

from regexmine.llm import urls

SCHEMA = "page_id long, url string, host string"


def slow(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in urls.RULES if (host + "").endswith(r[0].split("/")[0])
            and ("." + host).endswith("." + r[0].split("/")[0]) and path.startswith("/" + r[0].split("/", 1)[1])]
    return host, path, max(fits, key=lambda r: len(r[0]), default=None)


def test_parts_and_rules_equal_plain_code(spark):
    made = [None, "", "no scheme/en/", "http://", "x://Example.COM/en/1?a=/b#c", "https://www.example.com/en/2",
            "https://a.www.example.com/en/", "http://myexample.com/en/", "http://com", "http://com/", "http://b.net/fr",
            "http://b.net/fr/9", "http://b.net?x=/es/", "http://b.net#://q/", "u://v://w/es/", "http://ünet/es/"]
    rows = [(i, u, "x") for i, u in enumerate(made)] * 2 + [(None, made[5], None)]
    got = urls.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule = slow(made[5] if r.page_id is None else made[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule and rule[0])
        assert r.verdict == rule[1] if rule else r.verdict in ("allow", "block")


def test_templates_reject_what_is_mostly_bad(spark):
    """Generated paths share a template, and only bad ones take their unlabelled pages along."""
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    rows = [(i, f"http://shop.org/deals/{name(i)}/view", "") for i in range(200)]
    rows += [(1000 + i, f"http://shop.org/help/{name(i)}", "") for i in range(200)]
    rules = [(f"shop.org/deals/{name(i)}/", "block") for i in range(40)]
    rules += [(f"shop.org/help/{name(i)}", "allow") for i in range(10, 20)]
    got = {r.page_id: r for r in urls.judge(spark.createDataFrame(rows, SCHEMA), rules).collect()}
    assert {got[i].template for i in range(200)} == {"/deals/*/view"}
    assert {got[i].verdict for i in range(200)} == {"block"}
    assert {got[1000 + i].verdict for i in range(200)} == {"allow"}
    assert urls.judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_template_is_judged_by_the_text_of_its_pages(spark):
    """A page without text gets the verdict of its template, on hosts without a bad word."""
    good = "<p>" + " ".join(f"word{i}" for i in range(80)) + "</p><script>var x = '" + "$ " * 99 + "'</script>"
    junk = "<p>" + "| $ " * 90 + "</p>"
    page = lambda k, kind, html: (k, f"http://plain.org/a/b/c/d/e/f/{kind}/{k}", html)
    rows = [page(k, "spam", junk) for k in range(8)] + [page(k, "news", good) for k in range(10, 18)]
    rows += [page(20, "spam", None), page(21, "news", ""), page(22, "spam", good)]
    got = {r.page_id: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {k for k, r in got.items() if r.verdict == "block"} == {*range(8), 20, 22}
    assert {r.template for r in got.values()} == {"/a/b/c/d/e/f/spam/*", "/a/b/c/d/e/f/news/*"}
    assert all(r.rule is None for r in got.values())
