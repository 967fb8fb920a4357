"""Judge URLs by hand-written rules, and by path templates learned per host where none fits.

The paths of a host form a tree of segments. Segments that vary (numbers, or more siblings
than a page's author would name) become wildcards, so pages that a site generates alike share
a template. Sibling templates whose labelled pages are alike are merged, and a template is
rejected when the smoothed share of bad pages among its labelled ones is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regexmine.llm.common import ascii_lower, let, read
from regexmine.session import work_dir

# (host and path, verdict). A rule holds for subdomains too; the longest one that fits wins.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))
# Words in a host name that mark its pages as bad where no rule speaks.
BAD_HOSTS = "casino|bets|pills|adult|spam"

# Named children of a node; with more of them they become a wildcard.
MAX_BRANCHES = 30
# Levels of the tree between two checkpoints.
LEVELS = 6
# Two shares closer than this many standard errors count as alike.
ALIKE = 1.96
# Every template starts with one imagined page that is bad to this degree.
PRIOR = 0.2
MAX_BAD_SHARE = 0.5


# A page's own text is bad if it has fewer words, more symbols a word, or fewer different words a word.
MIN_WORDS = 50
MAX_SYMBOLS = 0.1
MIN_VARIETY = 0.3


def bad_text(html: str = "html") -> Column:
    """Whether a page shows little text, symbols or repetition; NULL where it shows no words."""
    shown = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*+>", " ")
    words = F.array_remove(F.split(shown, r"[\x20\x09-\x0D]+"), "")
    judged = lambda own: F.when(F.size(own) > 0, (F.size(own) < MIN_WORDS)
                                | (F.regexp_count(F.array_join(own, ""), F.lit("[#*$%&|<>]")) > MAX_SYMBOLS * F.size(own))
                                | (F.size(F.array_distinct(own)) < MIN_VARIETY * F.size(own)))
    return let(words, judged)


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host and path. Both are empty for NULL and for texts without ``://``."""
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.expr(f"substring({url}, locate('://', {url}) + 3)")).otherwise("")
    return (ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def rule_for(rules, host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; else NULL."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def templates(paths: DataFrame) -> DataFrame:
    """``paths`` (host, shape, ...) with ``template``: the shape with varying segments as ``*``."""
    segments = F.filter(F.split("shape", "/"), lambda s: s != "")
    paths = paths.withColumn("segments", segments).withColumn("template", F.lit("")).checkpoint()
    for level in range(paths.agg(F.max(F.size("segments"))).first()[0] or 0):
        here = F.get("segments", F.lit(level))
        wide = (paths.where(here.isNotNull()).select("host", "template", here.alias("name")).distinct()
                .groupBy("host", "template").count().where(F.col("count") > MAX_BRANCHES)
                .select("host", "template", F.lit("*").alias("any")))
        paths = paths.join(wide, ["host", "template"], "left").withColumn(
            "template", F.concat("template", F.when(here.isNull(), "").otherwise(
                F.concat(F.lit("/"), F.coalesce("any", here))))).drop("any")
        if level % LEVELS == LEVELS - 1:
            paths = paths.checkpoint()
    return paths.drop("segments")


def merge_alike(nodes: DataFrame) -> DataFrame:
    """``nodes`` (host, template, labelled, bad) with the labelled and bad pages of the siblings
    that are alike. Siblings are compared in the order of their shares; those without labels
    can't be compared and stay alone."""
    parent = F.regexp_replace("template", "/[^/]*$", "")
    order = Window.partitionBy("host", "parent", "known").orderBy("share", "template")
    share, size = F.col("share"), F.col("labelled")
    error = lambda p, n: p * (1 - p) / n
    # Half a page each way keeps shares of 0 and 1 from looking certain.
    soft = (F.col("bad") + 0.5) / (size + 1)
    nodes = nodes.withColumns({"parent": parent, "known": size > 0, "share": soft})
    before = lambda c: F.lag(c).over(order)
    alike = (share - before("share")) <= ALIKE * F.sqrt(error(share, size + 1)
                                                        + error(before("share"), before("labelled") + 1))
    nodes = nodes.withColumn("new", F.when(F.col("known") & alike, 0).otherwise(1))
    nodes = nodes.withColumn("branch", F.sum("new").over(order))
    group = Window.partitionBy("host", "parent", "known", "branch")
    return nodes.select("host", "template", F.sum("labelled").over(group).alias("labelled"),
                        F.sum("bad").over(group).alias("bad"))


def judge(pages: DataFrame, rules=RULES, bad_hosts: str = BAD_HOSTS) -> DataFrame:
    """page_id, host, path, rule, verdict, template and bad_share for every row of ``pages``.

    A page is labelled by its rule, a bad word in its host, or its text if there is a column
    ``html``; all pages of a template without a rule get the verdict that its labels give. Pages are
    counted per host and path shape before anything is shuffled, so one host with most pages
    is no burden. A URL without a host is judged like any other; an empty table gives no rows.
    """
    work_dir(pages.sparkSession)
    host, path = split_url()
    text = bad_text() if "html" in pages.columns else F.lit(None).cast("boolean")
    found = (pages.select("page_id", host.alias("host"), path.alias("path"), text.alias("bad_text"))
             .withColumn("by_rule", rule_for(rules, F.col("host"), F.col("path")))
             .withColumn("shape", F.regexp_replace("path", r"[0-9]+|[0-9a-fA-F-]{16,}", "*")))
    bad = F.when(F.col("by_rule").isNotNull(), F.col("by_rule.verdict") == "block").when(
        F.col("host").rlike(bad_hosts), True).otherwise(F.col("bad_text"))
    # The levels of the tree read the counts again and again, so the pages are read once for them.
    counted = found.withColumn("is_bad", bad).groupBy("host", "shape").agg(
        F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad")).checkpoint()
    shapes = templates(counted).checkpoint()
    nodes = merge_alike(shapes.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")))
    bad_share = (F.col("bad") + PRIOR) / (F.col("labelled") + 1)
    known = (shapes.select("host", "shape", "template").join(
        nodes.select("host", "template", bad_share.alias("bad_share")), ["host", "template"]))
    learned = F.when(F.col("bad_share") > MAX_BAD_SHARE, "block").otherwise("allow")
    return found.join(known, ["host", "shape"]).select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", learned).alias("verdict"), "template", "bad_share")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every page's URL."""
    return judge(read(spark, data_dir, "pages"))
