"""Infer the set of characters a pattern accepts on its own.

A code point c is a member when the engine, in the groups shape with no flags,
matches the one-character string c and the first captured element equals c.
Requests are first reduced to distinct (engine, domain, pattern) classes, since
the same pattern is asked for many times. A whole domain is cut into ranges of
code points that spread over tasks and expand inside the evaluator, which returns
runs of accepted characters. Runs that touch at the edge of two ranges are merged
per class, and runs are rendered as a bracket expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regexmine.functions import columns as C
from regexmine.functions.sizing import small
from regexmine.operators import evaluate as ev

DEFAULT_ENGINE = "posix"
LATIN1 = (1, 0xFF)
UNICODE_MAX = 0x10FFFF
# The nine equally likely sampling bands of the unicode domain (inclusive).
UNICODE_BANDS = [
    (0x1, 0x7F), (0x80, 0x7FF), (0x800, 0xFFF), (0x1000, 0xCFFF), (0xD000, 0xD7FF),
    (0xE000, 0xFFFF), (0x10000, 0x3FFFF), (0x40000, 0xFFFFF), (0x100000, 0x10FFFF),
]
CHUNK = 4096
# Characters escaped with a backslash inside a rendered bracket expression.
BRACKET_SPECIALS = "\\[]^-"


def resolve_engines(requests: DataFrame, engines: DataFrame):
    """Split requests into (known, unknown): known rows gain ``engine`` and
    ``family`` and a ``class_key`` shared by equal (engine, domain, pattern)."""
    req = requests.withColumn("engine", F.coalesce("engine_id", F.lit(DEFAULT_ENGINE)))
    runnable = engines.filter(F.col("runnable")).select(
        F.col("engine_id").alias("engine"), "family")
    runnable = small(runnable)
    known = req.join(runnable, "engine", "inner")
    known = known.withColumn("class_key", C.content_id("engine", "domain", "pattern"))
    unknown = req.join(runnable, "engine", "left_anti")
    return known, unknown


def domain_chunks(classes: DataFrame) -> DataFrame:
    """(class_key, pattern, family, lo, hi) ranges covering each class's domain."""
    hi = F.when(F.col("domain") == "latin1", F.lit(LATIN1[1])).otherwise(F.lit(UNICODE_MAX))
    starts = F.sequence(F.lit(1), hi, F.lit(CHUNK))
    return (classes.withColumn("_hi", hi)
            .select("class_key", "pattern", "family", "_hi", F.explode(starts).alias("lo"))
            .withColumn("hi", F.least(F.col("lo") + CHUNK - 1, F.col("_hi")))
            .drop("_hi"))


def merge_runs(pieces: DataFrame, key: str = "class_key") -> DataFrame:
    """Maximal runs (key, lo, hi) of disjoint pieces (key, lo, hi)."""
    w = Window.partitionBy(key).orderBy("lo")
    starts = pieces.withColumn(
        "_start", F.when(F.lag("hi").over(w) + 1 == F.col("lo"), 0).otherwise(1))
    return (starts.withColumn("_run", F.sum("_start").over(w)).groupBy(key, "_run")
            .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_run"))


def _escaped(cp: Column) -> Column:
    ch = C.codepoint_char(cp)
    return F.when(ch.isin(*BRACKET_SPECIALS), F.concat(F.lit("\\"), ch)).otherwise(ch)


def render(run_rows: DataFrame, key: str = "class_key") -> DataFrame:
    """(key, class): runs in ascending order inside brackets; ``x`` for one
    character, ``x-y`` for a longer run."""
    items = run_rows.withColumn("_item", F.when(
        F.col("lo") == F.col("hi"), _escaped(F.col("lo"))).otherwise(
        F.concat(_escaped(F.col("lo")), F.lit("-"), _escaped(F.col("hi")))))
    agg = items.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("lo", "_item"))).alias("_r"))
    return agg.select(key, F.concat(F.lit("["), F.array_join(
        F.transform("_r", lambda r: r["_item"]), ""), F.lit("]")).alias("class"))


def whole_domain_runs(known: DataFrame) -> DataFrame:
    """(class_key, lo, hi): maximal accepted runs over the requests' whole domains."""
    classes = known.select("class_key", "pattern", "family", "domain").distinct()
    return merge_runs(ev.class_runs(domain_chunks(classes)))


def engine_differences(runs: DataFrame) -> DataFrame:
    """(pattern, domain, only_a, only_b): characters that one engine accepts and the other
    refuses, as bracket expressions, for patterns where there are any.

    ``runs`` holds both engines' accepted runs (pattern, domain, side, lo, hi), ``side`` being
    ``a`` or ``b``. Between two run edges both engines keep their answer, so the edges decide
    and no row per character is needed.
    """
    key = ["pattern", "domain"]
    one = F.when(F.col("side") == "a", 1).otherwise(0)
    edges = (runs.select(*key, F.inline(F.array(
        F.struct(F.col("lo").alias("cp"), one.alias("a"), (1 - one).alias("b")),
        F.struct((F.col("hi") + 1).alias("cp"), (-one).alias("a"), (one - 1).alias("b")))))
        .groupBy(*key, "cp").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    order = Window.partitionBy(*key).orderBy("cp")
    parts = edges.select(*key, F.col("cp").alias("lo"),
                         (F.lead("cp").over(order) - 1).alias("hi"),
                         F.sum("a").over(order).alias("a"), F.sum("b").over(order).alias("b"))
    differ = parts.filter("a != b").select(
        F.struct(*key, F.when(F.col("a") == 1, "a").otherwise("b").alias("side")).alias("k"),
        "lo", "hi")
    # Surrogates are in no domain, so runs on both sides of them stay apart.
    classes = render(merge_runs(differ, "k"), "k")
    return classes.groupBy("k.pattern", "k.domain").agg(
        *[F.coalesce(F.max(F.when(F.col("k.side") == side, F.col("class"))), F.lit("[]"))
          .alias("only_" + side) for side in ("a", "b")])


def sampled_probes(known: DataFrame, seed: int = 0) -> DataFrame:
    """(request_id, pattern, family, cp): ``probes`` random draws per request,
    seeded by request id, draw number and ``seed``. A point may be drawn repeatedly.

    latin1 draws uniformly from 1-255; unicode first picks one of the nine
    bands with equal chance, then a code point uniformly inside it. Draws are
    generated in blocks so that a large request spreads over tasks.
    """
    block = 65536
    req = known.filter(F.col("probes") > 0).select(
        "request_id", "pattern", "family", "domain", "probes")
    blocks = req.withColumn("_b", F.explode(F.sequence(
        F.lit(0), F.greatest(F.ceil(F.col("probes") / block) - 1, F.lit(0)).cast("long"))))
    # With a fixed number of tasks: the few rows here say nothing of the draws they stand for.
    n = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = blocks.repartition(n, "request_id", "_b").withColumn("i", F.explode(F.sequence(
        F.col("_b") * block, F.least(F.col("probes"), (F.col("_b") + 1) * block) - 1)))
    draws = draws.filter(F.col("i") < F.col("probes"))

    def h(salt):
        return F.xxhash64("request_id", "i", F.lit(seed), F.lit(salt))

    band = F.pmod(h(2), F.lit(len(UNICODE_BANDS)))
    lo = F.element_at(F.array(*[F.lit(b[0]) for b in UNICODE_BANDS]), (band + 1).cast("int"))
    size = F.element_at(F.array(*[F.lit(b[1] - b[0] + 1) for b in UNICODE_BANDS]),
                        (band + 1).cast("int"))
    uni = lo + F.pmod(h(3), size)
    lat = F.lit(LATIN1[0]) + F.pmod(h(1), F.lit(LATIN1[1] - LATIN1[0] + 1))
    cp = F.when(F.col("domain") == "latin1", lat).otherwise(uni).cast("int")
    return draws.select("request_id", "pattern", "family", cp.alias("cp"))


def sampled_members(probes: DataFrame) -> DataFrame:
    """(request_id, cp) drawn code points that are members, once each."""
    return ev.class_points(probes)
