"""Character-class inference over the class request table of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regexmine.functions import columns as C
from regexmine.operators import charclass as cc
from regexmine.plans import baselines, store
from regexmine.session import new_run_dir
from regexmine.sources import tables


def _known(spark: SparkSession, data_dir: str, sampled: bool) -> DataFrame:
    known, unknown = cc.resolve_engines(tables.class_requests(spark, data_dir),
                                        tables.engines(spark, data_dir))
    cond = F.col("probes").isNotNull() if sampled else F.col("probes").isNull()
    return known.filter(cond), unknown


def class_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per whole-domain request, the code points the pattern accepts."""
    known, _ = _known(spark, data_dir, sampled=False)
    hits = cc.whole_domain_runs(known)
    return known.select("request_id", "class_key").join(hits, "class_key").select(
        "request_id", F.explode(F.sequence("lo", "hi")).alias("cp"))


def codepoint_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per whole-domain request, maximal runs of consecutive member code points."""
    known, _ = _known(spark, data_dir, sampled=False)
    return known.select("request_id", "class_key").join(
        cc.whole_domain_runs(known), "class_key").select("request_id", "lo", "hi")


def class_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per whole-domain request, the accepted characters as a bracket expression.

    Requests naming an engine that is not runnable are written to a quarantine
    table instead of failing the job."""
    known, unknown = _known(spark, data_dir, sampled=False)
    root = new_run_dir(spark, "class_infer")
    store.write_snapshot(spark, root, "quarantine", {"requests": unknown})
    rendered = cc.render(cc.whole_domain_runs(known))
    return known.select("request_id", "class_key").join(rendered, "class_key", "left").select(
        "request_id", F.coalesce("class", F.lit("[]")).alias("class"))


def class_infer_sampled(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Per sampled request, the class seen among its random probes."""
    known, _ = _known(spark, data_dir, sampled=True)
    hits = cc.sampled_members(cc.sampled_probes(known, seed))
    points = hits.select("request_id", F.col("cp").alias("lo"), F.col("cp").alias("hi"))
    rendered = cc.render(cc.merge_runs(points, key="request_id"), key="request_id")
    # Classes of many probes are long, which their size estimate doesn't show: never broadcast them.
    return known.select("request_id").join(rendered.hint("merge"), "request_id", "left").select(
        "request_id", F.coalesce("class", F.lit("[]")).alias("class"))


def class_of_pattern(spark: SparkSession, data_dir: str, pattern: str = "[0-9A-Fa-f]",
                     engine_id: str = cc.DEFAULT_ENGINE, only_ascii: bool = True) -> DataFrame:
    """The characters that one given pattern accepts, as (pattern, engine_id, class).

    ``only_ascii`` probes code points 1 to 255, otherwise all of Unicode. An engine that
    can't run here is an error.
    """
    engine = baselines.engine_info(tables.engines(spark, data_dir), engine_id)
    request = spark.createDataFrame(
        [(pattern, engine_id, "one", engine["family"], "latin1" if only_ascii else "unicode")],
        "pattern string, engine_id string, class_key string, family string, domain string")
    return request.join(cc.render(cc.whole_domain_runs(request)), "class_key", "left").select(
        "pattern", "engine_id", F.coalesce("class", F.lit("[]")).alias("class"))


def class_engine_diff(spark: SparkSession, data_dir: str, a: str = "posix",
                      b: str = "ecma") -> DataFrame:
    """Per requested pattern and domain, the characters that only engine ``a`` or only ``b``
    accepts. Patterns on which both agree give no row."""
    engines = tables.engines(spark, data_dir)
    asked = tables.class_requests(spark, data_dir).select("pattern", "domain").distinct()
    sides = F.array(*[F.struct(F.lit(side).alias("side"),
                               F.lit(baselines.engine_info(engines, e)["family"]).alias("family"))
                      for side, e in (("a", a), ("b", b))])
    classes = asked.select("*", F.inline(sides)).withColumn(
        "class_key", C.content_id("side", "domain", "pattern"))
    runs = cc.whole_domain_runs(classes).join(classes, "class_key")
    return cc.engine_differences(runs).select(
        "pattern", "domain", F.lit(a).alias("a"), F.lit(b).alias("b"), "only_a", "only_b")
