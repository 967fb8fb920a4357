"""Resolve not-modified captures of a web archive to the full response they stand for.

A crawler that gets "304 Not Modified" stores a revisit without a body. Its content is that
of the latest earlier full response of the same canonical URL, if their validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regexmine.llm.common import let
from regexmine.session import work_dir

# Headers that describe the stored body or one connection; a revisit doesn't change them.
FIXED_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "connection",
                 "keep-alive", "transfer-encoding", "trailer", "upgrade")
# Query parameters that don't change what a URL shows.
TRACKING = "(?:utm_[a-z]+|ref|fbclid|gclid)"


def canonical_url(url: str) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, tracking parameters and last slash."""
    c = F.regexp_replace(F.trim(F.col(url)), r"#.*$", "")
    c = F.regexp_replace(c, r"^[A-Za-z]+://(?:[wW]{3}\.)?", "")
    host = F.lower(F.regexp_extract(c, r"^([^/?]*)", 1))
    rest = F.regexp_replace(F.regexp_extract(c, r"^[^/?]*(.*)$", 1), f"(?<=[?&]){TRACKING}=[^&]*(?:&|$)", "")
    return F.concat(F.regexp_replace(host, ":(?:80|443)$", ""), F.regexp_replace(rest, "[/?&]+$", ""))


def resolve(records: DataFrame) -> DataFrame:
    """One row for every revisit of ``records`` (record_id, url, captured_at, kind, headers).

    ``status`` is ``resolved``, ``changed`` (the validators differ), ``unproven`` (there are
    none to compare) or ``orphan`` (no earlier response); only a resolved revisit has
    ``response_id`` and merged ``headers``. ETags are compared without their weakness mark;
    Last-Modified counts where either side has no ETag. A response of the same instant is
    earlier; of several, the one with the largest id. Header names are lower case;
    values of names that differ only in case are joined by commas. Records
    without URL or time are orphans; kinds other than ``response`` and ``revisit`` are ignored.

    Captures are sorted over the cluster by URL and time. A URL with very many captures spans
    several partitions, and each passes on one row: its last response.
    """
    spark = records.sparkSession
    work_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = F.transform(F.map_entries(F.coalesce("headers", F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    lower = let(entries, lambda es: let(F.array_distinct(es["key"]), lambda names: F.map_from_arrays(
        names, F.transform(names, lambda name: F.array_join(F.array_sort(F.array_distinct(
            F.filter(es, lambda e: e["key"] == name)["value"])), ", ")))))
    order = ["captured_at", "revisit", "record_id"]
    line = (records.where(F.col("kind").isin("response", "revisit"))
            .select("record_id", F.when(F.col("captured_at").isNotNull(), canonical_url("url")).alias("page"),
                    "captured_at", (F.col("kind") == "revisit").alias("revisit"), lower.alias("headers"))
            .repartitionByRange(n, "page", *order).withColumn("part", F.spark_partition_id()).checkpoint())
    response = F.when(~F.col("revisit") & F.col("page").isNotNull(), F.struct("record_id", "headers"))
    before = Window.partitionBy("part", "page").orderBy(*order)
    line = line.withColumn("response", F.last(response, ignorenulls=True).over(before))
    # The last page of each part and its last response: one row per partition.
    ends = line.groupBy("part").agg(
        F.min("page").alias("first_page"), F.max(F.struct("page", *order)).alias("end"))
    last = (line.join(F.broadcast(ends.select("part", "end")), "part")
            .where(F.struct("page", *order) == F.col("end")).where("response is not null")
            .select(F.col("part").alias("from_part"), "page", F.col("response").alias("carried")))
    carried = (ends.select("part", F.col("first_page").alias("page")).join(last, "page")
               .where("from_part < part").groupBy("part", "page")
               .agg(F.max_by("carried", "from_part").alias("carried")))
    found = (line.where("revisit").join(F.broadcast(carried), ["part", "page"], "left")
             .withColumn("response", F.coalesce("response", "carried")))
    theirs, ours = (lambda k: F.col("response.headers")[k]), (lambda k: F.col("headers")[k])
    tag = lambda c: F.regexp_replace(c, "^W/", "")
    agrees = F.coalesce(tag(theirs("etag")) == tag(ours("etag")), theirs("last-modified") == ours("last-modified"))
    status = (F.when(F.col("response").isNull(), "orphan").when(agrees, "resolved")
              .when(~agrees, "changed").otherwise("unproven"))
    news = F.map_filter("headers", lambda k, v: ~k.isin(*FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("response.headers", lambda k, v: ~F.map_contains_key(news, k)), news)
    return found.withColumn("status", status).select(
        "record_id", "page", "captured_at", "status",
        F.when(F.col("status") == "resolved", F.col("response.record_id")).alias("response_id"),
        F.when(F.col("status") == "resolved", merged).alias("headers"))
