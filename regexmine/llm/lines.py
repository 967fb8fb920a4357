"""Remove runs of lines that stood in an earlier document, by winnowing.

A window is the shortest stretch of lines with at least RUN_WORDS words, from a line on or up
to it. Each window selects the least of its line hashes as fingerprint, so two texts that
share a run of that many words are sure to share a fingerprint within it, while few of all
lines are selected. Windows whose fingerprint stands nowhere else can't be repeated and go
first. What is left of a repeated fingerprint's surroundings is joined with the first place
that has the same ones, and the matches are extended both ways for as long as windows match.

Surroundings are joined, not fingerprints alone: a common line has many partners, and the
first of them may share too little. So a run is found whichever earlier texts hold it.

All of it is DataFrame operations. Only hashes of lines are shuffled, not their text, until
the runs are cut out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regexmine.llm.common import WORD, read
from regexmine.session import work_dir

# A run goes if it has at least this many words.
RUN_WORDS = 50

KEY = ["key_id", "key_text"]

# A common passage or line is joined in so many parts.
PARTS = 16


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows are named by id and text, so NULL and repeated ids stay apart."""
    return docs.withColumns({
        "key_id": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)),
        "key_text": F.xxhash64("text")})


def _line_hashes(docs: DataFrame) -> DataFrame:
    """Arrays of the lines that have a word: number in the text, hash and words."""
    lines = F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(
        i.alias("number"), F.xxhash64(F.btrim(x)).alias("hash"),
        F.regexp_count(x, F.lit(WORD)).alias("words")))
    return (_keyed(docs).select(*KEY, F.filter(lines, lambda x: x["words"] > 0).alias("lines"))
            .where(F.size("lines") > 0).dropDuplicates(KEY))


def _windows(lines: DataFrame) -> DataFrame:
    """(key, first, last, next, around, print, place, part): windows from and up to every line.

    ``next`` is the number of the line that follows, blank ones left out; ``around`` hashes
    the whole window; ``print`` is the line hash that it selects, and ``place`` where that is.
    """
    rows = lines.select(*KEY, F.explode("lines").alias("line")).select(*KEY, "line.*")
    before = Window.partitionBy(*KEY).orderBy("number")
    rows = rows.withColumn("next", F.coalesce(F.lead("number").over(before), F.col("number") + 1))
    # Words are counted from the text's start: a line holds those from ``at`` to ``to`` - 1.
    rows = rows.withColumn("to", F.sum("words").over(before)).withColumn("at", F.col("to") - F.col("words"))
    ahead = Window.partitionBy(*KEY).orderBy("at").rangeBetween(0, RUN_WORDS - 1)
    behind = Window.partitionBy(*KEY).orderBy("to").rangeBetween(1 - RUN_WORDS, 0)
    window = lambda over: F.when(F.sum("words").over(over) >= RUN_WORDS, F.struct(
        F.min("number").over(over).alias("first"), F.max("number").over(over).alias("last"),
        F.max("next").over(over).alias("next"),
        F.xxhash64(F.collect_list("hash").over(over)).alias("around"),
        F.min(F.struct("hash", "number")).over(over).alias("least")))
    rows = rows.select(*KEY, window(ahead).alias("from"), window(behind).alias("upto"))
    both = F.array_distinct(F.array_compact(F.array("from", "upto")))
    return (rows.select(*KEY, F.explode(both).alias("window")).select(*KEY, "window.*")
            .withColumns({"print": F.col("least.hash"), "place": F.xxhash64(*KEY, "least.number"),
                          "part": F.pmod(F.xxhash64(*KEY), F.lit(PARTS)).cast("byte")}).drop("least"))


def _repeated(windows: DataFrame, key: str, place) -> DataFrame:
    """(key, part, first_place): values of ``key`` in more than one place, once per part of their rows.

    Rows join by part too, so those of one common value spread over tasks.
    """
    return (windows.groupBy(key).agg(F.min(place).alias("first_place"), F.max(place).alias("last_place"),
                                     F.collect_set("part").alias("parts"))
            .where("first_place < last_place").select(key, "first_place", F.explode("parts").alias("part")))


def _shared(windows: DataFrame) -> DataFrame:
    """The windows whose fingerprint stands in more than one place."""
    return windows.join(_repeated(windows, "print", F.col("place")), ["print", "part"], "left_semi").drop(
        "print", "place")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(key_id, key_text, first, last): disjoint runs of line numbers that stood earlier.

    These are all lines of every run of RUN_WORDS words or more that stood earlier, also
    where several earlier texts hold different parts of it. What is earlier is decided by
    ``doc_id``, then by the place in the text.
    """
    work_dir(docs.sparkSession)
    windows = _shared(_windows(_line_hashes(docs)).checkpoint()).checkpoint()
    start = F.struct(*KEY, "first")
    runs = (windows.join(_repeated(windows, "around", start), ["around", "part"])
            .where(start != F.col("first_place"))
            .select(*KEY, "first", "last", "next"))
    # Matches extend each other where they overlap or follow.
    order = Window.partitionBy(*KEY).orderBy("first", "last")
    reach = F.max("next").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("first") <= reach, 0).otherwise(1)
    return (runs.withColumn("new", new).withColumn("run", F.sum("new").over(order))
            .groupBy(*KEY, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("run"))


def remove_repeated_lines(docs: DataFrame, count_column: str | None = None) -> DataFrame:
    """``docs`` with every run of RUN_WORDS words or more removed that stood earlier.

    The first occurrence always stays, shorter repeats too. Lines are compared without the
    white space at their ends; blank lines within a run go with it. ``n_chars``, if there is
    one, follows the text. Rows that share ``doc_id`` and text count as one document and
    stay equal; a NULL ``doc_id`` counts as the last; NULL and blank texts stay as they are.
    ``count_column`` adds the number of removed lines.
    """
    runs = repeated_runs(docs).groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    lines = F.split("text", "\n", -1)
    stays = F.flatten(F.transform(F.sequence(F.lit(0), F.size("runs")), lambda k: F.slice(
        "old_lines", F.coalesce(F.get("runs", k - 1)["last"] + 2, F.lit(1)),
        F.coalesce(F.get("runs", k)["first"], F.size("old_lines"))
        - F.coalesce(F.get("runs", k - 1)["last"] + 1, F.lit(0)))))
    out = _keyed(docs).join(runs, KEY, "left").withColumn(
        "old_lines", F.when(F.col("runs").isNotNull(), lines)).withColumn(
        "new_lines", F.when(F.col("runs").isNotNull(), stays))
    changed = {"text": F.coalesce(F.array_join("new_lines", "\n"), F.col("text"))}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("runs").isNull(), F.col("n_chars")).otherwise(
            F.length(F.array_join("new_lines", "\n")).cast(kind))
    if count_column:
        changed[count_column] = F.coalesce(F.size("old_lines") - F.size("new_lines"), F.lit(0))
    return out.select(*[changed.get(c, F.col(c)).alias(c)
                        for c in [*docs.columns, *([count_column] if count_column else [])]])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one had, and how many those were."""
    return remove_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"),
                                 "removed_lines")
