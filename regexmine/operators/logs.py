"""From raw log lines to executions.

A logged regex call is one line ``source,base64(pattern),base64(subject),flags``.

Plan shape: the cheap record-prefix filter runs in the scan; then lines that
were shipped twice are removed with one hash shuffle on the line; only then is
each distinct line split, decoded and validated, once, by generated code on
every core whatever the input file layout. The classification is passed
through an ``inline`` generator before anything filters on its status: Catalyst
pushes filters through projections by copying the projected expression, which
would decode and validate every line a second time in the filter.

Line statuses:

* ``execution``: a clean record that counts in the corpus;
* ``dropped``: an empty subject, an encoded surrogate or an overlong form,
  left out silently as the log format intends;
* a reject reason (``field_count``, ``no_pattern``, ``bad_base64``,
  ``invalid_utf8``): a malformed line that is quarantined, never fatal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regexmine.functions import columns as C
from regexmine.functions.sizing import small
from regexmine.session import work_dir

# Prefix every regex-call record starts with (the three call sites share it).
RECORD_PREFIX = "RegExp"

REJECT_REASONS = ("field_count", "no_pattern", "bad_base64", "invalid_utf8")
EXECUTION = "execution"
DROPPED = "dropped"
NOT_CANDIDATE = "not_candidate"

LINE_KEY = ["file_name", "line_no"]


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per (file_name, line_no).

    Copies of a reshipped line are equal in every column derived from the
    line, so a plain ``distinct`` (a hash aggregation on all columns) removes
    them; ``dropDuplicates`` would plan a sort-based aggregate instead.
    """
    return log.distinct()


def candidate_lines(log: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Distinct record-like lines: (file_name, line_no, value, *carried)."""
    return distinct_lines(log.filter(is_candidate()).select(*LINE_KEY, "value", *carried))


def is_candidate(value="value") -> Column:
    """A line that looks like a regex-call record: starts with the record
    prefix (case-sensitive, no leading space) and holds at least three commas."""
    v = C.col(value)
    commas = F.length(v) - F.length(F.replace(v, F.lit(","), F.lit("")))
    return v.startswith(RECORD_PREFIX) & (commas >= 3)


def log_scan(log: DataFrame) -> DataFrame:
    """Candidate record lines, once each: (file_name, line_no, value)."""
    return candidate_lines(log)


def with_fields(lines: DataFrame) -> DataFrame:
    """Split ``value`` on every comma (no quoting) into the four record fields.

    Adds ``n_fields`` and, for four-field lines, ``source``, ``pattern_base64``,
    ``subject_base64`` and ``flags_field``; an empty field becomes NULL.
    """
    four = F.size("_parts") == 4

    def field(i):
        return F.when(four, F.nullif(F.get("_parts", i), F.lit("")))

    return (lines
            .withColumn("_parts", F.split(F.col("value"), ",", -1))
            .withColumns({"n_fields": F.size("_parts"), "source": F.when(four, F.get("_parts", 0)),
                          "pattern_base64": field(1), "subject_base64": field(2), "flags_field": field(3)})
            .drop("_parts"))


def classify(lines: DataFrame) -> DataFrame:
    """Parse, decode and validate candidate lines without dropping any.

    Adds ``status`` (``execution``, ``dropped`` or a reject reason) and, for
    executions, ``pattern``, ``subject`` and ``flags`` ('' when the field was
    empty). Reasons are tested in a fixed order and the first that applies wins.
    Every step is a column of its own that later steps refer to, so that it runs once a line.
    """
    df = with_fields(lines)
    pattern_ok = C.is_padded_base64("pattern_base64")
    subject_ok = F.col("subject_base64").isNull() | C.is_padded_base64("subject_base64")
    df = df.withColumn("well_formed", pattern_ok & subject_ok)
    decodable = (F.col("n_fields") == 4) & F.col("pattern_base64").isNotNull() & F.col("well_formed")
    df = df.withColumns({"pattern_bytes": F.when(decodable, C.base64_decode("pattern_base64")),
                         "subject_bytes": F.when(decodable, C.base64_decode("subject_base64"))})

    def stray(payload):
        """Bytes that are no text, and not for an encoded surrogate or overlong form either."""
        return ~C.utf8_is_valid(payload) & ~C.has_surrogate_or_overlong(payload)

    both_valid = C.utf8_is_valid("pattern_bytes") & C.utf8_is_valid("subject_bytes")
    no_text = stray("pattern_bytes") | F.coalesce(stray("subject_bytes"), F.lit(False))
    df = df.withColumn("status", F.when(F.col("n_fields") != 4, F.lit("field_count"))
                       .when(F.col("pattern_base64").isNull(), F.lit("no_pattern"))
                       .when(~F.col("well_formed"), F.lit("bad_base64"))
                       .when(both_valid, F.lit(EXECUTION))
                       .when(no_text, F.lit("invalid_utf8"))
                       .otherwise(F.lit(DROPPED)))
    is_exec = F.col("status") == EXECUTION
    df = df.withColumns({"pattern": F.when(is_exec, F.col("pattern_bytes").cast("string")),
                         "subject": F.when(is_exec, F.col("subject_bytes").cast("string")),
                         "flags": F.when(is_exec, C.flags_or_empty("flags_field"))})
    outputs = ["status", "source", "pattern", "subject", "flags"]
    return df.select(*lines.columns, F.inline(F.array(F.struct(*outputs))))


def line_status(log: DataFrame) -> DataFrame:
    """(file_name, line_no, rows, status) per distinct line: ``rows`` counts
    its copies; ``status`` is ``not_candidate`` for lines that are not
    record-like, else as in :func:`classify`.

    A line's status depends on its text alone and copies of a line are equal,
    so every row is classified where it is read and only (file_name, line_no,
    status) is shuffled to count copies: the line text never crosses the
    network.
    """
    cls = classify(log.select(*LINE_KEY, "value"))
    status = F.when(is_candidate(), F.col("status")).otherwise(F.lit(NOT_CANDIDATE))
    keyed = cls.select(*LINE_KEY, status.alias("status"))
    return (keyed.groupBy(*LINE_KEY, "status").agg(F.count(F.lit(1)).alias("rows"))
            .select(*LINE_KEY, "rows", "status"))


def log_parse(log: DataFrame) -> DataFrame:
    """Four-field candidate lines with a pattern, split into their fields."""
    parsed = with_fields(candidate_lines(log))
    parsed = parsed.filter((F.col("n_fields") == 4) & F.col("pattern_base64").isNotNull())
    return (parsed.select(
        *LINE_KEY, "source", "pattern_base64", "subject_base64",
        F.col("flags_field").alias("flags")))


def payload_decode(log: DataFrame) -> DataFrame:
    """Parsed records with a subject and well-formed base64, decoded to bytes."""
    parsed = with_fields(candidate_lines(log))
    ok = ((F.col("n_fields") == 4) & F.col("pattern_base64").isNotNull()
          & F.col("subject_base64").isNotNull()
          & C.is_padded_base64("pattern_base64") & C.is_padded_base64("subject_base64"))
    return (parsed.filter(ok).select(
        *LINE_KEY,
        C.base64_decode("pattern_base64").alias("pattern_bytes"),
        C.base64_decode("subject_base64").alias("subject_bytes"),
        C.flags_or_empty("flags_field").alias("flags")))


def utf8_clean(log: DataFrame) -> DataFrame:
    """Executions as text: (file_name, line_no, pattern, subject, flags)."""
    return executions(log).select(*LINE_KEY, "pattern", "subject", "flags")


def executions(log: DataFrame, extra: tuple[str, ...] = ("source",)) -> DataFrame:
    """One row per distinct clean record line: file_name, line_no, pattern,
    subject, flags plus the ``extra`` columns (parsed ``source`` or columns
    carried from the input, such as a batch id)."""
    carried = tuple(c for c in extra if c in log.columns)
    cls = classify(candidate_lines(log, carried))
    return (cls.filter(F.col("status") == EXECUTION)
            .select(*LINE_KEY, *extra, "pattern", "subject", "flags"))


def repeated_blocks(log: DataFrame) -> DataFrame:
    """(file_name, first_line, last_line, copies): stretches of lines that are there several times.

    Only file names and line numbers are read and shuffled. A block that was shipped again is one
    row, however long it is.
    """
    copies = log.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    order = Window.partitionBy("file_name", "copies").orderBy("line_no")
    return (copies.withColumn("block", F.col("line_no") - F.row_number().over(order))
            .groupBy("file_name", "copies", "block")
            .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
            .select("file_name", "first_line", "last_line", "copies"))


def plain_record(value="value") -> Column:
    """A candidate line without its source, equal for all lines of one pattern, subject and flags.

    Base64 text can end in spare bits that decoding ignores; only then is a payload encoded anew.
    """
    line = C.col(value)
    record = F.substr(line, F.instr(line, F.lit(",")) + 1)
    fields = F.split(record, ",", -1)

    def payload(field: Column) -> Column:
        return F.coalesce(F.regexp_replace(F.base64(C.base64_decode(field)), r"\s", ""), field)

    return F.when(record.rlike("=,") & record.rlike("[^AQgw=]==,|[^=AEIMQUYcgkosw048]=,"), F.concat_ws(
        ",", F.transform(fields, lambda f, i: F.when((i < 2) & C.is_padded_base64(f), payload(f)).otherwise(f)))).otherwise(record)


def count_executions(log: DataFrame, key: list[str]) -> DataFrame:
    """(*key, count): distinct lines of clean executions per ``key``, any of file_name, source,
    pattern, flags and subject.

    Lines are counted where they are read, with all their copies, and a line that is there k times
    counts a k-th each time. So the only text that is shuffled is what is counted, once per task.
    Weights are whole numbers, parts of the copies' common multiple. Where the subject counts too,
    whole records are counted and each distinct one is decoded once; else lines are decoded first.
    """
    work_dir(log.sparkSession)
    blocks = repeated_blocks(log).withColumnRenamed("file_name", "of_file").checkpoint()
    whole = math.lcm(*blocks.agg(F.collect_set("copies")).first()[0])
    lines, weight = log.filter(is_candidate()).select(*LINE_KEY, "value"), F.lit(1)
    if whole > 1:
        lines = lines.join(small(blocks), (F.col("file_name") == F.col("of_file"))
                           & F.col("line_no").between(F.col("first_line"), F.col("last_line")), "left")
        weight = F.coalesce(F.expr(f"{whole} div copies"), F.lit(whole))
    weight = weight.cast("long" if whole < 1 << 20 else "decimal(38,0)")
    count = F.call_function("div", F.sum("weight"), F.lit(whole)).cast("long").alias("count")
    of = [k for k in key if k == "file_name"]
    if set(key) - set(of) != {"pattern", "flags", "subject"}:
        rows = classify(lines.select(*of, "value", weight.alias("weight"))).filter(F.col("status") == EXECUTION)
        return rows.groupBy(*key).agg(count)
    records = (lines.select(*of, F.concat(F.lit(","), plain_record()).alias("value"), weight.alias("weight"))
               .groupBy(*of, "value").agg(count))
    return classify(records).filter(F.col("status") == EXECUTION).select(*key, "count")


def log_rejects(log: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Quarantined candidate lines with the first reason that applies.

    A line's reason depends on its text alone, so lines are classified where
    they are read and only the rejected ones are deduplicated: the shuffle
    carries the few malformed lines, not the whole log, and a job that stores
    both the corpus and its rejects shuffles the log only once.
    """
    lines = log.filter(is_candidate()).select(*LINE_KEY, "value", *carried)
    rejected = (classify(lines).filter(F.col("status").isin(*REJECT_REASONS))
                .select(*carried, *LINE_KEY, "value", F.col("status").alias("reject_reason")))
    return distinct_lines(rejected)
