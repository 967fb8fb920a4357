"""Which regex features real patterns use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = r"(?s)\\."
CLASS = r"\[(?:[^\]\\]++|\\.)*+(?:\]|\\?\z)"
# What shows a feature once escapes and classes are out of the way.
SIGNS = {"capture": r"\((?!\?)", "named_capture": r"\(\?<(?![=!])", "lookahead": r"\(\?[=!]", "lookbehind": r"\(\?<[=!]",
         "alternation": r"\|", "anchor": r"[\^$]", "lazy": r"[*+?}]\?"}
# Escaped characters that are a feature, outside classes.
ESCAPED = {"word_boundary": "bB", "backreference": "123456789k"}


def feature_usage(patterns: DataFrame) -> DataFrame:
    """(feature, patterns, executions) from ``patterns`` (pattern, flags, count); unused ones too."""
    plain = F.regexp_replace("pattern", f"{ESCAPE}|{CLASS}", "\x01")
    tokens = F.regexp_extract_all("pattern", F.lit(f"{ESCAPE}|{CLASS}"), F.lit(0))
    escaped = lambda array, letters: F.exists(array, lambda t: F.startswith(t, F.lit("\\")) & F.substring(t, 2, 1).isin(*letters))
    found = {name: plain.rlike(sign) for name, sign in SIGNS.items()}
    found |= {name: escaped(tokens, letters) for name, letters in ESCAPED.items()}
    found["class"] = F.exists(tokens, lambda t: F.startswith(t, F.lit("[")))
    found["unicode_property"] = escaped(F.regexp_extract_all("pattern", F.lit(ESCAPE), F.lit(0)), "pP")
    used = patterns.agg(*[F.struct(F.count_if(c).alias("patterns"), F.coalesce(F.sum(F.when(c, F.col("count"))), F.lit(0))
                                   .alias("executions")).alias(name) for name, c in found.items()])
    return used.select(F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"{name}.patterns").alias("patterns"),
                                                   F.col(f"{name}.executions").alias("executions")) for name in found])))
