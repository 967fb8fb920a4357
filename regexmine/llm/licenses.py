"""Detect licence notices with ordered signature rules.

A rule is a pattern over a text's words. One pattern made from all rules passes over the texts
without a notice; in the others a rule is tried only where its first word stands. Overlapping detections are
resolved by the rules' order: a detection inside a longer one of the same or a higher
priority is dropped. All of it happens within a row, by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regexmine.llm.common import ascii_lower, read

# Words are runs of ASCII letters, digits and everything beyond ASCII.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that are always reported, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label: names as words, with the pattern of their versions.
FAMILIES = {
    "apache": (["apache", "apache software"], "(?:1 [01]|2(?: 0)?)"),
    "mit": (["mit", "expat", "mit x11"], "0"),
    "bsd": (["bsd", "new bsd", "modified bsd", "simplified bsd", "berkeley software distribution"],
            "[0234] clause"),
    "gpl": (["gnu general public", "gnu gpl", "gpl", "general public"], "[123](?: 0)?"),
    "lgpl": (["gnu lesser general public", "gnu library general public", "gnu lgpl", "lgpl",
              "lesser general public"], "(?:2(?: [01])?|3(?: 0)?)"),
    "agpl": (["gnu affero general public", "affero general public", "gnu agpl", "agpl"], "[13](?: 0)?"),
    "gfdl": (["gnu free documentation", "gfdl", "free documentation"], "1 [123]"),
    "mpl": (["mozilla public", "mpl"], "(?:1 [01]|2(?: 0)?)"),
    "epl": (["eclipse public", "epl"], "[12](?: 0)?"),
    "cddl": (["common development and distribution", "cddl"], "1 [01]"),
    "eupl": (["european union public", "eupl"], "1 [012]"),
    "cc-by": (["cc by", "creative commons attribution"], "[1234](?: [05])?"),
    "cc-by-sa": (["cc by sa", "creative commons attribution share ?alike"], "[1234](?: [05])?"),
    "cc-by-nc": (["cc by nc", "creative commons attribution non ?commercial"], "[1234](?: [05])?"),
    "cc-by-nd": (["cc by nd", "creative commons attribution no ?deriv(?:ative)?s"], "[1234](?: [05])?"),
    "cc-by-nc-sa": (["cc by nc sa", "creative commons attribution non ?commercial share ?alike"],
                    "[1234](?: [05])?"),
    "cc-by-nc-nd": (["cc by nc nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"],
                    "[1234](?: [05])?"),
    "cc0": (["cc0", "cc zero", "creative commons zero"], "1 0"),
    "isc": (["isc", "internet systems consortium"], "0"),
    "zlib": (["zlib", "zlib libpng"], "0"),
    "boost": (["boost software", "bsl"], "1 0"),
    "artistic": (["artistic", "perl artistic"], "[12](?: 0)?"),
    "unlicense": (["unlicense"], "0"),
    "wtfpl": (["wtfpl", "do what the fuck you want to public"], "[12]"),
    "odbl": (["open database", "odbl", "open data commons open database"], "1 0"),
    "ofl": (["sil open font", "open font", "ofl"], "1 [01]"),
    "python": (["python software foundation", "psf"], "2(?: 0)?"),
    "postgresql": (["postgresql"], "0"),
    "openssl": (["openssl", "ssleay"], "0"),
    "ms-pl": (["microsoft public", "ms pl"], "0"),
}

UNDER = (r"(?:licensed|released|distributed|published|provided|available) (?:to you )?under "
         r"(?:the )?(?:terms of the |terms of )?(?:the )?")
VERSION = r"(?: licen[sc]e)?(?: version| v)? "
# Forms of a notice, the surest first: pattern around a name, whether it starts with the
# name, and the score of a text that has it.
FORMS = (
    (UNDER + "{name}" + VERSION + "{version}", False, 1.0),
    ("{name}" + VERSION + "{version}", True, 0.9),
    (UNDER + "{name}(?: licen[sc]e)?", False, 0.8),
    ("{name} licen[sc]e", True, 0.7),
)
# Notices that name no family.
OTHER = (
    ("public-domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain", 1),
    ("public-domain", "public domain", 3),
    ("copyright", "copyright (?:c )?(?:19|20)[0-9]{2}", 1),
    ("copyright", "copyright c", 3),
    ("reserved", "all rights reserved", 2),
    ("reserved", "alle rechte vorbehalten", 2),
    ("reserved", "tous droits réservés", 2),
    ("reserved", "todos los derechos reservados", 2),
    ("no-ai", "(?:may|must) not be used (?:to|for) train(?:ing)?", 1),
)
VERBS = ("licensed", "released", "distributed", "published", "provided", "available",
         "dedicated", "placed", "may", "must")


def rules() -> list[tuple[str, str, str, int]]:
    """(first word, label, pattern, priority) of every rule, in their order."""
    made = []
    for priority, (form, by_name, _) in enumerate(FORMS):
        for label, (names, version) in FAMILIES.items():
            for name in names:
                firsts = [name.split()[0]] if by_name else VERBS[:6]
                pattern = form.replace("{name}", name).replace("{version}", version)
                made += [(first, label, pattern, priority) for first in firsts[:1 if by_name else None]]
    for label, pattern, priority in OTHER:
        firsts = VERBS if pattern.startswith("(") else [pattern.split()[0]]
        made += [(first, label, pattern, priority) for first in firsts]
    return made


# No rule's match is longer: a pattern has at least as many spaces as any of its matches.
REACH_WORDS = 1 + max(pattern.count(" ") for _, _, pattern, _ in rules())


def _any_rule() -> str:
    """One pattern for all rules: every form with all names and all versions."""
    either = lambda patterns: "(?:" + "|".join(patterns) + ")"
    names = either(name for names, _ in FAMILIES.values() for name in names)
    versions = either(dict.fromkeys(version for _, version in FAMILIES.values()))
    return either([form.replace("{name}", names).replace("{version}", versions) for form, *_ in FORMS]
                  + [pattern for _, pattern, _ in OTHER])


def _in_text(pattern: str) -> str:
    """``pattern`` for whole words of a text that isn't split yet."""
    spaced = pattern.replace(" ?", f"{BREAK[:-1]}*+").replace(" ", f"{BREAK}+")
    return f"(?<!{LICENSE_WORD[:-1]}){spaced}(?!{LICENSE_WORD[:-1]})"


# A place without the first has no detection, a text without the second no detection or base phrase.
NOTICE_AHEAD = f"^{_any_rule()}(?: |$)"
NOTICE_IN_TEXT = _in_text(f"(?:{'|'.join(BASE)}|{_any_rule()})")


def _rule_map() -> Column:
    """First word -> its rules; one constant of the plan."""
    by_first: dict[str, list[Column]] = {}
    for first, label, pattern, priority in rules():
        by_first.setdefault(first, []).append(F.struct(
            F.lit(label).alias("label"), F.lit(f"^({pattern})(?: |$)").alias("pattern"),
            F.lit(priority).alias("priority")))
    return F.create_map(*[x for k, v in by_first.items() for x in (F.lit(k), F.array(*v))])


def scan(docs: DataFrame) -> DataFrame:
    """Words, base phrases, labels and detections for every row of ``docs``.

    ``n_base`` counts the places of the BASE phrases, ``first_word`` and ``last_word`` are the
    first and last word at which one starts. ``detections`` lists label, first word, words and
    priority of what remains after overlaps are resolved. ``score`` is that of the surest
    detection. A NULL text counts as empty; a text without notices has no labels and score 0.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    df = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.regexp_count("text", F.lit(LICENSE_WORD)).cast("long").alias("n_words"),
        F.when(F.col("text").rlike(NOTICE_IN_TEXT), F.array_remove(F.split("text", BREAK), "")).otherwise(
            F.array().cast("array<string>")).alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(
        (w == "cc") & (F.get("words", i + 1) == "by"), F.struct(i.alias("at"), F.lit("cc-by").alias("label")))
        .when((w == "general") & (F.get("words", i + 1) == "public") & (F.get("words", i + 2) == "license"),
              F.struct(i.alias("at"), F.lit("gpl").alias("label")))
        .when((w == "all") & (F.get("words", i + 1) == "rights") & (F.get("words", i + 2) == "reserved"),
              F.struct(i.alias("at"), F.lit("reserved").alias("label")))), lambda p: p.isNotNull())
    firsts = F.array(*[F.lit(w) for w in sorted({r[0] for r in rules()})])
    begins = F.filter(F.transform("words", lambda w, i: F.when(
        F.array_contains(firsts, w), F.struct(i.alias("at"), w.alias("word"), F.array_join(
            F.slice("words", i + 1, REACH_WORDS), " ").alias("ahead")))),
        lambda b: b.isNotNull() & b["ahead"].rlike(NOTICE_AHEAD))
    df = df.withColumns({"places": places, "begins": begins})

    def tried(b: Column) -> Column:
        """The rules that match at one place, as (priority, -words, at, label)."""
        match = lambda r: F.call_function("regexp_extract", b["ahead"], r["pattern"], F.lit(1))
        found = F.transform(F.element_at(_rule_map(), b["word"]), lambda r: F.struct(
            r["priority"].alias("priority"),
            (-F.size(F.split(F.rtrim(match(r)), " "))).alias("back"),
            b["at"].alias("at"), r["label"].alias("label"),
            (match(r) != "").alias("hit")))
        return F.array_min(F.filter(found, lambda f: f["hit"]))

    df = df.withColumn("found", F.filter(F.transform("begins", tried), lambda f: f.isNotNull()))
    end = lambda f: f["at"] - f["back"]
    # One detection per place at most, so a longer one that holds it lies just before it.
    before = lambda i: F.slice("found", F.greatest(i - REACH_WORDS, F.lit(0)) + 1,
                               F.least(i, F.lit(REACH_WORDS)))
    stays = F.filter("found", lambda f, i: ~F.exists(
        before(i), lambda g: (end(g) >= end(f)) & (g["priority"] <= f["priority"])))
    df = df.withColumn("left", stays)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    scores = F.array(*[F.lit(score) for *_, score in FORMS])
    return df.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0))["at"].cast("long").alias("first_word"),
        F.get("places", F.size("places") - 1)["at"].cast("long").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "left.label")).alias("labels"),
        F.coalesce(F.get(scores, F.array_min("left.priority")),
                   F.when(F.size("places") > 0, 0.5), F.lit(0.0)).alias("score"),
        F.transform("left", lambda f: F.struct(
            f["label"].alias("label"), f["at"].alias("first_word"), (-f["back"]).alias("n_words"),
            f["priority"].alias("priority"))).alias("detections"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan(read(spark, data_dir, "documents"))
