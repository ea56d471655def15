"""Licence statements in documents, found by ordered signature rules with Spark functions only.

Texts without any licence vocabulary are passed over after one scan.  The others
are normalised, and each rule whose keyword occurs is tried.  Its matches become
spans; of overlapping findings, one that lies inside another is dropped, and of
equal spans the rule with the higher priority counts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.llm.license_rules import Rule, rules

#: Phrases that are always reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Matches of one rule whose places are listed together.
RUN = 300

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _whole_words(pattern: str) -> str:
    return rf"(?<![^ ])(?:{pattern})(?![^ ])"


def _needed(rule: Rule) -> str:
    """Words without which ``rule`` finds nothing: "licen" where its pattern always has that, else its keyword."""
    fixed, before = rule.pattern, None
    while fixed != before:
        fixed, before = re.sub(r"\([^()]*\)[?*]?", "", fixed), fixed
    return "licen" if re.search(r"licen(?![?*{])", fixed) and "|" not in fixed else rule.keyword


def gate(signatures: list[Rule]) -> str:
    """Pattern that occurs in every text, as it is before normalising, where one of PHRASES or ``signatures`` can be found."""
    needed = {*PHRASES, *map(_needed, signatures)}
    shortest = sorted(n for n in needed if not any(other in n for other in needed - {n}))
    return "(?i)" + "|".join(BETWEEN_WORDS.join(map(re.escape, n.split())) for n in shortest)


def _spans(text, pattern):
    """Start and end of every match of ``pattern`` in ``text``, from the pieces between the matches."""
    lengths = F.filter(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda before, match: F.struct(
        F.length(before).alias("before"), F.length(match).alias("own"))), lambda x: x["own"].isNotNull())
    none = F.array().cast("array<struct<start:int,stop:int>>")

    def add(state, x):
        start = state["at"] + x["before"]
        return F.struct((start + x["own"]).alias("at"), F.array_append(state["spans"], F.struct(start.alias("start"), (start + x["own"]).alias("stop"))).alias("spans"))

    # Lists grow by copying, so spans are listed for RUN matches at a time.
    def add_run(state, run):
        return F.aggregate(run, F.struct(state["at"].alias("at"), none.alias("spans")), add,
                           lambda s: F.struct(s["at"].alias("at"), F.array_append(state["runs"], s["spans"]).alias("runs")))

    runs = F.get(F.transform(F.array(lengths), lambda all: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all), F.lit(1)), F.lit(RUN)), lambda at: F.slice(all, at, F.lit(RUN)))), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,stop:int>>>").alias("runs"))
    return F.aggregate(runs, start, add_run, lambda state: F.flatten(state["runs"]))


def _findings(text, signatures: list[Rule]):
    """All matches of all rules, ordered by start, then the longest, then the highest priority."""
    table = F.array(*[F.struct(F.lit(r.keyword).alias("keyword"), F.lit(_whole_words(r.pattern)).alias("pattern"),
                               F.lit(-r.priority).alias("rank"), F.lit(r.label).alias("label"), F.lit(r.weight).alias("weight"))
                      for r in signatures])
    tried = F.filter(table, lambda r: F.contains(text, r["keyword"]) & F.rlike(text, r["pattern"]))
    found = F.flatten(F.transform(tried, lambda r: F.transform(_spans(text, r["pattern"]), lambda s: F.struct(
        s["start"].alias("start"), (-s["stop"]).alias("back"), r["rank"].alias("rank"), r["label"].alias("label"), r["weight"].alias("weight")))))
    return F.array_sort(found)


def _standing(findings):
    """Labels and highest weight of the findings that do not lie inside an earlier one."""
    start = F.struct(F.lit(-1).alias("stop"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def add(state, f):
        return F.when(-f["back"] <= state["stop"], state).otherwise(F.struct(
            (-f["back"]).alias("stop"), F.array_union(state["labels"], F.array(f["label"])).alias("labels"),
            F.greatest(state["score"], f["weight"]).alias("score")))

    return F.aggregate(findings, start, add)


def scan_licenses(docs: DataFrame, signatures: list[Rule] | None = None) -> DataFrame:
    """Licence phrases and signatures in each ``text`` of ``docs``.

    Returns, for every row: ``doc_id``; ``n_words``; ``n_base``, the number of
    places where one of PHRASES stands word by word; ``first_word`` and
    ``last_word``, where the first and last of them start; ``base_labels`` and
    ``labels`` (those and the rules' own), sorted and joined by commas; and
    ``score``, how surely the text grants a licence: 0 for no finding, 0.5 for
    a name alone, 0.9 for the usual words of a grant, up to 1 for a
    machine-readable identifier.

    A NULL or empty text has no words and no labels.  Words are runs of letters,
    digits and non-ASCII characters; A-Z count as lower case.  Repeated rows are
    scanned alike; extra columns are ignored.
    """
    signatures = rules() if signatures is None else signatures
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = F.translate(F.trim(F.regexp_replace(text, BETWEEN_WORDS, " ")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), F.when(text.rlike(gate(signatures)), plain).alias("plain"))

    words = F.col("plain")
    phrases = F.array(*[F.struct(F.lit(_whole_words(p)).alias("pattern"), F.lit(label).alias("label")) for p, label in PHRASES.items()])
    present = F.filter(phrases, lambda p: F.rlike(words, p["pattern"]))
    starts = F.flatten(F.transform(present, lambda p: F.transform(_spans(words, p["pattern"]), lambda s: s["start"])))
    rows = rows.select("doc_id", "n_words", "plain", F.when(words.isNotNull(), F.struct(
        starts.alias("starts"), F.transform(present, lambda p: p["label"]).alias("labels"),
        _standing(_findings(words, signatures)).alias("own"))).alias("found"))

    def word_at(place):
        before = F.substring(F.col("plain"), F.lit(1), place)
        return (F.length(before) - F.length(F.replace(before, F.lit(" ")))).cast("long")

    base, own = F.col("found.labels"), F.col("found.own")
    none = F.array().cast("array<string>")
    return rows.select(
        "doc_id", "n_words", F.coalesce(F.size("found.starts"), F.lit(0)).cast("long").alias("n_base"),
        word_at(F.array_min("found.starts")).alias("first_word"), word_at(F.array_max("found.starts")).alias("last_word"),
        F.array_join(F.array_sort(F.coalesce(base, none)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.coalesce(F.array_union(base, own["labels"]), none)), ",").alias("labels"),
        F.coalesce(F.greatest(own["score"], F.when(F.size(base) > 0, 0.5)), F.lit(0.0)).alias("score"))
