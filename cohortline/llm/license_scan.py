"""Finds licenses in whole texts with ordered signature rules, in Spark's own functions only.

A cheap test passes over texts that hold no word that any rule begins with. In the others each such word is tried
with its own rules. A detection that lies within another of the same or a higher priority is dropped, so that
"GNU General Public License, version 3" doesn't also count as the license without its version. Base phrases are
never dropped.

- NULL and empty texts have no words and no labels.
- Repeated rows are scanned alike, each for itself.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.license_rules import CONFIDENCE, HINT, VERSIONED, Rule, all_rules
from cohortline.sources.tables import read_table

#: Letters, digits and all non-ASCII characters make words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The most words that a rule can match.
SPAN = 16


def _prefilter(rules: list[Rule]) -> str:
    """Matches every text that holds a rule's words; common keywords count only before a word that may follow them.

    A keyword is left out only where all its rules need "license" or "clause", or another rule's keyword, beside it.
    """
    needed = lambda r: re.sub(r"\(\?:[^()]*\)\?", "", r.pattern)  # without the groups that a text may leave out
    return (r"(?i)licen[cs]|all[^a-z0-9]+rights|public[^a-z0-9]+domain|proprietary|cc[^a-z0-9]*(?:by|0|zero)|"
            r"creative[^a-z0-9]+commons|clause|bsd|" + "|".join(sorted(
                {r.keyword for r in rules if "licen" not in needed(r) and "clause" not in needed(r)
                 and r.keyword not in {"all", "public", "cc", "creative", "new", "zero", "simplified", "modified",
                                       "revised", "original"}})))


def _rules_by_keyword(rules: list[Rule]) -> Column:
    """A map from each keyword to its rules."""
    groups: dict[str, list[Rule]] = {}
    for rule in rules:
        groups.setdefault(rule.keyword, []).append(rule)
    as_struct = lambda r: F.struct(
        F.lit(r.label).alias("label"), F.lit(f"^{r.pattern}(?= |$)").alias("pattern"), F.lit(r.priority).alias("priority"),
        F.lit(r.back).alias("back"), F.lit(r.base).alias("base"))
    return F.create_map(*[x for key, found in groups.items() for x in (F.lit(key), F.array(*map(as_struct, found)))])


def _detections(words: Column, rules: list[Rule]) -> Column:
    """What each keyword's rules match, in the order of start and, from one start on, the longest first."""
    keywords = sorted({r.keyword for r in rules})
    known = _rules_by_keyword(rules)
    places = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda p: p["word"].isin(keywords))

    def apply(place: Column) -> Column:
        def match(rule: Column) -> Column:
            start = place["at"] - rule["back"]
            ahead = F.array_join(F.slice(words, F.greatest(start, F.lit(0)) + 1, F.lit(SPAN)), " ")
            text = F.coalesce(F.when(start >= 0, F.regexp_substr(ahead, rule["pattern"])), F.lit(""))
            length = F.size(F.split(text, " "))
            return F.struct(start.alias("start"), (-start - length).alias("minus_end"), (-rule["priority"]).alias("minus_priority"),
                            rule["label"].alias("label"), rule["base"].alias("base"), (text != "").alias("found"))

        return F.filter(F.transform(F.element_at(known, place["word"]), match), lambda d: d["found"])

    return F.array_sort(F.flatten(F.transform(places, apply)))


def _resolve(detections: Column) -> Column:
    """The labels that remain, and the highest priority among them.

    ``ends`` has, for each priority, how far detections of that priority or a higher one have reached so far.
    """
    levels = range(HINT, VERSIONED + 1)
    start = F.struct(F.array(*[F.lit(0) for _ in levels]).alias("ends"), F.array().cast("array<string>").alias("labels"),
                     F.lit(0).alias("best"))

    def merge(state: Column, d: Column) -> Column:
        end, priority = -d["minus_end"], -d["minus_priority"]
        kept = d["base"] | (F.element_at(state["ends"], priority) < end)
        ends = F.array(*[F.when(priority >= p, F.greatest(state["ends"][p - 1], end)).otherwise(state["ends"][p - 1])
                         for p in levels])
        return F.struct(ends.alias("ends"),
                        F.when(kept, F.array_union(state["labels"], F.array(d["label"]))).otherwise(state["labels"]).alias("labels"),
                        F.when(kept, F.greatest(state["best"], priority)).otherwise(state["best"]).alias("best"))

    return F.aggregate(detections, start, merge)


def scan(docs: DataFrame) -> DataFrame:
    """Each row's license labels, where its base phrases stand, and how sure the surest label is."""
    rules = all_rules()
    text = F.coalesce(F.col("text"), F.lit(""))
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    nothing = F.array().cast("array<string>")
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                         F.when(text.rlike(_prefilter(rules)), F.regexp_extract_all(lower, F.lit(f"({WORD})"), F.lit(1)))
                         .otherwise(nothing).alias("words"))
             .select("doc_id", "n_words", _detections(F.col("words"), rules).alias("found"))
             .select("doc_id", "n_words", _resolve(F.col("found")).alias("resolved"),
                     F.transform(F.filter("found", lambda d: d["base"]), lambda d: F.struct(
                         d["start"].cast("long").alias("start"), d["label"].alias("label"))).alias("base")))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    score = F.coalesce(*[F.when(F.col("resolved.best") == p, F.lit(c)) for p, c in CONFIDENCE.items()], F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"), joined(F.col("base.label")).alias("base_labels"),
        joined(F.col("resolved.labels")).alias("labels"), score.alias("score"))


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses named in ``documents``."""
    return scan(read_table(spark, base_dir, "documents"))
