"""Quality rules: repetition and length checks, then perplexity bands per language.

Every text is scored by a modified Kneser-Ney model of symbol runs that Spark counted over all texts of the corpus. Runs
with marks such as ``|`` or ``#`` aren't counted: the model would learn to expect these, and tables would look like prose.
Prose of one language lies in a narrow band of perplexity. Documents above their language's band (tables, noise) or
below it (formulaic junk) are rejected.

- NULL and empty texts have no words, fail the length rule and are rejected.
- Repeated rows are judged alike, each for itself.
- Every language has a band of its own, wider where it has few documents to tell by.
- Rows with a NULL language count as one language, as do all rows of a table without that column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm import kneser_ney
from cohortline.llm.texts import BLANKS, aside, find_words, mix, per_text, shingles
from cohortline.sources.scratch import Scratch
from cohortline.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: How many interquartile ranges a document's log perplexity may lie from its language's median.
BAND_WIDTH = 4.0
#: What widens the band of a language with ``n`` documents: ``n`` divides both this many times its reach and this log10.
FEW_DOCS = 10.0
FEW_DOCS_REACH = 0.5

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean")

NEWLINE = np.zeros(256, bool)
NEWLINE[ord("\n")] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns ``STATISTICS`` of some texts."""
    words = find_words(data, offsets)
    n_words = np.diff(words.first)
    word_chars = per_text(~BLANKS[data] & ((data & 0xC0) != 0x80), offsets)

    lines = find_words(data, offsets, blanks=NEWLINE)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    text = lines.text_of[filled]
    seen = np.unique(lines.hashes[filled] ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    dup_lines = np.bincount(text, minlength=len(n_words)) - np.bincount(text[seen], minlength=len(n_words))

    windows, runs = shingles(words, 3)
    text = np.repeat(np.arange(len(runs)), runs)
    windows ^= mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    begin = (np.arange(len(windows)) + np.repeat(words.first[:-1] - np.cumsum(runs) + runs, runs))[repeated]
    covered = np.zeros(len(words.hashes) + 3, bool)
    for k in range(3):
        covered[begin + k] = True
    repeat_words = per_text(covered[:len(words.hashes)], words.first)

    failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)
    return [n_words, word_chars, per_text(SYMBOL[data], offsets), dup_lines, repeat_words, failed]


@dataclass
class Rules:
    """The fitted model and a table of each language's ``band``: ``lang`` and the ``low`` and ``high`` log10 that pass."""

    model: kneser_ney.Model
    bands: DataFrame


def _with_perplexity(docs: DataFrame, blocks: DataFrame, model: kneser_ney.Model) -> DataFrame:
    """``docs`` with their ``STATISTICS`` and ``log_perplexity``, the mean over the text's bytes."""

    def compute(data: np.ndarray, offsets: np.ndarray, score: np.ndarray) -> list[np.ndarray]:
        mean = per_text(score.astype(np.float64), offsets) / np.maximum(np.diff(offsets), 1)
        return [*statistics(data, offsets), -mean]

    return kneser_ney.with_scores(docs, blocks, model, f"{STATISTICS}, log_perplexity double", compute)


def _language(docs: DataFrame):
    return F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")


def _bands(scored: DataFrame) -> DataFrame:
    """Each language's band over all documents that pass the base rules."""
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10000).alias("q")
    low, middle, high = (F.col("q")[i] for i in range(3))
    reach = F.greatest(BAND_WIDTH * (high - low) * (1 + FEW_DOCS / F.col("n")) + FEW_DOCS_REACH / F.col("n"), F.lit(0.01))
    judged = scored.where("NOT base_failed").select(_language(scored).alias("lang"), "log_perplexity")
    return judged.groupBy("lang").agg(F.count("*").alias("n"), quartiles).select(
        F.struct("lang", (middle - reach).alias("low"), (middle + reach).alias("high")).alias("band"))


def _verdict(scored: DataFrame, bands: DataFrame) -> DataFrame:
    names = [F.col(f"`{c}`") for c in scored.columns]
    fits = F.coalesce(F.col("log_perplexity").between(F.col("band.low"), F.col("band.high")), F.lit(True))
    return (scored.join(bands, _language(scored).eqNullSafe(F.col("band.lang")), "left")
            .select(*names, (~F.col("base_failed") & fits).alias("kept")))


def _fit(docs: DataFrame, columns: list[str]) -> tuple[Rules, DataFrame]:
    """Rules from all texts, and these ``columns`` of the scored ``docs``, stored."""
    scratch = Scratch(docs.sparkSession)
    blocks = scratch.keep(kneser_ney.runs_of_blocks(docs, SYMBOL))
    model = kneser_ney.learn(scratch.keep(kneser_ney.count_runs(blocks)))
    scored = scratch.keep(_with_perplexity(docs, blocks, model).select(*columns))
    return Rules(model, scratch.keep(_bands(scored))), scored  # once stored, its size tells how to join it


def fit(docs: DataFrame) -> Rules:
    """Count the model over all texts, then find each language's band over all that pass the base rules."""
    return _fit(docs.select("text", _language(docs).alias("lang")), ["lang", "base_failed", "log_perplexity"])[0]


def judge(docs: DataFrame, rules: Rules) -> DataFrame:
    """``docs`` with their ``STATISTICS``, ``log_perplexity`` and ``kept``."""
    blocks = Scratch(docs.sparkSession).keep(kneser_ney.runs_of_blocks(docs, SYMBOL))
    return _verdict(_with_perplexity(docs, blocks, rules.model), rules.bands)


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on each of ``documents``, with the counts that it rests on."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    rules, scored = _fit(docs, [*columns, "lang", "log_perplexity"])
    return _verdict(scored, rules.bands).select(*columns, "kept", "log_perplexity")


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    rows, columns = aside(docs)
    lang = F.col("row.lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    rules, scored = _fit(rows.withColumn("lang", lang), ["row", "text", "lang", "base_failed", "log_perplexity"])
    return _verdict(scored, rules.bands).where("kept").select(*columns)
