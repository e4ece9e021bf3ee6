"""Rule-based document filter: one projection compiled from a table of thresholds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textrating.llm.common import let, words

WINDOW = 8

#: Frequent function words by language. Texts of other or unknown languages are not judged by them.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "a", "in", "is", "that", "was", "for"),
    "de": ("der", "die", "das", "und", "den", "zu", "mit", "von", "ist", "nicht"),
    "fr": ("le", "la", "les", "de", "des", "et", "en", "un", "une", "est"),
    "es": ("el", "los", "las", "que", "y", "del", "se", "por", "con", "no"),
}

#: A document is kept while each measure lies within [low, high]; None leaves a side open.
THRESHOLDS = (
    # measure               low    high
    ("n_words",             20,    None),
    ("mean_word_length",    1.5,   15.0),
    ("repeated_word_share", None,  0.30),
    ("echoed_word_share",   None,  0.20),
    ("symbols_per_word",    None,  0.10),
    ("exclaims_per_word",   None,  0.25),
    ("stop_word_share",     0.04,  None),
    ("repeated_line_share", None,  0.50),
    ("trailing_dots_share", None,  0.30),
)


def _repeated_window_words(tokens: Column) -> Column:
    """Words covered by windows of eight words that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.transform(
            F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
            lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            let(F.array_sort(starts), covered))

    def hashed(ids: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(ids) - WINDOW),
                              lambda i: F.xxhash64(*[F.get(ids, i + k) for k in range(WINDOW)]))
        return let(windows, repeated)

    return F.when(F.size(tokens) < WINDOW, F.lit(0).cast("long")).otherwise(
        let(F.transform(tokens, lambda w: F.xxhash64(w)), hashed))


def quality_measures(docs: DataFrame, text: str = "text") -> Column:
    """A struct of counts over the whole text, and whether the column ``lang`` names a language with stop words."""
    body = F.coalesce(F.col(text), F.lit(""))

    def count(characters: str) -> Column:
        return F.length(body) - F.length(F.translate(body, characters, ""))

    def line_counts(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(lines, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))).cast("long").alias("n_dotted"),
        )

    def word_counts(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            _repeated_window_words(tokens).alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w, i: w == F.get(tokens, i - 1))).cast("long").alias("n_echoes"),
            F.size(F.filter(tokens, lambda w: F.lower(w).isin(*sum(STOP_WORDS.values(), ())))).cast("long").alias("n_stop_words"),
        )

    with_words = F.filter(F.split(body, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    listed = F.col("lang").isin(*STOP_WORDS) if "lang" in docs.columns else F.lit(False)
    return F.struct(
        F.length(F.translate(body, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        count("#*$%&|<>").cast("long").alias("n_symbols"),
        count("!").cast("long").alias("n_exclaims"),
        let(words(body), word_counts).alias("of_words"),
        let(with_words, line_counts).alias("of_lines"),
        F.coalesce(listed, F.lit(False)).alias("has_stop_words"),
    )


def _ratios(m: Column) -> dict[str, Column]:
    n_words, n_lines = F.greatest(m["of_words"]["n_words"], F.lit(1)), F.greatest(m["of_lines"]["n_lines"], F.lit(1))
    return {
        "n_words": m["of_words"]["n_words"],
        "mean_word_length": m["word_chars"] / n_words,
        "repeated_word_share": m["of_words"]["n_repeat_words"] / n_words,
        "echoed_word_share": m["of_words"]["n_echoes"] / n_words,
        "symbols_per_word": m["n_symbols"] / n_words,
        "exclaims_per_word": m["n_exclaims"] / n_words,
        "stop_word_share": F.when(m["has_stop_words"], m["of_words"]["n_stop_words"] / n_words).otherwise(F.lit(1.0)),
        "repeated_line_share": m["of_lines"]["n_dup_lines"] / n_lines,
        "trailing_dots_share": m["of_lines"]["n_dotted"] / n_lines,
    }


def compile_rules(measures: Column, thresholds: tuple = THRESHOLDS) -> Column:
    """One boolean expression: every measure lies within its thresholds."""
    ratios = _ratios(measures)
    tests = [test for name, low, high in thresholds for test in (
        [] if low is None else [ratios[name] >= low]) + ([] if high is None else [ratios[name] <= high])]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def apply_quality_rules(docs: DataFrame, thresholds: tuple = THRESHOLDS) -> DataFrame:
    """Documents with ``measures`` and ``kept``.

    A null or empty text has no words and is not kept. Repeated rows are judged each by
    itself. Other columns pass through, except any named ``measures`` or ``kept``, which
    the new ones replace. The plan is one projection over the scan, without a shuffle.
    """
    return docs.withColumn("measures", quality_measures(docs)).withColumn("kept", compile_rules(F.col("measures"), thresholds))


def drop_failing(docs: DataFrame, thresholds: tuple = THRESHOLDS) -> DataFrame:
    """Documents that pass the rules, with all their columns unchanged."""
    return docs.withColumn("_row_measures", quality_measures(docs)).where(compile_rules(F.col("_row_measures"), thresholds)).drop("_row_measures")


def quality_rules_report(docs: DataFrame) -> DataFrame:
    """Per document its counts, the two basic failures and the verdict."""
    judged = apply_quality_rules(docs.select("doc_id", "text", *{"lang"}.intersection(docs.columns)))
    m, w = F.col("measures"), F.col("measures.of_words")
    failed = (w["n_words"] < 20) | (100 * w["n_repeat_words"] > 30 * w["n_words"])
    return judged.select(
        "doc_id", w["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["of_lines"]["n_dup_lines"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))
