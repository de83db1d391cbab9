"""Rule-based quality filter: a table of thresholds compiled into one projection.

``measure`` adds the counts that the rules need, with built-in functions only;
``RULES`` lists each rule as a ratio of two counts with its bounds, and
``verdict`` compiles the table into one boolean expression. No row is shuffled.

Null and empty texts have no words and fail the first rule.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuekit.llm.columns import packed, unpacked

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "on", "with",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "des", "ein", "eine",
    "le", "la", "les", "et", "un", "une", "du", "en", "que", "est", "pour", "dans",
    "el", "los", "las", "de", "y", "por", "con", "para", "una", "del", "se", "no",
)


class Rule(NamedTuple):
    """``part`` / ``whole`` must lie between ``least`` and ``most``."""

    name: str
    part: str
    whole: str
    least: float = 0.0
    most: float = float("inf")


BASE_RULES = (
    Rule("enough words", "n_words", "1", least=50),
    Rule("few repeated phrases", "n_repeat_words", "n_words", most=0.5),
)
RULES = BASE_RULES + (
    Rule("word length", "word_chars", "n_words", least=2, most=15),
    Rule("few symbols", "n_symbols", "n_words", most=0.25),
    Rule("some stop words", "n_stop_words", "n_words", least=0.02),
    Rule("few repeated lines", "n_dup_lines", "n_lines", most=0.4),
)


def passes(rules: tuple[Rule, ...]) -> Column:
    """One expression that is true where every rule holds. Bounds are compared
    by multiplication, so that a text without words is no division by zero."""
    held = F.lit(True)
    for rule in rules:
        part, whole = F.expr(rule.part), F.expr(rule.whole)
        if rule.least > 0:
            held &= part >= whole * rule.least
        if rule.most < float("inf"):
            held &= part <= whole * rule.most
    return held


def repeated_words() -> tuple[Column, Column, Column]:
    """The steps that count words in three-word windows found twice or more,
    each word once: ``windows`` (the windows' hashes) sorted as ``ordered``, the
    repeated ones' places as ``starts``, and the words these cover."""
    order = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = F.expr("""
        filter(transform(ordered, (x, j) ->
            if(x.h <=> get(ordered, j - 1).h or x.h <=> get(ordered, j + 1).h, x.i, null)), i -> i is not null)""")
    covered = F.expr("aggregate(starts, struct(0L as n, -3 as last), (a, i) -> "
                     "struct(a.n + least(3, i - a.last) as n, i as last), a -> a.n)")
    return order, F.sort_array(same), covered


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` plus the counts of the rules, which
    replace columns of those names."""
    value = F.col("value")
    ordered, starts, covered = repeated_words()
    lines = F.filter(F.split(value, "\n", -1), lambda line: line.rlike(WORD))
    counted = (
        packed(docs, F.coalesce(F.col(text), F.lit("")))
        .withColumn("words", F.regexp_extract_all(value, F.lit(WORD), F.lit(0)))
        .withColumn("lines", lines)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.char_length(F.regexp_replace(value, f"[^{SYMBOLS}]+", "")).cast("long"))
        .withColumn("n_stop_words", F.regexp_count(value, F.lit(rf"(?i)\b(?:{'|'.join(STOP_WORDS)})\b")).cast("long"))
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("windows", F.expr(
            "transform(slice(words, 1, greatest(0, size(words) - 2)), "
            "(w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))"))
        # most texts repeat no window and skip the sort
        .withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered))
        .withColumn("starts", starts)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    )
    return unpacked(counted, "n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """``measure`` plus ``base_failed`` (a rule of ``BASE_RULES`` is broken) and
    ``kept`` (every rule holds)."""
    return measure(docs, text).withColumn("base_failed", ~passes(BASE_RULES)).withColumn("kept", passes(RULES))
