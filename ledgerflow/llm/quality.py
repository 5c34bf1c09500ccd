"""Keep texts that read like prose: a table of thresholds, compiled into one projection.

Every measure is a native expression over a text's words and lines, and every
rule bounds a measure, or the ratio of two. No text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in that is was for with on as are this from "
    "der die und den von mit dem das ist für auf im ein eine nicht "
    "le la les des et que un une dans pour est pas sur au "
    "el los las del en por con para una se no es"
).split()

SYMBOLS = "#*$%&|<>"
MARKS = "!?"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A text passes when ``measure``, divided by ``per`` if given, lies within the bounds."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self, measures: Column) -> Column:
        # Multiplied out, so that no division by zero arises and 0 per 0 passes.
        value, unit = measures[self.measure], measures[self.per] if self.per else F.lit(1)
        low = F.lit(False) if self.least is None else value < unit * self.least
        return low if self.most is None else low | (value > unit * self.most)


# What no text may break, whatever other rules are chosen.
BASE_RULES = (
    Rule("too_few_words", "n_words", least=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", most=0.3),
)
PROSE_RULES = (
    Rule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("exclamations", "n_marks", per="n_words", most=0.3),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.4),
)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count_of(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]"))


def _windows(words: Column, size: int) -> Column:
    """A hash for each run of ``size`` words, from the hashes of the words."""
    whole = F.sequence(F.lit(0), F.size(words) - size)
    hashes = F.transform(whole, lambda k: F.xxhash64(*[F.get(words, k + step) for step in range(size)]))
    return F.when(F.size(words) >= size, hashes).otherwise(F.array().cast("array<bigint>"))


def _repeat_words(windows: Column, size: int) -> Column:
    """How many words lie in windows that occur twice or more, given each window's hash."""
    placed = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))

    def with_twins(in_order: Column) -> Column:
        def has_twin(window: Column, k: Column) -> Column:
            before, after = (F.get(in_order, k + step)["hash"] == window["hash"] for step in (-1, 1))
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        return F.sort_array(F.transform(F.filter(in_order, has_twin), lambda w: w["at"]))

    def cover(seen: Column, at: Column) -> Column:
        words = seen["words"] + at + size - F.greatest(seen["end"], at)
        return F.struct(words.alias("words"), (at + size).alias("end"))

    places = _bound(placed, with_twins)
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    covered = F.aggregate(places, start, cover, lambda seen: seen["words"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def _of_words(words: Column) -> Column:
    stop_words = F.filter(words, lambda word: F.rtrim(F.lower(word), F.lit(".,;:!?")).isin(STOP_WORDS))
    windows = _bound(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: _windows(hashes, REPEAT_WINDOW))
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("chars"),
        F.size(stop_words).alias("stop_words"),
        _bound(windows, lambda found: _repeat_words(found, REPEAT_WINDOW)).alias("repeated"),
    )


def measure_quality(docs: DataFrame, text_col: str = "text", measures_col: str = "measures") -> DataFrame:
    """Add a struct of measures of each text's words, characters and lines.

    n_words, word_chars (code points in words), n_symbols (of ``SYMBOLS``),
    n_marks (of ``MARKS``), n_stop_words (words of ``STOP_WORDS``, with A-Z as
    a-z and without marks at their end), n_lines (lines with a word),
    n_dup_lines (those equal to an earlier line) and n_repeat_words (words in
    runs of 8 words that the text holds twice or more, told apart by 64-bit
    hashes).

    A null, empty or blank text has no words and 0 in every count of them.
    """
    columns = [f"c{k}" for k in range(len(docs.columns))]
    text = F.coalesce(F.col(columns[docs.columns.index(text_col)]), F.lit(""))
    words = F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.toDF(*columns).select(*columns, _bound(words, _of_words).alias("words"), lines.alias("lines"))
    measures = {
        "n_words": F.col("words.n_words"),
        "word_chars": F.col("words.chars"),
        "n_symbols": _count_of(text, SYMBOLS),
        "n_marks": _count_of(text, MARKS),
        "n_stop_words": F.col("words.stop_words"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("words.repeated"),
    }
    return rows.select(
        *[F.col(k).alias(c) for k, c in zip(columns, docs.columns)],
        F.struct(*[v.cast("long").alias(k) for k, v in measures.items()]).alias(measures_col),
    )


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + PROSE_RULES, text_col: str = "text",
    measures_col: str = "measures", broken_col: str = "broken_rules",
) -> DataFrame:
    """Add the measures of each text and the names of the rules that it breaks, none for a good text.

    Every row is judged by its own text alone, so repeated rows get equal
    verdicts. A null or empty text breaks the rule on few words. Other columns
    stay as they are; ``measures_col`` and ``broken_col`` must be new names.
    """
    measured = measure_quality(docs, text_col, measures_col)
    broken = F.array_compact(F.array(*[F.when(rule.broken(F.col(f"`{measures_col}`")), F.lit(rule.name)) for rule in rules]))
    return measured.withColumn(broken_col, broken)
