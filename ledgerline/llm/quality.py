"""Heuristic text quality rules, compiled from a table of thresholds into a single projection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerline.functions.evaluation import bind
from ledgerline.llm.columns import text_or_empty, with_struct_fields

REPEAT_WINDOW = 5
WORDS_TO_EXPECT_STOP_WORD = 40
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most common function words in each language. Natural prose almost always contains some.
STOP_WORDS = {
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "a al con de del el en es la las los no para por que se un una y",
    "fr": "à au dans de des du en est et la le les par pas pour que qui sur un une",
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a measure or, if `per` is set, on its percentage of another measure."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, measures: Column) -> Column:
        """Return whether the measure is out of bounds. A null measure always passes.

        Avoids division so that integer bounds are compared exactly.
        """
        value = measures[self.measure]
        denominator = lit(1)
        if self.per:
            value = 100 * value
            denominator = measures[self.per]
        out_of_bounds = (value < denominator * lit(self.at_least)) | (
            value > denominator * lit(self.at_most)
        )
        return coalesce(out_of_bounds, lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=20),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=200, at_most=1500),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=25),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=40),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=2),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=50),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=90),
    QualityRule("cut_lines", "n_ellipsis_lines", per="n_lines", at_most=50),
)


def _map_word_windows(words: Column, func) -> Column:
    """Apply `func(window_text, start)` to every sliding window of words."""
    starts = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))

    def map_window(_: Column, start: Column) -> Column:
        return func(concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)), start)

    return transform(starts, map_window)


def _find_repeated_starts(ordered: Column) -> Column:
    """Return the sorted start positions of duplicate windows. `ordered` must be sorted by text."""

    def is_duplicate(window: Column, idx: Column) -> Column:
        prev_text, next_text = (
            get(ordered, idx + offset)["text"] for offset in (-1, 1)
        )
        return (window["text"] == prev_text) | (window["text"] == next_text)

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, idx: least(start - get(starts, idx - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows. Skips the sort if all hashes are distinct."""
    hashes = _map_word_windows(words, lambda text, _: xxhash64(text))
    may_repeat = size(array_distinct(hashes)) < size(words) - (REPEAT_WINDOW - 1)
    windows = _map_word_windows(
        words, lambda text, start: struct(text.alias("text"), start.alias("start"))
    )
    n_covered = bind(
        bind(sort_array(windows), _find_repeated_starts), _count_covered_words
    )
    return when(may_repeat, n_covered).otherwise(0)


def _count_stop_words(words: Column, language: Column) -> Column:
    """Count stop words from all supported languages, since a text can mix languages.

    Returns null if the language is unsupported or the text is too short to expect a stop word.
    """
    stop_words = " ".join(STOP_WORDS.values())
    case_variants = sorted(
        {*stop_words.split(), *stop_words.title().split(), *stop_words.upper().split()}
    )
    count = size(F.filter(words, lambda word: word.isin(case_variants)))
    return when(
        language.isin(*STOP_WORDS) & (size(words) >= WORDS_TO_EXPECT_STOP_WORD), count
    )


def _compute_measures(words: Column, lines: Column, language: Column) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text_or_empty(), lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text_or_empty(), lit(r"\p{Lu}")),
        "n_stop_words": _count_stop_words(words, language),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"[.…](?<=\.\.\.|…)\s*\z"),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add `measures`, the failed rule names in `broken_rules`, and `kept` (true if all rules pass).

    Words are split on ASCII whitespace, and blank lines are ignored. Stop words are checked only
    for texts of at least `WORDS_TO_EXPECT_STOP_WORD` words whose `lang` is in `STOP_WORDS`. Null or
    empty text fails as too short, there is no maximum length, and bounds are inclusive. Each row is
    evaluated independently with built-in functions, so there is no shuffle and ids are not used.
    """
    language = col("lang").cast("string") if "lang" in docs.columns else lit("")
    tokenized = struct(
        regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
        ).alias("lines"),
    )

    def evaluate_rules(measures: Column) -> Column:
        names = array(*(when(rule.is_broken(measures), rule.name) for rule in rules))
        failed_rules = array_compact(names.cast("array<string>"))
        passed = (size(failed_rules) == 0).alias("kept")
        return struct(
            measures.alias("measures"), failed_rules.alias("broken_rules"), passed
        )

    measures_col = bind(
        tokenized,
        lambda text: _compute_measures(text["words"], text["lines"], language),
    )
    return with_struct_fields(docs, bind(measures_col, evaluate_rules))
