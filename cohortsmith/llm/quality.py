"""Filter low-quality lines and reject documents that lose too much text.

All logic uses row-level Spark expressions, so the operator needs no shuffle or Python UDF.
Words are delimited by ASCII whitespace, and lines by ``\\n``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.llm.documents import text_or_empty, with_struct_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5

_SENTENCE_END = r"[.!?:;…。！？؟।]"
_PUNCTUATION_RUN = r"[!?#*$%&<>=~^_]{2,}"
_MENU_SEPARATOR = r"[|›•·]| [>»/] "

# Phrases typical of site navigation and page boilerplate.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for line-level and document-level quality filters."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_loss_percent: int = 50
    max_navigation_words: int = 6
    max_boilerplate_words: int = 30
    navigation_phrases: Sequence[str] = NAVIGATION_PHRASES
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    If inlined in a higher-order function, ``value`` would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _contains_phrase(line: Column, phrases: Sequence[str]) -> Column:
    quoted = "|".join(rf"\Q{phrase}\E" for phrase in phrases)
    return line.rlike(rf"(?iu)\b(?:{quoted})\b") if phrases else F.lit(False)


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes all of them.

    - ``navigation``: at least two menu separators and at least one per five words, or a short
      line containing a navigation phrase.
    - ``boilerplate``: a boilerplate phrase in a line of at most ``max_boilerplate_words`` words.
    - ``punctuation``: no sentence terminator, or at least two punctuation runs (such as ``!!``
      or ``###``) and at least one per five words.
    """

    def apply_rules(word_count: Column) -> Column:
        def has_high_density(pattern: str) -> Column:
            return 5 * _count_matches(line, pattern) >= F.greatest(
                word_count, F.lit(10)
            )

        is_navigation = (word_count <= rules.max_navigation_words) & _contains_phrase(
            line, rules.navigation_phrases
        )
        is_boilerplate = (word_count <= rules.max_boilerplate_words) & _contains_phrase(
            line, rules.boilerplate_phrases
        )
        return (
            F.when(has_high_density(_MENU_SEPARATOR) | is_navigation, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(
                ~line.rlike(_SENTENCE_END) | has_high_density(_PUNCTUATION_RUN),
                "punctuation",
            )
        )

    return _let(_count_matches(line, WORD), apply_rules)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_entries, index + step)["window"] for step in (-1, 1)
            )
            return entry["window"].eqNullSafe(prev_ngram) | entry["window"].eqNullSafe(
                next_ngram
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                F.lit(WINDOW_WORDS), start - F.get(starts, index - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_words_in_duplicates(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        repeated_count = _let(
            _let(F.sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), repeated_count
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1),
        lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS)),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, _let(ngrams, count_words_in_duplicates)
    ).otherwise(0)


def _compute_quality_metrics(text: Column, rules: QualityRules) -> Column:
    def build_metrics(words: Column, lines: Column, valid_lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_matches(text, SYMBOL),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_removed_lines": F.size(lines) - F.size(valid_lines),
            "line_chars": F.length(F.concat_ws("", lines)),
            "kept_chars": F.length(F.concat_ws("", valid_lines)),
        }
        fields = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(*fields, F.concat_ws("\n", valid_lines).alias("clean_text"))

    def compute_from_lines(lines: Column) -> Column:
        valid_lines = F.filter(
            F.array_distinct(lines),
            lambda line: first_failed_rule(line, rules).isNull(),
        )
        words_and_lines = F.array(
            F.regexp_extract_all(text, F.lit(WORD), 0), valid_lines
        )
        return _let(
            words_and_lines, lambda pair: build_metrics(pair[0], lines, pair[1])
        )

    return _let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), compute_from_lines
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics.

    ``clean_text`` excludes blank lines, duplicates of earlier lines, and lines flagged by
    :func:`first_failed_rule`. ``base_failed`` marks text that, before cleaning, has too few words
    or too many in repeated n-grams. A document is ``kept`` unless ``base_failed`` is true or
    cleaning removed more than ``max_loss_percent`` of its ``line_chars``.

    Null or empty text has zero counts and is rejected. Each row is evaluated independently and in
    full, so nulls in other columns and duplicate rows pass through. A value exactly at a percentage
    threshold passes. Empty input returns an empty result.
    """

    def add_quality_flags(metrics: Column) -> Column:
        word_count = metrics["n_words"]
        char_count = metrics["line_chars"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * word_count
        )
        base_failed = (word_count < rules.min_words) | is_repetitive
        within_loss_limit = (
            100 * (char_count - metrics["kept_chars"])
            <= rules.max_loss_percent * char_count
        )
        return metrics.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & within_loss_limit
        )

    result = _let(_compute_quality_metrics(text_or_empty(), rules), add_quality_flags)
    # A generator is evaluated once per row, even when a downstream filter references its fields.
    return with_struct_fields(docs, F.explode_outer(F.array(result)))
