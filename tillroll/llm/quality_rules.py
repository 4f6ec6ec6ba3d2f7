"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

Nothing is shuffled and no Python runs on the executors. Only the metrics that the rules or the caller use are
computed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillroll.functions.columns import alias_columns
from tillroll.llm.corpus import (
    WORD_PATTERN,
    optimizer_barrier,
    bind_once,
    whole_rows,
    split_words,
)

REPEAT_WINDOW = 8

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that for it with as was on be by at this are from or an have not
    der die das und den von zu mit ist des sich auf für nicht ein eine im dem als auch
    de la le les et un une en du est que qui dans pour pas sur au par
    el y los las por con se del no para su al lo una
    """.split())

# Each ratio's numerator and denominator. A zero denominator gives null, which violates no rule.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class QualityRule(NamedTuple):
    """Inclusive ``low`` and ``high`` bounds on a count or ratio, applied to texts of at least ``from_words`` words."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


RULES = (
    QualityRule("n_words", low=20),
    QualityRule("mean_word_length", low=2.5, high=12),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("non_letter_ratio", high=0.5),
    QualityRule("capital_ratio", high=0.5),
    QualityRule("stop_word_ratio", low=0.02, from_words=50),
    QualityRule("stutter_ratio", high=0.3),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3),
    QualityRule("repeat_word_ratio", high=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, counts and ratios, ``failed`` metrics, and ``kept`` flag (true if none failed).

    Words are delimited by ASCII whitespace, and blank lines are not counted. A null text is treated as empty, so
    all its counts are 0. Each row is evaluated independently on its full text, so null and duplicate ids pass
    through; other columns are ignored.
    """
    metrics = (
        _with_quality_metrics(docs, stop_words).select("row.doc_id", "*").drop("row")
    )
    failed = array_compact(
        array(*(when(_violates_rule(rule), rule.measure) for rule in rules))
    ).cast("array<string>")
    return metrics.withColumn("failed", failed).withColumn("kept", size("failed") == 0)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. Checks short-circuit at a row's first violation."""
    passes = lit(True)
    for rule in rules:
        passes &= ~_violates_rule(rule)
    return _with_quality_metrics(docs, stop_words).filter(passes).select("row.*")


def _violates_rule(rule: QualityRule) -> Column:
    out_of_range = bind_once(
        col(rule.measure),
        lambda value: (value < lit(rule.low)) | (value > lit(rule.high)),
    )
    return (col("n_words") >= rule.from_words) & out_of_range.eqNullSafe(True)


def _with_quality_metrics(docs: DataFrame, stop_words: Collection[str]) -> DataFrame:
    text = coalesce(col("row.text").cast("string"), lit(""))
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Most characters are lowercase letters or spaces. Strip them so the other character counts scan less text.
    parts = optimizer_barrier(
        words=split_words(text),
        lines=non_blank_lines,
        others=regexp_replace(text, "[a-z ]++", ""),
    )
    tokenized = whole_rows(docs).select("row", parts)
    words = col("words")
    lines = col("lines")
    other_chars = col("others")
    stop_word_variants = sorted(
        {
            case_fn(word)
            for word in stop_words
            for case_fn in (str.lower, str.capitalize)
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(replace(text, lit(" ")))
        - regexp_count(other_chars, lit(r"\s")),
        "n_symbols": regexp_count(other_chars, lit("[#*$%&|<>]")),
        "n_non_letters": regexp_count(other_chars, lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": regexp_count(other_chars, lit(r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_stutters": size(
            F.filter(words, lambda word, index: word == get(words, index - 1))
        ),
        "n_repeat_words": _count_repeated_window_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    with_counts = tokenized.select(
        "row",
        *alias_columns(
            **{name: count.cast("bigint") for name, count in counts.items()}
        ),
    )
    return with_counts.withColumns(
        {name: try_divide(*operands) for name, operands in RATIOS.items()}
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return bind_once(
        rtrim(line, lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once in the text.

    Hashes rule out most texts, and most windows in the rest. The remaining candidates are compared word for word.
    """

    def window_text(start: Column) -> Column:
        return array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")

    def count_repeated_words(hashes: Column) -> Column:
        candidates = _starts_with_duplicate_keys(
            sequence(lit(0), size(hashes) - 1), lambda start: hashes[start]
        )
        covered = bind_once(
            _starts_with_duplicate_keys(candidates, window_text), _count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), covered).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW,
        bind_once(_window_hashes(words, REPEAT_WINDOW), count_repeated_words),
    ).otherwise(0)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash every window of ``width`` words by combining the hashes of its halves. ``width`` must be a power of two."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    half = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        left, right = (
            F.slice(half_hashes, start, size(half_hashes) - half)
            for start in (1, half + 1)
        )
        return zip_with(left, right, lambda x, y: x.bitwiseXOR(shiftleft(y, half)))

    return bind_once(_window_hashes(words, half), combine_halves)


def _starts_with_duplicate_keys(
    starts: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the sorted start positions whose key is not unique."""

    def find_duplicates(windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            return window["key"].isin(
                get(windows, index - 1)["key"], get(windows, index + 1)["key"]
            )

        return sort_array(F.filter(windows, has_duplicate)["start"])

    return bind_once(
        sort_array(
            transform(
                starts,
                lambda start: struct(*alias_columns(key=key_fn(start), start=start)),
            )
        ),
        find_duplicates,
    )


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda acc, increment: acc + increment)
