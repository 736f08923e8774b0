"""Text quality rules: threshold checks compiled into a single projection of built-in Spark functions."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from claimrisk.functions.sql import literal, literal_list
from claimrisk.llm.frames import with_struct_fields, let, cast_to_string
from claimrisk.llm.words import NON_SPACE


class Rule(NamedTuple):
    """Optional inclusive lower and upper bounds on a ``measure`` from ``MEASURES``."""

    measure: str
    least: float | None = None
    most: float | None = None


# Maps each measure to its (numerator, denominator) counts. Plain counts have no denominator.
MEASURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letterless_ratio": ("n_letterless_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "repeat_ratio": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

BASE_RULES = (Rule("words", least=20), Rule("repeat_ratio", most=0.3))
PROSE_RULES = (
    Rule("word_length", 3, 12),
    Rule("symbol_ratio", most=0.1),
    Rule("letterless_ratio", most=0.4),
    Rule("stop_word_ratio", least=0.02),
    Rule("stutter_ratio", most=0.3),
    Rule("words_per_line", least=2),
    Rule("duplicate_line_ratio", most=0.4),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.5),
)

# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from have in is it not of on or that the this to was with
    auf das dem den der des die ein eine es für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el las lo los no para por se su una y
""".split()

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8
_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Evaluate each text against ``BASE_RULES`` and ``rules`` without a shuffle or Python UDF.

    Words are delimited by ASCII whitespace, and blank lines are ignored. Adds:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters matching ``SYMBOLS``);
    - ``n_dup_lines``, the number of lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by a ``WINDOW_WORDS``-word window that repeats within the text;
    - ``base_failed``, ``failed_rules`` (the measures that are out of bounds) and ``kept`` (true if no rule failed).

    Null and empty texts have counts and ratios of 0, so they fail. There is no text length limit. Rows are evaluated
    independently: duplicate rows get identical results, and empty input produces empty output. The added columns
    overwrite existing columns of the same name.
    """
    unknown = sorted({rule.measure for rule in rules} - set(MEASURES))
    if unknown:
        raise ValueError(f"Unknown measures {unknown}; there are {list(MEASURES)}.")
    all_rules = (*BASE_RULES, *rules)
    required_counts = {
        *_REPORTED_COUNTS,
        *(count for rule in all_rules for count in MEASURES[rule.measure]),
    }
    counts = {
        name: f"bigint({sql})"
        for name, sql in _counts(stop_words).items()
        if name in required_counts
    }
    failures = ", ".join(
        f"if({_rule_violation_sql(rule)}, {literal(rule.measure)}, NULL)"
        for rule in all_rules
    )
    result = _named_struct_sql(
        **{name: f"_counts.{name}" for name in _REPORTED_COUNTS},
        base_failed=" OR ".join(map(_rule_violation_sql, BASE_RULES)),
        kept=f"NOT ({' OR '.join(map(_rule_violation_sql, all_rules))})",
        failed_rules=f"array_distinct(array_compact(array({failures})))",
    )
    bindings = {
        "_text": f"coalesce({cast_to_string(text_column)}, '')",
        "_words": f"regexp_extract_all(_text, {literal(NON_SPACE + '+')}, 0)",
        "_lines": rf"filter(split(_text, '\n'), _line -> _line RLIKE {literal(NON_SPACE)})",
        "_counts": _named_struct_sql(**counts),
    }
    for name, value in reversed(bindings.items()):
        result = let(name, value, result)
    return with_struct_fields(docs, result)


def _named_struct_sql(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {sql}" for name, sql in fields.items())
        + ")"
    )


def _rule_violation_sql(rule: Rule) -> str:
    numerator, denominator = MEASURES[rule.measure]
    value = (
        f"_counts.{numerator} / greatest(_counts.{denominator}, 1)"
        if denominator
        else f"_counts.{numerator}"
    )
    bounds = {"<": rule.least, ">": rule.most}
    violations = [
        f"{value} {op} {literal(bound)}"
        for op, bound in bounds.items()
        if bound is not None
    ]
    return f"({' OR '.join(violations) or 'false'})"


def _counts(stop_words: Iterable[str]) -> dict[str, str]:
    # Enumerating case and punctuation variants of the stop words is cheaper than normalising every input word.
    case_variants = {
        variant for word in stop_words for variant in (word, word.title(), word.upper())
    }
    variants = {
        variant + suffix for variant in case_variants for suffix in ("", ",", ".")
    }
    return {
        "n_words": "size(_words)",
        "word_chars": "length(concat_ws('', _words))",
        "n_symbols": f"regexp_count(_text, {literal(SYMBOLS)})",
        "n_letterless_words": r"regexp_count(concat(' ', _text), r'\s[^\s\p{L}]++(?!\S)')",
        "n_stop_words": f"size(filter(_words, _word -> _word IN ({literal_list(['', *sorted(variants)])})))",
        "n_stutters": "size(filter(_words, (_word, _i) -> _word = get(_words, _i - 1)))",
        "n_repeat_words": f"if(size(_words) > {WINDOW_WORDS}, {_repeat_words_sql()}, 0)",
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_bullet_lines": r"size(filter(_lines, _line -> _line RLIKE r'\A\s*+[-*•‣◦]\s'))",
        "n_ellipsis_lines": "size(filter(_lines, _line -> rtrim(_line) LIKE '%...' OR rtrim(_line) LIKE '%…'))",
    }


def _repeat_words_sql() -> str:
    """Build SQL that counts words in repeated windows, sorting by 64-bit hash to make duplicate windows adjacent."""
    by_hash = "sort_array(transform(_windows, (_hash, _i) -> named_struct('hash', _hash, 'start', _i)))"
    repeated = "filter(_sorted, (_one, _i) -> _one.hash IN (get(_sorted, _i - 1).hash, get(_sorted, _i + 1).hash))"
    starts = let("_sorted", by_hash, f"sort_array({repeated}.start)")
    new_words = f"transform(_starts, (_start, _i) -> least({WINDOW_WORDS}, _start - get(_starts, _i - 1)))"
    covered = let(
        "_starts", starts, f"aggregate({new_words}, 0, (_sum, _more) -> _sum + _more)"
    )
    return let(
        "_windows",
        _window_hashes_sql(),
        f"if(size(array_distinct(_windows)) = size(_windows), 0, {covered})",
    )


def _window_hashes_sql() -> str:
    """Build SQL that hashes each sliding window. Each step combines pairs of hashes, at most doubling the width."""
    hashes, width = "_words", 1
    while width < WINDOW_WORDS:
        step = min(width, WINDOW_WORDS - width)
        left, right = (
            f"slice(_halves, {start}, size(_halves) - {step})"
            for start in (1, step + 1)
        )
        hashes = let(
            "_halves",
            hashes,
            f"zip_with({left}, {right}, (_a, _b) -> xxhash64(_a, _b))",
        )
        width = width + step
    return hashes
