"""Column expressions for the log-text rules.

Every rule here is a composition of built-in Spark functions, so it runs inside
whole-stage code generation and never leaves the JVM. Patterns use Java regex;
``(?U)`` makes ``\\w``, ``\\s`` and ``\\d`` Unicode-aware, and ``[^\\n]`` stands
for "any character but a line feed" (Java's ``.`` also stops at ``\\r``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, in calendar order; a printed log time starts with the
# three-letter or the full name.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Level words the shipper recognises after a printed time, in the order
# alert ... emergency; each may be lower-case, capitalised or upper-case.
LEVEL_WORDS = [
    "alert", "trace", "debug", "notice", "info", "warn", "warning", "err",
    "error", "crit", "critical", "fatal", "severe", "emerg", "emergency",
]

# Levels the shipper drops (case-sensitive substring test on the level).
DROPPED_LEVEL_PATTERN = "INFO|WARNING"

# Default root folder of the build-log tree.
DEFAULT_LOG_ROOT = "/data/ci/logs"


def _month_alternation() -> str:
    parts = []
    for name in MONTH_NAMES:
        head = f"[{name[0].upper()}{name[0].lower()}]{name[1:3]}"
        rest = name[3:]
        parts.append(f"{head}(?:{rest})?" if rest else head)
    return "|".join(parts)


def _level_alternation() -> str:
    spellings = {s for w in LEVEL_WORDS for s in (w, w.capitalize(), w.upper())}
    # Longest first, so the longest level word that fits is the one taken.
    return "|".join(sorted(spellings, key=lambda s: (-len(s), s)))


# <Month>-<day> <hh:mm:ss[.fff]> <LEVEL><space>, anywhere in the line.
LOG_LEVEL_REGEX = (
    f"(?:{_month_alternation()})-(?:3[01]|[12][0-9]|0?[1-9]) "
    f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:[.,][0-9]+)? (?:{_level_alternation()}) "
)


def log_level_match(message: Column) -> Column:
    """The shipper's time-and-level match, or NULL when the line has none."""
    return F.regexp_substr(message, F.lit(LOG_LEVEL_REGEX))


def log_time_of(match: Column) -> Column:
    return F.regexp_extract(match, r"^(\S+ \S+) ", 1)


def level_of(match: Column) -> Column:
    return F.regexp_extract(match, r"(\S+) $", 1)


def is_dropped_level(level: Column) -> Column:
    """True when the shipper drops a line of this level; NULL levels stay."""
    return F.coalesce(level.rlike(DROPPED_LEVEL_PATTERN), F.lit(False))


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " and ord(ch) < 128 else ch
                   for ch in text)


def path_ids_regex(root: str = DEFAULT_LOG_ROOT) -> str:
    """<root>/<job>/<task>/<hash>/<stem>.log with positive integers, anywhere in the path."""
    num = "([1-9][0-9]*)"
    return f"{_escape_regex(root.rstrip('/'))}/{num}/{num}/{num}/([^\\n]*)\\.log"


def path_ids(log_file: Column, root: str = DEFAULT_LOG_ROOT) -> dict[str, Column]:
    """job_id, task_id, task_hash and log_type parsed from a log path.

    A path that does not match gives four NULLs; an id beyond 64 bits is NULL.
    """
    rx = path_ids_regex(root)
    hit = log_file.rlike(rx)

    def grp(i: int) -> Column:
        return F.when(hit, F.regexp_extract(log_file, rx, i))

    return {
        "job_id": grp(1).try_cast("bigint"),
        "task_id": grp(2).try_cast("bigint"),
        "task_hash": grp(3).try_cast("bigint"),
        "log_type": grp(4),
    }


def is_shipped_build_log(log_file: Column, root: str = DEFAULT_LOG_ROOT) -> Column:
    """Paths the shipper watches: <root>/<a>/<b>/<c>/ide_build.log."""
    rx = f"^(?:file:)?{_escape_regex(root.rstrip('/'))}/[^/]+/[^/]+/[^/]+/ide_build\\.log$"
    return log_file.rlike(rx)


# normalize_messages: the four brief-text steps, applied in order.
_DATE_THROUGH_LAST_TIME = r"(?iU)\d{4}-\d{2}-\d{2}[^\n]*\d{2}:\d{2}:\d{2}"
_C_DRIVE_DIRECTORIES = r"(?iU)c:[\\/](?:[-\w\s.()]+[\\/]){2,}"
_LEADING_SPACE = r"(?U)^\s+"
_SPACE_RUN = r"(?U)\s+"


def brief(message: Column) -> Column:
    """Strip timestamps, C: directory prefixes and extra white space."""
    s = F.regexp_replace(message, _DATE_THROUGH_LAST_TIME, "")
    s = F.regexp_replace(s, _C_DRIVE_DIRECTORIES, "")
    s = F.regexp_replace(s, _LEADING_SPACE, "")
    return F.regexp_replace(s, _SPACE_RUN, " ")


# shorten_messages: a leading "stem.ext[:line...] " token, then a drive path.
_FILE_LOCATION_PREFIX = r"(?U)^\w{2,}\.\w[\w:()]* "
_DRIVE_PATH_PREFIX = r"(?s)^[A-Za-z]:.*\\"
SHORT_LIMIT = 30


def short_description(message: Column) -> Column:
    """Grouping signature: the message without its leading file location."""
    s = F.regexp_replace(message, "\n", "")
    stripped = F.regexp_replace(F.regexp_replace(s, _FILE_LOCATION_PREFIX, ""),
                                _DRIVE_PATH_PREFIX, "")
    return F.when(F.length(s) > SHORT_LIMIT, stripped).otherwise(s)


# tokenize_lines: a word-tokenizer approximation. Word endings are deleted; then white space,
# punctuation, and a full stop or apostrophe before either of them or the end separate tokens.
_WORD_ENDINGS = r"(?:n't|'(?:[smd]|ll|re|ve))(?![a-z])"
_BREAK = r"""[\s()\[\]{}<>;@#$%&?!*"`]|(?=[-.:,])(?:--|\.{2,}|[:,](?![0-9]))"""
_SEPARATORS = rf"(?U)(?:{_BREAK}|[.'](?={_BREAK}|$))+"
_LETTERS_ONLY = r"^[a-z]+$"


def tokens(message: Column, stop_words: Iterable[str]) -> Column:
    """Lower-case, letters-only tokens without stop words; order and repeats kept."""
    s = F.lower(message)
    s = F.replace(s, F.lit("cannot"), F.lit("can not"))
    parts = F.split(F.regexp_replace(s, _WORD_ENDINGS, ""), _SEPARATORS)
    stops = sorted(set(stop_words))
    if stops:   # isin looks a token up by its hash; array_contains would compare it with every stop word
        return F.filter(parts, lambda t: t.rlike(_LETTERS_ONLY) & ~t.isin(stops))
    return F.filter(parts, lambda t: t.rlike(_LETTERS_ONLY))


ERRORS_MARKER = "error(s)"
LENGTH_FEATURE = "words_length"
LENGTH_FEATURE_MIN_TOKENS = 3


def feature_text(message: Column) -> Column:
    """The text features are read from: the lower-cased brief."""
    return brief(F.lower(message))


def features_from(t: Column, k: Column) -> Column:
    """Features from the feature text ``t`` and its tokens ``k`` (see ``features``)."""
    extra = F.concat(
        F.when(t.contains(ERRORS_MARKER), F.array(F.lit(ERRORS_MARKER)))
         .otherwise(F.array().cast("array<string>")),
        F.when(F.size(k) >= LENGTH_FEATURE_MIN_TOKENS, F.array(F.lit(LENGTH_FEATURE)))
         .otherwise(F.array().cast("array<string>")),
    )
    return F.sort_array(F.array_distinct(F.concat(k, extra)))


def features(message: Column, stop_words: Iterable[str]) -> tuple[Column, Column]:
    """(features, n_tokens): distinct tokens plus the error(s) and length markers, sorted."""
    t = feature_text(message)
    k = tokens(t, stop_words)
    return features_from(t, k), F.size(k)


def with_features(df, text_col: str, stop_words: Iterable[str], out: str = "features",
                  n_out: str | None = None):
    """Adds the features of ``text_col`` in stages, so the brief text and the
    tokens are computed once per row rather than once per use."""
    staged = (df.withColumn("_feature_text", feature_text(F.col(text_col)))
              .withColumn("_feature_tokens", tokens(F.col("_feature_text"), stop_words)))
    staged = staged.withColumn(out, features_from(F.col("_feature_text"), F.col("_feature_tokens")))
    if n_out:
        staged = staged.withColumn(n_out, F.size("_feature_tokens"))
    return staged.drop("_feature_text", "_feature_tokens")


def literal_alternation(entries: Iterable[str]) -> str | None:
    """A regex matching any of the literal entries, or None for an empty list."""
    items = sorted({e for e in entries if e})
    if not items:
        return None
    return "|".join(_escape_regex(e) for e in items)


def contains_any(text: Column, entries: Iterable[str]) -> Column:
    """True when the lower-cased text holds any entry as a literal substring."""
    rx = literal_alternation(entries)
    if rx is None:
        return F.lit(False)
    return F.coalesce(F.lower(text).rlike(rx), F.lit(False))


NON_BLANK = r"(?U)\S"


def is_blank(message: Column) -> Column:
    return ~F.coalesce(message.rlike(NON_BLANK), F.lit(False))


def fold(text: Column) -> Column:
    """Grouping key of report text: case and trailing spaces ignored."""
    return F.lower(F.rtrim(text))
