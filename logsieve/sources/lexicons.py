"""Word lists used by the classifier and the triage.

Lexicons are a fixed-size table (lexicon, entry). Entries are trimmed of
surrounding white space (carriage returns included), lower-cased, and empty
entries are skipped, because an empty phrase would match every line. The lists
are small and bounded, so they are brought to the driver once and become
literals inside the expressions (a broadcast, in effect); the size is checked.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYWORD = "keyword"
STOP = "stop"
PHRASE = "phrase"
IGNORE = "ignore"


def clean_entry(entry):
    return F.lower(F.regexp_replace(entry, r"(?U)^\s+|\s+$", ""))


@dataclass(frozen=True)
class Lexicons:
    keywords: tuple[str, ...] = ()
    stop_words: tuple[str, ...] = ()
    phrases: tuple[str, ...] = ()
    ignore: tuple[str, ...] = field(default=())

    @classmethod
    def from_table(cls, lexicons: DataFrame) -> "Lexicons":
        rows = (lexicons.select("lexicon", clean_entry(F.col("entry")).alias("entry"))
                .filter(F.length("entry") > 0)
                .distinct()
                .collect())
        by: dict[str, set[str]] = {}
        for r in rows:
            by.setdefault(r.lexicon, set()).add(r.entry)
        return cls(
            keywords=tuple(sorted(by.get(KEYWORD, ()))),
            stop_words=tuple(sorted(by.get(STOP, ()))),
            phrases=tuple(sorted(by.get(PHRASE, ()))),
            ignore=tuple(sorted(by.get(IGNORE, ()))),
        )
