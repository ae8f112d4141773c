"""SQL functions: Classify(STRING) -> FLOAT and SimplifyString(STRING) -> STRING.

SimplifyString is a SQL function over built-in expressions, so it stays inside
code generation. Classify needs the model: it is an Arrow-batched pandas UDF
that holds the feature weights in a broadcast variable and applies the same
feature rules as the DataFrame path (``logsieve.functions.text``), rewritten
for Python's ``re``. Scores agree with ``classifier.score`` to 32-bit precision.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions import text as X
from logsieve.sources.lexicons import Lexicons

SPARK_SEED = 42     # of Spark's xxhash64


def _py(rx: str) -> re.Pattern:
    """Java pattern -> Python pattern (Python's classes are Unicode already)."""
    return re.compile(rx.replace("(?iU)", "(?i)").replace("(?U)", ""))


class PyFeatureRules:
    """The feature rules of ``text.features`` for use inside a Python worker."""

    def __init__(self, stop_words):
        self.stop = frozenset(stop_words)
        self.date_time = _py(X._DATE_THROUGH_LAST_TIME)
        self.c_dirs = _py(X._C_DRIVE_DIRECTORIES)
        self.lead = _py(X._LEADING_SPACE)
        self.space = _py(X._SPACE_RUN)
        self.endings = _py(X._WORD_ENDINGS)
        self.separators = _py(X._SEPARATORS)
        self.letters = _py(X._LETTERS_ONLY)

    def brief(self, s: str) -> str:
        s = self.date_time.sub("", s)
        s = self.c_dirs.sub("", s)
        s = self.lead.sub("", s)
        return self.space.sub(" ", s)

    def tokens(self, s: str) -> list[str]:
        s = s.lower().replace("cannot", "can not")
        return [t for t in self.separators.split(self.endings.sub("", s)) if self.letters.match(t) and t not in self.stop]

    def features(self, message: str) -> set[str]:
        t = self.brief(message.lower())
        k = self.tokens(t)
        out = set(k)
        if X.ERRORS_MARKER in t:
            out.add(X.ERRORS_MARKER)
        if len(k) >= X.LENGTH_FEATURE_MIN_TOKENS:
            out.add(X.LENGTH_FEATURE)
        return out


def register_simplify_string(spark: SparkSession) -> None:
    """SimplifyString(text): the grouping signature of a log line; NULL for NULL.

    A SQL-bodied function over the same patterns as ``text.short_description``,
    so the work stays in the JVM.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION SimplifyString(text STRING) "
              f"RETURNS STRING RETURN {simplify_string_sql('text')}")


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


def simplify_string_sql(arg: str) -> str:
    """SQL text of the signature rule applied to the SQL expression ``arg``."""
    s = f"regexp_replace({arg}, {_sql_str(chr(10))}, '')"
    stripped = (f"regexp_replace(regexp_replace({s}, {_sql_str(X._FILE_LOCATION_PREFIX)}, ''), "
                f"{_sql_str(X._DRIVE_PATH_PREFIX)}, '')")
    return f"CASE WHEN char_length({s}) > {X.SHORT_LIMIT} THEN {stripped} ELSE {s} END"


def register_classify(spark: SparkSession, model: DataFrame, lex: Lexicons) -> None:
    """Classify(text): the classifier's 32-bit error probability; 0 for NULL.

    The tasks get the model as two sorted arrays, 16 bytes a feature: hashes and weights.
    """
    stored = model.select(F.xxhash64("feature").alias("key"), "weight", "bias").orderBy("key").toArrow()
    hashes, weights = stored["key"].to_numpy(), stored["weight"].to_numpy()
    shared = spark.sparkContext.broadcast((hashes, weights, stored["bias"][0].as_py(), tuple(lex.stop_words)))

    @F.pandas_udf(T.FloatType())
    def classify(texts: pd.Series) -> pd.Series:
        hashes, weights, bias, stops = shared.value
        rules = PyFeatureRules(stops)
        found = [(i, f) for i, t in enumerate(texts) if t is not None for f in rules.features(t)]
        keys = np.array([xxhash.xxh64_intdigest(f.encode(), SPARK_SEED) for _, f in found], np.uint64).view(np.int64)
        at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
        known = np.where(hashes[at] == keys, weights[at], 0.0)
        sums = np.bincount(np.array([i for i, _ in found], np.int64), known, len(texts))
        prob = 1 / (1 + np.exp(-np.clip(bias + sums, -700, 700)))
        return pd.Series(np.where(texts.isna(), 0.0, prob).astype(np.float32))

    spark.udf.register("Classify", classify)
