"""Per-log triage: error findings, their confidence, and one root cause per log.

The root cause of a log is its best finding: if any finding mentions "error"
or "exception", only those compete; each candidate's confidence (phrase bonus,
probability, length) is lowered by 0.00001 per earlier candidate, and the
highest wins, the later line on an exact tie. Candidate numbering uses the
skew-safe sequence helper, since one log may hold a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions import text as X
from logsieve.operators import classifier as nb
from logsieve.operators.sequence import number_within_groups
from logsieve.session import cut_lineage
from logsieve.sources.lexicons import Lexicons

FINDING_THRESHOLD = 0.5
PHRASE_BONUS = 2.0
CANDIDATE_STEP = 0.00001
CONFIDENCE_DIGITS = 9
PREFERRED_WORDS = r"(?i)error|exception"


def findings(lines: DataFrame, model: DataFrame, lex: Lexicons, texts: DataFrame | None = None) -> DataFrame:
    """(log_file, line_no, message, prob) of non-blank lines with prob >= 0.5.

    ``texts`` may give a cheaper source of the same messages (see ``classifier.score``).
    """
    non_blank = ~X.is_blank(F.col("message"))
    candidates = lines.filter(non_blank)
    scored = nb.score(candidates, model, lex, texts=None if texts is None else texts.filter(non_blank))
    return scored.filter(F.col("prob") >= FINDING_THRESHOLD).select("log_file", "line_no", "message", "prob")


def with_confidence(found: DataFrame, lex: Lexicons) -> DataFrame:
    """Adds has_phrase, n_tokens (of the raw lower-cased line) and confidence."""
    has_phrase = X.contains_any(F.col("message"), lex.phrases)
    n_tokens = F.size(X.tokens(F.col("message"), lex.stop_words)).cast("int")
    return (found.withColumn("has_phrase", has_phrase).withColumn("n_tokens", n_tokens)
            .withColumn("confidence",
                        F.col("has_phrase").cast("double") * PHRASE_BONUS + F.col("prob")
                        - F.pow(F.lit(0.5), F.col("n_tokens"))))


def drop_ignored(found: DataFrame, lex: Lexicons) -> DataFrame:
    """Findings whose lower-cased message contains no ignore entry."""
    return found.filter(~X.contains_any(F.col("message"), lex.ignore))


def root_causes(lines: DataFrame, model: DataFrame, lex: Lexicons, texts: DataFrame | None = None) -> DataFrame:
    """One row per distinct log_file: line_no, message, brief, confidence (NULLs if clean).

    Lines are scored once; what follows works on the findings, which are few.
    """
    cands = with_confidence(drop_ignored(findings(lines, model, lex, texts), lex), lex)
    # Preferred lines compete among themselves, so they are numbered apart from the others.
    rivals = F.struct("log_file", F.col("message").rlike(PREFERRED_WORDS).alias("preferred"))
    found = cut_lineage(cands.select("log_file", "line_no", "message", "confidence", rivals.alias("rivals")))
    score = (F.round(F.col("confidence"), CONFIDENCE_DIGITS) - F.lit(CANDIDATE_STEP) * F.col("cand_idx")).alias("score")
    best = (number_within_groups(found, "rivals", "line_no", out="cand_idx")
            .groupBy("log_file").agg(F.max(F.struct("rivals.preferred", score, "line_no", "message")).alias("b"))
            .select("log_file", "b.line_no", "b.message", X.brief(F.col("b.message")).alias("brief"), F.col("b.score").alias("confidence")))
    return lines.select("log_file").distinct().join(best, "log_file", "left")
