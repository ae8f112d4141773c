"""Finding licences by the digest of their canonical text.

Texts that differ only in case, punctuation, white space, titles, copyright lines
or equivalent spellings get the same canonical form. Its digest is looked up among
the digests of the known licences in a hash join of entire texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.license_texts import EQUIVALENT_WORDS, LICENSE_TEXTS
from logsieve.llm.staging import literal_table, stage
from logsieve.sources.tables import read_table

# A line that starts so names a holder, not a term of the licence.
COPYRIGHT_LINE = r"(?im)^[\s#*/;-]*(?:copyright|©|\(c\))(?=[\s:(©]|$)(?=.*[0-9©]|.*\(c\)).*$"
# So do the lines above the terms that name the licence, its version or its address.
TITLE_LINES = (r"(?i)\A(?:[\s#*/;=-]*(?:(?:the\s+)?[\"']?(?:mit|expat|isc|apache|artistic|mozilla\s+public|gnu\s+(?:(?:lesser|library)\s+)?general\s+public"
               r"|gnu\s+free\s+documentation|(?:(?:new|revised|modified|simplified)\s+)?bsd(?:[ -][23][ -]clause)?|[23][ -]clause\s+bsd)\s+licen[cs]e[\"']?"
               r"(?:\s*\([\w .-]+\))?(?:,?[ \t]+version[ \t]+[\d.]+)?|version[ \t]+[\d.]+(?:,[\w ,]+)?|https?://\S+|all\s+rights\s+reserved)"
               r"[ \t.*=#-]*(?:\R|\z))+")
OPENING = 3             # words that tell most texts from all licences
NO_TERM = r"(?U)[^\p{L}\p{N}]+"


def license_terms(text: Column) -> Column:
    """The words of a text, each with a space of its own on both sides, without titles and copyright lines."""
    named = F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, ""), TITLE_LINES, "")
    return F.concat(F.lit("  "), F.regexp_replace(named, NO_TERM, "  "), F.lit("  "))


def canonical_terms(terms: Column) -> Column:
    """Lower-case words in their canonical spelling, with single spaces between."""
    same = reduce(lambda t, w: F.replace(t, F.lit(f" {w[0].replace(' ', '  ')} "), F.lit(f" {w[1].replace(' ', '  ')} ")), EQUIVALENT_WORDS, F.lower(terms))
    return F.trim(F.regexp_replace(same, " +", " "))


def opening(terms: Column) -> Column:
    """The first words of the canonical form, without spelling out the rest.

    Two rules can meet in one word, so up to four words become one; the spaces
    before the first word count as two more.
    """
    start = F.concat(F.substring_index(terms, "  ", 4 * OPENING + 3), F.lit("  "))
    return F.substring_index(canonical_terms(start), " ", OPENING)


def known_digests(licenses: DataFrame) -> DataFrame:
    """(digest, license, opening) of every known text, from rows (license, text)."""
    terms = licenses.select("license", license_terms(F.col("text")).alias("_terms"))
    canonical = terms.select("license", canonical_terms(F.col("_terms")).alias("_t"), opening(F.col("_terms")).alias("opening")).where("_t != ''")
    return canonical.select(F.sha2("_t", 256).alias("digest"), "license", "opening").distinct()


def scan_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, whole_text, notices) for every row of ``docs``.

    ``whole_text`` is the sorted array of licences whose text the document is;
    ``notices`` is that of licences which a line of the document states in
    full. Both are empty for null and empty texts and for texts without a known
    licence. Rows that repeat an id share what is found in any of them; rows
    with a null id find nothing.
    """
    known = stage(known_digests(licenses), "licenses")
    openings = [r["opening"] for r in known.select("opening").distinct().collect()]
    lines = F.split(text, r"\r\n|\n|\r")
    units = (docs.where(F.col(id_col).isNotNull() & F.col(text).isNotNull())
             .select(F.col(id_col).alias("_id"), F.explode(F.concat(
                 F.array(F.struct(F.lit(True).alias("whole"), F.col(text).alias("text"))),
                 F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("text"))))).alias("_unit"))
             .select("_id", "_unit.whole", license_terms(F.col("_unit.text")).alias("terms"))
             .where(opening(F.col("terms")).isin(openings))
             # Never null, so that the join adds no filter that would compute the digest again.
             .select("_id", "whole", F.coalesce(F.sha2(canonical_terms(F.col("terms")), 256), F.lit("")).alias("digest")))
    found = (units.join(known.drop("opening"), "digest").groupBy("_id")
             .agg(F.sort_array(F.collect_set(F.when(F.col("whole"), F.col("license")))).alias("whole_text"),
                  F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices")))
    none = F.array().cast("array<string>")
    return (docs.select(F.col(id_col).alias("_id")).join(found, "_id", "left")
            .select(F.col("_id").alias(id_col), F.coalesce("whole_text", none).alias("whole_text"),
                    F.coalesce("notices", none).alias("notices")))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document is or states."""
    licenses = literal_table(spark, LICENSE_TEXTS, ["license", "text"])
    return scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"), licenses)
