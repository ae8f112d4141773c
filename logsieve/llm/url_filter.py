"""URL filtering by host and path rules, in the manner of a safe-browsing list.

A URL is expanded into the expressions that a rule could name: every ending of
its host at a dot, with every folder that its path starts with. Expressions and
rules meet in an equi-join on the first 32 bits of their SHA-256 digests; the
full digests then confirm a hit, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.staging import literal_table
from logsieve.sources.tables import read_table

# (rule, verdict). A rule is a host, then a folder path that ends in "/".
DEFAULT_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]
DEFAULT_VERDICT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def apply_url_rules(urls: DataFrame, rules: DataFrame, url: str = "url",
                    default: str = DEFAULT_VERDICT) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has the columns ``rule`` and ``verdict``. A rule fits its host and
    all subdomains when the path starts with the rule's path, which must end in
    ``/`` (another rule stops the job). The longest fitting rule wins, then the
    one with the longer host, then ``block``. URLs that fit no rule get a null
    ``rule`` and the ``default`` verdict; null URLs and those without ``://``
    have an empty host and path. Columns of these four names are replaced;
    repeated rows stay.
    """
    split = rules.where(F.col("rule").isNotNull()).select(
        F.when(F.endswith("rule", F.lit("/")), F.col("rule"))
        .otherwise(F.raise_error(F.concat(F.lit("a rule must end in '/': "), "rule"))).alias("_rule"),
        F.col("verdict").alias("_verdict"), F.instr("rule", "/").alias("_slash")
    ).withColumn("_key", F.sha2("_rule", 256))
    # No URL needs expressions with more host parts or folders than some rule has.
    parts = F.max(_count(F.expr("substring(_rule, 1, _slash)"), ".") + 1)
    depth = F.max(_count(F.col("_rule"), "/"))
    most_parts, most_folders = split.agg(parts, depth).first()

    seen = urls.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    endings = F.expr(f"""transform(sequence(1, least({most_parts or 1}, length(host) - length(replace(host, '.', '')) + 1)),
                         i -> substring_index(host, '.', -i))""")
    folders = F.expr(f"""transform(sequence(1, least({most_folders or 1}, length(path) - length(replace(path, '/', '')))),
                         i -> concat(substring_index(path, '/', i), '/'))""")
    # Each distinct host and path is judged once, however many rows share it.
    expressions = (seen.where(F.contains("path", F.lit("/")) & (F.col("host") != "")).select("host", "path").distinct()
                   .withColumn("_ending", F.explode(endings)).withColumn("_folder", F.explode(folders))
                   .select("host", "path", F.sha2(F.concat("_ending", "_folder"), 256).alias("_key")))
    short = F.conv(F.substring("_key", 1, 8), 16, 10).cast("long")
    hits = (expressions.withColumn("_short", short).alias("e")
            .join(split.withColumn("_short", short).alias("r"), "_short")
            .where(F.col("e._key") == F.col("r._key")))
    rank = F.struct(F.length("_rule"), F.col("_slash"), F.col("_verdict") == "block", "_rule", "_verdict")
    best = hits.groupBy("host", "path").agg(F.max(rank).alias("_best"))
    return (seen.join(best, ["host", "path"], "left")
            .select(*[F.col(c) for c in seen.columns], F.col("_best._rule").alias("rule"),
                    F.coalesce("_best._verdict", F.lit(default)).alias("verdict")))


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the default rules on every crawled page's URL."""
    rules = literal_table(spark, DEFAULT_RULES, ["rule", "verdict"])
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")
