"""Failing builds and the kinds of root cause behind them: new kinds per day, tickets to reuse,
and what the logs of failing and passing builds say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions import text as X
from logsieve.operators import clustering as C
from logsieve.operators.sequence import running_before
from logsieve.plans.logs import drop_ignored_lines, triage_build_logs
from logsieve.plans.model import lexicons
from logsieve.plans.nightly import BUILD_LOG, build_logs
from logsieve.plans.reports import PASS, is_defect
from logsieve.sources import tables
from logsieve.sources.lexicons import Lexicons

DAY_MS = 86_400_000
LONGEST_PHRASE = 5      # words
LINES_PER_TASK = 50_000     # whose phrases a task holds at once


def failing_builds(tasks: DataFrame) -> DataFrame:
    """The distinct task ids with a result other than Pass."""
    return tasks.where(F.col("task_id").isNotNull() & is_defect(F.col("buildresult"))).select("task_id").distinct()


def root_cause_kinds(causes: DataFrame) -> DataFrame:
    """(task_id, task_hash, leader) of build logs with a root cause: the leader of the cluster of similar causes it belongs to."""
    briefs = causes.where(F.col("brief").isNotNull())
    leaders = C.greedy_leaders(briefs.groupBy("brief").agg(F.count("*").alias("n")), "brief").select("brief", "leader")
    ids = X.path_ids(F.col("log_file"))
    return (briefs.withColumns({k: ids[k] for k in ("task_id", "task_hash", "log_type")})
            .where((F.col("log_type") == BUILD_LOG) & F.col("task_id").isNotNull())
            .join(leaders, "brief").select("task_id", "task_hash", "leader"))


def causes_by_day(kinds: DataFrame, failing: DataFrame) -> DataFrame:
    """Failing builds per day and kind of root cause, the kind's first day, and its builds on the day before."""
    day = F.floor(F.col("task_hash") / DAY_MS).cast("int")
    per_day = (kinds.join(failing, "task_id", "left_semi").groupBy(day.alias("d"), "leader")
               .agg(F.countDistinct("task_id").alias("builds")))
    kind = Window.partitionBy("leader")      # one row a day
    before = F.sum("builds").over(kind.orderBy("d").rangeBetween(-1, -1))
    return per_day.select(F.date_from_unix_date("d").alias("day"), "leader", "builds",
                          F.date_from_unix_date(F.min("d").over(kind)).alias("first_day"), F.coalesce(before, F.lit(0)).alias("previous"))


def root_causes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Which kinds of failure are new or growing: failing builds per day and kind of root cause."""
    return causes_by_day(root_cause_kinds(triage_build_logs(spark, folder)), failing_builds(tables.build_tasks(spark, folder)))


def reusable_tickets(kinds: DataFrame, tasks: DataFrame) -> DataFrame:
    """(task_id, leader, ticket, from_task) of failing builds without a ticket.

    The ticket is that of the latest earlier failing build with the same kind of
    root cause; of equally late ones the greatest task id lends it.
    """
    tickets = (tasks.where(~X.is_blank(F.col("issue"))).groupBy("task_id").agg(F.min("issue").alias("own")))
    times = (kinds.join(failing_builds(tasks), "task_id", "left_semi").groupBy("leader", "task_id").agg(F.min("task_hash").alias("time"))
             .join(tickets, "task_id", "left")
             .withColumns({"day": F.floor(F.col("time") / DAY_MS), "lends": F.when(F.col("own").isNotNull(), F.struct("time", "task_id", "own"))}))
    return (running_before(times, "leader", "day", "time", "lends", "last", "max").where(F.col("own").isNull())
            .select("task_id", "leader", F.col("last.own").alias("ticket"), F.col("last.task_id").alias("from_task")))


def suggest_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """For failing builds without a ticket: the ticket that the last failure of the same kind got."""
    return reusable_tickets(root_cause_kinds(triage_build_logs(spark, folder)), tables.build_tasks(spark, folder))


def judged_builds(tasks: DataFrame) -> DataFrame:
    """(task_id, failing) of every build that failed or passed; one with both results failed."""
    result = F.col("buildresult")
    return (tasks.where(F.col("task_id").isNotNull()).groupBy("task_id")
            .agg(F.max(is_defect(result)).alias("failing"), F.max(X.fold(result) == PASS).alias("passed"))
            .where("failing OR passed").select("task_id", "failing"))


def _with_result(lines: DataFrame, tasks: DataFrame) -> DataFrame:
    return build_logs(lines).withColumnRenamed("log_task", "task_id").join(judged_builds(tasks), "task_id")


def alarms_of_passing_builds(findings: DataFrame, tasks: DataFrame, stop_words) -> DataFrame:
    """Kinds of finding (their words in order) that passing builds print: kind, passing, failing, example."""
    kind = F.array_join(X.tokens(F.col("message"), stop_words), " ")
    found = _with_result(findings, tasks).withColumn("kind", kind)
    # One row a build and kind before builds are counted.
    once = found.groupBy("kind", "task_id", "failing").agg(F.min("message").alias("message"))
    return (once.groupBy("kind").agg(F.count_if(~F.col("failing")).alias("passing"), F.count_if("failing").alias("failing"),
                                     F.min(F.when(~F.col("failing"), F.col("message"))).alias("example")).where("passing > 0"))


def false_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Lines taken for errors that passing builds print too: candidates for the ignore list."""
    return alarms_of_passing_builds(drop_ignored_lines(spark, folder), tables.build_tasks(spark, folder), lexicons(spark, folder).stop_words)


def printed_phrases(builds: DataFrame) -> DataFrame:
    """(task_id, failing, phrase): the phrases of two to five words in the lines of each build, each once.

    All lines of a build are in one task, so that only counts of phrases need to be shuffled.
    """
    texts = tables.spread(builds.select("task_id", "failing", F.lower("message").alias("text")), LINES_PER_TASK, "task_id").distinct()
    words = F.split("text", X._SPACE_RUN)
    phrases = F.flatten(F.transform(F.sequence(F.lit(2), F.lit(LONGEST_PHRASE)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1))), lambda i: F.slice("words", i, n))))
    plain = F.filter(phrases, lambda p: (F.size(p) > 1) & F.forall(p, lambda w: w.rlike("^[a-z]+\\z")))
    joined = F.array_distinct(F.transform(plain, lambda p: F.array_join(p, " ")))
    printed = texts.withColumn("words", words).select("task_id", "failing", F.explode_outer(joined).alias("phrase"))
    return printed.where("phrase IS NOT NULL").distinct()


def telling_phrases(lines: DataFrame, tasks: DataFrame, lex: Lexicons) -> DataFrame:
    """Phrases of two to five words that a greater share of failing than of passing builds prints: phrase, failing, passing.

    A phrase that never stands without its neighbouring word is left to the longer one.
    """
    builds = _with_result(lines, tasks)
    logged = builds.select("task_id", "failing").distinct().groupBy().agg(
        F.count_if("failing").alias("all_failing"), F.count_if(~F.col("failing")).alias("all_passing")).first()
    share = lambda n, total: F.col(n) / F.lit(float(max(total, 1)))
    counts = (printed_phrases(builds).groupBy("phrase")
              .agg(F.count_if("failing").alias("failing"), F.count_if(~F.col("failing")).alias("passing")))
    found = counts.where((F.col("failing") >= 2) & (share("failing", logged.all_failing) > share("passing", logged.all_passing))
                         & ~X.contains_any(F.col("phrase"), lex.phrases)).checkpoint()
    # Of a phrase contained in one that is two words longer, with equal counts, the phrase in between has them too.
    parts = F.array(F.regexp_replace("phrase", "^[a-z]+ ", ""), F.regexp_replace("phrase", " [a-z]+\\z", ""))
    return found.join(found.select(F.explode(parts).alias("phrase"), "failing", "passing"), ["phrase", "failing", "passing"], "left_anti")


def suggest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """New entries for the phrase list: word sequences that failing builds print more often than passing ones."""
    return telling_phrases(tables.log_lines(spark, folder), tables.build_tasks(spark, folder), lexicons(spark, folder))
