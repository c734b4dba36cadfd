"""Quality rules for documents, with verdicts on whole hosts.

Every document is measured by DataFrame functions alone.  Failures of the
stricter rules are counted by host and shrunk towards the rate of all hosts
by a beta prior fitted to them, so a host with few documents is not judged by
chance.  On a host that fails, a document stays only if it keeps the stricter
rules as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus, written

#: ASCII white space: what separates words.
_SPACE = r"\x20\x09-\x0D"
#: A host fails if more than this share of its documents, after shrinking, break a stricter rule.
HOST_LIMIT = 0.5
#: Up to so many failed hosts (a few MB of names) are sent to all executors.
MOST_BROADCAST = 100_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more.

    Sorting the windows' hashes, each with its place, brings equal windows side by side.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def places(s: Column) -> Column:
        again = F.filter(s, lambda x, i: x["hash"].eqNullSafe(F.get(s, i + 1)["hash"]) | x["hash"].eqNullSafe(F.get(s, i - 1)["hash"]))
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("until"))
        return F.aggregate(at, start, lambda a, i: F.struct(
            (a["n"] + i + 3 - F.greatest(i, a["until"])).alias("n"), (i + 3).cast("long").alias("until")), lambda a: a["n"])

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(F.sort_array(windows), lambda s: covered(places(s))))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``rules`` of figures and of the rules a document breaks.

    A null text has no words.  A column of that name is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"[{_SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    figures = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.octet_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    n = {k: F.col(f"rules.{k}") for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    base = (n["n_words"] < 50) | (100 * n["n_repeat_words"] > 50 * n["n_words"])
    strict = (base | (100 * n["n_repeat_words"] > 20 * n["n_words"]) | (20 * n["n_symbols"] > n["word_chars"])
              | (20 * n["n_dup_lines"] > n["n_words"]) | (n["word_chars"] > 12 * n["n_words"]))
    return (docs.withColumn("rules", figures)
            .withColumn("rules", F.struct(*(v.alias(k) for k, v in n.items()), base.alias("base_failed"),
                                          strict.alias("strict_failed"))))


def failed_hosts(documents: DataFrame, host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """Hosts of :func:`measured` documents whose shrunk failure rate is above ``limit``.

    Returns ``host`` (null for documents without one) and ``failure_rate``.  The
    prior is the beta distribution with the mean and variance of the hosts' rates.
    """
    hosts = documents.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.sum(F.col("rules.strict_failed").cast("int")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("variance"))
    mean = F.least(F.greatest("mean", F.lit(0.001)), F.lit(0.999))
    weight = F.least(F.greatest(mean * (1 - mean) / F.greatest("variance", F.lit(1e-6)) - 1, F.lit(2.0)), F.lit(1000.0))
    shrunk = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    prior = prior.select(mean.alias("mean"), weight.alias("weight"))  # a single row
    return hosts.join(F.broadcast(prior)).select("host", shrunk.alias("failure_rate")).filter(F.col("failure_rate") > limit)


def judged(documents: DataFrame, hosts: DataFrame, host: str = "source") -> DataFrame:
    """:func:`measured` documents with ``rules.kept``, by their own rules and their host's verdict."""
    hosts = written(hosts.select(F.col("host").alias("_failed_host"), F.lit(True).alias("_host_failed")), "failed-hosts")
    if hosts.count() <= MOST_BROADCAST:  # else whole texts would move, and those of a large host to one task
        hosts = F.broadcast(hosts)
    strict = F.coalesce("_host_failed", F.lit(False)) & F.col("rules.strict_failed")
    return (documents.join(hosts, F.col(host).eqNullSafe(F.col("_failed_host")), "left")
            .withColumn("rules", F.col("rules").withField("kept", ~F.col("rules.base_failed") & ~strict))
            .drop("_failed_host", "_host_failed"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of all documents."""
    docs = written(measured(read_corpus(spark, folder, "documents")).select("doc_id", "source", "rules"), "rules")
    return judged(docs, failed_hosts(docs)).select(
        "doc_id", *(f"rules.{k}" for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "kept")))
