"""URL filters by dated block lists.

A list changes over time: entries are added and removed.  Its dated entries
become intervals in which a domain was listed, and every capture is judged by
the entries active when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    host = F.regexp_replace(host, r"\.+$", "")
    return F.when(host != "", host)


def parent_domains(host: Column) -> Column:
    """A host and every domain above it, down to the last label."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Intervals in which a list held a domain.

    ``entries`` has ``list``, ``domain``, ``changed_at`` and ``listed`` (true:
    added, false: removed).  An interval runs from an addition to the next
    change, or without end.  Rows without list, domain or date are ignored; of changes at one
    moment, additions win.  Repeated additions continue each other.
    """
    changes = (entries.filter("list is not null and domain is not null and changed_at is not null")
               .groupBy("list", F.lower("domain").alias("domain"), "changed_at").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed")))
    return (changes.withColumn("until", F.expr("lead(changed_at) over (partition by list, domain order by changed_at)"))
            .filter("listed").select("list", "domain", F.col("changed_at").alias("since"), "until"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture (``page_id``, ``url``, ``fetched_at``) by the entries active at its fetch time.

    Returns ``page_id``, ``url``, ``fetched_at``, ``host``, ``kept`` and, for
    captures that go, ``list``, ``domain`` and ``since`` of the most specific entry that applied
    (of several lists the first by name).  A capture without host or date meets no
    entry and is kept.  Repeated rows are judged alike and all returned.

    Distinct pairs of host and fetch time are judged, so a host with many
    captures is joined once for each moment, and verdicts that apply are
    joined back.
    """
    pages = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    moments = pages.filter("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    asked = moments.withColumn("domain", F.explode(parent_domains(F.col("host"))))
    active = asked.join(listed_intervals(entries), "domain").filter(
        (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
    best = active.groupBy("host", "fetched_at").agg(F.min_by(F.struct("list", "domain", "since"), F.struct(
        -F.length("domain"), "list")).alias("hit"))
    return pages.join(best, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", F.col("hit").isNull().alias("kept"), "hit.list", "hit.domain", "hit.since")
