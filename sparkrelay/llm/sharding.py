"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text.  The places where the order is
cut are found by counting: each round counts the exact bytes between evenly
spaced probes around every cut and narrows the range to the part that holds
it, until the bytes before a probe meet the target.  Whole rows then move once,
into the files of their shard.  Only counts reach the Spark driver, a fixed
number for each cut.

Equal texts lie together.  They are divided, by document id, only where one
text has so many copies that shards would become unequal otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus, written

_END = 1 << 63
_PROBES = 64
#: Rows, and bytes of text, that are sorted and written together; a shard has as many such runs as it needs.
_RUN, _RUN_BYTES = 20_000, 64 << 20


@dataclass(frozen=True)
class Cut:
    """Rows from ``(place, tie)`` on belong to the next shards."""

    place: int
    tie: int = 0


def _narrow(rows: DataFrame, key: str, targets: list[int], slack: float) -> list[tuple[int, int, int, int]]:
    """For each target a key with about as many bytes before it.

    Returns ``(key, bytes before it, bytes at it, target)``.  Bytes at a key
    are 0 unless all that is left around the target has this one key.
    """
    ranges = {t: (0, _END, 0) for t in targets}  # first key, end, bytes before
    found: dict[int, tuple[int, int, int, int]] = {}
    while ranges:
        distinct = sorted(set(ranges.values()))
        number = F.lit(None).cast("long")
        for k, (low, end, _) in enumerate(distinct):
            step = -(-(end - low) // _PROBES)
            number = F.when((F.col(key) >= low) & (F.col(key) <= end - 1),
                            F.lit(k * _PROBES) + F.floor((F.col(key) - low) / F.lit(step)) if step < 1 << 40 else
                            F.lit(k * _PROBES) + F.expr(f"({key} - {low}L) div {step}L")).otherwise(number)
        counts = {r.number: r for r in rows.groupBy(number.cast("long").alias("number")).agg(
            F.sum("size").alias("size"), F.min(key).alias("least"), F.max(key).alias("most")).collect()}
        for target, (low, end, before) in list(ranges.items()):
            k = distinct.index((low, end, before))
            for i in range(_PROBES):
                part = counts.get(k * _PROBES + i)
                if part is None:
                    continue
                after = before + part.size
                if after >= target or i == _PROBES - 1:
                    break
                before = after
            if part is None:  # nothing beyond the target
                found[target] = end, before, 0, target
            elif target - before <= slack:
                found[target] = part.least, before, 0, target
            elif after - target <= slack:
                found[target] = part.most + 1, after, 0, target
            elif part.least == part.most:
                found[target] = part.least, before, part.size, target
            else:
                ranges[target] = part.least, part.most + 1, before
                continue
            del ranges[target]
    return [found[t] for t in targets]


def cuts(rows: DataFrame, shards: int, tolerance: float = 0.001) -> list[Cut]:
    """Where to cut ``rows`` (``size``, ``place``, ``tie``) into shards of equal size.

    A cut is off by at most ``tolerance`` of a shard, or by the size of one row.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    targets = sorted({total * k // shards for k in range(1, shards)})
    if not total or len(targets) < shards - 1:
        targets = targets or [0]
    slack, out = tolerance * total / shards, {}
    for key, before, size, target in _narrow(rows, "place", targets, slack):
        if not size:
            out[target] = Cut(key)
            continue
        (tie, before, size, rest), = _narrow(rows.filter(F.col("place") == key), "tie", [target - before], slack)
        out[target] = Cut(key, tie + 1 if size and before + size - rest < rest - before else tie)
    return [out[total * k // shards] if total else Cut(_END - 1) for k in range(1, shards)]


def shard_of(found: list[Cut]) -> Column:
    """Number of cuts at or before a row, by binary search."""
    place, tie = F.col("place"), F.col("tie")

    def search(low: int, end: int) -> Column:
        if low == end:
            return F.lit(low)
        middle = (low + end) // 2
        c = found[middle]
        beyond = place >= min(c.place, _END - 1) if c.place < _END else F.lit(False)
        if c.tie:
            beyond = (place > c.place) | (place == c.place) & ((tie >= c.tie) if c.tie < _END else F.lit(False))
        return F.when(beyond, search(middle + 1, end)).otherwise(search(low, middle))

    return search(0, len(found)).cast("int")


def _positive(*columns: str | Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text`` and others) into shards of equal bytes.

    Returns the rows written, with all their columns and ``size`` (UTF-8 bytes
    of the text and one for the separator), ``text_crc32``, ``shard``, ``run``
    and ``slot`` (place in the shard, from 0, without gaps); columns of ``docs``
    with these names are replaced.  Each run of a shard is a folder whose rows
    lie in the order of their slots, after those of the runs before it.  A null
    text is empty.  Repeated rows each have a slot; an empty table has no rows.

    ``docs`` is read twice and must give the same rows each time.
    """
    own = ["size", "text_crc32", "shard", "run", "slot"]
    docs = docs.drop(*own)
    text = F.coalesce("text", F.lit(""))
    keys = [(F.octet_length(text) + 1).cast("long").alias("size"), _positive(text).alias("place"), _positive("doc_id").alias("tie")]
    rows = written(docs.select(*keys), "shard-keys")
    shard = shard_of(cuts(rows, shards)).alias("shard")
    total = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    run = F.pmod("tie", F.lit(max(total.rows // (shards * _RUN), total.bytes // (shards * _RUN_BYTES)) + 1)).alias("run")
    # One row for each run: small whatever the corpus.
    before = F.broadcast(rows.select(shard, run).groupBy("shard", "run").count().select(
        "shard", "run", F.expr("sum(count) over (partition by shard order by run) - count").alias("before")))
    moved = docs.select(F.struct(*docs.columns).alias("doc"), F.crc32(text.cast("binary")).alias("text_crc32"), *keys)
    placed = moved.select("*", shard, run).withColumn(
        "slot", F.expr("row_number() over (partition by shard, run order by tie, doc.doc_id, place) - 1"))
    numbered = placed.join(before, ["shard", "run"]).withColumn("slot", F.col("slot") + F.col("before"))
    return written(numbered.select("doc.*", *own), "shards", ("shard", "run"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes."""
    return shard_documents(read_corpus(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
