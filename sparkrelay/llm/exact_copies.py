"""Exact copies of documents, found through an extendible-hash index on shared files.

Texts are hashed, and the leading bits of the hash lead through a directory to
a bucket.  The directory starts with one bucket and doubles: while a bucket
holds more bytes than it may, it is split by the next bit.  Each bucket, a range
of hashes, belongs to one owner task, which puts texts of equal hash side by
side and compares their bytes, so different texts that collide stay apart.

Copies of one text share all bits, so a bucket that they overfill cannot be
split.  It gets overflow pages with an owner each, and only the first row of each
text on a page is compared with those of the other pages.  Directory and buckets
are tables in the shared work folder; a lost executor repeats its tasks only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import read_corpus, written

#: Most bits of a hash that the directory looks at, which bounds it to 2**18 slots (a few MB).
DEPTH = 18
#: Bytes of text that a bucket holds before it is split, while the directory can still grow.
BUCKET_BYTES = 16 << 20


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def directory(cells: dict[int, int], capacity: int, depth: int = DEPTH) -> list[tuple[int, int, int, int]]:
    """Buckets ``(first cell, end cell, first owner, pages)`` for the bytes of each cell of hashes.

    A cell is what ``depth`` bits tell apart.  Buckets above ``capacity`` bytes
    are split in halves while they hold more than one used cell.
    """
    used = sorted(cells)
    whole, out = [(0, 1 << depth, 0, len(used))], []
    owner = 0
    while whole:
        low, end, a, b = whole.pop()
        size = sum(cells[c] for c in used[a:b])
        if size <= capacity or b - a < 2:
            pages = max(1, -(-size // capacity))
            out.append((low, end, owner, pages))
            owner += pages
            continue
        middle = (low + end) // 2
        cut = next((k for k in range(a, b) if used[k] >= middle), b)
        whole += [(middle, end, cut, b), (low, middle, a, cut)]
    return out


def exact_copies(docs: DataFrame, key: Column | None = None, capacity: int = BUCKET_BYTES) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose normalised texts are equal.

    Returns one row each: ``doc_id``, ``keep_id`` (least id of the group),
    ``group_size``, ``kept`` (true for one row of the group, which has that id) and
    ``text_sha256``.  Null, empty and blank texts are texts like others: null equals
    empty, and blank ones are one space.  A null id comes after all others; repeated
    rows are copies of each other; other columns are ignored.  ``key`` replaces the
    64-bit hash of the column ``text``.

    ``docs`` is read twice and must give the same rows each time.
    """
    key = F.xxhash64("text") if key is None else key
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text")).withColumn("key", key)
    cell = F.shiftrightunsigned("key", 64 - DEPTH)
    sizes = texts.groupBy(cell.alias("cell")).agg(F.sum(F.octet_length("text").cast("long") + 32).alias("size"))
    cells = {r.cell: r.size for r in sizes.collect()}  # at most 2**DEPTH numbers
    buckets = directory(cells, max(capacity, 2 * sum(cells.values()) >> DEPTH))
    owners = sum(pages for *_, pages in buckets)
    slots = written(docs.sparkSession.createDataFrame(buckets, "low int, end int, owner int, pages int").select(
        F.explode(F.sequence("low", F.col("end") - 1)).alias("cell"), "owner", "pages"), "directory")

    page = F.pmod(F.xxhash64("row"), F.col("pages")).cast("int")
    placed = (texts.withColumn("row", F.monotonically_increasing_id()).withColumn("cell", cell.cast("int"))
              .join(F.broadcast(slots), "cell").withColumn("owner", F.col("owner") + page)
              .repartitionById(owners, F.col("owner")))
    own = Window.partitionBy("owner", "key", "text")
    me = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    rows = placed.select("doc_id", "row", "text", "pages", F.min(me).over(own).alias("first"), F.count("*").over(own).alias("n"))
    is_first = F.col("first.row") == F.col("row")
    rows = written(rows.select(
        "doc_id", "row", "first", "n", F.sha2("text", 256).alias("text_sha256"), (F.col("pages") > 1).alias("paged"),
        F.when((F.col("pages") > 1) & is_first, F.col("text")).alias("text")), "buckets")

    # Overflow pages: the first rows of each page stand for their copies there.
    same = Window.partitionBy("text")
    heads = rows.filter(F.col("text").isNotNull()).select(
        F.col("row").alias("head"), F.min("first").over(same).alias("first"), F.sum("n").over(same).alias("n"))
    paged = rows.filter("paged").select("doc_id", "row", "text_sha256", F.col("first.row").alias("head")).join(heads, "head")
    out = ["doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"), is_first.alias("kept"), "text_sha256"]
    return rows.filter("not paged").select(*out).union(paged.select(*out))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_copies(read_corpus(spark, folder, "documents"))
