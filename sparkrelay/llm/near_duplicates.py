"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is its set of five-word shingles.  Its signature holds 60 minima of
16 bits; two documents agree in a place with the probability of their Jaccard
similarity.  Signatures are split into 12 chunks of 5 places, and each chunk is
indexed with one place left out in turn.  By the pigeonhole principle, any two
signatures that differ in at most 23 places share such a key; documents of
similarity 0.75 differ in 15 on average and miss all keys once in 170,000
pairs.  Pairs found are confirmed on the full shingle sets.

Large groups never expand into all pairs.  Documents with equal sets become one
node.  Then each node is compared with the leader of each of its keys, the node
that meets most others, and confirmed links are contracted.  Only pairs that
share a key but are still apart are compared one by one, within the key's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .corpus import read_corpus, written
from .textbytes import Words, mixed, shingles, text_blocks, text_column

SHINGLE, PERCENT = 5, 75
_CHUNKS, _PLACES = 12, 5
_SIZE = _CHUNKS * _PLACES
#: Signatures with fewer equal places belong to pairs below the similarity sought, but for one in a million.
_LEAST_EQUAL = 29
#: Shingles of one key that are compared at once; keys with more are divided into blocks.
_BLOCK = 2_000_000

_random = np.random.default_rng(60)
_FACTORS = _random.integers(1, 1 << 32, _SIZE, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, _SIZE, np.uint32)


def _sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    hashes, at = shingles(Words(data, offsets), SHINGLE)
    return [np.unique(hashes[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def _set_id(own: np.ndarray) -> int:
    return int(np.add.reduce(mixed(own), dtype=np.uint64).astype(np.int64))


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """60 minima of 16 bits for each set; none may be empty."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), _SIZE), np.uint32)
    for k in range(_SIZE):
        out[:, k] = np.minimum.reduceat(flat * _FACTORS[k] + _SHIFTS[k], starts)
    return (mixed(out.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for a, z, data, offsets in text_blocks(text_column(b)):
            sets = _sets(data, offsets)
            full = [s for s in sets if len(s)]
            found = iter(_signatures(full) if full else [])
            yield pa.RecordBatch.from_pydict({
                "row": b.column(0).slice(a, z - a), "doc_id": b.column(1).slice(a, z - a), "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_id": pa.array([_set_id(s) for s in sets], pa.int64()),
                "signature": pa.array([next(found).tobytes() if len(s) else None for s in sets], pa.binary())})


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """60 keys of each signature: every chunk without each of its places."""
    slots = np.arange(_SIZE, dtype=np.uint64) << np.uint64(40)
    for b in batches:
        for at in range(0, b.num_rows, 1024):
            part = b.slice(at, 1024)
            s = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint16).reshape(-1, _CHUNKS, 1, _PLACES).astype(np.uint64)
            kept = np.where(np.eye(_PLACES, dtype=bool), np.uint64(1 << 16), s)
            joined = np.zeros(kept.shape[:3], np.uint64)
            for p in range(_PLACES):
                joined = mixed(joined ^ kept[..., p])
            key = mixed(joined.reshape(-1, _SIZE) + slots)
            yield pa.RecordBatch.from_pydict({
                "key": key.ravel().view(np.int64), "node": np.repeat(part.column(0).to_numpy(), _SIZE),
                "slot": np.tile(np.arange(_SIZE, dtype=np.int8), part.num_rows)})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key stands in a neighbouring row too."""
    held = None
    for b in batches:
        if not b.num_rows:
            continue
        b = b if held is None else pa.Table.from_batches([held, b]).combine_chunks().to_batches()[0]
        key = b.column(0).to_numpy()
        same = np.concatenate([[key[0] == last if held is not None else False], key[1:] == key[:-1], [False]])
        last = key[-2] if len(key) > 1 else last if held is not None else key[-1] + 1
        yield b.slice(0, len(key) - 1).filter(pa.array((same[:-1] | same[1:])[:-1]))
        held = b.slice(len(key) - 1)
    if held is not None:
        if held.column(0)[0].as_py() == last:
            yield held


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between different components among the rows of one key and pair of blocks.

    A pair is looked at only under the first key that it shares, so once in
    all, and confirmed here on the full shingle sets.  One link from a node to
    each other component is given: more would not change the groups.
    """
    def links(rows: pa.Table) -> pa.RecordBatch:
        slot, home = rows["slot"][0].as_py(), rows["home"].to_numpy()
        node, component = rows["node"].to_numpy(), rows["component"].to_numpy()
        s = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(-1, _SIZE)
        own = [x.view(np.uint64) for x in rows["shingles"].to_numpy()]
        size = np.array([len(x) for x in own])
        _, back, count = np.unique(component, return_inverse=True, return_counts=True)
        main = back == count.argmax()
        out = []
        for i in np.flatnonzero(~main).tolist():  # every pair sought has a node outside the largest component
            other = (back != back[i]) & (main | (np.arange(len(node)) > i))
            other &= (4 * size >= 3 * size[i]) & (3 * size <= 4 * size[i])
            if home[0] != home[-1]:
                other &= home != home[i]
            j = np.flatnonzero(other)
            equal = s[j] == s[i]
            j, equal = j[near := equal.sum(1) >= _LEAST_EQUAL], equal[near].reshape(-1, _CHUNKS, _PLACES)
            full, at = equal.sum(2), np.arange(len(j))
            chunk = (full >= _PLACES - 1).argmax(1)
            left_out = np.where(full[at, chunk] == _PLACES, 0, equal[at, chunk].argmin(1))
            j = j[chunk * _PLACES + left_out == slot]
            if len(j):
                others = np.concatenate([own[k] for k in j.tolist()])
                found = own[i][np.minimum(np.searchsorted(own[i], others), len(own[i]) - 1)] == others
                both = np.add.reduceat(found.astype(np.int64), np.cumsum(size[j]) - size[j])
                j = j[100 * both >= PERCENT * (size[i] + size[j] - both)]
                out += [(node[i], node[k]) for k in j[np.unique(back[j], return_index=True)[1]].tolist()]
        a, b = zip(*out) if out else ((), ())
        return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    held: list[pa.RecordBatch] = []
    for b in batches:
        if not b.num_rows:
            continue
        groups = np.column_stack([b.column(i).to_numpy() for i in (0, 1, 2)])
        ends = np.append(np.flatnonzero((groups[1:] != groups[:-1]).any(1)) + 1, b.num_rows)
        if held and any(held[0].column(i)[0] != b.column(i)[0] for i in (0, 1, 2)):
            yield links(pa.Table.from_batches(held))
            held = []
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            held.append(b.slice(start, end - start))
            if end < b.num_rows:
                yield links(pa.Table.from_batches(held))
                held = []
    if held:
        yield links(pa.Table.from_batches(held))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    near = 100 * both >= PERCENT * (F.size("x") + F.size("y") - both)
    return pairs.join(one, "a").join(other, "b").filter(near).select("a", "b")


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``doc``, each with a key ``row`` of its own: ids may be null or repeat."""
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")


def near_duplicates(docs: DataFrame, block: int = _BLOCK) -> DataFrame:
    """Group documents (``doc_id`` integer, ``text``) linked by a Jaccard similarity of 0.75 or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` of the
    group) and ``kept`` (true for one row of the group, which has that id).  A null text, or one
    without words, is a group of its own; a text of fewer than five words has them all
    as one shingle.  Repeated rows each give a row of one group; a null id comes after all
    others; other columns are ignored.
    """
    return _grouped(_numbered(docs.select("doc_id", "text")), block).drop("row")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that :func:`near_duplicates` keeps: one of each group."""
    rows = _numbered(docs)
    return rows.join(_grouped(rows).filter("kept").select("row"), "row", "left_semi").select("doc.*")


def _grouped(rows: DataFrame, block: int = _BLOCK) -> DataFrame:
    """:func:`near_duplicates` of numbered rows, with their keys."""
    docs = rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").alias("text"))
    described = written(docs.mapInArrow(
        _describe, "row bigint, doc_id bigint, n_shingles bigint, set_id bigint, signature binary"), "signatures")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("least")
    classes = described.filter("n_shingles > 0").groupBy("set_id", "n_shingles").agg(
        F.min("row").alias("node"), F.first("signature").alias("signature"), least)
    nodes = written(classes, "nodes")
    keys = nodes.select("node", "signature").mapInArrow(_keys, "key bigint, node bigint, slot tinyint")
    members = written(keys.repartition("key").sortWithinPartitions("key").mapInArrow(
        _shared, "key bigint, node bigint, slot tinyint"), "members")

    # Shingle sets of nodes that share a key with another.
    wanted = members.select(F.col("node").alias("row")).distinct()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for a, z, data, offsets in text_blocks(text_column(b)):
                sets = _sets(data, offsets)
                yield pa.RecordBatch.from_pydict({
                    "node": text_column(b, "row").slice(a, z - a),
                    "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})

    sets = written(docs.select("row", "text").join(wanted, "row").mapInArrow(collect, "node bigint, shingles array<bigint>"), "shingles")

    # Each node against the leader of each of its keys.
    crowd = members.join(members.groupBy("key").agg(F.count("*").alias("crowd")), "key").groupBy("node").agg(F.sum("crowd").alias("crowd"))
    leaders = members.join(crowd, "node").groupBy("key").agg(F.max_by("node", F.struct("crowd", -F.col("node"))).alias("b"))
    stars = members.join(leaders, "key").filter("node <> b").select(F.col("node").alias("a"), "b").distinct()
    links = written(_confirmed(stars, sets), "links")
    groups = components(links)

    # Pairs that share a key and are still apart.  Of two nodes, one was the leader.
    placed = (members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
              .join(nodes.select("node", "n_shingles"), "node"))
    open_keys = placed.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.min("component").alias("x"), F.max("component").alias("y"))
    open_keys = open_keys.filter("n > 2 and x < y").select("key", F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    apart = (placed.join(open_keys, "key").withColumn("home", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("away", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .join(nodes.select("node", "signature"), "node").join(sets, "node")
             .select("key", F.least("home", "away").alias("low"), F.greatest("home", "away").alias("high"),
                     "home", "slot", "node", "component", "signature", "shingles"))
    rest = (apart.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "home")
            .mapInArrow(_apart, "a bigint, b bigint"))
    groups = components(links.union(rest))

    classes = written(nodes.join(groups, "node", "left").select(
        "set_id", "n_shingles", "least", F.coalesce("component", "node").alias("component")), "classes")
    first = classes.groupBy("component").agg(F.min("least").alias("first"))
    classes = classes.join(first, "component").select("set_id", "n_shingles", "first")
    alone = F.col("first").isNull()
    return described.drop("signature").join(classes, ["set_id", "n_shingles"], "left").select(
        "row", "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_corpus(spark, folder, "documents"))
