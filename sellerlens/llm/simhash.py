"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

The binary Golay code maps every 23-bit word to the one codeword within 3 bits.
A fingerprint of 64 bits is cut into three segments of 22, 21 and 21 bits, padded
with zeros. If two fingerprints differ in at most 4 bits, some two segments hold
at most 2 of the differences together (pigeonhole), so some word lies at most one
flip from either fingerprint's segment pair. The keys of a fingerprint are thus
the codeword indices of each segment pair and of its one-flip neighbours: close
fingerprints share a key. Those that share one are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sellerlens.llm.common import look_up, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: (shift, bits) of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011
#: Larger groups of fingerprints with one key are compared block by block.
BLOCK_ROWS = 1024

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_FOLD = bytes.maketrans(_UPPER, _LOWER)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half the hashes of all word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[shingle_words - 1:] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], dtype="<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def fingerprints(text: pa.Array) -> pa.Array:
    return pa.array(np.array([fingerprint(x) for x in text.to_pylist()], np.uint64).view(np.int64))


def _codewords() -> np.ndarray:
    """For each 23-bit word, the index of the codeword within 3 bits."""
    rests = np.arange(1 << 23, dtype=np.uint32)
    for bit in range(22, 10, -1):
        rests ^= np.where(rests >> np.uint32(bit) & 1, np.uint32(GENERATOR << (bit - 11)), np.uint32(0))
    flips = np.zeros(1 << 11, np.uint32)  # the error of up to 3 bits that leaves each rest
    one = 1 << np.arange(23, dtype=np.uint32)
    two = (one[:, None] | one).ravel()
    errors = (two[:, None] | one).ravel()
    flips[rests[errors]] = errors
    return ((np.arange(1 << 23, dtype=np.uint32) ^ flips[rests]) >> np.uint32(11)).astype(np.uint16)


_TABLE: list[np.ndarray] = []


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for every distinct key of every fingerprint (uint64)."""
    if not _TABLE:
        _TABLE.append(_codewords())
    table, near = _TABLE[0], []
    for shift, bits in SEGMENTS:
        part = (prints >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.uint32)
        flips = np.concatenate([[0], 1 << np.arange(bits)]).astype(np.uint32)
        near.append(table[part[:, None] ^ flips].astype(np.int64))
    rows, keys = [], []
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        both = np.concatenate([near[a] << 12 | near[b][:, :1], near[a][:, :1] << 12 | near[b][:, 1:]], axis=1)
        both.sort(axis=1)
        new = np.ones(both.shape, bool)
        new[:, 1:] = both[:, 1:] != both[:, :-1]
        rows.append(np.nonzero(new)[0])
        keys.append(both[new] | pair << 24)
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for start in range(0, len(prints), 2000):
            part = prints[start:start + 2000]
            rows, keys = golay_keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], names=["key", "print"])


def _smallest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node that the links (a, b) connect it to."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all():
            return label


def links(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between close fingerprints of equal key, rows sorted by key.

    Each group yields a forest that connects what its close pairs connect, with
    fewer links than rows, not every close pair.
    """
    left, right, step = [], [], 1
    at = np.flatnonzero(keys[1:] == keys[:-1])
    while len(at):
        close = np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_distance
        left.append(at[close])
        right.append(at[close] + step)
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
    if not left:
        return prints[:0], prints[:0]
    label = _smallest(len(keys), np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero((label != np.arange(len(keys))) & (prints != prints[label]))
    return prints[moved], prints[label[moved]]


def _compare(max_distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.empty(0, np.int64), np.empty(0, np.int64))  # rows of a group that may go on in the next batch
        for batch in chain(batches, [None]):
            if batch is None:
                groups, prints, cut = *kept, len(kept[0])
            else:
                groups = np.concatenate([kept[0], batch.column(0).to_numpy()])
                prints = np.concatenate([kept[1], batch.column(1).to_numpy()])
                cut = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            kept = groups[cut:], prints[cut:]
            a, b = links(groups[:cut], prints[:cut], max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return compare


def close_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``print`` at most ``max_distance`` (4 or less) bits apart.

    A key shared by more than BLOCK_ROWS fingerprints is dealt into blocks, and
    every two blocks meet in a group of their own, so no group outgrows a task.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}")
    keyed = stored(prints.mapInArrow(_with_keys, "key long, print long"), "golay_keys")
    large = stored(keyed.groupBy("key").count().filter(F.col("count") > BLOCK_ROWS)
                   .select("key", F.ceil(F.col("count") * 2 / BLOCK_ROWS).cast("int").alias("blocks")), "large_keys")
    block, other = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"), F.col("other")
    dealt = (look_up(keyed, large, ["key"]).withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.when(F.col("blocks") == 1, F.col("key")).otherwise(
                 # keys take 26 bits, a pair of blocks the rest
                 F.col("key") + (1 + F.greatest(block, other).cast("long") * F.col("blocks") + F.least(block, other)) * (1 << 26)
             ).alias("group"), "print"))
    return (dealt.repartition("group").sortWithinPartitions("group")
            .mapInArrow(_compare(max_distance), "a long, b long"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reachable.

    Each round links every node to the smallest of its neighbours and itself,
    then passes those on, and ends when nothing changes; the links are written to
    the shared folder each round. Groups shrink to stars in a number of rounds
    that grows with the logarithm of their size.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # each node's larger neighbours, and the node itself, go to its smallest neighbour
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        large = stored(large.distinct(), "links")
        # then a node's smaller neighbours do
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
                 .union(least.select("a", F.col("least").alias("b"))))
        after = stored(small.distinct(), "links")
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            break
        edges = after
    return (after.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: key, print (long) and component_id, the smallest key of its group.

    Documents are linked if their fingerprints differ in at most ``max_distance``
    bits; a group is all that links reach. A null or empty text has the
    fingerprint 0 and is linked like any other. No rows give no rows.
    """
    prints = stored(docs.select(F.col(key), fingerprints(F.col(text)).alias("print")), "prints")
    first = stored(prints.groupBy("print").agg(F.min(key).alias("first")), "distinct_prints")
    groups = stored(components(close_links(first.select("print"), max_distance)), "groups")
    member = first.join(groups.withColumnRenamed("node", "print"), "print", "left")
    member = member.withColumn("component", F.coalesce("component", "print"))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = stored(member.join(smallest, "component").select("print", "component_id"), "classes")
    return look_up(prints, classes, ["print"])


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose group has a smaller key."""
    copies = near_duplicates(docs, key, text).filter(F.col(key) != F.col("component_id")).select(key)
    return docs.join(copies, key, "left_anti").select(*docs.columns)
