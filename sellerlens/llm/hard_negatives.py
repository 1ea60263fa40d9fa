"""Hard negatives: rows that score close to an anchor's positives but have another label.

Scores are inner products of whole numbers, computed by the method of the Four
Russians. For each group of eight dimensions, a table has the sum of every subset of an
anchor's components. The components of the other rows are stored bit plane by bit plane:
one byte holds a bit of each of the eight components, and is the place in the table.
Adding what the tables give, and doubling from plane to plane, yields the exact score.

Every block of anchors meets every block of rows. The first pass finds the anchors'
positives, the second their negatives; only the best of each block leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.common import stored
from sellerlens.llm.whitening import finite

#: Rows and anchors that meet in one step.
BLOCK_ROWS = 8_192
BLOCK_ANCHORS = 512
#: Components times SCALE are rounded down to whole numbers; larger ones than MAX_CODE don't take part.
SCALE = 256
MAX_CODE = 1 << 24

_NONE = np.iinfo(np.int64).min


def bit_planes(codes: np.ndarray, planes: int) -> np.ndarray:
    """(row, plane, byte): the bits of each row's components, eight components a byte; the last plane has the signs."""
    codes = np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))
    return np.stack([np.packbits(codes >> p & 1, axis=1, bitorder="little") for p in range(planes)], axis=1)


def codes_of(bits: np.ndarray) -> np.ndarray:
    """The components that bit_planes() stored, with zeros up to a multiple of eight."""
    ones = np.unpackbits(bits, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(bits.shape[1])
    weights[-1] *= -1
    return np.einsum("npd,p->nd", ones, weights)


def subset_sums(codes: np.ndarray) -> np.ndarray:
    """(group, byte, anchor): the sum of those of the group's eight components whose bits the byte has."""
    anchors, size = codes.shape
    wide = size * int(np.abs(codes).max(initial=1)) ** 2 * 4 >= 1 << 31
    groups = codes.T.reshape(-1, 8, anchors).astype(np.int64 if wide else np.int32)
    tables = np.zeros((len(groups), 256, anchors), groups.dtype)
    for bit in range(8):
        tables[:, 1 << bit:2 << bit] = tables[:, :1 << bit] + groups[:, bit, None]
    return tables


def scores(bits: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """(row, anchor): the exact inner products."""
    total = np.zeros((len(bits), tables.shape[2]), tables.dtype)
    found = np.empty((min(len(bits), 1024), tables.shape[2]), tables.dtype)
    for start in range(0, len(bits), 1024):
        part, own = bits[start:start + 1024], total[start:start + 1024]
        for plane in range(bits.shape[1] - 1, -1, -1):
            own += own
            for group, table in enumerate(tables):
                np.take(table, part[:, plane, group], axis=0, out=found[:len(part)], mode="clip")
                own += found[:len(part)]
            if plane == bits.shape[1] - 1:
                np.negative(own, out=own)
    return total


def _packer(planes: int, size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, codes = batch.column(2), np.zeros((len(batch), size), np.int64)
            lengths = lists.value_lengths().to_numpy()
            codes[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
            bits = bit_planes(codes, planes)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(map(bytes, bits), pa.binary())], names=["id", "label", "bits"])
    return pack


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with all rows of the task, by rising id."""
    rows = pa.Table.from_batches(batches).sort_by([("id", "ascending"), ("bits", "ascending")]) if (batches := list(batches)) else []
    if len(rows):
        columns = [rows.column(c).combine_chunks() for c in rows.column_names if c != "bits"]
        whole = b"".join(rows.column("bits").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [*(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns), pa.array([whole])],
            names=[*(c for c in rows.column_names if c != "bits"), "bits"])


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """The rows dealt into blocks of about ``size``, each of them one row, and the number of blocks."""
    number = max(1, -(-rows.count() // size))
    kinds = ", ".join(f"{f.name} {'binary' if f.name == 'bits' else f'array<{f.dataType.simpleString()}>'}" for f in rows.schema)
    return stored(rows.repartition(number).mapInArrow(_gather, kinds).withColumn("block", F.spark_partition_id()), name), number


def _meet(blocks: DataFrame, number: int, anchors: DataFrame, compare: Callable, planes: int, kinds: str) -> DataFrame:
    """Every block of rows with every block of anchors; each block of rows has a key of its own."""
    left = anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in anchors.columns if c != "block"],
                          F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias("block"))
    right = blocks.select("block", "id", "label", "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            for row in range(len(batch)):
                value = {n: batch.column(i).slice(row, 1) for i, n in enumerate(names) if n != "block"}
                arrays = {n: np.frombuffer(v[0].as_buffer(), np.uint8) if n.endswith("bits") else v.flatten() for n, v in value.items()}
                for side in ("", "anchor_"):
                    arrays[f"{side}bits"] = arrays[f"{side}bits"].reshape(len(arrays[f"{side}id"]), planes, -1)
                yield from compare(arrays)
    return (right.repartition(2 * number, "block").join(left.repartition(2 * number, "block"), "block")
            .mapInArrow(run, kinds))


def _ranked(score: np.ndarray) -> np.ndarray:
    """(anchor, row) numbers that rise with the score, and at equal scores with a smaller place of the row."""
    rows = len(score)
    return score.T.astype(np.int64) * rows + np.arange(rows - 1, -1, -1)


def _positives(k: int):
    def compare(at: dict) -> Iterator[pa.RecordBatch]:
        ids, labels, anchor_ids, anchor_labels = (at[c].to_numpy() for c in ("id", "label", "anchor_id", "anchor_label"))
        for label in np.unique(anchor_labels):
            rows, anchors = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
            if not len(rows):
                continue
            ranked = _ranked(scores(at["bits"][rows], subset_sums(codes_of(at["anchor_bits"][anchors]))))
            ranked[anchor_ids[anchors][:, None] == ids[rows]] = _NONE
            if k < len(rows):
                ranked = np.partition(ranked, len(rows) - k, axis=1)[:, -k:]
            anchor, place = np.nonzero(ranked != _NONE)
            score, back = np.divmod(ranked[anchor, place], len(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor_ids[anchors][anchor], ids[rows][len(rows) - 1 - back], score)],
                names=["anchor_id", "positive_id", "positive_score"])
    return compare


def _negatives(k: int, low: int, high: int):
    def compare(at: dict) -> Iterator[pa.RecordBatch]:
        ids, labels, anchor_ids, anchor_labels = (at[c].to_numpy() for c in ("id", "label", "anchor_id", "anchor_label"))
        wanted, rows = at["anchor_wanted"], len(ids)
        ranked = _ranked(scores(at["bits"], subset_sums(codes_of(at["anchor_bits"]))))
        ranked[anchor_labels[:, None] == labels] = _NONE
        ranked.sort(axis=1)
        found = []
        for anchor, own in enumerate(ranked):
            positive = wanted[anchor].values.to_numpy()
            ends = np.searchsorted(own, (high * positive // 100 + 1) * rows)
            starts = np.searchsorted(own, np.maximum(-(-low * positive // 100) * rows, _NONE + 1))
            for p, start, end in zip(positive, np.maximum(starts, ends - k), ends):
                if start < end:
                    found.append((np.full(end - start, anchor), np.full(end - start, p), own[start:end]))
        if found:
            anchor, positive, best = map(np.concatenate, zip(*found))
            score, back = np.divmod(best, rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor_ids[anchor], positive, ids[rows - 1 - back], score)],
                names=["anchor_id", "positive_score", "negative_id", "negative_score"])
    return compare


def _best(rows: DataFrame, k: int, group: list[str], score: str, key: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), key))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """The best ``negatives`` for each of the ``positives`` nearest rows with an anchor's own label.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. Anchors are the rows that meet ``is_anchor``. A negative has another
    label and scores from ``low`` to ``high`` percent of the positive; higher scores come
    first, ties by smaller key. Scores are of components times SCALE, rounded down.

    Rows with a null key or label, or a null vector, or one that has null, non-finite or
    huge components, take no part. Shorter vectors count as if they went on with zeros.
    Repeated rows count once; an anchor's key never stands for its own positive.
    """
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & finite(F.col(vector), MAX_CODE / SCALE)
    codes = rows.filter(usable).select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                       x.alias("codes"), is_anchor.alias("is_anchor"))
    size, largest = codes.agg(F.max(F.size("codes")), F.max(F.array_max(F.transform("codes", lambda c: F.greatest(c, -c - 1))))).first()
    planes = int(largest or 0).bit_length() + 1
    packed = codes.select("id", "label", "codes").mapInArrow(_packer(planes, size or 8), "id long, label long, bits binary").distinct()
    blocks, number = _blocks(packed, BLOCK_ROWS, "vector_blocks")
    chosen = (codes.filter("is_anchor").select("id", "label", "codes")
              .mapInArrow(_packer(planes, size or 8), "id long, label long, bits binary")
              .groupBy("id").agg(F.min(F.struct("label", "bits")).alias("first")).select("id", "first.*"))
    chosen = stored(chosen, "anchors")
    near = _meet(blocks, number, _blocks(chosen, BLOCK_ANCHORS, "anchor_blocks")[0], _positives(positives), planes,
                 "anchor_id long, positive_id long, positive_score long")
    near = stored(_best(near, positives, ["anchor_id"], "positive_score", "positive_id").drop("rank"), "positives")
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("wanted"))
    asked = _blocks(chosen.join(wanted, "id").select("id", "label", "wanted", "bits"), BLOCK_ANCHORS, "asking_blocks")[0]
    far = _meet(blocks, number, asked, _negatives(negatives, low, high), planes,
                "anchor_id long, positive_score long, negative_id long, negative_score long")
    far = _best(far, negatives, ["anchor_id", "positive_score"], "negative_score", "negative_id")
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
