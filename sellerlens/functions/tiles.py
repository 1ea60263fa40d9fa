"""Exact equal-count tiles (SQL ``NTILE``) without a single-partition window.

``ntile(n).over(Window.orderBy(...))`` moves every row to one task. A tile is also all
that lies between two keys of the sort order, so it is enough to know the ``tiles - 1``
keys at which the next tile starts: each row then finds its tile by comparing itself with
them, and no row is shuffled or numbered. The keys are selected by counting: cut the order at keys of a
sample, count the rows of each part, go on with the parts that hold a wanted place, and
sort what is left once it is small.

Where rows need a place of their own instead of a tile, the order is cut into buckets
that many tasks number side by side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Buckets that a sort key is cut into, whatever the cluster's size: the plan stays the same.
BUCKETS = 64
#: Keys that the driver sorts itself.
SORTED_KEYS = 50_000


def _after(cols: list[str], descending: list[bool], cut) -> Column:
    """True when a row's key sorts at or after the literal key ``cut`` (NULL first)."""
    cond = F.lit(True)
    for c, d in reversed(list(zip(cols, descending))):
        r, v = F.col(c), cut[c]
        if v is None:
            ahead, same = r.isNotNull(), r.isNull()
        else:
            lit = F.lit(v)
            ahead = r.isNotNull() & ((r < lit) if d else (r > lit))
            same = r.isNotNull() & (r == lit)
        cond = ahead | (same & cond)
    return cond


def _cut_points(df: DataFrame, keys: dict[str, tuple[list[str], list[bool]]], n_buckets: int,
                total: int, sample_per_bucket: int, seed: int) -> dict[str, list]:
    """For each named key (columns, descending flags): the keys that split a
    seeded sample into ``n_buckets`` runs (fewer than n_buckets rows per key).

    One sample serves every key and all cut keys come back in a single job.
    """
    fraction = min(1.0, n_buckets * sample_per_bucket / max(total, 1))
    needed = list(dict.fromkeys(c for cols, _ in keys.values() for c in cols))
    sample = df.select(*needed)
    if fraction < 1.0:
        sample = sample.sample(fraction=fraction, seed=seed)
    picks = []
    for i, (cols, desc) in enumerate(keys.values()):
        order = [F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_first() for c, d in zip(cols, desc)]
        picks.append(
            sample.withColumn("_i", F.row_number().over(Window.orderBy(*order)) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
            .filter((F.col("_i") > 0) & ((F.col("_i") * n_buckets) % F.col("_n") < n_buckets))
            .withColumn("_b", F.floor(F.col("_i") * n_buckets / F.col("_n")).cast("int"))
            .dropDuplicates(["_b"])
            .select(F.lit(i).alias("_k"), "_b", F.struct(*needed).alias("_cut")))
    stacked = picks[0]
    for more in picks[1:]:
        stacked = stacked.unionByName(more)
    found: dict[int, list] = {i: [] for i in range(len(keys))}
    for row in stacked.orderBy("_k", "_b").collect():
        found[row["_k"]].append(row["_cut"])
    return {name: found[i] for i, name in enumerate(keys)}


def _bucket_of(cols: list[str], descending: list[bool], cuts: list) -> Column:
    """Bucket of a row: the number of sorted ``cuts`` at or before its key.

    A balanced search over the cut keys, so each row makes about log2 of the
    bucket count comparisons and the expression nests only that deep.
    """
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(_after(cols, descending, cuts[mid - 1]), search(mid, hi)).otherwise(search(lo, mid - 1))
    return search(0, len(cuts))


def key_buckets(df: DataFrame, cols: list[str], descending: list[bool] | None = None,
                buckets: int | None = None, sample_per_bucket: int = 200, seed: int = 11) -> Column:
    """A bucket number (0..buckets-1) that rises with the sort key ``cols``.

    Boundaries are keys of a seeded sample, so buckets hold similar row counts
    even when one value of the leading column holds most rows.
    """
    descending = descending or [False] * len(cols)
    n_buckets = buckets or BUCKETS
    total = df.count()
    cuts = _cut_points(df, {"key": (cols, descending)}, n_buckets, total, sample_per_bucket, seed)
    return _bucket_of(cols, descending, cuts["key"])


def _sorted(keys: Iterable[Row], cols: list[str], descending: list[bool]) -> list[Row]:
    """Keys in Spark's order: nulls first, or last where descending."""
    keys = list(keys)
    for c, d in reversed(list(zip(cols, descending))):
        keys.sort(key=lambda r: (r[c] is not None, r[c]), reverse=d)
    return keys


def keys_at(df: DataFrame, cols: list[str], descending: list[bool], places: Iterable[int], tolerance: int = 0,
            buckets: int = BUCKETS, sorted_keys: int | None = None, sample_per_bucket: int = 200) -> dict[int, Row]:
    """The sort keys at the given places (from 0) of the order of ``df``, by place.

    Each round counts the rows between keys of a sample and keeps those of the parts that
    hold a wanted place, about a sixteenth for four places. Up to ``sorted_keys`` rows
    are then sorted on the driver. With ``tolerance`` a key may be that many places off,
    which saves rounds. Keys should be unique.
    """
    sorted_keys = sorted_keys or SORTED_KEYS
    rows, n, found = df.select(*cols), df.count(), {}
    wanted = {p: p for p in places if 0 <= p < n}  # place -> place among the rows that are left
    seed = 11
    buckets = max(buckets, 4 * len(wanted))
    while wanted and n > max(sorted_keys, 16 * len(wanted)):
        cuts = _cut_points(rows, {"key": (cols, descending)}, buckets, n, sample_per_bucket, seed)["key"]
        bucket = _bucket_of(cols, descending, cuts)
        sizes = dict(rows.groupBy(bucket).count().collect())
        kept, left, start, dropped = [], {}, 0, 0
        for b in range(len(cuts) + 1):
            size = sizes.get(b, 0)
            inside = {p: at - dropped for p, at in wanted.items() if start <= at < start + size}
            if inside and b and (size <= tolerance or (size == n and len(set(cuts)) == 1)):  # near enough, or all keys are equal
                found |= dict.fromkeys(inside, cuts[b - 1])
                inside = {}
            if inside:
                kept.append(b)
                left |= inside
            else:
                dropped += size
            start += size
        rows, n, wanted, seed = rows.filter(bucket.isin(kept)), n - dropped, left, seed + 1
    if wanted:
        keys = _sorted(rows.collect(), cols, descending)
        found |= {p: keys[at] for p, at in wanted.items()}
    return found


def _starts(n: int, tiles: int) -> list[int]:
    """Where the tiles after the first start among ``n`` rows; larger tiles come first."""
    return [t * (n // tiles) + min(t, n % tiles) for t in range(1, tiles)]


def _reaches(cols: list[str], descending: list[bool], cut: Column) -> Column:
    """True when a row's key sorts at or after the struct ``cut``; a null ``cut`` is never reached."""
    cond = F.lit(True)
    for c, d in reversed(list(zip(cols, descending))):
        row, key = F.col(c), cut[c]
        ahead = (row < key) | (row.isNull() & key.isNotNull()) if d else (row > key) | (row.isNotNull() & key.isNull())
        cond = F.coalesce(ahead, F.lit(False)) | (row.eqNullSafe(key) & cond)
    return cut.isNotNull() & cond


def add_tiles(df: DataFrame, specs: dict[str, list[tuple[str, bool]]], tiles: int = 5,
              group_by: list[str] | None = None, tolerance: float = 0.0, **selection) -> DataFrame:
    """Add one exact tile column per entry of ``specs`` (name -> key).

    Each key lists (column, descending) pairs forming a total order (end with
    a unique column). ``group_by`` forms tiles within each group (NULL is a
    group of its own), like ``ntile`` over ``Window.partitionBy(group_by)``;
    every group that the driver can't sort is searched by itself. ``tolerance`` is the
    share of a group's rows by which a tile may start too early. ``df`` is read several
    times, so it should be materialized. ``selection`` goes to keys_at().
    """
    group_by = list(group_by or [])
    keys = {name: ([c for c, _ in key], [d for _, d in key]) for name, key in specs.items()}
    needed = list(dict.fromkeys([*group_by, *(c for cols, _ in keys.values() for c in cols)]))
    sizes = {tuple(r[g] for g in group_by): r["count"] for r in df.groupBy(*group_by).count().collect()}
    groups: dict[tuple, list[Row]] = {}
    if sum(sizes.values()) <= selection.get("sorted_keys", SORTED_KEYS):  # one pass gets the keys of all groups and tiles
        for row in df.select(*needed).collect():
            groups.setdefault(tuple(row[g] for g in group_by), []).append(row)
    cuts = []
    for group, n in sizes.items():
        places, found = _starts(n, tiles), []
        for cols, desc in keys.values():
            if group in groups:
                own = _sorted(groups[group], cols, desc)
                at = {p: own[p] for p in places if p < n}
            else:
                mine = df
                for g, value in zip(group_by, group):
                    mine = mine.filter(F.col(g).eqNullSafe(F.lit(value)))
                at = keys_at(mine, cols, desc, places, int(tolerance * n), **selection)
            found += [tuple(at[p][c] for c in cols) if p in at else None for p in places]
        cuts.append((*group, *found))
    kinds = {f.name: f.dataType for f in df.schema}
    names = [(name, f"_cut_{i}_{t}") for i, name in enumerate(keys) for t in range(1, tiles)]
    schema = StructType([StructField(f"_cut_{g}", kinds[g]) for g in group_by]
                        + [StructField(cut, StructType([StructField(c, kinds[c]) for c in keys[name][0]])) for name, cut in names])
    if group_by:
        table = df.sparkSession.createDataFrame(cuts, schema)
        same = F.lit(True)
        for g in group_by:
            same = same & F.col(g).eqNullSafe(F.col(f"_cut_{g}"))
        joined, cut_of = df.join(table, same), {cut: F.col(cut) for _, cut in names}
    else:
        joined, cut_of = df, {}
        for (name, cut), key in zip(names, cuts[0] if cuts else [None] * len(names)):
            fields = [F.lit(v).cast(kinds[c]).alias(c) for c, v in zip(keys[name][0], key or ())]
            cut_of[cut] = F.struct(*fields) if key else None
    tile = {name: F.lit(1) for name in keys}
    for name, cut in names:
        if cut_of[cut] is not None:
            tile[name] = tile[name] + _reaches(*keys[name], cut_of[cut]).cast("int")
    return joined.select(*df.columns, *[c.alias(name) for name, c in tile.items()])


def add_tile(df: DataFrame, key: list[tuple[str, bool]], name: str, tiles: int = 5,
             group_by: list[str] | None = None, **selection) -> DataFrame:
    """Add column ``name``: the exact tile of each row under ``key`` (see :func:`add_tiles`)."""
    return add_tiles(df, {name: key}, tiles, group_by, **selection)


def add_positions(df: DataFrame, group: str, key: list[tuple[str, bool]], name: str) -> DataFrame:
    """Add column ``name``: each row's place (from 1) in its group (NULL is one too) under ``key``.

    Equal to ``row_number`` over the group, but a large group is numbered in many
    tasks. ``key`` is as for :func:`add_tiles`, and ``df`` should be materialized too.
    """
    cols, desc = [c for c, _ in key], [d for _, d in key]
    order = [F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_first() for c, d in key]
    placed = df.withColumn("_bucket", key_buckets(df, [group, *cols], [False, *desc]))
    before = Window.partitionBy("_group").orderBy("_bucket_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_bucket_of")).agg(F.count("*").alias("_rows"))
               .select("_group", "_bucket_of", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    local = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return (placed.withColumn("_local", local)
            .join(offsets, (F.col("_bucket") == F.col("_bucket_of")) & F.col(group).eqNullSafe(F.col("_group")))
            .select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name)))
