"""Sampled SentencePiece segmentations without replacement, and decoding.

A text has many segmentations into pieces of a vocabulary. Their probabilities come
from a unigram model: a piece weighs 1 / (its rank + 10) to the power ``alpha``, ranks
being the order in which the vocabulary took its pieces in. Gumbel noise on the log
probabilities turns the k largest into a sample of k distinct segmentations. They are
found by best-first search over the lattice: a region of the search is all paths with
a common start, its bound is the largest noisy score in it, and taking the best path
out of a region splits the rest by the first piece that differs.

Pieces never cross from a word to the next one's space, so lattices are built per word
and kept. The noise is seeded by the row key: a row always gets the same sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ALPHA = 0.5
#: Ways to cut a text, finest first: into words, punctuation (with the two characters that
#: some pieces join to it) and line breaks, or at spaces only. A vocabulary gets the first
#: whose edges no piece crosses; spaces belong to what follows them.
CUTS = (r" *[^\W_²]+|\n| *(?:[^\w \n]|[_²])+| +", r" *[^ ]+| +")
#: A task starts its store of lattices anew beyond this many edges.
MAX_EDGES = 5_000_000
#: Regions of the search whose log probability is lower by this than the likeliest's are out of reach.
REACH = 100.0
#: Characters of text that are worked on together.
TOGETHER = 400_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The pieces by id, with spaces for the word mark; ``single`` has the ids of the 256 bytes."""

    pieces: list[str]
    single: list[int]
    hidden: frozenset[int]
    cut: str


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the vocabulary of a SentencePiece model with byte fallback."""
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(sp.get_piece_size())
    single = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if sp.unk_id() in single:
        raise ValueError(f"{model_file} has no byte pieces")
    hidden = {i for i in ids if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)}
    hidden.update(single)
    pieces = [sp.id_to_piece(i).replace("▁", " ") for i in ids]
    for cut in CUTS:
        if all(i in hidden or len(re.findall(cut, p)) == 1 for i, p in enumerate(pieces)):
            return Vocabulary(pieces, single, frozenset(hidden), cut)
    raise ValueError(f"{model_file} has pieces that go on after a space")


def _step(h: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hashes of strings that grow by a character each."""
    h = (h + codes + np.uint64(1)) * _BASE
    return h ^ h >> np.uint64(29)


def _extended(array: np.ndarray, size: int, more: np.ndarray) -> np.ndarray:
    """``array`` with ``more`` after its first ``size`` entries; moved to one of twice the size only when full."""
    end = size + len(more)
    if end > len(array):
        array, old = np.empty(max(end, 2 * len(array)), array.dtype), array
        array[:size] = old[:size]
    array[size:end] = more
    return array


class Lattices:
    """The lattices of the words seen so far, as arrays of edges.

    Node n has the edges from first[n] up to first[n + 1]: their running probability,
    piece, log probability given the node, and next node (-1 at the end of the word).
    """

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        whole = [(i, p) for i, p in enumerate(vocabulary.pieces) if i not in vocabulary.hidden]
        self.longest = max(len(p) for _, p in whole)
        self.tables = {}
        for n in range(1, self.longest + 1):
            # all starts of n characters, with the id of the piece that ends there or -1
            starts = {p[:n]: -1 for _, p in whole if len(p) >= n} | {p: i for i, p in whole if len(p) == n}
            hashes = np.zeros(len(starts), np.uint64)
            for at in range(n):
                hashes = _step(hashes, np.array([ord(p[at]) for p in starts], np.uint64))
            order = np.argsort(hashes)
            # the last entry is what a search beyond all others finds
            self.tables[n] = np.append(hashes[order], np.uint64(0)), np.append([*starts.values()], -1)[np.append(order, -1)]
        self.weight = (np.arange(len(vocabulary.pieces)) + 10.0) ** -alpha
        self.single, self.cut = np.array(vocabulary.single), vocabulary.cut
        self.clear()

    def clear(self) -> None:
        self.start: dict[str, int] = {}
        self.count = self.edges = 0
        self.first = np.zeros(1, np.int64)
        self.running, self.cond = np.zeros(0, np.float32), np.zeros(0, np.float32)
        self.piece, self.next = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def nodes(self, words: list[str]) -> np.ndarray:
        """The first node of each word; lattices that are missing are built."""
        if self.edges > MAX_EDGES:
            self.clear()
        known = self.count
        found = np.fromiter(map(self.start.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0).tolist()
        by_length: dict[int, list[str]] = {}
        for w in dict.fromkeys([words[i] for i in missing]):
            by_length.setdefault(len(w), []).append(w)
        parts = [self._build(n, some) for n, some in by_length.items()]
        if parts:
            counts, *edges = (np.concatenate(x) for x in zip(*parts))
            self.first = _extended(self.first, known + 1, self.edges + np.cumsum(counts))
            for name, x in zip(("running", "piece", "next", "cond"), edges):
                setattr(self, name, _extended(getattr(self, name), self.edges, x))
            self.edges += len(edges[0])
            found[missing] = [self.start[words[i]] for i in missing]
        return found

    def _build(self, n: int, words: list[str]) -> tuple[np.ndarray, ...]:
        base = self.count
        self.start.update(zip(words, range(base, base + n * len(words), n)))
        self.count += n * len(words)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, n).T.astype(np.uint64)
        mass = np.zeros((n + 1, len(words)))  # of all paths from each place to the end, up to a factor
        mass[n] = 1
        rank = np.zeros((n, len(words)), np.int64)  # how many edges a node has so far
        found = []
        for i in range(n - 1, -1, -1):
            on, h = np.arange(len(words)), np.zeros(len(words), np.uint64)
            for size in range(1, min(self.longest, n - i) + 1):
                h = _step(h, codes[i + size - 1, on])
                hashes, ids = self.tables[size]
                at = np.searchsorted(hashes[:-1], h)
                known = hashes[at] == h
                piece = ids[at]
                if size == 1 and not (known & (piece >= 0)).all():  # characters that are no piece are written as bytes
                    odd = np.flatnonzero(~known | (piece < 0))
                    c = codes[i, odd].astype(np.int64)
                    weight = self.weight[-1] ** (1 + (c > 0x7F) + (c > 0x7FF) + (c > 0xFFFF)) * mass[i + 1, odd]
                    mass[i, odd] += weight
                    found.append((odd * n + i, 1, np.where(c < 128, self.single[np.minimum(c, 127)], -c), weight, rank[i, odd]))
                    rank[i, odd] += 1
                whole = np.flatnonzero(known & (piece >= 0))
                if len(whole):
                    ends, piece = on[whole], piece[whole]
                    weight = self.weight[piece] * mass[i + size, ends]
                    mass[i, ends] += weight
                    found.append((ends * n + i, size, piece, weight, rank[i, ends]))
                    rank[i, ends] += 1
                on, h = on[known], h[known]
                if not len(on):
                    break
            share = mass[i].copy()
            for k in range(len(found) - 1, -1, -1):
                node, size, piece, weight, place = found[k]
                if len(node) and node[0] % n != i:
                    break
                found[k] = node, np.full(len(node), size), piece, weight / share[node // n], place
            if i % 8 == 0:  # only ratios count, so long words needn't underflow
                mass[i:i + self.longest] /= share
        counts = rank.T.ravel()
        begin = np.cumsum(counts) - counts
        node, size, piece, share, place = (np.concatenate(x) for x in zip(*found))
        order = np.empty(len(node), np.int64)
        order[begin[node] + place] = np.arange(len(node))
        node, size, piece, share = node[order], size[order], piece[order], share[order]
        running = share.copy()
        for place in range(1, int(counts.max())):
            at = begin[counts > place] + place
            running[at] += running[at - 1]
        running[begin + counts - 1] = 2.0  # the last edge takes what rounding leaves
        after = node + size
        return (counts, running.astype(np.float32), piece.astype(np.int32),
                np.where(after // n > node // n, -1, base + after).astype(np.int32), np.minimum(np.log(share), 0).astype(np.float32))

    def sample(self, nodes: np.ndarray, random: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A random path from each node to the end of its word: (place in nodes, node, edge), in text order.

        ``random`` seeds each place, so that a path doesn't depend on what is sampled with it.
        """
        places, at, steps, seeds = np.arange(len(nodes)), nodes, [], random
        while len(places):
            seeds = _mix(seeds)
            u = (seeds >> np.uint64(11)).astype(np.float64) / (1 << 53)
            edge = self.first[at]
            late = np.flatnonzero(self.running[edge] <= u)
            while len(late):
                edge[late] += 1
                late = late[self.running[edge[late]] <= u[late]]
            steps.append((places, at, edge))
            on = self.next[edge]
            go = on >= 0
            places, at, seeds = places[go], on[go], seeds[go]
        lengths = np.zeros(len(nodes), np.int64)
        for places, _, _ in steps:
            lengths[places] += 1
        begin = np.cumsum(lengths) - lengths
        node, edge = np.empty(lengths.sum(), np.int64), np.empty(lengths.sum(), np.int64)
        for step, (places, at, taken) in enumerate(steps):
            node[begin[places] + step], edge[begin[places] + step] = at, taken
        return np.repeat(np.arange(len(nodes)), lengths), node, edge


def _mix(x: np.ndarray) -> np.ndarray:
    """The next number of a splitmix64 sequence for each seed."""
    x = x + _BASE
    y = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    y = (y ^ y >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return y ^ y >> np.uint64(31)


@dataclass
class _Search:
    """The search for one text: its words' first nodes, the regions left and the paths taken.

    A region is (noisy bound, path, at, banned): the paths that share the first ``at``
    pieces of ``path`` and go on with an edge that isn't banned.
    """

    nodes: np.ndarray
    random: np.random.Generator
    regions: list[tuple]
    taken: list[tuple]


_NOTHING = np.zeros(0, np.int64)


def _options(lattices: Lattices, node: int, banned: tuple[int, ...]) -> tuple[list[int], np.ndarray]:
    """The edges of a node that aren't banned, and their probabilities."""
    edges = [e for e in range(lattices.first[node], lattices.first[node + 1]) if e not in banned]
    return edges, np.exp(lattices.cond[edges], dtype=np.float64)


def _fork(lattices: Lattices, s: _Search, region: tuple) -> tuple[tuple, np.ndarray]:
    """The path up to the piece where a region differs, with another piece there, and the nodes still to be sampled."""
    _, path, at, banned = region
    if path is None:
        return (_NOTHING, _NOTHING, _NOTHING), s.nodes
    place, node, edge = path
    edges, share = _options(lattices, node[at], banned)
    total = np.cumsum(share)
    chosen = edges[min(int(np.searchsorted(total, s.random.random() * total[-1], "right")), len(edges) - 1)]
    start = tuple(np.append(x[:at], y) for x, y in ((place, place[at]), (node, node[at]), (edge, chosen)))
    rest, on = s.nodes[place[at] + 1:], lattices.next[chosen]
    return start, np.append(on, rest) if on >= 0 else rest


def _split(lattices: Lattices, s: _Search, region: tuple, path: tuple, k: int) -> None:
    """Take ``path`` out of its region and add the best ``k`` of the regions that this leaves."""
    bound, before, first, banned = region
    cond = lattices.cond[path[2]].astype(np.float64)
    s.taken.append((bound, float(cond.sum()), path))
    if not len(cond):
        return
    reach = np.cumsum(cond)
    # noise from 53 random bits stays between -4 and 37, so later regions can't win
    last = max(first + 1, int(np.searchsorted(-reach, REACH - reach[first])) + 1)
    node, edge, cond, reach = path[1][first:last], path[2][first:last], cond[first:last], reach[first:last] - cond[first:last]
    with np.errstate(divide="ignore"):
        left = np.log(-np.expm1(cond))
        left[lattices.first[node + 1] - lattices.first[node] == 1] = -np.inf
        if before is not None:
            banned = (*banned, int(edge[0]))
            left[0] = np.log(_options(lattices, node[0], banned)[1].sum())
        mass = reach + left
        noisy = mass - np.log(np.exp(np.minimum(mass - bound, 700)) - np.log(s.random.random(len(mass))))
    for i in np.argsort(-noisy, kind="stable")[:k].tolist():
        if noisy[i] > -np.inf:
            out = banned if before is not None and i == 0 else (int(edge[i]),)
            s.regions.append((float(noisy[i]), path, first + i, out))


def sample_texts(lattices: Lattices, keys: list, texts: list[str | None], k: int) -> list[list[tuple]]:
    """For each text up to ``k`` distinct (edges' pieces, log probability, noisy score, log inclusion probability)."""
    cut = re.compile(lattices.cut)
    words = [cut.findall(f" {t}") if t else [] for t in texts]
    nodes = lattices.nodes([w for ws in words for w in ws])
    ends = np.cumsum([len(w) for w in words])
    searches = []
    for key, begin, end in zip(keys, [0, *ends[:-1].tolist()], ends.tolist()):
        random = np.random.Generator(np.random.PCG64(key & 0xFFFFFFFFFFFFFFFF))
        searches.append(_Search(nodes[begin:end], random, [(float(random.gumbel()), None, 0, ())], []))
    for _ in range(k):
        chosen = []
        for s in searches:
            if s.regions:
                best = max(range(len(s.regions)), key=lambda i: s.regions[i][0])
                chosen.append((s, region := s.regions.pop(best), *_fork(lattices, s, region)))
        if not chosen:
            break
        seeds = [np.uint64(s.random.integers(1 << 63)) + np.arange(len(rest), dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
                 for s, _, _, rest in chosen]
        place, node, edge = lattices.sample(np.concatenate([c[3] for c in chosen]), np.concatenate(seeds))
        cuts = np.searchsorted(place, np.cumsum([len(c[3]) for c in chosen])).tolist()
        offset = 0
        for (s, region, start, rest), begin, end in zip(chosen, [0, *cuts[:-1]], cuts):
            own = place[begin:end] - offset + len(s.nodes) - len(rest)
            offset += len(rest)
            _split(lattices, s, region, tuple(
                np.concatenate(x) for x in zip(start, (own, node[begin:end], edge[begin:end]))), k)
    found = []
    for s in searches:
        next_best = max((r[0] for r in s.regions), default=-np.inf)
        rows = []
        for noisy, log, (_, _, edge) in s.taken:
            gap = log - next_best
            # the chance that the noisy score exceeds the best one left out
            inclusion = 0.0 if gap > 4 else float(np.log(-np.expm1(-np.exp(gap)))) if gap > -30 else gap
            rows.append((lattices.piece[edge], log, noisy, inclusion))
        found.append(rows)
    return found


def _ids(pieces: np.ndarray, single: list[int]) -> np.ndarray:
    """Piece ids; a negative entry is a character to be written as bytes."""
    if not len(pieces) or pieces.min() >= 0:
        return pieces
    return np.concatenate([[single[b] for b in chr(-p).encode()] if p < 0 else [p] for p in pieces.tolist()])


@lru_cache(maxsize=1)
def _piece_bytes(vocabulary: Vocabulary) -> pa.Array:
    """What each piece id stands for."""
    values = [p.encode() for p in vocabulary.pieces]
    for b, i in enumerate(vocabulary.single):
        values[i] = bytes([b])
    return pa.array(values, pa.binary())


def decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The bytes of each row of ids, with the space that begins every text but an empty one; null ids give none."""
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, _piece_bytes(vocabulary).take(ids.flatten())), b"")


@lru_cache(maxsize=1)
def _lattices(vocabulary: Vocabulary, alpha: float) -> Lattices:
    """Kept from task to task for its tables; each task begins without words."""
    return Lattices(vocabulary, alpha)


def _encode(sent, k: int, alpha: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lattices = _lattices(sent.value, alpha)
    for batch in batches:
        texts, seeds = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size < TOGETHER):
                size += len(texts[end] or "")
                end += 1
            found = sample_texts(lattices, seeds[start:end], texts[start:end], k)
            ids = [_ids(r[0], sent.value.single).astype(np.int32) for rows in found for r in rows]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            own = pa.array(np.repeat(np.arange(end - start), [len(r) for r in found]))
            pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else [], pa.int32()))
            whole = pa.array([f" {t}".encode() if t else b"" for t in texts[start:end]], pa.binary())
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[start:end].take(own),
                pa.array([i + 1 for rows in found for i in range(len(rows))], pa.int32()),
                pieces,
                *(pa.array([r[i] for rows in found for r in rows], pa.float64()) for i in (1, 2, 3)),
                pc.equal(decode(pieces, sent.value), whole.take(own)),
            ], names=["key", "sample", "ids", "log_probability", "noisy_score", "log_inclusion", "decodes"])
            start = end
    lattices.clear()


def encode(docs: DataFrame, vocabulary: Vocabulary, samples: int = 2, alpha: float = ALPHA,
           key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Up to ``samples`` rows per row of ``docs``, all distinct segmentations, best noisy score first.

    Columns: key, sample (from 1), ids, log_probability, noisy_score,
    log_inclusion, the log probability that a sample of this size holds the
    segmentation, and decodes, whether the ids decode to the text. A text with fewer segmentations gives as many rows as it has; a
    null or empty text one, without ids. Repeated rows get the same sample.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key), F.col(text), F.xxhash64(F.lit(seed), F.col(key)).alias("seed")).mapInArrow(
        partial(_encode, sent, samples, alpha),
        f"key {kind}, sample int, ids array<int>, log_probability double, noisy_score double, log_inclusion double, decodes boolean")
    return found.withColumnRenamed("key", key)


def decoder(docs: DataFrame, vocabulary: Vocabulary):
    """A function from a column of ids to the text; null ids give null."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(StringType())
    def texts(ids: pa.Array) -> pa.Array:
        found = zip(ids.is_valid().to_pylist(), decode(ids, sent.value).to_pylist())
        return pa.array([x.decode("utf-8", "replace")[1:] if valid else None for valid, x in found], pa.string())
    return texts
