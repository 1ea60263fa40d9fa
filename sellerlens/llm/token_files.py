"""Files of token ids, each id in as few bits as the vocabulary needs.

A file holds the ids of documents with neighbouring keys, one document after another:

    magic       8 bytes
    blocks      BLOCK_IDS ids each (the last one fewer), packed bit by bit, little-endian
    keys        a 64-bit key for each document, zero for those without one
    lengths     the number of ids of each document, 64 bits each
    offsets     where each block starts, and its CRC-32, 64 bits each
    footer      bits per id, ids, documents, documents without a key, blocks: 64 bits each

Eight ids take as many bytes as one takes bits, so numpy unpacks whole blocks at once. A
reader needs the end of the file and the blocks that it wants. The table ``files`` beside
them names the files in order, with the number of ids before each; a file that isn't in it
is left from a task that was repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from sellerlens.llm.common import stored

MAGIC = b"TOKENID1"
BLOCK_IDS = 1 << 16
#: Text that a file has the ids of, about.
FILE_BYTES = 1 << 25
#: Ids that a reader hands on together, unless one document has more.
READ_IDS = 1 << 20
#: Words that a worker remembers.
MEMORY = 1_500_000
#: Texts whose words are looked up together.
TEXTS = 4000
#: How the names of special tokens begin.
SPECIAL = "<|"
#: The last letter that has no other form than itself and its capital.
LATIN = "ÿ"
#: Marks that end a word after a letter or digit: they are words of their own.
LAST_MARKS = r"([a-z0-9À-ÖØ-öø-ÿ])([!-/:-@\[-`{-~]+)(\s|$)"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids one after another, ``bits`` bits each, filled up with zeros to a multiple of eight ids."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    packed = np.zeros((len(groups), bits), np.uint8)
    for i in range(8):
        first, shift = divmod(i * bits, 8)
        value = groups[:, i] << np.uint64(shift)
        for b in range(-(-(shift + bits) // 8)):
            packed[:, first + b] |= (value >> np.uint64(8 * b)).astype(np.uint8)
    return packed.tobytes()


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of pack()."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    ids = np.empty((len(packed), 8), np.uint32)
    for i in range(8):
        first, shift = divmod(i * bits, 8)
        value = np.zeros(len(packed), np.uint64)
        for b in range(-(-(shift + bits) // 8)):
            value |= packed[:, first + b].astype(np.uint64) << np.uint64(8 * b)
        ids[:, i] = value >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return ids.reshape(-1)[:n]


class Writer:
    """Writes one file to ``sink``."""

    def __init__(self, sink, bits: int):
        self.sink, self.bits, self.at = sink, bits, sink.write(MAGIC) or len(MAGIC)
        self.open, self.n_open = [], 0
        self.keys, self.lengths, self.offsets, self.without_key = [], [], [], 0

    def add(self, keys: np.ndarray, without_key: int, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Documents with rising keys; the first ``without_key`` of a file have none."""
        self.keys.append(keys)
        self.lengths.append(lengths)
        self.without_key += without_key
        self.open.append(ids)
        self.n_open += len(ids)
        if self.n_open >= BLOCK_IDS:
            self._write_blocks(self.n_open - self.n_open % BLOCK_IDS)

    def _write_blocks(self, n: int) -> None:
        ids = np.concatenate(self.open)
        for start in range(0, n, BLOCK_IDS):
            block = pack(ids[start:min(start + BLOCK_IDS, n)], self.bits)
            self.offsets.append((self.at, zlib.crc32(block)))
            self.sink.write(block)
            self.at += len(block)
        self.open, self.n_open = [ids[n:]], len(ids) - n

    def close(self) -> tuple[int, int]:
        """Write what is left and the tables; returns the numbers of documents and ids."""
        if self.n_open:
            self._write_blocks(self.n_open)
        keys, lengths = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (self.keys, self.lengths))
        footer = [self.bits, lengths.sum(), len(keys), self.without_key, len(self.offsets)]
        for table in (keys, lengths, self.offsets, footer):
            self.sink.write(np.array(table, "<i8").tobytes())
        return len(keys), int(lengths.sum())


class Reader:
    """Reads the ids of any documents of one file; ``source`` can seek."""

    def __init__(self, source):
        self.source = source
        end = source.size() - 5 * 8
        self.bits, self.n_ids, n_docs, self.without_key, n_blocks = self._table(end, 5).tolist()
        tables = self._table(end - 8 * 2 * (n_docs + n_blocks), 2 * (n_docs + n_blocks))
        self.keys, self.lengths = tables[:n_docs], tables[n_docs:2 * n_docs]
        self.blocks = tables[2 * n_docs:].reshape(-1, 2)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        if self._bytes(0, len(MAGIC)) != MAGIC:
            raise ValueError("not a file of token ids")

    def _bytes(self, at: int, n: int) -> bytes:
        self.source.seek(at)
        return self.source.read(n)

    def _table(self, at: int, n: int) -> np.ndarray:
        return np.frombuffer(self._bytes(at, 8 * n), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids of the documents from place ``start`` up to ``end``; only their blocks are read."""
        first, last = int(self.starts[start]), int(self.starts[end])
        found = []
        for block in range(first // BLOCK_IDS, -(-last // BLOCK_IDS)):
            n = min(BLOCK_IDS, self.n_ids - block * BLOCK_IDS)
            data = self._bytes(int(self.blocks[block, 0]), -(-n // 8) * self.bits)
            if zlib.crc32(data) != self.blocks[block, 1]:
                raise ValueError(f"block {block} is damaged")
            found.append(unpack(data, n, self.bits))
        skip = first // BLOCK_IDS * BLOCK_IDS
        return np.concatenate([np.zeros(0, np.uint32), *found])[first - skip:last - skip]


def _joined(values: pa.Array, between: str | bytes) -> pa.Scalar:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), between)[0]


class Words:
    """The ids of words as bytes, for a byte-level tokenizer that lower-cases text, never joins what white space parts,
    and parts letters from marks."""

    def __init__(self, tokenizer: str, width: int):
        self.known: dict[str, bytes] = {}
        self.source, self.width, self.tokenizer = tokenizer, width, Tokenizer.from_str(tokenizer)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: byte_level.pre_tokenize_str(chr(i))[0][0] for i in range(ord(LATIN) + 1) if chr(i).isalpha()}

    def _bytes(self, ids: list[int]) -> bytes:
        return np.array(ids, "<u4").view(np.uint8).reshape(-1, 4)[:, :self.width].tobytes()

    def _learn_plain(self, words: list[str]) -> None:
        """Encode words of letters up to LATIN: the tokenizer's rules only lower-case them, so its model takes them as they are."""
        tokenize, ids, ends = self.tokenizer.model.tokenize, [], [0]
        for word in " ".join(words).lower().translate(self.letters).split(" "):
            ids += [token.id for token in tokenize(word)]
            ends.append(len(ids) * self.width)
        data = self._bytes(ids)
        self.known.update(zip(words, [data[start:end] for start, end in zip(ends, ends[1:])]))

    def learn(self, words: list[str]) -> None:
        """Encode words that aren't known."""
        plain = [w for w in words if w.isalpha() and (w.isascii() or max(w) <= LATIN)]
        if plain:
            self._learn_plain(plain)
        if len(plain) < len(words):
            for word in set(words).difference(plain):
                self.known[word] = self._bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts one after another, and how many each text has. Each of their words is looked up once."""
        texts = pc.fill_null(texts, "")
        parted = pc.replace_substring_regex(pc.ascii_lower(texts), LAST_MARKS, r"\1 \2\3")
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, SPECIAL), texts, parted))
        found = words.flatten().dictionary_encode()
        distinct = _joined(found.dictionary, " ").as_py().split(" ")
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > MEMORY:
            self.known.clear()
            new = distinct
        self.learn(new)
        ids = pa.array([self.known[w] for w in distinct], pa.binary()).take(found.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy()) // self.width)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        narrow = np.frombuffer(_joined(ids, b"").as_buffer(), np.uint8).reshape(-1, self.width)
        return np.pad(narrow, ((0, 0), (0, 4 - self.width))).view("<u4").reshape(-1), np.diff(ends)


#: What a worker has learned, kept for its next task.
_KNOWN: list[Words] = []


def vocabulary_bits(tokenizer: str) -> int:
    """The bits that the largest id of a tokenizer takes."""
    return max(1, (Tokenizer.from_str(tokenizer).get_vocab_size() - 1).bit_length())


def _write(sent, folder: str, bits: int, end_id: int | None):
    width = -(-bits // 8)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One file per task, with a name that no other attempt at the task uses."""
        if not _KNOWN or _KNOWN[0].source != sent.value:
            _KNOWN[:] = [Words(sent.value, width)]
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        with system.open_output_stream(f"{path}/{name}") as sink:
            writer = Writer(sink, bits)
            for batch in batches:
                for start in range(0, len(batch), TEXTS):
                    keys, texts = (batch.column(i).slice(start, TEXTS) for i in range(2))
                    ids, lengths = _KNOWN[0].encode(texts)
                    if end_id is not None:
                        ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
                    writer.add(keys.fill_null(0).to_numpy(), keys.null_count, lengths, ids)
            n_docs, n_ids = writer.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([x]) for x in (task.partitionId(), name, n_docs, n_ids)], names=["place", "name", "n_docs", "n_ids"])
    return write


def write_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None, key: str = "doc_id", text: str = "text",
                file_bytes: int = FILE_BYTES) -> None:
    """Encode the texts of ``docs`` to files in ``folder``, which all executors reach, by rising key.

    ``tokenizer`` is the JSON text of one that never joins what white space parts.
    ``end_id`` follows each document; a null text has nothing else. Rows without a key
    come first, rows that repeat a key stand side by side. A file has the ids of about
    ``file_bytes`` of text, so a task holds little more, whatever the number of rows.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["key", F.xxhash64("text"), "text"]
    dealt = rows.repartitionByRange(max(1, -(-total // file_bytes)), *order[:2]).sortWithinPartitions(*order)
    write = _write(docs.sparkSession.sparkContext.broadcast(tokenizer), folder, vocabulary_bits(tokenizer), end_id)
    files = stored(dealt.mapInArrow(write, "place long, name string, n_docs long, n_ids long"), "written_files")
    before = F.sum("n_ids").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    files.withColumn("start", F.coalesce(before, F.lit(0))).write.parquet(f"{folder}/files")


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with system.open_input_file(f"{path}/{name}") as source:
                    file, place = Reader(source), 0
                    while place < len(file.keys):
                        end = int(np.searchsorted(file.starts, file.starts[place] + READ_IDS, "right")) - 1
                        end = min(max(end, place + 1), len(file.keys))
                        ids, starts = file.ids(place, end), file.starts[place:end + 1]
                        offsets = pa.array(((starts - starts[0]) * 4).astype(np.int32))
                        data = pa.Array.from_buffers(pa.binary(), end - place, [None, offsets.buffers()[1], pa.py_buffer(ids.astype("<u4"))])
                        keys = pa.array(file.keys[place:end], mask=np.arange(place, end) < file.without_key)
                        yield pa.RecordBatch.from_arrays([keys, pa.array(start + starts[:-1]), data], names=["key", "start", "ids"])
                        place = end
    return read


def read_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """One row per document of the files: the key, ``start`` (ids of all documents before it) and
    ``ids``, as little-endian 32-bit numbers. Each file is read by a task of its own."""
    files = spark.read.parquet(f"{folder}/files")
    return (files.select("name", "start").repartition(max(1, files.count()))
            .mapInArrow(_read(folder), "key long, start long, ids binary").withColumnRenamed("key", key))
