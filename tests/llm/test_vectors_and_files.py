"""Whitening, hard negatives and files of token ids, against plain versions on small made-up rows."""
import io
import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellerlens.llm import hard_negatives, token_files, whitening
from sellerlens.session import work_path


# whitening

@pytest.mark.parametrize("values", [
    [9.0, 4.0, 4.0, 1.0, 0.5, 1e-6], [1.0] * 5, [2.0, 1.0, 0.0, 0.0], [3.0], [1.0, -1.0, 0.0],
    list(np.geomspace(1, 1e-9, 40)), [1 + 1e-9 * i for i in range(12)],
])
def test_components_are_eigenvectors(values):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    a = basis * values @ basis.T
    found, vectors = whitening.components_of((a + a.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, v, 0, 0.0) for i, v in rows], "vec_id long, embedding array<double>, n int, whitened double")


def test_whitened_vectors_match_a_plain_version(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) + 1000
    x[:150] = x[0]  # many equal rows
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0, 2.0])]
    table = vectors_of(spark, [*enumerate(x.tolist()), *odd])
    model = whitening.fit(table, components=4)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 400 and np.allclose(model.sums, x.sum(axis=0))
    assert np.allclose(model.values, values[::-1][:4]) and np.isclose(model.total, values.sum())
    found = {r["vec_id"]: r["whitened"] for r in whitening.whiten(table, model).collect()}
    plain = (x - x.mean(axis=0)) @ (vectors / np.sqrt(values))[:, ::-1][:, :4]
    assert set(found) == set(range(400))
    assert np.allclose(np.abs([found[i] for i in range(400)]), np.abs(plain), atol=1e-8)
    assert whitening.identity_error(table, model) < 1e-9


def test_vectors_that_do_not_vary_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(i, [1.0, 2.0]) for i in range(5)], [(1, None)]):
        table = vectors_of(spark, rows)
        model = whitening.fit(table)
        assert len(model.values) == 0 and whitening.identity_error(table, model) == 0
        assert all(r["whitened"] == [] for r in whitening.whiten(table, model).collect())


# hard negatives

def plain_negatives(rows, is_anchor, low=50, high=95):
    rows = {i: (label, np.floor(np.array(v, float) * 256).astype(int)) for i, label, v in rows
            if label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for a, (label, codes) in rows.items():
        if not is_anchor(a):
            continue
        near = sorted((-int(codes @ c), i, own) for i, (own, c) in rows.items() if i != a)
        for score, positive, _ in [n for n in near if n[2] == label][:5]:
            fits = [(i, -s) for s, i, own in near if own != label and low * -score <= 100 * -s <= high * -score][:3]
            found += [(a, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(found)


def test_scores_from_subset_sums_are_inner_products():
    draw = np.random.default_rng(3)
    for largest in (1, 100, 1 << 23):
        a, b = draw.integers(-largest, largest + 1, (2, 30, 13))
        bits = hard_negatives.bit_planes(a, largest.bit_length() + 1)
        assert (hard_negatives.codes_of(bits)[:, :13] == a).all()
        anchors = hard_negatives.codes_of(hard_negatives.bit_planes(b, largest.bit_length() + 1))
        assert (hard_negatives.scores(bits, hard_negatives.subset_sums(anchors)) == a @ b.T).all()


def test_negatives_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(3, 10))
    rows = [(i, int(draw.integers(3)), (centres[i % 3] + draw.normal(size=10)).round(1).tolist()) for i in range(400)]
    rows += [(400 + i, i % 2, [1.0, 0.5] * 5) for i in range(60)]  # ties
    rows += [(470, None, [1.0] * 10), (480, 1, None), (490, 1, [1.0] * 9 + [None]), (500, 1, [float("nan")] * 10), (510, 7, [0.5] * 10)]
    kinds = "vec_id long, label int, embedding array<float>, rank int"
    table = spark.createDataFrame([(*r, 0) for r in rows + rows[:30]], kinds)  # repeated rows count once
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    exact = [(i, label, v and [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    assert sorted(map(tuple, found.collect())) == plain_negatives(exact, lambda i: i % 10 == 0)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


# files of token ids

@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packed_ids_come_back(bits):
    for n in (0, 1, 8, 1001):
        ids = np.random.default_rng(n).integers(0, 1 << bits, n, dtype=np.uint64).astype(np.uint32)
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-n // 8) * bits and (token_files.unpack(packed, n, bits) == ids).all()


def test_any_documents_of_a_file_can_be_read(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    draw = np.random.default_rng(5)
    docs = [draw.integers(0, 5000, n).astype(np.uint32) for n in (0, 3, 500, 64, 0, 1, 61, 200)]
    data = io.BytesIO()
    writer = token_files.Writer(data, 13)
    for start in (0, 3, 5):
        part = docs[start:start + 3] if start != 3 else docs[3:5]
        writer.add(np.arange(start, start + len(part)), int(start == 0), np.array([len(d) for d in part]), np.concatenate(part))
    assert writer.close() == (8, sum(map(len, docs)))
    file = token_files.Reader(pa.BufferReader(data.getvalue()))
    assert file.keys.tolist() == list(range(8)) and file.without_key == 1
    for start in range(8):
        for end in range(start, 9):
            assert file.ids(start, end).tolist() == [i for d in docs[start:end] for i in d.tolist()]
    broken = bytearray(data.getvalue())
    broken[100] ^= 1
    with pytest.raises(ValueError):
        token_files.Reader(pa.BufferReader(bytes(broken))).ids(0, 8)


def test_files_hold_what_the_tokenizer_gives(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    texts = ["Hello,  World's\tend", None, "", "  ", "a\x0bb\x1cc d é", "é ́x İ ΣΣ", "123 45.6!?",
             "made up <|endoftext|> marker <|x|>", "It's DON'T dogs' é, é.' it's'", "1a2 a1, _x_ \"q\" ñ...", "\U0001f600中文  ", "x" * 5000, "many words " * 30_000, "same", "same"]
    rows = [(7 * i % 17, t, 0) for i, t in enumerate(texts)] + [(None, "no key", 0), (11, "again", 0), (11, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    folder = work_path(spark, "token-files-test", uuid.uuid4().hex)
    token_files.write_files(docs, tokenizer, folder, end_id=2, file_bytes=1000)
    found = token_files.read_files(spark, folder).orderBy("start").collect()
    plain = Tokenizer.from_str(tokenizer)
    ids = lambda t: [*plain.encode(t or "", add_special_tokens=False).ids, 2]
    order = [r["doc_id"] for r in found]
    assert order == [None, *sorted(i for i, _, _ in rows if i is not None)]
    assert sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == sorted((str(i), ids(t)) for i, t, _ in rows)
    at = 0
    for r in found:
        assert r["start"] == at
        at += len(r["ids"]) // 4
    assert zlib.crc32(found[0]["ids"]) == zlib.crc32(np.array(ids("no key"), "<u4").tobytes())
    none = work_path(spark, "token-files-test", uuid.uuid4().hex)
    token_files.write_files(docs.limit(0), tokenizer, none)
    assert token_files.read_files(spark, none).count() == 0


def test_a_word_is_encoded_once_whatever_its_case_and_marks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = token_files.Words(file.read(), 2)
    texts = ["The house, the HOUSE. Élan!", None, "the house... élan"]
    ids, lengths = words.encode(pa.array(texts, pa.string()))
    plain = [words.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert lengths.tolist() == [len(x) for x in plain] and ids.tolist() == sum(plain, [])
    assert set(words.known) == {"the", "house", "Élan", "élan", ",", ".", "!", "...", ""}
