"""Sampled segmentations against the exact distribution of a small made-up text."""
import math
import os
from collections import Counter

import pytest

from sellerlens.llm import segmentations as sg


@pytest.fixture(scope="module")
def vocabulary():
    return sg.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def all_segmentations(text, vocabulary, alpha):
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if i not in vocabulary.hidden}
    found = {}

    def go(at, path, weight):
        if at == len(text):
            found[tuple(path)] = weight
        for end in range(at + 1, len(text) + 1):
            if (i := ids.get(text[at:end])) is not None:
                go(end, [*path, i], weight * (i + 10.0) ** -alpha)
    go(0, [], 1.0)
    total = sum(found.values())
    return {k: v / total for k, v in found.items()}


def test_both_draws_follow_the_exact_distribution(vocabulary):
    exact, n = all_segmentations(" the cat", vocabulary, 0.5), 20_000
    first, second = Counter(), Counter()
    for one, two in sg.sample_texts(sg.Lattices(vocabulary, 0.5), range(n), ["the cat"] * n, 2):
        assert one[2] > two[2] and tuple(one[0]) != tuple(two[0])
        assert math.isclose(math.exp(one[1]), exact[tuple(one[0].tolist())], rel_tol=1e-4)
        first[tuple(one[0].tolist())] += 1
        second[tuple(two[0].tolist())] += 1
    for path, p in exact.items():
        then = sum(q * p / (1 - q) for other, q in exact.items() if other != path)
        assert abs(first[path] / n - p) < 0.015 and abs(second[path] / n - then) < 0.015


def test_every_segmentation_once_when_more_are_asked_for(vocabulary):
    exact = all_segmentations(" aab", vocabulary, 0.5)
    rows = sg.sample_texts(sg.Lattices(vocabulary, 0.5), [5], ["aab"], 99)[0]
    assert {tuple(r[0].tolist()) for r in rows} == set(exact) and len(rows) == len(exact)
    assert all(r[3] == 0 for r in rows)


def test_texts_come_back(spark, vocabulary):
    # made-up texts: empty, other alphabets, the word mark itself, control characters, no spaces, very long
    texts = [None, "", " ", "a", "two  words\n\nand ▁ marks_here", "日本語 𝄞 é\t\x00", "x" * 5000, "ab. " * 50_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] * 2, "doc_id long, text string, ids int")
    found = sg.encode(docs, vocabulary, samples=3)
    rows = found.withColumn("back", sg.decoder(found, vocabulary)("ids")).drop("ids").collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    assert all(r["decodes"] and r["back"] == (texts[r["doc_id"]] or "") for r in rows)
    again = Counter((r["doc_id"], r["sample"], r["noisy_score"]) for r in rows)
    assert set(again.values()) == {2}, "repeated rows get the same sample"


def test_sample_does_not_depend_on_neighbours(vocabulary):
    texts = ["some words of a text", "other words", "more of them, with marks."]
    together = sg.sample_texts(sg.Lattices(vocabulary, 0.5), [1, 2, 3], texts, 2)
    alone = [sg.sample_texts(sg.Lattices(vocabulary, 0.5), [i + 1], [t], 2)[0] for i, t in enumerate(texts)]
    for a, b in zip(together, alone):
        assert [x[0].tolist() for x in a] == [x[0].tolist() for x in b]


def test_no_rows(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert sg.encode(docs, vocabulary).count() == 0
