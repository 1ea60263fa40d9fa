"""Near-duplicates, mixing, host quality, toxicity and the language model on small made-up rows."""
import itertools
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sellerlens.llm import host_quality, katz, mixing, simhash, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def docs_of(spark, rows):
    """(doc_id, text, source) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, 1, 2.0) for i, t, s in rows],
                                 "doc_id long, text string, source string, score int, failed double")


# near-duplicates

def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, distance=4):
    """Brute force: the smallest place each place is linked to."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= distance and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_golay_keys_meet_within_four_bits():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 1 << 64, 500, dtype=np.uint64)
    for flips in range(5):
        near = prints.copy()
        for i in range(len(near)):
            for bit in draw.choice(64, flips, replace=False):
                near[i] ^= np.uint64(1) << np.uint64(bit)
        both = [defaultdict(set), defaultdict(set)]
        for found, side in zip(both, (prints, near)):
            for row, key in zip(*simhash.golay_keys(side)):
                found[row].add(key)
        assert all(both[0][i] & both[1][i] for i in range(len(prints)))


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(2)
    rows = [(0, None, "a"), (1, "", "a"), (2, " \n ", None), (3, "One Two", "b"), (4, "one two", "b")]
    base = [f"w{draw.randrange(500)}" for _ in range(300)]
    for i in range(5, 90):
        words = list(base) if i % 3 else [f"v{draw.randrange(500)}" for _ in range(60)]
        for _ in range(draw.randrange(8)):
            words[draw.randrange(len(words))] = f"x{draw.randrange(99)}"
        rows.append((i, " ".join(words), "c"))
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs_of(spark, rows)).collect()}
    assert [found[i]["print"] % (1 << 64) for i in range(len(rows))] == prints
    assert [found[i]["component_id"] for i in range(len(rows))] == groups_of(prints)
    kept = simhash.keep_first(docs_of(spark, rows))
    assert kept.columns == docs_of(spark, rows).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups_of(prints)))


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    draw = random.Random(3)
    chain = [0]
    for _ in range(150):  # each a bit from the last: ends far apart, but linked
        chain.append(chain[-1] ^ 1 << draw.randrange(12))
    prints = sorted(set(chain)) + [0b11111111 << 40]
    edges = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "print long"))
    found = {r["node"]: r["component"] for r in simhash.components(edges).collect()}
    expected = groups_of(prints)
    assert [found.get(p, p) for p in prints] == [prints[i] for i in expected]


# mixing

def sainte_lague(claims, seats):
    won = [0] * len(claims)
    for _ in range(seats):
        i = max(range(len(claims)), key=lambda i: (claims[i] / (2 * won[i] + 1), -i))
        won[i] += 1
    return won


def test_apportion_matches_dealing_one_by_one(spark):
    draw = random.Random(4)
    for n, seats in ((1, 5), (3, 1), (7, 3), (7, 40), (12, 200), (5, 0)):
        claims = [float(draw.choice([1, 3, 10, 100, 0]) * draw.randrange(1, 50)) for _ in range(n)]
        parts = spark.createDataFrame([(i, c, seats) for i, c in enumerate(claims)], "i int, claim double, seats long")
        found = {r["i"]: r["won"] for r in mixing.apportion(parts, [], "claim", "seats", ["i"], "won").collect()}
        assert [found[i] for i in range(n)] == (sainte_lague(claims, seats) if any(claims) else [0] * n)


def test_mix_meets_its_targets(spark):
    draw = random.Random(5)
    sources = ["b", "a", None, "c", "d"]
    rows = [(i, " ".join("w" * draw.randrange(1, 5) for _ in range(draw.randrange(0, 400))), draw.choice(sources)) for i in range(400)]
    rows += [(i, "only a few words", "tiny") for i in range(400, 403)] + [(403, None, "void"), (404, "", "a")]
    found = mixing.mix(docs_of(spark, rows)).collect()
    size = Counter()
    for _, t, s in rows:
        size[s] += len(WORD.findall(t or ""))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:  # share by weight; what is above a limit goes round again
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        unit = left / max(1, sum(weight[s] for s in size if s not in full))
        target = {s: 3 * size[s] if s in full else unit * weight[s] for s in size}
        above = {s for s in size if s not in full and target[s] > 3 * size[s]}
        if not above:
            break
        full |= above
    taken = Counter()
    for r in found:
        taken[r["source"]] += r["taken"]
        assert r["source_size"] == size[r["source"]] and 0 <= r["taken"] <= 3 * r["size"]
        assert math.isclose(r["target"], target[r["source"]], abs_tol=1e-6)
    assert len(found) == len(rows) and all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in size)
    assert sorted(found) == sorted(mixing.mix(docs_of(spark, rows)).collect())
    assert mixing.take_mix(docs_of(spark, rows)).columns == docs_of(spark, rows).columns


# quality by host

def test_measures():
    text = "a b c x\na b c\n\n a b c\na b c # ü%"
    assert dict(zip(host_quality.MEASURES, host_quality.measure(text))) == {
        "n_words": 15, "word_chars": 16, "n_symbols": 2, "n_lines": 4, "n_dup_lines": 0, "n_repeat_words": 12}
    assert host_quality.measure("x y\nx y\n \nx y")[4] == 2
    assert host_quality.measure(None) == host_quality.measure("") == (0,) * 6


def test_a_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, good if i % 10 else "short", "fine") for i in range(200)]
    rows += [(200 + i, "short" if i % 10 else good, "bad") for i in range(200)]
    rows += [(400, "short", "new"), (401, good, "new"), (402, good, None), (403, None, None)]
    found = {r["doc_id"]: r for r in host_quality.judge(docs_of(spark, rows)).collect()}
    assert all(found[i]["kept"] == (i % 10 > 0) for i in range(200))
    assert not any(found[200 + i]["kept"] for i in range(200)) and not found[210]["base_failed"]
    assert found[401]["kept"] and found[402]["kept"] and not found[403]["kept"], "few documents say little about a host"
    kept = host_quality.keep_good(docs_of(spark, rows))
    assert kept.columns == docs_of(spark, rows).columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["kept"]}


# toxicity

@pytest.fixture(scope="module")
def toxic_rows():
    """Made-up texts; one in four holds a rude word."""
    draw = random.Random(6)
    plain = [a + b for a in ("ter", "lon", "mar", "sil", "ved", "pos") for b in ("a", "en", "ing", "or", "ist", "um")]
    rows = []
    for i in range(600):
        words = [draw.choice(plain) for _ in range(30)]
        if i % 4 == 0:
            words[draw.randrange(30)] = "dimwit"
        rows.append((i, " ".join(words), "s"))
    return rows


def test_disguised_words_are_found(spark, toxic_rows):
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)] + [(999, None)], "doc_id long, toxic int")
    docs = docs_of(spark, toxic_rows)
    model = toxicity.train(docs, labels)
    tests = ["teren d1mw1t lonor", "a DIMWIT, here", "d i m w i t", "dimmmmwit", "d.i.m.w.i.t maren",
             "a d i m w i t", "di mw it", "so a d 1 m w i t or", "teren lonor maren", "to be or so", "", None]
    scored = toxicity.score_documents(docs_of(spark, [(i, t, None) for i, t in enumerate(tests)]), model).collect()
    assert [r["score"] >= toxicity.THRESHOLD for r in sorted(scored)] == [True] * 8 + [False] * 4
    held = toxicity.score_documents(docs.filter("doc_id >= 500"), model).collect()
    assert all((r["score"] >= toxicity.THRESHOLD) == (r["doc_id"] % 4 == 0) for r in held)
    kept = toxicity.keep_civil(docs, model)
    assert kept.columns == docs.columns and kept.count() == 450


def test_words_stretched_by_a_long_run_are_restored():
    each_letter_costs = np.full((toxicity.LETTERS,) * 3, -1.0)
    assert toxicity.clean_words("di" + "m" * 500 + "wit", each_letter_costs) == ["dimwit"]
    many = "".join(map(chr, range(0x4e00, 0x4e00 + 200)))  # more different characters in a row than words have
    assert toxicity.clean_words(many + "m" * 9, each_letter_costs) == [many + "m"]


def test_restored_words_are_the_best_of_all_paths():
    model = np.random.default_rng(3).normal(-3, 2, (toxicity.LETTERS,) * 3).astype(np.float32)

    def score(text):
        codes = [0, 0, *toxicity.letter_codes(text + " ").tolist()]
        return sum(float(model[codes[i], codes[i + 1], codes[i + 2]]) for i in range(len(codes) - 2))
    for word in ("1d1071c", "b!11ll|00", "xxx$$$yyy", "1", "s.1.l.l.y"):
        paths = ["".join(p) for p in itertools.product(*toxicity.readings(word))]
        assert toxicity.restore(word, model) == max(paths, key=score)
        assert toxicity.restore(word, model, spaced=True).replace(" ", "") == max(paths, key=score)


def test_nothing_to_learn_from(spark):
    docs, none = docs_of(spark, [(1, "some text", "s"), (2, None, None)]), "doc_id long, toxic int"
    for labels in ([], [(1, 0)], [(1, 1), (7, 0)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, none))
        assert all(math.isclose(r["score"], 0.01) for r in toxicity.score_documents(docs, model).collect())
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


# language model

def test_equal_words_have_equal_hashes_wherever_they_stand():
    long = "x" * 300_000
    text = f" The cat\tsat\r\n\x0bTHE {long} é É cat tac " + "ab ba " * 40_000 + f"{long} {long}y\x1fz"
    words = [*re.sub("[A-Z]", lambda m: m[0].lower(), text).encode().split(), None]
    hashes = katz.token_hashes(text).tolist()
    assert len(hashes) == len(words) and min(hashes) >= 0
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert katz.token_hashes(None).tolist() == katz.token_hashes(" \n ").tolist() == hashes[-1:]


def test_hashes_of_similar_words_differ():
    words = [a + b + c + d for a in "abcdefghij019" for b in "abcdefghijk-" for c in ["", *"aeiouxyz"] for d in ["", "a", "b", "ab", "ba", "\x00"]]
    assert len(set(katz.token_hashes(" ".join(words)).tolist())) == len(set(words)) + 1


def test_language_model_sums_to_one(spark):
    draw = random.Random(7)
    texts = [" ".join(draw.choice("a b c d e f g".split()) * (1 + draw.randrange(2)) for _ in range(draw.randrange(12))) for _ in range(200)]
    texts += [None, "", "once", "Only ONCE here"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for share in (0.0, 0.02):  # with 0.02 most pairs are in the stored table only
        model = katz.fit(frame, share=share)
        v, rare = model.vocabulary, {r["word"]: r for r in model.rare.collect()}
        counts = {**dict(enumerate(v.c.tolist())), **{w: r["c"] for w, r in rare.items()}}
        weight = {**dict(enumerate(10.0 ** v.weight_log)), **{w: 10.0 ** r["weight_log"] for w, r in rare.items()}}
        ratio = lambda n, ratios: n * (ratios + [1.0])[min(n, katz.MAX_DISCOUNTED + 1)]
        p_word = {w: ratio(n, model.ratios) * model.scale / model.n_tokens for w, n in counts.items()}
        assert math.isclose(sum(p_word.values()) + model.unseen, 1, rel_tol=1e-9)
        after = defaultdict(dict)
        for h, w, n in katz.pair_rows(model.pairs).collect():
            after[h][w] = ratio(n, v.pair_ratios) / (counts[h] + 1)
        assert set(after) == set(counts)
        for h, seen in after.items():
            rest = 1 - sum(p_word[w] for w in seen)
            assert math.isclose(sum(seen.values()) + weight[h] * rest, 1, rel_tol=1e-9)


def test_language_model_scores_match_a_plain_version(spark):
    texts = ["the cat sat", "The cat ran", "a cat sat", "the dog sat", "dog", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lists = [[*(t or "").lower().split(), "<end>"] for t in texts]
    counts = Counter(w for words in lists for w in words)
    n, v = sum(counts.values()), len(counts)
    for share in (0.0, 0.12, 0.15, 1.0):  # the higher, the fewer words and pairs are in memory
        model = katz.fit(frame.select("text"), share=share)
        pairs = Counter((h, w) for words in lists for h, w in zip(["<end>", *words], words))
        of_words, of_pairs = (katz.discounts(Counter(x.values())) + [1.0] for x in (counts, pairs))

        def p_word(w):
            return counts[w] * of_words[min(counts[w], 6)] * model.scale / n if w in counts else model.unseen

        def p_pair(h, w):
            return pairs[h, w] * of_pairs[min(pairs[h, w], 6)] / (counts[h] + 1)

        def p(h, w):
            if (h, w) in pairs:
                return p_pair(h, w)
            seen = [x for g, x in pairs if g == h]
            return p_word(w) * (1 - sum(p_pair(h, x) for x in seen)) / (1 - sum(map(p_word, seen)))
        tests = ["the cat sat", "a new dog", "", "cat cat", "dog sat the cat ran"]
        rows = katz.score(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), model).collect()
        assert len(rows) == len(tests)
        for r in rows:
            words = [*tests[r["doc_id"]].split(), "<end>"]
            expected = sum(math.log10(p(h, w)) for h, w in zip(["<end>", *words], words))
            assert math.isclose(r["score"], expected, rel_tol=1e-9)
            assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words), rel_tol=1e-9)
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), n)


def test_language_model_without_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = katz.fit(none.select("text"))
    assert katz.score(none, model).count() == 0
    row = katz.score(spark.createDataFrame([(1, "a b")], none.schema), model).first()
    assert row["n_known"] == 0 and row["score"] == 0


def test_looking_up_pairs_takes_little_more_memory_than_their_table():
    n_pairs, n_texts, n_words = 400_000, 1000, 1000
    logs, seen = np.zeros(n_words), np.ones(n_pairs, np.int64)
    vocabulary = katz.Vocabulary(np.arange(n_words), np.ones(n_words, np.int64), logs, logs, logs, [1.0] * 6)
    block = lambda part, keys, *columns: (0, part, len(columns[0]), keys, [katz.packed(x) for x in columns])
    stored = [block(katz.PAIRS, None, np.diff(before, prepend=0), word, c)
              for before, word, c in zip(*(np.split(x, 4) for x in (*np.divmod(np.arange(n_pairs), n_words), seen)))]
    asked = [block(katz.ASKED, list(range(at, at + n_texts)), ~np.arange(at, at + 10 * n_texts), np.diff(np.repeat(np.arange(n_texts), 10), prepend=0))
             for at in range(0, 300 * n_texts, n_texts)]
    batch = katz._blocks(stored + asked, pa.int64())
    answer = katz._answer(SimpleNamespace(value=(vocabulary,)), pa.int64())
    tracemalloc.start()
    n, total = 0, 0.0
    for found in answer(iter([batch])):
        n, total = n + len(found), total + found["whole"].to_numpy().sum()
        del found
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 300 * n_texts and math.isclose(total, 300 * 10 * n_texts * math.log10(1 / 2))
    assert peak < 6 * 16 * n_pairs, peak  # an id and a gain for each pair
