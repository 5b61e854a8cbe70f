"""Spelling variants, shingle groups and vector codes against brute force, on small made-up rows with odd ones among them."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from lodgeflow.llm import shingle_join, spelling, vector_codes

LETTERS = "aeioulmnrst"


def edited(rng: random.Random, word: str) -> str:
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(("", rng.choice(LETTERS), word[at] + rng.choice(LETTERS))) + word[at + 1:]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def test_spelling_variants(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(4, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "ababab", "bababa", "Éclair", "éclair", "eclair", "x" * 3000, "x" * 2999]
    words += [edited(rng, rng.choice(words)) for _ in range(300)]
    words += [edited(rng, w) for w in words if len(w) > 4]
    texts = [" ".join(rng.choice((w, w.upper() if w.isascii() else w, f"{w}9-")) for w in rng.choices(words, k=400)) for _ in range(12)] + [None, "", "7 ... 8", " ".join(words * 3), "lantern " * 20 + "lanterne " * 8 + "lantesrne " * 3]
    rows = [(i, t, "n", "gram") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "harbour harbor", None, None)], "doc_id long, text string, n string, word string").repartition(3)

    lower = re.compile("[A-Z]")
    counts = Counter(lower.sub(lambda m: m[0].lower(), w) for t in [*texts, texts[0], "harbour harbor"] for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    got = spelling.spelling_variants(docs).collect()
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want
    assert sum(r.form is not None and r.root != r.form for r in got) > 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_words_meet_only_where_a_letter_less_makes_them_equal():
    rng = random.Random(5)
    words = sorted({edited(rng, "".join(rng.choice("abc") for _ in range(rng.randint(5, 7)))) for _ in range(150)} | {"aaaaa", "ÿÿÀÀÀ", "a" * 64})
    less = [{w, *(w[:i] + w[i + 1:] for i in range(len(w)))} for w in words]
    places, rows = spelling._places(words)
    assert Counter(rows.tolist()) == {k: len(x) for k, x in enumerate(less)}
    found = [set(places[rows == k].tolist()) for k in range(len(words))]
    assert all(len(x & y) == len(found[j] & found[k]) for j, x in enumerate(less) for k, y in enumerate(less))


def test_near_words_around_the_length_of_long_ones(spark):
    rng = random.Random(6)
    words = {"".join(rng.choice(LETTERS) for _ in range(n)) for n in (63, 64, 64, 65, 66)}
    for _ in range(3):
        words |= {edited(rng, w) for w in words for _ in range(2)}
    near = spelling.near_words(spark.createDataFrame([(w, 3) for w in words], "word string, n long")).collect()
    want = {(a, 3, b, 3) for a in words for b in words if a < b and abs(len(a) - len(b)) < 2 and one_edit(a, b)}
    assert len(near) == len(want) > 100 and {tuple(r) for r in near} == want


def brute_groups(texts):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i: i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [len(s) for s in sets], group


@pytest.mark.parametrize("slice_sets", [4096, 5])
def test_shingle_groups(spark, slice_sets):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice(LETTERS) for _ in range(5)) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "One", "one two", "one  two", "a b c", "A b c", "a b c d"]
    for size in (8, 11, 12, 13, 14, 21, 33, 60, 150, 700):
        for _ in range(3):
            base = rng.choices(vocabulary, k=size)
            texts.append(" ".join(base))
            for _ in range(12):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 40))):
                    copy[rng.choice((0, -1, rng.randrange(size)))] = rng.choice(vocabulary)
                texts.append(" ".join(copy[rng.randint(0, 1): size - rng.randint(0, 1)]))
    common = " ".join(rng.choices(vocabulary, k=40))
    texts += [f"{common} {' '.join(rng.choices(vocabulary, k=rng.randint(1, 9)))}" for _ in range(60)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 0, "set") for i, t in enumerate(texts)], "doc_id long, text string, n int, component string").repartition(3)
    sizes, groups = brute_groups(texts)
    got = {r.doc_id: r for r in shingle_join.shingle_groups(docs, slice_sets).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert [got[i].component_id for i in range(len(texts))] == groups
    assert 30 < len(set(groups)) < len(texts) - 100


def test_large_sets_are_compared_only_where_they_are_nearly_equal(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice(LETTERS) for _ in range(6)) for _ in range(3000)]
    phrases = [" ".join(rng.choices(vocabulary, k=4)) for _ in range(4000)]
    texts = []
    for size in (350, 390, 600, 640, 900):  # phrases of four words, for sets on both sides of the ends of ranges
        for _ in range(8):
            base = rng.choices(phrases, k=size)
            texts.append(" ".join(base))
            for edits in (size // 60, size // 40, size // 12):
                texts.append(" ".join(rng.choice(phrases) if k % (size // edits) == 0 else p for k, p in enumerate(base[: size - edits // 4])))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sizes, groups = brute_groups(texts)
    got = {r.doc_id: r for r in shingle_join.shingle_groups(docs).collect()}
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == list(zip(sizes, groups, strict=True))
    assert 40 < len(set(groups)) < len(texts) - 40

    # every two of these texts share some phrase, but only those of one origin are nearly equal
    none = np.zeros(0, np.int32)
    met = shingle_join._meetings(docs, 0, (np.zeros(shingle_join.CELLS, np.uint8), none, none))
    origin = {shingle_join._set_id(shingle_join.shingles(t, shingle_join._WordHashes())): i // 4 for i, t in enumerate(texts)}
    at = {}
    for r in met.select("place", "set", "n").where(f"n > {shingle_join.LARGE}").collect():
        at.setdefault(r.place, set()).add(origin[r.set])
    assert sum(len(x) > 1 for x in at.values()) < len(at) / 1000


def test_wide_bitmaps_never_rule_out_a_link():
    rng = np.random.default_rng(4)
    for n in (1024, 2040, 2050, 4100, 9000):
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        for size in (n, n - n // 30, n - n // 10):
            kept = rng.permutation(a)[:size]
            other = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
            for new in (0, n // 50, n // 20, n // 2):
                b = np.unique(np.append(kept[: size - new], other[:new]))
                if len(b) < 1024:
                    continue
                may = shingle_join._wide_may_link(len(a), shingle_join._wide_parity(a), len(b), shingle_join._wide_parity(b))
                links = 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))
                assert may or not links
                assert new < n // 2 or not may


def test_shingle_groups_of_odd_rows(spark):
    rows = [(1, "a b c d"), (1, "e f g h"), (2, "A B C D"), (None, "e f g h"), (None, None), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.shingle_groups(docs).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, 1), (None, 0, None), (3, 0, 3), (3, 0, 3)], key=str)
    assert shingle_join.shingle_groups(docs.limit(0)).count() == 0


def brute_codes(rows):
    kept = [r for r in rows if r[1] is not None and all(x is not None and abs(x) < float("inf") for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    vectors = [[int((4096 * x) // 1) for x in v] for _, v, _ in kept]
    width = len(vectors[0]) // 8
    cut = [[v[p * width: (p + 1) * width] for v in vectors] for p in range(8)]
    books = [[list(v) for v in part[:16]] for part in cut]
    far = lambda v, e: sum((x - y) ** 2 for x, y in zip(v, e, strict=True))
    nearest = lambda v, book: min(range(len(book)), key=lambda k: (far(v, book[k]), k))
    for _ in range(6):
        for part, book in zip(cut, books, strict=True):
            own = [nearest(v, book) for v in part]
            for k in set(own):
                mine = [v for v, o in zip(part, own, strict=True) if o == k]
                book[k] = [sum(c) // len(mine) for c in zip(*mine, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    out = []
    for i, (vec_id, _, label) in enumerate(kept):
        best = [nearest(part[i], book) for part, book in zip(cut, books, strict=True)]
        out.append((vec_id, bytes(best).hex(), sum(far(part[i], book[k]) for part, book, k in zip(cut, books, best, strict=True)), label))
    totals = Counter()
    for _, _, error, label in out:
        totals[label] += error
    return Counter((i, code, error, totals[label], digest) for i, code, error, label in out)


@pytest.mark.parametrize("n", [300, 5])
def test_vector_codes(spark, monkeypatch, n):
    monkeypatch.setattr(vector_codes, "BLOCK", 16 * 37)
    rng = random.Random(n)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(16)], None if i % 7 == 0 else i % 3) for i in range(n)]
    rows += [rows[1], rows[1], (None, [0.5] * 16, 1), (n, [0.0] * 16, 2), (-1, None, 1), (-2, [None] * 16, 1), (-3, [float("nan")] * 16, 1), (-4, [float("-inf")] * 16, None)]
    table = spark.createDataFrame([(*r, "code", 1) for r in rows], "vec_id long, embedding array<double>, label int, code string, n int").repartition(3)
    assert Counter(tuple(r) for r in vector_codes.compress_vectors(table).collect()) == brute_codes(rows)
    assert vector_codes.compress_vectors(table.limit(0)).count() == 0
    with pytest.raises(ValueError, match="same length"):
        vector_codes.compress_vectors(table.unionByName(spark.createDataFrame([(5, [1.0] * 8, 1, "", 1)], table.schema)))
