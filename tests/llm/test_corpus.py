"""The corpus operators against brute force, round trips and held-out labels, on small rows with odd ones among them."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from lodgeflow.llm import common, fingerprints, html_text, line_dedup, mixing, neighbours, packing, quality, simhash, substring_dedup, warc
from lodgeflow.session import scratch_path

DOCS = "doc_id long, text string, source string, n_chars long, key string, at int"
WORDS = "alder birch cedar dune ember fjord grove heath islet knoll larch marsh".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(("", "s", "ward", "land", "ly")) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared lines, NULLs, empty and one-word texts, one long text, equal and missing ids."""
    rng = random.Random(4)
    shared, texts = sentence(rng, 60), [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[5] + " tail", shared, f"head\n{shared}\nmid\n{shared}", f"{texts[7]}\n{shared}", None, "", "one", "é" * 70, "a" * 300, "Ab\tcD\n\n" * 30, sentence(rng, 9000)]
    out = [(i, t, ("web", "books", None)[i % 3], len(t or ""), "k", i) for i, t in enumerate(texts)]
    return [*out, out[2], (None, "without an id " * 9, "web", 0, None, None), (None, None, None, None, None, None), (7, "another text with id seven", "web", 1, "k", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_fingerprints(spark, rows, docs, empty):
    own = [r for r in rows if r[0] is not None and r[5] == r[0]][:-1]  # ids that occur once, in order
    own = [r for r in own if r[0] not in (2, 7)]
    got = {r.doc_id: r for r in fingerprints.edit_robustness(spark.createDataFrame(own, DOCS)).collect()}
    assert len(got) == len(own)
    for (i, text, *_), (_, after, *_) in zip(own, own[1:] + own[:1], strict=True):
        text, after = text or "", after or ""
        k = len(text) // 4
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256((text[: len(text) - k] + after[:k]).encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and (k or got[i].near_edited == 1)
        if i < 39 and len(text.split()) > 60:  # later texts share passages
            assert got[i].near_edited > 0.4 > got[i].near_next
    by_text = defaultdict(set)
    for i, text, *_ in own:
        by_text[text or ""].add(got[i].fingerprint)
    assert all(len(x) == 1 for x in by_text.values()) and len(set.union(*by_text.values())) == len(by_text)
    assert fingerprints.edit_robustness(docs).count() == len(rows)
    assert fingerprints.fingerprint(docs).select("doc_id", "fingerprint").where("fingerprint is null").count() == 0
    assert fingerprints.edit_robustness(empty).count() == 0


def test_phrases_do_not_depend_on_offset():
    rng = random.Random(1)
    passage = sentence(rng, 400).encode()
    root, sketch = fingerprints.parse_texts([passage, b"x " * 7 + passage, sentence(rng, 400).encode()])
    like = fingerprints.likeness(root[[0, 0]], sketch[[0, 0]], root[1:], sketch[1:])
    assert like[0] > 0.9 > 0.4 > like[1]


def test_mix(rows, docs, empty):
    got = mixing.mix_report(docs).collect()
    sizes = [len((r[1] or "").split()) for r in rows]
    assert sorted(r["size"] for r in got) == sorted(sizes)
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 3 for s in taken)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes))
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_report(docs).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter(w for r in rows for w in (r[1] or "").split())
    assert all(n <= 2 * words[w] for w, n in Counter(w for r in mixed.collect() for w in (r.text or "").split()).items())
    assert mixing.mix_report(empty).count() == 0


def test_shares_and_permutation():
    assert mixing.share_out([10, 100, 100], [5, 2, 1], 150, 2) == pytest.approx([20, 260 / 3, 130 / 3])
    for n in (1, 2, 5, 1000, 4097):
        assert sorted(mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 9))) == list(range(n))
    draws = mixing.draw_shards(np.array([50, 0, 7]), 10, 1)
    assert draws.sum(0).tolist() == [50, 0, 7] and draws.sum(1).tolist() == [10] * 5 + [7]


def test_archives(spark):
    pages = [(1, "https://a.example/x?y=1#z", "<p>é</p>", 0), (2, "https://a.example/2", "<p>é</p>", 0), (5, None, "<p>é</p>", 0), (3, "bad url", None, 0), (4, "http://b.example", "", 0),
             (6, "http://b.example/6", "WARC/1.1\r\n\r\n\r\n\r\ntricky\r\n\r\n", 0), (6, "http://b.example/6", "WARC/1.1\r\n\r\n\r\n\r\ntricky\r\n\r\n", 0), (None, "http://b.example/n", "<p>é</p>", 0), (8, "u", "x" * 300_000, 0)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, record_id int")
    path = scratch_path(spark, "test-warc")
    got = warc.archive_round_trip(frame, path).collect()
    want = []
    for i, _, h, _ in pages:
        data = (h or "").encode()
        top = max(j for j, _, g, _ in pages if (g or "") == (h or "") and j is not None)
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if i == top else "revisit", None if i == top else top))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    payloads = {bytes(r.payload).decode() for r in warc.read_records(spark, path).where("record_type = 'response'").collect()}
    assert payloads == {h or "" for _, _, h, _ in pages}
    assert warc.archive_round_trip(frame.limit(0), scratch_path(spark, "test-warc")).count() == 0


def brute_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k: k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=3):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates(rows, docs, empty):
    prints = [brute_simhash(r[1]) for r in rows]
    group = components(prints)
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(str((r[0], f"{p:016x}", least[g])) for r, p, g in zip(rows, prints, group, strict=True))
    assert sorted(str((r.doc_id, r.fingerprint, r.component_id)) for r in simhash.near_duplicates(docs).collect()) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bucket", [10, 4096])
def test_dense_fingerprints(spark, bucket):
    """Hundreds of fingerprints around a few centres, with buckets that are split again and again."""
    rng, prints = random.Random(2), set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        for _ in range(120):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(40), rng.randint(0, 5))))
    prints = sorted(prints)
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fp long")
    found = common.connected_components(simhash.near_links(frame, 3, bucket)).collect()
    name = {int(np.int64(r.node).view(np.uint64)): r.component for r in found}
    pairs = set(zip(components(prints), (name.get(p, p) for p in prints), strict=True))
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_quality(spark, docs, empty):
    """Made-up good prose and shouted junk; the model must tell apart ids whose labels it has not seen."""
    rng = random.Random(3)
    texts = [(i, sentence(rng, 40) + "." if i % 2 else sentence(rng, 40).upper().replace(" ", "!! ")) for i in range(300)]
    frame, labels = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(i, i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    got = quality.score_quality(frame, labels).collect()
    assert len(got) == 300 and 60 < sum(r.held_out for r in got) < 140
    assert all(0 <= r.score <= 1 and r.predicted == r.doc_id % 2 == (r.score >= 0.5) for r in got)
    clashing = frame.withColumn("stat_words", F.lit("x")).withColumn("document", F.lit(None).cast("string"))
    kept = quality.keep_good_documents(clashing, labels)
    assert kept.columns == clashing.columns and {r.doc_id for r in kept.collect()} == set(range(1, 300, 2))
    assert quality.score_quality(docs, labels.limit(0)).where("score = 0.5").count() == docs.count()
    assert quality.score_quality(empty, labels).count() == 0


def small_tokenizer() -> str:
    """A lower-casing tokenizer over single letters with word ends; marks are split from letters."""
    vocab = {c + end: i for i, (c, end) in enumerate((c, end) for c in "abcdefghijklmnopqrstuvwxyz.,!é" for end in ("", "</w>"))}
    t = Tokenizer(models.BPE(vocab, [], end_of_word_suffix="</w>"))
    t.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Replace(Regex(r"\s+"), " "), normalizers.Lowercase()])
    t.pre_tokenizer = pre_tokenizers.Split(Regex(r"\p{L}+|[^\s\p{L}]+"), "removed", invert=True)
    return t.to_str()


def test_packing(rows, docs, empty):
    text, capacity = small_tokenizer(), 64
    t = Tokenizer.from_str(text)
    got = packing.pack_documents(docs, text, capacity).collect()
    lengths = [len(t.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows]
    assert sum(r.length for r in got) == sum(lengths) and len(got) == sum(-(-n // capacity) for n in lengths)
    inside = defaultdict(list)
    for r in got:
        inside[r.sequence_id].append((r.offset, r.length))
    for pieces in inside.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(inside) <= -(-sum(lengths) // capacity) * 1.1 + 1
    assert packing.pack_documents(empty, text).count() == 0


def test_plan_takes_every_rank_once():
    rng = random.Random(5)
    counts = {rng.randint(1, 100): rng.randint(1, 900) for _ in range(40)}
    ranks, room = defaultdict(list), Counter()
    for length, first, n, sequence, _ in packing.plan_best_fit(counts, 100):
        ranks[length] += range(first, first + n)
        room.update({s: length for s in range(sequence, sequence + n)})
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
    assert max(room.values()) <= 100


def test_neighbours(spark):
    rng = np.random.default_rng(6)
    data = rng.standard_normal((4000, 16)).astype(np.float32)
    data[100:1500] = data[7]  # a common vector
    table = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(5000, None, None), (5100, [0.0] * 16, ""), (5200, [float("nan")] * 16, ""), (5300, [None] * 16, ""), (None, data[3].tolist(), "")]
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(spark.createDataFrame(table, "vec_id long, embedding array<float>, rank string")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score, r.rank))
    assert set(got) == set(range(0, 4000, 100))
    hits, wide = 0, data.astype(float)
    for q, found in got.items():
        far = np.sqrt(((wide - wide[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(4000), far)) if i != q][:10]
        assert [r for _, _, r in found] == list(range(1, 11)) and all(s == pytest.approx(far[v]) for v, s, _ in found)
        hits += len(set(best) & {v for v, _, _ in found})
    assert hits >= 0.9 * 10 * len(got)
    few = spark.createDataFrame(table[:4], "vec_id long, embedding array<float>, rank string")
    assert neighbours.nearest_neighbours(few).count() == 3
    assert neighbours.nearest_neighbours(few.limit(0)).count() == 0


def test_neighbours_outside_groups_of_near_copies(spark):
    rng = np.random.default_rng(8)
    data = rng.standard_normal((12000, 24))
    copies = rng.permutation(12000)[:7200]
    data[copies] = data[copies[:20]][np.arange(7200) % 20] + 1e-3 * rng.standard_normal((7200, 24))
    pairs = np.setdiff1d(np.arange(0, 12000, 200), copies)  # with two near copies each, fewer than a result has
    for i in (1, 2):
        data[pairs + i] = data[pairs] + 1e-3 * rng.standard_normal((len(pairs), 24))
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")).collect():
        found[r.query_id].add(r.vec_id)
    recall = defaultdict(list)
    for q in range(0, 12000, 100):
        best = np.argsort(((data - data[q]) ** 2).sum(1))[1:11]
        recall["group" if q in copies else "pair" if q in pairs else "alone"].append(len(found[q] & set(best.tolist())) / 10)
    assert len(recall) == 3 and all(np.mean(hits) >= 0.9 for hits in recall.values()), {kind: np.mean(hits) for kind, hits in recall.items()}


def test_repeated_strings(rows, docs, empty):
    last = 2**63 - 1
    texts = [(last if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    first = {}
    for i, b in texts:
        for k in range(len(b) - 49):
            first[b[k: k + 50]] = min(i, first.get(b[k: k + 50], last))
    want = []
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 49):
            if first[b[k: k + 50]] < i:
                gone[k: k + 50] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        want.append((len(b), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    got = substring_dedup.remove_repeated_strings(docs).collect()
    assert sorted(want) == sorted(tuple(r)[1:5] for r in got)
    assert substring_dedup.remove_repeated_strings(empty).count() == 0


def test_anchors_spread_evenly_and_buckets_may_share_none(spark):
    rng = np.random.default_rng(8)
    text = lambda n: rng.integers(97, 123, n).astype(np.uint8).tobytes().decode()
    own, _, gram = substring_dedup.anchors([text(300_000).encode()])
    assert np.histogram(gram >> np.uint64(60), bins=16)[0].max() < len(own) / 10
    both = text(60)
    rows = spark.createDataFrame([(1, text(500) + both), (2, both + text(500)), (3, text(500))], "id long, text string")
    assert {r.id for r in substring_dedup._shared_anchors(rows, 40).collect()} == {1, 2}


def test_anchors_of_long_texts_do_not_depend_on_the_parts_they_are_scanned_in(monkeypatch):
    text = np.random.default_rng(4).integers(97, 100, 200_000).astype(np.uint8).tobytes()
    whole = set(zip(*(x.tolist() for x in substring_dedup.anchors([b"short", text])), strict=True))
    monkeypatch.setattr(substring_dedup, "SCAN", 7_001)
    assert set(zip(*(x.tolist() for x in substring_dedup.anchors([b"short", text])), strict=True)) == whole


def test_multikey_order():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 2, (500, 21), np.uint8)
    data[:200, :17] = 1
    assert [data[i].tobytes() for i in substring_dedup.multikey_order(data)] == sorted(r.tobytes() for r in data)


def test_repeated_lines(spark, docs, empty):
    long, rng = " ".join(WORDS * 3), random.Random(8)
    short = [sentence(rng, 10) for _ in range(8)]
    table = [(1, f"intro\n{long}\nend"), (2, f"other\n{long}\nlast"), (3, "\n".join(["own", *short])), (4, "\n".join([*short, "more"])), (5, "own\nend\nlast"), (6, f"{long}\n{long}"), (7, None), (8, "")]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert got == {1: (table[0][1], 0), 2: ("other\nlast", 1), 3: (table[2][1], 0), 4: ("more", 8), 5: ("own\nend\nlast", 0), 6: ("", 2), 7: (None, 0), 8: ("", 0)}
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_repeated_runs_are_removed_to_their_ends(spark):
    """An earlier document holds the middle of a run, a later one all of it."""
    run = [f"{a} {b} {i}" for i, (a, b) in enumerate(zip(WORDS * 3, WORDS[5:] * 5))][:30]
    table = [(1, "\n".join(["one", *run[3:-3], "two"])), (2, "\n".join(["three", *run, "four"])), (3, "\n".join(["five", *run, "six"])), (4, "\n".join(["seven", *run[:9], "eight"]))]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert got == {1: table[0][1], 2: "\n".join(["three", *run[:3], *run[-3:], "four"]), 3: "five\nsix", 4: "seven\neight"}


def test_page_text(spark):
    """Made-up pages: one host with a template that markup alone does not give away, and single odd pages."""
    page = "<html><head><title>T</title><style>p{{}}</style></head><body><div>All rights kept by us</div><div>{}</div><div><p>Call us today</p></div></body></html>"
    table = [(i, f"https://shop.example/{i}", page.format(f"Story {WORDS[i]} &amp; more"), 0) for i in range(8)]
    full = ("<!-- x --><nav><a>Menu</a></nav><header>Top</header><article class='post'><header><h1>Big  news</h1></header><p><b>Fi</b>rst &lt;one&gt;<br>two<p>three<script>var a='</p>';</script>"
            "<aside>See also</aside><div class=\"share-buttons\">Share</div><form>Mail</form><section id=comments><p>Nice!</p></section><p>four</article><footer>&copy; us</footer>")
    table += [(20, "http://a.example/x", full, 0), (21, None, None, 0), (22, "x", "", 0), (23, "y", "plain <text", 0), (24, "y", "<main><p>Only &eacute;</p></main><div class=ad>Buy</div>", 0)]
    frame = spark.createDataFrame(table, "page_id long, url string, html string, host int")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(frame).collect()}
    texts = {i: f"Story {WORDS[i]} & more" for i in range(8)} | {20: "Big news First <one> two three four", 21: "", 22: "", 23: "plain <text", 24: "Only é"}
    assert got == {i: (t, len(t)) for i, t in texts.items()}
    assert html_text.extract_text(frame.limit(0)).count() == 0


def page_texts(spark, pages):
    """Texts of (url, html) pages in order."""
    frame = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_text.extract_text(frame).orderBy("page_id").collect()]


def test_lines_that_a_host_repeats_inside_articles_are_no_text(spark):
    """Made-up pages with a sign-up line that neither tag nor class tells from the story."""
    page = "<html><body><article><h1>{0}</h1><p>Story of {0}</p><p>Get our letter every week</p></article></body></html>"
    assert page_texts(spark, [(f"http://a.example/{i}", page.format(WORDS[i])) for i in range(8)]) == [f"{w} Story of {w}" for w in WORDS[:8]]


def test_copies_of_a_page_are_no_evidence_for_a_template(spark):
    """Made-up captures: one page under several addresses and again and again under one, on a host with and without other pages."""
    page = "<html><body><div>All rights kept by us</div><div><p>Story of {0}</p><p>{0} ends</p></div></body></html>"
    copies = [(f"http://a.example/{i % 3}", page.format("alder")) for i in range(6)]
    assert page_texts(spark, copies) == ["All rights kept by us Story of alder alder ends"] * 6
    others = [(f"http://a.example/{w}", page.format(w)) for w in WORDS[1:5]]
    assert page_texts(spark, copies + others) == ["Story of alder alder ends"] * 6 + [f"Story of {w} {w} ends" for w in WORDS[1:5]]
    dated = [("http://b.example/x", page.format("alder").replace("kept by us", f"kept, day {i}")) for i in range(6)]
    assert page_texts(spark, dated) == [f"All rights kept, day {i} Story of alder alder ends" for i in range(6)]


def test_class_words_do_not_drop_articles(spark):
    """Made-up pages whose class names speak of side bars and sharing, on hosts with one page and with a template."""
    wrapped = '<div class="layout has-sidebar"><article>Whole {0}</article><div class="sidebar">Else</div></div>'
    named = '<article class="post category-social"><p>Whole {0}</p><div class="share">Tell</div></article>'
    plain = '<body><div class="layout has-sidebar"><p>Whole story of {0}</p><div class="sidebar">Else</div></div></body>'
    assert page_texts(spark, [(f"http://{i}.example/", p.format("alder")) for i, p in enumerate([wrapped, named, plain])]) == ["Whole alder", "Whole alder", "Whole story of alder"]
    for page, text in ((wrapped, "Whole {0}"), (named, "Whole {0}"), (plain, "Whole story of {0}"), ('<article><p class="notice">Whole {0}</p></article>', "Whole {0}")):
        assert page_texts(spark, [(f"http://a.example/{w}", page.format(w)) for w in WORDS]) == [text.format(w) for w in WORDS]


def test_head_without_end_tag(spark):
    head = "<!doctype html><html><head><meta charset=utf-8><title>Title</title><style>p{}</style><script>var a='<p>';</script>"
    pages = [head + "<body><p>Whole page</p></body></html>", head + "<p>Whole page", head + "</head><p>Whole page"]
    assert page_texts(spark, [(f"http://{i}.example/", p) for i, p in enumerate(pages)]) == ["Whole page"] * 3


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5)]
    got = {r.node: r.component for r in common.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1100)}


def test_running_total_over_slices(spark):
    frame = common.stored(spark.range(1000).select((F.col("id") % 3).alias("g"), "id"), "numbers")
    got = common.running_total(frame, ["g"], ["id"], F.lit(1), "n", rows_per_slice=100).collect()
    for g in range(3):
        assert sorted(r.n for r in got if r.g == g) == list(range(len([r for r in got if r.g == g])))


def test_comments_and_adverts_are_no_text_on_hosts_with_a_template(spark):
    """Made-up pages whose comments, adverts and sidebars differ from page to page, some longer than the story."""
    page = ("<html><body><div class=top>Our site</div><div class='has-sidebar'><article><h1>{0}</h1><p>Story of {0}</p><div class='comments'><p>{1}</p></div></article></div>"
            "<div class='advert'>Buy {0}</div><div class='sidebar'>More {0}</div></body></html>")
    plain = "<html><body><div class=top>Our site</div><div class=story><p>Story of {0}</p></div><div class='comments'><p>{1}</p></div><div class='advert'>Buy {0}</div></body></html>"
    said = [f"I liked {w} " * 9 for w in WORDS[:8]]
    assert page_texts(spark, [(f"http://a.example/{w}", page.format(w, c)) for w, c in zip(WORDS, said)]) == [f"{w} Story of {w}" for w in WORDS[:8]]
    assert page_texts(spark, [(f"http://b.example/{w}", plain.format(w, c)) for w, c in zip(WORDS, said)]) == [f"Story of {w}" for w in WORDS[:8]]


def test_repeated_lines_against_brute_force(spark):
    """Every stretch of lines with 25 words or more that also stands at an earlier place is gone, and nothing else."""
    rng = random.Random(5)
    lines = [sentence(rng, rng.choice((1, 3, 9, 14, 30))) for _ in range(40)]
    texts = []
    for _ in range(50):
        parts = [lines[a: a + rng.randint(1, 7)] for a in rng.choices(range(34), k=rng.randint(1, 4))]
        texts.append([x for part in parts for x in (*part, sentence(rng, 2))])
    seen, want = set(), []
    for text in texts:
        gone = set()
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                if sum(len(x.split()) for x in text[a:b]) >= 25:
                    if tuple(text[a:b]) in seen:
                        gone.update(range(a, b))
                    seen.add(tuple(text[a:b]))
        want.append("\n".join(x for i, x in enumerate(text) if i not in gone))
    frame = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_input_columns_can_have_any_name(spark):
    names = ["_id", "_key", "_row", "_doc", "removed", "row", "own", "n", "key", "_of", "lines", "_spans", "component", "_taken"]
    frame = spark.createDataFrame([(i, f"{WORDS[i]} " * 30, "web", *names) for i in range(3)], ["doc_id", "text", "source", *names])
    for out in (line_dedup.drop_repeated_lines(frame), simhash.drop_near_duplicates(frame), mixing.mixed_documents(frame)):
        rows = out.collect()
        assert len(rows) >= 3 and all(r[c] == c for r in rows for c in names)
