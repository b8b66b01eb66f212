"""Near-duplicate groups, repeated passages and benchmark leaks, against brute force over every pair."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from corpora import SCHEMA, frame, ids, odd_rows, words

from keyflow.llm.decontamination import drop_leaks, leaked_items
from keyflow.llm.embeddings import similar_vectors
from keyflow.llm.line_dedup import drop_repeated_lines
from keyflow.llm.repeats import repeated_passages
from keyflow.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicates


def components(nodes, links) -> dict:
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def edited(rng, text: str, times: int) -> str:
    parts = text.split()
    for _ in range(times):
        parts[rng.randrange(len(parts))] = words(rng, 1)[0]
    return " ".join(parts)


def slow_fingerprint(text: str | None) -> int:
    parts = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace(
        "\n", " ").split(" ") if w]
    if not parts:
        return 0
    shingles = [" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = {}
    for i in range(0, 400, 4):
        texts[i] = " ".join(words(rng, 300))
        texts |= {i + k: edited(rng, texts[i], k) for k in (1, 2, 3)}
    docs = frame(spark, texts, clash=("fingerprint", "component_id", "node", "component"))
    got = {r.doc_id: r for r in near_duplicates(docs).collect() if r.doc_id is not None}
    prints = {i: slow_fingerprint(t) for i, t in [*texts.items(), *[r[:2] for r in odd_rows() if r[0] is not None]]}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert len(links) > 50
    assert {i: r.component_id for i, r in got.items()} == components(prints, links)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert ids(kept) == sorted(set(components(prints, links).values())) + [None, None]


def test_different_texts_under_one_id_are_told_apart(spark):
    rows = [(1, "one text about rivers and the sea"), (2, "quite another story of towns and their markets"),
            (2, "one text about rivers and the sea"), (2, "quite another story of towns and their markets"),
            (3, "a third one that nobody has written before"), (3, None), (4, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[4], rows[5]], key=str)


def test_fingerprints_at_most_three_bits_apart_all_link(spark):
    rng = random.Random(2)
    base = rng.getrandbits(64)
    prints = {0: base} | {n: base ^ sum(1 << b for b in rng.sample(range(64), n % 5)) for n in range(1, 200)}
    prints = {n: p for n, p in prints.items() if p not in [q for m, q in prints.items() if m < n]}
    df = spark.createDataFrame([(n, p - (1 << 64) if p >> 63 else p) for n, p in prints.items()], "node long, fingerprint long")
    expected = {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3}
    assert {tuple(r) for r in fingerprint_links(df).collect()} == expected
    with pytest.raises(ValueError):
        fingerprint_links(df, most_bits=4)


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 24))
    rows = [c * s + rng.standard_normal(24) * noise for c in centres for s, noise in ((1, 0), (5, 0), (1, .1), (2, .2), (1, .9))]
    vectors = [[float(x) for x in v] for v in rows]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23,
           vectors[0], [1e200] * 24, [1e-200] * 24, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, n_links string")
    got = {r.vec_id: r for r in similar_vectors(table).collect()}
    usable = {i: np.array(v) / max(map(abs, v)) for i, v in enumerate(vectors + odd)
              if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links = [(a, b) for a in unit for b in unit if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    degree = defaultdict(int)
    for a, b in links:
        degree[a] += 1
        degree[b] += 1
    found, total = sum(r.n_links for r in got.values()), 2 * len(links)
    assert 0.95 * total <= found <= total
    assert all(r.n_links <= degree[i] for i, r in got.items())
    root = components(range(len(vectors + odd)), links)
    same = [got[i].component_id == root[i] for i in got]
    assert len(same) == len(root) and np.mean(same) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_leaked_items_equal_counting_shingles(spark):
    rng = random.Random(4)
    items = {i: " ".join(words(rng, 8 + 3 * i)) for i in range(20)} | {20: "too short", 21: None}
    texts = {}
    for i in range(200):
        filler, item = words(rng, rng.choice([20, 200, 5000])), items[i % 20].split()
        cut = item[: max(1, len(item) * rng.randint(60, 100) // 100)]
        at = rng.randrange(len(filler))
        texts[i] = " ".join(filler[:at]) + " ... " + ", ".join(cut).upper() + "! " + " ".join(filler[at:])

    def shingles(text):
        parts = [w for w in "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()]
        return {tuple(parts[i : i + 5]) for i in range(len(parts) - 4)}

    held = {i: shingles(t) for i, t in texts.items()}
    expected = {(d, i, len(held[d] & own), len(own)) for i, own in ((i, shingles(t)) for i, t in items.items()) if own
                for d in held if len(held[d] & own) >= 0.8 * len(own)}
    docs = frame(spark, texts, clash=("item_id", "shingle", "hash", "size"))
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert 50 < len(expected) < 200
    assert {tuple(r) for r in leaked_items(docs, bench).collect()} == expected
    kept = drop_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert kept.count() == docs.count() - len({d for d, *_ in expected})


def test_items_of_a_few_words_are_found_whole(spark):
    items = spark.createDataFrame([(1, "Paris is the capital"), (2, "Ottawa"), (3, "of the"), (4, "a b c d e")], "item_id long, text string")
    texts = {1: "We know: Paris is the capital, of course.", 2: "Paris is a capital of the world", 3: "ottawa!", 4: "a b c d", 5: "a b c d e"}
    got = {tuple(r) for r in leaked_items(frame(spark, texts), items).collect()}
    assert got == {(1, 1, 1, 1), (2, 3, 1, 1), (3, 2, 1, 1), (5, 4, 1, 1)}


def test_repeated_passages_cover_every_shared_run_of_fifty_words(spark):
    rng = random.Random(5)
    passages = [words(rng, n) for n in (49, 50, 51, 80, 300)]
    texts = {}
    for i in range(60):
        own = passages[i % 5]
        texts[i] = " ".join(words(rng, rng.randint(0, 90)) + own + words(rng, rng.randint(0, 90)))
    got = defaultdict(set)
    for r in repeated_passages(frame(spark, texts, clash=("context", "low", "run"))).collect():
        got[r.doc_id] |= set(range(r.begin, r.end))
        assert r.first_doc == r.doc_id % 5
    where = defaultdict(set)
    split = {i: t.split() for i, t in texts.items()}
    for i, t in split.items():
        for at in range(len(t) - 49):
            where[tuple(t[at : at + 50])].add((i, at))
    expected = defaultdict(set)
    for places in where.values():
        if len({i for i, _ in places}) > 1:
            for i, at in places:
                expected[i] |= set(range(at, at + 50))
    assert got == expected


def test_every_copy_of_a_passage_is_found_among_many_with_the_same_beginning(spark):
    rng = random.Random(6)
    seed, shared, texts = words(rng, 10), words(rng, 60), {}
    for i in range(300):
        texts[i] = " ".join(words(rng, rng.randint(20, 45)) + seed + words(rng, rng.randint(20, 45)))
    for i in range(300, 420, 2):
        parts = words(rng, 25) + seed + words(rng, 25)
        texts[i], texts[i + 1] = " ".join(words(rng, 9) + parts), " ".join(parts + words(rng, 9))
    texts[500] = " ".join(word for _ in range(6) for word in shared + words(rng, 5))
    texts[501] = " ".join(words(rng, 7) + shared)
    got = {(r.doc_id, r.begin, r.end, r.first_doc) for r in repeated_passages(frame(spark, texts)).collect()}
    assert got == ({(i, 9, 69, i) for i in range(300, 420, 2)} | {(i + 1, 0, 60, i) for i in range(300, 420, 2)}
                   | {(500, 65 * k, 65 * k + 60, 500) for k in range(6)} | {(501, 7, 67, 500)})


def test_long_words_that_differ_at_their_end_share_no_passage(spark):
    rng = random.Random(9)
    long_words = ["".join(words(rng, 60)) for _ in range(60)]
    texts = {1: " ".join(w + "a" for w in long_words), 2: " ".join(w + "b" for w in long_words)}
    assert repeated_passages(frame(spark, texts)).count() == 0
    assert repeated_passages(frame(spark, texts | {3: texts[1]})).count() == 2


def test_adjoining_passages_name_the_document_that_has_each_first(spark):
    rng = random.Random(7)
    one, two = words(rng, 70), words(rng, 80)
    texts = {1: " ".join(one), 2: " ".join(one + two), 3: " ".join(two)}
    got = {(r.doc_id, r.begin, r.end, r.first_doc) for r in repeated_passages(frame(spark, texts)).collect()}
    assert got == {(1, 0, 70, 1), (2, 0, 70, 1), (2, 70, 150, 2), (3, 0, 80, 2)}


def test_repeated_lines_are_cut_after_their_first_place(spark):
    texts = {1: "a\nb\nc\nd\nend one", 2: "start\na\nb\nc\nd\nend two", 3: "a\nb\nother", 4: "b\nc\nd", 5: "\n\n\n\nx", 6: "\n\n\n\ny"}
    out = drop_repeated_lines(frame(spark, texts, clash=("line", "window", "version")))
    got = {r.doc_id: (r.text, r.lines_removed) for r in out.collect()}
    assert got[1] == (texts[1], 0)
    assert got[2] == ("start\nend two", 4)
    assert got[3] == (texts[3], 0)
    assert got[4] == ("", 3)
    assert got[5] == (texts[5], 0) and got[6] == (texts[6], 0)
    assert got[9001] == (None, 0) and got[9002] == ("", 0)
    assert out.count() == len(texts) + len(odd_rows())


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    results = [near_duplicates(docs), drop_near_duplicates(docs), leaked_items(docs, items), drop_leaks(docs, items),
               repeated_passages(docs), drop_repeated_lines(docs), similar_vectors(vectors)]
    assert [r.count() for r in results] == [0] * len(results)
    some = frame(spark, {1: "a few words that leak nothing at all"})
    assert drop_leaks(some, items).count() == some.count()
