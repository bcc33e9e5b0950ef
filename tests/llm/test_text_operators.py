"""Text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from paratime.llm import (
    byte_pairs,
    centroids,
    components,
    decontamination,
    fingerprints,
    language,
    language_model,
    line_chunks,
    minhash_join,
    personal_data,
    quality,
    ranked_search,
    shingle_join,
    word_pieces,
)

SCHEMA = "doc_id bigint, text string, token_ids string, score string, _key string, component string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = ["", None, " \n\t ", "a", "word " * 3000, "é" * 5000, "x\x00y", "naïve  café\r\n\r\n  don't", "same", "same", "😀 z" * 40]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows, a null key, and columns that clash with the results."""
    rows = [(i, t, "1", None, "2", "3") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no key", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_ids_equal_the_library_and_decode_to_the_text(odd, empty):
    ranks = byte_pairs.rank_file()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=table, special_tokens={})
    for chunk, overlap in ((byte_pairs.CHUNK, byte_pairs.OVERLAP), (50, 12)):
        coded = byte_pairs.decode(byte_pairs.encode(odd, ranks, chunk=chunk, overlap=overlap), ranks)
        rows = coded.collect()
        assert len(rows) == len(ODD) + 2
        for row in rows:
            assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
            assert bytes(row["decoded"]).decode() == (row["text"] or "")
        assert coded.columns == [*odd.columns, "decoded"]
    assert byte_pairs.encode(empty, ranks).count() == 0


def test_ids_where_chunks_begin_in_white_space(spark):
    # A made-up rank file in which white space merges.
    tokens = [*(bytes([i]) for i in range(256)), b"\n\n", b"\r\n", b" \t"]
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    texts = ["word " * 8 + "a" * pad + space + "begin of the next part " * 4
             for space in ("\n\n", "\r\n", "\r\n\r\n", " \t", "\n" * 20) for pad in range(12)]
    rows = byte_pairs.encode(frame(spark, texts), ranks, chunk=50, overlap=12).collect()
    library = byte_pairs._encoding(ranks)
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == library.encode_ordinary(row["text"]), row["text"]


def test_chunks_without_a_common_boundary_stay_one_piece():
    assert byte_pairs.stitches([{"head": [], "tail": [11, 13]}, {"head": [3, 5], "tail": [12]}, {"head": [1], "tail": []}], 10) == [13]
    assert byte_pairs.stitches([{"head": [], "tail": [10]}, {"head": [0], "tail": []}], 10) == [10]


def greedy(word, vocabulary):
    rest, count, start = "▁" + word, 0, True
    while rest:
        fits = [p for p in vocabulary if rest.startswith(p) and p.startswith("▁") == start]
        if not fits:
            return None
        rest, count, start = rest[len(max(fits, key=len)):], count + 1, False
    return count


def test_longest_matches_equal_greedy_search(odd, empty):
    rng = random.Random(5)
    for _ in range(40):
        vocabulary = {*words(rng, 12, "abc"), *("▁" + w for w in words(rng, 6, "abc")), "▁", *rng.sample("abc", 2)}
        automaton = word_pieces.longest_match(sorted(vocabulary))
        for word in words(rng, 60, "abcd"):
            assert automaton.count(word) == greedy(word, vocabulary), (word, vocabulary)
    found = word_pieces.count_pieces(odd.where("doc_id >= 0"), ["▁", "▁wor", "d", "▁a"]).orderBy("doc_id").collect()
    assert [r["pieces"]["n_words"] for r in found[:5]] == [0, 0, 0, 1, 3000]
    assert found[4]["pieces"].asDict() == {"n_words": 3000, "n_tokens": 6000, "n_unknown": 0}
    assert word_pieces.count_pieces(empty, ["▁a"]).count() == 0


def test_personal_data(odd, empty):
    text = ("Mail jo@ex.org_x@a.b.c, host 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111, not 4111111111111112. "
            "Call +1 (555) 010-9999. IBAN GB82 WEST 1234 5698 7654 32; 123-45-6789 without a reason. " + "." * 80
            + " SSN 123-45-6789")
    found = [(s["kind"], text[s["start"]:s["end"]]) for s in personal_data.find_spans(text)]
    assert found == [
        ("email", "jo@ex.org"), ("email", "_x@a.b.c"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("social_security", "123-45-6789")]
    assert personal_data.find_spans("9" * 200_000 + "@" + "a" * 200_000 + "@" * 1000) == []
    assert all(r["personal_data"] == [] for r in personal_data.mark_personal_data(odd).collect())
    assert personal_data.mark_personal_data(empty).count() == 0


def test_language_of_held_out_texts(spark, odd, empty):
    rng = random.Random(1)
    kinds = {"aa": "abcde", "bb": "cdefg", "cc": "efghi"}
    rows = [(i, " ".join(words(rng, rng.randint(8, 80), kinds[k])), k) for i, k in enumerate(rng.choices(sorted(kinds), k=300))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    parser = language.fit(docs.where("doc_id % 3 > 0"))
    found = language.identify(docs.where("doc_id % 3 = 0"), parser).collect()
    assert sum(r["language"]["lang"] == r["lang"] for r in found) >= 0.95 * len(found)
    for model in (parser, None):
        by_id = {r["doc_id"]: r["language"] for r in language.identify(odd, model).collect()}
        assert [tuple(by_id[i]) for i in (0, 1, 2)] == [("und", 0.0)] * 3
        assert language.identify(empty, model).count() == 0
    assert language.fit(odd.withColumn("lang", F.lit(None).cast("string"))) is None


def test_phrases_equal_a_parse_by_substring_search():
    rng = random.Random(2)
    sample = "".join(rng.choices("ab c", k=60))
    parser = language.Parser({"x": language.normalise(sample)})
    reference = language.normalise(sample)
    for _ in range(50):
        text = " ".join(words(rng, 12, "abcd"))
        count, phrase = 0, ""
        for char in text:
            if phrase and phrase + char in reference:
                phrase += char
            else:
                count, phrase = count + 1, char if char in reference else ""
        assert parser.phrases([text])[1][0, 0] == count


def test_quality_of_held_out_texts(spark, odd, empty):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        text = words(rng, 60)
        good = rng.random() < 0.7
        rows.append((i, " ".join(text) if good else " ".join(w.upper() + "!!" for w in text), int(good)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit(docs.where("doc_id % 4 > 0"))
    found = quality.score_quality(docs.where("doc_id % 4 = 0"), model).collect()
    assert all((r["score"] >= quality.GOOD_FROM) == (r["quality"] == 1) for r in found)
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.score_quality(empty, model).count() == 0
    assert quality.fit(docs.where("false")) is None
    assert quality.score_quality(docs, None).first()["score"] == 0.5


def test_leaks_in_any_order(spark, odd, empty):
    rng = random.Random(4)
    items = [" ".join(words(rng, 40)) for _ in range(5)]
    a = items[0].split()
    texts = [
        "start " + items[1].upper() + " end",
        " ".join(a[25:] + ["other"] * 9 + a[:25]),  # parts in another order
        " ".join(a[:12] + words(rng, 60)),  # too little of it
        " ".join(words(rng, 200)),
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id bigint, text string")
    found = {r["doc_id"]: [(x["item"], x["coverage"]) for x in r["leaks"]]
             for r in decontamination.find_leaks(frame(spark, texts), benchmark).collect()}
    assert found == {0: [("1", 1.0)], 1: [("0", 1.0)], 2: [], 3: []}
    assert all(r["leaks"] == [] for r in decontamination.find_leaks(odd, benchmark).collect())
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(odd, benchmark.where("false")).count() == len(ODD) + 2


def test_word_scores_equal_exact_counts(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)  # so that words are joined as well
    rng = random.Random(6)
    train = [" ".join(rng.choices(["The", "a", "of", *words(rng, 9)], k=50)) for _ in range(60)]
    grams = language_model.count_grams(frame(spark, train))
    counts = Counter(w for t in train for w in [*t.lower().split(), None])
    n, v = counts.total(), len(counts)
    texts = [train[0], "the unseenword", "", None]
    for row in language_model.score_texts(frame(spark, texts), grams).collect():
        tokens = [*(texts[row["doc_id"]] or "").lower().split(), None]
        found = row["lm"]
        assert (found["n_tokens"], found["train_tokens"]) == (len(tokens), n)
        assert found["n_known"] == sum(counts[w] > 0 for w in tokens)
        assert math.isclose(found["base_score"], sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens))
        assert found["score"] < 0
    assert language_model.score_texts(odd, grams).count() == len(ODD) + 2
    assert language_model.score_texts(empty, grams).count() == 0
    assert language_model.score_texts(odd, language_model.count_grams(empty)).count() == len(ODD) + 2


@pytest.mark.parametrize("filter_bytes", [language_model.GREATEST_BYTES, 400, 0])
def test_scores_count_every_pair_whatever_the_filter_holds(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(language_model, "GREATEST_BYTES", filter_bytes)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 12)
    rng = random.Random(14)
    vocabulary = words(rng, 40)
    train = [" ".join(rng.choices(vocabulary, k=12)) for _ in range(50)]
    train += [t for t in train[:20] for _ in range(2)]  # pairs of several counts
    tokens = lambda text: [None, *text.split(), None]
    single = Counter(w for t in train for w in tokens(t)[1:])
    pairs = Counter(p for t in train for p in zip(tokens(t), tokens(t)[1:]))
    alone = lambda w: (single[w] + 0.1) / (single.total() + 0.1 * (len(single) + 1))
    texts = [*train[15:25], "unseen " + train[0], " ".join(reversed(train[1].split())), ""]
    grams = language_model.count_grams(frame(spark, train))
    for row in language_model.score_texts(frame(spark, texts), grams).collect():
        t = tokens(texts[row["doc_id"]])
        want = sum(math.log10(0.8 * alone(w) + 0.2 * pairs[v, w] / max(single[v], 1)) for v, w in zip(t, t[1:]))
        assert math.isclose(row["lm"]["score"], want, rel_tol=2e-3, abs_tol=1e-3)


def test_repeated_passages_go_but_the_first(spark, odd, empty):
    rng = random.Random(7)
    line = lambda n: " ".join(words(rng, n))
    long_line, block = line(70), "\n".join(line(8) for _ in range(40))
    own = [[line(9), line(7)] for _ in range(4)]
    texts = ["\n".join([own[0][0], long_line, own[0][1]]), "\n".join([own[1][0], long_line, own[1][1]]),
             own[2][0] + "\n" + block, own[3][0] + "\n" + own[3][1] + "\n" + block]
    found = {r["doc_id"]: r for r in line_chunks.drop_repeated_lines(frame(spark, texts)).collect()}
    assert found[0]["text"] == texts[0] and found[2]["text"] == texts[2]
    assert found[1]["text"] == "\n".join(own[1])
    assert found[3]["text"].startswith("\n".join(own[3])) and len(found[3]["text"]) < len(texts[3]) / 2
    rows = line_chunks.drop_repeated_lines(odd.where("doc_id < 4")).orderBy("doc_id").collect()
    assert [(r["text"], r["removed_chunks"]) for r in rows] == [("", 0), (None, 0), (ODD[2], 0), ("a", 0)]
    assert line_chunks.drop_repeated_lines(odd).count() == len(ODD) + 2
    assert line_chunks.drop_repeated_lines(empty).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(13)
    line = lambda n: " ".join(words(rng, n))
    passages = [[line(rng.choice([6, 17, 26, 55])) for _ in range(rng.randint(1, 6))] for _ in range(8)]
    passages += [[line(20), "", line(31)], [line(20)] * 8]
    texts = [[x for p in rng.choices(passages, k=4) for x in [line(rng.randint(1, 60)), *p][rng.randint(0, 1):]] for _ in range(25)]
    runs = [(d, i, tuple(t[i:j])) for d, t in enumerate(texts) for i in range(len(t)) for j in range(i + 1, len(t) + 1)
            if sum(len(x.split()) for x in t[i:j]) >= 50 and t[i] and t[j - 1]]
    first, gone = {}, set()
    for d, i, run in runs:
        original = first.setdefault(run, (d, i))
        if original[0] < d or original[1] + len(run) <= i:
            gone |= {(d, k) for k in range(i, i + len(run))}
    found = {r["doc_id"]: r for r in line_chunks.drop_repeated_lines(frame(spark, ["\n".join(t) for t in texts])).collect()}
    for d, t in enumerate(texts):
        assert found[d]["text"] == "\n".join(x for i, x in enumerate(t) if (d, i) not in gone)
        assert found[d]["removed_chunks"] == sum((d, i) in gone and (d, i - 1) not in gone for i in range(len(t)))


def test_columns_named_like_inner_ones_stay(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(i, passage, f"k{i}", i + 10) for i in range(3)], "doc_id bigint, text string, _key string, repeated int")
    extra = rows.withColumns({c: F.col("repeated") for c in ("id", "row", "own_id", "hash", "weight", "_term")})
    cut = line_chunks.drop_repeated_lines(extra).orderBy("doc_id").collect()
    assert [(r["text"], r["_key"], r["repeated"], r["row"], r["removed_chunks"]) for r in cut] == [
        (passage, "k0", 10, 10, 0), ("", "k1", 11, 11, 1), ("", "k2", 12, 12, 1)]
    marked = fingerprints.fingerprints(extra).orderBy("doc_id").collect()
    assert [(r["hash"], r["weight"], r["_term"]) for r in marked] == [(i, i, i) for i in (10, 11, 12)]
    assert len({r["fingerprint"] for r in marked}) == 1


def test_fingerprints_follow_texts(spark, odd, empty):
    rng = random.Random(8)
    base = words(rng, 300)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:280], *words(rng, 20)]), " ".join(words(rng, 300)), ""]
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(frame(spark, texts)).collect()}
    apart = lambda a, b: ((found[a] ^ found[b]) & (2**64 - 1)).bit_count()
    assert apart(0, 1) == 0 and apart(0, 2) < 12 < apart(0, 3) and found[4] == 0
    assert fingerprints.fingerprints(odd).count() == len(ODD) + 1  # equal rows give one
    assert fingerprints.fingerprints(empty).count() == 0


def test_near_fingerprints_equal_brute_force(spark):
    rng = random.Random(9)
    base = [rng.getrandbits(64) - 2**63 for _ in range(30)]
    rows = sorted({b ^ sum(1 << k for k in rng.sample(range(63), rng.randint(0, 5))) for b in base for _ in range(6)})
    df = spark.createDataFrame([(x,) for x in rows], "fingerprint bigint")
    want = {(a, b) for a in rows for b in rows if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {(r["query"], r["near"]) for r in fingerprints.near_fingerprints(df, df).collect()} == want
    docs = [(i, x) for i, x in enumerate(rows + rows[:40])]
    table = spark.createDataFrame(docs, "doc_id bigint, fingerprint bigint")
    for r in fingerprints.near_documents(table.where("doc_id % 20 = 0"), table).collect():
        near = [i for i, x in docs if (r["fingerprint"], x) in want]
        assert (r["near_documents"], r["near_first"]) == (len(near), min(near))


def test_next_row_in_key_order(spark):
    keys = random.Random(10).sample(range(-1000, 10**12), 70)
    rows = spark.createDataFrame([(k, f"t{k}") for k in keys], "doc_id bigint, text string")
    order = sorted(keys)
    want = {k: f"t{n}" for k, n in zip(order, order[1:] + order[:1])}
    assert {r["doc_id"]: r["next"] for r in fingerprints.with_next(rows, "doc_id", "text", "next").collect()} == want


def smallest_reachable(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_equal_brute_force(spark):
    rng = random.Random(11)
    links = [(i, i + 1) for i in range(100, 130)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a int, b int")).collect()}
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert got == smallest_reachable(nodes, [x for x in links if x[0] != x[1]])


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 50)])
def test_similar_sets_equal_brute_force(spark, odd, empty, size, percent):
    rng = random.Random(12)
    texts = []
    for _ in range(8):
        base = words(rng, rng.choice([3, 7, 40, 90]))
        for _ in range(6):
            own = list(base)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = rng.choice(["new", "NEW", "other"])
            texts.append(" ".join(own))
    texts += ["", None, "one", "ONE"]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets = dict(enumerate(map(shingles, texts)))
    linked = [(a, b) for a in sets for b in range(a) if sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, linked)
    got = shingle_join.similar_sets(frame(spark, texts), words=size, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}
    if size == 4:
        assert shingle_join.similar_sets(odd).count() == len(ODD) + 2
        assert shingle_join.similar_sets(empty).count() == 0


def test_vocabularies_are_found():
    assert len(word_pieces.piece_vocabulary()) > 30_000
    assert os.environ["TOKENIZER_DIR"]


def jaccard_groups(texts, n, percent):
    """Brute force: the size of each text's shingle set, and the smallest index reachable by links."""
    sets = []
    for t in texts:
        w = (t or "").translate(LOWER).split()
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def test_exploded_rows_are_counted_without_a_broadcast(spark):
    rows = spark.range(100).select("id", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("bucket"))
    counted = minhash_join.with_count(rows, ["bucket"], "texts")
    assert "Broadcast" not in counted._jdf.queryExecution().executedPlan().toString()
    assert counted.where("texts = 100").count() == 500


def test_near_copies_equal_brute_force(spark, odd, empty):
    rng = random.Random(11)
    base = words(rng, 120)
    texts = [" ".join(base)]
    for _ in range(120):  # copies of one text, some of them barely alike
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = rng.choice("xyz") * 3
        texts.append(" ".join(copy[rng.randint(0, 12):]))
    texts += [" ".join(words(rng, rng.randint(0, 9))) for _ in range(40)] + ["a b", "A  b", "b a", "", None]
    for n, percent in ((5, 85), (4, 70)):
        found = minhash_join.near_copies(frame(spark, texts), words=n, percent=percent).orderBy("doc_id").collect()
        sizes, groups = jaccard_groups(texts, n, percent)
        assert [r["n_shingles"] for r in found] == sizes
        assert [r["component_id"] for r in found] == groups
        assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in found)
    rows = minhash_join.near_copies(odd).collect()
    assert len(rows) == odd.count()
    assert {r["doc_id"]: r["component_id"] for r in rows}[ODD.index("same") + 1] == ODD.index("same")
    assert minhash_join.near_copies(empty).count() == 0


def test_differences_of_linked_sets_meet():
    rng = np.random.default_rng(3)
    for _ in range(300):
        hub = np.arange(100, dtype=np.uint64)
        x = np.unique(np.r_[rng.choice(hub, rng.integers(60, 101), replace=False), rng.integers(100, 130, rng.integers(0, 25), np.uint64)])
        y = np.unique(np.r_[rng.permutation(x)[rng.integers(0, 12):], rng.integers(100, 130, rng.integers(0, 6), np.uint64)])
        both = len(np.intersect1d(x, y))
        if 100 * both < 85 * (len(x) + len(y) - both) or len(x) == 0:
            continue
        (x_linked, x_lists, x_all), (y_linked, y_lists, y_all) = (minhash_join.differences(s, hub, 85) for s in (x, y))
        if not (x_linked and y_linked):  # in one order, whichever it is
            assert np.intersect1d(x_all[:x_lists], y_all[:y_lists]).size


def lloyd(vectors, clusters, rounds):
    """Brute force over (key, whole numbers): each key's cluster and squared distance, and the centroids."""
    order = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"1:{vectors[i][0]}".encode()).hexdigest())
    values = np.array([v for _, v in vectors])
    centroids = values[order[:clusters]].copy()
    for number in range(rounds + 1):
        distances = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for j in range(len(centroids)) if number < rounds else ():
            if (nearest == j).any():
                centroids[j] = values[nearest == j].sum(axis=0) // (nearest == j).sum()
    return {key: (int(c), int(d[c])) for (key, _), c, d in zip(vectors, nearest, distances)}, centroids.tolist()


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(12)
    rows = [(i, rng.normal(i % 5, 0.4, 3).round(2).tolist(), "x") for i in range(400)] + [(i, [1.0, 1.0, 1.0], "x") for i in range(400, 430)]
    bad = [(900, None, "x"), (901, [1.0, 2.0], "x"), (902, [1.0, None, 2.0], "x"), (903, [1.0, math.nan, 2.0], "x"), (904, [1.0, math.inf, 2.0], "x"), (905, [], "x")]
    schema = "vec_id bigint, embedding array<double>, cluster string"
    for kept, clusters, rounds in ((rows, 6, 8), (rows, 1, 2), (rows[:4], 6, 3)):
        found = centroids.cluster_vectors(spark.createDataFrame(kept + bad, schema).repartition(3), size=3, clusters=clusters, rounds=rounds).collect()
        expected, centers = lloyd([(i, [math.floor(64 * x) for x in v]) for i, v, _ in kept], clusters, rounds)
        assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected
        for r in found:
            assert r["inertia"] == sum(d for _, d in expected.values())
            assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
            assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centers[r["cluster"]])).encode()).hexdigest()
    huge = spark.createDataFrame([(1, [1e300, -1e300], "x"), (2, [0.0, 0.0], "x"), (3, [0.0, 0.0], "x")], schema)
    assert centroids.cluster_vectors(huge, size=2, clusters=2, rounds=1).count() == 3
    assert centroids.cluster_vectors(spark.createDataFrame(bad, schema), size=3).count() == 0


def test_settled_vectors_stay_in_their_heap():
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.integers(0, 20, (50, 2)), rng.integers(1000, 1020, (50, 2))])
    centers, heaps = np.array([[10, 10], [1010, 1010]]), [[], [], [(0.0, i) for i in range(100)]]
    assert [c[:2] for c in centroids.reassign(vectors, heaps, centers, np.zeros(2))] == [(0, 50), (1, 50)]
    assert centroids.reassign(vectors, heaps, centers + 3, np.full(2, 2 * math.sqrt(18))) == []
    assert [len(h) for h in heaps] == [50, 50, 0]


def ranked(texts, items, top):
    """Brute force: (item, rank, text, score) by the same weights."""
    terms = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))) for t in [*texts, *items]]
    docs, sizes = terms[:len(texts)], [sum(c.values()) for c in terms[:len(texts)]]
    n, total, out = sum(s > 0 for s in sizes), sum(sizes), []
    for item, wanted in enumerate(terms[len(texts):]):
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for d in docs) + 1))) for t in wanted}
        scores = [(-sum(k * weight[t] * (10**9 * d[t] // (1000 * d[t] + 12 * (75 + 25 * size * n // total))) for t, k in wanted.items() if d[t]), i)
                  for i, (d, size) in enumerate(zip(docs, sizes)) if size]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return out


def test_ranked_texts_equal_brute_force(spark, odd, empty, monkeypatch):
    rng = random.Random(13)
    texts = [" ".join(words(rng, rng.randint(0, 60), "abc")) for _ in range(700)] + ["Ärger, ärger! don't x_y 42"] * 30 + [None, "", "?!"]
    items = [" ".join(words(rng, rng.randint(1, 12), "abc")) for _ in range(40)] + ["ÄRGER ärger 42 42 T", None, "", "...", "nowhere"]
    wanted = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    expected = ranked(texts, items, 20)
    for block in (ranked_search.ITEM_WORDS, 50):
        monkeypatch.setattr(ranked_search, "ITEM_WORDS", block)
        found = ranked_search.ranked_texts(frame(spark, texts).repartition(4), wanted)
        assert sorted(map(tuple, found.collect())) == expected
    rows = ranked_search.ranked_texts(odd, wanted.limit(0).union(spark.createDataFrame([(1, "same word key")], wanted.schema))).collect()
    # "word" and each "same"; the text with "key" has no key of its own.
    assert {r["doc_id"] for r in rows} == {4, ODD.index("same"), ODD.index("same") + 1}
    assert ranked_search.ranked_texts(empty, wanted).count() == 0
    assert ranked_search.ranked_texts(odd, wanted.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
