"""Corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyspark.llm import language_model as lm
from tallyspark.llm import near_duplicates, quality, queries, toxicity
from tallyspark.llm.bpe import SPLIT_PATTERN, Encoder, read_ranks
from tallyspark.llm.decontamination import contamination
from tallyspark.llm.fingerprints import PrefixHash, common_extension, fingerprint, likeness
from tallyspark.llm.near_duplicates import near_duplicate_groups
from tallyspark.llm.sharding import assign_shards, shard_starts, smallest_capacity
from tallyspark.llm.url_filters import Cascade, filter_urls


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(3)
    texts = {}
    for base in range(12):
        words = [f"w{pick.randrange(400)}" for _ in range(pick.choice([3, 40, 120]))]
        for _ in range(8):
            copy = [w if pick.random() > 0.03 else f"x{pick.randrange(99)}" for w in words]
            texts[len(texts)] = " ".join(copy)
    sets = {i: {tuple(w[k : k + 2]) for k in range(len(w) - 1)} for i, t in texts.items() for w in [t.split()]}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicate_groups(documents, shingle_words=2).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == {i: (group[i], len(sets[i])) for i in texts}


def test_pages_of_one_template_are_told_apart_by_rare_shingles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MANY", 100)
    pick = random.Random(5)
    template = [f"t{i}" for i in range(400)]
    pages = []
    for _ in range(300):  # a sixth of each page is its own: similarity about 0.7
        at = pick.randrange(400)
        pages.append([*template[:at], *(f"w{pick.randrange(10**6)}" for _ in range(80)), *template[at:]])
    pages += [[*page[:200], "edited", *page[201:]] for page in pages[:40]]
    documents = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(documents, shingle_words=2).collect()}
    assert found == {i: i if i < 300 else i - 300 for i in range(340)}


def test_rare_shingles_find_all_similar_sets(spark):
    pick = np.random.default_rng(6)
    sets = {i: np.sort(pick.choice(40, pick.integers(8, 14), replace=False)) for i in range(150)}
    sets |= {150 + i: np.append(sets[i], 99)[pick.integers(0, 2) :] for i in range(150)}
    table = spark.createDataFrame([(i, bytearray(x.astype(np.uint64).tobytes())) for i, x in sets.items()], "id long, items binary")
    members = spark.createDataFrame([(i, i) for i in sets], "id long, component long")
    rare = near_duplicates._rare_shingles(members, table, 0.8).collect()
    keys = {(r.id, r.bucket): r.first for r in rare}
    shared = {}
    for (i, bucket), first in keys.items():
        shared.setdefault(bucket, []).append((i, first))
    met = {(i, j) for group in shared.values() for i, first in group for j, other in group if first or other}
    for i, j in itertools.combinations(sets, 2):
        common = len(np.intersect1d(sets[i], sets[j]))
        if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
            assert (i, j) in met


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_bpe_equals_the_reference_tokenizer(ranks):
    own = Encoder(ranks)
    other = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(5)
    letters = "aaeeiinnrrssttE éßñ漢🙂  \n\t1290.,'!"
    texts = ["", " ", "it's", "a" * 3000, "".join(pick.choices("acgt", k=2000)), "naïve   cafés\n\n x"]
    texts += ["".join(pick.choices(letters, k=pick.randrange(200))) for _ in range(300)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert ids.tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_smallest_capacity_and_cuts(spark):
    pick = random.Random(9)
    sizes = [pick.choice([1, 5, 30, 200]) for _ in range(400)]
    places = sorted(pick.randrange(-(2**63), 2**63) for _ in sizes)
    groups = spark.createDataFrame(list(zip(places, sizes, strict=True)), "place long, size long")
    starts = shard_starts(groups, 7)
    shards = [sum(s for p, s in zip(places, sizes, strict=True) if sum(p >= c for c in starts) == k) for k in range(7)]

    def needed(capacity):
        count, room = 0, 0
        for size in sizes:
            if size > room:
                count, room = count + 1, capacity
            room -= size
        return count

    best = next(c for c in range(max(sizes), sum(sizes)) if needed(c) <= 7)
    assert smallest_capacity(sizes, 7) == best == max(shards)


@pytest.mark.parametrize(("copies", "shards"), [(100, 24), (30, 24), (24, 24), (5, 24)])
def test_groups_of_equal_size_fill_all_shards(spark, copies, shards):
    texts = spark.createDataFrame([(i, f"text {i:04}") for i in range(copies)], "doc_id long, text string")
    counts = Counter(r.shard for r in assign_shards(texts, shards).collect())
    assert max(counts.values()) == -(-copies // shards) and len(counts) == min(copies, shards)


def test_shards_keep_equal_texts_together_in_gapless_slots(spark):
    pick = random.Random(2)
    texts = [(i, pick.choice([None, "", "copy", "x" * pick.randrange(500)])) for i in range(700)]
    found = assign_shards(spark.createDataFrame(texts, "doc_id long, text string").repartition(5), 6).collect()
    slots, home, given = {}, {}, dict(texts)
    for row in found:
        text = (given[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 8, zlib.crc32(text))
        assert home.setdefault(text, row.shard) == row.shard
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(found) == 700 and all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_contamination_matches_a_plain_search(spark):
    pick = random.Random(8)
    words = "a b c d e f g".split()
    items = [(i, " ".join(pick.choices(words, k=pick.choice([0, 2, 5, 9])))) for i in range(12)]
    texts = [(i, " ".join(pick.choices(["x", *words], k=pick.randrange(60))).upper()) for i in range(80)]
    expected = set()
    for doc, text in texts:
        own, hit, found = text.lower().split(), set(), set()
        for item, passage in items:
            of_item = passage.split()
            size = min(5, len(of_item))
            for at in range(len(of_item) - size + 1) if size else ():
                for start in range(len(own) - size + 1):
                    if own[start : start + size] == of_item[at : at + size]:
                        hit.update(range(start, start + size))
                        found.add(str(item))
        expected.add((doc, len(own), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(own)))
    tables = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = contamination(*tables, window=5).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in found} == expected


def test_prefix_hashes_find_common_extensions():
    a, b = "the quick brown fox" * 9, "a quick brown fix"
    assert common_extension(PrefixHash.of(a), 3, PrefixHash.of(b), 1) == len(" quick brown f")
    spliced = PrefixHash.of(a).spliced(100, PrefixHash.of(b), 15)
    assert fingerprint(spliced) == fingerprint(PrefixHash.of(a[:100] + b[:15]))
    assert likeness(fingerprint(PrefixHash.of("")), fingerprint(PrefixHash.of(""))) == 1
    assert likeness(fingerprint(PrefixHash.of("abcd")), fingerprint(PrefixHash.of("abxd"))) == 0.75


def test_likeness_sees_text_between_scattered_edits():
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(12_000)]
    for n in (200, 12_000):  # the longer text fills more than one block of powers
        edited = ["new" if i % 40 == 20 else w for i, w in enumerate(words[:n])]
        prints = [fingerprint(PrefixHash.of(" ".join(x))) for x in (words[:n], edited)]
        assert 0.8 < likeness(prints[0], prints[1]) < 1
        assert likeness(prints[1], prints[0]) == likeness(prints[0], prints[1])
        assert len(prints[0]) < 6500
    strangers = [fingerprint(PrefixHash.of(" ".join(words[i : i + 200]))) for i in (0, 200)]
    assert likeness(*strangers) < 0.1


def test_kernel_weighs_every_subsequence_by_the_characters_skipped(monkeypatch):
    pick = np.random.default_rng(2)
    model = toxicity.Model(pick.random((32, 32, 32)).astype(np.float32), 0.5, 1.0, 0.0)

    def expected(phrase):
        symbols = toxicity._SYMBOL[toxicity._codes(phrase)]
        at = [i for i, s in enumerate(symbols) if 0 < s < 31]
        found = [(toxicity.DECAY ** (k - i - 2), symbols[[j, i, k]]) for i, j, k in itertools.combinations(at, 3)]
        size = np.sqrt(sum(weight**2 for weight, _ in found) + toxicity._LEAST_SIZE)
        return sum(weight * model.weights[tuple(three)] for weight, three in found) / size

    words = ["plain", "p--l--a--i--n", "p\u00b7l\u00b7a\u00b7i\u00b7n", "\u00fcber", "12", "x", "longer" * 12]
    profiles = toxicity.Profiles.of(words, model.weights)
    assert np.allclose(profiles.words(), [expected(w) for w in words], rtol=1e-4)
    assert np.isclose(expected("p-l-a-i-n"), profiles.words()[2])  # one character skipped, whatever its bytes
    a, b = np.divmod(np.arange(len(words) ** 2), len(words))
    pairs = [expected(f"{words[i]} {words[j]}") for i, j in zip(a, b, strict=True)]
    assert np.allclose(profiles.pairs(a, b), pairs, rtol=1e-4)
    long = ["".join(pick.choice(list("abcdef"), 9000)), "end"]  # more letters than are scored at once
    whole = toxicity.Profiles.of(long, model.weights)
    monkeypatch.setattr(toxicity, "_BLOCK", 1 << 20)
    assert all(np.allclose(x, y, rtol=1e-4) for x, y in zip(whole, toxicity.Profiles.of(long, model.weights), strict=True))


def test_strongest_phrase_lies_in_one_sentence():
    weights = np.zeros((32, 32, 32), np.float32)
    weights[2, 1, 3] = 1  # the letters a, b, c
    model = toxicity.Model(weights, -0.5, 1.0, 0.0)
    found = toxicity.strongest_phrases(["xx ab cd yy", "xx ab. cd", "so a b c", "", None, " \n"], model)
    assert [phrase for _, phrase in found] == ["ab_cd", "xx", "a_b_c", "", "", ""]
    assert [score > -0.5 for score, _ in found] == [True, False, True, False, False, False]


def test_separated_insults_are_found():
    # Words made up for the test.
    pick = random.Random(4)
    clean = {"".join(pick.choices("abcdeghilmnoprstu", k=pick.randint(3, 9))): 0 for _ in range(800)}
    model = toxicity.fit_machine(clean | dict.fromkeys(["idiot", "moron", "scum", "idiot!", "loser"], 1))
    for text in ("i--d--i--o--t", "i\u00b7d\u00b7i\u00b7o\u00b7t", "i d i o t"):
        assert toxicity.strongest_phrases([text], model)[0][0] > 0


def test_insult_made_of_ordinary_words_is_learned(spark):
    # Sentences made up for the test: either word of the insult is as common in clean texts.
    pick = random.Random(7)
    words = ["lamp", "river", "green", "walks", "under", "table", "seven", "cold", "brain", "stone", "maybe", "house"]
    texts = []
    for i in range(600):
        text = " ".join([*pick.choices(words, k=30), "stone"]).replace("cold brain", "cold stone")
        texts.append((i, f"{text} cold brain. {text}" if i % 3 == 0 else f"{text} cold house. {text}"))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = documents.where("doc_id < 400").selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, toxicity.train(documents, labels)).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 3 == 0) for i in range(400, 600)]) >= 0.95


def test_ordinary_words_stay_clean_where_few_clean_documents_are_drawn(spark, monkeypatch):
    # Texts made up for the test: one in ten is toxic, and training draws as many of either class.
    monkeypatch.setattr(toxicity, "TRAINING_DOCUMENTS", 200)
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeghilmnoprstu", k=pick.randint(3, 9))) for _ in range(3000)]
    texts = []
    for i in range(2400):
        text = pick.choices(words, weights=[1 / (k + 5) for k in range(3000)], k=60)
        if i % 10 == 0:
            text[pick.randrange(60)] = pick.choice(["idiot", "scum", "trash"])
        texts.append((i, " ".join(text)))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = documents.where("doc_id < 2000").selectExpr("doc_id", "int(doc_id % 10 = 0) AS toxic")
    model = toxicity.train(documents, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents.where("doc_id >= 2000"), model).collect()}
    assert np.mean([score >= 0.3 for i, score in scores.items() if i % 10 == 0]) >= 0.9
    assert np.mean([score < 0.3 for i, score in scores.items() if i % 10]) >= 0.95


def test_forward_recursion_sums_over_all_paths():
    pick = np.random.default_rng(1)
    chain = lm.updated(pick.random((300, lm.STATES)), pick.random((lm.STATES + 1, lm.STATES)), np.ones(300))
    text = np.array([3, 1, 4], np.uint32)
    total = sum(
        chain.start[a] * chain.emit[3, a] * chain.move[a, b] * chain.emit[1, b] * chain.move[b, c] * chain.emit[4, c]
        for a, b, c in itertools.product(range(lm.STATES), repeat=3)
    )
    assert np.allclose(lm.log_likelihoods(chain, [text, text[:1]])[0], np.log(total))
    emissions, moves, likelihood = lm.expected_counts(chain, [text, text[:2]])
    assert np.isclose(likelihood, lm.log_likelihoods(chain, [text, text[:2]]).sum())
    assert np.allclose([emissions.sum(), moves[0].sum(), moves[1:].sum()], [5, 2, 3], rtol=1e-4)


def test_counts_run_across_the_pieces_of_a_text(monkeypatch):
    pick = np.random.default_rng(3)
    chain = lm.updated(pick.random((300, lm.STATES)), pick.random((lm.STATES + 1, lm.STATES)), np.ones(300))
    texts = [pick.integers(0, 300, n).astype(np.uint32) for n in (900, 100, 101, 1)]
    whole = lm.expected_counts(chain, texts)
    monkeypatch.setattr(lm, "SEGMENT", 100)
    cut = lm.expected_counts(chain, texts)
    assert all(np.allclose(a, b, rtol=1e-3, atol=1e-3) for a, b in zip(whole, cut, strict=True))
    assert np.isclose(cut[1][1:].sum(), 899 + 99 + 100, rtol=1e-4) and np.isclose(cut[1][0].sum(), 4, rtol=1e-4)


def test_chain_learns_from_whole_texts_in_any_layout(spark):
    # Past the first 256 words, two sets of words take turns in long runs.
    pick = random.Random(6)
    runs = [" ".join(f"{side}{pick.randrange(40)}" for side in "ab" * 6 for _ in range(50)) for _ in range(40)]
    texts = [(i, "same " * 256 + run) for i, run in enumerate(runs)]
    scores = []
    for parts in (1, 5):
        documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(parts)
        found = lm.score_texts(documents, F.col("doc_id") < 30).orderBy("doc_id").collect()
        scores.append([r.score for r in found])
    assert np.allclose(*scores, rtol=1e-6)
    gain = [r.score - r.base_score for r in found if r.doc_id >= 30]
    assert min(gain) > 150  # knowing the set is worth a factor of two for each of 600 words


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(40_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("crc32(cast(key as binary)) % 50 = 0")
    cascade = Cascade(listed, universe)
    wrong = universe.where(cascade.contains(F.col("key")) != F.expr("crc32(cast(key as binary)) % 50 = 0"))
    assert wrong.count() == 0 and len(cascade.levels) > 1


def test_quality_sees_which_words_a_text_has(spark):
    # Sentences made up for the test: only their words tell good from bad.
    pick = random.Random(3)
    texts = [(i, " ".join(pick.choices(["lamp", "road", "tree"] if i % 2 else ["palm", "door", "reed"], k=40))) for i in range(300)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = documents.where("doc_id < 200").selectExpr("doc_id", "doc_id % 2 AS quality")
    scores = {r.doc_id: r.score for r in quality.score_quality(documents, quality.train(documents, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(200, 300))


def test_base_score_matches_plain_counts(spark):
    pick = random.Random(4)
    texts = [(i, " ".join(pick.choices(["a", "B", "b", "long-word", "é"], k=pick.randrange(9))) or None) for i in range(60)]
    texts += [(60 + i, f"only{i} a") for i in range(9)]
    tokens = {i: [*"".join(c.lower() if c.isascii() else c for c in t or "").split(), None] for i, t in texts}
    counts = Counter(token for i, own in tokens.items() if i % 3 for token in own)
    size = sum(counts.values()) + len(counts) + 1
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    for row in lm.score_texts(documents, F.col("doc_id") % 3 != 0).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), sum(counts.values()))
        assert np.isclose(row.base_score, sum(np.log10((counts[t] + 1) / size) for t in own))


def test_urls_are_judged_by_the_longest_fitting_rule(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "w.a.com", "/x/"), ("block", "net", "/x/")]
    hosts = ["a.com", "W.A.com", "b.a.COM", "ba.com", "com", "x.net", "net.org", "", "a.com.", "a.com:80"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x", "/x/", "/x/y?q=/z", "/X/", "?/x/", "#/x/")]
    urls += [None, "", "a.com/x/", "://net/x/", "http://a.com/://net/x/"]

    def expected(url):
        rest = (url or "").partition("://")[2]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for v, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        return url, host, path, rule, verdict

    found = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(expected, urls), key=str)


def test_models_hold_on_unseen_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    for query, column, least in ((queries.quality_documents, "quality", 0.97), (queries.toxic_documents, "toxic", 0.9)):
        judged = query(spark, sf001).join(labels, "doc_id").where("held_out")
        assert judged.agg(F.avg((F.col("predicted") == F.col(column)).cast("int"))).first()[0] >= least
    scores = queries.scored_documents(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1]


def test_decoded_texts_are_the_texts(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in queries.encoded_documents(spark, sf001).collect():
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
