"""Each corpus operator against brute force, an exact round trip or held-out
cases, on small rows made up for the tests: null, empty and long texts, ties,
repeated rows, empty tables and extra columns."""

import hashlib
import random
import zlib
from array import array

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import linear, mixing, packing, passages, quality, simhash, sketches, token_counts, token_store, toxicity, vectors
from tidemark.llm.components import components
from tidemark.llm.encoders import TokenEncoder, read_definition, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, n long, part int, length int"  # the last three clash with inner names


def prose(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = [prose(rng, rng.randint(5, 160)) for _ in range(24)]
    shared = prose(rng, 60)
    near = base[3].split()
    near[1] = "changed"
    texts = base + [base[3], base[3], " ".join(near), f"{base[4]} {shared} x", f"y {shared}  {base[5]}", None, "", " \n ",
                    "don't <|endoftext|>  stop", "漢字 a‍b", prose(rng, 20_000)]
    out = [(i * 3, t, "en", 1, 2, 3) for i, t in enumerate(texts)]
    return out + [out[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(name, text):
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(array("I", ids).tobytes())


def test_token_counts_equal_the_library(docs, rows, empty):
    got = sorted(tuple(r) for r in token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=50).collect())
    want = []
    for i, t, *_ in rows:
        n = len(library_ids("byte_bpe_50k.json", t))
        want.append((i, len((t or "").encode()), n, n > 50))
    assert got == sorted(want)
    assert token_counts.count_tokens(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_unusual_white_space_and_characters_encode_as_in_the_library(name):
    encode = TokenEncoder(read_definition(tokenizer_file(name))).encode
    for text in ["  ", "a  b", "a ", "a\n \nb", "x  <|endoftext|>", "I'LL 12 ²³", "é \x85b \x1c", "İ ẞ Σας", "a" * 3_000, "b%%% c,"]:
        assert encode(text) == array("I", library_ids(name, text)).tobytes(), text


def test_token_store_round_trip(spark, docs, rows, empty, scratch_dir):
    file = tokenizer_file("word_bpe_49k.json")
    token_store.write_tokens(docs, file, f"{scratch_dir}/store", end_id=1, shard_bytes=20_000)
    assert spark.read.parquet(f"{scratch_dir}/store/shards").count() > 1
    got = sorted(tuple(r) for r in token_store.read_tokens(spark, f"{scratch_dir}/store", docs).collect())
    want, start = [], 0
    for i, t, *_ in sorted(rows, key=lambda r: r[0]):
        ids = library_ids("word_bpe_49k.json", t) + [1]
        want.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert got == want
    absent = spark.createDataFrame([(1,), (10**9,)], "doc_id long")
    assert token_store.read_tokens(spark, f"{scratch_dir}/store", absent).count() == 0
    token_store.write_tokens(empty, file, f"{scratch_dir}/none", end_id=1)
    assert token_store.read_tokens(spark, f"{scratch_dir}/none", docs).count() == 0


def test_packing_holds_every_token_once(docs, rows, empty):
    file = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), file, end_id=1, capacity=256).toPandas()
    ids = {i: library_ids("byte_bpe_50k.json", t) + [1] for i, t, *_ in rows}
    for doc_id, group in pieces.sort_values("start").groupby("doc_id"):
        at = 0
        for p in group.itertuples():
            assert p.start == at and p.ids_crc32 == crc(ids[doc_id][at:at + p.length]) and p.doc_tokens == len(ids[doc_id])
            at += p.length
        assert at == len(ids[doc_id])
    assert set(pieces.doc_id) == set(ids)
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *group.length.cumsum()[:-1]] and group.length.sum() <= 256
    assert pieces.length.sum() > 0.9 * 256 * pieces.sequence_id.nunique()
    assert packing.pack_documents(empty, file, end_id=1).count() == 0


def brute_groups(ids, linked):
    label = list(ids)
    while True:
        new = [min(l for l, x in zip(label, row) if x) for row in linked]
        if new == label:
            return label
        label = new


def test_simhash_groups_equal_brute_force(docs, rows, empty):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [fingerprint(t) for _, t, *_ in rows]
    linked = [[(a ^ b).bit_count() <= 2 for b in prints] for a in prints]
    groups = brute_groups([r[0] for r in rows], linked)
    got = sorted(tuple(r) for r in simhash.near_duplicates(docs).collect())
    assert got == sorted((r[0], f"{p:016x}", g) for r, p, g in zip(rows, prints, groups))
    assert simhash.near_duplicates(empty).count() == 0
    assert sorted(r["doc_id"] for r in simhash.one_of_each(docs).collect()) == sorted(set(groups))


@pytest.mark.parametrize("distance", [2, 3])
def test_large_groups_of_near_fingerprints_link_without_pairs(spark, distance):
    rng = random.Random(distance)
    values = {0x1234_5678_9ABC_DEF0 ^ sum(1 << b for b in rng.sample(range(20), rng.randint(0, 6))) for _ in range(150)}
    values = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    linked = [[((a ^ b) & (2**64 - 1)).bit_count() <= distance for b in values] for a in values]
    want = brute_groups(values, linked)
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    found = {r["node"]: r["component"] for r in components(simhash.links(prints, distance)).collect()}
    assert [found.get(v, v) for v in values] == want


def test_repeated_passages_equal_brute_force(docs, rows, empty):
    first, want = {}, []
    for i, t, *_ in sorted(rows, key=lambda r: r[0]):
        words = (t or "").encode().split()
        keep = [True] * len(words)
        for s in range(len(words) - 49):
            if first.setdefault(tuple(words[s:s + 50]), i) < i:
                keep[s:s + 50] = [False] * 50
        kept = b" ".join(w for w, k in zip(words, keep) if k)
        want.append((i, len(words), keep.count(False), hashlib.sha256(kept).hexdigest()))
    found = passages.repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.coalesce(F.sha2("kept_text", 256), "words_sha256").alias("sha"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(want) and sum(w[2] for w in want) > 100
    assert passages.remove_repeats(docs).count() == len(rows) and passages.repeated_passages(empty).count() == 0


def test_sketches_estimate_likeness_and_find_the_next_document(spark, docs, rows, empty):
    got = {r["doc_id"]: r for r in sketches.edited_copies(docs.dropDuplicates(["doc_id"])).collect()}
    texts = dict(sorted((r[0], r[1] or "") for r in rows))
    ids = list(texts)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        cut = len(texts[i]) // 4
        edited = texts[i][:len(texts[i]) - cut] + texts[after][:cut]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[i]["n_chars"] == len(texts[i])
    assert got[ids[24]]["near_next"] == 1.0 and got[ids[24]]["fingerprint"] == got[ids[3]]["fingerprint"]
    assert sketches.edited_copies(empty).count() == 0
    a, b = (" ".join(f"w{i}" for i in r) for r in (range(0, 3_000), range(1_500, 4_500)))
    row = spark.createDataFrame([(a, b)], "a string, b string").select(sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b"))
    like, part, n, joined = row.select(
        sketches.resemblance(F.col("a"), F.col("b")), sketches.containment(F.col("a"), F.col("b")),
        sketches.distinct_shingles(F.col("a")), sketches.distinct_shingles(sketches.merge(F.col("a"), F.col("b")))).first()
    assert abs(like - 1 / 3) < 0.15 and abs(part - 0.5) < 0.2 and abs(n / 3_000 - 1) < 0.3 and abs(joined / 4_500 - 1) < 0.3


def test_toxicity_holds_on_unseen_texts(spark, empty):
    rng = random.Random(1)
    made = [(i, prose(rng, 40) + (" vileword" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]  # made-up insult
    known = spark.createDataFrame(made[:400], "doc_id long, text string, toxic int")
    model = toxicity.learn(known, known.select("doc_id", "toxic"))
    unseen = spark.createDataFrame(made[400:] + [(None, None, 0), (7, "", None)], "doc_id long, text string, toxic int")
    got = toxicity.score(unseen, model).join(unseen, "doc_id").collect()
    assert np.mean([r["predicted"] == (r["toxic"] or 0) for r in got]) > 0.97
    assert toxicity.without_toxic(unseen, model).columns == unseen.columns
    assert toxicity.score(empty, toxicity.learn(empty, known.select("doc_id", "toxic").limit(0))).count() == 0


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.15, base[:3], np.repeat(base[:1], 40, 0) + rng.normal(size=(40, 16)) * 0.08])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    made = [(i, v) for i, v in enumerate([*x.tolist(), *odd])] + [(None, x[0].tolist())]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    groups = brute_groups(list(range(len(x))), linked.tolist())
    want = [(i, int(linked[i].sum()) - 1, g, g == i) for i, g in enumerate(groups)]
    want += [(len(x) + i, 0, len(x) + i, True) for i in range(len(odd))]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in vectors.linked_vectors(table, block=20).collect()]
    assert sorted(r for r in got if r[0] is not None) == want and (None, 0, None, False) in got
    assert vectors.linked_vectors(table.limit(0)).count() == 0


def test_quality_leans_on_host_and_path(spark, empty):
    rng = random.Random(2)
    made = [(i, prose(rng, 60).upper() + "!!" if i % 4 == 0 else prose(rng, 60), int(i % 4 > 0), None if i % 9 == 0 else f"h{i % 4 == 0}", "p")
            for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int, host string, path string")
    model = quality.learn(table.filter("doc_id < 300"), table.select("doc_id", "quality"))
    got = quality.judge(table, model, "host", "path").withColumnRenamed("quality", "chance").join(table, "doc_id").collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in got]) > 0.98 and len(got) == 400
    assert quality.judge(empty, model, "lang", "lang").count() == 0


def test_unclear_texts_follow_their_host(spark):
    # Made up: the chance of a good text falls with its share of capitals, and is even at a quarter.
    weights = np.zeros((len(quality.traits("")) + 1, 2))
    weights[0, 0], weights[-1, 0] = 20.0, -5.0
    model = linear.LinearModel(np.zeros(len(weights) - 1), np.ones(len(weights) - 1), weights)
    clear, loud, unclear = "a" * 100, "A" * 100, "A" * 25 + "a" * 75
    made = [(clear, "good")] * 60 + [(loud, "bad")] * 60 + [(clear, f"h{i % 8}") for i in range(80)] + [(loud, f"h{i % 8}") for i in range(80)]
    made += [(unclear, "good"), (unclear, "bad"), (unclear, "alone")]
    table = spark.createDataFrame([(i, t, h, "p") for i, (t, h) in enumerate(made)], "doc_id long, text string, host string, path string")
    got = {r["host"]: r for r in quality.judge(table, model, "host", "path").filter(f"doc_id >= {len(made) - 3}").join(table, "doc_id").collect()}
    assert got["good"]["kept"] and not got["bad"]["kept"]
    assert got["good"]["path_chance"] > 0.8 and got["bad"]["path_chance"] < 0.2
    assert abs(got["alone"]["path_chance"] - 0.5) < 0.05


def test_rates_meet_domain_targets(spark, empty):
    rng = random.Random(4)
    made = [(i, " ".join(rng.choice(["the", "and", "of"] if i % 4 else ["und", "der", "ist"]) for _ in range(30)), "en" if i % 4 else "de")
            for i in range(400)] + [(None, None, None)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = mixing.learn_domains(table, "lang", ["de", "en"])
    rates = mixing.document_rates(table, model, {"de": 0.5, "en": 0.5}, least=1.0)
    found = rates.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * F.col("chances")[k]) for k in (0, 1)]).first()
    assert abs(found[0] / found[1] - 1) < 0.01 and rates.agg(F.min("rate")).first()[0] >= 1
    languages = {r["lang"]: r["count"] for r in mixing.mixed(table, rates).groupBy("lang").count().collect()}
    assert languages["en"] >= 300 and abs(languages["de"] / languages["en"] - 1) < 0.15
    assert mixing.document_rates(empty, model, {"de": 0.5, "en": 0.5}).count() == 0


def test_a_very_rare_domain_reaches_its_target(spark):
    rng = random.Random(6)
    both = ["ein", "no", "da"]
    words = {"en": ["the", "and", "of", *both], "de": ["und", "der", "ist", *both], "fi": ["kyllä", "joo", "ei", *both]}
    langs = ["fi" if i in (700, 1900) else "en" if i % 4 else "de" for i in range(3000)]
    made = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for i, lang in enumerate(langs)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    targets = mixing.smoothed_targets(table, "lang")
    model = mixing.learn_domains(table, "lang", list(targets), sample=100)
    rates = mixing.document_rates(table, model, targets, least=1.0).join(table, "doc_id")
    tokens = {r["lang"]: r["n"] for r in rates.groupBy("lang").agg(F.sum(F.col("rate") * F.col("n_tokens")).alias("n")).collect()}
    assert sum(tokens.values()) < 1.5 * 30 * len(made)
    assert all(abs(tokens[k] / sum(tokens.values()) / targets[k] - 1) < 0.1 for k in targets)


def test_rates_meet_targets_despite_ambiguous_documents(spark):
    rng = random.Random(8)
    words = {"en": ["the", "and", "of"], "de": ["und", "der", "ist"]}
    made = [(i, " ".join(rng.choice(words["de" if rng.random() < (0.5 if i % 10 == 0 else i % 50 == 1) else "en"]) for _ in range(30)))
            for i in range(1000)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    pure = spark.createDataFrame([(i, " ".join(rng.choice(words[k]) for _ in range(30)), k) for i in range(50) for k in words],
                                 "doc_id long, text string, lang string")
    model = mixing.learn_domains(pure, "lang", ["de", "en"])
    rates = mixing.document_rates(table, model, {"de": 0.3, "en": 0.7}, least=0.5, total=40_000)
    found = rates.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * F.col("chances")[k]) for k in (0, 1)]).first()
    assert abs(found[0] / 12_000 - 1) < 2e-4 and abs(found[1] / 28_000 - 1) < 2e-4
    with pytest.warns(UserWarning, match="de"):
        mixing.document_rates(table, model, {"de": 0.01, "en": 0.99}, least=0.9, total=30_000)
