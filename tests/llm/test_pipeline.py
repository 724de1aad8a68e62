"""Every stage of the corpus pipeline against plain Python, on documents made
up for the tests, with columns named like the stages' helper columns."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import toxicity
from tidemark.llm.encoders import tokenizer_file
from tidemark.llm.simhash import fingerprint

CLASHING = ["text_key", "cut", "rated", "copy", "_text", "_doc", "part", "first"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def sentence(rng, n):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, root = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    passage = sentence(rng, 55)
    texts = [sentence(rng, rng.randint(20, 120)) for _ in range(120)]
    texts = [t + " vile scum rot" if i % 6 == 0 else t for i, t in enumerate(texts)]  # made-up toxic texts
    texts += [texts[1], f"{texts[2]} {passage} {texts[3]}", f"{texts[4]} {passage}", None, "", " \n", None]
    rows = [(i, t, ["en", "de", None][i % 3], "s", 1, *CLASHING) for i, t in enumerate(texts)]
    rows += [rows[7], (None, texts[8], "en", "s", 1, *CLASHING)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i % 6 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def without_repeats(docs):
    """Cuts every word in a window of 50 words that starts in a document with a smaller id."""
    windows = {}
    for doc_id, text in docs:
        words = (text or "").split()
        for i in range(len(words) - 49):
            windows.setdefault(tuple(words[i:i + 50]), []).append(doc_id)
    out = []
    for doc_id, text in docs:
        words = (text or "").split()
        gone = {i + k for i in range(len(words) - 49) if doc_id is not None
                and min((d for d in windows[tuple(words[i:i + 50])] if d is not None), default=doc_id) < doc_id for k in range(50)}
        out.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone) if gone else text))
    return out


def test_stages_equal_plain_python(spark, folder):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    kept = stages["toxicity"](spark, docs, folder)
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    assert rows_of(kept) == [r for r in rows_of(docs) if model.score(r[1] or "") < 0.3]
    toxic = {r[0] for r in rows_of(docs)} - {r[0] for r in rows_of(kept)}
    assert len([i for i in toxic if i % 6 == 0]) > 15 and len([i for i in toxic if i % 6]) < 5

    single = stages["near duplicates"](spark, kept, folder)
    prints, groups = {}, {}
    for r in rows_of(kept):
        prints.setdefault(fingerprint(r[1] or ""), []).append(r)
    for p in prints:  # no chains of near prints here
        near = min((q for q in prints if (p ^ q).bit_count() <= 2), key=lambda q: min(r[0] for r in prints[q] if r[0] is not None))
        groups.setdefault(near, []).extend(prints[p])
    want = {min((r for r in rows if r[0] is not None), key=lambda r: r[0]) for rows in groups.values()}
    assert rows_of(single) == sorted([*want, *[r for r in rows_of(kept) if r[0] is None]], key=repr)

    cut = stages["repeated passages"](spark, single, folder)
    assert cut.columns == docs.columns
    assert sorted(((r[0], r[1]) for r in rows_of(cut)), key=repr) == sorted(without_repeats([r[:2] for r in rows_of(single)]), key=repr)
    assert rows_of(cut.drop("text")) == rows_of(single.drop("text"))

    mixed = stages["language mix"](spark, cut, folder)
    assert set(rows_of(mixed)) == set(rows_of(cut)) and mixed.columns == docs.columns

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokens = sum(len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows_of(mixed))
    assert stages["packing"](spark, mixed, folder).agg(F.sum("length")).first()[0] == tokens


def test_pipeline_of_no_documents(spark, folder, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
