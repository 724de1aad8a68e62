"""Rule statistics against plain Python, and the learnt limit, on texts made up for the tests."""

import random
import re

import numpy as np

from tidemark.llm import rule_outliers

SCHEMA = "doc_id long, text string, n_words string, kept int"  # the last two clash with result names


def prose(rng, n):
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(n)) + "."


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines, seen, repeats = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)]


def test_statistics_equal_plain_counts():
    rng = random.Random(3)
    cases = ["", " \n\t", "one", "a b", "a b c", "a b c a b c", "a a a a", "é 漢字 #|# \x85 x y", "x\r\nx\r\nx\n \n \n", "a\x0bb\x0cc <$>\n<$>\n<$>"]
    cases += [" ".join(rng.choices("abc", k=60)).replace("c b", "c\nb") for _ in range(20)]
    for text in cases:
        counts, shares = rule_outliers.statistics(text)
        assert counts == plain_counts(text), text
        assert len(shares) == len(rule_outliers.SHARES) and np.isfinite(shares).all()


def test_poor_texts_are_outliers(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(700):
        text, poor = prose(rng, rng.randint(60, 300)), i % 10 == 0
        if poor:
            text = text.upper().replace(" ", "!! ") if i % 20 else text.replace(" ", " | ")
        rows.append((i, text, "x", 5))
        if i % 3 == 0:
            labels.append((i, int(not poor)))
    rows += [(1000, None, "x", 5), (1001, "", "x", 5), (1002, "too short", "x", 5), (1003, "same words " * 90, "x", 5), rows[1], (None, rows[2][1], "x", 5)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    marks = spark.createDataFrame(labels + [(None, 0), (5, None)], "doc_id long, quality int")
    got = rule_outliers.judge(docs, marks).collect()
    assert len(got) == len(rows)
    wrong = sum(r["kept"] == (r["doc_id"] % 10 == 0) for r in got if r["doc_id"] is not None and r["doc_id"] < 700 and r["doc_id"] % 3)
    assert wrong < 15
    by_id = {r["doc_id"]: r for r in got}
    assert all(by_id[i]["base_failed"] and not by_id[i]["kept"] for i in range(1000, 1004)) and by_id[None]["kept"]
    assert by_id[1000]["n_words"] == 0

    none = spark.createDataFrame([], SCHEMA)
    assert rule_outliers.judge(none, marks).count() == 0
    unlabelled = rule_outliers.judge(docs, marks.filter("quality = 9")).filter("kept").count()
    assert 500 < unlabelled < len(rows)


def test_equal_rows_score_alike():
    forest = rule_outliers.grow_forest(np.ones((5, 3)))
    assert len(set(forest.scores(np.zeros((4, 3))))) == 1
    assert len(rule_outliers.grow_forest(np.zeros((0, 3))).scores(np.zeros((2, 3)))) == 2
