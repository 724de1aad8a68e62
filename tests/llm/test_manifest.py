"""The dataset manifest against trees built by hand, on rows made up for the tests."""

import hashlib

import pytest

from tidemark.llm import manifest

FIELDS = ["id", "source", "text"]
SCHEMA = "id long, source string, text string, node int, tree int, place int"  # the last three clash with inner names


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tops(level):
    """All levels of a tree, from the leaves up."""
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def beside(levels, at):
    out = []
    for level in levels[:-1]:
        first = at - at % 3
        out += [h for i, h in enumerate(level[first:first + 3], first) if i != at]
        at //= 3
    return out


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_hand_built_trees(spark, scratch_dir, levels):
    rows = [(i * 7 % 101, "big", f"text é {i}\n", 1, 2, 3) for i in range(64)]
    rows += [(5, None, None, 1, 2, 3), (6, None, "", 1, 2, 3), (7, "é", "x" * 100_000, 1, 2, 3), (None, "z", "no id", 1, 2, 3)]
    rows += [rows[0], (9, "z", "same id", 1, 2, 3), (9, "z", "other text", 1, 2, 3), (1, "", "empty source", 1, 2, 3)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    top = manifest.write_manifest(docs, f"{scratch_dir}/m", "source", "id", FIELDS, levels)
    changed = [(*r[:2], r[2] + "!", *r[3:]) if r[0] == 14 else r for r in rows if r[0] != 21]
    copy = spark.createDataFrame(changed, SCHEMA)
    got = {}
    for r in manifest.check_rows(spark, f"{scratch_dir}/m", top, copy, "source", "id", FIELDS, levels).collect():
        got.setdefault((r["id"], r["leaf"]), []).append(r)

    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tops([x[1] for x in sorted(((r[0] is not None, r[0] or 0), leaf(r)) for r in rows if r[1] == s)]) for s in names}
    over = tops([trees[s][-1][0] for s in names])
    assert top == over[-1][0] and sum(map(len, got.values())) == len(rows)
    for at, s in enumerate(names):
        ordered = sorted((r for r in rows if r[1] == s), key=lambda r: ((r[0] is not None, r[0] or 0), leaf(r)))
        for i, r in enumerate(ordered):
            proofs = [g["proof_sha256"] for g in got[r[0], leaf(r)]]
            assert sha(*beside(trees[s], i), *beside(over, at)) in proofs
            for g in got[r[0], leaf(r)]:
                assert g["group_top"] == trees[s][-1][0]
                assert g["verified"] == (r[0] not in (14, 21)) == (g["folded_top"] == top)
                assert (g["folded_top"] is None) == (r[0] == 21)


def test_manifest_of_no_rows(spark, scratch_dir):
    none = spark.createDataFrame([], SCHEMA)
    top = manifest.write_manifest(none, f"{scratch_dir}/m", "source", "id", FIELDS)
    assert top == sha() and manifest.check_rows(spark, f"{scratch_dir}/m", top, none, "source", "id", FIELDS).count() == 0


def test_addresses_keep_subtrees_together():
    for levels in range(1, 8):
        places = manifest.addresses(levels)
        assert sorted(a for level in places for a in level) == list(range((3**levels - 1) // 2))
    assert manifest.addresses(4)[2][:3].tolist() == [4, 8, 12]  # tops of the lower subtrees, four nodes each
