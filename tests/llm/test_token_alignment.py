"""Token alignment against overlaps found by comparing all tokens, on texts made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import token_alignment
from tidemark.llm.encoders import BYTE_LETTERS, PieceEncoder, tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, piece int, row string"  # the last two clash with inner names


def spans(spelled):
    ends = np.cumsum([len(t) for t in spelled]).tolist()
    return list(zip([0, *ends], ends))


def plainly_aligned(texts):
    """Per text: ids of both, groups and links, by comparing every token of one with every token of the other."""
    library, pieces = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    library.encode_special_tokens = True
    letters = {c: b for b, c in BYTE_LETTERS.items()}
    out = []
    for text in texts:
        raw = b" " + (text or "").encode()
        encoded = library.encode(" " + (text or ""), add_special_tokens=False)
        b_ids = pieces.encode(text or "")
        a_spelled = [bytes(letters.get(c, ord(c)) for c in t) for t in encoded.tokens]
        b_spelled = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in
                     ((i, pieces.id_to_piece(i)) for i in b_ids)]
        if not text or b"".join(a_spelled) != raw or b"".join(b_spelled) != raw:
            out.append(([], [], [], []))
            continue
        a, b = spans(a_spelled), spans(b_spelled)
        links = [(encoded.ids[i], b_ids[j]) for i, (s, e) in enumerate(a) for j, (t, f) in enumerate(b) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in a} & {e for _, e in b}):
            groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, ends) if start < e <= end)
                                   for ids, ends in ((encoded.ids, a), (b_ids, b))))
            start = end
        out.append((encoded.ids, b_ids, groups, links))
    return out


@pytest.mark.parametrize("size, known", [(7, 40), (1, 0), (token_alignment.PIECE_ENDS, token_alignment.KNOWN_PAIRS)])
def test_alignment_equals_plain_comparison(spark, size, known):
    rng = random.Random(2)
    words = ["the", "Unbelievable", "tokenizers", "don't", "1234567", "é漢字", "<|endoftext|>", "</s>", "a-b_c", "!!", "\n", "x" * 30, " ", "🙂"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(25)]
    texts += [None, "", " ", "  two", "end  ", "a ▁ b", "tab\tx", "a", texts[0], texts[0]]
    rows = [(i if i != 3 else None, t, 1, "x") for i, t in enumerate(texts)]
    want = plainly_aligned(texts)
    counts = Counter(link for *_, links in want for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = []
    for (doc_id, *_), (a, b, groups, links) in zip(rows, want):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        expected.append((doc_id, len(a), len(b), len(groups), len(links), sum(counts[k] == highest[k[1]] for k in links),
                         sum(counts[k] for k in links), digest))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in token_alignment.align(docs, A, B, size, known).collect()]
    key = lambda r: (r[0] is None, r)
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert token_alignment.align(spark.createDataFrame([], SCHEMA), A, B).count() == 0


def test_cuts_split_a_merge_evenly():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(1, 40))) for _ in range(2))
        merged = sorted([(e, 0) for e in a] + [(e, 1) for e in b])
        for (i, j), n in zip(token_alignment.cuts(a, b, 7).tolist(), [*range(0, len(merged), 7), len(merged)]):
            assert i + j == n and i == sum(side == 0 for _, side in merged[:n])


def test_pieces_encode_as_in_the_library():
    rng, encoder = random.Random(1), PieceEncoder(open(B, "rb").read())
    for _ in range(3_000):
        text = "".join(rng.choices("ab .,\n#1é▁ T", k=rng.randint(0, 30)))
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == encoder.library.encode(text), text
