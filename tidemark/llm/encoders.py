"""Token ids and token counts of whole texts, exactly as the tokenizers
library gives them for a tokenizer file.

Byte-pair merging is the slow part, and running text repeats its words.  A
text is cut before its single spaces; each distinct chunk is split into
pre-tokens and merged by the library's model once, then looked up.  Wherever
the cut could change the result (unusual white space, characters whose class
depends on the Unicode version, special strings) the library encodes the text
or chunk itself."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Characters with the same class and case mapping in every Unicode version in use.
SETTLED = re.compile("[\t\n\r -~¡-ɏ]*")
# A space inside or at the end of a longer run of white space: no safe cut.
SPACE_RUN = re.compile(r"\s \s|\s \Z")
# The split pattern of byte-level tokenizers that state none of their own.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Marks that form one pre-token of their own after a word (an apostrophe may not).
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

MEMO_CHUNKS = 300_000  # distinct chunks remembered by one worker
MEMO_CHARS = 64        # longer chunks are encoded anew each time


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def _byte_letters() -> dict[int, str]:
    """The letter a byte-level vocabulary writes for each byte: visible Latin-1
    characters stand for themselves, the rest follow from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(0x100 + i) for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


def byte_level(text: str) -> str:
    if text.isascii() and text.isprintable():
        return text.replace(" ", BYTE_LETTERS[0x20])
    return text.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)


class _Memo(dict):
    """Chunk -> value, computed on first use and bounded in size."""

    def __init__(self, make, first: dict | None = None, most: int = MEMO_CHUNKS):
        super().__init__(first or {})
        self._make, self._first, self._most = make, first or {}, most

    def __missing__(self, chunk: str):
        value = self._make(chunk)
        if len(chunk) <= MEMO_CHARS:
            if len(self) >= self._most:
                self.clear()
                self.update(self._first)
            self[chunk] = value
        return value


class _Chunked:
    """Reads a tokenizer file and cuts texts into chunks and pre-tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self._tokenize = self.library.model.tokenize
        self._specials = [t["content"] for t in spec["added_tokens"]]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [spec["pre_tokenizer"]])
        kinds = [s and s["type"] for s in steps]
        normal = spec["normalizer"] or {}
        norms = [n["type"] for n in normal.get("normalizers", [normal] if normal else [])]
        self._lower = "Lowercase" in norms
        if kinds == ["ByteLevel"] and steps[0]["use_regex"] and not steps[0]["add_prefix_space"] and not norms:
            self._space, self._split = " ", regex.compile(BYTE_LEVEL_SPLIT)
        elif (kinds == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
              and norms == ["NFC", "Replace", "Lowercase"]):
            self._space, self._split = "", regex.compile(steps[0]["pattern"]["Regex"])
        else:
            self._split = None  # another kind of tokenizer: the library does it all

    def _needs_library(self, text: str) -> bool:
        return (self._split is None or any(s in text for s in self._specials)
                or bool(self._space and SPACE_RUN.search(text)))

    def _pre_tokens(self, chunk: str) -> list[str] | None:
        """The pre-tokens of a chunk, or None where only the library knows."""
        if chunk.isascii() and chunk[len(self._space):].isalpha() and chunk.startswith(self._space):
            return [chunk.lower() if self._lower else chunk]
        if not SETTLED.fullmatch(chunk):
            return None
        return self._split.findall(chunk.lower() if self._lower else chunk)

    def _library_ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids


class TokenEncoder(_Chunked):
    """Whole texts to token ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str, remembered: int = MEMO_CHUNKS):
        super().__init__(definition)
        self._memo, self._marks = (_Memo(make, most=remembered) for make in (self._later_ids, self._chunk_ids))

    def _later_ids(self, chunk: str) -> bytes:
        """Ids of a chunk that follows a space; a word and the marks after it
        are separate pre-tokens, so each is looked up."""
        word = chunk.rstrip(MARKS)
        if word != chunk and word.isalpha():
            return self._memo[word] + self._marks[chunk[len(word):]]
        return self._chunk_ids(self._space + chunk)

    def _chunk_ids(self, chunk: str) -> bytes:
        pre = self._pre_tokens(chunk)
        ids = (self._library_ids(chunk) if pre is None
               else [t.id for p in pre for t in self._tokenize(byte_level(p))])
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        if self._needs_library(text):
            return array("I", self._library_ids(text)).tobytes()
        first, *rest = text.split(" ")
        return self._chunk_ids(first) + b"".join(map(self._memo.__getitem__, rest))


class TokenCounter(_Chunked):
    """Token counts of whole texts.  Vocabulary strings proven to encode alone
    as one token count as one without merging; only other pre-tokens merge."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.whole = self._prove_whole_tokens() if self._split else frozenset()
        known = {s[len(self._space):]: 1 for s in self.whole if s.startswith(self._space)}
        self._memo, self._marks = _Memo(self._later_count, known), _Memo(self._chunk_count)

    def _prove_whole_tokens(self) -> frozenset[str]:
        """Pre-token strings that the model, given them alone, turns into exactly one token."""
        letters = {ord(c): b for b, c in BYTE_LETTERS.items()}
        suffix = self.library.model.end_of_word_suffix or ""
        proven = set()
        for entry in self.library.get_vocab(with_added_tokens=False):
            if not entry.endswith(suffix):
                continue
            written = entry[:len(entry) - len(suffix)]
            try:
                text = written.translate(letters).encode("latin-1").decode("utf-8")
            except UnicodeError:
                continue  # part of a character, never a whole pre-token
            if self._pre_tokens(text) == [text] and len(self._tokenize(written)) == 1:
                proven.add(text)
        return frozenset(proven)

    def _later_count(self, chunk: str) -> int:
        word = chunk.rstrip(MARKS)
        if word != chunk and word.isalpha():
            return self._memo[word] + self._marks[chunk[len(word):]]
        return self._chunk_count(self._space + chunk)

    def _chunk_count(self, chunk: str) -> int:
        pre = self._pre_tokens(chunk)
        if pre is None:
            return len(self._library_ids(chunk))
        return sum(1 if p in self.whole else len(self._tokenize(byte_level(p))) for p in pre)

    def count(self, text: str) -> int:
        if self._needs_library(text):
            return len(self._library_ids(text))
        first, *rest = text.split(" ")
        return self._chunk_count(first) + sum(map(self._memo.__getitem__, rest))


class PieceEncoder:
    """Whole texts to the ids of a sentence-piece model, which writes a space
    as U+2581 and puts one before the text.  Where no piece has that mark after
    another character, merges never cross the start of a word, so words are
    encoded once and looked up."""

    def __init__(self, model: bytes, remembered: int = MEMO_CHUNKS):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self._by_word = not any("\u2581" in p.lstrip("\u2581") for p in pieces)
        alone = self.library.piece_to_id("\u2581")
        self._memo = _Memo(self._library_ids, {"": array("I", [alone]).tobytes()}, remembered)

    def _library_ids(self, text: str) -> bytes:
        return array("I", self.library.encode(text, num_threads=1)).tobytes()

    def encode(self, text: str) -> bytes:
        if not text or not self._by_word or text.startswith(" ") or "  " in text or "\u2581" in text:
            return self._library_ids(text)
        return b"".join(map(self._memo.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def encoder(definition: str) -> TokenEncoder:
    """One encoder per worker process and tokenizer, so its memo lasts over tasks."""
    return TokenEncoder(definition)


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)
