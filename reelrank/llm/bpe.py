"""Byte-level BPE of a tokenizers ``.json`` file: token ids, and counts of every prefix.

Results equal those of the tokenizers library, special strings inside texts
included.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import regex
import tiktoken

# The split pattern of byte-level BPE vocabularies.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WHITE = regex.compile(r"\s+").fullmatch
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= )")
REMEMBERED = 300_000  # words that one Python process keeps
LONGEST_REMEMBERED = 32  # characters of a word that is kept, as longer ones seldom return


def _byte_of_character() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file, inverted.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token ids by their bytes, and the special strings with theirs."""

    def __init__(self, file_content: str):
        spec = json.loads(file_content)
        before = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
            raise ValueError("the tokenizer file must hold a byte-level BPE without prefix spaces")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _byte_of_character()
        self.ranks = {
            bytes(byte[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self._encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=PIECES, mergeable_ranks=self.ranks, special_tokens=self.special
        )
        self._special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        if any(s in text for s in self.special):
            return np.array(self._encoding.encode(text, allowed_special="all"), "<u4")
        return np.array(self._encoding.encode_ordinary(text), "<u4")

    def segments(self, text: str) -> Iterator[tuple[str, str]]:
        """The text's ordinary parts, each with the special string that follows ('' at the end)."""
        start = 0
        if any(s in text for s in self.special):
            for m in self._special.finditer(text):
                yield text[start : m.start()], m.group()
                start = m.end()
        yield text[start:], ""


class PrefixCounts:
    """The exact token count of every prefix of a text, by dynamic programming.

    For each end of a word's bytes there is one token with which the encoding
    of that prefix ends: the one that BPE leaves unmerged beside the last
    token of the shorter prefix before it.  So each count follows from a
    shorter prefix, and no prefix is encoded.  BPE always cuts a text before a
    single space between two words; a word's counts are remembered, relative
    to the count before it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks = vocabulary.ranks
        # For each token, whether BPE leaves it as it is to the right of another.
        self._beside = {token: {b"": True} for token in vocabulary.ranks}
        self._pieces = regex.compile(PIECES)
        self._counts_known = _Filled(self._counts_of_piece)
        self._counts = self._counts_known.__getitem__
        self._parts: dict[str, bytes] = _Filled(self._steps_of_part)
        self._words: dict[str, bytes | None] = _Filled(self._steps_of_word)

    def steps(self, text: str) -> bytes:
        """By how much the token count changes with each character, as signed bytes.

        Their running sum is the count of each prefix.
        """
        for known in (self._counts_known, self._parts, self._words):
            if len(known) > REMEMBERED:
                known.clear()
        found = []
        for part, special in self._vocabulary.segments(text):
            if not special:
                found.append(self._steps(part))
                continue
            # Until its last character comes, a special string is ordinary text.
            steps = self._steps(part + special[:-1])
            signed = memoryview(steps).cast("b")
            full = sum(signed[: len(part)]) + 1
            found += [steps, (full - sum(signed)).to_bytes(1, "little", signed=True)]
        return b"".join(found)

    def _steps(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if not first[-1:].isspace():
            try:
                return self._parts[first] + b"".join(map(self._words.__getitem__, words))
            except TypeError:  # there are runs of white space, which the next line leaves whole
                pass
        return b"".join(map(self._parts.__getitem__, _BETWEEN_WORDS.split(text)))

    def _steps_of_word(self, word: str) -> bytes | None:
        """The steps of a space and ``word``; None if it ends in white space, which may go on."""
        return self._steps_of_part(" " + word) if word and not word[-1].isspace() else None

    def _steps_of_part(self, part: str) -> bytes:
        counts: list[int] = []
        done = before = 0  # tokens up to this piece, and up to the one before it
        previous = ""
        for piece in self._pieces.findall(part):
            own = self._counts(piece)
            if piece in ("'re", "'ve", "'ll"):
                own = [1, 2, own[2]]  # the apostrophe and one letter are no short form yet
            here = [done + n for n in own] if done else own
            if previous and _WHITE(previous) and _WHITE(piece[0]):
                # A prefix that ends here holds the run of white space as one piece, not as two.
                here[0] = before + self._counts(previous + piece[0])[-1]
            counts += here
            before, done, previous = done, done + own[-1], piece
        return bytes([(b - a) & 0xFF for a, b in zip([0, *counts], counts)])

    def _counts_of_piece(self, piece: str) -> list[int]:
        """The token count after each character of one piece, as BPE leaves it."""
        data = piece.encode()
        beside = self._beside.get
        last = [b""]  # the last token of each prefix
        count = [0]
        for end in range(1, len(data) + 1):
            start = end - 1
            while True:
                token = data[start:end]
                lefts = beside(token)
                if lefts is not None:
                    apart = lefts.get(last[start])
                    if apart is None:
                        apart = lefts[last[start]] = self._merged(last[start] + token) == [last[start], token]
                    if apart:
                        break
                start -= 1
            last.append(token)
            count.append(count[start] + 1)
        if len(data) == len(piece):
            return count[1:]
        return [count[n] for n in accumulate(len(c.encode()) for c in piece)]

    def _merged(self, data: bytes) -> list[bytes]:
        """Plain BPE of a short string: merge the pair of lowest rank until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self._ranks.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


class _Filled(dict):
    """A dictionary that computes what it is first asked for, and keeps it if the key is short."""

    def __init__(self, value_of):
        super().__init__()
        self._value_of = value_of

    def __missing__(self, key):
        found = self._value_of(key)
        if len(key) <= LONGEST_REMEMBERED:
            self[key] = found
        return found
