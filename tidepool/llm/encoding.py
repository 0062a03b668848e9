"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Two kinds of vocabulary have a faster way to the same ids. Byte-level ones,
whose tokens may lead with a space, are run by ``tiktoken`` on the vocabulary
of the file. Those that drop white space are asked word by word, and the ids of
many words are remembered.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

REMEMBERED = 400_000
#: How byte-level vocabularies cut a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a vocabulary: itself if printable, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + n for n, b in enumerate(hidden)}


BYTE_CHARACTERS = _byte_characters()


class _Words(dict):
    """Little-endian 32-bit ids by word; of the first words up to a bound, so memory stays bounded."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        low = text.lower()
        if low[-1] in ".," and low[:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        if low.isalpha() and max(text) < "ɐ":  # letters that no normal form changes
            spelled = low.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(word) < 64 and len(self) < REMEMBERED:
            self[word] = ids
        return ids


def _byte_level(definition: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer file, run by ``tiktoken``; its merges rank as their ids do."""
    content = json.loads(definition)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    back = {chr(c): b for b, c in BYTE_CHARACTERS.items()}
    ranks = {bytes(back[c] for c in token): n for token, n in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Encodes texts to little-endian 32-bit ids, as the ``tokenizers`` library does.

    No special tokens are added; one that a text spells out gets its own id.

    ``cut`` says where the tokenizer always separates tokens: ``"before spaces"``
    for byte-level vocabularies whose tokens may lead with one space, ``"at
    spaces"`` for lower-case ones that drop white space, ``"nowhere"`` for any
    other.
    """

    def __init__(self, definition: str, cut: str = "nowhere"):
        if cut not in ("before spaces", "at spaces", "nowhere"):
            raise ValueError(f"unknown cut: {cut!r}")
        self.cut = cut
        if cut == "before spaces":
            self.bytes = _byte_level(definition)
        else:
            self.tokenizer = Tokenizer.from_str(definition)
            self.words = _Words(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text; null counts as empty."""
        if not text:
            return b""
        if self.cut == "before spaces":
            return array("I", self.bytes.encode(text, allowed_special="all")).tobytes()
        if self.cut == "at spaces":
            return b"".join(map(self.words.__getitem__, text.encode().split()))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=2)
def encoder(definition: str, cut: str) -> Encoder:
    """The encoder that tasks of one Python worker share, with the words it remembers."""
    return Encoder(definition, cut)


def definition(path: str) -> str:
    """The content of a tokenizer file, to be sent to the executors."""
    return Path(path).read_text(encoding="utf-8")


def vocabulary_bits(definition: str) -> int:
    """The fewest bits that hold every id of a tokenizer."""
    return max(1, (Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length())
