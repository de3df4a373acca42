"""Byte-level BPE vocabularies: splitting texts into pre-tokens and merging them exactly."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

VOCABULARY_FILE = "byte_bpe_50k.json"

# The split of byte-level BPE (contractions, letters, numbers, other characters, each with
# a space before it, if any, and white space) for texts of Latin letters, digits and common
# punctuation, where the standard library's classes agree with the vocabulary's own. OTHER
# finds a character beyond these; such texts are split by the vocabulary's library, as what
# counts as a letter depends on its version of Unicode.
OTHER = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧‰-⁞]")
LATIN = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
LATIN_SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\s0-9{LATIN}]+|\s+(?!\S)|\s+")

NO_RANK = np.iinfo(np.int64).max


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on, in turn.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """Merges as arrays, sorted by pair; the bytes of every token; special tokens by their text."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    token_bytes: list[bytes]
    special: dict[str, int]
    splitter: PreTokenizer

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, chars = content["model"]["vocab"], byte_characters()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        token_bytes = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            token_bytes[i] = token.encode() if token in special else bytes(chars[c] for c in token)
        for token, i in special.items():
            token_bytes[i] = token.encode()
        byte_ids = np.zeros(256, np.int64)
        for char, byte in chars.items():
            byte_ids[byte] = ids[char]
        merged = np.array([ids[a + b] for a, b in merges], np.int64)
        return cls(byte_ids, pairs[order], order, merged[order], token_bytes, special, Tokenizer.from_file(path).pre_tokenizer)

    def split(self, text: str) -> list[str]:
        if OTHER.search(text):
            return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]
        return LATIN_SPLIT.findall(text)

    def pre_tokens(self, text: str) -> list[str]:
        """The text's pre-tokens; special tokens in it stay whole."""
        if not any(s in text for s in self.special):
            return self.split(text)
        parts = re.split("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")", text)
        return [t for i, part in enumerate(parts) for t in ([part] if i % 2 else self.split(part))]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and how many each word has.

        The words are held as one ragged array. In each round every word merges all
        places of its lowest-ranked pair at once; words without a known pair are done.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        while len(symbols):
            same = word[:-1] == word[1:]
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.append(np.where(same & (self.pairs[at] == pair), self.ranks[at], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.append(True, ~same))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            done = lowest == NO_RANK
            done_symbols.append(symbols[done])
            done_words.append(word[done])
            chosen = (rank == lowest) & ~done
            # of pairs that overlap, as in "aaa", every other one merges, from the left
            place = np.arange(len(symbols))
            chosen &= (place - np.maximum.accumulate(np.where(chosen, -1, place))) % 2 == 1
            symbols = np.where(chosen, self.merged[np.append(at, 0)], symbols)
            left = ~done & ~np.append(False, chosen[:-1])
            symbols, word = symbols[left], word[left]
        if not done_symbols:
            return np.zeros(0, np.int64), sizes
        every, owner = np.concatenate(done_symbols), np.concatenate(done_words)
        return every[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))
