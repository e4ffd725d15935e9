"""Loading byte-level BPE vocabularies and encoding texts with them."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: How byte-level BPE cuts a text into pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space overflow the stack of tiktoken's pattern matcher.
LONG_SPACE = regex.compile(r"\s{20000}")

TWO_SPACES = re.compile(r"\s\s")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a ``.json`` vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE encoding of a ``.json`` or ``.tiktoken`` file, once per process.

    A ``.json`` file must be plain byte-level BPE whose token ids follow the
    order of the merges, because ids then serve as merge ranks.
    """
    if not path.endswith(".json"):
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path),
                                 special_tokens={})
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError(f"{path} is not plain byte-level BPE with ids in merge order")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = _byte_alphabet()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def _encode_by_pieces(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    special = sorted(encoding.special_tokens_set)
    parts = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text) if special else [text]
    ids: list[int] = []
    for part in parts:
        if part in encoding.special_tokens_set:
            ids.append(encoding.encode_single_token(part))
        else:
            for piece in regex.findall(SPLIT_PATTERN, part):
                ids += encoding._encode_single_piece(piece)
    return np.array(ids, dtype=np.uint32)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text; strings of special tokens inside it become those tokens."""
    if len(text) >= 20000 and LONG_SPACE.search(text):
        return _encode_by_pieces(encoding, text)
    return encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())


def safe_parts(text: str, chars: int) -> Iterator[str]:
    """Cut a long text into parts of about ``chars`` characters that encode as the whole does.

    A token holds white space only at its start, so a cut between a visible
    character and the white space after it splits no token.  A stretch
    without such a place stays whole.
    """
    start, gap = 0, regex.compile(r"\S(?=\s)")
    while len(text) - start > chars:
        cut = gap.search(text, start + chars - 1)
        if not cut:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def chunks(text: str) -> list[str]:
    """Cut a text at its single spaces; every chunk but the first follows one.

    A token holds white space only at its start, so the first chunk, and each
    later one with its space, encode separately as they do within the text.
    """
    return LONE_SPACE.split(text) if TWO_SPACES.search(text) else text.split(" ")


class ChunkCache:
    """Encodes texts through their chunks and keeps the ids of chunks it has seen.

    ``encode_new`` returns the ids of each given string as little-endian
    32-bit numbers.  The cache starts anew beyond ``most_kept`` chunks, which
    bounds its memory and changes no result.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], most_kept: int = 1_000_000):
        self.encode_new = encode_new
        self.most_kept = most_kept
        self.kept: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of every text."""
        seen: set[str] = set()
        firsts = []
        for text in texts:
            first, *rest = chunks(text)
            firsts.append(first)
            seen.update(rest)
        if len(self.kept) > self.most_kept:
            self.kept.clear()
        new = list(seen - self.kept.keys())
        del seen
        encoded = self.encode_new([*firsts, *[" " + chunk for chunk in new]])
        self.kept.update(zip(new, encoded[len(firsts):]))
        for text, first in zip(texts, encoded):
            yield first + b"".join(map(self.kept.__getitem__, chunks(text)[1:]))
