"""Token ids of a lower-casing vocabulary with word ends, from a cache of text chunks.

Such a tokenizer never joins text across white space. Each distinct chunk between white space is
therefore encoded once and kept as bytes, and a document is its chunks' bytes joined. Chunks of
Latin letters go through tiktoken, with a byte that UTF-8 never uses standing for the word end;
all others through the tokenizers library, whose ids both ways give.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_END, END_BYTE = "</w>", b"\xff"
# Python takes these four control characters for white space, the tokenizer does not.
CONTROLS = "\x1c\x1d\x1e\x1f"
CHUNK = regex.compile(rf"[\S{CONTROLS}]+")
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|(?:[^\s\p{{L}}\p{{N}}]|[{CONTROLS}])+")
AFTER_LATIN = "ɐ"
LONGEST_WORD = 400
CHUNKS_KEPT = 500_000


class WordTokens(dict):
    """Chunk to little-endian 32-bit token ids; call it for a whole text."""

    def __init__(self, path: str):
        super().__init__()
        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True  # names of special tokens in a text are plain text
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        # Byte-level vocabularies write bytes that have no printable character as code points from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}

        def as_bytes(token: str) -> bytes:
            plain = token.removesuffix(WORD_END)
            return bytes(byte_of[c] for c in plain) + (END_BYTE if plain != token else b"")

        special = {token["content"] for token in stored["added_tokens"]}
        ids = {as_bytes(token): number for token, number in stored["model"]["vocab"].items() if token not in special}
        # A word's last byte takes up the word end first, then the merges follow in their order.
        order = [bytes([b]) + END_BYTE for b in range(256)] + [bytes([b]) for b in range(256)]
        order += [as_bytes("".join(merge if isinstance(merge, list) else merge.split(" "))) for merge in stored["model"]["merges"]]
        ranks = {token: rank for rank, token in enumerate(dict.fromkeys(order))}
        self.id_of_rank = np.array([ids[token] for token in ranks], dtype="<u4")
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        words = WORD.findall(chunk.lower()) if max(chunk) < AFTER_LATIN else None
        if words is None or max(map(len, words)) > LONGEST_WORD:
            ids = np.array(self.exact.encode(chunk, add_special_tokens=False).ids, dtype="<u4")
        else:
            encode = self.fast._core_bpe.encode_single_piece
            ids = self.id_of_rank[[rank for word in words for rank in encode(word.encode() + END_BYTE)]]
        if len(self) >= CHUNKS_KEPT:
            self.clear()
        found = self[chunk] = ids.tobytes()
        return found

    def __call__(self, text: str) -> bytes:
        chunks = CHUNK.findall(text) if any(c in text for c in CONTROLS) else text.split()
        return b"".join(map(self.__getitem__, chunks))


@lru_cache(maxsize=1)
def load_word_tokens(path: str) -> WordTokens:
    return WordTokens(path)
