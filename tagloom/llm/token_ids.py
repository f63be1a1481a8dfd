"""Token ids of whole texts by a tokenizers file, each different word encoded once."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

# The characters Unicode calls white space. Byte-level and word-level vocabularies split a text
# after every run of other characters, so the pieces between those places encode independently.
WHITE = "\t-\r \x85\xa0  -     　"
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
LETTERS = re.compile(" [A-Za-z]+")

CACHED_PIECES = 1_000_000


class _Pieces(dict):
    """Ids of the pieces of text met so far, as little-endian 32-bit integers.

    A new piece is cut into the words that the tokenizer's model encodes.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.normalizer, self.cut, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        # A space and ASCII letters always make one word. How it is written shows on an example.
        (example,) = self._words_of(" X")
        self.space, self.lower = example[:-1], example[-1] == "x"

    def _words_of(self, piece: str) -> list[str]:
        if self.normalizer:
            piece = self.normalizer.normalize_str(piece)
        return [word for word, _ in self.cut.pre_tokenize_str(piece)]

    def __missing__(self, piece: str) -> bytes:
        letters = LETTERS.match(piece)
        if letters and letters.end() < len(piece) and piece[letters.end()].isascii():
            ids = self[letters[0]] + self[piece[letters.end():]]
        else:
            words = ([self.space + (piece[1:].lower() if self.lower else piece[1:])]
                     if letters and letters.end() == len(piece) else self._words_of(piece))
            found = [token.id for word in words for token in self.model.tokenize(word)]
            ids = struct.pack(f"<{len(found)}I", *found)
        self[piece] = ids
        return ids


class WordEncoder:
    """Gives the ids that the tokenizer gives for the whole text, as little-endian 32-bit integers.

    Fits tokenizers that split at white space and add nothing afterwards.
    Special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known = _Pieces(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        found = []
        for text in texts:
            if len(self.known) > CACHED_PIECES:
                self.known = _Pieces(self.tokenizer)
            found.append(b"".join(map(self.known.__getitem__, PIECE.findall(text))))
        return found


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizers file, read once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
