"""Token ids of many texts with one of the public tokenizer files.

Encoding a text anew costs far more than looking its words up, so each worker
remembers the ids of the words that it has met.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

#: Letters that the tokenizer's normalisation only turns into lower case, then
#: punctuation, which it always splits from letters.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?%*#$&()\[\]\"-]*)")


def _byte_letters() -> list[str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    named = dict(zip(plain, map(chr, plain))) | {b: chr(256 + i) for i, b in enumerate(others)}
    return [named[b] for b in range(256)]


class WordIds(dict):
    """The ids of white-space separated words as little-endian 32-bit integers.

    ``path`` names a vocabulary that lower-cases, drops white space and splits
    letters from punctuation, such as ``word_bpe_49k.json``. At most ``limit``
    words are remembered; others are encoded again when they come back.
    """

    def __init__(self, path: str, limit: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.limit, self.letters = Tokenizer.from_file(path), limit, _byte_letters()

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain and plain[2]:
            ids = self[plain[1]] + self[plain[2]]
        elif plain:
            letters = "".join([self.letters[b] for b in word.lower().encode()])
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < self.limit:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")
