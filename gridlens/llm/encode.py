"""Token ids of whole texts, as packed little-endian integers.

Made-up and rare words dominate the cost of byte-pair encoding, and a word's
ids never depend on its neighbours when a tokenizer drops white space. For
such tokenizers each Python worker keeps the ids of the words it has seen.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

CACHE_BYTES = 80_000_000
ENTRY_BYTES = 200
# str.split() also cuts at these four control characters, which are not white space to a tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")
PUNCTUATION = ".,;:!?%$#*&|"
# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = dict(zip((b for b in range(256) if b not in PRINTABLE), range(256, 512)))


class Encoder:
    """Calling it with a text gives the text's ids; a null or empty text has none.

    ``dtype`` is the smallest unsigned type that holds every id.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.dtype = np.dtype("<u2" if self.small else "<u4")
        self.by_word = _splits_at_white_space(json.loads(self.tokenizer.to_str()))
        self.known = Words(self)
        self.held = 0

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word or SEPARATORS.search(text):
            return self._whole(text)
        if self.held > CACHE_BYTES:
            self.known.clear()
            self.held = 0
        return b"".join(map(self.known.__getitem__, text.split()))

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.small else 'I'}", *ids)

    def _whole(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes | None:
        """The ids of a word of letters, without the search for split points.

        Punctuation after a word is a token sequence of its own. A capital
        sigma's lower case depends on its place, so it takes the long way.
        None: any other word.
        """
        core = word.rstrip(PUNCTUATION)
        if not core.isalpha() or not (core.isascii() or is_normalized("NFC", core)):
            return None
        if core != word:
            return self.known[core] + self.known[word[len(core):]]
        lower = word if "Σ" in word else word.lower()
        if lower != word:
            return self.known[lower]
        return self._model(word.encode().decode("latin-1").translate(BYTE_LETTERS)) \
            if word.islower() else None

    def _model(self, letters: str) -> bytes:
        return self.pack([t.id for t in self.model.tokenize(letters)])


class Words(dict):
    """The ids of the words seen so far. Asking for another word encodes it."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        packed = self[word] = self.encoder._letters(word) or self.encoder._whole(word)
        self.encoder.held += ENTRY_BYTES + len(word) + len(packed)
        return packed


def _splits_at_white_space(config: dict) -> bool:
    """Whether words can be encoded one by one, in lower case.

    True when a split pattern keeps pieces without white space and removes all
    else, after normalisers that act on single characters.
    """
    steps = [s.get("type") for s in (config.get("normalizer") or {}).get("normalizers", [])]
    split = next(iter((config.get("pre_tokenizer") or {}).get("pretokenizers", [])), {})
    return steps == ["NFC", "Replace", "Lowercase"] and split.get("type") == "Split" \
        and split.get("behavior") == "Removed" and bool(split.get("invert")) \
        and "|\\s" not in str(split["pattern"].get("Regex"))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, which Spark reuses for later tasks."""
    return Encoder(path)
