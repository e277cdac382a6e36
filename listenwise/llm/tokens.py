"""Token ids of whole texts, by a tokenizer file, with a per-process cache of words.

Tokenizers that drop white space treat each white-space separated chunk on its own, so a
text's ids are the ids of its chunks in a row. Caching chunks makes the common words of a
corpus cost one dictionary lookup instead of a run of merges.
"""

from __future__ import annotations

import os
import re
import string
import struct
from functools import lru_cache

# str.split() also splits at these four, which the tokenizers' \s does not match.
_PYTHON_ONLY_SPACE = re.compile("[\x1c-\x1f]")
# An apostrophe may start a word of its own, as in 're, so it is left to the tokenizer.
_MARKS = string.punctuation.replace("'", "")
# Words the cache holds before it starts anew: about 250 MB in each Python worker.
CACHE_WORDS = 1_200_000

# Byte-level vocabularies write a byte as the Latin-1 character of that code if it is visible,
# else as one of the characters from U+0100 on, in order.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def _ids(numbers: list[int]) -> bytes:
    return struct.pack(f"<{len(numbers)}I", *numbers)


class WordTokenizer(dict):
    """Maps a chunk without white space to its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        spec = self._tokenizer.to_str()
        if r"[^\\s\\p{L}\\p{N}]+" not in spec or '"Removed"' not in spec:
            raise ValueError(f"{path}: not a tokenizer that drops white space between words")
        self._lowers = '"Lowercase"' in spec

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        word = chunk.rstrip(_MARKS)
        if self._lowers and word.isalpha() and (word.isascii() or max(word) < "İ"):
            # A run of Latin letters is one unit for the merges: skip the text pipeline around them.
            lower = word.lower()
            if lower == chunk:
                unit = lower if lower.isascii() else lower.encode().decode("latin-1").translate(_BYTE_LETTERS)
                ids = _ids([t.id for t in self._tokenizer.model.tokenize(unit)])
            else:
                marks = chunk[len(word):]
                ids = self[lower] + self[marks] if marks else self[lower]
        else:
            ids = _ids(self._tokenizer.encode(chunk, add_special_tokens=False).ids)
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _PYTHON_ONLY_SPACE.search(text):
            return _ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process; tasks that reuse a Python worker share its cache."""
    return WordTokenizer(path)
