"""Token ids of whole texts, as bytes, from a vocabulary file of the ``tokenizers`` library.

Tokenizers that cut at white space before anything else give a text the ids of its
words in order. So each distinct word is encoded once per task and then looked up,
which is about ten times as fast as encoding every text whole. ``tests/llm`` holds the
result against the library's own encoding of the whole texts.
"""

from __future__ import annotations

import string
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = 4  # ids are little-endian unsigned 32-bit integers
CACHED_WORDS = 800_000  # words remembered per task, about 200 MB
CACHED_LENGTH = 32  # longer words are rare, or whole sentences of a script without spaces, and are not remembered


# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as the
# characters from U+0100 on, in order.
_OTHERS = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_CHARS = {b: 256 + i for i, b in enumerate(_OTHERS)}


class WordIds(dict):
    """Ids of a string without white space, encoded at its first use."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(string.punctuation)
        piece = word.lower()
        # Letters alone are one piece for the model, and the punctuation behind them another. Lower case can add a
        # combining mark, which would join the punctuation.
        if core != word and core.lower().isalpha():
            found = self[core] + self[word[len(core) :]]
        elif word.isascii() and piece.isalpha():
            found = self[piece] if piece != word else self._piece(piece)
        # A capital sigma has two lower-case forms.
        elif piece.isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word):
            found = self._piece(piece.encode().decode("latin-1").translate(BYTE_CHARS))
        else:
            found = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= CACHED_LENGTH:
            self[word] = found
        return found

    def _piece(self, piece: str) -> bytes:
        return array("I", [t.id for t in self._model.tokenize(piece)]).tobytes()


def text_encoder(path: str, end_id: int | None = None) -> Callable[[str | None], bytes]:
    """A function from a text to the bytes of its ids, followed by ``end_id`` if given.

    The vocabulary must lower-case, cut at white space and keep runs of letters apart
    from punctuation, as the word-level BPE files do. A null text has no ids.
    """
    known = WordIds(path)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(text: str | None) -> bytes:
        if len(known) > CACHED_WORDS:
            known.clear()
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(known.__getitem__, words)) + end

    return encode
