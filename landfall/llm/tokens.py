"""Token ids of whole texts with the tokenizers library, remembering words already seen."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces that each kind of vocabulary encodes independently of what surrounds them.
PIECES = {
    "byte": r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+",
    "word": r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+| ",
}
#: Texts with other characters are encoded as a whole: there the pieces might be cut elsewhere.
_PLAIN = re.compile(r"[ -~\nÀ-ÿ]*")
_CHARACTERS = [*map(chr, range(32, 127)), "\n", *map(chr, range(192, 256))]
#: Byte-level vocabularies spell each byte as one letter: those without a visible sign, in order, from 256 on.
_SPELLED = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}
_SPELLING = {c: c.encode().decode("latin-1").translate(_SPELLED) for c in _CHARACTERS}
#: Marks a text's first word, which has no space before it; no plain text has this character.
_FIRST = "\0"
_ALONE = _FIRST + "\n"
#: Pieces of words that a Python worker remembers; further ones are encoded each time.
REMEMBERED = 200_000
#: Texts to encode together, at most: so many, of so many bytes.
TOGETHER, TOGETHER_BYTES = 4000, 16 << 20


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Remembered(dict):
    """The results of a function for the first arguments it met."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        made = self.make(key)
        if len(self) < REMEMBERED:
            self[key] = made
        return made


def _joined(offsets: pa.Array, parts: pa.Array) -> pa.Array:
    """Join the parts between each two offsets."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), pa.scalar(b"", pa.large_binary()))


class Encoder:
    """Encodes texts to little-endian 32-bit ids."""

    def __init__(self, path: str, kind: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.split, self.spaced = re.compile(PIECES[kind]).findall, kind == "byte"
        self.written = [k.to_bytes(4, "little") for k in range(1 + max(self.tokenizer.get_vocab().values()))]
        self.pieces = _Remembered(self._piece)
        if not self.spaced:
            self.pieces[" "] = b""  # only parts words

    def _piece(self, piece: str) -> bytes:
        spelled = "".join(map(_SPELLING.__getitem__, piece))
        return b"".join([self.written[t.id] for t in self.model.tokenize(spelled)])

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def _words(self, words: list[str]) -> pa.Array:
        """The ids of each word with a space before it. All are cut into pieces at once; a space begins each word."""
        alone = {}
        if self.spaced:  # here a space may join a line's end before it, and a text's first word has none
            alone = {k: w for k, w in enumerate(words) if w[:1] in _ALONE}
            for k in alone:
                words[k] = "a"
        pieces = self.split(" " + " ".join(words)) if words else []
        starts = [k for k, piece in enumerate(pieces) if piece[0] == " "]
        ids = list(map(self.pieces.__getitem__, pieces))
        for k, word in alone.items():
            ids[starts[k]] = self._split(word[1:] if word[:1] == _FIRST else " " + word)
        return _joined(pa.array([*starts, len(pieces)], pa.int32()), pa.array(ids, pa.large_binary()))

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. However often the texts have a word, it is looked up once."""
        ids: list[bytes | None] = [None] * len(texts)
        plain = []
        for k, text in enumerate(texts):
            if not _PLAIN.fullmatch(text):
                ids[k] = self.whole(text)
            elif self.spaced and "  " in text:  # several spaces are one piece
                ids[k] = self._split(text)
            else:
                plain.append(k)
        if self.spaced:
            cut = [_FIRST + texts[k] for k in plain]
        else:
            cut = [texts[k].lower().replace("\n", " ") for k in plain]
        words = pc.split_pattern(pa.array(cut, pa.large_string()), " ")
        met = words.flatten().dictionary_encode()
        known = self._words(met.dictionary.to_numpy(zero_copy_only=False).tolist())
        joined = _joined(words.offsets, known.take(met.indices))
        for k, found in zip(plain, joined.to_pylist()):
            ids[k] = found
        return ids


@lru_cache(maxsize=2)
def encoder(path: str, kind: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path, kind)
