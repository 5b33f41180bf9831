"""Byte-level BPE ids of many texts, encoding each distinct word once per worker.

A byte-level BPE tokenizer never merges across a single space that stands
between two other characters, so the ids of " word" are the same wherever it
stands. Words seen before are taken from a bounded cache; the tokenizers
library encodes the others. Texts with other spacing are encoded whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence

import numpy as np

CACHED_WORDS = 900_000
LONGEST_CACHED = 48
CHUNK_CHARS = 1 << 20


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts as packed little-endian ids of ``dtype``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype("<u2" if self.code == "H" else "<u4")
        self.cache: dict[str, bytes | None] = {}
        self.marks = dict(zip(",.", self._encode([",", "."])))

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [array(self.code, e.ids).tobytes() for e in found]

    def _learn(self, words: set[str]) -> dict[str, bytes | None]:
        """Encode the words that are new; None marks those whose spacing is unusual.

        A comma or full stop after a letter is always encoded by itself, so
        "word," needs no encoding of its own once "word" is known.
        """
        if len(self.cache) > CACHED_WORDS:
            self.cache = {}
        known = self.cache
        new = [w for w in words if w not in known]
        stems = {w: w[:-1] if w[-1] in self.marks and w[-2:-1].isalpha() else w
                 for w in new if w and not w[0].isspace() and not w[-1].isspace()}
        fresh = [w for w in set(stems.values()) if w not in known]
        ids = dict(zip(fresh, self._encode([" " + w for w in fresh])))
        found = dict.fromkeys(new)
        for word, stem in stems.items():
            body = ids[stem] if stem in ids else known[stem]
            found[word] = body if stem is word else body + self.marks[word[-1]]
        found.update(ids)
        known.update((w, x) for w, x in found.items() if len(w) <= LONGEST_CACHED)
        return {w: x for w, x in found.items() if len(w) > LONGEST_CACHED}

    def _chunk(self, texts: list[str]) -> list[bytes]:
        split = [t.split(" ") for t in texts]
        heads = self._encode([w[0] for w in split])
        long = self._learn(set().union(*[w[1:] for w in split]))
        out = []
        for text, words, head in zip(texts, split, heads):
            usual = len(words) == 1 or (words[0] != "" and not words[0][-1].isspace())
            try:
                if long:
                    ids = [self.cache[w] if w in self.cache else long[w] for w in words[1:]]
                else:
                    ids = map(self.cache.__getitem__, words[1:])
                body = b"".join(ids) if usual else None
            except TypeError:
                body = None
            out.append(head + body if body is not None else self._encode([text])[0])
        return out

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text in order; a null text has none."""
        chunk: list[str] = []
        size = 0
        for text in texts:
            chunk.append(text or "")
            size += len(chunk[-1])
            if size >= CHUNK_CHARS:
                yield from self._chunk(chunk)
                chunk, size = [], 0
        if chunk:
            yield from self._chunk(chunk)


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
