"""Encoding texts with a byte-pair tokenizer file, fast enough for whole corpora."""

from __future__ import annotations

from functools import lru_cache
from string import punctuation

import numpy as np

#: Parts of texts whose ids a worker remembers, about 0.25 GB, and the longest of them in characters.
KNOWN_PARTS = 1_500_000
KNOWN_CHARS = 100


def byte_alphabet() -> str:
    """The characters by which byte-level vocabularies write the 256 bytes.

    Printable bytes stand for themselves, the others for the characters from 256 on in order.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class KnownParts(dict):
    """Ids of what stands between two spaces of a text, learnt when first asked for.

    With ``space`` they include the space before it.  Parts with other white
    space at their ends have None.
    """

    def __init__(self, encoder: TextEncoder, space: str):
        super().__init__()
        self.encoder, self.space, self.tails = encoder, space, encoder.tails
        self.tokenize, self.id_bytes = encoder.tokenizer.model.tokenize, encoder.id_bytes

    def __missing__(self, part: str) -> bytes | None:
        word = part.rstrip(punctuation)
        if word.isalpha():
            if len(word) == len(part):
                ids = self._merge(word)
            else:
                tail = part[len(word) :]
                ids = self[word] + (self.tails.get(tail) or self.encoder.learn_tail(tail))
        elif not part or part[0].isspace() or part[-1].isspace():
            ids = None
        elif "\n" in part:
            first, *lines = part.split("\n")
            found = [self[first], *(self.encoder.firsts[line] for line in lines)]
            ids = None if None in found else self.encoder.line_end.join(found)
        else:
            ids = self.encoder.encode_whole(" " + part if self.space else part)
        if len(part) <= KNOWN_CHARS:
            self[part] = ids
        return ids

    def _merge(self, word: str) -> bytes:
        """Ids of a word of letters, straight from the vocabulary's merges."""
        if word.isascii():
            written = self.encoder.ascii_case(word)
        else:
            written = self.encoder.normalize(word).encode().decode("latin-1").translate(self.encoder.alphabet)
        id_bytes = self.id_bytes
        return b"".join([id_bytes[token.id] for token in self.tokenize(self.space + written)])


class TextEncoder:
    """Turns texts into token ids with the tokenizers library, asking it once for each distinct word.

    The text is cut before every space.  Byte-level tokenizers that start a new
    piece at a space give each part the same ids as within the whole text, so
    the ids of known parts are looked up.  A part made of letters, with or
    without punctuation after them, goes straight to the vocabulary's merges;
    any other through the whole pipeline.  Texts where a space meets other white
    space are encoded whole, and so are those that spell out a special token: it
    gets its own id, as by the library's default, or is ordinary text with
    ``special_as_text``.  The memory for known parts is bounded; when it is full,
    it starts anew.  Without ``dtype``, ids take 2 bytes if all of them fit, else 4.
    """

    def __init__(self, tokenizer_path: str, dtype: str | None = "<u4", special_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        n_ids = max(self.tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype(dtype or ("<u2" if n_ids <= 1 << 16 else "<u4"))
        if n_ids - 1 > np.iinfo(self.dtype).max:
            raise ValueError(f"ids up to {n_ids - 1} don't fit into {self.dtype}")
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.ascii_case = str.lower if self.normalize("A") == "a" else str
        self.alphabet = dict(enumerate(byte_alphabet()))
        self.id_bytes = [i.tobytes() for i in np.arange(n_ids, dtype=self.dtype)]
        self.line_end = self.encode_whole("\n")
        self.tails: dict[str, bytes] = {}
        # Whether a space belongs to the word after it.
        space = self.alphabet[32] if self.encode_whole(" a") != self.encode_whole("a") else ""
        self.firsts, self.known = KnownParts(self, ""), KnownParts(self, space)

    def encode_whole(self, text: str) -> bytes:
        """Ids of a text as the library gives them."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def learn_tail(self, tail: str) -> bytes:
        """Ids of punctuation after a word."""
        ids = self.encode_whole(tail)
        if len(tail) <= KNOWN_CHARS:
            self.tails[tail] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian integers of the chosen type."""
        if len(self.known) + len(self.firsts) + len(self.tails) > KNOWN_PARTS:
            for store in (self.known, self.firsts, self.tails):
                store.clear()
        if any(token in text for token in self.special):
            return self.encode_whole(text)
        first, *parts = text.split(" ")
        try:
            return self.firsts[first] + b"".join(map(self.known.__getitem__, parts))
        except TypeError:  # a part begins or ends with white space
            return self.encode_whole(text)


@lru_cache(maxsize=2)
def text_encoder(tokenizer_path: str, dtype: str | None = "<u4", special_as_text: bool = False) -> TextEncoder:
    """The encoder for a tokenizer file, kept for later tasks of the same worker process."""
    return TextEncoder(tokenizer_path, dtype, special_as_text)
