"""Byte-pair token ids of whole texts, tokenizing each distinct word only once.

Byte-pair merges never cross the pieces that the tokenizer's split pattern cuts a text into.  So the
pieces are found with array operations over character classes, and only pieces not seen before go
through the tokenizer itself.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np

from tessera.llm.shingles import base_powers, mix

LETTER, NUMBER, SPACE, OTHER = range(4)
#: English endings that the split pattern cuts off after an apostrophe.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
#: Pieces remembered by one worker process; beyond that the memory starts anew.
REMEMBERED = 600_000


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            classes[code] = LETTER if kind == "L" else NUMBER
    # White space as the split pattern's regular expression engine knows it.
    classes[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return classes


def piece_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts start; ``offsets`` are the ascending text starts and the end."""
    size = len(codes)
    kind = _character_classes()[codes]
    first = np.zeros(size + 1, dtype=bool)
    first[offsets] = True
    cut = first[:size].copy()
    cut[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    # The last character of a white-space run before other text is cut from the run ...
    before_text = np.zeros(size, dtype=bool)
    before_text[:-1] = space[:-1] & ~space[1:] & ~first[1:size]
    cut |= before_text
    # ... and a plain blank there joins the text that follows.
    joined = np.flatnonzero(before_text & (codes == 0x20)) + 1
    cut[joined] = False
    # A lone apostrophe that starts a piece takes an English ending with it.
    marks = np.flatnonzero((codes == 0x27) & cut)
    marks = marks[marks + 1 < size]
    marks = marks[(kind[marks + 1] == LETTER) & ~first[marks + 1]]
    for mark in marks.tolist():
        after = codes[mark + 1 : mark + 3]
        for ending in ENDINGS:
            n = len(ending)
            if len(after) >= n and all(after[i] == ord(ending[i]) and (i == 0 or not first[mark + 1 + i]) for i in range(n)):
                cut[mark + 1] = False
                if mark + 1 + n < size:
                    cut[mark + 1 + n] = True
                break
    return np.flatnonzero(cut)


def text_codes(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts in one string, its code points, and the offsets of the texts in them."""
    offsets = np.concatenate(([0], np.cumsum(np.array([len(t) for t in texts], dtype=np.int64))))
    whole = "".join(texts)
    return whole, np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype="<u4"), offsets


def piece_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of every piece between one of ``starts`` and the next."""
    ends = np.append(starts[1:], len(codes))
    powers, inverses = base_powers(1 << max(21, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


class PieceTokenizer:
    """Token ids of whole texts, with a memory of the pieces that were tokenized before."""

    #: The bytes of every token, by id.
    token_bytes: list[bytes]

    def __init__(self) -> None:
        self._forget()

    def starts(self, codes: np.ndarray, offsets: np.ndarray, whole: str) -> np.ndarray:
        """Where pieces start that the tokenizer treats independently."""
        raise NotImplementedError

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)  # ascending piece hashes
        self._spans = np.zeros((0, 3), np.int64)  # start and length in self._ids; whether the bytes differ
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the offsets of the texts in them."""
        return self.encode_checked(texts)[:2]

    def encode_checked(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``encode``, and whether the tokens' bytes give each text exactly."""
        whole, codes, offsets = text_codes(texts)
        if not len(codes):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64), np.ones(len(texts), bool)
        starts = self.starts(codes, offsets, whole)
        ends = np.append(starts[1:], len(codes))
        pieces, where, back = np.unique(piece_hashes(codes, starts), return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self._known, pieces)
        new = np.ones(len(pieces), bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != pieces[inside]
        if new.any():
            words = [whole[a:b] for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist())]
            found = self._encode(words)
            differs = [b"".join([self.token_bytes[i] for i in f]) != w.encode("utf-8", "surrogatepass") for f, w in zip(found, words)]
            counts = np.array([len(f) for f in found], dtype=np.int64)
            spans = np.stack([len(self._ids) + np.cumsum(counts) - counts, counts, differs], axis=1)
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))])
            self._known = np.insert(self._known, at[new], pieces[new])
            self._spans = np.insert(self._spans, at[new], spans, axis=0)
            at = np.searchsorted(self._known, pieces)
        spans = self._spans[at][back]
        counts = spans[:, 1]
        total = np.concatenate(([0], np.cumsum(counts)))
        ids = self._ids[np.repeat(spans[:, 0] - total[:-1], counts) + np.arange(total[-1])]
        bounds = np.searchsorted(starts, offsets)
        wrong = np.concatenate(([0], np.cumsum(spans[:, 2])))[bounds]
        return ids, total[bounds], wrong[1:] == wrong[:-1]


class WordTokenizer(PieceTokenizer):
    """Token ids by a byte-level vocabulary file.

    The strings of special tokens inside a text become those tokens, or with ``plain`` ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        # The file writes the bytes of a token as printable characters; ids are also merge ranks.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.token_bytes = [b""] * (1 + max(*ranks.values(), *special.values()))
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.token_bytes[i] = token
        self._special = {} if plain else special
        # Texts arrive here piece by piece, so the pattern keeps each whole.
        self._pieces = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        super().__init__()

    def starts(self, codes: np.ndarray, offsets: np.ndarray, whole: str) -> np.ndarray:
        spans = [m.span() for m in re.finditer("|".join(map(re.escape, self._special)), whole)] if self._special else []
        # A string that only the joining of two texts makes up does not count.
        spans = [(a, b) for a, b in spans if not np.any((offsets > a) & (offsets < b))]
        if not spans:
            return piece_starts(codes, offsets)
        # What lies between special tokens is split like a text of its own.
        starts = piece_starts(codes, np.unique(np.concatenate([offsets, np.array(spans).ravel()])))
        first, last = np.array(spans).T
        at = np.searchsorted(first, starts, side="right") - 1
        return starts[(at < 0) | (starts == first[at]) | (starts >= last[at])]

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        return [[self._special[p]] if p in self._special else self._pieces.encode_ordinary(p) for p in pieces]


class SentenceTokenizer(PieceTokenizer):
    """Token ids by a sentence-piece model whose pieces hold blanks only at their start.

    Texts must start with a blank; the model adds it by itself.
    """

    BLANK = "\u2581"

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._model.get_piece_size())
        pieces = [self._model.id_to_piece(i) for i in ids]
        if any(self.BLANK in piece.lstrip(self.BLANK) for piece in pieces):
            raise ValueError("the model has pieces that span words")
        self.token_bytes = [bytes([int(p[3:-1], 16)]) if self._model.is_byte(i) else p.replace(self.BLANK, " ").encode()
                            for i, p in enumerate(pieces)]
        super().__init__()

    def starts(self, codes: np.ndarray, offsets: np.ndarray, whole: str) -> np.ndarray:
        blank = (codes == 0x20) | (codes == ord(self.BLANK))
        cut = blank.copy()
        cut[1:] &= ~blank[:-1]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        # The model adds no blank to an empty text.
        blank = [self._model.piece_to_id(self.BLANK)]
        return [ids or blank for ids in self._model.encode([p[1:] for p in pieces], num_threads=1)]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process; its memory lasts from task to task."""
    return WordTokenizer(path)


@lru_cache(maxsize=1)
def tokenizer_pair(words: str, sentences: str) -> tuple[WordTokenizer, SentenceTokenizer]:
    """Two tokenizers of this worker process that read special tokens as plain text."""
    return WordTokenizer(words, plain=True), SentenceTokenizer(sentences)
