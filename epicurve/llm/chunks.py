"""Encode texts word by word, looking up each distinct word once.

The tokenizers split a text into pieces before they merge anything, so the ids
of a text are the ids of its words in a row.  Encoding every distinct word once
gives the library's own ids at a fraction of the cost.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

#: Characters that Python's ``split`` takes as white space and the tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
NOT_SEPARATORS = re.compile(rf"[^\S{SEPARATORS}]+")

#: Distinct words remembered, about 170 bytes each.
REMEMBERED = 400_000
#: Marks the first word of a text, which has no blank before it.  No text can hold this half of a
#: surrogate pair.
FIRST = "\ud800"

#: Words of ASCII and accented Latin letters (without the dotted capital I).
PLAIN = re.compile("[\n -~À-įı-ž]+")
#: How the two tokenizers cut plain words: without white space, and with the blank before a word.
WORD_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
BYTE_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the rest follow from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def words(text: str) -> list[str]:
    """The parts of ``text`` between white space."""
    if any(c in text for c in SEPARATORS):
        return [w for w in NOT_SEPARATORS.split(text) if w]
    return text.split()


class Remembered(dict):
    """Encodings by string; what is missing is encoded when it is first asked for.

    When half of the room is filled, the strings so far become the older half and replace the one
    before; those asked for again move up, so frequent words are never forgotten.
    """

    def __init__(self, encode: Callable[[str], bytes | None], most: int = REMEMBERED):
        super().__init__()
        self.encode, self.most, self.older = encode, most, {}

    def __missing__(self, text: str) -> bytes | None:
        if len(self) >= self.most // 2:
            self.older = self.copy()
            self.clear()
        ids = self[text] = self.older.get(text) or self.encode(text)
        return ids


class Library:
    """The tokenizers library: complete encoding of a text, and merging of a single piece."""

    def __init__(self, definition: str, code: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.code = Tokenizer.from_str(definition), code
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))

    def encode(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def merge(self, piece: str) -> bytes:
        word = piece.removeprefix(" ")
        if word.isascii() and word.isalpha():
            piece = piece.replace(" ", self.letters[32])
        else:
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return array(self.code, [t.id for t in self.model.tokenize(piece)]).tobytes()

    def encode_word(self, word: str, folded: str, pattern: re.Pattern, pieces: Remembered) -> bytes:
        """A plain word through the pieces of its folded form.  Others go through the complete
        encoding, since their case, composition or class could be read in more than one way."""
        if PLAIN.fullmatch(folded) and "<|" not in word:
            return b"".join([pieces[p] for p in pattern.findall(folded)])
        return self.encode(word)


class WordEncoder:
    """For a tokenizer that folds case and drops white space: packed ids of whole texts."""

    def __init__(self, definition: str, code: str = "I"):
        self.library = Library(definition, code)
        self.pieces = Remembered(self.library.merge)
        self.words = Remembered(self._encode)

    def _encode(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():  # a single piece
            return self.pieces[word.lower()]
        folded = word if "İ" in word else word.lower()  # that letter has no plain lower case
        return self.library.encode_word(word, folded, WORD_PIECES, self.pieces)

    def __call__(self, texts: list[str]) -> list[bytes]:
        known = self.words.__getitem__
        return [b"".join(map(known, words(text))) for text in texts]


class ByteEncoder:
    """For a byte-level tokenizer, whose words carry the blank before them.

    A text is cut before each single blank, where such a tokenizer always cuts.
    Runs of white space with a blank inside depend on what follows, so texts
    that hold one are given to the library whole.
    """

    def __init__(self, definition: str, code: str = "H"):
        self.library = Library(definition, code)
        self.pieces = Remembered(self.library.merge, REMEMBERED // 4)
        self.words = Remembered(self._encode, REMEMBERED * 3 // 2)

    def _encode(self, word: str) -> bytes | None:
        """Ids of the word with a blank before it; None where the context decides."""
        if word[:1] == FIRST:
            return self.library.encode(word[1:])
        if not word or word[0].isspace():
            return None
        if word.isalpha():  # a single piece
            return self.library.merge(" " + word)
        if word[-1] in ",." and word[:-1].isalpha():  # two pieces
            return self.words[word[:-1]] + self.pieces[word[-1]]
        word = " " + word
        return self.library.encode_word(word, word, BYTE_PIECES, self.pieces)

    def __call__(self, texts: list[str]) -> list[bytes]:
        out, known = [], self.words.__getitem__
        for text in texts:
            words = text.split(" ")
            words[0] = FIRST + words[0]
            try:
                out.append(b"".join(map(known, words)))
            except TypeError:  # one of them is None
                out.append(self.library.encode(text))
        return out
