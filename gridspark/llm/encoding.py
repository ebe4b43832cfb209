"""Token ids of whole texts, with each distinct piece of text encoded once.

Both vocabularies split a text before they merge symbols, and never merge
across white space.  A text can therefore be cut there, and the ids of its
pieces joined; natural text repeats most pieces, so few reach the tokenizer.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

# White space as the tokenizers see it (the Unicode property White_Space).
WHITE = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                          0x3000)))
# A space belongs to the word after it; of a longer gap, all but the last
# character form a piece.
SPACED_PIECES = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
OTHER_WHITE = WHITE.replace(" ", "").replace("\n", "")
# What byte-level vocabularies take apart before they merge symbols: letters, digits or signs, with the space before
# them.  Apostrophes and rarer characters are left to the tokenizer.
PARTS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ʯ]+| ?[0-9]+| ?[!-&(-/:-@[-`{-~]+")

LONGEST_CACHED = 64


def spaced_pieces(text: str) -> list[str]:
    """Pieces for vocabularies whose tokens include the space before a word."""
    if any(gap in text for gap in ("  ", " \n", "\n ", "\n\n", "\0", *OTHER_WHITE)):
        return SPACED_PIECES.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")  # the same, but for empty pieces


def bare_pieces(text: str) -> list[str]:
    """Pieces for vocabularies that drop white space."""
    return text.replace("\n", " ").split(" ")


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write the characters of ``PARTS``: one letter for each UTF-8 byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {byte: chr(byte) for byte in shown}
    letters |= {byte: chr(256 + i) for i, byte in enumerate(sorted(set(range(256)) - set(shown)))}
    return {code: "".join(letters[byte] for byte in chr(code).encode()) for code in range(0x2B0)}


class PieceEncoder(dict):
    """Maps a piece to its ids, as little-endian unsigned 32-bit bytes."""

    most = 700_000  # pieces kept

    def __init__(self, tokenizer_file: str, pieces):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True
        self._encode, self._merge = tokenizer.encode, tokenizer.model.tokenize
        self._pieces = pieces

    def _new_ids(self, piece: str) -> bytes:
        return array("I", self._encode(piece, add_special_tokens=False).ids).tobytes()

    def _make_room(self) -> None:
        self.clear()

    def __missing__(self, piece: str) -> bytes:
        ids = self._new_ids(piece)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= self.most:
                self._make_room()
            self[piece] = ids
        return ids

    def text_ids(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self._pieces(text))) if text else b""


class BytePieceEncoder(PieceEncoder):
    """For byte-level vocabularies: plain parts of a new piece go straight to the vocabulary's merges."""

    most = 1_300_000  # short ones for the most part: about 200 MB

    def __init__(self, tokenizer_file: str, pieces):
        super().__init__(tokenizer_file, pieces)
        self._letters = byte_letters()

    def _new_ids(self, piece: str) -> bytes:
        if PARTS.fullmatch(piece):
            written = piece.replace(" ", self._letters[32]) if piece.isascii() else piece.translate(self._letters)
            return array("I", [token.id for token in self._merge(written)]).tobytes()
        parts = PARTS.findall(piece)
        if sum(map(len, parts)) == len(piece):
            return b"".join(map(self.__getitem__, parts))
        return super()._new_ids(piece)

    def _make_room(self) -> None:
        """Forget pieces of several parts first, since these are quickly put together again."""
        single = {piece: ids for piece, ids in self.items() if PARTS.fullmatch(piece)}
        self.clear()
        if len(single) < 0.8 * self.most:
            self.update(single)


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_file: str, pieces) -> PieceEncoder:
    """One encoder for a Python worker, kept from task to task."""
    return (BytePieceEncoder if pieces is spaced_pieces else PieceEncoder)(tokenizer_file, pieces)
