"""Exact tokenization of whole texts with a byte-level BPE tokenizer.

The tokenizer splits a text into pieces before it merges: runs of letters, of digits
or of signs, each with the space before it, and white space. Most places where a piece
starts show in the few bytes around them. So a text can be cut there, and every
distinct piece needs to be encoded only once. Where the bytes leave it open, the text
stays whole and the tokenizer splits it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_KNOWN_PIECES = 1_000_000
#: Texts are cut together up to so many bytes, to bound the working copies.
TOGETHER_BYTES = 1 << 22
#: Pieces that the tokenizer gets at a time.
BATCH_PIECES = 2_000
#: Latin and Cyrillic letters, which every version of Unicode counts as such.
PLAIN_WORD = re.compile("[ ]?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u047f]+")

#: What two neighbouring bytes tell: a piece starts at the first or at the second, the second
#: ends an accented or Cyrillic letter, or a piece starts at the second if the first ends such a letter.
_AT_FIRST, _AT_SECOND, _ENDS_LETTER, _AFTER_LETTER = 1, 2, 4, 8


def _signs_of_cuts() -> np.ndarray:
    """What every pair of bytes tells, by ``first * 256 + second``."""
    byte = np.arange(256)
    among = lambda chars: np.isin(byte, list(chars))
    letter = among(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
    digit, quote, space, line = among(b"0123456789"), among(b"'"), among(b" "), among(b"\t\n\r")
    sign = (byte > 0x20) & (byte < 0x7F) & ~(letter | digit | quote)
    # First bytes of longer characters, but for those that also begin white space.
    wide = (byte >= 0xC3) & ~among(b"\xe1\xe2\xe3")
    visible = letter | digit | quote | sign | wide
    plain = digit | quote | sign | space | line
    pair = lambda first, second: first[:, None] & second
    told = _AT_FIRST * pair(space | line, visible)
    # A quote may belong to the letters after it, as in 's.
    starts = pair(letter, plain) | pair(digit, letter | plain & ~digit) | pair(sign, letter | digit) | pair(line, visible)
    told |= _AT_SECOND * starts
    later = (byte >= 0x80) & (byte < 0xC0)
    ends = pair(among(b"\xc3\xc4\xc5\xc6\xc7\xc8\xd0\xd1"), later)
    ends[0xC3, [0x97, 0xB7]] = False  # the signs for times and divided by
    told |= _ENDS_LETTER * ends | _AFTER_LETTER * pair(later, plain)
    return told.astype(np.uint8).ravel()


_TOLD = _signs_of_cuts()


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start in texts of UTF-8 that lie one after the other, each from its offset on."""
    starts = np.zeros(len(data) + 1, dtype=bool)
    told = _TOLD.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    told[inner - 1] = 0  # neighbours in different texts tell nothing
    starts[:-2] = told & _AT_FIRST
    starts[1:-1] |= (told & _AT_SECOND) > 0
    starts[2:-1] |= (told[:-1] & _ENDS_LETTER) << 1 & told[1:] > 0
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes texts to token ids, held as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._pieces: dict[str, bytes] = {}
        # How the vocabulary writes the characters of plain words.
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._written = {ord(c): split(c)[0][0] for c in map(chr, range(0x20, 0x480)) if PLAIN_WORD.fullmatch(" " + c)}
        self._written[ord(" ")] = split(" ")[0][0]

    def _merge(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Every piece with its ids. Plain words go straight to the tokenizer's merges, as nothing splits them."""
        merge, written = self._tokenizer.model.tokenize, self._written
        others = []
        for piece in pieces:
            if PLAIN_WORD.fullmatch(piece):
                yield piece, array("I", [token.id for token in merge(piece.translate(written))]).tobytes()
            else:
                others.append(piece)
        for at in range(0, len(others), BATCH_PIECES):
            batch = others[at : at + BATCH_PIECES]
            for piece, found in zip(batch, self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                yield piece, array("I", found.ids).tobytes()

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces."""
        if len(self._pieces) > MAX_KNOWN_PIECES:
            self._pieces.clear()
        found = list(map(self._pieces.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._pieces.update(self._merge([pieces[i] for i in new]))
        for i in new:
            found[i] = self._pieces[pieces[i]]
        return found

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        if not len(data):
            return [b""] * (len(offsets) - 1)
        starts = _piece_starts(data, offsets)
        bounds = np.append(starts, len(data))
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
        pieces = pieces.dictionary_encode()
        found = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        which = pieces.indices.to_numpy()
        lengths = sizes.take(which)
        ends = np.cumsum(lengths)
        places = np.repeat((np.cumsum(sizes) - sizes).take(which) - ends + lengths, lengths)
        places += np.arange(len(places))
        ids = np.frombuffer(b"".join(found), dtype="<u4").take(places).tobytes()
        cuts = (4 * np.append(0, ends)[np.searchsorted(starts, offsets)]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[bytes]:
        """The ids of each text; a null text counts as empty."""
        column = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        column = column.fill_null("")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)
        at = 0
        while at < len(column):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + TOGETHER_BYTES, side="right")) - 1)
            yield from self._encode(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            at = end


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder; loading the file takes longer than encoding a batch."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return Encoder(path)
