"""Read members of ZIP files by their directory, without extraction.

A ZIP file ends with a directory of its members. This reader finds that directory
from the file's tail, follows the 64-bit records that large files need, and turns
each stored (uncompressed) member into a byte range of the file itself.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

_END = struct.Struct("<4s4H2LH")
_LOCATOR = struct.Struct("<4sLQL")
_END64 = struct.Struct("<4sQ2H2L4Q")
_ENTRY = struct.Struct("<4s6H3L5H2L")
_LOCAL = struct.Struct("<4s5H3L2H")
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF
STORED = 0


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    size: int
    header: int


def _read(file: BinaryIO, at: int, size: int) -> bytes:
    file.seek(at)
    found = file.read(size)
    if len(found) != size:
        raise ValueError("the ZIP file ends too early")
    return found


def _directory(file: BinaryIO, length: int) -> tuple[int, int]:
    """``(offset, size)`` of the central directory."""
    tail = min(length, _END.size + _FULL16)
    end = _read(file, length - tail, tail)
    at = end.rfind(b"PK\x05\x06")
    if at < 0 or at + _END.size > len(end):
        raise ValueError("not a ZIP file: it has no end record")
    *_, entries, size, offset, _ = _END.unpack_from(end, at)
    if _FULL32 not in (size, offset) and entries != _FULL16:
        return offset, size
    place = length - tail + at - _LOCATOR.size
    mark, _, record, _ = _LOCATOR.unpack(_read(file, place, _LOCATOR.size)) if place >= 0 else (b"",) * 4
    if mark != b"PK\x06\x07":
        return offset, size
    fields = _END64.unpack(_read(file, record, _END64.size))
    if fields[0] != b"PK\x06\x06":
        raise ValueError("the 64-bit end record is missing")
    return fields[-1], fields[-2]


def members(file: BinaryIO, length: int) -> Iterator[Member]:
    """The members that the directory lists."""
    offset, size = _directory(file, length)
    data = _read(file, offset, size)
    at = 0
    while at < size:
        entry = _ENTRY.unpack_from(data, at)
        if entry[0] != b"PK\x01\x02":
            raise ValueError("the ZIP directory is damaged")
        flags, method, packed, plain = entry[3], entry[4], entry[8], entry[9]
        name_size, extra_size, note_size, header = entry[10], entry[11], entry[12], entry[16]
        at += _ENTRY.size
        name = data[at : at + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = data[at + name_size : at + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # holds, in this order, the 64-bit forms of whatever did not fit above
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == _FULL32 else plain
                packed = next(wide) if packed == _FULL32 else packed
                header = next(wide) if header == _FULL32 else header
            extra = extra[4 + n :]
        yield Member(name, method, packed if method else plain, header)
        at += name_size + extra_size + note_size


def stored_range(file: BinaryIO, member: Member) -> tuple[int, int]:
    """``(offset, size)`` in the file of a stored member's bytes."""
    if member.method != STORED:
        raise ValueError(f"{member.name} is compressed, so its records have no byte ranges")
    local = _LOCAL.unpack(_read(file, member.header, _LOCAL.size))
    if local[0] != b"PK\x03\x04":
        raise ValueError(f"{member.name} has no header where the directory says")
    return member.header + _LOCAL.size + local[9] + local[10], member.size
