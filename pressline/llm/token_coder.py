"""Compress token ids with an adaptive context-mixing range coder.

Ids are cut into blocks that are coded on their own, each with a checksum. A block
starts with the list of its distinct ids. Then three models predict every id from
what the block held before: its frequencies (order 0), the id that last followed the
previous id (order 1), and the one that last followed the previous two (order 2).
The latter two learn with every id. The frequencies, and the parts of the coder's
range that each model has earned by being right, are brought up to date after every
stretch of ids.

The encoder knows all ids, so it looks up the predictions of whole blocks at once and
goes step by step only through the range arithmetic. The decoder goes through all
blocks side by side: step ``t`` finds the ``t``-th id of every block.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

#: Places and distinct ids of a block take 12 bits each.
BLOCK_IDS = 4096
_BITS = 12
_ID = BLOCK_IDS - 1
#: Slots that order 0 shares out among a block's distinct ids, at least one each.
SLOTS = 4096
SCALE_BITS = 18
#: Order 0 gets this many parts of the range where nothing else predicts, else at least one less.
PARTS = (1 << SCALE_BITS) // SLOTS
#: Places where the frequencies and the models' records are brought up to date.
UPDATES = (32, 128, *range(512, BLOCK_IDS, 512))
#: How much an id seen weighs against one only listed.
SEEN = 24
#: A prediction's confidence: how often in a row it was the same, up to this.
SURE = 3
_STATES = 32

_HEADER = struct.Struct("<4I")
#: The coder keeps two digits of the code at hand.
DIGIT_BITS = 24
_NEXT = float(1 << DIGIT_BITS)
_DIGIT = (1 << DIGIT_BITS) - 1


def _stretches(length: int) -> Iterator[tuple[int, int]]:
    bounds = [0, *(t for t in UPDATES if t < length), length]
    return zip(bounds, bounds[1:])


class _Odds:
    """How the range of each block is divided, by what the block held in earlier stretches.

    Order 0 has the range up to ``end0``, order 1 from there to ``end1``, and order 2 the
    rest. These ends depend on a state: the confidence of both predictions and whether
    they agree, in which case order 2 speaks for both.
    """

    def __init__(self, sizes: np.ndarray):
        n, self.width = len(sizes), int(sizes.max())
        numbers = np.arange(self.width, dtype=np.int32)
        self.first = np.minimum(numbers + 1, sizes[:, None].astype(np.int32))
        self.full = np.where(numbers + 1 >= sizes[:, None], np.int32(SLOTS), np.int32(0))
        self.spare = (SLOTS - sizes).astype(np.float32)[:, None]
        self.counts = np.diff(self.first, axis=1, prepend=np.int32(0))
        # Per state: how often neither, order 1 and order 2 was right.
        self.right = np.tile(np.array([2, 1, 2]), (n * _STATES, 1))
        state = np.arange(_STATES)
        sure1, sure2, agree = state & 3, state >> 2 & 3, state >> 4
        speaks = np.stack([np.ones(_STATES, dtype=int), (sure1 > 0) & ~((agree > 0) & (sure2 > 0)), sure2 > 0], axis=1)
        self.speaks = np.tile(speaks, (n, 1))

    def update(self) -> None:
        below = np.cumsum(self.counts, axis=1, dtype=np.int32).astype(np.float32)
        below *= self.spare / below[:, -1:]
        ends = np.maximum(below.astype(np.int32) + self.first, self.full)
        np.minimum(ends, SLOTS, out=ends)
        self.start = np.zeros_like(ends)
        self.start[:, 1:] = ends[:, :-1]
        self.share = ends - self.start
        won = self.right * self.speaks
        guessed = won[:, 1] + won[:, 2]
        parts = np.where(guessed > 0, (PARTS * won[:, 0] // won.sum(axis=1)).clip(1, PARTS - 1), PARTS)
        self.end0 = parts * SLOTS
        self.end1 = self.end0 + ((1 << SCALE_BITS) - self.end0) * won[:, 1] // np.maximum(guessed, 1)

    def learn(self, places: np.ndarray, outcomes: np.ndarray) -> None:
        """Count ids by ``block * width + id``, and models that were right by ``(block, state) * 3 + order``."""
        seen = np.bincount(places.ravel(), minlength=self.counts.size).reshape(self.counts.shape)
        self.counts += seen.astype(np.int32) * np.int32(SEEN)
        self.right += np.bincount(outcomes.ravel(), minlength=self.right.size).reshape(self.right.shape)


def _last_after(context: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every place of each row: the id that last followed the same context, and above it the confidence."""
    n, length = ids.shape
    order = context.astype(np.uint32) << np.uint32(_BITS) | np.arange(length, dtype=np.uint32)
    order.sort(axis=1)
    place = (order & np.uint32(_ID)).astype(np.int64) + np.arange(n)[:, None] * length
    came = ids.ravel().take(place)
    same = np.zeros((n, length), dtype=bool)
    same[:, 1:] = (order[:, 1:] ^ order[:, :-1]) < BLOCK_IDS
    hit = same.copy()
    hit[:, 1:] &= came[:, 1:] == came[:, :-1]
    runs = np.ones((n, length), dtype=np.int32)
    runs[:, 2:] += hit[:, 1:-1]
    runs[:, 3:] += hit[:, 2:-1] & hit[:, 1:-2]
    found = np.zeros((n, length), dtype=np.int32)
    found[:, 1:] = came[:, :-1] | runs[:, 1:] << _BITS
    found *= same
    result = np.empty(n * length, dtype=np.int32)
    result[place] = found
    return result.reshape(n, length)


def _pair(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The place of the previous two ids in order 2's table."""
    return (before * 23 + last * 31) & _ID


def _intervals(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of the part of the range that codes each id; a row for each step."""
    n, length = ids.shape
    last = np.zeros_like(ids)
    last[:, 1:] = ids[:, :-1]
    before = np.zeros_like(ids)
    before[:, 2:] = ids[:, :-2]
    one, two = _last_after(last, ids), _last_after(_pair(before, last), ids)
    guess1, guess2 = one & _ID, two & _ID
    state = (one >> _BITS) + (two >> _BITS << 2) + ((guess1 == guess2) << 4)
    by2 = (ids == guess2) & (two > 0)
    by1 = (ids == guess1) & (one > 0) & ~by2
    odds = _Odds(sizes)
    starts, parts = np.empty((length, n), dtype=np.uint32), np.empty((length, n), dtype=np.uint32)
    rows = np.arange(n)[:, None]
    for a, b in _stretches(length):
        odds.update()
        place, at = rows * odds.width + ids[:, a:b], rows * _STATES + state[:, a:b]
        end0, end1 = odds.end0.take(at), odds.end1.take(at)
        share = end0 >> _BITS
        start, size = share * odds.start.take(place), share * odds.share.take(place)
        for mine, low, high in ((by1[:, a:b], end0, end1), (by2[:, a:b], end1, 1 << SCALE_BITS)):
            np.copyto(start, low, where=mine)
            np.copyto(size, high - low, where=mine)
        starts[a:b], parts[a:b] = start.T, size.T
        odds.learn(place, at * 3 + by1[:, a:b] + 2 * by2[:, a:b])
    return starts, parts


#: Blocks whose predictions are looked up at a time, to bound the working copies.
_TOGETHER = 128


def _encode(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Code words of each row of ``ids``."""
    n, length = ids.shape
    starts, parts = np.empty((length, n), dtype=np.uint32), np.empty((length, n), dtype=np.uint32)
    for a in range(0, n, _TOGETHER):
        some = slice(a, a + _TOGETHER)
        starts[:, some], parts[:, some] = _intervals(ids[some], sizes[some])
    low, width = np.zeros(n, dtype=np.int64), np.full(n, 1 << 2 * DIGIT_BITS)
    room = length * SCALE_BITS // DIGIT_BITS + 4
    digits = np.zeros(n * room, dtype=np.int64)
    begin = np.arange(n) * room
    used = begin.copy()
    for start, size in zip(starts, parts):
        width >>= SCALE_BITS
        low += width * start
        width *= size
        full = (width <= _DIGIT).nonzero()[0]
        now, to = low[full], used[full]
        digits[to] = now >> DIGIT_BITS  # may be one bit too long, which is settled below
        used[full] = to + 1
        low[full] = (now & _DIGIT) << DIGIT_BITS
        width[full] <<= DIGIT_BITS
    for part in (low >> DIGIT_BITS, low & _DIGIT):
        digits[used] = part
        used += 1
    digits = digits.reshape(n, room)
    for t in range(room - 1, 0, -1):
        digits[:, t - 1] += digits[:, t] >> DIGIT_BITS
    raw = digits.astype("<u4").view(np.uint8).reshape(n, room, 4)[:, :, :3]
    return [r[:k].tobytes() for r, k in zip(raw, used - begin)]


def _decode(code: list[bytes], length: int, sizes: np.ndarray) -> np.ndarray:
    """The ids of every block, a row for each step."""
    n = len(code)
    room = max(len(c) // 3 for c in code) + 1
    raw = np.zeros((n, room, 4), dtype=np.uint8)
    for row, c in zip(raw, code):
        row[: len(c) // 3, :3] = np.frombuffer(c, dtype=np.uint8).reshape(-1, 3)
    # Whole numbers below 2**53 are exact as floats, which divide much faster.
    digits = raw.view("<u4").ravel().astype(np.float64)
    rows = np.arange(n)
    used = rows * room + 2
    value, width = digits[used - 2] * _NEXT + digits[used - 1], np.full(n, _NEXT * _NEXT)
    odds = _Odds(sizes)
    # The tables are looked up at random, so they are kept small.
    after1, after2 = np.zeros(n * odds.width, dtype=np.int16), np.zeros(n * BLOCK_IDS, dtype=np.int16)
    # One more slot and id per block stand for whatever orders 1 and 2 code.
    ids_of, pairs_of, states_of = rows * odds.width, rows * BLOCK_IDS, rows * _STATES
    slots_of, spans_of = rows * (SLOTS + 1), rows * (odds.width + 1)
    numbers = np.tile(np.arange(odds.width + 1, dtype=np.int16), n)
    start, share = np.zeros((n, odds.width + 1), dtype=np.int32), np.ones((n, odds.width + 1), dtype=np.int32)
    ids = np.zeros((length, n), dtype=np.int16)
    by_order = np.zeros((3, n), dtype=np.int16)
    before = last = np.zeros(n, dtype=np.int16)
    for a, b in _stretches(length):
        odds.update()
        start[:, :-1], share[:, :-1] = odds.start, odds.share
        at_slot = np.repeat(numbers, share.ravel())
        spans = (start << (_BITS + 1) | share).ravel()
        ends = (odds.end0 // SLOTS << (SCALE_BITS + 1) | odds.end1).astype(np.int32)
        outcomes = np.empty((b - a, n), dtype=np.int32)
        for t in range(a, b):
            place1, place2 = ids_of + last, pairs_of + _pair(before, last)
            one, two = after1.take(place1), after2.take(place2)
            np.bitwise_and(one, _ID, out=by_order[1])
            np.bitwise_and(two, _ID, out=by_order[2])
            sure1, sure2 = one >> _BITS, two >> _BITS
            state = states_of + (sure1 | sure2 << 2 | (by_order[1] == by_order[2]).view(np.int8) << 4)
            end = ends.take(state)
            parts, end1 = end >> (SCALE_BITS + 1), end & (2 << SCALE_BITS) - 1
            end0 = parts << _BITS
            width = np.floor(width / (1 << SCALE_BITS))
            at = np.minimum(value / width, (1 << SCALE_BITS) - 1).astype(np.int32)
            by1, by2 = at >= end0, at >= end1
            order = by1.astype(np.int64) + by2
            outcomes[t - a] = state * 3 + order
            slot = np.minimum(at.astype(np.float32) / parts.astype(np.float32), SLOTS).astype(np.int64)
            at_slot.take(slots_of + slot, out=by_order[0], mode="clip")
            span = spans.take(spans_of + by_order[0])
            size1 = end1 - end0
            unit = parts + by1 * (size1 - parts) + by2 * ((1 << SCALE_BITS) - end1 - size1)
            value -= width * (by1 * end0 + by2 * size1 + unit * (span >> (_BITS + 1)))
            width *= unit * (span & 2 * SLOTS - 1)
            full = (width <= _DIGIT).nonzero()[0]
            to = used[full]
            value[full] = value[full] * _NEXT + digits.take(to, mode="clip")
            used[full] = to + 1
            width[full] *= _NEXT
            now = by_order.ravel().take(order * n + rows)
            once = now | 1 << _BITS
            after1[place1] = once + (now == by_order[1]) * (np.minimum(sure1, SURE - 1) << _BITS)
            after2[place2] = once + (now == by_order[2]) * (np.minimum(sure2, SURE - 1) << _BITS)
            ids[t] = now
            before, last = last, now
        odds.learn(ids_of + ids[a:b], outcomes)
    return ids


def _pack_gaps(ids: np.ndarray) -> bytes:
    """Ascending ids as gaps of 7 bits a byte; a set top bit means that more follow."""
    gaps = np.diff(ids.astype(np.int64), prepend=0)
    parts = np.stack([gaps & 127 | (gaps > 127) << 7, gaps >> 7 & 127 | (gaps >> 14 > 0) << 7, gaps >> 14 & 127 | (gaps >> 21 > 0) << 7, gaps >> 21 & 127 | (gaps >> 28 > 0) << 7, gaps >> 28], axis=1)
    needed = 1 + (gaps > 127).astype(int) + (gaps >> 14 > 0) + (gaps >> 21 > 0) + (gaps >> 28 > 0)
    return parts[np.arange(5) < needed[:, None]].astype(np.uint8).tobytes()


def _unpack_gaps(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, dtype=np.uint8).astype(np.int64)
    ends = np.flatnonzero(raw < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    number = np.repeat(np.arange(len(ends)), ends - starts + 1)
    shift = 7 * (np.arange(len(raw)) - starts[number])
    return np.cumsum(np.add.reduceat((raw & 127) << shift, starts))


def compress(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids in blocks of at most ``BLOCK_IDS``."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    if not len(ids):
        return b""
    blocks = np.array_split(ids, -(-len(ids) // BLOCK_IDS))  # the longer ones come first
    numbers = np.zeros((len(blocks), len(blocks[0])), dtype=np.int32)  # a shorter block codes one 0 too many
    alphabets = []
    for row, block in zip(numbers, blocks):
        order = block.astype(np.uint64) << np.uint64(_BITS) | np.arange(len(block), dtype=np.uint64)
        order.sort()
        found = order >> np.uint64(_BITS)
        new = np.append(True, found[1:] != found[:-1])
        row[(order & np.uint64(_ID)).view(np.int64)] = np.cumsum(new) - 1
        alphabets.append(found[new])
    words = _encode(numbers, np.array([len(a) for a in alphabets]))
    out = []
    for block, alphabet, code in zip(blocks, alphabets, words):
        gaps = _pack_gaps(alphabet)
        out += [_HEADER.pack(len(block), zlib.crc32(block), len(gaps), len(code)), gaps, code]
    return b"".join(out)


def decompress(data: bytes) -> np.ndarray:
    """The ids; raises ValueError if a block does not match its checksum."""
    headers, alphabets, code = [], [], []
    at = 0
    while at < len(data):
        n, crc, gaps, size = _HEADER.unpack_from(data, at)
        at += _HEADER.size
        headers.append((n, crc))
        alphabets.append(_unpack_gaps(data[at : at + gaps]).astype("<u4"))
        code.append(data[at + gaps : at + gaps + size])
        at += gaps + size
    if not headers:
        return np.zeros(0, dtype="<u4")
    numbers = _decode(code, headers[0][0], np.array([len(a) for a in alphabets])).T
    blocks = [a.take(row[:n], mode="clip") for a, row, (n, _) in zip(alphabets, np.ascontiguousarray(numbers), headers)]
    for i, (block, (_, crc)) in enumerate(zip(blocks, headers)):
        if zlib.crc32(block) != crc:
            raise ValueError(f"block {i} does not match its checksum")
    return np.concatenate(blocks)
