"""Induced suffix sorting with common prefixes, in queues that spill to disk.

Suffixes are sorted by their first ``depth`` bytes only, since longer prefixes
do not matter to the caller.  Suffixes that begin a rising stretch after a
falling one (about a third) are sorted directly; all others follow by
induction.  The queue holds one bucket per first byte.  A bucket taken from it
is already in order, and the suffixes one byte longer go to the end of their
own buckets, each with the length it has in common with the one before it.

The text takes one byte per position in memory; positions and common lengths
wait in the queue and go to an unnamed file once they pass ``HELD``, which
vanishes with the task.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from typing import IO

import numpy as np

#: Queued suffixes kept in memory.
HELD = 8_000_000
#: Neighbours compared at once.
COMPARED = 1 << 15
_ENTRY = np.dtype([("at", np.int64), ("common", np.int16)])


class BucketQueue:
    """A first-in, first-out queue of suffixes for each first byte, with the length each has in common with the one before."""

    def __init__(self, depth: int, limit: int = HELD) -> None:
        self.depth, self.limit, self.held = depth, limit, 0
        self.parts: dict[int, list[np.ndarray]] = {}
        self.files: dict[int, IO[bytes]] = {}
        # Least common length read since the last suffix went to each bucket; the first of a bucket has nothing before it.
        self.since = np.full(256, -1, np.int16)

    def push(self, bucket: int, at: np.ndarray, common: np.ndarray) -> None:
        entries = np.empty(len(at), _ENTRY)
        entries["at"], entries["common"] = at, common
        self.parts.setdefault(bucket, []).append(entries)
        self.held += len(at)
        if self.held > self.limit:
            for name, parts in self.parts.items():
                if name not in self.files:
                    self.files[name] = tempfile.TemporaryFile()
                for part in parts:
                    self.files[name].write(part.tobytes())
            self.parts, self.held = {}, 0

    def take(self, bucket: int) -> tuple[np.ndarray, np.ndarray]:
        """All that waits in a bucket."""
        parts = self.parts.pop(bucket, [])
        self.held -= sum(map(len, parts))
        if bucket in self.files:
            with self.files.pop(bucket) as file:
                file.seek(0)
                parts = [np.frombuffer(file.read(), _ENTRY), *parts]
        entries = np.concatenate(parts) if parts else np.empty(0, _ENTRY)
        return np.ascontiguousarray(entries["at"]), np.ascontiguousarray(entries["common"])

    def induce(self, text: np.ndarray, at: np.ndarray, common: np.ndarray, least: int, most: int) -> None:
        """Queue the suffixes one byte longer than ``at``, where that byte lies in ``least`` to ``most``."""
        if not len(at):
            return
        first = text[at - 1].astype(np.int16)
        first[at == 0] = -1
        first[(first < least) | (first > most)] = -1
        before, self.since = self.since, np.minimum(self.since, common.min())
        for bucket in np.flatnonzero(np.bincount(first + 1, minlength=257)[1:]).tolist():
            here = np.flatnonzero(first == bucket)
            shared = np.minimum.reduceat(common[: here[-1] + 1], np.concatenate(([0], here[:-1] + 1)))
            shared[0] = min(shared[0], before[bucket])
            self.push(bucket, at[here] - 1, np.minimum(shared + 1, self.depth))
            self.since[bucket] = common[here[-1] + 1 :].min(initial=self.depth)


def _shared(text: np.ndarray, a: int, b: int, depth: int) -> int:
    length = min(depth, len(text) - max(a, b))
    differ = np.flatnonzero(text[a : a + length] != text[b : b + length])
    return int(differ[0]) if len(differ) else length


def _rising_starts(text: np.ndarray) -> np.ndarray:
    """Starts of rising stretches after falling ones; equal bytes go with the next different one."""
    step = np.diff(text.astype(np.int16))
    changes = np.flatnonzero(step)
    rising = np.append(step[changes] > 0, True)
    return changes[rising[1:] & ~rising[:-1]] + 1


def _sort_directly(text: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    width = -(-depth // 8) * 8
    padded = np.concatenate([text, np.zeros(width, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    # Eight bytes at a time, the last ones first, so that the prefixes are never in memory all at once.
    for place in range(width - 8, -1, -8):
        at = at[np.argsort(words[at + place].view(">u8")[:, 0].astype(np.uint64), kind="stable")]
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, depth)
    common = np.zeros(len(at), np.int16)
    for begin in range(1, len(at), COMPARED):
        rows = prefixes[at[begin - 1 : begin + COMPARED]]
        differ = rows[1:] != rows[:-1]
        common[begin : begin + COMPARED] = np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    return at, common


def sorted_suffixes(text: np.ndarray, depth: int, limit: int = HELD) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Suffixes in the order of their first ``depth`` bytes, one first byte at a time, from the last byte value down.

    ``text`` ends with its only 0.  Each part has the positions in ascending
    order and the length each has in common with the one before, at most ``depth``.
    """
    starts = _rising_starts(text)
    starts, start_common = _sort_directly(text, starts, depth)
    bounds = np.searchsorted(text[starts], np.arange(257))

    falling, queue = BucketQueue(depth, limit), BucketQueue(depth, limit)
    for byte in range(256):
        last = -1
        while len((found := queue.take(byte))[0]):
            falling.push(byte, *found)
            queue.induce(text, *found, byte, 255)
            last = int(found[0][-1])
        at, common = starts[bounds[byte] : bounds[byte + 1]], start_common[bounds[byte] : bounds[byte + 1]].copy()
        if len(at):
            common[0] = _shared(text, last, int(at[0]), depth) if last >= 0 else 0
            queue.induce(text, at, common, byte + 1, 255)

    queue = BucketQueue(depth, limit)
    for byte in range(255, 0, -1):
        parts = []
        while len((found := queue.take(byte))[0]):
            parts.append(found)
            queue.induce(text, *found, 0, byte)
        up, up_common = (np.concatenate([p[i] for p in parts])[::-1] if parts else np.empty(0, np.int64) for i in (0, 1))
        down, down_common = falling.take(byte)
        joint = _shared(text, int(down[-1]), int(up[0]), depth) if len(up) and len(down) else 0
        if len(down):
            queue.induce(text, down[::-1], np.append(joint, down_common[:0:-1]).astype(np.int16), 0, byte - 1)
        if len(up) or len(down):
            yield np.concatenate([down, up]), np.concatenate([down_common, [joint] * bool(len(up)), up_common[:-1]]).astype(np.int16)
