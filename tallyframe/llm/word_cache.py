"""Token ids of whole texts, with each frequent piece encoded once.

Subword tokenizers never join characters across the start of a run of white
space.  Texts are therefore cut before blanks, and a worker keeps the ids of
the pieces that it meets often.  Pieces are compared in flat numpy arrays, as
four 64-bit words each, so that a million of them take some 60 MB.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LONGEST = 31
_FACTORS = np.random.default_rng(3).integers(1 << 62, size=4).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES_LEFT = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def piece_starts(octets: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces begin in UTF-8 text: at every text, and at blanks after a
    character that certainly isn't white space (any of ASCII, or of two bytes
    from U+00C0 on).  Fewer cuts than possible only make longer pieces."""
    cut = octets == 32
    before = np.append(np.uint8(32), octets[:-1])
    lead = np.append(np.zeros(2, np.uint8), octets[:-2])[:len(octets)]
    cut &= ((before > 32) & (before < 127)) | ((lead >= 0xC3) & (lead < 0xE0))
    cut[text_starts] = True
    return np.flatnonzero(cut)


class PieceIds:
    """Encodes texts piece by piece.  ``encode`` returns the ids of many
    pieces in one array, and where each piece's ids end.

    Up to ``most`` pieces of at most 31 bytes are kept.  When they are too
    many, the half that was met most often stays."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 600_000):
        self.encode, self.most, self.bits = encode, most, (2 * most).bit_length()
        self.table = np.full(1 << self.bits, -1, np.int32)
        self.keys, self.count = np.empty((most, 4), np.uint64), 0
        self.met, self.first, self.size = np.zeros((3, most), np.int64)
        self.ids, self.used = np.empty(4 * most, np.uint32), 0

    def encode_texts(self, texts: list[str], prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids end.
        ``prefix`` is put in front of every text but empty ones."""
        raws = [(prefix + text).encode("utf-8", "surrogatepass") if text else b"" for text in texts]
        raw, text_ends = b"".join(raws), np.cumsum([0, *map(len, raws)])
        if not raw:
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        starts = piece_starts(np.frombuffer(raw, np.uint8), text_ends[:-1][np.diff(text_ends) > 0])
        lengths = np.diff(np.append(starts, len(raw)))
        keys = self._keys(raw, starts, lengths)
        place = self._find(keys)
        place[lengths > LONGEST] = -1
        first, size, used, full = self.first[place], self.size[place], self.used, False
        missing = np.flatnonzero(place < 0)
        if len(missing):
            # Long pieces come last, as they are not kept.
            missing = missing[np.argsort(lengths[missing] > LONGEST, kind="stable")]
            number: dict[bytes, int] = {}
            own = np.array([number.setdefault(raw[a:b], len(number)) for a, b in zip(
                starts[missing].tolist(), (starts + lengths)[missing].tolist())])
            new, stops = self._encode([piece.decode("utf-8", "surrogatepass") for piece in number])
            sizes = np.diff(stops, prepend=0)
            begins = stops - sizes + used
            self._append(new)
            first[missing], size[missing] = begins[own], sizes[own]
            at = missing[np.unique(own[lengths[missing] <= LONGEST], return_index=True)[1]]
            full = len(at) > self.most - self.count
            kept = min(len(at), self.most - self.count)
            self._store(keys[at[:kept]], begins[:kept], sizes[:kept])
            used += int(sizes[:kept].sum())
        ends = np.cumsum(size)
        result = self.ids[np.repeat(first - ends + size, size) + np.arange(ends[-1])]
        self.used = used
        if full:
            self._forget()
        return result, np.append(0, ends)[np.searchsorted(starts, text_ends[1:])]

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.encode(pieces[at:at + 10_000]) for at in range(0, len(pieces), 10_000)]
        before = np.cumsum([0] + [len(ids) for ids, _ in parts])
        return (np.concatenate([np.asarray(ids, np.uint32) for ids, _ in parts]),
                np.concatenate([ends + start for start, (_, ends) in zip(before, parts)]))

    def _keys(self, raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The bytes of every piece, zeros behind them, its length last."""
        words = np.ndarray(len(raw) + 25, "<u8", raw + bytes(32), strides=(1,))
        keys = np.empty((len(starts), 4), np.uint64)
        for place in range(4):
            part = words[np.minimum(starts + 8 * place, len(raw))]
            keys[:, place] = part & _BYTES_LEFT[np.clip(lengths - 8 * place, 0, 8)]
        keys[:, 3] |= np.minimum(lengths, 255).astype(np.uint64) << np.uint64(56)
        return keys

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = np.zeros(len(keys), np.uint64)
        for place in range(4):
            mixed = (mixed ^ keys[:, place]) * _FACTORS[place]
            mixed ^= mixed >> np.uint64(32)
        return (mixed * _FACTORS[0] >> np.uint64(64 - self.bits)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The number of every kept piece, -1 for others."""
        found, open_, slots = np.full(len(keys), -1), np.arange(len(keys)), self._slots(keys)
        while len(open_):
            place = self.table[slots]
            taken = place >= 0
            open_, slots, place = open_[taken], slots[taken], place[taken]
            same = (self.keys[place] == keys[open_]).all(axis=1)
            found[open_[same]] = place[same]
            open_, slots = open_[~same], (slots[~same] + 1) % len(self.table)
        numbers, times = np.unique(found[found >= 0], return_counts=True)
        self.met[numbers] += times
        return found

    def _append(self, ids: np.ndarray) -> None:
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.empty(self.used + len(ids), np.uint32)])
        self.ids[self.used:self.used + len(ids)] = ids

    def _store(self, keys: np.ndarray, first: np.ndarray, size: np.ndarray) -> None:
        number, slots = np.arange(self.count, self.count + len(keys), dtype=np.int32), self._slots(keys)
        self.keys[number], self.first[number], self.size[number], self.met[number] = keys, first, size, 1
        self.count += len(keys)
        while len(number):
            free = self.table[slots] < 0
            self.table[slots[free]] = number[free]
            lost = self.table[slots] != number
            number, slots = number[lost], (slots[lost] + 1) % len(self.table)

    def _forget(self) -> None:
        """Keep the half of the pieces that was met most often."""
        stay = np.sort(np.argsort(-self.met[:self.count], kind="stable")[:self.most // 2])
        keys, size, met = self.keys[stay], self.size[stay], self.met[stay] // 2
        stops = np.cumsum(size)
        ids = self.ids[np.repeat(self.first[stay] - stops + size, size) + np.arange(size.sum())]
        self.table[:], self.count, self.used = -1, 0, 0
        self.ids = np.empty(4 * self.most, np.uint32)
        self._append(ids)
        self.used = len(ids)
        self._store(keys, stops - size, size)
        self.met[:len(met)] = met
