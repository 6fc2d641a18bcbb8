"""Two-stage suffix sorting in whole-array steps.

A suffix that is smaller than the one behind it is sorted directly. Every other
suffix follows from its successor: buckets are scanned by their first byte, from
the lowest on, and each suffix found puts the one before it at the next free
place of that one's bucket.
"""

from __future__ import annotations

import numpy as np


def is_larger(data: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is larger than its successor. The last run of bytes counts as smaller."""
    first = np.flatnonzero(np.append(True, data[1:] != data[:-1]))
    falls = np.append(data[first[1:]] < data[first[:-1]], False)
    return np.repeat(falls, np.diff(np.append(first, len(data))))


def strings_at(data: np.ndarray, size: int) -> np.ndarray:
    """A view of every run of ``size`` bytes, one for each place."""
    return np.ndarray((len(data) - size + 1,), dtype=f"S{size}", buffer=data, strides=(1,))


def suffix_order(data: np.ndarray, asked: np.ndarray, size: int) -> np.ndarray:
    """The places marked in ``asked``, ordered by the ``size`` bytes (at least) that start there.

    ``data`` ends in ``size`` + 1 or more zero bytes that are not asked for.
    """
    larger = is_larger(data)
    smaller = np.flatnonzero(~larger)
    # A larger suffix is found through its successors, up to the first that is smaller than its own.
    last = np.flatnonzero(asked[:-1] & ~asked[1:])
    change = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(change, last, 1)
    np.add.at(change, smaller[np.searchsorted(smaller, last)] + 1, -1)
    wanted = asked | (np.cumsum(change)[:-1] > 0)

    direct = np.flatnonzero(wanted & ~larger)
    direct = direct[np.argsort(strings_at(data, size)[direct])]
    cuts = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    found = []
    wanted &= larger

    def before(places: np.ndarray) -> np.ndarray:
        return (places - 1)[wanted[places - 1]]

    for byte in range(256):
        layers = induced[byte]
        layer = np.concatenate(layers) if layers else direct[:0]
        while len(layer):  # in a run of one byte, each suffix brings the one before it
            layer = before(layer)
            layer = layer[data[layer] == byte]
            layers.append(layer)
        bucket = np.concatenate([*layers, direct[cuts[byte]:cuts[byte + 1]]])
        if not len(bucket):
            continue
        found.append(bucket)
        places = before(bucket)
        places = places[data[places] != byte]
        places = places[np.argsort(data[places], kind="stable")]
        bytes_found, start = np.unique(data[places], return_index=True)
        for value, group in zip(bytes_found.tolist(), np.split(places, start[1:]), strict=False):
            induced[value].append(group)
    order = np.concatenate(found) if found else direct
    return order[asked[order]]


def repeated_starts(data: np.ndarray, asked: np.ndarray, size: int) -> np.ndarray:
    """Marks those places in ``asked`` whose ``size`` bytes also start at another of them.

    Equal strings are neighbours in suffix order, so a common prefix of
    ``size`` bytes with either neighbour tells.
    """
    data = np.concatenate([data, np.zeros(size + 1, np.uint8)])
    asked = np.concatenate([asked, np.zeros(size + 1, bool)])
    order = suffix_order(data, asked, size)
    strings = strings_at(data, size)
    out = np.zeros(len(data), dtype=bool)
    for part in np.array_split(np.arange(max(0, len(order) - 1)), len(order) // 50_000 + 1):
        same = part[strings[order[part]] == strings[order[part + 1]]]
        out[order[same]] = out[order[same + 1]] = True
    return out[:-size - 1]
