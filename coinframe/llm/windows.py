"""Find which word windows of a corpus also stand in other documents.

Every window of neighbouring words is hashed where its text is read. The
hashes are dealt to tasks by value and compared there, so equal windows always
meet, and only the answers travel back. A task first settles what it can by
itself: of a window that many of its own documents share it sends on one or a
few occurrences, so a passage found in a third of all documents costs each
receiving task a few entries per sending task.

Entries travel as packed columns, one row per sending and receiving task, at
about ten bytes a window. Answers are dealt by document in the same form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinframe.llm.text_arrays import mix

HASH_BYTES = 7  # together with the receiving task's number this keeps about 60 bits

PACKED = "part int, n int, hashes binary, owners binary, tags binary, places binary"
PACKED_ARROW = pa.schema([("part", pa.int32()), ("n", pa.int32()), *((c, pa.binary()) for c in ("hashes", "owners", "tags", "places"))])


class Entries:
    """Parallel arrays: window hash, owning document, a tag telling apart rows of one id, place."""

    def __init__(self, hashes, owners, tags, places):
        self.hashes, self.owners, self.tags, self.places = hashes, owners, tags, places

    def take(self, index: np.ndarray) -> Entries:
        return Entries(self.hashes[index], self.owners[index], self.tags[index], self.places[index])

    def __len__(self) -> int:
        return len(self.hashes)

    @staticmethod
    def join(parts: list[Entries]) -> Entries:
        return Entries(*(np.concatenate([getattr(p, c) for p in parts]) for c in ("hashes", "owners", "tags", "places")))


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each value, all first bytes first: slow-changing bytes compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1)[:, :width].T).tobytes()


def _unplanes(raw: bytes, n: int, dtype) -> np.ndarray:
    out = np.zeros((n, np.dtype(dtype).itemsize), dtype=np.uint8)
    planes = np.frombuffer(raw, dtype=np.uint8).reshape(-1, n)
    out[:, :len(planes)] = planes.T
    return out.reshape(-1).view(dtype)


def pack_windows(entries: Entries, parts: int) -> Iterator[pa.RecordBatch]:
    """Deal entries by their hash, so that equal windows meet."""
    return _pack(entries, (entries.hashes >> np.uint64(40)) % np.uint64(parts), parts, HASH_BYTES, 1)


def pack_answers(entries: Entries, parts: int) -> Iterator[pa.RecordBatch]:
    """Deal entries by their owner; a negative ``n`` marks them as answers."""
    return _pack(entries, mix(entries.owners.view(np.uint64)) % np.uint64(parts), parts, 8, -1)


def _pack(entries: Entries, part: np.ndarray, parts: int, hash_bytes: int, sign: int) -> Iterator[pa.RecordBatch]:
    part = part.astype(np.int32)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        e = entries.take(order[cuts[p]:cuts[p + 1]])
        row = (int(p), sign * len(e), _planes(e.hashes, hash_bytes), _planes(e.owners, 8), _planes(e.tags, 4), _planes(e.places, 4))
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, PACKED_ARROW, strict=True)], schema=PACKED_ARROW)


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
    for batch in batches:
        for row in batch.to_pylist():
            n = abs(row["n"])
            yield Entries(_unplanes(row["hashes"], n, np.uint64), _unplanes(row["owners"], n, np.int64),
                          _unplanes(row["tags"], n, np.uint32), _unplanes(row["places"], n, np.uint32))


def rank_of_owner(entries: Entries) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash and owner; for each entry in that order, its owner's rank within the hash,
    the number of owners of the hash, and whether it is that owner's first entry."""
    order = np.lexsort((entries.owners, entries.hashes))
    h, o = entries.hashes[order], entries.owners[order]
    new_hash = np.ones(len(h), dtype=bool)
    new_hash[1:] = h[1:] != h[:-1]
    new_owner = new_hash.copy()
    new_owner[1:] |= o[1:] != o[:-1]
    group = np.cumsum(new_hash) - 1
    owners = np.cumsum(new_owner)
    rank = owners - owners[np.flatnonzero(new_hash)][group] if len(h) else owners
    count = np.bincount(group, weights=new_owner)[group].astype(np.int64) if len(h) else owners
    return order, rank, count, new_owner


def exchange(docs: DataFrame, read: Callable, settle: Callable, answer: Callable, merge: Callable, schema: str) -> DataFrame:
    """Let the windows of ``docs`` meet and return what ``merge`` makes of each document's answers.

    ``read(batches)`` yields the entries of some documents; ``settle(entries)``
    splits them into those to send and answers known already; ``answer(entries)``
    turns all entries of some hashes into answers; ``merge(entries)`` gets all
    answers of some owners and yields Arrow batches of ``schema``.
    """
    # The session's shuffle width is set to suit the data, so a task's share stays bounded.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in gather(read(batches)):
            sent, known = settle(entries)
            yield from pack_windows(sent, parts)
            yield from pack_answers(known, parts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            known = batch.column("n").to_numpy() < 0
            yield batch.filter(pa.array(known))
            held += unpack([batch.filter(pa.array(~known))])
        if held:
            entries = Entries.join(held)
            held.clear()
            yield from pack_answers(answer(entries), parts)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(unpack(batches))
        if held:
            yield from merge(Entries.join(held))

    met = docs.mapInArrow(send, PACKED).repartitionById(parts, F.col("part")).mapInArrow(compare, PACKED)
    return met.repartitionById(parts, F.col("part")).mapInArrow(finish, schema)


def gather(made: Iterator[Entries], limit: int = 1_000_000) -> Iterator[Entries]:
    """Join small pieces until they hold about ``limit`` entries: more is settled locally, in fewer rows."""
    held: list[Entries] = []
    for entries in made:
        held.append(entries)
        if sum(map(len, held)) >= limit:
            yield Entries.join(held)
            held = []
    if held:
        yield Entries.join(held)
