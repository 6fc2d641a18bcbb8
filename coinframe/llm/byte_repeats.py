"""Remove byte strings that stand more than once in a corpus.

A byte goes when it lies in a string of ``size`` bytes that also starts anywhere
else. To let equal strings meet without sending every position, each string is
represented by its anchor: the smallest hash among the short grams in it. Equal
strings have equal anchors, and neighbouring strings mostly share one, so there
is about one anchor to a hundred bytes. Anchors that stand only once rule out
all their strings; the text around the others goes to the anchor's task, which
sorts its suffixes and compares neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.llm import windows
from coinframe.llm.passages import places_by_document
from coinframe.llm.suffix_order import repeated_starts
from coinframe.llm.text_arrays import Texts, groups_of, pieces, range_hashes, texts_of
from coinframe.llm.windows import Entries

SIZE = 200
GRAM = 24
SORTED_BYTES = 1 << 19  # segments are sorted in slices of about this size
_LAST_ID = 2**63 - 1
_PLACE_BITS = np.uint64(28)  # a text may have 256 MB
SEGMENTS = pa.schema([("anchor", pa.int64()), ("owner", pa.int64()), ("tag", pa.int64()), ("start", pa.int64()), ("known", pa.int64()), ("text", pa.binary())])


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, in linear time."""
    n = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    full[:len(values)] = values
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def segments_of(texts: Texts, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string start, last string start and anchor hash of each run of strings that share an anchor."""
    n = len(texts.data) - size + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    at = np.arange(len(texts.data) - gram + 1)
    hashes = range_hashes(texts.data, at, at + gram)
    least = window_minimum((hashes >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64), size - gram + 1)[:n]
    anchor = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    doc = groups_of(texts.offsets)
    inside = doc[:n] == doc[size - 1:]
    start = inside.copy()
    start[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (doc[1:n] != doc[:n - 1])
    end = inside.copy()
    end[:-1] &= start[1:] | ~inside[1:]
    first = np.flatnonzero(start)
    return first, np.flatnonzero(end), hashes[anchor[first]]


def _occurrences(entries: Entries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash; each entry's rank within its hash and the number of entries with it."""
    order = np.argsort(entries.hashes, kind="stable")
    h = entries.hashes[order]
    start = np.flatnonzero(np.append(True, h[1:] != h[:-1])) if len(h) else np.zeros(0, np.int64)
    count = np.diff(np.append(start, len(h)))
    return order, np.arange(len(h)) - np.repeat(start, count), np.repeat(count, count)


def repeated_anchors(docs: DataFrame, size: int, gram: int) -> DataFrame:
    """(owner, tag, places): starts of segments whose anchor stands more than once."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for piece in pieces(batches, "text"):
            texts = texts_of(piece.column("text"))
            first, _, anchors = segments_of(texts, size, gram)
            doc = np.searchsorted(texts.offsets, first, side="right") - 1
            yield Entries(anchors, piece.column("owner").to_numpy()[doc], piece.column("tag").to_numpy()[doc].astype(np.uint32), (first - texts.offsets[doc]).astype(np.uint32))

    def settle(entries: Entries) -> tuple[Entries, Entries]:
        order, rank, _ = _occurrences(entries)
        return entries.take(np.sort(order[rank < 2])), entries.take(order[rank >= 2])

    def answer(entries: Entries) -> Entries:
        order, _, count = _occurrences(entries)
        return entries.take(order[count > 1])

    return windows.exchange(docs.select("owner", "tag", "text"), read, settle, answer, places_by_document, "owner long, tag long, places binary")


def _by_document(owners: np.ndarray, tags: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """Runs of string starts, packed in one value a document."""
    order = np.lexsort((first, tags, owners))
    owners, tags, runs = owners[order], tags[order], np.stack([first[order], last[order]], axis=1).astype(np.uint32)
    cuts = np.append(np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (tags[1:] != tags[:-1]))), len(owners))
    places = [runs[a:b].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(owners[cuts[:-1]]), pa.array(tags[cuts[:-1]]), pa.array(places, pa.binary())], names=["owner", "tag", "places"])


def _repeated_runs(segments: pa.Array, anchors: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, first and last start of each run of strings that stand more than once.

    ``segments`` are distinct and come ``counts`` times each. Equal strings have
    equal anchors, so suffixes are sorted for some anchors at a time.
    """
    order = np.argsort(anchors, kind="stable")
    lengths = np.diff(texts_of(segments).offsets)[order]
    ends = np.flatnonzero(np.append(anchors[order][1:] != anchors[order][:-1], True)) + 1
    filled = np.cumsum(lengths)[ends - 1] // SORTED_BYTES
    cuts = [0, *ends[np.append(filled[1:] != filled[:-1], True)].tolist()]
    found = []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        index = order[low:high]
        texts = texts_of(segments.take(pa.array(index)))
        place = np.arange(len(texts.data)) - np.repeat(texts.offsets[:-1], np.diff(texts.offsets))
        row = groups_of(texts.offsets)
        asked = place <= np.diff(texts.offsets)[row] - size
        again = (repeated_starts(texts.data, asked, size) | (counts[index] > 1)[row]) & asked
        first = again & ~(np.append(False, again[:-1]) & (place > 0))
        last = again & ~(np.append(again[1:], False) & np.append(place[1:] > 0, False))
        found.append((index[row[first]], place[first], place[last]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _covered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Runs of starts of all strings of a task's segments that stand in them more than once."""
    table = pa.Table.from_batches(list(batches), schema=SEGMENTS)
    settled, table = table.filter(pc.field("known") > 0), table.filter(pc.field("known") == 0)
    if len(settled):
        owners, tags, first, known = (settled.column(c).to_numpy() for c in ("owner", "tag", "start", "known"))
        yield _by_document(owners, tags, first, first + known - 1)
    if not len(table):
        return
    texts = table.column("text").combine_chunks().dictionary_encode()
    owners, tags, start, anchors = (table.column(c).to_numpy() for c in ("owner", "tag", "start", "anchor"))
    del table
    segment = texts.indices.to_numpy()
    _, at, counts = np.unique(segment, return_index=True, return_counts=True)
    which, first, last = _repeated_runs(texts.dictionary, anchors[at], counts, size)
    order = np.argsort(which, kind="stable")
    begin, end = np.searchsorted(which[order], segment), np.searchsorted(which[order], segment, side="right")
    row = np.repeat(np.arange(len(segment)), end - begin)
    if len(row):
        run = order[np.arange(len(row)) - np.repeat(np.cumsum(end - begin) - end, end - begin)]
        yield _by_document(owners[row], tags[row], start[row] + first[run], start[row] + last[run])


def repeated_strings(docs: DataFrame, size: int, gram: int) -> DataFrame:
    """(owner, tag, places): runs of starts of strings of ``size`` bytes that also start elsewhere.

    Of equal segments a task sends the text of two; the others are known to repeat.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = texts_of(piece.column("text"))
            first, last, anchors = segments_of(texts, size, gram)
            doc = np.searchsorted(texts.offsets, first, side="right") - 1
            asked = [np.frombuffer(p, np.uint32) + texts.offsets[i] for i, p in enumerate(piece.column("places").to_pylist())]
            keep = np.flatnonzero(np.isin(first, np.concatenate(asked)))
            raw = texts.data.tobytes()
            equal = Entries(range_hashes(texts.data, first[keep], last[keep] + size), *[keep] * 3)
            order, rank, _ = _occurrences(equal)
            known = np.zeros(len(keep), dtype=np.int64)
            known[order[rank > 1]] = (last - first + 1)[keep[order[rank > 1]]]
            doc = doc[keep]
            anchor = np.where(known > 0, doc, anchors[keep].view(np.int64))
            ranges = zip(first[keep].tolist(), np.where(known > 0, first[keep], last[keep] + size).tolist(), strict=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor), pa.array(piece.column("owner").to_numpy()[doc]), pa.array(piece.column("tag").to_numpy()[doc]),
                pa.array(first[keep] - texts.offsets[doc]), pa.array(known), pa.array([raw[a:b] for a, b in ranges], pa.binary())], schema=SEGMENTS)

    asked = docs.select("owner", "tag", "text").join(repeated_anchors(docs, size, gram), ["owner", "tag"])
    segments = asked.mapInArrow(cut, "anchor long, owner long, tag long, start long, known long, text binary")
    return segments.repartitionById(parts, F.pmod("anchor", F.lit(parts)).cast("int")).mapInArrow(lambda batches: _covered(batches, size), "owner long, tag long, places binary")


def _kept(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        texts = texts_of(batch.column("text"))
        rows = []
        for i, found in enumerate(batch.column("places").to_pylist()):
            data = texts.data[texts.offsets[i]:texts.offsets[i + 1]]
            change = np.zeros(len(data) + 1, dtype=np.int32)
            runs = np.frombuffer(b"".join(found or []), np.uint32).reshape(-1, 2).astype(np.int64)
            np.add.at(change, runs[:, 0], 1)
            np.add.at(change, runs[:, 1] + size, -1)
            gone = np.cumsum(change)[:-1] > 0
            rows.append((len(data), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes() if len(runs) else data.tobytes()))
        n, removed, spans, kept = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, removed, spans)), pa.array(kept, pa.binary())],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, size: int = SIZE, gram: int = GRAM, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text's UTF-8 bytes without those in strings of ``size`` bytes that also start elsewhere.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept), one row per input row;
    ``n_spans`` counts maximal removed runs and ``kept`` may break a character.
    Every occurrence goes, in the same document too; equal rows remove each
    other. A null text is empty. Other columns are left aside.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Both joins read the same three columns, so that Spark shuffles the texts once.
    docs = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID)).alias("owner"), F.crc32(text).alias("tag"), text.alias("text"))
    found = repeated_strings(docs, size, gram).groupBy("owner", "tag").agg(F.collect_list("places").alias("places"))
    joined = docs.join(found, ["owner", "tag"], "left").select(F.nullif("owner", F.lit(_LAST_ID)).alias("doc_id"), "text", "places")
    return joined.mapInArrow(lambda batches: _kept(batches, size), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many bytes stand in strings that the corpus repeats, and a digest of the others."""
    out = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
