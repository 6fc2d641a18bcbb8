"""Remove passages that an earlier document already holds.

A passage is a run of at least ``size`` words. A word goes when it lies in a
window of ``size`` words that also starts in a document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.llm import windows
from coinframe.llm.text_arrays import groups_of, pieces, range_hashes, texts_of, window_hashes, words_of
from coinframe.llm.windows import Entries

WINDOW_WORDS = 13
_LAST_ID = 2**63 - 1
FOUND = pa.schema([("owner", pa.int64()), ("tag", pa.int64()), ("places", pa.binary())])


def _windows(batch: pa.RecordBatch, size: int) -> Entries:
    texts = texts_of(batch.column("text"))
    words = words_of(texts)
    hashes = window_hashes(range_hashes(texts.data, words.start, words.end), size)
    doc = groups_of(words.offsets)
    at = np.flatnonzero(doc[:len(hashes)] == doc[size - 1:]) if len(hashes) else np.zeros(0, np.int64)
    doc = doc[at]
    return Entries(hashes[at], batch.column("owner").to_numpy()[doc], batch.column("tag").to_numpy()[doc].astype(np.uint32),
                   (at - words.offsets[doc]).astype(np.uint32))


def _answers(entries: Entries, index: np.ndarray) -> Entries:
    """Answers in reading order and without their hashes, which nobody needs any more: both make them small to send."""
    answers = entries.take(np.sort(index))
    answers.hashes[:] = 0
    return answers


def _first_owner_asks(entries: Entries) -> tuple[Entries, Entries]:
    """Of each window only the first document's places must be asked about; the others are repeats."""
    order, rank, *_ = windows.rank_of_owner(entries)
    return entries.take(np.sort(order[rank == 0])), _answers(entries, order[rank > 0])


def _repeats(entries: Entries) -> Entries:
    order, rank, *_ = windows.rank_of_owner(entries)
    return _answers(entries, order[rank > 0])


def places_by_document(entries: Entries) -> Iterator[pa.RecordBatch]:
    """The covered places of each document, as one packed value a document."""
    e = entries.take(np.lexsort((entries.places, entries.tags, entries.owners)))
    new = np.ones(len(e), dtype=bool)
    new[1:] = (e.owners[1:] != e.owners[:-1]) | (e.tags[1:] != e.tags[:-1])
    cuts = np.append(np.flatnonzero(new), len(e))
    places = [e.places[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    yield pa.RecordBatch.from_arrays([pa.array(e.owners[cuts[:-1]]), pa.array(e.tags[cuts[:-1]].astype(np.int64)), pa.array(places, pa.binary())], schema=FOUND)


def repeated_places(docs: DataFrame, size: int) -> DataFrame:
    """(owner, tag, places): starts of windows that also start in a document with a smaller ``owner``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        return (_windows(piece, size) for piece in pieces(batches, "text"))

    return windows.exchange(docs.select("owner", "tag", "text"), read, _first_owner_asks, _repeats, places_by_document, "owner long, tag long, places binary")


def _kept(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Drop the covered words and join the others by one space."""
    for batch in pieces(batches, "text"):
        texts = texts_of(batch.column("text"))
        words = words_of(texts)
        change = np.zeros(len(words.start) + size + 1, dtype=np.int64)
        for doc, found in enumerate(batch.column("places").to_pylist()):
            if found:
                at = np.unique(np.frombuffer(found, np.uint32)) + words.offsets[doc]
                change[at] += 1
                change[at + size] -= 1
        kept = np.cumsum(change)[:len(words.start)] == 0
        start, length = words.start[kept], (words.end - words.start)[kept] + 1
        ends = np.cumsum(length)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)
        out = texts.data[np.minimum(source, max(0, len(texts.data) - 1))]
        out[ends - 1] = 0x20
        before = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
        ends = np.concatenate([[0], ends])[before]
        joined = [out[a:max(a, b - 1)].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        n = np.diff(words.offsets)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n), pa.array(n - np.diff(before)), pa.array(joined, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's text without passages of ``size`` or more words held by a document with a smaller id.

    Returns (doc_id, n_words, n_removed, text), one row per input row; the kept
    words are joined by one space. A null text has no words. Rows that share an
    id do not remove each other's words, and rows without an id rank last.
    Other columns of the input are left aside, whatever their names.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"),
                       F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID)).alias("owner"), F.crc32(text).alias("tag"))
    joined = docs.join(repeated_places(docs, size), ["owner", "tag"], "left").select("doc_id", "text", "places")
    return joined.mapInArrow(lambda batches: _kept(batches, size), "doc_id long, n_words long, n_removed long, text string")


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words stand in passages that an earlier document holds, and a digest of what stays."""
    out = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
