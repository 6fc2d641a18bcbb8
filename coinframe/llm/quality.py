"""Score texts for quality with a convolutional network over their bytes.

The network is fitted on the driver to a bounded sample of labelled documents, of
which tasks send a few chunks each; every document is then scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.llm import byte_network as network
from coinframe.llm.text_arrays import pieces, texts_of

# The network is fitted to about this many documents of each quality, chosen by a hash of their id,
# and to this many chunks of each, spread over the whole text.
SAMPLE_DOCUMENTS = 2500
SAMPLE_CHUNKS = 8
GOOD = 0.3  # texts are good from this score on
AT_ONCE = 256  # chunks


def held_out(id_column: Column) -> Column:
    """A fifth of all documents, by a checksum of their id, whose labels no model may learn from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sampled_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column ``text`` by some of its chunks, each as 16-bit numbers."""
    for batch in pieces(batches, "text"):
        texts = texts_of(batch.column("text"))
        start, text = network.chunks_of(texts.offsets)
        sent = []
        for begin, count in zip(np.searchsorted(text, np.arange(len(texts))), np.bincount(text, minlength=len(texts)), strict=True):
            at = begin + np.unique(np.linspace(0, count - 1, SAMPLE_CHUNKS).astype(np.int64))
            sent.append(network.chunk_bytes(texts.data, start[at], texts.offsets[text[at] + 1]).astype(np.int16).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(sent, pa.binary())], names=["quality", "chunks"])


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> dict | float:
    """A network that tells quality 1 from 0; just a score for all texts if the labels hold one quality only, or none."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    counts = dict(known.groupBy("quality").count().collect())
    share = F.coalesce(*(F.when(F.col("quality") == q, SAMPLE_DOCUMENTS / n) for q, n in counts.items()), F.lit(0.0))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 32)) < share * 2 ** 32)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")  # the sample's size is set above
    sample = sorted(rows.mapInArrow(sampled_chunks, "quality int, chunks binary").collect())
    quality = np.array([r.quality for r in sample])
    if len(set(quality)) < 2:
        return float(quality[0]) if len(quality) else 0.5
    chunks = [np.frombuffer(r.chunks, dtype=np.int16).reshape(-1, network.CHUNK) for r in sample]
    first = np.cumsum([0, *(len(c) for c in chunks[:-1])])
    return network.train(np.concatenate(chunks), first, quality, 1 / np.bincount(quality)[quality])


def scores(model: dict, batch: pa.RecordBatch) -> np.ndarray:
    texts = texts_of(batch.column("text"))
    start, text = network.chunks_of(texts.offsets)
    end = texts.offsets[text + 1]
    found = [network.answers(model, network.chunk_bytes(texts.data, start[at:at + AT_ONCE], end[at:at + AT_ONCE])) for at in range(0, len(start), AT_ONCE)]
    return network.probabilities(model, network.pooled(np.concatenate(found), np.searchsorted(text, np.arange(len(texts)))))


def score_quality(docs: DataFrame, model: dict | float, columns: list[Column | str]) -> DataFrame:
    """``columns`` of ``docs`` with score (0 to 1, higher for better texts) and predicted (1 if good, else 0), from ``text`` alone.

    A null text is scored like an empty one. Repeated rows are each kept.
    """
    source = docs.select(F.struct(*columns).alias("kept"), F.col("text").alias("text"))
    if isinstance(model, dict):
        def task(batches):
            for batch in pieces(batches, "text"):
                yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(scores(model, batch))], names=["kept", "score"])

        source = source.mapInArrow(task, f"kept {source.schema['kept'].dataType.simpleString()}, score double")
    else:
        source = source.select("kept", F.lit(model).alias("score"))
    return source.select("kept.*", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, judged from its text by a network fitted to four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, ["doc_id", held_out(F.col("doc_id")).alias("held_out")])
