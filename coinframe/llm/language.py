"""Tell a text's language with a recurrent network over its bytes.

The network labels every byte of every run of letters; a document's
probabilities are pooled over all of them. A run means the same wherever it
stands, so a task labels each distinct run once and counts how often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinframe.llm.gru import label_positions, train
from coinframe.llm.text_arrays import LOWER, Texts, groups_of, pieces, range_hashes, texts_of

UNKNOWN = "und"
# The network is fitted to this many documents of each language, chosen by a hash of their id,
# and to this many characters of each.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARACTERS = 2000
LONGEST_RUN = 24  # longer runs of letters are read in pieces of this many bytes
KNOWN_RUNS = 400_000

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every run of letters (ASCII letters and all bytes above 127)."""
    inside = LETTER[texts.data]
    doc = groups_of(texts.offsets)
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (doc[1:] != doc[:-1])
    run = np.cumsum(first) - 1
    at = np.flatnonzero(inside)
    start = np.flatnonzero(first)
    piece = np.flatnonzero((at - start[run[at]]) % LONGEST_RUN == 0)
    start = at[piece]
    length = np.diff(np.append(piece, len(at)))
    return start, start + length, doc[start]


def padded(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Byte sequences as columns, filled up with zeros."""
    t = np.arange(int((end - start).max(initial=1)))[:, None]
    at = start + t
    return np.where(at < end, data[np.minimum(at, len(data) - 1)], 0)


class LanguageModel:
    def __init__(self, languages: list[str], net: dict):
        self.languages, self.net = languages, net

    @classmethod
    def fit(cls, texts: list[str], labels: list[str]) -> LanguageModel:
        languages = sorted(set(labels))
        column = texts_of(pa.array(texts, pa.string()))
        column = Texts(LOWER[column.data], column.offsets)
        start, end, doc = letter_runs(column)
        if len(languages) < 2 or not len(start):
            return cls(languages, {})
        target = np.array([languages.index(x) for x in labels])[doc]
        return cls(languages, train(padded(column.data, start, end), end - start, target, len(languages)))

    def score_runs(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each run, the sum over its bytes of each language's log-probability."""
        out = np.zeros((len(start), len(self.languages)), dtype=np.float32)
        order = np.argsort(end - start, kind="stable")
        for at in np.array_split(order, len(order) // 4096 + 1):
            if len(at) and self.net:
                length = end[at] - start[at]
                scores = label_positions(self.net, padded(data, start[at], end[at]), length)
                out[at] = np.where((np.arange(len(scores))[:, None] < length)[..., None], scores, 0).sum(axis=0)
        return out

    def predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the column ``text`` by (lang_pred, score); all other columns stay."""
        known, values = np.zeros(0, np.uint64), np.zeros((0, len(self.languages)), np.float32)
        for batch in pieces(batches, "text"):
            texts = texts_of(batch.column("text"))
            texts = Texts(LOWER[texts.data], texts.offsets)
            start, end, doc = letter_runs(texts)
            hashes, first, at = np.unique(range_hashes(texts.data, start, end), return_index=True, return_inverse=True)
            new = first[~np.isin(hashes, known, assume_unique=True)]
            if len(new):
                if len(known) > KNOWN_RUNS:  # forget them: only speed depends on it
                    known, values, new = known[:0], values[:0], first
                known = np.concatenate([known, range_hashes(texts.data, start[new], end[new])])
                values = np.concatenate([values, self.score_runs(texts.data, start[new], end[new])])
                order = np.argsort(known)
                known, values = known[order], values[order]
            scores = values[np.searchsorted(known, hashes)][at]
            total = np.stack([np.bincount(doc, scores[:, k], len(texts)) for k in range(len(self.languages))], axis=1)
            mean = total / np.maximum(np.bincount(doc, end - start, len(texts)), 1)[:, None]
            share = np.exp(mean - mean.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            best = share.argmax(axis=1)
            has = batch.column("letters").to_numpy(zero_copy_only=False)
            lang = np.where(has, np.array(self.languages, dtype=object)[best], UNKNOWN)
            score = np.where(has, share[np.arange(len(best)), best], 0.0)
            rest = [(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True) if n not in ("text", "letters")]
            yield pa.RecordBatch.from_arrays([*(c for _, c in rest), pa.array(lang, pa.string()), pa.array(score, pa.float64())], names=[*(n for n, _ in rest), "lang_pred", "score"])


def held_out(id_column: Column) -> Column:
    """A third of all documents, by a checksum of their id, that no model may learn from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit to a bounded sample of the documents that have a language and are not held out."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("lang", "doc_id").withColumn("turn", turn).where(F.col("turn") <= SAMPLE_DOCUMENTS).select("lang", "doc_id").distinct()
    rows = (labelled.join(chosen, ["lang", "doc_id"]).select("lang", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).orderBy("lang", "text").collect())
    return LanguageModel.fit([r.text for r in rows], [r.lang for r in rows])


def has_letter(text: str) -> Column:
    """Whether there is a text with a letter in it."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, model: LanguageModel, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with lang_pred and score (0 to 1), from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there was nothing to learn from.
    """
    letters = has_letter("text") if model.languages else F.lit(False)
    source = docs.select(*columns, F.col("text").alias("text"), letters.alias("letters"))
    if not model.languages:
        return source.select(*columns, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    result = T.StructType([*docs.select(*columns).schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return source.mapInArrow(model.predict, result)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, told from its text by a network fitted to two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    rows = docs.withColumn("held_out", held_out(F.col("doc_id")))
    return predict_language(rows, fit_language_model(docs), ["doc_id", "held_out"])
