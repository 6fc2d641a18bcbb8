"""Find the documents that match each of a set of queries best, exactly and over all documents.

Documents are first reduced to their counts of the queries' terms. Those give the
weights of the terms; each task then searches its documents by posting lists in
blocks, and Spark merges the best of all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinframe.llm.posting_blocks import Query, Search
from coinframe.llm.text_arrays import LOWER, Texts, Words, groups_of, pieces, range_hashes, texts_of
from coinframe.session import work_dir

TOP = 50
QUERIES_AT_ONCE = 1000  # more queries are answered in several passes over the documents
SEGMENT_DOCUMENTS = 2048
SEGMENT_CELLS = 2 ** 23  # documents times terms

# A term is a run of ASCII letters and digits and of all other characters beyond ASCII.
IN_TERM = np.zeros(256, dtype=bool)
IN_TERM[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each term of each text, A-Z as a-z, and the text's number."""
    texts = texts_of(column)
    texts = Texts(LOWER[texts.data], texts.offsets)
    found = words_in(texts)
    return range_hashes(texts.data, found.start, found.end), groups_of(found.offsets)


def words_in(texts: Texts) -> Words:
    """All terms; none crosses from one text into the next."""
    inside, text = IN_TERM[texts.data], groups_of(texts.offsets)
    at = np.flatnonzero(inside)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(text[at]) > 0)
    start, end = at[new], at[np.append(new[1:], True)[:len(at)]] + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each document, its id, number of terms ``n``, and how often it has each term of the (sorted) vocabulary."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            hashes, doc = terms_of(batch.column("text"))
            term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[term] == hashes
            cells, count = np.unique(doc[known] * len(vocabulary) + term[known], return_counts=True)
            offsets = pa.array(np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.bincount(doc, minlength=batch.num_rows)),
                pa.ListArray.from_arrays(offsets, pa.array((cells % len(vocabulary)).astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array(count.astype(np.int32)))], names=["id", "n", "terms", "counts"])

    return docs.mapInArrow(task, "id bigint, n bigint, terms array<int>, counts array<int>")


def term_weights(counts: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """Weight of every term, the number of documents with terms, and the number of all terms."""
    documents, length = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(terms, dtype=np.int64)
    for term, count in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term of the queries
        having[term] = count
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(h) + 1))) for h in having], dtype=np.float64), documents, length


def best_of_tasks(counts: DataFrame, queries: list[Query], terms: int, documents: int, length: int, top: int) -> DataFrame:
    """The best documents of each task for each query: query, id, score."""
    size = max(1, min(SEGMENT_DOCUMENTS, SEGMENT_CELLS // terms))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(queries, terms, top)
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                tf = part.column("counts").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                m = 50 + 50 * part.column("n").to_numpy() * documents // length
                impacts = np.zeros((part.num_rows, terms), dtype=np.int32)
                impacts[row, part.column("terms").flatten().to_numpy()] = 1_000_000_000 * tf // (1000 * tf + 20 * m[row])
                search.segment(part.column("id").to_numpy(), impacts)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(queries), dtype=np.int32), [len(s) for s in search.ids])),
            pa.array(np.concatenate(search.ids)), pa.array(np.concatenate(search.scores).astype(np.int64))], names=["query", "id", "score"])

    return counts.where(F.col("id").isNotNull() & (F.size("terms") > 0)).mapInArrow(task, "query int, id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best ``docs`` (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A term counts for more the fewer documents hold it, and in a document the more
    often it stands there and the shorter the document is. Only scores above 0 are
    results; of equal scores the smallest doc_id comes first. Null or empty texts have
    no terms and match nothing. Equal items count once. Documents without a doc_id
    count in the weights but are no results. Repeated documents are each a result.
    Other columns play no part, whatever their names.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    passes = max(1, -(-items.count() // QUERIES_AT_ONCE))
    parts = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) for k in range(passes)] if passes > 1 else [items]
    return reduce(DataFrame.unionByName, [_ranked(spark, docs, part, top) for part in parts])


def _ranked(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    given = items.orderBy("item_id", "text").toArrow()
    hashes, item = terms_of(given.column("text").combine_chunks())
    vocabulary, term = np.unique(hashes, return_inverse=True)
    kind = items.schema["item_id"].dataType.simpleString()
    if not len(vocabulary):
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    path = f"{work_dir(spark, 'ranked-search')}/counts"
    term_counts(docs.select(F.col("doc_id").cast("bigint").alias("id"), "text"), vocabulary).write.parquet(path)
    counts = spark.read.parquet(path)
    weights, documents, length = term_weights(counts, len(vocabulary))
    queries = []
    for k in range(len(given)):
        own = np.unique(term[item == k])
        own = own[weights[own] > 0]
        own = own[np.argsort(-weights[own], kind="stable")]
        queries.append(Query(own, weights[own]))
    found = best_of_tasks(counts, queries, len(vocabulary), documents, length, top)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(given), dtype=np.int32)), "item_id": given.column("item_id")}))
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
