"""Group documents whose word n-grams overlap: an exact Jaccard join.

1. Each text becomes its set of distinct word n-grams. Texts with one set count
   as one from here on. N-grams are dealt by hash (``windows``) and each set
   learns which of its n-grams another set holds. Most sets have too few such
   n-grams to be near any other and drop out here.
2. The remaining sets meet by their rarest n-grams: two sets that are similar
   enough must share one of them. This splits the sets into separate groups.
3. A signature tree over each group finds the links. Groups above a size are cut
   into blocks, and all pairs of blocks are joined in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.llm import windows
from coinframe.llm.components import connected_components
from coinframe.llm.signature_tree import SetTree, find, join_trees
from coinframe.llm.text_arrays import LOWER, Texts, groups_of, mix, pieces, range_hashes, texts_of, window_hashes, words_of
from coinframe.llm.windows import Entries
from coinframe.session import work_dir

SHINGLE_WORDS = 5
PERCENT = 80
# A sending task passes on at most this many sets for one n-gram; an n-gram above it ranks as frequent everywhere.
OWNERS_SENT = 32
FREQUENT = 255
BLOCK_TOKENS = 1_000_000
_LAST_ID = 2**63 - 1
HEARD = "set_id long, owner long, n long, tokens binary, ranks binary"
HEARD_ARROW = pa.schema([("set_id", pa.int64()), ("owner", pa.int64()), ("n", pa.int64()), ("tokens", pa.binary()), ("ranks", pa.binary())])


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, end to end, and where each text's begin."""
    texts = Texts(LOWER[texts.data], texts.offsets)
    words = words_of(texts)
    word = range_hashes(texts.data, words.start, words.end)
    doc = groups_of(words.offsets)
    hashes = window_hashes(word, size)
    whole = doc[:len(hashes)] == doc[size - 1:] if len(hashes) else np.zeros(0, dtype=bool)
    found, owner = [hashes[whole]], [doc[:len(whole)][whole]]
    count = np.diff(words.offsets)
    for n in range(1, size):  # a shorter text is one n-gram by itself
        short = np.flatnonzero(count == n)
        if len(short):
            found.append(mix(window_hashes(word, n)[words.offsets[short]] + np.uint64(n)))
            owner.append(short)
    hashes, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


# Answers about a set are of two kinds, told apart by their place.
TOKEN, DOCUMENT = 0, 1


def _read(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Entries]:
    """Each set's n-grams, and one entry for the document itself: its id as hash, its set's size as tag."""
    for piece in pieces(batches, "text"):
        hashes, offsets = shingle_sets(texts_of(piece.column("text")), size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
        n = np.diff(offsets)
        set_id = mix(sums[offsets[1:]] - sums[offsets[:-1]] + n.astype(np.uint64)).view(np.int64)
        tokens = Entries(hashes, np.repeat(set_id, n), np.zeros(len(hashes), np.uint32), np.full(len(hashes), TOKEN, np.uint32))
        yield Entries.join([tokens, Entries(piece.column("owner").to_numpy().view(np.uint64), set_id, n.astype(np.uint32), np.full(len(n), DOCUMENT, np.uint32))])


def _settle(entries: Entries) -> tuple[Entries, Entries]:
    """Send each n-gram for a bounded number of sets; one with more of them ranks as frequent for all."""
    documents = entries.take(entries.places == DOCUMENT)
    entries = entries.take(entries.places == TOKEN)
    order, rank, count, first = windows.rank_of_owner(entries)
    entries.tags[order] = np.where(count > OWNERS_SENT, FREQUENT, 0)
    known = entries.take(order[first & (rank >= OWNERS_SENT)])
    known.hashes &= np.uint64(2 ** (8 * windows.HASH_BYTES) - 1)  # as they look after travelling
    return entries.take(np.sort(order[first & (rank < OWNERS_SENT)])), Entries.join([documents, known])


def _shared(entries: Entries) -> Entries:
    """Those n-grams that several sets hold, tagged by how frequent they are."""
    order, _, count, first = windows.rank_of_owner(entries)
    entries = entries.take(order)
    start = np.flatnonzero(np.append(True, entries.hashes[1:] != entries.hashes[:-1]))
    frequent = np.repeat(np.maximum.reduceat(entries.tags, start), np.diff(np.append(start, len(entries)))) == FREQUENT
    entries.tags = np.where(frequent, FREQUENT, np.minimum(np.log2(count) * 8, FREQUENT - 1)).astype(np.uint32)
    return entries.take(first & ((count > 1) | frequent))


def _near_sets(entries: Entries, percent: int) -> Iterator[pa.RecordBatch]:
    """A row for every document, and one for each set that shares enough n-grams to be near another."""
    documents = entries.take(entries.places == DOCUMENT)
    tokens = entries.take(entries.places == TOKEN)
    n = documents.tags.astype(np.int64)
    none = pa.nulls(len(n), pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(documents.owners), pa.array(documents.hashes.view(np.int64)), pa.array(n), none, none], schema=HEARD_ARROW)
    sets, at = np.unique(documents.owners, return_index=True)
    n = n[at]
    order, _, _, first = windows.rank_of_owner(Entries(tokens.owners.view(np.uint64), tokens.hashes.view(np.int64), tokens.tags, tokens.places))
    tokens = tokens.take(order[first])
    tokens = tokens.take(np.argsort(tokens.owners, kind="stable"))
    start, end = np.searchsorted(tokens.owners, sets), np.searchsorted(tokens.owners, sets, side="right")
    near = np.flatnonzero((end > start) & (100 * (end - start) >= percent * n))
    if len(near):
        spans = list(zip(start[near].tolist(), end[near].tolist(), strict=True))
        ranks = tokens.tags.astype(np.uint8)
        yield pa.RecordBatch.from_arrays([
            pa.array(sets[near]), pa.nulls(len(near), pa.int64()), pa.array(n[near]), pa.array([tokens.hashes[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([ranks[a:b].tobytes() for a, b in spans], pa.binary())], schema=HEARD_ARROW)


def _needed(n: int, percent: int) -> int:
    """Least overlap of a set of ``n`` with any set it links to."""
    return -(-percent * n // 100)


def _rare_tokens(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Each set's rarest n-grams: so many that a linked set must hold one of them."""
    for batch in batches:
        ids, found = [], []
        for row in batch.to_pylist():
            tokens, ranks = np.frombuffer(row["tokens"], np.uint64), np.frombuffer(row["ranks"], np.uint8)
            rare = len(tokens) - _needed(row["n"], percent) + 1  # n-grams of this set alone come first and match nothing
            if rare > 0:
                found.append(tokens[np.lexsort((tokens, ranks))[:rare]])
                ids.append(np.full(len(found[-1]), row["set_id"]))
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(found).view(np.int64))], names=["set_id", "token"])


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Spanning links of one block, or between two blocks."""
    blocks = table.column("block").to_numpy()
    sides = [table.filter(pa.array(blocks == b)) for b in np.unique(blocks)]
    trees = [SetTree(s.column("n").to_numpy(), [np.frombuffer(x, np.uint64) for x in s.column("tokens").to_pylist()]) for s in sides]
    ids = np.concatenate([s.column("set_id").to_numpy() for s in sides])
    parent = list(range(len(ids)))
    if table.column("i")[0].as_py() == table.column("j")[0].as_py():
        join_trees(trees[0], trees[0], parent, 0, percent)
    elif len(trees) == 2:
        join_trees(trees[0], trees[1], parent, len(trees[0].sizes), percent)
    roots = np.array([find(parent, i) for i in range(len(ids))], dtype=np.int64)
    least = ids.copy()
    np.minimum.at(least, roots, ids)
    at = np.flatnonzero(least[roots] != ids)
    return pa.table({"a": ids[at], "b": least[roots[at]]})


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) for those of ``sets`` (set_id, n, tokens, ranks) that link to others."""
    rare = sets.mapInArrow(lambda batches: _rare_tokens(batches, percent), "set_id long, token long")
    first = rare.groupBy("token").agg(F.min("set_id").alias("b"), F.count("*").alias("sets")).where("sets > 1")
    groups = connected_components(rare.join(first, "token").select(F.col("set_id").alias("a"), "b"))

    weights = sets.select("set_id", F.length("ranks").alias("weight")).join(groups, F.col("set_id") == F.col("node"))
    blocks = weights.groupBy("component").agg(F.ceil(F.sum("weight") / BLOCK_TOKENS).cast("int").alias("blocks"))
    pairs = (sets.join(groups, F.col("set_id") == F.col("node")).join(blocks, "component")
             .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "set_id", "n", "tokens"))
    links = pairs.groupBy("component", "i", "j").applyInArrow(lambda table: _links(table, percent), "a long, b long")
    return connected_components(links)


def group_similar(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents link when their sets of lower-cased (A-Z) word n-grams have a
    Jaccard similarity of at least ``percent`` / 100; a component is everything
    reached by links, named by its smallest id. A text of fewer than ``size``
    words is one n-gram; a text without words, or a null, links with nothing.
    A row without an id takes part and is named last. Other columns are left aside.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID)).alias("owner"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    path = work_dir(spark, "shingle-sets")
    (windows.exchange(docs, lambda batches: _read(batches, size), _settle, _shared, lambda entries: _near_sets(entries, percent), HEARD)
     .write.parquet(path))
    heard = spark.read.parquet(path)
    rows = heard.where("owner is not null").select("set_id", "owner", "n")
    named = rows.join(similar_sets(heard.where("tokens is not null"), percent), F.col("set_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_id"))
    least = named.where("n > 0").groupBy("group").agg(F.min("owner").alias("least"))
    known = lambda c: F.nullif(c, F.lit(_LAST_ID))
    return named.join(least, "group", "left").select(
        known(F.col("owner")).alias("doc_id"), F.col("n").alias("n_shingles"),
        known(F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("owner"))).alias("component_id"))


def ngram_jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of word 5-grams and the group of near copies it belongs to."""
    return group_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))
