"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Every word 5-gram is hashed once. The hash's top bits choose one of ``BINS``
bins and each bin keeps its smallest hash. An empty bin copies a full one, drawn
at random by bin number alone, so equal sets copy alike. Of each kept hash only
the lowest byte is stored; likeness is corrected for bytes that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinframe.llm.columns import with_window_hashes, words

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 2 ** BIN_BITS
VALUES = 256  # one byte is stored for each bin


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: an array of ``BINS`` bytes, empty for a text without words.

    Each step is a column of its own, because the lambdas look into whole arrays.
    """
    found, hashes, least = f"_{name}_words", f"_{name}_hashes", f"_{name}_least"
    df = with_window_hashes(df.withColumn(found, words(text)), found, hashes, SHINGLE_WORDS)
    few = F.when(F.size(found) > 0, F.array(F.xxhash64(found))).otherwise(F.array().cast("array<bigint>"))  # a short text is one n-gram
    df = df.withColumn(hashes, F.sort_array(F.when(F.size(found) < SHINGLE_WORDS, few).otherwise(F.col(hashes))))
    first = lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(hashes, i - 1)))
    df = df.withColumn(least, F.filter(hashes, first))
    full = F.map_from_arrays(F.transform(least, _bin), F.transform(least, lambda x: x.bitwiseAND(VALUES - 1)))
    df = df.withColumn(f"_{name}_full", full)

    def value(i: Column) -> Column:
        drawn = F.transform(least, lambda x: F.xxhash64(i, _bin(x)).bitwiseAND(-VALUES).bitwiseOR(x.bitwiseAND(VALUES - 1)))
        return F.coalesce(F.try_element_at(f"_{name}_full", i), F.array_min(drawn).bitwiseAND(VALUES - 1)).cast("short")

    # Asking for the map's size too keeps Spark from building it anew for each bin.
    bins = F.when(F.size(f"_{name}_full") > 0, F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    return df.withColumn(name, F.transform(bins, value)).drop(found, hashes, least, f"_{name}_full")


def packed(fingerprint: str) -> Column:
    """The bytes as lowercase hex."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 2, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two fingerprints, 0 to 1; two empty ones are alike."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    chance = 1 / VALUES
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: values of the next row by ``doc_id``; the first row follows the last.

    Rows are cut into ranges of ids of about equal number. The first row of each
    range is also put at the end of the range before it, so no range needs
    another. A null id comes first; rows of one id are ordered by their text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(parts)], 100 * parts).alias("cuts"),
                     F.count_if(F.col("doc_id").isNull()).alias("nulls")).first()

    def cuts_until(cuts: list[int]) -> tuple[Column, Column]:
        known = F.array(*map(F.lit, cuts)).cast("array<bigint>")
        return known, F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(known, lambda x: x <= F.col("doc_id"))))

    # Percentiles are rounded and may be no id at all, so each range's smallest id becomes its cut.
    # The first one is the smallest of all, so only null ids lie before it.
    rough = docs.select("doc_id", cuts_until(sorted(set(found.cuts or [])))[1].alias("_part")).where("doc_id is not null")
    cuts = sorted(r.least for r in rough.groupBy("_part").agg(F.min("doc_id").alias("least")).collect())
    lowest = 0 if found.nulls or not cuts else 1
    known, part = cuts_until(cuts)
    opens = F.col("doc_id").isNull() if lowest == 0 else F.lit(False)
    before = F.when(F.col("_part") == lowest, len(cuts)).otherwise(F.col("_part") - 1)
    places = F.when(opens | F.array_contains(known, F.col("doc_id")), F.array(F.struct(F.col("_part").alias("part"), F.lit(0).alias("late")), F.struct(before.alias("part"), F.lit(1).alias("late"))))
    rows = docs.withColumn("_part", part).withColumn("_place", F.explode(F.coalesce(places, F.array(F.struct(F.col("_part").alias("part"), F.lit(0).alias("late"))))))
    order = Window.partitionBy("_place.part").orderBy("_place.late", F.asc_nulls_first("doc_id"), F.xxhash64("text"))
    return rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("_place.late = 0").drop("_part", "_place")


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they and the next document are.

    The edited copy ends in the beginning of the next document instead of its
    own last quarter. A null text is empty. Other columns are left aside.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(docs, "text", "own"), ["text", "own"]).withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next_text", F.lit(1), cut))
    rows = with_fingerprint(rows.withColumn("edited_text", edited).drop("text", "next_text"), "edited_text", "edited")
    return rows.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), packed("own").alias("fingerprint"), packed("edited").alias("edited_fingerprint"),
                       likeness("own", "edited").alias("near_edited"), likeness("own", "next_own").alias("near_next"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A fingerprint for every document, with its likeness to an edited copy and to the next document."""
    return fingerprint_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
