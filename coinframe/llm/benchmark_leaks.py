"""Find benchmark questions inside documents, also when their details were changed.

Numbers, units and names become typed placeholders. Windows of the remaining
template are joined by hash. A match counts when its details are consistent:
values that are equal in the question are equal in the document, and values
that differ there differ here. Windows that are mostly placeholders must have
the question's own values. DataFrame functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.llm.columns import with_window_hashes, words
from coinframe.session import work_dir

WINDOW_WORDS = 13
NUMBER, UNIT, NAME = "{number}", "{unit}", "{name}"
# Punctuation before or behind a word or placeholder, but no words of nothing else. It begins with
# what it takes, so that most characters fail at once.
MARK = r"[^\s\p{L}\d{}]"
EDGES = rf"{MARK}(?:(?<!\S.){MARK}*+(?=[\p{{L}}\d{{])|(?<=[\p{{L}}\d}}].){MARK}*+(?!\S))"
UNITS = ("mm|cm|m|km|inch|inches|feet|foot|yards|miles|mg|g|kg|tons|pounds|ounces|ml|l|liters|litres|gallons|seconds|minutes|hours|days|weeks|months|years|"
         "percent|dollars|cents|euros|degrees|mph|kmh|watts|volts|hz|khz|mhz|ghz|kb|mb|gb|tb")
# Common words that often open a sentence and are no names.
NO_NAMES = ("After|All|An|And|Are|As|At|Before|But|By|Can|Could|Did|Do|Does|Each|Every|For|From|Given|Had|Has|Have|He|Her|His|How|If|In|Is|It|Its|Let|Many|My|No|Not|Of|On|One|Or|Our|"
            "She|Should|So|Some|That|The|Their|Then|There|These|They|This|Those|To|Was|We|Were|What|When|Where|Which|While|Who|Whose|Why|Will|With|Would|You|Your")


def template(text: Column) -> Column:
    """The lower-cased text with placeholders; it has as many words as before.

    A number is a word with a digit and no letter; a unit follows a number; a
    name starts with a capital and goes on in small letters. What stands around
    a word does not make it a name, so that a question's copy has its template.
    """
    text = F.regexp_replace(text, rf"(?<!\S)[^\s\p{{L}}\d]*+(?!(?:{NO_NAMES})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}\S*+", NAME)
    text = F.regexp_replace(text, r"(?<!\S)[^\s\p{L}\d]*+\d[^\s\p{L}]*+(?!\S)", NUMBER)
    text = F.regexp_replace(text, rf"(?<=\{{number\}}\s)(?i:{UNITS})(?=[.,;:!?]*+(?:\s|$))", UNIT)
    return F.lower(F.regexp_replace(text, EDGES, ""))


def _with_words(df: DataFrame) -> DataFrame:
    """Add ``words`` and the template's words, ``forms``."""
    return df.withColumns({"words": words("text"), "forms": words(template(F.col("text")))})


def _details(start: Column, size: Column) -> Column:
    """The values that stand at a window's placeholders."""
    pairs = F.arrays_zip(F.slice("words", start + 1, size).alias("word"), F.slice("forms", start + 1, size).alias("form"))
    return F.transform(F.filter(pairs, lambda p: F.substring(p["form"], 1, 1) == "{"), lambda p: F.lower(F.regexp_replace(p["word"], r"^[^\p{L}\d]+|[^\p{L}\d]+$", "")))


def _pattern(details: str) -> Column:
    """Which values are equal: the same for two lists exactly if their values map one to one.

    If more than half of the window's words are placeholders, the values themselves.
    """
    equal = F.transform(details, lambda value: F.array_position(details, value).cast("string"))
    return F.array_join(F.when(2 * F.size(details) > F.col("size"), F.col(details)).otherwise(equal), ",")


def _spellings(text: Column) -> Column:
    """The text as it is, in small letters, with a small first letter, and with a capital at the start of each sentence."""
    found = words(text)
    first = F.concat_ws(" ", F.lower(F.get(found, F.lit(0))), F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))))
    opened = F.transform(found, lambda w, i: F.when((i == 0) | F.get(found, i - 1).rlike("[.!?:]$"), F.initcap(w)).otherwise(w))
    return F.array_distinct(F.array(text, F.lower(text), first, F.array_join(opened, " ")))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(item_id, size, start, window, pattern, details, windows) of every question; one shorter than ``size`` is a single window.

    Copies may differ in capitals, so each of a question's spellings has its
    windows. Rows of bare numbers are no part of a question and are left out.
    """
    items = _with_words(benchmark.where("text is not null").select("item_id", F.explode(_spellings(F.col("text"))).alias("text"))).withColumn("size", F.least(F.size("words"), F.lit(size))).where("size > 0")
    starts = F.sequence(F.lit(0), F.size("words") - F.col("size"))
    rows = items.withColumn("start", F.explode(starts)).withColumn("part", F.slice("forms", F.col("start") + 1, F.col("size")))
    rows = rows.where(F.exists("part", lambda w: w != NUMBER))
    rows = rows.withColumn("details", _details(F.col("start"), F.col("size"))).withColumn("windows", (F.size("words") - F.col("size") + 1))
    window = F.lit(None).cast("long")
    for n in range(1, size + 1):  # hash each length as the documents' windows are hashed
        rows = with_window_hashes(rows.withColumn("_part", F.when(F.col("size") == n, F.col("part"))), "_part", f"_{n}", n)
        window = F.when(F.col("size") == n, F.get(f"_{n}", F.lit(0))).otherwise(window)
    return rows.select("item_id", "size", "start", window.alias("window"), _pattern("details").alias("pattern"), "details", "windows")


def leaking_rows(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, tag, item_id, matched, share, verbatim): documents that hold a question.

    ``tag`` is the checksum of the text, to tell apart rows of one id. ``matched``
    counts the question's windows found and ``share`` is their part of all;
    ``verbatim`` tells whether all of them have the question's own details.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "benchmark-windows")
    benchmark_windows(benchmark, size).write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    # The hashes alone are a small file, which Spark joins by broadcast if it is small enough.
    items.select("window").distinct().write.parquet(f"{path}/hashes")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # at most WINDOW_WORDS of them

    docs = docs.select("doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("tag"), F.coalesce("text", F.lit("")).alias("text"))
    if not sizes:
        return docs.limit(0).select("doc_id", "tag", F.lit(0).alias("item_id"), F.lit(0).alias("matched"), F.lit(0.0).alias("share"), F.lit(True).alias("verbatim"))
    formed = docs.select("doc_id", "tag", words(template(F.col("text"))).alias("forms"))
    hashes = spark.read.parquet(f"{path}/hashes")

    def windows_of(n: int) -> DataFrame:
        hashed = with_window_hashes(formed, "forms", "hashes", n).select("doc_id", "tag", "hashes")
        # Exploding an expression, not a column, keeps Spark from computing all hashes once more to look for empty arrays.
        rows = F.transform("hashes", lambda h, i: F.struct("doc_id", "tag", F.lit(n).alias("size"), i.alias("at"), h.alias("window")))
        return hashed.select(F.explode(rows).alias("row")).select("row.*").join(hashes, "window", "left_semi")

    found = reduce(DataFrame.unionByName, map(windows_of, sizes)).groupBy("doc_id", "tag").agg(F.collect_set(F.struct("at", "size", "window")).alias("found"))
    # Only matched windows are looked at in full.
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("tag") == F.col("found_tag"))
    matched = _with_words(docs.join(found.select(F.col("doc_id").alias("found_id"), F.col("tag").alias("found_tag"), "found"), same).select("doc_id", "tag", "text", "found"))
    # Using both columns twice keeps Spark from splitting the text anew for each window.
    inside = F.filter("found", lambda f: (f["at"] < F.size("words")) & (f["at"] < F.size("forms")))
    details = F.transform(inside, lambda f: F.struct(f["window"].alias("window"), f["size"].alias("size"), _details(f["at"], f["size"]).alias("own")))
    matched = matched.select("doc_id", "tag", F.explode(details).alias("d")).select("doc_id", "tag", "d.*").withColumn("pattern", _pattern("own"))
    return (matched.drop("size").join(items, ["window", "pattern"]).groupBy("doc_id", "tag", "item_id", "start", "windows").agg(F.max(F.col("own") == F.col("details")).alias("verbatim"))
            .groupBy("doc_id", "tag", "item_id").agg(F.count("*").alias("matched"), (F.count("*") / F.max("windows")).alias("share"), F.min("verbatim").alias("verbatim")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, item_id, matched, share, verbatim) for every document that holds a window of a question.

    Null and empty texts hold none; repeated rows count once. Other columns of
    both tables are left aside.
    """
    return leaking_rows(docs, benchmark, size).groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"), F.max("share").alias("share"), F.max("verbatim").alias("verbatim"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a window of a question."""
    leaks = leaking_rows(docs, benchmark, size).select(F.col("doc_id").alias("_leak_id"), F.col("tag").alias("_leak_tag")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_leak_id")) & (F.crc32(F.coalesce("text", F.lit(""))) == F.col("_leak_tag"))
    return docs.join(leaks, same, "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, as they are or with other numbers, units and names."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
