"""Find personal identifiers by their form, and others by the words before them.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
These known identifiers induce lexical patterns: the two words in front of them.
A pattern is as good as the share of its occurrences in the whole corpus that
identifiers follow; an unknown token is as good as the patterns it follows.
After a few rounds of scoring each from the other, good patterns mark the
identifier-like tokens after them too. DataFrame functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.llm.columns import words
from coinframe.session import materialize, work_dir

# Runs are matched possessively and only from their start (or where the last
# match ended), which finds the same and takes linear time on any text.
LOCAL = "[A-Za-z0-9._%+-]"
KINDS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
IP_PARTS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}"
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
AT_ONCE = 128  # matches whose places are added up together

# What may be an identifier of unknown form: digit groups with all that clings to them, and addresses spelled out.
CANDIDATE = r"(?<!\S)(?:[^\s0-9]*+[0-9]\S*+(?:\x20\(?[0-9]\S*+)*+|[A-Za-z0-9._%+-]++[\[({](?i:at)[\])}]\S++)"
TWO_WORDS = r"^\s++(\S++\s++\S++)"
LEAST_SEEDS = 3
GOOD_PATTERN = 0.5
ROUNDS = 3


def in_chunks(items: str) -> Column:
    """An array's items in arrays of ``AT_ONCE``; one at least."""
    count = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / AT_ONCE).cast("int")
    return F.transform(F.sequence(F.lit(0), count), lambda i: F.slice(items, i * AT_ONCE + 1, F.lit(AT_ONCE)))


def with_matches(docs: DataFrame, name: str, pattern: str, hint: str = "") -> DataFrame:
    """Add ``name``: start, end (code points) and value of all matches, with the text ``before`` each, back to the last match.

    Lengths of the matches and of the text between them add up to their places.
    They do so in chunks, as an array is copied for each item that it gains. So the
    time stays in proportion to the text. Each step is a column of its own, as it is
    used twice.
    """
    pairs = F.zip_with(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1), lambda m, b: F.struct(m.alias("value"), b.alias("before")))
    some = F.when(F.col("text").contains(hint), F.filter(pairs, lambda p: p["value"].isNotNull()))
    length = lambda p: F.char_length(p["before"]) + F.char_length(p["value"])

    def place(done: Column, p: Column) -> Column:
        start = done["at"] + F.char_length(p["before"])
        end = start + F.char_length(p["value"])
        span = F.struct(start.alias("start"), end.alias("end"), p["value"].alias("value"), p["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def begin(done: Column, chunk: Column) -> Column:
        total = F.aggregate(chunk, F.lit(0), lambda n, p: n + length(p))
        return F.struct((done["at"] + total).alias("at"), F.concat(done["starts"], F.array(done["at"])).alias("starts"))

    docs = docs.withColumn("_pairs", F.coalesce(some, F.array().cast("array<struct<value:string,before:string>>"))).withColumn("_chunks", in_chunks("_pairs"))
    docs = docs.withColumn("_starts", F.aggregate("_chunks", F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), begin, lambda done: done["starts"]))
    spans = F.zip_with("_chunks", "_starts", lambda chunk, at: F.aggregate(chunk, F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")), place, lambda done: done["spans"]))
    return docs.withColumn(name, F.flatten(spans)).drop("_pairs", "_chunks", "_starts")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the checksum of a card number is right: every second digit from the right counts double."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda s, x: s + x) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    length = F.length(_digits(value))
    return {"email": F.lit(True), "ip": value.rlike(IP_PARTS), "phone": length.between(8, 15), "card": length.between(16, 19) & passes_luhn(_digits(value))}[kind]


def _valid(kind: str):
    return lambda value: is_valid(kind, value)


def _valid_span(kind: str):
    return lambda s: is_valid(kind, s["value"])


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Add ``email``, ``ip``, ``card`` and ``phone``: the valid matches of each fixed pattern."""
    for kind, pattern in KINDS.items():
        docs = with_matches(docs, kind, pattern, HINTS[kind])
        docs = docs.withColumn(kind, F.filter(kind, _valid_span(kind)))
    return docs


def _holds_known(value: Column) -> Column:
    """Whether a fixed pattern has a valid match in ``value``."""
    found = [F.exists(F.regexp_extract_all(value, F.lit(pattern), F.lit(0)), _valid(kind)) for kind, pattern in KINDS.items()]
    return reduce(Column.__or__, found)


def _contexts(spans: str) -> Column:
    """The spans with the two words before each (null if fewer stand between it and the last match)."""
    def before(s: Column) -> Column:
        words = F.reverse(F.regexp_extract(F.reverse(s["before"]), TWO_WORDS, 1))
        return F.nullif(F.lower(F.regexp_replace(words, r"\s+", " ")), F.lit(""))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), before(s).alias("context")))


def learn_patterns(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """(context, kind) of good patterns, from spans (kind or null, value, context) and the corpus.

    Scores of patterns and of unknown values are computed from each other. All
    occurrences of a pattern count against it, whatever follows.
    """
    seeds = spans.where("kind is not null and context is not null")
    support = seeds.groupBy("context").agg(F.count_distinct("value").alias("values"), F.count("*").alias("known"), F.mode("kind", True).alias("kind"))
    path = work_dir(docs.sparkSession, "context-patterns")
    support.where(F.col("values") >= LEAST_SEEDS).withColumn("pair", F.xxhash64("context")).write.parquet(path)
    patterns = docs.sparkSession.read.parquet(path)
    pairs = docs.select(words(F.lower("text")).alias("words")).select(F.explode(F.transform(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), lambda w, i: F.xxhash64(F.concat_ws(" ", w, F.get("words", i + 1))))).alias("pair"))
    totals = pairs.groupBy("pair").agg(F.count("*").alias("total"))  # before the join, so that a common pair is one row there
    scored = materialize(patterns.join(totals, "pair").withColumn("score", F.least(F.lit(1.0), F.col("known") / F.col("total"))))
    unknown = materialize(spans.where("kind is null").groupBy("context", "value").agg(F.count("*").alias("n")).join(scored.select("context"), "context"))
    for _ in range(ROUNDS):
        worth = unknown.join(scored.select("context", "score"), "context").groupBy("value").agg((1 - F.exp(F.sum(F.log(1.000001 - F.col("score"))))).alias("worth"))
        gained = unknown.join(worth, "value").groupBy("context").agg(F.sum(F.col("n") * F.col("worth")).alias("gained"))
        scored = materialize(scored.drop("gained").join(gained, "context", "left")
                             .withColumn("score", F.least(F.lit(1.0), (F.col("known") + F.coalesce("gained", F.lit(0.0))) / F.col("total"))))
    return scored.where(F.col("score") >= GOOD_PATTERN).select("context", F.col("kind").alias("learned"))


def _trailing(value: Column) -> Column:
    """Number of punctuation marks at the end."""
    return F.char_length(value) - F.char_length(F.rtrim(value, F.lit(".,;:!?")))


def _named(rank: int, kind: str):
    return lambda s: F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), *(s[c].alias(c) for c in ("start", "end", "value", "context")))


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, tag, base, spans) for each row of ``docs``: arrays of (rank, kind, start, end).

    ``base`` are the matches of the fixed patterns, ``spans`` also those found by
    context. ``tag`` is the checksum of the text. Spans are sorted by kind (in
    the order of ``KINDS``), then start.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tag", F.crc32("text"))
    found = with_matches(with_base_spans(docs), "other", CANDIDATE)
    ranked = {kind: i for i, kind in enumerate(KINDS)}
    base = F.concat(*(F.transform(_contexts(kind), _named(ranked[kind], kind)) for kind in KINDS))
    path = work_dir(docs.sparkSession, "personal-spans")
    unknown = F.filter(_contexts("other"), lambda s: s["context"].isNotNull() & ~_holds_known(s["value"]))
    plain = F.transform(unknown, lambda s: F.struct(s["start"].alias("start"), (s["end"] - _trailing(s["value"])).alias("end"), s["value"].alias("value"), s["context"].alias("context")))
    found.select("doc_id", "tag", base.alias("base"), plain.alias("other")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)

    loose = rows.select("doc_id", "tag", F.explode("other").alias("s")).select("doc_id", "tag", "s.*")
    seeds = rows.select(F.explode("base").alias("s")).select("s.kind", "s.value", "s.context")
    good = learn_patterns(seeds.unionByName(loose.select(F.lit(None).cast("string").alias("kind"), "value", "context")), docs)
    rank = F.element_at(F.create_map(*(F.lit(x) for pair in ranked.items() for x in pair)), F.col("learned"))
    more = (loose.join(good, "context").groupBy("doc_id", "tag")
            .agg(F.collect_set(F.struct(rank.alias("rank"), F.col("learned").alias("kind"), "start", "end")).alias("more")).withColumnsRenamed({"doc_id": "more_id", "tag": "more_tag"}))
    short = F.transform("base", lambda s: F.struct(s["rank"].alias("rank"), s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    joined = rows.select("doc_id", "tag", short.alias("base")).join(more, F.col("doc_id").eqNullSafe(F.col("more_id")) & (F.col("tag") == F.col("more_tag")), "left")
    return joined.select("doc_id", "tag", "base", F.sort_array(F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))).alias("spans"))


def _equals(value: str):
    return lambda x: x == value


def listed(spans: str) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets, and ``n_chars``, if there, to match.

    A null text stays null. All other columns stay, whatever their names, unless they begin with an underscore.
    """
    spans = personal_spans(docs).select(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("_spans")).where(F.size("_spans") > 0).dropDuplicates(["_id", "_tag"])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.crc32(F.coalesce("text", F.lit(""))) == F.col("_tag"))

    def cut(done: Column, s: Column) -> Column:
        text = F.concat(done["text"], F.substring(done["from"], done["at"] - done["begin"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">"))
        inside = s["start"] < done["at"]
        return done.withField("at", F.greatest(done["at"], s["end"])).withField("text", F.when(inside, done["text"]).otherwise(text))

    def clean(chunk: Column, i: Column) -> Column:
        """The text from the end of the last chunk's spans to the end of this one's, so that a place is never sought from the text's start."""
        begin = F.when(i == 0, 0).otherwise(F.element_at(F.get("_chunks", i - 1), -1)["end"])
        part = F.substring("text", begin + 1, F.element_at(chunk, -1)["end"] - begin)
        return F.aggregate(chunk, F.struct(begin.alias("at"), begin.alias("begin"), part.alias("from"), F.lit("").alias("text")), cut, lambda done: done["text"])

    rest = F.substring("text", F.element_at("_spans", -1)["end"] + 1, F.lit(2**31 - 1))
    joined = docs.join(spans.withColumn("_chunks", in_chunks("_spans")), same, "left")
    joined = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.concat(F.array_join(F.transform("_chunks", clean), ""), rest)))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal identifiers in every document.

    One row per row of the table; a null text is empty. ``spans`` also lists
    identifiers that only the words before them give away.
    """
    rows = personal_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [F.size(F.filter(F.col("base.kind"), _equals(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return rows.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
