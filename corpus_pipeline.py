"""Turn a table of documents into weighted, shuffled shards of training text.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read again as the next one's documents:

1. ``language``: tell the language of every text; texts without one go.
2. ``near_duplicates``: of each group of near copies one document stays.
3. ``decontamination``: documents that hold a benchmark question go.
4. ``personal_data``: personal identifiers are replaced by their kind.
5. ``mixing``: sources are repeated or thinned to their weights and dealt to shards.

All but the last return the columns of ``documents``, which may have any others
beside its own. The last adds ``shard``, ``position`` and ``copy``; if ``documents``
has columns of these names, they are left out there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.llm import benchmark_leaks, language, mixing, personal_data, similar_texts
from coinframe.session import work_dir


def packed(docs: DataFrame) -> DataFrame:
    """``text`` and ``source``, all columns in ``_doc``, and ``_row``, which only equal documents share."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return docs.select("text", "source", whole.alias("_doc"), F.xxhash64("doc_id", "text", "source").alias("_row"))


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language. ``lang`` keeps its value and is filled in where it is missing.

    If no document tells its language to learn from, all texts with a letter stay as they are.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(language.has_letter("text"))
    told = language.predict_language(packed(docs), model, ["_doc"]).where(F.col("lang_pred") != language.UNKNOWN)
    return told.select(F.col("_doc").withField("lang", F.coalesce("_doc.lang", "lang_pred")).alias("_doc")).select("_doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and every document without words in common with others."""
    rows = packed(docs)
    groups = similar_texts.group_similar(rows, id_column="_row")
    kept = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_row")).agg(F.count("*").alias("_copies"))
    joined = rows.join(kept, "_row")
    single = joined.where("_copies = 1").unionByName(joined.where("_copies > 1").dropDuplicates(["_row"]))
    return single.select("_doc.*")


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal identifiers replaced by ``<email>``, ``<phone>`` and the like."""
    return personal_data.redact(docs)


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training text: a row for each copy that the mix takes, by shard and in the shuffled order of each."""
    rows = packed(docs)
    draws = mixing.mix_sources(rows, id_column="_row").select(F.col("doc_id").alias("_row"), "draws").dropDuplicates(["_row"])
    copies = rows.join(draws.where(F.size("draws") > 0), "_row").select(F.explode("draws").alias("draw"), "_doc")
    own = [F.col(f"_doc.`{c}`") for c in docs.columns if c.lower() not in ("shard", "position", "copy")]
    mixed = copies.select("draw.shard", "draw.position", F.col("draw.pass").alias("copy"), *own)
    return mixed.repartitionByRange("shard", "position").sortWithinPartitions("shard", "position")


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", remove_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
