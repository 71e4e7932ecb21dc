"""From raw documents to a training mixture: drop bad text, drop near copies, mix sources, tokenize.

Each stage gets what the one before it kept. Stages return the columns of ``documents``; the last
returns the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.llm.bpe import default_vocabulary, round_trip_documents
from recordkit.llm.minhash import near_duplicates
from recordkit.llm.mixing import mix_sources
from recordkit.llm.resampling import resample_by_quality
from recordkit.llm.storage import small_side, stored
from recordkit.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that resampling towards the text labelled good rejects."""
    judged = resample_by_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.join(small_side(stored(judged.where("not kept").select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the smallest id of every group of near copies, once if its row is repeated.

    Different texts that share an id are different documents.
    """
    text = F.coalesce(F.sha2("text", 256), F.lit(""))
    clashing = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low <> high")
    if clashing.isEmpty():
        return _keep_one_of_each_group(docs)
    # Numbers in the order of the ids stand for the documents.
    marked = docs.withColumn("_text", text)
    order = marked.where("doc_id is not null").select("doc_id", "_text").distinct().repartitionByRange("doc_id", "_text")
    numbers = stored(order.sortWithinPartitions("doc_id", "_text").withColumn("_number", F.monotonically_increasing_id()))
    numbered = marked.join(numbers, ["doc_id", "_text"], "left").withColumnsRenamed({"doc_id": "_own_id", "_number": "doc_id"})
    return _keep_one_of_each_group(stored(numbered)).drop("doc_id").withColumnRenamed("_own_id", "doc_id").select(docs.columns)


def _keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    found = stored(near_duplicates(docs))
    copies = small_side(stored(found.where("not kept").select("doc_id").distinct()))
    repeated = small_side(stored(found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")))
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as the mixture of sources asks for."""
    mixed = mix_sources(docs).where("times > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return round_trip_documents(docs, default_vocabulary())


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("source mixture", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder, each stage's result being stored."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
