"""The corpus operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.llm.attribution import line_tokens
from recordkit.llm.bpe import default_vocabulary, round_trip_documents
from recordkit.llm.clustering import cluster_vectors
from recordkit.llm.embeddings import near_duplicate_vectors
from recordkit.llm.filter_audit import compare_orders, count_marks
from recordkit.llm.graph_search import nearest_neighbours
from recordkit.llm.licenses import license_statements
from recordkit.llm.minhash import near_duplicates
from recordkit.llm.mixing import mix_sources
from recordkit.llm.resampling import resample_by_quality
from recordkit.llm.sharding import uniform_shards
from recordkit.llm.simhash import count_close, edit_probe, likeness
from recordkit.llm.storage import shared_folder, stored
from recordkit.llm.warc import read_chunks, read_records, write_archives
from recordkit.sources.tables import read_table


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 75 percent or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def uniform_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight equal shards in uniformly random order, by size and checksum."""
    sharded = uniform_shards(read_table(spark, data_dir, "documents"), shards=8)
    return sharded.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document, of an edited copy, how near the edit and the next document come, and how many others are close."""
    probe = edit_probe(read_table(spark, data_dir, "documents")).withColumn("edited_sha256", F.sha2("edited_text", 256))
    probe = count_close(stored(probe.drop("edited_text")))
    text_form = [F.lower(F.lpad(F.hex(c), 16, "0")).alias(c) for c in ("fingerprint", "edited_fingerprint")]
    return probe.select(
        "doc_id", "n_chars", "edited_sha256", *text_form,
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        "n_close",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of sources weighted 5, 2, 1 takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), max_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in all documents, with their differences from the usual wording."""
    return license_statements(read_table(spark, data_dir, "documents"))


def document_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document; a token across a border belongs to the line it starts in."""
    return line_tokens(read_table(spark, data_dir, "documents"), default_vocabulary(), rule="start")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents kept when resampling towards the texts labelled good."""
    return resample_by_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), temperature=0.05)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and list the records."""
    path = shared_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_records(read_chunks(spark, path))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the token ids and of the decoded text."""
    return round_trip_documents(read_table(spark, data_dir, "documents"), default_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster among 40, after five rounds of exact integer arithmetic."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"), clusters=40, rounds=5, size=64, scale=256, seed=2)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def filter_interactions(spark: SparkSession, data_dir: str, files_per_batch: int = 100) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order of the filters."""
    schema = read_table(spark, data_dir, "documents").schema
    # A pattern may stand for a folder of files or for a single file; a plain path only for a folder.
    files = f"{data_dir.rstrip('/')}/documents[.]parquet"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(files)
    return compare_orders(count_marks(stream, read_table(spark, data_dir, "labels"), shared_folder(spark)))
