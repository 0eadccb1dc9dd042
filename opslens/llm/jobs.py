"""The corpus operators applied to the corpus tables: one function of ``(spark, folder)`` per job."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.llm.dialogue import perspectives
from opslens.llm.exact_dedup import duplicate_groups
from opslens.llm.filter_audit import filter_audit
from opslens.llm.mixing import mixed_documents
from opslens.llm.near_dedup import near_duplicate_classes
from opslens.llm.packing import packed_sequences
from opslens.llm.passage_dedup import without_repeated_passages
from opslens.llm.quality import THRESHOLD, held_out, scored_documents, trained_network, training_labels
from opslens.llm.secret_scan import scanned_documents
from opslens.llm.sharding import shuffled_shards, stored_size
from opslens.llm.tables import table, written
from opslens.llm.vector_codes import coded_vectors, hex_code
from opslens.llm.vector_search import top_matches


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stands for each document's text, dropped copies included."""
    return duplicate_groups(table(spark, folder, "documents"))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packed_sequences(table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, next to its source's size and target."""
    return mixed_documents(table(spark, folder, "documents")).select(
        "record.doc_id", "size", F.col("shares")[0]["size"].alias("source_size"),
        F.col("shares")[0]["target"].alias("target"), (F.col("copies") * F.col("size")).alias("taken"),
    )


def shuffled_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in the 16 shuffled shards, with a checksum of its text."""
    text = F.coalesce("record.text", F.lit(""))
    return shuffled_shards(table(spark, folder, "documents"), shards=16).select(
        "record.doc_id", stored_size(text).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts and a checksum of the fixed patterns, and all spans."""
    found = scanned_documents(table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "opaque")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of each document, by a network trained without the held-out quarter."""
    documents = table(spark, folder, "documents")
    network = trained_network(documents, training_labels(table(spark, folder, "labels")))
    return (
        scored_documents(documents, network).select("record.doc_id", "score").withColumn("held_out", held_out())
        .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document and the document that stands for it."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def top_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by integer inner product for every fiftieth vector."""
    return top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def dialogue_perspectives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered for each of its participants as the assistant."""
    return perspectives(table(spark, folder, "conversations"))


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The code of each vector with its error, the error of all vectors of its label, and a checksum of the codebooks."""
    coded, codebooks = coded_vectors(table(spark, folder, "embeddings"))
    codes = written(coded.select("record.vec_id", "record.label", hex_code(F.col("code")).alias("code"), "error"), "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    entries = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(entries).alias("codebooks_sha256")
    )


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each document filter removes, per source, in every order of the five filters."""
    return filter_audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, with a checksum of the other words."""
    left = without_repeated_passages(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
