"""Whole jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.byte_bpe import decoded_bytes, with_token_ids
from billfold.llm.clustering import cluster_vectors
from billfold.llm.decontaminate import hit_words, is_contaminated, with_benchmark_matches
from billfold.llm.embedding_dedup import near_duplicate_vectors
from billfold.llm.merkle import dataset_manifest, folded, record_digest
from billfold.llm.minhash import near_duplicates
from billfold.llm.packing import pack_documents
from billfold.llm.pii import KINDS, personal_data, train_tagger
from billfold.llm.quality import fit_quality_model, quality_score
from billfold.llm.sharding import shard_by_size
from billfold.llm.substring_dedup import remove_repeated_passages
from billfold.llm.suffix_dedup import remove_repeated_bytes
from billfold.llm.warc import archive_folder, read_archives, write_archives
from billfold.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by 3-word shingles at 85 percent?"""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=3, similarity_pct=85)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items?"""
    found = with_benchmark_matches(
        read_table(spark, tables_dir, "documents", ["doc_id", "text"]), read_table(spark, tables_dir, "benchmark")
    )
    matches = F.col("benchmark_matches")
    return found.select(
        "doc_id",
        matches["n_words"].alias("n_words"),
        hit_words(matches).alias("n_hit"),
        F.size(matches["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", matches["items"]), 256).alias("items_sha256"),
        is_contaminated(matches).alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good is each document, judged by labelled ones?  A third of the ids is held out of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).where(~held_out)
    score = quality_score(fit_quality_model(docs, labels), docs)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document cut into power-of-two training sequences; a checksum stands for the ids of each."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What personal data does each document hold, and where?"""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", personal_data(train_tagger(docs), docs).alias("found"))
    spans = F.col("found")

    def written(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["pattern"])
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(spans).alias("spans")
    )


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur elsewhere?"""
    cut = remove_repeated_bytes(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 20-word passages that occur earlier?"""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vectors of one label point the same way, at a cosine of 0.93 or more?"""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Documents dealt into shards of nearly equal bytes, with their slot in the shard."""
    placed = shard_by_size(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), shards)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives and read back: length, digest, and which repeat another's content."""
    archives = write_archives(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]), archive_folder(spark))

    def page(reference: str) -> Column:
        return F.regexp_extract(reference, "<urn:page:(-?[0-9]+)>", 1).cast("long")

    return read_archives(archives).select(
        page("record_id").alias("page_id"), "payload_bytes", F.substring_index("digest", ":", -1).alias("payload_digest"),
        "record_type", F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again; checksums stand for ids and bytes."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = with_token_ids(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), ranks)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(encoded, ranks), 256).alias("decoded_sha256"),
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, tried on originals and, for a seventh of the ids, on altered copies."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    altered = record_digest("doc_id", "source", "lang", F.col("n_chars").cast("long") + 1, "text")
    drawn = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    made = dataset_manifest(
        docs.withColumn("altered", F.when(drawn, altered)),
        record_digest("doc_id", "source", "lang", "n_chars", "text"),
        group_col="lang", order_col="doc_id", carry=["doc_id", "altered"],
    )
    beside = F.array_join(F.transform("steps", lambda s: s["sibling"]), "")
    return made.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        folded(F.coalesce("altered", "leaf"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings in 16 clusters, with the squared distance summed over each cluster and over all."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
    sums = found.vectors.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()  # a row per cluster
    total = sum(row["inertia"] for row in sums)
    written = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids.tolist()]
    clusters = spark.createDataFrame(
        [(row["cluster"], row["inertia"], total, written[row["cluster"]]) for row in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.vectors.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
