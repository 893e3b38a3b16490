"""The operators over whole tables in a folder: ``<folder>/documents.parquet``, ``embeddings``, ``pages``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexfire.llm import language_model, posting_lists
from hexfire.llm.alignment import align
from hexfire.llm.bit_planes import cluster_vectors
from hexfire.llm.exact_search import exact_top_k
from hexfire.llm.language import fit, held_out, language_of
from hexfire.llm.near_duplicates import near_duplicates
from hexfire.llm.packing import pack, token_pieces
from hexfire.llm.phrase_index import build_index, find_phrases
from hexfire.llm.piece_sampling import sample_segmentations
from hexfire.llm.repeated_text import remove_repeated_text
from hexfire.llm.tables import saved
from hexfire.llm.token_files import read_token_files, write_token_files
from hexfire.llm.tokens import vocabulary
from hexfire.llm.url_rules import declared_links, judge
from hexfire.llm.vectors import whole_vectors
from hexfire.session import run_dir
from hexfire.sources.tables import read_table

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are similar by 0.85 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, percent=85)


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses if strings of 50 bytes stay only in the first document that has them."""
    cut = remove_repeated_text(read_table(spark, folder, "documents").select("doc_id", "text"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and tells from them where each document lies."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"), end=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), end=2, size=1024)
    return pack(saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), size=1024)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    found = docs.select("doc_id", "held_out", language_of(F.col("text"), fit(docs.where("NOT held_out"))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in whole 256ths."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    whole = saved(vectors.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * 256).cast("double"))), "vectors")
    return exact_top_k(whole.where("vec_id % 50 = 0"), whole, k=5)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth one, by inner product."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings")).where(F.exists("embedding", lambda x: x != 0))
    return posting_lists.nearest(vectors.where("vec_id % 20 = 0"), vectors, posting_lists.fit(vectors, k=20), k=20)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a word model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    kept = held_out(F.col("doc_id"), folds=7, fold=2)
    model, counts = language_model.fit(docs.where(~kept))
    return language_model.score(docs, model, counts).select(
        "doc_id", kept.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages ``URL_RULES`` allow or block, by themselves or through an alias."""
    pages = read_table(spark, folder, "pages")
    return judge(pages, URL_RULES, declared_links(pages))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct random segmentations of each document, with a checksum of their piece ids."""
    samples = sample_segmentations(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"), k=2)
    return samples.select("doc_id", "rank", "log_probability", "inclusion", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all vectors in whole 1024ths, with each cluster's summed distances and its centroid's hash."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"), k=8, rounds=10, seed=3, scale=1024)
    found = saved(found, "clusters")
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(c, sums[c], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c in sums]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut each document, and how their tokens overlap."""
    found = align(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"), "n_group_links")


def benchmark_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold runs of ten words of the benchmark's items, and how many of their words are in them."""
    found = find_phrases(build_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"), length=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )
