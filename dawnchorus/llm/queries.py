"""Report queries that each run one operator on a full table in a folder, with production settings.

The ``.sql`` files next to this module are DuckDB equivalents of some of the reports and are only
run by tests.
"""

from collections.abc import Callable
from hashlib import sha256
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.llm.clustering import cluster_vectors
from dawnchorus.llm.corpus import read_corpus, materialise, word_count
from dawnchorus.llm.exact_dedup import find_exact_duplicates
from dawnchorus.llm.jaccard_join import find_similar_groups
from dawnchorus.llm.licenses import scan_licenses
from dawnchorus.llm.mixing import plan_mix, round_robin_weights
from dawnchorus.llm.packing import pack_documents
from dawnchorus.llm.quality import score_quality
from dawnchorus.llm.substring_dedup import remove_repeated_spans
from dawnchorus.llm.tokens import resolve_tokenizer_path
from dawnchorus.llm.top_k import quantise, top_k
from dawnchorus.llm.vector_codes import fit_codebooks
from dawnchorus.llm.vector_dedup import find_near_duplicate_vectors
from dawnchorus.llm.vectors import is_finite, saturating_sum
from dawnchorus.operators.joins import lookup_join

MIX_CONFIG = {"weigh": round_robin_weights([3, 1, 2]), "epochs": 1.5, "max_epochs": 2}
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4096


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_corpus(spark, folder)
    doc_sizes = materialise(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    return plan_mix(doc_sizes, size=F.col("size"), **MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    docs = read_corpus(spark, folder)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_LENGTH, checksum
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case and keeping the largest id."""
    return find_exact_duplicates(read_corpus(spark, folder), keep="largest").drop(
        "text_key"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words that substring deduplication removes per document and hash the rest."""
    deduplicated = remove_repeated_spans(
        read_corpus(spark, folder).select("doc_id", "text"), window=13
    )
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r" \s+|[\x09-\x0D]\s*", " "
    )
    digest = F.sha2(F.trim(normalised_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents with Jaccard similarity >= 0.85 on four-word shingles."""
    groups = find_similar_groups(
        read_corpus(spark, folder), shingle_words=4, threshold=0.85
    )
    return groups.drop("text_key")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag from a model fitted on the corpus."""
    return score_quality(read_corpus(spark, folder)).select(
        "doc_id", "quality_score", "kept"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document (null if none) and the matching notices."""
    return scan_licenses(read_corpus(spark, folder)).select(
        "doc_id",
        F.nullif(F.array_join("licenses", ","), F.lit("")).alias("licenses"),
        F.size("license_matches").alias("n_matches"),
        F.array_max("license_matches.containment").alias("containment"),
        F.to_json("license_matches").alias("matches"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector id divisible by 100."""
    vectors = quantise(read_corpus(spark, folder, "embeddings"), scale=1024)
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to one of 16 clusters and report inertia and a digest of its centroid."""
    clustering = cluster_vectors(
        read_corpus(spark, folder, "embeddings"), clusters=16, dimensions=64
    )
    clusters = materialise(clustering.clusters)
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clusters.agg(saturating_sum("inertia")).scalar().alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "digest"
        ),
    )
    return lookup_join(
        clustering.members, cluster_stats, "cluster", spread_by="vec_id"
    ).selectExpr(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "digest AS centroid_sha256",
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return 16-byte vector codes, quantisation error per vector and label, and a codebook hash."""
    embeddings = read_corpus(spark, folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(embeddings, parts=16, entries=64)
    # Wrap the label in a struct to make the join null-safe.
    encoded = codebooks.encode(embeddings.filter(is_finite())).withColumn(
        "label", F.struct("label")
    )
    encoded = materialise(encoded.drop("embedding"))
    label_errors = encoded.groupBy("label").agg(
        saturating_sum("error").alias("label_error")
    )
    digest = sha256(",".join(map(str, codebooks.entries.flat)).encode()).hexdigest()
    return lookup_join(encoded, label_errors, "label", spread_by="vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches (cosine similarity >= 0.9) and group; keep the smallest id."""
    return find_near_duplicate_vectors(
        read_corpus(spark, folder, "embeddings"), threshold=0.9
    )


def build_report_sql(report: Callable) -> str:
    """Load a report's equivalent DuckDB query, which covers the columns expressible in SQL."""
    return files(__package__).joinpath(f"{report.__name__}.sql").read_text("utf-8")
