"""Predefined ``(spark, folder)`` queries that apply one operator to a whole corpus.

Large outputs such as texts and token ids are reported as SHA-256 digests, so that two runs can be
compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm import bpe, chat, mixing, ngram_join, secret_scan, simhash, toxicity
from ledgerfold.llm.clustering import summarize_clusters, fit_centroids
from ledgerfold.llm.documents import DOC_KEY, WrappedDocuments, to_doc_id
from ledgerfold.llm.exact_dedup import DigestIndex
from ledgerfold.llm.line_dedup import dedup_lines
from ledgerfold.llm.neighbours import with_next_value
from ledgerfold.llm.shuffles import materialize
from ledgerfold.llm.spot_signatures import (
    SpotSignatureConfig,
    cluster_by_signatures,
    fingerprint,
    signature_similarity,
)
from ledgerfold.llm.substring_dedup import remove_repeats
from ledgerfold.llm.token_alignment import align_tokens, with_support

#: Source weights cycle through 3, 1 and 2, with a total budget of 1.5 times the corpus size.
STANDARD_MIX = mixing.MixConfig(weights=(3, 1, 2), total_share=1.5, max_epochs=2)

#: DuckDB SQL equivalent of :func:`exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       text_sha256
FROM digests
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY length DESC, doc_id NULLS LAST)
"""

#: DuckDB SQL equivalent of :func:`shingle_components`, using all-pairs overlap counts.
SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS length, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(length - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit a classifier chain on the folder's labels: two toxicity categories, then overall toxicity."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    return toxicity.fit_toxicity(docs, labels, kinds=2)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each document's lines that are within one edit per ten characters of an earlier line."""
    return dedup_lines(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "bigint(n_lines) AS n_lines",
        "bigint(size(exact_repeats)) AS n_exact_repeats",
        "bigint(size(near_repeats)) AS n_near_repeats",
        "text",
    )


def fingerprint_report(
    docs: DataFrame, config: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Return the fingerprints of each row's ``text`` and ``edited`` text, and their similarity.

    ``near_next`` is the similarity to the next document in descending id order, and
    ``component_id`` is the row's cluster in the corpus. Null texts are treated as empty, null ids
    sort last, and duplicate rows are adjacent.
    """
    texts = WrappedDocuments(docs, edited=F.expr("nvl(edited, '')")).rows
    original = F.col("signatures")
    edited = F.col("edited_signatures")
    signatures_df = texts.withColumns(
        {
            "signatures": config.signatures(F.col("text")),
            "edited_signatures": config.signatures(F.col("edited")),
        }
    ).select(
        *DOC_KEY,
        "signatures",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(original).alias("fingerprint"),
        fingerprint(edited).alias("edited_fingerprint"),
        signature_similarity(original, edited).alias("near_edited"),
    )
    signatures_df = materialize(signatures_df, "signatures")
    clusters = materialize(cluster_by_signatures(signatures_df), "classes")
    compared = with_next_value(signatures_df, "signatures").withColumn(
        "near_next", signature_similarity(original, F.col("next"))
    )
    metric_columns = compared.drop(*DOC_KEY, "signatures", "next").columns
    return compared.join(clusters, DOC_KEY).select(
        to_doc_id("doc_no").alias("doc_id"),
        *metric_columns,
        to_doc_id("keep_no").alias("component_id"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    mix_plan = mixing.plan_mix(read_table(spark, folder, "documents"), STANDARD_MIX)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's per-category probabilities and whether it is flagged as toxic."""
    model = train_toxicity_model(spark, folder)
    score_exprs = (
        f"toxicity.{category} AS {category}_score" for category in model.categories
    )
    scored = model.score(read_table(spark, folder, "documents"))
    return scored.selectExpr("doc_id", "is_toxic", *score_exprs)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and report per-document statistics.

    Duplicate passages of over 50 words are often shorter than that, so they are counted separately.
    Both kinds of duplicate set ``has_repeats`` and are removed from ``text``.
    """
    return remove_repeats(
        read_table(spark, folder, "documents"), min_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "size(removed_spans) > 0 OR n_passage_words > 0 AS has_repeats",
        "n_passage_words",
        "text",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the representative of its exact duplicates, ignoring whitespace."""
    flagged = DigestIndex.temporary(spark).admit(read_table(spark, folder, "documents"))
    return flagged.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, folder, "documents"), packed=True, round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Compute control totals from the training examples of every conversation."""
    short_examples, long_examples = chat.expand_replies_by_length(
        turns, keep_unanswered=True
    )
    return chat.compute_control_totals(short_examples).union(
        chat.compute_control_totals(long_examples)
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with match counts per pattern."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and report how frequent its links are."""
    aligned = align_tokens(read_table(spark, folder, "documents"))
    base_columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    digest_expr = "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    support_df = with_support(
        aligned.selectExpr(*base_columns, digest_expr, "pairs", "pair_links")
    )
    return support_df.select(*base_columns, "n_best", "count_sum", "groups_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid embedding to one of eight clusters and report distance and inertia."""
    vectors = read_table(spark, folder, "embeddings")
    centroids = fit_centroids(vectors)
    assigned = materialize(
        centroids.assign(vectors).select("vec_id", "cluster", "distance"), "clusters"
    )
    return assigned.join(
        F.broadcast(summarize_clusters(assigned, centroids)), "cluster"
    ).selectExpr(
        *assigned.columns,
        "cluster_inertia",
        "inertia",
        "sha2(centroid, 256) AS centroid_sha256",
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    similarity = ngram_join.SimilarityConfig(shingle_words=3, threshold=0.9)
    clustered = ngram_join.near_duplicates(
        read_table(spark, folder, "documents"), similarity
    )
    return clustered.select("doc_id", "n_shingles", "component_id")
