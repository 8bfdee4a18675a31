"""Queries that run each corpus operator on its full table, using the settings in ``recipe``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import byte_bpe, pii, recipe
from tillwatch.llm.exact_dedup import mark_duplicates
from tillwatch.llm.frames import lower_ascii, text_or_empty
from tillwatch.llm.neighbours import nearest_neighbours
from tillwatch.llm.quality import score_corpus
from tillwatch.llm.recipe import read_table
from tillwatch.llm.sharding import assign_shards, write_shards
from tillwatch.llm.simhash import near_duplicate_groups
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.url_filter import classify_urls, build_rule_table
from tillwatch.llm.vocabularies import read_piece_scores, read_merge_ranks
from tillwatch.session import new_scratch_path


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str = recipe.PIECE_VOCABULARY
) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), read_piece_scores(vocabulary)
    )
    return counts.select("doc_id", "source", "lang", "n_pre_tokens", "n_tokens")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(strings, ",")

    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ],
        F.sha2(serialize_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str = recipe.BYTE_VOCABULARY
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(docs, read_merge_ranks(vocabulary)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and the size of each document's exact-duplicate group."""
    digest = F.sha2(lower_ascii(text_or_empty("text")), 256)
    docs = read_table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    marked = mark_duplicates(docs, **recipe.EXACT_DEDUP_OPTIONS)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of every 20th embedding."""
    items = read_table(spark, data_dir, "embeddings")
    queries = items.filter(F.col("vec_id") % recipe.QUERY_MODULUS == 0)
    return nearest_neighbours(items, queries, recipe.N_NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    trusted = recipe.trusted_documents(read_table(spark, data_dir, "labels"))
    return score_corpus(read_table(spark, data_dir, "documents"), trusted).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= recipe.MIN_QUALITY).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards, and return each document's slot and shard."""
    sharded = assign_shards(
        read_table(spark, data_dir, "documents"), range(recipe.N_SHARDS)
    )
    return write_shards(sharded, new_scratch_path(spark, "shards")).select(
        "doc_id", "slot", "shard"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, recipe.URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    plan = recipe.build_mix_plan(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
