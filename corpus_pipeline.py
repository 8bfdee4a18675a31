"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve their input columns, including any extra ones. Null text is treated as empty, null
and duplicate ids are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import byte_bpe, recipe
from tillwatch.llm.exact_dedup import drop_duplicates
from tillwatch.llm.frames import text_or_empty
from tillwatch.llm.mixing import apply_mix
from tillwatch.llm.quality import drop_low_quality
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.llm.vocabularies import read_merge_ranks
from tillwatch.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. Keep all if there are no trusted labels."""
    trusted_df = recipe.trusted_documents(recipe.read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, trusted_df, recipe.MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_duplicates(docs, **recipe.EXACT_DEDUP_OPTIONS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document 0 to 3 times."""
    return apply_mix(docs, recipe.build_mix_plan(docs), recipe.mix_sampling_spec())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with ``token_ids``, ``n_tokens`` and a ``round_trips`` lossless-decode flag."""
    encoded_df = byte_bpe.round_trip(docs, read_merge_ranks(recipe.BYTE_VOCABULARY))
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "round_trips": F.col("decoded") == text_or_empty("text").cast("binary"),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "packed_ids", "decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
