"""Production settings for the corpus operators, shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.frames import lower_ascii, text_or_empty, word_count
from tillwatch.llm.mixing import SamplingSpec, cyclic_weights, plan_mix
from tillwatch.llm.url_filter import ALLOW, BLOCK

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"

MIN_QUALITY = 0.3
HOLDOUT_MODULUS = 5

# Deduplicate ignoring ASCII case, and keep the latest document (the largest id).
EXACT_DEDUP_OPTIONS = {"normalise": lower_ascii, "stable_id": F.bitwise_not}

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3

N_SHARDS = 64
N_NEIGHBOURS = 20
QUERY_MODULUS = 20

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document's label is held out for evaluating the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Return the documents labelled high quality, excluding the holdout set."""
    return labels.filter((F.col("quality") == 1) & ~is_held_out())


def mix_sampling_spec() -> SamplingSpec:
    """Build a spec that sizes documents by word count and prefers few digits and symbols."""
    text = text_or_empty("text")
    n_non_alpha = F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]"))
    return SamplingSpec(
        size=word_count(text), quality=1 - n_non_alpha / (F.length(text) + 1)
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a weighted source mix whose budget is the total word count of ``docs``."""
    weights = cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    return plan_mix(docs, weights, mix_sampling_spec(), max_epochs=MAX_EPOCHS)
