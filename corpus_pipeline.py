"""Pipeline that transforms raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last return the ``documents`` schema; extra columns are ignored. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.frames import StagingTables, materialize_table, read_table
from varloom.llm.language import fit_language_model, identify_languages
from varloom.llm.near_duplicates import drop_near_duplicates
from varloom.llm.packing import chunk_documents, pack_chunks
from varloom.llm.queries import build_standard_mix, training_vocabulary
from varloom.llm.repeats import remove_duplicate_substrings
from varloom.llm.tokens import with_token_counts

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MIN_LANGUAGE_SCORE = 0.5

# Fraction of input tokens retained in the mix. The remainder provides headroom for reweighting.
MIX_SHARE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently classified as one of the corpus's labelled languages.

    Texts that are null or contain no letters are also dropped. A null ``lang`` is filled with the
    predicted language.
    """
    scored_df = identify_languages(docs.select(COLUMNS), fit_language_model(docs))
    confident_df = scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE)
    return confident_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Clustering uses five-word shingles and a similarity threshold of 0.8. Duplicate rows collapse
    to one. Texts with no words never match another document and are retained.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring, and drop documents left with no words.

    Documents with nothing removed, including null and empty ones, pass through unchanged.
    """
    deduped_df = remove_duplicate_substrings(docs.select(COLUMNS))
    is_modified = F.col("n_removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    retained_df = deduped_df.where(~is_modified | F.col("text").rlike(r"\S"))
    return retained_df.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the domains, languages and sources that exceed their target weights.

    Documents are never truncated, and never oversampled because the corpus was just deduplicated.
    A null language or source forms its own group, and a null text counts as one token.
    """
    counted_df = with_token_counts(docs.select(COLUMNS), training_vocabulary())
    return build_standard_mix(counted_df, MIX_SHARE, max_epochs=1).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a 2,048-token sequence.

    A null or empty text is encoded as just the end-of-text token.
    """
    chunks_df = chunk_documents(docs, training_vocabulary())
    return pack_chunks(chunks_df.withColumn("ids_crc32", F.crc32("ids")))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = PIPELINE_STAGES
    with StagingTables() as staging:
        for name, stage in cleaning_stages:
            docs = staging.store(stage(spark, docs, sf_dir), name)
        return materialize_table(last_stage(spark, docs, sf_dir), last_name)
