"""Jobs that run each corpus operator over a full input table with standard settings.

The input folder contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet. Large
outputs, such as token ids, are returned as checksums.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.extraction import extract_main_text
from varloom.llm.frames import materialize_table, read_table
from varloom.llm.language import fit_language_model, identify_languages
from varloom.llm.mixing import MixLevel, mix_documents
from varloom.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from varloom.llm.packing import chunk_documents, pack_chunks
from varloom.llm.quality_model import fit_quality_model, score_quality
from varloom.llm.quality_rules import apply_quality_rules, fit_wording_model
from varloom.llm.records import read_records, write_records
from varloom.llm.repeats import remove_duplicate_substrings
from varloom.llm.search import quantize, find_top_k_matches
from varloom.llm.tokens import Vocabulary, with_token_counts
from varloom.session import new_shared_path

# The standard mix: the sources in each domain, and the target weights of domains and languages.
# Sources are weighted equally within a domain and language. Unlisted sources default to "web".
DOMAINS = {
    "books": ("src10", "src11", "src12", "src13", "src14"),
    "news": ("src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
STANDARD_MIX_LEVELS = (
    MixLevel("domain", {"web": 0.45, "books": 0.25, "news": 0.15, "science": 0.15}),
    MixLevel("lang", {"en": 0.49, "de": 0.17, "es": 0.17, "fr": 0.17}, default=0.02),
    MixLevel("source"),
)


def training_vocabulary(tokenizers: str | None = None) -> Vocabulary:
    """Return the byte-level BPE vocabulary used for mix token counts and sequence packing."""
    return Vocabulary.named("byte_bpe_50k.json", end_id=0, folder=tokenizers)


def build_standard_mix(
    token_counts: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Mix rows by ``STANDARD_MIX_LEVELS``, targeting ``share`` times their total ``n_tokens``."""
    source_domains = (
        (source, domain) for domain, sources in DOMAINS.items() for source in sources
    )
    domain = F.coalesce(
        F.create_map(*map(F.lit, chain(*source_domains)))[F.col("source")], F.lit("web")
    )
    token_counts = materialize_table(
        token_counts.withColumn("domain", domain), "counted"
    )
    total_tokens = token_counts.agg(F.sum("n_tokens")).first()[0] or 0
    return mix_documents(
        token_counts, STANDARD_MIX_LEVELS, round(share * total_tokens), max_epochs
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = chunk_documents(
        read_table(spark, folder, "documents"), training_vocabulary(tokenizers)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_records(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as binary records of word-level token ids, then read back a summary."""
    output = output or new_shared_path(spark, "records")
    vocabulary = Vocabulary.named("word_bpe_49k.json", end_id=1, folder=tokenizers)
    write_records(read_table(spark, folder, "documents"), output, vocabulary)
    return (
        read_records(spark, output).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the top 20 matches of each one whose id is divisible by 20."""
    vectors = quantize(read_table(spark, folder, "embeddings"), scale=64)
    return find_top_k_matches(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def mixed_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Build the standard mix at full corpus size, upsampling small sources for up to two epochs."""
    docs = read_table(spark, folder, "documents")
    token_counts = with_token_counts(docs, training_vocabulary(tokenizers))
    token_counts = token_counts.select("doc_id", "lang", "source", "n_tokens")
    return build_standard_mix(token_counts, share=1.0, max_epochs=2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_wording_model(docs, read_table(spark, folder, "labels"))
    return apply_quality_rules(docs, model).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 200-byte substrings; return per-document counts and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    n_spans = F.size("spans").cast("long")
    digest = F.sha2("kept", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
