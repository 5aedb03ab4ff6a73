"""Jobs that map variant ids to rsids, detect ambiguous mappings and recover unmatched ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.values import ascii_lower, ascii_upper, all_not_null, fill_null
from varloom.functions.variants import build_variant_id, trimmable_prefix_length
from varloom.operators.components import connected_components
from varloom.operators.joins import join_lookup
from varloom.operators.keyed import KeyedJoin, JoinSide
from varloom.operators.lookups import (
    max_frequency_lookup,
    presence_lookup,
    with_variant_lookups,
)
from varloom.schema import LIST_FIELDS
from varloom.session import materialize
from varloom.sources.tables import Tables

_RSID_PATTERN = r"\Ars[0-9]{1,18}\z"


def annotate_rsids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each variant id's well-formed rsids in numeric order, to join to rsid-keyed studies.

    The lowest rsid is preferred. ``preferred_is_shared`` is true if it also maps to another variant.
    """
    tables = Tables(spark, tables_dir)
    crosswalk_df = _load_crosswalk_links(tables)
    id_counts_join = KeyedJoin(
        "rsid",
        JoinSide(crosswalk_df, "distinct"),
        JoinSide(crosswalk_df, "distinct", counted_as="ids"),
    )
    variant_ids_df = (
        tables["block_variants"].select("variant_id").where(all_not_null("variant_id"))
    )
    variant_rsids_df = KeyedJoin(
        "variant_id",
        JoinSide(variant_ids_df, "distinct"),
        JoinSide(id_counts_join.rows, like=crosswalk_df),
    ).rows
    rsid_number = F.substring("rsid", 3, 18).try_cast("bigint")
    rsid_entry = F.when(
        F.col("rsid").rlike(_RSID_PATTERN), F.struct(rsid_number, "rsid", "ids")
    )
    preferred = F.get("ranked", 0)
    # collect_list sorts by the grouping keys. Ids share long prefixes, so a leading hash key
    # speeds up comparisons.
    return (
        variant_rsids_df.groupBy(F.xxhash64("variant_id"), "variant_id")
        .agg(F.sort_array(F.collect_list(rsid_entry)).alias("ranked"))
        .select(
            "variant_id",
            F.col("ranked.rsid").alias("rsids"),
            preferred["rsid"].alias("preferred_rsid"),
            F.coalesce(preferred["ids"] > 1, F.lit(False)).alias("preferred_is_shared"),
        )
    )


def rsid_mapping_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each evidence rsid by whether the crosswalk maps it to one, many or no variants.

    Unmapped rsids that would match after trimming and lowercasing are marked 'fixable'.
    """
    tables = Tables(spark, tables_dir)
    crosswalk_df = _load_crosswalk_links(tables)
    evidence_df = (
        tables["regulatory_evidence"].select("rsid").where(all_not_null("rsid"))
    )
    mapped_df = with_variant_lookups(
        JoinSide(crosswalk_df, "distinct"),
        presence_lookup(tables["block_variants"], "is_listed"),
    )
    noncanonical_df = evidence_df.withColumn(
        "tidied", ascii_lower(F.trim("rsid"))
    ).where("tidied != rsid")
    rsid_lookup = JoinSide(crosswalk_df.selectExpr("rsid AS tidied"), "distinct")
    fixable_df = KeyedJoin(
        "tidied", JoinSide(noncanonical_df, "distinct"), rsid_lookup, how="inner"
    ).rows
    status = (
        F.when(F.col("mapped_ids") > 1, "ambiguous")
        .when(F.col("mapped_ids") == 1, "unique")
        .when(F.col("is_fixable"), "fixable")
        .otherwise("unmapped")
    )
    return (
        evidence_df.selectExpr("rsid", "true AS is_evidence")
        .unionByName(mapped_df.selectExpr("rsid", "true AS is_link", "is_listed"), True)
        .unionByName(fixable_df.selectExpr("rsid", "true AS is_fixable"), True)
        .groupBy("rsid")
        .agg(
            F.count("is_evidence").alias("evidence_rows"),
            F.count("is_link").alias("mapped_ids"),
            F.count("is_listed").alias("listed_ids"),
            F.max("is_fixable").alias("is_fixable"),
        )
        .where("evidence_rows > 0")
        .select(
            "rsid", "evidence_rows", "mapped_ids", "listed_ids", status.alias("status")
        )
    )


def identifier_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster variant ids into connected components, linked transitively by shared rsids."""
    crosswalk_df = _load_crosswalk_links(Tables(spark, tables_dir))
    # Link each variant to one hub variant per rsid to keep the edge count linear in crosswalk size.
    hub_lookup = JoinSide(
        crosswalk_df.withColumnRenamed("variant_id", "hub"), "greatest"
    )
    edges_df = KeyedJoin(
        "rsid", JoinSide(crosswalk_df, "distinct"), hub_lookup, how="inner"
    ).rows
    edges_df = materialize(
        edges_df.selectExpr("variant_id", "nullif(hub, variant_id) AS hub"), "links"
    )
    components_df = connected_components(edges_df.where(all_not_null("hub")))
    components_df = materialize(
        components_df.toDF("variant_id", "component"), "components"
    )

    # Count each rsid only at its hub, so it contributes exactly once to its cluster.
    rsid_count_lookup = JoinSide(edges_df.where("hub IS NULL"), counted_as="rsids")
    clusters_df = (
        with_variant_lookups(JoinSide(components_df), rsid_count_lookup)
        .groupBy("component")
        .agg(
            F.min("variant_id").alias("cluster_id"),
            F.count("*").alias("cluster_variants"),
            F.sum("rsids").alias("cluster_rsids"),
        )
    )
    return (
        edges_df.groupBy("variant_id")
        .agg(F.count("*").alias("rsids"))
        .join(
            join_lookup(components_df, clusters_df, ["component"]), "variant_id", "left"
        )
        .select(
            "variant_id",
            F.coalesce("cluster_id", "variant_id").alias("cluster_id"),
            fill_null("cluster_variants", 1),
            F.coalesce("cluster_rsids", "rsids").alias("cluster_rsids"),
        )
    )


def rescue_unmatched_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry the frequency lookup for variants whose original id has no match.

    The id is rebuilt from the normalized chromosome and alleles, then looked up as is ('cleaned')
    and with ref and alt swapped ('swapped'). A swapped match reports ``1 - af``.
    """
    tables = Tables(spark, tables_dir)
    frequencies_df = tables["allele_frequencies"]
    complete_df = (
        tables["block_variants"].where(all_not_null(*LIST_FIELDS)).select(*LIST_FIELDS)
    )
    match_flags_df = with_variant_lookups(
        JoinSide(complete_df, "distinct"), presence_lookup(frequencies_df, "is_known")
    )
    variants_df = materialize(
        _with_normalized_variant(match_flags_df.where("is_known IS NULL")).select(
            *LIST_FIELDS,
            build_variant_id("tidy_chrom", "tidy_pos", "ref", "alt").alias(
                "cleaned_id"
            ),
            build_variant_id("tidy_chrom", "tidy_pos", "alt", "ref").alias(
                "swapped_id"
            ),
        ),
        "unmatched",
    )
    candidate_ids = F.array_remove(
        F.array("cleaned_id", "swapped_id"), F.col("variant_id")
    )
    candidates_side = JoinSide(
        variants_df.select(F.explode(candidate_ids).alias("variant_id")), "distinct"
    )
    matched_df = with_variant_lookups(
        candidates_side, max_frequency_lookup(frequencies_df, "af"), how="inner"
    )
    matched_df = materialize(matched_df, "found")
    for match_kind in ("cleaned", "swapped"):
        lookup_df = matched_df.select(
            F.col("variant_id").alias(f"{match_kind}_id"),
            F.struct("af").alias(match_kind),
        )
        variants_df = join_lookup(variants_df, lookup_df, [f"{match_kind}_id"])
    has_cleaned_match = F.col("cleaned").isNotNull()
    has_swapped_match = F.col("swapped").isNotNull()
    return variants_df.select(
        *LIST_FIELDS,
        F.col("cleaned_id").alias("clean_id"),
        F.when(has_cleaned_match, "cleaned")
        .when(has_swapped_match, "swapped")
        .otherwise("none")
        .alias("match_kind"),
        F.when(has_cleaned_match, F.col("cleaned_id"))
        .when(has_swapped_match, F.col("swapped_id"))
        .alias("matched_id"),
        F.when(has_cleaned_match, F.col("cleaned.af"))
        .otherwise(1 - F.col("swapped.af"))
        .alias("af"),
    )


def _load_crosswalk_links(tables: Tables) -> DataFrame:
    columns = "rsid", "variant_id"
    return tables["rsid_crosswalk"].select(*columns).where(all_not_null(*columns))


def _with_normalized_variant(variants_df: DataFrame) -> DataFrame:
    """Add the normalized columns ``tidy_chrom``, ``tidy_pos``, ``ref`` and ``alt``.

    The chromosome gets a 'chr' prefix if missing. Alleles are uppercased and trimmed of shared
    padding bases, and the position is shifted to match.
    """
    alleles = ("ref", "alt")
    chrom = F.col("chrom")
    prefixed_chrom = F.when(chrom.startswith("chr"), chrom).otherwise(
        F.concat(F.lit("chr"), chrom)
    )
    return (
        variants_df.withColumns(
            {name: ascii_upper(f"{name}_allele") for name in alleles}
        )
        .withColumn("tail", trimmable_prefix_length(F.reverse("ref"), F.reverse("alt")))
        .withColumns(
            {name: F.left(name, F.length(name) - F.col("tail")) for name in alleles}
        )
        .withColumn("head", trimmable_prefix_length(F.col("ref"), F.col("alt")))
        .withColumns(
            {name: F.right(name, F.length(name) - F.col("head")) for name in alleles}
        )
        .withColumns(
            {"tidy_chrom": prefixed_chrom, "tidy_pos": F.col("pos") + F.col("head")}
        )
    )
