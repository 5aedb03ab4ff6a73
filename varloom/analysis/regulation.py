"""Analyses of regulatory elements: activity, proximity and overlapping variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.functions.profiles import count_shared_slots, slots_to_profile
from varloom.functions.values import all_not_null, fill_null
from varloom.operators.coverage import Coverage
from varloom.operators.intervals import join_covering, filter_valid_intervals
from varloom.operators.keyed import JoinSide
from varloom.operators.lookups import (
    max_evidence_lookup,
    max_frequency_lookup,
    with_variant_lookups,
)
from varloom.operators.names import collect_distinct_names
from varloom.operators.running import running_max, running_min, with_running_aggregates
from varloom.operators.sweeps import count_covered_bases
from varloom.operators.variants import select_distinct_non_null
from varloom.schema import (
    DEFAULT_FREQUENCY,
    ENHANCER_LABELS,
    EVIDENCE_FLAGS,
    INTERVAL_COLUMNS,
    PROMOTER_LABEL,
    SITE_COLUMNS,
    VARIANT_COLUMNS,
)
from varloom.session import materialize
from varloom.sources.tables import Tables


def nearest_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each site's nearest element and distance to the nearest promoter, with no range limit.

    Sites and element ends are sorted by position within each chromosome. The nearest element is
    either the last to end before the site or the first to start among the remaining elements.
    """
    tables = Tables(spark, tables_dir)
    element_ends_df = filter_valid_intervals(
        tables["regulatory_elements"]
    ).withColumnRenamed("end_pos", "pos")
    sites_df = (
        tables["block_variants"]
        .where(all_not_null(*SITE_COLUMNS))
        .select(*SITE_COLUMNS)
    )
    is_promoter = F.col("ccre_label") == PROMOTER_LABEL
    positions_df = (
        element_ends_df.select(*SITE_COLUMNS, "start_pos", "ccre_label")
        .unionByName(sites_df, allowMissingColumns=True)
        .groupBy(*SITE_COLUMNS)
        .agg(
            F.bool_or(F.col("start_pos").isNull()).alias("is_site"),
            F.min("start_pos").alias("start"),
            F.min(F.when(is_promoter, F.col("start_pos"))).alias("promoter_start"),
        )
    )
    pos = F.col("pos")
    element = F.when(F.col("start").isNotNull(), F.struct("start", pos.alias("end")))
    neighbours_df = with_running_aggregates(
        positions_df,
        ["chrom"],
        ["pos"],
        behind=running_max(
            F.when(F.col("start").isNotNull(), F.struct(pos.alias("end"), "start"))
        ),
        ahead=running_min(element).from_the_end(),
        promoter_behind=running_max(F.when(F.col("promoter_start").isNotNull(), pos)),
        promoter_ahead=running_min("promoter_start").from_the_end(),
    ).withColumns(
        {
            "ahead": F.least("ahead", element),
            "promoter_ahead": F.least("promoter_ahead", "promoter_start"),
        }
    )
    nearest = F.least(
        _candidate_struct("behind", pos - F.col("behind.end")),
        _candidate_struct("ahead", _downstream_distance(F.col("ahead.start"))),
    )
    promoter_distance = F.least(
        pos - F.col("promoter_behind"), _downstream_distance(F.col("promoter_ahead"))
    )
    return neighbours_df.where("is_site").select(
        *SITE_COLUMNS,
        *(
            nearest[field].alias(f"element_{field}")
            for field in ("start", "end", "distance")
        ),
        promoter_distance.alias("promoter_distance"),
    )


def _downstream_distance(start: Column) -> Column:
    """Return the distance to an element ending at or after the site, or 0 if it covers the site."""
    return F.when(start < F.col("pos"), 0).otherwise(start - F.col("pos") + 1)


def _candidate_struct(element_col: str, distance: Column) -> Column:
    candidate = F.struct(
        distance.alias("distance"), f"{element_col}.start", f"{element_col}.end"
    )
    return F.when(F.col(element_col).isNotNull(), candidate)


def element_cell_type_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise chromatin accessibility and conservation for each element.

    Reports the number of cell types in which the element is open, the cell type covering the most
    bases, and the number of conserved bases.
    """
    tables = Tables(spark, tables_dir)
    num_cell_types = len(tables.cell_types)
    coverage = tables.coverage([*tables.cell_types, "RoCC"])
    activity_df = (
        count_covered_bases(tables["regulatory_elements"], coverage)
        .selectExpr(
            *INTERVAL_COLUMNS,
            f"filter(overlaps, entry -> entry.slot < {num_cell_types}) AS cells",
            f"filter(overlaps, entry -> entry.slot = {num_cell_types}) AS conserved",
        )
        .withColumn("top_bases", F.array_max("cells.depth"))
        .withColumn(
            "top_place", F.expr("int(array_position(cells.depth, top_bases)) - 1")
        )
        .withColumn("slot", F.get("cells.slot", "top_place"))
        .withColumn("conserved_bases", F.get("conserved.depth", 0))
    )
    return coverage.named(activity_df, "top_track").select(
        *INTERVAL_COLUMNS,
        F.size("cells").alias("open_cell_types"),
        "top_track",
        fill_null("top_bases", 0),
        fill_null("conserved_bases", 0),
    )


def link_enhancers_to_promoters(
    spark: SparkSession,
    tables_dir: str,
    reach: int = 100_000,
    min_shared: int = 3,
    min_jaccard: float = 0.5,
) -> DataFrame:
    """Pair promoters with enhancers that start within ``reach`` bases and share open cell types.

    Uses a set similarity join with prefix filtering: two sets can meet the thresholds only if they
    share one of the rarest few cell types of each. Joining on those cell types as well as on
    position prunes most nearby pairs.
    """
    tables = Tables(spark, tables_dir)
    label = F.col("ccre_label")
    elements_df = tables["regulatory_elements"].where(
        label.isin(PROMOTER_LABEL, *ENHANCER_LABELS)
    )
    roles_df = elements_df.select(
        *INTERVAL_COLUMNS, (label == PROMOTER_LABEL).alias("is_promoter")
    ).distinct()
    active_df = materialize(
        count_covered_bases(elements_df, tables.coverage(tables.cell_types))
        .select(*INTERVAL_COLUMNS, F.col("overlaps.slot").alias("cells"))
        .where(F.size("cells") >= min_shared)
        .join(roles_df, list(INTERVAL_COLUMNS)),
        "active-elements",
    )
    slots = len(tables.cell_types)
    prefixes_df = explode_prefix_cells(active_df, slots, min_shared, min_jaccard)
    promoter_windows_df = prefixes_df.where("is_promoter").select(
        "chrom",
        (F.col("start_pos") - reach - 1).alias("start_pos"),
        (F.col("start_pos") + reach).alias("end_pos"),
        *_prefixed_columns("promoter"),
    )
    enhancers_df = prefixes_df.where("NOT is_promoter").select(
        "chrom", F.col("start_pos").alias("pos"), *_prefixed_columns("enhancer")
    )
    coordinate_cols = [
        "promoter_start",
        "promoter_end",
        "enhancer_start",
        "enhancer_end",
    ]
    intersection_size = count_shared_slots(
        "promoter_profile", "enhancer_profile", slots
    )
    union_size = F.col("promoter_size") + F.col("enhancer_size") - intersection_size
    same_cell_type = F.col("promoter_cell") == F.col("enhancer_cell")
    return (
        join_covering(
            enhancers_df,
            promoter_windows_df,
            condition=same_cell_type,
            bits=reach.bit_length(),
        )
        .where("promoter_start != enhancer_start OR promoter_end != enhancer_end")
        .where(
            (intersection_size >= min_shared)
            & (intersection_size >= min_jaccard * union_size)
        )
        .withColumns(
            {
                "shared_cell_types": intersection_size,
                "jaccard": intersection_size / union_size,
            }
        )
        .select("chrom", *coordinate_cols, "shared_cell_types", "jaccard")
        .distinct()
    )


def explode_prefix_cells(
    active_df: DataFrame, slots: int, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Explode each element into one row per ``cell`` in its prefix, for use as a join key.

    The prefix holds every cell type that could be the rarest one shared with a matching element.
    """
    slot_counts = dict(
        active_df.select(F.explode("cells")).groupBy("col").count().collect()
    )
    frequencies = F.lit([slot_counts.get(slot, 0) for slot in range(slots)]).cast(
        "array<bigint>"
    )
    sorted_cells = F.sort_array(
        F.transform("cells", lambda c: F.struct(frequencies[c], c.alias("slot")))
    )
    size = F.size("cells")
    min_overlap = F.greatest(F.ceil(min_jaccard * size), F.lit(min_shared))
    cell = F.explode(F.slice(sorted_cells["slot"], 1, size - min_overlap + 1))
    return active_df.withColumns(
        {"size": size, "profile": slots_to_profile("cells", slots)}
    ).select(*INTERVAL_COLUMNS, "is_promoter", "size", "profile", cell.alias("cell"))


def _prefixed_columns(prefix: str) -> list[Column]:
    columns = ("start_pos", "end_pos", "size", "profile", "cell")
    return [
        F.col(name).alias(f"{prefix}_{name.removesuffix('_pos')}") for name in columns
    ]


def element_variant_sets(
    spark: SparkSession, tables_dir: str, rare_below: float = 0.01
) -> DataFrame:
    """Group rare variants by element into sets of at least two for association tests.

    Variants with unknown frequency are treated as rare.
    """
    tables = Tables(spark, tables_dir)
    variants_df = select_distinct_non_null(tables["block_variants"], *VARIANT_COLUMNS)
    elements_df = select_distinct_non_null(
        tables["regulatory_elements"], *INTERVAL_COLUMNS
    )
    overlaps_side = JoinSide(
        materialize(join_covering(variants_df, elements_df), "in-elements")
    )
    sorted_variants = F.sort_array(F.collect_list(F.struct("pos", "variant_id")))
    return (
        with_variant_lookups(
            overlaps_side, max_frequency_lookup(tables["allele_frequencies"], "af")
        )
        .withColumn("af", fill_null("af", DEFAULT_FREQUENCY))
        .where(F.col("af") < rare_below)
        .groupBy(*INTERVAL_COLUMNS)
        .agg(
            F.count("*").cast("int").alias("variants"),
            sorted_variants["variant_id"].alias("variant_ids"),
            F.sum("af").alias("total_frequency"),
        )
        .where(F.col("variants") >= 2)
    )


def frequency_spectrum_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the binned minor allele frequency distribution for each element class."""
    tables = Tables(spark, tables_dir)
    maf = F.least("af", 1 - F.col("af"))
    maf_bin = (
        F.when(maf.isNull(), "unknown")
        .when(maf == 0, "absent")
        .when(maf < 0.001, "very_rare")
        .when(maf < 0.01, "rare")
        .when(maf < 0.05, "low")
        .otherwise("common")
    )
    label_total = F.sum("variants").over(Window.partitionBy("ccre_label"))
    return (
        _explode_by_ccre_label(
            tables, max_frequency_lookup(tables["allele_frequencies"], "af")
        )
        .groupBy("ccre_label", maf_bin.alias("maf_bin"))
        .agg(F.count("*").alias("variants"))
        .withColumn("label_share", F.col("variants") / label_total)
    )


def evidence_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the variants supported by each type of experimental evidence, per element class."""
    tables = Tables(spark, tables_dir)
    evidence_df = tables["regulatory_evidence"].withColumn("reached", F.lit(True))
    evidence_lookup = max_evidence_lookup(
        evidence_df, tables["rsid_crosswalk"], "reached", *EVIDENCE_FLAGS
    )
    return (
        _explode_by_ccre_label(tables, evidence_lookup)
        .groupBy("ccre_label")
        .agg(
            F.count("*").alias("variants"),
            F.count("reached").alias("with_evidence"),
            F.count_if("chip").alias("with_chip"),
            F.count_if("chromatin_accessibility").alias("with_accessibility"),
            F.count_if("qtl").alias("with_qtl"),
            F.count_if("pwm").alias("with_pwm"),
        )
        .withColumn("qtl_rate", F.try_divide("with_qtl", "with_evidence"))
    )


def _explode_by_ccre_label(tables: Tables, lookup: JoinSide) -> DataFrame:
    """Join distinct variants to ``lookup`` and return one row per overlapping ``ccre_label``.

    Variants with no overlapping label are labelled 'none'.
    """
    variants_df = tables["block_variants"]
    elements_df = tables["regulatory_elements"]
    label_coverage = Coverage.of_tracks(
        elements_df, collect_distinct_names(elements_df, "ccre_label"), "ccre_label"
    )
    annotated_df = with_variant_lookups(
        JoinSide(
            label_coverage.slot_lists(variants_df, VARIANT_COLUMNS), like=variants_df
        ),
        lookup,
    )
    labelled_df = label_coverage.named(
        annotated_df.withColumn("slot", F.explode_outer("slots")), "ccre_label"
    )
    return labelled_df.withColumn("ccre_label", fill_null("ccre_label", "none"))
