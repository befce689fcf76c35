"""Rule-based detection of spelling variants in street names and full addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    struct,
    to_json,
    when,
)

from deedflow.functions.addresses import ascii_upper, fold, has_postcode
from deedflow.operators.components import with_components
from deedflow.operators.joins import lookup
from deedflow.operators.near_matches import near_matches
from deedflow.schemas import ADDRESS_COLUMNS
from deedflow.sources.scratch import store

SPELLING_COLUMNS = (*ADDRESS_COLUMNS, "street", "town_city")


def find_street_variants(staging: DataFrame) -> DataFrame:
    """Suggest more frequent street spellings within two edits in the same postcode."""
    valid_addresses = staging.filter(has_postcode() & col("street").isNotNull())
    street_counts = valid_addresses.groupBy("postcode", ascii_upper("street")).count()
    return suggest_spellings(street_counts.toDF("place", "name", "rows")).toDF(
        "postcode",
        "street",
        "suggested_street",
        "edits",
        "street_rows",
        "suggested_rows",
    )


def suggest_spellings(name_counts: DataFrame) -> DataFrame:
    """Suggest a more frequent near match for each name, given `rows` per `place` and `name`.

    Candidates rank by highest row count, then lowest edit distance. A place's most frequent spelling
    needs no correction and its rarest cannot be suggested, so most places need no comparisons.
    """
    count_bounds = (
        name_counts.groupBy("place")
        .agg(F.min("rows").alias("fewest"), F.max("rows").alias("most"))
        .filter("fewest < most")
    )
    eligible_names = store(lookup(name_counts, count_bounds, ["place"], "inner"))
    possible_typos = eligible_names.filter("rows < most").select(
        "place", "name", "rows"
    )
    candidates = eligible_names.filter("rows > fewest").selectExpr(
        "place", "name AS suggestion", "rows AS suggested_rows"
    )
    rank = struct((-col("suggested_rows")).alias("rarity"), "edits", "suggestion")
    return (
        near_matches(possible_typos, candidates, ["place"], "name", "suggestion")
        .filter("suggested_rows > rows")
        .groupBy("place", "name", "rows")
        .agg(F.min(rank).alias("best"))
        .select("place", "name", "best.suggestion", "best.edits", "rows", "best.rarity")
        .withColumn("suggested_rows", -col("rarity"))
        .drop("rarity")
    )


def cluster_spellings(staging: DataFrame) -> DataFrame:
    """Cluster spellings of the same unit that share a postcode, or a street and town.

    Avoids pairwise comparison: each spelling has up to two match keys, and a cluster is a connected
    component of keys. Each postcode key is first contracted into one of its street keys, so the
    remaining graph has an edge only where a unit was recorded under two streets.
    """
    spelling_counts = staging.groupBy(*SPELLING_COLUMNS).count()
    normalized = spelling_counts.withColumns(
        {f"folded_{name}": fold(name) for name in SPELLING_COLUMNS}
    )
    spellings = store(
        normalized.select(
            *spelling_counts.columns,
            _unit_match_key("postcode").alias("postcode_key"),
            _unit_match_key("street", "town_city").alias("street_key"),
        )
    )
    with_both_keys = spellings.dropna(subset=["postcode_key", "street_key"])
    key_mapping = with_both_keys.groupBy("postcode_key").agg(
        F.min("street_key").alias("absorbed_by")
    )
    mapped = lookup(spellings, key_mapping, ["postcode_key"])

    node = coalesce(
        "absorbed_by", "street_key", "postcode_key", to_json(struct(*SPELLING_COLUMNS))
    )
    edges = mapped.select("absorbed_by", "street_key").dropna()
    members = with_components(
        mapped.withColumn("node", node), "node", edges, "cluster_id"
    )
    members = store(members.select(*spelling_counts.columns, "cluster_id"))
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), F.sum("count").alias("cluster_rows")
    )
    return lookup(members.drop("count"), cluster_sizes, ["cluster_id"])


def _unit_match_key(*location_cols: str) -> Column:
    """Build a normalized location, house and flat key; null if the location or house is missing."""
    required = [f"folded_{name}" for name in (*location_cols, "paon")]
    has_required_keys = expr(" AND ".join(f"{name} != ''" for name in required))
    return when(has_required_keys, concat_ws("|", *required, "folded_saon"))
