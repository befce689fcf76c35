"""Unsupervised probabilistic record linkage of address spellings.

Implements Fellegi and Sunter (1969): compare candidate pairs field by field, and estimate the
probability of each outcome among true matches by expectation-maximisation (EM). Neighbours agree on
nearly every field, so, following Winkler (1993), each kind of near miss has its own latent class.

Blocking rules generate the candidate pairs. Dwelling rules block on location, house and flat, so
block size does not grow with the dataset, and all pairs within a block are compared. Blocks that
are still oversized are tiled to spread their pairs across tasks. Broad rules also match neighbours
and same-named streets. Their members are compared with the block's most frequent spelling, which
supplies the near misses for training.

Names can match without a shared canonical form. Each pair of house names within two edits in one
location forms an extra building block, and each such pair of flat names an extra dwelling block.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    levenshtein,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from deedflow.functions.addresses import fold
from deedflow.operators.components import with_components
from deedflow.operators.joins import lookup, split_by_keys
from deedflow.operators.near_matches import MAX_EDITS, find_near_pairs
from deedflow.plans.addresses.spellings import SPELLING_COLUMNS, suggest_spellings
from deedflow.sources.inputs import create_control_table
from deedflow.sources.scratch import store

_COMPARISON_OUTCOMES = ("same", "similar", "missing", "different")

# Prior probability of each comparison outcome for a field that is the same in both spellings,
# different, or different but similar.
_SAME_PRIOR = (0.85, 0.05, 0.05, 0.05)
_DIFFERENT_PRIOR = (0.0, 0.01, 0.09, 0.9)
_SIMILAR_PRIOR = (0.0, 0.9, 0.01, 0.09)
# Postcodes in different towns are rarely similar.
_DISTANT_PRIOR = (0.0, 0.001, 0.099, 0.9)

# Latent classes and their defining fields. The rates of those fields are held fixed so that a class
# cannot drift into modelling true matches. All other rates and the class sizes are estimated.
_PAIR_CLASSES = {
    "one property": {},
    "neighbours": {"paon": _DIFFERENT_PRIOR},
    "flats of one building": {"saon": _DIFFERENT_PRIOR},
    "flats of neighbouring buildings": {
        "paon": _DIFFERENT_PRIOR,
        "saon": _DIFFERENT_PRIOR,
    },
    "namesake streets in two towns": {
        "postcode": _DISTANT_PRIOR,
        "town_city": _DIFFERENT_PRIOR,
    },
    "like-named streets in one town": {
        "postcode": _DIFFERENT_PRIOR,
        "street": _SIMILAR_PRIOR,
    },
}
# Weight of the priors as a pseudo-count of pairs, so their influence shrinks as the data grows.
_PRIOR_PAIRS = 20
_MAX_ITERATIONS = 200

# Each blocking rule is (required keys, optional keys). Only optional keys may be empty.
_DWELLING_BLOCKING_RULES = (
    (("postcode", "house"), ("flat",)),
    (("outward_code", "usual_street", "house"), ("flat",)),
    (("usual_street", "usual_town", "house"), ("flat",)),
    (("usual_postcode", "street", "house"), ("flat",)),
)
_BROAD_BLOCKING_RULES = (
    (("postcode", "house"), ()),
    (("postcode",), ("house_number", "flat")),
    (("street", "house"), ("flat",)),
)
# Rule ID for blocks built by fuzzy matching of house and flat names.
_FUZZY_RULE_ID = -1
# Dwelling blocks with more spellings than this are split into tiles of about this size per side.
CROWDED_BLOCK = 200
# Blocking key -> (field, grouping field). The key is the field's most frequent variant in its group.
_CANONICAL_FORMS = {
    "usual_street": ("street", "town_city"),
    "usual_town": ("town_city", "street"),
    "usual_postcode": ("postcode", "street"),
    "house_in_postcode": ("house_name", "postcode"),
    "house_in_street": ("house_name", "street"),
}


def link_spellings(staging: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Score each candidate pair of a spelling and a more frequent one (`other_*`).

    `match_probability` is the probability that both refer to the same property, and `linked` is true
    if it meets `threshold`. `fixed_rule` flags pairs that `cluster_spellings` also links directly.
    """
    pairs = store(
        _compare_pairs(_generate_candidate_pairs(_normalize_spellings(staging)))
    )
    # Safe to collect: 4 outcomes over 5 fields give at most 4^5 patterns, regardless of pair count.
    patterns = sorted(pairs.groupBy("pattern").count().collect())
    probabilities = _estimate_match_probabilities(
        [row.pattern for row in patterns], [row[1] for row in patterns]
    )
    scores = create_control_table(
        staging.sparkSession,
        [
            (row.pattern, probability)
            for row, probability in zip(patterns, probabilities)
        ],
        "pattern ARRAY<INT>, match_probability DOUBLE",
    )
    return pairs.join(broadcast(scores), "pattern").select(
        *SPELLING_COLUMNS,
        *[f"other_{name}" for name in SPELLING_COLUMNS],
        "match_probability",
        (col("match_probability") >= threshold).alias("linked"),
        "fixed_rule",
    )


def group_linked_spellings(staging: DataFrame, links: DataFrame) -> DataFrame:
    """Return each spelling with its `row_count` and its connected component as `property_id`."""

    def spelling_hash(prefix: str) -> Column:
        return md5(to_json(array(*[prefix + name for name in SPELLING_COLUMNS])))

    spellings = staging.groupBy(*SPELLING_COLUMNS).agg(count("*").alias("row_count"))
    edges = links.filter("linked").select(
        spelling_hash("").alias("one"), spelling_hash("other_").alias("other")
    )
    edges = store(edges)
    endpoints = edges.select(explode(array("one", "other")).alias("label"))
    linked, unlinked = split_by_keys(
        spellings.withColumn("label", spelling_hash("")), endpoints, ["label"]
    )
    grouped = with_components(linked, "label", edges, "property_id").drop("label")
    return grouped.unionByName(unlinked.withColumnRenamed("label", "property_id"))


def _normalize_spellings(staging: DataFrame) -> DataFrame:
    """Return each distinct `spelling` with an `id`, its `count` and its normalized fields."""
    spelling_counts = staging.groupBy(*SPELLING_COLUMNS).count()
    return store(
        spelling_counts.select(
            monotonically_increasing_id().alias("id"),
            "count",
            struct(*SPELLING_COLUMNS).alias("spelling"),
            *[fold(name).alias(name) for name in SPELLING_COLUMNS],
        )
    )


def _with_blocking_keys(spellings: DataFrame) -> DataFrame:
    """Add typo-tolerant blocking keys: unit numbers and the canonical forms of names."""
    house_number = _extract_unit_number(col("paon"))
    flat_number = _extract_unit_number(col("saon"))
    spellings = spellings.withColumn(
        "house_name", when(house_number == "", col("paon"))
    )
    spellings = spellings.withColumn("flat_name", when(flat_number == "", col("saon")))
    entries_sql = ", ".join(
        f"(('{canonical_col}' AS usual, {group_col} AS value) AS place, {source_col} AS name)"
        for canonical_col, (source_col, group_col) in _CANONICAL_FORMS.items()
    )
    name_counts = (
        spellings.selectExpr("count", f"inline(array({entries_sql}))")
        .filter("place.value != '' AND name != ''")
        .groupBy("place", "name")
        .agg(F.sum("count").alias("rows"))
    )
    suggestions = store(suggest_spellings(name_counts))
    occurrences = spellings.selectExpr("id", f"inline(array({entries_sql}))")
    variants, _ = split_by_keys(occurrences, suggestions, ["place", "name"])
    correctable, unchanged = split_by_keys(
        spellings, store(variants.select("id")), ["id"]
    )
    for canonical_col, (source_col, group_col) in _CANONICAL_FORMS.items():
        corrections = suggestions.filter(col("place.usual") == canonical_col)
        corrections = corrections.select("place.value", "name", "suggestion").toDF(
            group_col, source_col, canonical_col
        )
        correctable = lookup(correctable, corrections, [group_col, source_col])
    spellings = correctable.unionByName(unchanged, allowMissingColumns=True)
    house_name = coalesce("house_in_postcode", "house_in_street", "paon")
    postcode_prefix = fold(substring_index("spelling.postcode", " ", 1))
    return spellings.withColumns(
        {
            "outward_code": regexp_replace(
                postcode_prefix, "(?<=..)[0-9][A-Z]{2}$", ""
            ),
            "usual_street": coalesce("usual_street", "street"),
            "usual_town": coalesce("usual_town", "town_city"),
            "usual_postcode": coalesce("usual_postcode", "postcode"),
            "house_number": house_number,
            "house": coalesce(nullif(house_number, lit("")), house_name),
            "flat": coalesce(nullif(flat_number, lit("")), "saon"),
        }
    )


def _generate_candidate_pairs(spellings: DataFrame) -> DataFrame:
    """Return pairs as `one` and `other` structs. Only numbers are shuffled until the final joins."""
    rules = enumerate(_DWELLING_BLOCKING_RULES + _BROAD_BLOCKING_RULES)
    block_keys = array(*[_block(rule_id, *keys) for rule_id, keys in rules])
    # Add a fraction derived from the spelling's hash as a deterministic tie-breaker.
    frequency_score = col("count") + xxhash64("spelling") / 2.0**64
    keyed = store(
        _with_blocking_keys(spellings)
        .withColumn("standing", frequency_score)
        .drop("spelling")
    )
    members = keyed.select(
        "id", "standing", posexplode(block_keys).alias("rule", "block")
    )
    members = members.filter("block IS NOT NULL").unionByName(
        _block_by_similar_names(keyed)
    )
    members = _drop_singleton_blocks(members)

    num_tiles = ceil(col("members") / CROWDED_BLOCK)
    left_tiles = members.filter(col("rule") < len(_DWELLING_BLOCKING_RULES)).select(
        "block",
        "id",
        "standing",
        pmod(xxhash64("id"), num_tiles).alias("tile"),
        explode(sequence(lit(0), num_tiles - 1)).alias("other_tile"),
    )
    right_tiles = left_tiles.toDF(
        "block", "other_id", "other_standing", "other_tile", "tile"
    )
    # Force a sort-merge join: a broadcast join would leave all tiles of a block in one task.
    dwelling_pairs = left_tiles.join(
        right_tiles.hint("merge"), ["block", "tile", "other_tile"]
    )
    dwelling_pairs = dwelling_pairs.filter("standing < other_standing")
    pairs = dwelling_pairs.select("id", "other_id").union(
        members.select("id", "other_id")
    )
    pairs = store(pairs.filter("id != other_id").distinct())
    details = spellings.select("id", struct("spelling", *SPELLING_COLUMNS))
    left_details, _ = split_by_keys(details.toDF("id", "one"), pairs, ["id"])
    right_details, _ = split_by_keys(
        details.toDF("other_id", "other"), pairs, ["other_id"]
    )
    return lookup(
        lookup(pairs, left_details, ["id"], "inner"),
        right_details,
        ["other_id"],
        "inner",
    )


def _block(
    rule_id: int, required: tuple[str, ...], optional: tuple[str, ...] = ()
) -> Column:
    has_required_keys = expr(" AND ".join(f"{name} != ''" for name in required))
    return when(has_required_keys, xxhash64(lit(rule_id), *required, *optional))


def _block_by_similar_names(keyed: DataFrame) -> DataFrame:
    """Block spellings by location, then by house and flat, on equal numbers or similar names."""
    location_keys = [
        _block(rule_id, tuple(key for key in required if key != "house"))
        for rule_id, (required, _) in enumerate(_DWELLING_BLOCKING_RULES)
    ]
    members = keyed.filter("house != ''").withColumn(
        "block", explode(array(*location_keys))
    )
    members = members.filter("block IS NOT NULL")
    members = members.withColumn("by_name", col("house_name").isNotNull())
    for unit_col in ("house", "flat"):
        members = _split_blocks_by_unit(members, unit_col)
    # Drop blocks for a single flat in a numbered house: the dwelling rules already cover them.
    members = members.filter("by_name")
    return store(
        members.select("id", "standing", lit(_FUZZY_RULE_ID).alias("rule"), "block")
    )


def _split_blocks_by_unit(members: DataFrame, unit_col: str) -> DataFrame:
    """Split each `block` into one per unit number or name, plus one per pair of similar names."""
    members = members.withColumn("name", col(f"{unit_col}_name"))
    named = members.filter("name != ''")
    pairs = find_near_pairs(named, "block", "name", "other")
    pair_keys = pairs.select("block", array("name", "other").alias("names"))
    pair_keys = store(pair_keys.withColumn("name", explode("names")))
    exact_members = members.withColumn("names", array(coalesce("name", unit_col)))
    fuzzy_members = named.join(pair_keys, ["block", "name"]).withColumn(
        "by_name", lit(True)
    )
    all_members = exact_members.unionByName(fuzzy_members)
    return all_members.withColumn("block", xxhash64("block", "names")).drop(
        "name", "names"
    )


def _drop_singleton_blocks(members: DataFrame) -> DataFrame:
    """Drop singleton blocks; add block size (`members`) and most frequent spelling (`other_id`)."""
    # Nearly all blocks are singletons, so prefilter on a five-byte hash prefix to shrink the shuffle.
    members = members.withColumn("mark", shiftrightunsigned("block", 24))
    prefix_counts = members.select("mark").repartition("mark").groupBy("mark").count()
    members, _ = split_by_keys(
        members, store(prefix_counts.filter("count > 1").select("mark")), ["mark"]
    )
    members = store(members.drop("mark"))
    block_stats = members.groupBy("block").agg(
        max_by("id", "standing").alias("other_id"), count("*").alias("members")
    )
    return store(lookup(members, block_stats.filter("members > 1"), ["block"], "inner"))


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    same, similar, missing, different = range(len(_COMPARISON_OUTCOMES))

    def compare_field(name: str) -> Column:
        left = col(f"one.{name}")
        right = col(f"other.{name}")
        is_similar = levenshtein(left, right, MAX_EDITS) >= 0
        if name == "postcode":
            # Some postcodes are recorded without the inward code.
            is_similar = is_similar | left.startswith(right) | right.startswith(left)
        if name in ("paon", "saon"):
            # 12, 12A and 13 are different homes, whereas FLAT 2 and APARTMENT 2 probably match.
            is_similar = (_extract_unit_number(left) == _extract_unit_number(right)) & (
                is_similar | (_extract_unit_number(left) != "")
            )
        # Most homes have no flat number, so two missing values count as a match.
        is_same = (left == right) & ((left != "") | lit(name == "saon"))
        return (
            when(is_same, same)
            .when((left == "") | (right == ""), missing)
            .when(is_similar, similar)
            .otherwise(different)
        )

    def field_matches(name: str) -> Column:
        return col("pattern")[SPELLING_COLUMNS.index(name)] == same

    same_location = field_matches("postcode") | (
        field_matches("street") & field_matches("town_city")
    )
    return pairs.select(
        "one.spelling.*",
        *[
            col(f"other.spelling.{name}").alias(f"other_{name}")
            for name in SPELLING_COLUMNS
        ],
        array(*map(compare_field, SPELLING_COLUMNS)).alias("pattern"),
    ).withColumn(
        "fixed_rule", field_matches("paon") & field_matches("saon") & same_location
    )


def _extract_unit_number(normalized: Column) -> Column:
    """Extract a normalized house or flat from its first digit on: `MILLPOINT75` -> `75`.

    `12A` is unchanged. Builders' plot numbers are not house numbers, so they keep the `PLOT` prefix.
    """
    return regexp_extract(normalized, "(PLOT)?[0-9].*", 0)


def _estimate_match_probabilities(
    patterns: list[list[int]], counts: list[int]
) -> list[float]:
    """Fit the latent classes by EM and return each pattern's posterior for the first (match) class."""
    if not patterns:
        return []
    classes = _PAIR_CLASSES.values()
    prior = np.array(
        [
            [fields.get(name, _SAME_PRIOR) for name in SPELLING_COLUMNS]
            for fields in classes
        ]
    )
    fixed_mask = np.array(
        [[[name in fields] for name in SPELLING_COLUMNS] for fields in classes]
    )
    observed = np.eye(len(_COMPARISON_OUTCOMES))[patterns]
    rates, class_sizes = prior, np.ones(len(prior))
    for _ in range(_MAX_ITERATIONS):
        likelihood = class_sizes * np.einsum("pfo,cfo->pcf", observed, rates).prod(
            axis=2
        )
        posteriors = likelihood / likelihood.sum(axis=1, keepdims=True)
        expected_pairs = posteriors * np.array(counts)[:, None]
        class_sizes = expected_pairs.sum(axis=0) + _PRIOR_PAIRS
        outcome_counts = (
            np.einsum("pc,pfo->cfo", expected_pairs, observed) + _PRIOR_PAIRS * prior
        )
        rates, previous_rates = (
            np.where(fixed_mask, prior, outcome_counts / class_sizes[:, None, None]),
            rates,
        )
        if np.abs(rates - previous_rates).max() < 1e-7:
            break
    return posteriors[:, 0].tolist()
