"""Test the generic operators against pure Python reference implementations."""

import random
import statistics
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, struct

from deedflow.operators.bloom import required_block_count, build_filter, probe_filter
from deedflow.operators.components import with_components
from deedflow.operators.joins import as_of_join, lookup, salted_lookup, split_by_keys
from deedflow.operators.medians import exact_medians
from deedflow.operators.near_matches import near_matches
from deedflow.operators.period_effects import estimate_period_effects
from deedflow.operators.sequences import (
    magnitude_block,
    with_previous,
    with_range_blocks,
    with_running_totals,
)
from deedflow.operators.shrinkage import HierarchicalMeans
from deedflow.sources.inputs import create_control_table
from tests.brute_force import connected_components, edit_distance, fit_period_effects
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "how, expected",
    [
        (
            "left",
            [(None, None, 1), ("a", None, None), ("", None, None), ("a", "b", None)],
        ),
        ("inner", [(None, None, 1), ("a", None, None)]),
        ("left_semi", [(None, None), ("a", None)]),
        ("left_anti", [("", None), ("a", "b")]),
    ],
)
@pytest.mark.parametrize("join", [lookup, salted_lookup])
def test_lookups_use_null_safe_equality(spark, as_if_large, join, how, expected):
    keys = [(None, None), ("a", None), ("", None), ("a", "b")]
    left_df = create_control_table(spark, keys, "x STRING, y STRING")
    lookup_df = create_control_table(
        spark, [(None, None, 1), ("a", None, None)], "x STRING, y STRING, z INT"
    )
    assert_same_rows(join(left_df, lookup_df, ["x", "y"], how), expected)


def test_as_of_join_matches_strictly_earlier_records_and_keeps_all_rows(spark):
    history = [
        ("a", 1, "first"),
        ("a", 5, "second"),
        ("a", None, "undated"),
        ("c", 0, "other"),
    ]
    cases = [("a", 1, None), ("a", 5, "first"), ("a", 6, "second"), ("a", 6, "second")]
    cases += [("a", None, None), ("b", 9, None)]
    left_df = create_control_table(spark, cases, "key STRING, day INT, wanted STRING")
    history_df = create_control_table(
        spark, history, "key STRING, day INT, note STRING"
    )
    joined_df = as_of_join(left_df, history_df, ["key"], "day", "prior")
    assert_same_rows(joined_df.select("key", "day", "prior.note"), cases)


def test_medians_are_exact_across_buckets_signs_and_ties(spark):
    rng = random.Random(0)
    values = [-1e9, -3.5, -0.0, 0.0, 1e-7, 1.0, 1.01, 250_000.0, 250_001.0, 1e30, None]
    rows = [(rng.choice([None, *range(150)]), rng.choice(values)) for _ in range(600)]
    rows += [(-1, rng.lognormvariate(12, 1)) for _ in range(2000)] + [(-2, None)]
    groups = defaultdict(list)
    for group, value in rows:
        if value is not None:
            groups[group].append(value)
    medians_df = exact_medians(
        create_control_table(spark, rows, "g INT, v DOUBLE"), ["g"], "v"
    )
    assert_same_rows(
        medians_df, [(g, len(vs), statistics.median(vs)) for g, vs in groups.items()]
    )


def test_running_totals_span_blocks_and_include_ties(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aab"), rng.randint(-50, 300), rng.randint(0, 3))
        for _ in range(500)
    ]
    df = create_control_table(spark, rows, "g STRING, v INT, w INT")
    totals_df = with_running_totals(
        df, ["g"], "v", magnitude_block("v"), {"n": col("w")}
    )
    expected = [
        (
            g,
            v,
            w,
            *[sum(c for a, b, c in rows if a == g and b <= end) for end in (v, 300)],
        )
        for g, v, w in rows
    ]
    assert_same_rows(totals_df.select("g", "v", "w", "n", "n_total"), expected)


def test_with_previous_lags_across_block_boundaries(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr("id < 900 AS g", "id", "nullif(id % 3, 0) AS v")
    blocked_df = with_range_blocks(df, ["g", "id"], "block")
    assert blocked_df.filter("g").select("block").distinct().count() > 4
    lagged_df = with_previous(blocked_df, ["g"], ["id"], col("block"), ["id", "v"])
    expected = [(n + 1, n, n % 3 or None) for n in range(999) if n != 899]
    expected += [(0, None, None), (900, None, None)]
    assert_same_rows(lagged_df.select("id", "previous.id", "previous.v"), expected)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(450, node) for node in range(400, 500)],
        (700, 700),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    edges_df = create_control_table(spark, [*edges, (701, None)], "a BIGINT, b BIGINT")
    components_df = with_components(spark.range(710), "id", edges_df, "root")
    assert_same_rows(components_df, connected_components(range(710), edges).items())


@pytest.mark.parametrize("crowd", [0, 5, 1000])
def test_near_matches_are_exactly_the_pairs_within_edit_distance_two(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr("deedflow.operators.near_matches.MAX_BUCKET_TEXTS", crowd)
    rng = random.Random(0)
    alphabet = "ABÉ\U0001f3e0"

    def add_typos(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    texts = {
        "".join(chars) for length in range(5) for chars in product("AÉ", repeat=length)
    }
    for length in (5, 6, 7, 9, 13, 24, 60):
        original = "".join(rng.choices(alphabet, k=length))
        texts |= {original, *[add_typos(original) for _ in range(30)]}
    rows = [(1, text) for text in texts] + [(2, "AAA")]
    left_df = create_control_table(spark, rows, "g INT, one STRING")
    matches_df = near_matches(
        left_df, left_df.toDF("g", "other"), ["g"], "one", "other"
    )
    pairs = [
        (g, a, b, edit_distance(a, b))
        for (g, a), (h, b) in product(rows, repeat=2)
        if g == h and abs(len(a) - len(b)) <= 2
    ]
    assert_same_rows(matches_df, [pair for pair in pairs if pair[-1] <= 2])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).selectExpr(
        "id < 50000 AS present", "string(id) AS key"
    )
    num_blocks = required_block_count(50_000)
    bloom_filter = build_filter(keys_df.filter("present"), "key", num_blocks)
    probed_df = probe_filter(keys_df, "key", bloom_filter, num_blocks, "hit")
    hit_counts = dict(probed_df.groupBy("present").agg(count_if("hit")).collect())
    assert hit_counts[True] == 50_000
    assert hit_counts[False] < 50_000 * 0.002


def test_period_effects_match_dense_least_squares(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(0)
    observations = [
        (rng.randrange(40), rng.randrange(3, 15), rng.gauss(12, 1)) for _ in range(200)
    ]
    observations += [(90, 20, 1.0), (90, 21, 2.0), (91, 30, 5.0)]
    cells_df = (
        create_control_table(spark, observations, "cell INT, period INT, value DOUBLE")
        .groupBy("cell", "period")
        .agg(count("*").alias("count"), F.sum("value").alias("total"))
        .groupBy("cell")
        .agg(collect_list(struct("period", "count", "total")).alias("periods"))
    )
    expected = fit_period_effects(observations)
    assert [period for period, _, level in expected if level is None] == [20, 21, 30]
    assert_same_rows(estimate_period_effects(cells_df), expected)


def test_hierarchical_means_shrink_toward_parent_level(spark):
    schema = "town STRING, street STRING, v DOUBLE"
    training_df = create_control_table(
        spark, [("t", "a", 9.0), ("t", "b", 3.0), (None, None, 99.0)], schema
    )
    means = HierarchicalMeans(training_df, ["v"], {("town",): 1.0, ("street",): 2.0})
    priors_df = create_control_table(
        spark, [("t", "a", 0.0), ("t", "new", 0.0), (None, None, 1.0)], schema
    )
    expected = [("t", "a", 17 / 3), ("t", "new", 4.0), (None, None, 1.0)]
    assert_same_rows(means.refine(priors_df), expected)


def test_split_by_keys_preserves_all_rows_and_columns(spark):
    df = spark.range(3000).selectExpr("nullif(id % 1000, 0) AS key", "id AS block")
    keys_df = df.filter("block < 10")
    candidates_df, unmatched_df = split_by_keys(df, keys_df, ["key"])
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert (
        unmatched_df.filter("key IS NULL OR key < 10").isEmpty()
        and candidates_df.count() < 60
    )
