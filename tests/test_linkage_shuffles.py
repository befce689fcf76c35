"""Check that matching synthetic names and addresses has bounded shuffle volume per input row."""

import pytest

from deedflow.operators import near_matches
from deedflow.plans.addresses.linkage import link_spellings
from deedflow.sources.scratch import store
from tests.shuffles import measure_shuffled_rows


@pytest.mark.parametrize("names, rows_per_name", [(1000, 5), (5000, 40)])
def test_only_large_groups_use_coarse_to_fine_indexing(spark, names, rows_per_name):
    right_df = spark.range(names).selectExpr(
        "1 AS place", "left(md5(string(id)), 15) AS other"
    )
    left_df = right_df.selectExpr("place", "overlay(other, 'XY', 4, 1) AS one")
    args = (store(left_df), store(right_df), ["place"], "one", "other")
    pairs, shuffled_rows = measure_shuffled_rows(
        spark, lambda: near_matches.near_matches(*args).collect()
    )
    assert [pair.edits for pair in pairs] == [2] * names
    assert shuffled_rows < rows_per_name * names


def test_spellings_without_a_candidate_are_shuffled_once_per_blocking_rule(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Only the first and last spellings share a postcode and street.
    location_exprs = [
        f"md5(string(id % 2000)) AS {name}" for name in ("postcode", "street")
    ]
    other_exprs = [
        "'7' AS paon",
        "string(NULL) AS saon",
        "md5(string(id)) AS town_city",
    ]
    spellings_df = store(spark.range(2001).selectExpr(*location_exprs, *other_exprs))
    pairs, shuffled_rows = measure_shuffled_rows(
        spark, lambda: link_spellings(spellings_df).collect()
    )
    assert [pair.fixed_rule for pair in pairs] == [True]
    # Per spelling: seven rows for the blocking rules, plus ten for counts and canonical names.
    assert shuffled_rows < 18 * 2001
