import random
import re
from collections import defaultdict
from datetime import date
from itertools import combinations
from string import ascii_uppercase

import pytest

from deedflow.operators import near_matches
from deedflow.plans.addresses import linkage
from deedflow.plans.addresses.linkage import group_linked_spellings, link_spellings
from deedflow.plans.addresses.queries import (
    address_clusters,
    district_successions,
    postcode_successions,
    probabilistic_address_linkage,
)
from deedflow.plans.addresses.spellings import SPELLING_COLUMNS
from deedflow.sources.inputs import create_control_table
from tests.brute_force import connected_components
from tests.compare import assert_same_rows, expected_rows
from tests.made_up import sale, write_tables

SPELLING_SCHEMA = ", ".join(f"{name} STRING" for name in SPELLING_COLUMNS)


def folded(spelling):
    return [re.sub("[^A-Za-z0-9-]", "", value or "").upper() for value in spelling]


def matches_linkage_rule(left, right):
    postcode, paon, _, street, town = (a == b != "" for a, b in zip(left, right))
    return paon and left[2] == right[2] and (postcode or (street and town))


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_clusters_match_brute_force_connected_components(spark, request, data):
    data = request.getfixturevalue(data)
    sql = f"SELECT ({', '.join(SPELLING_COLUMNS)}), count(*) FROM result GROUP BY ALL"
    spellings, counts = zip(*expected_rows(data, "stg_price_paid", sql))
    normalized = list(map(folded, spellings))
    pairs = combinations(range(len(normalized)), 2)
    links = [
        (a, b) for a, b in pairs if matches_linkage_rule(normalized[a], normalized[b])
    ]
    roots = connected_components(range(len(normalized)), links)
    members = defaultdict(list)
    for i, root in roots.items():
        members[root].append(counts[i])

    rows = address_clusters(spark, data).collect()
    expected = [
        (*spellings[i], len(members[root]), sum(members[root]))
        for i, root in roots.items()
    ]
    assert_same_rows([(*row[:5], *row[6:]) for row in rows], expected)
    labels = {(roots[spellings.index(row[:5])], row.cluster_id) for row in rows}
    assert len(labels) == len(members) == len({label for _, label in labels} - {None})


def generate_address_variants(rng, towns=6, streets_per_town=8, numbers=12):
    """Return synthetic address rows, some corrupted, and a map of spelling to true addresses."""

    def random_word(length):
        return "".join(rng.choices(ascii_uppercase, k=length))

    def add_typo(text):
        i = rng.randrange(len(text) - 5)
        return text[:i] + text[i + 1 :]

    corruptions = [
        lambda address: {"street": add_typo(address["street"])},
        lambda address: {
            "postcode": rng.choice([None, address["postcode"][:-1] + "9"])
        },
        lambda address: {
            "town_city": rng.choice([None, add_typo(address["town_city"])])
        },
        lambda address: {
            "saon": address["saon"] and address["saon"].replace("FLAT", "APARTMENT")
        },
        lambda address: (
            {} if address["paon"].isdigit() else {"paon": add_typo(address["paon"])}
        ),
    ]
    streets = [f"{random_word(8)} ROAD" for _ in range(25)]
    rows = []
    truth = defaultdict(set)
    for town in [random_word(9) for _ in range(towns)]:
        for street in rng.sample(streets, streets_per_town):
            postcode = f"{random_word(3)} 1{random_word(2)}"
            for number in range(1, numbers + 1):
                paon = str(number) if number % 3 else f"{random_word(7)} HOUSE"
                for saon in (
                    [f"FLAT {flat}" for flat in range(1, 4)]
                    if number % 4 == 0
                    else [None]
                ):
                    address = dict(
                        zip(SPELLING_COLUMNS, (postcode, paon, saon, street, town))
                    )
                    variant = dict(address)
                    for corrupt in rng.sample(corruptions, rng.choice([0, 1, 2, 2])):
                        variant |= corrupt(address)
                    for record in (address, address, variant):
                        rows.append(tuple(record.values()))
                        truth[rows[-1]].add(tuple(address.values()))
    return rows, truth


def test_linkage_finds_true_variants_that_fixed_rules_miss(spark):
    rows, truth = generate_address_variants(random.Random(0))
    df = create_control_table(spark, rows, SPELLING_SCHEMA)
    scored_df = link_spellings(df)
    links = scored_df.filter("linked").collect()

    true_positives = [link for link in links if truth[link[:5]] & truth[link[5:10]]]
    variants = {
        spelling for spelling, addresses in truth.items() if spelling not in addresses
    }
    missed_by_rules = {
        variant
        for variant in variants
        if not any(
            matches_linkage_rule(folded(variant), folded(address))
            for address in truth[variant]
        )
    }
    matched = {link[:5] for link in true_positives}
    assert len(true_positives) >= 0.98 * len(links)
    assert len(matched) >= 0.9 * len(variants)
    assert len(matched & missed_by_rules) >= 0.75 * len(missed_by_rules) > 50

    roots = connected_components(
        map(str, truth), [(str(link[:5]), str(link[5:10])) for link in links]
    )
    grouped = group_linked_spellings(df, scored_df).collect()
    assert_same_rows([row[:6] for row in grouped], [(*s, rows.count(s)) for s in truth])
    labels = {(roots[str(row[:5])], row.property_id) for row in grouped}
    assert (
        len(labels) == len(set(roots.values())) == len({label for _, label in labels})
    )


def test_linkage_scores_edge_cases_and_flags_fixed_rule_matches(spark, awkward_data):
    pairs = probabilistic_address_linkage(spark, awkward_data).collect()
    assert len({pair[:10] for pair in pairs}) == len(pairs) > 0
    for pair in pairs:
        assert 0 <= pair.match_probability <= 1
        assert pair.fixed_rule == matches_linkage_rule(
            folded(pair[:5]), folded(pair[5:10])
        )


def test_more_frequent_addresses_in_other_towns_do_not_mask_true_matches(spark):
    rows, truth = generate_address_variants(
        random.Random(0), towns=600, streets_per_town=1, numbers=4
    )
    address = ("JJ1 1AA", "7", None, "JRUMP END", "JEDTON")
    incomplete = ("JJ1", "7", None, "JRUMP END", None)
    other_town = ("KK9 2BB", "7", None, "JRUMP END", "KELDBY")
    df = create_control_table(
        spark, [*rows, incomplete, *[address] * 2, *[other_town] * 5], SPELLING_SCHEMA
    )
    links = {
        (row[:5], row[5:10]) for row in link_spellings(df).filter("linked").collect()
    }

    true_positives = [a for a, b in links if truth.get(a, set()) & truth.get(b, set())]
    variants = {
        spelling for spelling, addresses in truth.items() if spelling not in addresses
    }
    assert [link for link in links if link[0][3] == "JRUMP END"] == [
        (incomplete, address)
    ]
    assert len(true_positives) >= 0.98 * len(links)
    assert len(set(true_positives)) >= 0.9 * len(variants)


def test_similar_names_are_compared_despite_more_frequent_neighbour(spark):
    # Synthetic addresses, each paired with a misspelt variant that has the same number of sales.
    def make_address(postcode, paon, saon=None):
        return (postcode, paon, saon, f"{postcode[:2] * 3} LANE", "ALTONBURY")

    variant_pairs = [
        {
            make_address("AB1 2CD", "7", "GARDEN FLAT"),
            make_address("AB1 2CD", "7", "GARDN FLAT"),
        },
        {
            make_address("EF3 4GH", "ROSE COTTAGE"),
            make_address("EF3 4GH", "ROSE COTAGE"),
        },
        {
            make_address("JK5 6LM", "ELM COURT", "BASEMENT"),
            make_address("JK5 6LM", "ELM CORT", "BASEMNT"),
        },
        {
            make_address("NP7 8QR", "THE GRANARY"),
            (None, *make_address("NP7 8QR", "THE GRANRY")[1:]),
        },
    ]
    neighbours = [
        make_address("AB1 2CD", "7", "TOP FLOOR"),
        make_address("EF3 4GH", "MILL HOUSE"),
    ]
    rows, truth = generate_address_variants(random.Random(0))
    rows += [*set().union(*variant_pairs), *neighbours * 5]
    pairs = link_spellings(create_control_table(spark, rows, SPELLING_SCHEMA)).collect()
    added = {
        frozenset([pair[:5], pair[5:10]]): pair
        for pair in pairs
        if pair[:5] not in truth
    }
    likely_matches = {
        key for key, pair in added.items() if pair.match_probability > 0.5
    }
    assert likely_matches == set(map(frozenset, variant_pairs))
    assert all(
        added[key].linked for key in likely_matches if len({row[1] for row in key}) == 2
    )


@pytest.mark.parametrize("small_group", [2, 100])
def test_near_pairs_are_independent_of_bucket_size_limit(
    spark, monkeypatch, small_group
):
    monkeypatch.setattr(near_matches, "MAX_BUCKET_TEXTS", small_group)
    names = [
        (1, "OAK"),
        (1, "OAK"),
        (1, "OAKS"),
        (1, "OAKSEY"),
        (1, "MILL"),
        (2, "OAKS"),
    ]
    df = create_control_table(spark, names, "place INT, name STRING")
    pairs_df = near_matches.find_near_pairs(df, "place", "name", "other")
    assert_same_rows(pairs_df, [(1, "OAK", "OAKS"), (1, "OAKS", "OAKSEY")])


@pytest.mark.parametrize("crowded", [6, 3])
def test_all_variants_of_a_property_are_paired_at_any_block_size(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(linkage, "CROWDED_BLOCK", crowded)
    towns = ["ALTONBURY"] * 3 + ["ALTONBURRY"] * 2 + ["ALTONBRY"]
    streets = ["LONG MEADOW ROAD"] * 4 + ["LONG MEDOW ROAD"]
    rows = [
        ("AB1 2CD", "7", None, street, town) for street in streets for town in towns
    ]
    df = create_control_table(spark, rows, SPELLING_SCHEMA)
    scored_df = link_spellings(df)
    assert scored_df.count() == 15
    assert (
        group_linked_spellings(df, scored_df).select("property_id").distinct().count()
        == 1
    )


def test_only_district_mergers_and_replaced_postcodes_are_successions(spark, tmp_path):
    # Sales history per street. The last two streets have one typo, then revert to the right value.
    streets = [
        [
            (2016, "AA1 1AA", "OLD VALE"),
            (2022, "AA1 1AA", "UNITED"),
            (2219, "AA1 1AA", "OLD VALE"),
        ],
        [(2016, "BB1 1BB", "EAST"), (2023, "BB9 9ZZ", "East")],
        [(2016, "CC1 1CC", "EAST"), (2017, "CC1 1CC\t", ".")],
        [
            (2016, "DD1 1DD", "WEST"),
            (2017, "DD1 1DX", "WEST"),
            (2018, "DD11DD", "WEST"),
        ],
        [
            (2016, "EE1 1EE", "WEST"),
            (2017, "EE1 1EE", "WETS"),
            (2018, "EE1 1EE", "WEST"),
        ],
    ]
    records = [
        (i, house, *entry)
        for i in range(5)
        for entry in streets[i]
        for house in "12345"
    ]
    records += [(2, "1", 2024, "CC1 7CC", "EAST"), (2, "2", 2024, "CC1 1CC", "ESAT")]
    # A single-property postcode that is permanently replaced.
    records += [(5, "FARM", 2016 + i, f"FF1 {i // 2}FF", "EAST") for i in range(4)]
    columns = ("street", "paon", "date_of_transfer", "postcode", "district")
    sales = [
        sale(
            None,
            **dict(zip(columns, (f"STREET {street}", house, f"{year}-06-01", *values))),
        )
        for street, house, year, *values in records
    ]

    data = write_tables(tmp_path, price_paid_raw=sales)
    merger = ("OLD VALE", "UNITED", 5, 0, date(2022, 6, 1), 1.0, True)
    street = ("BB1 1BB", "BB9 9ZZ", 5, 0, date(2023, 6, 1), 1.0, True)
    farm = ("FF1 0FF", "FF1 1FF", 1, 0, date(2018, 6, 1), 1.0, True)
    expected = {district_successions: [merger], postcode_successions: [street, farm]}
    for query, expected_successions in expected.items():
        rows = query(spark, data).collect()
        assert_same_rows(
            [row for row in rows if row.is_succession], expected_successions
        )
        assert_same_rows(rows, expected_rows(data, query.__name__))
        assert len(rows) == len(expected_successions) + 3
