"""Test that incremental mart refreshes match a full rebuild and rewrite only affected data."""

from uuid import uuid4

import pytest

from deedflow.sources.landing import LandingFolder
from deedflow.streaming.refresh import follow_archive
from deedflow.warehouse import models
from deedflow.warehouse.catalog import Warehouse
from deedflow.warehouse.loads import Load
from deedflow.warehouse.marts import rebuild_marts
from tests.compare import assert_same_rows
from tests.made_up import NOW, make_deliveries, raw_rows, sale


@pytest.fixture
def load(spark, tmp_path):
    """Return a load run whose marts are prebuilt from synthetic sales, mostly from 2018."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex}_")
    sales = [
        sale(f"old {i}", paon=f"{i}A", date_of_transfer="2018-05-01") for i in range(60)
    ]
    sales += [
        sale("earlier", street="OLD STREET", date_of_transfer="2020-01-01"),
        sale("moved"),
        sale("deleted", paon="11", date_of_transfer="2026-01-01"),
        sale(None, postcode=None, date_of_transfer="31/01/2022"),
    ]
    warehouse.raw.replace(raw_rows(spark, *sales).coalesce(1))
    rebuild_marts(warehouse, NOW)
    return Load(warehouse, LandingFolder(spark, str(tmp_path / "landing")), NOW)


def assert_matches_full_rebuild(warehouse):
    expected = models.build_star_models(warehouse.raw.read(), warehouse.date_formats)
    published = warehouse.published_models()
    for name in warehouse.marts:
        assert_same_rows(
            published[name].select(*expected[name].columns), expected[name]
        )


def test_incremental_refresh_preserves_unaffected_partitions(spark, load):
    fact_table = load.warehouse.marts[models.FACT]
    old_partitions = fact_table.partitions()
    changes = [
        sale("moved", paon=" 12 ", date_of_transfer="2015-01-01", record_status="C"),
        sale("deleted", paon=None, date_of_transfer=None, record_status="D"),
        *[sale(None, postcode=None, date_of_transfer=None)] * 2,
    ]
    load.land(*make_deliveries(spark, (None, changes)))
    assert len(follow_archive(load).loaded) == 1
    assert_matches_full_rebuild(load.warehouse)
    assert set(fact_table.partitions()) == {2015, 2018, 2020, None}
    assert fact_table.partitions()[2018] == old_partitions[2018]


def test_changing_date_formats_forces_full_rebuild(spark, load):
    load.warehouse.date_formats = ["dd/MM/yyyy"]
    load.run(*make_deliveries(spark, (2025, [sale("new")])))
    assert_matches_full_rebuild(load.warehouse)


def test_reload_year_rewrites_only_fact_partitions_with_new_sales(spark, load):
    fact_table = load.warehouse.marts[models.FACT]
    old_partitions = fact_table.partitions()
    load.run(
        *make_deliveries(
            spark, (2025, [sale("old 1"), sale("new"), sale(None, paon="1A")])
        )
    )
    assert len(load.reload_year(2025).loaded) == 1
    assert_matches_full_rebuild(load.warehouse)
    assert [
        year
        for year, folder in fact_table.partitions().items()
        if folder != old_partitions[year]
    ] == [2025]
