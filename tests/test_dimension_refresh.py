"""Check that a property dimension refresh shuffles only affected addresses, not full tables."""

from deedflow.plans.workspace import table_of
from deedflow.warehouse import models
from deedflow.warehouse.marts import refresh_properties
from deedflow.warehouse.raw import change_backlog
from tests.compare import assert_same_rows
from tests.made_up import raw_rows, sale
from tests.shuffles import generate_sales, measure_shuffled_rows


def test_incremental_refresh_avoids_full_table_shuffles(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_df = generate_sales(spark, 5000)
    dimension = table_of(models.build_property_dimension(models.clean(raw_df)))
    backlog = change_backlog(
        raw_df, raw_rows(spark, sale("7", paon=None, record_status="C"))
    )
    changes, shuffled_rows = measure_shuffled_rows(
        spark, lambda: refresh_properties(dimension, backlog).collect()
    )
    assert {(row.paon, row.action) for row in changes} == {
        ("7", "removed"),
        (None, "added"),
    }
    assert_same_rows(
        dimension.read(),
        models.build_property_dimension(models.clean(backlog.merged())),
    )
    assert shuffled_rows < 500
