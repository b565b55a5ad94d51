"""End-to-end tests for the refresh job on an export small enough to verify by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallystar import TableStore, TrackerExport
from tallystar.errors import SchemaError
from tallystar.plans.placeholders import placeholder_members
from tallystar.plans.repair import RepairedExport
from tallystar.plans.warehouse import STORIES, TASKS, hours_view
from tallystar.streaming.hours_fact import maintain_hours_fact
from tests.comparing import assert_rows
from tests.exports import make_shop_export

FIRST = datetime(2024, 4, 1)
SECOND = datetime(2024, 4, 2)
TABLES = ("di_task", "di_story", "di_hourentry")


def reported_minutes(store: TableStore) -> int:
    return hours_view(store).agg(F.sum("effort_spent_minutes")).first()[0]


def build_tables_with_renamed_user():
    tables = make_shop_export()
    tables["tracker_users"][1]["fullname"] = "User C"
    return tables


def test_placeholder_members_have_expected_negative_ids(export):
    assert_rows(
        placeholder_members(RepairedExport(export(make_shop_export()))),
        [
            ("project", -3, 1, -1),
            ("sprint", -6, -1, -1),
            ("story", -201, 100, -1),
            ("empty_story_task", -9, 2, 10),
            ("direct_hours_task", -10, 2, 9),
        ],
    )


def test_source_columns_are_resolved_case_insensitively_and_upcast(spark, table):
    users_df = table("extra int, fullName string, ID int", (0, "A", 1))
    source = TrackerExport(spark, lambda name: users_df)
    assert source.users.dtypes == [("id", "bigint"), ("fullname", "string")]


@pytest.mark.parametrize("columns", ["id bigint", "id double, fullname string"])
def test_source_schema_mismatch_raises_schema_error(spark, table, columns):
    with pytest.raises(SchemaError):
        TrackerExport(spark, lambda name: table(columns)).users.collect()
