"""Tests for the end-to-end load: step order, load variants and failure handling."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from starsmith.errors import BatchRejected
from starsmith.plans import sql as load_sql
from starsmith.plans.calendars import Calendar, build_calendar
from starsmith.plans.dimensions import load_dimension
from starsmith.runtime import steps
from starsmith.schemas import CUSTOMER, FACT_SCHEMA
from tests.comparison import collect_rows
from tests.samples import create_dataframe

EXPECTED_FACT_SQL = (
    f"SELECT {', '.join(FACT_SCHEMA.names)} FROM ({load_sql.REFRESHED_STAR})"
)
YEAR_2025_FILTER = "datekey BETWEEN 20250101 AND 20251231"


@pytest.fixture
def pauses(monkeypatch):
    """Record retry delays instead of sleeping."""
    delays = []
    monkeypatch.setattr(steps, "sleep", delays.append)
    return delays


@pytest.fixture
def days_of_2025(spark):
    return build_calendar(spark, date(2025, 1, 1), date(2025, 12, 31))


def test_staged_customer_ids_are_cleaned_before_validation(spark, warehouse):
    def load_customers(*rows):
        staged_df = create_dataframe(
            spark,
            "customerid double, firstname string, lastname string, territoryid string",
            rows,
        )
        warehouse.table("customer_raw").replace(staged_df)
        load_dimension(warehouse, CUSTOMER)

    load_customers((7.0, "Ada", None, " 4.5 "), (float("nan"), None, None, "NaN"))
    with pytest.raises(BatchRejected):
        load_customers((None, "One", "", "1"), (float("nan"), "Two", "", "1"))
    with pytest.raises(Exception, match="Malformed id"):
        load_customers((7.0, "Ada", "King", "n/a"))
    assert set(collect_rows(warehouse.read("dimcustomer"))) == {
        (1, 0, " ", 0),
        (2, 7, "Ada ", 5),
    }
