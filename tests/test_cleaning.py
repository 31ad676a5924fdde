"""Test bronze-to-silver validation and transformations."""

import math
from decimal import Decimal

from tests.support import bronze, collect_rows, silver
from tillhouse.domain import CUSTOMERS, ENTITIES, LINE_ITEMS, ORDERS
from tillhouse.operators import cleaning
from tillhouse.sources.extract import Extract


def get_reject_reasons(spark, entity, *overrides):
    rejected_df = cleaning.get_rejected_records(
        bronze(spark, entity, *overrides), entity
    )
    return [reason for (reason,) in collect_rows(rejected_df, "_reject_reason")]


def test_customer_cleaning_trims_only_spaces_and_allows_null_name_and_invalid_email(
    spark,
):
    # The email addresses are synthetic.
    silver_df = silver(
        spark,
        CUSTOMERS,
        {"name": " \tBo ", "email": "  É@B.EXAMPLE "},
        {"name": None, "email": "nonsense"},
    )
    assert collect_rows(silver_df, "name", "email", "membership_tier_rank") == [
        ("\tBo", "é@b.example", 3),
        (None, "nonsense", 3),
    ]


def test_rounds_amounts_half_up_before_assigning_tier(spark):
    cases = {
        0.004: ("0.00", "micro"),
        1.005: ("1.01", "micro"),
        49.99: ("49.99", "micro"),
        49.995: ("50.00", "small"),
        249.99: ("249.99", "small"),
        250.0: ("250.00", "medium"),
        999.99: ("999.99", "medium"),
        1000.0: ("1000.00", "large"),
    }
    silver_df = silver(spark, ORDERS, *({"total_amount": amount} for amount in cases))
    assert collect_rows(silver_df, "total_amount", "order_value_tier") == [
        (Decimal(amount), tier) for amount, tier in cases.values()
    ]


def test_weeks_start_on_sunday_and_duplicates_are_preserved(spark):
    calendar_columns = [
        "order_year",
        "order_quarter",
        "order_month",
        "order_day_of_week",
    ]
    assert (
        collect_rows(silver(spark, ORDERS, {}, {}), *calendar_columns)
        == [(2025, 2, 6, 1)] * 2
    )


def test_line_total_uses_rounded_unit_price(spark):
    silver_df = silver(
        spark,
        LINE_ITEMS,
        {"quantity": 3, "unit_price": 19.995},
        {"quantity": 2**31 - 1, "unit_price": 9e7},
    )
    assert collect_rows(silver_df, "line_total") == [
        (Decimal("60.00"),),
        (Decimal(90_000_000 * (2**31 - 1)),),
    ]


def test_rejected_record_gets_first_matching_reason(spark):
    amounts = [0.0, -math.inf, 1e10, math.nan, math.inf]
    assert get_reject_reasons(
        spark,
        ORDERS,
        {"_rescued_data": "{}", "status": None},
        {"status": None, "total_amount": -5.0},
        *({"total_amount": amount} for amount in amounts),
    ) == [
        "rescued",
        "missing_field",
        "not_positive",
        "not_positive",
        "out_of_range",
        "out_of_range",
        "out_of_range",
    ]
    level_overrides = [{"membership_level": level} for level in (None, "gold", "Gold ")]
    assert get_reject_reasons(spark, CUSTOMERS, *level_overrides) == [
        "missing_field",
        "unknown_level",
        "unknown_level",
    ]


def test_silver_and_quarantine_account_for_every_record(spark, awkward_extract):
    for entity in ENTITIES:
        records = Extract(spark, awkward_extract).records(entity)
        assert (
            cleaning.clean(records, entity).count()
            + cleaning.get_rejected_records(records, entity).count()
            == records.count()
        )
