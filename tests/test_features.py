"""Feature tests on small datasets whose expected values can be computed by hand or with a simple loop."""

from __future__ import annotations

import random

import pytest

from riskloom.features import application
from riskloom.sources.storage import materialize
from tests.building import make_df
from tests.comparing import assert_same_rows


def make_postings_df(spark, rows):
    """Build an installment payments DataFrame for a single loan.

    Each input row is (payment ID, applicant ID, installment, due day, paid day, due amount, paid amount).
    """
    return make_df(
        spark, "installments_payments", [(row[0], 9, *row[1:], None) for row in rows]
    )


def test_ratios_are_null_for_zero_denominators_and_unemployed_applicants(spark):
    amounts = {"amt_credit": 100, "amt_income_total": 0, "amt_annuity": 20}
    applicant = {
        "days_birth": -14610,
        "days_employed": 999999,
        "ext_source_1": 0.2,
        "ext_source_3": 0.5,
    }
    train_df = make_df(spark, "application_train", [])
    test_df = make_df(spark, "application_test", [amounts | applicant])
    result_df = application.build_application_features(
        application.union_applicants(train_df, test_df)
    )
    assert_same_rows(result_df, [("test", None, None, None, 5.0, 40.0, None, 0.35)])
