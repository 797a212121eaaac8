"""Test queries on small synthetic tables against hand-computed results."""

from __future__ import annotations

import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from riskloom.operators.distributions import feature_auc
from riskloom.queries import features, loading, profiles, quality, scoring
from riskloom.schemas import SCHEMAS
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows

# The scorecard's margin is cnt_children - 3, which gives these scores for 0, 1 and 3 children.
LOW = Decimal("0.047426")
MIDDLE = Decimal("0.119203")
HIGH = Decimal("0.5")

FILES = {
    "application_train_1": ["N,Flag", "1,Y", "2,"],
    "application_train_2": ["n", '"3"', "NA", "cut,off"],
    "bureau_1": ["only_a_header"],
}

# Table name -> (populated columns, rows).
TABLES = {
    "application_train": (
        "sk_id_curr target cnt_children code_gender amt_credit",
        [
            (1, 0, 0, "F", 10),
            (2, 1, 1, "F", 20),
            (3, 0, 3, "f", None),
            (4, 1, 3, None, 40),
        ],
    ),
    "application_test": ("sk_id_curr cnt_children code_gender", [(5, None, "X")]),
    "scorecard": (
        "feature fill_value weight",
        [("intercept", 1, -3), ("cnt_children", 2, 1)],
    ),
    "model_trees": (
        "tree_id nodes",
        [
            (
                1,
                [
                    {
                        "node_no": 1,
                        "feature": "code_gender",
                        "categories": ["F"],
                        "missing_left": True,
                        "cover": 4,
                    },
                    {"node_no": 2, "cover": 3, "leaf_value": Decimal(-4)},
                    {"node_no": 3, "cover": 1, "leaf_value": Decimal(0)},
                ],
            )
        ],
    ),
    "application_staged": (
        "row_id batch_no extracted_at sk_id_curr target code_gender amt_credit",
        [
            (1, 1, 50, "1.0", "0", "x" * 100 + "  ", "0.0005"),
            (2, 1, 10, "007", "1", None, "-0.0025"),
            (3, 2, 20, " 7", "0", None, "0.0004"),
            (4, 2, 50, "NA", None, " " + "😀" * 100, "2.5"),
            (5, 2, 60, "1.5", "na", None, "99999999999.9995"),
            (6, 2, 60, "8", "0", None, None),
        ],
    ),
    "bureau": ("credit_id sk_id_curr", [(1, 1), (1, 1), (2, 1), (3, 99)]),
    "bureau_balance": (
        "credit_id month_offset days_past_due",
        [(1, 0, 0), (1, 0, 30), (1, -1, None), (8, 0, 90)],
    ),
    "previous_application": (
        "loan_id sk_id_curr status",
        [
            (1, 1, " Approved"),
            (1, 1, " Approved"),
            (2, 1, "approved"),
            (3, 1, "refused"),
        ],
    ),
    "installments_payments": (
        "payment_id loan_id sk_id_curr installment_no due_amount paid_amount",
        [
            (1, 1, 2, 1, 100, 60),
            (1, 1, 2, 1, 100, 60),
            (2, 1, 1, 1, 110, -5),
            (3, 3, 1, 1, 9, 9),
        ],
    ),
    "pos_cash_balance": (
        "loan_id sk_id_curr month_offset installments_left days_past_due",
        [(1, 1, -2, 9, 5), (1, 1, -2, 9, 5), (1, 1, -1, None, None), (2, 1, -3, 4, 0)],
    ),
    "landing_lines": (
        "file_name line_no source_name line_text",
        [
            (name, line_no, name[:-2], text)
            for name, lines in FILES.items()
            for line_no, text in enumerate(lines)
        ],
    ),
}


def index(*proportion_pairs: tuple[float, float]) -> float:
    """Compute information value (IV) or population stability index (PSI), which share the same formula."""
    return sum((p - q) * math.log(p / q) for p, q in proportion_pairs)


INFORMATION_VALUE = index((3 / 7, 1 / 7), (1 / 7, 3 / 7))
SCORE_PSI = index((1 / 4, 1 / 6), (1 / 4, 1 / 6), (1 / 12, 1 / 2), (5 / 12, 1 / 6))

# Query -> (filter condition, expected rows after filtering).
EXAMPLES = {
    quality.check_primary_key: (
        "true",
        [
            (1, "1.0", 1, "stored"),
            (2, "007", 7, "repeated"),
            (3, " 7", 7, "repeated"),
            (4, "NA", None, "missing"),
            (5, "1.5", None, "unfit"),
        ],
    ),
    quality.check_not_null: ("true", [(4, "sk_id_curr", "NA"), (4, "target", None)]),
    quality.check_max_length: ("true", [(4, "code_gender", 101)]),
    quality.check_casts: (
        "true",
        [
            (5, "sk_id_curr", "1.5", "fraction"),
            (5, "target", "na", "not_number"),
            (5, "amt_credit", "99999999999.9995", "out_of_range"),
        ],
    ),
    quality.decimal_rounding_loss: (
        "n_values > 0",
        [("amt_credit", 4, 3, 1, 0.0005, Decimal("2.498"))],
    ),
    quality.load_audit: ("true", [(1, 2, 2, 2, 2, 0), (2, 4, 6, 2, 1, 1)]),
    quality.orphan_records: (
        "true",
        [("bureau", "sk_id_curr", 99, 1), ("bureau_balance", "credit_id", 8, 1)],
    ),
    quality.history_coverage: (
        "dataset = 'train' AND table_name IN ('bureau_balance', 'installments_payments')",
        [
            ("train", "bureau_balance", 4, 1, 3, 3, 0.0),
            ("train", "installments_payments", 4, 2, 4, 2, 1.0),
        ],
    ),
    loading.infer_column_types: (
        "true",
        [
            ("application_train_1", "n", "application_train", 1, "int64", True),
            ("application_train_1", "flag", "application_train", 2, "object", False),
            ("application_train_2", "n", "application_train", 1, "float64", True),
        ],
    ),
    loading.dtype_histogram: (
        "true",
        [
            ("application_train", "float64", 1, ["n"]),
            ("application_train", "object", 1, ["flag"]),
        ],
    ),
    loading.max_string_length: ("true", [("flag", 3, 1)]),
    profiles.information_value: (
        "column_name = 'cnt_children'",
        [
            ("cnt_children", 2, 0, 1, 0.0, 0.0, math.log(3), INFORMATION_VALUE),
            ("cnt_children", 4, 1, 0, 1.0, 1.0, -math.log(3), INFORMATION_VALUE),
            ("cnt_children", 8, 1, 1, 3.0, 3.0, 0.0, INFORMATION_VALUE),
        ],
    ),
    profiles.train_test_drift: (
        "column_name = 'code_gender'",
        [
            (
                "code_gender",
                4,
                index((5 / 12, 1 / 6), (1 / 4, 1 / 6), (1 / 4, 1 / 6), (1 / 12, 1 / 2)),
                1,
            )
        ],
    ),
    profiles.default_rate_by_category: (
        "column_name = 'code_gender'",
        [
            ("code_gender", *row)
            for row in [
                ("F", 2, 1, 0.5, 1.0),
                ("f", 1, 0, 0.0, 0.0),
                (None, 1, 1, 1.0, 2.0),
            ]
        ],
    ),
    features.bureau_balance_features: ("true", [(1, 1, 2, 1, 0.5, 30)]),
    features.pos_cash_features: ("true", [(1, 2, 3, 1 / 3, 5, 4)]),
    features.product_repayment_features: ("true", [(1, None, 2, 1, 1, 110, 55, 55)]),
    scoring.precision_recall: (
        "true",
        [
            (*point, 7 / 12)
            for point in [(HIGH, 1, 1, 0.5, 0.5, 0.5), (MIDDLE, 2, 1, 2 / 3, 1, 0.5)]
        ]
        + [(LOW, 2, 2, 0.5, 1, 1, 7 / 12)],
    ),
    scoring.threshold_cost: (
        "is_best OR threshold IN (0.5, 0.51)",
        [
            (Decimal("0.11"), 2, 1, 1, 0, 1, True),
            (Decimal("0.50"), 1, 1, 1, 1, 6, False),
            (Decimal("0.51"), 0, 0, 2, 2, 10, False),
        ],
    ),
    scoring.score_bands: (
        "band < 8",
        [
            (1, 2, 1, HIGH, HIGH, 0.5, 0.5, 0.5),
            (6, 1, 1, MIDDLE, MIDDLE, 0.119203, 1.0, 1.0),
        ],
    ),
    scoring.segment_error_rates: (
        "column_name = 'code_gender'",
        [
            ("code_gender", "F", 2, 0.0, 0.0, 1.0, 1.0),
            ("code_gender", "f", 1, 1.0, 1.0, None, None),
            ("code_gender", None, 1, 1.0, None, 0.0, None),
        ],
    ),
    scoring.decision_swap_sets: (
        "true",
        [
            ("approve", "approve", 2, 1, 0.5, 30, 20),
            ("refuse", "refuse", 1, 0, 0.0, 0, 0),
            ("refuse", "approve", 1, 1, 1.0, 40, 40),
        ],
    ),
    scoring.linear_shap_values: ("true", [(5, "cnt_children", 2.0, 0.25, -1.25)]),
    scoring.global_influence: ("true", [("code_gender", 1.5, 1.0, 1)]),
    scoring.score_drift: (
        "model = 'scorecard' AND n_test > 0",
        [("scorecard", 5, 0, 1, 1 / 12, 0.5, SCORE_PSI, 0.5)],
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("tiny")
    for name in SCHEMAS:
        columns, rows = TABLES.get(name, ("", []))
        pq.write_table(
            make_arrow_table(name, [dict(zip(columns.split(), row)) for row in rows]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_hand_computed_result(spark, tiny_dir, query):
    condition, expected = EXAMPLES[query]
    assert_same_rows(query(spark, tiny_dir).where(condition), expected)


def test_feature_auc_handles_skewed_and_tied_columns(spark):
    # Positives (defaults) are the odd ids in the upper half. Each ranks above the entire lower half and,
    # on average, half of the remaining negatives.
    feature_exprs = [
        "exp(id / 100) AS skewed",
        "int(id >= 10000) AS tied",
        "if(target = 1, NULL, id) AS one_sided",
    ]
    df = spark.range(20_000).selectExpr(
        "int(id >= 10000 AND id % 2 = 1) AS target", *feature_exprs
    )
    auc_by_column = {
        row.column_name: row.auc for row in feature_auc(df, df.columns[1:]).collect()
    }
    assert auc_by_column == pytest.approx(
        {"skewed": 5 / 6, "tied": 5 / 6, "one_sided": None}, abs=0.003
    )
