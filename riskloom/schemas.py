"""Schemas and constraints for the lending tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
SMALLINT = ShortType()
DECIMAL = DecimalType(14, 3)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
MONEY_TOTAL = DecimalType(24, 3)

APPLICANT_ID = "sk_id_curr"
TARGET = "target"
MAX_TEXT_LENGTH = 100


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. Parquet doesn't enforce constraints, so the loaders do.

    ``key`` is the natural key. ``unique_key`` is false if distinct rows may share a key.
    If ``merge_copies`` is true, redelivered rows are safely deduplicated; otherwise an exact
    duplicate is treated as a key violation.
    """

    name: str
    types: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_text_length: int | None = None
    unique_key: bool = True
    merge_copies: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    def columns_of(self, *data_types: DataType) -> list[str]:
        """Return the names of the columns with any of the given types, in schema order."""
        return [
            name for name, data_type in self.types.items() if data_type in data_types
        ]

    def only(self, names: Iterable[str]) -> TableSpec:
        """Return a copy of this spec restricted to the given columns."""
        selected_columns = set(names)
        if unknown_columns := selected_columns - self.types.keys():
            raise ValueError(f"{self.name} has no column {sorted(unknown_columns)}")
        return replace(
            self,
            types={
                name: data_type
                for name, data_type in self.types.items()
                if name in selected_columns
            },
            required=tuple(name for name in self.required if name in selected_columns),
        )


def _columns_with_type(data_type: DataType, names: str) -> dict[str, DataType]:
    return dict.fromkeys(names.split(), data_type)


# Metrics for the applicant's building; each has an average, a mode and a median column.
_BUILDING_METRICS = """
    apartments basementarea years_beginexpluatation years_build commonarea elevators entrances
    floorsmax floorsmin landarea livingapartments livingarea nonlivingapartments nonlivingarea
""".split()

# The 122 columns of a loan application, in schema order.
_APPLICATION_TYPES = {
    APPLICANT_ID: BIGINT,
    TARGET: SMALLINT,
    **_columns_with_type(
        TEXT, "name_contract_type code_gender flag_own_car flag_own_realty"
    ),
    "cnt_children": BIGINT,
    **_columns_with_type(
        DECIMAL, "amt_income_total amt_credit amt_annuity amt_goods_price"
    ),
    **_columns_with_type(TEXT, "name_type_suite name_income_type name_education_type"),
    **_columns_with_type(TEXT, "name_family_status name_housing_type"),
    "region_population_relative": DECIMAL,
    **_columns_with_type(BIGINT, "days_birth days_employed"),
    "days_registration": DECIMAL,
    "days_id_publish": BIGINT,
    "own_car_age": DECIMAL,
    **_columns_with_type(
        BIGINT,
        "flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email",
    ),
    "occupation_type": TEXT,
    "cnt_fam_members": DECIMAL,
    **_columns_with_type(BIGINT, "region_rating_client region_rating_client_w_city"),
    "weekday_appr_process_start": TEXT,
    "hour_appr_process_start": BIGINT,
    **_columns_with_type(
        BIGINT,
        "reg_region_not_live_region reg_region_not_work_region live_region_not_work_region",
    ),
    **_columns_with_type(
        BIGINT, "reg_city_not_live_city reg_city_not_work_city live_city_not_work_city"
    ),
    "organization_type": TEXT,
    **_columns_with_type(DECIMAL, "ext_source_1 ext_source_2 ext_source_3"),
    **{
        f"{metric}_{statistic}": DECIMAL
        for statistic in ("avg", "mode", "medi")
        for metric in _BUILDING_METRICS
    },
    **_columns_with_type(TEXT, "fondkapremont_mode housetype_mode"),
    "totalarea_mode": DECIMAL,
    **_columns_with_type(TEXT, "wallsmaterial_mode emergencystate_mode"),
    **{
        f"{kind}_{days}_cnt_social_circle": DECIMAL
        for days in (30, 60)
        for kind in ("obs", "def")
    },
    "days_last_phone_change": DECIMAL,
    **{f"flag_document_{number}": BIGINT for number in range(2, 22)},
    **{
        f"amt_req_credit_bureau_{period}": DECIMAL
        for period in ("hour", "day", "week", "mon", "qrt", "year")
    },
}

APPLICATION_TRAIN = TableSpec(
    "application_train",
    _APPLICATION_TYPES,
    key=(APPLICANT_ID,),
    required=(APPLICANT_ID, TARGET),
    max_text_length=MAX_TEXT_LENGTH,
)

APPLICATION_TEST = replace(
    APPLICATION_TRAIN.only(name for name in _APPLICATION_TYPES if name != TARGET),
    name="application_test",
)

BUREAU = TableSpec(
    "bureau",
    {
        **_columns_with_type(BIGINT, "credit_id sk_id_curr"),
        **_columns_with_type(TEXT, "credit_type status"),
        **_columns_with_type(BIGINT, "opened_day closed_day"),
        **_columns_with_type(DECIMAL, "credit_amount debt_amount"),
        "days_overdue": BIGINT,
    },
    key=("credit_id",),
    required=("credit_id", APPLICANT_ID),
    merge_copies=True,
)

BUREAU_BALANCE = TableSpec(
    "bureau_balance",
    _columns_with_type(BIGINT, "credit_id month_offset days_past_due"),
    key=("credit_id", "month_offset"),
    required=("credit_id", "month_offset"),
    unique_key=False,
    merge_copies=True,
)

PREVIOUS_APPLICATION = TableSpec(
    "previous_application",
    {
        **_columns_with_type(BIGINT, "loan_id sk_id_curr"),
        **_columns_with_type(TEXT, "product_type status"),
        "decision_day": BIGINT,
        **_columns_with_type(DECIMAL, "requested_amount granted_amount"),
        "term_months": BIGINT,
        "officer_note": TEXT,
    },
    key=("loan_id",),
    required=("loan_id", APPLICANT_ID),
    merge_copies=True,
)

INSTALLMENTS_PAYMENTS = TableSpec(
    "installments_payments",
    {
        **_columns_with_type(
            BIGINT, "payment_id loan_id sk_id_curr installment_no due_day paid_day"
        ),
        **_columns_with_type(DECIMAL, "due_amount paid_amount"),
        "posted_at": TIMESTAMP,
    },
    key=("payment_id",),
    required=("payment_id", "loan_id", APPLICANT_ID, "installment_no", "posted_at"),
    merge_copies=True,
)

POS_CASH_BALANCE = TableSpec(
    "pos_cash_balance",
    _columns_with_type(
        BIGINT, "loan_id sk_id_curr month_offset installments_left days_past_due"
    ),
    key=("loan_id", "month_offset"),
    required=("loan_id", APPLICANT_ID, "month_offset"),
    merge_copies=True,
)

CREDIT_CARD_BALANCE = TableSpec(
    "credit_card_balance",
    {
        **_columns_with_type(BIGINT, "loan_id sk_id_curr month_offset"),
        **_columns_with_type(DECIMAL, "balance credit_limit"),
    },
    key=("loan_id", "month_offset"),
    required=("loan_id", APPLICANT_ID, "month_offset"),
    merge_copies=True,
)

HISTORY_SPECS = {
    spec.name: spec
    for spec in (
        BUREAU,
        BUREAU_BALANCE,
        PREVIOUS_APPLICATION,
        INSTALLMENTS_PAYMENTS,
        POS_CASH_BALANCE,
        CREDIT_CARD_BALANCE,
    )
}
SOURCES = {
    APPLICATION_TRAIN.name: APPLICATION_TRAIN,
    APPLICATION_TEST.name: APPLICATION_TEST,
    **HISTORY_SPECS,
}

# Applicant attributes: all application columns except the key and the label.
ATTRIBUTES = APPLICATION_TEST.only(
    name for name in APPLICATION_TEST.columns if name != APPLICANT_ID
)
TEXT_ATTRIBUTES = ATTRIBUTES.columns_of(TEXT)
NUMERIC_ATTRIBUTES = ATTRIBUTES.columns_of(BIGINT, DECIMAL)

# All tables a data folder may contain: eight sources, two raw text tables (landing and staging), and two models.
SCHEMAS: dict[str, StructType | str] = {
    **{name: spec.schema for name, spec in SOURCES.items()},
    "landing_lines": "file_name string, line_no bigint, source_name string, line_text string",
    "application_staged": "row_id bigint, batch_no bigint, extracted_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in APPLICATION_TRAIN.columns),
    "scorecard": "feature string, fill_value decimal(14,3), weight decimal(12,9)",
    "model_trees": """
        tree_id bigint,
        nodes array<struct<node_no int, feature string, threshold decimal(14,3), categories array<string>,
                           missing_left boolean, cover bigint, leaf_value decimal(12,9)>>
    """,
}
