"""The warehouse tables: columns, types, string widths, keys and references."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT, INT, DATE, TEXT = LongType(), IntegerType(), DateType(), StringType()
DEC = DecimalType(18, 2)
MONEY = DecimalType(19, 4)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    width: int | None = None  # declared character width of text columns


@dataclass(frozen=True)
class Reference:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    references: tuple[Reference, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> StructType:
        """Declared columns; text columns carry their width as ``{"width": n}``
        metadata, which Spark keeps in the Parquet schema."""
        return StructType([StructField(c.name, c.dtype, True, _width_metadata(c)) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def widths(self) -> list[tuple[str, int]]:
        return [(c.name, c.width) for c in self.columns if c.width is not None]


def _width_metadata(column: Column) -> dict:
    return {"width": column.width} if column.width is not None else {}


def _t(name, cols, key, refs=()):
    return TableSpec(name, tuple(Column(*c) for c in cols), tuple(key), tuple(refs))


def _r(cols, parent, parent_cols=None):
    cols = tuple(cols.split(","))
    return Reference(cols, parent, tuple(parent_cols.split(",")) if parent_cols else cols)


DIMENSIONS = (
    _t("dim_employee", [
        ("employee_id", BIGINT), ("first_name", TEXT, 50), ("last_name", TEXT, 50),
        ("department_id", BIGINT), ("department_name", TEXT, 50), ("job_title", TEXT, 50),
        ("hire_date", DATE), ("gender", TEXT, 1), ("marital_status", TEXT, 1),
    ], ["employee_id", "department_id"]),
    _t("dim_training", [
        ("training_id", BIGINT), ("training_name", TEXT, 100), ("department_id", BIGINT),
        ("training_category", TEXT, 50), ("training_location", TEXT, 50), ("training_duration", INT),
    ], ["training_id"]),
    _t("dim_manager", [
        ("manager_id", BIGINT), ("manager_name", TEXT, 100), ("department_id", BIGINT),
        ("manager_job_title", TEXT, 50), ("manager_hire_date", DATE),
    ], ["manager_id", "department_id"]),
    _t("dim_department", [
        ("department_id", BIGINT), ("department_name", TEXT, 50), ("number_of_employees", BIGINT),
    ], ["department_id"]),
    _t("dim_job_role", [
        ("job_role_id", BIGINT), ("department_id", BIGINT), ("job_title", TEXT, 50),
        ("employee_count", BIGINT),
    ], ["job_role_id"]),
    _t("dim_sales", [
        ("sales_person_id", BIGINT), ("quota", DEC), ("quota_date", DATE), ("commission_pct", DEC),
        ("sales_last_year", DEC), ("current_total_sales", DEC),
    ], ["sales_person_id", "quota_date"]),
    _t("dim_date", [
        ("full_date_alternate_key", DATE), ("date_year", INT), ("date_month", INT),
        ("date_quarter", INT), ("day_of_week", INT), ("week_of_month", INT), ("day_name", TEXT, 20),
    ], ["full_date_alternate_key"]),
    _t("dim_product_sales", [
        ("product_id", BIGINT), ("product_name", TEXT, 100), ("standard_cost", MONEY),
        ("list_price", MONEY), ("sales_order_id", BIGINT), ("order_qty", INT),
        ("product_subcategory", TEXT, 255), ("product_category", TEXT, 255), ("online_order_flag", INT),
    ], ["product_id", "sales_order_id"]),
    _t("dim_customer", [
        ("customer_id", BIGINT), ("customer_name", TEXT, 50), ("territory_id", BIGINT),
        ("sales_person_id", BIGINT), ("account_number", TEXT, 40), ("sales_order_id", BIGINT),
        ("total_due", DEC), ("address_id", BIGINT), ("customer_email_address", TEXT, 50),
        ("phone_number", TEXT, 50),
    ], ["customer_id", "sales_order_id", "address_id"]),
)

FACTS = (
    _t("fact_man_power", [
        ("fact_man_power_id", BIGINT), ("department_id", BIGINT), ("department_name", TEXT, 50),
        ("manager_id", BIGINT), ("manager_name", TEXT, 100), ("job_role_id", BIGINT),
        ("job_title", TEXT, 50), ("number_of_employees", BIGINT),
    ], ["fact_man_power_id"], [
        _r("manager_id,department_id", "dim_manager"),
        _r("manager_id,department_id", "dim_employee", "employee_id,department_id"),
        _r("department_id", "dim_department"),
        _r("job_role_id", "dim_job_role"),
    ]),
    _t("fact_employee_performance", [
        ("fact_personel_sales_id", BIGINT), ("sales_person_id", BIGINT), ("department_id", BIGINT),
        ("name", TEXT, 100), ("hire_date", DATE), ("quota", DEC), ("quota_date", DATE),
        ("commission_pct", DEC), ("sales_last_year", DEC), ("current_total_sales", DEC),
    ], ["fact_personel_sales_id"], [
        _r("sales_person_id,quota_date", "dim_sales"),
        _r("sales_person_id,department_id", "dim_employee", "employee_id,department_id"),
        _r("quota_date", "dim_date", "full_date_alternate_key"),
    ]),
    _t("fact_manager_sales", [
        ("department_id", BIGINT), ("manager_id", BIGINT), ("manager_name", TEXT, 50),
        ("job_title", TEXT, 50), ("hire_date", DATE), ("quota_date", DATE), ("quota", DEC),
        ("total_sales", DEC),
    ], ["manager_id", "quota_date"], [
        _r("manager_id,department_id", "dim_manager"),
        _r("manager_id,quota_date", "dim_sales", "sales_person_id,quota_date"),
        _r("quota_date", "dim_date", "full_date_alternate_key"),
    ]),
    _t("fact_employee_training", [
        ("training_id", BIGINT), ("training_name", TEXT, 50), ("department_id", BIGINT),
        ("department_name", TEXT, 50), ("manager_id", BIGINT), ("training_category", TEXT, 50),
        ("training_duration", INT), ("training_location", TEXT, 20), ("employee_id", BIGINT),
    ], ["training_id", "manager_id", "department_name"], [
        _r("employee_id,department_id", "dim_employee"),
        _r("manager_id,department_id", "dim_manager"),
        _r("department_id", "dim_department"),
        _r("training_id", "dim_training"),
    ]),
    _t("fact_internet_sales", [
        ("customer_id", BIGINT), ("address_id", BIGINT), ("product_id", BIGINT),
        ("product_name", TEXT, 50), ("product_category", TEXT, 50), ("product_subcategory", TEXT, 50),
        ("sales_order_id", BIGINT), ("list_price", DEC), ("total_due", DEC),
    ], ["customer_id", "address_id", "product_id", "sales_order_id"], [
        _r("customer_id,sales_order_id,address_id", "dim_customer"),
        _r("product_id,sales_order_id", "dim_product_sales"),
    ]),
)

# Facts loaded on their own, outside the rebuild of the fourteen tables above.
STAFF_FACTS = (
    _t("fact_training_attendance", [
        ("training_id", BIGINT), ("training_name", TEXT, 100), ("department_id", BIGINT), ("department_name", TEXT, 50),
        ("training_category", TEXT, 50), ("training_duration", INT), ("training_location", TEXT, 50),
        ("employee_id", BIGINT), ("attended_on", DATE), ("hours", DecimalType(6, 2)),
    ], ["employee_id", "training_id", "attended_on"]),
    _t("fact_performance_review", [
        ("employee_id", BIGINT), ("review_date", DATE), ("reviewer_id", BIGINT), ("department_id", BIGINT),
        ("department_name", TEXT), ("rating", INT), ("previous_rating", INT),
    ], ["employee_id", "review_date"]),
)

TABLES: dict[str, TableSpec] = {t.name: t for t in DIMENSIONS + FACTS + STAFF_FACTS}
DIMENSION_NAMES = tuple(t.name for t in DIMENSIONS)
FACT_NAMES = tuple(t.name for t in FACTS)


def conform(df, spec: TableSpec):
    """Cast to the declared column types in declared order, with the declared
    widths as column metadata; a column the frame lacks becomes a typed null
    (loads are by declared position)."""
    from pyspark.sql import functions as F

    have = set(df.columns)
    return df.select(*[
        (F.col(c.name) if c.name in have else F.lit(None)).cast(c.dtype).alias(c.name, metadata=_width_metadata(c))
        for c in spec.columns
    ])
