"""Column names, types and keys of the data that the library reads and stores."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


class ItemColumn(NamedTuple):
    header: str
    name: str
    kind: DataType


# Line-item columns in export order: CSV header, table column name and data type.
ITEM_COLUMNS = (
    ItemColumn("BillingAccountId", "billing_account_id", STRING),
    ItemColumn("BillingAccountName", "billing_account_name", STRING),
    ItemColumn("BillingPeriodStartDate", "billing_period_start_date", DATE),
    ItemColumn("BillingPeriodEndDate", "billing_period_end_date", DATE),
    ItemColumn("BillingProfileId", "billing_profile_id", STRING),
    ItemColumn("BillingProfileName", "billing_profile_name", STRING),
    ItemColumn("InvoiceSectionId", "invoice_section_id", STRING),
    ItemColumn("InvoiceSectionName", "invoice_section_name", STRING),
    ItemColumn("PartNumber", "part_number", STRING),
    ItemColumn("ProductName", "product_name", STRING),
    ItemColumn("MeterCategory", "meter_category", STRING),
    ItemColumn("MeterSubCategory", "meter_sub_category", STRING),
    ItemColumn("MeterName", "meter_name", STRING),
    ItemColumn("MeterId", "meter_id", STRING),
    ItemColumn("MeterRegion", "meter_region", STRING),
    ItemColumn("ResourceLocation", "resource_location", STRING),
    ItemColumn("ResourceGroup", "resource_group", STRING),
    ItemColumn("ResourceId", "resource_id", STRING),
    ItemColumn("ResourceName", "resource_name", STRING),
    ItemColumn("ServiceName", "service_name", STRING),
    ItemColumn("ServiceTier", "service_tier", STRING),
    ItemColumn("SubscriptionId", "subscription_id", STRING),
    ItemColumn("SubscriptionName", "subscription_name", STRING),
    ItemColumn("CostCenter", "cost_center", STRING),
    ItemColumn("UnitOfMeasure", "unit_of_measure", STRING),
    ItemColumn("Quantity", "quantity", DOUBLE),
    ItemColumn("EffectivePrice", "effective_price", DOUBLE),
    ItemColumn("CostInBillingCurrency", "cost_in_billing_currency", DOUBLE),
    ItemColumn("BillingCurrencyCode", "billing_currency_code", STRING),
    ItemColumn("PricingModel", "pricing_model", STRING),
    ItemColumn("ChargeType", "charge_type", STRING),
    ItemColumn("Frequency", "frequency", STRING),
    ItemColumn("PublisherType", "publisher_type", STRING),
    ItemColumn("PublisherName", "publisher_name", STRING),
    ItemColumn("ReservationId", "reservation_id", STRING),
    ItemColumn("ReservationName", "reservation_name", STRING),
    ItemColumn("Tags", "tags", STRING),
    ItemColumn("Date", "usage_date", DATE),
    ItemColumn("CostAllocationRuleName", "cost_allocation_rule_name", STRING),
    ItemColumn("benefitId", "benefit_id", STRING),
    ItemColumn("benefitName", "benefit_name", STRING),
)

ITEM_FIELDS = {column.name: column.kind for column in ITEM_COLUMNS}

# Daily cost columns, named as in the cost API.
DAILY_FIELDS = {"PreTaxCost": DOUBLE, "UsageDate": LONG, "Currency": STRING}

# Lineage columns that record each row's source and ingestion time.
LINEAGE_FIELDS = {
    "_source_scope": STRING,
    "_source_scope_name": STRING,
    "_ingestion_timestamp": TIMESTAMP,
    "_ingestion_date": DATE,
    "_cost_date": DATE,
}

COST = "cost_in_billing_currency"
COST_DATE = "_cost_date"
ARRIVAL = "_arrival"
# Map column holding any response columns that are not in DAILY_FIELDS.
EXTRAS = "_extras"

# A charge is the cost of one resource for one meter and day. Overlapping scopes each deliver their
# own line item for it.
CHARGE_KEY = ("usage_date", "resource_id", "meter_id", "subscription_id")
LINE_KEY = (*CHARGE_KEY, "scope_id")
STORED_LINE_KEY = (
    COST_DATE,
    "resource_id",
    "meter_id",
    "subscription_id",
    "_source_scope",
)

# A report is the paginated API response for one run, scope and date window.
REPORT_FIELDS = {
    "run_id": LONG,
    "scope_id": STRING,
    "window_start": DATE,
    "window_end": DATE,
}
REPORT_KEY = tuple(REPORT_FIELDS)
PAGE_KEY = (*REPORT_KEY, "page_no")

COST_LINES = struct(
    line_id=LONG, scope_id=STRING, delivered_at=TIMESTAMP, **ITEM_FIELDS
)
LOAD_RUNS = struct(
    run_id=LONG,
    started_at=TIMESTAMP,
    scopes=STRING,
    storage_mode=STRING,
    arg_lifetime=BOOLEAN,
    arg_start=DATE,
    arg_end=DATE,
    arg_days=INT,
    arg_date=DATE,
    no_merge=BOOLEAN,
)
RESPONSE_PAGES = struct(
    **REPORT_FIELDS,
    page_no=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    fetch_error=STRING,
    body=STRING,
)
EXPORT_FILES = struct(
    file_id=LONG,
    file_name=STRING,
    scope_id=STRING,
    window_start=DATE,
    window_end=DATE,
    landed_at=TIMESTAMP,
    content=STRING,
)
REPORT_FILES = struct(
    file_id=LONG, folder=STRING, file_name=STRING, saved_at=TIMESTAMP, content=STRING
)
SCOPE_BUDGETS = struct(
    budget_id=LONG,
    scope_id=STRING,
    budget_month=DATE,
    currency=STRING,
    amount=DOUBLE,
    set_at=TIMESTAMP,
)
SUBSCRIPTIONS = struct(
    subscription_id=STRING, subscription_name=STRING, group_id=STRING
)
MANAGEMENT_GROUPS = struct(group_id=STRING, parent_group_id=STRING, display_name=STRING)
METER_CATALOG = struct(
    meter_id=STRING,
    meter_category=STRING,
    meter_sub_category=STRING,
    meter_name=STRING,
    meter_region=STRING,
    unit_of_measure=STRING,
)


@dataclass(frozen=True)
class TableSpec:
    """The schema, key and partitioning of a table.

    ``key`` identifies a row and includes the date column ``partition``, so a merge never moves a
    row between partitions. ``order`` names the column whose highest value marks the latest row per
    key; it is only required for upserts. The ``optional`` columns may be missing from batches and
    data files, in which case they are null.
    """

    schema: StructType
    key: tuple[str, ...]
    order: str | None = None
    partition: str = COST_DATE
    optional: tuple[str, ...] = ()

    def __post_init__(self):
        unknown_cols = {*self.key, self.order} - {*self.columns, None}
        if unknown_cols:
            raise ValueError(
                f"key or order columns are not in the schema: {sorted(unknown_cols)}"
            )
        if self.partition not in self.key:
            raise ValueError(
                f"the key must include the partition column {self.partition}"
            )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


LINE_ITEMS = TableSpec(
    struct(line_id=LONG, **ITEM_FIELDS, **LINEAGE_FIELDS), STORED_LINE_KEY, "line_id"
)

EXPORT_ITEMS = TableSpec(
    struct(
        **ITEM_FIELDS, **LINEAGE_FIELDS, _arrival=struct(file_id=LONG, record_no=LONG)
    ),
    STORED_LINE_KEY,
    ARRIVAL,
)

DAILY_COSTS = TableSpec(
    struct(
        **DAILY_FIELDS,
        **LINEAGE_FIELDS,
        _arrival=struct(
            run_id=LONG, window_start=DATE, window_end=DATE, page_no=INT, position=INT
        ),
    ),
    (COST_DATE, "_source_scope", "Currency"),
    ARRIVAL,
)


class SchemaMismatchError(ValueError):
    """Raised when column names or types differ from the expected schema."""


def validate_schema(actual: StructType, expected: StructType, label: str) -> None:
    """Raise ``SchemaMismatchError`` if column names or types differ, ignoring column order."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')} but should be {expected_types.get(name, 'absent')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{label} does not fit the declared schema: {'; '.join(mismatches)}"
        )
