"""Explicit schemas for the input tables.

An explicit schema avoids a schema inference pass and rejects deliveries with mismatched columns. For feeds
without one, see ``evolving``.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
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

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


FACT_COFFEE_SALES = struct(
    date_key=BIGINT,
    store_key=BIGINT,
    txn_seq=INT,
    quantity_sold=INT,
    product_key=BIGINT,
    customer_key=BIGINT,
    landed_ts=TIMESTAMP,
)

DIM_PRODUCT = struct(
    product_key=BIGINT,
    product_name=STRING,
    product_category=STRING,
    product_subcategory=STRING,
    is_beans=BOOLEAN,
    available_in_store=BOOLEAN,
    available_online=BOOLEAN,
    list_price_usd=DOUBLE,
    cost_of_goods_usd=DOUBLE,
)

DIM_DATE = struct(
    date_key=BIGINT,
    date=DATE,
    year=INT,
    month=INT,
    day=INT,
    calendar_week=INT,
    day_of_week=INT,
    day_name=STRING,
    is_weekend=BOOLEAN,
    season=STRING,
    is_us_public_holiday=BOOLEAN,
)

STORE_REPORTING = struct(
    store_key=BIGINT,
    store_name=STRING,
    store_type=STRING,
    city=STRING,
    neighborhood_or_channel=STRING,
    is_online=BOOLEAN,
    store_area_sqm=DOUBLE,
    seating_capacity=INT,
    num_employees=INT,
    store_manager=STRING,
    tax_rate=DOUBLE,
    country_name=STRING,
    country_iso2=STRING,
    country_iso3=STRING,
    state_province=STRING,
    state_iso2=STRING,
    county_district=STRING,
    postal_code=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

STORE_PLANNING = struct(
    open_date=DATE,
    close_date=DATE,
    base_volume=INT,
    noise_stddev=DOUBLE,
    monthly_growth_pct=DOUBLE,
    ramp_months=INT,
    shock_start=DATE,
    shock_end=DATE,
    shock_depth=DOUBLE,
    shock_sigma=DOUBLE,
    recovery_start=DATE,
    recovery_rate=DOUBLE,
)

STORE_LISTS = struct(
    weekday_weights=ArrayType(DOUBLE),
    product_mix=ArrayType(struct(product_key=BIGINT, weight=DOUBLE)),
)

# CSV does not support arrays, so stores are landed without the array columns.
FLAT_STORE = StructType([*STORE_REPORTING, *STORE_PLANNING])
DIM_STORE = StructType([*FLAT_STORE, *STORE_LISTS])

DIM_CUSTOMER = struct(
    customer_key=BIGINT,
    loyalty_segment=STRING,
    channel_preference=STRING,
    is_home_barista=BOOLEAN,
    city=STRING,
)

MACHINES = struct(
    machine_id=STRING,
    location_name=STRING,
    machine_model=STRING,
    manufacturer=STRING,
    install_date=DATE,
    last_service=DATE,
    status=STRING,
)

FAULT_EVENTS = struct(
    event_id=STRING,
    machine_id=STRING,
    event_ts=TIMESTAMP,
    fault_code=STRING,
    fault_desc=STRING,
    severity=STRING,
    resolved=BOOLEAN,
    resolved_ts=TIMESTAMP,
    technician_id=STRING,
)

SERVICE_ORDERS = struct(
    order_id=STRING,
    machine_id=STRING,
    created_ts=TIMESTAMP,
    fault_code=STRING,
    part_id=STRING,
    technician_notes=STRING,
    status=STRING,
)

FAULT_REPORT_FILES = struct(
    file_name=STRING, modification_time=TIMESTAMP, content=BINARY
)

ENDPOINT_USAGE = struct(
    request_id=STRING,
    request_time=TIMESTAMP,
    requester=STRING,
    endpoint_name=STRING,
    input_token_count=BIGINT,
    output_token_count=BIGINT,
    latency_ms=BIGINT,
    request_text=STRING,
)

TRACE_SPANS = struct(
    span_id=BIGINT,
    trace_id=BIGINT,
    parent_span_id=BIGINT,
    tool=STRING,
    start_ms=BIGINT,
    end_ms=BIGINT,
    state=STRING,
    input=STRING,
    output=STRING,
)

TRACE_ASSESSMENTS = struct(
    trace_id=BIGINT, reviewer=STRING, name=STRING, value=STRING, comment=STRING
)

SUPPORT_PROMPTS = struct(request_id=BIGINT, request_time=TIMESTAMP, request_text=STRING)

PII_EXAMPLES = struct(
    example_id=BIGINT,
    text=STRING,
    marks=ArrayType(struct(kind=STRING, start=INT, length=INT)),
)

FAULT_LETTERS = struct(letter_id=BIGINT, received_ts=TIMESTAMP, body=STRING)

INPUT_SCHEMAS = {
    "fact_coffee_sales": FACT_COFFEE_SALES,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "dim_store": DIM_STORE,
    "dim_customer": DIM_CUSTOMER,
    "machines": MACHINES,
    "fault_events": FAULT_EVENTS,
    "service_orders": SERVICE_ORDERS,
    "fault_report_files": FAULT_REPORT_FILES,
    "endpoint_usage": ENDPOINT_USAGE,
    "trace_spans": TRACE_SPANS,
    "trace_assessments": TRACE_ASSESSMENTS,
    "support_prompts": SUPPORT_PROMPTS,
    "pii_examples": PII_EXAMPLES,
    "fault_letters": FAULT_LETTERS,
}
