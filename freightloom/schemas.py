"""Schemas and business keys of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
DECIMAL = DecimalType(18, 4)
BOOLEAN = BooleanType()


def _fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


PRODUCT_FIELDS = _fields(
    product_id=TEXT,
    product_name=TEXT,
    product_category=TEXT,
    product_sub_category=TEXT,
    brand_name=TEXT,
    unit_cost=DECIMAL,
    unit_price=DECIMAL,
    reorder_point=INT,
    safety_stock_level=INT,
    lead_time_days=INT,
    is_perishable=BOOLEAN,
    storage_requirement=TEXT,
    weight_kg=DECIMAL,
    dimensions_cm=TEXT,
    supplier_id=TEXT,
)
SUPPLIER_FIELDS = _fields(
    supplier_id=TEXT,
    supplier_name=TEXT,
    supplier_category=TEXT,
    supplier_country=TEXT,
    supplier_city=TEXT,
    supplier_rating=DECIMAL,
    contract_status=TEXT,
    payment_terms=TEXT,
    risk_score=INT,
    lead_time_variance_days=INT,
    on_time_delivery_rate=DECIMAL,
    minimum_order_quantity=INT,
)
ORDER = _fields(
    order_id=TEXT,
    product_id=TEXT,
    supplier_id=TEXT,
    order_date=TEXT,
    promised_delivery_date=TEXT,
    actual_delivery_date=TEXT,
    quantity_ordered=INT,
    quantity_received=INT,
    quantity_damaged=INT,
    order_status=TEXT,
    shipping_mode=TEXT,
    carrier_name=TEXT,
    shipping_cost=DECIMAL,
    tracking_number=TEXT,
    customs_clearance_status=TEXT,
)
SNAPSHOT_FIELDS = _fields(
    snapshot_date=TEXT,
    product_id=TEXT,
    stock_on_hand=INT,
    stock_allocated=INT,
    stock_in_transit=INT,
    maximum_capacity_stock=INT,
    days_of_supply_remaining=DECIMAL,
)
INCIDENT_FIELDS = _fields(
    incident_id=TEXT,
    order_id=TEXT,
    incident_date=TEXT,
    financial_loss_amount=DECIMAL,
    impact_level=TEXT,
    root_cause_category=TEXT,
)

_LOAD_METADATA_FIELDS = _fields(load_seq=LongType())
_CHANGE_METADATA_FIELDS = _fields(
    change_seq=LongType(), changed_at=TimestampNTZType(), received_at=TimestampNTZType()
)
_EXPORT_LINE_FIELDS = _fields(
    source_table=TEXT, file_name=TEXT, line_no=INT, line_text=TEXT
)

RAW_TABLE_FIELDS = {
    "raw_products": PRODUCT_FIELDS,
    "raw_suppliers": SUPPLIER_FIELDS,
    "raw_orders": ORDER,
    "raw_inventory": SNAPSHOT_FIELDS,
    "raw_incidents": INCIDENT_FIELDS,
}
RAW_TABLES = tuple(RAW_TABLE_FIELDS)
CLEAN_NAMES = {name: name.replace("raw_", "clean_") for name in RAW_TABLES}

BUSINESS_KEYS = {
    "raw_products": ("product_id",),
    "raw_suppliers": ("supplier_id",),
    "raw_orders": ("order_id",),
    "raw_inventory": ("product_id", "snapshot_date"),
    "raw_incidents": ("incident_id",),
}

SCHEMAS = {
    **{
        name: StructType(_LOAD_METADATA_FIELDS + fields)
        for name, fields in RAW_TABLE_FIELDS.items()
    },
    "order_changes": StructType(_CHANGE_METADATA_FIELDS + ORDER),
    "product_changes": StructType(_CHANGE_METADATA_FIELDS + PRODUCT_FIELDS),
    "export_lines": StructType(_LOAD_METADATA_FIELDS + _EXPORT_LINE_FIELDS),
}

ORDER_COLUMNS = tuple(field.name for field in ORDER)
