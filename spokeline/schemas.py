"""Column lists and typed schemas of the retail tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Business columns of the three workbook sheets, in sheet order.
TRANSACTION_SHEET_COLUMNS = [
    "transaction_id", "product_id", "customer_id", "transaction_date", "online_order",
    "order_status", "brand", "product_line", "product_class", "product_size",
    "list_price", "standard_cost", "product_first_sold_date",
]
CUSTOMER_SHEET_COLUMNS = [
    "customer_id", "first_name", "last_name", "gender", "past_3_years_bike_related_purchases",
    "dob", "job_title", "job_industry_category", "wealth_segment", "deceased_indicator",
    "default", "owns_car", "tenure",
]
ADDRESS_SHEET_COLUMNS = [
    "customer_id", "address", "postcode", "state", "country", "property_valuation",
]
# Sheet names inside a delivered workbook.
TRANSACTION_SHEET = "Transactions"
CUSTOMER_SHEET = "CustomerDemographic"
ADDRESS_SHEET = "CustomerAddress"

# Columns describing where a landed row came from.
SOURCE_COLUMNS = ["src_file", "src_row", "extracted_at"]
LOAD_ORDER = ["extracted_at", "src_file", "src_row"]

PRODUCT_ATTRIBUTES = [
    "brand", "product_line", "product_class", "product_size",
    "list_price", "standard_cost", "product_first_sold_date",
]

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def text_schema(columns: list[str]) -> T.StructType:
    return _schema(*[(c, _S) for c in columns])


STG_TRANSACTIONS = _schema(*[(c, _S) for c in TRANSACTION_SHEET_COLUMNS],
                           ("src_file", _S), ("src_row", _L))
STG_CUSTOMERS = _schema(*[(c if c != "default" else "default_x", _S) for c in CUSTOMER_SHEET_COLUMNS],
                        ("src_file", _S), ("src_row", _L))
STG_ADDRESSES = _schema(*[(c, _S) for c in ADDRESS_SHEET_COLUMNS], ("src_file", _S), ("src_row", _L))

DWH_PRODUCTS = _schema(
    ("product_id", _L), ("brand", _S), ("product_line", _S), ("product_class", _S),
    ("product_size", _S), ("list_price", T.FloatType()), ("standard_cost", T.FloatType()),
    ("product_first_sold_date", _S), ("create_dt", _TS), ("update_dt", _TS))

DWH_CUSTOMERS = _schema(
    ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("gender", _S),
    ("past_3_years_bike_related_purchases", _S), ("dob", T.DateType()), ("job_title", _S),
    ("job_industry_category", _S), ("wealth_segment", _S), ("deceased_indicator", _S),
    ("owns_car", _S), ("tenure", _S), ("address", _S), ("postcode", _S), ("state", _S),
    ("country", _S), ("property_valuation", _S), ("create_dt", _TS), ("update_dt", _TS))

DWH_TRANSACTIONS = _schema(
    ("transaction_id", _L), ("product_id", _L), ("customer_id", _L),
    ("transaction_date", T.DateType()), ("online_order", T.BooleanType()),
    ("order_status", _S), ("create_dt", _TS), ("update_dt", _TS))

# The model-input table in its fixed column order.
ML_DATA = _schema(
    ("transaction_id", _L), ("online_order", _I), ("gender", _I),
    ("past_3_years_bike_related_purchases", _I), ("age", _I),
    ("job_industry_category", _S), ("wealth_segment", _S), ("owns_car", _I))

# Numeric model features, in feature order, ahead of the indicator columns.
NUMERIC_FEATURES = ["gender", "past_3_years_bike_related_purchases", "age", "owns_car"]
# Category columns one-hot encoded for the model, in indicator order.
CATEGORY_FEATURES = ["wealth_segment", "job_industry_category"]
LABEL = "online_order"

# The log of deliveries a keyed load has committed.
DELIVERY_LOG = _schema(("extracted_at", _TS), ("loaded_at", _TS))

WEB_DATA = _schema(("category", _S), ("page_number", _I), ("tile_position", _I),
                   ("item_name", _S), ("price", _S))
