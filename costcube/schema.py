"""Fields of the usage feed and of the record store.

A usage export carries 40 fields. The store keeps 39 of them as typed,
non-null columns plus a record id, and holds the tags of a record nested as
an array of (name, value) pairs instead of the raw JSON text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Store types of the feed fields; text widths are in characters.
INT_FIELDS = ["AccountId", "ConsumedServiceId", "DepartmentId", "ProductId", "ResourceLocationId"]
BIGINT_FIELDS = ["SubscriptionId"]
BOOLEAN_FIELDS = ["ChargesBilledSeparately"]
DATE_FIELDS = ["Date"]
COST_TYPE = T.DecimalType(28, 22)
QUANTITY_TYPE = T.DecimalType(28, 16)
DECIMAL_FIELDS = {"Cost": COST_TYPE, "ConsumedQuantity": QUANTITY_TYPE, "ResourceRate": QUANTITY_TYPE}
GUID_FIELDS = ["MeterId", "ResourceGuid", "SubscriptionGuid"]

# Widths of the text columns of the store; AdditionalInfo and Tags are unbounded.
TEXT_WIDTHS = {
    "AccountName": 50, "AccountOwnerEmail": 50, "ConsumedService": 50, "CostCenter": 50,
    "DepartmentName": 50, "Location": 50, "MeterRegion": 50, "OfferId": 50, "PartNumber": 50,
    "ResourceLocation": 50, "ServiceAdministratorId": 50, "ServiceInfo1": 50, "ServiceInfo2": 50,
    "ServiceName": 50, "StoreServiceIdentifier": 50, "UnitOfMeasure": 50,
    "MeterCategory": 100, "MeterName": 100, "MeterSubCategory": 100, "ResourceGroup": 100,
    "ServiceTier": 100, "SubscriptionName": 100,
    "Product": 150,
    "InstanceId": 512,
    "MeterId": 36, "ResourceGuid": 36, "SubscriptionGuid": 36,
    "AdditionalInfo": None,
}

# The 39 feed fields kept by the store, in feed (alphabetical) order; Tags is the 40th.
FEED_FIELDS = sorted(
    INT_FIELDS + BIGINT_FIELDS + BOOLEAN_FIELDS + DATE_FIELDS + list(DECIMAL_FIELDS) + list(TEXT_WIDTHS)
)
ALL_FEED_FIELDS = sorted(FEED_FIELDS + ["Tags"])
TEXT_FIELDS = sorted(TEXT_WIDTHS)
# Every field that lands as text, GUIDs and tags included.
PROFILED_TEXT_FIELDS = sorted({*TEXT_FIELDS, *GUID_FIELDS, "Tags"})

ZERO_GUID = "00000000-0000-0000-0000-000000000000"
TAG_NAME_WIDTH = 442
TAG_VALUE_WIDTH = 256

TAG_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)


def store_type(name: str) -> T.DataType:
    """Spark type of one field in the record store."""
    if name in INT_FIELDS:
        return T.IntegerType()
    if name in BIGINT_FIELDS:
        return T.LongType()
    if name in BOOLEAN_FIELDS:
        return T.BooleanType()
    if name in DATE_FIELDS:
        return T.DateType()
    if name in DECIMAL_FIELDS:
        return DECIMAL_FIELDS[name]
    if name == "Tags":
        return TAG_TYPE
    return T.StringType()


def store_schema(with_month: bool = False) -> T.StructType:
    """Schema of the record store: RecordId, the 39 fields, nested Tags."""
    fields = [T.StructField("RecordId", T.StringType())]
    fields += [T.StructField(c, store_type(c)) for c in FEED_FIELDS]
    fields.append(T.StructField("Tags", TAG_TYPE))
    if with_month:
        fields.append(T.StructField("Month", T.StringType()))
    return T.StructType(fields)


STORE_COLUMNS = ["RecordId"] + FEED_FIELDS + ["Tags"]
