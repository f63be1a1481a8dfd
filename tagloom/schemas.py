"""Declared schemas of every input table.

Inputs are always read with these schemas: no inference, phones and ids stay
text (a leading zero survives), and a column that changes type upstream fails
the read instead of silently changing a tag.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


S, I, L, D, F, TS = StringType(), IntegerType(), LongType(), DateType(), DoubleType(), TimestampNTZType()

MILESTONE_COLUMNS = (
    "first_lead_at", "last_lead_at", "first_test_drive_at", "last_test_drive_at",
    "first_purchase_at", "last_purchase_at", "first_delivery_at", "last_delivery_at",
)

PEOPLE = _schema(
    ("person_id", L), ("pii_token", S), ("member_type", I), ("lead_status", S),
    ("is_owner", I), ("is_driver", I), ("messenger_id", S), ("registered_at", TS),
    ("channel", I), ("birthday", D), ("gender", I), ("city", S), ("district", S),
    *[(c, TS) for c in MILESTONE_COLUMNS],
    ("sso_id", S), ("is_sso_member", I), ("longitude", F), ("latitude", F), ("workshop_km", F),
)

PHONES = _schema(("pii_token", S), ("phone_key", S), ("phone", S))

WEB_ACCOUNTS = _schema(
    ("member_id", S), ("uuid", S), ("messenger_id", S), ("phone_key", S),
    ("birthday", D), ("city", S), ("created_at", TS),
)

VEHICLES = _schema(
    ("plate", S), ("phone_key", S), ("delivered_on", D), ("warranty_ends", D),
    ("insurance_ends", D), ("points", L), ("points_end", D), ("model_code", S),
    ("exterior", S), ("interior", S),
)

CAR_ORDERS = _schema(
    ("row_id", L), ("plate", S), ("dealer", S), ("dept", S), ("status", S),
    ("event_date", D), ("amount", L), ("payment", S), ("model_code", S), ("loaded_at", TS),
)

WORKSHOP_LINES = _schema(
    ("row_id", L), ("plate", S), ("dealer", S), ("dept", S), ("order_no", S),
    ("status", S), ("event_date", D), ("odometer", L), ("amount", L), ("loaded_at", TS),
)

CRM_CONTACTS = _schema(
    ("row_id", L), ("source", S), ("phone_key", S), ("dealer", S), ("dept", S),
    ("model_code", S), ("event_ts", TS), ("channel", S), ("campaign", S),
    ("category", S), ("loaded_at", TS),
)

PREORDER_SHEETS = _schema(
    ("sheet", S), ("wave", I), ("phone", S), ("project", S), ("amount", L),
    ("status", S), ("submitted_at", TS),
)

COLLECTIBLES = _schema(("token_id", L), ("uuid", S), ("claimed_on", D), ("revealed_on", D))

CAR_MODELS = _schema(("model_code", S), ("model", S), ("seats", I), ("body", S), ("energy", S))

DEALER_SITES = _schema(
    ("dealer", S), ("dept", S), ("site", S), ("postcode", S), ("city", S), ("area", S),
)

TAG_CATALOGUE = _schema(
    ("tag_id", S), ("tag_name", S), ("family", S), ("brand", S), ("retired_at", TS),
)

PAGE_VIEWS = _schema(("view_id", L), ("visitor_id", S), ("viewed_at", TS), ("device", S))
VISITOR_KEYS = _schema(("visitor_id", S), ("phone_key", S))
MESSENGER_TAGS = _schema(("messenger_id", S), ("tag_id", S), ("tag_name", S), ("tagged_at", TS))
ACTIVITIES = _schema(("activity", S), ("weight", I), ("held_on", D))

TABLES = {
    "people": PEOPLE,
    "phones": PHONES,
    "web_accounts": WEB_ACCOUNTS,
    "vehicles": VEHICLES,
    "car_orders": CAR_ORDERS,
    "workshop_lines": WORKSHOP_LINES,
    "crm_contacts": CRM_CONTACTS,
    "preorder_sheets": PREORDER_SHEETS,
    "collectibles": COLLECTIBLES,
    "car_models": CAR_MODELS,
    "dealer_sites": DEALER_SITES,
    "tag_catalogue": TAG_CATALOGUE,
    "page_views": PAGE_VIEWS,
    "visitor_keys": VISITOR_KEYS,
    "messenger_tags": MESSENGER_TAGS,
    "activities": ACTIVITIES,
}

# The long tag layout every family run publishes.
TAG_ROWS = StructType([
    StructField("person_id", L, True),
    StructField("family", S, True),
    StructField("tag_group", S, True),
    StructField("tag_item", S, True),
    StructField("tag_name", S, True),
    StructField("tag_value", S, True),
    StructField("tag_id", S, True),
    StructField("member_id", S, True),
    StructField("created_at", TimestampType(), True),
    StructField("updated_at", TimestampType(), True),
    StructField("created_by", S, True),
])
