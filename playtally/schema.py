"""Schemas of the event log in its stored, flat and nested forms, and of the settings tables."""

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PLAYER_KEYS = ("run_id", "user_id")

# Deduplication key: rows that match on these columns are the same event.
EVENT_KEY = ("run_id", "event_id")

# Timestamps often tie, so the event ID is the tiebreaker.
TIME_ORDER = ("event_timestamp", "event_id")

# Sentinel value that the loader stores for missing or unparseable dates.
DEFAULT_DATE = date(1970, 1, 1)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_DATE = DateType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable fields appended."""
    return StructType([*schema, *build_struct(**fields)])


ENVELOPE_FIELDS = {
    "event_id": _TEXT,
    "event_name": _TEXT,
    "event_timestamp": TimestampNTZType(),
    "user_id": _TEXT,
    "session_id": _TEXT,
}
DEVICE_FIELDS = dict.fromkeys(
    (
        "device_id",
        "platform",
        "os_version",
        "app_version",
        "device_model",
        "country",
        "language",
    ),
    _TEXT,
)
STATE_FIELDS = {
    "player_level": _INT,
    "vip_level": _INT,
    "total_spent_usd": FloatType(),
    "days_since_install": _INT,
    "cohort_date": _DATE,
    "current_chapter": _INT,
}
JSON_FIELDS = {"ab_tests": _TEXT, "event_properties": _TEXT}
EVENT_FIELDS = ENVELOPE_FIELDS | DEVICE_FIELDS | STATE_FIELDS | JSON_FIELDS

# Nested objects that hold the device and player state fields in a JSON record.
NESTED_BLOCKS = {"device": DEVICE_FIELDS, "user_properties": STATE_FIELDS}

STORED_EVENT_SCHEMA = build_struct(run_id=_TEXT, **EVENT_FIELDS, event_date=_DATE)

FLAT_EVENT_SCHEMA = build_struct(**EVENT_FIELDS | {"cohort_date": _TEXT})

# Leaf fields are read as strings and cast later, so one malformed value does not invalidate the record.
NESTED_EVENT_SCHEMA = build_struct(
    **dict.fromkeys(ENVELOPE_FIELDS, _TEXT),
    **{
        block: build_struct(**dict.fromkeys(fields, _TEXT))
        for block, fields in NESTED_BLOCKS.items()
    },
    **JSON_FIELDS,
)

LINE_FIELDS = {"line_id": _LONG, "file_name": _TEXT, "line_text": _TEXT}

TABLE_SCHEMAS = {
    "game_events": STORED_EVENT_SCHEMA,
    "event_lines": build_struct(**LINE_FIELDS),
    "flat_events": extend_schema(FLAT_EVENT_SCHEMA, file_name=_TEXT),
    "load_requests": build_struct(
        request_id=_LONG,
        team=_TEXT,
        file_name=_TEXT,
        run_id=_TEXT,
        replace_existing=_BOOLEAN,
        delete_run_id=_TEXT,
    ),
    "run_settings": build_struct(
        run_id=_TEXT, ab_salt=_LONG, start_date=_DATE, duration_days=_INT
    ),
    "ab_variants": build_struct(
        test_name=_TEXT,
        variant=_TEXT,
        ordinal=_INT,
        weight=_DOUBLE,
        enabled=_BOOLEAN,
        min_days=_INT,
        price_usd=_DOUBLE,
    ),
    "channel_costs": build_struct(install_source=_TEXT, cac_usd=_DOUBLE),
    "install_plan": build_struct(plan_date=_DATE, install_source=_TEXT, installs=_LONG),
    "promo_calendar": build_struct(
        promo_id=_TEXT,
        promo_type=_TEXT,
        title=_TEXT,
        featured_hero_id=_TEXT,
        start_date=_DATE,
        end_date=_DATE,
    ),
    "shop_products": build_struct(
        product_id=_TEXT, product_name=_TEXT, price_usd=_DOUBLE, gems=_INT
    ),
    "payload_fields": build_struct(
        event_name=_TEXT, field_name=_TEXT, field_type=_TEXT, is_required=_BOOLEAN
    ),
}
