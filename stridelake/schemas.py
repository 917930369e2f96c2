"""Explicit schemas for the three source feeds and the five zone tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()


class SchemaMismatch(ValueError):
    """Raised when a table's schema does not match the expected schema."""


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with `columns` appended."""
    return StructType(schema.fields + make_schema(**columns).fields)


def _reorder_schema(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


def require_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Validate column names, types and order, raising `SchemaMismatch` with the table and any mismatched columns."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"column {name} is missing"
        for name in expected_types
        if name not in actual_types
    ]
    errors += [
        f"column {name} is not pinned"
        for name in actual_types
        if name not in expected_types
    ]
    errors += [
        f"column {name} is {actual_types[name]}, not {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name, data_type) != data_type
    ]
    if not errors:
        errors = [
            f"column {name} is out of place"
            for name, expected_name in zip(actual_types, expected_types)
            if name != expected_name
        ]
    if errors:
        raise SchemaMismatch(f"table {table}: " + "; ".join(errors))


CUSTOMER = make_schema(
    customername=STRING,
    email=STRING,
    phone=STRING,
    birthday=STRING,
    serialnumber=STRING,
    registrationdate=BIGINT,
    lastupdatedate=BIGINT,
    sharewithresearchasofdate=BIGINT,
    sharewithpublicasofdate=BIGINT,
    sharewithfriendsasofdate=BIGINT,
)
MOTION = make_schema(user_=STRING, timestamp_=BIGINT, x=DOUBLE, y=DOUBLE, z=DOUBLE)
TRAINER = make_schema(
    sensorreadingtime=BIGINT, serialnumber=STRING, distancefromobject=INT
)
LABELS = make_schema(user_=STRING, timestamp_=BIGINT, isstep=INT)
LINES = make_schema(
    filepath=STRING, linenumber=BIGINT, feed=STRING, rawline=STRING, landedat=BIGINT
)

TRUSTED_MOTION = _reorder_schema(MOTION, "timestamp_", "user_", "x", "y", "z")
CURATED_CUSTOMER = _reorder_schema(
    CUSTOMER,
    "serialnumber",
    "sharewithpublicasofdate",
    "birthday",
    "registrationdate",
    "sharewithresearchasofdate",
    "customername",
    "email",
    "lastupdatedate",
    "phone",
    "sharewithfriendsasofdate",
)
TRAINING = make_schema(
    sensorreadingtime=BIGINT,
    step_trainer_serialnumber=STRING,
    distancefromobject=INT,
    accelerometer_timestamp=BIGINT,
    accelerometer_user=STRING,
    x=DOUBLE,
    y=DOUBLE,
    z=DOUBLE,
)

# Zone table schemas, in build dependency order.
ZONE_SCHEMAS = {
    "customer_trusted": CUSTOMER,
    "accelerometer_trusted": TRUSTED_MOTION,
    "customers_curated": CURATED_CUSTOMER,
    "step_trainer_trusted": TRAINER,
    "machine_learning_curated": TRAINING,
}

# The event-time column (device clock) of each sensor landing table.
READING_TIMES = {
    "accelerometer_landing": "timestamp_",
    "step_trainer_landing": "sensorreadingtime",
}

# Columns that identify a row's customer, most direct identifier first.
_OWNER_COLUMNS = ("email", "user_", "accelerometer_user", "serialnumber")


def find_owner_column(schema: StructType) -> str | None:
    """Return the customer identifier column, preferring an email to a serial number, or None if there is neither."""
    return next((name for name in _OWNER_COLUMNS if name in schema.names), None)


@dataclass(frozen=True)
class Feed:
    """A JSON Lines source. `keys` holds the expected JSON key for each column of `schema`, in schema order."""

    name: str
    keys: tuple[str, ...]
    schema: StructType

    @property
    def types(self) -> list[DataType]:
        return [field.dataType for field in self.schema]

    @property
    def table(self) -> str:
        return f"{self.name}_landing"


# Each feed's JSON keys, exactly as they appear in the source data.
CUSTOMER_FEED = Feed(
    "customer",
    (
        "customerName",
        "email",
        "phone",
        "birthDay",
        "serialNumber",
        "registrationDate",
        "lastUpdateDate",
        "shareWithResearchAsOfDate",
        "shareWithPublicAsOfDate",
        "shareWithFriendsAsOfDate",
    ),
    CUSTOMER,
)
MOTION_FEED = Feed("accelerometer", ("user", "timestamp", "x", "y", "z"), MOTION)
TRAINER_FEED = Feed(
    "step_trainer", ("sensorReadingTime", "serialNumber", "distanceFromObject"), TRAINER
)
FEEDS = {feed.name: feed for feed in (CUSTOMER_FEED, MOTION_FEED, TRAINER_FEED)}
