"""Schema definitions and validation for the input and report tables."""

from collections.abc import Iterable, Iterator

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
REAL = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BYTES = BinaryType()


class SchemaMismatchError(ValueError):
    """Raised when a table's schema does not match what a job requires."""


def build_schema(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


PARAMETER_ARRAY_TYPE = ArrayType(
    build_schema(
        key=TEXT,
        value=build_schema(
            string_value=TEXT, int_value=INTEGER, float_value=REAL, double_value=REAL
        ),
    )
)

# The payload sent by the browser. The collector adds the arrival timestamp.
HIT_PAYLOAD_SCHEMA = build_schema(
    user_pseudo_id=TEXT,
    event_timestamp=INTEGER,
    event_date=TEXT,
    event_name=TEXT,
    event_params=PARAMETER_ARRAY_TYPE,
    user_properties=PARAMETER_ARRAY_TYPE,
    ecommerce=build_schema(transaction_id=TEXT, purchase_revenue=REAL),
    user_id=TEXT,
    device=build_schema(category=TEXT),
)
HIT_SCHEMA = build_schema(HIT_PAYLOAD_SCHEMA, received_at=TIMESTAMP)

# The hit fields that funnels require. Other fields are read as null when missing.
REQUIRED_HIT_SCHEMA = build_schema(
    user_pseudo_id=TEXT,
    event_timestamp=INTEGER,
    event_date=TEXT,
    event_name=TEXT,
    event_params=ArrayType(
        build_schema(key=TEXT, value=build_schema(string_value=TEXT, int_value=INTEGER))
    ),
    user_properties=ArrayType(
        build_schema(key=TEXT, value=build_schema(string_value=TEXT))
    ),
    ecommerce=build_schema(transaction_id=TEXT),
)

FEED_LINE_SCHEMA = build_schema(
    line_id=INTEGER, file_name=TEXT, received_at=TIMESTAMP, payload=TEXT
)

REPORT_DIMENSIONS_SCHEMA = build_schema(
    entry_page=TEXT,
    event_date=DATE,
    univers_affichage=TEXT,
    sous_univers=TEXT,
    type_page=TEXT,
    id_tracking=TEXT,
    id_tracking_page=TEXT,
    demande_intention=TEXT,
)
REPORT_MEASURES_SCHEMA = build_schema(
    total_sessions=INTEGER,
    logged_sessions=INTEGER,
    progressed_sessions=INTEGER,
    converted_sessions=INTEGER,
    logged_converted_sessions=INTEGER,
    average_pages_per_session=REAL,
    average_unique_pages_per_session=REAL,
    min_pages_to_conversion=INTEGER,
    max_pages_to_conversion=INTEGER,
    avg_pages_to_conversion=REAL,
    progression_rate=REAL,
    conversion_rate=REAL,
)
REPORT_SCHEMA = build_schema(REPORT_DIMENSIONS_SCHEMA, REPORT_MEASURES_SCHEMA)

TRACKING_CODE_SCHEMA = build_schema(
    id_tracking=TEXT, valid_from=DATE, channel=TEXT, campaign=TEXT
)

ERASURE_REQUEST_SCHEMA = build_schema(
    request_id=INTEGER, user_pseudo_id=TEXT, requested_at=TIMESTAMP
)

FUNNEL_PROFILE_SCHEMA = build_schema(
    profile=TEXT,
    universes=ArrayType(TEXT),
    sub_universes=ArrayType(TEXT),
    progress_markers=ArrayType(TEXT),
    conversion_event=TEXT,
    needs_transaction=FLAG,
    split_key=TEXT,
    min_sessions=INTEGER,
)


def _leaves(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaves(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from _leaves(data_type.elementType, f"{path}[]")
    else:
        yield path, data_type.simpleString()


def validate_schema(
    actual: StructType,
    expected: StructType,
    label: str,
    optional: StructType | None = None,
) -> None:
    """Raise `SchemaMismatchError` listing any missing, mistyped or unexpected fields, including nested ones.

    If `optional` is given, extra fields are allowed, but those it declares must match its types.
    """
    actual_types, expected_types = dict(_leaves(actual)), dict(_leaves(expected))
    if optional is not None:
        expected_types |= {
            path: data_type
            for path, data_type in _leaves(optional)
            if path in actual_types
        }
    errors = [
        (
            f"{path} is {actual_types[path]} instead of {data_type}"
            if path in actual_types
            else f"{path} is missing"
        )
        for path, data_type in expected_types.items()
        if actual_types.get(path) != data_type
    ]
    if optional is None:
        errors += [
            f"{path} is unexpected"
            for path in actual_types
            if path not in expected_types
        ]
    if errors:
        raise SchemaMismatchError(
            f"the columns of {label} do not fit: {'; '.join(errors)}"
        )


def validate_write_compatibility(
    actual: StructType, required_fields: Iterable[StructField], label: str
) -> None:
    """Raise `SchemaMismatchError` unless each required field has a type-compatible column, ignoring column name case."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    errors = [
        (
            f"{field.name} is missing"
            if data_type is None
            else f"{field.name} is {data_type.simpleString()}"
        )
        for field in required_fields
        if not _is_compatible_type(
            data_type := actual_types.get(field.name), field.dataType
        )
    ]
    if errors:
        raise SchemaMismatchError(f"{label} cannot hold the rows: {'; '.join(errors)}")


def _is_compatible_type(target_type: DataType | None, source_type: DataType) -> bool:
    is_wide_decimal = isinstance(
        target_type, DecimalType
    ) and target_type.precision - target_type.scale >= len(str(2**63))
    return target_type == source_type or (source_type == INTEGER and is_wide_decimal)
