"""Type inference from strings and lossless type widening for columns without a declared schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    struct,
    timestamp_seconds,
    to_csv,
    to_json,
    transform,
    transform_keys,
    transform_values,
    unix_date,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from brewline.sources.schemas import BIGINT, BINARY, DATE, DOUBLE, STRING, TIMESTAMP

# Placeholder type for a column with no non-null values so far.
UNKNOWN_TYPE = NullType()
# A double can represent every integer up to this value exactly.
MAX_SAFE_INTEGER = 2**53
MAX_DECIMAL_PRECISION = 38
NESTED_TYPES = (ArrayType, MapType, StructType)
INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
TYPE_CATEGORIES = {
    "boolean": BooleanType,
    "integer": IntegralType,
    "float": FractionalType,
    "date": DateType,
    "timestamp": (TimestampType, TimestampNTZType),
    "text": (StringType, NullType),
}

# Reject leading zeros and plus signs: they indicate a code or phone number, and a numeric cast would drop them.
_INTEGER = r"-?(?:0|[1-9]\d*)"
_FLOAT = rf"(?:{_INTEGER}(?:\.\d*)?|-?\.\d+)(?:[eE][+-]?\d+)?"
_DATE = r"\d{4}-\d\d-\d\d"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_TIMESTAMP = rf"{_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?{_ZONE}?"
UTC_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def get_type_category(column_type: DataType) -> str:
    """Return the type's category name, falling back to its Spark type name."""
    return next(
        (
            category
            for category, types in TYPE_CATEGORIES.items()
            if isinstance(column_type, types)
        ),
        column_type.simpleString(),
    )


def parse_text(text: Column, column_type: DataType) -> Column:
    """Parse ``text`` as ``column_type``. Timestamps without a time zone are treated as UTC."""
    if column_type == TIMESTAMP:
        suffix = (
            when(~text.contains(":"), " 00:00:00Z")
            .when(text.rlike(rf"{_ZONE}\z"), "")
            .otherwise("Z")
        )
        text = concat(text, suffix)
    return text.try_cast(column_type)


def infer_text_type(text: Column) -> Column:
    """Return the name of the first type that fits ``text``: boolean, bigint, double, date, timestamp or string."""

    def fully_matches(pattern: str) -> Column:
        return text.rlike(rf"\A(?:{pattern})\z")

    is_finite = fully_matches(_FLOAT) & (F.abs(text.try_cast(DOUBLE)) < float("inf"))
    return (
        when(
            fully_matches(_INTEGER),
            when(text.try_cast("bigint").isNull(), "string").otherwise("bigint"),
        )
        .when(fully_matches("(?i)true|false"), "boolean")
        .when(is_finite | fully_matches("NaN|-?Inf(?:inity)?"), "double")
        .when(fully_matches(_DATE) & parse_text(text, DATE).isNotNull(), "date")
        .when(
            fully_matches(_TIMESTAMP) & parse_text(text, TIMESTAMP).isNotNull(),
            "timestamp",
        )
        .otherwise("string")
    )


def _common_element_type(one: DataType, other: DataType) -> DataType:
    """Like ``common_type``, but never widens bigint to double, as nested values are not checked for precision loss."""
    widened_type = common_type(one, other)
    return STRING if widened_type == DOUBLE and BIGINT in (one, other) else widened_type


def _common_nested_type(one: DataType, other: DataType) -> DataType:
    """Merge two array, map or struct types. Struct fields match by name case-insensitively and keep the first casing."""
    if isinstance(one, ArrayType):
        return ArrayType(_common_element_type(one.elementType, other.elementType))
    if isinstance(one, MapType):
        return MapType(
            _common_element_type(one.keyType, other.keyType),
            _common_element_type(one.valueType, other.valueType),
        )
    fields: dict[str, StructField] = {}
    for field in [*one, *other]:
        existing = fields.get(field.name.lower(), field)
        fields[field.name.lower()] = StructField(
            existing.name, _common_element_type(existing.dataType, field.dataType)
        )
    return StructType(list(fields.values()))


def common_type(one: DataType, other: DataType) -> DataType:
    """Return the narrowest common type, or string if none fits. Lossless except for large integers widened to double."""
    if one == other or UNKNOWN_TYPE in (one, other):
        return other if one == UNKNOWN_TYPE else one
    if isinstance(one, NESTED_TYPES) and type(one) is type(other):
        return _common_nested_type(one, other)
    if one in INTEGER_PRECISION and other in INTEGER_PRECISION:
        return max(one, other, key=INTEGER_PRECISION.get)
    decimals = [
        (
            DecimalType(INTEGER_PRECISION[dtype], 0)
            if dtype in INTEGER_PRECISION
            else dtype
        )
        for dtype in (one, other)
    ]
    if all(isinstance(dtype, DecimalType) for dtype in decimals):
        scale = max(dtype.scale for dtype in decimals)
        precision = scale + max(dtype.precision - dtype.scale for dtype in decimals)
        return (
            DecimalType(precision, scale)
            if precision <= MAX_DECIMAL_PRECISION
            else STRING
        )
    if {one, other} <= {*INTEGER_PRECISION, FloatType(), DOUBLE}:
        return DOUBLE
    return TIMESTAMP if {one, other} == {DATE, TIMESTAMP} else STRING


def _widen_nested(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Recursively widen an array, map or struct. New struct fields are set to null."""
    if isinstance(to_type, ArrayType):
        return transform(
            value,
            lambda element: widen(element, from_type.elementType, to_type.elementType),
        )
    if isinstance(to_type, MapType):
        with_widened_keys = transform_keys(
            value, lambda k, _: widen(k, from_type.keyType, to_type.keyType)
        )
        return transform_values(
            with_widened_keys,
            lambda _, v: widen(v, from_type.valueType, to_type.valueType),
        )
    source_fields = {field.name.lower(): field for field in from_type}

    def widen_field(field: StructField) -> Column:
        source = source_fields.get(field.name.lower())
        return (
            widen(value[source.name], source.dataType, field.dataType)
            if source
            else lit(None).cast(field.dataType)
        )

    return when(
        value.isNotNull(),
        struct(*[widen_field(field).alias(field.name) for field in to_type]),
    )


def widen(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Convert ``value`` to a wider type returned by ``common_type``, independent of the session time zone."""
    if from_type == to_type:
        return value
    if (from_type, to_type) == (DATE, TIMESTAMP):
        return timestamp_seconds(unix_date(value).cast("bigint") * 86_400)
    if from_type == TIMESTAMP:
        return when(value.isNotNull(), to_csv(struct(value), UTC_FORMAT_OPTIONS))
    if isinstance(from_type, NESTED_TYPES):
        return (
            to_json(value, UTC_FORMAT_OPTIONS)
            if to_type == STRING
            else _widen_nested(value, from_type, to_type)
        )
    return F.hex(value) if from_type == BINARY else value.cast(to_type)
