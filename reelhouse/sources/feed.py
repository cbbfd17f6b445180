"""Batch and streaming readers for the change feed, and JSON payload decoding."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    from_json,
    get,
    inline,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NullType,
)

from reelhouse.functions.parsing import parse_strictly
from reelhouse.functions.times import interval
from reelhouse.schema import (
    CHANGE_FEED_SCHEMA,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    Field,
    TableSpec,
    extend_schema,
    struct_of,
)
from reelhouse.session import parallelism
from reelhouse.storage.files import escape_glob

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

LATENESS_THRESHOLD = "10 minutes"

# Spark's JSON reader returns the same text for the string "7" and the number 7, and its variant
# reader rejects duplicate keys, so every payload string is prefixed with a marker before parsing.
_STRING_MARK = "s"
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"?'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# Field type that accepts any JSON value, held as JSON text, a marked string, or null for JSON null.
ANY_JSON = NullType()

_BATCH_BYTES_PER_TASK = 256 * 2**20
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_trouble",
}


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read all change records delivered so far as a batch DataFrame."""
    return spark.read.schema(CHANGE_FEED_SCHEMA).parquet(path)


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the change feed from a Parquet folder or a single file.

    Any backlog is processed in micro-batches of bounded size.
    """
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(CHANGE_FEED_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger", _BATCH_BYTES_PER_TASK * parallelism(spark)
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single file path but accepts a glob that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{escape_glob(parent)}{separator}{{{escape_glob(name)}}}")


def filter_by_tables(feed_df: DataFrame, *table_names: str) -> DataFrame:
    """Return the rows whose `table_name` exactly matches one of `table_names`."""
    return feed_df.where(col("table_name").isin(*table_names))


def case_by_table(
    specs: Sequence[TableSpec], build_expr: Callable[[TableSpec], Column]
) -> Column:
    """Build a conditional expression that selects `build_expr(spec)` for each row's table."""
    return coalesce(
        *(when(col("table_name") == spec.name, build_expr(spec)) for spec in specs)
    )


def is_insert() -> Column:
    return col("op") == INSERT


def is_delete() -> Column:
    return col("op") == DELETE


def is_late() -> Column:
    """Check whether a change arrived more than `LATENESS_THRESHOLD` after its commit."""
    return col("extracted_at") - col("changed_at") > interval(LATENESS_THRESHOLD)


def json_text(value: Column) -> Column:
    """Return the content of an `ANY_JSON` value if it is a string, otherwise null."""
    return when(value.startswith(_STRING_MARK), substr(value, lit(2)))


def json_number(value: Column, data_type: DataType | str) -> Column:
    """Cast an `ANY_JSON` number to `data_type`. Return null for non-numbers and failed casts."""
    return when(
        value.rlike(r"\A-?[0-9.]+([eE][+-]?0*[0-9]{1,3})?\z"), value.try_cast(data_type)
    )


def json_content(value: Column) -> Column:
    """Return the content of an `ANY_JSON` value if it is a string, otherwise its JSON text."""
    unmarked = regexp_replace(value, f'"{_STRING_MARK}({_REST_OF_STRING})', '"$1')
    return coalesce(json_text(value), unmarked)


def json_object(fields: Column) -> Column:
    """Serialize a map of field names to `ANY_JSON` values as a JSON object."""

    def quote_string(text: Column) -> Column:
        return when(text.isNotNull(), btrim(to_json(array(text)), lit("[]")))

    def serialize_entry(entry: Column) -> Column:
        value = coalesce(
            quote_string(json_text(entry.value)), json_content(entry.value), lit("null")
        )
        return concat(quote_string(entry.key), lit(":"), value)

    members = array_join(transform(map_entries(fields), serialize_entry), ",")
    return concat(lit("{"), members, lit("}"))


def json_kind(value: Column) -> Column:
    """Return an `ANY_JSON` value's type: 'string', 'number', 'boolean', 'array' or 'object'."""
    kinds_by_prefix = {
        _STRING_MARK: "string",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
    }
    cases = (
        when(value.startswith(prefix), kind) for prefix, kind in kinds_by_prefix.items()
    )
    return coalesce(*cases, when(value.isNotNull(), "number"))


def _marked_payload() -> Column:
    return regexp_replace("payload", f'"({_REST_OF_STRING})', f'"{_STRING_MARK}$1')


def _parse_payload(
    feed_df: DataFrame, marked_json: Column, schema: DataType
) -> DataFrame:
    """Add `_row`: `marked_json` parsed with `schema`, or null if it is not a valid JSON object."""
    # Spark's JSON readers stop after the first value and ignore trailing content. The envelope's
    # last field is reached only if the payload is complete and has no trailing content.
    envelope = concat(lit('{"_rows":['), marked_json, lit('],"_whole":true}'))
    syntax_schema = struct_of(_whole=BooleanType(), _trouble=TEXT)
    envelope_schema = extend_schema(syntax_schema, _rows=ArrayType(schema))
    # Reparse only the few corrupt records, to distinguish type mismatches from syntax errors.
    syntax_check = from_json(envelope, syntax_schema, _STRICT_JSON)
    is_well_formed = isnull("_trouble") | isnull(syntax_check["_trouble"])
    is_single_object = col("_whole") & (size("_rows") == 1)
    # Wrap the parse in a generator so predicate pushdown does not duplicate it in every filter.
    parsed = inline(array(from_json(envelope, envelope_schema, _STRICT_JSON)))
    row = when(is_single_object & is_well_formed, get("_rows", 0)).alias("_row")
    return feed_df.select("*", parsed).select(*feed_df.columns, row)


def _json_read_type(field: Field) -> DataType:
    """Return the type to pass to the JSON reader, which is strict only for integers and booleans."""
    return field.type if isinstance(field.type, (IntegralType, BooleanType)) else TEXT


def _cast_field(field: Field) -> Column:
    value = col("_row")[_STRING_MARK + field.name]
    if field.type == TEXT:
        return json_text(value)
    if field.type in (DATE, TIMESTAMP):
        return parse_strictly(json_text(value), field.type)
    return (
        value
        if field.type in (ANY_JSON, _json_read_type(field))
        else json_number(value, field.type)
    )


def decode_payload(feed_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a column per field and a `readable` flag, true if the payload is a valid JSON object.

    A field is null if it is missing, has the wrong JSON type or cannot be cast. All fields are
    null for an unreadable payload. Payload fields not listed in `fields` are ignored.
    """
    schema = struct_of(
        **{_STRING_MARK + field.name: _json_read_type(field) for field in fields}
    )
    values = (_cast_field(field).alias(field.name) for field in fields)
    is_readable = col("_row").isNotNull().alias("readable")
    return _parse_payload(feed_df, _marked_payload(), schema).select(
        *feed_df.columns, is_readable, *values
    )


def decode_tables(feed_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Decode several tables in one pass. Fields with the same name share an output column."""
    fields: dict[str, Field] = {}
    for field in (field for spec in specs for field in spec.fields):
        if fields.setdefault(field.name, field).type != field.type:
            raise ValueError(
                f"tables decoded together disagree on the type of {field.name}"
            )
    return decode_payload(
        filter_by_tables(feed_df, *(spec.name for spec in specs)), list(fields.values())
    )


def with_payload_map(feed_df: DataFrame) -> DataFrame:
    """Add `sent`, a map of top-level keys to `ANY_JSON` values, or null for an unreadable payload.

    Duplicate keys keep their last value.
    """
    # The reader would round numbers to doubles, so encode them as strings prefixed with "n".
    number_pattern = rf'\G((?:"{_REST_OF_STRING}|[^"0-9-])*+)({_NUMBER})(?!\s*:)'
    marked_json = regexp_replace(_marked_payload(), number_pattern, '$1"n$2"')

    def restore_numbers(_: Column, value: Column) -> Column:
        nested = regexp_replace(value, f'"n([^"]*)"|("{_REST_OF_STRING})', "$1$2")
        scalar = when(value.startswith("n"), substr(value, lit(2)))
        return scalar.when(value.startswith(_STRING_MARK), value).otherwise(nested)

    keys, values = (reverse(extract("_row")) for extract in (map_keys, map_values))

    def get_last_entry(key: Column) -> Column:
        return struct(key, element_at(values, array_position(keys, key).cast(INT)))

    distinct_keys = array_distinct(keys)
    deduplicated = map_from_entries(transform(distinct_keys, get_last_entry))
    fields = when(size(distinct_keys) < size("_row"), deduplicated).otherwise(
        col("_row")
    )
    payload_map = transform_values(
        transform_keys(fields, lambda key, _: json_text(key)), restore_numbers
    )
    return _parse_payload(feed_df, marked_json, MapType(TEXT, TEXT)).select(
        *feed_df.columns, payload_map.alias("sent")
    )


def payload_fields(feed_df: DataFrame) -> DataFrame:
    """Explode readable payloads into one row per top-level `field` and its `ANY_JSON` `value`."""
    return with_payload_map(feed_df).select(
        *feed_df.columns, explode("sent").alias("field", "value")
    )
