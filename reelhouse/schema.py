"""Schemas for all inputs: columns, data types, keys and source constraints."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

FILM_DB = "film_db"
TICKET_DB = "ticket_db"
DATABASES = (FILM_DB, TICKET_DB)

# The payment statuses that the ticket database accepts.
PAID = "PAID"
PENDING = "PENDING"
CANCELLED = "CANCELLED"
PAYMENT_STATUSES = (PAID, PENDING, CANCELLED)

# Inclusive bounds of the user rating scale.
LOWEST_RATING = 1
HIGHEST_RATING = 5


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with `columns` appended."""
    return StructType([*schema, *struct_of(**columns)])


@dataclass(frozen=True)
class Field:
    """A column definition with its source database constraints."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    defaults_to_now: bool = False

    def optional(self) -> Field:
        return replace(self, required=False)


@dataclass(frozen=True)
class TableSpec:
    """A source table definition. Its snapshot has the same columns, followed by `extracted_at`."""

    name: str
    database: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def source_schema(self) -> StructType:
        return struct_of(**{field.name: field.type for field in self.fields})

    @property
    def snapshot_schema(self) -> StructType:
        return extend_schema(self.source_schema, extracted_at=TIMESTAMP)

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the given order."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def only(self, *names: str) -> TableSpec:
        """Return a copy of this spec with only the key and the named columns."""
        return replace(self, fields=self.pick(*self.key, *names))

    def with_field(self, field: Field) -> TableSpec:
        """Return a copy of this spec with a new source column appended."""
        if field.name in self.columns:
            raise ValueError(f"{self.name} already has a column named {field.name}")
        return replace(self, fields=(*self.fields, field))


@dataclass(frozen=True)
class ForeignKey:
    """A reference from a child table column to the parent table column of the same name."""

    child: str
    column: str
    parent: str
    declared: bool = True


def _table(name: str, database: str, key: tuple[str, ...], *fields: Field) -> TableSpec:
    key_fields = (Field(column, BIGINT, required=True) for column in key)
    created_at = Field("created_at", TIMESTAMP, defaults_to_now=True)
    return TableSpec(name, database, key, (*key_fields, *fields, created_at))


USERS = _table(
    "users",
    FILM_DB,
    ("id",),
    Field("first_name", TEXT, max_length=50),
    Field("last_name", TEXT, max_length=50),
    Field("email", TEXT, max_length=100),
    Field("date_of_birth", DATE),
)
FILMS = _table(
    "films",
    FILM_DB,
    ("film_id",),
    Field("title", TEXT, required=True, max_length=255),
    Field("release_date", DATE),
    Field("price", DecimalType(5, 2)),
    Field("rating", TEXT, max_length=10),
    Field("user_rating", DecimalType(2, 1)),
)
FILM_CATEGORY = _table(
    "film_category",
    FILM_DB,
    ("category_id",),
    Field("film_id", BIGINT),
    Field("category_name", TEXT, required=True, max_length=50),
)
ACTORS = _table(
    "actors",
    FILM_DB,
    ("actor_id",),
    Field("actor_name", TEXT, required=True, max_length=255),
)
FILM_ACTORS = _table("film_actors", FILM_DB, ("film_id", "actor_id"))
CUSTOMERS = _table(
    "customers",
    TICKET_DB,
    ("customer_id",),
    Field("full_name", TEXT, max_length=100),
    Field("email", TEXT, max_length=100),
    Field("phone_number", TEXT, max_length=15),
)
CINEMAS = _table(
    "cinemas",
    TICKET_DB,
    ("cinema_id",),
    Field("name", TEXT, max_length=100),
    Field("location", TEXT, max_length=255),
)
SHOWTIMES = _table(
    "showtimes",
    TICKET_DB,
    ("showtime_id",),
    Field("film_id", BIGINT),
    Field("cinema_id", BIGINT),
    Field("show_time", TIMESTAMP, required=True),
)
TICKET_ORDERS = _table(
    "ticket_orders",
    TICKET_DB,
    ("order_id",),
    Field("customer_id", BIGINT),
    Field("showtime_id", BIGINT),
    Field("number_of_tickets", INT, required=True),
    Field("total_price", DecimalType(7, 2), required=True),
    Field("order_time", TIMESTAMP, defaults_to_now=True),
    Field("payment_status", TEXT, max_length=20),
)

FILM_TABLES = (USERS, FILMS, FILM_CATEGORY, ACTORS, FILM_ACTORS)
TICKET_TABLES = (CUSTOMERS, CINEMAS, SHOWTIMES, TICKET_ORDERS)
TABLES_BY_DATABASE = {FILM_DB: FILM_TABLES, TICKET_DB: TICKET_TABLES}
TABLES = {spec.name: spec for spec in FILM_TABLES + TICKET_TABLES}

# The last foreign key spans two databases, so neither enforces it.
FOREIGN_KEYS = (
    ForeignKey("film_category", "film_id", "films"),
    ForeignKey("film_actors", "film_id", "films"),
    ForeignKey("film_actors", "actor_id", "actors"),
    ForeignKey("showtimes", "cinema_id", "cinemas"),
    ForeignKey("ticket_orders", "customer_id", "customers"),
    ForeignKey("ticket_orders", "showtime_id", "showtimes"),
    ForeignKey("showtimes", "film_id", "films", declared=False),
)

CHANGE_FEED_SCHEMA = struct_of(
    lsn=BIGINT,
    source_db=TEXT,
    table_name=TEXT,
    op=TEXT,
    row_key=TEXT,
    changed_at=TIMESTAMP,
    extracted_at=TIMESTAMP,
    payload=TEXT,
)
ORDER_UPLOADS_SCHEMA = struct_of(
    line_id=BIGINT,
    batch_id=BIGINT,
    received_at=TIMESTAMP,
    customer_id=BIGINT,
    showtime_id=BIGINT,
    full_name=TEXT,
    email=TEXT,
    phone_number=TEXT,
    number_of_tickets=TEXT,
    total_price=TEXT,
    order_time=TEXT,
    payment_status=TEXT,
)
SYNC_RUNS_SCHEMA = struct_of(
    run_id=BIGINT,
    deployment_id=BIGINT,
    job_id=TEXT,
    run_time=TIMESTAMP,
    state=TEXT,
    ended_at=TIMESTAMP,
)
