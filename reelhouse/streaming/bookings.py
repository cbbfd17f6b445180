"""Streaming views of new orders: cinema totals, customer sessions and early bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    sequence,
    unix_date,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from reelhouse.analytics.sales import current_showtimes
from reelhouse.functions.amounts import to_money, zero_if_null
from reelhouse.functions.times import interval, tumbling_window_start
from reelhouse.operators.frames import cached, build_pushdown_filter
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import BIGINT, SHOWTIMES, TICKET_ORDERS
from reelhouse.sources.feed import decode_payload, is_insert, filter_by_tables
from reelhouse.sources.folder import ParquetFolder
from reelhouse.storage.tables import IncrementalTable
from reelhouse.streaming.job import StreamJob, make_sum_merge
from reelhouse.streaming.redeliveries import deduplicate_stream

WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"
SESSION_GAP = "30 minutes"
EARLY_BOOKING_WINDOW = "24 hours"


def _extract_bookings(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated order inserts with `changed_at`, `tickets` and the given columns."""
    fields = TICKET_ORDERS.pick("number_of_tickets", *columns)
    inserts_df = decode_payload(
        filter_by_tables(feed_df, TICKET_ORDERS.name).where(is_insert()), fields
    )
    orders_df = deduplicate_stream(
        inserts_df.withColumn(
            "tickets", zero_if_null("number_of_tickets").cast(BIGINT)
        ),
        identity=["lsn", "changed_at", "payload"],
        keep=["changed_at", "tickets", *columns],
    )
    return orders_df.withColumn("bookings", lit(1).cast(BIGINT))


class CinemaBookings(StreamJob):
    """Bookings per cinema over 24-hour windows that slide every six hours.

    The showtimes snapshot in `snapshots` is reloaded for each batch, so refreshes are picked up.
    A batch that runs during a refresh uses the previous snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, snapshots: ParquetFolder):
        super().__init__(spark, path)
        self._snapshots = snapshots
        self._by_window = make_sum_merge(["window_start", "cinema_id"])
        self._totals = IncrementalTable(
            spark,
            f"{path}/totals",
            "window_start timestamp_ntz, cinema_id bigint, bookings bigint, tickets bigint, "
            "amount decimal(18,2)",
            self._by_window,
        )

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        return _extract_bookings(
            feed_df, "showtime_id", "total_price"
        ).writeStream.foreachBatch(self._add)

    def _add(self, bookings_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by showtime and slide interval so popular showtimes do not skew the join.
        showtime_totals_df = (
            bookings_df.withColumn(
                "step", tumbling_window_start("changed_at", SLIDE_DURATION)
            )
            .groupBy("showtime_id", "step")
            .agg(
                F.sum("bookings").alias("bookings"),
                F.sum("tickets").alias("tickets"),
                to_money(zero_if_null(F.sum("total_price"))).alias("amount"),
            )
        )
        with cached(showtime_totals_df) as totals_df:
            showtime_filter = build_pushdown_filter(totals_df, "showtime_id")
            showtimes_df = current_showtimes(
                self._snapshots["showtimes"].where(showtime_filter)
            )
            windowed_df = lookup_join(
                totals_df, showtimes_df, "showtime_id", "left"
            ).select(
                window("step", WINDOW_DURATION, SLIDE_DURATION)["start"].alias(
                    "window_start"
                ),
                "cinema_id",
                "bookings",
                "tickets",
                "amount",
            )
            self._totals.add(self._by_window(windowed_df), batch_id)

    def read(self) -> DataFrame:
        return self._totals.read()


class BookingSessions(StreamJob):
    """Each customer's bookings, sessionized with a 30-minute inactivity gap.

    Stored sessions are never finalized, since a late-arriving booking can merge two of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._sessions = IncrementalTable(
            spark,
            f"{path}/sessions",
            "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
            "bookings bigint, tickets bigint",
            self._join_up,
        )

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        bookings_df = _extract_bookings(feed_df, "customer_id").dropna(
            subset="customer_id"
        )
        return bookings_df.writeStream.foreachBatch(self._add)

    def _add(self, bookings_df: DataFrame, batch_id: int) -> None:
        booked_at = col("changed_at")
        initial_sessions_df = bookings_df.withColumns(
            {"session_start": booked_at, "session_end": booked_at}
        )
        self._sessions.add(self._join_up(initial_sessions_df), batch_id)

    def read(self) -> DataFrame:
        return self._sessions.read()

    @staticmethod
    def _join_up(sessions_df: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are within the session gap of each other.

        Sessions that start in the same gap-sized time bucket always merge, so they are
        pre-aggregated. The window function then sees at most 48 rows per customer per day, even
        for a hot key such as the walk-in account.
        """

        def aggregate_sessions(df: DataFrame, group_key: Column) -> DataFrame:
            return (
                df.withColumn("group", group_key)
                .groupBy("customer_id", "group")
                .agg(
                    F.min("session_start").alias("session_start"),
                    F.max("session_end").alias("session_end"),
                    F.sum("bookings").alias("bookings"),
                    F.sum("tickets").alias("tickets"),
                )
                .drop("group")
            )

        customer_window = Window.partitionBy("customer_id").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("session_start") > max_previous_end + interval(SESSION_GAP)
        pre_aggregated_df = aggregate_sessions(
            sessions_df, tumbling_window_start("session_start", SESSION_GAP)
        )
        return aggregate_sessions(
            pre_aggregated_df, count_if(is_new_session).over(customer_window)
        )


class EarlyBookings(StreamJob):
    """Orders placed within 24 hours after their showtime was listed, regardless of arrival order.

    A stream-stream join would permanently pin a popular showtime to one state partition. Instead,
    both sides are stored by day, and each batch is joined with the other side's stored rows for
    the same days and showtimes. This is a batch join, so Spark can rebalance skewed partitions.
    """

    _MEETING = ("day", "showtime_id")
    _FIELDS = (
        *SHOWTIMES.pick("showtime_id", "film_id"),
        *TICKET_ORDERS.pick("order_id", "number_of_tickets"),
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)

        def create_deduplicated_table(name: str, schema: str) -> IncrementalTable:
            return IncrementalTable(
                spark, f"{path}/{name}", schema, lambda df: df.distinct()
            )

        self._listings = create_deduplicated_table(
            "listings",
            "day int, showtime_id bigint, film_id bigint, listed_at timestamp_ntz",
        )
        self._orders = create_deduplicated_table(
            "orders",
            "day int, showtime_id bigint, order_id bigint, number_of_tickets int, "
            "ordered_at timestamp_ntz",
        )
        self._pairs = create_deduplicated_table(
            "pairs",
            "order_id bigint, showtime_id bigint, film_id bigint, number_of_tickets int, "
            "listed_at timestamp_ntz, ordered_at timestamp_ntz",
        )

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        inserts_df = filter_by_tables(
            feed_df, SHOWTIMES.name, TICKET_ORDERS.name
        ).where(is_insert())
        return inserts_df.writeStream.foreachBatch(self._add)

    def _add(self, inserts_df: DataFrame, batch_id: int) -> None:
        decoded_df = decode_payload(inserts_df, self._FIELDS).dropna(
            subset="showtime_id"
        )
        required_columns = [
            "table_name",
            "changed_at",
            *(field.name for field in self._FIELDS),
        ]
        event_time = col("changed_at")
        day, last_day = (
            unix_date(ts.cast("date"))
            for ts in (event_time, event_time + interval(EARLY_BOOKING_WINDOW))
        )
        with cached(decoded_df.select(required_columns)) as batch_df:
            listings_df = filter_by_tables(batch_df, SHOWTIMES.name).select(
                explode(sequence(day, last_day)).alias("day"),
                "showtime_id",
                "film_id",
                event_time.alias("listed_at"),
            )
            orders_df = filter_by_tables(batch_df, TICKET_ORDERS.name).select(
                day.alias("day"),
                "showtime_id",
                "order_id",
                "number_of_tickets",
                event_time.alias("ordered_at"),
            )
            listings_df, orders_df = listings_df.distinct(), orders_df.distinct()
            self._listings.add(listings_df, batch_id)
            self._orders.add(orders_df, batch_id)
            prior_listings_df = self._listings.read(
                batch_id - 1, only=orders_df.select(*self._MEETING)
            )
            prior_orders_df = self._orders.read(
                batch_id - 1, only=listings_df.select(*self._MEETING)
            )
            matched_df = self._pair(
                orders_df.unionByName(prior_orders_df),
                listings_df.unionByName(prior_listings_df),
            )
            self._pairs.add(matched_df.distinct(), batch_id)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _pair(self, orders_df: DataFrame, listings_df: DataFrame) -> DataFrame:
        listed_at = col("listed_at")
        is_early_booking = col("ordered_at").between(
            listed_at, listed_at + interval(EARLY_BOOKING_WINDOW)
        )
        return (
            lookup_join(orders_df, listings_df, self._MEETING)
            .where(is_early_booking)
            .drop("day")
        )
