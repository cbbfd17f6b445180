"""Tests that evaluate the ML models against held-out outcomes."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from reelhouse.learning import expected, queries
from tests import awkward_tables, planted_tables
from tests.support import at, make_change, collect_sorted_rows, run_sql, write_tables

MODELS = [
    queries.cancellation_risk,
    queries.customer_lapse_risk,
    queries.showtime_demand_forecast,
    queries.film_rating_estimates,
    queries.customer_segments,
    queries.film_recommendations,
    queries.change_volume_anomalies,
]


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("planted"), **planted_tables.generate(seed=1)
    )


@pytest.fixture(params=["planted", "medium"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_ground_truth(folder: str, sql: str) -> pd.DataFrame:
    return run_sql(folder, sql).to_pandas()


def join_ground_truth(predictions_df, ground_truth: pd.DataFrame) -> pd.DataFrame:
    """Join predictions to ground truth on their shared columns, asserting a one-to-one match."""
    predictions = predictions_df.toArrow().to_pandas()
    joined = predictions.merge(ground_truth, validate="one_to_one")
    assert len(joined) == len(predictions) == len(ground_truth)
    assert not predictions.isna().any(axis=None)
    return joined


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def relative_squared_error(
    predicted: pd.Series, actual: pd.Series, baseline: float
) -> float:
    return ((predicted - actual) ** 2).mean() / ((baseline - actual) ** 2).mean()


def test_cancelled_orders_have_higher_risk_scores(spark, folder):
    ground_truth = query_ground_truth(folder, expected.RECENT_ORDERS_SQL)
    orders = join_ground_truth(queries.cancellation_risk(spark, folder), ground_truth)
    assert orders.risk.between(0, 1).all()
    labeled_orders = orders[orders.payment_status.isin(["PAID", "CANCELLED"])]
    assert (
        roc_auc(labeled_orders.risk, labeled_orders.payment_status == "CANCELLED") > 0.7
    )


def test_churned_customers_have_higher_risk_scores(spark, folder):
    ground_truth = query_ground_truth(folder, expected.PAST_BUYERS_SQL)
    buyers = join_ground_truth(queries.customer_lapse_risk(spark, folder), ground_truth)
    assert buyers.risk.between(0, 1).all()
    assert roc_auc(buyers.risk, buyers.lapsed) > 0.7


def test_demand_forecast_beats_mean_baseline(spark, folder):
    ground_truth = query_ground_truth(folder, expected.ATTENDANCE_SQL)
    train_mask = ground_truth.show_time < "2025-10-01"
    forecasts = join_ground_truth(
        queries.showtime_demand_forecast(spark, folder), ground_truth[~train_mask]
    )
    assert forecasts.predicted_tickets.between(0, 1000).all()
    holdout = forecasts[forecasts.show_time < "2025-12-01"]
    train_mean = ground_truth.sold[train_mask].mean()
    assert (
        relative_squared_error(holdout.predicted_tickets, holdout.sold, train_mean)
        < 0.9
    )


def test_rating_estimates_beat_mean_baseline(spark, folder):
    ground_truth = query_ground_truth(folder, expected.RATINGS_SQL)
    films = join_ground_truth(
        queries.film_rating_estimates(spark, folder), ground_truth[~ground_truth.known]
    )
    assert films.estimated_rating.between(1, 5).all()
    train_mean = ground_truth.stars[ground_truth.known].mean()
    assert relative_squared_error(films.estimated_rating, films.stars, train_mean) < 0.8


@pytest.mark.parametrize("dataset", ["small", "medium", "planted"])
def test_segments_explain_most_of_the_variance(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    ground_truth = query_ground_truth(folder, expected.BUYER_MEASURES_SQL)
    buyers = join_ground_truth(queries.customer_segments(spark, folder), ground_truth)
    features = np.log1p(
        buyers[["recency_days", "paid_orders", "total_spent"]].astype(float).clip(0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    by_segment = features.groupby(buyers.segment)
    assert set(buyers.segment) == {0, 1, 2, 3, 4}
    assert by_segment.total_spent.mean().is_monotonic_increasing
    assert ((features - by_segment.transform("mean")) ** 2).to_numpy().mean() < 0.4


def count_recommendation_hits(spark, folder: str) -> tuple[int, int]:
    """Validate each recommendation list and count hits for the model and a popularity baseline."""
    seen, held_out = defaultdict(set), {}
    for customer, film, is_held_out in collect_sorted_rows(
        run_sql(folder, expected.VIEWINGS_SQL)
    ):
        if is_held_out:
            held_out[customer] = film
        else:
            seen[customer].add(film)
    viewer_counts = Counter(film for films in seen.values() for film in films)
    films_by_popularity = sorted(
        viewer_counts, key=lambda film: (-viewer_counts[film], film)
    )

    recommendations = defaultdict(dict)
    for customer, rank, film in collect_sorted_rows(
        queries.film_recommendations(spark, folder)
    ):
        recommendations[customer][rank] = film
    assert recommendations.keys() <= seen.keys()
    model_hits = baseline_hits = 0
    for customer, films in seen.items():
        unseen = [film for film in films_by_popularity if film not in films]
        recommended = set(recommendations[customer].values())
        assert sorted(recommendations[customer]) == list(range(1, len(recommended) + 1))
        assert len(recommended) == min(10, len(unseen)) and recommended <= set(unseen)
        model_hits += held_out.get(customer) in recommended
        baseline_hits += held_out.get(customer) in unseen[:10]
    return model_hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, folder):
    model_hits, baseline_hits = count_recommendation_hits(spark, folder)
    assert model_hits > 2 * baseline_hits


def test_recommendations_are_complete_with_few_candidate_films(spark, awkward):
    count_recommendation_hits(spark, awkward)


def _flip_status(since: datetime):
    def cancel_orders(tables):
        for order in tables["ticket_orders"]:
            if order["order_time"] and order["order_time"] >= since:
                order["payment_status"] = "CANCELLED"

    return cancel_orders


def _alter_upcoming_ticket_counts(tables):
    versions = sorted(tables["showtimes"], key=lambda row: row["extracted_at"])
    is_upcoming = {
        row["showtime_id"]: row["show_time"] >= datetime(2025, 10, 1)
        for row in versions
    }
    for order in tables["ticket_orders"]:
        if is_upcoming.get(order["showtime_id"]):
            order["number_of_tickets"] = 77


def _alter_new_film_ratings(tables):
    for film in tables["films"]:
        if not film["created_at"] or film["created_at"] >= datetime(2025, 9, 1):
            film["user_rating"] = Decimal("1.5")


@pytest.mark.parametrize(
    ("model", "alter"),
    [
        (queries.cancellation_risk, _flip_status(datetime(2025, 10, 1))),
        (queries.customer_lapse_risk, _flip_status(datetime(2025, 9, 1))),
        (queries.showtime_demand_forecast, _alter_upcoming_ticket_counts),
        (queries.film_rating_estimates, _alter_new_film_ratings),
    ],
)
def test_models_have_no_target_leakage(spark, awkward, tmp_path, model, alter):
    tables = awkward_tables.generate_tables(seed=1)
    alter(tables)
    before = collect_sorted_rows(model(spark, awkward))
    after = collect_sorted_rows(model(spark, write_tables(tmp_path, **tables)))
    assert before and np.isfinite(before).all()
    np.testing.assert_allclose(after, before, rtol=1e-9)


@pytest.mark.parametrize("model", MODELS)
def test_models_accept_empty_tables(spark, empty, model):
    assert model(spark, empty).count() == 0


def test_risk_falls_back_to_base_rate_for_constant_training_data(spark, tmp_path):
    order = {
        "customer_id": 1,
        "number_of_tickets": 1,
        "total_price": Decimal(5),
        "payment_status": "PAID",
    }
    order_times = [at(), datetime(2025, 11, 1)]
    orders = [
        {**order, "order_id": i, "order_time": ts} for i, ts in enumerate(order_times)
    ]
    folder = write_tables(tmp_path, ticket_orders=orders)
    assert collect_sorted_rows(queries.cancellation_risk(spark, folder)) == [(1, 0.0)]
    assert collect_sorted_rows(queries.customer_segments(spark, folder)) == [
        (1, 0, 2, Decimal(10), 0)
    ]


def generate_baseline_traffic(days: int) -> np.ndarray:
    hours = np.arange(days * 24)
    hourly_rates = np.where(hours % 24 < 8, 2, 30)
    return np.random.default_rng(5).poisson(hourly_rates * (1 + hours / 3000))


def collect_alerts(spark, folder, counts: np.ndarray) -> list[tuple]:
    change = make_change("actors", 1, "insert", actor_id=1)
    hours = np.arange(len(counts))
    feed = [
        {**change, "extracted_at": at(60 * int(hour) + 5)}
        for hour in hours.repeat(counts)
    ]
    alerts_df = queries.change_volume_anomalies(
        spark, write_tables(folder, change_feed=feed)
    )
    return collect_sorted_rows(
        alerts_df.select("kind", "started_at", "ended_at", "delivered")
    )


def test_only_injected_anomalies_raise_alerts(spark, tmp_path):
    counts = generate_baseline_traffic(days=35)
    counts[490:496] = 0
    counts[700] = 150
    assert collect_alerts(spark, tmp_path, counts) == [
        ("burst", at(700 * 60), at(701 * 60), 150),
        ("silence", at(490 * 60), at(496 * 60), 0),
    ]


def test_month_long_outage_raises_one_silence_alert_and_no_burst(spark, tmp_path):
    counts = generate_baseline_traffic(days=70)
    counts[492 : 492 + 30 * 24] = 0
    assert collect_alerts(spark, tmp_path, counts) == [
        ("silence", at(492 * 60), at(1212 * 60), 0)
    ]


def test_anomalies_in_first_days_raise_alerts(spark, tmp_path):
    counts = generate_baseline_traffic(days=35)
    counts[10] = 3000
    counts[38:58] = 0
    assert collect_alerts(spark, tmp_path, counts) == [
        ("burst", at(10 * 60), at(11 * 60), 3000),
        ("silence", at(38 * 60), at(58 * 60), 0),
    ]


def test_sparse_batches_and_outlier_timestamp_raise_no_alert(spark, tmp_path):
    hours = np.arange(120 * 24)
    batch_counts = np.random.default_rng(5).poisson(0.03, len(hours))
    change = make_change("film_actors", 1, "insert", film_id=1, actor_id=1)
    feed = [
        {**change, "extracted_at": at(60 * int(hour))}
        for hour in hours.repeat(8 * batch_counts)
    ]
    feed.append(
        {
            **make_change("cinemas", 1, "insert", cinema_id=1),
            "extracted_at": datetime(1, 1, 1),
        }
    )
    alerts_df = queries.change_volume_anomalies(
        spark, write_tables(tmp_path, change_feed=feed)
    )
    assert collect_sorted_rows(alerts_df) == []


def test_every_long_feed_outage_raises_silence_alert(spark, medium):
    outages_sql = """
        SELECT lag(extracted_at) OVER (ORDER BY extracted_at) AS stopped, extracted_at
        FROM change_feed
        QUALIFY stopped > '2025-02-01' AND extracted_at > stopped + INTERVAL 6 HOUR"""
    alerts_df = queries.change_volume_anomalies(spark, medium)
    order_alerts_df = alerts_df.where(
        "table_name = 'ticket_orders' AND kind = 'silence'"
    )
    detected_outages = collect_sorted_rows(
        order_alerts_df.select("started_at", "ended_at")
    )
    actual_outages = collect_sorted_rows(run_sql(medium, outages_sql))
    assert len(detected_outages) == len(actual_outages) > 0
    for detected, actual in zip(detected_outages, actual_outages):
        assert all(abs(a - b) < timedelta(hours=2) for a, b in zip(detected, actual))
