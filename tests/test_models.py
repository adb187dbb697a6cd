"""Tests for models and estimators: accuracy on held-out data and saved artifacts."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import examples_sql
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.samples import DAY, at, create_feed_df, create_df, trip
from tripmill.jobs import visitors
from tripmill.jobs.visitors_sql import EXACT_VISITORS
from tripmill.models import (
    anomalies,
    destinations,
    durations,
    forecast,
    gravity,
    leg_modes,
    purposes,
    route_repair,
    segments,
)
from tripmill.plans import links
from tripmill.plans.links_sql import RANKED_SPEEDS
from tripmill.sources.feeds import Feeds


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_leg_mode_model_beats_majority_baseline_and_matches_saved_model(
    spark, root, tmp_path
):
    scored_df = leg_modes.train_leg_modes(spark, root, str(tmp_path))
    assert_matches_sql(
        scored_df.drop("predicted_mode"), examples_sql.LABELLED_LEGS, root
    )
    legs = to_pandas(scored_df)
    training, test = (
        legs[legs.known_mode.notna() & (legs.held_out == held_out)]
        for held_out in (False, True)
    )
    assert legs.predicted_mode.isin(training.known_mode).all()
    if len(training) >= 1000:
        baseline_accuracy = (test.known_mode == training.known_mode.mode()[0]).mean()
        assert (
            test.known_mode == test.predicted_mode
        ).mean() >= baseline_accuracy + 0.25
    rescored_df = leg_modes.predict_leg_modes(spark, root, str(tmp_path))
    assert_same_rows(
        collect_sorted_tuples(rescored_df),
        collect_sorted_tuples(scored_df.drop("held_out")),
    )


def test_duration_model_beats_median_baseline_and_matches_saved_model(
    spark, root, tmp_path
):
    scored_df = durations.train_trip_durations(spark, root, str(tmp_path))
    assert_matches_sql(
        scored_df.drop("predicted_seconds"), examples_sql.TIMED_TRIPS, root
    )
    trips = to_pandas(scored_df)
    assert (np.isfinite(trips.predicted_seconds) & (trips.predicted_seconds > 0)).all()
    labelled = trips[trips.actual_seconds.notna()]
    training = labelled[~labelled.held_out]
    test = labelled[labelled.held_out]
    if len(training) >= 1000:
        baseline_mae = (
            (test.actual_seconds - training.actual_seconds.median()).abs().mean()
        )
        assert (
            test.actual_seconds - test.predicted_seconds
        ).abs().mean() <= 0.6 * baseline_mae
    rescored_df = durations.predict_trip_durations(spark, root, str(tmp_path))
    assert_same_rows(
        collect_sorted_tuples(rescored_df),
        collect_sorted_tuples(scored_df.drop("held_out")),
    )


def test_destination_model_beats_per_origin_majority_baseline(spark, root, tmp_path):
    scored_df = destinations.train_destinations(spark, root, str(tmp_path))
    assert_matches_sql(
        scored_df.drop("predicted_sa2"), examples_sql.HELD_OUT_ZONED_TRIPS, root
    )
    training = connect_duckdb(root).sql(examples_sql.TRAINING_ZONED_TRIPS).df()
    test = to_pandas(scored_df)
    assert test.predicted_sa2.isin(training.destination_sa2).all()
    if len(training) >= 1000:
        top_destinations = training.groupby("origin_sa2").destination_sa2.agg(
            lambda zones: zones.mode().min()
        )
        baseline_accuracy = (
            test.origin_sa2.map(top_destinations) == test.destination_sa2
        ).mean()
        assert (
            test.predicted_sa2 == test.destination_sa2
        ).mean() >= baseline_accuracy + 0.1
    rescored_df = destinations.predict_destinations(spark, root, str(tmp_path))
    assert set(collect_sorted_tuples(scored_df.drop("destination_sa2"))) <= set(
        collect_sorted_tuples(rescored_df)
    )


def test_gravity_model_matches_least_squares_fit(spark, root, tmp_path):
    fitted_df = gravity.train_gravity(spark, root, str(tmp_path))
    assert_matches_sql(
        fitted_df.drop("fitted_trips", "distance_exponent"),
        examples_sql.SA3_FLOWS,
        root,
    )
    flows = to_pandas(fitted_df)
    marginals = [
        flows.groupby(key).weighted_trips.transform("sum")
        for key in ("origin_sa3", "destination_sa3")
    ]
    design_matrix = np.column_stack(
        [np.ones(len(flows)), *np.log([*marginals, flows.mean_km])]
    )
    coefs = np.linalg.lstsq(design_matrix, np.log(flows.weighted_trips), rcond=None)[0]
    assert flows.fitted_trips.to_numpy() == pytest.approx(
        np.exp(design_matrix @ coefs), rel=1e-8
    )
    assert flows.distance_exponent.to_numpy() == pytest.approx(coefs[3], rel=1e-8)
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/models/gravity")) == [
        pytest.approx(tuple(coefs))
    ]


@pytest.mark.parametrize("count", [0, 3, 9], ids=["no flows", "too few", "one origin"])
def test_gravity_coefficients_are_null_without_unique_solution(spark, count):
    rows = [
        (50 + n * (count == 3), 7 + n * n, 3.5 + n % 4, 2 + n) for n in range(count)
    ]
    schema = "origin_trips bigint, destination_trips bigint, mean_km double, weighted_trips bigint"
    assert set(gravity.fit_gravity(create_df(spark, schema, rows)).values()) == {None}


def test_segments_form_compact_clusters_and_centroids_are_saved(spark, root, tmp_path):
    assignments_df = segments.train_segments(spark, root, str(tmp_path))
    assert_matches_sql(assignments_df.drop("segment"), examples_sql.MODE_PROFILES, root)
    agents = to_pandas(assignments_df)
    profiles = agents[list(segments.SHARE_COLUMNS)]
    centroids = profiles.groupby(agents.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(agents)), agents.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.45 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    sizes = agents.segment.value_counts()
    expected = [(n, int(sizes[n]), *centroids.loc[n].tolist()) for n in range(5)]
    assert_same_rows(
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/models/segments")),
        expected,
    )


def test_forecast_beats_previous_week_baseline_and_reports_both_errors(
    spark, tables, tmp_path
):
    forecast_df = forecast.forecast_zone_demand(spark, tables, str(tmp_path))
    assert_matches_sql(
        forecast_df.drop("forecast_trips"), examples_sql.TEST_WEEK_DEMAND, tables
    )
    daily = to_pandas(forecast_df)
    forecast_error = (daily.forecast_trips - daily.actual_trips).abs().sum()
    baseline_error = (daily.week_before_trips - daily.actual_trips).abs().sum()
    assert (daily.forecast_trips >= 0).all() and forecast_error < 0.9 * baseline_error
    reported = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/models/demand_errors")
    )
    assert reported == [
        pytest.approx((daily.actual_trips.sum(), forecast_error, baseline_error))
    ]


def test_forecast_ignores_test_week_and_handles_single_training_day(spark):
    def run_forecast(test_week_trips: int) -> list[tuple]:
        rows = [
            ("101", DAY - timedelta(3), 40),
            ("101", DAY, test_week_trips),
            ("102", DAY, 5),
        ]
        demand_df = create_df(spark, "origin_sa4 string, date date, trips bigint", rows)
        return collect_sorted_tuples(
            forecast.forecast_week(demand_df, F.lit(DAY)),
            "origin_sa4",
            "forecast_trips",
        )

    assert run_forecast(1) == run_forecast(9000) == [("101", pytest.approx(40))] * 7


def test_visitor_estimates_are_within_error_bounds(spark, root):
    exact = {
        (sa3, span): counts
        for sa3, span, *counts in connect_duckdb(root).sql(EXACT_VISITORS).fetchall()
    }
    rows = collect_sorted_tuples(visitors.approx_zone_visitors(spark, root))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, trips) for key, (trips, _) in exact.items()]
    )
    for sa3, span, _, estimate in rows:
        assert estimate >= 1 and estimate == pytest.approx(
            exact[sa3, span][1], rel=0.05, abs=1
        )


def test_visitor_sketches_stay_small_and_deduplicate_agents_across_days(spark):
    arrivals_df = spark.range(300_000).select(
        (F.col("id") % 200_000).cast("string").alias("agent_id"),
        F.lit(1).cast("bigint").alias("end_geo_unit_id"),
        F.date_add(F.lit(DAY), (F.col("id") / 150_000).cast("int")).alias("file_date"),
    )
    hierarchy_df = create_feed_df(
        spark, "geo_hierarchy", [{"geo_hierarchy_base_id": 1, "sa3": "10101"}]
    )
    sketches_df = visitors.daily_visitor_sketches(arrivals_df, hierarchy_df)
    assert all(len(row["sketch"]) < 10_000 for row in collect_dicts(sketches_df))
    true_counts = {
        "20240401": 150_000,
        "20240402": 150_000,
        "202404": 200_000,
        "all": 200_000,
    }
    estimates = dict(
        collect_sorted_tuples(
            visitors.estimate_visitors_by_span(sketches_df), "span", "visitors"
        )
    )
    assert estimates == pytest.approx(true_counts, rel=0.04)


def test_speed_quantiles_are_observed_values_within_rank_tolerance(spark, root):
    exact = {
        (mode, hour): speeds
        for mode, hour, speeds in connect_duckdb(root).sql(RANKED_SPEEDS).fetchall()
    }
    rows = collect_sorted_tuples(links.approx_speed_quantiles(spark, root))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(speeds)) for key, speeds in exact.items()],
    )
    for mode, hour, count, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, speed in zip((0.15, 0.5, 0.85), quantiles):
            min_rank = bisect_left(exact[mode, hour], speed) + 1
            max_rank = bisect_right(exact[mode, hour], speed)
            tolerance = count / 200 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_infers_purposes_of_commuter_trips(spark):
    home, office, shop, park = range(1, 5)
    hierarchy = [
        {"geo_hierarchy_base_id": n, "state": "3", "sa2": f"30{n}"} for n in range(1, 5)
    ]
    itinerary = [
        ("08:00", home, office),
        ("17:00", office, shop),
        ("17:40", shop, park),
        ("20:00", park, home),
    ]
    trips = [
        trip(
            start_time=start,
            end_time=start + timedelta(minutes=20),
            start_geo_unit_id=a,
            end_geo_unit_id=b,
        )
        for day in range(3)
        for local_time, a, b in itinerary
        for start in [at(local_time, DAY + timedelta(day)) - timedelta(hours=10)]
    ]
    base_stay = {
        "agent_id": "a",
        "work_sa2": "302",
        "stay_dur_mins": 500,
        "file_date": DAY,
    }
    stays = [
        {**base_stay, "in_time_local": at("08:20"), "distance_from_home": 9000.0},
        {**base_stay, "in_time_local": at("20:20"), "distance_from_home": 0.0},
    ]
    trips += [trips[0], trip(agent_id="b"), trip(agent_id=None)]
    inputs = {"trips": trips, "stays": stays, "geo_hierarchy": hierarchy}
    labelled_df = purposes.infer_purposes(
        *(create_feed_df(spark, name, rows) for name, rows in inputs.items())
    )
    dwell_labels = [("errand", "dwell"), ("leisure", "dwell")]
    expected = [
        [("work", evidence), *dwell_labels, ("home", evidence)]
        for evidence in ("stay", "routine", "routine")
    ]
    actual = [
        row[2:]
        for row in collect_sorted_tuples(
            labelled_df, "agent_id", "start_time", "purpose", "evidence"
        )
    ]
    assert sorted(actual) == sorted(
        [*expected[0], *expected[1], *expected[2], ("unknown", "none")]
    )


def test_home_trips_inferred_without_stays_agree_with_stay_based_labels(spark, tables):
    trips_df, stays_df, hierarchy_df = map(
        Feeds(spark, tables).read, ("trips", "stays", "geo_hierarchy")
    )
    with_stays = to_pandas(purposes.trip_purpose_inference(spark, tables)).query(
        "evidence == 'stay'"
    )
    without_stays = to_pandas(
        purposes.infer_purposes(trips_df, stays_df.limit(0), hierarchy_df)
    )
    joined = with_stays.merge(
        without_stays, on=["agent_id", "start_time"], validate="one_to_one"
    )
    assert (
        len(joined) > 1000
        and ((joined.purpose_x == "home") == (joined.purpose_y == "home")).mean() > 0.75
    )


def test_shared_id_has_highest_anomaly_score_and_few_agents_are_flagged(spark, tables):
    scores_df = anomalies.agent_anomaly_scores(spark, tables)
    agents = to_pandas(scores_df).set_index("agent_id", verify_integrity=True)
    assert agents.score.idxmax() == "0" * 16 and agents.suspect["0" * 16]
    assert np.isfinite(agents.score).all() and agents.suspect.mean() < 0.05


def test_shared_id_and_fleet_device_are_flagged_as_anomalies(spark, tables):
    trips_df, stays_df, weights_df = map(
        Feeds(spark, tables).read, ("trips", "stays", "agent_weights")
    )
    counts_df = trips_df.dropna(subset="agent_id").groupBy("agent_id").count()
    typical_agents = [
        agent for agent, count in collect_sorted_tuples(counts_df) if 30 <= count <= 60
    ][:4]
    merged_id = F.when(F.col("agent_id").isin(typical_agents), "shared").otherwise(
        F.col("agent_id")
    )
    start_times = [at("00:00") + timedelta(minutes=20 * n) for n in range(200)]
    taxi_trips = [
        trip(
            agent_id="taxi",
            start_time=start,
            end_time=start + timedelta(minutes=15),
            end_geo_unit_id=1,
        )
        for start in start_times
    ]
    modified_df = trips_df.withColumn("agent_id", merged_id).unionByName(
        create_feed_df(spark, "trips", taxi_trips)
    )
    scores_df = anomalies.score_agents(
        modified_df, stays_df.withColumn("agent_id", merged_id), weights_df
    )
    assert {("shared",), ("taxi",)} <= set(
        collect_sorted_tuples(scores_df.where("suspect"), "agent_id")
    )


def test_models_handle_edge_case_rows(spark, awkward):
    labelled_df = purposes.trip_purpose_inference(spark, awkward).dropna(
        subset="purpose"
    )
    assert_matches_sql(
        labelled_df.select("agent_id", "start_time"),
        examples_sql.IDENTIFIED_TRIPS,
        awkward,
    )
    assert np.isfinite(
        to_pandas(anomalies.agent_anomaly_scores(spark, awkward)).score
    ).all()
    assert np.isfinite(
        to_pandas(forecast.zone_demand_forecast(spark, awkward)).forecast_trips
    ).all()
    repaired_df = route_repair.route_gap_repair(spark, awkward).select(
        "agent_id", "start_time", "leg_no"
    )
    assert_matches_sql(repaired_df, examples_sql.MALFORMED_LEGS, awkward)
