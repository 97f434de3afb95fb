"""Tests for the ML models: holdout accuracy, no future data leakage, recovery of simulated effects."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.measures import retail_revenue
from tallyhouse.models import campaign_effect, demand, queries, segments, stockout
from tallyhouse.models.queries import DEMAND_HOLDOUT_START, RISK_HOLDOUT_START
from tallyhouse.plans.workspace import materialize
from tallyhouse.warehouse import direct, facts
from tests.builders import day, rows_to_dicts
from tests.compare import assert_rows_equal, sorted_rows


@pytest.fixture(scope="module")
def retail(spark, data_dir):
    return materialize(direct.retail_facts(spark, data_dir))


def corrupt_facts_since(retail_df, start_date, columns):
    """Overwrite ``columns`` with a dummy value in rows dated on or after ``start_date``."""
    should_corrupt = F.col("date") >= start_date
    return retail_df.withColumns(
        {name: F.when(should_corrupt, 1).otherwise(F.col(name)) for name in columns}
    )


def test_demand_model_beats_baseline_forecast_without_target_leakage(retail):
    result = demand.predict_held_out(retail, DEMAND_HOLDOUT_START)
    scored_df = result.predictions.select(
        "units_sold", "demand_forecast", "predicted_units"
    ).dropna()
    units, forecast, predicted = np.array(sorted_rows(scored_df), dtype=float).T
    assert result.model_error == pytest.approx(np.abs(predicted - units).mean())
    assert result.forecast_error == pytest.approx(np.abs(forecast - units).mean())
    assert result.model_error < 0.85 * result.forecast_error

    corrupted_df = corrupt_facts_since(
        retail, DEMAND_HOLDOUT_START, ["units_sold", "units_ordered"]
    )
    corrupted_result = demand.predict_held_out(corrupted_df, DEMAND_HOLDOUT_START)
    assert_rows_equal(
        corrupted_result.predictions.drop("units_sold"),
        result.predictions.drop("units_sold"),
    )


def test_demand_model_learns_separate_effect_per_weather_condition(dataset):
    def make_sale(date, weather):
        listing = {
            "store_id": f"S{weather}",
            "product_id": "P",
            "category": "Toys",
            "region": "North",
        }
        observed = {"weather_condition": str(weather), "units_sold": 100 + 10 * weather}
        return {"date": date, "demand_forecast": 100} | listing | observed

    dates = [DEMAND_HOLDOUT_START - datetime.timedelta(offset) for offset in range(300)]
    retail_df = facts.retail_facts(
        dataset("retail", *[make_sale(d, w) for d in dates for w in range(25)])
    )
    predictions_df = demand.predict_held_out(
        retail_df, DEMAND_HOLDOUT_START
    ).predictions
    units, predicted = np.array(
        sorted_rows(predictions_df.select("units_sold", "predicted_units")), float
    ).T
    assert predicted == pytest.approx(units, rel=0.03)


def test_risk_model_handles_large_cover_days(frame):
    samples = [
        (float(cover_days), 1, cover_days < 400) for cover_days in range(150, 1000, 5)
    ]
    samples = frame(
        "cover_days double, days_since_order int, ran_out boolean", *samples
    )
    scored_df = samples.where("cover_days IN (200, 900)").select(
        "cover_days", stockout.fit_risk(samples)
    )
    (_, low_cover_risk), (_, high_cover_risk) = sorted_rows(scored_df)
    assert low_cover_risk > 0.9 and high_cover_risk < 0.1


def test_predictions_are_valid_on_dirty_data(spark, rough_dir):
    holdout_df = direct.retail_facts(spark, rough_dir).where(
        F.col("date") >= DEMAND_HOLDOUT_START
    )
    predicted = sorted_rows(
        queries.demand_model(spark, rough_dir).select("predicted_units")
    )
    assert len(predicted) == holdout_df.count()
    assert all(0 <= units < math.inf for (units,) in predicted)
    risks = sorted_rows(queries.stockout_risk_model(spark, rough_dir).select("risk"))
    assert risks and all(0 <= risk <= 1 for (risk,) in risks)


@pytest.mark.parametrize("history", [[], [{"date": "2024-01-01", "units_sold": 0}]])
def test_models_handle_empty_or_minimal_history(dataset, history):
    listing = {
        "store_id": "S",
        "product_id": "P",
        "category": "Toys",
        "region": "North",
    }
    rows = [*history, {"date": "2025-03-01", "inventory_level": 3}]
    retail_df = facts.retail_facts(dataset("retail", *[listing | row for row in rows]))
    predictions_df = demand.predict_held_out(retail_df, day("2025-01-01")).predictions
    assert_rows_equal(predictions_df.select("predicted_units"), [(0.0,)])
    result = stockout.predict_held_out(retail_df, day("2025-01-01"))
    assert result.area_under_curve is None
    assert 0 < result.predictions.first().risk < 1


def test_risk_model_has_correct_labels_and_high_auc(retail):
    result = stockout.predict_held_out(retail, RISK_HOLDOUT_START)
    predictions = sorted_rows(result.predictions)
    inventory_df = retail.select(*facts.RETAIL_KEY, "inventory_level").dropna()
    levels = {tuple(key): level for *key, level in sorted_rows(inventory_df)}
    expected_labels = {}
    for (date, *listing), level in levels.items():
        if level > 0 and date >= RISK_HOLDOUT_START:
            future_level = levels.get((date + datetime.timedelta(3), *listing))
            expected_labels[date, *listing] = (
                None if future_level is None else future_level <= 0
            )
    assert {row[:3]: row[3] for row in predictions} == expected_labels

    positive_scores, negative_scores = (
        np.array([row[4] for row in predictions if row[3] is label])
        for label in (True, False)
    )
    pairwise_auc = (
        np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1
    ) / 2
    assert result.area_under_curve == pytest.approx(pairwise_auc)
    assert pairwise_auc > 0.9


def test_risk_model_has_no_future_data_leakage(retail):
    cutoff = day("2025-02-01")
    columns = ["inventory_level", "units_sold", "units_ordered", "demand_forecast"]

    def predict_before_cutoff(df):
        predictions_df = stockout.predict_held_out(df, RISK_HOLDOUT_START).predictions
        return sorted_rows(predictions_df.where(F.col("date") < cutoff).drop("ran_out"))

    original = predict_before_cutoff(retail)
    corrupted = predict_before_cutoff(corrupt_facts_since(retail, cutoff, columns))
    assert [row[:3] for row in corrupted] == [row[:3] for row in original]
    assert [row[3] for row in corrupted] == pytest.approx(
        [row[3] for row in original], abs=1e-6
    )


def test_segments_are_compact_with_correct_centroid_distances(spark, data_dir, retail):
    sales_df = retail.withColumn("revenue", retail_revenue().cast("double")).where(
        "revenue > 0"
    )
    category_revenue = sales_df.toPandas().pivot_table(
        "revenue", "store_id", "category_name", "sum", 0
    )
    profiles = category_revenue.div(category_revenue.sum(axis=1), axis=0)
    stores = queries.store_segments(spark, data_dir).toPandas().set_index("store_id")
    assert sorted(stores.index) == sorted(profiles.index)
    assert set(stores.segment) == {0, 1, 2, 3}

    stores = stores.loc[profiles.index]
    centroids = profiles.groupby(stores.segment).mean()
    distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values[None], axis=2
    )
    assert list(distances.argmin(axis=1)) == list(stores.segment)
    assert list(stores.distance) == pytest.approx(list(distances.min(axis=1)))
    assert (stores.distance**2).sum() < 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize("stores", [[], ["S1", "S2", None]])
def test_fewer_profiles_than_segments(dataset, stores):
    sale = {"category": "Toys", "region": "North", "units_sold": 1, "price": 2}
    retail_df = facts.retail_facts(
        dataset("retail", *[{"store_id": s} | sale for s in stores])
    )
    assert_rows_equal(
        segments.store_segments(retail_df),
        [(store, 2, 0, 0.0) for store in stores if store],
    )


def simulate_campaign_sales(uplifts):
    """Simulate campaigns, sales in both channels, and each campaign's true incremental revenue.

    ``uplifts`` maps each category to its relative (in-store, online) sales uplift during a campaign.
    Campaigns coincide with high season and discounts; both are confounders, not campaign effects.
    """
    rng = random.Random(4)
    dates = [
        day("2024-01-01") + datetime.timedelta(day_index) for day_index in range(200)
    ]
    campaigns = []
    store_sales = []
    online_sales = []
    true_effects = []
    for category, (store_uplift, online_uplift) in uplifts.items():
        campaign_by_date = {}
        for start in range(50 + rng.randrange(20), 180, 35):
            campaign_dates = dates[start : start + rng.randint(4, 15)]
            campaign_by_date |= dict.fromkeys(campaign_dates, len(campaigns))
            campaigns.append(
                (
                    len(campaigns),
                    category,
                    campaign_dates[0],
                    campaign_dates[-1],
                    50 * len(campaign_dates),
                )
            )
            true_effects.append(0.0)
        for day_index, date in enumerate(dates):
            discount = rng.choice([10, 20, 30] if date in campaign_by_date else [0, 10])
            seasonality = (
                (1 + day_index / 100)
                * (1.3 if day_index % 7 == 5 else 1)
                * (1 + math.sin(day_index) / 5)
            )
            baseline_units = [
                1000 * seasonality * (1 - discount / 100) ** -1.5 * rng.gauss(1, 0.01)
                for _ in "ab"
            ]
            incremental_units = [
                units * uplift * (date in campaign_by_date)
                for units, uplift in zip(baseline_units, (store_uplift, online_uplift))
            ]
            price = 10 - discount / 10
            if date in campaign_by_date:
                true_effects[campaign_by_date[date]] += (
                    10 * incremental_units[0] + price * incremental_units[1]
                )
            store_sales.append(
                (
                    date,
                    category,
                    category,
                    "North",
                    round(baseline_units[0] + incremental_units[0]),
                    10,
                    discount,
                )
            )
            revenue = round(price * (baseline_units[1] + incremental_units[1]))
            online_sales.append(
                (
                    len(online_sales),
                    str(date),
                    category,
                    "North",
                    "Card",
                    price,
                    revenue,
                )
            )
    return (
        rows_to_dicts(
            "campaign_id category start_date end_date total_budget", *campaigns
        ),
        rows_to_dicts(
            "date product_id category region units_sold price discount", *store_sales
        ),
        rows_to_dicts(
            "transaction_id date category region payment_method price total_revenue",
            *online_sales,
        ),
        np.array(true_effects),
    )


def test_recovers_true_effects_of_effective_and_ineffective_campaigns(dataset):
    uplifts = {"A": (0.3, 0.1), "B": (0.15, 0), "C": (0, 0.4)} | dict.fromkeys(
        "DEF", (0, 0)
    )
    campaigns, store_sales, online_sales, true_effects = simulate_campaign_sales(
        uplifts
    )
    edge_case_campaigns = [
        campaigns[1] | {"campaign_id": -1, "category": "Unsold"},
        campaigns[1] | {"campaign_id": -2, "total_budget": 0},
        campaigns[1] | {"campaign_id": -3, "category": "Sold once"},
    ]
    single_sale = store_sales[0] | {
        "date": campaigns[1]["start_date"],
        "product_id": "X",
        "category": "Sold once",
    }
    retail_df = dataset(
        "retail", *store_sales, single_sale, {"category": "A", "region": "North"}
    )
    effects = campaign_effect.estimate_incremental_effect(
        dataset(
            "advertising",
            *campaigns,
            campaigns[0],
            *edge_case_campaigns,
            {"campaign_id": 98},
        ),
        facts.retail_facts(retail_df),
        facts.marketplace_facts(dataset("marketplace", *online_sales), retail_df),
    )
    effects = effects.toPandas().set_index("campaign_id").sort_index()
    assert list(effects.index) == list(range(-3, len(campaigns)))
    assert effects.incremental_revenue[-1] == 0
    assert effects.incremental_revenue[[-2, -3]].isna().all()

    effects = effects.loc[0:]
    errors = np.abs(effects.incremental_revenue - true_effects)
    assert (errors < 0.01 * effects.revenue_during.astype(float)).all()
    assert (errors < 4 * effects.standard_error).all()


def test_only_funded_campaigns_are_estimated_on_dirty_data(spark, rough_dir):
    effects = queries.campaign_incremental_effect(spark, rough_dir).toPandas()
    estimated = effects.dropna(subset="incremental_revenue")
    assert len(estimated) > len(effects) / 2
    assert (estimated.total_budget > 0).all()
    assert np.isfinite(
        estimated[["incremental_revenue", "standard_error"]].values
    ).all()
