"""Models are scored on held-out data, must not leak future data, and must handle edge-case or empty input."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from starsmith.models import recommendations
from starsmith.models.anomalies import unusual_sales_days
from starsmith.models.forecast import expected_orders, territory_revenue_forecast
from starsmith.models.recommendations import product_recommendations
from starsmith.models.repeat_purchase import repeat_purchase_model
from starsmith.models.segments import customer_segments
from starsmith.models.subcategories import infer_product_subcategory
from starsmith.models.tastes import purchase_links, taste_groups, propagate_labels
from starsmith.plans.sql import STAGED_SALES
from starsmith.runtime.steps import map_concurrently
from starsmith.schemas import SOURCE_SCHEMAS
from tests.comparison import (
    run_sql,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.samples import create_dataframe, write_sources


def copy_source_with_overrides(source, folder, **queries):
    """Copy a source folder, replacing the given tables with the results of queries over it."""
    with connect_duckdb(source) as connection:
        for table in SOURCE_SCHEMAS:
            connection.sql(queries.get(table, f"FROM {table}")).write_parquet(
                str(folder / f"{table}.parquet")
            )
    return str(folder)


@pytest.fixture(scope="module")
def source(tables):
    return tables("sf0.01")


@pytest.fixture(scope="module")
def without_future(source, tmp_path_factory):
    return copy_source_with_overrides(
        source,
        tmp_path_factory.mktemp("past"),
        src_header="FROM src_header WHERE orderdate < '2025-07-01'",
    )


def test_models_return_no_rows_for_empty_input(spark, empty):
    models = [
        customer_segments,
        territory_revenue_forecast,
        repeat_purchase_model,
        product_recommendations,
        infer_product_subcategory,
        unusual_sales_days,
    ]
    assert map_concurrently(
        spark, lambda model: model(spark, empty).collect(), models
    ) == [[]] * len(models)


@pytest.mark.parametrize(
    ("model", "outcomes"),
    [
        (territory_revenue_forecast, ["actual_revenue"]),
        (repeat_purchase_model, ["ordered_again"]),
        (product_recommendations, []),
    ],
)
def test_future_orders_do_not_leak_into_predictions(
    spark, source, without_future, model, outcomes
):
    def collect_predictions(folder):
        return [tuple(row) for row in model(spark, folder).drop(*outcomes).collect()]

    assert_same_rows(
        *map_concurrently(spark, collect_predictions, [source, without_future])
    )


CUSTOMER_MEASURES_SQL = f"""
    SELECT customerid, (max(max(orderdate::DATE)) OVER () - max(orderdate::DATE))::INT AS recency_days,
           count(DISTINCT salesorderid) AS order_count, coalesce(sum(linetotal), 0) AS revenue
    FROM ({STAGED_SALES}) WHERE orderdate IS NOT NULL AND customerid IS NOT NULL GROUP BY 1
"""


def test_segments_have_low_within_cluster_variance(spark, source):
    result = customer_segments(spark, source)
    assert_matches_sql(result.drop("segment"), CUSTOMER_MEASURES_SQL, source)
    customers = np.array(result.collect(), dtype=float)
    features, labels = np.log1p(customers[:, 1:4].clip(0)), customers[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_customers_with_equal_features_share_a_segment(spark, awkward, tmp_path):
    assert_matches_sql(
        customer_segments(spark, awkward).drop("segment"),
        CUSTOMER_MEASURES_SQL,
        awkward,
    )
    orders = [(order_id, "2025-01-01 10:00", order_id, 1) for order_id in range(7)]
    lines = [(order_id, 1, 1, 1, "1", "-3") for order_id in range(7)]
    segments = customer_segments(
        spark, write_sources(tmp_path, src_header=orders, src_detail=lines)
    )
    assert [row.segment for row in segments.collect()] == [0] * 7


def test_forecast_beats_territory_mean_baseline(spark, tables):
    baseline_sql = f"SELECT territoryid, sum(linetotal) / 42 FROM ({STAGED_SALES}) WHERE orderdate < '2025-07-01' GROUP BY 1"
    means = dict(run_sql(tables("sf0.1"), baseline_sql))
    rows = territory_revenue_forecast(spark, tables("sf0.1")).collect()
    error = sum(abs(row.forecast_revenue - float(row.actual_revenue)) for row in rows)
    assert error <= 0.9 * sum(
        abs(float(means[row.territoryid]) - float(row.actual_revenue)) for row in rows
    )


def test_every_known_territory_with_history_gets_six_finite_forecasts(spark, awkward):
    actuals_sql = f"""
        SELECT territoryid, order_month,
               coalesce(sum(linetotal) FILTER (strftime(orderdate, '%Y%m')::INT = order_month), 0) AS actual_revenue
        FROM (SELECT *, unnest(range(202507, 202513))::INT AS order_month FROM ({STAGED_SALES}))
        SEMI JOIN src_territory USING (territoryid)
        GROUP BY 1, 2 HAVING min(orderdate) < '2025-07-01'
    """
    forecast = territory_revenue_forecast(spark, awkward)
    assert_matches_sql(forecast.drop("forecast_revenue"), actuals_sql, awkward)
    assert all(0 <= row.forecast_revenue < np.inf for row in forecast.collect())


def test_forecast_is_robust_to_bulk_import_and_outlier_order(spark, tmp_path):
    days = [
        f"{2023 + month // 12}-{month % 12 + 1:02}-15" for month in range(6, 30)
    ] * 10 + ["2025-03-01"] * 1000
    orders = [(order_id, day, 1, 1) for order_id, day in enumerate(days)]
    lines = [
        (order_id, 1, 1, 1, "1", "10" if order_id else "1000000")
        for order_id, *_ in orders
    ]
    folder = write_sources(
        tmp_path,
        src_header=orders,
        src_detail=lines,
        src_territory=[(1, "North", "XA")],
    )
    forecasts = [
        row.forecast_revenue
        for row in territory_revenue_forecast(spark, folder).collect()
    ]
    assert forecasts == pytest.approx([100] * 6, rel=0.5)


def test_forecast_preserves_recurring_december_peak(spark, tmp_path):
    months = [(2022 + month // 12, month % 12 + 1) for month in range(42)]
    days = [
        f"{year}-{month:02}-15"
        for year, month in months
        for _ in range(100 if month == 12 else 10)
    ]
    orders = [(order_id, day, 1, 1) for order_id, day in enumerate(days)]
    lines = [(order_id, 1, 1, 1, "1", "100") for order_id, *_ in orders]
    folder = write_sources(
        tmp_path,
        src_header=orders,
        src_detail=lines,
        src_territory=[(1, "North", "XA")],
    )
    forecasts = [
        row.forecast_revenue
        for row in sorted(territory_revenue_forecast(spark, folder).collect())
    ]
    assert forecasts == pytest.approx([1000] * 5 + [10_000])


@pytest.mark.parametrize(
    ("months", "yearly_growth"), [(24, 1.1), (18, 3.0), (100, 0.4)]
)
def test_forecast_extrapolates_seasonality_and_trend(months, yearly_growth):
    def simulate_orders(offset):
        return 1000 * yearly_growth ** (offset / 12) * (3 if offset % 12 == 1 else 1)

    history = {lag: simulate_orders(-lag) for lag in range(1, months + 1)}
    assert expected_orders(history) == pytest.approx(
        [simulate_orders(offset) for offset in range(12)]
    )


def test_forecast_uses_full_history_and_tolerates_mistyped_year():
    history = {lag: 500 if lag % 12 == 0 and lag > 60 else 100 for lag in range(1, 157)}
    assert expected_orders({**history, 21_600: 1}) == pytest.approx([500] + [100] * 11)
    assert expected_orders({1: 6, 4: 6}) == pytest.approx([6] * 12)


REPEAT_OUTCOMES_SQL = """
    SELECT customerid, count(*) FILTER (orderdate < '2025-07-01') AS order_count,
           (DATE '2025-07-01' - max(orderdate::DATE) FILTER (orderdate < '2025-07-01'))::INT AS recency_days,
           bool_or(orderdate::DATE BETWEEN '2025-07-01' AND '2025-12-31') AS ordered_again
    FROM src_header WHERE orderdate IS NOT NULL AND customerid IS NOT NULL GROUP BY 1 HAVING order_count > 0
"""


def test_repeat_purchase_model_has_high_auc_and_is_calibrated(spark, source):
    result = repeat_purchase_model(spark, source)
    assert_matches_sql(result.drop("probability"), REPEAT_OUTCOMES_SQL, source)
    customers = pd.DataFrame(result.collect(), columns=result.columns)
    labels = customers.ordered_again
    auc = (customers.probability.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert auc >= 0.8
    assert customers.probability.mean() == pytest.approx(labels.mean(), abs=0.1)


@pytest.mark.parametrize(
    "days", [["2025-06-01"], ["2023-01-01"], ["2023-01-01", "2025-02-01"]]
)
def test_probability_is_valid_without_history_or_with_single_class(
    spark, tmp_path, days
):
    folder = write_sources(
        tmp_path,
        src_header=[(order_id, day, 1, 1) for order_id, day in enumerate(days)],
    )
    assert 0 <= repeat_purchase_model(spark, folder).first().probability <= 1


def get_purchases(folder, period_filter):
    purchases = defaultdict(set)
    not_null_filter = "customerid IS NOT NULL AND productid IS NOT NULL"
    sql = f"SELECT customerid, productid FROM ({STAGED_SALES}) WHERE {period_filter} AND {not_null_filter}"
    for customer, product in run_sql(folder, sql):
        purchases[customer].add(product)
    return purchases


def get_validated_recommendations(spark, folder):
    """Check that the recommendation lists are well formed and return each customer's recommended products."""
    purchases = get_purchases(folder, "orderdate < '2025-07-01'")
    catalogue = set().union(*purchases.values())
    recommended = defaultdict(list)
    for row in sorted(product_recommendations(spark, folder).collect()):
        recommended[row.customerid].append(row)
    assert recommended.keys() <= purchases.keys()
    for customer, products in purchases.items():
        rows, eligible = recommended[customer], catalogue - products
        assert [row.suggestion_rank for row in rows] == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert len({row.productid for row in rows} & eligible) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        customer: {row.productid for row in rows}
        for customer, rows in recommended.items()
    }


def test_recommendations_beat_popularity_baseline(spark, source):
    train = get_purchases(source, "orderdate < '2025-07-01'")
    holdout = get_purchases(source, "orderdate >= '2025-07-01'")
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: set(
            islice((product for product in bestsellers if product not in products), 10)
        )
        for customer, products in train.items()
    }

    def count_hits(recommended):
        return sum(
            len(products & holdout[customer])
            for customer, products in recommended.items()
        )

    assert count_hits(get_validated_recommendations(spark, source)) > 1.3 * count_hits(
        baseline
    )


def test_candidate_pruning_does_not_change_recommendations(spark, source, monkeypatch):
    def skip_pruning(visits, shelves, weight, top, discount):
        return visits.selectExpr(
            "*", "double('-inf') AS floor", f"owned + {top} AS last"
        )

    def expand_and_count(visits, expand=recommendations._places_to_try):
        candidates = expand(visits)
        candidate_counts.append(candidates.count())
        return candidates

    candidate_counts = []
    monkeypatch.setattr(recommendations, "_places_to_try", expand_and_count)
    pruned = collect_rows(product_recommendations(spark, source))
    monkeypatch.setattr(recommendations, "_promising", skip_pruning)
    assert pruned == collect_rows(product_recommendations(spark, source))
    assert candidate_counts[0] < 0.6 * candidate_counts[1]


@pytest.mark.parametrize("part_length", [1, 7, 1000])
def test_purchase_links_are_independent_of_chunk_size(spark, as_if_large, part_length):
    history_sizes = {1: 60, 2: 4, 3: 1}
    rows = [
        (customer, product, product)
        for customer, size in history_sizes.items()
        for product in range(size)
    ]
    purchases = create_dataframe(
        spark, "customerid bigint, productid bigint, first_order bigint", rows
    )
    pairs = [
        (src, dst)
        for size in history_sizes.values()
        for src in range(size)
        for dst in range(size)
    ]
    expected = Counter((src, dst) for src, dst in pairs if 0 < dst - src <= 5)
    assert collect_rows(purchase_links(purchases, 5, part_length)) == expected


def test_label_propagation_runs_until_convergence(spark):
    edges = [(product, product + 1, 2) for product in range(7)] + [
        (0, 2, 2),
        (0, 20, 3),
        (19, 20, 2),
    ]
    graph = create_dataframe(
        spark, "productid bigint, neighbour bigint, links bigint", edges
    )
    groups = taste_groups(
        graph,
        create_dataframe(
            spark,
            "productid bigint",
            [(product,) for product in [*range(8), 19, 20, 30]],
        ),
    )
    assert dict(groups.collect()) == {
        **dict.fromkeys(range(8), 7),
        19: 20,
        20: 20,
        30: 30,
    }
    assert collect_rows(propagate_labels(graph, groups)) <= collect_rows(groups)


def test_recommends_remaining_products_when_nearly_all_are_purchased(
    spark, awkward, tmp_path
):
    get_validated_recommendations(spark, awkward)
    purchases = {1: range(1500), 2: range(1497), 3: range(5)}
    orders = [(customer, "2025-01-01", customer, 1) for customer in purchases]
    lines = [
        (customer, product, product, 1, "1", "1")
        for customer, products in purchases.items()
        for product in products
    ]
    recommended = get_validated_recommendations(
        spark, write_sources(tmp_path, src_header=orders, src_detail=lines)
    )
    assert (recommended[1], recommended[2]) == (set(), {1497, 1498, 1499})


def test_subcategory_predictions_are_accurate_on_held_out_products(
    spark, source, tmp_path
):
    products = infer_product_subcategory(spark, source).collect()
    is_correct = [
        row.known_subcategoryid == row.predicted_subcategoryid
        for row in products
        if row.role == "test"
    ]
    assert np.mean(is_correct) >= 0.75

    relabelled_sql = """
        SELECT * REPLACE (' ' || translate(name, 'aeiouRST', 'AEIOUrst') || '  ' AS name,
                          IF(productid % 5 = 0, 12, productsubcategoryid) AS productsubcategoryid)
        FROM src_product
    """
    rerun_rows = infer_product_subcategory(
        spark, copy_source_with_overrides(source, tmp_path, src_product=relabelled_sql)
    ).collect()
    assert {row[0]: row[-1] for row in rerun_rows} == {
        row[0]: row[-1] for row in products
    }


def test_predicts_subcategory_from_training_labels_or_null_without_labels(
    spark, awkward, tmp_path
):
    products = {
        row.productid: row
        for row in infer_product_subcategory(spark, awkward).collect()
    }
    assert [products[product_id].role for product_id in (1, 2, 4, 5)] == [
        "train",
        "unlabelled",
        "unlabelled",
        "test",
    ]
    assert {row.predicted_subcategoryid for row in products.values()} <= {
        10,
        11,
        13,
        14,
    }
    unlabelled_source = copy_source_with_overrides(
        awkward,
        tmp_path,
        src_subcategory="FROM src_subcategory WHERE productsubcategoryid = 12",
    )
    assert {
        row.predicted_subcategoryid
        for row in infer_product_subcategory(spark, unlabelled_source).collect()
    } == {None}


def test_flags_incomplete_and_doubled_days_but_not_weekends_growth_or_bulk_orders(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    missing_day = date(2025, 2, 4)
    partial_day = date(2025, 3, 5)
    doubled_day = date(2025, 4, 10)
    orders, lines = [], []
    for offset in range(150):
        day = date(2025, 1, 1) + timedelta(offset)
        order_rate = (60 + offset / 3) * (0.1 if day.weekday() == 6 else 1)
        for _ in range(
            int(
                rng.poisson(order_rate)
                * {missing_day: 0, partial_day: 0.2, doubled_day: 2}.get(day, 1)
            )
        ):
            orders.append((len(orders), str(day), 1, 1))
            order_size = 400 if len(orders) == 500 else rng.integers(1, 6)
            lines += [
                (orders[-1][0], line, 1, 1, "1", "1") for line in range(order_size)
            ]
    days = unusual_sales_days(
        spark, write_sources(tmp_path, src_header=orders, src_detail=lines)
    ).collect()
    assert Counter(row.territoryid for row in days) == {1: 150, None: 150}
    for territory_id in (1, None):
        flagged = {
            row.order_day: row.verdict
            for row in days
            if row.territoryid == territory_id and row.verdict != "usual"
        }
        assert flagged == {
            missing_day: "incomplete",
            partial_day: "incomplete",
            doubled_day: "doubled",
        }


def test_missing_day_is_flagged_only_in_total_for_low_volume_territories(
    spark, tmp_path
):
    rng = np.random.default_rng(5)
    missing_day = date(2025, 2, 4)
    sales_days = [
        day
        for day in (date(2025, 1, 1) + timedelta(offset) for offset in range(90))
        if day != missing_day
    ]
    orders = [
        (order_id, str(day), 1, int(rng.integers(40)))
        for order_id, day in enumerate(sales_days * 40)
    ]
    lines = [(order_id, 1, 1, 1, "1", "1") for order_id, *_ in orders]
    days = unusual_sales_days(
        spark, write_sources(tmp_path, src_header=orders, src_detail=lines)
    )
    assert [row[:2] for row in days.where("verdict != 'usual'").collect()] == [
        (None, missing_day)
    ]


@pytest.mark.parametrize("length", [100, 400])
def test_every_day_of_a_long_outage_is_flagged(spark, tmp_path, length):
    rng = np.random.default_rng(6)
    period = [date(2024, 1, 1) + timedelta(offset) for offset in range(length)]
    outage = period[20:80]
    order_dates = [
        str(day) for day in period if day not in outage for _ in range(rng.poisson(50))
    ]
    orders = [(order_id, day, 1, 1) for order_id, day in enumerate(order_dates)]
    lines = [(order_id, 1, 1, 1, "1", "1") for order_id, *_ in orders]
    days = unusual_sales_days(
        spark, write_sources(tmp_path, src_header=orders, src_detail=lines)
    )
    verdicts = dict(
        days.where("territoryid = 1").select("order_day", "verdict").collect()
    )
    assert verdicts == {
        day: "incomplete" if day in outage else "usual" for day in period
    }


def test_flags_days_with_doubled_or_missing_lines_in_large_orders(spark, tmp_path):
    order_sizes = {date(2025, 1, 20): 50, date(2025, 2, 10): 12}
    order_dates = [date(2025, 1, 1) + timedelta(offset) for offset in range(60)] * 30
    orders = [(order_id, str(day), 1, None) for order_id, day in enumerate(order_dates)]
    lines = [
        (order_id, line, 1, 1, "1", "1")
        for order_id, day in enumerate(order_dates)
        for line in range(order_sizes.get(day, 25))
    ]
    days = unusual_sales_days(
        spark, write_sources(tmp_path, src_header=orders, src_detail=lines)
    )
    assert sorted(
        days.where("verdict != 'usual'")
        .select("order_day", "line_count", "verdict")
        .collect()
    ) == [
        (date(2025, 1, 20), 1500, "doubled"),
        (date(2025, 2, 10), 360, "incomplete"),
    ]


def test_mistyped_year_is_reported_out_of_period_and_period_is_configurable(
    spark, tmp_path
):
    orders = [(1, "2025-01-01", 1, 1), (2, "9999-12-31", 1, 1)]
    folder = write_sources(
        tmp_path,
        src_header=orders,
        src_detail=[(order_id, 1, 1, 1, "1", "1") for order_id in (1, 2)],
    )
    for last_day, scored_day_count in [(None, 1), (date(2025, 3, 31), 90)]:
        days = unusual_sales_days(spark, folder, last_day=last_day).where(
            "territoryid = 1"
        )
        assert collect_rows(days.select("verdict")) == {
            ("usual",): scored_day_count,
            ("out_of_period",): 1,
        }


def test_territories_with_sparse_sales_are_not_flagged(spark, awkward):
    days = unusual_sales_days(spark, awkward).collect()
    assert {row.verdict for row in days} == {"usual"}
    assert np.isfinite([(row.order_score, row.size_score) for row in days]).all()
