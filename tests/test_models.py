"""Evaluate the models on held-out data."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoptrail.models import propensity, recommender
from shoptrail.models.product_vectors import (
    similar_products_learned,
    count_view_cooccurrences,
)
from shoptrail.models.segments import MODEL_TABLE, assign_segments, customer_segments
from shoptrail.sources.tables import read_sessions, table_path
from tests.brute_force import area_under_roc, group_by_key
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.shop import CLICK, SECONDS_PER_DAY, MAY_FIRST, VIEW, hit, session, write_shop

HOLDOUT_START = MAY_FIRST + 56 * SECONDS_PER_DAY
EVENTS_SQL = """(
    SELECT fullVisitorId AS visitor, visitId AS visit, visitStartTime AS t, product.productSKU AS sku,
           product.productPrice AS price, string_split(product.v2ProductCategory, '/')[2] AS department,
           hit.eventInfo.eventAction = 'Add to Cart' AS bought,
           hit.eventInfo.eventAction IN ('Quickview Click', 'Product Click') AS viewed
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product) WHERE hit.type = 'EVENT'
)"""


def query(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


@pytest.mark.parametrize(
    "tables, beats_baseline", [("odd_dir", False), ("medium_dir", True)]
)
def test_recommender_covers_all_visitors_excludes_purchases_and_reports_hits(
    spark, warehouse, restarted, request, tables, beats_baseline
):
    data_dir = request.getfixturevalue(tables)

    def get_skus_by_visitor(condition):
        sql = f"SELECT DISTINCT visitor, sku FROM {EVENTS_SQL} WHERE visitor NOT NULL AND sku NOT NULL AND {condition}"
        return group_by_key(query(data_dir, sql))

    train_interactions = get_skus_by_visitor(
        f"t < {HOLDOUT_START} AND (viewed OR bought)"
    )
    train_purchases = get_skus_by_visitor(f"t < {HOLDOUT_START} AND bought")
    holdout_purchases = get_skus_by_visitor(f"t >= {HOLDOUT_START} AND bought")
    buyers = group_by_key(
        (sku, visitor) for visitor, skus in train_purchases.items() for sku in skus
    )
    catalogue = sorted(
        {sku for skus in train_interactions.values() for sku in skus},
        key=lambda sku: (-len(buyers[sku]), sku),
    )

    result = collect_rows(recommender.recommend_products(spark, data_dir, warehouse))
    recommendations_by_visitor = group_by_key(
        (row[0], row[1:]) for row in sorted(result)
    )
    assert set(recommendations_by_visitor) == set(train_interactions)
    model_hits = baseline_hits = 0
    for visitor, recommendations in recommendations_by_visitor.items():
        ranks, skus, scores = map(list, zip(*recommendations))
        eligible_skus = [
            sku for sku in catalogue if sku not in train_purchases[visitor]
        ]
        assert ranks == list(range(1, min(10, len(eligible_skus)) + 1))
        assert len(set(skus) & set(eligible_skus)) == len(skus)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        model_hits += bool(set(skus) & set(holdout_purchases[visitor]))
        baseline_hits += bool(set(eligible_skus[:10]) & set(holdout_purchases[visitor]))
    assert collect_rows(warehouse.read(recommender.EVALUATION_TABLE)) == [
        (model_hits, baseline_hits)
    ]
    assert model_hits > baseline_hits or not beats_baseline
    assert_same_rows(recommender.Recommender.load(restarted()).recommend(), result)


def test_recommendation_scores_match_brute_force_top_k(spark, warehouse, small_dir):
    result = collect_rows(recommender.recommend_products(spark, small_dir, warehouse))
    scores_by_visitor = group_by_key(
        (visitor, score) for visitor, _, _, score in sorted(result)
    )
    model = recommender.Recommender.load(warehouse)
    weights = model.weights.first()
    products = model.shelves.filter("department IS NOT NULL").collect()
    affinities = {
        (row.user_id, row.department): row.taste
        for row in model.tastes.collect()
        if row.department is not None
    }
    history = {
        (row.user_id, row.item_sku): (row.view_share, row.purchased)
        for row in model.history.collect()
    }
    assert (
        sum(len(departments) >= 4 for departments in group_by_key(affinities).values())
        >= 5
    )
    for visitor, scores in scores_by_visitor.items():
        eligible_scores = []
        for item in products:
            view_share, purchased = history.get((visitor, item.item_sku), (0, False))
            features = (
                item.by_shop,
                affinities.get((visitor, item.department), 0) * item.share,
                view_share,
            )
            eligible_scores += [] if purchased else [np.dot(weights, features)]
        assert scores == pytest.approx(
            sorted(eligible_scores, reverse=True)[:10], rel=1e-12
        )


def test_recommender_handles_long_purchase_histories_and_sizes_partitions_by_candidate_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(recommender, "_CANDIDATES_PER_TASK", 50, raising=False)
    purchase_counts = (0, 54, 55, 64, 130, 195, 200)
    activity = (
        spark.range(200)
        .selectExpr("id", f"explode(array{purchase_counts}) AS bought")
        .selectExpr(
            *(
                "string(bought) AS user_id",
                "format_string('%03d', id) AS item_sku",
                "'Toys' AS department",
            ),
            *("'early' AS period", "1L AS views", "id < bought AS purchased"),
        )
        .filter("purchased OR item_sku = '000'")
    )
    model = recommender.train_recommender(activity).save(warehouse)
    expected = [
        (str(n), rank, f"{sku:03d}")
        for n in purchase_counts
        for rank, sku in enumerate(range(n, 200)[:10], 1)
    ]
    recommendations = model.recommend().drop("score")
    assert_same_rows(recommendations, expected)
    assert_same_rows(
        recommender.recommend_best_sellers(
            model.history, activity.select("user_id").distinct()
        ),
        expected,
    )

    plan = recommendations._jdf.queryExecution().optimizedPlan().toString()
    repartition_match = re.search(
        r"Aggregate .*\n.*RepartitionByExpression .*, (\d+)\n", plan
    )
    assert (
        repartition_match and int(repartition_match[1]) >= 3 * sum(purchase_counts) / 50
    )


def test_propensity_is_calibrated_and_beats_view_count_baseline(
    spark, warehouse, medium_dir
):
    visits = query(
        medium_dir,
        f"""SELECT fullVisitorId, make_timestamp(visitStartTime * 1000000),
                   count(*) FILTER (hit.eventInfo.eventAction IN ('Quickview Click', 'Product Click')) AS views,
                   count(*) FILTER (hit.eventInfo.eventAction = 'Add to Cart') > 0
            FROM web_sessions, unnest(hits) AS h(hit)
            WHERE hit.type = 'EVENT' AND fullVisitorId NOT NULL AND visitStartTime >= {HOLDOUT_START}
            GROUP BY ALL HAVING views > 0""",
    )
    result = collect_rows(propensity.purchase_propensity(spark, medium_dir, warehouse))
    scores = {row[:2]: row[2] for row in result}
    assert len(result) == len(visits)
    probabilities, view_counts, labels = zip(
        *((scores[visit[:2]], *visit[2:]) for visit in visits)
    )
    assert abs(np.mean(probabilities) - np.mean(labels)) < 0.06
    assert area_under_roc(probabilities, labels) > area_under_roc(view_counts, labels)
    assert warehouse.read(
        propensity.EVALUATION_TABLE
    ).first().area_under_roc == pytest.approx(area_under_roc(probabilities, labels))
    visit_features = propensity.build_visit_features(read_sessions(spark, medium_dir))
    rescored = propensity.score_visits(
        propensity.load_propensity_model(warehouse), visit_features
    )
    assert set(result) <= set(
        collect_rows(rescored.select("user_id", "visit_start", "probability"))
    )


def test_propensity_has_no_label_leakage(spark, small_dir, tmp_path):
    sessions = pq.read_table(table_path(small_dir, "web_sessions")).to_pylist()
    for row in sessions:
        if (row["visitStartTime"] or 0) >= HOLDOUT_START and row["hits"]:
            row["hits"] = [
                h
                for h in row["hits"]
                if h and (h["eventInfo"] or {}).get("eventAction") in (VIEW, CLICK)
            ]
    scores_without_labels = propensity.purchase_propensity(
        spark, write_shop(tmp_path, web_sessions=sessions)
    )
    assert_same_rows(
        scores_without_labels, propensity.purchase_propensity(spark, small_dir)
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, warehouse, restarted, medium_dir
):
    result = customer_segments(spark, medium_dir, warehouse)
    features_sql = f"""SELECT visitor, count(DISTINCT visit), count(*) FILTER (viewed), count(*) FILTER (bought),
                    coalesce(sum(price) FILTER (bought), 0) FROM {EVENTS_SQL} WHERE visitor NOT NULL GROUP BY ALL"""
    assert_same_rows(result.drop("segment"), query(medium_dir, features_sql))
    result_matrix = np.array([row[1:] for row in collect_rows(result)])
    features, segments = (
        np.log1p(result_matrix[:, :4] / [1, 1, 1, 1e6]),
        result_matrix[:, 4],
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    squared_distances = (
        (features[:, None] - [features[segments == s].mean(axis=0) for s in range(5)])
        ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), segments].sum()
        <= 0.4 * (features**2).sum()
    )
    assert_same_rows(
        assign_segments(result.drop("segment"), restarted().read(MODEL_TABLE)), result
    )


@pytest.mark.parametrize(
    "behaviours, crowd", [(1, 500), (3, 500), (5, 500), (2, 0), (5, 0)]
)
def test_rare_behaviours_are_assigned_to_otherwise_empty_segments(
    spark, tmp_path, behaviours, crowd
):
    view_counts = [1] * crowd + list(range(1, behaviours + 1))
    sessions = [
        session(str(visitor), 0, *[hit(VIEW, "A")] * n)
        for visitor, n in enumerate(view_counts)
    ]
    result = customer_segments(spark, write_shop(tmp_path, web_sessions=sessions))
    assert_same_rows(
        result.select("views", "segment").distinct(),
        [(n + 1, n) for n in range(behaviours)],
    )


@pytest.fixture(scope="module")
def similar(spark, medium_dir):
    return collect_rows(similar_products_learned(spark, medium_dir))


def compute_department_agreement(data_dir, neighbours, min_visits):
    """Return the fraction of neighbours in the same department (not a model input). The random baseline is 0.08."""
    departments = dict(
        query(
            data_dir,
            f"SELECT sku, mode(department) FROM {EVENTS_SQL} WHERE department <> '' GROUP BY 1",
        )
    )
    visit_counts = dict(
        query(
            data_dir,
            f"SELECT sku, count(DISTINCT (visitor, t)) FROM {EVENTS_SQL} WHERE viewed GROUP BY 1",
        )
    )
    pairs = [
        (a, b)
        for a, _, b, _ in neighbours
        if a in departments and b in departments and visit_counts[a] >= min_visits
    ]
    return np.mean([departments[a] == departments[b] for a, b in pairs])


def test_every_viewed_product_has_ten_neighbours_or_null_rank(medium_dir, similar):
    ranks_by_sku = group_by_key(row[:2] for row in similar)
    assert {tuple(sorted(ranks)) for ranks in ranks_by_sku.values()} == {
        tuple(range(1, 11)),
        (None,),
    }
    viewed_skus = query(
        medium_dir, f"SELECT sku FROM {EVENTS_SQL} WHERE viewed AND sku NOT NULL"
    )
    assert set(ranks_by_sku) == {sku for (sku,) in viewed_skus}
    assert all(a != b for a, _, b, _ in similar)


def test_neighbours_of_frequently_viewed_products_share_their_department(
    medium_dir, similar
):
    assert compute_department_agreement(medium_dir, similar, min_visits=10) > 0.6


def test_neighbours_predict_new_view_cooccurrences_in_holdout(
    spark, medium_dir, tmp_path
):
    sessions = read_sessions(spark, medium_dir)
    train_filter = f"visitStartTime < {HOLDOUT_START}"
    sessions.filter(train_filter).write.parquet(table_path(tmp_path, "web_sessions"))
    predicted_pairs = set(
        collect_rows(
            similar_products_learned(spark, str(tmp_path))
            .dropna()
            .select("item_sku", "similar_sku")
        )
    )
    known_skus = {sku for sku, _ in predicted_pairs}
    train_pairs, holdout_pairs = (
        set(
            collect_rows(
                count_view_cooccurrences(
                    sessions.filter(f"{negation} {train_filter}")
                ).drop("count")
            )
        )
        for negation in ("", "NOT")
    )
    unseen_pairs = {
        (a, b) for a in known_skus for b in known_skus if a != b
    } - train_pairs
    baseline_precision = len(holdout_pairs & unseen_pairs) / len(unseen_pairs)
    assert (
        len(holdout_pairs & unseen_pairs & predicted_pairs)
        / len(unseen_pairs & predicted_pairs)
        > 2 * baseline_precision
    )


def test_products_with_shared_context_are_similar_without_cooccurring(spark, tmp_path):
    view_sequences = [
        (f"{group} door", f"{group} {item}", f"{group} till")
        for group in "abcd"
        for item in "xy"
    ]
    sessions = [
        session("a", 0, *(hit(VIEW, sku) for sku in sequence))
        for sequence in view_sequences * 3
    ]
    neighbours = similar_products_learned(
        spark, write_shop(tmp_path, web_sessions=sessions), limit=1
    )
    assert {(f"{group} x", f"{group} y") for group in "abcd"} <= set(
        collect_rows(neighbours.select("item_sku", "similar_sku"))
    )
