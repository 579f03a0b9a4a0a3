"""Tests that models beat their baselines on holdout data, reload, and handle edge-case and empty inputs."""

import random
from collections import defaultdict
from datetime import date, timedelta
from functools import partial
from itertools import pairwise
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from dockflow.models import matching
from dockflow.models.anomalies import load_anomaly_scores
from dockflow.models.bookings import (
    booking_outlook,
    delivery_duration_model,
    no_show_model,
)
from dockflow.models.forecast import client_load_forecast
from dockflow.models.load_types import (
    PROFILE_FEATURES,
    assign_load_types,
    load_profile_clusters,
    read_load_type_model,
)
from dockflow.models.matching import (
    DOUBT,
    item_product_matching,
    product_quantity_reconciliation,
)
from dockflow.models.queues import dock_waiting_forecast
from dockflow.models.scan_times import (
    SCAN_FEATURES,
    duration_band_model,
    with_scan_features,
    unload_time_model,
)
from dockflow.models.slots import dock_slot_planning
from dockflow.models.standards import unload_time_factors
from dockflow.models.supervised import Predictor, predicted_seconds
from dockflow.plans.invoices.sql import QUANTITY_RECONCILIATION
from dockflow.plans.performance.sql import LINKED_SPANS
from dockflow.plans.scans.sql import TIMED_GAPS
from dockflow.session import map_concurrently
from dockflow.sources.schemas import BOOKING_TABLES, TABLES
from dockflow.sources.tables import read_scans, read_table, read_tables
from tests.odd_rows import VALID_INVOICE_KEY
from tests.support import (
    at,
    make_delivery_row,
    make_hot_key_tables,
    to_sorted_rows,
    run_sql,
    scan,
)

# The output column of each job that must always be finite and non-negative.
MODEL_OUTPUT_COLUMNS = {
    unload_time_model: "predicted_seconds",
    duration_band_model: "probabilities",
    delivery_duration_model: "predicted_seconds",
    no_show_model: "probability",
    client_load_forecast: "forecast_loads",
    load_profile_clusters: "cluster_id",
    load_anomaly_scores: "anomaly_score",
    item_product_matching: "confidence",
    unload_time_factors: "factor",
}


def frame(result) -> pd.DataFrame:
    return result.toArrow().to_pandas()


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log1p(predicted) - np.log1p(actual)).mean()


@pytest.mark.parametrize("job", MODEL_OUTPUT_COLUMNS)
def test_models_handle_edge_case_empty_and_holdout_only_inputs(
    spark, job, odd_tables, empty_tables, tables
):
    holdout_tables = tables(
        load_verification=[scan(1, 5, 0), scan(2, 5, 9)],
        entrega=[make_delivery_row(5, status="FINALIZADA")],
        entrega_nota_fiscal=[(5, 1)],
        nota_fiscal=[(1, "K")],
        nota_fiscal_item=[(1, 1, None, None, None, None)],
        inv_received_load=[(1, 5, "K", 1)],
    )

    def collect_outputs(folder: str) -> np.ndarray:
        return np.array(
            job(spark, folder).select(MODEL_OUTPUT_COLUMNS[job]).collect(), dtype=float
        )

    edge_case, empty, holdout = map_concurrently(
        spark, collect_outputs, [odd_tables, empty_tables, holdout_tables]
    )
    assert edge_case.size and holdout.size and not empty.size
    assert all(
        np.isfinite(values).all() and (values >= 0).all()
        for values in (edge_case, holdout)
    )


def test_unload_time_model(spark, medium_tables, target, reported):
    gaps = (
        run_sql(TIMED_GAPS, medium_tables).to_pandas().set_index("scan_id").sort_index()
    )
    is_holdout = gaps.rec_load_id % 5 == 0
    scored = frame(unload_time_model(spark, medium_tables, target)).set_index("scan_id")
    assert scored.seconds.sort_index().equals(gaps.seconds[is_holdout])
    error = mean_absolute_log_error(scored.predicted_seconds, scored.seconds)
    assert error <= 0.9 * mean_absolute_log_error(
        gaps.seconds[~is_holdout].median(), scored.seconds
    )
    assert reported("unload-time model")[0]["error"] == pytest.approx(error)

    scans_df, products_df = read_tables(
        spark, medium_tables, "load_verification", "product_doc"
    )
    features_df = with_scan_features(
        scans_df.drop("coll_date_time", "load_cr_date_time"), products_df
    )
    reloaded_model = Predictor.load(spark, target, SCAN_FEATURES)
    rescored = frame(
        reloaded_model.apply(features_df).select("scan_id", predicted_seconds())
    ).set_index("scan_id")
    assert np.allclose(
        rescored.predicted_seconds[scored.index], scored.predicted_seconds
    )


def test_delivery_duration_model(spark, medium_tables):
    durations_sql = f"SELECT id, sum(epoch(last_scan - first_scan)) AS s FROM ({LINKED_SPANS}) GROUP BY id"
    durations = (
        run_sql(durations_sql, medium_tables).to_pandas().set_index("id").s.sort_index()
    )
    scored = frame(delivery_duration_model(spark, medium_tables)).sort_values(
        "entrega_id"
    )
    assert np.allclose(scored.unload_seconds, durations[durations.index % 5 == 0])
    baseline_error = mean_absolute_log_error(
        durations[durations.index % 5 != 0].median(), scored.unload_seconds
    )
    assert (
        mean_absolute_log_error(scored.predicted_seconds, scored.unload_seconds)
        <= 0.8 * baseline_error
    )


def test_no_show_model_meets_auc_threshold_without_label_leakage(
    spark, medium_tables, reported
):
    scored = frame(no_show_model(spark, medium_tables)).sort_values("entrega_id")
    positive_scores, negative_scores = (
        scored.probability[scored.no_show == label].values for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.6
    assert reported("no-show model")[0]["area_under_curve"] == pytest.approx(auc)

    masked_status = F.expr(
        "if(id % 5 = 0 AND status = 'NAO_COMPARECEU', 'FINALIZADA', status)"
    )
    deliveries_df = read_table(spark, medium_tables, "entrega").withColumn(
        "status", masked_status
    )
    rescored = frame(no_show_model(spark, {"entrega": deliveries_df})).sort_values(
        "entrega_id"
    )
    assert np.allclose(rescored.probability, scored.probability)


def test_open_bookings_are_scored_by_saved_models(spark, small_tables, tmp_path):
    targets = {
        name: str(tmp_path / name) for name in ("no_show_target", "duration_target")
    }
    no_show_scores = frame(
        no_show_model(spark, small_tables, targets["no_show_target"])
    )
    durations = frame(
        delivery_duration_model(spark, small_tables, targets["duration_target"])
    )
    reopened_df = read_table(spark, small_tables, "entrega").withColumn(
        "status", F.lit("AGENDADA")
    )
    source = {**dict.fromkeys(BOOKING_TABLES, small_tables), "entrega": reopened_df}
    predictions = frame(booking_outlook(spark, source, **targets)).set_index(
        "entrega_id"
    )
    assert len(predictions) == reopened_df.count()
    assert np.allclose(
        predictions.no_show_probability[no_show_scores.entrega_id],
        no_show_scores.probability,
    )
    assert np.allclose(
        predictions.predicted_seconds[durations.entrega_id], durations.predicted_seconds
    )


def test_forecast_beats_constant_baseline_without_future_leakage(
    spark, medium_tables, reported
):
    daily_loads_sql = """
        SELECT bus_un, coll_date_time::DATE, count(DISTINCT rec_load_id) FROM load_verification
        WHERE bus_un IS NOT NULL AND coll_date_time IS NOT NULL AND rec_load_id IS NOT NULL
        GROUP BY ALL
    """
    cutoff_date = date(2024, 4, 16)
    daily_loads = {
        (client, day): n
        for client, day, n in to_sorted_rows(run_sql(daily_loads_sql, medium_tables))
    }
    history = {key: n for key, n in daily_loads.items() if key[1] <= cutoff_date}
    clients = sorted({client for client, _ in history})
    keys = [
        (client, cutoff_date + timedelta(days_ahead))
        for client in clients
        for days_ahead in range(1, 15)
    ]

    forecasts = to_sorted_rows(client_load_forecast(spark, medium_tables))
    assert [row[:3] for row in forecasts] == [
        (*key, daily_loads.get(key, 0)) for key in keys
    ]
    actual, forecast = np.array([row[2:] for row in forecasts]).T
    baseline = sum(history.values()) / len(clients) / cutoff_date.timetuple().tm_yday
    errors = [((predicted - actual) ** 2).mean() for predicted in (forecast, baseline)]
    assert errors[0] <= 0.8 * errors[1]
    assert list(reported("load forecast")[0].values()) == pytest.approx(errors)

    history_df = read_scans(spark, medium_tables).filter(
        F.to_date("coll_date_time") <= cutoff_date
    )
    history_only_forecasts = to_sorted_rows(
        client_load_forecast(spark, {"load_verification": history_df})
    )
    assert [row[3] for row in history_only_forecasts] == pytest.approx(list(forecast))


def test_load_clusters_are_compact_and_model_is_reloadable(
    spark, medium_tables, target
):
    clustered_df = load_profile_clusters(spark, medium_tables, target)
    loads = frame(clustered_df)
    log_features = np.log1p(loads[PROFILE_FEATURES])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(loads.cluster_id).mean().loc[range(5)]
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == loads.cluster_id).mean() >= 0.95
    assert (
        squared_distances[loads.index, loads.cluster_id].sum()
        <= 0.25 * (scaled_features.values**2).sum()
    )
    reassigned_df = assign_load_types(
        clustered_df.drop("cluster_id"), read_load_type_model(spark, target)
    )
    assert to_sorted_rows(reassigned_df) == to_sorted_rows(clustered_df)


def test_retraining_on_uniform_loads_overwrites_model_with_single_cluster(
    spark, tables, target
):
    scans = [scan(n, n // 2, n**3) for n in range(8)]
    clustered_df = load_profile_clusters(spark, tables(load_verification=scans), target)
    load_profile_clusters(spark, tables(load_verification=scans[:2]), target)
    reassigned_df = assign_load_types(
        clustered_df.drop("cluster_id"), read_load_type_model(spark, target)
    )
    assert len(set(frame(clustered_df).cluster_id)) > 1 and set(
        frame(reassigned_df).cluster_id
    ) == {0}


@pytest.mark.parametrize("shape", ["supplied", "barely connected"])
def test_time_factors_match_closed_form_ridge_solution(
    spark, small_tables, tables, shape
):
    folder = small_tables
    if shape == "barely connected":
        product_client_pairs = [(client, client) for client in range(5)] * 400 + list(
            pairwise(range(5))
        )
        scans = [
            scan(2 * load_id + step, load_id, step * 4**client, product_id, client)
            for load_id, (product_id, client) in enumerate(product_client_pairs)
            for step in (0, 1)
        ]
        folder = tables(load_verification=scans)
    gaps = run_sql(TIMED_GAPS, folder).to_pandas().dropna(subset=["prod_id", "bus_un"])
    design_matrix = np.hstack(
        [pd.get_dummies(gaps[key]) for key in ("bus_un", "prod_id")]
    ).astype(float)
    log_seconds = np.log1p(gaps.seconds)
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(
        design_matrix.shape[1]
    )
    expected = np.exp(
        np.linalg.solve(
            normal_matrix, design_matrix.T @ (log_seconds - log_seconds.mean())
        )
    )
    actual = frame(unload_time_factors(spark, folder)).sort_values(
        ["entity", "entity_id"]
    )
    assert list(actual.gaps) == list(design_matrix.sum(axis=0))
    assert np.allclose(actual.factor, expected, rtol=0.002)


def test_injected_anomalies_score_highest(spark, tables):
    rng, scans = random.Random(2), []
    for load_id in range(200):
        elapsed_seconds = 0
        for step in range(8):
            elapsed_seconds += (
                50_000 if (load_id, step) == (1, 4) else rng.uniform(40, 80)
            )
            quantity = 9999 if (load_id, step) == (2, 4) else rng.randint(8, 12)
            scans.append(scan(len(scans), load_id, elapsed_seconds, quantity=quantity))
    receipts = [
        (load_id, load_id, None, load_id) for load_id in range(200) if load_id != 3
    ]
    receipts += [(200, 4, VALID_INVOICE_KEY, 1), (201, 4, VALID_INVOICE_KEY, 1)]
    scores_df = load_anomaly_scores(
        spark, tables(load_verification=scans, inv_received_load=receipts)
    )
    top_reasons = dict(
        scores_df.orderBy(F.desc("anomaly_score"))
        .select("rec_load_id", "main_reason")
        .take(5)
    )
    assert top_reasons[1] in ("long_pauses", "unusual_pace")
    assert [top_reasons[2], top_reasons[3], top_reasons[4]] == [
        "unusual_quantities",
        "no_invoice",
        "repeated_invoices",
    ]


def test_loads_are_not_flagged_as_anomalous_for_size_alone(spark, medium_tables):
    scores = frame(load_anomaly_scores(spark, medium_tables))
    is_flagged = scores.anomaly_score > scores.anomaly_score.quantile(0.95)
    assert is_flagged[scores.scans > 50].mean() < 0.25


def test_product_matching_generalizes_to_holdout_loads(spark, medium_tables):
    train_df = read_scans(spark, medium_tables).filter("rec_load_id % 5 != 0")
    source = {**dict.fromkeys(TABLES, medium_tables), "load_verification": train_df}
    # Prefix each description so that the product family is no longer its first word.
    items_df = read_table(spark, medium_tables, "nota_fiscal_item")
    source["nota_fiscal_item"] = items_df.withColumn(
        "descricao", F.concat(F.lit("CX "), "descricao")
    )
    matches = frame(item_product_matching(spark, source)).set_index("item_id")
    holdout_sql = """
        SELECT item_id, list(DISTINCT prod_id)
        FROM nota_fiscal_item JOIN nota_fiscal ON id = nota_fiscal_id
        JOIN inv_received_load ON nf_key = chave JOIN load_verification USING (rec_load_id)
        WHERE rec_load_id % 5 = 0 AND chave <> '' GROUP BY item_id
    """
    scanned_products = dict(to_sorted_rows(run_sql(holdout_sql, medium_tables)))
    confident_matches = (
        matches.loc[list(scanned_products)].query("confidence >= 0.5").prod_id
    )
    assert matches.index.is_unique
    assert len(matches) == run_sql("FROM nota_fiscal_item", medium_tables).num_rows
    assert len(confident_matches) >= 0.85 * len(scanned_products)
    assert (
        np.mean(
            [
                product_id in scanned_products[item_id]
                for item_id, product_id in confident_matches.items()
            ]
        )
        >= 0.9
    )


def test_reconciles_exclusive_and_shared_invoices_without_rereading_receipts(
    spark, tables
):
    source = tables(
        load_verification=[scan(1, 1, 0, 7, quantity=10), scan(2, 2, 0, 8, quantity=6)],
        product_doc=[(1, 7, "Arroz", None), (2, 8, "Sal", None)],
        inv_received_load=[(1, 1, "own", 1), (2, 1, "shared", 2), (3, 2, "shared", 2)],
        nota_fiscal=[(1, "own"), (2, "shared")],
        nota_fiscal_item=[
            (1, 1, "ARROZ", None, 10, None),
            (2, 2, "SAL", None, 6, None),
        ],
    )
    reconciled_df = product_quantity_reconciliation(spark, source)
    assert set(to_sorted_rows(reconciled_df)) == {
        (1, 7, 10, 10, 0),
        (1, None, 0, 6, -6),
        (2, 8, 6, 6, 0),
    }
    assert not any("inv_received_load" in file for file in reconciled_df.inputFiles())


def test_product_reconciliation_detects_shortage(spark, tables):
    scanned_items = [(1, 7, 10), (1, 8, 10), (2, 7, 4), (2, 8, 6)]
    invoice_lines = [
        (1, "ARROZ X", 10),
        (1, "SAL", 10),
        (2, "arroz  x", 5),
        (2, "SAL", 6),
        (2, "?", 1),
    ]
    source = tables(
        load_verification=[
            scan(n, load_id, n, product_id, quantity=quantity)
            for n, (load_id, product_id, quantity) in enumerate(scanned_items)
        ],
        product_doc=[(1, 7, "Arroz Varejo", None), (2, 8, "Sal Varejo", None)],
        inv_received_load=[(1, 1, "A", 1), (2, 2, "B", 2)],
        nota_fiscal=[(1, "A"), (2, "B")],
        nota_fiscal_item=[
            (n, *line[:2], None, line[2], None) for n, line in enumerate(invoice_lines)
        ],
    )
    assert to_sorted_rows(
        product_quantity_reconciliation(spark, source).filter("difference != 0")
    ) == [
        (2, None, 0, 1, -1),
        (2, 7, 4, 5, -1),
    ]


def test_matching_sums_votes_split_across_products_and_loads(spark, tables):
    scanned_items = [(1, 9), (1, 1), (2, 9), (2, 2), (3, 9), (4, 3)]
    source = tables(
        load_verification=[
            scan(n, load_id, n, product_id)
            for n, (load_id, product_id) in enumerate(scanned_items)
        ],
        inv_received_load=[
            (load_id, load_id, key, None) for load_id, key in enumerate("ABCC", 1)
        ],
        nota_fiscal=enumerate("ABC"),
        nota_fiscal_item=[(n, n, "MEL", None, 1, None) for n in range(3)],
    )
    matches_df = item_product_matching(spark, source).select("prod_id", "votes")
    assert to_sorted_rows(matches_df) == [(9, 1 / 2 + 1 / 2 + 1 / 4)] * 3


@pytest.mark.parametrize(
    ("loads", "winner", "votes"),
    [
        ([(1, 9), (2, 3, 4, 9)], 9, 1 / 2 + 1 / 4),
        ([(4,), (1, 9), (2, 9), (3, 9)], 9, 3 / 2),
        ([(1, 7, 8, 9), (2, 6, 8, 9)], 8, 1 / 2),
        ([(0, 1), (0, 1), (2, 9)], 1, 1),
    ],
)
def test_matching_ranks_votes_above_product_frequency(
    spark, tables, loads, winner, votes
):
    # Add uninvoiced loads so that these products are the most frequently scanned.
    uninvoiced_loads = [(1, 2, 3, 4)] * 4
    scanned_items = [
        (load_id, product_id)
        for load_id, products in enumerate(loads + uninvoiced_loads)
        for product_id in products
    ]
    invoiced_load_ids = range(len(loads))
    source = tables(
        load_verification=[
            scan(n, load_id, n, product_id)
            for n, (load_id, product_id) in enumerate(scanned_items)
        ],
        inv_received_load=[(n, n, f"K{n}", None) for n in invoiced_load_ids],
        nota_fiscal=[(n, f"K{n}") for n in invoiced_load_ids],
        nota_fiscal_item=[(n, n, "MEL", None, 1, None) for n in invoiced_load_ids],
    )
    matches_df = item_product_matching(spark, source).select(
        "prod_id", "votes", "confidence"
    )
    max_votes = sum(1 / len(products) for products in loads)
    expected = pytest.approx((winner, votes, votes / (max_votes + DOUBT)))
    assert to_sorted_rows(matches_df) == [expected] * len(loads)


def test_product_reconciliation_handles_hot_key(spark):
    size = 100_000
    source = make_hot_key_tables(spark, size)
    reconciled_df = product_quantity_reconciliation(spark, source, min_confidence=0)
    counts_df = reconciled_df.groupBy(
        F.expr("prod_id = rec_load_id"), "counted", "invoiced"
    ).count()
    assert to_sorted_rows(counts_df) == [(None, 0, size - 1, size), (True, 2, 2, size)]


def test_product_quantities_sum_to_load_totals(spark, odd_tables):
    reconciled_df = product_quantity_reconciliation(spark, odd_tables)
    totals = to_sorted_rows(
        reconciled_df.groupBy("rec_load_id").sum("counted", "invoiced")
    )
    loads = to_sorted_rows(run_sql(QUANTITY_RECONCILIATION, odd_tables))
    assert totals == [
        (load_id, counted or 0, invoiced or 0)
        for load_id, _, counted, invoiced, _ in loads
    ]


def assert_valid_plan(plan: pd.DataFrame, folder: str) -> None:
    dock_attributes = defaultdict(set)
    for _, dock_id, attribute, value in to_sorted_rows(
        run_sql("FROM doca_atributo", folder)
    ):
        if value is not None:
            dock_attributes[dock_id, attribute].add(value.strip(" ").lower())
    active_predicate = (
        "data_agendamento IS NOT NULL AND status IS DISTINCT FROM 'CANCELADA'"
    )
    rows = run_sql(f"FROM entrega WHERE {active_predicate}", folder).to_pylist()
    bookings = {row["id"]: row for row in rows}
    assert sorted(plan.entrega_id) == sorted(bookings)
    for dock_id, slots in plan.sort_values("planned_start").groupby("planned_doca_id"):
        assert (slots.planned_start >= slots.data_agendamento).all()
        assert (slots.planned_start.values[1:] >= slots.planned_end.values[:-1]).all()
        for attribute in ("tipo_veiculo", "tipo_carga"):
            required_values = {
                bookings[delivery_id][attribute] for delivery_id in slots.entrega_id
            } - {None}
            allowed_values = dock_attributes[dock_id, attribute]
            assert (
                not allowed_values
                or {required.strip(" ").lower() for required in required_values}
                <= allowed_values
            )


def test_slot_plans_are_valid_and_reduce_wait_time(
    spark, medium_tables, odd_tables, empty_tables
):
    folders = [medium_tables, odd_tables, empty_tables]
    plans = map_concurrently(
        spark, lambda folder: frame(dock_slot_planning(spark, folder)), folders
    )
    for plan, folder in zip(plans, folders):
        assert_valid_plan(plan, folder)

    plan = plans[0]
    dock_free_at = {}
    baseline_wait = timedelta()
    for row in plan.dropna().sort_values("data_agendamento").itertuples():
        start = max(
            row.data_agendamento, dock_free_at.get(row.doca_id, row.data_agendamento)
        )
        baseline_wait += start - row.data_agendamento
        dock_free_at[row.doca_id] = start + (row.planned_end - row.planned_start)
    assert plan.wait_seconds.sum() <= 0.25 * baseline_wait.total_seconds()
    assert (plan.action == "kept").mean() >= 0.7


def test_deliveries_queue_when_only_one_dock_is_compatible(spark, tables):
    source = tables(
        entrega=[
            make_delivery_row(1, tipo_veiculo="VUC"),
            make_delivery_row(2, tipo_veiculo="vuc"),
            make_delivery_row(3, dock=2, seconds=600, tipo_veiculo="VUC"),
            make_delivery_row(4, tipo_veiculo="TRUCK"),
            make_delivery_row(5, tipo_veiculo="BARGE"),
        ],
        doca_atributo=[(1, 1, "tipo_veiculo", "VUC"), (2, 2, "tipo_veiculo", "TRUCK")],
    )
    plan_df = dock_slot_planning(spark, source)
    assert to_sorted_rows(
        plan_df.select("entrega_id", "planned_doca_id", "planned_start", "action")
    ) == [
        (1, 1, at(0), "kept"),
        (2, 1, at(1800), "delayed"),
        (3, 1, at(3600), "moved_and_delayed"),
        (4, 2, at(0), "moved"),
        (5, None, None, "no_dock"),
    ]


def test_slot_durations_use_full_history_and_ignore_single_outlier(spark, tables):
    history = [("BOX", 1_000)] * 20 + [("BALE", 7_000)] * 2 + [("BULK", 90 * 86_400)]
    source = tables(
        entrega=[
            make_delivery_row(n, dock=n, tipo_volume=volume_type)
            for n, (volume_type, _) in enumerate(history)
        ]
        + [make_delivery_row(99, dock=99, tipo_volume="BALE", quantidade_volume=64)],
        entrega_nota_fiscal=[(n, n) for n in range(len(history))],
        nota_fiscal=[(n, str(n)) for n in range(len(history))],
        inv_received_load=[(n, n, str(n), None) for n in range(len(history))],
        load_verification=[
            scan(2 * load_id + step, load_id, step * duration)
            for load_id, (_, duration) in enumerate(history)
            for step in (0, 1)
        ],
    )
    plan = to_sorted_rows(
        dock_slot_planning(spark, source).select("entrega_id", "slot_minutes", "action")
    )
    assert [minutes for _, minutes, _ in plan] == [30] * 20 + [120, 120, 30, 120]
    assert {action for _, _, action in plan} == {"unknown_dock"}


def test_overflow_bookings_are_assigned_to_remaining_idle_docks(spark, tables):
    dock_ids = [*range(190), *[0] * 9, 404]
    source = tables(
        entrega=[
            make_delivery_row(delivery_id, dock_id)
            for delivery_id, dock_id in enumerate(dock_ids)
        ],
        doca_atributo=[
            (dock_id, dock_id, "caracteristica", None) for dock_id in range(200)
        ],
    )
    plan = frame(dock_slot_planning(spark, source))
    assert (
        sorted(plan.planned_doca_id) == list(range(200))
        and plan.wait_seconds.max() == 0
    )


def test_wait_forecast_matches_queue_simulation(
    spark, medium_tables, odd_tables, empty_tables
):
    folders = [medium_tables, odd_tables, empty_tables]
    *forecast_dfs, empty_df = map_concurrently(
        spark, partial(dock_waiting_forecast, spark), folders
    )
    assert empty_df.isEmpty()
    for forecast in map(frame, forecast_dfs):
        end_times_by_dock = defaultdict(list)
        assert forecast.deliveries_ahead.max() > 0
        for row in forecast.sort_values(
            ["data_agendamento", "entrega_id"]
        ).itertuples():
            pending_end_times = [
                end
                for end in end_times_by_dock[row.doca_id]
                if end > row.data_agendamento
            ]
            start = max([row.data_agendamento, *pending_end_times])
            end_times_by_dock[row.doca_id].append(
                start + timedelta(minutes=row.slot_minutes)
            )
            wait_minutes = (start - row.data_agendamento) / timedelta(minutes=1)
            assert row[5:] == (
                start,
                end_times_by_dock[row.doca_id][-1],
                pytest.approx(wait_minutes),
                len(pending_end_times),
            )


def test_staggered_bookings_fill_all_docks_without_waiting(spark, tables):
    source = tables(
        entrega=[make_delivery_row(n, dock=0, seconds=n) for n in range(200)],
        doca_atributo=[
            (dock_id, dock_id, "caracteristica", None) for dock_id in range(200)
        ],
    )
    plan = frame(dock_slot_planning(spark, source))
    assert (
        sorted(plan.planned_doca_id) == list(range(200))
        and plan.wait_seconds.max() == 0
    )


def test_high_fanout_match_signals_with_hot_key_are_scored_once_per_class(spark):
    # Even product IDs match on the family token and odd IDs on quantity. Only the last even ID matches both.
    size = 100_000
    source = make_hot_key_tables(spark, 100_000)
    column_overrides = {
        "load_verification": (
            "qtt_chek",
            f"if(prod_id % 2 = 1 OR prod_id = {size - 2}, 1, 9)",
        ),
        "product_doc": ("family_name", "if(prod_id % 2 = 0, 'goods', 'other')"),
        "inv_received_load": ("nf_key", "greatest(nf_key, 'placeholder')"),
        "nota_fiscal": ("chave", "greatest(chave, 'placeholder')"),
    }
    for table, (column, expression) in column_overrides.items():
        source[table] = source[table].withColumn(column, F.expr(expression))
    match_counts_df = item_product_matching(spark, source).groupBy("prod_id").count()
    assert to_sorted_rows(match_counts_df) == [(size - 2, 2 * size)]


def test_family_tokens_absent_from_descriptions_produce_no_match_signals(spark, tables):
    source = tables(
        load_verification=[scan(1, 1, 0, 7, quantity=10)],
        product_doc=[(1, 7, "Arroz branco longo fino", None)],
        inv_received_load=[(1, 1, "key", 1)],
        nota_fiscal=[(1, "key")],
        nota_fiscal_item=[
            (1, 1, "ARROZ 5KG", None, 4, None),
            (2, 1, "arroz  5kg", None, 6, None),
        ],
    )
    with mock.patch.object(
        matching, "_winners", wraps=matching._winners
    ) as winners_spy:
        matches_df = item_product_matching(spark, source)
    assert (
        to_sorted_rows(matches_df.select("prod_id", "votes"))
        == [(7, sum(matching.CLUES.values()))] * 2
    )
    assert [signals_df.count() for signals_df in winners_spy.call_args.args] == [
        len(matching.CLUES)
    ] * 2
