"""Predict a delivery's no-show probability and unload time from its booking."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.text import normalize_text
from dockflow.models.metrics import area_under_curve, compute_duration_errors
from dockflow.models.supervised import (
    FeatureSpec,
    Predictor,
    predicted_seconds,
    split_by_id,
    train_duration_predictor,
)
from dockflow.operators.joins import lookup
from dockflow.plans.performance.docks import read_unloaded_deliveries
from dockflow.reporting import report
from dockflow.sources.schemas import (
    BOOKED,
    DELIVERY_ID,
    DOCK_ID,
    FINISHED,
    INVOICE_ID,
    NO_SHOW,
)
from dockflow.sources.tables import Source, read_deliveries, read_tables
from dockflow.storage.scratch import materialize, create_scratch_folder

_TYPE_COLUMNS = ["tipo_veiculo", "tipo_carga", "tipo_volume"]

NO_SHOW_FEATURES = FeatureSpec(
    row_id=DELIVERY_ID,
    numbers=["log_volume"],
    categories=[
        "hour",
        "weekday",
        "tipo_veiculo",
        "tipo_carga",
        DOCK_ID,
        "motorista_id",
    ],
    shrinkage=30.0,
)
DURATION_FEATURES = FeatureSpec(
    row_id=DELIVERY_ID,
    numbers=[
        "log_volume",
        "log_lines",
        "log_units",
        "log_sole_units",
        "has_lines",
        "has_one_line",
    ],
    categories=[*_TYPE_COLUMNS, DOCK_ID],
)


def _log_count(column: str) -> Column:
    return F.log1p(F.greatest(column, F.lit(0)))


def _no_show_probability() -> Column:
    return vector_to_array(F.col("probability"))[1].alias("probability")


def with_booking_features(deliveries: DataFrame) -> DataFrame:
    """Add the :data:`NO_SHOW_FEATURES` columns and normalize the text of the type columns."""
    return deliveries.withColumns(
        {
            "hour": F.hour("data_agendamento"),
            "weekday": F.weekday(F.to_date("data_agendamento")),
            "log_volume": _log_count("quantidade_volume"),
            **{name: normalize_text(name) for name in _TYPE_COLUMNS},
        }
    )


def with_cargo_features(
    deliveries: DataFrame, delivery_invoices: DataFrame, items: DataFrame
) -> DataFrame:
    """Add the :data:`DURATION_FEATURES` columns, derived from the booking and its invoice lines.

    Single-line deliveries often have one scan and so no unload time, so they get separate features.
    """
    units = F.sum(F.col("quantidade_vendida_embalagem").cast("double"))
    invoice_totals = items.groupBy(INVOICE_ID).agg(
        F.count("*").alias("lines"), units.alias("units")
    )
    delivery_totals = (
        lookup(delivery_invoices.distinct(), invoice_totals, INVOICE_ID, "inner")
        .groupBy(DELIVERY_ID)
        .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    )
    has_one_line = F.col("lines").eqNullSafe(1).cast("double")
    return with_booking_features(
        deliveries.join(delivery_totals, DELIVERY_ID, "left")
    ).withColumns(
        {
            "log_lines": _log_count("lines"),
            "log_units": _log_count("units"),
            "log_sole_units": has_one_line * _log_count("units"),
            "has_lines": F.isnotnull("lines").cast("double"),
            "has_one_line": has_one_line,
        }
    )


def delivery_duration_model(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Train and save a model of a booked delivery's unload time, and score held-out deliveries."""
    delivery_invoices, items = read_tables(
        spark, source, "entrega_nota_fiscal", "nota_fiscal_item"
    )
    examples = with_cargo_features(
        read_unloaded_deliveries(spark, source), delivery_invoices, items
    )
    training, held_out = split_by_id(examples, DELIVERY_ID)
    target = target or create_scratch_folder(spark, "model")
    model = train_duration_predictor(
        training, DURATION_FEATURES, "unload_seconds", target
    )
    scored = materialize(
        model.apply(held_out).select(DELIVERY_ID, "unload_seconds", predicted_seconds())
    )
    report(
        "delivery-duration model",
        **compute_duration_errors(training, scored, "unload_seconds"),
    )
    return scored


def no_show_model(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Train and save a no-show classifier, and score held-out deliveries."""
    closed_deliveries = read_deliveries(spark, source).filter(
        F.col("status").isin(NO_SHOW, FINISHED)
    )
    examples = with_booking_features(closed_deliveries).withColumn(
        "no_show", F.col("status") == NO_SHOW
    )
    training, held_out = split_by_id(examples, DELIVERY_ID)
    model = Predictor.train(
        training.withColumn("label", F.col("no_show").cast("int")),
        NO_SHOW_FEATURES,
        LogisticRegression(regParam=1e-2, maxIter=20),
        target or create_scratch_folder(spark, "model"),
        classes=2,
    )
    scored = materialize(
        model.apply(held_out).select(DELIVERY_ID, "no_show", _no_show_probability())
    )
    report(
        "no-show model",
        area_under_curve=area_under_curve(scored, "no_show", "probability"),
    )
    return scored


def booking_outlook(
    spark: SparkSession,
    source: Source,
    *,
    no_show_target: str | None = None,
    duration_target: str | None = None,
) -> DataFrame:
    """Predict the no-show probability and unload time of each open booking.

    Models are loaded from the two target paths. If a path is omitted, that model is trained first.
    """

    def load_or_train(
        target: str | None, train: Callable, features: FeatureSpec
    ) -> Predictor:
        if target is None:
            target = create_scratch_folder(spark, "model")
            train(spark, source, target)
        return Predictor.load(spark, target, features)

    no_show_predictor = load_or_train(no_show_target, no_show_model, NO_SHOW_FEATURES)
    duration_predictor = load_or_train(
        duration_target, delivery_duration_model, DURATION_FEATURES
    )
    delivery_invoices, items = read_tables(
        spark, source, "entrega_nota_fiscal", "nota_fiscal_item"
    )
    bookings = read_deliveries(spark, source).filter(F.col("status") == BOOKED)
    bookings = with_cargo_features(bookings, delivery_invoices, items)
    bookings_with_duration = duration_predictor.apply(bookings).select(
        *bookings.columns, predicted_seconds()
    )
    return no_show_predictor.apply(bookings_with_duration).select(
        DELIVERY_ID,
        DOCK_ID,
        "data_agendamento",
        _no_show_probability().alias("no_show_probability"),
        "predicted_seconds",
    )
