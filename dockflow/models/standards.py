"""Labour standards fitted to unload times by least squares."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.joins import lookup
from dockflow.plans.performance.products import FAMILY, read_family_gaps
from dockflow.plans.scans.durations import read_gaps
from dockflow.reporting import report
from dockflow.sources.tables import Source
from dockflow.storage.scratch import materialize, materialize_with_metrics


def family_handling_fit(
    spark: SparkSession, source: Source, *, below_seconds: float = 3600.0
) -> DataFrame:
    """Fit a fixed time per scan plus a time per unit for each product family, excluding breaks."""
    seconds = F.col("seconds")
    quantity = F.col("qtt_chek")
    has_variance = F.min(quantity) < F.max(quantity)
    return (
        read_family_gaps(spark, source)
        .filter((seconds < below_seconds) & (quantity > 0))
        .groupBy(FAMILY)
        .agg(
            F.count("*").alias("gaps"),
            F.when(has_variance, F.regr_intercept(seconds, quantity)).alias(
                "fixed_seconds"
            ),
            F.when(has_variance, F.regr_slope(seconds, quantity)).alias(
                "seconds_per_unit"
            ),
        )
    )


class _ClientEquations:
    """Normal equations for the client effects after eliminating the product effects.

    ``cells`` has one row per product and client, with the number of ``gaps`` and the ``total`` of
    their centred log durations. Given the client effects, each product effect has a closed form.
    Matrix-vector products are therefore computed by aggregating by product and then by client,
    without building the matrix.
    """

    def __init__(self, cells: DataFrame, penalty: float) -> None:
        self.cells = cells
        self.penalty = penalty

    def product_effects(
        self, clients_df: DataFrame, effect_col: str, total: Column
    ) -> DataFrame:
        """Return each product's ``gaps`` and ``effect``, given client effects in ``effect_col``."""
        residual_sum = F.sum(total - F.col("gaps") * F.col(effect_col))
        return (
            lookup(
                self.cells, clients_df.select("bus_un", effect_col), "bus_un", "inner"
            )
            .groupBy("prod_id")
            .agg(
                F.sum("gaps").alias("gaps"),
                (residual_sum / (F.sum("gaps") + self.penalty)).alias("effect"),
            )
        )

    def start(self) -> DataFrame:
        """Initialize each client with a zero effect, ``residual``, ``weight`` and ``row_sum``."""
        gaps = F.col("gaps")
        weight = F.sum(gaps) + self.penalty
        products_df = self.cells.groupBy("prod_id").agg(
            (F.sum("total") / weight).alias("explained"),
            (self.penalty / weight).alias("slack"),
        )
        return (
            lookup(self.cells, products_df, "prod_id", "inner")
            .groupBy("bus_un")
            .agg(
                F.sum(gaps).alias("gaps"),
                weight.alias("weight"),
                (F.sum(gaps * F.col("slack")) + self.penalty).alias("row_sum"),
                F.sum(F.col("total") - gaps * F.col("explained")).alias("residual"),
            )
            .withColumns(
                {"effect": F.lit(0.0), "direction": F.col("residual") / F.col("weight")}
            )
        )

    def with_image(self, clients_df: DataFrame) -> DataFrame:
        """Add ``image``, the product of the system matrix and the ``direction`` vector."""
        products_df = self.product_effects(clients_df, "direction", F.lit(0.0)).drop(
            "gaps"
        )
        cross_terms_df = (
            lookup(self.cells, products_df, "prod_id", "inner")
            .groupBy("bus_un")
            .agg(F.sum(F.col("gaps") * F.col("effect")).alias("image"))
        )
        return clients_df.join(cross_terms_df, "bus_un").withColumn(
            "image", F.expr("weight * direction + image")
        )

    def solve(self, tolerance: float) -> DataFrame:
        """Solve for the client effects using conjugate gradients with a diagonal preconditioner.

        Each iteration runs one Spark job. The matrix is diagonally dominant, so the error in any
        effect is at most max(abs(residual) / row_sum). Iteration stops once that bound is within
        ``tolerance``.
        """
        clients_df = materialize(self.start())
        for iteration in count():
            clients_df, metrics = materialize_with_metrics(
                self.with_image(clients_df),
                error=F.expr("max(abs(residual) / row_sum)"),
                curvature=F.expr("sum(direction * image)"),
                residual_norm=F.expr("sum(residual * residual / weight)"),
                overlap=F.expr("sum(residual * image / weight)"),
                image_norm=F.expr("sum(image * image / weight)"),
            )
            if not metrics["rows"] or metrics["error"] <= tolerance:
                report("time factors", steps=iteration, error_bound=metrics["error"])
                return clients_df
            alpha = metrics["residual_norm"] / metrics["curvature"]
            beta = (alpha * metrics["image_norm"] - metrics["overlap"]) / metrics[
                "curvature"
            ]
            residual = F.col("residual") - alpha * F.col("image")
            clients_df = clients_df.withColumns(
                {
                    "effect": F.col("effect") + alpha * F.col("direction"),
                    "residual": residual,
                    "direction": residual / F.col("weight") + beta * F.col("direction"),
                }
            ).drop("image")


def unload_time_factors(
    spark: SparkSession,
    source: Source,
    *,
    penalty: float = 10.0,
    accuracy: float = 0.002
) -> DataFrame:
    """Estimate unload time factors for products and clients, each adjusted for the other.

    The log factors are the coefficients of a ridge regression of ln(1 + seconds) on product and
    client. Each factor has a relative error of at most ``accuracy``. A factor above 1 means slower
    than average.
    """
    if penalty <= 0 or accuracy <= 0:
        raise ValueError("penalty and accuracy must be positive")
    cells_df, metrics = materialize_with_metrics(
        read_gaps(spark, source)
        .dropna(subset=["prod_id", "bus_un"])
        .groupBy("prod_id", "bus_un")
        .agg(F.count("*").alias("gaps"), F.sum(F.log1p("seconds")).alias("total")),
        mean=F.sum("total") / F.sum("gaps"),
    )
    centred_total = F.col("total") - F.col("gaps") * (metrics["mean"] or 0.0)
    equations = _ClientEquations(cells_df.withColumn("total", centred_total), penalty)
    clients_df = equations.solve(math.log1p(accuracy))
    products_df = equations.product_effects(clients_df, "effect", F.col("total"))

    def to_factors(entity: str, effects_df: DataFrame, id_col: str) -> DataFrame:
        factors_df = effects_df.select(F.lit(entity), id_col, "gaps", F.exp("effect"))
        return factors_df.toDF("entity", "entity_id", "gaps", "factor")

    return to_factors("product", products_df, "prod_id").union(
        to_factors("client", clients_df, "bus_un")
    )
