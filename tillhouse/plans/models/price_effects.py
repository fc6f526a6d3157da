"""Least-squares models of store price levels and price elasticity."""

from datetime import date

from math import inf, isfinite

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
)

from tillhouse.functions.categories import UNKNOWN
from tillhouse.functions.dates import week_start
from tillhouse.operators.joins import LookupTable, lookup
from tillhouse.operators.quantiles import lower_median
from tillhouse.plans.layers.silver import priced_records
from tillhouse.settings import Period
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import materialize, scratch_made

# Whole weeks from Monday to Sunday.
ELASTICITY_PERIOD = Period(date(2024, 1, 1), date(2025, 12, 28))


def _sum_residuals_by_location(item_locations: DataFrame, output_col: str) -> DataFrame:
    """Sum the weighted residuals of ``value`` from its item mean for each location."""
    weight, value = col("weight"), col("value")
    item_means = item_locations.groupBy("item").agg(
        (F.sum(weight * value) / F.sum(weight)).alias("item_mean")
    )
    residual_sum = F.sum(weight * (value - col("item_mean"))).alias(output_col)
    return (
        lookup(item_locations, item_means, ["item"])
        .groupBy("location")
        .agg(residual_sum, F.sum(weight).alias("records"))
    )


def fit_location_price_levels(priced: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Fit log price as an item effect plus a location effect, and return ``exp(effect)`` for each location.

    Eliminating the item effects leaves one equation per location. The system is solved with the conjugate gradient
    variant of Chronopoulos and Gear (1989), which needs one global reduction per iteration. Each iteration scans the
    observed item-location pairs, never pairs of locations. Starting from zero and preconditioning by record counts
    keeps the weighted mean effect of each connected component at zero, so the components need not be computed.
    """
    item_locations = materialize(
        priced.filter((col("price_per_unit") > 0) & (col("location") != UNKNOWN))
        .groupBy("item", "location")
        .agg(count("*").alias("weight"), avg(log("price_per_unit")).alias("value"))
    )
    records = col("records")
    residual = col("residual")
    matvec = col("image")
    zeros = dict.fromkeys(("effect", "direction", "direction_image", "image"), lit(0.0))
    state = LookupTable(
        _sum_residuals_by_location(item_locations, "residual").withColumns(zeros),
        ["location"],
    )
    aggregates = {
        "size": F.sum(residual * residual / records),
        "curvature": F.sum(matvec * residual / records),
        "worst": F.max(F.abs(residual / records)),
        "locations": count("*"),
    }

    update: dict[str, Column] = {"residual": residual}
    squared_norm = step_size = None
    stale_folders = []
    best_residual = inf
    stalled_iterations = 0
    while True:
        with scratch_made() as new_folders:
            preconditioned = state.attach(
                item_locations.drop("value"), {"value": update["residual"] / records}
            )
            matvec_by_location = _sum_residuals_by_location(
                preconditioned, "image"
            ).drop("records")
            next_state = (
                state.rows.withColumns(update)
                .drop("image")
                .join(matvec_by_location, "location")
            )
            state = LookupTable(next_state, ["location"], **aggregates)
        for folder in stale_folders:
            folder.remove()
        stale_folders = new_folders
        max_residual = state.measured["worst"] or 0.0
        if max_residual <= tolerance:
            return state.rows.select(
                "location", "records", exp("effect").alias("price_level")
            )

        previous_squared_norm = squared_norm
        squared_norm = state.measured["size"]
        curvature = state.measured["curvature"]
        momentum = squared_norm / previous_squared_norm if step_size else 0.0
        curvature -= momentum * squared_norm / step_size if step_size else 0.0
        # In exact arithmetic, the method converges in at most one iteration per location.
        best_residual, stalled_iterations = (
            (max_residual, 0)
            if max_residual < best_residual
            else (best_residual, stalled_iterations + 1)
        )
        if (
            not (isfinite(max_residual) and curvature > 0)
            or stalled_iterations > state.measured["locations"]
        ):
            raise ArithmeticError(
                f"the price levels stall at a residual of {best_residual:g}, above {tolerance:g}"
            )
        step_size = squared_norm / curvature
        direction = residual / records + momentum * col("direction")
        direction_matvec = matvec + momentum * col("direction_image")
        update = {
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * direction_matvec,
            "direction": direction,
            "direction_image": direction_matvec,
        }


def fit_price_elasticity(
    priced: DataFrame, period: Period = ELASTICITY_PERIOD, min_weeks: int = 20
) -> DataFrame:
    """Regress log weekly sales on log weekly median price for each item where both vary."""
    valid = priced.filter(
        ~col("date_assumed")
        & period.holds("transaction_date")
        & (col("price_per_unit") > 0)
    )
    weekly = lower_median(
        valid.withColumn("week", week_start("transaction_date")),
        ["item", "week"],
        "price_per_unit",
        "price",
        "sales",
    )
    y, x = log("sales"), log("price")
    fits = weekly.groupBy("item").agg(
        count("*").alias("weeks"),
        regr_slope(y, x).alias("elasticity"),
        regr_intercept(y, x).alias("intercept"),
        regr_r2(y, x).alias("r_squared"),
        ((F.min("price") < F.max("price")) & (F.min("sales") < F.max("sales"))).alias(
            "varies"
        ),
    )
    return fits.filter((col("weeks") >= min_weeks) & col("varies")).drop("varies")


def run_location_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's price level, controlling for item mix; 1 is average."""
    return fit_location_price_levels(priced_records(read_records(spark, data_dir)))


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's price elasticity from weekly sales counts and prices."""
    return fit_price_elasticity(priced_records(read_records(spark, data_dir)))
