"""Model each store's expected daily sales as a slowly changing level times a weekday or holiday factor.

The model is used for forecasting and anomaly detection. Records are aggregated by store and day first, so no window
partition has more rows than there are days.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    desc,
    greatest,
    lead,
    least,
    lit,
    log,
    median,
    percentile_approx,
    signum,
    sqrt,
    struct,
    unix_date,
    weekday,
    when,
)

from tillhouse.functions.amounts import safe_divide, sum_or_zero
from tillhouse.functions.categories import UNKNOWN
from tillhouse.functions.dates import holiday_flags
from tillhouse.operators.expansion import fill_missing_days
from tillhouse.operators.running import with_preceding_aggregates
from tillhouse.plans.layers.silver import get_dated_records
from tillhouse.plans.models.scores import Predictions, Score, report_score
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import materialize, materialize_and_measure
from tillhouse.sources.warehouse import Warehouse

FORECAST_CUTOFF = date(2025, 11, 30)
MEASURES = ["sales", "refunds", "repairs"]

# Maps each anomaly reason to its measure and the sign of the deviation.
_ANOMALY_TYPES = {
    "high_sales": ("sales", 1),
    "low_sales": ("sales", -1),
    "many_refunds": ("refunds", 1),
    "many_repairs": ("repairs", 1),
}
_HOLIDAY_DAY_TYPE = 7
_PRIOR_SALES = 30
_PRIOR_RECENT_SALES = 300
_ACTIVE_DAYS = 28
_HALF_LIFE_DAYS = 14
_SEASONALITY_HALF_LIFE_DAYS = 182
# A store with no records for this many days is considered closed. Later days are uninformative until it reopens.
_CLOSED_DAYS = 60
# An open store has about a 1 in 150,000 chance of recording no sales when this many are expected.
_CLOSURE_SALES = 12
_ESTABLISHED_DAYS = 7
_CLOSED_DAY_FACTOR = 0.05
_PRIOR_RECORDS = 20
_TRADING_SHARE = 0.2
_SEASON_DAYS = 28
_SPIKE_MULTIPLIER = 3
_LEVEL_SHIFT_Z_SCORE = 2.5


def _store_window() -> WindowSpec:
    return Window.partitionBy("location")


def _daily_counts(dated: DataFrame, **counts: Column) -> DataFrame:
    store_records = dated.filter(col("location") != UNKNOWN)
    by_store_day = store_records.groupBy(
        "location", col("transaction_date").alias("date")
    )
    return by_store_day.agg(
        F.count("*").alias("sales"),
        *(count.alias(name) for name, count in counts.items()),
    )


def _with_day_factor(series: DataFrame, weight: Column) -> DataFrame:
    """Add each day type's seasonal factor relative to the store mean, fitted on days with a non-null ``weight``.

    Sales on those days are added as ``seen``, with spikes capped because bulk orders and duplicate files are not
    representative. Each store's factor is shrunk towards the chain's to avoid overfitting low-volume stores.
    """
    is_holiday = holiday_flags(col("date"))["is_holiday"]
    sales = col("sales")
    is_observed = weight.isNotNull()
    median_sales = median(when(is_observed & (sales > 0), sales)).over(_store_window())
    capped = series.withColumn(
        "seen", when(is_observed, least(sales, _SPIKE_MULTIPLIER * (median_sales + 1)))
    )
    mean = safe_divide(
        _total(weight, "seen", _store_window()), F.sum(weight).over(_store_window())
    )
    day_type = when(is_holiday, _HOLIDAY_DAY_TYPE).otherwise(weekday("date"))
    with_day_type = materialize(capped.withColumns({"kind": day_type, "mean": mean}))
    # One row for each weekday and one for holidays.
    chain_observed, chain_mean = (
        F.sum(weight * col(name)) + 1 for name in ("seen", "mean")
    )
    chain_factors = with_day_type.groupBy("kind").agg(
        safe_divide(chain_observed, chain_mean).alias("chain_factor")
    )
    day_type_window = Window.partitionBy("location", "kind")
    observed, mean = (
        coalesce(_total(weight, name, day_type_window), lit(0))
        for name in ("seen", "mean")
    )
    factor = (observed + _PRIOR_SALES * coalesce("chain_factor", lit(1.0))) / (
        mean + _PRIOR_SALES
    )
    with_chain = with_day_type.join(broadcast(chain_factors), "kind").repartition(
        "location"
    )
    return with_chain.select(*series.columns, "seen", "kind", factor.alias("factor"))


def _total(weight: Column, name: str, window: WindowSpec) -> Column:
    return F.sum(weight * col(name)).over(window)


def _decay_weight(age: Column, half_life: int = _HALF_LIFE_DAYS) -> Column:
    return when(age >= 0, F.pow(0.5, age / half_life))


def _smoothed_level(age: Column) -> Column:
    """Return a store's seasonally adjusted daily sales, with weights that decay exponentially with ``age``."""
    return safe_divide(
        _total(_decay_weight(age), "seen", _store_window()),
        _total(_decay_weight(age), "factor", _store_window()),
    )


def _recent_factor(age: Column) -> Column:
    """Adjust the day factor towards that of recent weeks, shrinking the adjustment for low-volume stores."""
    day_type_window = Window.partitionBy("location", "kind")
    observed = _total(_decay_weight(age), "seen", day_type_window)
    expected = _total(_decay_weight(age), "factor", day_type_window) * _smoothed_level(
        age
    )
    return col("factor") * coalesce(
        (observed + _PRIOR_RECENT_SALES) / (expected + _PRIOR_RECENT_SALES), lit(1.0)
    )


def _adaptive_level(age: Column) -> Column:
    """Adjust the smoothed level towards last week's on a significant level shift, such as after a closure."""
    smoothed = _smoothed_level(age)
    last_week = when(age.between(0, 6), 1)
    effective_days = _total(last_week, "factor", _store_window())
    residual = _total(last_week, "seen", _store_window()) - smoothed * effective_days
    gain = greatest(
        1
        - safe_divide(
            _LEVEL_SHIFT_Z_SCORE**2 * smoothed * effective_days, residual * residual
        ),
        lit(0.0),
    )
    return smoothed + gain * safe_divide(residual, effective_days)


def forecast_sales(
    dated: DataFrame, cutoff: date = FORECAST_CUTOFF, horizon_days: int = 28
) -> Predictions:
    """Forecast sales for ``horizon_days`` after ``cutoff``, for stores with a record in the four weeks up to it.

    The model is fitted on all records up to the cutoff, with older ones down-weighted. Later records only supply
    ``actual``, which is used to evaluate both the forecast and a ``baseline`` that repeats the last week.
    """
    last_day = cutoff + timedelta(horizon_days)
    is_observed = col("date") <= cutoff
    age = datediff(lit(cutoff), "date")
    sales = col("sales")
    factor = col("factor")
    daily = _daily_counts(dated.filter(col("transaction_date") <= last_day))
    filled = fill_missing_days(
        daily,
        "location",
        ["sales"],
        last_day,
        max(_CLOSED_DAYS, _ACTIVE_DAYS + horizon_days),
    )
    series = _with_day_factor(filled, _decay_weight(age, _SEASONALITY_HALF_LIFE_DAYS))

    weekday_window = Window.partitionBy("location", weekday("date"))
    forecasts = series.withColumn("factor", _recent_factor(age)).select(
        "location",
        "date",
        sales.alias("actual"),
        F.sum(when(age.between(0, 6), sales).otherwise(0))
        .over(weekday_window)
        .alias("baseline"),
        (_adaptive_level(age) * factor).alias("forecast"),
        bool_or(age.between(0, _ACTIVE_DAYS - 1) & (sales > 0))
        .over(_store_window())
        .alias("active"),
    )
    holdout = forecasts.filter(col("active") & ~is_observed).drop("active")
    model_mse, baseline_mse = (
        avg(F.pow(col(name) - col("actual"), 2)) for name in ("forecast", "baseline")
    )
    materialized, metrics = materialize_and_measure(
        holdout, held_out=F.count("*"), model=model_mse, baseline=baseline_mse
    )
    return Predictions(materialized, Score("mean_squared_error", **metrics))


def _poisson_deviance_residual(count: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, which approximates a z-score even for small counts."""
    deviance = 2 * (
        when(count > 0, count * log(count / expected)).otherwise(0.0)
        - (count - expected)
    )
    return signum(count - expected) * sqrt(greatest(deviance, lit(0.0)))


def _find_last_trading_day(daily: DataFrame) -> date | None:
    """Return the last date with at least ``_TRADING_SHARE`` of the chain's median sales, to exclude outlier dates."""
    daily_totals = materialize(daily.groupBy("date").agg(F.sum("sales").alias("sales")))
    median_sales = daily_totals.agg(percentile_approx("sales", 0.5)).first()[0] or 0
    return (
        daily_totals.filter(col("sales") >= _TRADING_SHARE * median_sales)
        .agg(F.max("date"))
        .first()[0]
    )


def _with_opening_factor(series: DataFrame, weight: Column) -> DataFrame:
    """Apply ``_with_day_factor``, but use the weekday factor for holidays on weekdays a store is normally closed."""
    weekday_window = Window.partitionBy("location", weekday("date"))
    weekday_factor = F.max(when(col("kind") != _HOLIDAY_DAY_TYPE, col("factor"))).over(
        weekday_window
    )
    factor = when(weekday_factor < _CLOSED_DAY_FACTOR, weekday_factor).otherwise(
        col("factor")
    )
    return _with_day_factor(series, weight).withColumn("factor", factor)


def _with_closures(series: DataFrame) -> DataFrame:
    """Add ``closed``, flagging runs of zero-sales days too long to be chance given the preceding sales rate.

    Locations with only a few trading days are not established stores and are not flagged.
    """
    date_window = _store_window().orderBy(unix_date("date"))
    has_no_sales = col("sales") == 0
    trailing_window = date_window.rangeBetween(1 - _SEASON_DAYS, 0)
    is_trading = ~has_no_sales & (
        count_if(~has_no_sales).over(trailing_window) >= _ESTABLISHED_DAYS
    )
    runs = _with_opening_factor(series, lit(1.0)).withColumns(
        {
            "run": count_if(~has_no_sales).over(date_window),
            "pace": when(
                is_trading, F.sum("seen").over(trailing_window) / _SEASON_DAYS
            ),
        }
    )
    run_window = Window.partitionBy("location", "run")
    missed_sales = F.max("pace").over(run_window) * F.sum(
        when(has_no_sales, col("factor"))
    ).over(run_window)
    return runs.select(
        *series.columns,
        (has_no_sales & (missed_sales >= _CLOSURE_SALES))
        .eqNullSafe(True)
        .alias("closed"),
    )


def score_store_days(dated: DataFrame) -> DataFrame:
    """Return ``sales``, ``refunds`` and ``repairs`` per store and day, each with an expected count and anomaly score.

    Days with records and the zero-sales days after them are scored up to the end of the data, so permanent closures
    are detected. Each day's level is estimated from the four weeks on either side to track seasonality. ``closed``
    days are excluded from fitting, or the days around a closure would look unusually busy. The last row of a closure
    covers its remaining days through ``until``.

    Expected refunds and repairs use the store's overall rates. A record needs repair if an amount is missing or
    unparseable. Stores with little history are shrunk towards the chain's level and rates. Scores are in standard
    deviations, negative below the expected count, and shrunk for stores with high variance or few nearby trading days.
    """
    needs_repair = (
        col("quantity").isNull()
        | col("price_per_unit").isNull()
        | col("total_spent").isNull()
    )
    daily, chain_priors = materialize_and_measure(
        _daily_counts(
            dated, refunds=count_if(col("quantity") < 0), repairs=count_if(needs_repair)
        ),
        sales=coalesce(avg("sales"), lit(1.0)),
        **{
            name: (sum_or_zero(name) + 0.5) / (sum_or_zero("sales") + 1)
            for name in MEASURES[1:]
        },
    )
    last_day = _find_last_trading_day(daily)
    filled = fill_missing_days(daily, "location", MEASURES, last_day, _CLOSED_DAYS)
    series = _with_opening_factor(
        _with_closures(filled), when(~col("closed"), 1.0)
    ).fillna(0, "seen")

    # Exclude each day from its own level and rate. The chain prior counts as one extra day or a few extra records.
    sales = col("sales")
    factor = col("factor")
    date_window = _store_window().orderBy(unix_date("date"))
    season_window = date_window.rangeBetween(-_SEASON_DAYS, _SEASON_DAYS)
    exposure = when(col("closed"), 0.0).otherwise(factor)
    level = (
        F.sum("seen").over(season_window) - col("seen") + chain_priors["sales"]
    ) / (F.sum(exposure).over(season_window) - exposure + 1)
    expected = {"expected_sales": level * factor}
    for name in MEASURES[1:]:
        event_count = (
            F.sum(name).over(_store_window())
            - col(name)
            + _PRIOR_RECORDS * chain_priors[name]
        )
        rate = event_count / (
            F.sum(sales).over(_store_window()) - sales + _PRIOR_RECORDS
        )
        expected[f"expected_{name}"] = rate * greatest(sales, lit(1))
    trading_days = count_if(sales > 0).over(season_window) - (sales > 0).cast("int")
    raw_scores = {
        f"{name}_score": _poisson_deviance_residual(col(name), col(f"expected_{name}"))
        * trading_days
        / (trading_days + 1)
        for name in MEASURES
    }

    def standardize_score(name: str) -> Column:
        # The median absolute score is robust to outliers and equals 0.6745 standard deviations for Gaussian noise.
        median_abs_score = percentile_approx(
            when(~col("closed"), F.abs(name)), 0.5
        ).over(_store_window())
        return col(name) / greatest(median_abs_score / 0.6745, lit(1.0))

    closed_until = least(
        date_sub(lead("date").over(date_window), 1), lit(last_day).cast("date")
    )
    return (
        series.withColumns(expected)
        .withColumns(raw_scores)
        .select(
            "location",
            "date",
            "closed",
            when(col("closed"), closed_until).otherwise(col("date")).alias("until"),
            *MEASURES,
            *expected,
            *(standardize_score(name).alias(name) for name in raw_scores),
        )
    )


def build_anomaly_candidates() -> list[Column]:
    """Build one struct per anomaly type, with its ``score``, ``reason``, and observed and expected counts."""
    return [
        struct(
            (sign * col(f"{measure}_score")).alias("score"),
            lit(reason).alias("reason"),
            col(measure).alias("count"),
            col(f"expected_{measure}").alias("expected"),
        )
        for reason, (measure, sign) in _ANOMALY_TYPES.items()
    ]


def detect_anomalous_days(dated: DataFrame, min_score: float = 3.0) -> DataFrame:
    """Rank the store days that reach ``min_score`` by descending score, each with its highest-scoring reason."""
    scored = score_store_days(dated).withColumn(
        "worst", greatest(*build_anomaly_candidates())
    )
    anomalies = scored.filter(col("worst.score") >= min_score).select(
        "location",
        "date",
        holiday_flags(col("date"))["holiday_name"].alias("holiday_name"),
        *(name for measure in MEASURES for name in (measure, f"expected_{measure}")),
        "worst.reason",
        "worst.score",
    )
    order = [desc("score"), asc("location"), asc("date")]
    ranked = with_preceding_aggregates(anomalies, [], order, sums={"day_rank": lit(1)})
    return ranked.select((col("day_rank") + 1).alias("day_rank"), *anomalies.columns)


def run_forecast_daily_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast each store's daily sales count four weeks ahead and return it alongside the actuals."""
    predictions = forecast_sales(
        get_dated_records(read_records(spark, data_dir)), cutoff
    )
    return report_score(
        warehouse or Warehouse.create(spark), "daily_sales", predictions
    )


def run_unusual_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days on which a store had anomalous sales, refund or repair counts."""
    return detect_anomalous_days(get_dated_records(read_records(spark, data_dir)))
