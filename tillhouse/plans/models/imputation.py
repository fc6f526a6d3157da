"""Impute missing prices and items, and evaluate the predictions on held-out records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    trunc,
    when,
)

from tillhouse.functions.dates import month_start, week_start
from tillhouse.operators.joins import LookupTable
from tillhouse.operators.quantiles import (
    WEIGHT,
    histogram,
    histogram_median,
    compact_histogram,
    overall_median,
)
from tillhouse.plans.layers.silver import is_priced, standardize
from tillhouse.plans.models.scores import Predictions, Score, report_score
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import materialize, materialize_and_measure
from tillhouse.sources.warehouse import Warehouse

# A price is the item median times one factor per key set: store price level, price increases and weekly promotions.
PRICE_FACTORS = (["location"], ["item", "quarter"], ["item", "week"])
# Items are predicted from sales that match on these features. A band is a price bucket relative to the store's level.
ITEM_FEATURE_SETS = (
    ["location", "price", "quarter"],
    ["location", "price"],
    ["band", "month"],
    ["band"],
)

_BAND_WIDTH = 0.02
_PRIOR_SALES = 2


def is_held_out() -> Column:
    """Hold out every fifth ingestion day of the month. Uploads are never split, so their duplicates cannot leak."""
    return dayofmonth("ingest_datetime") % 5 == 0


def _with_features(sales: DataFrame) -> DataFrame:
    day = col("transaction_date")
    periods = {
        "week": week_start(day),
        "month": month_start(day),
        "quarter": trunc(day, "quarter"),
    }
    return sales.withColumns({**periods, "price": col("price_per_unit").cast("double")})


def _build_training_histogram(training: DataFrame, period: str) -> DataFrame:
    return materialize(
        histogram(
            _with_features(training), ["item", "location", "quarter", period], "price"
        )
    )


def _median(
    counts: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    *extra_aggs: Column
) -> DataFrame:
    value_counts = counts.groupBy(*keys, value.alias("value")).agg(
        F.sum(WEIGHT).alias(WEIGHT)
    )
    return histogram_median(
        compact_histogram(value_counts, keys, "value"),
        keys,
        "value",
        output_col,
        *extra_aggs
    )


def _fit_factor_table(
    counts: DataFrame, keys: Sequence[str], fitted: Column
) -> LookupTable:
    """Fit the median log ratio of recorded to fitted price per key. Ratios are rounded to keep histograms small."""
    valid = counts.filter((col("price") > 0) & (fitted > 0))
    return LookupTable(
        _median(valid, keys, F.round(log(col("price") / fitted), 3), "factor"), keys
    )


class PriceModel:
    """Predict price as the item median times a sequence of factors, each fitted to the previous stage's residuals.

    Factors are also medians, which are robust to misplaced decimal points. Unseen items fall back to the lower median
    of all prices, and unseen keys get no adjustment.
    """

    def __init__(self, training: DataFrame) -> None:
        counts = _build_training_histogram(training, "week")
        self._overall = lit(overall_median(counts, "price")).cast("double")
        self._items = LookupTable(
            _median(counts, ["item"], col("price"), "item_median"), ["item"]
        )
        self._factors: list[LookupTable] = []
        fitted = self._start(counts)
        for keys in PRICE_FACTORS:
            if self._factors:
                fitted = self._refine(fitted, self._factors[-1])
            self._factors.append(
                _fit_factor_table(fitted, keys, col("predicted_price"))
            )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_price`` and ``baseline_price`` (the unadjusted item median)."""
        predicted = self._start(_with_features(sales))
        for factor_table in self._factors:
            predicted = self._refine(predicted, factor_table)
        rounded = F.round("predicted_price", 4).alias("predicted_price")
        return predicted.select(*sales.columns, "baseline_price", rounded)

    def _start(self, df: DataFrame) -> DataFrame:
        median = coalesce("item_median", self._overall)
        return self._items.attach(df, costly=True).withColumns(
            {"baseline_price": median, "predicted_price": median}
        )

    @staticmethod
    def _refine(df: DataFrame, factor_table: LookupTable) -> DataFrame:
        adjusted_price = col("predicted_price") * exp(coalesce("factor", lit(0.0)))
        return (
            factor_table.attach(df, costly=True)
            .withColumn("predicted_price", adjusted_price)
            .drop("factor")
        )


class ItemModel:
    """Predict the most frequent item among matching training sales, using the feature set with the highest confidence.

    Specific feature sets, such as store, price and quarter, are precise but often sparse. Each set's vote share is
    therefore shrunk according to its sample size before comparison.
    """

    def __init__(self, training: DataFrame) -> None:
        counts = _build_training_histogram(training, "month")
        sales = F.sum(WEIGHT).alias("sales")
        top_item = F.min(struct(-col("sales"), "item"))["item"]
        items = LookupTable(
            _median(counts, ["item"], col("price"), "item_median", sales),
            ["item"],
            commonest=top_item,
        )
        self._commonest = lit(items.measured["commonest"]).cast("string")
        self._levels = _fit_factor_table(
            items.attach(counts), ["location"], col("item_median")
        )
        banded = self._with_band(counts)
        self._votes = [
            LookupTable(self._vote(banded, keys), keys) for keys in ITEM_FEATURE_SETS
        ]

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_item`` and ``baseline_item`` (the most frequent item overall)."""
        df = self._with_band(_with_features(sales))
        default_vote = struct(
            lit(0.0).alias("confidence"), self._commonest.alias("guess")
        )
        df = df.withColumn("best", default_vote)
        for vote_table in self._votes:
            df = (
                vote_table.attach(df, costly=True)
                .withColumn("best", greatest("best", "vote"))
                .drop("vote")
            )
        prediction_cols = self._commonest.alias("baseline_item"), col(
            "best.guess"
        ).alias("predicted_item")
        return df.select(*sales.columns, *prediction_cols)

    def _with_band(self, df: DataFrame) -> DataFrame:
        relative_log_price = log("price") - coalesce("factor", lit(0.0))
        band = F.round(relative_log_price / _BAND_WIDTH).cast("int")
        return (
            self._levels.attach(df, costly=True).withColumn("band", band).drop("factor")
        )

    @staticmethod
    def _vote(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        votes = counts.groupBy(*keys, "item").agg(F.sum(WEIGHT).alias("votes"))
        confidence = F.max("votes") / (F.sum("votes") + _PRIOR_SALES)
        top_item = F.max(struct("votes", "item"))["item"]
        return votes.groupBy(*keys).agg(
            struct(confidence.alias("confidence"), top_item.alias("guess")).alias(
                "vote"
            )
        )


def _split(raw: DataFrame, is_incomplete: Column) -> tuple[DataFrame, DataFrame]:
    """Split records into a training set and a prediction set of held-out and incomplete records."""
    sales = standardize(raw)
    targets = sales.filter((is_priced() & is_held_out()) | is_incomplete)
    columns = [
        "transaction_id",
        "item",
        "item_assumed",
        "location",
        "transaction_date",
        "price_per_unit",
    ]
    return sales.filter(is_priced() & ~is_held_out()), targets.select(columns)


def predict_missing_prices(raw: DataFrame) -> Predictions:
    """Predict prices for records with a known item but no price, and for the held-out records used in evaluation."""
    training, targets = _split(
        raw, ~col("item_assumed") & col("price_per_unit").isNull()
    )
    label = col("known_price")
    predicted = (
        PriceModel(training)
        .predict(targets)
        .withColumn("known_price", col("price_per_unit").cast("double"))
    )
    materialized = materialize(predicted.drop("item_assumed", "price_per_unit"))
    errors = (
        percentile_approx(F.abs(col(name) - label), 0.5)
        for name in ("predicted_price", "baseline_price")
    )
    score = Score(
        "median_absolute_error", *materialized.agg(count(label), *errors).first()
    )
    result = materialized.select(
        "transaction_id",
        "item",
        "location",
        "transaction_date",
        label,
        "predicted_price",
    )
    return Predictions(result, score)


def predict_missing_items(raw: DataFrame) -> Predictions:
    """Predict items for records with a price but no item, and for the held-out records used in evaluation."""
    training, targets = _split(
        raw, col("item_assumed") & col("price_per_unit").isNotNull()
    )
    label = col("known_item")
    labelled = targets.withColumn("known_item", when(~col("item_assumed"), col("item")))
    materialized, metrics = materialize_and_measure(
        ItemModel(training).predict(labelled.drop("item", "item_assumed")),
        held_out=count(label),
        model=avg((col("predicted_item") == label).cast("int")),
        baseline=avg((col("baseline_item") == label).cast("int")),
    )
    price = col("price_per_unit").cast("double")
    result = materialized.select(
        "transaction_id", "location", "transaction_date", price, label, "predicted_item"
    )
    return Predictions(result, Score("accuracy", **metrics))


def run_predict_missing_price(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Impute missing prices from item, store and date to improve on a single median per item."""
    predictions = predict_missing_prices(read_records(spark, data_dir))
    return report_score(
        warehouse or Warehouse.create(spark), "missing_price", predictions
    )


def run_predict_missing_item(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train on sales with a known item to impute items that would otherwise default to Other."""
    predictions = predict_missing_items(read_records(spark, data_dir))
    return report_score(
        warehouse or Warehouse.create(spark), "missing_item", predictions
    )
