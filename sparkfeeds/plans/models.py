"""Statistical jobs over orders and forecasts: matching, accuracy, a model and segments.

These questions have no single right answer; the jobs state their method here.

* ``customer_fuzzy_matching`` gives every customer spelling an entity: names are repaired
  (text that is UTF-8 read as Latin-1 is decoded again), decomposed and stripped of
  accents and punctuation, abbreviations are expanded, and the entity key is the sorted
  set of the resulting words. Equal keys are one entity, so matching is a grouping, not
  a comparison of pairs. Names one letter apart are not merged: customer names in these
  exports often differ from another customer's by a single syllable.
* ``monthly_demand`` is the demand a month carried: per (ship month, SKU, country name)
  the largest open quantity any weekly export showed for it (the peak order book).
* ``forecast_error_by_lag`` compares each batch's forecast for a month with that demand,
  by lag in months between the batch and the forecast month.
* ``demand_forecast_model`` fits a linear trend per SKU and country over the monthly
  demand (``regr_slope`` / ``regr_intercept``, one aggregate per series) and sets its
  forecast beside the planners' current forecast for the same months.
* ``sku_demand_segmentation`` clusters SKU-country pairs with k-means on the shape of
  their forecast and order profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds.functions.cleaning import utc_text
from sparkfeeds.functions.names import repaired_plain_words
from sparkfeeds.operators.graph import materialize
from sparkfeeds.plans.forecast import current_forecast, forecast_rows
from sparkfeeds.plans.records import location_by_code, order_records

# Abbreviations and their expansions in customer names (after lower-casing).
ABBREVIATIONS = {
    "hosp": "hospital",
    "hsp": "hospital",
    "univ": "university",
    "uni": "university",
    "ctr": "centre",
    "center": "centre",
    "cent": "centre",
    "dept": "department",
    "dpt": "department",
    "pharm": "pharmacy",
    "whse": "warehouse",
    "wh": "warehouse",
    "dist": "distribution",
    "distr": "distribution",
    "natl": "national",
    "intl": "international",
    "reg": "regional",
    "st": "saint",
    "auth": "authority",
    "co": "company",
    "corp": "corporation",
    "mfg": "manufacturing",
}


def _entity_key(words: Column) -> Column:
    abbreviations = F.create_map(*(F.lit(x) for kv in ABBREVIATIONS.items() for x in kv))
    tokens = F.transform(F.split(words, " "), lambda t: F.coalesce(abbreviations[t], t))
    return F.array_join(F.array_sort(F.array_distinct(tokens)), " ")


def customer_fuzzy_matching(orders: DataFrame) -> DataFrame:
    """One row per customer spelling: its entity key, the entity's main name and sizes."""
    names = (
        order_records(orders)
        .where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    keyed = (
        names.withColumn("words", repaired_plain_words("customer_name"))
        .where(F.col("words").isNotNull())
        .withColumn("entity_key", _entity_key(F.col("words")))
    )
    # One row per distinct spelling: a window per entity is small and needs no self-join.
    entity = Window.partitionBy("entity_key")
    main_name = F.max(F.struct("records", "customer_name")).over(entity)["customer_name"]
    return keyed.select(
        "customer_name",
        "entity_key",
        main_name.alias("entity_name"),
        F.count(F.lit(1)).over(entity).alias("variants"),
        "records",
        F.sum("records").over(entity).alias("entity_records"),
    )


def _export_month(file: str) -> Column:
    digits = F.regexp_extract(file, r"([0-9]{6})[0-9]{2}", 1)
    return F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2))


def newest_month(orders: DataFrame) -> Column:
    """The month (yyyy-MM) of the newest order export."""
    return orders.select(F.max(_export_month("source_file"))).scalar()


def oldest_month(orders: DataFrame) -> Column:
    """The month (yyyy-MM) of the oldest order export."""
    return orders.select(F.min(_export_month("source_file"))).scalar()


def monthly_demand(orders: DataFrame, location: DataFrame) -> DataFrame:
    """Per (month, SKU, country name): the peak open quantity over the weekly exports.

    Only months before that of the newest export: the order book of later ones still fills.
    """
    per_export = (
        order_records(orders, fields=("ship_month", "partnumber", "country", "quantity"))
        .where(F.col("ship_month") < newest_month(orders))
        .where(F.col("ship_month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$") & F.col("partnumber").isNotNull())
        .groupBy("source_file", "ship_month", "partnumber", "country")
        .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity"))
    )
    places = location_by_code(location).select("code", "country_name")
    named = per_export.join(places, per_export.country == places.code, "left").groupBy(
        "source_file", "ship_month", "partnumber", "country_name"
    ).agg(F.sum("quantity").alias("quantity"))
    return named.groupBy(
        F.col("ship_month").alias("month"), F.col("partnumber").alias("sku"), "country_name"
    ).agg(F.max("quantity").cast("double").alias("demand"))


def _month_index(month_text: Column) -> Column:
    return F.substring(month_text, 1, 4).cast("int") * 12 + F.substring(month_text, 6, 2).cast("int") - 1


def forecast_error_by_lag(forecast: DataFrame, orders: DataFrame, location: DataFrame) -> DataFrame:
    """Accuracy of each batch's forecast by lag (months from batch to forecast month).

    Counts every forecast for a finished month that the order exports cover; where nothing
    was ordered, the demand is 0.
    """
    rows = forecast_rows(forecast).where(F.col("sdate").isNotNull())
    batch_month = F.regexp_extract("source_file", r"([0-9]{6})", 1)
    per_batch = (
        rows.withColumn("batch", F.concat(F.substring(batch_month, 1, 4), F.lit("-"), F.substring(batch_month, 5, 2)))
        .withColumn("month", utc_text("sdate", "yyyy-MM"))
        .where(F.col("batch") != "-")
        .groupBy("batch", "month", F.col("level1").alias("sku"), F.col("level3").alias("country_name"))
        .agg(F.sum(F.coalesce("gil_total_dem_fcst", F.lit(0.0))).alias("forecast"))
        .withColumn("lag", (_month_index(F.col("month")) - _month_index(F.col("batch"))).cast("int"))
    )
    demand = monthly_demand(orders, location)
    finished = per_batch.where(F.col("month").between(oldest_month(orders), newest_month(orders)))
    paired = (
        finished.where(F.col("month") < newest_month(orders))
        .join(demand, ["month", "sku", "country_name"], "left")
        .withColumn("demand", F.coalesce("demand", F.lit(0.0)))
    )
    return (
        paired.groupBy("lag")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.sum("forecast").alias("forecast_quantity"),
            F.sum("demand").alias("actual_quantity"),
            F.sum(F.abs(F.col("forecast") - F.col("demand"))).alias("absolute_error"),
        )
        .withColumn(
            "wape", F.when(F.col("actual_quantity") > 0, F.col("absolute_error") / F.col("actual_quantity"))
        )
        .withColumn(
            "bias",
            F.when(
                F.col("actual_quantity") > 0,
                (F.col("forecast_quantity") - F.col("actual_quantity")) / F.col("actual_quantity"),
            ),
        )
    )


def demand_forecast_model(forecast: DataFrame, orders: DataFrame, location: DataFrame) -> DataFrame:
    """A trend model of monthly demand per SKU and country beside the planners' forecast."""
    ordered = monthly_demand(orders, location).withColumn("t", _month_index(F.col("month")))
    # Months without orders between a pair's first and the last finished month count as 0.
    pair = ["sku", "country_name"]
    months = (
        ordered.groupBy(*pair)
        .agg(F.min("t").alias("first_t"))
        .withColumn("t", F.explode(F.sequence("first_t", _month_index(newest_month(orders)) - 1)))
        .drop("first_t")
    )
    demand = months.join(ordered.drop("month"), [*pair, "t"], "left").withColumn(
        "demand", F.coalesce("demand", F.lit(0.0))
    )
    fitted = demand.groupBy("sku", "country_name").agg(
        F.regr_slope("demand", "t").alias("slope"),
        F.regr_intercept("demand", "t").alias("intercept"),
        F.avg("demand").alias("mean_demand"),
        F.count(F.lit(1)).alias("history_months"),
        F.max("t").alias("last_t"),
    )
    planned = (
        current_forecast(forecast_rows(forecast))
        .groupBy(
            utc_text("sdate", "yyyy-MM").alias("month"),
            F.col("level1").alias("sku"),
            F.col("level3").alias("country_name"),
        )
        .agg(F.sum("gil_total_dem_fcst").alias("planner_forecast"))
    )
    joined = planned.join(fitted, ["sku", "country_name"])
    t = _month_index(F.col("month"))
    trend = F.col("intercept") + F.col("slope") * t
    model = F.when(F.col("slope").isNotNull(), F.greatest(trend, F.lit(0.0))).otherwise(F.col("mean_demand"))
    return joined.select(
        "sku",
        "country_name",
        "month",
        "history_months",
        model.alias("model_forecast"),
        "planner_forecast",
        (model - F.col("planner_forecast")).alias("difference"),
    )


def segment_features(forecast: DataFrame, orders: DataFrame, location: DataFrame) -> DataFrame:
    """Per SKU and country: volume, variability, trend and order coverage of the profile."""
    planned = (
        current_forecast(forecast_rows(forecast))
        .groupBy(
            F.col("level1").alias("sku"),
            F.col("level3").alias("country_name"),
            utc_text("sdate", "yyyy-MM").alias("month"),
        )
        .agg(F.sum(F.coalesce("gil_total_dem_fcst", F.lit(0.0))).alias("planned"))
        .withColumn("t", _month_index(F.col("month")))
    )
    profile = planned.groupBy("sku", "country_name").agg(
        F.sum("planned").alias("forecast_total"),
        F.avg("planned").alias("forecast_mean"),
        F.stddev_pop("planned").alias("forecast_std"),
        F.regr_slope("planned", "t").alias("forecast_slope"),
        F.avg(F.when(F.col("planned") <= 0, 1.0).otherwise(0.0)).alias("zero_share"),
    )
    demand = monthly_demand(orders, location).groupBy("sku", "country_name").agg(
        F.sum("demand").alias("order_total")
    )
    joined = profile.join(demand, ["sku", "country_name"], "left")
    mean = F.col("forecast_mean")
    return joined.select(
        "sku",
        "country_name",
        "forecast_total",
        F.coalesce("order_total", F.lit(0.0)).alias("order_total"),
        F.log1p(F.greatest("forecast_total", F.lit(0.0))).alias("f_volume"),
        F.when(mean > 0, F.col("forecast_std") / mean).otherwise(0.0).alias("f_variability"),
        F.when(mean > 0, F.coalesce("forecast_slope", F.lit(0.0)) / mean).otherwise(0.0).alias("f_trend"),
        F.col("zero_share").alias("f_intermittency"),
        F.when(
            F.col("forecast_total") > 0, F.coalesce("order_total", F.lit(0.0)) / F.col("forecast_total")
        ).otherwise(0.0).alias("f_coverage"),
    )


def sku_demand_segmentation(
    forecast: DataFrame, orders: DataFrame, location: DataFrame, segments: int = 4, seed: int = 7
) -> DataFrame:
    """K-means demand segments of SKU-country pairs on standardised profile features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = segment_features(forecast, orders, location)
    inputs = ["f_volume", "f_variability", "f_trend", "f_intermittency", "f_coverage"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=segments, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    # Scaling and clustering pass over the features many times.
    clean_features = materialize(features.na.fill(0.0, subset=inputs))
    model = pipeline.fit(clean_features)
    return model.transform(clean_features).select(
        "sku", "country_name", F.col("segment").cast("int").alias("segment"), "forecast_total", "order_total",
        *inputs,
    )
