"""Month-end forecast of on-the-books revenue against budget.

For each hotel's reporting month, stay dates the hotel's latest OTB export
already passed count as realised (their rooms and revenue on the books);
later dates take the additive-pickup forecast of final rooms
(:func:`innsight.operators.otb.stay_demand_forecast`) priced at the date's
exported ADR, or the month's blended ADR when the export shows none.  The
spread of historical pickup per days-out band gives a standard deviation of
the forecast revenue (dates treated as independent), and the chance of
reaching the revenue target is the normal tail, computed with the logistic
approximation ``1 / (1 + exp(-1.702 z))`` (absolute error below 0.01).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.metrics import ratio


def month_end_attainment_forecast(latest: DataFrame, forecast: DataFrame, files: DataFrame, anchors: DataFrame,
                                  budget: DataFrame) -> DataFrame:
    """Forecast month-end revenue and room nights per hotel, with the chance of reaching budget."""
    months = anchors.select("property_id", "as_of", F.year("as_of").alias("year"), F.month("as_of").alias("month"))
    last_export = files.groupBy("property_id").agg(F.to_date(F.max("exported_at")).alias("last_export_on"))
    in_month = latest.join(months, "property_id").filter(
        (F.year("stay_date") == F.col("year")) & (F.month("stay_date") == F.col("month"))
    ).join(last_export, "property_id", "left")
    ahead = F.col("stay_date") >= F.coalesce(F.col("last_export_on"), F.col("stay_date"))
    days = in_month.join(
        forecast.select("property_id", "stay_date", "forecast_rooms", "pickup_sd"), ["property_id", "stay_date"], "left"
    ).select(
        "property_id", "as_of", "year", "month", "stay_date", "total_rooms", "total_revenue", "adr",
        F.when(ahead & F.col("forecast_rooms").isNotNull(), F.col("forecast_rooms"))
        .otherwise(F.col("total_rooms").cast("double")).alias("rooms_fc"),
        F.when(ahead, F.coalesce(F.col("pickup_sd"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("sd"),
    )
    # Realised dates keep their revenue; forecast dates are priced at their ADR,
    # or at the month's blended ADR when the export shows none.  Every term is
    # a plain sum, so this is one partial-then-final aggregation.
    realised = F.col("rooms_fc") == F.col("total_rooms").cast("double")
    priced = F.col("adr") > 0
    adr = F.col("adr").cast("double")
    per_hotel = days.groupBy("property_id", "as_of", "year", "month").agg(
        F.sum("total_revenue").alias("otb_revenue"),
        F.sum("total_rooms").alias("otb_room_nights"),
        F.sum("rooms_fc").alias("forecast_room_nights"),
        F.sum(F.when(realised, F.col("total_revenue").cast("double"))
              .when(priced, F.col("rooms_fc") * adr).otherwise(F.lit(0.0))).alias("known_revenue"),
        F.sum(F.when(~realised & ~priced, F.col("rooms_fc")).otherwise(F.lit(0.0))).alias("unpriced_rooms"),
        F.sum(F.when(priced, F.pow(F.col("sd") * adr, 2)).otherwise(F.lit(0.0))).alias("priced_var"),
        F.sum(F.when(~priced, F.pow(F.col("sd"), 2)).otherwise(F.lit(0.0))).alias("unpriced_var_rooms"),
    )
    blended = F.coalesce(ratio(F.col("otb_revenue"), F.col("otb_room_nights")), F.lit(0.0))
    per_hotel = per_hotel.withColumn(
        "forecast_revenue", F.col("known_revenue") + blended * F.col("unpriced_rooms")
    ).withColumn(
        "revenue_sd", F.sqrt(F.col("priced_var") + F.pow(blended, 2) * F.col("unpriced_var_rooms"))
    )
    target = budget.select("property_id", "month", F.col("revenue").alias("target_revenue"))
    out = per_hotel.join(target, ["property_id", "month"], "left")
    z = (F.col("forecast_revenue") - F.col("target_revenue").cast("double")) / F.col("revenue_sd")
    reach = (
        F.when(F.col("target_revenue").isNull(), F.lit(None).cast("double"))
        .when(F.col("revenue_sd") > 0, F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-1.702) * z)))
        .when(F.col("forecast_revenue") >= F.col("target_revenue").cast("double"), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return out.select(
        "property_id", "as_of", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("otb_revenue").cast("decimal(28,2)").alias("otb_revenue"),
        "otb_room_nights",
        "forecast_revenue",
        "forecast_room_nights",
        "target_revenue",
        ratio(F.col("forecast_revenue"), F.col("target_revenue"), 100.0).alias("forecast_attainment_pct"),
        "revenue_sd",
        reach.alias("reach_probability"),
    )
