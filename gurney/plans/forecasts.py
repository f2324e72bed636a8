"""Forecasting weekly rates, and judging the seasonal model on saved rates of other areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gurney.operators import forecast, model, posterior, reshape, seasonal_ar1, timeseries
from gurney.plans.model import CHAINS, DRAWS_PER_CHAIN, SEED
from gurney.plans.posterior import draws, region_index
from gurney.plans.rates import model_input_panel
from gurney.session import cut_lineage, scratch_path
from gurney.sources import store
from gurney.sources.tables import read_table

WEEKS_AHEAD = 52


def last_values(panel: DataFrame) -> DataFrame:
    """Each region's value in the panel's last week."""
    latest = panel.groupBy("region").agg(F.max(F.struct("t", "week_end", "value")).alias("last"))
    return latest.select("region", "last.*")


def weekly_rate_forecast(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Each region's weekly rate over the coming 52 weeks, with 95% bounds, from a sampler run's draws."""
    run = posterior.pick_run(draws(spark, data_dir), run_id).select("chain", "iteration", "node", "value", *posterior.parse_node("node"))
    last = cut_lineage(last_values(model_input_panel(spark, data_dir)))
    ahead = forecast.forecast(model.draw_parameters(run, region_index(spark, data_dir)), last, weeks=WEEKS_AHEAD)
    # One row per region.
    return ahead.join(F.broadcast(last.select("region", F.col("week_end").alias("last_week"))), "region").select(
        "region", "weeks_ahead", F.expr("date_add(last_week, 7 * weeks_ahead)").alias("week_end"), "mean", "q025", "q975"
    )


def area_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved weekly rates as a panel over the table's whole span; ``complete`` tells areas without a gap."""
    saved = read_table(spark, data_dir, "weekly_area_rates").select(F.col("area").alias("region"), "week_end", "value")
    return cut_lineage(reshape.weekly_panel(saved.dropDuplicates(["region", "week_end"])))


def fitted_draws(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posterior draws of the seasonal model for a panel without gaps, and the regions' numbers in their nodes."""
    # The numbering window is over one row per region.
    numbers = panel.select("region").distinct().select("region", F.row_number().over(Window.orderBy("region")).alias("idx"))
    numbers = cut_lineage(numbers)
    series = panel.select(F.col("region").alias("series"), "t", "value")
    fit = seasonal_ar1.fit_panel(series, numbers.withColumnRenamed("region", "series"), CHAINS, DRAWS_PER_CHAIN, SEED)
    return cut_lineage(fit.select("*", *posterior.parse_node("node"))), numbers


def seasonal_model_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Baseline, seasonal swing and remaining error of each area under the seasonal model.

    Written below ``path``: ``left_out`` (areas with gaps and how many weeks they
    lack), ``parameters`` (one table per parameter family) and ``residuals`` (fitted value
    and residual per area and week).
    """
    path = path or scratch_path(spark, "area-model")
    panel = area_panel(spark, data_dir)
    gaps = panel.where("NOT complete").groupBy(F.col("region").alias("area")).agg(F.count_if(F.col("value").isNull()).alias("n_missing_weeks"))
    store.write_next(gaps, f"{path}/left_out")
    fit, numbers = fitted_draws(panel.where("complete"))
    summary = posterior.summarize(fit, by=("parameter", "idx"), probs={"q025": 0.025, "q975": 0.975})
    summary = cut_lineage(summary.join(F.broadcast(numbers), "idx", "left").select("parameter", "region", "mean", "q025", "q975"))
    store.write_next(summary.withColumnRenamed("region", "area"), f"{path}/parameters", ["parameter"])
    residuals = cut_lineage(model.residuals(panel.where("complete"), model.mean_table(summary)))
    weeks = residuals.join(panel.select("region", "t", "week_end"), ["region", "t"])
    store.write_next(weeks.withColumnRenamed("region", "area"), f"{path}/residuals")
    errors = residuals.groupBy("region").agg(F.stddev_samp("residual").alias("residual_sd"))
    lagged = timeseries.autocorrelation(residuals, "region", "t", "residual", 1).where("lag = 1").select("region", F.col("acf").alias("residual_acf1"))
    at = {p: F.max(F.when(F.col("parameter") == p, F.col("mean"))) for p in ("beta", "gamma")}
    bounds = [F.max(F.when(F.col("parameter") == "alpha", F.col(c))).alias(n) for c, n in (("mean", "baseline"), ("q025", "baseline_q025"), ("q975", "baseline_q975"))]
    shape = summary.where("region IS NOT NULL").groupBy("region").agg(*bounds, (2 * F.sqrt(at["beta"] ** 2 + at["gamma"] ** 2)).alias("swing"))
    return shape.join(errors, "region").join(lagged, "region", "left").select(
        F.col("region").alias("area"), "baseline", "baseline_q025", "baseline_q975", "swing", "residual_sd", "residual_acf1"
    )


def forecast_backtest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """How well the model, fitted without the last 52 weeks, would have forecast them.

    The forecast is compared with each area's value 52 weeks earlier. Forecast,
    bounds and value per area and week are written to ``path``.
    """
    panel = area_panel(spark, data_dir).where("complete")
    held_from = (panel.agg(F.max("t")).first()[0] or 0) - WEEKS_AHEAD
    earlier = panel.where(F.col("t") <= held_from)
    fit, numbers = fitted_draws(earlier)
    ahead = forecast.forecast(model.draw_parameters(fit, numbers), last_values(earlier), weeks=WEEKS_AHEAD)
    naive = panel.select("region", (F.col("t") + WEEKS_AHEAD).alias("t"), F.col("value").alias("year_before"))
    scored = ahead.withColumn("t", F.col("weeks_ahead") + held_from).join(panel.select("region", "t", "week_end", "value"), ["region", "t"])
    scored = scored.join(naive, ["region", "t"]).select(F.col("region").alias("area"), "week_end", "mean", "q025", "q975", "value", "year_before")
    written = store.write_next(scored, path or scratch_path(spark, "backtest"))
    return spark.read.schema(scored.schema).parquet(written).groupBy("area").agg(
        F.avg(F.abs(F.col("value") - F.col("mean"))).alias("mean_abs_error"),
        F.avg(F.abs(F.col("value") - F.col("year_before"))).alias("naive_abs_error"),
        F.avg(F.col("value").between(F.col("q025"), F.col("q975")).cast("double")).alias("coverage"),
    )
