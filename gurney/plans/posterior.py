"""Jobs over sampler draws: summaries, convergence, parameter tables, bands and residuals.

Every job reads ``sampler_draws`` (and, where it needs observed rates, the
cleaned observations) from ``data_dir``. Jobs with a ``run_id`` parameter use
the smallest run id when none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gurney.functions import harmonic_cos, harmonic_sin, round_half_even
from gurney.operators import diagnostics, model, posterior
from gurney.plans.rates import MODEL_INPUT_PANEL_SQL, model_input_panel
from gurney.session import cut_lineage, spread
from gurney.sources.tables import read_table

FAMILIES = ("alpha", "beta", "gamma", "tau", "phi")


def draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sampler_draws")


def _summary(values: DataFrame) -> DataFrame:
    summ = posterior.summarize(values)
    return summ.select(
        "run_id", "node", *posterior.parse_node("node"), "n", "mean", "sd", "naive_se",
        *posterior.SUMMARY_PROBS,
    )


def posterior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and node, all chains pooled: n, mean, sd, naive SE and five exact quantiles."""
    return _summary(draws(spark, data_dir))


def approx_posterior_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and node: exact mean and sketch-based 2.5%, 50% and 97.5% quantiles."""
    probs = {"q025": 0.025, "q50": 0.5, "q975": 0.975}
    return posterior.summarize(draws(spark, data_dir), probs=probs, approx=True).select(
        "run_id", "node", "n", "mean", *probs
    )


def gelman_rubin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Potential scale reduction factor per run and node over the iterations all chains share."""
    return posterior.gelman_rubin(draws(spark, data_dir))


def mc_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation-adjusted Monte Carlo standard error of each node's mean."""
    return posterior.mc_standard_error(draws(spark, data_dir))


def region_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model series numbers: regions numbered 1, 2, ... by their first row in the population table."""
    pop = read_table(spark, data_dir, "catchment_population")
    first = pop.groupBy("region").agg(F.min("row_no").alias("_first"))
    w = Window.orderBy("_first", "region")
    # One row per region: the numbering window is over a bounded dimension.
    return first.select(F.row_number().over(w).cast("int").alias("idx"), "region")


def _parameters(spark: SparkSession, data_dir: str, values: DataFrame) -> DataFrame:
    summ = _summary(values).where(F.col("parameter").isin(*FAMILIES))
    regions = region_index(spark, data_dir)
    joined = summ.join(F.broadcast(regions), "idx", "left")
    region = F.when(F.col("parameter") != "phi", F.col("region"))
    return joined.select("run_id", "parameter", "idx", region.alias("region"), "mean", "q025", "q975")


def parameter_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of the model's parameters with the region each index stands for."""
    return _parameters(spark, data_dir, draws(spark, data_dir))


def _run_params(spark: SparkSession, data_dir: str, run_id) -> DataFrame:
    return _parameters(spark, data_dir, posterior.pick_run(draws(spark, data_dir), run_id))


def baseline_ranking(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Regions ranked by posterior mean baseline alpha (largest first), with 95% bounds."""
    alpha = _run_params(spark, data_dir, run_id).where((F.col("parameter") == "alpha") & F.col("region").isNotNull())
    # At most one row per region: the ranking window is over a bounded set.
    w = Window.orderBy(F.col("mean").desc(), F.col("region"))
    return alpha.select(
        "region", F.row_number().over(w).cast("int").alias("rank"),
        round_half_even("mean", 2).alias("mean"), round_half_even("q025", 2).alias("q025"),
        round_half_even("q975", 2).alias("q975"),
    )


def mean_by_parameter(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Posterior mean of each parameter of a run, with the region it belongs to."""
    run = posterior.pick_run(draws(spark, data_dir), run_id).select(*posterior.parse_node("node"), "value")
    means = run.where(F.col("parameter").isin(*FAMILIES)).groupBy("parameter", "idx").agg(F.avg("value").alias("mean"))
    # One row per region.
    named = means.join(F.broadcast(region_index(spark, data_dir)), "idx", "left")
    return named.select("parameter", F.when(F.col("parameter") != "phi", F.col("region")).alias("region"), "mean")


def mean_parameters(spark: SparkSession, data_dir: str, run_id=None) -> DataFrame:
    """Per region the posterior means of alpha, beta, gamma and tau, plus the shared phi."""
    return model.mean_table(mean_by_parameter(spark, data_dir, run_id))


def baseline_rank_probabilities(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """How often each region holds each rank when regions are ranked by baseline within every joint draw.

    Draws that lack a region's baseline are left out, and every region has a row
    for every rank, also for those it never holds.
    """
    run = posterior.pick_run(draws(spark, data_dir), run_id).select("chain", "iteration", *posterior.parse_node("node"), "value")
    alpha = run.where(F.col("parameter") == "alpha").join(F.broadcast(region_index(spark, data_dir)), "idx")
    regions = cut_lineage(alpha.select("region").distinct())
    n = regions.count()
    # An array holds one baseline per region; larger baselines first, then names in order.
    ranked = alpha.groupBy("chain", "iteration").agg(F.sort_array(F.collect_set(F.struct((-F.col("value")).alias("v"), "region"))).alias("order"))
    ranked = ranked.where(F.size("order") == n)
    held = ranked.select(F.posexplode("order.region").alias("rank", "region")).groupBy("region", "rank").agg(F.count("*").alias("n_draws"))
    grid = regions.select("region", F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0)))).alias("rank"))
    counts = grid.join(held, ["region", "rank"], "left").select("region", "rank", F.coalesce("n_draws", F.lit(0)).alias("n_draws"))
    # Each draw gives a region one rank, so a region's counts add up to the number of draws.
    total = F.sum("n_draws").over(Window.partitionBy("region"))
    return counts.select("region", (F.col("rank") + 1).alias("rank"), "n_draws", F.try_divide("n_draws", total).alias("probability"))


def seasonal_mean_curve(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Each region's seasonal mean for every week of the model panel, from posterior means."""
    params = mean_parameters(spark, data_dir, run_id).where(
        F.col("alpha").isNotNull() & F.col("beta").isNotNull() & F.col("gamma").isNotNull()
    )
    panel = model_input_panel(spark, data_dir)
    # One parameter row per region.
    return panel.join(F.broadcast(params), "region").select(
        "region", "t", "week_end", model.seasonal_mean("alpha", "beta", "gamma", "t").alias("mu")
    )


def ar1_residual_diagnostics(spark: SparkSession, data_dir: str, run_id: int | None = None,
                             base: DataFrame | None = None) -> DataFrame:
    """One-step fitted values from posterior means, residuals and standardised residuals."""
    panel = base if base is not None else model_input_panel(spark, data_dir)
    rows = model.residuals(panel, mean_parameters(spark, data_dir, run_id))
    sd = F.stddev_samp("residual").over(Window.partitionBy("region"))
    return rows.withColumn("std_residual", F.col("residual") / sd)


def first_year_residuals(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Standardised residuals of each region's first 52 weeks, with the week's end date."""
    panel = _panel_once(spark, data_dir)
    res = ar1_residual_diagnostics(spark, data_dir, run_id, panel).where(F.col("t").between(1, 52))
    weeks = panel.select("region", "t", "week_end")
    return res.join(weeks, ["region", "t"]).select("region", "t", "week_end", "std_residual")


def residual_qq(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Normal Q-Q pairs of each region's standardised residuals."""
    res = ar1_residual_diagnostics(spark, data_dir, run_id)
    return diagnostics.qq_normal(res, "region", "std_residual").select("region", "i", "theoretical", "sample")


def residual_lowess(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Robust LOWESS of standardised residual against fitted value, per region."""
    res = ar1_residual_diagnostics(spark, data_dir, run_id)
    return diagnostics.lowess(res, "region", "t", "fitted", "std_residual")


def _panel_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model panel, materialised once in the shared folder.

    It is small (regions × weeks) but sits on the whole cleaning pipeline, and
    band jobs read it from several branches.
    """
    return cut_lineage(model_input_panel(spark, data_dir))


def _band_inputs(spark: SparkSession, data_dir: str, run_id, base: DataFrame | None = None):
    """Per-draw parameters and the panel side (each week's harmonics and previous value)."""
    d = posterior.pick_run(draws(spark, data_dir), run_id).select(
        "chain", "iteration", "node", "value", *posterior.parse_node("node")
    )
    per_draw = model.draw_parameters(d, region_index(spark, data_dir))
    t = F.col("t")
    base = base if base is not None else _panel_once(spark, data_dir)
    panel = model.with_previous(base).select(
        "region", "t", "y_prev",
        harmonic_cos(t).alias("c1"), harmonic_sin(t).alias("s1"),
        harmonic_cos(t - 1).alias("c0"), harmonic_sin(t - 1).alias("s0"),
    )
    return per_draw, panel


def _band_values(per_draw: DataFrame, panel: DataFrame) -> DataFrame:
    """mu and fullmod per draw, region and week: the draw table joined to the panel by region.

    The panel side carries each week's harmonics, so the per-row work on the
    draws × weeks product is a few multiply-adds. Rows keep the region's
    number (``idx``) for compact grouping keys.
    """
    mu = F.col("alpha") + F.col("beta") * F.col("c1") + F.col("gamma") * F.col("s1")
    mu_prev = F.col("alpha") + F.col("beta") * F.col("c0") + F.col("gamma") * F.col("s0")
    # The panel has one row per region and week (regions × calendar weeks).
    return spread(per_draw, "chain", "iteration").join(F.broadcast(panel), "region").select(
        "idx", "region", "t", mu.alias("mu"),
        model.one_step(mu, mu_prev, F.col("y_prev"), F.col("phi"), F.col("t")).alias("fullmod"),
    )


TARGETS = ("mu", "fullmod")


def _bands(spark: SparkSession, data_dir: str, run_id, base: DataFrame | None = None) -> DataFrame:
    per_draw, panel = _band_inputs(spark, data_dir, run_id, base)
    vals = _band_values(per_draw, panel)
    # Numbers, not names, make up the grouping key of the draws × weeks product.
    stacked = vals.select(
        "idx", F.col("t").cast("int").alias("t"),
        F.posexplode(F.array("mu", "fullmod")).alias("code", "v"),
    )
    out = posterior.counted_quantiles(stacked, ["idx", "t", "code"], "v", {"q025": 0.025, "q975": 0.975}, steps=32)
    target = F.when(F.col("code") == 0, TARGETS[0]).otherwise(TARGETS[1])
    return out.join(region_index(spark, data_dir), "idx").select("region", "t", target.alias("target"), "mean", "q025", "q975")


def credible_bands(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Posterior mean and exact 95% band of mu and fullmod per region and week, evaluated per draw."""
    return _bands(spark, data_dir, run_id)


def observed_vs_bands(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Observed weekly rates beside the model's mean and 95% bands; flags weeks outside the band."""
    panel = _panel_once(spark, data_dir)
    bands = _bands(spark, data_dir, run_id, base=panel)
    cols = []
    for tg in ("mu", "fullmod"):
        for stat in ("mean", "q025", "q975"):
            cols.append(F.first(F.when(F.col("target") == tg, F.col(stat)), ignorenulls=True).alias(f"{tg}_{stat}"))
    wide = bands.groupBy("region", "t").agg(*cols)
    joined = panel.join(wide, ["region", "t"], "left")
    obs = F.col("value")
    outside = F.when(obs.isNull() | F.col("fullmod_q025").isNull() | F.col("fullmod_q975").isNull(), F.lit(None)).otherwise(
        (obs < F.col("fullmod_q025")) | (obs > F.col("fullmod_q975"))
    )
    return joined.select(
        "region", "t", "week_end", obs.alias("observed"), "mu_mean", "mu_q025", "mu_q975",
        "fullmod_mean", "fullmod_q025", "fullmod_q975", outside.cast("boolean").alias("outside"),
    )


# --- Portable SQL statements of the same results ---

_PARSE = """regexp_extract(node, '^([^\\[]*)', 1) AS parameter,
       TRY_CAST(NULLIF(regexp_extract(node, '\\[(\\d+)\\]', 1), '') AS INTEGER) AS idx"""

POSTERIOR_SUMMARY_SQL = f"""
SELECT run_id, node, {_PARSE}, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
       stddev_samp(value) / sqrt(count(*)) AS naive_se,
       quantile_cont(value, 0.025) AS q025, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.975) AS q975
FROM sampler_draws GROUP BY run_id, node"""

GELMAN_RUBIN_SQL = """
WITH m AS (SELECT run_id, count(DISTINCT chain) AS m FROM sampler_draws GROUP BY run_id),
full_iters AS (SELECT d.run_id, d.iteration FROM sampler_draws d JOIN m USING (run_id)
               GROUP BY d.run_id, d.iteration, m.m HAVING count(DISTINCT d.chain) = m.m),
per_chain AS (SELECT run_id, node, chain, count(*) AS n, avg(value) AS cm, var_samp(value) AS cv
              FROM sampler_draws SEMI JOIN full_iters USING (run_id, iteration) GROUP BY ALL),
agg AS (SELECT run_id, node, count(*)::INTEGER AS n_chains, min(n)::INTEGER AS n_draws, avg(cv) AS W,
               var_samp(cm) AS B FROM per_chain GROUP BY ALL)
SELECT run_id, node, n_chains, n_draws,
       sqrt(((n_draws - 1) / n_draws * W + (1 + 1 / n_chains) * B) / W) AS psrf
FROM agg WHERE n_chains >= 2 AND n_draws >= 2"""

REGION_INDEX_SQL = """
regions AS (SELECT row_number() OVER (ORDER BY first_row, region)::INTEGER AS idx, region
            FROM (SELECT region, min(row_no) AS first_row FROM catchment_population GROUP BY region))"""

PARAMETER_TABLES_SQL = f"""WITH summary AS ({POSTERIOR_SUMMARY_SQL}), {REGION_INDEX_SQL}
SELECT s.run_id, s.parameter, s.idx, CASE WHEN s.parameter <> 'phi' THEN r.region END AS region,
       s.mean, s.q025, s.q975
FROM summary s LEFT JOIN regions r ON r.idx = s.idx
WHERE s.parameter IN ('alpha', 'beta', 'gamma', 'tau', 'phi')"""

BASELINE_RANKING_SQL = f"""WITH p AS ({PARAMETER_TABLES_SQL})
SELECT region, row_number() OVER (ORDER BY mean DESC, region)::INTEGER AS rank,
       round_even(mean, 2) AS mean, round_even(q025, 2) AS q025, round_even(q975, 2) AS q975
FROM p WHERE parameter = 'alpha' AND region IS NOT NULL
  AND run_id = (SELECT min(run_id) FROM sampler_draws)"""

_PANEL_CTE = MODEL_INPUT_PANEL_SQL.replace("WITH ", "", 1).replace(
    "SELECT grid.region, CAST((grid.week_end", ", panel AS (SELECT grid.region, CAST((grid.week_end", 1
) + ")"

_MEANS_SQL = f"""params AS ({PARAMETER_TABLES_SQL}),
means AS (
  SELECT region,
         max(mean) FILTER (WHERE parameter = 'alpha') AS alpha,
         max(mean) FILTER (WHERE parameter = 'beta') AS beta,
         max(mean) FILTER (WHERE parameter = 'gamma') AS gamma,
         (SELECT max(mean) FROM params WHERE parameter = 'phi'
            AND run_id = (SELECT min(run_id) FROM sampler_draws)) AS phi
  FROM params WHERE region IS NOT NULL AND run_id = (SELECT min(run_id) FROM sampler_draws)
  GROUP BY region)"""

SEASONAL_MEAN_CURVE_SQL = f"""WITH {_PANEL_CTE}, {_MEANS_SQL}
SELECT p.region, p.t, p.week_end,
       m.alpha + m.beta * cos(2 * pi() * p.t / 52) + m.gamma * sin(2 * pi() * p.t / 52) AS mu
FROM panel p JOIN means m ON m.region = p.region
WHERE m.alpha IS NOT NULL AND m.beta IS NOT NULL AND m.gamma IS NOT NULL"""

_RESIDUALS_SQL = f"""{_PANEL_CTE}, {_MEANS_SQL},
fit AS (
  SELECT p.region, p.t, p.value AS observed,
    CASE WHEN p.t = 1 THEN m.alpha + m.beta * cos(2 * pi() * p.t / 52) + m.gamma * sin(2 * pi() * p.t / 52)
         ELSE m.alpha + m.beta * cos(2 * pi() * p.t / 52) + m.gamma * sin(2 * pi() * p.t / 52)
              + m.phi * (lag(p.value) OVER (PARTITION BY p.region ORDER BY p.t)
                 - (m.alpha + m.beta * cos(2 * pi() * (p.t - 1) / 52) + m.gamma * sin(2 * pi() * (p.t - 1) / 52)))
    END AS fitted
  FROM panel p JOIN means m ON m.region = p.region),
res AS (SELECT *, observed - fitted AS residual FROM fit),
diag AS (SELECT *, residual / stddev_samp(residual) OVER (PARTITION BY region) AS std_residual FROM res)"""

AR1_RESIDUAL_DIAGNOSTICS_SQL = f"WITH {_RESIDUALS_SQL} SELECT region, t, observed, fitted, residual, std_residual FROM diag"

FIRST_YEAR_RESIDUALS_SQL = f"""WITH {_RESIDUALS_SQL}
SELECT d.region, d.t, p.week_end, d.std_residual FROM diag d JOIN panel p USING (region, t) WHERE d.t BETWEEN 1 AND 52"""

_BANDS_SQL = f"""{_PANEL_CTE}, {REGION_INDEX_SQL},
run AS (SELECT * FROM sampler_draws WHERE run_id = (SELECT min(run_id) FROM sampler_draws)),
parsed AS (SELECT chain, iteration, node, value, {_PARSE} FROM run),
complete AS (SELECT chain, iteration, max(value) FILTER (WHERE parameter = 'phi') AS phi FROM parsed
             GROUP BY ALL HAVING count(*) = (SELECT count(DISTINCT node) FROM run)),
coef AS (SELECT chain, iteration, idx,
           max(value) FILTER (WHERE parameter = 'alpha') AS alpha,
           max(value) FILTER (WHERE parameter = 'beta') AS beta,
           max(value) FILTER (WHERE parameter = 'gamma') AS gamma
         FROM parsed WHERE idx IS NOT NULL GROUP BY ALL),
prev AS (SELECT region, t, lag(value) OVER (PARTITION BY region ORDER BY t) AS y_prev FROM panel),
vals AS (
  SELECT r.region, p.t,
    c.alpha + c.beta * cos(2 * pi() * p.t / 52) + c.gamma * sin(2 * pi() * p.t / 52) AS mu,
    CASE WHEN p.t = 1 THEN c.alpha + c.beta * cos(2 * pi() * p.t / 52) + c.gamma * sin(2 * pi() * p.t / 52)
         ELSE c.alpha + c.beta * cos(2 * pi() * p.t / 52) + c.gamma * sin(2 * pi() * p.t / 52)
              + k.phi * (p.y_prev - (c.alpha + c.beta * cos(2 * pi() * (p.t - 1) / 52)
                                     + c.gamma * sin(2 * pi() * (p.t - 1) / 52))) END AS fullmod
  FROM coef c JOIN complete k USING (chain, iteration) JOIN regions r ON r.idx = c.idx
  JOIN prev p ON p.region = r.region),
bands AS (
  SELECT region, t, 'mu' AS target, avg(mu) AS mean, quantile_cont(mu, 0.025) AS q025,
         quantile_cont(mu, 0.975) AS q975 FROM vals GROUP BY region, t
  UNION ALL
  SELECT region, t, 'fullmod', avg(fullmod), quantile_cont(fullmod, 0.025), quantile_cont(fullmod, 0.975)
  FROM vals GROUP BY region, t)"""

CREDIBLE_BANDS_SQL = f"WITH {_BANDS_SQL} SELECT region, t::INTEGER AS t, target, mean, q025, q975 FROM bands"

OBSERVED_VS_BANDS_SQL = f"""WITH {_BANDS_SQL}
SELECT p.region, p.t, p.week_end, p.value AS observed,
       m.mean AS mu_mean, m.q025 AS mu_q025, m.q975 AS mu_q975,
       f.mean AS fullmod_mean, f.q025 AS fullmod_q025, f.q975 AS fullmod_q975,
       CASE WHEN p.value IS NULL OR f.q025 IS NULL OR f.q975 IS NULL THEN NULL
            ELSE p.value < f.q025 OR p.value > f.q975 END AS outside
FROM panel p
LEFT JOIN bands m ON m.region = p.region AND m.t = p.t AND m.target = 'mu'
LEFT JOIN bands f ON f.region = p.region AND f.t = p.t AND f.target = 'fullmod'"""

BASELINE_RANK_PROBABILITIES_SQL = f"""WITH {REGION_INDEX_SQL},
alpha AS (SELECT chain, iteration, region, value FROM (SELECT *, {_PARSE} FROM sampler_draws) JOIN regions USING (idx)
          WHERE parameter = 'alpha' AND run_id = (SELECT min(run_id) FROM sampler_draws)),
names AS (SELECT DISTINCT region FROM alpha),
ranked AS (SELECT region, row_number() OVER (PARTITION BY chain, iteration ORDER BY value DESC, region) AS rank,
                  count(*) OVER (PARTITION BY chain, iteration) AS n FROM alpha),
held AS (SELECT region, rank, count(*) AS n_draws FROM ranked WHERE n = (SELECT count(*) FROM names) GROUP BY ALL)
SELECT names.region, r.rank::INTEGER AS rank, coalesce(n_draws, 0) AS n_draws,
       coalesce(n_draws, 0) / sum(n_draws) OVER (PARTITION BY names.region) AS probability
FROM names CROSS JOIN (SELECT unnest(range(1, (SELECT count(*) FROM names) + 1)) AS rank) r
LEFT JOIN held ON held.region = names.region AND held.rank = r.rank"""
