"""How temperature, age and capacity go with a drive's daily odds of failure."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.session import work_dir
from diskfleet.sources.tables import drive_days

FACTORS = ("temperature", "age", "capacity")
HOURS_PER_YEAR = 8766.0
MAX_STEPS = 60


def failure_factors(df: DataFrame) -> DataFrame:
    """One row per dated drive-day whose temperature, age in years and capacity in TB are all known."""
    return (df.where("date IS NOT NULL").groupBy("date", "serial_number")
            .agg(F.coalesce(F.max((F.col("failure") == 1).cast("int")), F.lit(0)).alias("failed"),
                 F.max("smart_194_raw").cast("double").alias("temperature"),
                 (F.max("smart_9_raw") / F.lit(HOURS_PER_YEAR)).alias("age"),
                 (F.max(F.when(F.col("capacity_bytes") > 0, F.col("capacity_bytes"))) / F.lit(1e12)).alias("capacity"))
            .dropna(subset=list(FACTORS)).select("failed", *FACTORS))


def _sums(examples: DataFrame, values: list[Column], at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log likelihood, gradient and information matrix at the coefficients ``at``, in one pass."""
    score = sum((v * F.lit(float(c)) for v, c in zip(values, at)), F.lit(0.0))
    rows = examples.select("failed", *(v.alias(f"x{i}") for i, v in enumerate(values)), score.alias("score"))
    rows = rows.withColumn("p", 1 / (1 + F.exp(-F.col("score"))))
    pairs = [(i, j) for i in range(len(at)) for j in range(i + 1)]
    softplus = F.greatest("score", F.lit(0.0)) + F.log1p(F.exp(-F.abs("score")))
    found = rows.agg(F.sum(F.col("failed") * F.col("score") - softplus),
                     *(F.sum((F.col("failed") - F.col("p")) * F.col(f"x{i}")) for i in range(len(at))),
                     *(F.sum(F.col("p") * (1 - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs)).first()
    information = np.zeros((len(at), len(at)))
    for (i, j), value in zip(pairs, found[1 + len(at):]):
        information[i, j] = information[j, i] = value
    return found[0], np.array(found[1:1 + len(at)]), information


def fit_log_odds(examples: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors (intercept first) of the likeliest logistic model.

    Newton's method over sums that Spark takes in one pass a step; a step that
    overshoots is halved. Returns None when no unique finite maximum exists:
    only one outcome, factors that depend on each other, or outcomes that the
    factors separate.
    """
    stats = examples.agg(F.count("*"), F.sum("failed"), *(f(c) for c in FACTORS for f in (F.avg, F.stddev_pop))).first()
    n, failed, mean, spread = stats[0], stats[1], np.array(stats[2::2], float), np.array(stats[3::2], float)
    if not n or not 0 < failed < n or not (spread > 1e-12 * np.abs(mean)).all():
        return None
    values = [F.lit(1.0), *((F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(FACTORS, mean, spread))]
    at = np.array([np.log(failed / (n - failed)), 0, 0, 0])
    likelihood, gradient, information = _sums(examples, values, at)
    for _ in range(MAX_STEPS):
        if np.linalg.cond(information) > 1e10:
            return None
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < 1e-9:
            # Back from standardized factors to their own units.
            back = np.diag([1.0, *(1 / spread)])
            back[0, 1:] = -mean / spread
            return back @ at, np.sqrt(np.diag(back @ np.linalg.inv(information) @ back.T))
        following = _sums(examples, values, at + step)
        while following[0] < likelihood - 1e-9 * abs(likelihood):
            step = step / 2
            following = _sums(examples, values, at + step)
        at, (likelihood, gradient, information) = at + step, following
    return None


def failure_odds_drivers(df: DataFrame) -> DataFrame:
    """Coefficient and standard error of each term of the daily log odds of failure; null without a unique fit."""
    spark = df.sparkSession
    path = work_dir(spark, "failure_factors")
    failure_factors(df).write.parquet(path)
    fit = fit_log_odds(spark.read.parquet(path))
    rows = [(term, *((float(fit[0][i]), float(fit[1][i])) if fit else (None, None)))
            for i, term in enumerate(("intercept", *FACTORS))]
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double")


def failure_odds_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What goes with the daily odds of failure, over all drive records in ``tables_dir``."""
    return failure_odds_drivers(drive_days(spark, tables_dir))
