"""Models over the surveillance data.

* ``hospitalization_risk``: a logistic regression (Spark ML, trained with
  distributed gradient aggregation) of hospitalization on disease, age,
  sex, jurisdiction and its attributes, report year and season, fitted on
  cleaned cases whose outcome is known (Y or N) and used to score every
  cleaned case. The held-out cases are chosen by a hash of the report's
  content, so that a copy under another case id is on the same side.
* ``weekly_count_forecast``: per disease, a weighted least-squares fit of
  log(1 + weekly count) on a level and two annual harmonics over the
  zero-filled weekly series, with weights halving every two years so the
  level follows recent data, projected ``horizon`` weeks ahead (with the
  log-normal mean correction) and a 95% band from the residual spread. The weekly series is aggregated in Spark
  first; each disease's series (one row per week) is then fitted by numpy
  inside ``applyInPandas``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from casewatch.operators.cleaning import CASE_IDENTITY_COLS

CATEGORICAL = (
    "disease_name", "sex", "age_group", "jurisdiction_id", "region", "urban_rural_class", "report_year", "report_month",
)
HOLDOUT_TENTHS = 2  # share of labelled cases held out, in tenths


def risk_features(cases: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Model inputs per cleaned case; missing categories become their own level."""
    dim = jurisdictions.select("jurisdiction_id", "region", "urban_rural_class")
    age = F.col("age_years")
    content = [c for c in cases.columns if c not in CASE_IDENTITY_COLS]
    return cases.join(dim, "jurisdiction_id", "left").select(
        "case_id", "disease_name", "jurisdiction_id", "age_years", "sex", "hospitalized",
        F.year("report_date").cast("int").alias("report_year"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(f"_{c}")
          for c in ("disease_name", "sex", "age_group", "jurisdiction_id", "region", "urban_rural_class")],
        F.coalesce(F.year("report_date").cast("string"), F.lit("missing")).alias("_report_year"),
        F.coalesce(F.month("report_date").cast("string"), F.lit("missing")).alias("_report_month"),
        (F.least(F.greatest(F.coalesce(age, F.lit(-1.0)), F.lit(0.0)), F.lit(110.0)) / F.lit(100.0)).alias("_age"),
        age.isNull().cast("double").alias("_age_missing"),
        F.when(F.col("hospitalized") == "Y", 1.0).when(F.col("hospitalized") == "N", 0.0).alias("label"),
        F.when(F.pmod(F.xxhash64(*content), F.lit(10)) < HOLDOUT_TENTHS, "holdout").otherwise("train").alias("_split"),
    ).withColumn("_age2", F.col("_age") * F.col("_age"))


def risk_pipeline() -> Pipeline:
    indexer = StringIndexer(  # all categorical columns indexed in one pass over the data
        inputCols=[f"_{c}" for c in CATEGORICAL], outputCols=[f"_{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_ix" for c in CATEGORICAL], outputCols=[f"_{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"_{c}_oh" for c in CATEGORICAL] + ["_age", "_age2", "_age_missing"], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def fit_hospitalization_model(features: DataFrame) -> PipelineModel:
    """Fit on the training split of cases with a known outcome."""
    train = features.where(F.col("label").isNotNull() & (F.col("_split") == "train"))
    return risk_pipeline().fit(train)


def hospitalization_risk(cases: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Every cleaned case with its modelled probability of hospitalization.

    ``split`` says whether the case trained the model, was held out for
    evaluation, or has no known outcome (scored only).
    """
    features = risk_features(cases, jurisdictions)
    model = fit_hospitalization_model(features)
    scored = model.transform(features)
    return scored.select(
        "case_id", "disease_name", "jurisdiction_id", "age_years", "sex", "report_year", "hospitalized",
        vector_to_array("probability")[1].alias("hospitalization_probability"),
        F.when(F.col("label").isNull(), "unlabelled").otherwise(F.col("_split")).alias("split"),
    )


FORECAST_SCHEMA = StructType(
    [
        StructField("disease_name", StringType()),
        StructField("week_start", DateType()),
        StructField("horizon", IntegerType()),
        StructField("forecast", DoubleType()),
        StructField("lower", DoubleType()),
        StructField("upper", DoubleType()),
    ]
)
HARMONICS = 2
WEEKS_PER_YEAR = 52.1775
HALF_LIFE_WEEKS = 104.0


def _design(t: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t)]
    for k in range(1, HARMONICS + 1):
        angle = 2 * np.pi * k * t / WEEKS_PER_YEAR
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def make_forecaster(horizon: int):
    """Per-disease fit and projection, for ``applyInPandas`` over a zero-filled series."""

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start")
        y = np.log1p(pdf["case_count"].to_numpy(dtype="float64"))
        t = np.arange(len(y), dtype="float64")
        x = _design(t)
        w = 0.5 ** ((len(y) - 1 - t) / HALF_LIFE_WEEKS)
        if len(y) >= x.shape[1] + 2:
            sw = np.sqrt(w)
            beta, *_ = np.linalg.lstsq(x * sw[:, None], y * sw, rcond=None)
            resid = y - x @ beta
            var = float(np.sum(w * resid**2) / np.sum(w))
        else:
            beta = np.zeros(x.shape[1])
            beta[0] = float(np.mean(y)) if len(y) else 0.0
            var = float(np.var(y)) if len(y) else 0.0
        sigma = var**0.5
        ahead = np.arange(len(y), len(y) + horizon, dtype="float64")
        mean = _design(ahead) @ beta
        last = pd.Timestamp(pdf["week_start"].iloc[-1])
        return pd.DataFrame(
            {
                "disease_name": pdf["disease_name"].iloc[0],
                "week_start": [(last + pd.Timedelta(weeks=h)).date() for h in range(1, horizon + 1)],
                "horizon": np.arange(1, horizon + 1, dtype="int32"),
                "forecast": np.expm1(mean + var / 2).clip(min=0.0),
                "lower": np.expm1(mean - 1.96 * sigma).clip(min=0.0),
                "upper": np.expm1(mean + 1.96 * sigma).clip(min=0.0),
            }
        )

    return forecast


def weekly_count_forecast(filled_weekly: DataFrame, horizon: int = 8) -> DataFrame:
    """Forecast ``horizon`` weeks per disease from a zero-filled weekly series
    (``disease_name``, ``week_start``, ``case_count``)."""
    series = filled_weekly.select("disease_name", "week_start", F.col("case_count").cast("double"))
    out = series.groupBy("disease_name").applyInPandas(make_forecaster(horizon), FORECAST_SCHEMA)
    return out.select(
        "disease_name",
        F.extract(F.lit("YEAROFWEEK"), F.col("week_start")).cast("int").alias("epi_year"),
        F.weekofyear("week_start").cast("int").alias("epi_week_num"),
        "week_start", "horizon", "forecast", "lower", "upper",
    )


# Python workers receive this module's code with the per-group function.
register_pickle_by_value(sys.modules[__name__])
