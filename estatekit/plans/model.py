"""A list-price model and a screen for listings priced far below it.

The model learns log list price from the property's attributes with Spark
ML: a linear regression over the other sources' figures for the property
(log Zestimate, Redfin estimate, after-repair value and monthly rent), the
build year, bedroom and bathroom counts and areas (each with a missing-value
indicator) and one-hot state and property type. Each of these keeps its most
frequent values; rarer ones share a category, so misspellings cannot make the
model grow. It is
fit from distributed aggregates, so training cost grows linearly with the
rows and the model itself stays small. Listings whose price is at least
``discount`` below the model's estimate are flagged.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.plans.valuations import valuation_pivot
from estatekit.session import written_once
from estatekit.sources.tables import ListingTables, read_tables

NUMERIC_FEATURES = ("year_built", "bedrooms", "bathrooms", "sqft_total", "sqft_basement")
VALUE_FEATURES = ("zestimate", "redfin_value", "arv", "monthly_rent")
CATEGORY_FEATURES = ("state", "property_type")
DEFAULT_DISCOUNT = 0.30
#: Values of a category that get a feature of their own, most frequent first.
MOST_CATEGORIES = 500


def priced_properties(t: ListingTables) -> DataFrame:
    """Distinct property rows with their largest positive list price and the
    other sources' largest figures."""
    prices = valuation_pivot(t).filter(F.col("list_price") > 0) \
        .select("property_id", "list_price", *VALUE_FEATURES)
    props = t.properties.select("property_id", *NUMERIC_FEATURES, *CATEGORY_FEATURES).distinct()
    return props.join(prices, "property_id")


def model_features(df: DataFrame) -> DataFrame:
    """Numeric features with nulls as 0 plus a missing flag each; categories as
    text, with null and empty values as their own categories."""
    cols = [F.col(c) for c in df.columns]
    for c in NUMERIC_FEATURES:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"m_{c}"))
    for c in VALUE_FEATURES:
        value = F.col(c).cast("double")
        cols.append(F.when(value > 0, F.log(value)).otherwise(F.lit(0.0)).alias(f"f_{c}"))
        cols.append((F.coalesce(value, F.lit(0.0)) <= 0).cast("double").alias(f"m_{c}"))
    for c in CATEGORY_FEATURES:
        text = F.col(c)
        cols.append(F.when(text.isNull(), F.lit("(missing)"))
                    .when(text == "", F.lit("(blank)")).otherwise(text).alias(f"c_{c}"))
    return df.select(*cols)


def price_pipeline(most_categories: int = MOST_CATEGORIES) -> Pipeline:
    """Indexes follow frequency, so all above ``most_categories`` are the rare values."""
    indexer = StringIndexer(inputCols=[f"c_{c}" for c in CATEGORY_FEATURES],
                            outputCols=[f"i_{c}" for c in CATEGORY_FEATURES],
                            handleInvalid="keep")
    grouped = ", ".join(f"least(i_{c}, {most_categories}D) AS g_{c}" for c in CATEGORY_FEATURES)
    rare = SQLTransformer(statement=f"SELECT *, {grouped} FROM __THIS__")
    encoder = OneHotEncoder(inputCols=[f"g_{c}" for c in CATEGORY_FEATURES],
                            outputCols=[f"o_{c}" for c in CATEGORY_FEATURES],
                            handleInvalid="keep")
    numeric = NUMERIC_FEATURES + VALUE_FEATURES
    inputs = ([f"f_{c}" for c in numeric] + [f"m_{c}" for c in numeric]
              + [f"o_{c}" for c in CATEGORY_FEATURES])
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="log_price",
                                  predictionCol="log_estimate", regParam=0.01,
                                  solver="normal")
    return Pipeline(stages=[indexer, rare, encoder, assembler, regression])


def fit_price_model(training: DataFrame) -> PipelineModel:
    """Fit the pipeline on rows with a positive ``list_price``."""
    rows = model_features(training).withColumn("log_price", F.log(F.col("list_price")))
    return price_pipeline().fit(rows)


def estimate_prices(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(model_features(rows))
    return scored.withColumn("estimated_price", F.exp(F.col("log_estimate")))


def underpriced_listings(t: ListingTables, discount: float = DEFAULT_DISCOUNT) -> DataFrame:
    """Every priced property with the model's estimate; flagged when its
    price is at least ``discount`` below the estimate."""
    priced = written_once(priced_properties(t), "priced-properties")
    model = fit_price_model(priced)
    scored = estimate_prices(model, priced)
    ratio = F.col("list_price").cast("double") / F.col("estimated_price")
    return scored.select(
        "property_id", "state", "property_type", "list_price",
        F.round("estimated_price", 2).alias("estimated_price"),
        ratio.alias("price_ratio"),
        (ratio <= F.lit(1.0 - discount)).alias("flagged"))


def list_price_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return underpriced_listings(read_tables(spark, folder))
