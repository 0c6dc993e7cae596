"""Learned estimates: fair asking price, missing-price fill, and time on market.

Models are trained on the cluster with Spark ML. A brand enters them as a number, its level: the
mean target of its training rows, drawn towards the overall mean when there are few. Any number of
brands works that way, and an unseen one gets the overall mean. Prices are learned on the log
scale, since errors are judged in percent. Train/test splits are a deterministic hash of the
listing URL, so reruns split the same way. Fitted models and brand levels are saved under the work
folder for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import car_brand, car_year, norm_name
from lotline.operators.imputation import column_medians
from lotline.plans.common import has_brand, raw_listings, sightings, states_with_features
from lotline.plans.inventory import link_lifecycle
from lotline.sources import overwrite_table, work_dir
from lotline.sources.storage import stored

MIN_PRICE, MAX_PRICE = 500, 500_000


def hashed_fraction(key: str, buckets: int, chosen: int = 1) -> Column:
    """True for about chosen/buckets of the keys, the same ones on every run."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)) < chosen


#: Rows by which a brand's level is drawn towards the overall mean.
PRIOR_ROWS = 2
FOLDS = 5


class BrandLevels:
    """The level of each brand, learned from ``train`` (``brand`` and a numeric ``target`` column)."""

    def __init__(self, train: DataFrame, target: str, key: str = "car_link"):
        self.target, self.key = target, key
        fold = F.pmod(F.xxhash64(F.lit("fold"), F.col(key)), F.lit(FOLDS)).alias("fold")
        sums = train.select("brand", fold, F.col(target).cast("double").alias("y")).groupBy("brand", "fold")
        self.sums = stored(sums.agg(F.sum("y").alias("total"), F.count("y").alias("rows")), "brand_levels")
        overall = self.sums.agg(F.sum("total"), F.sum("rows")).first()
        self.mean = overall[0] / overall[1] if overall[1] else 0.0

    def _level(self, total: Column, rows: Column) -> Column:
        return (total + PRIOR_ROWS * self.mean) / (rows + PRIOR_ROWS)

    def add(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``brand_level``."""
        levels = self.sums.groupBy("brand").agg(self._level(F.sum("total"), F.sum("rows")).alias("brand_level"))
        joined = rows.join(levels, "brand", "left")
        return joined.withColumn("brand_level", F.coalesce("brand_level", F.lit(self.mean)))

    def add_out_of_fold(self, train: DataFrame) -> DataFrame:
        """Training rows with levels learned without the rows of their own fold, so that a model
        doesn't learn to trust a level that holds the row's own target."""
        others = self.sums.groupBy("brand").agg(F.sum("total").alias("all_total"), F.sum("rows").alias("all_rows"))
        level = self._level(F.col("all_total") - F.col("total"), F.col("all_rows") - F.col("rows"))
        levels = self.sums.join(others, "brand").select("brand", "fold", level.alias("brand_level"))
        fold = F.pmod(F.xxhash64(F.lit("fold"), F.col(self.key)), F.lit(FOLDS))
        return train.withColumn("fold", fold).join(levels, ["brand", "fold"]).drop("fold")


def gbt_pipeline(features: list[str], label: str, **params) -> Pipeline:
    """Boosted trees on numeric features. Missing values must be replaced before."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    settings = {"maxIter": 40, "maxDepth": 5, "stepSize": 0.2, "seed": 7, "maxBins": 64, **params}
    return Pipeline(stages=[assembler, GBTRegressor(featuresCol="features", labelCol=label, **settings)])


def save_model(model: PipelineModel, levels: BrandLevels, spark: SparkSession, name: str) -> str:
    path = work_dir(spark, f"models/{name}")
    model.write().overwrite().save(path)
    overwrite_table(levels.sums, f"{path}-brands")
    return path


def price_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings with brand, year, mileage, stock type and a plausible price."""
    states = states_with_features(spark, tables_dir, ["car_name", "price", "mileage", "stock_type"])
    return states.where(
        has_brand() & F.col("year").isNotNull() & F.col("price").between(MIN_PRICE, MAX_PRICE)
    ).select("car_link", "price", "brand", "year", "mileage", "stock_type")


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fair price for every current listing, learned on about 80% of listings.

    ``in_test`` marks the held-out fifth, whose prices the model never saw.
    """
    rows = price_training_rows(spark, tables_dir).withColumns(
        {
            "in_test": hashed_fraction("car_link", 5),
            "log_price": F.log(F.col("price").cast("double")),
            "miles": F.coalesce(F.col("mileage").cast("double"), F.lit(-1.0)),
            **{kind: (F.col("stock_type") == kind).cast("int") for kind in ("new", "certified")},
        }
    )
    rows = stored(rows.drop("stock_type", "mileage"), "price_rows")
    train = rows.where(~F.col("in_test"))
    levels = BrandLevels(train, "log_price")
    pipeline = gbt_pipeline(["brand_level", "year", "miles", "new", "certified"], "log_price")
    model = pipeline.fit(levels.add_out_of_fold(train))
    save_model(model, levels, spark, "price_model")
    scored = model.transform(levels.add(rows))
    return scored.select("car_link", "price", "in_test", F.exp("prediction").alias("predicted_price"))


def _fill_features(raw: DataFrame) -> DataFrame:
    return raw.withColumns({"brand": car_brand("car_name"), "year": car_year("car_name")})


def _has_features() -> Column:
    return has_brand() & F.col("year").isNotNull() & F.col("mileage").isNotNull()


def fill_prices(
    raw: DataFrame, fit_rows: DataFrame | None = None
) -> tuple[DataFrame, PipelineModel, BrandLevels]:
    """Fill NULL prices of ``raw`` with a model fitted on the present prices of ``fit_rows``
    (default: ``raw`` itself); rows lacking a feature get the median present price."""
    feats = _fill_features(raw)
    train = _fill_features(fit_rows if fit_rows is not None else raw).where(
        _has_features() & (F.col("price") > 0)
    ).withColumn("log_price", F.log(F.col("price").cast("double")))
    levels = BrandLevels(train, "log_price")
    model = gbt_pipeline(["brand_level", "year", "mileage"], "log_price").fit(levels.add_out_of_fold(train))
    median = column_medians(fit_rows if fit_rows is not None else raw, ["price"]).select(
        F.col("price").cast("bigint")
    ).scalar()
    scored = model.transform(levels.add(feats.where(F.col("price").isNull() & _has_features()))).select(
        "car_link", F.greatest(F.round(F.exp("prediction")), F.lit(1.0)).cast("bigint").alias("estimate")
    )
    joined = feats.join(scored, "car_link", "left")
    filled = joined.select(
        *[c for c in raw.columns if c != "price"],
        F.coalesce(F.col("price"), F.col("estimate"), median).alias("price"),
        F.col("price").isNull().alias("filled"),
    )
    return filled.select(*raw.columns, "filled"), model, levels


def model_fill_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw listing table with missing prices filled by a learned estimate."""
    filled, model, levels = fill_prices(raw_listings(spark, tables_dir))
    save_model(model, levels, spark, "fill_price")
    return filled


def fill_quality(spark: SparkSession, tables_dir: str, hidden_buckets: int = 10) -> dict[str, float]:
    """Median absolute percentage error of the learned fill and of the median fill on a
    deterministic tenth of the present prices, hidden before fitting."""
    raw = raw_listings(spark, tables_dir)
    hide = hashed_fraction("car_link", hidden_buckets) & F.col("price").isNotNull()
    masked = raw.withColumn("true_price", F.col("price")).withColumn("hidden", hide)
    masked = masked.withColumn("price", F.when(F.col("hidden"), F.lit(None).cast("bigint")).otherwise(F.col("price")))
    filled, *_ = fill_prices(masked.drop("true_price", "hidden"))
    check = filled.join(masked.select("car_link", "true_price", "hidden"), "car_link").where(F.col("hidden"))
    median = column_medians(masked, ["price"]).first()["price"]
    err = F.abs(F.col("price") - F.col("true_price")) / F.col("true_price")
    base = F.abs(F.lit(int(median)) - F.col("true_price")) / F.col("true_price")
    row = check.where(F.col("true_price") > 0).agg(
        F.percentile(err, F.lit(0.5)).alias("model"), F.percentile(base, F.lit(0.5)).alias("median")
    ).first()
    return {"model": row["model"], "median": row["median"]}


def sell_time_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: its current price, brand, year, mileage, seller and time on market."""
    life = link_lifecycle(sightings(spark, tables_dir)).select("car_link", "ended", "market_days")
    states = states_with_features(spark, tables_dir, ["car_name", "dealer", "price", "mileage"]).select(
        "car_link", "price", F.coalesce("brand", F.lit("")).alias("brand"), "year", "mileage", "name"
    )
    seller_size = states.groupBy("name").agg(F.count("*").alias("seller_listings"))
    rows = states.join(life, "car_link").join(seller_size, "name", "left")
    return rows.withColumn("in_test", hashed_fraction("car_link", 5))


def sell_time_features(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Logarithms of price, mileage and seller size, and the model year, with the training mean for
    missing values."""
    features = {
        "log_price": "ln(1 + greatest(price, 0))",
        "log_miles": "ln(1 + greatest(mileage, 0))",
        "model_year": "cast(year as double)",
        "log_seller": "ln(1 + coalesce(seller_listings, 0))",
    }
    means = train.agg(*[F.avg(F.expr(feature)).alias(name) for name, feature in features.items()]).first()
    return rows.withColumns(
        {name: F.coalesce(F.expr(feature), F.lit(means[name] or 0.0)) for name, feature in features.items()}
    )


def sell_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted days on market for every listing: the time by which half of its like are gone.

    A survival regression (Weibull) learns from ended listings and from those still on the market,
    which are known to take at least as long as they have been there: leaving them out would make
    the market look faster than it is. Features are price, brand, model year, mileage and the
    seller, by its number of listings. ``in_test`` marks the fifth of listings held out from
    training.
    """
    rows = stored(sell_time_rows(spark, tables_dir), "sell_time_rows")
    known = ~F.col("in_test") & F.col("market_days").isNotNull()
    rows = sell_time_features(rows, rows.where(known))
    rows = rows.withColumn("days", F.greatest(F.col("market_days").cast("double"), F.lit(0.01)))
    rows = rows.withColumn("over", F.col("ended").cast("double"))
    train = rows.where(known)
    levels = BrandLevels(train.where("ended"), "days")
    stages = [
        VectorAssembler(inputCols=["brand_level", "log_price", "log_miles", "model_year", "log_seller"], outputCol="features"),
        AFTSurvivalRegression(labelCol="days", censorCol="over", quantileProbabilities=[0.5], quantilesCol="median"),
    ]
    model = Pipeline(stages=stages).fit(levels.add(train))
    save_model(model, levels, spark, "sell_time")
    return model.transform(levels.add(rows)).select(
        "car_link",
        "name",
        "price",
        "ended",
        F.when(F.col("ended"), F.col("market_days")).alias("days_on_market"),
        vector_to_array("median")[0].alias("predicted_days"),
        "in_test",
    )
