"""Models over the stone table, trained and scored with Spark ML.

Training, scoring and the accuracy figures are distributed Spark jobs;
fitted models are saved under the run folder and loaded back for scoring,
as a scheduled job would do.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STONE_COLUMNS = ("carat", "cut", "color", "clarity", "depth", "table_pct", "price", "x", "y", "z")
GRADE_COLUMNS = ("cut", "color", "clarity")
# The five canonical cut grades, worst to best.
CUT_GRADES = ("Fair", "Good", "Very Good", "Premium", "Ideal")


def _split(df: DataFrame, seed: int, train_percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Training and test rows by a hash of the row, so equal rows fall on one side."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(100))
    return df.where(draw < train_percent), df.where(draw >= train_percent)


def price_model(stock: DataFrame, model_dir: str, seed: int = 42) -> DataFrame:
    """Fit log(price) on weight, grades and proportions; R^2 on held-out rows.

    Rows with any null column are left out; a price of 0 or less ends the
    job, as it has no logarithm.  Grades are one-hot encoded as
    stored; log(carat) joins the raw measures because price grows as a
    power of weight.  The fitted pipeline is saved to ``model_dir`` and the
    test rows are scored with the reloaded model.
    """
    usable = stock.dropna(subset=list(STONE_COLUMNS)).select(
        *STONE_COLUMNS,
        F.when(F.col("price") > 0, F.log("price")).otherwise(
            F.raise_error(F.lit("a stone's price is not above 0"))).alias("label"),
        F.log(F.greatest(F.col("carat"), F.lit(1e-6))).alias("log_carat"),
    )
    train, test = _split(usable, seed)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in GRADE_COLUMNS]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in GRADE_COLUMNS],
                            outputCols=[f"{c}_v" for c in GRADE_COLUMNS], handleInvalid="keep")
    numeric = ["carat", "log_carat", "depth", "table_pct", "x", "y", "z"]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_v" for c in GRADE_COLUMNS], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=50)
    train.persist()
    Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train).write().overwrite().save(model_dir)
    n_train, n_test = train.count(), test.count()
    train.unpersist()
    scored = PipelineModel.load(model_dir).transform(test)
    r2 = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="r2").evaluate(scored)
    return stock.sparkSession.createDataFrame(
        [(n_train, n_test, float(r2))], "n_train bigint, n_test bigint, r2_log_price double")


def cut_model(stock: DataFrame, model_dir: str, seed: int = 42) -> DataFrame:
    """Classify the cut grade from proportions; held-out accuracy and majority share."""
    features = ["depth", "table_pct", "carat", "x", "y", "z"]
    labelled = stock.where(F.col("cut").isin(*CUT_GRADES)).dropna(subset=features).select("cut", *features)
    train, test = _split(labelled, seed)
    indexer = StringIndexer(inputCol="cut", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=20,
                                    maxDepth=8, seed=seed)
    train.persist()
    Pipeline(stages=[indexer, assembler, forest]).fit(train).write().overwrite().save(model_dir)
    n_train = train.count()
    train.unpersist()
    scored = PipelineModel.load(model_dir).transform(test)
    accuracy = MulticlassClassificationEvaluator(
        labelCol="label", predictionCol="prediction", metricName="accuracy"
    ).evaluate(scored)
    per_label = test.groupBy("cut").agg(F.count(F.lit(1)).alias("k"))
    return per_label.agg(
        F.sum("k").alias("n_test"), F.max("k").alias("_top")
    ).select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint").alias("n_test"),
        F.lit(float(accuracy)).alias("accuracy"),
        (F.col("_top") / F.col("n_test")).alias("majority_share"),
    )


def weight_price_clusters(stock: DataFrame, k: int = 5, seed: int = 42,
                          max_iter: int = 300) -> DataFrame:
    """k-means over (carat, price), each scaled by its standard deviation.

    Runs Lloyd iterations to a fixed point (tolerance 0), then takes every
    center as the mean of its assigned points in original units and numbers
    clusters by increasing center carat. Fails if the centers still move after ``max_iter`` iterations.
    """
    points = stock.where(F.col("price").isNotNull()).select("carat", F.col("price").cast("double").alias("price"))
    sd = points.agg(F.stddev("carat").alias("sc"), F.stddev("price").alias("sp")).first()
    sc = float(sd["sc"] or 1.0) or 1.0
    sp = float(sd["sp"] or 1.0) or 1.0
    scaled = VectorAssembler(inputCols=["_c", "_p"], outputCol="features").transform(
        points.withColumn("_c", F.col("carat") / sc).withColumn("_p", F.col("price") / sp)
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(scaled)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means was still moving after {max_iter} iterations; raise max_iter")
    assigned = model.transform(scaled)
    centers = assigned.groupBy("prediction").agg(
        F.avg("carat").alias("center_carat"),
        F.avg("price").alias("center_price"),
        F.count(F.lit(1)).alias("n"),
    )
    w = Window.orderBy("center_carat", "prediction")
    return centers.select(
        (F.row_number().over(w) - 1).cast("int").alias("cluster"), "center_carat", "center_price", "n"
    )
