"""Learned models over the catalogue, trained and applied with Spark ML.

Each job splits rows deterministically by film id (``id % 5 == 0`` is held
out), fits a ``pyspark.ml`` pipeline on the training rows only, saves the
fitted pipeline under the warehouse for reuse, and scores the held-out
rows.  Training is distributed: feature extraction runs in the JVM and the
estimators aggregate gradients or split statistics across partitions.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import year_of_date_text
from cinelake.plans.films import clean_details
from cinelake.session import cut_lineage, run_folder, warehouse_dir
from cinelake.sources.lake import Lake
from cinelake.sources.sinks import publish_table

HOLDOUT_MOD = 5


def category(c) -> F.Column:
    """A categorical value as a non-empty token; NULL and empty text become '(none)'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(c) > 0, c).otherwise(F.lit("(none)"))


def is_holdout(film_id: str) -> F.Column:
    return F.col(film_id) % HOLDOUT_MOD == 0


def save_model(model: PipelineModel, spark: SparkSession, name: str) -> str:
    """Save a new version of a model and record it as the latest; ``load_model`` finds it by name."""
    path = posixpath.join(run_folder(spark, "models"), name)
    model.write().save(path)
    publish_table(spark.createDataFrame([(path,)], "path string"), f"model_{name}", warehouse_dir(spark))
    return path


def load_model(spark: SparkSession, name: str) -> PipelineModel:
    """The latest saved version of a model."""
    return PipelineModel.load(spark.table(f"model_{name}").first()["path"])


# --- rating regression -------------------------------------------------------

def rating_features(clean: DataFrame) -> DataFrame:
    """Attributes of a cleaned film; never vote_average or vote_count.

    Runtime and release year enter with squares (centred, scaled) so a
    linear model can bend; genres enter as a multi-hot set plus the first
    listed genre.
    """
    year = year_of_date_text("data_lancamento").cast("double")
    runtime = F.col("duracao").cast("double")
    return clean.select(
        "id_filme", "nome_filme", "nota",
        F.coalesce(F.transform("genres", lambda g: category(g["name"])), F.array()).alias("genre_names"),
        category(F.get("genres", 0)["name"]).alias("first_genre"),
        F.coalesce(runtime, F.lit(0.0)).alias("runtime"),
        F.coalesce(runtime * runtime / 100.0, F.lit(0.0)).alias("runtime_sq"),
        runtime.isNull().cast("double").alias("runtime_missing"),
        F.coalesce(year - 2000.0, F.lit(0.0)).alias("year_c"),
        F.coalesce((year - 2000.0) * (year - 2000.0) / 10.0, F.lit(0.0)).alias("year_sq"),
        year.isNull().cast("double").alias("year_missing"),
    )


def rating_pipeline() -> Pipeline:
    numeric = ["runtime", "runtime_sq", "runtime_missing", "year_c", "year_sq", "year_missing"]
    return Pipeline(stages=[
        CountVectorizer(inputCol="genre_names", outputCol="genre_vec", binary=True),
        StringIndexer(inputCol="first_genre", outputCol="first_genre_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="first_genre_idx", outputCol="first_genre_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["genre_vec", "first_genre_vec", *numeric], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="nota", regParam=0.01),
    ])


def vote_average_regression(spark: SparkSession, lake: str) -> DataFrame:
    """Predicted vote_average for held-out cleaned films."""
    columns = ["id", "original_title", "imdb_id", "genres", "release_date", "runtime", "vote_average"]
    clean = clean_details(Lake(spark, lake).film_details, columns).where(F.col("nota").isNotNull())
    rows = cut_lineage(rating_features(clean))  # each stage reads them again
    model = rating_pipeline().fit(rows.where(~is_holdout("id_filme")))
    save_model(model, spark, "vote_average_regression")
    scored = model.transform(rows.where(is_holdout("id_filme")))
    return scored.select("id_filme", "nome_filme", F.col("prediction").cast("double").alias("predicted"))


# --- primary genre from synopsis --------------------------------------------

def genre_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_name", outputCol="label", handleInvalid="error"),
        RegexTokenizer(inputCol="sinopse", outputCol="words", pattern=r"(?U)[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001,
                           family="multinomial"),
    ])


def primary_genre_from_overview(spark: SparkSession, lake: str) -> DataFrame:
    """Predicted first genre of held-out films from their synopsis alone."""
    clean = clean_details(Lake(spark, lake).film_details, ["id", "original_title", "imdb_id", "overview", "genres"])
    rows = clean.where(
        (F.length("sinopse") > 0) & (F.size("genres") > 0)
    ).select("id_filme", "nome_filme", "sinopse", F.get("genres", 0)["name"].alias("label_name"))
    rows = cut_lineage(rows)
    model = genre_pipeline().fit(rows.where(~is_holdout("id_filme") & F.col("label_name").isNotNull()))
    save_model(model, spark, "primary_genre_from_overview")
    labels = model.stages[0].labels
    scored = model.transform(rows.where(is_holdout("id_filme")).drop("label_name"))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return named.select("id_filme", "nome_filme", "predicted")


# --- award win scoring -------------------------------------------------------

def film_attributes(details: DataFrame) -> DataFrame:
    """Rating and popularity per film id over all its details rows (partial aggregates)."""
    return details.groupBy(F.col("id").alias("film_id")).agg(
        F.avg("vote_average").alias("rating"),
        F.max("popularity").alias("popularity"),
    )


def labelled_nominations(awards: DataFrame, details: DataFrame) -> DataFrame:
    """Nominations with a true/false flag whose title names exactly one film id."""
    flag = F.lower(F.col("_c6"))
    noms = awards.where(flag.isin("true", "false")).select(
        F.col("_c5").alias("title"), F.col("_c3").alias("category"),
        (flag == "true").cast("double").alias("label"),
    )
    unique_titles = (
        details.where(F.col("original_title").isNotNull())
        .groupBy(F.col("original_title").alias("title"))
        .agg(F.count_distinct("id").alias("n"), F.min("id").alias("film_id"))
        .where(F.col("n") == 1)
        .drop("n")
    )
    return noms.join(unique_titles, on="title", how="inner")


def award_pipeline() -> Pipeline:
    """Logistic regression on the nominated film's rating and popularity.

    Better-rated films win more often; category and genre indicators add
    noise at the size of a nominations file, so they are left out.
    """
    return Pipeline(stages=[
        VectorAssembler(inputCols=["rating", "log_popularity"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ])


def award_win_model(spark: SparkSession, lake: str) -> DataFrame:
    """Chance of winning for held-out nominations, from the nominated film's attributes."""
    src = Lake(spark, lake)
    noms = labelled_nominations(src.award_nominations, src.film_details)
    rows = noms.join(film_attributes(src.film_details), on="film_id", how="left").select(
        "film_id", "category", "title", "label",
        F.coalesce("rating", F.lit(0.0)).alias("rating"),
        F.log1p(F.greatest(F.coalesce("popularity", F.lit(0.0)), F.lit(0.0))).alias("log_popularity"),
    )
    rows = cut_lineage(rows)
    model = award_pipeline().fit(rows.where(~is_holdout("film_id")))
    save_model(model, spark, "award_win_model")
    scored = model.transform(rows.where(is_holdout("film_id")))
    return scored.select(
        "film_id", "category", "title", vector_to_array("probability")[1].alias("score")
    )
