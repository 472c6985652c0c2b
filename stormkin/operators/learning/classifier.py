"""Train a classifier on existing clusters to label airports without a distance matrix.

The model is a nearest-centroid classifier. An airport's feature vector is its delay series,
log-scaled, centred on each hour's mean over all airports, and L2-normalized. The prediction is the
label of the most similar centroid. Features and centroids are DataFrames keyed by hour, so neither
a series nor the model has to fit in one process.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, log1p, max_by, signum, struct

from stormkin.operators.classification.clusters import cluster_members
from stormkin.operators.ranking import number_rows
from stormkin.operators.series import to_points, l2_normalize
from stormkin.operators.spread import explode_buckets
from stormkin.scratch import materialize
from stormkin.side_tables import airport_set, side_table

FOLDS = 5

# Every airport gets a small bias value in this synthetic hour, so it joins to every centroid and
# receives a label even if it shares no real hour with any of them.
_BIAS_HOUR = "always"
_BIAS_VALUE = 1e-3


def _log_scale_series(series: DataFrame) -> DataFrame:
    value = col("value")
    return to_points(series).withColumn("value", signum(value) * log1p(F.abs(value)))


def _compute_deviations(series: DataFrame, baselines: DataFrame) -> DataFrame:
    deviation = (col("value") - col("baseline")).alias("value")
    deviations = (
        _log_scale_series(series)
        .join(baselines, "hour")
        .select("entity", "hour", deviation)
    )
    bias_points = series.select("airport", lit(_BIAS_HOUR), lit(_BIAS_VALUE)).distinct()
    return deviations.filter(F.abs("value") > 1e-12).union(bias_points)


def _predict_labels(
    points: DataFrame, centroids: DataFrame, join_keys: list[str]
) -> DataFrame:
    joined = points.join(centroids.withColumnRenamed("value", "weight"), join_keys)
    scores = joined.groupBy(col("entity").alias("airport"), "label").agg(
        F.round(F.sum(col("value") * col("weight")), 12).alias("score")
    )
    best_label = max_by("label", struct("score", -col("label")))
    return scores.groupBy("airport").agg(best_label.alias("predicted"))


@dataclass(frozen=True)
class CentroidModel:
    """Nearest-centroid model: hourly means in ``baselines``, a ``value`` per label and hour in ``centroids``."""

    baselines: DataFrame
    centroids: DataFrame

    def predict(self, series: DataFrame) -> DataFrame:
        """Return each airport's ``predicted`` label, using only the hours present in the model."""
        return _predict_labels(
            _compute_deviations(series, self.baselines), self.centroids, ["hour"]
        )

    def save(self, path: str) -> None:
        self.baselines.write.parquet(f"{path}/baselines")
        self.centroids.write.parquet(f"{path}/centroids")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CentroidModel":
        return cls(
            *(
                spark.read.parquet(f"{path}/{table}")
                for table in ("baselines", "centroids")
            )
        )


def cross_validate(
    series: DataFrame, clusters: DataFrame
) -> tuple[DataFrame, CentroidModel]:
    """Return held-out predictions for every airport in the series, and the model trained on all labels.

    An airport's ``label`` is the first cluster that lists it. Labelled airports are assigned to folds
    round-robin by code and are ``predicted`` from the other folds; unlabelled airports use the full
    model. The models for all folds are trained in one pass.
    """
    series = materialize(series)
    baselines = materialize(
        _log_scale_series(series).groupBy("hour").agg(avg("value").alias("baseline"))
    )
    features = l2_normalize(materialize(_compute_deviations(series, baselines)))

    airports = airport_set(series).rows
    by_airport = cluster_members(clusters).groupBy(col("member").alias("airport"))
    labelled = by_airport.agg(F.min("cluster_no").alias("label")).join(
        airports, "airport", "left_semi"
    )
    fold = ((col("turn") - 1) % FOLDS).cast("int").alias("fold")
    labels = side_table(
        number_rows(labelled, ["airport"], "turn").select("airport", "label", fold)
    )

    # The model with index FOLDS is the full model, trained on every fold.
    examples = features.join(
        labels.withColumnRenamed("airport", "entity"), "entity", "left"
    )
    train_examples = examples.withColumn("model", explode_buckets(FOLDS + 1)).filter(
        col("model") != col("fold")
    )
    sums = train_examples.groupBy("model", "label", "hour").agg(
        F.sum("value").alias("value")
    )
    centroids = l2_normalize(materialize(sums), ["model", "label"])

    test_examples = examples.select(
        "entity", "hour", "value", coalesce("fold", lit(FOLDS)).alias("model")
    )
    predictions = _predict_labels(test_examples, centroids, ["model", "hour"])
    result = airports.join(labels, "airport", "left").join(
        predictions, "airport", "left"
    )
    return result, CentroidModel(
        baselines, centroids.filter(col("model") == FOLDS).drop("model")
    )
