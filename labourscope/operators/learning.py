"""Spark ML models over coded survey responses.

Each row has a `role`: models are fitted on `train` rows only, score every row, and are evaluated on
`test` rows. Responses are feature-hashed into a fixed-size vector, so no vocabulary is collected
and rows with null or unseen codes are not dropped.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, lit, when

from labourscope.functions.weighted import alias_expressions
from labourscope.sources.workspace import (
    checkpoint,
    run_concurrently,
    scratch_folder,
    write_table,
)

log = logging.getLogger(__name__)

TRAIN = "role = 'train'"
TEST = "role = 'test'"

# A single k-means initialization can converge to a poor local optimum.
_CLUSTERING_STARTS = 3


@dataclass(frozen=True)
class Features:
    """SQL expressions for categorical features (null is a category) and numeric ones (null is 0)."""

    categories: Sequence[str]
    numbers: Sequence[str] = ()
    size: int = 512

    def vectorize(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return `passthrough_cols`, `role`, `label` and `features`, checkpointed for reuse."""
        terms_sql = ", ".join(
            f"hash({index}, {sql})" for index, sql in enumerate(self.categories)
        )
        numeric_exprs = {
            f"number_{index}": f"coalesce({sql}, 0D)"
            for index, sql in enumerate(self.numbers)
        }
        input_df = df.select(
            *passthrough_cols,
            "role",
            "label",
            *alias_expressions(terms=f"array({terms_sql})", **numeric_exprs),
        )
        hashing_tf = HashingTF(
            numFeatures=self.size, inputCol="terms", outputCol="hashed"
        )
        assembler = VectorAssembler(
            inputCols=["hashed", *numeric_exprs], outputCol="features"
        )
        features_df = assembler.transform(hashing_tf.transform(input_df)).withMetadata(
            "features", {}
        )
        return checkpoint(
            features_df.select(*passthrough_cols, "role", "label", "features")
        )


def with_prediction(features_df: DataFrame) -> DataFrame:
    """Add a ridge regression `prediction` of `label`, clipped to the training label range."""
    train_df = features_df.filter(TRAIN)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return features_df.withColumn("prediction", lit(min_label).cast("double")).drop(
            "features"
        )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
    clipped = greatest(lit(min_label), least(lit(max_label), "prediction"))
    return (
        model.transform(features_df).withColumn("prediction", clipped).drop("features")
    )


def _fit_for_scoring(
    estimator: LogisticRegression, train_df: DataFrame
) -> LogisticRegressionModel:
    """Fit the model, then save and reload it to drop its training summary.

    The summary references the session, and a session that has used an `Observation`, as every load
    does, cannot be serialized for the scoring tasks.
    """
    with scratch_folder(train_df.sparkSession) as scratch_dir:
        estimator.fit(train_df).save(f"{scratch_dir}/model")
        return LogisticRegressionModel.load(f"{scratch_dir}/model")


def with_probability(features_df: DataFrame, prior_rows: float) -> DataFrame:
    """Add a logistic regression `probability` of `label` 1, or null if training lacks a class.

    The L2 penalty has the weight of `prior_rows` rows, so regularization weakens as the data grow.
    """
    train_df = features_df.filter(TRAIN)
    row_count, positive_count = train_df.agg(count("*"), F.sum("label")).first()
    if not row_count or positive_count in (0, row_count):
        return features_df.withColumn("probability", lit(None).cast("double")).drop(
            "features"
        )
    estimator = LogisticRegression(
        regParam=prior_rows / row_count, tol=1e-4, maxIter=100
    )
    scored_df = _fit_for_scoring(estimator, train_df).transform(features_df)
    positive_probability = vector_to_array(col("probability"))[1].alias("probability")
    return scored_df.select(*features_df.columns, positive_probability).drop("features")


def regression_quality(scored_df: DataFrame) -> DataFrame:
    """Compute the test mean squared error, with label variance as a constant-model baseline."""
    return scored_df.filter(TEST).agg(
        *alias_expressions(
            test_rows="count(*)",
            mean_squared_error="avg(pow(prediction - label, 2))",
            label_variance="var_pop(label)",
        )
    )


def classification_quality(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC AUC, mean probability and mean label on the test rows."""
    test_df = checkpoint(
        scored_df.filter(f"{TEST} AND probability IS NOT NULL").select(
            "label", "probability"
        )
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = lit(None if test_df.isEmpty() else evaluator.evaluate(test_df)).cast("double")
    return test_df.agg(
        *alias_expressions(
            test_rows="count(*)",
            mean_label="avg(label)",
            mean_probability="avg(probability)",
        ),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )


def report_quality(
    metrics_df: DataFrame, output_dir: str | None, table_name: str
) -> None:
    """Write and log a model's single row of test metrics."""
    log.info(
        "%s: %s",
        table_name,
        write_table(metrics_df, output_dir, table_name).first().asDict(),
    )


def with_segments(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    num_segments: int,
    seed: int,
    num_partitions: int,
) -> DataFrame:
    """Cluster rows on `feature_cols` with k-means and add the cluster ID as `segment`.

    K-means samples its initial centroids per partition, so assignments are reproducible on any
    Spark cluster as long as the rows, `seed` and `num_partitions` are the same.
    """
    sorted_df = df.repartition(num_partitions, key).sortWithinPartitions(key)
    features_df = checkpoint(
        sorted_df.withColumn("features", array_to_vector(array(*feature_cols)))
    )
    # Spark's k-means fails without `k` distinct initial centroids; each init step adds candidates.
    k = min(num_segments, features_df.select(*feature_cols).distinct().count())
    if k < 2:
        return df.withColumn("segment", lit(0))
    make_kmeans = partial(
        KMeans, k=k, initSteps=k, maxIter=100, tol=0.01, predictionCol="segment"
    )
    fit_tasks = [
        partial(make_kmeans(seed=seed + run).fit, features_df)
        for run in range(_CLUSTERING_STARTS)
    ]
    models = run_concurrently(df.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 3))
    return best_model.transform(features_df).drop("features")
