"""Supervised models on PCA features: predicting one sensor from the others, and classifying equipment wear."""

from fractions import Fraction

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.errors import FitFailed
from eigentide.functions.linalg import decompose_covariance
from eigentide.functions.records import Record, extend
from eigentide.operators.assembly import build_list_blocks
from eigentide.operators.estimators import Components, DistinctRows, Moments, TimeSplit
from eigentide.operators.joins import measure


class ComponentRegression(Moments):
    """Least-squares regression of the first column on the leading components of the other, z-normalised columns.

    Scores are uncorrelated, so each coefficient is computed independently from the moments of the training rows.
    """

    name = "regression"
    model_schema = "mean array<double>, weights array<double>"
    MIN_EIGENVALUE = 1e-9

    def __init__(self, n_components: int):
        self.n_components = n_components

    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        target = total.factor[:, 0]
        predictors = total.factor[:, 1:]
        subspace = decompose_covariance(
            extend(total, mean=total.mean[1:], factor=predictors),
            self.n_components,
            standardise=True,
        )
        if (
            subspace is None
            or subspace.eigenvalues[self.n_components - 1] < self.MIN_EIGENVALUE
        ):
            return None
        projection = subspace.axes / (subspace.scale / total.unit)
        scores = projection @ predictors.T
        coefficients = scores @ target / (scores**2).sum(axis=1)
        return Record(mean=total.mean, weights=coefficients @ projection, done=True)


def predict_first_series(
    log: DataFrame,
    lists: DataFrame,
    n_components: int = 2,
    train_fraction: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Train on the earliest rows of each list and return ``observed`` and ``predicted`` for the held-out rows."""

    def predict(block: Record) -> Record:
        mean = block.regression.mean
        test_mask = block.times > block.split.last_ts
        rows = block.rows[test_mask]
        predicted = mean[0] + (rows[:, 1:] - mean[1:]) @ block.regression.weights
        return Record(
            ts=block.times[test_mask], observed=rows[:, 0], predicted=predicted
        )

    blocks = build_list_blocks(log, lists.where(f"size(entries) > {n_components + 1}"))
    estimators = [
        TimeSplit(train_fraction, min_rows=10),
        ComponentRegression(n_components),
    ]
    schema = "ts array<bigint>, observed array<double>, predicted array<double>"
    predictions = blocks.transform(estimators, predict, schema)
    return predictions.selectExpr(
        "list_id", "inline(arrays_zip(ts, observed, predicted))"
    )


def extract_run_features(log: DataFrame, lists: DataFrame) -> DataFrame:
    """Compute each list's ``features`` and the fraction of z-normalised variance ``unexplained`` by two components.

    Wear weakens the correlation between a unit's sensors, which increases that fraction. It also grows with the
    number of sensors and rows, so the features include the list's size.
    """

    def compute_features(group: Record) -> Record:
        unexplained = group.model.shares[2:].sum()
        features = np.log([unexplained + 1e-3, 1 - 2 / group.width, group.model.n_rows])
        return Record(unexplained=unexplained, features=features)

    blocks = build_list_blocks(log, lists.where("size(entries) >= 3"))
    estimators = [DistinctRows(10), Components(0, standardise=True)]
    runs = blocks.fit(
        estimators, compute_features, "unexplained double, features array<double>"
    )
    return runs.select("list_id", "unexplained", "features")


def score_wear(runs: DataFrame, labels: DataFrame, max_iter: int = 500) -> DataFrame:
    """Predict ``p_worn`` for every run using a logistic regression fitted on the ``train`` fold.

    Falls back to the smoothed base rate unless the training data contains both classes. Raises ``FitFailed`` if
    the regression does not converge within ``max_iter`` iterations.
    """
    fold_labels = labels.selectExpr(
        "list_id", "fold", "if(fold = 'train', double(worn = 1), NULL) AS label"
    )
    labelled = measure(
        runs.join(fold_labels, "list_id", "left"),
        worn="count_if(label = 1)",
        sound="count_if(label = 0)",
    )
    n_positive = labelled.figures["worn"]
    n_negative = labelled.figures["sound"]
    if n_positive and n_negative:
        training_data = labelled.frame.where("label IS NOT NULL").withColumn(
            "features", array_to_vector("features")
        )
        model = LogisticRegression(regParam=0.05, maxIter=max_iter, tol=1e-3).fit(
            training_data
        )
        if model.summary.totalIterations >= max_iter:
            raise FitFailed(f"the wear model has not converged in {max_iter} passes")
        terms = (
            f"{weight}D * features[{index}]"
            for index, weight in enumerate(model.coefficients)
        )
        p_worn = F.expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")
    else:
        p_worn = F.lit((n_positive + 1) / (n_positive + n_negative + 2))
    return labelled.frame.select(
        "list_id", "fold", "unexplained", p_worn.alias("p_worn")
    )
