"""PCA on a table of precomputed feature vectors. Uses Spark ML, since there is only one model to fit."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.errors import BadArgumentValue
from eigentide.functions.expressions import exprs, is_finite
from eigentide.functions.linalg import fix_axis_signs

# Maximum vector length for which Spark ML can compute a covariance matrix.
MAX_VECTOR_LENGTH = 65_535


class UsableVectors(NamedTuple):
    rows: DataFrame
    n_rows: int
    length: int


@dataclass(frozen=True)
class VectorModel:
    """A fitted ``PCAModel`` with the library's sign convention applied. Scores are relative to ``origin``."""

    pca: PCAModel
    origin: np.ndarray

    @property
    def axes(self) -> np.ndarray:
        """The components as rows, each with its largest loading positive."""
        return fix_axis_signs(self.pca.pc.toArray().T)

    @property
    def shares(self) -> np.ndarray:
        return self.pca.explainedVariance.toArray()

    def project(self, vectors: DataFrame, column: str) -> DataFrame:
        """Return one row per vector and ``pc_id`` with its ``score`` and ``explained_variance``."""
        signs = np.sign((self.axes * self.pca.pc.toArray().T).sum(axis=1))
        projected = self.pca.transform(
            vectors.withColumn("features", array_to_vector(column))
        )
        components = F.arrays_zip(
            vector_to_array("projected").alias("raw"),
            F.lit(signs.tolist()).alias("sign"),
            F.lit((self.axes @ self.origin).tolist()).alias("shift"),
            F.lit(self.shares.tolist()).alias("share"),
        )
        passthrough_cols = [name for name in vectors.columns if name != column]
        return projected.select(
            *passthrough_cols, F.posexplode(components).alias("index", "part")
        ).selectExpr(
            *passthrough_cols,
            "index + 1 AS pc_id",
            "part.raw * part.sign - part.shift AS score",
            "part.share AS explained_variance",
        )


def fit_vectors(
    vectors: DataFrame, column: str, n_components: int, centre: bool = False
) -> VectorModel:
    """Fit PCA on an array column of finite, equal-length vectors. With ``centre``, scores have zero mean."""
    features = vectors.select(array_to_vector(column).alias("features"))
    pca = PCA(k=n_components, inputCol="features", outputCol="projected").fit(features)
    if centre:
        return VectorModel(
            pca,
            features.select(Summarizer.mean(F.col("features"))).first()[0].toArray(),
        )
    return VectorModel(pca, np.zeros(pca.pc.numRows))


def usable_vectors(vectors: DataFrame, column: str) -> UsableVectors:
    """Select the finite vectors of the most frequent length, breaking ties in favour of the longer length.

    Raises ``BadArgumentValue`` if they are too long for an exact fit, or if fewer than two are distinct.
    """
    finite_vectors = vectors.where(f"forall({column}, x -> {is_finite('x')})")
    length_stats = finite_vectors.groupBy(F.expr(f"size({column}) AS length")).agg(
        *exprs("count(*) AS uses", f"min({column}) != max({column}) AS varies")
    )
    most_common = length_stats.orderBy("uses", "length", ascending=False).first()
    if most_common and most_common.length > MAX_VECTOR_LENGTH:
        cause = f"the vectors have {most_common.length} elements, but an exact fit takes {MAX_VECTOR_LENGTH} at most"
        raise BadArgumentValue("too_wide", cause)
    if most_common is None or not most_common.varies:
        raise BadArgumentValue(
            "no_variance", "there are fewer than two distinct usable vectors"
        )
    return UsableVectors(
        finite_vectors.where(f"size({column}) = {most_common.length}"),
        most_common.uses,
        most_common.length,
    )


def reduce_vectors(vectors: DataFrame, column: str, n_components: int) -> DataFrame:
    """Fit PCA on the ``usable_vectors`` and project them onto the components.

    The result is empty if their length does not exceed ``n_components`` or all of them are equal.
    """
    try:
        usable = usable_vectors(vectors, column)
        if usable.length > n_components:
            return fit_vectors(usable.rows, column, n_components).project(
                usable.rows, column
            )
    except BadArgumentValue as error:
        if error.status != "no_variance":
            raise
    columns = (
        "int(NULL) AS pc_id",
        "double(NULL) AS score",
        "double(NULL) AS explained_variance",
    )
    return vectors.drop(column).where("false").selectExpr("*", *columns)
