"""Mergeable second moments of a matrix, and the principal components derived from them.

Moments store a *factor* F such that F'F is the scatter matrix of the centred rows, as in tall-skinny QR
(Demmel, Grigori, Hoemmen and Langou, 2012). Unlike sums of products, a factor stays small when there are few
rows, loses no precision to large offsets, and keeps constant columns exactly zero. It is stored in multiples of
the scale factor ``unit``, which is 1 unless the values are large enough to risk overflow.
"""

import numpy as np

from eigentide.functions.records import Record

MOMENTS_SCHEMA = (
    "n_rows bigint, mean array<double>, factor array<array<double>>, unit double"
)
COMPONENTS_SCHEMA = """n_rows bigint, mean array<double>, scale array<double>,
    eigenvalues array<double>, shares array<double>, axes array<array<double>>"""

# Values within this tolerance are treated as tied when selecting the maximum.
TIE_TOLERANCE = 1e-9

_SAFE_EXPONENT = 200


def compute_scale_factor(values: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Return a power of two (usually 1) that rescales the values exactly so their sum of squares cannot overflow."""
    max_abs = np.fmax.reduce(np.abs(values), axis=axis, initial=0.0)
    return np.ldexp(1.0, np.maximum(0, np.frexp(max_abs)[1] - _SAFE_EXPONENT))


def moments_of(rows: np.ndarray) -> Record:
    if not len(rows):
        return Record(
            n_rows=0,
            mean=np.zeros(rows.shape[1]),
            factor=np.zeros((1, rows.shape[1])),
            unit=1.0,
        )
    unit = compute_scale_factor(rows)
    scaled = rows / unit
    shifted = scaled - scaled[0]
    shifted_mean = shifted.mean(axis=0)
    return Record(
        n_rows=len(rows),
        mean=(scaled[0] + shifted_mean) * unit,
        factor=_compress_factor(shifted - shifted_mean),
        unit=unit,
    )


def merge_moments(left: Record, right: Record) -> Record:
    """Merge the moments of two sets of rows. Row counts may be fractional weights."""
    if not left.n_rows or not right.n_rows:
        return left if left.n_rows else right
    n_rows = left.n_rows + right.n_rows
    unit = max(left.unit, right.unit)
    mean_delta = right.mean / unit - left.mean / unit
    correction = mean_delta * np.sqrt(left.n_rows * right.n_rows / n_rows)
    return Record(
        n_rows=n_rows,
        mean=(left.mean / unit + mean_delta * (right.n_rows / n_rows)) * unit,
        factor=_compress_factor(
            np.vstack(
                [
                    left.factor * (left.unit / unit),
                    right.factor * (right.unit / unit),
                    correction,
                ]
            )
        ),
        unit=unit,
    )


def _compress_factor(factor: np.ndarray) -> np.ndarray:
    """Reduce the factor to a square by QR only if that more than halves it, so many small merges stay cheap."""
    return (
        np.linalg.qr(factor, mode="r") if len(factor) > 2 * factor.shape[1] else factor
    )


def compute_stddevs(moments: Record) -> np.ndarray:
    """Return population standard deviations, which are exactly 0 for constant columns."""
    return (
        np.hypot.reduce(moments.factor, axis=0, initial=0.0)
        / np.sqrt(moments.n_rows)
        * moments.unit
    )


def compute_correlations(moments: Record) -> np.ndarray:
    """Return the Pearson correlation matrix, with NaN where either column is constant."""
    stddevs = compute_stddevs(moments)
    scaled = moments.factor / np.where(stddevs > 0, stddevs / moments.unit, np.nan)
    return np.clip(scaled.T @ scaled / moments.n_rows, -1, 1)


def decompose_covariance(
    moments: Record, n_axes: int = 0, standardise: bool = False
) -> Record | None:
    """Compute all eigenvalues of the sample covariance and its ``n_axes`` leading eigenvectors, as rows.

    If ``standardise`` is set, columns are first divided by their population standard deviation. Returns None for
    zero-variance data. An eigenvalue that overflows a double is infinite, but its explained variance ratio in
    ``shares`` is still correct.
    """
    if not moments.factor.any():
        return None
    n_features = len(moments.mean)
    scale = compute_stddevs(moments) if standardise else np.ones(n_features)
    scale[scale == 0] = 1.0
    unit = 1.0 if standardise else moments.unit
    factor = moments.factor / (scale * (unit / moments.unit))
    if n_axes:
        _, singular_values, axes = np.linalg.svd(
            factor, full_matrices=n_axes > len(factor)
        )
        axes = fix_axis_signs(axes[:n_axes])
    else:
        singular_values = np.linalg.svd(factor, compute_uv=False)
        axes = np.empty((0, n_features))
    singular_values = np.append(
        singular_values, np.zeros(n_features - len(singular_values))
    )
    relative_variances = (singular_values / singular_values[0]) ** 2
    with np.errstate(over="ignore"):
        eigenvalues = (singular_values * unit) ** 2 / (moments.n_rows - 1)
    return Record(
        n_rows=moments.n_rows,
        mean=moments.mean,
        scale=scale,
        eigenvalues=eigenvalues,
        shares=relative_variances / relative_variances.sum(),
        axes=axes,
    )


def fix_axis_signs(axes: np.ndarray) -> np.ndarray:
    """Orient each axis so its largest-magnitude loading is positive, breaking ties by lowest index."""
    magnitudes = np.abs(axes)
    max_indices = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - TIE_TOLERANCE, axis=1
    )
    return axes * np.sign(axes[np.arange(len(axes)), max_indices])[:, None]


def normalise(rows: np.ndarray, model: Record) -> np.ndarray:
    return (rows - model.mean) / model.scale


def squared_residuals(centred: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return each row's squared distance from the subspace spanned by ``axes``."""
    residuals = centred - centred @ axes.T @ axes
    return np.einsum("ij,ij->i", residuals, residuals)


def top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values, largest first, breaking near ties by lowest index."""
    remaining = values.astype(float)
    indices = np.empty(min(k, len(values)), dtype=np.int32)
    for rank in range(len(indices)):
        indices[rank] = np.argmax(remaining >= remaining.max() - TIE_TOLERANCE)
        remaining[indices[rank]] = -np.inf
    return indices
