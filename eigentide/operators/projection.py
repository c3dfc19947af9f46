"""Project rows onto principal components, output scores in long or wide format, and reconstruct series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import exprs
from eigentide.functions.linalg import (
    COMPONENTS_SCHEMA,
    decompose_covariance,
    normalise,
)
from eigentide.functions.records import Record, extend
from eigentide.operators.alignment import filter_aligned_lists
from eigentide.operators.assembly import build_list_blocks
from eigentide.operators.blocks import Blocks
from eigentide.operators.estimators import Components, Moments
from eigentide.operators.joins import join_aggregates
from eigentide.operators.lists import IN_DECLARED_RANGE, explode_list_entries
from eigentide.operators.loading import DEFAULT_CHUNK_INDEX
from eigentide.operators.metadata import get_declared_metrics
from eigentide.operators.models import components_needed
from eigentide.sources.scratch import checkpoint

SCORES_SCHEMA = "times array<bigint>, scores array<array<double>>"


def project(block: Record, model: Record, centre: bool) -> Record:
    """Project a block onto the model's axes, returning its ``times`` and one array of ``scores`` per axis."""
    rows = normalise(block.rows, model) if centre else block.rows
    return Record(times=block.times, scores=model.axes @ rows.T)


def score_blocks(blocks: Blocks, components: Components, centre: bool) -> DataFrame:
    """Return each block's ``times``, with the ``scores`` and explained variance ratio (``shares``) per component."""

    def score_block(block: Record) -> Record:
        return extend(
            project(block, block.model, centre),
            shares=block.model.shares[: len(block.model.axes)],
        )

    return blocks.transform(
        [components], score_block, f"{SCORES_SCHEMA}, shares array<double>"
    )


def to_long_scores(scored: DataFrame, *id_columns: str) -> DataFrame:
    """Explode scored blocks into one row per ``pc_id`` and ``ts``, with ``val`` and ``explained_variance``."""
    series = scored.selectExpr(
        *id_columns, "times", "shares", "posexplode(scores) AS (index, vals)"
    )
    points_expr = "inline(arrays_zip(times, vals)) AS (ts, val)"
    return series.selectExpr(
        *id_columns,
        "index + 1 AS pc_id",
        points_expr,
        "shares[index] AS explained_variance",
    )


def to_wide_scores(scored: DataFrame, n_components: int, *id_columns: str) -> DataFrame:
    """Explode scored blocks into one row per ``ts``, with columns pc_1, pc_2 and so on."""
    score_arrays = ", ".join(f"scores[{index}]" for index in range(n_components))
    aliases = ", ".join(f"pc_{index + 1}" for index in range(n_components))
    return scored.selectExpr(
        *id_columns, f"inline(arrays_zip(times, {score_arrays})) AS (ts, {aliases})"
    )


def compute_aligned_scores(
    log: DataFrame, lists: DataFrame, metadata: DataFrame, n_components: int
) -> DataFrame:
    """Compute uncentred wide-format scores and chunk indices for aligned lists with more entries than components."""
    aligned = filter_aligned_lists(
        lists.where(f"size(entries) > {n_components}"), metadata
    )
    blocks = build_list_blocks(
        log, aligned, only=IN_DECLARED_RANGE, carry=["start_ts", "period_ms"]
    )
    scored = score_blocks(blocks, Components(n_components), centre=False)
    rows = to_wide_scores(scored, n_components, "list_id", "start_ts", "period_ms")
    return rows.selectExpr(
        "list_id", DEFAULT_CHUNK_INDEX, "* EXCEPT (list_id, start_ts, period_ms)"
    )


def compute_pooled_scores(
    log: DataFrame, lists: DataFrame, metadata: DataFrame, n_components: int = 2
) -> DataFrame:
    """Compute centred wide-format scores, fitting one model per pool of lists with the same sequence of metrics."""
    signature_expr = (
        "sha2(to_json(sort_array(collect_list(struct(pos, metric)))), 256) AS signature"
    )
    signatures = checkpoint(
        explode_list_entries(lists.where(f"size(entries) > {n_components}"))
        .join(get_declared_metrics(metadata), "tsuid")
        .groupBy("list_id", "width")
        .agg(*exprs(signature_expr, "count(*) AS n_metrics"))
        .where("n_metrics = width")
    )
    pools = signatures.groupBy("signature").agg(F.expr("min(list_id) AS pool_id"))
    pool_members = join_aggregates(signatures, pools, ["signature"]).select(
        "list_id", "pool_id"
    )
    blocks = build_list_blocks(
        log, lists.join(pool_members, "list_id"), carry=["pool_id"]
    ).regroup("pool_id")
    rows = to_wide_scores(
        score_blocks(blocks, Components(n_components), centre=True),
        n_components,
        "list_id",
        "pool_id",
    )
    return rows.selectExpr("list_id", "ts", "* EXCEPT (list_id, ts)")


class _LeadingComponents(Moments):
    """Fit the fewest standardised components that explain ``percent`` of the variance, always dropping at least one."""

    name = "model"
    model_schema = COMPONENTS_SCHEMA

    def __init__(self, percent: int):
        self.percent = percent

    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        fitted = decompose_covariance(
            total, min(group.width - 1, len(total.factor)), standardise=True
        )
        return fitted and extend(
            fitted,
            axes=fitted.axes[: components_needed(fitted.shares, self.percent)],
            done=True,
        )


def denoise(log: DataFrame, lists: DataFrame, percent: int = 90) -> DataFrame:
    """Reconstruct entries in original units from the standardised components explaining ``percent`` of the variance."""

    def reconstruct_block(block: Record) -> Record:
        model = block.model
        rows = (
            normalise(block.rows, model) @ model.axes.T @ model.axes * model.scale
            + model.mean
        )
        return Record(n_kept=len(model.axes), times=block.times, columns=rows.T)

    reconstructed = build_list_blocks(log, lists.where("size(entries) >= 2")).transform(
        [_LeadingComponents(percent)],
        reconstruct_block,
        "n_kept int, times array<bigint>, columns array<array<double>>",
    )
    series = reconstructed.selectExpr(
        "list_id", "n_kept", "times", "posexplode(columns) AS (index, vals)"
    )
    points = series.selectExpr(
        "list_id",
        "index",
        "n_kept",
        "inline(arrays_zip(times, vals)) AS (ts, denoised)",
    )
    return points.selectExpr(
        "list_id", "index + 1 AS pos", "ts", "n_kept AS n_components", "denoised"
    )
