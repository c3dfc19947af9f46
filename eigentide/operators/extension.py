"""Incrementally extend published component series by projecting new data onto their saved axes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import exprs
from eigentide.operators.assembly import build_list_blocks
from eigentide.operators.joins import attach_to_points, measure
from eigentide.operators.metadata import unpivot_to_metadata
from eigentide.operators.outputs import OUTPUT_SERIES, PUBLISHED_MODELS, series_points
from eigentide.operators.points import append_writes, get_current_points
from eigentide.operators.projection import SCORES_SCHEMA, project
from eigentide.operators.saved_models import SAVED_ENTRIES
from eigentide.sources.scratch import checkpoint
from eigentide.sources.store import Store
from eigentide.sources.tables import METADATA, POINTS


def extend_series(store: Store, models: DataFrame | None = None) -> int:
    """Append scores for complete rows after each model's declared end and return the number of new points.

    ``models`` contains rows of ``PUBLISHED_MODELS`` and defaults to all of them. Models are not refitted and stored
    points are not modified: each row's point is appended once, even if the row arrives late. The end date and point
    count of each extended series are updated. Deleted series are skipped, and nothing is committed without new rows.
    """
    models = store.read(PUBLISHED_MODELS) if models is None else models
    request_fits = models.selectExpr("run", "request_id", "fit_id AS list_id")
    active_series = store.read(OUTPUT_SERIES).join(
        store.read(METADATA), "tsuid", "left_semi"
    )
    outputs = measure(
        active_series.join(request_fits, ["run", "request_id"]).select(
            "list_id", "pc_id", "tsuid", "end_ts"
        )
    )

    # When several requests share a fit, use the model with the most components.
    model_expr = "max_by(struct(tsuids, start_ts, end_ts, centred, mean, scale, axes), size(axes)) AS saved"
    fits = checkpoint(
        models.groupBy(F.col("fit_id").alias("list_id"))
        .agg(F.expr(model_expr))
        .select("list_id", "saved.*")
    )
    lists = fits.selectExpr("list_id", "start_ts", "end_ts", SAVED_ENTRIES)
    saved_models = measure(
        fits.selectExpr("list_id", "struct(centred, mean, scale, axes) AS saved")
    )
    blocks = build_list_blocks(
        store.read(POINTS),
        lists,
        only="ts > end_ts AND ts >= start_ts",
        lookup=saved_models,
    )
    scores = measure(
        blocks.transform(
            [],
            lambda block: project(block, block.saved, block.saved.centred),
            SCORES_SCHEMA,
        )
    )

    # Only previously extended series can already contain any of the new points.
    stored_keys = store.read_changes(POINTS).select("tsuid", "ts")
    last_timestamps = stored_keys.groupBy("tsuid").agg(F.expr("max(ts) AS last_ts"))
    previously_extended = (
        outputs.frame.join(last_timestamps, "tsuid")
        .where("last_ts > end_ts")
        .select("tsuid", "end_ts")
    )
    existing_keys = attach_to_points(stored_keys, previously_extended, ["tsuid"]).where(
        "ts > end_ts"
    )
    new_points = measure(
        series_points(outputs.frame, scores).join(
            existing_keys, ["tsuid", "ts"], "left_anti"
        )
    )
    if new_points.n_rows:
        with store.transaction() as txn:
            extended_ids = (
                append_writes(txn, new_points.frame).select("tsuid").distinct()
            )
            writes = attach_to_points(
                txn.read_changes(POINTS).drop("written_at"),
                extended_ids,
                ["tsuid"],
                "left_semi",
            )
            spans = (
                get_current_points(writes)
                .groupBy("tsuid")
                .agg(*exprs("max(ts) AS end_ts", "count(*) AS nb_points"))
            )
            txn.merge(METADATA, checkpoint(unpivot_to_metadata(spans)))
    return new_points.n_rows
