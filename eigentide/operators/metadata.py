"""Key-value series metadata: parse declared dates and periods, and apply changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import (
    exprs,
    first_match,
    parse_integer,
    parse_truncated,
)
from eigentide.functions.names import END_DATE, METRIC, NB_POINTS, PERIOD, START_DATE
from eigentide.operators.points import get_current_points, compute_series_spans
from eigentide.sources.scratch import checkpoint
from eigentide.sources.store import Store
from eigentide.sources.tables import METADATA, METADATA_CHANGES, POINTS, Table

APPLIED_CHANGES = Table(
    "applied_changes",
    dict(tsuid="string", md_name="string", change_id="bigint"),
    METADATA.key,
)
REFUSED_CHANGES = Table(
    "refused_changes", dict(METADATA_CHANGES.columns, reason="string"), ("change_id",)
)
RECOUNTS = Table(
    "metadata_recounts",
    dict(METADATA.columns, declared="string", outcome="string"),
    METADATA.key,
)

IS_TIMING_ITEM = f"md_name IN ('{START_DATE}', '{END_DATE}', '{PERIOD}')"

# Maps each metadata item derived from the data to its md_type and source column.
_DERIVED_ITEMS = {
    START_DATE: ("date", "start_ts"),
    END_DATE: ("date", "end_ts"),
    PERIOD: ("number", "period_ms"),
    NB_POINTS: ("number", "nb_points"),
}

_TIMING_STATUS = first_match(
    {
        "no_dates": f"count_if(md_name IN ('{START_DATE}', '{END_DATE}')) = 0",
        "no_period": f"count_if(md_name = '{PERIOD}') = 0",
        "unreadable": "count(number) < 3",
    },
    "ok",
)

# Aggregates that pivot the ``parse_timing_items`` rows of one series into its declared timing columns.
DECLARED_TIMING = (
    f"max(if(md_name = '{START_DATE}', number, NULL)) AS start_ts",
    f"max(if(md_name = '{END_DATE}', number, NULL)) AS end_ts",
    f"max(if(md_name = '{PERIOD}', number, NULL)) AS period_ms",
    f"{_TIMING_STATUS} AS status",
)


def parse_timing_items(metadata: DataFrame) -> DataFrame:
    """Parse date and period items into (tsuid, md_name, number). ``number`` is null if parsing fails."""
    number_expr = f"if(md_name = '{PERIOD}', {parse_truncated('md_value')}, {parse_integer('md_value')})"
    return metadata.where(IS_TIMING_ITEM).selectExpr(
        "tsuid", "md_name", f"{number_expr} AS number"
    )


def get_declared_periods(metadata: DataFrame) -> DataFrame:
    """Return (tsuid, period_ms) for series that declare a positive period."""
    periods = metadata.where(f"md_name = '{PERIOD}'")
    return periods.selectExpr(
        "tsuid", f"{parse_truncated('md_value')} AS period_ms"
    ).where("period_ms > 0")


def get_declared_metrics(metadata: DataFrame) -> DataFrame:
    """Return (tsuid, metric) for series that declare a metric."""
    return metadata.where(f"md_name = '{METRIC}' AND md_value IS NOT NULL").selectExpr(
        "tsuid", "md_value AS metric"
    )


def describe_series(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return one typed row per registered series, with a status that flags missing or unparseable metadata."""
    grouped_timing = catalog.join(
        parse_timing_items(metadata), "tsuid", "left"
    ).groupBy("tsuid", "func_id")
    summary = grouped_timing.agg(*exprs(*DECLARED_TIMING)).join(
        get_declared_metrics(metadata), "tsuid", "left"
    )
    return summary.select(
        "tsuid", "func_id", "start_ts", "end_ts", "period_ms", "metric", "status"
    )


def unpivot_to_metadata(series: DataFrame) -> DataFrame:
    """Unpivot whichever of start_ts, end_ts, period_ms and nb_points are present into metadata rows per tsuid."""
    stack_args = [
        f"'{name}', string({column}), '{md_type}'"
        for name, (md_type, column) in _DERIVED_ITEMS.items()
        if column in series.columns
    ]
    return series.selectExpr(
        "tsuid",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (md_name, md_value, md_type)",
    )


def select_effective_changes(changes: DataFrame) -> DataFrame:
    """Select one change per item: the latest forced change, or the earliest change if none is forced.

    ``precedence`` encodes this ordering, so results from separate batches of changes can be combined.
    """
    ranked = changes.withColumn(
        "forced", F.expr("coalesce(force_update, false)")
    ).withColumn(
        "precedence",
        F.expr("struct(forced, if(forced, change_id, ~change_id) AS turn)"),
    )
    top_change_expr = "max(struct(precedence, change_id, md_value, md_type)) AS winner"
    selected = ranked.groupBy(*METADATA.key).agg(
        *exprs(top_change_expr, "min(change_id) AS first_change_id")
    )
    return selected.select(*METADATA.key, "winner.*", "first_change_id")


def apply_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Upsert changes as if in change_id order. Any change can insert an item, but only a forced one can update it.

    Returns the stored items with the last ``change_id`` applied to each. Rejected changes are written to
    ``REFUSED_CHANGES``.
    """
    keys = list(METADATA.key)
    existing = store.read(METADATA).selectExpr(*keys, "true AS existed")
    candidates = checkpoint(
        select_effective_changes(changes).join(existing, keys, "left")
    )
    upserts = candidates.where("precedence.forced OR existed IS NULL")
    unforced = changes.where("force_update IS NOT TRUE").distinct()
    rejected = (
        unforced.join(candidates.select(*keys, "existed", "first_change_id"), keys)
        .where("existed OR change_id > first_change_id")
        .selectExpr("*", "'the item exists and the change is not forced' AS reason")
    )
    with store.transaction() as txn:
        txn.concurrently(
            lambda: txn.merge(METADATA, upserts),
            lambda: txn.merge(APPLIED_CHANGES, upserts),
            lambda: txn.replace(REFUSED_CHANGES, rejected),
        )
    return store.read(METADATA).join(store.read(APPLIED_CHANGES), keys, "left")


def refresh_span_metadata(store: Store) -> DataFrame:
    """Recompute each series' start, end and point count, and upsert metadata items that are missing or incorrect."""
    actual = unpivot_to_metadata(
        compute_series_spans(get_current_points(store.read(POINTS)))
    )
    declared = store.read(METADATA).where(
        f"md_name IN ('{START_DATE}', '{END_DATE}', '{NB_POINTS}')"
    )
    declared = declared.selectExpr(
        *METADATA.key, "md_value AS declared", "true AS existed"
    )
    outcome_expr = first_match(
        {"created": "existed IS NULL", "confirmed": "trim(declared) = md_value"},
        "corrected",
    )
    compared = actual.join(declared, list(METADATA.key), "left").selectExpr(
        "*", f"{outcome_expr} AS outcome"
    )
    with store.transaction() as txn:
        report = txn.replace(RECOUNTS, compared)
        txn.merge(METADATA, report.where("outcome != 'confirmed'"))
    return report.selectExpr(
        *METADATA.key, "bigint(md_value) AS measured", "declared", "outcome"
    )
