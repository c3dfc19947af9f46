"""Build time series from a raw event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import DAY_MS, exact_mean, is_finite
from eigentide.operators.assembly import build_cell_blocks
from eigentide.operators.blocks import Blocks
from eigentide.operators.joins import attach
from eigentide.operators.ordering import add_row_number_by_value
from eigentide.sources.scratch import checkpoint


def build_daily_event_blocks(events: DataFrame, min_types: int) -> Blocks:
    """Build a matrix of daily means: one column per event type in byte order, one row per UTC day with every type.

    No matrix is produced if the log has fewer than ``min_types`` event types.
    """
    daily_means = checkpoint(
        events.where(
            f"ts IS NOT NULL AND event_type IS NOT NULL AND {is_finite('value')}"
        )
        .groupBy("event_type", F.expr(f"unix_date(date(ts)) * {DAY_MS}L AS ts"))
        .agg(F.expr(f"{exact_mean('value')} AS val"))
    )
    event_types = add_row_number_by_value(
        daily_means.selectExpr("0 AS log_id", "event_type").distinct(),
        ["log_id"],
        "event_type",
    )
    positions = event_types.selectExpr(
        "log_id", "event_type", "int(row_no) AS pos", "int(n_rows) AS width"
    )
    cells = attach(
        daily_means, positions.where(f"width >= {min_types}"), ["event_type"]
    ).drop("event_type")
    return build_cell_blocks(cells, ["log_id"])
