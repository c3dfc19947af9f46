"""Check whether the series in a list are aligned, using either declared metadata or actual timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import exprs, first_match
from eigentide.operators.lists import get_list_cells, explode_list_entries
from eigentide.operators.metadata import DECLARED_TIMING, parse_timing_items
from eigentide.operators.ordering import add_row_number_by_value
from eigentide.operators.points import SPAN_AGGREGATES

# Maps each mismatch status to the column compared against the list's first entry, in order of precedence.
_MISMATCH_COLUMNS = {
    "start_differs": "start_ts",
    "end_differs": "end_ts",
    "period_differs": "period_ms",
}
TIMING_COLUMNS = tuple(_MISMATCH_COLUMNS.values())


def check_declared_alignment(lists: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each list's ``status``: aligned, empty, or the first failed check of its first failing entry.

    ``pos`` and ``tsuid`` identify that entry. On a mismatch, ``found`` is its value and ``expected`` is the first
    entry's. ``start_ts``, ``end_ts`` and ``period_ms`` are the shared values of an aligned list.
    """
    entries = lists.selectExpr(
        "list_id", "posexplode_outer(entries.tsuid) AS (index, tsuid)"
    )
    declared_timing = (
        entries.join(parse_timing_items(metadata), "tsuid", "left")
        .repartition("list_id")
        .groupBy("list_id", "index", "tsuid")
        .agg(*exprs(*DECLARED_TIMING))
    )
    fields = ", ".join(TIMING_COLUMNS)
    sorted_entries = F.expr(
        f"sort_array(collect_list(struct(index + 1 AS pos, tsuid, status, {fields}))) AS declared"
    )
    invalid = " OR ".join(
        [
            "entry.status != 'ok'",
            *(f"entry.{name} != declared[0].{name}" for name in TIMING_COLUMNS),
        ]
    )
    check_results = (
        declared_timing.groupBy("list_id")
        .agg(sorted_entries)
        .selectExpr(
            "list_id",
            "declared[0] AS head",
            f"get(filter(declared, entry -> {invalid}), 0) AS culprit",
        )
    )

    mismatch_expr = first_match(
        {
            label: f"culprit.{name} != head.{name}"
            for label, name in _MISMATCH_COLUMNS.items()
        }
    )
    status_expr = f"""CASE
        WHEN head.pos IS NULL THEN 'empty'
        WHEN culprit IS NULL THEN 'aligned'
        WHEN culprit.status != 'ok' THEN culprit.status
        ELSE {mismatch_expr}
    END"""

    def mismatched_value_expr(entry: str) -> str:
        cases = " ".join(
            f"WHEN '{label}' THEN {entry}.{name}"
            for label, name in _MISMATCH_COLUMNS.items()
        )
        return f"CASE status {cases} END"

    return check_results.withColumn("status", F.expr(status_expr)).selectExpr(
        "list_id",
        "status",
        "culprit.pos",
        "culprit.tsuid",
        f"{mismatched_value_expr('culprit')} AS found",
        f"{mismatched_value_expr('head')} AS expected",
        *(
            f"if(culprit IS NULL, head.{name}, NULL) AS {name}"
            for name in TIMING_COLUMNS
        ),
    )


def filter_aligned_lists(lists: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the lists declared as aligned, with their shared ``start_ts``, ``end_ts`` and ``period_ms``."""
    aligned = (
        check_declared_alignment(lists, metadata)
        .select("list_id", *TIMING_COLUMNS)
        .where("start_ts IS NOT NULL")
    )
    return lists.join(aligned, "list_id")


def find_aligned_groups(metadata: DataFrame) -> DataFrame:
    """Return each series that shares its declared timing with others, with its group position and the group size."""
    declared_timing = (
        parse_timing_items(metadata).groupBy("tsuid").agg(*exprs(*DECLARED_TIMING))
    )
    numbered = add_row_number_by_value(
        declared_timing.where("status = 'ok'").drop("status"), TIMING_COLUMNS, "tsuid"
    )
    return numbered.where("n_rows > 1").selectExpr(
        "tsuid", *TIMING_COLUMNS, "row_no AS pos", "n_rows AS n_series"
    )


def measure_alignment(log: DataFrame, lists: DataFrame) -> DataFrame:
    """Count each entry's missing and extra timestamps relative to the first entry in its list."""
    in_first_expr = "min(pos) OVER (PARTITION BY list_id, ts) = 1 AS in_first"
    spans = (
        get_list_cells(log, lists)
        .selectExpr("list_id", "pos", "ts", in_first_expr)
        .groupBy("list_id", "pos")
        .agg(*exprs(*SPAN_AGGREGATES, "count_if(in_first) AS n_shared"))
    )
    entries = (
        explode_list_entries(lists)
        .join(spans, ["list_id", "pos"], "left")
        .fillna(0, ["nb_points", "n_shared"])
    )
    return entries.selectExpr(
        "list_id",
        "pos",
        "tsuid",
        "nb_points",
        "start_ts",
        "end_ts",
        "first(nb_points) OVER (PARTITION BY list_id ORDER BY pos) - n_shared AS n_missing",
        "nb_points - n_shared AS n_extra",
    ).selectExpr("*", "nb_points > 0 AND n_missing = 0 AND n_extra = 0 AS aligned")


def check_readiness(log: DataFrame, lists: DataFrame) -> DataFrame:
    """Count each list's complete rows and constant columns, and report whether it is ready for PCA."""
    ts_window = "OVER (PARTITION BY list_id, ts)"
    cells = get_list_cells(log, lists).selectExpr(
        "list_id",
        "pos",
        "val",
        f"count(*) {ts_window} = width AS complete",
        f"min(pos) {ts_window} = pos AS opens",
    )
    column_stats = cells.groupBy("list_id", "pos").agg(
        *exprs(
            "count_if(opens) AS n_opened",
            "count_if(complete) AS n_rows",
            "min(if(complete, val, NULL)) = max(if(complete, val, NULL)) AS constant",
        )
    )
    totals = column_stats.groupBy("list_id").agg(
        *exprs(
            "sum(n_opened) AS n_timestamps",
            "max(n_rows) AS n_rows",
            "int(count_if(constant)) AS n_constant",
        )
    )
    status_expr = first_match(
        {
            "too_few_entries": "n_entries < 2",
            "too_few_rows": "n_rows < 2",
            "no_variance": "n_constant = n_entries",
        },
        "ready",
    )
    list_stats = (
        lists.selectExpr("list_id", "size(entries) AS n_entries")
        .join(totals, "list_id", "left")
        .fillna(0)
    )
    return list_stats.selectExpr("*", f"{status_expr} AS status")
