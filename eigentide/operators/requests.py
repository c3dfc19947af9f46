"""Validate reduction requests in bulk, applying checks in a fixed order before any computation or write."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import first_match
from eigentide.functions.names import (
    TABLE_NAME_PATTERN,
    is_valid_table_name,
    output_name,
)
from eigentide.operators.alignment import TIMING_COLUMNS, check_declared_alignment
from eigentide.operators.joins import salted_join, join_aggregates
from eigentide.operators.lists import get_registered_ids

VALID_COUNT_CONDITION = "n_components >= 1 AND n_components < width"


@dataclass(frozen=True)
class ValidationCheck:
    """A request validation rule: status code, error class, and SQL for the failure condition and error message."""

    status: str
    error_class: str
    fails: str
    cause: str


# Argument checks. Order matters: a request is rejected with the first check it fails.
ALL_CHECKS = (
    ValidationCheck(
        "no_list",
        "TypeError",
        "width IS NULL",
        "'the request names no known list of series'",
    ),
    ValidationCheck(
        "empty_list", "ValueError", "width = 0", "'the list of series is empty'"
    ),
    ValidationCheck(
        "no_tsuid",
        "ValueError",
        "blank_pos > 0",
        "printf('entry %d of the list has no tsuid', blank_pos)",
    ),
    ValidationCheck(
        "count_missing",
        "TypeError",
        "n_components IS NULL",
        "'n_components must be given as an integer'",
    ),
    ValidationCheck(
        "count_low",
        "ValueError",
        "n_components < 1",
        "'n_components must be at least 1'",
    ),
    ValidationCheck(
        "count_high",
        "ValueError",
        "n_components >= width",
        "printf('n_components must be below the number of series, %d', width)",
    ),
    ValidationCheck(
        "table_missing",
        "TypeError",
        "table_name IS NULL",
        "'table_name must be given as text'",
    ),
    ValidationCheck(
        "table_malformed",
        "ValueError",
        f"NOT {is_valid_table_name('table_name')}",
        f"""printf('table name "%s" does not match {TABLE_NAME_PATTERN}', table_name)""",
    ),
    ValidationCheck(
        "table_exists",
        "ValueError",
        "table_taken",
        "printf('table %s exists already', table_name)",
    ),
    ValidationCheck(
        "chunk_invalid",
        "TypeError",
        "nb_points_by_chunk < 1",
        "'nb_points_by_chunk must be a positive integer'",
    ),
    ValidationCheck(
        "name_taken",
        "NameError",
        "taken_names IS NOT NULL",
        "'these output names exist already: ' || array_join(taken_names, ', ')",
    ),
)


def _select_checks(*statuses: str) -> tuple[ValidationCheck, ...]:
    return tuple(check for check in ALL_CHECKS if check.status in statuses)


# Subsets for jobs that do not use the table name or the output names.
_COUNT_STATUSES = (
    "no_list",
    "empty_list",
    "no_tsuid",
    "count_missing",
    "count_low",
    "count_high",
)
COUNT_CHECKS = _select_checks(*_COUNT_STATUSES)
TABLE_CHECKS = _select_checks(
    *_COUNT_STATUSES, "table_missing", "table_malformed", "table_exists"
)
SERIES_CHECKS = _select_checks(*_COUNT_STATUSES, "name_taken")


def with_list_sizes(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Add ``width`` (the list length) and ``blank_pos`` (the position of the first null tsuid, or 0 if none)."""
    blank_pos = "array_position(transform(entries, entry -> entry.tsuid IS NULL), true) AS blank_pos"
    return requests.join(
        lists.selectExpr("list_id", "size(entries) AS width", blank_pos),
        "list_id",
        "left",
    )


def with_output_names(requests: DataFrame) -> DataFrame:
    """Explode requests with a valid component count into one row per ``pc_id``, with output name ``func_id``."""
    components = requests.where(VALID_COUNT_CONDITION).selectExpr(
        "*", "explode(sequence(1, n_components)) AS pc_id"
    )
    return components.withColumn("func_id", F.expr(output_name("fid_pattern", "pc_id")))


def find_name_conflicts(
    requests: DataFrame, lists: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each requested output name with its request count and any existing series that uses it."""
    output_names = with_output_names(with_list_sizes(requests, lists)).select(
        "request_id", "pc_id", "func_id"
    )
    request_counts = output_names.groupBy("func_id").agg(
        F.expr("count(*) AS n_requests")
    )
    name_usage = request_counts.join(
        get_registered_ids(catalog, "taken_by"), "func_id", "left"
    )
    joined = salted_join(output_names, name_usage, "func_id", "request_id")
    return joined.select("request_id", "pc_id", "func_id", "taken_by", "n_requests")


def look_up_arguments(
    requests: DataFrame,
    lists: DataFrame,
    catalog: DataFrame,
    tables: DataFrame,
    checks: Sequence[ValidationCheck] = ALL_CHECKS,
) -> DataFrame:
    """Add the list's size and, if the checks need them, ``table_taken`` and the array ``taken_names``."""
    statuses = {check.status for check in checks}
    enriched = with_sizes = with_list_sizes(requests, lists)
    if "table_exists" in statuses:
        existing = tables.selectExpr("table_name", "true AS table_taken").distinct()
        enriched = join_aggregates(enriched, existing, ["table_name"], "left")
    if "name_taken" in statuses:
        existing = salted_join(
            with_output_names(with_sizes),
            catalog.select("func_id"),
            "func_id",
            "request_id",
            "left_semi",
        )
        conflicts = existing.groupBy("request_id").agg(
            F.expr("sort_array(collect_set(func_id)) AS taken_names")
        )
        enriched = enriched.join(conflicts, "request_id", "left")
    return enriched


def validate_requests(
    enriched_requests: DataFrame, checks: Sequence[ValidationCheck] = ALL_CHECKS
) -> DataFrame:
    """Add the first failed check's ``status``, ``error_class`` and ``cause``; the status is ``ok`` if all pass."""
    status = first_match({check.status: check.fails for check in checks}, "ok")
    error_class = " ".join(
        f"WHEN '{check.status}' THEN '{check.error_class}'" for check in checks
    )
    cause = " ".join(f"WHEN '{check.status}' THEN {check.cause}" for check in checks)
    return enriched_requests.withColumn("status", F.expr(status)).withColumns(
        {
            "error_class": F.expr(f"CASE status {error_class} END"),
            "cause": F.expr(f"CASE status {cause} END"),
        }
    )


def _make_alignment_check(status: str, message: str) -> ValidationCheck:
    cause = f"printf('series %s (entry %d) {message}', culprit, culprit_pos, found, expected)"
    return ValidationCheck(status, "ValueError", f"alignment = '{status}'", cause)


# Checks on the columns added by ``look_up_alignment``. These run after the argument checks.
ALIGNMENT_CHECKS = (
    _make_alignment_check("no_dates", "declares neither a start nor an end date"),
    _make_alignment_check("no_period", "declares no period"),
    _make_alignment_check("unreadable", "has a missing or unreadable date or period"),
    _make_alignment_check("start_differs", "starts at %d, but the first series at %d"),
    _make_alignment_check("end_differs", "ends at %d, but the first series at %d"),
    _make_alignment_check("period_differs", "has period %d, but the first series %d"),
)


def look_up_alignment(
    requests: DataFrame, lists: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Add the declared ``alignment`` status of each request's list, with the offending series or shared timing."""
    alignment_results = check_declared_alignment(lists, metadata).selectExpr(
        "list_id",
        "status AS alignment",
        "tsuid AS culprit",
        "pos AS culprit_pos",
        "found",
        "expected",
        *TIMING_COLUMNS,
    )
    return join_aggregates(requests, alignment_results, ["list_id"], "left")
