"""Resolve conflicting name claims as if the requests had run sequentially.

A request is admitted if no earlier admitted request holds any of its names; a rejected request reserves nothing.
Most requests are resolved in parallel, because the earliest claimant of all its names is admitted regardless of
the other outcomes (Blelloch, Fineman and Shun, 2012). Long dependency chains would need many parallel passes,
so these alternate with sequential passes over a bounded number of the earliest pending requests.
"""

from collections.abc import Iterator
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import exprs, first_match
from eigentide.functions.names import is_valid_table_name, output_name
from eigentide.operators.joins import attach, salted_join, measure, union_by_name
from eigentide.operators.requests import VALID_COUNT_CONDITION, with_list_sizes
from eigentide.settings import SEQUENTIAL_REQUESTS
from eigentide.sources.scratch import checkpoint, scratch_table

# Tables and series have separate namespaces, so each claim is prefixed with its type.
_TABLE, _SERIES = "table:", "series:"


def extract_claims(requests: DataFrame) -> DataFrame:
    """Return (turn, slot, claim) for each requested name. Slot 0 is the table name; the others are pc_ids."""
    slots = requests.where(
        f"{VALID_COUNT_CONDITION} AND {is_valid_table_name('table_name')}"
    ).selectExpr("*", "explode(sequence(0, n_components)) AS slot")
    claim_expr = f"if(slot = 0, '{_TABLE}' || table_name, '{_SERIES}' || {output_name('fid_pattern', 'slot')})"
    return slots.selectExpr(
        "struct(submitted_at, request_id) AS turn", "slot", f"{claim_expr} AS claim"
    )


def resolve_claims(claims: DataFrame) -> DataFrame:
    """Return (claim, holder) for every granted name, where ``holder`` is the admitted request's ``turn``."""
    pending = measure(
        claims.groupBy("turn").agg(F.expr("collect_list(claim) AS claims"))
    )
    granted = [_explode_claims(pending.frame.where("false"))]
    strategies = cycle([_find_unblocked_requests, _resolve_earliest_requests])
    while pending.n_rows:
        admitted = next(strategies)(pending.frame)
        new_grants = measure(_explode_claims(admitted))
        granted.append(new_grants.frame)
        resolved = attach(
            _explode_claims(pending.frame),
            new_grants.select("claim"),
            ["claim"],
            "left_semi",
        )
        pending = measure(
            pending.frame.join(resolved, "turn", "left_anti"), scratch_table
        )
    return union_by_name(*granted).selectExpr("claim", "turn AS holder")


def _explode_claims(requests: DataFrame) -> DataFrame:
    return requests.selectExpr("turn", "explode(claims) AS claim")


def _find_unblocked_requests(pending: DataFrame) -> DataFrame:
    """Return the requests that do not conflict with any earlier pending request."""
    claims = _explode_claims(pending)
    contested = (
        claims.groupBy("claim")
        .agg(*exprs("min(turn) AS front", "count(*) AS n_claims"))
        .where("n_claims > 1")
    )
    blocked = salted_join(claims, contested, "claim", "turn").where("front < turn")
    return pending.join(blocked, "turn", "left_anti")


def _resolve_earliest_requests(pending: DataFrame) -> DataFrame:
    """Process the earliest pending requests in order and return those admitted. Later ones cannot affect them."""

    def admit_sequentially(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reserved_names: set[str] = set()
        for batch in batches:
            admitted_mask = []
            for claims in batch["claims"].to_pylist():
                admitted_mask.append(reserved_names.isdisjoint(claims))
                if admitted_mask[-1]:
                    reserved_names.update(claims)
            yield batch.filter(pa.array(admitted_mask, pa.bool_()))

    earliest = pending.orderBy("turn").limit(
        SEQUENTIAL_REQUESTS.get(pending.sparkSession)
    )
    return (
        earliest.coalesce(1)
        .sortWithinPartitions("turn")
        .mapInArrow(admit_sequentially, pending.schema)
    )


def find_name_conflicts(claims: DataFrame, holders: DataFrame) -> DataFrame:
    """Return ``table_taken``, the conflicting series names ``taken_names``, and ``blocked_by`` per blocked request.

    ``blocked_by`` is the holder of the first conflicting name. A null holder means the name predates all requests.
    """
    blocked = salted_join(claims, holders, "claim", "turn").where(
        "holder IS NULL OR holder < turn"
    )
    series_name = f"if(slot > 0, substring(claim, {len(_SERIES) + 1}), NULL)"
    return blocked.groupBy("turn.request_id").agg(
        *exprs(
            "min(slot) = 0 AS table_taken",
            f"if(max(slot) > 0, sort_array(collect_list({series_name})), NULL) AS taken_names",
            "min_by(holder.request_id, slot) AS blocked_by",
        )
    )


def get_existing_claims(catalog: DataFrame, stored_tables: DataFrame) -> DataFrame:
    """Return claims for the names that exist in the store before any request runs."""
    series_claims = catalog.selectExpr(f"'{_SERIES}' || func_id AS claim")
    return series_claims.union(
        stored_tables.selectExpr(f"'{_TABLE}' || table_name AS claim")
    ).distinct()


def admit_in_order(
    requests: DataFrame, lists: DataFrame, catalog: DataFrame, stored_tables: DataFrame
) -> DataFrame:
    """Return ``status`` and ``blocked_by`` for each request with a valid component count and table name."""
    claims = checkpoint(extract_claims(with_list_sizes(requests, lists)))
    existing = get_existing_claims(catalog, stored_tables)
    eligible = claims.join(
        salted_join(claims, existing, "claim", "turn", "left_semi"), "turn", "left_anti"
    )
    holders = union_by_name(resolve_claims(eligible), existing)
    status_expr = first_match(
        {"table_taken": "table_taken", "name_taken": "taken_names IS NOT NULL"},
        "admitted",
    )
    candidates = claims.where("slot = 0").select("turn.request_id")
    return candidates.join(
        find_name_conflicts(claims, holders), "request_id", "left"
    ).selectExpr("request_id", f"{status_expr} AS status", "blocked_by")
