"""Incrementally maintain each list's declared alignment from the stream of metadata changes."""

from pyspark.sql import DataFrame

from eigentide.operators.alignment import check_declared_alignment
from eigentide.operators.lists import explode_list_entries
from eigentide.operators.metadata import IS_TIMING_ITEM, select_effective_changes
from eigentide.sources.scratch import checkpoint
from eigentide.sources.store import Snapshot, Store, Transaction
from eigentide.sources.tables import LISTS, METADATA, METADATA_CHANGES, Table
from eigentide.streaming.runner import StreamJob
from eigentide.streaming.state import BY_KEY, LiveTable, AffectedKeys

EFFECTIVE_CHANGES = LiveTable(
    "decisive_changes",
    dict(
        tsuid="string",
        md_name="string",
        precedence="struct<forced: boolean, turn: bigint>",
        md_value="string",
    ),
    METADATA.key,
    precedence="precedence",
    partitioned=BY_KEY,
)
WATCHED_LISTS = Table(
    "watched_lists", dict(LISTS.columns, was_aligned="boolean"), LISTS.key
)
ALIGNMENT_STATUS = LiveTable(
    "alignment_status",
    dict(list_id="bigint", was_aligned="boolean", is_aligned="boolean"),
    LISTS.key,
)


class AlignmentStatus(StreamJob):
    """Track each list's alignment under the original metadata and after the changes processed so far.

    A batch revalidates only the lists containing a series with a date or period change in that batch.
    """

    source = METADATA_CHANGES
    arrival_order = "change_id"

    def prepare(self, store: Store) -> None:
        if not store.folders(WATCHED_LISTS):
            with store.transaction() as txn:
                flagged_df = _with_alignment_flag(
                    txn.read(LISTS), txn.read(METADATA), "was_aligned"
                )
                watched_df = txn.replace(WATCHED_LISTS, flagged_df)
                ALIGNMENT_STATUS.upsert(
                    txn, watched_df.selectExpr("*", "was_aligned AS is_aligned")
                )

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        changes_df = EFFECTIVE_CHANGES.upsert(
            txn, select_effective_changes(batch_df.where(IS_TIMING_ITEM))
        )
        watched_df = txn.read(WATCHED_LISTS)
        affected_entries_df = explode_list_entries(watched_df).join(
            changes_df, "tsuid", "left_semi"
        )
        affected_lists_df = checkpoint(
            watched_df.join(affected_entries_df, "list_id", "left_semi")
        )

        series_keys = AffectedKeys(
            txn, explode_list_entries(affected_lists_df), "tsuid"
        )
        stored_df = series_keys.pick(txn.read(METADATA).where(IS_TIMING_ITEM))
        stored_df = stored_df.selectExpr(
            *METADATA.key, "md_value AS stored_value", "true AS existed"
        )
        metadata_df = stored_df.join(
            EFFECTIVE_CHANGES.read(txn, series_keys), list(METADATA.key), "full"
        ).selectExpr(
            *METADATA.key,
            "if(precedence.forced OR existed IS NULL, md_value, stored_value) AS md_value",
        )
        ALIGNMENT_STATUS.upsert(
            txn, _with_alignment_flag(affected_lists_df, metadata_df, "is_aligned")
        )

    def result(self, store: Snapshot) -> DataFrame:
        return ALIGNMENT_STATUS.read(store)


def _with_alignment_flag(
    lists_df: DataFrame, metadata_df: DataFrame, flag_col: str
) -> DataFrame:
    flags_df = check_declared_alignment(lists_df, metadata_df).selectExpr(
        "list_id", f"status = 'aligned' AS {flag_col}"
    )
    return lists_df.join(flags_df, "list_id")
