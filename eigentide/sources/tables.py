"""The declared schemas of the store's tables. ``ts`` is epoch milliseconds; timestamps are UTC."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, primary key and partition columns."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partitioned_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())


# Write log. For each (tsuid, ts), the row with the highest write_id is current.
POINTS = Table(
    "ts_points",
    dict(
        write_id="bigint",
        tsuid="string",
        ts="bigint",
        val="double",
        written_at="timestamp_ntz",
    ),
)

# Series catalog. tsuid is the internal id and func_id is the user-facing name.
CATALOG = Table(
    "ts_catalog",
    dict(tsuid="string", func_id="string", created_at="timestamp_ntz"),
    ("tsuid",),
)

METADATA = Table(
    "ts_metadata",
    dict(tsuid="string", md_name="string", md_value="string", md_type="string"),
    ("tsuid", "md_name"),
)

# Ordered lists of series. Entry order determines feature order.
LISTS = Table(
    "ts_lists",
    dict(
        list_id="bigint",
        list_name="string",
        entries="array<struct<tsuid: string, func_id: string>>",
    ),
    ("list_id",),
)

REQUESTS = Table(
    "reduction_requests",
    dict(
        request_id="bigint",
        list_id="bigint",
        n_components="int",
        table_name="string",
        fid_pattern="string",
        nb_points_by_chunk="int",
        submitted_at="timestamp_ntz",
    ),
    ("request_id",),
)

# run and request_id identify the reduction that wrote a table, and are null for all other tables.
STORED_TABLES = Table(
    "stored_tables",
    dict(
        table_name="string",
        doc_json="string",
        created_at="timestamp_ntz",
        run="string",
        request_id="bigint",
    ),
    ("table_name",),
)

TABLE_DELETIONS = Table(
    "table_deletions",
    dict(deletion_id="bigint", table_name="string", asked_at="timestamp_ntz"),
    ("deletion_id",),
)

UPLOADS = Table(
    "ts_uploads",
    dict(
        upload_id="bigint",
        func_id="string",
        points="array<struct<ts: bigint, val: double>>",
    ),
    ("upload_id",),
)

METADATA_CHANGES = Table(
    "metadata_changes",
    dict(
        change_id="bigint",
        **METADATA.columns,
        force_update="boolean",
        sent_at="timestamp_ntz",
    ),
)

DELETIONS = Table(
    "ts_deletions",
    dict(deletion_id="bigint", tsuid="string", asked_at="timestamp_ntz"),
    ("deletion_id",),
)

LABELS = Table(
    "list_labels", dict(list_id="bigint", worn="int", fold="string"), ("list_id",)
)

EVENTS = Table("events", dict(ts="timestamp_ntz", event_type="string", value="double"))

EMBEDDINGS = Table(
    "embeddings", dict(vec_id="bigint", embedding="array<double>"), ("vec_id",)
)
