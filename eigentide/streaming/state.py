"""Keyed state tables that are upserted once per micro-batch and read with partition pruning on the affected keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import DAY_MS, bucket_start, exprs
from eigentide.functions.packs import latest, pack, unpack
from eigentide.operators.joins import attach, measure
from eigentide.settings import BUCKET_MILLIS, STATE_BUCKETS, STATE_PERIOD_DAYS
from eigentide.sources import files
from eigentide.sources.store import Snapshot, Transaction
from eigentide.sources.tables import Table

DAY_OF_TS = f"{bucket_start('ts', DAY_MS)} AS day_ts"

# Partition columns for tables that are looked up by key, or by key and day.
BY_KEY = ("bucket",)
BY_KEY_AND_DAY = ("bucket", "period")

# Period numbers wrap modulo this value, so the partition count stays bounded even with corrupt timestamps.
_PERIOD_PARTITIONS = 256

# Target on-disk bytes per task when deduplicating a table keyed by timestamp.
_BYTES_PER_TASK = 8 << 20

_WRITE_COLUMNS = ("ts", "write_id", "val")
WRITE_SCHEMA = "ts bigint, write_id bigint, val double"


def _get_partition_exprs(draft: Transaction, key: str, by_day: bool) -> dict[str, str]:
    """Return SQL for each partition column. A store pins its partitioning on first use and ignores later settings."""
    default_buckets = STATE_BUCKETS.get(draft.spark) or -(
        -draft.spark.sparkContext.defaultParallelism // 4
    )
    n_buckets = draft.marks.setdefault("state_buckets", default_buckets)
    period_ms = (
        draft.marks.setdefault("state_period_days", STATE_PERIOD_DAYS.get(draft.spark))
        * DAY_MS
    )
    bucket = {"bucket": f"int(pmod(xxhash64({key}), {n_buckets}))"}
    return (
        {
            **bucket,
            "period": f"int(pmod(day_ts div {period_ms}L, {_PERIOD_PARTITIONS}))",
        }
        if by_day
        else bucket
    )


def _repartition_for_write(
    draft: Transaction, key: str, partitioned: Sequence[str], rows: DataFrame
) -> DataFrame:
    """Add the partition columns and rebalance so that each partition is written as a few evenly sized files."""
    if not partitioned:
        return rows
    partition_exprs = _get_partition_exprs(draft, key, "period" in partitioned)
    return rows.withColumns(
        {name: F.expr(sql) for name, sql in partition_exprs.items()}
    ).hint("rebalance", *partition_exprs)


class AffectedKeys:
    """The distinct key values in a set of changes. The first key column is the bucketing column."""

    def __init__(self, draft: Transaction, changes: DataFrame, *keys: str):
        self.keys = keys
        partition_exprs = _get_partition_exprs(draft, keys[0], "day_ts" in keys)
        ids_sql = f"collect_set({_PERIOD_PARTITIONS} * {partition_exprs['bucket']} + {partition_exprs.get('period', 0)})"
        self._values = measure(changes.select(*keys).distinct(), partitions=ids_sql)

    @property
    def frame(self) -> DataFrame:
        return self._values.frame

    @property
    def in_partitions(self) -> str:
        """A SQL predicate that prunes a scan to the partitions that can contain the affected keys."""
        partition_ids = (
            ", ".join(map(str, self._values.figures["partitions"])) or "NULL"
        )
        return f"{_PERIOD_PARTITIONS} * bucket + {'period' if 'day_ts' in self.keys else 0} IN ({partition_ids})"

    def pick(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the affected keys with a left semi join."""
        return attach(rows, self._values, self.keys, "left_semi")


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table in a store: upserts are appended, then deduplicated by key at read time.

    For each key, the row with the highest ``precedence`` is kept, which by default is the latest upsert. Tables that
    micro-batches read back are ``partitioned`` by a hash bucket of the first key column, and by the period of
    ``day_ts`` if they are read by day. With ``whole_days``, an upsert must contain every ``ts`` seen so far for each
    combination of first key column and day that it includes.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    precedence: str = "version"
    partitioned: tuple[str, ...] = ()
    whole_days: bool = False

    @property
    def stored(self) -> Table:
        columns = dict(
            self.columns,
            version="bigint",
            removed="boolean",
            **dict.fromkeys(self.partitioned, "int"),
        )
        return Table(self.name, columns, self.key, self.partitioned)

    def upsert(
        self, draft: Transaction, rows: DataFrame, remove_if: str = "false"
    ) -> DataFrame:
        """Upsert rows with unique keys and return them as stored. Rows matching ``remove_if`` become tombstones."""
        versioned_df = rows.withColumns(
            {"version": F.lit(draft.version), "removed": F.expr(remove_if)}
        )
        repartition = partial(
            _repartition_for_write, draft, self.key[0], self.partitioned
        )
        return draft.append(
            self.stored,
            repartition(versioned_df),
            tidy=lambda df: repartition(self._resolve(df)),
        )

    def read(
        self,
        snapshot: Snapshot,
        affected_keys: AffectedKeys | None = None,
        grouped_by: Sequence[str] = (),
        **derived: str,
    ) -> DataFrame:
        """Return the current rows, optionally filtered to ``affected_keys``.

        ``grouped_by`` lists the key columns that the caller will group by, so that deduplication and grouping share
        one shuffle. It may also include ``derived`` columns, which are SQL expressions over the key columns and are
        added to the result.
        """
        rows = self.scan(snapshot, affected_keys).selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in derived.items())
        )
        needs_dedup = len(snapshot.folders(self.stored)) > 1
        if needs_dedup and self.whole_days:
            rows = self._latest_days(rows)
        elif needs_dedup:
            rows = self._resolve(
                (
                    rows.repartition(*grouped_by)
                    if grouped_by
                    else self._dealt(snapshot, rows)
                ),
                *derived,
            )
        return rows.where("NOT removed").select(*self.columns, *derived)

    def scan(
        self, snapshot: Snapshot, affected_keys: AffectedKeys | None = None
    ) -> DataFrame:
        """Like ``read``, but without the deduplication shuffle, so superseded rows and tombstones are included."""
        rows = snapshot.read(self.stored)
        if affected_keys is None:
            return rows
        return affected_keys.pick(
            rows.where(affected_keys.in_partitions) if self.partitioned else rows
        )

    def _latest_days(self, rows: DataFrame) -> DataFrame:
        """Drop stale versions of each day. Rows are not shuffled as long as the stale versions can be broadcast."""
        dated_df = rows.selectExpr("*", DAY_OF_TS)
        day_key = [self.key[0], "day_ts"]
        days_df = (
            dated_df.select(*day_key, "version")
            .distinct()
            .groupBy(*day_key)
            .agg(F.expr("collect_list(version) AS versions"))
        )
        stale_df = days_df.selectExpr(
            *day_key, "explode(array_remove(versions, array_max(versions))) AS version"
        )
        return attach(dated_df, stale_df, [*day_key, "version"], "left_anti")

    def _dealt(self, snapshot: Snapshot, rows: DataFrame) -> DataFrame:
        """Repartition timestamp-keyed rows based on table size. They rarely change, so skip map-side aggregation."""
        if "ts" not in self.key:
            return rows
        spark = snapshot.spark
        n_tasks = (
            sum(files.size(spark, path) for path in snapshot.paths(self.stored))
            // _BYTES_PER_TASK
        )
        bucketed_df = rows.withColumn(
            "stretch", F.expr(f"ts div {BUCKET_MILLIS.get(spark)}")
        )
        return bucketed_df.repartition(
            max(n_tasks, spark.sparkContext.defaultParallelism), self.key[0], "stretch"
        )

    def _resolve(self, rows: DataFrame, *derived: str) -> DataFrame:
        value_cols = [
            column
            for column in (*self.columns, "version", "removed")
            if column not in self.key
        ]
        key = [*self.key, *derived, *(["stretch"] if "stretch" in rows.columns else [])]
        return rows.groupBy(*key).agg(
            *exprs(
                *(f"max_by({name}, {self.precedence}) AS {name}" for name in value_cols)
            )
        )


def pack_writes_by_day(
    writes: DataFrame, keys: Sequence[str] = ("tsuid",)
) -> DataFrame:
    """Pack writes by ``keys`` and ``day_ts`` without a shuffle. ``ts`` is the first timestamp in each pack."""
    dated_df = writes.where("ts IS NOT NULL").selectExpr(
        *keys, DAY_OF_TS, "ts AS first_ts", *_WRITE_COLUMNS
    )
    return pack(dated_df, [*keys, "day_ts"], _WRITE_COLUMNS, latest).withColumnRenamed(
        "first_ts", "ts"
    )


@dataclass(frozen=True)
class PackedWrites:
    """A table of ``pack_writes_by_day`` output plus ``labels`` columns, partitioned by the first label and by day.

    Packs may overlap, so readers must keep the highest write id for each point. Invalid values are retained so that
    an older, late-arriving write cannot replace them.
    """

    name: str
    labels: Mapping[str, str]

    @property
    def stored(self) -> Table:
        columns = dict(
            self.labels,
            day_ts="bigint",
            ts="bigint",
            version="bigint",
            n_cells="bigint",
        )
        columns |= {
            f"{name}_pack": "binary" for name in _WRITE_COLUMNS
        } | dict.fromkeys(BY_KEY_AND_DAY, "int")
        return Table(self.name, columns, partitioned_by=BY_KEY_AND_DAY)

    def append(self, draft: Transaction, packs: DataFrame) -> DataFrame:
        """Append packs and return them as stored. Compaction merges small packs and drops superseded writes."""
        repartition = partial(
            _repartition_for_write, draft, next(iter(self.labels)), BY_KEY_AND_DAY
        )

        def compact(merged_df: DataFrame) -> DataFrame:
            sorted_df = merged_df.repartition(
                *self.labels, "day_ts"
            ).sortWithinPartitions(*self.labels, "ts")
            versioned_df = sorted_df.withColumn(
                "version", F.expr(f"if(version = {draft.version}, version, 0)")
            )
            return repartition(
                pack_writes_by_day(
                    unpack(versioned_df, WRITE_SCHEMA), [*self.labels, "version"]
                )
            )

        return draft.append(
            self.stored,
            repartition(packs.withColumn("version", F.lit(draft.version))),
            compact,
        )

    def scan(self, draft: Snapshot, affected_keys: AffectedKeys) -> DataFrame:
        """Return the packs for the affected keys and days. ``fresh`` flags those added in this store version."""
        packs = affected_keys.pick(
            draft.read(self.stored).where(affected_keys.in_partitions)
        )
        error_sql = f"raise_error('{self.name} holds writes that are not packed; replay the stream into a new store')"
        validated_df = packs.withColumn(
            "n_cells", F.expr(f"coalesce(n_cells, {error_sql})")
        )
        return validated_df.withColumn(
            "fresh", F.expr(f"version = {draft.version}")
        ).drop("ts", "version", *BY_KEY_AND_DAY)
