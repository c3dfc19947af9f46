"""Skew-tolerant joins between a large fact table and a lookup table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from eigentide.functions.expressions import exprs
from eigentide.functions.packs import pack, unpack
from eigentide.functions.records import get_schema_ddl
from eigentide.settings import BROADCAST_BYTES
from eigentide.sources.scratch import checkpoint

_MIN_BLOOM_FILTER_WORDS = 1024


@dataclass(frozen=True)
class Measured:
    """A materialised DataFrame with upper bounds on its size and the metrics observed while writing it."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: Mapping[str, object] = field(default_factory=dict)

    def where(self, condition: str) -> "Measured":
        return replace(self, frame=self.frame.where(condition))

    def select(self, *columns: str) -> "Measured":
        return replace(self, frame=self.frame.select(*columns))

    def union(self, other: "Measured") -> "Measured":
        frame = self.frame.unionByName(other.frame)
        return Measured(frame, self.n_rows + other.n_rows, self.n_bytes + other.n_bytes)


def measure(
    frame: DataFrame,
    materialise: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: str,
) -> Measured:
    """Materialise a DataFrame, computing its size and the SQL aggregates in ``metrics`` in the same job."""
    row_bytes = " + ".join(
        _estimate_bytes(column.name, column.dataType) for column in frame.schema
    )
    metrics = dict(
        metrics, n_rows="count(*)", n_bytes=f"coalesce(sum(16L + {row_bytes}), 0)"
    )
    observation = Observation()
    observed = frame.observe(
        observation, *exprs(*(f"{expr} AS {name}" for name, expr in metrics.items()))
    )
    materialised = materialise(observed)
    metric_values = observation.get
    return Measured(
        materialised,
        metric_values.pop("n_rows"),
        metric_values.pop("n_bytes"),
        metric_values,
    )


def _estimate_bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _estimate_bytes(f"{expr}.{child.name}", child.dataType)
                    for child in data_type
                ),
            ]
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if not isinstance(data_type, ArrayType):
        return "8"
    if isinstance(
        data_type.elementType, (StructType, StringType, BinaryType, ArrayType)
    ):
        element_bytes = _estimate_bytes("item", data_type.elementType)
        return f"24 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {element_bytes}), 0)"
    return f"24 + 8L * coalesce(array_size({expr}), 0)"


def attach(
    facts: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    weight: str | DataFrame | None = None,
) -> DataFrame:
    """Run a skew-tolerant ``facts.join(lookup, keys, how)`` for inner, left, left_semi and left_anti joins.

    A lookup within the broadcast threshold is broadcast to avoid shuffling ``facts``. Otherwise hot keys are
    salted across several tasks, and only their lookup rows are replicated. Detecting hot keys takes an extra scan
    of ``facts`` unless ``weight`` supplies its row count per key, either as the name of a lookup column or as a
    DataFrame of the keys and their ``load``.
    """
    keys = list(keys)
    if isinstance(lookup, DataFrame):
        lookup = measure(lookup)
    broadcast_threshold = BROADCAST_BYTES.get(facts.sparkSession)
    if lookup.n_bytes <= broadcast_threshold:
        return facts.join(F.broadcast(lookup.frame), keys, how)

    hot_keys, max_matches = _find_hot_keys(
        facts, lookup.frame, keys, weight, multiplies=how in ("inner", "left")
    )
    flagged = facts.join(F.broadcast(hot_keys), keys, "left")
    if how in ("inner", "left_semi"):
        flagged = flagged.where("_unmatched IS NOT TRUE")
    # Salts must be deterministic across task retries, so exclude doubles, whose last digits can vary.
    hash_columns = [
        column.name
        for column in facts.schema
        if isinstance(column.dataType, (IntegralType, StringType))
    ]
    salt = f"if(_salts IS NULL, 0, pmod(xxhash64({', '.join(hash_columns)}), _salts)) AS _salt"
    all_salts = "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt"
    replicated = lookup.frame.join(F.broadcast(hot_keys), keys, "left").selectExpr(
        *lookup.frame.columns, all_salts
    )

    # If every lookup partition is expected to fit the threshold, use a shuffle hash join to avoid sorting the facts.
    max_partition_fraction = 1 / _get_shuffle_partitions(facts) + max_matches / max(
        1, lookup.n_rows
    )
    strategy = (
        "shuffle_hash"
        if lookup.n_bytes * max_partition_fraction <= broadcast_threshold
        else "merge"
    )
    return (
        flagged.selectExpr(*facts.columns, salt)
        .join(replicated.hint(strategy), [*keys, "_salt"], how)
        .drop("_salt")
    )


def attach_to_points(
    points: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    weight: str | DataFrame | None = None,
) -> DataFrame:
    """Apply ``attach`` to points (``keys``, ts and other write log columns), packing them if a shuffle is needed.

    Points rejected by the Bloom filter are never shuffled. Joins that keep unmatched rows rescan the points instead.
    """
    if isinstance(lookup, DataFrame):
        lookup = measure(lookup)
    if lookup.n_bytes <= BROADCAST_BYTES.get(points.sparkSession):
        return attach(points, lookup, keys, how)
    flagged = _add_bloom_filter_flag(points, lookup, keys)
    candidates, unmatched = (
        flagged.where(condition).drop("_may_match")
        for condition in ("_may_match", "NOT _may_match")
    )
    joined = _attach_in_packs(candidates, lookup, keys, how, weight)
    return joined if how in ("inner", "left_semi") else union_by_name(joined, unmatched)


def _attach_in_packs(
    points: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    how: str,
    weight: str | DataFrame | None,
) -> DataFrame:
    columns = [
        name
        for name in ("ts", "write_id", "written_at", "val")
        if name in points.columns
    ]
    null_bits = {
        name: 1 << index for index, name in enumerate(columns) if name != "val"
    }
    null_mask = " + ".join(
        f"if({name} IS NULL, {bit}, 0)" for name, bit in null_bits.items()
    )
    flagged = points.selectExpr("*", f"{null_mask} AS _nulls", "ts AS _first_ts")
    # Include each pack's first timestamp so that the packs of a hot key get different salts.
    packs = pack(flagged, flagged.drop(*columns, "_first_ts").columns, columns)
    joined = attach(
        packs,
        lookup,
        keys,
        how,
        count_rows_per_key(points, keys) if weight is None else weight,
    )
    unpacked = unpack(joined.drop("_first_ts"), get_schema_ddl(points, columns))
    restored_columns = {
        name: F.expr(f"if((_nulls & {bit}) = 0, {name}, NULL)")
        for name, bit in null_bits.items()
    }
    return unpacked.withColumns(restored_columns).drop("_nulls")


def _add_bloom_filter_flag(
    facts: DataFrame, lookup: Measured, keys: Sequence[str]
) -> DataFrame:
    """Add ``_may_match`` without shuffling ``facts``. It is true for all matching rows and a few false positives.

    Each lookup key sets one bit in a Bloom filter, stored as a table of 64-bit words small enough to broadcast.
    """
    max_words = max(
        _MIN_BLOOM_FILTER_WORDS, BROADCAST_BYTES.get(facts.sparkSession) // 32
    )
    n_words = min(_MIN_BLOOM_FILTER_WORDS + lookup.n_rows // 4, max_words)
    dtypes = dict(facts.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {n_words}) AS _word"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter = lookup.frame.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    joined = facts.selectExpr("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.selectExpr(
        *facts.columns, f"(coalesce(_bits, 0) & {bit_mask}) != 0 AS _may_match"
    )


def count_rows_per_key(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows for each key, for use as the ``weight`` argument of ``attach``."""
    return facts.groupBy(*keys).agg(F.expr("count(*) AS load"))


def _find_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    weight: str | DataFrame | None,
    multiplies: bool,
) -> tuple[DataFrame, int]:
    """Return the hot keys with their salt counts, and the maximum number of lookup rows for any key.

    A key's ``work`` is the number of rows the join produces for it. A key is hot if its work exceeds 1/8 of the
    average per partition, so there are fewer than eight times as many such keys as partitions. An unmatched key is
    also hot if it exceeds 1/10,000 of the total work; an inner join filters out its rows before the shuffle.
    """
    if isinstance(weight, str):
        key_counts = lookup.groupBy(*keys).agg(
            *exprs("count(*) AS matches", f"max({weight}) AS load")
        )
    else:
        fact_counts = count_rows_per_key(facts, keys) if weight is None else weight
        key_counts = (
            lookup.groupBy(*keys)
            .agg(F.expr("count(*) AS matches"))
            .join(fact_counts, keys, "full")
        )
    work_expr = f"double(load) * {'coalesce(matches, 1)' if multiplies else 1} AS work"
    metrics = dict(
        total="coalesce(sum(work), 0)", most_matches="coalesce(max(matches), 0)"
    )
    key_stats = measure(key_counts.selectExpr(*keys, "matches", work_expr), **metrics)
    total_work = key_stats.figures["total"]
    salt_count_expr = f"ceil(work / {max(1, total_work / (8 * _get_shuffle_partitions(facts)))}D) AS _salts"
    flagged = key_stats.frame.selectExpr(
        *keys, "work", salt_count_expr, "matches IS NULL AS _unmatched"
    )
    hot_keys = flagged.where(
        f"_salts > 1 OR (_unmatched AND work > {total_work / 10_000}D)"
    ).drop("work")
    return hot_keys, key_stats.figures["most_matches"]


def join_aggregates(
    facts: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Lazily join ``facts`` with aggregates grouped by ``keys``, while still letting Spark split a hot key.

    Adaptive query execution splits skewed partitions only if both sides come directly from a shuffle. A plain join
    would reuse the aggregate's partitioning instead; the redundant join key prevents that.
    """
    key_hash = F.xxhash64(*keys)
    joined = facts.withColumn("_hash", key_hash).join(
        aggregates.withColumn("_hash", key_hash), [*keys, "_hash"], how
    )
    return joined.drop("_hash")


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, salt_column: str, how: str = "inner"
) -> DataFrame:
    """Build a lazy salted join, for a key known to be skewed and a lookup too large to be worth measuring.

    Rows are salted by a hash of ``salt_column`` modulo the number of shuffle partitions. Each distinct (key, salt)
    pair is looked up once, and the results are joined back on that pair. ``facts`` is scanned twice.
    """
    salted = facts.withColumn(
        "_lot", F.pmod(F.xxhash64(salt_column), F.lit(_get_shuffle_partitions(facts)))
    )
    salted_lookup = salted.select(key, "_lot").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_lot"], how).drop("_lot")


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def repartition_for_fanout(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out. Based on the input size alone, Spark would use too few partitions."""
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism, *keys)


def _get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
