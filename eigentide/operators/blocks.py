"""Fit and apply models on many matrices at once, each partitioned into blocks of bounded size.

Each group (usually a list of series) is a matrix with one row per timestamp. Most groups typically fit in a single
block and are fitted and transformed locally, with no further shuffle. For a multi-block group, each block produces
a small partial result, the partial results are merged by tree aggregation, and the model is joined back to the
blocks.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.records import (
    Record,
    combine_records,
    extend,
    fold_records,
    map_records,
    get_schema_ddl,
)
from eigentide.operators.joins import Measured, attach, measure, union_by_name
from eigentide.settings import MERGE_FAN_IN
from eigentide.sources.scratch import scratch_table

CELL_COLUMNS = ("ts", "pos", "val", "write_id", "first_view", "fresh")
_MATRIX_COLUMNS = ("times", "rows")

BlockFunction = Callable[[Record], Record | None]


class Estimator(ABC):
    """Base class for fitting one model per group in one or more passes over the group's blocks.

    A block has ``times``, ``rows``, the group's own columns, and the models of earlier estimators under
    their ``name``. ``model`` is None in the first pass.
    """

    name: str
    partial_schema: str
    model_schema: str

    @abstractmethod
    def measure(self, block: Record, model: Record | None) -> Record:
        """Compute one block's partial result for this pass."""

    @abstractmethod
    def merge(self, left: Record, right: Record) -> Record:
        """Merge two partial results."""

    @abstractmethod
    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        """Return the updated model, with ``done`` set if it is final, or None to drop the group."""


@dataclass(frozen=True)
class Blocks:
    """DataFrames with one row per block: the group's columns, ``width``, the block index ``slice``, and its data.

    ``whole`` holds the single-block groups. If ``pivot`` is set, their data is still cell arrays, which that
    function converts to a matrix. ``split`` holds the checkpointed matrices of the multi-block groups.
    """

    keys: tuple[str, ...]
    whole: DataFrame | None
    pivot: BlockFunction | None
    split: DataFrame | None
    most_slices: int

    def fit(
        self, estimators: Sequence[Estimator], summarise: BlockFunction, schema: str
    ) -> DataFrame:
        """Fit the estimators and return one row per group: its columns plus the ``schema`` fields of ``summarise``."""
        return self._run(estimators, summarise, schema, per_block=False)

    def transform(
        self, estimators: Sequence[Estimator], func: BlockFunction, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its fitted models, returning its columns plus the ``schema`` fields."""
        return self._run(estimators, func, schema, per_block=True)

    def regroup(self, *keys: str) -> "Blocks":
        """Regroup blocks under coarser keys. Groups that are combined must have the same width."""
        pivoted = pivot_to_matrices(self.whole, self.pivot)
        matrices = measure(
            pivoted if self.split is None else union_by_name(pivoted, self.split)
        )
        return Blocks(keys, None, None, matrices.frame, max(1, matrices.n_rows))

    def _run(
        self,
        estimators: Sequence[Estimator],
        finish: BlockFunction,
        schema: str,
        per_block: bool,
    ) -> DataFrame:
        results = []
        if self.whole is not None:
            fit_locally = partial(_fit_single_block, estimators, finish)
            results.append(
                _map_blocks(
                    self.whole,
                    _get_label_columns(self.whole),
                    fit_locally,
                    schema,
                    self.pivot,
                )
            )
        if self.split is not None:
            models = None
            for estimator in estimators:
                models = self._learn(estimator, models)
            fitted = self._with_models(models) if per_block else models.frame
            results.append(
                _map_blocks(fitted, _get_label_columns(self.split), finish, schema)
            )
        return union_by_name(*results)

    def _with_models(self, models: Measured | None) -> DataFrame:
        if models is None:
            return self.split
        model_cols = [
            column
            for column in models.frame.columns
            if column not in self.split.columns
        ]
        return attach(self.split, models.select(*self.keys, *model_cols), self.keys)

    def _learn(
        self, estimator: Estimator, previous_models: Measured | None
    ) -> Measured:
        """Fit the multi-block groups, repeating passes over those whose model is not yet final."""
        done_col = f"{estimator.name}.done"
        finished, active = [], previous_models
        while True:
            models = measure(
                self._one_pass(estimator, active),
                scratch_table,
                unfinished=f"count_if(NOT {done_col})",
            )
            if not models.figures["unfinished"]:
                return reduce(Measured.union, finished, models)
            if models.figures["unfinished"] < models.n_rows:
                finished.append(models.where(done_col))
            active = models.where(f"NOT {done_col}")

    def _one_pass(self, estimator: Estimator, models: Measured | None) -> DataFrame:
        name = estimator.name

        def compute_partial(block: Record) -> Record:
            return extend(
                block,
                times=None,
                rows=None,
                part=estimator.measure(block, getattr(block, name, None)),
            )

        def merge(left: Record, right: Record) -> Record:
            return extend(left, part=estimator.merge(left.part, right.part))

        def update_model(group: Record) -> Record | None:
            model = estimator.update(group, getattr(group, name, None), group.part)
            return model and extend(group, **{name: model})

        # A task's partial results share one leaf of the merge tree, so it does not matter how a retry combines them.
        blocks = self._with_models(models).withColumn(
            "slice", F.expr(f"spark_partition_id() % {self.most_slices}L")
        )
        label_cols = _get_label_columns(blocks)
        partials_schema = f"{get_schema_ddl(blocks, label_cols)}, part struct<{estimator.partial_schema}>"
        partials = combine_records(
            blocks, self.keys, compute_partial, merge, partials_schema
        )
        span = fan_in = MERGE_FAN_IN.get(blocks.sparkSession)
        while span < self.most_slices:
            branches = partials.withColumn("branch", F.expr(f"slice div {span}"))
            partials = fold_records(
                branches,
                [*self.keys, "branch"],
                merge,
                lambda x: x,
                partials_schema,
                ["slice"],
            )
            span *= fan_in
        labels_schema = get_schema_ddl(
            blocks, [column for column in label_cols if column != name]
        )
        models_schema = (
            f"{labels_schema}, {name} struct<{estimator.model_schema}, done boolean>"
        )
        return fold_records(
            partials, self.keys, merge, update_model, models_schema, ["slice"]
        )


def pivot_to_matrices(cells: DataFrame, pivot: BlockFunction | None) -> DataFrame:
    """Pivot cell arrays into blocks with ``times`` and ``rows`` columns."""
    schema = "times array<bigint>, rows array<array<double>>"
    return _map_blocks(
        cells, _get_label_columns(cells), lambda block: block, schema, pivot
    )


def _get_label_columns(df: DataFrame) -> list[str]:
    return [
        column for column in df.columns if column not in CELL_COLUMNS + _MATRIX_COLUMNS
    ]


def _map_blocks(
    df: DataFrame,
    label_cols: Sequence[str],
    func: BlockFunction,
    schema: str,
    pivot: BlockFunction | None = None,
) -> DataFrame:
    def process_record(record: Record) -> Record | None:
        block = pivot(record) if pivot else record
        result = block and func(block)
        return result and extend(
            result, **{column: getattr(record, column) for column in label_cols}
        )

    return map_records(
        df, process_record, f"{get_schema_ddl(df, label_cols)}, {schema}"
    )


def _fit_single_block(
    estimators: Sequence[Estimator], finish: BlockFunction, block: Record
) -> Record | None:
    for estimator in estimators:
        model = None
        while not (model and model.done):
            model = estimator.update(block, model, estimator.measure(block, model))
            if model is None:
                return None
        setattr(block, estimator.name, model)
    return finish(block)
