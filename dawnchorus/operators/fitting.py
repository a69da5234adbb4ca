"""Fit one iterative model per key (for example, per species), for groups of any size.

Models are updated from additive statistics, so the partitioning of rows does not matter. Small
groups are fitted inside a single task, which saves a Spark job per iteration. Large groups stay
distributed across the cluster, and each iteration joins them to a table of parameters.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.operators.joins import lookup_join, unique_key_join
from dawnchorus.operators.sizing import shuffle_partitions
from dawnchorus.sources.scratch import iterate, stage

ROWS_PER_TASK = 200_000

Arrays = Mapping[str, np.ndarray]


class IterativeModel(ABC):
    """An iterative estimator with a flat parameter vector.

    Fitting stops once no parameter changes by more than ``tolerance``. A model that also caps
    ``iterations`` either has that cap as part of its definition or reports whether it converged.
    """

    iterations: int | None = None
    tolerance: float = 0.0

    @abstractmethod
    def start(self) -> np.ndarray:
        """Return the initial parameters."""

    @abstractmethod
    def sums(self, arrays: Arrays, parameters: np.ndarray) -> np.ndarray:
        """Return a flat vector of statistics that is additive over any partitioning of the rows."""

    @abstractmethod
    def update(self, parameters: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return the updated parameters, given the statistics summed over all rows."""

    def settled(self, before: np.ndarray, after: np.ndarray) -> bool:
        """Return whether the parameters have converged to within ``tolerance``."""
        if np.isnan(after).any():
            raise ArithmeticError(f"The fit of {type(self).__name__} broke down")
        return bool(np.abs(after - before).max(initial=0) <= self.tolerance)

    def turns(self) -> Iterator[int]:
        """Return iteration numbers from 1 to ``iterations``, unbounded if it is None."""
        return islice(count(1), self.iterations)


def _to_numpy_arrays(table: pa.Table) -> Arrays:
    """Convert columns to NumPy arrays. A column of equal-length lists becomes a matrix."""
    return {
        name: (
            pc.list_flatten(column).to_numpy().reshape(len(table), -1)
            if pa.types.is_list(column.type)
            else column.to_numpy()
        )
        for name, column in zip(table.column_names, table)
    }


def _fit_in_tasks(df: DataFrame, key: str, model: IterativeModel) -> DataFrame:
    def fit(table: pa.Table) -> pa.Table:
        arrays = _to_numpy_arrays(table.drop_columns(key))
        parameters = model.start()
        for _ in model.turns():
            before = parameters
            parameters = model.update(before, model.sums(arrays, before))
            if model.settled(before, parameters):
                break
        return pa.table({key: table[key][:1], "parameters": [parameters]})

    partitioned = df.repartition(shuffle_partitions(df.sparkSession), key)
    return partitioned.groupBy(key).applyInArrow(
        fit, f"{key} string, parameters array<double>"
    )


def _to_arrow_blocks(df: DataFrame, key: str) -> DataFrame:
    """Serialize rows into single-key Arrow blocks, so a join copies parameters once per block."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key_value in batch[key].unique().to_pylist():
                group = batch.filter(pc.equal(batch[key], key_value))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, group.schema) as writer:
                    writer.write(group)
                yield pa.record_batch(
                    {key: [key_value], "block": [sink.getvalue().to_pybytes()]}
                )

    partitioned = df.repartition(
        shuffle_partitions(df.sparkSession)
    ).sortWithinPartitions(key)
    return stage(
        partitioned.mapInArrow(serialize_blocks, f"{key} string, block binary")
    )


def _fit_distributed(df: DataFrame, key: str, model: IterativeModel) -> DataFrame:
    def get_parameters(value: pa.ListScalar) -> np.ndarray:
        return value.values.to_numpy() if value.is_valid else model.start()

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for key_value, block, parameters in zip(
                batch[key], batch["block"], batch["parameters"]
            ):
                arrays = _to_numpy_arrays(
                    pa.ipc.open_stream(block.as_py()).read_all().drop_columns(key)
                )
                subtotal = sums.get(key_value.as_py(), 0.0)
                sums[key_value.as_py()] = subtotal + model.sums(
                    arrays, get_parameters(parameters)
                )
        if sums:
            yield pa.record_batch({key: list(sums), "sums": list(sums.values())})

    def update_state(state: pa.Table, partial_sums: pa.Table) -> pa.Table:
        if not len(partial_sums):
            return state
        before = get_parameters(state["parameters"][0])
        after = model.update(before, _to_numpy_arrays(partial_sums)["sums"].sum(axis=0))
        converged = [model.settled(before, after)]
        return pa.table({key: state[key], "parameters": [after], "settled": converged})

    def run_iteration(state: DataFrame) -> DataFrame | None:
        unconverged = state.filter("NOT settled")
        if not next(iterations, None) or unconverged.isEmpty():
            return None
        joined = unique_key_join(blocks, unconverged, key, "inner")
        partial_sums = joined.mapInArrow(
            sum_blocks, f"{key} string, sums array<double>"
        )
        return (
            state.groupBy(key)
            .cogroup(partial_sums.groupBy(key))
            .applyInArrow(update_state, state.schema)
        )

    blocks = _to_arrow_blocks(df, key)
    iterations = model.turns()
    initial_state_exprs = (
        "CAST(NULL AS array<double>) AS parameters",
        "false AS settled",
    )
    return iterate(
        blocks.select(key).distinct().selectExpr(key, *initial_state_exprs),
        run_iteration,
    ).drop("settled")


def fit_by_key(df: DataFrame, key: str, model: IterativeModel) -> DataFrame:
    """Fit ``parameters`` for each value of the string column ``key``. Stage ``df`` first."""
    large_keys = stage(
        df.groupBy(key).count().filter(F.col("count") > ROWS_PER_TASK).select(key)
    )
    if large_keys.isEmpty():
        return _fit_in_tasks(df, key, model)
    large_groups, small_groups = (
        lookup_join(df, large_keys, key, how) for how in ("left_semi", "left_anti")
    )
    return _fit_in_tasks(small_groups, key, model).unionByName(
        _fit_distributed(large_groups, key, model)
    )
