"""Aggregations over numeric rows in which each task reduces its Arrow batches to a few small vectors.

Sums of outer products over dozens of columns would need hundreds of SQL aggregates, but take one matrix
product per batch here.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.sql import quoted

Summaries = Iterable[tuple[int, np.ndarray]]
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Above this many tasks, partial summaries are tree-reduced on the executors before being collected.
MAX_COLLECTED_TASKS = 64

_SUMMARY_SCHEMA = "slot bigint, summary array<double>"


class NumericRows:
    """Numeric `columns` of a DataFrame, with a low-cardinality integer `stratum` such as the season.

    The DataFrame is re-evaluated on every pass, so it should be a scan or a checkpoint.
    """

    def __init__(self, df: DataFrame, stratum: str, columns: Sequence[str]):
        self.columns = list(columns)
        self._rows = df.selectExpr(f"bigint({stratum})", *map(quoted, columns))
        self._tasks = self._rows.rdd.getNumPartitions()

    def reduce(
        self,
        summarize: Callable[[np.ndarray, np.ndarray], Summaries],
        merge: MergeFn = np.add,
        *,
        large: bool = False,
    ) -> dict[int, np.ndarray]:
        """Reduce by slot the (slot, vector) pairs that `summarize(strata, matrix)` yields for each batch.

        With `large`, vectors are fully merged on the executors, so the driver collects only one per slot.
        """

        def summarize_batches(batches: Iterator[pa.RecordBatch]) -> Summaries:
            for batch in batches:
                strata, *columns = (
                    column.to_numpy(zero_copy_only=False) for column in batch.columns
                )
                yield from summarize(strata, np.array(columns, dtype=float).T)

        partials = self._rows.mapInArrow(
            lambda batches: _summaries_to_arrow(
                _fold(summarize_batches(batches), merge)
            ),
            _SUMMARY_SCHEMA,
        )
        num_partitions = self._tasks
        while num_partitions > (1 if large else MAX_COLLECTED_TASKS):
            num_partitions = (
                math.isqrt(num_partitions)
                if num_partitions > MAX_COLLECTED_TASKS
                else 1
            )
            partials = partials.repartition(
                num_partitions, F.spark_partition_id() % num_partitions
            ).mapInArrow(
                lambda batches: _summaries_to_arrow(
                    _fold(_summaries_from_arrow(batches), merge)
                ),
                _SUMMARY_SCHEMA,
            )
        return _fold(
            (
                (slot, summary.copy())
                for slot, summary in _summaries_from_arrow(
                    partials.toArrow().to_batches()
                )
            ),
            merge,
        )


def _fold(summaries: Summaries, merge: MergeFn) -> dict[int, np.ndarray]:
    merged: dict[int, np.ndarray] = {}
    for slot, summary in summaries:
        merged[int(slot)] = merge(merged[slot], summary) if slot in merged else summary
    return merged


def _summaries_to_arrow(merged: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    slots = pa.array(merged, pa.int64())
    summaries = pa.array(merged.values(), pa.list_(pa.float64()))
    yield pa.record_batch({"slot": slots, "summary": summaries})


def _summaries_from_arrow(batches: Iterator[pa.RecordBatch]) -> Summaries:
    for batch in batches:
        yield from zip(
            batch["slot"].to_pylist(), batch["summary"].to_numpy(zero_copy_only=False)
        )
