"""Streaming sink tables whose write cost is roughly proportional to the batch size."""

from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from courtcast.sources.stored import StoredTable

# Minimum number of data directories in a partition before it is eligible for compaction.
COMPACTION_THRESHOLD = 4


class StreamTable(StoredTable):
    """A table that appends each micro-batch as a new directory and uses size-tiered compaction.

    `combine` reduces rows to one per key, and must give the same result whether applied at once or incrementally. It
    enables merge-on-read upserts: each batch writes only the keys it changes, and readers see the merged rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, path, partition_by=partition_by)
        self._combine = combine
        self._bytes: dict[str, int] = {}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        return self._combine(super().read(partitions))

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it has already been committed."""
        if self.has_batch(batch_id):
            return
        # Cleanup lags compaction by one batch to give in-flight readers time to finish.
        self.remove_own_unused()
        if dirs_to_compact := self._folders_to_merge():
            self._commit(
                self._combine(self._read(dirs_to_compact).hint("rebalance")),
                dirs_to_compact,
                -1,
            )
        self.append(self._combine(df), batch_id)

    def _folders_to_merge(self) -> list[str]:
        """Select the data directories to compact.

        In each eligible partition, select the oldest directory that is no larger than all newer ones combined, plus
        those newer ones. A row is thus rewritten only after its directory's size in new data has arrived, and the
        remaining directories roughly halve in size from oldest to newest.
        """
        data_dirs = self.contents()
        dirs_by_partition = defaultdict(list)
        dirs_to_compact = []
        self._bytes = {
            name: self._bytes.get(name) or self._folder(name).size()
            for name in data_dirs
        }
        for name, partition in data_dirs.items():
            dirs_by_partition[partition].append(name)
        for dir_names in dirs_by_partition.values():
            sizes = [self._bytes[name] for name in dir_names]
            candidate_indices = [
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            ]
            if candidate_indices and len(dir_names) >= COMPACTION_THRESHOLD:
                dirs_to_compact += dir_names[candidate_indices[0] :]
        return dirs_to_compact
