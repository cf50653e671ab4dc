"""Base class for jobs that incrementally merge a stream into a stored table.

These jobs accept arbitrarily late rows, so Spark's streaming state could never be evicted.
The state is kept in a table instead, which other jobs can also read.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadtally.sinks.merged import MergedTable
from roadtally.streaming.job import StreamJob


class MergedStream(ABC):
    """Maintains ``table`` as :meth:`combine` applied to all rows so far, partitioned by ``day_column`` if given."""

    def __init__(
        self,
        df: DataFrame,
        folder: str,
        day_column: str | None = None,
        order: Sequence[str] = (),
    ):
        schema = self.combine(df).schema
        self.table = MergedTable(
            df.sparkSession, f"{folder}/table", schema, self.combine, day_column, order
        )
        self.job = StreamJob.per_batch(df, self.process, folder, reads_once=True)

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate any mix of new and stored rows. Must preserve the columns and not depend on row order."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)
