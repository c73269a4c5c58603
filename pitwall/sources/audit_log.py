"""A lasting audit log: jobs append their changes, and entries once written stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.numbering import assign_ids, max_id
from pitwall.schemas import AUDIT
from pitwall.sources.committed import CommittedTables, Table


class AuditLog:
    """The audit log stored at ``path``; one job at a time may append to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = CommittedTables(spark, path, {"entries": Table(AUDIT)})

    def append(self, entries: DataFrame) -> None:
        """Add the changes of one job under ids that go on from the last.

        ``entries`` has the columns of an audit row without ``id``, and may have ``seq``, the
        call that made the change. Changes without a call come first, by row id as a number;
        the others follow by ``seq``.
        """
        if "seq" not in entries.columns:
            entries = entries.withColumn("seq", F.lit(None).cast("bigint"))
        done = self._tables.commits()
        # Ids rise from job to job, so the last one's entries hold the largest.
        above = max_id(self._tables.added("entries", done[-1].number)) if done else 0
        order = ["seq", F.expr("try_cast(row_id as bigint)").asc_nulls_first(), "table_name", "row_id", "action"]
        numbered = assign_ids(entries, order, above=above)
        if not numbered.isEmpty():
            self._tables.commit(done[-1].number + 1 if done else 0, {"entries": numbered})

    def read(self) -> DataFrame:
        return self._tables.read("entries")
