"""A keyed result table fed by a streaming query's micro-batches.

Each micro-batch's updated rows are written to their own folder,
``<path>/batch_id=<n>``, with overwrite.  Spark replays a batch under the same
id after a failure, so a replay rewrites the same folder with the same rows:
the sink is idempotent and the query exactly-once end to end.  The current
table is, per key, the row of the highest batch id that wrote it, which costs
one aggregation on read instead of rewriting the whole table every batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.plans.outputs import read_if_present


class KeyedChangelogSink:
    """``foreachBatch`` target that records each batch's updated rows under its batch id."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def current_rows(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The latest row per key across every batch written to ``path``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = read_if_present(spark, path, full)
    if log is None:
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values]).select(*[f.name for f in schema.fields])
