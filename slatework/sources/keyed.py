"""A stored table in which each batch replaces all rows of the keys it changes.

A batch writes only its own rows, as a new layer, and a small list of layers that
makes them current all at once.  Files are never written over, so a stop at any
moment leaves the last complete version.  When ``FAN`` layers of about one size
have gathered, they become one, so after n batches a read opens no more than
``FAN`` * log(n) layers and a row is written again as rarely.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatework.sources.catalog import parquet_source, quote

FAN = 8
BUCKET = "table_bucket"


class KeyedTable:
    """``keys`` name the rows that belong together; ``bucket``, an expression on the keys
    that is never NULL, deals them to the partitions in which they are stored.

    Replaced layers stay in ``path``; :meth:`layers` has those in use.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 bucket: Column | None = None):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys
        self.bucket = F.lit(0) if bucket is None else bucket
        kind = spark.createDataFrame([], schema).select(self.bucket).schema[0].dataType
        self.stored = T.StructType([*schema.fields, T.StructField(BUCKET, kind)])

    def _path(self, name: str) -> tuple:
        """The file system and path of a file in the table's folder."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _found(self, pattern: str) -> list[str]:
        """Names in the table's folder that match ``pattern``."""
        files, path = self._path(pattern)
        return [status.getPath().getName() for status in files.globStatus(path) or []]

    def batch(self) -> int:
        """The last batch that was stored; -1 if there is none."""
        return int(max(self._found("versions/*.json"), default="-1.json").removesuffix(".json"))

    def layers(self) -> list[tuple[str, int]]:
        """(folder, tier) of the layers in use, oldest first."""
        newest = max(self._found("versions/*.json"), default=None)
        if not newest:
            return []
        files, path = self._path(f"versions/{newest}")
        stream = files.open(path)
        try:
            return [tuple(layer) for layer in json.loads(
                self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))]
        finally:
            stream.close()

    def _list_layers(self, layers: list[tuple[str, int]], batch: int) -> None:
        """Make ``layers`` the current ones; their list is written aside and renamed when complete."""
        files, aside = self._path(f"versions/{uuid.uuid4().hex}.part")
        out = files.create(aside, False)
        out.writeBytes(json.dumps(layers))
        out.close()
        if not files.rename(aside, self._path(f"versions/{batch:012d}.json")[1]):
            raise RuntimeError(f"batch {batch} of {self.path} was stored by another job meanwhile")

    def _sql(self, folders: list[str]) -> str:
        """A query for the newest rows of each key in the given layers."""
        columns = ", ".join(map(quote, self.stored.fieldNames()))
        oldest, *later = [f"SELECT {columns} FROM {parquet_source(f'{self.path}/layers/{f}')}" for f in folders]
        if not later:
            return oldest
        changes = " UNION ALL ".join(f"SELECT *, {i} AS layer FROM ({layer})" for i, layer in enumerate(later))
        key = f"struct({BUCKET}, {', '.join(map(quote, self.keys))})"
        newest = f"SELECT {BUCKET} AS bucket, {key} AS key, max(layer) AS newest FROM ({changes}) GROUP BY ALL"
        same = f"{BUCKET} = bucket AND {key} = key"
        return (f"SELECT {columns} FROM ({oldest}) LEFT ANTI JOIN ({newest}) ON {same} "
                f"UNION ALL SELECT {columns} FROM ({changes}) JOIN ({newest}) ON {same} AND layer = newest")

    def sql(self) -> str:
        """A query for all current rows, for views; there must be some."""
        columns = ", ".join(map(quote, self.schema.fieldNames()))
        return f"SELECT {columns} FROM ({self._sql([folder for folder, _ in self.layers()])})"

    def _rows(self) -> DataFrame:
        folders = [folder for folder, _ in self.layers()]
        return self.spark.sql(self._sql(folders)) if folders else self.spark.createDataFrame([], self.stored)

    def read(self) -> DataFrame:
        """All current rows."""
        return self._rows().drop(BUCKET)

    def rows_of(self, changed: DataFrame) -> DataFrame:
        """The current rows of the keys in ``changed``; other buckets aren't read."""
        if not self.layers():
            return self.spark.createDataFrame([], self.schema)
        wanted = changed.select(*self.keys).distinct()
        buckets = [r[0] for r in wanted.select(self.bucket).distinct().collect()]
        wanted = wanted.select(F.struct(*self.keys).alias("_key"))
        return (self._rows().where(F.col(BUCKET).isin(buckets))
                .join(wanted, F.struct(*self.keys) == F.col("_key"), "left_semi").drop(BUCKET))

    def _write_layer(self, rows: DataFrame) -> str:
        folder = uuid.uuid4().hex
        rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/layers/{folder}")
        return folder

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Make ``rows`` all that there is of the keys in them.

        A batch that is stored already, because its job was stopped before it could
        say so, changes nothing.
        """
        if batch <= self.batch():
            return
        rows = rows.select(*self.schema.fieldNames()).withColumn(BUCKET, self.bucket)
        layers, written = self.layers(), self._write_layer(rows)
        if self._found(f"layers/{written}/{BUCKET}=*"):  # else there were no rows
            layers.append((written, 0))
        while len(layers) >= FAN and layers[-FAN][1] == (tier := layers[-1][1]):
            merged = self._write_layer(self.spark.sql(self._sql([folder for folder, _ in layers[-FAN:]])))
            layers[-FAN:] = [(merged, tier + 1)]
        self._list_layers(layers, batch)
