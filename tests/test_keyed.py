"""Tables in which batches replace the rows of some keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatework.sources.keyed import FAN, KeyedTable

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("part", T.IntegerType()),
                       T.StructField("value", T.IntegerType())])


def table(spark, path):
    return KeyedTable(spark, path, SCHEMA, ["name"], F.coalesce(F.length("name"), F.lit(0)))


def test_rows_of_changed_keys_are_replaced_and_layers_stay_few(spark, scratch_dir):
    stored, expected = table(spark, f"{scratch_dir}/t"), {}
    assert stored.read().collect() == [] and stored.batch() == -1
    for batch in range(FAN * 3 + 2):
        rows = [(name, part, batch) for name in (None, "a" * (batch % 5), f"n{batch}") for part in range(batch % 3 + 1)]
        expected |= {name: sorted(r[1:] for r in rows if r[0] == name) for name, *_ in rows}
        stored.replace(spark.createDataFrame(rows, SCHEMA), batch)
    found = {}
    for r in stored.read().collect():
        found.setdefault(r.name, []).append((r.part, r.value))
    assert {name: sorted(rows) for name, rows in found.items()} == expected
    assert [tier for _, tier in stored.layers()] == [1, 1, 1, 0, 0]
    some = stored.rows_of(spark.createDataFrame([(None,), ("n3",), ("new",)], "name string"))
    assert {r.name for r in some.collect()} == {None, "n3"}


def test_a_batch_counts_once_and_only_when_complete(spark, scratch_dir, monkeypatch):
    stored = table(spark, f"{scratch_dir}/t")
    for batch in range(FAN - 1):
        stored.replace(spark.createDataFrame([("a", 0, batch)], SCHEMA), batch)
    stored.replace(spark.createDataFrame([("a", 0, -1)], SCHEMA), FAN - 2)
    assert stored.read().first().value == FAN - 2

    write = KeyedTable._write_layer

    def stop_at_merge(self, rows):
        stop_at_merge.calls += 1
        if stop_at_merge.calls == 2:
            raise RuntimeError("stopped")
        return write(self, rows)
    stop_at_merge.calls = 0
    monkeypatch.setattr(KeyedTable, "_write_layer", stop_at_merge)
    new = spark.createDataFrame([("a", 0, 100), ("b", 0, 100)], SCHEMA)
    with pytest.raises(RuntimeError):
        stored.replace(new, FAN - 1)
    assert [tuple(r) for r in stored.read().collect()] == [("a", 0, FAN - 2)]
    stored.replace(new, FAN - 1)
    assert sorted(map(tuple, stored.read().collect())) == [("a", 0, 100), ("b", 0, 100)]
    assert len(stored.layers()) == 1
