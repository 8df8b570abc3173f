"""The manifest against a tree built level by level in Python."""

import hashlib

from pyspark.sql import functions as F

from slatework.llm.manifest import folded_root, prove_rows

SCHEMA = "doc_id long, text string, lang string, steps int, top string, id int, `group` string"
COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [None if row[i] is None else str(row[i]) for i in (0, 2, 1)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def top_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def expected(rows):
    """Each group's root, and the root over them."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(row)))
    tops = {g: top_of([leaf for *_, leaf in sorted(leaves)]) for g, leaves in groups.items()}
    return tops, top_of([tops[g] for g in sorted(tops, key=lambda g: (g is not None, (g or "").encode()))])


def check(spark, rows):
    found = prove_rows(spark.createDataFrame(rows, SCHEMA), COLUMNS, keep=["lang", "text"])
    found = found.withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    tops, root = expected(rows)
    assert sorted(r.leaf for r in found) == sorted(map(leaf_of, rows))
    for r in found:
        assert (r.subroot, r.root, r.folded) == (tops[r.row.lang], root, root)
        assert r.leaf == leaf_of((r.row.doc_id, r.row.text, r.row.lang))
    return found


def test_trees_of_all_sizes(spark):
    sizes = {"a": 1, "b": 2, "ä": 3, None: 5, "": 257, "Z": 300}
    rows = [(7 * i - 400, f"text {i}", lang, 1, "x", 2, "y") for lang, n in sizes.items() for i in range(n)]
    check(spark, rows)


def test_rows_without_an_id_and_with_a_shared_one(spark):
    rows = [(None, f"no id {i % 40}", "en", 1, "x", 2, "y") for i in range(90)]
    rows += [(5, f"same id {i}", "en", 1, "x", 2, "y") for i in range(80)]
    rows += [(i, None, "en", None, None, None, None) for i in range(20)]
    check(spark, rows + rows[-3:])


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(i, "word", None, 1, "x", 2, "y") for i in range(9)]
    proved = prove_rows(spark.createDataFrame(rows, SCHEMA), COLUMNS)
    folded = proved.select("root", folded_root(F.lit(digest("changed")), F.col("proof")).alias("other"))
    assert all(r.root != r.other for r in folded.collect())


def test_an_empty_table_has_no_rows(spark):
    assert prove_rows(spark.createDataFrame([], SCHEMA), COLUMNS).collect() == []
