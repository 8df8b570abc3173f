"""Repeated bytes against a look-up of every string, on texts made up here."""

import numpy as np
import pyarrow as pa
import pytest

from slatework.llm.byte_repeats import RunIndex, _compare_contexts, _pack_contexts, without_repeats


def slow_rest(texts, size=50):
    """(spans, kept bytes) per text; each string is removed unless its first text is this one."""
    first, found = {}, []
    for i, text in enumerate(texts):
        for at in range(len(text) - size + 1):
            first.setdefault(text[at:at + size], i)
    for i, text in enumerate(texts):
        gone = np.zeros(len(text) + 1, np.int64)
        for at in range(len(text) - size + 1):
            if first[text[at:at + size]] < i:
                gone[at] += 1
                gone[min(at + size, len(text))] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
        found.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return found


def made_up_texts(seed, n=120):
    """Random letters, with pieces of other texts of about the size that counts."""
    rng = np.random.default_rng(seed)
    letters = np.array(list("abcdé \n"))
    texts = ["".join(rng.choice(letters, rng.integers(0, 400))) for _ in range(n)]
    line = "".join(rng.choice(letters, 55))
    for i in range(0, n, 2):
        other, at = texts[rng.integers(n)], rng.integers(0, 300)
        texts[i] = texts[i][:at] + other[at:at + rng.integers(40, 120)] + texts[i][at:]
        texts[i] += line[:rng.integers(45, 56)] + texts[i][:5]
    return [*texts, "", " ", "same " * 60, "same " * 70, "x" * 49, "x" * 50, "x" * 51, "same " * 60, texts[3], texts[3] + "!"]


def rest_of(df):
    return {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept), r.n_bytes) for r in df.collect()}


@pytest.mark.parametrize("seed,hot_contexts", [(1, 20_000), (2, 3)])
def test_equal_to_looking_up_every_string(spark, seed, hot_contexts):
    texts = [t.encode() for t in made_up_texts(seed)]
    rows = [(3 * i - 90, t.decode(), "d", "s", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, spans string, start int").repartition(5)
    found = rest_of(without_repeats(docs, hot_contexts=hot_contexts))
    assert [found[3 * i - 90] for i in range(len(texts))] == [
        (*rest, len(t)) for rest, t in zip(slow_rest(texts), texts)]


def test_rows_without_an_id_and_with_a_shared_one(spark):
    text = "".join(np.random.default_rng(4).choice(list("abcdefgh "), 200))
    rows = [(7, text), (7, "short"), (None, text[:100]), (3, text[50:]), (9, None)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == [
        (0, text[:100]), (3, text[100:]), (7, ""), (7, "short"), (9, "")]


def test_an_empty_table_has_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_the_index_finds_all_rows_that_begin_alike():
    rng = np.random.default_rng(0)
    strings = [bytes(rng.choice(list(b"ab"), rng.integers(8, 40)).tolist()) for _ in range(60)]
    index = RunIndex(strings, 8)
    rows, text = index.stream(8), b"\0".join([*strings, b""])
    groups = {}
    for at, row in enumerate(rows.tolist()):
        whole = b"\0" not in text[at:at + 8] and at + 8 < len(text)
        assert (row >= 0) == whole
        if whole:
            assert groups.setdefault(text[at:at + 8], row) == row
    assert len(set(groups.values())) == len(groups)


def to_be_indexed(texts):
    """The documents of the contexts that hashes leave undecided."""
    docs = pa.RecordBatch.from_pydict({"doc": list(range(len(texts))), "text": texts})
    found = pa.Table.from_batches(_compare_contexts(50)(_pack_contexts(50, 1)(iter([docs]))))
    return {r["doc"] for r in found.to_pylist() if r["anchor"] is not None}


def test_only_what_documents_share_is_indexed():
    rng = np.random.default_rng(3)
    lines = ["".join(rng.choice(list("abcdefgh "), 45)) for _ in range(40)]  # made up
    own = [" ".join(f"{line}{i}" for i in range(9)) for line in lines]  # each repeats its own line
    assert to_be_indexed(own) == set()
    assert to_be_indexed([*own, "x" + own[4][20:75] + "y"]) == {4, 40}
