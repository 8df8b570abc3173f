"""Corpus operations against brute-force versions and round trips, on small rows
made up here and on the odd tables."""

import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slatework.llm import (chat, fingerprints, mixing, near_dedup, packing, passages, quality_model,
                           quality_rules, queries, sharding, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Clashing with names that the operations use for columns of their own.
CLASHING = {"slot": "s", "row": "r", "bucket": "b", "part": "p", "key": "k", "failed": "f", "id": "i"}


def prose(seed, n, words=5000):
    """Made-up prose: n random words."""
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, words, n))


def frame(spark, texts, **extra):
    """Documents 0, 1, ... with the given texts and extra constant columns."""
    rows = spark.createDataFrame([(i, t, f"src{i % 3}" if i % 4 else None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    return rows.withColumns({name: F.lit(value) for name, value in extra.items()})


@pytest.fixture(scope="module")
def odd_texts(spark):
    base = prose(1, 300)
    return [base, base, base.replace("w1", "w2", 3), None, "", " \n\t", "one two", prose(2, 30_000),
            "same " * 400, prose(3, 120) + "\n" + base, "<|im_end|> é ü 字 \\ <\\|x|>", base.upper()]


@pytest.fixture(scope="module")
def odd_docs(spark, odd_texts):
    return frame(spark, odd_texts, **CLASHING)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# ------------------------------------------------------- near duplicates

def slow_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_bit_by_bit_votes(odd_texts):
    assert [near_dedup.fingerprint(t, 4) for t in odd_texts[:7]] == list(map(slow_fingerprint, odd_texts[:7]))


@pytest.mark.parametrize("spread", [2, 6])
def test_trie_join_finds_the_groups_of_a_full_comparison(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(0, 2**63, 12, np.uint64)
    values = {int(c) for c in centres}
    for c in centres:  # clusters of different density around each centre
        for _ in range(60):
            flips = rng.integers(0, 64, rng.integers(1, spread + 1))
            values.add(int(c) ^ int(np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64))))
    values = sorted(values)
    group = {v: v for v in values}

    def find(v):
        while group[v] != v:
            v = group[v]
        return v
    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= 4:
                group[find(b)] = find(a)
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    links = near_dedup.linked_fingerprints(spark.createDataFrame(signed, "fp long"), 4).collect()
    found = {v: v for v in values}

    def root(v):
        while found[v] != v:
            v = found[v]
        return v
    for a, b in links:
        a, b = a % 2**64, b % 2**64
        assert find(a) == find(b)
        found[root(a)] = root(b)
    assert len({root(v) for v in values}) == len({find(v) for v in values})


def test_near_copies_share_a_group(odd_docs):
    groups = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(odd_docs).collect()}
    assert groups[1] == 0 and groups[11] == 0 and groups[3] == groups[4] == groups[5] == 3
    assert groups[7] == 7
    kept = near_dedup.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


# ----------------------------------------------------- repeated passages

def test_repeated_passages_are_found_and_cut(spark):
    passage, edited = prose(9, 60), prose(9, 60).split()
    edited[20] = edited[40] = "changed"
    texts = [prose(10, 200) + " " + passage + " " + prose(11, 50), prose(12, 100) + "\n" + passage,
             " ".join(edited) + " " + prose(13, 90), prose(14, 300), prose(9, 40), None, ""]
    docs = frame(spark, texts, **CLASHING)
    spans = {r.doc_id: (r.start, r.end, r.source_id) for r in passages.repeated_passages(docs).collect()}
    assert spans == {1: (100, 160, 0), 2: (0, 60, 0)}
    left = passages.remove_repeated_passages(docs)
    assert left.columns == docs.columns
    left = {r.doc_id: r.text for r in left.collect()}
    assert left == {**dict(enumerate(texts)), 1: prose(12, 100) + "\n", 2: prose(13, 90)}


@pytest.mark.parametrize("every", [7, 8, 10])
def test_passages_with_evenly_spread_changes_are_found(spark, every):
    texts = []
    for i in range(20):
        words = prose(100 + i, 60).split()
        edited = [f"changed{j}" if j % every == every - 1 else w for j, w in enumerate(words)]
        texts += [prose(200 + i, 80) + " " + " ".join(words), " ".join(edited) + " " + prose(300 + i, 80)]
    found = {(r.doc_id, r.source_id) for r in passages.repeated_passages(frame(spark, texts)).collect()}
    assert found == {(2 * i + 1, 2 * i) for i in range(20)}


def test_every_copy_of_a_passage_in_a_later_document_is_cut(spark):
    passage = prose(9, 60)
    parts = [prose(20 + i, 70) for i in range(4)]
    texts = [prose(10, 100) + " " + passage, f" {passage} ".join(parts), "same " * 400, "same " * 3_000]
    left = {r.doc_id: r.text for r in passages.remove_repeated_passages(frame(spark, texts)).collect()}
    assert left == {0: texts[0], 1: " ".join(parts), 2: texts[2], 3: ""}


def test_excerpts_do_not_hide_a_passage_that_later_documents_share(spark):
    words = prose(9, 60).split()
    inner = [words[:45], words[15:], words, words, words[5:55]]
    texts = [f"{prose(20 + i, 80)} {' '.join(part)} {prose(30 + i, 80)}" for i, part in enumerate(inner)]
    found = {r.doc_id: (r.source_id, r.start, r.end) for r in passages.repeated_passages(frame(spark, texts)).collect()}
    first = min(r.doc_id for r in frame(spark, texts).collect())
    assert found == {first + 3: (first + 2, 80, 140), first + 4: (first + 2, 80, 130)}


def test_every_verbatim_passage_is_found_among_excerpts(spark):
    rng = np.random.default_rng(5)
    pool = [prose(100 + i, 120).split() for i in range(6)]
    docs = []
    for i in range(250):
        parts = [prose(1_000 + i, 30).split()]
        for _ in range(3):
            start, length = rng.integers(0, 80), rng.integers(20, 75)
            parts += [pool[rng.integers(len(pool))][start:start + length], prose(int(rng.integers(1 << 30)), 9).split()]
        docs.append([w for part in parts for w in part])
    seen, expected = set(), set()
    for i, words in enumerate(docs):
        windows = {tuple(words[j:j + 50]): j for j in range(len(words) - 49)}
        expected |= {(i, j) for window, j in windows.items() if window in seen}
        seen |= windows.keys()
    df = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(docs)], "doc_id long, text string")
    spans = defaultdict(list)
    for r in passages.repeated_passages(df).collect():
        spans[r.doc_id].append((r.start, r.end))
    missed = {(i, j) for i, j in expected if not any(lo <= j and j + 50 <= hi for lo, hi in spans[i])}
    assert len(expected) > 1_000 and not missed


def test_rows_that_share_an_id_are_cut_one_by_one(spark):
    passage = prose(9, 60)
    rows = [(1, passage + " " + prose(10, 50)), (2, prose(11, 80) + " " + passage), (2, "short text"), (None, None)]
    left = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [
        (0, ""), (1, rows[0][1]), (2, "short text"), (2, prose(11, 80) + " ")]


def test_ranges_of_seeds_follow_the_texts_and_not_their_stored_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(passages, "RANGE_BYTES", 10_000)
    # Made up: the same words again and again, which are stored in very few bytes.
    frame(spark, ["same words " * 10_000] * 10).write.parquet(str(tmp_path / "docs"))
    texts = spark.read.parquet(str(tmp_path / "docs")).select(F.col("doc_id").alias("doc"), "text")
    assert passages.seed_ranges(texts) == 110


def test_packing_seeds_takes_few_bytes_a_word():
    # Made-up texts: 1.2 million words drawn at random.
    words = np.char.add("w", np.random.default_rng(5).integers(0, 90_000, (3_000, 400)).astype(str))
    batch = pa.RecordBatch.from_pydict({"doc": list(range(3_000)), "text": [" ".join(w) for w in words.tolist()]})
    tracemalloc.start()
    try:
        seeds = sum(int(b.column("numbers")[0].values.to_numpy().sum()) for b in passages._pack_seeds(25, 12)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert seeds == 3_000 * 396 and peak < 32 * words.size


def test_copies_take_little_more_memory_to_match_than_to_hold():
    # Made-up seeds: four documents that have all of them.
    n = 200_000
    data = zstandard.compress(np.arange(n, dtype=np.int32).tobytes() + np.ones(n, np.int32).tobytes())
    packed = [pa.RecordBatch.from_arrays(
        [pa.array([0], pa.int32()), pa.array([[doc]], pa.list_(pa.int64())), pa.array([[n]], pa.list_(pa.int32())),
         pa.array([data])], names=["range", "docs", "numbers", "data"]) for doc in range(4)]
    tracemalloc.start()
    try:
        matches = sum(map(len, passages._match_first(iter(packed))))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert matches == 3 * n and peak < 45 * 4 * n


def test_chains_follow_the_order_of_both_texts():
    ahead = [(i, i + 100) for i in range(0, 50, 5)]
    crossing = [(i + 60, i) for i in range(0, 20, 5)]
    found = passages.chains(ahead + crossing)
    assert sorted(c[0][:2] for c in found) == [(0, 100), (60, 0)]
    # An insertion of three words moves the diagonal but not the chain.
    assert len(passages.chains([(i, i + (3 if i > 25 else 0)) for i in (0, 6, 12, 24, 36, 42, 54)])) == 1


def test_a_change_near_the_edge_does_not_shorten_a_passage():
    around = [0] * 30
    for changed in (3, 48):
        equal = [1] * 52
        equal[changed] = 0
        assert passages.alike_stretches(np.array(around + equal + around), 50, 0.8) == [(30, 82)]
    assert passages.alike_stretches(np.array(around + [1] * 49 + around), 50, 0.8) == []


def test_stretches_are_found_wherever_a_full_search_finds_one():
    rng = np.random.default_rng(5)
    for _ in range(300):
        equal = (rng.random(40) < rng.choice([0.6, 0.75, 0.9])).astype(int)
        found = passages.alike_stretches(equal, 12, 0.8)
        assert all(hi - lo >= 12 and equal[lo:hi].mean() >= 0.8 - 1e-9 for lo, hi in found)
        for lo in range(29):
            for hi in range(lo + 12, 41):
                if equal[lo] and equal[hi - 1] and equal[lo:hi].mean() >= 0.8:
                    assert any(lo < end and start < hi for start, end in found)


# ---------------------------------------------------------------- mixing

def test_no_source_is_a_block_away_from_its_share(spark):
    shares = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 1.7), ("d", None)],
                                   "source string, weight double")
    rows = mixing.frame_schedule(shares, frame=200).collect()
    length = rows[0].frame
    assert sorted(s for r in rows for s in r.slots) == list(range(length))
    for r in rows:
        served = np.isin(np.arange(length), r.slots).cumsum()
        assert np.abs(served - (np.arange(length) + 1) * r.per_frame / length).max() < 1


def test_part_offsets_are_running_sums(spark):
    rows = [(source, part, 1 + part % 7) for source in "ab" for part in range(0, 2_000, 3 if source == "a" else 400)]
    expected, total = {}, Counter()
    for source, part, chars in rows:
        expected[source, part] = total[source]
        total[source] += chars
    found = mixing.part_offsets(spark.createDataFrame(rows, "source string, part long, chars long")).collect()
    assert {(r.source, r.part): r.offset for r in found} == expected and len(found) == len(rows)


def test_mix_places_every_document_within_its_window(spark, odd_docs):
    for weights in (None, {"src1": 3.0, "src2": 1.0}):
        placed = mixing.mix(odd_docs, weights=weights, block_chars=500).collect()
        assert sorted(r.row.doc_id for r in placed) == list(range(12))
        assert all(r.release <= r.slot < r.deadline for r in placed)
    mixed = mixing.in_mixed_order(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == 12


# ------------------------------------------------------------------ chat

@pytest.mark.parametrize("text", ["", "<|im_end|>", "<\\|im_start|>", "<\\\\||", "a\n<|", "\\", "<|<|\\|"])
def test_turns_are_read_back_exactly(text):
    part = dict.fromkeys(("ref", "width", "height", "seconds", "pages"))
    for role in ("assistant", "user", "odd\nrole %0A <|x"):
        halves = [{**part, "type": "text", "text": t} for t in (text[:1], text[1:])]
        formatted, start, end, refs, _ = chat.format_turn(role, halves)
        assert chat.read_turn(formatted) == (role, text)
        assert formatted.count("<|") == 2 and refs == []
        assert chat.unescape(formatted[start:end]) == (text if role == "assistant" else "")


def test_attachments_become_placeholders_in_order():
    part = dict.fromkeys(("text", "ref", "width", "height", "seconds", "pages"))
    parts = [{**part, "type": "image", "ref": "a.png", "width": 56, "height": 30},
             {**part, "type": "text", "text": "and"}, {**part, "type": "audio", "ref": "b.wav", "seconds": 2.0},
             {**part, "type": "document", "ref": None, "pages": 3}]
    formatted, _, _, refs, tokens = chat.format_turn("user", parts)
    assert chat.read_turn(formatted) == ("user", "<|image|>and<|audio|><|document|>")
    assert refs == ["a.png", "b.wav", ""] and tokens == 2 * 2 + 50 + 3 * 1024


# ---------------------------------------------------------- fingerprints

def test_syncmer_fingerprints(spark, odd_docs):
    text = F.col("text")
    rows = odd_docs.select("doc_id", fingerprints.fingerprint(text).alias("f"), "text").collect()
    by_id = {r.doc_id: r.f for r in rows}
    assert by_id[0] == by_id[1] and by_id[3] == by_id[4] == by_id[5] == "" and by_id[6]
    pair = spark.createDataFrame([(by_id[0], by_id[a]) for a in (1, 2, 3, 7)] + [("", "")], "a string, b string")
    near = [r[0] for r in pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == near[4] == 1.0 and near[1] > 0.3 and near[2] == 0.0 and near[3] < 0.1


def test_anchors_do_not_depend_on_their_surroundings(spark):
    inner = prose(20, 80)
    rows = spark.createDataFrame([(inner,), (prose(21, 33) + " " + inner + " " + prose(22, 9),)], "t string")
    alone, inside = ({(a["at"], a["hash"]) for a in r[0]} for r in rows.select(fingerprints.anchors(F.col("t"))).collect())
    assert {(at + 33, h) for at, h in alone} == {(at, h) for at, h in inside if 33 <= at <= 33 + 75}


# ---------------------------------------------------- toxicity and quality

def symbols_of(text):
    return toxicity.clause_counts(toxicity.Symbols(frozenset()).read(text), toxicity.clause_grammar())


def test_clauses_are_told_apart():
    kinds = list(toxicity.KINDS)
    found = {text: [k for k, n in zip(kinds, symbols_of(text)) if n] for text in (
        "what an idiot", "you absolute idiot", "he is not an idiot", 'she said he was an idiot',
        "you. An idiot", "a fine day")}
    assert list(found.values()) == [["i"], ["I"], ["I~"], ['I"'], ["i"], []]


def test_models_learn_planted_signals(spark):
    # Made up: toxic texts carry invented insults, bad texts repeat themselves.
    texts = [prose(i, 80) + (f" snurg{'abc'[i % 3]}le" if i % 5 == 0 else "") for i in range(400)]
    rows = spark.createDataFrame([(t, int(i % 5 == 0)) for i, t in enumerate(texts)], "text string, toxic int")
    model = toxicity.fit(rows)
    fresh = frame(spark, [prose(900, 80) + " snurgxx!", prose(901, 80), None, ""])
    scores = [r.score for r in toxicity.score(fresh, model).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 and max(scores[1:]) < 0.3
    rows = spark.createDataFrame([((prose(i, 30 + i % 40) + " ") * (1 if i % 3 else 4), int(i % 3 > 0)) for i in range(300)],
                                 "text string, quality int")
    forest = quality_model.fit(rows)
    fresh = frame(spark, [prose(902, 45), (prose(903, 42) + " ") * 4, None, ""])
    scores = [r.score for r in quality_model.score(fresh, forest).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 > 0.3 > scores[1] and all(0 <= s <= 1 for s in scores)


def test_slurs_count_only_where_they_are_frequent(spark):
    # Made up: "gromp..." comes once in many long texts and often in toxic ones.
    ends = "abcdefghij"
    texts = [prose(i, 400) + f" gromp{ends[i % 10]}x" if i % 5 else
             prose(i, 60) + "".join(f" gromp{ends[(i + j) % 10]}{ends[j]}" for j in range(4)) for i in range(400)]
    rows = spark.createDataFrame([(t, int(i % 5 == 0)) for i, t in enumerate(texts)], "text string, toxic int")
    model = toxicity.fit(rows)
    assert "gromp*" in model.slurs - model.insults
    fresh = frame(spark, [prose(900, 60) + " grompzz grompyy grompxx grompww", prose(901, 900) + " grompzz"])
    scores = [r.score for r in toxicity.score(fresh, model).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 and scores[1] < 0.3


@pytest.mark.parametrize("run,label", [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")])
def test_held_out_accuracy(spark, data_root, run, label):
    data_dir = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    right = run(spark, data_dir).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right > 0.97


# ---------------------------------------------------------- quality rules

def slow_measurements(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_ledger_equals_slow_counts(spark, odd_docs, odd_texts):
    rows = {r.doc_id: r for r in quality_rules.ledger(odd_docs).collect()}
    assert {i: tuple(r[1:7]) for i, r in rows.items()} == dict(enumerate(map(slow_measurements, odd_texts)))
    kept = quality_rules.keep_good_documents(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.failed == 0}


def test_ablation_counts_what_each_rule_alone_rejects(odd_docs):
    ledger = quality_rules.ledger(odd_docs)
    failed = [r.failed for r in ledger.collect()]
    for rule, fails, alone in quality_rules.ablation(ledger, quality_rules.FULL).collect():
        bit = quality_rules.mask_of((rule,))
        assert fails == sum(f & bit > 0 for f in failed) and alone == failed.count(bit)


# ---------------------------------------------------- packing and sharding

def test_packed_ids_are_the_tokenizers(odd_docs, odd_texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    expected = [library.encode(t or "", add_special_tokens=False).ids + [1] for t in odd_texts]
    pieces = packing.pack(odd_docs, tokenizer, length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.start == len(by_doc[p.doc_id]) and p.offset == len(by_sequence[p.sequence_id])
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        by_doc[p.doc_id] += ids
        by_sequence[p.sequence_id] += ids
    assert [by_doc[i] for i in range(len(odd_texts))] == expected
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert all(len(by_sequence[s]) == 64 for s in range(len(by_sequence) - 1))


def test_workers_hold_no_words_after_packing(spark, tokenizer):
    packing.tokenize(frame(spark, ["made up words", "some more"] * 8), tokenizer, "doc_id", "text", F.lit("")).collect()

    def held(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"words": [len(packing.word_ids(tokenizer))]})
    assert {r.words for r in spark.range(0, 64, 1, 8).mapInArrow(held, "words long").collect()} == {0}


def test_shards_are_even_and_gapless(odd_docs, scratch_dir):
    slots = defaultdict(list)
    for r in sharding.shuffled_shards(odd_docs, shards=5, bucket_bytes=3_000).collect():
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [2, 2, 2, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sharding.write_shards(odd_docs, f"{scratch_dir}/shards", shards=5)
    written = odd_docs.sparkSession.read.parquet(f"{scratch_dir}/shards")
    assert {r.doc_id: r.text for r in written.collect()} == {r.doc_id: r.text for r in odd_docs.collect()}


def test_empty_tables_give_no_rows(odd_docs, tokenizer):
    none = odd_docs.where("doc_id < 0")
    turns = none.select("doc_id", F.col("doc_id").alias("turn"), F.col("source").alias("role"), "text")
    for result in (near_dedup.near_duplicates(none), passages.repeated_passages(none), mixing.mix(none),
                   quality_rules.ledger(none), packing.pack(none, tokenizer), sharding.shuffled_shards(none),
                   chat.format_conversations(turns, "doc_id")):
        assert result.count() == 0
