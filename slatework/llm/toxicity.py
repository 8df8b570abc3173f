"""Toxicity scores from a weighted finite-state grammar over clauses.

A text becomes a string of symbols: insults, threats, words that address someone
(targets), negations, verbs of saying, clause ends and other words.  Small
transducers each read such a string and rewrite it: one marks insults and
threats that have a target, one those that are negated, one those inside
reported speech.  Composed, they are one transducer that finds matched clauses
rather than single words: "you idiot", "not an idiot", "she called him an idiot".
A text's score weighs how often each kind of clause occurs.

Function words and a few common insults are given.  Further insults, as words or
word beginnings, and the weights of the clause kinds are learned from labels.  Some
beginnings turn up in any long text by chance and insult only where they are
frequent: these slurs are a kind of their own, weighed by their rate.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatework.llm.batches import batch_writer, in_chunks, rows_of
from slatework.session import ensure_checkpoint_dir

INSULT, THREAT, SLUR, TARGET, NEGATION, REPORT, END, OTHER = "itsn!r.-"
# Words of each kind in English, German, French and Spanish.
GIVEN_WORDS = {
    INSULT: "idiot moron stupid loser scum trash pathetic worthless disgusting "
            "trottel dummkopf crétin imbécile imbécil estúpido",
    THREAT: "kill hurt destroy beat töten verletzen tuer frapper matar golpear",
    TARGET: "you your he she they them du dich dein ihr sie tu toi vous elle usted tú ella",
    NEGATION: "not no never isn't aren't nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says called wrote sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
# Kinds of clause: a bare or targeted (capital) insult, threat or slur, which can be
# negated (~) and reported (").  The weight is what is assumed without evidence.
KINDS = {kind + mark: weight * factor
         for kind, weight in (("i", 2.0), ("I", 3.0), ("t", 0.5), ("T", 2.0), ("s", 1.0), ("S", 1.5))
         for mark, factor in (("", 1.0), ("~", 0.5), ('"', 0.5), ('~"', 0.25))}
REACH = 4  # words for which a target or negation counts; reported speech lasts three times that
STEMS = (4, 5, 6)  # letters of the word beginnings that can be learned as insults
SLUR_WORDS = 150  # a slur is frequent if it comes at least once in so many words
MAX_LABELLED = 20_000
MIN_EVIDENCE = 14.0  # log-likelihood gain; about one chance find in a million candidates
CACHED_WORDS = 500_000
# Odd numbers, each of which puts the hashes of a text's word triples in another
# order.  Texts with 80 % of their triples in common share the smallest hash in
# one of these orders almost surely.
FAMILY_MULTIPLIERS = (1, 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1)
EDGES = re.compile(r"^\W+|\W+$")

Transducer = dict[tuple[int, str], tuple[int, str]]


def after(trigger: str, rewrite: dict[str, str], symbols: set[str], reach: int) -> Transducer:
    """A transducer that rewrites symbols up to ``reach`` words after a trigger.

    Its state is the number of words left; the end of a clause sets it to 0.
    """
    return {(left, s): (reach if s == trigger else 0 if s == END else max(0, left - 1),
                        rewrite.get(s, s) if left else s)
            for left in range(reach + 1) for s in symbols}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that does to a string what ``first`` and then ``second`` do."""
    symbols = {symbol for _, symbol in first}
    states, rules = {(0, 0): 0}, {}
    queue = [(0, 0)]
    for a, b in queue:
        for symbol in symbols:
            next_a, middle = first[a, symbol]
            next_b, out = second[b, middle]
            if (next_a, next_b) not in states:
                states[next_a, next_b] = len(states)
                queue.append((next_a, next_b))
            rules[states[a, b], symbol] = (states[next_a, next_b], out)
    return rules


def clause_grammar() -> Transducer:
    """The composed transducer for targets, negation and reported speech."""
    symbols = {INSULT, THREAT, SLUR, TARGET, NEGATION, REPORT, END, OTHER}
    grammar = after(TARGET, {INSULT: "I", THREAT: "T", SLUR: "S"}, symbols, REACH)
    for trigger, mark, reach in ((NEGATION, "~", REACH), (REPORT, '"', 3 * REACH)):
        made = {out for _, out in grammar.values()}
        grammar = compose(grammar, after(trigger, {s: s + mark for s in made if s in KINDS}, made, reach))
    return grammar


class Symbols(dict):
    """The symbols of each white-space-separated word, found when first used."""

    def __init__(self, insults: frozenset[str], slurs: frozenset[str] = frozenset()):
        super().__init__()
        self.given = {word: s for s, words in GIVEN_WORDS.items() for word in words.split()}
        self.learned = {INSULT: insults, SLUR: slurs}

    def __missing__(self, word: str) -> str:
        bare = EDGES.sub("", word)
        symbol = self.given.get(bare) or next(
            (s for s, known in self.learned.items() if not known.isdisjoint(features(bare))), OTHER)
        self[word] = symbol = symbol + (END if word[-1] in ".!?;:" else "")
        return symbol

    def read(self, text: str) -> str:
        if len(self) > CACHED_WORDS:
            self.clear()
        return "".join(map(self.__getitem__, text.lower().split()))


def features(word: str) -> list[str]:
    """What can be learned of a bare word: itself and, with a star, its beginnings."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)] if len(word) >= min(STEMS) else []


@dataclass(frozen=True)
class Model:
    insults: frozenset[str]
    slurs: frozenset[str]
    weights: tuple[float, ...]  # by kind of clause, in the order of KINDS
    bias: float


def clause_counts(symbols: str, grammar: Transducer) -> np.ndarray:
    """How often each kind of clause occurs in a symbol string.

    Slurs are counted per ``SLUR_WORDS`` words.
    """
    counts = dict.fromkeys(KINDS, 0)
    if INSULT in symbols or THREAT in symbols or SLUR in symbols:
        state = 0
        for symbol in symbols:
            state, out = grammar[state, symbol]
            if out in counts:
                counts[out] += 1
        stretches = (len(symbols) - symbols.count(END)) / SLUR_WORDS
        return np.array([n / stretches if kind[0] in "sS" else n for kind, n in counts.items()])
    return np.zeros(len(counts))


def _bare_words(text: str | None) -> list[str]:
    return [EDGES.sub("", w) for w in (text or "").lower().split()]


def _families(ddl: str):
    """(row, toxic, text) -> hashes of each text, of which near copies share some."""
    write = batch_writer(ddl)

    def found(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, toxic, text in rows:
            words = _bare_words(text)
            hashes = np.array([zlib.crc32(" ".join(words[i:i + 3]).encode("utf-8", "surrogatepass"))
                               for i in range(max(1, len(words) - 2))], np.uint32)
            yield row, toxic, [int((hashes * np.uint32(m)).min()) for m in FAMILY_MULTIPLIERS]
    return lambda batches: in_chunks(found(rows_of(batches)), write)


def _candidates(ddl: str):
    """(toxic, text) -> each text's features and whether each is frequent in it."""
    write = batch_writer(ddl)

    def found(rows: Iterator[tuple]) -> Iterator[tuple]:
        for toxic, text in rows:
            words = _bare_words(text)
            count = Counter(f for w in words for f in features(w))
            yield toxic, list(count), [n * SLUR_WORDS >= len(words) for n in count.values()]
    return lambda batches: in_chunks(found(rows_of(batches)), write, 500)


def learn_insults(labelled: DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Insults, which (almost) only toxic texts have, and slurs, which (almost)
    only toxic texts have often; both are words and beginnings.

    ``labelled`` has (text, toxic).  Of near copies one text counts, so that a
    much-copied text isn't taken for evidence about all its words.
    """
    numbered = labelled.select(F.monotonically_increasing_id().alias("row"), "toxic", "text")
    ddl = "row long, toxic int, families array<long>"
    chosen = numbered.mapInArrow(_families(ddl), ddl)
    for i in range(len(FAMILY_MULTIPLIERS)):
        chosen = chosen.withColumn("family", F.get("families", F.lit(i))).dropDuplicates(["family"])
    chosen = chosen.select("row", "toxic").checkpoint()
    n_texts, n_toxic = chosen.agg(F.count("toxic"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n_texts:
        return frozenset(), frozenset()
    ddl = "toxic int, features array<string>, frequent array<boolean>"
    # No more rows of one number than there are labelled texts.
    texts = numbered.join(F.broadcast(chosen.select("row")), "row").select("toxic", "text")
    each = (texts.mapInArrow(_candidates(ddl), ddl)
            .select("toxic", F.explode(F.arrays_zip("features", "frequent")).alias("f"))
            .select("toxic", "f.features", "f.frequent"))
    often = F.when(F.col("frequent"), F.col("toxic"))
    counts = each.groupBy("features").agg(
        F.sum("toxic").alias("p"), F.count("toxic").alias("n"),
        F.coalesce(F.sum(often), F.lit(0)).alias("often_p"), F.count(often).alias("often_n"))

    def sure(p: Column, n: Column) -> Column:
        def term(count: Column, share: float) -> Column:
            return F.when(count > 0, count * F.log(count / (n * share))).otherwise(0.0)
        gain = term(p, n_toxic / n_texts) + term(n - p, 1 - n_toxic / n_texts)
        return (gain > MIN_EVIDENCE) & (p > 9 * (n - p))
    found = (counts.select("features", sure(F.col("p"), F.col("n")).alias("insult"),
                           sure(F.col("often_p"), F.col("often_n")).alias("slur"))
             .where("insult or slur").collect())
    insults = {r.features for r in found if r.insult}
    slurs = {r.features for r in found if not r.insult}
    # A rare form of a slur is no surer sign than the slur itself.
    forms = tuple(s[:-1] for s in slurs if s.endswith("*"))
    return frozenset(i for i in insults if not i.startswith(forms)), frozenset(slurs)


def fit(labelled: DataFrame, rounds: int = 300, ridge: float = 0.02) -> Model:
    """Learn insults and clause weights from (text, toxic) rows.

    At most ``MAX_LABELLED`` rows are meant to be given.  The weights are those
    of a logistic regression on the clause counts that is drawn towards
    ``KINDS``; without labels of both kinds those are used as they are.
    """
    insults, slurs = learn_insults(labelled)
    grammar, kinds = clause_grammar(), len(KINDS)
    ddl = "toxic int, counts array<double>"
    write = batch_writer(ddl)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = Symbols(insults, slurs)
        return in_chunks(((toxic, clause_counts(symbols.read(text or ""), grammar).tolist())
                          for text, toxic in rows_of(batches)), write)
    rows = labelled.mapInArrow(count, ddl).groupBy("toxic", "counts").count().collect()
    prior = np.array([*KINDS.values(), -2.0])
    if len({row.toxic for row in rows}) < 2:
        return Model(insults, slurs, tuple(prior[:kinds]), float(prior[-1]))
    x = np.array([[*np.log1p(row.counts), 1.0] for row in rows])
    y, size = np.array([row.toxic for row in rows]), np.array([row["count"] for row in rows], float)
    w = prior.copy()
    for _ in range(rounds):  # Newton steps, damped by the ridge
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (size * (p - y)) + ridge * (w - prior)
        step = np.linalg.solve((x.T * (size * p * (1 - p) + 1e-9)) @ x + ridge * np.eye(len(w)), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return Model(insults, slurs, tuple(w[:kinds]), float(w[-1]))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row; 0 to 1, higher when more likely toxic.

    NULL and empty texts are scored like texts without a matched clause.
    """
    ddl = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double"
    write, grammar = batch_writer(ddl), clause_grammar()
    weights = np.array(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = Symbols(model.insults, model.slurs)
        for batch in batches:
            counts = [clause_counts(symbols.read(t.as_py() or ""), grammar) for t in batch.column(1)]
            logits = np.log1p(np.array(counts).reshape(-1, len(weights))) @ weights + model.bias
            yield write(list(zip(batch.column(0).to_pylist(), (1 / (1 + np.exp(-logits))).tolist())))
    return docs.select(id_col, text_col).mapInArrow(run, ddl)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, keep, id_col: str = "doc_id",
                    text_col: str = "text", size: int = MAX_LABELLED) -> DataFrame:
    """(text, label) of up to ``size`` labelled documents for which ``keep`` holds.

    The choice is by a hash of the id, so it is the same in each run.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (labels.where(keep & F.col(label).isNotNull()).select(id_col, label)
              .orderBy(F.xxhash64(id_col), id_col).limit(size))
    # No more than ``size`` rows of two numbers.
    return (docs.join(F.broadcast(chosen), id_col)
            .select(F.col(text_col).alias("text"), F.col(label).cast("int").alias(label)).checkpoint())
