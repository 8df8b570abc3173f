"""Rule-based quality filtering through a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule; a policy is a named, versioned set of rules that
reject.  Changing the policy, or asking what each rule costs, needs only
bitwise work on the ledger and never reads the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatework.llm.columns import let, words

SYMBOL_PATTERN = "[#*$%&|<>]"

# In bit order: each rule and the condition on the measurements that fails it.
RULES = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many_symbols": lambda m: 3 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 5 * m.n_dup_lines > 4 * m.n_lines,
    "long_words": lambda m: m.word_chars > 15 * m.n_words,
    "short_words": lambda m: m.word_chars < 2 * m.n_words,
}
BASE_RULES = ("few_words", "repeated_words")


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a version that results can cite."""
    version: str
    rules: tuple[str, ...]


BASE = Policy("base-1", BASE_RULES)
FULL = Policy("full-1", tuple(RULES))


def mask_of(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def words_in_repeated_windows(w: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more.

    Each window's hash is put above its position in one number, using as few
    bits for the position as the text needs, so that equal windows become
    neighbours once the numbers are sorted.
    """
    def positions(entries: Column, bits: Column) -> Column:
        same = lambda a, b: F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0
        twice = F.filter(entries, lambda e, i: F.coalesce(
            same(e, F.get(entries, i + 1)) | same(e, F.get(entries, i - 1)), F.lit(False)))
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return let(low, lambda mask: F.transform(twice, lambda e: e.bitwiseAND(mask)))

    def covered(at: Column) -> Column:
        return F.size(F.array_distinct(F.concat(
            at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2))))

    def count(bits: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
        entries = F.sort_array(F.transform(starts, lambda a, i: F.call_function(
            "shiftleft", F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)), bits)
            .bitwiseOR(i.cast("long"))))
        return let(let(entries, lambda e: positions(e, bits)), covered)
    return let(F.length(F.bin(F.size(w))), count)


def measure(text: Column) -> Column:
    """A struct of the measurements that the rules use."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: line.rlike("[^ \t\n\x0b\f\r]"))
    n_symbols = F.coalesce(F.regexp_count(text, F.lit(SYMBOL_PATTERN)), F.lit(0))
    return let(words(text), lambda w: let(lines, lambda x: F.struct(*[
        value.cast("long").alias(name) for name, value in {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_symbols": n_symbols,
            "n_lines": F.size(x),
            "n_dup_lines": F.size(x) - F.size(F.array_distinct(x)),
            "n_repeat_words": words_in_repeated_windows(w),
        }.items()])))


def failure_bits(measured: Column) -> Column:
    """The bits of the failed rules, from a struct made by ``measure``."""
    def bits(m: Column) -> Column:
        total = F.lit(0).cast("long")
        for i, fails in enumerate(RULES.values()):
            total = total.bitwiseOR(F.when(fails(m), F.lit(1 << i)).otherwise(0).cast("long"))
        return total
    return let(measured, bits)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failed``.

    ``failed`` has bit i set when the i-th of ``RULES`` fails.  A NULL text is
    measured like an empty one.  Repeated rows each get a row.
    """
    both = let(measure(F.col(text_col)), lambda m: F.struct(m.alias("m"), failure_bits(m).alias("failed")))
    return docs.select(id_col, both.alias("row")).select(id_col, "row.m.*", "row.failed")


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col(failed).bitwiseAND(F.lit(mask_of(policy.rules)).cast("long")) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: documents that ``fails`` it, and those it
    ``alone`` rejects, which dropping the rule would bring back.

    The ledger is first counted by failure bits, of which there are few.
    """
    counts = rows.groupBy("failed").count()
    hit = F.col("failed").bitwiseAND(F.lit(mask_of(policy.rules)).cast("long"))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).cast("long").alias("bit"))
                               for r in policy.rules])).alias("r")
    return (counts.select("count", hit.alias("hit"), each)
            .groupBy("r.rule")
            .agg(F.sum(F.when(F.col("hit").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))
                       .otherwise(0)).alias("fails"),
                 F.sum(F.when(F.col("hit") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("alone")))


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        policy: Policy = FULL) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes a policy."""
    spare_name = "_".join(["failed", *docs.columns])  # longer than any column's name
    judged = docs.withColumn(spare_name, failure_bits(measure(F.col(text_col))))
    return judged.where(passes(policy, spare_name)).drop(spare_name)
