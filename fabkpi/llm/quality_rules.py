"""Quality rules with a bitmask ledger.

`assess` measures each text once and evaluates every rule once. It stores the measurements
and one bit per failed rule. Policies are sets of rules, so a new policy version or an ablation
reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabkpi.llm.text import SPACES, split_words, text_or_empty

SYMBOLS = "#*$%&|<>"
#: A window's key holds 36 bits of its hash above 28 bits of its position.
POSITION_BITS = 28
POSITION_MASK = (1 << POSITION_BITS) - 1


@dataclass(frozen=True)
class Rule:
    """One rule: its bit in the ledger, its name and the SQL condition under which a text fails."""

    bit: int
    name: str
    fails: str


#: Bits are permanent: a retired rule keeps its bit, so that stored ledgers stay readable.
RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbol_heavy", "5 * n_symbols > 2 * n_words"),
    Rule(3, "duplicate_lines", "3 * n_dup_lines > n_lines"),
    Rule(4, "word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)
BASE_RULES = ("too_few_words", "repeated_windows")
#: Each policy version names the rules that it enforces.
POLICIES = {
    "v1": BASE_RULES,
    "v2": (*BASE_RULES, "symbol_heavy", "duplicate_lines", "word_length"),
}


def rule_mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << rule.bit for rule in rules}
    return sum(bits[name] for name in set(names))


def _repeat_words(words: Column, keys: Column) -> Column:
    """Words inside 3-word windows found twice or more. `keys`: sorted window keys.

    Neighbours with equal hash bits are compared word by word, at distance one and two, so that
    two different windows that share a hash don't hide a repeat.
    """

    def position(key: Column) -> Column:
        return key.bitwiseAND(F.lit(POSITION_MASK)).cast("int")

    def same(key: Column, other: Column) -> Column:
        a, b = position(key), position(other)
        equal = F.shiftright(key, POSITION_BITS) == F.shiftright(other, POSITION_BITS)
        for step in range(3):
            equal = equal & (F.get(words, a + step) == F.get(words, b + step))
        return F.coalesce(equal, F.lit(False))

    repeated = F.filter(
        keys,
        lambda key, i: same(key, F.get(keys, i + 1))
        | same(key, F.get(keys, i - 1))
        | same(key, F.get(keys, i + 2))
        | same(key, F.get(keys, i - 2)),
    )
    return F.sort_array(F.transform(repeated, position))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs` with its id and the measurements that rules use.

    Null text has no words. Repeated rows and null ids stay as they are. Other columns of `docs`
    are left out, so their names can't clash.
    """
    text = docs.select(F.col(id_column), text_or_empty(text_column).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    split = text.select(
        id_column,
        split_words(F.col("text")).alias("words"),
        lines.alias("lines"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    words = F.col("words")
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    keys = F.transform(
        starts,
        lambda word, i: F.shiftleft(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), POSITION_BITS
        ).bitwiseOR(i.cast("long")),
    )
    keyed = split.withColumn("keys", F.sort_array(keys))
    found = keyed.withColumn("repeats", _repeat_words(words, F.col("keys")))
    at = F.col("repeats")
    covered = F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    measures = F.struct(
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )
    # Filters on measurements stay above this one-row expansion. Pushed below it, they would
    # repeat the whole computation for each mention of a measurement.
    return found.select(id_column, F.inline(F.array(measures)))


def assess(
    docs: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The ledger: the measurements of each row and `failures`, with the bit of each failed rule set."""
    bits = F.lit(0).cast("long")
    for rule in rules:
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, id_column, text_column).withColumn("failures", bits)


def passes(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(policy, rules))) == 0


def ablation(ledger: DataFrame, policy: Sequence[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of the policy: rows that fail it, and rows that only it removes.

    The ledger is first counted per failure mask. There are at most two to the number of rules
    masks, so the rest of the work has a fixed size.
    """
    mask = rule_mask(policy, rules)
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("mask")).agg(F.count("*").alias("n"))
    chosen = [rule for rule in rules if rule.name in set(policy)]
    table = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in chosen]))
    return (
        counts.select("mask", "n", table.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
        )
    )
