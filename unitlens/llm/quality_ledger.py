"""Quality rules as a bitmask ledger.

``rule_ledger`` reads every text once and keeps its measurements together with one
failure bit per rule.  A policy is a named, versioned set of rules, so applying another
policy, or asking what a policy would lose or keep without one of its rules
(``ablation``), is bit arithmetic on the ledger and never reads the texts again.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  A null text has no words, like an empty one, and fails ``short``.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words")

# Rule name -> SQL condition on the measurements under which a text fails.  The position
# is the rule's bit: append new rules, never reorder them, or stored ledgers change meaning.
RULES = {
    "short": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "capitals": "100 * n_upper_words > 30 * n_words",
}
BITS = {rule: 1 << i for i, rule in enumerate(RULES)}

# Policy version -> the rules it applies.
POLICIES = {
    "base": ("short", "repeated_passages"),
    "2": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(BITS[rule] for rule in POLICIES[policy])


def repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words),
            sum(1 for word in words if len(word) > 1 and word.isupper()))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    rows = [measure(text.as_py()) for text in texts]
    columns = zip(*rows) if rows else [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``ledger``: the measurements and ``failed``, the bits of the failed rules.

    Every row stays, repeated ones too; a column already called ``ledger`` is replaced.
    """
    failed = " | ".join(
        f"if({re.sub(r'\b(n_\w+|word_chars)\b', r'ledger.\1', rule)}, {BITS[name]}L, 0L)"
        for name, rule in RULES.items())
    return (docs.withColumn("ledger", _measures(F.col(text)))
            .withColumn("ledger", F.col("ledger").withField("failed", F.expr(failed))))


def passes(policy: str, ledger: str = "ledger"):
    """Condition: the row fails none of the policy's rules."""
    return F.col(f"{ledger}.failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: one row per rule from one pass over the ledger.

    ``failing`` rows fail the rule; ``only_this`` fail no other rule of the policy, so
    they would be kept without it.  An empty ledger gives zeros.
    """
    failed = F.col("ledger.failed").bitwiseAND(F.lit(policy_mask(policy)))
    counts = ledger.agg(*(
        F.struct(F.lit(rule).alias("rule"),
                 F.count_if(failed.bitwiseAND(F.lit(BITS[rule])) != 0).alias("failing"),
                 F.count_if(failed == BITS[rule]).alias("only_this")).alias(rule)
        for rule in POLICIES[policy]))
    return counts.select(F.inline(F.array(*POLICIES[policy])))


def keep_good(docs: DataFrame, policy: str = "2", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, with their own columns."""
    kept = rule_ledger(docs.withColumn("ledger_row", F.struct("*")), text).filter(passes(policy))
    return kept.select("ledger_row.*")
