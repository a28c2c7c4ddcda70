"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores one bit per
failed rule next to the measurements behind it; a policy is then only a mask
over those bits, so a new policy version or an ablation never reads a text
again.

Rows: a NULL or blank text has zero words and fails ``too_few_words``.
Repeated rows are judged one by one.  Columns of the input that share a name
with a ledger column are replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.columns import WHITE_SPACE, words

SYMBOLS = "#*$%&|<>"

# Rule name -> condition under which a document fails it; bit i belongs to rule i.
# Integer arithmetic keeps verdicts exact at the thresholds.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A named set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_words"))
STANDARD = Policy("2024-1", tuple(RULES))


def _covered_by_repeated_windows(words_col: str, width: int) -> Column:
    """How many words lie in windows of ``width`` words that occur at least twice.

    Windows are hashed, sorted with their positions and compared with their
    neighbours, so a text of n words costs n log n and never leaves its row.
    """
    window = ", ".join(f"{words_col}[i + {k}]" for k in range(width))
    sorted_windows = (f"sort_array(transform(sequence(0, size({words_col}) - {width}), "
                      f"i -> named_struct('h', xxhash64({window}), 'i', i)))")
    covered = ", ".join(f"r.i + {k}" for k in range(width))
    # transform(array(x), s -> ...) names an intermediate value inside the expression.
    return F.expr(f"""
        CASE WHEN size({words_col}) <= {width} THEN 0L ELSE
        transform(array({sorted_windows}), s ->
          CAST(size(array_distinct(flatten(transform(
            filter(s, (r, j) -> get(s, j - 1).h <=> r.h OR get(s, j + 1).h <=> r.h),
            r -> array({covered}))))) AS BIGINT))[0] END""")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules use."""
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns({"_words": words(F.col(text)),
                            "_lines": F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    return out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(body, WHITE_SPACE, "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _covered_by_repeated_windows("_words", 3),
    }).drop("_words", "_lines")


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failed_rules``, the bitmask of the rules that each row fails."""
    bits = " | ".join(f"IF({condition}, {1 << i}L, 0L)" for i, condition in enumerate(RULES.values()))
    return measure(docs, text).withColumn("failed_rules", F.expr(bits))


def fails(policy: Policy) -> Column:
    """Whether a ledger row breaks any rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: rows it fails, and rows that only it removes.

    Rows are first counted per bit pattern (at most one pattern per subset of
    rules), so the ledger is scanned once whatever the number of rules.
    """
    patterns = (ledger.select(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits"))
                .groupBy("bits").count())
    names = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in policy.rules))
    hit = F.col("r.bit").bitwiseAND(F.col("bits")) != 0
    return (patterns.withColumn("r", F.explode(names))
            .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0))
                 .alias("removed_by_it_alone")))
