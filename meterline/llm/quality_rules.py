"""Quality rules as a stored ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one
bit per broken rule, so a policy (a version of "which rules reject") is a bit mask
applied to stored rows, and the effect of dropping a rule is a bitwise aggregation.
Texts are never read again to change a policy. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.texts import SPACES, documents, whole_text
from meterline.session import run_folder

WINDOW = 5  # words in a window that counts as repeated when found twice

# Rule name to the condition that breaks it, over the measurements below. The position
# of a rule is its bit, so new rules go to the end and stored ledgers stay valid.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "exclamations": "4 * n_exclamations > n_words",
}
BASE_RULES = ("few_words", "repeated_passages")


@dataclass(frozen=True)
class Policy:
    """A named version of which rules reject a document."""

    name: str
    rejects: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rejects)


BASE_POLICY = Policy("base-1", BASE_RULES)
PROSE_POLICY = Policy("prose-1", tuple(RULES))


def _count(text: Column, of: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, of, ""))).cast("long")


def _neighbours(left: Column, right: Column, distance: int) -> Column:
    """Hashes of each element of ``left`` with the element of ``right`` that far behind it."""
    behind = F.slice(right, F.lit(distance + 1), F.lit(2**30))
    return F.zip_with(left, behind, lambda x, y: F.xxhash64(x, y))


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the measurements that the rules read, for every row's whole text.

    Windows are compared by a 64-bit hash of their words, within one text only.
    """
    body, words, n_words = F.col("body"), F.col("words"), F.col("n_words").cast("int")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.col(key), whole_text(text).alias("body")).select(
        key,
        F.array_remove(F.split(body, SPACES), "").alias("words"),
        lines.alias("lines"),
        _count(body, r"[#*$%&|<>]+").alias("n_symbols"),
        F.length(F.regexp_replace(body, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        _count(body, "!+").alias("n_exclamations"),
    )
    measured = split.select(
        key, "n_symbols", "n_capitals", "n_exclamations", "words",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _neighbours(words, words, 1).alias("pairs"),
    ).withColumn("fours", _neighbours(F.col("pairs"), F.col("pairs"), 2)).drop("pairs")
    # A repeated window starts with repeated four words; most texts have none and stop
    # here. In the others, equal windows are neighbours once sorted.
    fours = F.slice("fours", F.lit(1), F.greatest(n_words - 3, F.lit(0)))
    windows = F.slice(
        _neighbours(F.col("fours"), words, WINDOW - 1), F.lit(1), F.greatest(n_words - WINDOW + 1, F.lit(0))
    )
    sorted_windows = measured.withColumn("n_fours", F.size(fours)).withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct(fours)) < F.col("n_fours"),
            F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("words", "fours", "n_fours")
    ordered = F.col("ordered")
    repeated = F.filter(
        F.transform(
            ordered,
            lambda x, j: F.when(
                x["h"].eqNullSafe(F.get(ordered, j - 1)["h"])
                | x["h"].eqNullSafe(F.get(ordered, j + 1)["h"]),
                x["i"],
            ),
        ),
        lambda i: i.isNotNull(),
    )
    covered = F.aggregate(
        F.array_sort(repeated),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda seen, i: F.struct(
            (i + WINDOW).alias("end"),
            (seen["total"] + F.least(F.lit(WINDOW), i + WINDOW - seen["end"])).alias("total"),
        ),
    )["total"]
    return sorted_windows.withColumn(
        "n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")
    ).drop("ordered")


def evaluate_rules(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ledger: ``key``, measurements and ``failed`` (a bit per broken rule).

    One row per input row, repeated rows included; other columns are left out. A NULL or
    empty text has no words, so it breaks ``few_words`` alone. An empty table gives no rows.
    """
    bits = [
        F.when(F.expr(broken), F.lit(1 << bit)).otherwise(F.lit(0))
        for bit, broken in enumerate(RULES.values())
    ]
    failed = reduce(lambda a, b: a.bitwiseOR(b), bits)
    return measure(docs, key, text).withColumn("failed", failed.cast("long"))


def store_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write the ledger and return the stored rows, which every policy then shares."""
    ledger.write.parquet(path)
    return ledger.sparkSession.read.parquet(path)


def passes(policy: Policy) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policies: Iterable[Policy]) -> DataFrame:
    """What each rule does in each policy, from stored bits alone.

    Returns ``policy``, ``rule``, ``n_broken`` (documents that break the rule) and
    ``n_only`` (documents that the policy would keep without this rule). Rows are first
    counted per combination of bits, so only those few counts are shuffled.
    """
    policies = list(policies)
    rules = F.explode(F.array(*(
        F.struct(
            F.lit(policy.name).alias("policy"), F.lit(rule).alias("rule"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"),
        )
        for policy in policies for rule in policy.rejects
    )))
    combined = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    failed, bit = F.col("failed"), F.col("r.bit")
    broken = F.when(failed.bitwiseAND(bit) != 0, F.col("n")).otherwise(0)
    only = F.when(failed.bitwiseAND(F.col("r.mask")) == bit, F.col("n")).otherwise(0)
    return combined.select("failed", "n", rules.alias("r")).groupBy("r.policy", "r.rule").agg(
        F.sum(broken).alias("n_broken"), F.sum(only).alias("n_only")
    )


def keep_good_documents(docs: DataFrame, policy: Policy = PROSE_POLICY, text: str = "text") -> DataFrame:
    """Rows of ``docs``, all columns unchanged, whose text passes the policy.

    A NULL or empty text has no words and is rejected where the policy wants some. Repeated
    rows stay repeated; an empty table gives no rows. The policy is applied to a stored
    ledger: a filter right above the measurements would be pushed below them and measure
    every text again for each word.
    """
    held = docs.select(F.struct("*").alias("row"), F.col(text).alias("own_text"))
    ledger = evaluate_rules(held, "row", "own_text").select("row", "failed")
    return store_ledger(ledger, run_folder(docs.sparkSession, "quality")).where(passes(policy)).select("row.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every stored document, to keep prose and drop boilerplate, symbol soup and shouting.

    ``only_rule`` names the rule that alone rejects a document, for tuning policies.
    """
    ledger = store_ledger(evaluate_rules(documents(spark, folder)), run_folder(spark, "quality"))
    rejecting = F.col("failed").bitwiseAND(F.lit(PROSE_POLICY.mask))
    only = reduce(
        lambda rest, item: F.when(rejecting == 1 << item[0], F.lit(item[1])).otherwise(rest),
        enumerate(RULES), F.lit(None).cast("string"),
    )
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"), passes(PROSE_POLICY).alias("kept"),
        "n_lines", "n_capitals", "n_exclamations", "failed", only.alias("only_rule"),
    )
