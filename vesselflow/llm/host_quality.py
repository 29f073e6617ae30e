"""Quality rules whose strictness follows the record of a document's host.

Every document is measured and tested by per-document rules. Failures are summed by
host, each host's failure rate is drawn towards the rate of all hosts by a beta prior
fitted to the hosts themselves (a host with few documents is judged mostly by the
prior), and the rate sets how far the documents of a host may go beyond the limits of
the further rules: up to twice the limit on a host without failures, less the worse its
record is, and no further than the limit on a poor host. So a clear breach removes a
document anywhere and a slight one only where others fail, too. The base rules are the
same for all hosts. A document that breaks no rule is kept whatever its host.

Defined results: a missing text has no words and fails; a missing host is a host of
its own; equal rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.operators.evaluation import with_computed
from vesselflow.operators.sizing import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5  # words in a window that counts as repeated
POOR = 0.7  # a host with this failure rate is poor, however the others do

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, columns: Sequence[str], host: str = "source") -> DataFrame:
    """One row per document: the given columns as the struct `document`, its host, the
    measures, base_failed, and excess: the greatest ratio of a measure to its limit in
    the further rules, which are broken above 1."""
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"), F.col(host).alias("host"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = with_computed(rows, {
        "words": F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long"),
    })
    # A hash for each window of words, by its place in the text.
    hashes = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
    )
    rows = with_computed(rows.drop("text"), {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "windows": F.when(F.size("words") >= WINDOW, hashes),
    }).drop("words", "lines")
    # Only texts that repeat a window are sorted to find which.
    rows = with_computed(rows, {"windows": F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
    )})
    same = lambda window, k: F.coalesce(F.get("windows", k)["hash"] == window["hash"], F.lit(False))
    rows = with_computed(rows, {"windows": F.sort_array(F.transform(
        F.filter("windows", lambda w, i: same(w, i + 1) | ((i > 0) & same(w, F.greatest(i - 1, F.lit(0))))), lambda w: w["at"],
    ))})
    covered = F.transform("windows", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("windows", i + 1) - at, F.lit(WINDOW))))
    rows = with_computed(rows, {
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)),
    }).drop("windows")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    n_words, word_chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    excess = F.greatest(
        10 * F.col("n_symbols") / n_words, 10 * F.col("n_dup_lines") / (3 * F.greatest("n_lines", F.lit(1))),
        word_chars / (12 * n_words), 3 * n_words / word_chars,
    )
    return rows.select("document", "host", *MEASURES, base_failed.alias("base_failed"), excess.alias("excess"))


def host_rates(measured: DataFrame) -> DataFrame:
    """host, n_docs, n_failed (by any rule), rate: the failure rate under the fitted beta
    prior, and allowed: the greatest excess that the host's documents may have. It falls
    from 2 at a rate of 0 to 1 at twice the mean rate, or at POOR if that is less.

    The prior's mean is the mean rate of the hosts and its strength follows from how
    much the rates differ beyond what chance gives hosts of their size.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum((F.col("base_failed") | (F.col("excess") > 1)).cast("long")).alias("n_failed"),
    ).checkpoint()
    own = F.col("n_failed") / F.col("n_docs")
    mean, spread, inverse = hosts.select(F.avg(own), F.var_pop(own), F.avg(1 / F.col("n_docs"))).first()
    if mean is None:
        return hosts.select("*", F.lit(None).cast("double").alias("rate"), F.lit(None).cast("double").alias("allowed"))
    chance = mean * (1 - mean)
    beyond = spread - chance * inverse
    strength = min(max(chance / beyond - 1, 1.0), 1e6) if beyond > 0 else 1e6
    rate = (F.col("n_failed") + strength * mean) / (F.col("n_docs") + strength)
    poor = min(2 * mean, POOR) or POOR
    return hosts.withColumn("rate", rate).withColumn("allowed", 2 - F.least(F.col("rate") / poor, F.lit(1.0)))


def judge(measured: DataFrame, rates: DataFrame) -> DataFrame:
    """measured with kept: false for documents that fail a base rule or exceed the limits
    of the further rules by more than their host's record allows."""
    # On hosts without failures no document exceeds a limit.
    failing = broadcast_if_small(rates.where("n_failed > 0").select(F.col("host").alias("failing_host"), "allowed"))
    judged = measured.join(failing, F.col("host").eqNullSafe(F.col("failing_host")), "left")
    within = F.col("excess") <= F.coalesce("allowed", F.lit(1.0))
    return judged.withColumn("kept", ~F.col("base_failed") & within).drop("allowed", "failing_host")


def document_verdicts(docs: DataFrame) -> DataFrame:
    """The measures and the verdict of every document."""
    measured = measure(docs, ["doc_id"]).checkpoint()
    return judge(measured, host_rates(measured)).select("document.*", *MEASURES, "base_failed", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that the rules keep."""
    rates = host_rates(measure(docs, []))
    return judge(measure(docs, docs.columns), rates).where("kept").select("document.*")
