"""Quality rules whose cutoffs carry a guarantee against rejecting good documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cardlens.llm.storage import stage

_SPACES = r"[\x20\x09-\x0D]+"
_VISIBLE = r"[^\x20\x09-\x0D]"

#: Signals and their candidate cutoffs, from the mildest to the strictest.  A document fails a rule if the signal reaches
#: the cutoff.  All are shares of the document's words, except for the share of its lines that repeat and the mean
#: number of characters in a word.
RULES = {
    "symbol_share": [2.0, 1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05],
    "exclamation_share": [1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05],
    "shouted_share": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2],
    "repeated_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15],
    "repeated_word_share": [0.2, 0.18, 0.16, 0.14, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04],
    "word_length": [40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 14.0, 13.0, 12.0, 11.0],
}
REPEAT_RULES = ["repeated_line_share", "repeated_word_share"]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(hashes: Column, n_words: Column) -> Column:
    """Words inside 5-word windows that occur twice or more in the text."""
    windows = F.transform(F.sequence(F.lit(1), n_words - 4),
                          lambda i: F.xxhash64(*[F.element_at(hashes, (i + k).cast("int")) for k in range(5)]))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = lambda all_: F.filter(all_, lambda x, k: (F.get(all_, k - 1)["h"] == x["h"]) | (F.get(all_, k + 1)["h"] == x["h"]))
        places = _let(ordered, lambda all_: F.array_sort(F.transform(repeats(all_), lambda x: x["i"])))
        return _let(places, lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(5), F.coalesce(F.get(at, k + 1) - p, F.lit(5)))),
            F.lit(0), lambda total, n: total + n))

    return F.when(n_words < 5, F.lit(0)).otherwise(
        _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))))


def document_signals(text: Column) -> Column:
    """Counts of one text as a struct; a null text has none of anything.

    Words are runs of characters other than space and \\t to \\r.
    """
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_VISIBLE))
        n_words = F.size(words)
        return F.struct(
            n_words.cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda all_: F.struct(F.size(all_).cast("long").alias("n"),
                                              (F.size(all_) - F.size(F.array_distinct(all_))).cast("long").alias("dup"))).alias("lines"),
            _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _repeated_words(h, n_words)).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
            F.size(F.filter(words, lambda w: w.rlike(r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$"))).cast("long").alias("n_shouted"))

    return _let(F.filter(F.split(text, _SPACES), lambda w: w != ""), counts)


def _with_signals(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with a struct column ``signals``: the counts, the verdict of the base rules and the value of each rule."""
    s = F.col("counts")
    per = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    values = {
        "symbol_share": per(s["n_symbols"], s["n_words"]), "exclamation_share": per(s["n_exclamations"], s["n_words"]),
        "shouted_share": per(s["n_shouted"], s["n_words"]), "repeated_line_share": per(s["lines"]["dup"], s["lines"]["n"]),
        "repeated_word_share": per(s["n_repeat_words"], s["n_words"]), "word_length": per(s["word_chars"], s["n_words"]),
    }
    return (docs.withColumn("counts", document_signals(F.col(text)))
            .withColumn("signals", F.struct(
                s["n_words"].alias("n_words"), s["word_chars"].alias("word_chars"), s["n_symbols"].alias("n_symbols"),
                s["lines"]["dup"].alias("n_dup_lines"), s["n_repeat_words"].alias("n_repeat_words"),
                ((s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])).alias("base_failed"),
                *[v.alias(k) for k, v in values.items()]))
            .drop("counts"))


def binomial_at_most(k: Column, n: Column, rate: float) -> Column:
    """Exact probability of ``k`` successes or fewer in ``n`` trials of chance ``rate``, summed in logarithms."""
    odds = F.log(F.lit(rate / (1 - rate)))
    start = F.struct((n * F.log1p(F.lit(-rate))).alias("term"), (n * F.log1p(F.lit(-rate))).alias("total"))

    def step(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    trials = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    # Above the expected number the probability is no longer small, and nothing depends on its value.
    return F.when(k > n * rate, F.lit(1.0)).otherwise(F.exp(F.aggregate(trials, start, step)["total"]))


def certify_cutoffs(holdout: DataFrame, false_rejections: float = 0.02, error: float = 0.05) -> DataFrame:
    """The strictest safe cutoffs of each stratum.

    ``holdout`` has a row for each good document that people labelled:
    ``stratum`` and one column for each rule in ``RULES``.  Returns
    ``stratum``, ``rule``, ``cutoff``.  With probability ``1 - error`` all
    returned cutoffs hold at once: in each stratum, all rules together
    reject at most a share ``false_rejections`` of good documents.

    Cutoffs are safe if so few rejections among the labelled documents would
    be too unlikely at a higher true share (exact binomial test).  All rules
    are tested together from mild to strict up to the first step that fails
    (fixed-sequence testing), against the whole allowed share.  The rules on
    repeats come last, as the base rules already reject heavy repeats.
    About 220 labelled documents in each of four strata suffice.

    One rule that many good documents break would hold back all others.  A
    tenth of the error therefore goes to tests of each rule by itself, with
    an even part of the allowed share; a stratum takes their cutoffs where
    they are stricter on the whole.  The error is split between the strata
    that have enough labelled documents for any proof (Bonferroni); the
    others get no cutoff.
    """
    passed = lambda name: F.size(F.filter(F.array(*map(F.lit, RULES[name])), lambda c: F.col(name) >= c))
    highest = lambda names: F.greatest(*map(passed, names))
    first, last = [r for r in RULES if r not in REPEAT_RULES], REPEAT_RULES
    shifted = lambda level: F.when(level > 0, level + 10).otherwise(0)
    together = F.when(highest(first) > 0, highest(first) + 10).otherwise(highest(last))
    reached = [F.struct(F.lit("together").alias("rule"), together.alias("level")),
               *[F.struct(F.lit(name).alias("rule"), shifted(passed(name)).alias("level")) for name in RULES]]
    levels = (holdout.select("stratum", F.explode(F.array(*reached)).alias("r"))
              .groupBy("stratum", F.col("r.rule").alias("rule")).pivot("r.level", list(range(21))).count().na.fill(0))
    # The strictest step rejects every document of level 1 or more, the mildest only those of level 20.
    rejected = lambda level: sum((F.col(str(i)) for i in range(level + 1, 21)), F.col(str(level)))
    tests = F.array(*[F.struct(F.lit(at).alias("at"), rejected(21 - at).alias("k")) for at in range(1, 21)])
    provable = F.pow(F.lit(1 - false_rejections), rejected(0)) <= 0.9 * error
    strata = levels.where("rule = 'together'").agg(F.greatest(F.count_if(provable), F.lit(1)).alias("strata"))
    chance = lambda share: binomial_at_most(F.col("test.k"), F.col("n"), share) * F.col("strata")
    tried = (levels.select("stratum", "rule", rejected(0).alias("n"), F.explode(tests).alias("test")).crossJoin(F.broadcast(strata))
             .withColumn("safe", F.when(F.col("rule") == "together", chance(false_rejections) <= 0.9 * error)
                         .otherwise(chance(false_rejections / len(RULES)) <= 0.1 * error / len(RULES))))
    so_far = Window.partitionBy("stratum", "rule").orderBy("test.at")
    safe = (tried.withColumn("all_safe", F.min("safe").over(so_far)).where("all_safe").groupBy("stratum", "rule")
            .agg(F.max("test.at").alias("at")).groupBy("stratum").pivot("rule", ["together", *RULES]).agg(F.max("at")).na.fill(0))
    joint = {r: F.greatest(F.col("together") - 10, F.lit(0)) if r in last else F.least("together", F.lit(10)) for r in RULES}
    alone = {r: F.least(r, F.lit(10)) for r in RULES}
    stricter = sum(alone.values(), F.lit(0)) > sum(joint.values(), F.lit(0))
    chosen = [F.struct(F.lit(r).alias("rule"), F.get(F.array(*map(F.lit, RULES[r])), F.when(stricter, alone[r]).otherwise(joint[r]) - 1)
                       .alias("cutoff")) for r in RULES]
    return safe.select("stratum", F.explode(F.array(*chosen)).alias("c")).select("stratum", "c.*").where("cutoff is not null")


def _fails(cutoffs: list) -> Column:
    """Whether any certified cutoff of the row's stratum is reached."""
    failed = F.lit(False)
    for name in RULES:
        own = [x for c in cutoffs if c["rule"] == name for x in (F.lit(c["stratum"]), F.lit(c["cutoff"]))]
        if own:
            failed |= F.coalesce(F.col(f"signals.{name}") >= F.create_map(*own)[F.col("stratum")], F.lit(False))
    return failed


def _stratum() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit("unknown"))


def _certified(signals: DataFrame, labels: DataFrame) -> list:
    """Cutoffs from the labelled good documents; at most one row for each rule and each stratum with enough of them."""
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("good")).where("good = 1")
    holdout = signals.where("not signals.base_failed").join(good, "doc_id", "left_semi").select("stratum", "signals.*")
    return certify_cutoffs(holdout).collect()


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of each document: one row with ``doc_id``, the counts, ``base_failed`` and ``kept``.

    A document fails the base rules with under 10 words or with more than
    20% of its words in repeated 5-word windows.  The others are held
    against the cutoffs that ``certify_cutoffs`` proves on ``labels``
    (``doc_id``, ``quality``: 1 is good) for documents in their language.

    Null and empty texts have no words and fail.  A null language is a
    stratum of its own.  Labels that are null or contradict each other
    don't count as good.  Without labels only the base rules decide.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    signals = stage(_with_signals(docs.select("doc_id", "text", _stratum().alias("stratum")), "text").drop("text"), "signals")
    failed = _fails(_certified(signals, labels))
    return signals.select("doc_id", "signals.n_words", "signals.word_chars", "signals.n_symbols", "signals.n_dup_lines",
                          "signals.n_repeat_words", "signals.base_failed",
                          (~F.col("signals.base_failed") & ~failed).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with their columns."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(own, F.col("doc_id"), F.col("text"), _stratum().alias("stratum"))
    signals = stage(_with_signals(rows.select("doc_id", "text", "stratum"), "text").drop("text"), "signals")
    failed = _fails(_certified(signals, labels))
    return _with_signals(rows, "text").where(~F.col("signals.base_failed") & ~failed).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents, with cutoffs proven on the labelled ones."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return judge_documents(read("documents"), read("labels"))
