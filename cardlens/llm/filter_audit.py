"""What each document filter removes, in every order in which the filters can be applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.storage import stage

FILTERS = "ABCDE"

# One row for each way to begin an order of the filters and each combination of failed filters (a mask).  Every level of the
# recursion adds a filter that isn't applied yet and says what it does to documents with that mask.
_STEPS = """
WITH RECURSIVE steps (applied_in_order, step, applied, mask, removed, redundant, only_this) AS (
    SELECT '', 0, 0, mask, false, false, false FROM {masks}
    UNION ALL
    SELECT concat(s.applied_in_order, f.letter), s.step + 1, s.applied | f.bit, s.mask,
           s.mask & f.bit > 0 AND s.mask & s.applied = 0,
           s.mask & f.bit > 0 AND s.mask & s.applied > 0,
           s.mask = f.bit
    FROM steps s JOIN {filters} f ON s.applied & f.bit = 0
)
SELECT * FROM steps WHERE step > 0
"""

_METRICS = """
SELECT part, applied_in_order, step,
       sum(if(applied & mask = 0, docs, 0)) AS kept,
       sum(if(removed, docs, 0)) AS removed,
       sum(if(redundant, docs, 0)) AS redundant,
       sum(if(only_this, docs, 0)) AS unique_fails,
       sum(if(removed, good, 0)) AS good_lost,
       sum(if(removed, toxic, 0)) AS toxic_lost
FROM {cells} JOIN {steps} USING (mask)
GROUP BY part, applied_in_order, step
"""

_ORDERS = """
WITH orders AS (SELECT DISTINCT applied_in_order AS filter_order FROM {metrics} WHERE step = {n}),
     full AS (SELECT m.*, o.filter_order, right(m.applied_in_order, 1) AS letter
              FROM {metrics} m JOIN orders o ON m.applied_in_order = left(o.filter_order, m.step))
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM full
"""


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each language fail which of five filters.

    A fails texts under 100 words, B those with fewer than 80% distinct
    words, C those with more than 10% capitals (A-Z), D those with one of
    ``#$%&*|``, and E copies of a document with a smaller doc_id.

    Returns ``part`` (the language), ``mask`` (bit 0 for A to bit 4 for E),
    and of these documents ``docs``, those labelled good and those labelled
    toxic.  E needs no join: of each text the first document passes, and
    all others of its cell fail.

    A null text is empty, a null language is the empty part.  Documents
    without a label count as neither good nor toxic; of repeated labels one
    that says so is enough.  A row that repeats a doc_id and its text is a
    copy, and documents without doc_id come last.  Whole texts are read,
    however long.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split("text", r"[ \t-\r]+"), "")
    capitals = F.char_length(F.regexp_replace("text", "[^A-Z]+", ""))
    fails = [
        F.size("words") < 100,
        100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        100 * capitals > 10 * F.char_length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]
    marked = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text")).withColumn("words", words)
    marked = marked.select("doc_id", "part", F.md5("text").alias("same"),
                           sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0)).alias("mask"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    yes = lambda name: F.coalesce(name, F.lit(False)).cast("int").alias(name)
    rows = stage(marked.join(known, "doc_id", "left").select("doc_id", "part", "same", "mask", yes("good"), yes("toxic")), "failures")

    cell = ["part", "mask", "good", "toxic"]
    firsts = rows.groupBy("same").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *cell)).alias("first"))
    firsts = firsts.select("first.*").groupBy(cell).agg(F.count("*").alias("n"))
    as_copy = F.col("mask") + 16
    counts = (rows.groupBy(cell).agg(F.count("*").alias("n")).withColumn("mask", as_copy)
              .union(firsts.select("part", as_copy, "good", "toxic", -F.col("n"))).union(firsts))
    return (counts.groupBy("part", "mask").agg(F.sum("n").alias("docs"), F.sum(F.col("good") * F.col("n")).alias("good"),
                                               F.sum(F.col("toxic") * F.col("n")).alias("toxic")).where("docs > 0"))


def filter_interactions(cells: DataFrame, letters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order of the filters.

    ``cells`` has ``part``, ``mask`` (bit i is set where the filter
    ``letters[i]`` fails), ``docs``, ``good`` and ``toxic``.  Returns, for
    each part, ``filter_order`` and ``step``, the documents kept after the
    step and those it removed; those that also fail its filter but were
    removed before (``redundant``) or fail no other (``unique_fails``); the
    good and toxic ones among the removed; and ``shapley``, the filter's
    removals summed over all orders.

    All orders are listed by recursion, so their number, and not that of
    the documents, limits how many filters can be audited: five have 120.
    Without cells the result is empty.
    """
    spark = cells.sparkSession
    filters = spark.createDataFrame([(letter, 1 << i) for i, letter in enumerate(letters)], "letter string, bit int")
    masks = spark.range(1 << len(letters)).select(F.col("id").cast("int").alias("mask"))
    steps = spark.sql(_STEPS, masks=masks, filters=filters)
    metrics = stage(spark.sql(_METRICS, cells=cells, steps=steps), "filter-steps")
    return spark.sql(_ORDERS, metrics=metrics, n=len(letters))


def audited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interaction of five common document filters, for each language."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return filter_interactions(failure_cells(read("documents"), read("labels")))
