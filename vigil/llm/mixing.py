"""Mix sources to target weights by capped water-filling.

Each source gets a share of the words by its weight, but no more than its own size times
``max_repeats``.  What capped sources cannot take goes to the others, by weight.  The mix
then takes whole documents, once or repeatedly, and one part of a document where a
source's target falls inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.texts import read_table
from vigil.session import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"

# Documents are drawn in the order of a hash; sums are taken over ranges of it first.
_RANGES = 4096
_DRAWS = _RANGES << 40


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row for each source.

    Sources in code point order, null last, take the weights in turn, again and again.
    Filling raises one water level for all: a source stands at its weight times the level,
    or at its cap.  With sources sorted by the level at which they reach their cap, the
    level is the largest of the shares that remain after capping each first few.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped_before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    order = F.row_number().over(by_name) - 1
    return (sources
            .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), order % len(weights)))
            .withColumns({"cap": F.col("source_size") * float(max_repeats),
                          "total": F.sum("source_size").over(everything)})
            .withColumn("level", (F.col("total") - capped_before) / weights_left)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def first_beyond(sums: DataFrame, step: str) -> DataFrame:
    """For each source, the first ``step`` at which the words so far exceed ``left``.

    ``sums`` has ``source``, ``step``, ``words`` and ``left``.  The result keeps the words of
    that step, and of ``left`` what the steps before it have not used.
    """
    order = Window.partitionBy("source").orderBy(step)
    so_far = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (sums.withColumn("so_far", so_far).where("so_far > left").groupBy("source")
            .agg(F.min(F.struct(step, "words", (F.col("left") - F.col("so_far") + F.col("words")).alias("left"))).alias("at"))
            .select("source", "at.*"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """All rows of ``docs`` with what the mix takes of them.

    New columns, which replace those of the same name: ``size`` in words, ``source_size``,
    ``target`` (the source's), ``copies`` (whole repetitions), ``part_words`` (words of one
    more, partial repetition) and ``taken`` (words in all).  The words taken of a source
    equal its target, rounded.  Every choice depends on the seed and the id only, so reruns
    agree.  Rows that share an id share its luck: at the cut, each gives an equal part.
    Null texts have size 0; null sources form one source; an empty table stays empty.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(_DRAWS))
    drawn = docs.withColumns({"_draw": draw, "size": word_count(F.col(text_col))})
    sizes = cut_lineage(drawn.select(F.col(source_col).alias("source"), F.col("_draw").alias("draw"), "size"), "sizes")
    ranges = sizes.withColumn("range", F.floor(F.col("draw") / (_DRAWS // _RANGES)))
    summed = cut_lineage(ranges.groupBy("source", "range").agg(F.sum("size").alias("words")), "ranges")
    targets = source_targets(summed.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = cut_lineage(targets.withColumn("whole", whole.cast("long")).withColumn(
        "left", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")), "targets")

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    left = plan.select("source", "left")
    cut_range = first_beyond(summed.join(left, same(summed, left)).select(summed["*"], "left"), "range")
    inside = ranges.join(cut_range, same(ranges, cut_range) & (ranges["range"] == cut_range["range"])).groupBy(
        ranges["source"], "draw").agg(F.sum("size").alias("words"), F.first("left").alias("left"))
    cut = first_beyond(inside, "draw").select(
        "source", F.col("draw").alias("cut"), F.col("words").alias("cut_words"), F.col("left").alias("cut_left"))
    complete = cut_lineage(plan.join(cut, same(plan, cut), "left").select(
        plan["source"].alias("_source"), "source_size", "target", "whole",
        # Nothing is cut where the target takes every document another time, or none does.
        F.coalesce("cut", F.when(F.col("left") > 0, _DRAWS).otherwise(-1)).alias("cut"), "cut_words", "cut_left"), "plan")

    own = [c for c in drawn.columns if c not in ("source_size", "target", "copies", "part_words", "taken", "_draw")]
    part = F.when(F.col("_draw") == F.col("cut"), F.floor(F.try_divide(F.col("size") * F.col("cut_left"), "cut_words"))).otherwise(0)
    return (drawn.drop("source_size", "target").join(complete, F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumns({"copies": F.col("whole") + (F.col("_draw") < F.col("cut")).cast("long"),
                          "part_words": part.cast("long")})
            .select(*own, "source_size", "target", "copies", "part_words",
                    (F.col("copies") * F.col("size") + F.col("part_words")).alias("taken")))


def write_out(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix itself: a row for each whole repetition, and the first words of partial ones."""
    pieces = F.regexp_extract_all(text_col, F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    part = F.array_join(F.slice(pieces, F.lit(1), F.col("part_words").cast("int")), "")
    texts = F.concat(F.array_repeat(F.col(text_col), F.col("copies").cast("int")),
                     F.when(F.col("part_words") > 0, F.array(part)).otherwise(F.array().cast("array<string>")))
    return mixed.withColumn("_text", F.explode(texts)).withColumn(text_col, F.col("_text")).drop("_text")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document and the words that the production mix takes of it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
