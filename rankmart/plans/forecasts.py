"""How likely a book is still on its list a few publications from now.

The forecast is a table of shares, learned from the past: how many entries in a like position
stayed.  An entry's position is its place within the list (a list's last places turn over most)
and its path: whether the book was there before, and whether it is rising or falling.  A position
seldom seen leans on the share of its place, and that on the share of all entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.operators.materialize import materialize
from rankmart.sources import tables

FORECAST_START = "2023-07-01"
AHEAD = 4
PLACES = 20  # steps from the top of a list to its end
MOST_MOVED = 3  # steps up or down that are told apart
LEANING = 20  # entries' worth of trust in the wider share


def positions(placements: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Every entry once, with its ``place``, its ``path`` and whether it ``stayed``.

    ``stayed`` is null where the list has fewer than ``ahead`` later publications, and
    ``decided_on`` is the date that settles it.  Place and path look only at the entry's
    publication and earlier ones.  Copies that disagree about the rank count with the best one.
    """
    entries = placements.groupBy("published_date", "list_id", "book_sk").agg(F.min("rank").alias("rank"))
    in_order = Window.partitionBy("list_id").orderBy("published_date")
    publications = (placements.groupBy("list_id", "published_date").agg(F.max("rank").alias("last_rank"))
                    .withColumn("number", F.row_number().over(in_order))
                    .withColumn("decided_on", F.lead("published_date", ahead).over(in_order)))
    own = Window.partitionBy("list_id", "book_sk").orderBy("number")

    def at(offset: int, value: Column) -> Column:
        return F.max(value).over(own.rangeBetween(offset, offset))

    place = F.coalesce(F.ceil(PLACES * F.col("rank") / F.col("last_rank")).cast("int"), F.lit(0))
    moved = F.greatest(F.lit(-MOST_MOVED), F.least(F.lit(MOST_MOVED), at(-1, F.col("rank")) - F.col("rank")))
    return (entries.join(publications, ["list_id", "published_date"])
            .withColumn("place", place)
            .withColumn("path", F.concat_ws(",", F.coalesce(moved.cast("string"), F.lit("new")),
                                            F.coalesce(at(-ahead, F.lit("held")), F.lit("not held"))))
            .withColumn("stayed", F.when(F.col("decided_on").isNotNull(), at(ahead, F.lit(1)).isNotNull()))
            .select("published_date", "list_id", "book_sk", "place", "path", "stayed", "decided_on"))


def stay_forecast(placements: DataFrame, start: str = FORECAST_START, ahead: int = AHEAD) -> DataFrame:
    """Entries from ``start`` on with their chance to be on the list ``ahead`` publications later.

    Shares are learned only from entries whose outcome was settled before ``start``.  With none,
    every chance is one half.
    """
    first_day = F.lit(dt.date.fromisoformat(start))
    past = positions(placements.where(F.col("published_date") < first_day), ahead).where("stayed is not null")
    # At most one row for each place and path, so few that every task can hold them.
    shares = materialize(past.groupBy("place", "path").agg(F.count("*").alias("n"), F.count_if("stayed").alias("kept")), "stay-shares")
    total = shares.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("kept"), F.lit(0))).first()
    overall = (total[1] + 1) / (total[0] + 2)

    def leaning(wider: Column) -> Column:
        return (F.coalesce("kept", F.lit(0)) + LEANING * wider) / (F.coalesce("n", F.lit(0)) + LEANING)

    by_place = shares.groupBy("place").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept")).select(
        "place", leaning(F.lit(overall)).alias("place_share"))
    return (positions(placements, ahead).where(F.col("published_date") >= first_day)
            .join(F.broadcast(by_place), "place", "left").join(F.broadcast(shares), ["place", "path"], "left")
            .select("published_date", "list_id", "book_sk", "stayed",
                    leaning(F.coalesce("place_share", F.lit(overall))).alias("stay_probability")))


def chart_stay_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart entries since July 2023 with their chance to be on the list four publications later."""
    return stay_forecast(tables.placements(spark, tables_dir))
