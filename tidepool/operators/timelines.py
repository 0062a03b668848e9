"""Questions about what came before or after: as-of matches, daily balances, rolling activity.

Times are TIMESTAMP_NTZ and are compared as microseconds on the wall clock, so
no result depends on the session's time zone. A key that holds a large share of
all rows is cut into time slices, each of which takes over one row from those
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.records import normalized_region, wall_clock_micros
from tidepool.operators.changes import valid_records

HOUR = 3_600_000_000
DAY = 24 * HOUR
ACTIVE_DAYS = 28
# Sketches of 2**14 registers are off by 0.8% on average.
SKETCH_BITS = 14


def last_before(rows: DataFrame, marks: DataFrame, key: str, width: int = HOUR) -> DataFrame:
    """Give each row, as column ``mark``, the last mark of its key that comes before it.

    ``rows`` has ``key`` and ``at`` (BIGINT), ``marks`` has these and ``mark``.
    The mark with the greatest ``at`` below the row's is taken, of several the
    greatest ``mark``. Rows whose key or ``at`` is null, or with no earlier
    mark, get null. Repeated rows stay; repeated marks change nothing.

    Keys are matched within slices of ``width``. Each slice also gets the last
    mark of all slices before it, found among one row for each slice.
    """
    placed = F.col(key).isNotNull() & F.col("at").isNotNull()
    piece = F.floor(F.col("at") / F.lit(width)).alias("_slice")
    mark = F.struct("at", "mark").alias("_mark")
    none = F.lit(None).cast(marks.select(mark).schema[0].dataType).alias("_mark")
    row = F.struct(*rows.columns).alias("_row")
    no_row = F.lit(None).cast(rows.select(row).schema[0].dataType).alias("_row")

    asked = rows.where(placed).select(key, piece, "at", row, none)
    given = marks.where(placed).select(key, piece, "at", no_row, mark)
    slices = given.union(asked).groupBy(key, "_slice").agg(F.max("_mark").alias("_mark"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumn("_mark", F.max("_mark").over(earlier)).where("_mark IS NOT NULL")
    carried = carried.select(key, "_slice", F.col("_mark.at").alias("at"), no_row, "_mark")

    # At equal times rows come first, so that a mark only counts for later rows.
    so_far = Window.partitionBy(key, "_slice").orderBy("at", F.col("_row").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    matched = asked.union(given).union(carried).withColumn("_mark", F.max("_mark").over(so_far)).where("_row IS NOT NULL")
    unplaced = rows.where(~placed).select("*", none).select(*rows.columns, "_mark.mark")
    return matched.select("_row.*", "_mark.mark").union(unplaced)


def attributed_purchases(events: DataFrame) -> DataFrame:
    """Each purchase with the same user's latest click before it, however long ago."""
    at = wall_clock_micros("ts").alias("at")
    purchases = events.where("event_type = 'purchase'").select("event_id", "user_id", "ts", "value", at)
    clicks = events.where("event_type = 'click'").select("user_id", at, F.struct("event_id", "ts").alias("mark"))
    return last_before(purchases, clicks, "user_id").select(
        "event_id", "user_id", "ts", "value", F.col("mark.event_id").alias("click_id"), F.col("mark.ts").alias("click_ts")
    )


def first_within(rows: DataFrame, others: DataFrame, key: str, time: str, span: int) -> DataFrame:
    """Give each row, as column ``next``, the least time of the same key in ``others`` that is later by at most ``span`` microseconds.

    Both have ``key`` and ``time``. Rows without one get null.
    """
    # Seen backwards in time, the first one after a row is the last one before it.
    at = (-wall_clock_micros(time)).alias("at")
    found = last_before(rows.select("*", at), others.select(key, at, F.col(time).alias("mark")), key, max(span, HOUR))
    near = -wall_clock_micros("mark") >= F.col("at") - F.lit(span)
    return found.select(*rows.columns, F.when(near, F.col("mark")).alias("next"))


def live_moves(records: DataFrame) -> DataFrame:
    """Per day and region, how the live entities and their amounts change.

    An entity counts from the day of a change until the day of its next one,
    as its last change of the day left it. Every day with a valid change has a row.
    """
    last = F.max(F.struct("event_ts", "seq", (F.col("op") == "D").alias("deleted"), "amount", normalized_region().alias("region")))
    days = valid_records(records).groupBy("entity_key", F.to_date("event_ts").alias("day")).agg(last.alias("last"))
    until = F.lead("day").over(Window.partitionBy("entity_key").orderBy("day"))
    live = (~F.col("last.deleted")).cast("long")
    ends = F.array(F.struct(F.col("day"), live.alias("n")), F.struct(F.col("until").alias("day"), (-live).alias("n")))
    moves = days.withColumn("until", until).select(F.explode(ends).alias("end"), "last.amount", "last.region").where("end.day IS NOT NULL")
    amount = F.when(F.col("end.n") > 0, F.col("amount")).when(F.col("end.n") < 0, -F.col("amount"))
    return moves.groupBy(F.col("end.day").alias("day"), "region").agg(
        F.sum("end.n").alias("n_live"), F.sum(amount).alias("balance"), F.sum(F.when(F.col("amount").isNotNull(), F.col("end.n"))).alias("n_amounts")
    )


def live_balance(moves: DataFrame) -> DataFrame:
    """Entities that exist at the end of each day, and the sum of their amounts, per region with any.

    ``moves`` comes from :func:`live_moves`. It holds a row for each day and
    region at most, so days are numbered in one task.
    """
    days = moves.select("day").distinct().withColumn("nth", F.row_number().over(Window.orderBy("day")))
    days = days.withColumn("n_days", F.count("*").over(Window.partitionBy()))
    by_day = Window.partitionBy("region").orderBy("nth")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    totals = moves.join(days, "day").select(
        "region", *[F.sum(c).over(so_far).alias(c) for c in ("n_live", "balance", "n_amounts")],
        F.sequence("nth", F.coalesce(F.lead("nth").over(by_day) - 1, "n_days")).alias("holds"),
    )
    lasting = totals.where("n_live > 0").withColumn("nth", F.explode("holds")).join(days, "nth")
    balance = F.when(F.col("n_amounts") > 0, F.col("balance")).cast("decimal(28,2)")
    return lasting.select(F.col("day").alias("snapshot_date"), "region", "n_live", balance.alias("balance"))


def daily_activity(records: DataFrame) -> DataFrame:
    """Per day and region, a sketch of the entities with valid changes; sketches of several loads can be merged."""
    return valid_records(records).groupBy(F.to_date("event_ts").alias("event_date"), normalized_region().alias("region")).agg(
        F.hll_sketch_agg("entity_key", SKETCH_BITS).alias("entities")
    )


def rolling_activity(activity: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Estimated distinct entities of the last ``days`` days, per day and region with a change, and over all regions.

    ``activity`` holds rows of :func:`daily_activity`, from any number of loads.
    """
    ahead = F.sequence("event_date", F.date_add("event_date", days - 1))
    daily = activity.groupBy("event_date", "region").agg(F.hll_union_agg("entities").alias("entities"))
    spread = daily.select(F.posexplode(ahead).alias("ago", "event_date"), "region", "entities")
    regions = spread.groupBy("event_date", "region").agg(F.hll_union_agg("entities").alias("entities"), F.min("ago").alias("ago"))
    everywhere = regions.groupBy("event_date").agg(F.hll_sketch_estimate(F.hll_union_agg("entities")).cast("double").alias("n_active_all"))
    own = regions.where("ago = 0").select("event_date", "region", F.hll_sketch_estimate("entities").cast("double").alias("n_active"))
    return own.join(everywhere, "event_date")
