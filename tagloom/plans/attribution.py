"""Each campaign's share in car orders, by the orders that would be lost without it.

Customers' ways through the campaigns are read as a Markov chain: each step
depends only on the campaign they are at. What a campaign is worth is the part
of the chance of an order that goes through it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.config import Settings
from tagloom.plans.conversion import order_days, taken_part
from tagloom.sources.tables import Tables


def journeys(t: Tables, s: Settings) -> DataFrame:
    """(phone_key, ordered_on, day, campaign): each participation with the customer's next order, or null.

    Participations with the same next order, or with none, make up one journey.
    """
    steps = taken_part(t).select("phone_key", "day", "campaign").distinct()
    orders = (order_days(t, s).where(F.col("day").isNotNull()).distinct()
              .select("phone_key", "day", F.lit(None).cast("string").alias("campaign"), F.col("day").alias("ordered_on")))
    later = Window.partitionBy("phone_key").orderBy(F.desc("day"), F.col("ordered_on").isNull())
    return (steps.withColumn("ordered_on", F.lit(None).cast("date")).unionByName(orders)
            .withColumn("ordered_on", F.last("ordered_on", ignorenulls=True).over(later))
            .where(F.col("campaign").isNotNull()))


def losses(moves: np.ndarray, starts: np.ndarray, orders: np.ndarray, nothing: np.ndarray) -> tuple[float, np.ndarray]:
    """(chance of an order, part of it lost without each campaign).

    ``moves[i, j]`` counts steps from campaign i to j, ``starts`` first steps,
    ``orders`` and ``nothing`` last steps from each campaign.
    """
    total = moves.sum(axis=1) + orders + nothing
    visits = np.linalg.inv(np.eye(len(total)) - moves / total[:, None])  # expected visits to j from i
    ends_in_order = visits @ (orders / total)
    first = starts / starts.sum()
    reached = first @ visits / np.diag(visits)
    chance = float(first @ ends_in_order)
    return chance, reached * ends_in_order / chance if chance else np.full(len(total), np.nan)


def campaign_attribution(t: Tables, s: Settings) -> DataFrame:
    """(campaign, journeys, loss, share, orders) of every campaign that anyone took part in.

    ``journeys`` holding it; ``loss``, the part of all orders lost without it;
    ``share``, its loss over all losses; ``orders``, that share of the journeys
    that ended in an order. The last three are null if none did.

    Only counts of steps between two campaigns come to the driver: as many as
    the hand-kept campaign list has pairs at most, however many customers.
    """
    journey = ["phone_key", "ordered_on"]
    way = Window.partitionBy(*journey).orderBy("day", "campaign")
    found = journeys(t, s)
    steps = found.select(
        "campaign", F.lag("campaign").over(way).alias("before"), F.lead("campaign").over(way).isNull().alias("is_last"),
        F.col("ordered_on").isNotNull().alias("ordered"))
    counts = steps.groupBy("before", "campaign").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_last") & F.col("ordered")).alias("orders"),
        F.count_if(F.col("is_last") & ~F.col("ordered")).alias("nothing")).collect()
    names = sorted({r.campaign for r in counts})
    at = {name: i for i, name in enumerate(names)}
    moves, (starts, orders, nothing) = np.zeros((len(names), len(names))), np.zeros((3, len(names)))
    for r in counts:
        i = at[r.campaign]
        orders[i] += r.orders
        nothing[i] += r.nothing
        if r.before is None:
            starts[i] += r.n
        else:
            moves[at[r.before], i] += r.n
    rows = []
    if names:
        chance, loss = losses(moves, starts, orders, nothing)
        shares = loss / loss.sum()
        rows = [(name, *map(float, x)) if chance else (name, None, None, None)
                for name, *x in zip(names, loss, shares, shares * orders.sum())]
    worth = t.spark.createDataFrame(rows, "campaign string, loss double, share double, orders double")
    held = (found.select("campaign", *journey).distinct().groupBy("campaign").agg(F.count(F.lit(1)).alias("journeys")))
    return held.join(worth, "campaign").select("campaign", "journeys", "loss", "share", "orders")
