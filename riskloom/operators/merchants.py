"""Merchants whose customers later suffer fraud elsewhere: where card data was probably stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.prefix import running_totals
from ..session import materialize


def compromised_merchants(payments: DataFrame, hours: int = 720) -> DataFrame:
    """(merchant_id, n_cards, n_hit, hit_rate, base_rate, excess, risk_rank) of every merchant.

    A card is hit after its first payment at a merchant if it has a fraud at another merchant later
    than that payment and at most ``hours`` after it. ``payments`` holds every payment once.

    Frauds in a window are the difference of two running counts on the card's time line, less those at
    the merchant itself. So no card's payments are paired with its frauds, however busy the card is.
    """
    pair = ["customer_id", "merchant_id"]
    payments = payments.select(*pair, F.col("timestamp").alias("time"), "is_fraud")
    visits = materialize(payments.groupBy(*pair).agg(F.min("time").alias("first")))
    until = F.col("first") + F.make_dt_interval(hours=F.lit(hours))
    frauds = payments.where("is_fraud = 1").select(*pair, "time")

    # At equal times frauds come before bounds, so a bound's count includes them.
    bounds = F.explode(F.array(F.struct(F.col("first").alias("time"), F.lit(-1).alias("sign")),
                               F.struct(until.alias("time"), F.lit(1).alias("sign"))))
    events = frauds.select(*pair, "time", F.lit(0).alias("sign"), F.lit(1).alias("fraud")).unionByName(
        visits.select(*pair, bounds.alias("b")).select(*pair, "b.*", F.lit(0).alias("fraud")))
    line = events.withColumn("bound", F.abs("sign"))
    counted = running_totals(line, ["customer_id"], [("time", True), ("bound", True), ("merchant_id", True), ("sign", True)],
                             ["fraud"])
    anywhere = counted.where("bound = 1").groupBy(*pair).agg(F.sum(F.col("sign") * F.col("cum_fraud")).alias("n"))
    here = (frauds.join(visits, pair).where((F.col("time") > F.col("first")) & (F.col("time") <= until))
            .groupBy(*pair).agg((-F.count(F.lit(1))).alias("n")))
    hits = anywhere.unionByName(here).groupBy(*pair).agg((F.sum("n") > 0).cast("long").alias("hit"))

    merchants = materialize(hits.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n_cards"), F.sum("hit").alias("n_hit")))
    every = merchants.agg(F.sum("n_hit").alias("hit"), F.sum("n_cards").alias("cards")).first()
    base = F.lit(every["hit"] / every["cards"] if every["cards"] else None).cast("double")
    rated = merchants.select("*", (F.col("n_hit") / F.col("n_cards")).alias("hit_rate"), base.alias("base_rate"),
                             (F.col("n_hit") - F.col("n_cards") * base).alias("excess"))
    places = running_totals(rated.groupBy("excess").agg(F.count(F.lit(1)).alias("n")), [], [("excess", False)], ["n"])
    ranks = places.select("excess", (F.col("cum_n") - F.col("n") + 1).alias("risk_rank"))
    return rated.join(ranks, "excess").select("merchant_id", "n_cards", "n_hit", "hit_rate", "base_rate", "excess", "risk_rank")
