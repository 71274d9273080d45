"""How products move: with the market as a whole, and over the hours of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlespark.functions import spread_pct
from candlespark.functions.timeutil import DAY_SECONDS, HOUR_SECONDS


def hourly_returns(candles: DataFrame) -> DataFrame:
    """product, timestamp and hourly_return of each row with a close, not 0, exactly one hour earlier.

    Every row is counted once for its own hour and once for the next, and both
    meet in one aggregation, which needs no join and no sorted history.
    """
    close = F.col("close")
    no = F.lit(None).cast("double")
    own = F.struct("timestamp", close.alias("close"), no.alias("earlier"))
    following = F.struct((F.col("timestamp") + HOUR_SECONDS).alias("timestamp"), no.alias("close"), close.alias("earlier"))
    both = candles.select("product", F.inline(F.array(own, following)))
    hours = both.groupBy("product", "timestamp").agg(F.max("close").alias("close"), F.max("earlier").alias("earlier"))
    return hours.where("close IS NOT NULL AND earlier != 0").select("product", "timestamp", (F.col("close") / F.col("earlier") - 1).alias("hourly_return"))


def market_comovement(candles: DataFrame) -> DataFrame:
    """Per product: hours with a return, correlation with the market's returns, and beta.

    The market's return in an hour is the mean of all products' returns. Both
    figures are NULL with fewer than two returns or if the market's never differ,
    correlation also if the product's own never differ.
    """
    returns = hourly_returns(candles)
    market = returns.groupBy("timestamp").agg(F.avg("hourly_return").alias("market"))
    own, all_ = F.col("hourly_return"), F.col("market")
    varied = lambda x: F.min(x) != F.max(x)
    # One pass over each product's rows in any order: covariances merge from partial sums.
    return returns.join(market, "timestamp").groupBy("product").agg(
        F.count(F.lit(1)).alias("hours"),
        F.when(varied(all_) & varied(own), F.try_divide(F.covar_pop(own, all_), F.stddev_pop(own) * F.stddev_pop(all_))).alias("correlation"),
        F.when(varied(all_), F.try_divide(F.covar_pop(own, all_), F.var_pop(all_))).alias("beta"),
    )


def trading_hour_patterns(candles: DataFrame) -> DataFrame:
    """Per product, UTC weekday (1 is Monday) and hour: candles, mean volume, spread and change in percent.

    Each candle weighs the same. Changes are added as the decimals that are stored.
    """
    day = F.floor(F.col("timestamp") / DAY_SECONDS)
    weekday = (F.pmod(day + 3, F.lit(7)) + 1).cast("int")  # 1970-01-01 was a Thursday
    hour = F.floor(F.pmod(F.col("timestamp"), F.lit(DAY_SECONDS)) / HOUR_SECONDS).cast("int")
    change = F.sum(F.col("price_change_pct").cast("decimal(38,4)")).cast("double")
    return candles.groupBy("product", weekday.alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("candles"),
        F.avg("volume").alias("avg_volume"),
        F.avg(spread_pct(F.col("high"), F.col("low"))).alias("avg_spread_pct"),
        (change / F.count("price_change_pct")).alias("avg_change_pct"),
    )
