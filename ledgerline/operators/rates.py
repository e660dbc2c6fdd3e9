"""Exchange-rate lookups.

A rate version is valid from ``data_actual_date`` to ``data_actual_end_date``, both
inclusive; a null end date covers nothing.  Instead of a range join (an equi-join on
currency with a BETWEEN residual, which compares each fact row with every version of
its currency), the versions are expanded to one row per currency and covered day of
the window a job needs.  That calendar is bounded by currencies x days, independent
of the fact volume, and facts reach it through a plain equi-join on (currency, day).
Without a window the days end with the last start of any version. After it versions only
end, so one row per currency tells the rest, however far away the last end date is.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.functions.money import RATE, one_rate
from ledgerline.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small

OVERLAP_ERROR = "two different exchange-rate versions are in force for one currency and day"
WINDOW_ERROR = "a rate was requested for a day outside the calendar window"


def distinct_versions(rates: DataFrame) -> DataFrame:
    """Rate versions with exact repeats counted once."""
    return rates.select(
        "currency_rk", "data_actual_date", "data_actual_end_date", "reduced_cource"
    ).dropDuplicates()


def rates_extent(rates: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last day any rate version covers (a small aggregate action)."""
    row = rates.where(F.col("data_actual_end_date").isNotNull()).agg(
        F.min("data_actual_date").alias("lo"), F.max("data_actual_end_date").alias("hi")
    ).first()
    if row is None or row.lo is None:
        return None
    return row.lo, row.hi


def expand_versions(versions: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """One row per version and day it covers inside [lo, hi]."""
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    clipped = versions.where(F.col("data_actual_end_date").isNotNull()).select(
        "*",
        F.greatest("data_actual_date", lo_c).alias("_s"),
        F.least("data_actual_end_date", hi_c).alias("_e"),
    ).where(F.col("_s") <= F.col("_e"))
    return clipped.select(
        "*", F.explode(F.sequence("_s", "_e")).alias("on_date")
    ).drop("_s", "_e")


class RateCalendar:
    """Rates in force per rated currency and day.

    ``days`` has one row per currency and covered day in the window: ``versions``
    counts the distinct versions in force, ``rate`` is the rate of a version (which
    may be null).  ``rated`` lists the currencies that have any rate row.  The
    window is the caller's [lo, hi] cut down to the days versions cover at all; without
    ``hi`` it ends with the last start, and ``later`` has a row for each currency with
    versions in force beyond: the last day covered, the last day covered twice, the rate.
    """

    def __init__(self, rates: DataFrame, lo=None, hi=None):
        versions = distinct_versions(rates)
        self.rated = versions.select("currency_rk").distinct()
        # One small aggregate gives the extent of the versions and their number,
        # which bounds both broadcast sides: rated currencies <= versions, and
        # calendar rows <= versions x window days.
        stats = versions.agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.when(F.col("data_actual_end_date").isNotNull(), F.col("data_actual_date"))).alias("lo"),
            F.max("data_actual_end_date").alias("hi"),
            F.max(F.when(F.col("data_actual_date") <= F.col("data_actual_end_date"), F.col("data_actual_date"))).alias("start"),
        ).first()
        self.last_start = stats.start if hi is None else None
        extent = (stats.lo, self.last_start or stats.hi) if stats.lo is not None else None
        self.lo = as_date(lo) if lo is not None else (extent[0] if extent else None)
        self.hi = as_date(hi) if hi is not None else (extent[1] if extent else None)
        self.bounded = lo is not None and hi is not None
        if extent is None or self.lo is None:
            win = None
        else:
            win = (max(self.lo, extent[0]), min(self.hi, extent[1]))
        window_days = (win[1] - win[0]).days + 1 if win and win[0] <= win[1] else 0
        self.small = stats.n * max(window_days, 1) <= BROADCAST_ROW_LIMIT
        if win is None or win[0] > win[1]:
            self.days = versions.select(
                "currency_rk",
                F.lit(None).cast("date").alias("on_date"),
                F.lit(0).cast("long").alias("versions"),
                F.col("reduced_cource").cast(RATE).alias("rate"),
            ).where(F.lit(False))
        else:
            self.days = (
                expand_versions(versions, *win)
                .groupBy("currency_rk", "on_date")
                .agg(
                    F.count(F.lit(1)).alias("versions"),
                    F.first("reduced_cource").cast(RATE).alias("rate"),
                )
            )

        if self.last_start is not None:
            open_then = versions.where(F.col("data_actual_end_date") > F.lit(self.last_start))
            ends = F.sort_array(F.collect_list("data_actual_end_date"), asc=False)
            self.later = open_then.groupBy("currency_rk").agg(
                F.max("data_actual_end_date").alias("until"), F.get(ends, F.lit(1)).alias("shared_until"),
                F.max_by("reduced_cource", "data_actual_end_date").cast(RATE).alias("rate"),
            )

    def _lookup(self) -> DataFrame:
        """``days``, and ``later`` under the day after the last start."""
        shared = F.when(F.col("versions") > 1, F.col("on_date"))
        rows = self.days.select("currency_rk", "on_date", F.col("on_date"), shared, "rate")
        if self.last_start is not None:
            after = F.date_add(F.lit(self.last_start), 1)
            rows = rows.union(self.later.select("currency_rk", after, "until", "shared_until", "rate"))
        return rows.toDF("_rc_cur", "_rc_day", "_rc_until", "_rc_shared", "_rc_rate")

    def _small_side(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else broadcast_if_small(df)

    def apply(
        self,
        df: DataFrame,
        currency: str,
        day: str,
        out: str = "rate",
        gap: str = "one",
        null_currency: str = "one",
    ) -> DataFrame:
        """Attach ``out`` = rate(currency, day) to every row of ``df``.

        A currency without rate rows gets 1; a covering version's rate is used, a
        null rate counting as 1; two covering versions raise an error.  ``gap`` is
        what a rated currency gets on a day no version covers: 'one', 'null' or
        'drop' (the row is removed).  ``null_currency`` is 'one' or 'null'.
        """
        rated = self._small_side(
            self.rated.select(F.col("currency_rk").alias("_rc_rated"))
        )
        cal = self._small_side(self._lookup())
        on_day = F.col(day)
        if self.last_start is not None:
            last = F.lit(self.last_start)
            on_day = F.when(F.col(day) > last, F.date_add(last, 1)).otherwise(F.col(day))
        joined = df.join(rated, F.col(currency) == F.col("_rc_rated"), "left").join(
            cal,
            (F.col(currency) == F.col("_rc_cur")) & (on_day == F.col("_rc_day")),
            "left",
        )
        is_rated = F.col("_rc_rated").isNotNull()
        covered = F.col("_rc_cur").isNotNull() & (F.col(day) <= F.col("_rc_until"))
        gap_rate = one_rate() if gap == "one" else F.lit(None).cast(RATE)
        null_cur_rate = one_rate() if null_currency == "one" else F.lit(None).cast(RATE)
        rate = (
            F.when(F.col(currency).isNull(), null_cur_rate)
            .when(covered, F.coalesce(F.col("_rc_rate"), one_rate()))
            .when(is_rated, gap_rate)
            .otherwise(one_rate())
        )
        if self.bounded:
            rate = F.when(
                is_rated & ~F.col(day).between(F.lit(self.lo), F.lit(self.hi)),
                F.raise_error(F.lit(WINDOW_ERROR)),
            ).otherwise(rate)
        # As a filter the check holds even where nobody reads the rate.
        single = F.when(F.col(day) <= F.col("_rc_shared"), F.raise_error(F.lit(OVERLAP_ERROR)).cast("boolean"))
        result = joined.where(single.otherwise(F.lit(True))).withColumn(out, rate.cast(RATE))
        if gap == "drop":
            result = result.where(F.col(currency).isNull() | ~is_rated | covered)
        return result.drop("_rc_rated", "_rc_cur", "_rc_day", "_rc_until", "_rc_shared", "_rc_rate")
