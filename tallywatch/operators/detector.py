"""Time series anomaly detection using smoothed, rolling interquartile range (IQR) fences."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    get,
    isnan,
    lag,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from tallywatch.functions.measures import finite_or_null, relative_change

DEFAULT_IQR_FACTOR = 4.0
DEFAULT_HISTORY_ROWS = 5

# Values within this distance of a fence are in bounds, to allow for rounding error in the smoothing.
TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class IqrDetector:
    """Detect outliers using fences ``factor`` IQRs beyond the quartiles of the previous ``history`` rows.

    A series is a DataFrame with a double ``value``, unique on its keys and order column. Windows are
    row-based, so they span time gaps. ``factor`` may be a column that is constant within a series.
    """

    factor: float | Column = DEFAULT_IQR_FACTOR
    history: int = DEFAULT_HISTORY_ROWS

    def __post_init__(self) -> None:
        if self.history < 1:
            raise ValueError(f"history must be at least 1 row, got {self.history}")
        if not isinstance(self.factor, Column) and not 0 <= self.factor < math.inf:
            raise ValueError(
                f"factor must be finite and not negative, got {self.factor}"
            )

    @property
    def reach(self) -> int:
        """The lookback size: the number of preceding rows that can affect a row's result."""
        return self.history + self.history // 2

    def bands(
        self,
        series: DataFrame,
        keys: Sequence[str] = ("metric",),
        order_col: str = "ts",
    ) -> DataFrame:
        """Add ``q25``, ``q75``, ``iqr`` and the chart band ``low`` to ``up``, smoothed over a centred window.

        A centred window includes later rows and can mask a spike, so use :meth:`judge` for
        alerting. The two bands are equal on the last row of a series.
        """
        return self._banded(
            series,
            Window.partitionBy(*keys).orderBy(order_col),
            (self.history - 1) // 2,
        )

    def judge(
        self,
        series: DataFrame,
        keys: Sequence[str] = ("metric",),
        order_col: str = "ts",
    ) -> DataFrame:
        """Evaluate every row without lookahead, adding the band, ``is_alert`` and ``deviation``.

        Missing values and rows without a band never alert; an infinite value does.
        """
        series_window = Window.partitionBy(*keys).orderBy(order_col)
        deviation = relative_change("value", lag("value").over(series_window))
        return self._banded(series, series_window, 0).withColumns(
            {"deviation": deviation, "is_alert": _is_outside_fences()}
        )

    def judge_latest(
        self,
        series: DataFrame,
        keys: Sequence[str] = ("metric",),
        order_col: str = "ts",
    ) -> DataFrame:
        """Return the detection result for the latest row of each series."""
        results = self.judge(series, keys, order_col).withColumn(
            "is_last", _is_last(keys, order_col)
        )
        return results.filter("is_last").drop("is_last")

    def alerting_bands(
        self,
        series: DataFrame,
        keys: Sequence[str] = ("metric",),
        order_col: str = "ts",
    ) -> DataFrame:
        """Return the :meth:`bands` of each series whose latest row alerts, for use in alert charts."""
        is_alerting = F.max(_is_last(keys, order_col) & _is_outside_fences()).over(
            Window.partitionBy(*keys)
        )
        flagged = self.bands(series, keys, order_col).withColumn(
            "alerts_now", is_alerting
        )
        return flagged.filter("alerts_now").drop("alerts_now")

    def charted(
        self, series: DataFrame, keys: Sequence[str] = ("metric",)
    ) -> DataFrame:
        """Like :meth:`judge_latest`, but also collect all :meth:`bands` into ``points``. Use on short series."""
        deviation = relative_change(
            "value", lag("value").over(Window.partitionBy(*keys).orderBy("ts"))
        )
        result = struct(
            "ts",
            "value",
            "low",
            "up",
            _is_outside_fences().alias("is_alert"),
            "deviation",
        )
        point = struct("ts", finite_or_null("value").alias("value"), "low", "up")
        return (
            self.bands(series, keys)
            .withColumn("deviation", deviation)
            .groupBy(*keys)
            .agg(
                max_by(result, "ts").alias("last"),
                sort_array(collect_list(point)).alias("points"),
            )
            .select(*keys, "last.*", "points")
        )

    def _banded(
        self, series: DataFrame, series_window: WindowSpec, lookahead_rows: int
    ) -> DataFrame:
        recent_values = collect_list(finite_or_null("value")).over(
            series_window.rowsBetween(-self.history, -1)
        )
        smoothing_window = series_window.rowsBetween(
            -(self.history // 2), lookahead_rows
        )
        margin = col("iqr") * self.factor
        return (
            series.withColumn("recent", sort_array(recent_values))
            .withColumns({"q25": self._quantile(0.25), "q75": self._quantile(0.75)})
            .withColumn("iqr", col("q75") - col("q25"))
            .drop("recent")
            .withColumns(
                {
                    "low": avg(col("q25") - margin).over(smoothing_window),
                    "up": avg(col("q75") + margin).over(smoothing_window),
                }
            )
        )

    def _quantile(self, p: float) -> Column:
        """Return the interpolated quantile of the sorted ``recent`` values, or null if any are missing."""
        position = p * (self.history - 1)
        lower = get("recent", math.floor(position))
        upper = get("recent", math.ceil(position))
        return when(
            size("recent") == self.history, lower + (upper - lower) * (position % 1)
        )


def _is_outside_fences() -> Column:
    # Spark treats NaN as greater than any number, so it must be excluded explicitly.
    value = col("value")
    is_outside = (col("low") - value > TOLERANCE) | (value - col("up") > TOLERANCE)
    return coalesce(is_outside & ~isnan(value), lit(False))


def _is_last(keys: Sequence[str], order_col: str) -> Column:
    return lead(order_col).over(Window.partitionBy(*keys).orderBy(order_col)).isNull()


def format_detector_output(results: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` for output, converting an infinite ``value`` to null and ``is_alert`` to 1 or 0."""
    formatted_cols = {
        "value": finite_or_null("value"),
        "is_alert": col("is_alert").cast("int"),
    }
    return results.select(
        *[formatted_cols.get(name, col(name)).alias(name) for name in columns]
    )
