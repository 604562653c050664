"""Hours in which a sensor's traffic shifts away from its usual daily pattern."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.features import normalized_sensor
from flowlens.operators.live import first_delivery

#: Standard deviations that an hour may differ without counting, and how much may add up before it is reported.
SLACK, LIMIT = 0.5, 5.0


def cumulative_shifts(deviations: np.ndarray, slack: float = SLACK, limit: float = LIMIT) -> list[tuple[int, float]]:
    """Where the sum of what exceeds ``slack`` passes ``limit``, with that sum. It never falls below 0 and starts anew after each."""
    found, total = [], 0.0
    for place, deviation in enumerate(deviations):
        total = max(0.0, total + deviation - slack)
        if total > limit:
            found.append((place, total))
            total = 0.0
    return found


def traffic_change_points(live: DataFrame) -> DataFrame:
    """Change points per sensor: the hour, ``rise`` or ``fall``, its ``flows``, the ``expected`` ones and the ``score``.

    Expected is the median of the sensor's flows at the same hour of day over the whole feed, quiet hours
    included. Only hourly counts reach Python, one sensor at a time.
    """
    hourly = first_delivery(live, ["sensor_id", "stime"]).groupBy(
        normalized_sensor(F.col("sensor_id")).alias("sensor_id"), F.floor(F.unix_seconds("stime") / 3600).alias("hour")).agg(F.count(F.lit(1)).alias("flows"))
    start, end = live.agg(*[F.floor(F.unix_seconds(f("stime")) / 3600) for f in (F.min, F.max)]).first()

    def find(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        flows = counts.set_index("hour")["flows"].reindex(range(start, end + 1), fill_value=0)
        expected = flows.groupby(flows.index % 24).transform("median")
        deviation = ((flows - expected) / np.sqrt(np.maximum(expected, 1))).to_numpy()
        rows = [(key[0], 3600 * int(flows.index[at]), name, int(flows.iloc[at]), float(expected.iloc[at]), score)
                for name, sign in (("rise", 1), ("fall", -1)) for at, score in cumulative_shifts(sign * deviation)]
        return pd.DataFrame(rows, columns=["sensor_id", "second", "direction", "flows", "expected", "score"])

    found = hourly.groupBy("sensor_id").applyInPandas(find, "sensor_id string, second long, direction string, flows long, expected double, score double")
    return found.select("sensor_id", F.timestamp_seconds("second").alias("hour_start"), "direction", "flows", "expected", "score")
