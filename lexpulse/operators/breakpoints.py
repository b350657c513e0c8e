"""The days on which a module's positive feedback rate shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.operators.windows import Snapshot

#: Ratings that a segment needs.
SEGMENT_RATINGS = 10
_SCHEMA = (
    "module_tag string, segment_start date, segment_end date, valid_feedback_count bigint,"
    " positive_feedback_rate double, change_pp double"
)


def likeliest_cuts(positive: np.ndarray, valid: np.ndarray, least: int = SEGMENT_RATINGS) -> list[int]:
    """Where segments of constant rate begin, so that log-likelihood less ln(n) per break is greatest.

    ``positive`` and ``valid`` count the ratings of consecutive days. The best split up to a day extends the best
    split up to some earlier one, so all splits are covered in time square in the number of days.
    """
    s, n = np.append(0, np.cumsum(positive)).astype(float), np.append(0, np.cumsum(valid)).astype(float)
    penalty, days = np.log(max(n[-1], 1)), len(valid)
    best, back = np.full(days + 1, -np.inf), np.zeros(days + 1, dtype=int)
    best[0] = penalty  # the first segment is no break
    for end in range(1, days + 1):
        up, all_ = s[end] - s[:end], n[end] - n[:end]
        down = all_ - up
        likelihood = sum(x * np.log(np.where(x > 0, x, 1) / all_) for x in (up, down))
        total = np.where(all_ >= least, best[:end] + likelihood - penalty, -np.inf)
        back[end] = int(np.argmax(total))
        best[end] = total[back[end]]
    if not np.isfinite(best[days]):
        return [0]
    cuts, end = [], days
    while end:
        end = int(back[end])
        cuts.append(end)
    return cuts[::-1]


def _segments(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("event_date", ignore_index=True)
    cuts = likeliest_cuts(days["positive"].to_numpy(), days["valid"].to_numpy())
    parts = [days.iloc[a:b] for a, b in zip(cuts, [*cuts[1:], len(days)])]
    rates = pd.Series([p["positive"].sum() / p["valid"].sum() for p in parts])
    return pd.DataFrame(
        {
            "module_tag": days["module_tag"].iloc[0],
            "segment_start": [p["event_date"].iloc[0] for p in parts],
            "segment_end": [p["event_date"].iloc[-1] for p in parts],
            "valid_feedback_count": [p["valid"].sum() for p in parts],
            "positive_feedback_rate": rates,
            "change_pp": 100 * rates.diff(),
        }
    )


def quality_breakpoints(enriched: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Per module, the stretches of days with one positive rate over the trailing eight weeks.

    Every split of a module's days into segments of at least ``SEGMENT_RATINGS`` ratings is weighed; each
    break has to raise the log-likelihood by more than ln(n). ``change_pp`` is the change against the segment before. A
    module without a shift, or with too few ratings to tell, has one row; one without valid ratings has none.
    """
    daily = (
        enriched.filter(snapshot.in_window())
        .groupBy("module_tag", "event_date")
        .agg(F.sum("valid_feedback_count").alias("valid"), F.sum("positive_feedback_count").alias("positive"))
        .filter("valid > 0")
    )
    # A module has at most one row for each of the 56 days.
    return daily.groupBy("module_tag").applyInPandas(_segments, _SCHEMA)
