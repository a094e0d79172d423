"""How fast a detector ages: past days replayed with a model refitted daily beside one that never is."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailwatch import vocab

BACKTEST_SCHEMA = ("test_date date, model string, n_train long, n_test long, n_attacks long, "
                   "precision double, recall double, fpr double")


def retraining_backtest(rows: DataFrame, labels: DataFrame, after: dt.date, fit: Callable) -> DataFrame:
    """Per day later than ``after`` and model, how well the sessions it flags match the labels.

    ``rows`` hold ``session_id``, ``day`` and what ``fit`` needs.  ``fit`` takes all rows before a
    day and returns a detector with a ``threshold``, whose ``transform`` adds a score.  ``refitted``
    is fitted for each day anew; ``frozen`` stays the one fitted for the first day.  A session is flagged when its score is
    above the threshold.  Precision, recall and false-positive rate leave out sessions without a
    label and are 0 where nothing counts.  Without later days the result is empty.
    """
    sizes = {r["day"]: r["count"] for r in rows.groupBy("day").count().collect()}
    labelled = rows.join(labels.select("session_id", "label"), "session_id", "left")
    found, frozen = [], None
    for day in sorted(d for d in sizes if d > after):
        refitted = fit(rows.where(F.col("day") < F.lit(day)))
        frozen = frozen or refitted
        models = {"frozen": frozen, "refitted": refitted}
        scored = labelled.where(F.col("day") == F.lit(day))
        for name, model in models.items():
            scored = model.transform(scored, output_col=name)
        counts = scored.agg(F.count_if(_attack()).alias("attacks"), F.count_if(~_attack()).alias("normal"),
                            *[F.count_if((F.col(name) > model.threshold) & truth).alias(f"{name}_{kind}")
                              for name, model in models.items() for kind, truth in (("hits", _attack()), ("false", ~_attack()))]
                            ).first()
        for name in models:
            first = day if name == "refitted" else min(d for d in sizes if d > after)
            hits, false = counts[f"{name}_hits"], counts[f"{name}_false"]
            found.append((day, name, sum(n for d, n in sizes.items() if d < first), sizes[day], counts["attacks"],
                          _share(hits, hits + false), _share(hits, counts["attacks"]), _share(false, counts["normal"])))
    return rows.sparkSession.createDataFrame(found, BACKTEST_SCHEMA)


def _attack() -> Column:
    """NULL for a session without a label, so that it counts neither as an attack nor as normal."""
    return F.col("label") != vocab.NORMAL_LABEL


def _share(part: int, whole: int) -> float:
    return part / whole if whole else 0.0
