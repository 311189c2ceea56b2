"""Streaming job that evaluates scoring requests for ID pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmatch.functions.scores import meets_threshold
from shelfmatch.functions.time import to_utc_date
from shelfmatch.operators.evaluation import flag_gold
from shelfmatch.operators.scaling import materialize_lookup
from shelfmatch.operators.similarity import PAIR_KEY, score_pairs
from shelfmatch.plans.catalogs import Catalogs
from shelfmatch.streaming.base import StreamJob

# ``predicted`` is null for a request with an unknown ID.
_OUTCOME_CONDITIONS = {
    "n_unknown": "predicted IS NULL",
    "tp": "predicted AND is_gold",
    "fp": "predicted AND NOT is_gold",
    "fn": "NOT predicted AND is_gold",
    "tn": "NOT predicted AND NOT is_gold",
}


class RequestQuality(StreamJob):
    """Score requests as they arrive, and keep daily confusion counts against the known matches."""

    feed = "pair_requests"
    event_id = "request_id"

    def __init__(self, catalogs: Catalogs, folder: str, threshold: float = 0.5):
        super().__init__(catalogs, folder)
        self.space = catalogs.vectors()
        self.gold = materialize_lookup(catalogs.gold)
        self.threshold = threshold
        self.days = self._counts_table("quality", "day date", _OUTCOME_CONDITIONS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        pairs_df = batch_df.groupBy(
            to_utc_date("requested_at").alias("day"), *PAIR_KEY
        ).count()
        scored_df = score_pairs(
            flag_gold(pairs_df, self.gold),
            self.space.left,
            self.space.right,
            keep_unknown=True,
        )
        outcomes_df = scored_df.withColumn(
            "predicted", meets_threshold(self.threshold)
        ).selectExpr(
            "day",
            *(
                f"if({condition}, count, 0) AS {name}"
                for name, condition in _OUTCOME_CONDITIONS.items()
            ),
        )
        self.days.write(batch_id, lambda: self.days.fold(outcomes_df))

    def result(self) -> DataFrame:
        """Return one row per UTC day with requests. Late requests are counted by event time."""
        return self.days.read()
