"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.draws import RandomDraws
from shelfspark.llm.columns import null_to_empty
from shelfspark.scratch import materialize, materialize_with_metrics

SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 16 << 20


@dataclass(frozen=True)
class LabelledSample:
    texts: list[bytes]
    labels: np.ndarray
    # The smoothed log-odds of label 1 among all labelled documents, sampled or not.
    prior: float

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def prior_shift(self) -> float:
        """The offset to add to a logit fitted on this sample, to correct for class balancing."""
        return self.prior - _log_odds(int(self.labels.sum()), len(self.labels))

    def schedule(
        self, epochs: int, min_steps: int, rng: np.random.Generator
    ) -> Iterator[tuple[int, float]]:
        """Return each gradient step's text index and a learning rate factor decaying from 1 to 0."""
        epochs = max(epochs, math.ceil(min_steps / len(self.texts)))
        order = np.concatenate(
            [rng.permutation(len(self.texts)) for _ in range(epochs)]
        )
        return zip(
            order.tolist(), np.linspace(1, 0, len(order), endpoint=False).tolist()
        )


def deduplicate_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return one ``label`` per ``id``. Only labels 0 and 1 are used, and conflicts resolve to 1."""
    label = F.col(label_column).try_cast("int")
    valid_labels = labels.select(F.col(id_column).alias("id"), label.alias("label"))
    valid_labels = valid_labels.filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("id").agg(F.max("label").alias("label"))


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> LabelledSample:
    """Collect a seeded sample of distinct, untruncated texts within the row and byte limits.

    ``labels`` is the output of ``deduplicate_labels``. Sampling is class-balanced, so the minority
    class is well represented, and doesn't depend on partitioning. An id with several texts uses the
    one that sorts first, and a null text counts as empty. Texts larger than a quarter of
    ``max_bytes`` are excluded, as they would use too much of the byte budget.
    """
    labels, metrics = materialize_with_metrics(
        labels, count=F.count("*"), ones=F.sum("label")
    )
    row_count = metrics["count"]
    positive_count = metrics["ones"] or 0
    class_size = F.when(F.col("label") == 1, positive_count).otherwise(
        row_count - positive_count
    )
    sort_key = RandomDraws(seed, "id").fraction("training sample") * class_size
    candidates = labels.withColumn("turn", sort_key).filter(
        F.col("turn") < 2 * max_rows
    )
    sampled_labels = F.broadcast(candidates.orderBy("turn", "id").limit(max_rows))

    text = null_to_empty(text_column).cast("binary")
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text")).join(
        sampled_labels, "id"
    )
    texts = texts.filter(F.length("text") <= max_bytes // 4)
    texts = texts.groupBy("turn", "id", "label").agg(F.min("text").alias("text"))
    texts = materialize(texts.withColumn("bytes", F.length("text")), columnar=True)

    # The unpartitioned window and the broadcast hold at most max_rows rows, without their texts.
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("turn", "id"))
    within_budget = texts.select(
        "id", (cumulative_bytes <= max_bytes).alias("fits")
    ).filter("fits")
    sample = (
        texts.join(F.broadcast(within_budget), "id")
        .select("turn", "text", "label")
        .collect()
    )
    label_by_text = {bytes(text): label for _, text, label in sorted(sample)}
    return LabelledSample(
        [*label_by_text],
        np.array([*label_by_text.values()], int),
        _log_odds(positive_count, row_count),
    )


def _log_odds(positive_count: int, row_count: int) -> float:
    return math.log((positive_count + 0.5) / (row_count - positive_count + 0.5))
