"""Size-limited sampling of labelled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import sanitized_text
from starmart.operators.frames import named_columns, union_all
from starmart.scratch import materialize, temporary_folder

MAX_LABELS = 1000

_SAMPLING_HASH_EXPR = f"shiftrightunsigned(xxhash64(text), 11) / {2**53}D AS draw"


def stratified_sample(
    df: DataFrame, label_col: str, max_texts: int, max_bytes: int
) -> pa.Table:
    """Sample up to ``max_texts`` distinct ``(label, text)`` rows with at most ``max_bytes`` of text.

    Both limits are split evenly across labels. Sampling is by text hash, so it is independent of
    ids and partitioning, and duplicates count once. Texts are never truncated. Rows with no label
    or text are excluded, as is any text larger than a quarter of its label's byte budget.
    """
    eligible = (
        df.select(F.col(label_col).cast("string").alias("label"), sanitized_text())
        .where("label IS NOT NULL AND text <> ''")
        .selectExpr("*", _SAMPLING_HASH_EXPR, "octet_length(text) AS size")
    )
    aggregates = named_columns(
        texts="approx_count_distinct(draw)", mean_size="avg(size)"
    )
    label_stats = (
        eligible.groupBy("label").agg(*aggregates).limit(MAX_LABELS + 1).collect()
    )
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    if not label_stats:
        return eligible.select("label", "text").limit(0).toArrow()

    text_budget = max_texts // len(label_stats)
    byte_budget = max_bytes // len(label_stats)
    # Oversample by 2x, then use the actual text sizes to find the exact cutoff.
    fractions = {
        s.label: 2 * min(text_budget, byte_budget / s.mean_size + 1) / s.texts
        for s in label_stats
    }
    with temporary_folder(df.sparkSession, "sample") as folder:
        candidates = _filter_by_sampling_threshold(
            eligible.where(f"size <= {byte_budget // 4}"), fractions
        )
        candidates = materialize(candidates.distinct(), folder)
        sizes = candidates.drop("text").toArrow().to_pandas().sort_values("draw")
        sizes_by_label = sizes.groupby("label")["size"]
        selected = sizes[
            (sizes_by_label.cumcount() < text_budget)
            & (sizes_by_label.cumsum() <= byte_budget)
        ]
        sample = _filter_by_sampling_threshold(
            candidates, selected.groupby("label")["draw"].max().to_dict()
        ).toArrow()
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")]).select(
        ["label", "text"]
    )


def join_sampled_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, per_label: int
) -> DataFrame:
    """Return the text and label for up to ``per_label`` ids from each class of a binary label.

    Sampling the ids before the join keeps them small enough to broadcast, so no text is shuffled.
    """
    binary_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").alias(label_col)
    )
    sampled_labels = union_all(
        binary_labels.where(F.col(label_col) == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_label)
        for value in (False, True)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def _filter_by_sampling_threshold(
    df: DataFrame, thresholds: dict[str, float]
) -> DataFrame:
    labels = F.lit(list(thresholds)).cast("array<string>")
    threshold_by_label = F.map_from_arrays(
        labels, F.lit(list(thresholds.values())).cast("array<double>")
    )
    return df.where(F.col("draw") <= threshold_by_label[F.col("label")])
