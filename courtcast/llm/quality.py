"""A quality classifier: kernel ridge regression on text statistics, calibrated by isotonic regression.

Random Fourier features (Rahimi and Recht) approximate a Gaussian kernel, so training reduces to one small linear
system whose normal equations are aggregated across tasks from all labelled rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.arrays import to_structs
from courtcast.llm.frames import checkpoint_and_release_shuffle
from courtcast.llm.words import TokenizedTexts, byte_class, distinct_per_text, map_texts
from courtcast.scaling.lookup import join_lookup_on_keys
from courtcast.scaling.reduce import NumericRows

QUALITY_THRESHOLD = 0.7

# Byte classes whose fraction of a text is used as a statistic.
_BYTE_SHARES = {
    "upper_share": byte_class(rb"[A-Z]"),
    "digit_share": byte_class(rb"[0-9]"),
    "pause_share": byte_class(rb"[.,;:]"),
    "symbol_share": byte_class(rb"[^\sA-Za-z0-9.,;:\x80-\xFF]"),
    "line_share": byte_class(rb"\n"),
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    *_BYTE_SHARES,
)

_SHORT_WORD_BYTES = 3
_FOLDS = 4
# Ridge scores are clipped to [0, 1] and quantized to this resolution for both calibration and scoring.
_SCORE_BINS = 1_000


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Ratios are square-root transformed to spread out small values."""
    words = TokenizedTexts(texts)
    word_lengths = words.ends - words.starts

    def mean_per_word(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts)) / np.maximum(words.counts, 1)

    def compute_byte_ratio(lookup_table: bytes) -> np.ndarray:
        positions = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(lookup_table), bool)
        )
        return np.diff(np.searchsorted(positions, words.text_bounds)) / np.diff(
            words.text_bounds
        )

    _, distinct_text_idx, term_counts = distinct_per_text(words.hashes, words.text_of)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, distinct_text_idx, term_counts)
    ratios = [
        mean_per_word(words.text_of[word_lengths <= _SHORT_WORD_BYTES]),
        mean_per_word(distinct_text_idx),
        max_term_counts / np.maximum(words.counts, 1),
        mean_per_word(distinct_per_text(words.window_hashes(3), words.text_of)[1]),
        *map(compute_byte_ratio, _BYTE_SHARES.values()),
    ]
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(mean_per_word(words.text_of, word_lengths)),
            *np.sqrt(ratios),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features of the statistics, whose inner products approximate a Gaussian kernel, plus an intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample `count` features. `length_scales` is the kernel's standard deviation along each statistic."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(length_scales), count)) / length_scales[:, None],
            rng.uniform(0, 2 * np.pi, count),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. `calibration` maps each ridge score bin to the probability of good quality."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability, from 0 to 1, that a text is of good quality. It depends only on the full text."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration[
                    _bin_scores(
                        self.features(compute_text_statistics(texts)) @ self.weights
                    )
                ]
            )

        return map_texts(score_texts, "double", text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 5.0,
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the rows of `docs` (`doc_id`, `text`) that have a label in `labels` (`doc_id`, `quality` 0 or 1).

    `bandwidth` is the kernel width in standard deviations of each statistic; the default is roughly the typical
    distance between two documents. The calibration is fitted on out-of-fold scores. The normal equations are
    aggregated per fold, so holding out a fold needs no extra pass over the data.

    Labels that are null, neither 0 nor 1, or without a document are ignored, as are null ids. Multiple labels for an id
    are averaged, and duplicate documents each count. If there are no labelled rows, every text scores 0.5.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    stats_col = map_texts(
        lambda texts: to_structs(
            **dict(zip(STATISTICS, compute_text_statistics(texts).T))
        ),
        ", ".join(f"{name} double" for name in STATISTICS),
    )
    # Compute statistics before the join so that it moves a few numbers per document instead of the full text.
    doc_stats = checkpoint_and_release_shuffle(
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", stats_col.alias("of"))
        .select("doc_id", "of.*")
    )
    examples = NumericRows(
        checkpoint_and_release_shuffle(
            join_lookup_on_keys(doc_stats, mean_labels, ["doc_id"], "inner")
        ),
        # Assign folds by hashing the statistics so that duplicate texts cannot leak across folds.
        f"pmod(xxhash64({', '.join(STATISTICS)}), {_FOLDS})",
        [*STATISTICS, "quality"],
    )
    features = FourierFeatures.draw(
        bandwidth * _compute_stddevs(examples), n_features, seed
    )

    def build_normal_equations(
        folds: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        for fold in np.unique(folds):
            fold_rows = rows[folds == fold]
            design_matrix = features(fold_rows[:, :-1])
            yield fold, (
                design_matrix.T @ np.column_stack([design_matrix, fold_rows[:, -1]])
            ).ravel()

    def solve_ridge(sums: np.ndarray) -> np.ndarray:
        return np.linalg.solve(sums[:, :-1] + penalty * np.eye(len(sums)), sums[:, -1])

    sums_by_fold = np.zeros((_FOLDS, n_features + 1, n_features + 2))
    for fold, sums in examples.reduce(build_normal_equations, large=True).items():
        sums_by_fold[fold] = sums.reshape(sums_by_fold.shape[1:])
    total_sums = sums_by_fold.sum(axis=0)
    out_of_fold_weights = np.array(
        [solve_ridge(total_sums - sums) for sums in sums_by_fold]
    )
    return QualityModel(
        features,
        solve_ridge(total_sums),
        _calibrate(examples, features, out_of_fold_weights),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted`, which is 1 if the score is at least `threshold` and 0 otherwise.

    Null texts are scored as empty, and long texts are scored in full. Identical texts get the same score, so duplicate
    rows get the same prediction. Empty input yields empty output. Existing `score` and `predicted` columns are
    replaced; all other columns pass through, including nulls.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that `score_quality` accepts, with their columns unchanged."""
    return docs.filter(model.score() >= threshold)


def fit_isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to the means `sums / counts` with the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_sums, pooled_counts, pool_sizes = np.array(pools).T
    return np.repeat(pooled_sums / pooled_counts, pool_sizes.astype(int))


def _bin_scores(ridge_scores: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(ridge_scores, 0, 1) * _SCORE_BINS).astype(int)


def _compute_stddevs(examples: NumericRows) -> np.ndarray:
    """Return the standard deviation of each statistic, or 1 if it is constant."""
    sums = examples.reduce(
        lambda _, rows: (
            (power, (rows[:, :-1] ** power).sum(axis=0)) for power in range(3)
        )
    )
    variances = (
        sums[2] / sums[0] - (sums[1] / sums[0]) ** 2
        if sums
        else np.zeros(len(STATISTICS))
    )
    return np.sqrt(np.where(variances > 1e-10, variances, 1))


def _calibrate(
    examples: NumericRows, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> np.ndarray:
    def build_histograms(
        folds: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        bins = _bin_scores(
            (features(rows[:, :-1]) * out_of_fold_weights[folds]).sum(axis=1)
        )
        for key, values in enumerate([rows[:, -1], np.ones(len(rows))]):
            yield key, np.bincount(bins, values, _SCORE_BINS + 1)

    histograms = examples.reduce(build_histograms)
    if not histograms:
        return np.full(_SCORE_BINS + 1, 0.5)
    nonempty_bins = np.flatnonzero(histograms[1])
    return np.interp(
        np.arange(_SCORE_BINS + 1),
        nonempty_bins,
        fit_isotonic(histograms[0][nonempty_bins], histograms[1][nonempty_bins]),
    )
