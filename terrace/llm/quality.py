"""Score document quality with an additive model over language-agnostic statistics of the full text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from terrace.llm.additive_model import AdditiveModel, BoostingConfig, fit_additive_model
from terrace.llm.batches import flatten_to_bytes, map_texts
from terrace.llm.training import stratified_sample
from terrace.llm.words import WordBatch

# Byte classes whose ratios in a text are used as features. Unlisted ASCII bytes count as symbols.
_BYTE_CLASSES = {
    "symbols": b"",
    "lower_case": bytes(range(ord("a"), ord("z") + 1)),
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "white_space": b" \t\n\v\f\r",
    "full_stops": b".",
    "exclamations": b"!?",
    "other_punctuation": b",;:'\"()-",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, class_bytes in enumerate(_BYTE_CLASSES.values())
                if byte in class_bytes
            ),
            0,
        )
        for byte in range(256)
    ]
)

FEATURES = (
    *_BYTE_CLASSES,
    *(
        "words",
        "bytes_per_word",
        "short_words",
        "distinct_words",
        "commonest_word",
        "distinct_trigrams",
    ),
    *("bytes_per_line", "bytes_in_distinct_lines", "lines_ending_a_sentence"),
)


@dataclass(frozen=True)
class QualityModel:
    """An additive model over :data:`FEATURES`."""

    additive: AdditiveModel

    def score(self, text: str | Column) -> Column:
        """Compute the quality score of the full text, as described in :func:`score_quality`."""
        return map_texts(self.score_batch, "double", text)

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`score` for an Arrow array of non-null texts."""
        features = extract_text_features(texts)
        return pa.array(
            self.additive.probabilities(features)
            * (features[:, FEATURES.index("words")] > 0)
        )

    def influence(self) -> dict[tuple[str, ...], float]:
        """Return the range of log-odds contributions of each feature and feature pair, in descending order."""
        importances = {
            tuple(FEATURES[i] for i in term): float(np.ptp(table))
            for term, table in self.additive.tables.items()
        }
        return dict(sorted(importances.items(), key=lambda entry: -entry[1]))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    rows_per_class: int = 10_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Fit a model on the ``docs`` (``doc_id``, ``text``) that have a 0 or 1 label in ``labels``.

    Samples at most ``rows_per_class`` rows from each class. Features are computed on the executors, so no
    text is collected to the driver. Without labels, the model predicts 0.5.
    """
    features = map_texts(_extract_feature_lists, "array<double>", "text").alias(
        "features"
    )
    sample = stratified_sample(docs, labels, label, rows_per_class)
    examples = sample.select("lot", "label", features).toArrow().sort_by("lot")
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return QualityModel(
        fit_additive_model(feature_matrix, examples["label"].to_numpy(), boosting)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` for each row of ``docs`` (``doc_id``, ``text``), without a shuffle.

    Scores range from 0 to 1, and higher is better. Null texts and texts without words score 0. Null ids and
    duplicate rows are scored like any other row, other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", model.score("text").alias("score"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of :data:`FEATURES` for each non-null text. All features except counts and lengths are ratios."""
    line_features = [
        _extract_line_features(text) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return np.column_stack(
        [
            _compute_byte_class_ratios(texts),
            *_extract_word_features(WordBatch(texts)),
            np.reshape(line_features, (-1, 3)),
        ]
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        extract_text_features(texts).ravel(), len(FEATURES)
    ).cast(pa.list_(pa.float64()))


def _compute_byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(texts)
    sizes = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES)
    bin_indices = np.repeat(
        np.arange(len(sizes)) * num_classes, sizes
    ) + _BYTE_TO_CLASS.take(data)
    return (
        np.bincount(bin_indices, minlength=len(sizes) * num_classes).reshape(
            -1, num_classes
        )
        / np.maximum(sizes, 1)[:, None]
    )


def _extract_word_features(words: WordBatch) -> list[np.ndarray]:
    word_counts = np.diff(words.bounds)

    def average_per_word(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(word_counts)) / np.maximum(
            word_counts, 1
        )

    term_text_indices, term_counts = _distinct(words.texts, words.hashes)
    max_term_counts = np.zeros(len(word_counts), np.int64)
    np.maximum.at(max_term_counts, term_text_indices, term_counts)
    has_previous = words.follows()
    trigram_hashes = words.hashes
    for _ in range(2):
        trigram_hashes = words.hashes + 3 * np.roll(trigram_hashes, 1) * has_previous
    return [
        word_counts,
        average_per_word(words.texts, words.sizes),
        average_per_word(words.texts, words.sizes <= 3),
        average_per_word(term_text_indices),
        max_term_counts / np.maximum(word_counts, 1),
        average_per_word(_distinct(words.texts, trigram_hashes)[0]),
    ]


def _distinct(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    keys, counts = np.unique(
        texts << 40 | (hashes >> 24).astype(np.int64), return_counts=True
    )
    return keys >> 40, counts


def _extract_line_features(text: bytes) -> tuple[float, float, float]:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    num_bytes = max(1, sum(map(len, lines)))
    num_lines = max(1, len(lines))
    return (
        num_bytes / num_lines,
        sum(map(len, set(lines))) / num_bytes,
        sum(line[-1] in b'.!?"' for line in lines) / num_lines,
    )
