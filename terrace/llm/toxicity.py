"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

The CRF trains on word-level tags. When only document-level labels are available, the tags are inferred
from *cues*: words or prefixes that occur in toxic documents far more often than expected by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length

from terrace.llm.batches import group_into_lists, map_texts, splitmix64, iter_slices
from terrace.llm.chain_crf import ChainCrf, TokenBatch, fit_chain_crf
from terrace.llm.training import fit_logistic, stratified_sample, sigmoid
from terrace.llm.words import WordBatch
from terrace.runtime import pin, scratch_scope

THRESHOLD = 0.7

_PREDICTION_SCHEMA = "struct<score: double, spans: array<struct<start: bigint, end: bigint, probability: double>>>"
_FEATURE_BITS = 20
_PREFIX_BYTES = range(3, 9)
_SUFFIX_BYTES = 4
# The word and prefix features come first, and only these can be cues.
_NUM_CUE_FEATURES = 1 + len(_PREFIX_BYTES)

# A cue's minimum lift in toxic text, its minimum log-likelihood ratio against chance,
# and the cap on occurrences counted per document.
_CUE_LIFT = 10
_CUE_EVIDENCE = 12
_CUES_PER_DOCUMENT = 4
_HIGH_CONFIDENCE_THRESHOLD = 0.99


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression coefficients that map a text's marginals to its score."""

    tagger: ChainCrf
    coefficients: np.ndarray

    def assess(self, text: str | Column) -> Column:
        """Return a struct column with the ``score`` and ``spans`` of the full text. See :func:`score_toxicity`."""
        return map_texts(self.assess_batch, _PREDICTION_SCHEMA, text)

    def assess_batch(self, texts: pa.Array) -> pa.Array:
        """Compute the :meth:`assess` result for an Arrow array of non-null texts."""
        words = WordBatch(texts)
        tokens = _extract_token_features(words)
        marginals, _ = self.tagger.marginals(tokens)
        scores = sigmoid(
            _aggregate_marginals(words.bounds, marginals) @ self.coefficients
        ) * (np.diff(words.bounds) > 0)

        toxic_indices = np.flatnonzero(marginals >= 0.5)
        is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | ~tokens.follows[
            toxic_indices
        ]
        first_words = toxic_indices[is_span_start]
        last_words = toxic_indices[np.roll(is_span_start, -1)]
        starts, ends = words.offsets(first_words, last_words + 1)
        max_probs = np.maximum.reduceat(
            marginals[toxic_indices], np.flatnonzero(is_span_start)
        )
        spans = group_into_lists(
            words.texts[first_words],
            len(texts),
            start=starts,
            end=ends,
            probability=max_probs,
        )
        return pa.StructArray.from_arrays([pa.array(scores), spans], ["score", "spans"])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    spans: str | None = None,
    rows_per_class: int = 3_000,
    bytes_per_class: int = 6_000_000,
) -> ToxicityModel:
    """Train a model on a sample of ``docs`` (``doc_id``, ``text``) labelled 0 or 1 in ``labels``.

    ``spans`` optionally names a column of ``labels`` with the ``start`` and ``end`` character offsets of toxic
    spans; without it, word tags are inferred from cues. Each class is capped at ``rows_per_class`` whole
    documents and ``bytes_per_class``. Fitting needs about 25 times the sample size in memory, so it runs on an
    executor. Without toxic examples, no text scores above 0.5.
    """
    with scratch_scope():
        sample = stratified_sample(docs, labels, label, rows_per_class)
        sample = pin(
            sample.withColumn("text", make_valid_utf8(coalesce("text", lit(""))))
        )
        remaining_bytes = [bytes_per_class] * 2
        sample_keys = []
        for sample_key, class_label, size in sorted(
            sample.select("lot", "label", octet_length("text")).collect()
        ):
            if size <= remaining_bytes[class_label]:
                remaining_bytes[class_label] -= size
                sample_keys.append(f"{sample_key}L")
        sample = sample.filter(f"lot IN ({', '.join(sample_keys or ['NULL'])})")
        if spans:
            sample = sample.join(
                labels.groupBy("doc_id").agg(F.max(spans).alias("spans")), "doc_id"
            )
        schema = (
            "weights binary, bias double, coupling double, coefficients array<double>"
        )
        model_rows = sample.repartition(1).mapInArrow(_fit_partition, schema).collect()
    if not model_rows:
        return ToxicityModel(
            ChainCrf(np.zeros(2**_FEATURE_BITS, np.float32), -np.inf, 0.0), np.zeros(4)
        )
    ((weights, bias, coupling, coefficients),) = model_rows
    return ToxicityModel(
        ChainCrf(np.frombuffer(weights, np.float32), bias, coupling),
        np.array(coefficients),
    )


def fit_toxicity(examples: pa.Table) -> ToxicityModel:
    """Fit a model to a randomly ordered table with non-null ``text``, ``label`` and optional ``spans`` columns."""
    labels = examples["label"].to_numpy()
    batches = []
    bounds = []
    context_hashes = []
    span_tags = []
    offset = 0
    for texts in iter_slices(examples["text"].combine_chunks(), 2**16):
        words = WordBatch(texts)
        batches.append(_extract_token_features(words))
        bounds.append(words.bounds)
        context_hashes.append(
            words.hashes + 3 * np.roll(words.hashes, 1) + 5 * np.roll(words.hashes, -1)
        )
        if "spans" in examples.column_names:
            span_tags.append(
                _overlaps_spans(
                    words, examples["spans"].slice(offset, len(texts)).combine_chunks()
                )
            )
        offset += len(texts)
    word_counts = np.concatenate([np.diff(batch_bounds) for batch_bounds in bounds])
    tags = span_tags or _infer_tags_from_cues(
        batches, np.concatenate(context_hashes), word_counts, labels
    )
    tagger = fit_chain_crf(list(zip(batches, tags)), 2**_FEATURE_BITS)
    doc_features = [
        _aggregate_marginals(batch_bounds, tagger.marginals(tokens)[0])
        for batch_bounds, tokens in zip(bounds, batches)
    ]
    return ToxicityModel(tagger, fit_logistic(np.concatenate(doc_features), labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``spans`` for each row of ``docs`` (``doc_id``, ``text``).

    A span is a run of words that are each more likely toxic than not. It has ``start`` and exclusive ``end``
    character offsets, and the maximum ``probability`` of its words. Scoring requires no shuffle.

    Text that is null or has no words scores 0. Null ids and duplicate rows are scored like any other row.
    Other columns are ignored. Empty input gives empty output.
    """
    return docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    return docs.filter(model.assess("text").score < threshold)


def _fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if sample := list(batches):
        model = fit_toxicity(pa.Table.from_batches(sample).sort_by("lot"))
        fields = {
            **vars(model.tagger),
            "weights": model.tagger.weights.tobytes(),
            "coefficients": model.coefficients,
        }
        yield pa.RecordBatch.from_pylist([fields])


def _extract_token_features(words: WordBatch) -> TokenBatch:
    """Build hashed features for each word: the word itself, its prefixes, its suffix and the bigram ending in it."""
    has_previous = words.follows()
    bigrams = splitmix64(np.roll(words.hashes, 1) * has_previous) + words.hashes
    values = [
        words.hashes,
        *map(words.prefixes, _PREFIX_BYTES),
        words.suffixes(_SUFFIX_BYTES),
        bigrams,
    ]
    features = np.empty((len(values), len(words)), np.int32)
    for row, value, salt in zip(
        features, values, splitmix64(np.arange(len(values), dtype=np.uint64))
    ):
        row[:] = splitmix64(value ^ salt) >> (64 - _FEATURE_BITS)
    return TokenBatch(features, has_previous)


def _aggregate_marginals(bounds: np.ndarray, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept, the sum and density of squared marginals, and a high-confidence word count.

    Squaring keeps the small marginals of a long text from adding up. The high-confidence count
    distinguishes a few clear insults from many uses of a word that may be harmless.
    """
    word_counts = np.diff(bounds)
    doc_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    sum_squares, confident_counts = (
        np.bincount(doc_indices, values, len(word_counts))
        for values in (marginals**2, marginals >= _HIGH_CONFIDENCE_THRESHOLD)
    )
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            *np.log1p(
                [sum_squares, 100 * sum_squares / (word_counts + 100), confident_counts]
            ),
        ]
    )


def _overlaps_spans(words: WordBatch, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words that overlap a span in their text."""
    starts, ends = words.offsets(np.arange(len(words)), np.arange(len(words)) + 1)
    tags = np.zeros(len(words), bool)
    for doc_index, span in zip(
        pc.list_parent_indices(spans).to_pylist(), spans.flatten().to_pylist()
    ):
        doc_slice = slice(*words.bounds[doc_index : doc_index + 2])
        tags[doc_slice] |= (starts[doc_slice] < span["end"]) & (
            ends[doc_slice] > span["start"]
        )
    return tags


def _infer_tags_from_cues(
    batches: list[TokenBatch],
    context_hashes: np.ndarray,
    word_counts: np.ndarray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Tag the words in toxic documents that match a cue.

    Occurrences are deduplicated by trigram context; otherwise every word of a widely copied toxic text would be a cue.
    """
    doc_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    in_toxic_doc = labels[doc_indices] == 1
    is_first_occurrence = np.zeros(len(doc_indices), bool)
    is_first_occurrence[
        np.unique(context_hashes + in_toxic_doc, return_index=True)[1]
    ] = True
    is_positive = is_first_occurrence & in_toxic_doc
    is_negative = is_first_occurrence & ~in_toxic_doc
    base_rate = (is_positive.sum() + 1) / (is_first_occurrence.sum() + 2)

    tags = np.zeros(len(doc_indices), bool)
    for feature_index in range(_NUM_CUE_FEATURES):
        features = np.concatenate(
            [tokens.features[feature_index] for tokens in batches]
        )
        pairs, pair_counts = np.unique(
            doc_indices[is_positive] << _FEATURE_BITS | features[is_positive],
            return_counts=True,
        )
        candidates, candidate_indices = np.unique(
            pairs % 2**_FEATURE_BITS, return_inverse=True
        )
        pos_counts = np.bincount(
            candidate_indices, np.minimum(pair_counts, _CUES_PER_DOCUMENT)
        )
        neg_counts = np.bincount(features[is_negative], minlength=2**_FEATURE_BITS)[
            candidates
        ]
        precision = pos_counts / (pos_counts + neg_counts)
        log_likelihood_ratio = pos_counts * np.log(
            precision / base_rate
        ) + neg_counts * np.log(np.maximum(1 - precision, 1e-9) / (1 - base_rate))
        has_min_lift = pos_counts / base_rate >= _CUE_LIFT * neg_counts / (
            1 - base_rate
        )
        tags |= np.isin(
            features,
            candidates[has_min_lift & (log_likelihood_ratio >= _CUE_EVIDENCE)],
            kind="table",
        )
    return np.split(
        tags & in_toxic_doc, np.cumsum([len(tokens.follows) for tokens in batches])[:-1]
    )
