"""A toxicity classifier trained on document labels, with sentence-level attribution.

This is multiple-instance learning: a document is a bag of sentences and is toxic if any of them
is. Sentences are unlabelled, so the sentence scorer is trained through the noisy-or of its scores.
Features are words and word prefixes, so an insult is recognised even with an unseen suffix.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_list_array,
    flatten_list_array,
    iter_keyed_text_chunks,
    iter_text_chunks,
)
from tallyhouse.llm.corpus import binarize_labels
from tallyhouse.llm.noisy_or import Bags, fit_noisy_or, hazard, probability
from tallyhouse.llm.sentences import split_sentences
from tallyhouse.llm.words import TokenizedTexts, tokenize_alphanumeric
from tallyhouse.sources.scratch import materialize, scratch_scope

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MAX_FEATURES = 20_000
# A feature is a candidate if this fraction of its documents is toxic and its log-likelihood ratio
# (evidence) reaches this multiple of log(sample size). Larger samples yield more spurious features.
_MIN_TOXIC_SHARE = 0.3
_MIN_EVIDENCE = 0.75
# A candidate is high-confidence ("proven") if this fraction of its documents is toxic, and its
# evidence reaches both this multiple of the minimum and this fraction of the best candidate's.
_PROVEN_TOXIC_SHARE = 0.95
_PROVEN_OVER_LEAST, _PROVEN_OF_BEST = 2.5, 0.1
# Low enough that a text of a million sentences with no features still scores below 0.5.
_BIAS = -15.0
# Initial logit of a sentence with one high-confidence feature, and the cap for any other feature.
_PROVEN_LOGIT, _DOUBTED_LOGIT = 3.0, -2.0

_SCORE_SCHEMA = (
    "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's logit is ``bias`` plus the ``weights`` of its words and their prefixes.

    Whole-word features have a ``$`` suffix.
    """

    weights: dict[str, float]
    bias: float


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 128 << 20,
    penalty: float = 0.4,
) -> ToxicityModel:
    """Fit a toxicity model on document ``text``, joined to each ``label`` on ``doc_id``.

    Trains on a hash-based sample of at most ``max_documents`` labels and about ``max_bytes`` of
    text. Spark counts features and reduces each document to those associated with toxicity; only
    these sparse bags are collected to the driver. A higher ``penalty`` selects fewer features, but
    does not apply to those found in many toxic documents and almost no clean ones.

    Rows with a null id, label or text are dropped. Texts are deduplicated and count as toxic if any
    of their labels is. Unless both classes are present, the model classifies nothing as toxic.
    """
    sampled_labels = (
        binarize_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    labelled = (
        documents.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    with scratch_scope():
        sample = materialize(
            labelled.groupBy("text").agg(F.max("label").alias("label")), "sample"
        )
        bytes_by_label = dict(
            sample.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
        )
        if not (bytes_by_label.get(True) and bytes_by_label.get(False)):
            return ToxicityModel({}, _BIAS)
        total_bytes = sum(bytes_by_label.values())
        is_sampled = F.pmod(F.xxhash64("text"), F.lit(total_bytes)) < max_bytes
        sample = sample.filter(is_sampled).select("label", "text")

        min_evidence = _MIN_EVIDENCE * math.log(2 + sample.count())
        candidates = _select_candidate_features(
            sample, bytes_by_label[True] / total_bytes, min_evidence
        ).toArrow()
        features = candidates["feature"].combine_chunks()
        bag_schema = "label boolean, n_sentences bigint, sentences array<int>, features array<int>"
        bags = sample.mapInArrow(
            partial(_reduce_to_bags, features), bag_schema
        ).toArrow()

    initial_weights, penalty_factors = _compute_prior(candidates, min_evidence)
    weights = fit_noisy_or(
        _to_bags(bags), initial_weights, penalty * penalty_factors, _BIAS
    )
    feature_weights = zip(features.to_pylist(), weights.tolist(), strict=True)
    return ToxicityModel(
        {feature: weight for feature, weight in feature_weights if weight > 0}, _BIAS
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``offending`` sentences for each ``text``.

    Offending sentences score at least 0.5; if a text is toxic only in aggregate, its top-scoring
    sentences are reported. Each has a ``start`` and an exclusive ``end`` in zero-based code points.

    Null or empty texts score 0, and long texts are not truncated. Empty input is allowed. All rows,
    including duplicates, are preserved, as are columns not named ``score`` or ``offending``.
    """
    scored = documents.withColumn("score", _build_score_column(model))
    return scored.withColumns(
        {name: F.col("score")[name] for name in ("score", "offending")}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Filter ``documents`` to rows that score below ``threshold``, keeping all columns."""
    return documents.filter(_build_score_column(model)["score"] < threshold)


def _build_score_column(model: ToxicityModel) -> Column:
    @F.arrow_udf(_SCORE_SCHEMA)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = pa.array(list(model.weights), pa.string())
        weights = np.array(list(model.weights.values()))
        for texts in iter_text_chunks(batches):
            yield _score_texts(texts, features, weights, model.bias)

    return score_batches(F.col("text").cast("string"))


def _extract_word_features(vocabulary: pa.Array) -> TokenizedTexts:
    """Return one tokenized text per word, whose tokens are its whole-word and prefix features."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    n_words = len(vocabulary)
    variants = [pc.binary_join_element_wise(vocabulary, "$", "")] + [
        pc.if_else(
            lengths >= length, pc.utf8_slice_codeunits(vocabulary, 0, length), ""
        )
        for length in _STEM_LENGTHS
    ]
    word_major_idx = (
        np.arange(n_words * len(variants)).reshape(len(variants), n_words).T.ravel()
    )
    features = pa.concat_arrays(variants).take(word_major_idx)
    return TokenizedTexts.of_lists(
        to_list_array(features, np.arange(n_words + 1) * len(variants))
    )


def _find_feature_occurrences(
    sentences: pa.Array, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (sentence index, feature index) pairs for the ``features`` in each sentence."""
    words = tokenize_alphanumeric(sentences)
    word_features = _extract_word_features(words.vocabulary)
    feature_idx = (
        pc.index_in(word_features.vocabulary, features)
        .fill_null(-1)
        .to_numpy()[word_features.codes]
    )
    matched = np.flatnonzero(feature_idx >= 0)
    feature_lists = to_list_array(
        feature_idx[matched], np.searchsorted(matched, word_features.bounds)
    )
    return TokenizedTexts(*words.expand(feature_lists), features).distinct()


def _score_texts(
    texts: pa.Array, features: pa.Array, weights: np.ndarray, bias: float
) -> pa.Array:
    sentences = split_sentences(texts)
    sentence_idx, feature_idx = _find_feature_occurrences(sentences.texts, features)
    hazards = hazard(
        bias + np.bincount(sentence_idx, weights[feature_idx], len(sentences.texts))
    )
    text_idx = sentences.owners
    scores = probability(np.bincount(text_idx, hazards, len(texts)))

    max_hazards = np.zeros(len(texts))
    np.maximum.at(max_hazards, text_idx, hazards)
    thresholds = np.where(scores >= 0.5, np.minimum(max_hazards, hazard(0.0)), np.inf)
    flagged = np.flatnonzero(hazards >= thresholds[text_idx])
    scored_spans = pa.StructArray.from_arrays(
        [*sentences.spans(flagged), probability(hazards[flagged])],
        ["start", "end", "score"],
    )
    offending = to_list_array(scored_spans, np.searchsorted(flagged, sentences.bounds))
    return pa.StructArray.from_arrays([scores, offending], ["score", "offending"])


def _select_candidate_features(
    sample: DataFrame, base_rate: float, min_evidence: float
) -> DataFrame:
    """Select the features most enriched in toxic documents, given their ``base_rate`` by bytes."""
    counts = sample.mapInArrow(
        _count_features, "feature string, toxic bigint, clean bigint"
    )
    totals = counts.groupBy("feature").agg(
        *(F.sum(n).alias(n) for n in ("toxic", "clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    rate = toxic / (toxic + clean)
    evidence = toxic * F.log(rate / base_rate) + F.when(
        clean > 0, clean * F.log((1 - rate) / (1 - base_rate))
    ).otherwise(0)
    return (
        totals.filter(rate >= max(_MIN_TOXIC_SHARE, base_rate))
        .select("feature", rate.alias("rate"), evidence.alias("evidence"))
        .filter(F.col("evidence") >= min_evidence)
        .orderBy(F.desc("evidence"), "feature")
        .limit(_MAX_FEATURES)
    )


def _compute_prior(
    candidates: pa.Table, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's initial weight and L1 penalty factor.

    As in the adaptive lasso, stronger evidence lowers the penalty. High-confidence features are
    exempt: insults co-occur, so a few would explain all the labels, and sentences containing only
    the others would not be flagged.
    """
    evidence = candidates["evidence"].to_numpy()
    rate = candidates["rate"].to_numpy()
    threshold = max(
        _PROVEN_OVER_LEAST * min_evidence, _PROVEN_OF_BEST * evidence.max(initial=0)
    )
    is_proven = (evidence >= threshold) & (rate >= _PROVEN_TOXIC_SHARE)
    logits = np.where(
        is_proven, _PROVEN_LOGIT, np.minimum(_BIAS + 2 * evidence, _DOUBTED_LOGIT)
    )
    return logits - _BIAS, np.where(is_proven, 0, min_evidence / evidence)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and clean document counts, one record batch per chunk."""
    for labels, texts in iter_keyed_text_chunks(batches):
        words = tokenize_alphanumeric(texts)
        word_features = _extract_word_features(words.vocabulary)
        doc_features = TokenizedTexts(
            *words.expand(to_list_array(word_features.codes, word_features.bounds)),
            word_features.vocabulary,
        )
        doc_idx, codes = doc_features.distinct()
        count = partial(np.bincount, minlength=len(doc_features.vocabulary))
        toxic = count(codes[labels[doc_idx]])
        yield pa.record_batch(
            {
                "feature": doc_features.vocabulary,
                "toxic": toxic,
                "clean": count(codes) - toxic,
            }
        )


def _reduce_to_bags(
    features: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for labels, texts in iter_keyed_text_chunks(batches):
        sentences = split_sentences(texts)
        sentence_idx, feature_idx = _find_feature_occurrences(sentences.texts, features)
        offsets = np.searchsorted(sentence_idx, sentences.bounds)
        yield pa.record_batch(
            {
                "label": labels,
                "n_sentences": np.diff(sentences.bounds),
                "sentences": to_list_array(sentence_idx.astype(np.int32), offsets),
                "features": to_list_array(feature_idx, offsets),
            }
        )


def _to_bags(table: pa.Table) -> Bags:
    sentence_idx, offsets = flatten_list_array(table["sentences"])
    doc_idx = np.repeat(np.arange(len(table)), np.diff(offsets))
    instance_keys, instance_idx = np.unique(
        doc_idx << 32 | sentence_idx, return_inverse=True
    )
    bag_idx = instance_keys >> 32
    n_featureless = table["n_sentences"].to_numpy() - np.bincount(
        bag_idx, minlength=len(table)
    )
    features, _ = flatten_list_array(table["features"])
    return Bags(
        table["label"].to_numpy(), n_featureless, bag_idx, instance_idx, features
    )
