"""Language identification that models each document as a mixture of languages.

Word likelihoods come from a character n-gram model for each language. Expectation-maximisation (EM)
then estimates each language's share of a document's words. Adding a language never worsens the fit,
so a language is selected only if it improves the log-likelihood by more than a penalty. A background
component with a uniform n-gram distribution accounts for words in scripts not seen in training.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.batches import (
    MAX_BATCH_LENGTH,
    with_computed_columns,
    iter_batch_slices,
)
from raincheck.llm.columns import text_or_empty
from raincheck.llm.tokens import Characters, find_true_runs
from raincheck.sources.scratch import cached

UNDETERMINED = "und"

# N-grams of one to three characters are hashed into a fixed number of buckets per order.
_NGRAM_ORDERS = 3
_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Fraction of each language's probability mass spread uniformly over all n-grams, including unseen ones.
_SMOOTHING = 0.1
# Floor on relative likelihood, limiting how much one word (e.g. a name or loanword) can penalise a language.
_MIN_LIKELIHOOD = 1e-5
_TOLERANCE = 1e-3
_BATCH_CELLS = 2**23
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class LanguageModel(NamedTuple):
    """Language labels with one row of n-gram log-probabilities each (0.8 MB per language)."""

    languages: list[str]
    log_probabilities: np.ndarray


def count_ngrams(labelled_docs: DataFrame) -> DataFrame:
    """Count hashed n-grams in texts with a non-null ``lang``, returning ``lang``, ``bucket`` and ``n``.

    Counts from multiple corpora can be stored and unioned before building a model.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                texts_by_lang = defaultdict(list)
                for lang, text in zip(
                    batch["lang"][batch_slice].to_pylist(),
                    batch["text"][batch_slice].to_pylist(),
                ):
                    texts_by_lang[lang].append(text)
                for lang, lang_texts in texts_by_lang.items():
                    counts = np.bincount(
                        _ngram_buckets(Characters.of(lang_texts).folded("LM")).ravel()
                    )
                    buckets = np.flatnonzero(counts)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(buckets)),
                            "bucket": buckets,
                            "n": counts[buckets],
                        }
                    )

    training_df = labelled_docs.filter(F.col("lang").isNotNull()).select(
        text_or_empty("lang").alias("lang"), text_or_empty().alias("text")
    )
    partial_counts = training_df.mapInArrow(
        count_partition, "lang string, bucket long, n long"
    )
    return partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def build_language_model(counts: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Build a language model from n-gram counts.

    To bound the model size, raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    with cached(counts):
        languages = sorted(
            row.lang for row in counts.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        arrow_counts = counts.toArrow()
    lang_indices = pc.index_in(
        arrow_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    table = np.zeros((len(languages), _NGRAM_ORDERS * _NUM_BUCKETS), np.float32)
    np.add.at(
        table,
        (lang_indices, arrow_counts["bucket"].to_numpy()),
        arrow_counts["n"].to_numpy(),
    )
    for histogram in table.reshape(-1, _NUM_BUCKETS):
        histogram[:] = np.log(
            (1 - _SMOOTHING) * histogram / histogram.sum() + _SMOOTHING / _NUM_BUCKETS
        )
    return LanguageModel(languages, table)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 15.0,
    penalty_per_word: float = 0.05,
) -> DataFrame:
    """Add language predictions based only on each document's text. Requires no shuffle.

    * ``languages``: each selected ``lang`` and its ``share`` of the words, in descending order of
      share. Each additional language must improve the log-likelihood by more than ``penalty`` plus
      ``penalty_per_word`` times the word count. Words that fit no language count as ``und``.
    * ``lang_pred``: the model language with the largest share, with ties broken alphabetically.
    * ``score``: that language's share, from 0 to 1, in the mixture fitted over all languages.

    Texts with no letters, including null and empty texts, get ``und``, a score of 0 and no languages,
    as do all texts if the model is empty. Duplicate rows and null ids do not affect the predictions.
    """
    labels = [*model.languages, UNDETERMINED]
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict_batch(texts: list[str]) -> list[tuple]:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        scorable_indices = [
            index for index, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if scorable_indices and len(labels) > 1:
            evidence = _word_likelihoods(
                [texts[index] for index in scorable_indices], broadcast_log_probs.value
            )
            selected_shares, full_shares = select_languages(
                evidence, penalty + penalty_per_word * evidence.n_words
            )
            for index, shares, scores in zip(
                scorable_indices, selected_shares.T.tolist(), full_shares.T.tolist()
            ):
                best_index = max(
                    range(len(labels) - 1),
                    key=lambda lang_index: (shares[lang_index], scores[lang_index]),
                )
                lang_shares = sorted(
                    (pair for pair in zip(labels, shares) if pair[1] > 0),
                    key=lambda pair: -pair[1],
                )
                results[index] = (
                    labels[best_index],
                    min(scores[best_index], 1.0),
                    lang_shares,
                )
        return results

    return with_computed_columns(
        docs,
        _PREDICTION_SCHEMA,
        predict_batch,
        text_or_empty(),
        max_length=min(MAX_BATCH_LENGTH, _BATCH_CELLS // len(labels)),
    )


class Evidence(NamedTuple):
    """Word likelihoods (one row per language) and word counts for a batch of documents."""

    likelihoods: np.ndarray
    n_words: np.ndarray

    def of(self, doc_mask: np.ndarray) -> "Evidence":
        """Return the evidence for the documents where ``doc_mask`` is true."""
        return Evidence(
            self.likelihoods.compress(np.repeat(doc_mask, self.n_words), axis=1),
            self.n_words[doc_mask],
        )

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by document."""
        return np.add.reduceat(values, np.cumsum(self.n_words) - self.n_words, axis=-1)

    def mixed(self, shares: np.ndarray) -> np.ndarray:
        """Return each word's likelihood under its document's mixture."""
        return (
            self.likelihoods
            * np.repeat(shares.astype(np.float32), self.n_words, axis=1)
        ).sum(axis=0)


def select_languages(
    evidence: Evidence, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shares fitted over the selected languages and over all languages, one column per document.

    Greedy forward selection starts from the best single language and tries the others in descending
    order of share. It stops for a document once even the full mixture would not improve the
    log-likelihood by more than the penalty.
    """
    doc_indices = np.arange(len(evidence.n_words))
    single_lang_loglik = evidence.per_document(np.log(evidence.likelihoods))
    full_shares, full_loglik = fit_shares(
        evidence, np.ones(single_lang_loglik.shape, bool)
    )
    selected_shares = np.zeros(single_lang_loglik.shape)
    best_loglik = single_lang_loglik.max(axis=0)
    selected_shares[single_lang_loglik.argmax(axis=0), doc_indices] = 1
    for candidates in np.argsort(-full_shares, axis=0, kind="stable"):
        is_active = (full_loglik - best_loglik > penalties) & (
            selected_shares[candidates, doc_indices] == 0
        )
        if is_active.any():
            lang_mask = selected_shares > 0
            lang_mask[candidates, doc_indices] = True
            shares, loglik = fit_shares(evidence.of(is_active), lang_mask[:, is_active])
            is_improved = loglik - best_loglik[is_active] > penalties[is_active]
            improved_docs = doc_indices[is_active][is_improved]
            selected_shares[:, improved_docs], best_loglik[improved_docs] = (
                shares[:, is_improved],
                loglik[is_improved],
            )
    return selected_shares, full_shares


def fit_shares(
    evidence: Evidence, lang_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in ``lang_mask`` and return the fitted shares and log-likelihoods.

    Convergence is checked per document, so each result is independent of the rest of the batch.
    """
    shares = lang_mask / lang_mask.sum(axis=0)
    active_docs = np.arange(lang_mask.shape[1])
    active_evidence = evidence
    while len(active_docs):
        prev_shares = shares[:, active_docs]
        expected_words = prev_shares * active_evidence.per_document(
            active_evidence.likelihoods / active_evidence.mixed(prev_shares)
        )
        shares[:, active_docs] = expected_words / expected_words.sum(axis=0)
        unconverged = (
            np.abs(shares[:, active_docs] - prev_shares).max(axis=0) > _TOLERANCE
        )
        if not unconverged.all():
            active_docs = active_docs[unconverged]
            active_evidence = active_evidence.of(unconverged)
    return shares, evidence.per_document(np.log(evidence.mixed(shares)))


def _ngram_buckets(letters: np.ndarray) -> np.ndarray:
    """Return the hash buckets of each letter's unigram, bigram (with the previous letter) and centred trigram.

    ``letters`` is 0 between words, so the n-grams include word boundaries.
    """
    is_letter = letters[1:-1] > 0
    buckets = np.empty((_NGRAM_ORDERS, np.count_nonzero(is_letter)), np.intp)
    hashes = np.uint32(0)
    for order, codes in enumerate((letters[1:-1], letters[:-2], letters[2:])):
        hashes = hashes + codes[is_letter] * _HASH_MULTIPLIERS[order]
        buckets[order] = (hashes >> (32 - _BUCKET_BITS)) + order * _NUM_BUCKETS
    return buckets


def _word_likelihoods(texts: Sequence[str], log_probabilities: np.ndarray) -> Evidence:
    """Compute word likelihoods relative to each word's most likely language.

    Scores are averaged across n-gram orders because the n-grams overlap.
    """
    characters = Characters.of(texts)
    letters = characters.folded("LM")
    buckets, (starts, ends) = _ngram_buckets(letters), find_true_runs(letters > 0)
    lengths = ends - starts
    word_offsets = np.cumsum(lengths) - lengths
    scores = np.empty((len(log_probabilities) + 1, len(starts)), np.float32)
    for lang_index, lang_log_probs in enumerate(log_probabilities):
        scores[lang_index] = (
            np.add.reduceat(lang_log_probs.take(buckets).sum(axis=0), word_offsets)
            / _NGRAM_ORDERS
        )
    scores[-1] = lengths * -np.log(_NUM_BUCKETS)
    relative_scores = np.maximum(
        scores - scores.max(axis=0), np.float32(np.log(_MIN_LIKELIHOOD))
    )
    return Evidence(
        np.exp(relative_scores),
        np.diff(np.searchsorted(starts, characters.text_ends), prepend=0),
    )
