"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A match's weight is its term weight times the arc weights on its path, and a clause's weight is the
sum over its matches. A text's log-odds are a bias plus the sum of its clause weights, discounted
for long texts. Training on labels learns additional insults, in any language, and fits all weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, log, make_valid_utf8

from wearcast.functions.columns import seeded_hash
from wearcast.functions.vectors import sigmoid
from wearcast.llm.abuse_grammar import (
    PRIOR_LOG_WEIGHTS,
    WEIGHTED_CLASSES,
    WORD_CLASSES,
    Clause,
    Grammar,
    seed_terms,
    candidate_terms,
    tokenize,
)
from wearcast.llm.batches import (
    map_rows,
    replace_column,
    broadcast_object,
    slice_batches,
)
from wearcast.llm.text import null_to_empty
from wearcast.operators.joins import lookup
from wearcast.session import materialize
from wearcast.sources import files
from wearcast.validation import require_columns

PRIOR_BIAS = -3.0
PRIOR_TERM_WEIGHT = 1.5
TYPICAL_TOKEN_COUNT = 300

# A candidate insult needs this minimum toxic document frequency and lift over clean texts.
MIN_TOXIC_TEXTS = 2
MIN_LIFT = 5
MAX_TERM_CHARS = 40

# A stem is dropped if a longer term covers at least this fraction of its toxic texts.
TEXT_OVERLAP_THRESHOLD = 0.9

FIT_STEPS = 400


def _length_discount(n_tokens: int | np.ndarray) -> float | np.ndarray:
    """Return a factor of 1 up to the typical length, decreasing for longer texts.

    The cap prevents short texts from being boosted enough to cancel out a negation.
    """
    return TYPICAL_TOKEN_COUNT / np.maximum(n_tokens, TYPICAL_TOKEN_COUNT)


@dataclass(frozen=True)
class ToxicityModel:
    """Grammar weights. The ``ToxicityModel()`` defaults work for English without training."""

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(seed_terms(), PRIOR_TERM_WEIGHT)
    )
    log_weights: Mapping[str, float] = field(default_factory=PRIOR_LOG_WEIGHTS.copy)
    bias: float = PRIOR_BIAS
    dilution: float = 0.0

    def weigh(self, clause: Clause) -> float:
        """Return a clause's log-odds contribution for texts up to ``TYPICAL_TOKEN_COUNT`` long."""
        return sum(
            self.terms.get(term, 0.0)
            * math.exp(sum(map(self.log_weights.get, weight_names)))
            for term, weight_names in clause.matches
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``score`` (0 to 1), ``n_clauses`` and ``worst_clause``.

        Scores depend only on the text, so duplicate rows score the same and no shuffle is needed.
        Texts are never truncated. Null text is treated as empty and scored from the bias alone.
        ``worst_clause`` is null if no clause matches, and ties go to the first clause. Other columns
        pass through unless they share an output column's name. Empty input returns an empty result.
        """
        require_columns(docs, ["text"], "the documents")
        model_and_grammar = broadcast_object(docs, (self, Grammar(self.terms)))

        def score_text(text: str) -> tuple[float, int, str | None]:
            model, grammar = model_and_grammar.value
            tokens = tokenize(text)
            clauses = list(grammar.clauses(tokens))
            weights = list(map(model.weigh, clauses))
            margin = (
                model.bias
                + sum(weights) * _length_discount(len(tokens)) ** model.dilution
            )
            return (
                margin,
                len(clauses),
                clauses[np.argmax(weights)].text if clauses else None,
            )

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            margins, *clause_columns = zip(*map(score_text, texts.to_pylist()))
            return list(map(pa.array, (sigmoid(np.array(margins)), *clause_columns)))

        schema = "score double, n_clauses bigint, worst_clause string"
        return replace_column(
            docs, "text", make_valid_utf8(null_to_empty("text")), score_batch, schema
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON document."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Read a saved model."""
        return cls(**files.read_json(spark, path))


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a ``ToxicityModel`` to at most ``texts_per_class`` distinct texts per label.

    The ``max_terms`` words and stems most associated with toxic texts become candidate insults.
    Their weights carry an L1 penalty of ``sparsity``, so words that merely co-occur with abuse,
    such as those in near-duplicates of one toxic text, shrink to 0 and are dropped.
    """

    texts_per_class: int = 10_000
    max_terms: int = 5_000
    sparsity: float = 0.5

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model to documents ``(doc_id, text)`` and labels ``(doc_id, toxic)``.

        Null ids and labels other than 0 and 1 are skipped. Texts are deduplicated, and conflicting
        labels for an id or text are resolved by majority vote, with ties counted as toxic. Null
        text is treated as empty, and other columns are ignored. Returns the default model unless
        both classes are present.
        """
        require_columns(docs, ["doc_id", "text"], "the documents")
        require_columns(labels, ["doc_id", "toxic"], "the labels")
        texts = docs.select(
            "doc_id", make_valid_utf8(null_to_empty("text")).alias("text")
        )
        texts = texts.withColumn("ticket", seeded_hash("text"))
        majority = (avg(col("toxic").cast("int")) >= 0.5).alias("toxic")
        by_id = labels.filter("double(toxic) IN (0, 1)").groupBy("doc_id").agg(majority)
        by_text = (
            lookup(texts.drop("text"), by_id, ["doc_id"])
            .groupBy("ticket")
            .agg(majority)
        )
        by_text = materialize(by_text)
        counts = dict(by_text.groupBy("toxic").count().collect())
        if len(counts) < 2:
            return ToxicityModel()

        clean, toxic = (
            by_text.filter(col("toxic") == label)
            .orderBy("ticket")
            .limit(self.texts_per_class)
            for label in (False, True)
        )
        sampled = texts.join(broadcast(clean.union(toxic)), "ticket").select(
            "text", "toxic"
        )
        examples = materialize(sampled.distinct())
        n_clean, n_toxic = (
            min(counts[label], self.texts_per_class) for label in (False, True)
        )
        sampling_offset = math.log(n_toxic / counts[True] * counts[False] / n_clean)
        terms = list(
            dict.fromkeys(seed_terms() + self._candidates(examples, n_clean, n_toxic))
        )
        return self._weighed(terms, _matches(examples, terms), sampling_offset)

    def _candidates(self, examples: DataFrame, n_clean: int, n_toxic: int) -> list[str]:
        """Select the terms most overrepresented in toxic texts relative to clean ones."""

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                clean, toxic = counts = Counter(), Counter()
                for text, label in zip(*batch.to_pydict().values()):
                    words = {
                        word
                        for word in tokenize(text)
                        if 1 < len(word) <= MAX_TERM_CHARS
                    }
                    counts[label].update(
                        {term for word in words for term in candidate_terms(word)}
                    )
                terms = list(clean.keys() | toxic.keys())
                freqs = [
                    pa.array([freq[term] for term in terms], pa.int64())
                    for freq in counts
                ]
                columns = [pa.array(terms, batch["text"].type), *freqs]
                yield pa.record_batch(columns, names=["term", "clean", "toxic"])

        lift = (col("toxic") / n_toxic) / ((col("clean") + 0.5) / n_clean)
        ranked_terms = (
            examples.mapInArrow(count_terms, "term string, clean bigint, toxic bigint")
            .groupBy("term")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .filter((col("toxic") >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT))
            .orderBy(desc(col("toxic") * log(lift)), "term")
        )
        toxic_counts = dict(ranked_terms.select("term", "toxic").take(self.max_terms))
        redundant_stems = {
            stem
            for term, n_texts in toxic_counts.items()
            for stem in candidate_terms(term.removesuffix("*"))[1:]
            if stem != term
            and n_texts >= TEXT_OVERLAP_THRESHOLD * toxic_counts.get(stem, 0)
        }
        return [term for term in toxic_counts if term not in redundant_stems]

    def _weighed(
        self, terms: list[str], features: pa.Table, sampling_offset: float
    ) -> ToxicityModel:
        """Maximize the penalized likelihood of the labels using sign-based updates (Rprop).

        Seed term and arc weights are regularized towards their priors, so they keep their prior
        values when the labels provide no evidence about them.
        """
        labels = features["toxic"].to_numpy()
        log_discount = np.log(_length_discount(features["n_tokens"].to_numpy()))
        matches = features["matches"].combine_chunks()
        rows = matches.value_parent_indices().to_numpy()
        term_ids, masks, counts = (
            column.to_numpy() for column in matches.flatten().flatten()
        )
        n_terms = len(terms)
        n_arcs = len(PRIOR_LOG_WEIGHTS)
        n_seeds = len(seed_terms())
        mask_bits = np.arange(2**n_arcs)[:, None] >> np.arange(n_arcs) & 1

        # Parameter vector layout: term weights, arc log-weights, bias, length discount exponent.
        is_candidate = np.r_[np.arange(n_terms) >= n_seeds, np.zeros(n_arcs + 2, bool)]
        term_priors = np.where(is_candidate[:n_terms], 0, PRIOR_TERM_WEIGHT)
        prior = np.r_[term_priors, *PRIOR_LOG_WEIGHTS.values(), PRIOR_BIAS, 0]
        l2_strength = np.r_[np.ones(n_terms), np.full(n_arcs, 4.0), 0.1, 4.0]

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            weights, log_weights, (bias, exponent) = np.split(
                params, [n_terms, n_terms + n_arcs]
            )
            path_weights = (
                counts
                * np.exp(mask_bits @ log_weights)[masks]
                * np.exp(exponent * log_discount)[rows]
            )
            clause_sums = np.bincount(
                rows, path_weights * weights[term_ids], len(labels)
            )
            errors = sigmoid(bias + sampling_offset + clause_sums) - labels
            match_grad = errors[rows] * path_weights
            term_grad = np.bincount(term_ids, match_grad, n_terms)
            arc_grad = (
                np.bincount(masks, match_grad * weights[term_ids], 2**n_arcs)
                @ mask_bits
            )
            grad = np.r_[
                term_grad, arc_grad, errors.sum(), errors @ (clause_sums * log_discount)
            ]
            return grad + np.where(
                is_candidate, self.sparsity, l2_strength * (params - prior)
            )

        params, steps, prev_signs = (
            prior.copy(),
            np.full(len(prior), 0.05),
            np.zeros(len(prior)),
        )
        for _ in range(FIT_STEPS):
            signs = np.sign(compute_gradient(params))
            flipped = signs * prev_signs < 0
            steps = np.minimum(
                steps * np.select([flipped, signs * prev_signs > 0], [0.5, 1.2], 1),
                0.25,
            )
            prev_signs = np.where(flipped, 0, signs)
            params -= prev_signs * steps
            params[:n_terms], params[-1] = np.maximum(params[:n_terms], 0), max(
                params[-1], 0
            )

        *weights, bias, exponent = params.tolist()
        active_terms = {
            term: weight for term, weight in zip(terms, weights) if weight > 0
        }
        log_weights = dict(zip(PRIOR_LOG_WEIGHTS, weights[n_terms:]))
        unseen = _unseen_seed_weights(
            {terms[i] for i in np.unique(term_ids)}, log_weights, bias
        )
        return ToxicityModel(active_terms | unseen, log_weights, bias, exponent)


def _unseen_seed_weights(
    seen: set[str], log_weights: Mapping[str, float], bias: float
) -> dict[str, float]:
    """Return weights for unseen seed terms that preserve their strength relative to the bias.

    Otherwise, training data with no threats would lower the bias until no threat is flagged.
    """
    target_weight = PRIOR_TERM_WEIGHT * max(bias / PRIOR_BIAS, 1)
    return {
        term: target_weight / math.exp(log_weights[arc])
        for name, arc in WEIGHTED_CLASSES.items()
        for term in WORD_CLASSES[name].split()
        if term not in seen
    }


def _matches(examples: DataFrame, terms: list[str]) -> pa.Table:
    """Count each example's matches by term and arc mask, returning rows in deterministic order."""
    grammar = broadcast_object(examples, Grammar(terms))
    term_ids = {term: i for i, term in enumerate(terms)}
    arc_bits = {name: 1 << i for i, name in enumerate(PRIOR_LOG_WEIGHTS)}

    def count_matches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text_hash, text, toxic in rows:
            tokens = tokenize(text)
            counts = Counter(
                (term_ids[term], sum(map(arc_bits.get, weight_names)))
                for clause in grammar.value.clauses(tokens)
                for term, weight_names in clause.matches
            )
            yield text_hash, toxic, len(tokens), [
                (*key, count) for key, count in counts.items()
            ]

    schema = """
        ticket bigint, toxic boolean, n_tokens bigint,
        matches array<struct<term: int, arcs: int, count: int>>
    """
    hashed_examples = examples.select(seeded_hash("text"), "text", "toxic")
    return map_rows(hashed_examples, count_matches, schema).toArrow().sort_by("ticket")
