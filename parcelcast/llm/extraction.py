"""Extract the main text of web pages with a linear-chain conditional random field (CRF) over DOM leaf blocks.

Block features cover ancestor tags, enclosing landmarks and surface properties of the text. The CRF is trained on a
bounded sample of labelled pages. Viterbi decoding treats each page independently and needs no shuffle.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from parcelcast.llm.arrays import sizes_to_segment_ids
from parcelcast.llm.chains import PackedSequences
from parcelcast.llm.documents import sanitize_text
from parcelcast.llm.page_blocks import (
    CONTENT,
    FURNITURE,
    Block,
    DomContext,
    page_blocks,
)
from parcelcast.llm.sampling import bounded_sample
from parcelcast.llm.tasks import apply_text_udf, ship_library

BLOCK_SEPARATOR = "\n\n"

_NUM_FEATURES = 1 << 18
# Fallback roles for unmarked blocks on pages with content markup, with only paragraph markup, and with neither.
_OUTSIDE = "outside"
_AMONG_PARAGRAPHS = "among paragraphs"
_BARE = "bare"
# Prior log-odds of main text. Weights are regularised towards them, so they determine the result on unseen layouts.
_TEXT_FEATURE_PRIORS = {
    "links=4": -8.0,
    "links=3": -4.0,
    "sentence=True": 1.0,
    "dominant=True": 8.0,
}
_PRIOR_WEIGHTS = {
    CONTENT: {"bias": 8.0},
    FURNITURE: {"bias": -12.0},
    _OUTSIDE: {"bias": -8.0},
    _AMONG_PARAGRAPHS: _TEXT_FEATURE_PRIORS,
    _BARE: _TEXT_FEATURE_PRIORS,
}
_TEXT_TAGS = frozenset(
    "blockquote dd dt h1 h2 h3 h4 h5 h6 li ol p pre table td th tr ul".split()
)


@dataclass(frozen=True)
class CrfTrainingConfig:
    # Maximum number of training pages.
    pages: int = 1000
    iterations: int = 60
    l2: float = 1.0


def _hash_features(role: str, names: Iterable[str]) -> tuple[int, ...]:
    """Hash features crossed with the role, so a paragraph gets different weights in an article and in an advert."""
    return tuple(
        xxh32_intdigest(f"{role} {name}".encode()) % _NUM_FEATURES for name in names
    )


@lru_cache(maxsize=4096)
def _dom_features(place: DomContext) -> tuple[int, ...]:
    names = ["bias", f"tag={place.tags[:1]}", f"path={place.tags[:2]}"]
    names += [f"under={tag}" for tag in sorted(set(place.tags[1:]))]
    names += [f"mark={landmark}" for landmark in sorted(place.landmarks)]
    return _hash_features(place.role, names)


@lru_cache(maxsize=4096)
def _text_features(role: str, **looks: int) -> tuple[int, ...]:
    return _hash_features(role, (f"{name}={value}" for name, value in looks.items()))


def _page_features(blocks: list[Block]) -> Iterator[tuple[int, ...]]:
    if any(block.place.role == CONTENT for block in blocks):
        fallback_role = _OUTSIDE
    else:
        fallback_role = (
            _AMONG_PARAGRAPHS
            if any("p" in context.tags and not context.role for _, context, _ in blocks)
            else _BARE
        )
    page_size = sum(len(block.text) for block in blocks)
    for text, context, link_density in blocks:
        context = context if context.role else context._replace(role=fallback_role)
        yield _dom_features(context) + _text_features(
            context.role,
            size=min(len(text).bit_length(), 10),
            dominant=2 * len(text) > page_size,
            links=round(4 * link_density),
            sentence=text[-1] in ".!?。",
            capital=text[0].isupper(),
            legal="©" in text,
        )


def _mask_markup(blocks: list[Block], allowed_tags: Collection[str]) -> list[Block]:
    """Replace all tags outside `allowed_tags` with `<div>`, and clear each block's role and landmarks."""
    contexts = (
        DomContext(
            tuple(tag if tag in allowed_tags else "div" for tag in block.place.tags)
        )
        for block in blocks
    )
    return [block._replace(place=context) for block, context in zip(blocks, contexts)]


def _emission_scores(
    weights: np.ndarray,
    features: np.ndarray,
    sizes: np.ndarray,
    sequences: PackedSequences,
) -> np.ndarray:
    log_odds = np.bincount(sizes_to_segment_ids(sizes), weights[features], len(sizes))[
        sequences.order
    ]
    return np.stack([-log_odds / 2, log_odds / 2])


@dataclass(frozen=True)
class BlockCrf:
    """A two-state CRF over page blocks, where state 1 is main text.

    `weights` holds feature log-odds of main text, `start` initial state scores, and `moves` transition scores.
    """

    weights: np.ndarray
    start: np.ndarray
    moves: np.ndarray

    def main_texts(self, htmls: list[str]) -> list[str]:
        pages = list(map(page_blocks, htmls))
        block_features = list(chain.from_iterable(map(_page_features, pages)))
        features = np.fromiter(chain.from_iterable(block_features), np.intp)
        sizes = np.fromiter(map(len, block_features), np.intp)
        sequences = PackedSequences(np.fromiter(map(len, pages), np.intp))
        states = np.empty(len(sizes), bool)
        states[sequences.order] = sequences.viterbi(
            self.start,
            self.moves,
            _emission_scores(self.weights, features, sizes, sequences),
        )
        predictions = iter(states.tolist())
        main_blocks = (
            compress(blocks, list(islice(predictions, len(blocks)))) for blocks in pages
        )
        return [
            BLOCK_SEPARATOR.join(block.text for block in blocks)
            for blocks in main_blocks
        ]


def _build_training_sequences(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build a labelled sequence per page, plus two increasingly masked copies so the CRF handles missing markup."""
    for batch in rows:
        features, labels = [], []
        for html, main_text in zip(
            batch["html"].to_pylist(), batch["main_text"].to_pylist()
        ):
            blocks = page_blocks(html)
            unmatched_counts = Counter(
                " ".join(text.split()) for text in main_text.split(BLOCK_SEPARATOR)
            )
            states = [0] * len(blocks)
            for index in sorted(
                range(len(blocks)), key=lambda i: blocks[i].place.role == FURNITURE
            ):
                states[index] = int(unmatched_counts[blocks[index].text] > 0)
                unmatched_counts[blocks[index].text] -= 1
            for variant in (
                blocks,
                _mask_markup(blocks, _TEXT_TAGS),
                _mask_markup(blocks, ()),
            ):
                features.append(list(_page_features(variant)))
                labels.append(states)
        list_type = pa.list_(pa.int32())
        yield pa.record_batch(
            {
                "features": pa.array(features, pa.list_(list_type)),
                "labels": pa.array(labels, list_type),
            }
        )


def _fit_crf(examples: pa.Table, config: CrfTrainingConfig) -> BlockCrf:
    """Maximise the L2-regularised conditional likelihood with resilient backpropagation (Rprop)."""
    sequences = PackedSequences(pc.list_value_length(examples["labels"]).to_numpy())
    blocks = pc.list_flatten(examples["features"])
    features = pc.list_flatten(blocks).to_numpy().astype(np.intp)
    sizes = pc.list_value_length(blocks).to_numpy()
    labels = pc.list_flatten(examples["labels"]).to_numpy()[sequences.order]

    def compute_expected_counts(
        initial: np.ndarray, transitions: np.ndarray, potentials: np.ndarray
    ) -> np.ndarray:
        posteriors, transition_counts, _ = sequences.expectations(
            np.exp(initial), np.exp(transitions), potentials
        )
        main_text_probs = np.empty(len(sizes))
        main_text_probs[sequences.order] = posteriors[1]
        feature_counts = np.bincount(
            features, np.repeat(main_text_probs, sizes), _NUM_FEATURES
        )
        return np.concatenate(
            [
                feature_counts,
                posteriors[:, sequences.first].sum(axis=1),
                transition_counts.ravel(),
            ]
        )

    prior = np.zeros(_NUM_FEATURES + 6)
    for role, log_odds in _PRIOR_WEIGHTS.items():
        prior[list(_hash_features(role, log_odds))] = list(log_odds.values())
    params = prior.copy()
    step_sizes = np.full(len(prior), 0.1)
    directions = np.zeros(len(prior))
    model = BlockCrf(params[:_NUM_FEATURES], params[-6:-4], params[-4:].reshape(2, 2))
    observed = compute_expected_counts(
        model.start, model.moves, np.stack([1.0 - labels, labels])
    )
    for _ in range(config.iterations):
        expected = compute_expected_counts(
            model.start,
            model.moves,
            np.exp(_emission_scores(model.weights, features, sizes, sequences)),
        )
        gradient_sign = np.sign(observed - expected - config.l2 * (params - prior))
        sign_product = gradient_sign * directions
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        directions = gradient_sign * (sign_product >= 0)
        params += directions * step_sizes
    return model


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    return bounded_sample(
        pages, F.struct(*pages.columns), pages.count(), max_pages
    ).repartition(max(max_pages // 128, 1))


def _train_on_sample(sample: DataFrame, config: CrfTrainingConfig) -> BlockCrf:
    ship_library(sample.sparkSession)
    labelled = sample.filter(F.col("main_text").isNotNull())
    examples = labelled.mapInArrow(
        _build_training_sequences, "features array<array<int>>, labels array<int>"
    )
    return _fit_crf(examples.toArrow(), config)


def train_crf(
    labelled: DataFrame, config: CrfTrainingConfig = CrfTrainingConfig()
) -> BlockCrf:
    """Train a CRF on pages with `html` and ground-truth `main_text`, whose blocks are separated by blank lines.

    Pages with a null `main_text` are ignored. With no training pages, the model keeps its prior weights.
    """
    pages = labelled.filter(F.col("main_text").isNotNull()).select(
        sanitize_text("html").alias("html"), "main_text"
    )
    return _train_on_sample(_sample_pages(pages.distinct(), config.pages), config)


def _extract_semantic_text(html: str) -> str | None:
    content_blocks = (
        block for block in page_blocks(html) if block.place.role == CONTENT
    )
    semantic_texts = [
        block.text
        for block in content_blocks
        if block.place.landmarks & {"<article>", "<main>"}
    ]
    return BLOCK_SEPARATOR.join(semantic_texts) or None


def train_crf_on_markup(
    pages: DataFrame, config: CrfTrainingConfig = CrfTrainingConfig()
) -> BlockCrf:
    """Train a CRF without manual labels, using `<article>` and `<main>` markup as weak supervision."""

    def extract_weak_labels(htmls: pa.Array) -> pa.Array:
        return pa.array(map(_extract_semantic_text, htmls.to_pylist()), pa.string())

    sample = _sample_pages(
        pages.select("page_id", sanitize_text("html").alias("html")), config.pages
    )
    labels = apply_text_udf(
        pages.sparkSession, extract_weak_labels, F.col("html"), "string"
    )
    return _train_on_sample(sample.select("html", labels.alias("main_text")), config)


def with_main_text(pages: DataFrame, model: BlockCrf) -> DataFrame:
    """Add or replace the `text` column with each page's main text blocks, in order and separated by blank lines.

    The text is empty if `html` is null, empty or has no main text blocks. Rows are processed independently.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.value.main_texts(htmls.to_pylist()), pa.string()
        )

    return pages.withColumn(
        "text",
        apply_text_udf(pages.sparkSession, extract, sanitize_text("html"), "string"),
    )
