"""Detect benchmark items in a corpus, even with changed numbers, names and units. No Python runs on executors.

Documents and items are converted to templates, whose token windows are hashed and joined. Windows aligned with an item
must also fill its slots consistently: item values and document values must map one-to-one. Adjacent matching windows
with the same alignment are merged into a span, which must contain enough non-placeholder words. Adjacent spans are
merged into a passage, and a sufficiently long passage counts as contamination.

Name detection relies on capitalisation, so each text also has a lowercased variant without placeholders. That variant
goes through the same join and catches copies whose case was changed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from parcelcast.llm.documents import document_key, wrap_with_document_key, sanitize_text
from parcelcast.llm.templates import (
    PLACEHOLDERS,
    tokenize_cased,
    tokenize_uncased,
    to_template,
)
from parcelcast.scratch import materialize


@dataclass(frozen=True)
class ContaminationConfig:
    window_tokens: int = 8
    # Minimum passage length that counts as contamination. Shorter items must match in full.
    passage_tokens: int = 13
    # Maximum number of consecutive unmatched tokens within a passage.
    gap_tokens: int = 2
    # Minimum non-placeholder words for an item or a span of windows to be distinctive enough to match.
    item_words: int = 5
    window_words: int = 3
    # Distinct slot values on the side with fewer, divided by distinct value pairs; 1 is a one-to-one mapping.
    min_consistency: float = 0.8
    # Broadcast threshold for the window index. A larger index uses a shuffle join.
    broadcast_bytes: int = 32 << 20


def _tokenize_variants(df: DataFrame, key: Column) -> DataFrame:
    """Return two rows per text, with and without placeholders: `key`, `templated`, `tokens` and `template`."""
    tokenized = df.select(
        key.alias("key"),
        tokenize_cased(sanitize_text()).alias("cased"),
        tokenize_uncased(sanitize_text()).alias("plain"),
    )
    is_templated = F.col("templated")
    return (
        tokenized.withColumn("typed", to_template(F.col("cased")))
        .withColumn("templated", F.explode(F.lit([True, False])))
        .select(
            "key",
            is_templated,
            F.when(is_templated, F.col("cased"))
            .otherwise(F.col("plain"))
            .alias("tokens"),
            F.when(is_templated, F.col("typed"))
            .otherwise(F.col("plain"))
            .alias("template"),
        )
    )


def _token_windows(variants: DataFrame) -> DataFrame:
    """Return one row per sliding window of `width` tokens, with its `start`, `tokens`, `template` and `hash`."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("template") - F.col("width") + 1, F.lit(1))
    )
    return (
        variants.withColumn("start", F.explode(starts))
        .withColumns(
            {
                name: F.slice(name, F.col("start"), F.col("width"))
                for name in ("tokens", "template")
            }
        )
        .withColumn("hash", F.xxhash64("templated", "template"))
    )


def _word_count(template_col: str) -> Column:
    return F.size(F.filter(template_col, lambda token: ~token.isin(*PLACEHOLDERS)))


def _build_window_index(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Index the benchmark's windows, with one row per template, slot pattern and window position.

    The slot pattern records which slots hold equal values, and may differ between items that share a template. Items
    with the same template and pattern match exactly the same documents, so they are deduplicated.
    """
    slots = F.zip_with(
        "template",
        "tokens",
        lambda kind, token: F.when(kind.isin(*PLACEHOLDERS), F.lower(token)),
    )
    items = (
        _tokenize_variants(
            benchmark,
            F.struct(
                F.col("item_id").cast("long").alias("item_id"),
                F.xxhash64("text").alias("hash"),
            ),
        )
        .filter(_word_count("template") >= config.item_words)
        .withColumn("needed", F.least(F.size("template"), F.lit(config.passage_tokens)))
        .withColumn("width", F.least("needed", F.lit(config.window_tokens)))
        .withColumns({"form": F.xxhash64("template"), "slots": slots})
        .withColumn(
            "pattern",
            F.xxhash64(
                F.transform("slots", lambda value: F.array_position("slots", value))
            ),
        )
    )
    item_window = F.struct(
        F.col("key").alias("item"),
        F.col("start").alias("item_start"),
        slots.alias("item_slots"),
    )
    word_offsets = F.transform(
        "item_slots", lambda value, offset: F.when(value.isNull(), offset)
    )
    return materialize(
        _token_windows(items)
        .groupBy("hash", "form", "pattern", "start", "needed")
        .agg(F.min(item_window).alias("origin"))
        .select("hash", "origin.*", "needed")
        .withColumn("word_offsets", F.array_compact(word_offsets))
    )


def _match_windows(
    docs: DataFrame, index: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Join document windows to matching item windows, adding `shift`, the offset between their positions.

    A placeholder-only window counts only within a span that contains words, so it is matched only at alignments already
    found by a window with words. This avoids joining a table of numbers to every list in the benchmark.
    """
    slot_bytes = 16 * F.size("item_slots") + F.octet_length(
        F.concat_ws("", "item_slots")
    )
    row_bytes = 120 + slot_bytes + 4 * F.size("word_offsets")
    widths, index_bytes = index.agg(
        F.collect_set(F.size("item_slots")), F.sum(row_bytes)
    ).first()
    if (index_bytes or 0) <= config.broadcast_bytes:
        index = F.broadcast(index)
    variants = _tokenize_variants(docs, document_key()).withColumn(
        "width", F.explode(F.lit(sorted(widths)).cast("array<int>"))
    )
    hits = materialize(
        _token_windows(variants)
        .join(index.select("hash"), "hash", "left_semi")
        .drop("template", "width")
    )
    is_anchor = F.size("word_offsets") >= min(config.window_words, 1)
    anchors = hits.join(index.filter(is_anchor), "hash").withColumn(
        "shift", F.col("start") - F.col("item_start")
    )
    alignments = anchors.filter("templated").select("key", "item", "shift").distinct()
    candidates = alignments.join(index.filter(~is_anchor), "item").withColumn(
        "start", F.col("item_start") + F.col("shift")
    )
    return anchors.unionByName(candidates.join(hits, ["key", "start", "hash"]))


def _filter_consistent_matches(
    matches: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Keep matches from document-item alignments whose slot values map consistently.

    Windows with few words can extend a match but never invalidate it: if only they conflict, the others are still kept.
    """
    pairs = F.zip_with(
        "item_slots",
        "tokens",
        lambda slot, token: F.struct(slot.alias("was"), F.lower(token).alias("now")),
    )
    slot_pairs = F.filter(pairs, lambda pair: pair["was"].isNotNull())
    window = F.struct(
        "start",
        (F.col("start") + F.size("item_slots")).alias("stop"),
        "needed",
        "word_offsets",
    )

    def collect_matches(condition: Column) -> Column:
        bindings = F.array_distinct(
            F.flatten(F.collect_set(F.when(condition, slot_pairs)))
        )
        return F.struct(
            F.collect_set(F.when(condition, window)).alias("windows"),
            bindings.alias("bindings"),
        )

    def get_consistent_windows(group: str) -> Column:
        num_values = F.least(
            *(
                F.size(F.array_distinct(f"{group}.bindings.{side}"))
                for side in ("was", "now")
            )
        )
        return F.when(
            num_values >= config.min_consistency * F.size(f"{group}.bindings"),
            F.col(f"{group}.windows"),
        )

    has_enough_words = F.size("word_offsets") >= config.window_words
    windows = F.coalesce(
        get_consistent_windows("every"), get_consistent_windows("wordy")
    )
    return (
        matches.groupBy("key", "templated", "item", "shift")
        .agg(
            collect_matches(F.lit(True)).alias("every"),
            collect_matches(has_enough_words).alias("wordy"),
        )
        .select("key", "templated", "item", "shift", F.inline(windows))
    )


def _group_adjacent_spans(
    spans: DataFrame, config: ContaminationConfig, *keys: str
) -> GroupedData:
    """Group [`start`, `stop`) spans by `keys`, starting a new group at each gap longer than `config.gap_tokens`."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    max_prev_stop = F.max("stop").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    run_start = F.when(
        max_prev_stop.isNull() | (F.col("start") > max_prev_stop + config.gap_tokens),
        F.col("start"),
    )
    return (
        spans.withColumn("opening", run_start)
        .withColumn("run", F.max("opening").over(window_spec))
        .groupBy(*keys, "run")
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return `identity`, `item_ids`, `template_tokens` and `verbatim_tokens` for each contaminated document."""
    windows = _filter_consistent_matches(
        _match_windows(docs, _build_window_index(benchmark, config), config), config
    )
    word_positions = F.transform("word_offsets", lambda offset: F.col("start") + offset)
    spans = (
        _group_adjacent_spans(
            windows.withColumn("word_places", word_positions),
            config,
            "key",
            "templated",
            "item",
            "shift",
        )
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min("needed").alias("needed"),
            F.size(F.array_distinct(F.flatten(F.collect_set("word_places")))).alias(
                "words"
            ),
        )
        .filter(F.col("words") >= config.window_words)
    )
    passages = (
        _group_adjacent_spans(spans, config, "key", "templated")
        .agg(
            (F.max("stop") - F.min("start")).alias("tokens"),
            F.min("needed").alias("needed"),
            F.collect_set("item.item_id").alias("item_ids"),
        )
        .filter(F.col("tokens") >= F.col("needed"))
    )
    return materialize(
        passages.groupBy(F.col("key").alias("identity")).agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
            F.sum(F.when(F.col("templated"), F.col("tokens"))).alias("template_tokens"),
            F.sum(F.when(~F.col("templated"), F.col("tokens"))).alias(
                "verbatim_tokens"
            ),
        )
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per input row: `doc_id`, `contaminated`, matched token counts per variant, and `item_ids`.

    More `template_tokens` than `verbatim_tokens` indicates an item with changed values. For items that share a template
    and slot pattern, only the smallest id is reported. `benchmark` must have `item_id` and `text`. Null and empty texts
    never match, on either side. Null-id and duplicate rows are evaluated on their own text. Other columns are ignored.
    """
    joined = docs.select(document_key().alias("identity")).join(
        _find_contamination(docs, benchmark, config), "identity", "left"
    )
    return joined.select(
        "identity.doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("template_tokens", "verbatim_tokens")
        ),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `contamination_report` flags as contaminated, preserving all columns."""
    return (
        wrap_with_document_key(docs)
        .join(_find_contamination(docs, benchmark, config), "identity", "left_anti")
        .select("row.*")
    )
