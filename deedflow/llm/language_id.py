"""Language identification using one Kneser-Ney character model per language.

Texts are normalized to lowercase letters and combining marks, with each run of other characters
collapsed to a single space, so digits, punctuation and case do not affect the prediction.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache, partial, reduce
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from deedflow.llm import kneser_ney, model_shards
from deedflow.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    outside_intervals_mask,
    reduce_rows,
    rolling_hashes,
    to_binary_array,
)
from deedflow.llm.documents import unwrap_rows, text_or_empty, wrap_rows
from deedflow.llm.tasks import (
    Batches,
    Columns,
    chunks,
    unpack_struct,
    map_batches,
    map_groups,
    store_step,
    make_text_udf,
)
from deedflow.llm.words import as_strings
from deedflow.operators.joins import fits_broadcast, lookup, salted_lookup
from deedflow.sources.scratch import Scratch

UNDETERMINED = "und"
# Approximate bytes of text per block. Lookups in sharded models are batched by block.
BLOCK_BYTES = 8 << 20

_SPACE = ord(" ")
_CALIBRATION_FOLDS = 8
# Below roughly this many characters, sampling noise affects cross-entropy more than style does.
_REFERENCE_TEXT_LENGTH = 1000
_EXCESS_ENTROPY_BIN_WIDTH = 0.001
_NGRAM_FLUSH_THRESHOLD = 500_000
# Bytes per collected row in addition to its language and n-gram: the count and two offsets.
_COUNT_BYTES = 16
_COUNTS_SCHEMA = "lang STRING, gram BINARY, fold TINYINT, count BIGINT"
_PREDICTION_SCHEMA = """
    lang_pred STRING, score DOUBLE, cross_entropy DOUBLE, n_symbols BIGINT, rejected BOOLEAN
"""


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and baseline cross-entropies, with the rejection threshold above them."""

    order: int
    models: dict[str, kneser_ney.Model] | model_shards.ShardedModels
    usual_entropy: dict[str, float] = field(default_factory=dict)
    max_excess: float = math.inf


def fit_language_models(
    docs: DataFrame, order: int = 4, rejection_rate: float = 0.002
) -> LanguageModels:
    """Train on the full `text` of every row that has a `lang` label and at least one letter.

    N-grams are not pruned. The models are kept in memory if their measured size fits a broadcast;
    otherwise they are estimated in Spark and stored as shards. Both paths give the same results.

    The rejection threshold is calibrated by 8-fold cross-validation on all texts, so that about
    `rejection_rate` of in-distribution texts are rejected. A language never predicted during
    cross-validation uses the pooled cross-entropy as its baseline. If no language has texts in at
    least two folds, calibration is skipped and only texts without letters are rejected.
    """
    if order < 2 or not 0 <= rejection_rate < 1:
        raise ValueError(
            "the order must be at least 2, and the rejection rate from 0 to below 1"
        )
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"),
        text_or_empty().alias("text"),
        pmod(xxhash64(text_or_empty()), lit(_CALIBRATION_FOLDS))
        .cast("tinyint")
        .alias("fold"),
    )
    folds = range(_CALIBRATION_FOLDS)
    train_count_exprs = [
        expr(f"sum(if(fold = {fold}, 0, count)) AS without_{fold}") for fold in folds
    ]
    with Scratch(docs.sparkSession) as scratch:
        counts = (
            map_batches(labelled_df, partial(_count_ngrams, order), _COUNTS_SCHEMA)
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("all"), *train_count_exprs)
        )
        counts = store_step(scratch, counts)
        fold_has_data_df = counts.agg(
            *[bool_or(col(f"without_{fold}") < col("all")) for fold in folds]
        )
        scored_folds = [
            _score_held_out_fold(labelled_df, counts, fold, order, scratch)
            for fold in compress(folds, fold_has_data_df.first())
        ]
        lang_models = LanguageModels(
            order, _build_models(counts, "all", order, Scratch(docs.sparkSession))
        )
        if not scored_folds:
            return lang_models
        return _calibrate_models(
            lang_models, reduce(DataFrame.union, scored_folds), rejection_rate
        )


def identify_languages(docs: DataFrame, lang_models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, the language whose model gives the text the lowest `cross_entropy`.

    Cross-entropy is in bits per character over `n_symbols` characters; ties are broken by language
    name. `score` is the posterior probability among the trained languages. A text is `rejected` if
    it is too unlikely even under the best model. If the text is null or has no letters, or no
    models were trained, it is labelled `und` and rejected, with score 0 and null cross-entropy.
    """
    return _with_predictions(docs, lang_models, Scratch(docs.sparkSession))


def drop_unidentified(docs: DataFrame, lang_models: LanguageModels) -> DataFrame:
    """Return the rows that `identify_languages` does not reject, unchanged."""
    predictions_df = identify_languages(wrap_rows(docs, col("text")), lang_models)
    return unwrap_rows(predictions_df.filter("NOT rejected"))


class _Ngrams(NamedTuple):
    """Dictionary-encoded n-grams, one ending at each character, with per-text offsets."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables giving each code point's normalized form and whether it is a letter."""
    char_map = np.full(kneser_ney.ALPHABET_SIZE, _SPACE, np.uint32)
    is_letter = np.zeros(len(char_map), bool)
    for character in filter(str.isprintable, map(chr, range(len(char_map)))):
        if unicodedata.category(character)[0] in "LM":
            char_map[ord(character)] = ord(character.lower()[0])
            is_letter[ord(character)] = character.isalpha()
    return char_map, is_letter


def _normalize_texts(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized code points, per-text offsets, and whether each text has a letter."""
    char_map, is_letter = _build_character_tables()
    padded = [f"{' ' * (order - 1)}{text} " for text in as_strings(texts)]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    has_letter = reduce_rows(np.logical_or, is_letter.take(code_points), offsets, bool)

    symbols = char_map.take(code_points)
    in_word = symbols != _SPACE
    keep_mask = (
        ~outside_intervals_mask(offsets[:-1], offsets[:-1] + order - 1, len(symbols))
        | in_word
    )
    keep_mask[1:] |= in_word[:-1]
    return (
        symbols[keep_mask],
        lengths_to_offsets(reduce_rows(np.add, keep_mask, offsets, np.int64)),
        has_letter,
    )


def _extract_ngrams(texts: pa.Array, order: int) -> _Ngrams:
    """Extract n-grams from texts padded with `order - 1` leading spaces and one trailing space.

    Texts without letters produce no n-grams.
    """
    symbols, offsets, has_letter = _normalize_texts(texts, order)
    lengths = (np.diff(offsets) - order + 1) * has_letter
    starts = np.flatnonzero(
        outside_intervals_mask(offsets[:-1] + lengths, offsets[1:], len(symbols))
    )
    encoded = pa.array(rolling_hashes(symbols, order).take(starts)).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    distinct_starts = np.zeros(len(encoded.dictionary), np.intp)
    distinct_starts[codes] = starts
    return _Ngrams(
        symbols[distinct_starts[:, None] + np.arange(order)],
        codes,
        lengths_to_offsets(lengths),
    )


def _count_ngrams(order: int, batches: Batches) -> Iterator[Columns]:
    """Pre-aggregate n-gram counts within the task, flushing when the buffer exceeds the threshold.

    Aggregation needs many times the memory of the counts, so it runs per language and fold.
    """
    group_cols, buffer = ["lang", "gram", "fold"], {}

    def flush() -> Iterator[Columns]:
        while buffer:
            yield from buffer.popitem()[1].to_batches()

    for counts in filter(len, _count_ngrams_per_chunk(order, batches)):
        key = counts["lang"][0].as_py(), counts["fold"][0].as_py()
        if key in buffer:
            grouped = pa.concat_tables([buffer[key], counts]).group_by(
                group_cols, use_threads=False
            )
            counts = grouped.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            )
        buffer[key] = counts
        if sum(map(len, buffer.values())) > _NGRAM_FLUSH_THRESHOLD:
            yield from flush()
    yield from flush()


def _count_ngrams_per_chunk(order: int, batches: Batches) -> Iterator[pa.Table]:
    for batch in batches:
        groups = (
            pa.table(batch).group_by(["lang", "fold"], use_threads=False).aggregate([])
        )
        for lang, fold in zip(groups["lang"], groups["fold"]):
            in_group = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["fold"], fold)
            )
            texts = batch["text"].filter(in_group)
            for chunk in chunks(texts):
                distinct, codes, _ = _extract_ngrams(texts[chunk], order)
                columns = {
                    "lang": pa.repeat(lang, len(distinct)),
                    "gram": to_binary_array(
                        distinct.ravel(), np.arange(len(distinct) + 1) * order
                    ),
                    "fold": pa.repeat(fold, len(distinct)),
                    "count": np.bincount(codes),
                }
                yield pa.table(columns)


def _build_models(
    counts: DataFrame, count: str, order: int, scratch: Scratch
) -> dict[str, kneser_ney.Model] | model_shards.ShardedModels:
    counts = counts.select("lang", "gram", col(count).alias("count")).filter(
        "count > 0"
    )
    total_bytes = F.sum(octet_length("lang") + octet_length("gram") + _COUNT_BYTES)
    if fits_broadcast(counts.agg(total_bytes).first()[0] or 0):
        models = _estimate_in_memory_models(counts.toArrow(), order)
        arrays = [
            array for model in models.values() for level in model for array in level
        ]
        if fits_broadcast(
            sum(hashes.nbytes + values.nbytes for hashes, values in arrays)
        ):
            return models
    return model_shards.estimate_sharded_models(counts, order, scratch)


def _estimate_in_memory_models(
    counts: pa.Table, order: int
) -> dict[str, kneser_ney.Model]:
    models = {}
    for lang in sorted(pc.unique(counts["lang"]).to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        ngrams, _ = from_binary_array(lang_counts["gram"].combine_chunks(), np.uint32)
        models[lang] = kneser_ney.estimate_model(
            ngrams.reshape(-1, order), lang_counts["count"].to_numpy()
        )
    return models


def _with_predictions(
    docs: DataFrame, lang_models: LanguageModels, scratch: Scratch
) -> DataFrame:
    if isinstance(lang_models.models, model_shards.ShardedModels):
        return _with_sharded_predictions(docs, lang_models, scratch)
    broadcast_models = docs.sparkSession.sparkContext.broadcast(lang_models)
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _predict(broadcast_models.value, texts),
        _PREDICTION_SCHEMA,
    )
    return docs.withColumns(
        unpack_struct(predict_udf(text_or_empty()), _PREDICTION_SCHEMA)
    )


def _with_sharded_predictions(
    docs: DataFrame, lang_models: LanguageModels, scratch: Scratch
) -> DataFrame:
    """Score each block of texts with only the model entries it needs, and join the results back."""
    models = lang_models.models
    digest = unhex(sha2(text_or_empty(), 256))
    texts_df = docs.select(text_or_empty().alias("text"))
    num_blocks = (
        texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // BLOCK_BYTES + 1
    texts_df = map_batches(
        texts_df, _deduplicate_batch_texts, "text STRING"
    ).withColumns(
        {
            "block": pmod(xxhash64("text"), lit(num_blocks)).cast("int"),
            "_text_digest": digest,
        }
    )
    build_requests = partial(_build_block_requests, lang_models.order, models.shards)
    predict = partial(_predict_block, replace(lang_models, models={}), models.names)
    with Scratch(docs.sparkSession) as temp_scratch:
        requests_df = map_groups(
            texts_df.drop("_text_digest"),
            "block",
            build_requests,
            model_shards.REQUEST_SCHEMA,
            num_blocks,
        )
        entries_df = store_step(
            temp_scratch, model_shards.lookup_entries(models, requests_df)
        )
        combined_df = entries_df.unionByName(texts_df, allowMissingColumns=True)
        schema = f"_text_digest BINARY, {_PREDICTION_SCHEMA}"
        scored_df = map_groups(
            combined_df, "block", predict, schema, num_blocks, order_by=["_text_digest"]
        )
        scored_df = scored_df.dropDuplicates(["_text_digest"])
        scored_df = store_step(
            scratch, scored_df.select("_text_digest", struct("*").alias("_predicted"))
        )
    joined_df = salted_lookup(
        docs.withColumn("_text_digest", digest), scored_df, ["_text_digest"]
    )
    predictions_df = joined_df.withColumns(
        unpack_struct(col("_predicted"), _PREDICTION_SCHEMA)
    )
    return predictions_df.drop("_text_digest", "_predicted")


def _deduplicate_batch_texts(batches: Batches) -> Iterator[Columns]:
    """Deduplicate texts within each batch so that repeated texts do not skew a single block."""
    return ({"text": batch["text"].unique()} for batch in batches)


def _build_block_requests(
    order: int, num_shards: int, batches: Batches
) -> Iterator[Columns]:
    hashes = np.empty(0, np.uint64)
    for batch in batches:
        block_id = batch["block"][0].as_py()
        texts = batch["text"]
        for chunk in chunks(texts):
            ngrams = _extract_ngrams(texts[chunk], order).distinct
            hashes = np.union1d(hashes, kneser_ney.get_lookup_hashes(ngrams))
    yield model_shards.build_lookup_requests(block_id, hashes, num_shards)


def _predict_block(
    limits: LanguageModels, names: list[str], batches: Batches
) -> Iterator[Columns]:
    entries, text_batches = model_shards.split_leading_entries(batches)
    lang_models = replace(
        limits, models=model_shards.build_partial_models(entries, names, limits.order)
    )
    for batch in text_batches:
        for chunk in chunks(batch["text"]):
            predictions = _predict(lang_models, batch["text"][chunk])
            yield {"_text_digest": batch["_text_digest"][chunk], **predictions}


def _excess_entropy(entropy, baseline, length):
    """Return the bits per character above the baseline, down-weighted for short texts.

    Accepts Spark columns or NumPy arrays.
    """
    return (entropy - baseline) * (length / (length + _REFERENCE_TEXT_LENGTH)) ** 0.5


def _score_held_out_fold(
    labelled_df: DataFrame, counts: DataFrame, fold: int, order: int, scratch: Scratch
) -> DataFrame:
    """Score one fold with models trained on the other folds, skipping languages they lack."""
    with Scratch(labelled_df.sparkSession) as temp_scratch:
        fold_models = LanguageModels(
            order, _build_models(counts, f"without_{fold}", order, temp_scratch)
        )
        held_out_df = labelled_df.filter(
            (col("fold") == fold) & col("lang").isin(*fold_models.models)
        )
        scored_df = _with_predictions(held_out_df, fold_models, temp_scratch).select(
            "lang_pred", "cross_entropy", "n_symbols"
        )
        return store_step(scratch, scored_df).filter("n_symbols > 0")


def _calibrate_models(
    lang_models: LanguageModels, scored_df: DataFrame, rejection_rate: float
) -> LanguageModels:
    total_bits = F.sum(F.round(col("cross_entropy") * col("n_symbols")).cast("long"))
    baseline_df = scored_df.rollup("lang_pred").agg(
        (total_bits / F.sum("n_symbols")).alias("usual")
    )
    entropies = dict(baseline_df.collect())
    if (pooled_entropy := entropies.get(None)) is None:
        return lang_models
    excess = _excess_entropy(col("cross_entropy"), col("usual"), col("n_symbols"))
    bins = (
        lookup(scored_df, baseline_df, ["lang_pred"])
        .groupBy(ceil(excess / _EXCESS_ENTROPY_BIN_WIDTH))
        .count()
    )
    bins, counts = np.array(sorted(bins.collect())).T
    threshold_bin = bins[
        np.searchsorted(np.cumsum(counts), (1 - rejection_rate) * counts.sum())
    ]
    baselines = {
        name: entropies.get(name, pooled_entropy) for name in lang_models.models
    }
    return replace(
        lang_models,
        usual_entropy=baselines,
        max_excess=threshold_bin * _EXCESS_ENTROPY_BIN_WIDTH,
    )


def _predict(lang_models: LanguageModels, texts: pa.Array) -> Columns:
    distinct, codes, offsets = _extract_ngrams(texts, lang_models.order)
    names = list(lang_models.models) or [UNDETERMINED]
    lengths = np.diff(offsets)
    bits = np.zeros((len(names), len(texts)))
    for row, probabilities in zip(
        bits, kneser_ney.compute_probabilities([*lang_models.models.values()], distinct)
    ):
        row[:] = reduce_rows(
            np.add, (-np.log2(probabilities)).take(codes), offsets, np.float64
        )

    best_indices = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    is_undetermined = (lengths == 0) | (not lang_models.models)
    entropy = min_bits / np.maximum(lengths, 1)
    baselines = np.array(
        [lang_models.usual_entropy.get(name, np.nan) for name in names]
    )
    return {
        "lang_pred": pc.if_else(
            is_undetermined, UNDETERMINED, pa.array(names).take(best_indices)
        ),
        "score": np.where(is_undetermined, 0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
        "cross_entropy": pa.array(entropy, mask=is_undetermined),
        "n_symbols": lengths,
        "rejected": is_undetermined
        | (
            _excess_entropy(entropy, baselines[best_indices], lengths)
            > lang_models.max_excess
        ),
    }
