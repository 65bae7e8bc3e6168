"""Language identification by cross-entropy under per-language character models.

The models are fitted on a bounded sample of the labelled documents, which also bounds the size of
the models sent to tasks. Rejection thresholds are calibrated on all labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    median,
    octet_length,
    percentile,
    sqrt,
    try_divide,
)

from marketpanel.llm.corpus import sanitize_utf8, pack_rows, row_key, uniform
from marketpanel.llm.kneser_ney import (
    CharacterModel,
    NormalisedTexts,
    compute_code_lengths,
)
from marketpanel.llm.lookups import salted_lookup_join, sparse_lookup_join
from marketpanel.llm.texts import (
    iter_chunks,
    list_array,
    make_text_udf,
    find_run_starts,
    struct_array,
)
from marketpanel.storage.scratch import materialize

UNDETERMINED = "und"
ORDER = 4
MAX_TRAINING_BYTES = 8_000_000
FALSE_REJECTION_RATE = 0.001

# Sampling noise can inflate the mean entropy of n characters by this many bits divided by sqrt(n).
BASELINE_ENTROPY_BITS = 6.0

_NGRAM_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "gram": pa.list_(pa.int32()), "count": pa.int64()}
)


def _sample_training_texts(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct whole texts by hash until each language fills its share of ``max_bytes``."""
    rows = labelled.withColumns({"size": octet_length("text"), "draw": uniform("text")})
    lang_stats = materialize(
        rows.groupBy("lang").agg(
            F.sum("size").alias("total"), F.min("draw").alias("lowest")
        )
    )
    bytes_per_lang = max_bytes / max(lang_stats.count(), 1)
    cutoffs = lang_stats.select(
        "lang", (col("lowest") + 2 * bytes_per_lang / col("total")).alias("cut")
    )
    sampled = (
        salted_lookup_join(rows, cutoffs, "lang", salt="draw")
        .filter("draw <= cut")
        .distinct()
    )
    prior_bytes = F.sum("size").over(Window.partitionBy("lang").orderBy("draw")) - col(
        "size"
    )
    return (
        sampled.withColumn("before", prior_bytes)
        .filter(col("before") < bytes_per_lang)
        .select("lang", "text")
    )


def fit_language_models(
    docs: DataFrame, order: int = ORDER, max_training_bytes: int = MAX_TRAINING_BYTES
) -> dict[str, CharacterModel]:
    """Fit a model per ``lang`` on at most ``max_training_bytes`` in total, plus one text each."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in iter_chunks(texts):
                    for _, codes, ngrams in NormalisedTexts.of(
                        texts[chunk], order
                    ).grams():
                        ngram_array = list_array(
                            np.arange(len(ngrams) + 1) * order, ngrams.ravel()
                        )
                        columns = [
                            pa.repeat(lang, len(ngrams)),
                            ngram_array,
                            np.bincount(codes),
                        ]
                        yield pa.record_batch(columns, _NGRAM_COUNTS_SCHEMA)

    labelled = docs.select(
        col("lang").cast("string"), sanitize_utf8(col("text")).alias("text")
    )
    valid_docs = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = (
        _sample_training_texts(valid_docs, max_training_bytes)
        .mapInArrow(count_ngrams, "lang string, gram array<int>, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    ngrams = (
        pc.list_flatten(counts["gram"]).to_numpy().astype(np.uint32).reshape(-1, order)
    )
    # Distinct characters across all languages, plus one for out-of-vocabulary characters.
    alphabet_size = len(np.unique(ngrams)) + 1
    models = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_mask = pc.equal(counts["lang"], lang).to_numpy()
        models[lang] = CharacterModel.fit(
            ngrams[lang_mask], counts["count"].to_numpy()[lang_mask], alphabet_size
        )
    return models


def predict_language(text: Column, models: Mapping[str, CharacterModel]) -> Column:
    """Return a struct with the predicted ``lang`` and its ``entropy`` in bits per character.

    The struct has three more fields. ``runner_up`` is the second-lowest entropy, capped at that of
    a uniform distribution. ``length`` is the number of characters scored, or 0 if there are no
    letters. ``score`` is the best model's normalised likelihood at temperature ``sqrt(length)``.
    ``lang`` is null if the text has no letters or there are no models.
    """
    langs = pa.array(list(models), pa.string())
    fitted = list(models.values())
    order, uniform_entropy = (
        (len(fitted[0].shares), math.log2(fitted[0].alphabet)) if fitted else (1, 0.0)
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        normalised = NormalisedTexts.of(texts, order)
        bits = np.zeros((max(len(fitted), 1), len(texts)))
        for text_indices, codes, ngrams in normalised.grams():
            run_starts = find_run_starts(text_indices)
            for model_bits, code_lengths in zip(
                bits, compute_code_lengths(fitted, ngrams)
            ):
                model_bits[text_indices[run_starts]] += np.add.reduceat(
                    code_lengths[codes], run_starts
                )
        length = (np.diff(normalised.bounds) - order + 1) * normalised.has_letter
        entropies = np.sort(bits, axis=0) / np.maximum(length, 1)
        is_unknown = (length == 0) | (not fitted)
        return struct_array(
            lang=langs.take(pa.array(bits.argmin(axis=0), mask=is_unknown)),
            entropy=pa.array(entropies[0], mask=is_unknown),
            runner_up=entropies[1:].min(axis=0, initial=uniform_entropy),
            length=length,
            score=~is_unknown
            / np.exp2((entropies[0] - entropies) * np.sqrt(length)).sum(axis=0),
        )

    return_type = (
        "lang string, entropy double, runner_up double, length long, score double"
    )
    return make_text_udf(predict_batch, return_type)(sanitize_utf8(text))


def _classify_documents(
    docs: DataFrame,
    training: Column,
    order: int,
    max_bytes: int,
    false_rejections: float,
) -> DataFrame:
    is_labelled = training & col("lang").isNotNull()
    models = fit_language_models(docs.filter(is_labelled), order, max_bytes)
    prediction = predict_language(col("text"), models)
    scored = docs.select(
        row_key().alias("key"), is_labelled.alias("labelled"), prediction.alias("best")
    )
    # Rounding to two decimals keeps cardinality low, so exact percentiles need little memory.
    adjusted_entropy = F.round(
        col("entropy") - try_divide(lit(BASELINE_ENTROPY_BITS), sqrt("length")), 2
    )
    rows = (
        materialize(scored)
        .select("key", "labelled", "best.*")
        .withColumn("surprise", adjusted_entropy)
    )
    midpoint = (median("surprise") + median(F.round("runner_up", 2))) / 2
    threshold = greatest(midpoint, percentile("surprise", 1 - false_rejections))
    thresholds = rows.filter("labelled").groupBy("lang").agg(threshold.alias("limit"))
    exceeds_threshold = (col("surprise") > col("limit")).eqNullSafe(True)
    return salted_lookup_join(rows, thresholds, "lang", salt="key").select(
        "key",
        coalesce("lang", lit(UNDETERMINED)).alias("lang_pred"),
        "score",
        col("entropy").alias("cross_entropy"),
        ((col("length") == 0) | exceeds_threshold).alias("rejected"),
    )


def identify_languages(
    docs: DataFrame,
    training: Column | bool = True,
    order: int = ORDER,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    false_rejections: float = FALSE_REJECTION_RATE,
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` per row.

    Models are trained on rows where ``lang`` is not null and ``training`` is true. The prediction
    is the language with the lowest per-character cross-entropy, with ties broken alphabetically.

    A text is rejected if its cross-entropy exceeds the predicted language's threshold. This is the
    midpoint between the median cross-entropies of labelled texts under their best and second-best
    models, the latter being a proxy for an unknown language. The threshold is raised if it would
    reject more than the ``false_rejections`` fraction of labelled texts. Short texts get a larger
    tolerance for sampling noise.

    Null texts and texts with no letters are predicted as ``und`` with score 0 and rejected. Without
    training data, all other texts are also ``und`` but are not rejected. Texts are never truncated.
    Duplicate rows get identical results, IDs may be null, and other columns are ignored.
    """
    rows = _classify_documents(
        docs, lit(training), order, max_training_bytes, false_rejections
    )
    return rows.select("key.doc_id", *rows.columns[1:])


def drop_rejected_languages(
    docs: DataFrame,
    training: Column | bool = True,
    order: int = ORDER,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    false_rejections: float = FALSE_REJECTION_RATE,
) -> DataFrame:
    """Drop rows rejected by :func:`identify_languages`, preserving all input columns."""
    predictions = _classify_documents(
        docs, lit(training), order, max_training_bytes, false_rejections
    )
    rejected = predictions.filter("rejected").select("key", "rejected").distinct()
    rows = sparse_lookup_join(pack_rows(docs, key=row_key()), rejected, "key")
    return rows.filter("rejected IS NULL").select("row.*")
