"""Language identification: predict the language whose character model gives a text the lowest cross-entropy."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import lengths_to_offsets
from barwright.llm.kneser_ney import (
    SYMBOLS,
    CharacterModel,
    extract_char_ngrams,
    compute_cross_entropies,
    compute_discounted_probabilities,
    previous_symbol,
)
from barwright.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    sanitize_text,
    slice_by_size,
    iter_text_chunks,
    select_texts,
)
from barwright.session import ScratchSpace, store

UNDETERMINED = "und"

_NGRAM_BUFFER_SIZE = 1 << 22
_TEMPERATURES = [1.5**step for step in range(12)]


@dataclass(frozen=True)
class ShardedModels:
    """Models too large for a single broadcast, kept as a materialised table of n-gram probabilities (``shares``).

    All non-empty contexts of an n-gram end in the same symbol. A shard holds the n-grams whose previous symbol is in
    its range, plus all unigrams, so it scores its part of a text exactly as the full models would.
    """

    languages: list[str]
    shares: DataFrame
    shards: list[range]

    def measure(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``bits`` and ``symbols``. Each pass is materialised so no task loads two shards."""
        scored_df = texts.withColumns(
            {
                "bits": F.array_repeat(F.lit(0.0), len(self.languages)),
                "symbols": F.expr("0L"),
            }
        )
        scratch = ScratchSpace(texts.sparkSession)
        to_release = []
        for shard in self.shards:
            scored_df = self._with_shard(scored_df, shard, scratch)
            scratch.release(*to_release)
            to_release = [scored_df]
        return scored_df.drop("text")

    def _with_shard(
        self, df: DataFrame, shard: range, scratch: ScratchSpace
    ) -> DataFrame:
        shard_df = self.shares.filter(
            (previous_symbol() == 0) | previous_symbol().between(shard[0], shard[-1])
        )
        broadcast_models = df.sparkSession.sparkContext.broadcast(
            _split_models_by_language(shard_df.toArrow(), self.languages)
        )

        def accumulate_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk, strings in iter_text_chunks(batches):
                bits, symbol_counts = compute_cross_entropies(
                    broadcast_models.value, strings, shard
                )
                bits += chunk["bits"].flatten().to_numpy().reshape(bits.shape)
                yield dict(
                    zip(chunk.column_names, chunk.columns),
                    bits=bits.tolist(),
                    symbols=symbol_counts,
                )

        scored_df = scratch.store(map_batches(df, accumulate_bits, df.schema))
        broadcast_models.destroy()
        return scored_df


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    models: list[CharacterModel] | ShardedModels
    # Temperature scaling: log-likelihoods are divided by this to give calibrated probabilities.
    temperature: float = 1.0
    # Median cross-entropy of each language's own texts, and the maximum `_excess` over it before a text is rejected.
    usual_bits: tuple[float | None, ...] = ()
    greatest_excess: float = math.inf

    def identify(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Predict languages, returning ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

        The score is the predicted language's probability among the trained languages; ties are broken alphabetically.
        A text is rejected if it scores below ``min_score`` or fits the predicted language worse than nearly all of
        that language's own texts. Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as
        is every text if no language was trained.
        """
        min_bits = F.array_min("bits")
        lang_index = (F.array_position("bits", min_bits) - 1).cast("int")
        has_prediction = (F.col("symbols") > 0) & (F.size("bits") > 0)
        predicted_lang = F.get(F.lit(self.languages).cast("array<string>"), lang_index)
        score = F.when(
            has_prediction, F.pow(2, -_surprisal(min_bits, self.temperature))
        ).otherwise(0.0)
        is_outlier = F.coalesce(
            self._excess(lang_index) > self.greatest_excess, F.lit(False)
        )
        return self._measured(select_texts(docs)).select(
            "doc_id",
            F.when(has_prediction, predicted_lang)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            score.alias("score"),
            F.when(has_prediction, min_bits).alias("cross_entropy"),
            (~has_prediction | is_outlier | (score < min_score)).alias("rejected"),
        )

    def calibrated(
        self, holdout_df: DataFrame, rejection_rate: float
    ) -> "LanguageIdentifier":
        """Fit the temperature and rejection threshold on the ``text`` and ``lang`` of held-out documents.

        The threshold is a conformal quantile exceeded by ``rejection_rate`` of such texts. It is not fitted if there
        are too few of them.
        """
        lang_index = (
            F.array_position(F.lit(self.languages).cast("array<string>"), F.col("lang"))
            - 1
        )
        examples = holdout_df.select(
            lang_index.cast("int").alias("place"), sanitize_text()
        ).filter("place >= 0")
        true_lang_bits = F.get("bits", F.col("place"))
        with ScratchSpace(holdout_df.sparkSession) as scratch:
            scored_df = scratch.store(self._measured(examples).filter("symbols > 0"))
            losses = F.array(
                *(
                    F.sum(_surprisal(true_lang_bits, temperature))
                    for temperature in _TEMPERATURES
                )
            )
            lang_stats = (
                scored_df.groupBy("place")
                .agg(F.percentile_approx(true_lang_bits, 0.5), F.count("*"), losses)
                .collect()
            )
            if not lang_stats:
                return self
            lang_indices, medians, counts, losses = zip(*lang_stats)
            median_bits = tuple(
                map(dict(zip(lang_indices, medians)).get, range(len(self.languages)))
            )
            fitted = replace(
                self,
                temperature=_TEMPERATURES[np.sum(losses, axis=0).argmin()],
                usual_bits=median_bits,
            )
            quantile = (1 - rejection_rate) * (1 + 1 / sum(counts))
            if quantile > 1:
                return fitted
            threshold = scored_df.agg(
                F.percentile_approx(fitted._excess(F.col("place")), quantile)
            ).first()[0]
            return replace(fitted, greatest_excess=threshold)

    def _measured(self, texts: DataFrame) -> DataFrame:
        if isinstance(self.models, ShardedModels):
            return self.models.measure(texts)
        broadcast_models = texts.sparkSession.sparkContext.broadcast(self.models)

        def score_batch(strings: list[str]) -> Columns:
            bits, symbol_counts = compute_cross_entropies(
                broadcast_models.value, strings
            )
            return {"bits": bits.tolist(), "symbols": symbol_counts}

        return map_texts(texts, score_batch, "bits array<double>, symbols long")

    def _excess(self, lang_index: Column) -> Column:
        """Return the cross-entropy above a language's median, normalised by the expected spread at this text length."""
        median_bits = F.get(
            F.lit(list(self.usual_bits)).cast("array<double>"), lang_index
        )
        return (F.get("bits", lang_index) - median_bits) / F.sqrt(
            F.try_divide(F.lit(1), "symbols") + 0.001
        )


def _surprisal(bits: Column, temperature: float) -> Column:
    """Return the negative log2 probability of the language under which a text has cross-entropy ``bits``."""
    scale = F.col("symbols") / temperature
    min_bits = F.array_min("bits")
    normaliser = F.aggregate(
        "bits", F.lit(0.0), lambda acc, x: acc + F.pow(2, (min_bits - x) * scale)
    )
    return (bits - min_bits) * scale + F.log2(normaliser)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffers, buffered_count = defaultdict(list), 0

    def flush() -> Iterator[Columns]:
        while buffers:
            (lang, is_holdout), parts = buffers.popitem()
            ngrams, counts = np.unique(np.concatenate(parts), return_counts=True)
            keys = {
                "lang": pa.repeat(lang, len(ngrams)),
                "reserved": pa.repeat(is_holdout, len(ngrams)),
            }
            yield keys | {"gram": ngrams.view(np.int64), "count": counts}

    for chunk, texts in iter_text_chunks(batches):
        ngrams, counts = extract_char_ngrams(texts)
        keys = zip(chunk["lang"].to_pylist(), chunk["reserved"].to_pylist())
        for key, text_ngrams in zip(
            keys, np.split(ngrams, lengths_to_offsets(counts)[1:-1])
        ):
            buffers[key].append(text_ngrams)
        buffered_count += len(ngrams)
        if buffered_count >= _NGRAM_BUFFER_SIZE:
            yield from flush()
            buffered_count = 0
    yield from flush()


def _split_models_by_language(
    table: pa.Table, languages: list[str]
) -> list[CharacterModel]:
    langs, ngrams, probabilities = (
        table[name].to_numpy() for name in ("lang", "gram", "share")
    )
    return [
        CharacterModel.of(
            ngrams[langs == lang].view(np.uint64), probabilities[langs == lang]
        )
        for lang in languages
    ]


def _build_models(
    counts: DataFrame,
    lang_totals: dict[str, int],
    max_grams: int | None,
    shard_grams: int,
) -> list[CharacterModel] | ShardedModels:
    probabilities = compute_discounted_probabilities(
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    if max_grams is not None:
        lang_total = F.map_from_arrays(
            F.lit(list(lang_totals)), F.lit(list(lang_totals.values()))
        )[F.col("lang")]
        probabilities = probabilities.orderBy(
            (F.col("count") / lang_total).desc(), "lang", "gram"
        ).limit(max_grams)
    probabilities = store(probabilities.drop("count"))
    ngrams_per_symbol = np.zeros(len(SYMBOLS), np.int64)
    for symbol, count in probabilities.groupBy(previous_symbol()).count().collect():
        ngrams_per_symbol[symbol] = count
    if ngrams_per_symbol.sum() <= shard_grams:
        return _split_models_by_language(probabilities.toArrow(), list(lang_totals))
    return ShardedModels(
        list(lang_totals),
        probabilities,
        [SYMBOLS[part] for part in slice_by_size(ngrams_per_symbol, shard_grams)],
    )


def fit_language_identifier(
    docs: DataFrame,
    rejection_rate: float = 0.02,
    max_grams: int | None = None,
    shard_grams: int = 1_000_000,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every document with a non-null ``lang``. Rows are not deduplicated.

    A tenth of the texts, along with their exact duplicates, are held out to calibrate models trained on the rest. The
    final models are trained on all texts and keep every n-gram by default. About ``shard_grams`` n-grams are collected
    and broadcast at a time; larger models are sharded and need one pass over the texts per shard. N-grams with the
    same previous symbol are always in the same shard.

    Set ``max_grams`` to trade accuracy for smaller models. Above that limit, the n-grams with the lowest relative
    frequency in their language are pruned and their probability mass backs off to lower orders.
    """
    is_holdout = (F.pmod(F.xxhash64("text"), 10) == 0).alias("reserved")
    examples = docs.select(
        F.col("lang").cast("string"), sanitize_text(), is_holdout
    ).filter("lang IS NOT NULL")
    with ScratchSpace(docs.sparkSession) as scratch:
        partial_counts = map_batches(
            examples,
            _count_ngrams,
            "lang string, reserved boolean, gram long, count long",
        )
        counts = scratch.store(
            partial_counts.groupBy("lang", "reserved", "gram").agg(
                F.sum("count").alias("count")
            )
        )
        lang_totals = dict(sorted(counts.groupBy("lang").sum("count").collect()))
        if not lang_totals:
            return LanguageIdentifier([], [])
        uncalibrated = LanguageIdentifier(
            list(lang_totals),
            _build_models(
                counts.filter("NOT reserved"), lang_totals, max_grams, shard_grams
            ),
        )
        calibrated = uncalibrated.calibrated(
            examples.filter("reserved"), rejection_rate
        )
        return replace(
            calibrated,
            models=_build_models(counts, lang_totals, max_grams, shard_grams),
        )
