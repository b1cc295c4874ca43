"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a context tree of next-byte counts. A byte is encoded in the longest matching
context. If it was never observed there, the model encodes an escape (method C of Moffat, 1990) and
backs off to the next shorter context, excluding the bytes that the escape ruled out. The counts
are static, so a text's code length is a sum over its bytes, and the language with the shortest
code length is predicted.

N-grams are never pruned. Small models are sent in full to every task. Larger models stay in a
table, and each block of texts is joined to the entries it needs.

Byte strings are packed into integers: a leading 1 followed by the bytes in big-endian order.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteladder.llm.batches import (
    iter_chunks,
    map_batches,
    sanitize_text,
    run_starts,
    transform_column,
)
from quoteladder.llm.joins import stage_lookup_table, pack_rows, text_digest
from quoteladder.llm.words import eights, text_bytes
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import drop_staged, stage

UNDETERMINED = "und"
MOST_LANGUAGES = 2_000
MAX_ORDER = 6
BYTES_AT_ONCE = 1 << 21

# Left-pads every text. This byte never occurs in valid UTF-8, so an escape always has at least one
# unseen symbol to fall back to.
_PADDING_BYTE = 0xFF

_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "struct<language: string, probability: double, bits: double>"

# A block's distinct windows, each byte's index into them, and the text boundary offsets.
_Windows = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ContextTree:
    """Code lengths in bits for each observed n-gram (context plus byte) and each context escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from sorted n-grams. Each one's (n-1)-byte suffix must also be present."""
        context_starts = run_starts(ngrams >> 8)
        n_symbols = np.diff(context_starts, append=len(ngrams))
        totals = np.add.reduceat(counts, context_starts) + n_symbols
        ngram_totals = np.repeat(totals, n_symbols)

        # The empty context backs off to a uniform distribution over all 256 bytes.
        lengths = np.searchsorted(256 ** np.arange(1, 8), ngrams, side="right")
        backoff_indices = np.searchsorted(ngrams, _last_bytes(ngrams, lengths - 1))
        excluded_counts = np.add.reduceat(
            np.where(lengths > 1, counts[backoff_indices], 1), context_starts
        )
        backoff_totals = np.where(lengths > 1, ngram_totals[backoff_indices], 256)[
            context_starts
        ]
        # Exclusion saves the same number of bits on every remaining byte, so apply it to the escape.
        escape_weights = (
            n_symbols / totals * backoff_totals / (backoff_totals - excluded_counts)
        )
        return cls(
            ngrams,
            -np.log2(counts / ngram_totals),
            ngrams[context_starts] >> 8,
            -np.log2(escape_weights),
        )

    def code_lengths(self, windows: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of the last byte in each window of ``order + 1`` bytes."""
        bits = np.zeros(len(windows))
        pending = np.arange(len(windows))
        for length in range(order + 1, 0, -1):
            ngrams = _last_bytes(windows[pending], length)
            indices, has_ngram = _lookup_sorted(self.grams, ngrams)
            bits[pending[has_ngram]] += self.gram_bits[indices[has_ngram]]
            pending = pending[~has_ngram]
            indices, has_context = _lookup_sorted(
                self.contexts, ngrams[~has_ngram] >> 8
            )
            bits[pending[has_context]] += self.escape_bits[indices[has_context]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory model with one context tree per language, sorted by language name."""

    trees: Mapping[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        windows = _distinct_windows(texts, self.order)
        return _code_lengths(windows, len(texts), self.trees.values(), self.order)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``language``, its posterior ``probability`` and ``bits``.

        Ties are broken by language name. If the text is null or has no letters, or the model is
        empty, the result is 'und' with probability 0 and null bits.
        """
        if not self.trees:
            return _undetermined_prediction()
        prediction = transform_column(
            sanitize_text(text), self._verdicts, _PREDICTION_SCHEMA, BYTES_AT_ONCE
        )
        return F.when(sanitize_text(text).rlike(_LETTER), prediction).otherwise(
            _undetermined_prediction()
        )

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        return _select_best_language(self.code_lengths(texts), list(self.trees))


@dataclass(frozen=True)
class StoredLanguageModel:
    """Context trees of any size, stored as a staged table of ``lang``, ``entry`` and ``bits``.

    A positive entry is an n-gram. A negative entry is a negated context and represents its escape.
    """

    entries: DataFrame
    order: int

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each distinct text that contains a letter.

        Returns the text digest as ``key`` and the prediction as ``verdict``. A task holds one block
        of texts and one language's entries for that block in memory at a time.
        """
        texts_df = docs.select(
            text_digest("text").alias("key"), sanitize_text("text").alias("text")
        )
        local_blocks_df = map_batches(
            texts_df.filter(F.col("text").rlike(_LETTER)),
            partial(_assign_block_ids, BYTES_AT_ONCE),
            "key binary, text string, block long",
        )
        global_block_id = F.expr("shiftleft(bigint(spark_partition_id()), 32) + block")
        blocks_df = stage(local_blocks_df.withColumn("block", global_block_id))
        required_entries_df = map_batches(
            blocks_df, partial(_required_entries, self.order), "block long, entry long"
        )
        matched_entries_df = skew_join(required_entries_df, self.entries, ["entry"])
        # Text rows have a null lang, so they sort before the model entries of their block.
        combined_df = blocks_df.unionByName(
            matched_entries_df, allowMissingColumns=True
        ).repartition("block")
        scored_df = map_batches(
            combined_df.sortWithinPartitions("block", "lang"),
            partial(_score_blocks, self.order),
            f"key binary, verdict {_PREDICTION_SCHEMA}",
        )
        predictions_df = stage_lookup_table(scored_df.dropDuplicates(["key"]))
        drop_staged(blocks_df)
        return predictions_df


def fit_languages(
    docs: DataFrame, order: int = 3, most_grams: int = 2_000_000
) -> LanguageModel | StoredLanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on documents with a non-null ``lang``.

    A model with up to ``most_grams`` n-grams is held in memory. A larger one is staged for the
    lifetime of the ``scratch_scope``, or of the application if there is no scope. Both produce the
    same code lengths.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, not {order}")
    texts_df = docs.filter("lang IS NOT NULL").select(
        "lang", sanitize_text("text").alias("text")
    )
    partial_counts_df = map_batches(
        texts_df, partial(_count_ngrams, order), "lang string, gram long, count long"
    )
    counts_df = stage(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    try:
        languages_df = (
            counts_df.filter("gram < 512").select("lang").distinct().orderBy("lang")
        )
        languages = [row.lang for row in languages_df.take(MOST_LANGUAGES + 1)]
        if len(languages) > MOST_LANGUAGES:
            raise ValueError(
                f"lang has over {MOST_LANGUAGES} values; is it a language code?"
            )
        if counts_df.count() > most_grams:
            return StoredLanguageModel(stage(_build_model_entries(counts_df)), order)
        counts_table = counts_df.toArrow()
    finally:
        drop_staged(counts_df)
    trees = {}
    for language in languages:
        language_counts = counts_table.filter(
            pc.equal(counts_table["lang"], language)
        ).sort_by("gram")
        trees[language] = ContextTree.from_counts(
            language_counts["gram"].to_numpy(), language_counts["count"].to_numpy()
        )
    return LanguageModel(trees, order)


def identify_languages(
    docs: DataFrame, model: LanguageModel | StoredLanguageModel
) -> DataFrame:
    """Add an ``identified`` struct column to the documents (see ``LanguageModel.identify``)."""
    if isinstance(model, LanguageModel):
        return docs.withColumn("identified", model.identify("text"))
    joined_df = skew_join(
        pack_rows(docs, text_digest("text")), model.verdicts(docs), ["key"], "left"
    )
    row = F.col("row").withField(
        "identified", F.coalesce("verdict", _undetermined_prediction())
    )
    return joined_df.select(row.alias("row")).select("row.*")


def _undetermined_prediction() -> Column:
    return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
        _PREDICTION_SCHEMA
    )


def _select_best_language(bits: np.ndarray, languages: Sequence[str]) -> pa.Array:
    min_bits = bits.min(axis=1)
    best_languages = pa.array(languages).take(bits.argmin(axis=1))
    probabilities = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    field_names = ["language", "probability", "bits"]
    return pa.StructArray.from_arrays(
        [best_languages, probabilities, min_bits], field_names
    )


def _code_lengths(
    windows: Iterable[_Windows],
    n_texts: int,
    trees: Collection[ContextTree],
    order: int,
) -> np.ndarray:
    bits = np.zeros((n_texts, len(trees)))
    for unique_windows, indices, offsets in windows:
        nonempty_texts = np.flatnonzero(np.diff(offsets))
        for column, tree in enumerate(trees):
            bits_per_byte = tree.code_lengths(unique_windows, order).take(indices)
            bits[nonempty_texts, column] += np.add.reduceat(
                bits_per_byte, offsets[nonempty_texts]
            )
    return bits


def _build_model_entries(counts_df: DataFrame) -> DataFrame:
    """Build the table equivalent of ``ContextTree.from_counts``. Each key has at most 256 rows."""
    context_window = Window.partitionBy("lang", "context")
    ngrams_df = counts_df.withColumn("context", F.shiftright("gram", 8)).withColumn(
        "total", F.sum(F.col("count") + 1).over(context_window)
    )
    leading_one = "shiftleft(1L, length(bin(context)) - 1)"
    with_suffix_df = ngrams_df.withColumn(
        "shorter", F.expr(f"gram % {leading_one} + {leading_one}")
    )
    backoff_df = ngrams_df.selectExpr(
        "lang", "gram AS shorter", "count AS seen", "total AS among"
    )
    escapes_df = (
        skew_join(with_suffix_df, backoff_df, ["lang", "shorter"], "left")
        .fillna({"seen": 1, "among": 256})
        .groupBy("lang", "context", "total", "among")
        .agg(F.expr("-log2(count(*) / total * among / (among - sum(seen))) AS bits"))
        .selectExpr("lang", "-context AS entry", "bits")
    )
    return escapes_df.union(
        ngrams_df.selectExpr("lang", "gram", "-log2(count / total)")
    )


def _assign_block_ids(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign a partition's texts to blocks of about ``size`` bytes without splitting any text."""
    offset = 0
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 64
        yield batch.append_column(
            "block", pa.array((offset + np.cumsum(row_sizes)) // size)
        )
        offset += row_sizes.sum()


def _required_entries(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every n-gram and context entry that may be needed to score each block."""
    for rows in _iter_groups(batches, "block"):
        for windows, _, _ in _distinct_windows(rows["text"].combine_chunks(), order):
            for length in range(1, order + 2):
                ngrams = np.unique(_last_bytes(windows, length))
                entries = np.append(ngrams, -np.unique(ngrams >> 8))
                block_ids = pa.repeat(rows["block"][0], len(entries))
                yield pa.record_batch({"block": block_ids, "entry": entries})


def _score_blocks(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each block against every language.

    The empty-context entry always matches, so every language is present in every block.
    """
    for _, groups in groupby(
        _iter_groups(batches, "block", "lang"), lambda group: group["block"][0].as_py()
    ):
        texts, bits = next(groups), {}
        windows = list(_distinct_windows(texts["text"].combine_chunks(), order))
        for group in groups:
            bits[group["lang"][0].as_py()] = _code_lengths(
                windows, len(texts), [_tree_from_entries(group)], order
            )
        predictions = _select_best_language(np.hstack(list(bits.values())), list(bits))
        yield pa.record_batch(
            {"key": texts["key"].combine_chunks(), "verdict": predictions}
        )


def _tree_from_entries(rows: pa.Table) -> ContextTree:
    """Deduplicate the model entries and build a partial context tree from them."""
    entries, first_indices = np.unique(rows["entry"].to_numpy(), return_index=True)
    bits = rows["bits"].to_numpy()[first_indices]
    is_ngram = entries > 0
    contexts = -entries[~is_ngram][::-1]
    escape_bits = bits[~is_ngram][::-1]
    return ContextTree(entries[is_ngram], bits[is_ngram], contexts, escape_bits)


def _iter_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Yield each group of consecutive rows with equal keys, merging across batch boundaries."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codes = (
            pc.dictionary_encode(batch[key], null_encoding="encode").indices
            for key in keys
        )
        starts = np.unique(
            np.concatenate([run_starts(code.to_numpy()) for code in codes])
        )
        return (
            batch.slice(start, end - start)
            for start, end in pairwise([*starts, len(batch)])
        )

    chunks = (chunk for batch in batches for chunk in split_by_key(batch))
    for _, group in groupby(
        chunks, lambda chunk: [chunk[key][0].as_py() for key in keys]
    ):
        yield pa.Table.from_batches(group)


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            windows = window_counts = np.empty(0, dtype=np.int64)
            for chunk in iter_chunks(texts, BYTES_AT_ONCE):
                for block_windows, _ in _windows(chunk, order):
                    unique_windows, counts = np.unique(
                        block_windows, return_counts=True
                    )
                    windows, window_counts = _sum_by_key(
                        np.append(windows, unique_windows),
                        np.append(window_counts, counts),
                    )
            for length in range(1, order + 2):
                ngrams, counts = _sum_by_key(
                    _last_bytes(windows, length), window_counts
                )
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": languages, "gram": ngrams, "count": counts}
                )


def _distinct_windows(texts: pa.Array, order: int) -> Iterator[_Windows]:
    for windows, offsets in _windows(texts, order):
        encoded = pc.dictionary_encode(windows)
        yield encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), offsets


def _windows(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of sliding windows of ``order + 1`` bytes, with each block's text offsets."""
    data, offsets = text_bytes(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], order), _PADDING_BYTE)
    for start in range(0, len(padded), 2 * BYTES_AT_ONCE):
        block = padded[start : start + 2 * BYTES_AT_ONCE + order]
        windows = eights(block)[: max(len(block) - order, 0)][
            block[order:] != _PADDING_BYTE
        ]
        windows.byteswap(inplace=True)
        windows >>= 8 * (7 - order)
        yield windows.view(np.int64), np.clip(offsets, 0, len(windows))
        offsets = offsets - len(windows)


def _last_bytes(packed_bytes: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    leading_one = np.int64(1) << 8 * length
    return packed_bytes & (leading_one - 1) | leading_one


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.argsort(keys)
    group_starts = run_starts(keys[sort_indices])
    return keys[sort_indices[group_starts]], np.add.reduceat(
        counts[sort_indices], group_starts
    )


def _lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_keys):
        return np.zeros(len(queries), dtype=np.intp), np.zeros(len(queries), dtype=bool)
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries
