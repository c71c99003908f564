"""Language identification using a small byte-level convolutional network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from schoolrun.llm.arrays import sizes_to_offsets, concat_ranges, slice_batches
from schoolrun.llm.corpus import stored, sanitize_text, with_computed_columns
from schoolrun.scratch import broadcast_if_small

UNDETERMINED = "und"

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = 16

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap enough that every filter is applied at every position of a text.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
# This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_WINDOWS_PER_BATCH = 32
_SAMPLING_RESOLUTION = 2**40


@dataclass(frozen=True)
class LanguageModel:
    """A CNN with byte embeddings, filters of several widths, per-window max pooling and a softmax.

    Narrow filters are zero-padded to the maximum width, so one matrix product applies them all.
    """

    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over windows and weighted by byte count."""
        data, starts, ends = _encode_texts(texts)
        counts = -((starts - ends) // _STRIDE)
        window_starts = np.repeat(starts, counts) + _STRIDE * concat_ranges(
            np.zeros_like(counts), counts
        )
        sizes = np.minimum(np.repeat(ends, counts) - window_starts, WINDOW_BYTES)
        windows = _extract_windows(data, window_starts, sizes)
        pooled = [
            self._responses(windows[offset : offset + _WINDOWS_PER_BATCH])[1].max(
                axis=0
            )
            for offset in range(0, len(windows), _WINDOWS_PER_BATCH)
        ]
        weighted_probs = self._classify(np.concatenate(pooled))[1] * sizes[:, None]
        totals = np.add.reduceat(weighted_probs, sizes_to_offsets(counts)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients, which flow only through the max-pooled positions."""
        patches, activations = self._responses(windows)
        hidden, grad_logits = self._classify(activations.max(axis=0))
        rows = np.arange(len(windows))
        grad_logits[rows, targets] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.weights["output"].T) * (hidden > 0)

        max_indices = activations.argmax(axis=0)
        symbols = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            rows[:, None], max_indices
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.weights["filters"].T).reshape(
            len(symbols), -1
        )
        grad_filters = np.einsum(
            "nfp,nf->pf", patches[max_indices, rows[:, None]], grad_pooled
        )
        return {
            "embedding": np.stack(
                [np.bincount(symbols, grad, 256) for grad in grad_embedded.T], 1
            ),
            "filters": grad_filters * _filter_mask(),
            "filter_bias": grad_pooled.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded byte patches and filter activations, indexed by position and window."""
        symbols = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        patches = (
            self.weights["embedding"]
            .take(symbols, axis=0)
            .reshape(_STRIDE, len(windows), -1)
        )
        activations = patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]
        return patches, activations.reshape(_STRIDE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = hidden @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_df: DataFrame,
    max_texts: int = 8_000,
    excerpt_chars: int = 640,
    steps: int = 1_200,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    The network is fitted on a sample of at most ``max_texts`` texts, balanced across languages,
    using at most ``excerpt_chars`` characters from a random offset in each. The sample depends
    only on the texts and their languages, so training is reproducible.
    """
    examples_df = labelled_df.select(
        sanitize_text().alias("text"), col("lang").cast("string")
    )
    examples_df = examples_df.filter(col("lang").isNotNull())
    lang_counts_df = broadcast_if_small(stored(examples_df.groupBy("lang").count()))
    text_hash = pmod(xxhash64("text"), lit(_SAMPLING_RESOLUTION))
    start = text_hash % greatest(length("text") - excerpt_chars + 1, lit(1)) + 1
    # Each language has about n texts ranked below n, so nearly all are filtered out before the shuffle.
    sample_rank = text_hash / _SAMPLING_RESOLUTION * col("count")
    candidates_df = (
        examples_df.join(lang_counts_df, "lang")
        .filter(sample_rank < max_texts)
        .select(
            sample_rank.alias("turn"),
            "lang",
            substring("text", start, excerpt_chars).alias("text"),
        )
    )
    candidates_df = stored(candidates_df.distinct()).filter(col("text").rlike(r"\p{L}"))
    sample = sorted(
        stored(candidates_df.orderBy(candidates_df.columns).limit(max_texts)).collect()
    )
    return _fit([row.text for row in sample], [row.lang for row in sample], steps)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using the full ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    had no training data. Ties are broken by language name.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([UNDETERMINED, *model.languages])
        for texts in slice_batches(batches):
            probs = np.zeros((len(texts), len(labels)))
            if model.languages:
                has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
                probs[:, 1:] = model.probabilities(texts) * has_letter[:, None]
            predictions = labels.take(probs.argmax(axis=1))
            yield pa.record_batch(
                {"lang_pred": predictions, "score": probs.max(axis=1)}
            )

    return with_computed_columns(
        docs, predict, sanitize_text(), "lang_pred string, score double"
    )


def _fit(texts: Sequence[str], labels: Sequence[str], steps: int) -> LanguageModel:
    """Train with Adam on random windows, truncating many so the model also handles short texts."""
    languages, targets = np.unique(np.array(labels, object), return_inverse=True)
    rng = np.random.default_rng(0)
    mask = _filter_mask()
    initial_weights = {
        "embedding": rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
        "filters": rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        "filter_bias": np.zeros(mask.shape[1]),
        "output": rng.normal(0, 0.05, (mask.shape[1], len(languages))),
        "output_bias": np.zeros(len(languages)),
    }
    weights = {
        name: values.astype(np.float32) for name, values in initial_weights.items()
    }
    model = LanguageModel(tuple(languages), weights)
    if len(languages) < 2:
        return model

    data, starts, ends = _encode_texts(pa.array(texts))
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        indices = rng.integers(len(texts), size=_WINDOWS_PER_BATCH)
        max_sizes = rng.integers(8, 3 * WINDOW_BYTES // 2, len(indices)).clip(
            max=WINDOW_BYTES
        )
        sizes = np.minimum(max_sizes, (ends - starts)[indices])
        offsets = rng.integers(starts[indices], ends[indices] - sizes + 1)
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for name, grad in model.gradients(
            _extract_windows(data, offsets, sizes), targets[indices]
        ).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * grad**2
            weights[name] -= (
                learning_rate
                * first_moment[name]
                / (np.sqrt(second_moment[name]) + 1e-6)
            )
    return model


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase texts, pad each side with a space, and return the bytes with start and end offsets."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    return np.pad(data, (0, WINDOW_BYTES)), offsets[:-1], offsets[1:]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    windows = sliding_window_view(data, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= sizes[:, None]] = _PADDING_BYTE
    return windows


def _filter_mask() -> np.ndarray:
    positions = np.repeat(np.arange(_MAX_FILTER_WIDTH), EMBEDDING_SIZE)
    return positions[:, None] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
