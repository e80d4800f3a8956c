"""Language of whole texts, by a small convolutional network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Texts per language that the network learns from, and windows taken evenly from each.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 1000, 6
#: Bytes in a window, and numbers that stand for a byte.
WINDOW, EMBEDDING = 128, 8
#: Widths of the filters in bytes, and filters of each width.
WIDTHS, FILTERS = (2, 3, 5), 8
#: Training steps and windows in each.
STEPS, BATCH = 800, 128
#: Windows that pass through the network together.
TOGETHER = 64
UNKNOWN = "und"

_WIDEST = max(WIDTHS)


@dataclass
class Network:
    """A trained network; ``languages`` names its outputs."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def strips(self, windows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the widest filter at each place: window, place, number."""
        embedded = np.take(self.embedding, windows, axis=0).reshape(len(windows), -1)
        strips = np.lib.stride_tricks.sliding_window_view(embedded, _WIDEST * EMBEDDING, axis=1)
        return strips[:, ::EMBEDDING]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """How likely each language is for each window."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), TOGETHER):
            strips = self.strips(windows[at:at + TOGETHER])
            n, places, size = strips.shape
            pooled = (self.filters.T @ strips.reshape(-1, size).T).reshape(-1, n, places).max(axis=2).T
            out[at:at + n] = _softmax(np.maximum(pooled + self.bias, 0) @ self.output + self.output_bias)
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(text: str) -> np.ndarray:
    """All windows of a text in lower case; the last is filled with zeros.

    Neighbours overlap by one byte less than the widest filter, so each run of
    bytes that a filter can see lies whole in some window.
    """
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    step = WINDOW - _WIDEST + 1
    count = max(1, -(-len(raw) // step))
    padded = np.zeros((count - 1) * step + WINDOW, np.uint8)
    padded[:len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> Network:
    """Fit a network by Adam; the same input gives the same network.

    Each language is drawn equally often.  Half of the windows are cut short at
    random, so that short texts are known too.
    """
    rng = np.random.default_rng(seed)
    wide = np.arange(_WIDEST * EMBEDDING)[:, None]
    mask = np.concatenate([np.repeat(wide < w * EMBEDDING, FILTERS, axis=1) for w in WIDTHS], axis=1).astype(np.float32)
    total, classes = FILTERS * len(WIDTHS), len(languages)
    net = Network(languages, *(np.float32(x) for x in (
        rng.normal(0, 1, (256, EMBEDDING)), rng.normal(0, 0.2, mask.shape) * mask, np.zeros(total),
        rng.normal(0, 0.2, (total, classes)), np.zeros(classes))))
    weights = [net.embedding, net.filters, net.bias, net.output, net.output_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    members = [np.flatnonzero(labels == k) for k in range(classes)]
    numbers, spots = np.arange(BATCH)[:, None], np.arange(_WIDEST)
    for step in range(1, STEPS + 1):
        wanted = rng.integers(0, classes, BATCH)
        chosen = windows[[members[k][rng.integers(len(members[k]))] for k in wanted]]
        size = np.where(rng.random(BATCH) < 0.5, rng.integers(4, WINDOW, BATCH), WINDOW)
        chosen = chosen * (np.arange(WINDOW) < size[:, None])
        # Forward: the place where each filter answers most decides.
        strips = net.strips(chosen)
        answers = (strips.reshape(-1, strips.shape[2]) @ net.filters).reshape(BATCH, -1, total)
        best = answers.argmax(axis=1)
        pooled = np.take_along_axis(answers, best[:, None], axis=1)[:, 0] + net.bias
        active = np.maximum(pooled, 0)
        error = _softmax(active @ net.output + net.output_bias)
        error[np.arange(BATCH), wanted] -= 1
        error /= BATCH
        # Backward: only those places are answerable.
        back = (error @ net.output.T) * (pooled > 0)
        seen = strips[numbers, best]
        embedding = np.zeros_like(net.embedding)
        np.add.at(embedding, chosen[numbers[..., None], best[..., None] + spots],
                  (back[..., None] * net.filters.T).reshape(BATCH, total, _WIDEST, EMBEDDING))
        slopes = [embedding, np.einsum("bf,bfk->kf", back, seen) * mask, back.sum(axis=0), active.T @ error, error.sum(axis=0)]
        rate = 0.01 * (1 - step / (STEPS + 1))
        for weight, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, rows = [], []
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            windows = cut_windows(text)
            for at in np.unique(np.linspace(0, len(windows) - 1, SAMPLE_WINDOWS).astype(int)):
                labels.append(language)
                rows.append(windows[at].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(rows, pa.binary())], names=["lang", "window"])


def learn_languages(labelled: DataFrame) -> Network | None:
    """Train on ``text`` and ``lang`` of labelled documents; None if there are none.

    At most ``SAMPLE_TEXTS`` texts of each language are used, those whose
    ``doc_id`` hashes lowest, with ``SAMPLE_WINDOWS`` windows from each.  This
    bounds what the driver receives by the number of languages.  Rows without
    label or letters are left out.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("lang", "doc_id").withColumn("place", F.row_number().over(first))
              .filter(F.col("place") <= SAMPLE_TEXTS).select("lang", "doc_id").distinct())
    sample = (known.select("lang", "doc_id", "text").join(F.broadcast(chosen), ["lang", "doc_id"], "left_semi")
              .mapInArrow(_sampled, "lang string, window binary").orderBy("lang", "window").toArrow())
    if not len(sample):
        return None
    coded = sample["lang"].combine_chunks().dictionary_encode()
    windows = np.frombuffer(b"".join(sample["window"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return train(windows, coded.indices.to_numpy(), coded.dictionary.to_pylist())


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def predict_languages(documents: DataFrame, network: Network | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each document, from its whole ``text``.

    The text is cut into windows; each has a say by its number of bytes.  The
    score is the mean probability of the predicted language.  Of equal scores
    the first language by name wins.  A text that is null or has no letter is
    ``und`` with score 0, as is every text if nothing was learned.  No other
    column is looked at; columns of these two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net = shared.value
        for texts in batches:
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            told = [i for i, text in enumerate(texts) if net and _has_letter(text)]
            if told:
                windows = [cut_windows(texts.iloc[i]) for i in told]
                begins = np.cumsum([0, *map(len, windows)])[:-1]
                together = np.concatenate(windows)
                sizes = np.count_nonzero(together, axis=1)[:, None]
                votes = np.add.reduceat(net.probabilities(together) * sizes, begins, dtype=np.float64)
                votes /= np.add.reduceat(sizes, begins)
                names[told] = np.array(net.languages, object)[votes.argmax(axis=1)]
                scores[told] = np.minimum(votes.max(axis=1), 1)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    rest = [c for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    judged = documents.select(F.struct(*rest).alias("row"), judge("text").alias("judged"))
    return judged.select("row.*", "judged.*")
