"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of the lower-cased
text, each keeps its highest response, and a softmax layer turns those into
language probabilities. The network is trained in NumPy on a bounded sample of
labelled documents. A text's prediction is the mean over all of its windows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Mean probability of being garbage from which a text has no language; clean texts stay far below it.
GARBAGE = 0.8
#: Bytes of a window, filter widths and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
#: Labelled documents of each language and windows of each document that training takes at most.
DOCUMENTS_PER_LANGUAGE, WINDOWS_PER_DOCUMENT = 400, 6
EPOCHS, BATCH, LEARNING_RATE = 10, 256, 0.01


def windows_of(text: str, window: int = WINDOW) -> bytes:
    """The lower-cased UTF-8 bytes of a text, filled up with zeros to whole windows."""
    data = text.lower().encode()
    return data + bytes(-len(data) % window)


@dataclass
class LanguageModel:
    """Languages in order, filter weights by width (place, byte, filter), output weights and bias."""

    languages: list[str]
    filters: list = field(default_factory=list)
    output: object = None
    bias: object = None

    def probabilities(self, windows):
        """Language probabilities of each row of bytes."""
        import numpy as np

        pairs, third, last = self._tables
        out = np.empty((len(windows), len(self.languages)))
        for i in range(0, len(windows), 64):
            text = np.concatenate([windows[i : i + 64], np.zeros((len(windows[i : i + 64]), 4), np.uint8)], axis=1)
            pair = text[:, :-1].astype(np.int64) << 8 | text[:, 1:]
            n = windows.shape[1]
            responses = pairs[pair[:, :n]]
            responses[:, :, FILTERS : 2 * FILTERS] += third[text[:, 2 : n + 2]]
            responses[:, :, 2 * FILTERS :] += last[pair[:, 2 : n + 2]]
            out[i : i + 64] = _softmax(np.maximum(responses.max(axis=1), 0) @ self.output + self.bias)
        return out

    @functools.cached_property
    def _tables(self):
        """Filter weights summed for each pair of bytes, so that a place takes three look-ups."""
        two, three, four = self.filters

        def pair(a, b):
            return (a[:, None] + b[None, :]).reshape(1 << 16, -1)

        import numpy as np

        first = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], axis=1)
        return first, three[2], pair(four[2], four[3])


def _softmax(logits):
    import numpy as np

    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(windows, labels, languages: list[str], seed: int = 0) -> LanguageModel:
    """Train on rows of bytes and the places of their languages in ``languages``, with Adam.

    Half of the windows of each batch are cut short at random, as short texts are.
    """
    import numpy as np

    rng = np.random.default_rng(seed)
    shapes = [(w, 256, FILTERS) for w in WIDTHS] + [(len(WIDTHS) * FILTERS, len(languages)), (len(languages),)]
    weights = [rng.normal(0, 0.1, s).astype(np.float32) for s in shapes]
    moment, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for rows in np.array_split(order, -(-len(order) // BATCH)):
            text, n = windows[rows].copy(), windows.shape[1]
            short = np.where(rng.random(len(rows)) < 0.5, rng.integers(4, n + 1, len(rows)), n)
            text[np.arange(n) >= short[:, None]] = 0
            text = np.concatenate([text, np.zeros((len(rows), 4), np.uint8)], axis=1)
            top, place = [], []
            for w, f in zip(WIDTHS, weights):
                response = sum(f[j][text[:, j : j + n]] for j in range(w))
                place.append(response.argmax(axis=1))
                top.append(np.take_along_axis(response, place[-1][:, None], axis=1)[:, 0])
            top = np.concatenate(top, axis=1)
            error = _softmax(np.maximum(top, 0) @ weights[-2] + weights[-1])
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ weights[-2].T) * (top > 0)
            slopes = []
            for k, w in enumerate(WIDTHS):
                part, filters = back[:, k * FILTERS : (k + 1) * FILTERS], np.arange(FILTERS)
                slope = np.zeros(shapes[k], np.float32)
                for j in range(w):
                    seen = np.take_along_axis(text, place[k] + j, axis=1).astype(np.int64)
                    slope[j] = np.bincount((seen * FILTERS + filters).ravel(), part.ravel(), 256 * FILTERS).reshape(256, FILTERS)
                slopes.append(slope)
            slopes += [np.maximum(top, 0).T @ error, error.sum(axis=0)]
            step += 1
            for i, slope in enumerate(slopes):
                moment[i] = 0.9 * moment[i] + 0.1 * slope
                spread[i] = 0.999 * spread[i] + 0.001 * slope**2
                weights[i] -= LEARNING_RATE * (moment[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(languages, weights[:3], weights[-2], weights[-1])


def garbled(windows, seed: int = 1):
    """Windows without language: the letters of each word of the given ones replaced by others, or all of a window by random signs."""
    import numpy as np

    rng, out = np.random.default_rng(seed), windows.copy()
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)
    signs = np.concatenate([letters, letters, np.frombuffer(b"0123456789+/", np.uint8)])  # as lower-cased encoded data
    for i, alphabet in enumerate((letters, signs, signs[46:58])):
        part = out[i::3]
        replaced = part > (0x20 if i == 0 else 0)
        part[replaced] = rng.choice(alphabet, int(replaced.sum()))
    return out


def train_languages(
    df: DataFrame, key: str, text: str, language: str, documents: int = DOCUMENTS_PER_LANGUAGE, garbage: bool = False
) -> LanguageModel:
    """Fit a model on at most ``documents`` documents of each language of ``df``.

    Which ones are taken depends on a hash of their key. Rows whose text or
    language is null teach nothing; without any other row the model knows no language. With
    ``garbage`` it also learns random letters and encoded data, as the language ``und``.
    """
    import numpy as np

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("key"), "key")
    taken = rows.where("language IS NOT NULL AND text IS NOT NULL").select("key", "language")
    taken = taken.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= documents)

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            windows, labels = [], []
            for t, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = windows_of(t)
                count = len(data) // WINDOW
                step = max(1, count // WINDOWS_PER_DOCUMENT)
                for i in range(0, count, step)[:WINDOWS_PER_DOCUMENT]:
                    windows.append(data[i * WINDOW : (i + 1) * WINDOW])
                    labels.append(label)
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(labels, pa.string())], names=["w", "l"])

    # at most ``documents`` small rows of each language, so the broadcast is bounded
    sample = rows.join(F.broadcast(taken.select("key", "language").distinct()), ["key", "language"])
    sample = sample.where("text IS NOT NULL").select("text", "language").mapInArrow(cut, "w binary, l string")
    found = sorted((r.l, bytes(r.w)) for r in sample.collect())
    if not found:
        return LanguageModel([])
    languages = sorted({label for label, _ in found})
    windows = np.frombuffer(b"".join(w for _, w in found), np.uint8).reshape(-1, WINDOW)
    labels = np.array([languages.index(label) for label, _ in found])
    if garbage:
        noise = garbled(windows[::2])
        windows, labels = np.concatenate([windows, noise]), np.concatenate([labels, np.full(len(noise), len(languages))])
        languages = [*languages, UNKNOWN]
    return fit(windows, labels, languages)


def identify_language(df: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``row`` (the input row as a struct), ``language`` and ``score``, the mean
    probability of that language over the text's windows. A text that is null or has no letter is ``und`` with
    score 0, as is every text if the model knows no language, and garbage if the model learned to tell it. Rows stay as they are and as many as they are.
    """
    parts = (model.languages, model.filters, model.output, model.bias)

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        net = LanguageModel(*parts)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            known = [bool(net.languages) and any(map(str.isalpha, t)) for t in texts]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            group, size = [], 0
            for r in [r for r, k in enumerate(known) if k] + [None]:
                if group and (r is None or size > 1 << 21):
                    data = [windows_of(texts[g]) for g in group]
                    counts = np.array([len(d) // WINDOW for d in data])
                    p = net.probabilities(np.frombuffer(b"".join(data), np.uint8).reshape(-1, WINDOW))
                    filled = np.full(len(p), float(WINDOW))  # the last window of a text counts by its bytes
                    filled[np.cumsum(counts) - 1] = [len(d.rstrip(b"\0")) - WINDOW * (len(d) // WINDOW - 1) for d in data]
                    p = p * np.maximum(filled, 1)[:, None]
                    mean = np.add.reduceat(p, np.cumsum(counts) - counts, axis=0)
                    mean /= mean.sum(axis=1, keepdims=True)
                    for g, m in zip(group, mean):
                        if net.languages[-1] == UNKNOWN:
                            *m, garbage = m
                            if garbage >= GARBAGE:
                                continue
                        best = int(np.argmax(m))
                        names[g], scores[g] = net.languages[best], min(1.0, m[best])
                    group, size = [], 0
                if r is not None:
                    group.append(r)
                    size += len(texts[r])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names), pa.array(scores)], names=["row", "language", "score"]
            )

    rows = df.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"row {df.schema.simpleString()}, language string, score double")
