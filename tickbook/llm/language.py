"""Language identification with a small byte convolution network, trained and applied in numpy.

A text is read in windows of fixed length. Filters two, three and four bytes wide slide over each
window; the largest answer of each filter, cut off at zero, feeds a softmax over the languages. A
text's prediction averages those of all its windows. Convolutions over bytes are sums of table rows,
so applying the network is table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbook.llm.words import text_buffers

WINDOW, FILTERS, CODES = 256, 16, 64
#: Windows that are worked through at once.
AT_ONCE = 64
UNKNOWN = "und"


def _codes() -> np.ndarray:
    """A byte's code: 0 for ASCII other than letters, 1 to 26 for letters in either case, then the bytes of other characters."""
    code = np.zeros(256, np.uint8)
    for first in (65, 97):
        code[first : first + 26] = np.arange(1, 27)
    code[128:] = 27 + np.arange(128) % 37
    return code


CODE = _codes()


@dataclass
class Network:
    """tables: by filter width, a row of answers for each place and code; out, bias: the softmax layer."""

    languages: list[str]
    tables: dict[int, np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def answers(self, codes: np.ndarray) -> np.ndarray:
        """Each filter's answer at each place of each window: (windows, places, filters)."""
        pair = codes[:, :-1].astype(np.int32) * CODES + codes[:, 1:]
        n, two = WINDOW - 3, self._pairs()
        both = np.take(two[0], pair[:, :n], axis=0)
        both[..., FILTERS : 2 * FILTERS] += np.take(self.tables[3][2], codes[:, 2 : 2 + n], axis=0)
        both[..., 2 * FILTERS :] += np.take(two[1], pair[:, 2 : 2 + n], axis=0)
        return both

    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The first two places of all widths, and the last two of width four, by pair of codes."""
        t = self.tables
        of = lambda a, b: (a[:, None] + b[None, :]).reshape(CODES * CODES, FILTERS)
        return np.concatenate([of(t[w][0], t[w][1]) for w in (2, 3, 4)], axis=1), of(t[4][2], t[4][3])

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        return _softmax(np.maximum(self.answers(codes).max(axis=1), 0) @ self.out + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _windows(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window of every text, and the text it is from; windows overlap by the widest filter."""
    length = np.diff(at)
    n = np.maximum(1, -(-(length - 3) // (WINDOW - 3)))
    text = np.repeat(np.arange(len(length)), n)
    return at[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * (WINDOW - 3), text


def _read(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The codes of windows, 0 beyond a text's end."""
    place = starts[:, None] + np.arange(WINDOW)
    inside = place < ends[:, None]
    return np.where(inside, CODE[raw[np.where(inside, place, 0)]] if len(raw) else 0, 0).astype(np.uint8)


def fit(texts: list[str], labels: list[str], steps: int = 400, batch: int = 128, rate: float = 0.02, seed: int = 0) -> Network:
    """A network fitted to labelled texts by Adam; only the places where filters answer most get a gradient."""
    languages = sorted(set(labels))
    draw = np.random.default_rng(seed)
    net = Network(languages, {w: draw.normal(0, 0.3, (w, CODES, FILTERS)).astype(np.float32) for w in (2, 3, 4)}, draw.normal(0, 0.3, (3 * FILTERS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return net
    raw, at = text_buffers(pa.array(texts, pa.string()))
    starts, of = _windows(raw, at)
    target = np.array([languages.index(x) for x in labels])[of]
    by_language, count = np.argsort(target, kind="stable"), np.bincount(target)
    first_of = np.cumsum(count) - count
    weights = [*net.tables.values(), net.out, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        lang = draw.integers(0, len(languages), batch)  # rare languages as often as others
        pick = by_language[first_of[lang] + draw.integers(0, count[lang])]
        codes = _read(raw, starts[pick], at[of[pick] + 1])
        answers = net.answers(codes)
        place = answers.argmax(axis=1)
        top = np.take_along_axis(answers, place[:, None], axis=1)[:, 0]
        hidden = np.maximum(top, 0)
        error = _softmax(hidden @ net.out + net.bias)
        error[np.arange(batch), target[pick]] -= 1
        error /= batch
        back = (error @ net.out.T) * (top > 0)
        grads = []
        for i, (width, table) in enumerate(net.tables.items()):
            grad, own = np.zeros_like(table), slice(i * FILTERS, (i + 1) * FILTERS)
            for k in range(width):
                np.add.at(grad[k], (np.take_along_axis(codes, place[:, own] + k, axis=1), np.arange(FILTERS)[None, :]), back[:, own])
            grads.append(grad)
        for w, g, m, v in zip(weights, [*grads, hidden.T @ error, error.sum(axis=0)], first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def _shares(counts: list[int], most: int) -> list[int]:
    """How many of each count to take, `most` in all: small counts whole, the others alike; one of each at least."""
    out, left = [0] * len(counts), most
    for done, i in enumerate(sorted(range(len(counts)), key=counts.__getitem__)):
        out[i] = min(counts[i], left // (len(counts) - done))
        left -= out[i]
    return out


def labelled_sample(labelled: DataFrame, most: int = 6000, length: int = 1000) -> list[tuple[str, str]]:
    """At most `most` passages (text, lang) of at most `length` characters, one from a drawn place of each drawn row.

    Languages share them evenly; one with fewer rows gives all. Of more than `most` languages, the most frequent ones count.
    """
    rows = labelled.where("lang is not null and text is not null")
    counts = [tuple(r) for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most).collect()]
    if not counts:
        return []
    # more than needed are drawn first, so that ordering them by language takes few rows
    parts = [(lang, n, min(1.0, (2 * n + 20) / count)) for (lang, count), n in zip(counts, _shares([c for _, c in counts], most), strict=True)]
    parts = labelled.sparkSession.createDataFrame(parts, "language string, wanted long, share double")
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(1)), F.lit(1 << 30))
    start = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(F.length("text") - length, F.lit(0)) + 1) + 1
    drawn = rows.select("doc_id", "lang", draw.alias("draw"), F.substring("text", start.cast("int"), F.lit(length)).alias("passage"))
    drawn = drawn.join(F.broadcast(parts), F.col("lang") == F.col("language")).where(F.col("draw") < F.col("share") * (1 << 30))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id", "passage"))
    taken = drawn.withColumn("place", place).where("place <= wanted").orderBy("doc_id", "lang", "passage")
    return [tuple(r) for r in taken.select("passage", "lang").collect()]


def _predict(net: Network):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts, letter = batch.columns
            raw, at = text_buffers(texts)
            starts, text = _windows(raw, at)
            total = np.zeros((len(at) - 1, len(net.languages)))
            for lo in range(0, len(starts) if net.languages else 0, AT_ONCE):
                part = text[lo : lo + AT_ONCE]
                np.add.at(total, part, net.chances(_read(raw, starts[lo : lo + AT_ONCE], at[part + 1])))
            mean = total / np.bincount(text, minlength=len(total))[:, None]
            known = np.asarray(pc.fill_null(letter, False)) & bool(net.languages)
            best = mean.argmax(axis=1) if net.languages else np.zeros(len(mean), int)
            named = pa.array([net.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)], pa.string())
            score = pa.array(np.where(known, mean.max(axis=1, initial=0), 0.0))
            yield pa.RecordBatch.from_arrays([*kept, named, score], [*batch.schema.names[:-2], "lang_pred", "score"])

    return of


def predict_language(docs: DataFrame, net: Network, keep: list[str]) -> DataFrame:
    """Columns `keep` of docs with lang_pred and score, the mean probability over all windows of the whole text.

    A null text, an empty one or one without a letter is `und` with score 0. The text alone decides.
    """
    text = F.coalesce("text", F.lit(""))
    schema = StructType([*docs.select(*keep).schema]).add("lang_pred", "string").add("score", "double")
    return docs.select(*keep, text.alias("_text"), text.rlike(r"\p{L}").alias("_letter")).mapInArrow(_predict(net), schema)
