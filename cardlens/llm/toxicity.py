"""Toxicity scores from a small recurrent network over all windows of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import hashing
from cardlens.session import ship_package

#: Words in a window and between the starts of neighbouring windows.
WINDOW, STEP = 32, 16
#: Rows of the word and character embeddings, their width, and units of the recurrent layer in each direction.
WORD_ROWS, CHAR_ROWS, WIDTH, UNITS = 1 << 14, 1 << 12, 8, 12


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def text_inputs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Network inputs of runs of whole texts.

    Yields the number of texts, the text of each word, its embedding row,
    the embedding rows of all its character pairs (a word's boundary counts
    as a character) and where each word's pairs begin.
    """
    for low, high, data, offsets in hashing.text_blocks(column):
        data = hashing.LOWER[data]
        starts, ends, text = hashing.word_spans(data, offsets, hashing.ALPHANUMERIC)
        words = (hashing.span_hashes(data, starts, ends) % np.uint64(WORD_ROWS)).astype(np.int32)
        lengths = ends - starts + 1
        firsts = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(starts - firsts, lengths)
        inside = np.append(data, 0).astype(np.uint32)
        left, right = inside[at - 1], inside[at]
        left[firsts] = 0
        right[firsts + lengths - 1] = 0
        yield high - low, text, words, ((left * 257 + right) * 2654435761 >> 7) % CHAR_ROWS, firsts


def windows_of(text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of overlapping windows that cover every word; a text without words has one empty window."""
    counts = np.bincount(text, minlength=n_texts)
    each = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
    owner = np.repeat(np.arange(n_texts), each)
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    return (np.cumsum(counts) - counts)[owner] + nth * STEP, owner


class ToxicityNetwork:
    """Word and character embeddings, a gated recurrent layer in both directions, attention pooling and a logistic output."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        make = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"word": make(WORD_ROWS, WIDTH, scale=0.1), "char": make(CHAR_ROWS, WIDTH, scale=0.1)}
        for way in "fb":
            self.p |= {f"in_{way}": make(2 * WIDTH, 3 * UNITS, scale=0.3), f"own_{way}": make(UNITS, 3 * UNITS, scale=0.2),
                       f"bias_{way}": np.zeros(3 * UNITS, np.float32)}
        self.p |= {"look": make(2 * UNITS, scale=0.3), "out": make(2 * UNITS, scale=0.3), "base": np.zeros(1, np.float32)}

    def inputs(self, words: np.ndarray, pairs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """One vector for each word: its own embedding and the mean of its character pairs'."""
        if not len(words):
            return np.zeros((0, 2 * WIDTH), np.float32)
        counts = np.diff(np.append(firsts, len(pairs)))[:, None].astype(np.float32)
        chars = np.add.reduceat(self.p["char"][pairs], firsts, axis=0) / counts
        return np.concatenate([self.p["word"][words], 3 * chars], axis=1)

    def _gates(self, x: np.ndarray, way: str, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States after every word; ``x`` has the axes word, window, value."""
        own, h = self.p[f"own_{way}"], np.zeros((x.shape[1], UNITS), np.float32)
        fed = x @ self.p[f"in_{way}"] + self.p[f"bias_{way}"]
        states, saved = np.empty((*x.shape[:2], UNITS), np.float32), []
        for t in (range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)):
            back = h @ own
            zr = _sigmoid(fed[t, :, :2 * UNITS] + back[:, :2 * UNITS])
            z, r = zr[:, :UNITS], zr[:, UNITS:]
            new = np.tanh(fed[t, :, 2 * UNITS:] + r * back[:, 2 * UNITS:])
            keep = mask[t]
            saved.append((t, h, z, r, new, back[:, 2 * UNITS:], keep))
            h = h + keep * (1 - z) * (new - h)
            states[t] = h
        return states, saved

    def forward(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logit of each window."""
        ahead, saved_f = self._gates(x, "f", mask)
        behind, saved_b = self._gates(x, "b", mask)
        both = np.concatenate([ahead, behind], axis=2)
        weight = np.exp(np.clip(both @ self.p["look"], -30, 30)) * mask[:, :, 0]
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = (weight[:, :, None] * both).sum(axis=0)
        return pooled @ self.p["out"] + self.p["base"], (both, weight, pooled, saved_f, saved_b)

    def gradients(self, x: np.ndarray, mask: np.ndarray, error: np.ndarray, kept: tuple) -> tuple[dict, np.ndarray]:
        """Gradients of the parameters and of ``x``, given the loss's derivative by each window's logit."""
        both, weight, pooled, saved_f, saved_b = kept
        d_pooled = error[:, None] * self.p["out"]
        by_weight = (both * d_pooled).sum(axis=2)
        d_look = weight * (by_weight - (weight * by_weight).sum(axis=0))
        d_both = weight[:, :, None] * d_pooled + d_look[:, :, None] * self.p["look"]
        g = {"out": error @ pooled, "base": error.sum(keepdims=True), "look": np.einsum("twu,tw->u", both, d_look)}
        d_x = np.zeros_like(x)
        for way, saved, d_states in (("f", saved_f, d_both[:, :, :UNITS]), ("b", saved_b, d_both[:, :, UNITS:])):
            own, d_own, carry = self.p[f"own_{way}"], np.zeros_like(self.p[f"own_{way}"]), 0
            d_fed = np.zeros((*x.shape[:2], 3 * UNITS), np.float32)
            for t, h, z, r, new, back, keep in reversed(saved):
                d_h = d_states[t] + carry
                d_new = d_h * keep * (1 - z) * (1 - new * new)
                d_z = -d_h * keep * (new - h) * z * (1 - z)
                d_r = d_new * back * r * (1 - r)
                d_fed[t] = np.concatenate([d_z, d_r, d_new], axis=1)
                d_back = np.concatenate([d_z, d_r, d_new * r], axis=1)
                d_own += h.T @ d_back
                carry = d_h * (1 - keep * (1 - z)) + d_back @ own.T
            g |= {f"own_{way}": d_own, f"in_{way}": np.einsum("twi,two->io", x, d_fed), f"bias_{way}": d_fed.sum(axis=(0, 1))}
            d_x += d_fed @ self.p[f"in_{way}"].T
        return g, d_x

    def window_logits(self, vectors: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), np.float32)
        for low in range(0, len(starts), 2048):
            x, mask = gather(vectors, starts[low:low + 2048], ends[low:low + 2048])[:2]
            out[low:low + 2048] = self.forward(x, mask)[0]
        return out


def gather(vectors: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs of windows with the axes word, window, value, their mask, and the word numbers."""
    at = starts + np.arange(WINDOW)[:, None]
    mask = (at < ends)[:, :, None].astype(np.float32)
    at = np.minimum(at, max(len(vectors) - 1, 0))
    x = vectors[at] * mask if len(vectors) else np.zeros((*at.shape, 2 * WIDTH), np.float32)
    return x, mask, at


class ToxicityModel:
    """A trained network with the line that turns a text's highest window logit into a probability."""

    def __init__(self, network: ToxicityNetwork, slope: float = 1.0, shift: float = 0.0):
        self.network, self.slope, self.shift = network, slope, shift

    def highest(self, column: pa.Array) -> np.ndarray:
        """The highest logit of each text's windows."""
        found = []
        for n, text, words, pairs, firsts in text_inputs(column):
            starts, owner = windows_of(text, n)
            ends = np.cumsum(np.bincount(text, minlength=n))[owner]
            logits = self.network.window_logits(self.network.inputs(words, pairs, firsts), starts, ends)
            found.append(np.maximum.reduceat(logits, np.searchsorted(owner, np.arange(n))))
        return np.concatenate(found) if found else np.zeros(0, np.float32)

    def scores(self, column: pa.Array) -> np.ndarray:
        return _sigmoid(self.slope * self.highest(column).astype(np.float64) + self.shift)


def train_toxicity(texts: list[str], toxic: list[int], rounds: int = 8, rate: float = 0.01, seed: int = 3) -> ToxicityModel:
    """Fit the network on labelled texts.

    Only a whole text is labelled, though a few words may decide.  In the
    first rounds each text stands for itself by a random window, later by
    the window that the network finds most toxic.  At the end the highest
    logits are calibrated to probabilities.
    """
    network, rng = ToxicityNetwork(), np.random.default_rng(seed)
    parts, owners, limits, words_before, texts_before = [], [], [], 0, 0
    words, pairs, firsts, pairs_before = [], [], [], 0
    for n, text, w, p, f in text_inputs(pa.array(texts, pa.string())):
        starts, owner = windows_of(text, n)
        parts.append(starts + words_before)
        limits.append(np.cumsum(np.bincount(text, minlength=n))[owner] + words_before)
        owners.append(owner + texts_before)
        words.append(w)
        pairs.append(p)
        firsts.append(f + pairs_before)
        words_before, texts_before, pairs_before = words_before + len(w), texts_before + n, pairs_before + len(p)
    if not words_before or len(set(toxic)) < 2:
        return ToxicityModel(network, 0.0, float(np.log((sum(toxic) + 0.5) / (len(toxic) - sum(toxic) + 0.5))))
    starts, ends, owner = map(np.concatenate, (parts, limits, owners))
    words, pairs, firsts = map(np.concatenate, (words, pairs, firsts))
    bounds = np.append(firsts, len(pairs))
    label = np.array(toxic, np.float32)
    first = np.searchsorted(owner, np.arange(len(texts)))
    each = np.diff(np.append(first, len(owner)))
    share = label.mean()
    weight = np.where(label == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    steps = 0
    for epoch in range(rounds):
        if epoch < 3:
            chosen = np.concatenate([first + (rng.random(len(first)) * each).astype(int) for _ in range(4)])
        else:
            logits = network.window_logits(network.inputs(words, pairs, firsts), starts, ends)
            order = np.lexsort((-logits, owner))
            chosen = np.concatenate([order[first], first + (rng.random(len(first)) * each).astype(int)])
            chosen = chosen[(label[owner[chosen]] == 0) | (np.arange(len(chosen)) < len(first))]
        for batch in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 128)):
            at = np.minimum(starts[batch] + np.arange(WINDOW)[:, None], words_before - 1)
            used = np.unique(at)
            chars = np.concatenate([pairs[bounds[i]:bounds[i + 1]] for i in used])
            counts = bounds[used + 1] - bounds[used]
            vectors = network.inputs(words[used], chars, np.cumsum(counts) - counts)
            mask = (starts[batch] + np.arange(WINDOW)[:, None] < ends[batch])[:, :, None].astype(np.float32)
            place = np.searchsorted(used, at)
            x = vectors[place] * mask
            logit, kept = network.forward(x, mask)
            error = (_sigmoid(logit) - label[owner[batch]]) * weight[owner[batch]] / len(batch)
            g, d_x = network.gradients(x, mask, error.astype(np.float32), kept)
            d_vectors = np.zeros_like(vectors)
            np.add.at(d_vectors, place, d_x * mask)
            g["word"], g["char"] = np.zeros_like(network.p["word"]), np.zeros_like(network.p["char"])
            np.add.at(g["word"], words[used], d_vectors[:, :WIDTH])
            np.add.at(g["char"], chars, np.repeat(3 * d_vectors[:, WIDTH:] / counts[:, None], counts, axis=0))
            steps += 1
            for k, v in network.p.items():
                mean, square = moments[k]
                mean += 0.1 * (g[k] - mean)
                square += 0.001 * (g[k] ** 2 - square)
                v -= rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.999 ** steps)) + 1e-8)
    logits = network.window_logits(network.inputs(words, pairs, firsts), starts, ends)
    return ToxicityModel(network, *_calibrate(np.maximum.reduceat(logits, first).astype(float), label))


def _calibrate(logits: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic line through the logits, by Newton's method with a slight pull to a flat line."""
    x = np.stack([logits, np.ones_like(logits)], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ line)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        line -= np.clip(np.linalg.solve(hessian, x.T @ (p - label) + 0.1 * line), -2, 2)
    return float(line[0]), float(line[1])


def training_sample(docs: DataFrame, labels: DataFrame, most: int = 3000, longest: int = 5000) -> tuple[list[str], list[int]]:
    """At most ``most`` labelled texts of up to ``longest`` characters, half of them toxic if there are enough.

    Only fitting uses this bounded sample; it is chosen by a hash of doc_id, so it is the same in every run.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = None
    for value in (0, 1):
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2)
        drawn = part if drawn is None else drawn.union(part)
    rows = (docs.select("doc_id", "text").where(F.char_length("text") <= longest).join(F.broadcast(drawn), "doc_id")
            .dropDuplicates(["doc_id"]).sort("doc_id").select("text", "toxic").limit(most).collect())
    return [r["text"] for r in rows], [int(r["toxic"]) for r in rows]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row: the most toxic of all overlapping windows of its whole text decides.

    Null and empty texts are scored as one window without words.  Repeated rows get the same score.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")), pa.float64())],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of the held-out quarter."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read("documents")
    model = train_toxicity(*training_sample(docs, read("labels").where(~held_out)))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"))
