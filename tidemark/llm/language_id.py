"""Language identification with a bidirectional gated recurrent network over bytes.

Two small recurrent layers read each stretch of text, one forwards and one
backwards. Together they give every byte position a probability for each
language, and a document's probabilities are the mean over all its positions.
The network is trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import map_batches, varied_sample
from tidemark.llm.textarrays import Block, blocks

WINDOW = 96
LANES = 2048
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place: logistic function of x."""
    np.multiply(x, np.float32(0.5), out=x)
    np.tanh(x, out=x)
    np.multiply(x, np.float32(0.5), out=x)
    return np.add(x, np.float32(0.5), out=x)


class Layer:
    """One gated recurrent layer. Arrays run features first, then lanes, so that each step works on long rows."""

    def __init__(self, hidden: int, seed: int):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {
            "input": draw.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32),
            "state": draw.normal(0, 1 / np.sqrt(hidden), (3 * hidden, hidden)).astype(np.float32),
        }

    def forward(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of shape (steps, hidden, lanes) for byte codes of shape (steps, lanes)."""
        h, (steps, lanes) = self.hidden, codes.shape
        by_code = np.ascontiguousarray(self.weights["input"].T)
        states = np.empty((steps, h, lanes), np.float32)
        state = np.zeros((h, lanes), np.float32)
        entry, carried = np.empty((3 * h, lanes), np.float32), np.empty((3 * h, lanes), np.float32)
        for t in range(steps):
            np.copyto(entry, np.take(by_code, codes[t], axis=0, mode="clip").T)
            np.matmul(self.weights["state"], state, out=carried)
            gates = _sigmoid(entry[: 2 * h] + carried[: 2 * h])
            update, reset = gates[:h], gates[h:]
            fresh = reset * carried[2 * h :]
            fresh += entry[2 * h :]
            np.tanh(fresh, out=fresh)
            if keep is not None:
                keep.append((state, update, reset, fresh, carried[2 * h :].copy()))
            np.subtract(state, fresh, out=states[t])
            states[t] *= update
            states[t] += fresh
            state = states[t]
        return states

    def backward(self, codes: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, given the gradient of every state."""
        h = self.hidden
        grads = {name: np.zeros_like(w) for name, w in self.weights.items()}
        later = np.zeros_like(slope[0])
        for t in range(len(codes) - 1, -1, -1):
            state, update, reset, fresh, carried = kept[t]
            total = slope[t] + later
            d_fresh = total * (1 - update) * (1 - fresh * fresh)
            d_update = total * (state - fresh) * update * (1 - update)
            d_reset = d_fresh * carried * reset * (1 - reset)
            d_entry = np.concatenate([d_update, d_reset, d_fresh])
            d_carried = np.concatenate([d_update, d_reset, d_fresh * reset])
            grads["state"] += d_carried @ state.T
            one_hot = np.zeros((codes.shape[1], 256), np.float32)
            one_hot[np.arange(codes.shape[1]), codes[t]] = 1
            grads["input"] += d_entry @ one_hot
            later = total * update + self.weights["state"].T @ d_carried
        return grads


@dataclass
class LanguageModel:
    """A trained network: its languages, a layer for each direction, and the output weights."""

    languages: list[str]
    ahead: Layer
    back: Layer
    output: dict[str, np.ndarray]

    def logits(self, codes: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Logits of shape (steps, languages, lanes), and the states behind them."""
        ahead = self.ahead.forward(codes, keep and keep[0])
        back = self.back.forward(codes[::-1], keep and keep[1])[::-1]
        states = np.concatenate([ahead, back], axis=1)
        return np.matmul(self.output["weights"], states) + self.output["bias"], states

    def score(self, block: Block) -> np.ndarray:
        """Mean probability of each language over all positions of each text, as (texts, languages)."""
        sizes = np.diff(block.offsets)
        windows = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(block.texts), windows)
        index = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = block.offsets[owner] + index * WINDOW
        length = np.minimum(WINDOW, block.offsets[owner + 1] - start)
        totals = np.zeros((block.texts, len(self.languages)))
        step = np.arange(WINDOW)[:, None]
        for lane in range(0, len(owner), LANES):
            at, size = start[lane : lane + LANES], length[lane : lane + LANES]
            inside = step < size
            codes = np.where(inside, block.data[np.minimum(at + step, len(block.data) - 1)], 0)
            logits, _ = self.logits(codes)
            np.exp(logits, out=logits)
            logits *= (inside / logits.sum(axis=1))[:, None, :]
            np.add.at(totals, owner[lane : lane + LANES], logits.sum(axis=0).T)
        return totals / np.maximum(sizes, 1)[:, None]


def train(texts: list[bytes], labels: list[str], hidden: int | None = None, steps: int = 400, lanes: int = 256,
          length: int = 48, rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Fit a network to labelled texts. Languages are drawn equally often, each time with a random stretch of a text.

    ``hidden`` is the number of units in each direction, by default two more than there are languages.
    """
    languages = sorted(set(labels))
    hidden = hidden or len(languages) + 2
    model = LanguageModel(languages, Layer(hidden, seed), Layer(hidden, seed + 1), {
        "weights": np.zeros((len(languages), 2 * hidden), np.float32), "bias": np.zeros((len(languages), 1), np.float32)})
    draw = np.random.default_rng(seed)
    by_language = [[t for t, own in zip(texts, labels) if own == language and t] for language in languages]
    groups = [(model.ahead.weights, {}), (model.back.weights, {}), (model.output, {})]
    for step in range(1, steps + 1):
        target = draw.integers(len(languages), size=lanes)
        codes = np.zeros((length, lanes), np.int64)
        for lane, language in enumerate(target):
            if own := by_language[language]:
                text = own[draw.integers(len(own))]
                first = draw.integers(max(1, len(text) - length + 1))
                piece = np.frombuffer(text[first : first + length], np.uint8)
                codes[: len(piece), lane] = piece
        kept: tuple[list, list] = ([], [])
        logits, states = model.logits(codes, kept)
        slope = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope /= slope.sum(axis=1, keepdims=True)
        slope[:, target, np.arange(lanes)] -= 1
        slope *= (codes > 0)[:, None, :] / np.float32(length * lanes)
        d_states = np.matmul(model.output["weights"].T, slope)
        grads = [
            model.ahead.backward(codes, kept[0], d_states[:, :hidden]),
            model.back.backward(codes[::-1], kept[1], d_states[::-1, hidden:]),
            {"weights": np.einsum("tcl,thl->ch", slope, states, optimize=True), "bias": slope.sum(axis=(0, 2))[:, None]},
        ]
        pace = np.float32(rate * min(1, 2 * (1 - step / (steps + 1))))
        for (weights, memory), grad in zip(groups, grads):
            for name, g in grad.items():  # Adam
                first_moment, second_moment = memory.get(name, (0, 0))
                first_moment, second_moment = 0.9 * first_moment + 0.1 * g, 0.99 * second_moment + 0.01 * g * g
                memory[name] = first_moment, second_moment
                scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
                weights[name] -= (pace * (first_moment / (1 - 0.9**step)) / scale).astype(np.float32)
    return model


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1000) -> LanguageModel | None:
    """Train on at most ``per_language`` different texts of every language, each of them whole.

    Rows without text or language are ignored. Without any other row there is no model.
    """
    text, lang = F.col(text_col), F.col(lang_col)
    rows = (labelled.filter(text.isNotNull() & lang.isNotNull() & text.rlike(r"\p{L}"))
            .select(text.alias("text"), lang.alias("label"), F.xxhash64(text).alias("order")))
    picked = varied_sample(rows, per_language).orderBy("order", "label").collect()
    return train([r["text"].encode() for r in picked], [r["label"] for r in picked]) if picked else None


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text",
             *carried: Column) -> DataFrame:
    """Predict the language of every whole text: ``doc_id, lang_pred, score``, and any ``carried`` columns.

    The score is the mean probability of the predicted language. A text that is
    null or has no letters is ``und`` with score 0, and so is every text when there
    is no model. Each input row gives one row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(text.alias("text"), text.rlike(r"\p{L}").alias("letters"), F.col(id_col).alias("doc_id"), *carried)
    fields = rows.drop("text", "letters").schema
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", lang_pred string, score double"

    def predict(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        letters = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        if model is None:
            scores, names = np.zeros((len(letters), 1)), [UNDETERMINED]
        else:
            scores, names = np.concatenate([model.score(b) for b in blocks(batch.column(0))]), model.languages
        best = scores.argmax(axis=1)
        languages = np.where(letters, np.array(names, object)[best], UNDETERMINED)
        certainty = np.where(letters, np.minimum(scores[np.arange(len(best)), best], 1.0), 0.0)
        yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(languages, pa.string()), pa.array(certainty)],
                                         names=[*batch.schema.names[2:], "lang_pred", "score"])

    return map_batches(rows, predict, schema)


def language_id(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = learn_languages(docs.filter(~held_out))
    return identify(docs, model, "doc_id", "text", held_out.alias("held_out")).select("doc_id", "held_out", "lang_pred", "score")
