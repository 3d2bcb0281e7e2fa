"""How likely texts are, by a small recurrent language model.

Tokens are lower-case words and an end after each text.  A gated recurrent unit
reads them in order and predicts the next one in three steps: its class, its group
within the class, then the word within the group.  The most frequent words have groups
of their own kind; all others fall into groups by their last letter, in which words are as
likely as their counts in the whole corpus say.  So the model gives every word
of the corpus a probability, while its size stays fixed.

Counts cover all training documents, and so do the network's weights.  They are learned by
truncated backpropagation: a small sample gives all tasks the same start, then each task
learns from all its documents, and the tasks' weights are averaged.  Scoring runs through whole
texts in windows and carries the state from one window to the next.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentryline.llm.texts import map_texts, sample_rows
from sentryline.session import checkpoint_root

END = b""           # the token after a text; no word is empty
GROUPS, MEMBERS = 64, 32
WORDS = GROUPS * MEMBERS
ENDINGS = 32        # groups of the other words, by their last byte
TOGETHER = 8        # groups in a class
CLASSES = (GROUPS + ENDINGS) // TOGETHER
HIDDEN = 32
HEAD = 50_000       # words whose counts every task knows; the others' are joined
STREAMS = 512       # texts that are read side by side
WINDOW = 32
BLOCK = 16_384      # weights that are changed at once, so that they stay in the processor's cache
PIECES = 64         # in which weights are averaged


def tokens(text: str) -> list[bytes]:
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n) over all texts; the end has the empty word.  Tasks count first, a batch of texts at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0).to_pylist():
                found.update(tokens(text or ""))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                             names=["word", "n"])

    return docs.select(text_column).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def ending(word: bytes) -> int:
    return WORDS + word[-1] % ENDINGS


class Codes(dict[bytes, int]):
    """The code of each word: its own for the most frequent ones, that of its ending for any other."""

    def __missing__(self, word: bytes) -> int:
        return ending(word)

    def of(self, text: str) -> np.ndarray:
        words = tokens(text)
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def log_shares(logits: np.ndarray, at: np.ndarray, learning: bool) -> np.ndarray:
    """Each column's log probability of its row ``at``; if ``learning``, ``logits`` become the slopes of the loss."""
    columns = np.arange(len(at))
    logits -= logits.max(axis=0)
    result = logits[at, columns]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if learning:
        logits /= total
        logits[at, columns] -= 1
    return result - np.log(total)


def by_gate(table: np.ndarray) -> np.ndarray:
    """The columns of both gates and the candidate apart, each in one piece of memory."""
    return np.ascontiguousarray(table.reshape(len(table), 3, HIDDEN).transpose(1, 0, 2))


def sum_by_code(rows: np.ndarray, codes: np.ndarray, width: int = 8) -> np.ndarray:
    """The sum of all rows of each code, by products with a few neighbouring codes at a time."""
    order = np.argsort(codes.astype(np.int16), kind="stable")
    rows, codes = rows.take(order, axis=0), codes[order]
    chosen = (codes[:, None] % width == np.arange(width)).astype(rows.dtype)
    sums = np.zeros((WORDS + ENDINGS, rows.shape[1]), rows.dtype)
    edges = np.searchsorted(codes, np.arange(0, len(sums) + width, width)).tolist()
    for k, (start, end) in enumerate(zip(edges, edges[1:])):
        if start < end:
            np.matmul(chosen[start:end].T, rows[start:end], out=sums[k * width:(k + 1) * width])
    return sums


@dataclass
class Network:
    """Weights; the input table holds, for each code, what it adds to the three gates."""
    inputs: np.ndarray
    state: np.ndarray
    classes: np.ndarray
    class_base: np.ndarray
    groups: np.ndarray
    group_base: np.ndarray
    members: np.ndarray
    member_base: np.ndarray

    @staticmethod
    def new(masses: np.ndarray, seed: int = 0) -> Network:
        """Starts from the corpus: ``masses`` are the counts behind each code."""
        rng = np.random.default_rng(seed)
        words = masses[:WORDS].reshape(GROUPS, MEMBERS)
        groups = (np.concatenate([words.sum(axis=1), masses[WORDS:]]) + 1e-3).reshape(CLASSES, TOGETHER)

        def random(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        def base(counts: np.ndarray) -> np.ndarray:
            return np.log(counts / counts.sum(axis=-1, keepdims=True)).astype(np.float32)

        return Network(random(WORDS + ENDINGS, 3 * HIDDEN), random(HIDDEN, 3 * HIDDEN),
                       random(HIDDEN, CLASSES), base(groups.sum(axis=1)), random(CLASSES, HIDDEN, TOGETHER) * 0, base(groups),
                       random(GROUPS, HIDDEN, MEMBERS) * 0, np.log(words + 1e-9).astype(np.float32))

    def run(self, codes: np.ndarray, fresh: np.ndarray, state: np.ndarray, learning: bool = True) -> tuple[np.ndarray, list]:
        """States before each step's prediction, for ``codes`` read (steps by streams); ``fresh`` resets a stream.

        If ``learning``, also what backpropagation needs of each step.
        """
        states, kept = np.empty((*codes.shape, HIDDEN), np.float32), []
        inputs, weights = by_gate(self.inputs), by_gate(self.state)
        going_on = (~fresh).astype(np.float32)[:, :, None]
        for t, read in enumerate(codes):
            state = state * going_on[t]
            own, carried = inputs.take(read, axis=1), state @ weights
            gates = own[:2]
            gates += carried[:2]
            np.exp(np.negative(gates, out=gates), out=gates)
            gates += 1
            keep, reset = np.reciprocal(gates, out=gates)
            candidate = own[2]
            candidate += reset * carried[2]
            np.tanh(candidate, out=candidate)
            if learning:
                kept.append((state, carried[2], keep, reset, candidate))
            state = state - candidate
            state *= keep
            state += candidate
            states[t] = state
        return states, kept

    def predict(self, states: np.ndarray, codes: np.ndarray, slopes: Network | None = None
                ) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each code after each state; with ``slopes``, adds up gradients too.

        Codes are put in order, so that those of a class and of a group lie together.
        """
        group = np.where(codes < WORDS, codes // MEMBERS, codes - WORDS + GROUPS).astype(np.int16)
        order = np.argsort(group, kind="stable")
        group, member, states = group[order], codes[order] % MEMBERS, states.take(order, axis=0)
        values = np.zeros(len(codes), np.result_type(states, self.classes))
        back = None if slopes is None else np.zeros(states.shape, values.dtype)
        edges = np.searchsorted(group, np.arange(GROUPS + ENDINGS + 1)).tolist()

        def choose(name: str, base: str, edges: list[int], at: np.ndarray) -> None:
            """Adds the choice of ``at``, by its own weights between each two edges."""
            weights, bases = (getattr(self, k).reshape(len(edges) - 1, *getattr(self, k).shape[-d:]) for k, d in ((name, 2), (base, 1)))
            parts = [(w, slice(*ends)) for w, ends in enumerate(zip(edges, edges[1:])) if ends[0] < ends[1]]
            shares = np.empty((weights.shape[2], edges[-1]), values.dtype)
            for w, part in parts:
                np.add(weights[w].T @ states[part].T, bases[w][:, None], out=shares[:, part])
            values[:edges[-1]] += log_shares(shares, at[:edges[-1]], slopes is not None)
            if slopes is not None:
                weight_slopes, base_slopes = getattr(slopes, name).reshape(weights.shape), getattr(slopes, base).reshape(bases.shape)
                for w, part in parts:
                    weight_slopes[w] += states[part].T @ shares[:, part].T / len(codes)
                    base_slopes[w] += shares[:, part].sum(axis=1) / len(codes)
                    back[part] += shares[:, part].T @ weights[w].T

        choose("classes", "class_base", [0, len(codes)], group // TOGETHER)
        choose("groups", "group_base", edges[::TOGETHER], group % TOGETHER)
        choose("members", "member_base", edges[:GROUPS + 1], member)
        places = np.empty(len(codes), np.int64)
        places[order] = np.arange(len(codes))
        return values[places], None if back is None else back.take(places, axis=0)

    def go_back(self, codes: np.ndarray, fresh: np.ndarray, kept: list, back: np.ndarray, slopes: Network) -> None:
        """Backpropagation through one window's steps."""
        # Slopes of what went into both gates and into the candidate, for each code read.
        before = np.empty((3, *codes.shape, HIDDEN), back.dtype)
        weights = np.ascontiguousarray(by_gate(self.state).transpose(0, 2, 1))
        state_slopes = np.zeros_like(weights)
        going_on = (~fresh).astype(back.dtype)[:, :, None]
        later = np.zeros((codes.shape[1], HIDDEN), back.dtype)
        for t in reversed(range(len(codes))):
            state, carried, keep, reset, candidate = kept[t]
            keeping, resetting, own = before[:, t]
            now = back[t] + later
            later = now * keep
            now -= later
            np.multiply(now, 1 - candidate * candidate, out=own)
            through = own * reset
            np.multiply(through * carried, 1 - reset, out=resetting)
            np.multiply(now * keep, state - candidate, out=keeping)
            for gate, slope in enumerate((keeping, resetting, through)):
                later += slope @ weights[gate]
                state_slopes[gate] += state.T @ slope
            later *= going_on[t]
        slopes.state += np.concatenate(state_slopes, axis=1)
        slopes.inputs += np.concatenate([sum_by_code(rows.reshape(-1, HIDDEN), codes.ravel()) for rows in before], axis=1)


def side_by_side(texts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts packed into streams of about equal length: (codes, number of the text), -1 where a stream has ended."""
    lengths = [len(t) for t in texts]
    streams = max(1, min(most, -(-sum(lengths) // max(lengths))))
    load, places = [(0, s) for s in range(streams)], []
    for i in sorted(range(len(texts)), key=lambda i: -lengths[i]):
        filled, stream = heapq.heappop(load)
        places.append((i, stream, filled))
        heapq.heappush(load, (filled + lengths[i], stream))
    codes = np.full((max(filled for filled, _ in load), streams), -1, np.int32)
    owner = codes.copy()
    for i, stream, at in places:
        codes[at:at + lengths[i], stream] = texts[i]
        owner[at:at + lengths[i], stream] = i
    return codes, owner


def windows(codes: np.ndarray, owner: np.ndarray, end_code: int, most: int
            ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, slice]]:
    """(codes read, whether a text starts, which steps count, rows) for each window; a text starts after an end.

    Fewer streams than ``most`` get longer windows, so that each holds about as many tokens.
    """
    read = np.concatenate([np.full((1, codes.shape[1]), end_code, np.int32), codes[:-1]])
    fresh = np.concatenate([np.ones((1, codes.shape[1]), bool), owner[1:] != owner[:-1]])
    steps = WINDOW * most // codes.shape[1]
    for start in range(0, len(codes), steps):
        rows = slice(start, start + steps)
        yield np.maximum(read[rows], 0), fresh[rows], codes[rows] >= 0, rows


def step_down(weights: np.ndarray, slopes: np.ndarray, first: np.ndarray, second: np.ndarray, step: int, rate: float) -> None:
    """One Adam step in place, in blocks that stay in the processor's cache; ``slopes`` are used up."""
    flat = [a.reshape(-1) for a in (weights, slopes, first, second)]
    for start in range(0, weights.size, BLOCK):
        weight, slope, mean, square = (a[start:start + BLOCK] for a in flat)
        np.clip(slope, -1, 1, out=slope)
        mean += 0.1 * (slope - mean)
        slope *= slope
        square += 0.01 * (slope - square)
        np.sqrt(square, out=slope)
        slope *= 1 / np.sqrt(1 - 0.99 ** step)
        slope += 1e-8
        np.divide(mean, slope, out=slope)
        slope *= rate / (1 - 0.9 ** step)
        weight -= slope


def learn(network: Network, texts: list[np.ndarray], end_code: int, passes: int, rate: float = 0.005,
          streams: int = 64) -> None:
    """Truncated backpropagation over ``texts`` with Adam steps, one for each window."""
    names = list(vars(network))
    first = {k: np.zeros_like(getattr(network, k)) for k in names}
    second, step = {k: np.zeros_like(v) for k, v in first.items()}, 0
    codes, owner = side_by_side(texts, streams)
    for _ in range(passes):
        state = np.zeros((codes.shape[1], HIDDEN), np.float32)
        for read, fresh, counted, rows in windows(codes, owner, end_code, streams):
            slopes, step = Network(*(np.zeros_like(getattr(network, k)) for k in names)), step + 1
            states, kept = network.run(read, fresh, state)
            back = np.zeros_like(states)
            places = np.flatnonzero(counted)
            back.reshape(-1, HIDDEN)[places] = network.predict(
                states.reshape(-1, HIDDEN).take(places, axis=0), codes[rows].ravel()[places], slopes)[1] / np.float32(len(places))
            network.go_back(read, fresh, kept, back, slopes)
            state = states[-1]
            for k in names:
                step_down(getattr(network, k), getattr(slopes, k), first[k], second[k], step, rate)


@dataclass
class TextModel:
    words: list[bytes]      # the most frequent words, the end first
    counts: np.ndarray
    masses: np.ndarray      # counts plus 0.5 for each word, summed for each code
    network: Network
    tokens: int             # N, all training tokens
    distinct: int           # V, the different ones

    def codes(self) -> np.ndarray:
        """Each word's code: its own for the first ones, that of its ending for the rest."""
        return np.array([i if i < WORDS else ending(w) for i, w in enumerate(self.words)], np.int32)

    def dictionary(self) -> Codes:
        return Codes(zip(self.words, self.codes().tolist()))

    def score(self, texts: list[str], index: dict[bytes, int], codes: np.ndarray) -> dict[str, list]:
        """For each text: tokens, known tokens, logarithms of counts and of the model, and words to look up."""
        logs, rows, found = np.log10(self.counts + 0.5), [], {k: [] for k in ("tokens", "known", "counted", "rare")}
        extra = np.zeros(len(texts))
        for i, text in enumerate(texts):
            words = tokens(text)
            places = np.fromiter(map(index.get, words, repeat(-1)), np.int32, len(words))
            row, missing = codes[places], np.nonzero(places < 0)[0]
            rare = [words[k] for k in missing]
            row[missing] = [ending(w) for w in rare]
            places = places[places >= 0]
            extra[i] = logs[places[places >= WORDS]].sum() - np.log10(self.masses[row[row >= WORDS]]).sum()
            rows.append(row)
            found["tokens"].append(len(words))
            found["known"].append(int(np.count_nonzero(self.counts[places])))
            found["counted"].append(float(logs[places].sum()))
            found["rare"].append(rare)
        laid, owner = side_by_side(rows, STREAMS)
        state = np.zeros((laid.shape[1], HIDDEN), np.float32)
        for read, fresh, counted, part in windows(laid, owner, 0, STREAMS):
            states, _ = self.network.run(read, fresh, state, learning=False)
            state = states[-1]
            values, _ = self.network.predict(states[counted], laid[part][counted])
            extra += np.bincount(owner[part][counted], values / np.log(10), len(texts))
        return found | {"modelled": extra.tolist()}


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent words, ``most`` at the utmost.

    Counts are grouped into narrow bands, and whole bands are taken from the top,
    so no task has to rank words.
    """
    band = F.floor(16 * F.log2("n"))
    bands = counts.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("band")).collect()
    lowest, taken = float("inf"), 0
    for r in bands:
        taken += r["words"]
        if taken > most:
            break
        lowest = r["band"]
    return counts.where(band >= F.lit(lowest))


def learn_in_tasks(model: TextModel, docs: DataFrame, text_column: str) -> None:
    """Every task goes on learning from all its documents; the network gets the tasks' mean weights.

    Tasks count by the tokens they have read.  Weights are averaged in pieces, so no task holds those of all others.
    """
    names = list(vars(model.network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, codes, read = deepcopy(model.network), model.dictionary(), 0
        for batch in batches:
            texts = [codes.of(text.as_py() or "") for text in batch.column(0)]
            if texts:
                learn(network, texts, 0, 1, streams=STREAMS)
                read += sum(map(len, texts))
        if read:
            weights = np.concatenate([getattr(network, name).ravel() for name in names]).astype(float)
            pieces = np.array_split(weights, PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(pieces, pa.list_(pa.float64())),
                                              pa.array([float(read)] * PIECES)], names=["piece", "weights", "read"])

    learned = docs.select(F.col(text_column).cast("string")).mapInArrow(
        run, "piece int, weights array<double>, read double")
    means = (learned.groupBy("piece").agg(Summarizer.mean(array_to_vector("weights"), F.col("read")).alias("mean"))
             .select("piece", vector_to_array("mean").alias("mean")).orderBy("piece").collect())
    if means:
        weights, start = np.concatenate([r["mean"] for r in means]), 0
        for name in names:
            own = getattr(model.network, name)
            own[...] = weights[start:start + own.size].reshape(own.shape)
            start += own.size


def train(docs: DataFrame, counts: DataFrame, sample: int = 1500, passes: int = 2,
          id_column: str = "doc_id", text_column: str = "text") -> TextModel:
    """Fit on ``docs``, whose words ``counts`` has.

    The network starts from about ``sample`` documents and then learns from all.
    """
    total = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    head = [(bytes(r["word"]), r["n"]) for r in frequent_words(counts, HEAD).collect()]
    head.sort(key=lambda r: (-r[1], r[0]))
    ends = counts.where(F.col("word") == F.lit(END)).first()
    head = [(END, ends["n"] if ends else 0), *(r for r in head if r[0] != END)]
    words, numbers = [w for w, _ in head], np.array([n for _, n in head], float)
    masses = np.zeros(WORDS + ENDINGS)
    masses[:min(WORDS, len(words))] = numbers[:WORDS] + 0.5
    last = F.conv(F.hex(F.substring("word", -1, 1)), 16, 10).cast("int") % ENDINGS
    own = counts.where(F.length("word") > 0).groupBy(last.alias("ending")).agg(F.sum(F.col("n") + 0.5).alias("mass"))
    for r in own.collect():
        masses[WORDS + r["ending"]] = r["mass"]
    for word, mass in zip(words[1:WORDS], masses[1:WORDS]):
        masses[ending(word)] -= mass
    masses[WORDS:] += 0.5  # all unseen words of an ending count as one
    model = TextModel(words, numbers, masses, Network.new(masses), total[0] or 0, total[1])
    codes = model.dictionary()
    texts = [codes.of(r[1] or "")
             for r in sample_rows(docs, id_column, sample).select(id_column, text_column).orderBy(id_column).collect()]
    if texts:
        learn(model.network, texts, 0, passes)
    learn_in_tasks(model, docs, text_column)
    return model


def score_texts(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and how likely a model of ``training`` makes its text.

    ``n_tokens`` counts words and the end, ``n_known`` those that occur in
    training, and ``train_tokens`` all training tokens.  ``base_score`` is the
    sum of log10((c + 0.5) / (N + 0.5 (V + 1))) for a token's count c, the number
    N of all training tokens and V of different ones.  ``score`` is the log10
    probability that the recurrent model gives the text.  NULL texts are empty:
    an end alone.  Rows with equal ids are separate documents.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_words(training, text_column).checkpoint()
    model = train(training, counts, id_column=id_column, text_column=text_column)

    def score(lists: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        index, codes = {w: i for i, w in enumerate(model.words)}, model.codes()
        for texts in lists:
            yield model.score(texts, index, codes)

    parts = map_texts(docs, id_column, text_column, "tokens bigint, known bigint, counted double, modelled double, "
                      "rare array<binary>", score)
    # Written once, so that the network doesn't run again for the words to look up.
    parts = parts.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    seen = F.coalesce("n", F.lit(0))
    rare = (parts.select("_row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("_row")
            .agg(F.sum(F.log10(seen + 0.5)).alias("_logs"), F.count_if(seen > 0).alias("_known")))
    logs, known = F.coalesce("_logs", F.lit(0.0)), F.coalesce("_known", F.lit(0))
    size = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return parts.join(rare, "_row", "left").select(
        id_column, F.col("tokens").alias("n_tokens"), (F.col("known") + known).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.col("counted") + logs - F.col("tokens") * size).alias("base_score"),
        (F.col("modelled") + logs).alias("score"))
