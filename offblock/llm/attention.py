"""A small causal self-attention model in NumPy: what one task computes when it trains on or scores its texts.

A text is read in *windows* that overlap. Each window predicts only its last ``stride`` tokens, so every token is scored
exactly once, and sees at least ``window - stride`` tokens before it where the text has that many. One attention head
with learned position biases adds to and gates each token's embedding. The next token's probability is that of its
frequency class times that of the token within the class (Goodman, 2001), which is exact and costs about the root of a
softmax over the vocabulary. Pieces that continue a word have classes of their own, so the same softmax also gives the
probability that a word ends.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from offblock.llm.batches import offsets_from_lengths

# The token that pads a text's start and marks its end, and the one for all pieces that training never saw.
BOUNDARY, UNSEEN = 0, 1

_NO_TARGET = -1
_MAX_LOGIT = 30.0
_WINDOW_BATCH_SIZE = 1024
_SCATTER_BATCH_SIZE = 2048
_CACHE_LINE = 64

# Keeps the steps of parameters small that hardly ever get a gradient, such as those of rare tokens.
_ADAM_EPSILON = 1e-4

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class ModelShape:
    """The numbers per token, the tokens in a window, and how many of them it predicts."""

    width: int = 16
    window: int = 16
    stride: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("the stride must be from 1 to the window's length")


class TokenWindows:
    """The windows over some texts, given their tokens one after the other. They are copied only in batches."""

    def __init__(
        self, tokens: np.ndarray, lengths: np.ndarray, shape: ModelShape
    ) -> None:
        self._stride = shape.stride
        lead = shape.window - shape.stride + 1
        counts = lengths // shape.stride + 1
        slots = offsets_from_lengths(lead + counts * shape.stride)
        firsts = offsets_from_lengths(counts)[:-1]
        stream = np.full(max(slots[-1], shape.window + 1), _NO_TARGET, np.int32)
        for place, (first, last) in zip(
            (slots + lead).tolist(), pairwise(offsets_from_lengths(lengths).tolist())
        ):
            end = place + last - first
            stream[place - lead : place] = stream[end] = BOUNDARY
            stream[place:end] = tokens[first:last]
        self.target_offsets = offsets_from_lengths(lengths + 1)
        self.owners = np.repeat(np.arange(len(lengths)), counts)
        self._starts = (
            slots[self.owners]
            + (np.arange(len(self.owners)) - firsts[self.owners]) * shape.stride
        )
        # As one opaque item, a window is copied in one move.
        self._spans = sliding_window_view(stream, shape.window + 1).view(
            f"V{4 * (shape.window + 1)}"
        )[:, 0]

    def __len__(self) -> int:
        return len(self.owners)

    def __getitem__(self, chosen: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The input tokens of the windows and the targets of their last positions, negative past a text's end."""
        spans = (
            self._spans[self._starts[chosen]]
            .view(np.int32)
            .reshape(-1, self._spans.itemsize // 4)
        )
        return np.maximum(spans, BOUNDARY)[:, :-1].astype(np.intp), spans[
            :, -self._stride :
        ].astype(np.intp)


@dataclass(frozen=True)
class TokenScores:
    """What a network makes of some texts: one entry per token, each text's end included.

    ``logs`` is the token's natural log probability, and ``breaks`` that of any token that ``opens`` a word or ends the
    text in its place. ``firsts`` says where the texts begin.
    """

    logs: np.ndarray
    breaks: np.ndarray
    opens: np.ndarray
    firsts: np.ndarray

    def text_scores(self) -> np.ndarray:
        """The log10 probability of each text."""
        return np.add.reduceat(self.logs, self.firsts, dtype=np.float64) / math.log(10)

    def word_logs(self, lengths: np.ndarray) -> np.ndarray:
        """The natural log probability that the next word is exactly this one, for words of so many tokens each.

        A text's end is a word of one token. Tokens that do not read as exactly one word have no probability.
        """
        bounds = offsets_from_lengths(lengths)
        starts = bounds[:-1]
        closings = np.append(self.breaks, self.breaks.dtype.type(0))
        closings[self.firsts] = 0
        logs = (
            np.add.reduceat(self.logs, starts)
            - self.breaks[starts]
            + closings[bounds[1:]]
        )
        is_one_word = (lengths > 0) & self.opens[starts]
        opens_within = self.opens.copy()
        opens_within[starts] = False
        is_one_word[np.searchsorted(starts, np.flatnonzero(opens_within)) - 1] = False
        return np.where(is_one_word, logs, -np.inf)


class _Workspace:
    """Arrays that one batch after another computes in, so that none has to allocate them anew."""

    def __init__(self, dtype: np.dtype) -> None:
        self._dtype = dtype
        self._arrays = {}
        self._counting = np.arange(0)

    def array(self, name: str, *shape: int) -> np.ndarray:
        """An array that overwrites the last one of this name. It begins on a cache line."""
        size = math.prod(shape)
        if name not in self._arrays or len(self._arrays[name]) < size:
            room = np.empty(size + size // 8 + _CACHE_LINE, self._dtype)
            self._arrays[name] = room[
                -room.ctypes.data % _CACHE_LINE // room.itemsize :
            ]
        return self._arrays[name][:size].reshape(shape)

    def counting(self, size: int) -> np.ndarray:
        if len(self._counting) < size:
            self._counting = np.arange(size)
        return self._counting[:size]

    def product(self, name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.matmul(
            left, right, out=self.array(name, *left.shape[:-1], right.shape[-1])
        )

    def rows(self, name: str, table: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        # In its default mode, ``take`` would fill a copy first.
        return table.take(
            chosen,
            axis=0,
            out=self.array(name, *chosen.shape, table.shape[1]),
            mode="clip",
        )


class _HierarchicalSoftmax:
    """For the states before some targets, the softmax over all classes and that over the tokens of the target's class.

    The targets are sorted by class, and all softmaxes lie in one array, so that most steps need no call per class.
    A target is a column there, so that the sums over its few outputs run along long rows.
    """

    def __init__(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        classes: np.ndarray,
        class_starts: np.ndarray,
        space: _Workspace,
    ) -> None:
        order = np.argsort(classes, kind="stable")
        firsts = np.searchsorted(
            classes.take(order), np.arange(len(class_starts), dtype=classes.dtype)
        )
        self._unused, self._order, firsts = (
            order[: firsts[0]],
            order[firsts[0] :],
            firsts - firsts[0],
        )
        count = len(self._order)
        sizes = np.diff(class_starts)
        columns = np.diff(firsts)
        places = offsets_from_lengths(sizes * columns) + len(sizes) * count
        self._weights, self._space, self._states = (
            weights,
            space,
            space.rows("term", states, self._order),
        )
        self._shares = space.array("shares", places[-1])
        self._totals = space.array("totals", 2, count)
        self._class_shares = self._shares[: places[0]].reshape(len(sizes), count)

        # Each softmax's weights, their rows, its targets' rows, its shares, and their totals.
        self._parts = [
            ("classes", slice(None), slice(count), self._class_shares, self._totals[0])
        ]
        bounds = (pairwise(each.tolist()) for each in (class_starts, firsts, places))
        for (start, end), (first, last), (place, stop) in zip(*bounds):
            if last > first:
                rows = slice(first, last)
                shares = self._shares[place:stop].reshape(end - start, -1)
                self._parts.append(
                    ("tokens", slice(start, end), rows, shares, self._totals[1, rows])
                )
        origins = [
            np.arange(len(sizes)) * count,
            places[:-1] - class_starts[:-1] * columns - firsts[:-1],
        ]
        self._picks = np.repeat(origins, columns, axis=1)
        self._picks += space.counting(count)
        self._picks[1] += targets.take(self._order) * columns.repeat(columns)

        for name, outputs, rows, shares, _ in self._parts:
            np.matmul(weights[name][outputs], self._states[rows].T, out=shares)
        _clipped_exp(self._shares)
        for *_, shares, totals in self._parts:
            _column_sums(shares, totals)
        self._picked = self._shares.take(self._picks)

    def logs(self) -> np.ndarray:
        """The natural log probability of each target, or 0."""
        return self._unsorted(np.add(*np.log(self._picked / self._totals)))

    def logs_of_first(self, classes: int) -> np.ndarray:
        """The natural log probability of any token of the first so many classes in each target's place, or 0."""
        return self._unsorted(
            np.log(self._class_shares[:classes].sum(axis=0) / self._totals[0])
        )

    def backward(self, gradients: Weights) -> np.ndarray:
        """Add the loss's gradient to that of the output weights, and give that of the states. Uses up the shares."""
        count, width = self._states.shape
        size = count + len(self._unused)
        space = self._space
        d_sorted = {
            "classes": space.array("sum", size, width),
            "tokens": space.array("states", size, width),
        }
        self._shares[self._picks] = self._picked - self._totals
        for name, outputs, rows, shares, totals in self._parts:
            shares /= totals
            gradients[name][outputs] += shares @ self._states[rows]
            np.matmul(shares.T, self._weights[name][outputs], out=d_sorted[name][rows])
        d_sorted["classes"][:count] += d_sorted["tokens"][:count]
        d_sorted["classes"][count:] = 0
        back = np.full(size, count)
        back[self._order] = space.counting(count)
        return space.rows("states", d_sorted["classes"], back)

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        unsorted = np.zeros(len(self._order) + len(self._unused), values.dtype)
        unsorted[self._order] = values
        return unsorted


class AttentionNetwork:
    """The model for the pieces that occur so often in training. Its parameters are one flat array, passed in.

    ``continues`` marks the pieces that continue a word. Without it, every piece is a word.
    """

    def __init__(
        self,
        piece_counts: np.ndarray,
        texts: int,
        shape: ModelShape,
        continues: np.ndarray | None = None,
    ) -> None:
        self.shape = shape
        continues = (
            np.zeros(len(piece_counts), bool) if continues is None else continues
        )
        seen = np.lexsort((-piece_counts, continues, piece_counts == 0))[
            : np.count_nonzero(piece_counts)
        ]
        self._opening_tokens = 2 + np.count_nonzero(~continues[seen])
        self.token_of_piece = np.full(len(piece_counts), UNSEEN, np.int32)
        self.token_of_piece[seen] = np.arange(2, len(seen) + 2)
        self._log_unseen_pieces = math.log(max(len(piece_counts) - len(seen), 1))
        self._counts = np.concatenate(([texts + 1, 1], piece_counts[seen]))

        # Classes of equal summed root frequency make the expected work least.
        roots = np.cumsum(np.sqrt(self._counts / self._counts.sum()))
        roots[self._opening_tokens :] += 1
        self._class_of = np.unique(np.floor(roots), return_inverse=True)[1].astype(
            np.int16
        )
        self._opening_classes = self._class_of[self._opening_tokens - 1] + 1
        self._class_starts = np.searchsorted(
            self._class_of, np.arange(self._class_of[-1] + 2)
        )
        self._is_visible = np.tri(
            shape.stride, shape.window, shape.window - shape.stride, np.float32
        )
        self._layout = {
            "embedding": (len(self._counts), shape.width),
            "query": (shape.width, shape.width),
            "position": (shape.stride, shape.window),
            "value": (shape.width, shape.width),
            "gate": (shape.width, shape.width),
            "classes": (len(self._class_starts) - 1, shape.width),
            "tokens": (len(self._counts), shape.width),
        }

    def named(self, parameters: np.ndarray) -> Weights:
        """Views of the parts of a flat array of parameters or gradients."""
        parts = np.split(
            parameters,
            offsets_from_lengths([math.prod(size) for size in self._layout.values()])[
                1:-1
            ],
        )
        return {
            name: part.reshape(size)
            for (name, size), part in zip(self._layout.items(), parts)
        }

    def initial(self, seed: int) -> np.ndarray:
        """Random parameters, with biases that start from the tokens' frequencies and a glance at recent tokens."""
        size = sum(map(math.prod, self._layout.values()))
        parameters = (
            np.random.default_rng(seed)
            .normal(0, self.shape.width**-0.5, size)
            .astype(np.float32)
        )
        weights = self.named(parameters)
        shape = self.shape
        class_counts = np.add.reduceat(self._counts, self._class_starts[:-1])
        for name, counts in (("classes", class_counts), ("tokens", self._counts)):
            weights[name][:] *= 0.1
            weights[name][:, -1] = np.log(counts / counts.max())
        distances = np.arange(shape.window - shape.stride, shape.window)[
            :, None
        ] - np.arange(shape.window)
        weights["position"][:] = -np.log1p(np.abs(distances - 1))
        return parameters

    def train(
        self,
        parameters: np.ndarray,
        windows: TokenWindows,
        rates: np.ndarray,
        seed: int,
    ) -> np.ndarray:
        """The parameters after one pass of Adam over all windows in random order, in one step per learning rate.

        The rates are lowered for small batches, by the root of their size, and while the mean gradient warms up.
        """
        parameters, space = parameters.copy(), _Workspace(parameters.dtype)
        gradient, mean, square, change = np.zeros(
            (4, len(parameters)), parameters.dtype
        )
        weights = self.named(parameters)
        gradients = self.named(gradient)
        batches = np.array_split(
            np.random.default_rng(seed).permutation(len(windows)), len(rates)
        )
        for step, (batch, rate) in enumerate(zip(batches[: len(windows)], rates), 1):
            gradient[:] = 0
            for part in np.array_split(
                batch, max(round(len(batch) / _WINDOW_BATCH_SIZE), 1)
            ):
                self._run(weights, *windows[part], gradients, space)
            gradient /= len(batch)
            np.subtract(gradient, mean, out=change)
            mean += np.multiply(change, 0.1, out=change)
            gradient *= gradient
            gradient -= square
            square += np.multiply(gradient, 0.01, out=gradient)
            scale = math.sqrt(
                (1 - 0.99**step) * min(len(batch) / _WINDOW_BATCH_SIZE, 1)
            )
            np.multiply(mean, float(rate * scale), out=change)
            change /= np.add(np.sqrt(square, out=gradient), _ADAM_EPSILON, out=gradient)
            parameters -= change
        return parameters

    def score(self, parameters: np.ndarray, windows: TokenWindows) -> np.ndarray:
        """The log10 probability of each text, its end included."""
        return self.read(parameters, windows).text_scores()

    def read(self, parameters: np.ndarray, windows: TokenWindows) -> TokenScores:
        """Predict every token of the texts once. Unseen pieces share their token's probability."""
        weights = self.named(parameters)
        size = windows.target_offsets[-1]
        done = 0
        reading = TokenScores(
            *np.empty((2, size), parameters.dtype),
            np.empty(size, bool),
            windows.target_offsets[:-1],
        )
        space = _Workspace(parameters.dtype)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            inputs, targets = windows[start : start + _WINDOW_BATCH_SIZE]
            predicted = self._run(weights, inputs, targets, None, space)
            is_target = targets.ravel() >= 0
            tokens = targets.ravel()[is_target]
            part = slice(done, done + len(tokens))
            reading.logs[part] = predicted.logs()[is_target]
            reading.logs[part][tokens == UNSEEN] -= np.float64(self._log_unseen_pieces)
            reading.breaks[part] = predicted.logs_of_first(self._opening_classes)[
                is_target
            ]
            reading.opens[part] = tokens < self._opening_tokens
            done = part.stop
        return reading

    def log_probabilities(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        gradients: Weights | None = None,
    ) -> np.ndarray:
        """The natural log probability of each target, or 0. Adds the gradient of their negated sum to ``gradients``."""
        space = _Workspace(weights["embedding"].dtype)
        return (
            self._run(weights, inputs, targets, gradients, space)
            .logs()
            .reshape(targets.shape)
        )

    def _run(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        gradients: Weights | None,
        space: _Workspace,
    ) -> _HierarchicalSoftmax:
        """Predict the targets, and if wanted add the loss's gradient, which overwrites arrays once they have served.

        With a single head, the key projection folds into the query's and the value projection can follow the
        attention, so the embeddings serve as both keys and values.
        """
        by_window = (*targets.shape, self.shape.width)
        width = self.shape.width
        embedded = space.rows("embedded", weights["embedding"], inputs)
        current = space.array("current", targets.size, width)
        current.reshape(by_window)[:] = embedded[:, -self.shape.stride :]
        queries = space.product("queries", current, weights["query"]).reshape(by_window)
        attention = space.product("attention", queries, embedded.mT)
        attention += weights["position"]
        _clipped_exp(attention)
        attention *= self._is_visible
        attention /= _row_sums(attention)
        context = space.product("context", attention, embedded).reshape(-1, width)
        gates = space.product("gates", context, weights["gate"])
        gates += 1
        states = np.multiply(current, gates, out=space.array("states", *gates.shape))
        states += space.product("term", context, weights["value"])
        # The last number of a state is constant, which makes the last column of the output weights their bias.
        states[:, -1] = 1

        classes = self._class_of.take(targets, mode="clip")
        classes[targets < 0] = _NO_TARGET
        predicted = _HierarchicalSoftmax(
            weights, states, targets.ravel(), classes.ravel(), self._class_starts, space
        )
        if gradients is not None:
            d_states = predicted.backward(gradients)
            d_states[:, -1] = 0
            gradients["value"] += context.T @ d_states
            d_current = np.multiply(d_states, gates, out=gates)
            d_context = space.product("sum", d_states, weights["value"].T)
            d_gates = np.multiply(d_states, current, out=d_states)
            gradients["gate"] += context.T @ d_gates
            d_context += space.product("term", d_gates, weights["gate"].T)
            d_context = d_context.reshape(by_window)
            d_embedded = space.product("shares", attention.mT, d_context)
            d_scores = space.product("states", d_context, embedded.mT)
            d_scores *= attention
            d_scores -= np.multiply(attention, _row_sums(d_scores), out=attention)
            gradients["position"] += d_scores.sum(axis=0)
            d_queries = space.product("attention", d_scores, embedded).reshape(
                -1, width
            )
            gradients["query"] += current.T @ d_queries
            d_current += space.product("term", d_queries, weights["query"].T)
            d_embedded += space.product("embedded", d_scores.mT, queries)
            d_embedded[:, -self.shape.stride :] += d_current.reshape(by_window)
            _scatter_add_rows(
                gradients["embedding"],
                inputs.ravel(),
                d_embedded.reshape(-1, width),
                space,
            )
        return predicted


def _scatter_add_rows(
    table: np.ndarray, chosen: np.ndarray, rows: np.ndarray, space: _Workspace
) -> None:
    """Add each row to the chosen one of the table. Read as complex numbers, two columns are added at once."""
    if table.shape[1] % 2 == 0:
        pair = np.result_type(table, np.complex64)
        table, rows = table.view(pair), rows.view(pair)
    places = space.counting(table.size).reshape(table.shape)
    for start in range(0, len(chosen), _SCATTER_BATCH_SIZE):
        part = slice(start, start + _SCATTER_BATCH_SIZE)
        np.add.at(
            table.ravel(), places.take(chosen[part], axis=0).ravel(), rows[part].ravel()
        )


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    """The exponentials in place. Bounding the logits keeps every softmax positive and finite."""
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _column_sums(matrix: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Sums over the rows. Over short rows ``einsum`` is faster, but ``sum`` adds a lone column more exactly."""
    return (
        np.einsum("ij->j", matrix, out=out)
        if len(out) > 1
        else matrix.sum(axis=0, out=out)
    )


def _row_sums(matrices: np.ndarray) -> np.ndarray:
    """Sums over the last axis, kept. For so short an axis a product is several times faster than ``sum``."""
    length = matrices.shape[-1]
    return (matrices.reshape(-1, length) @ np.ones(length, matrices.dtype)).reshape(
        *matrices.shape[:-1], 1
    )
