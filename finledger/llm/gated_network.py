"""A small gated recurrent network with a class-factored softmax, in numpy.

Tokens are numbered by class: the first numbers are single words in classes of
equal size, every later number is a class of rare words of its own. The network gives the probability of the next token's class and, for
single words, of the word within its class.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

#: Documents read side by side, and steps of back-propagation.
LANES, STEPS = 512, 32
#: Steps over which a task's learning rate rises, as its first gradients are a poor measure of their size.
WARM_UP = 20
#: Windows of a long document that stay in one lane while learning.
PIECE = 16
#: Windows that a lane should have at least.
WINDOWS = 64
DECAY, SQUARE_DECAY, CLIP = 0.9, 0.99, 1.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass(frozen=True)
class Shape:
    """Single words, words per class, classes of rare words, and numbers in the state."""

    words: int
    per_class: int
    rare: int
    state: int

    @classmethod
    def for_tokens(cls, tokens: int, rare: int) -> Shape:
        """A network that grows with what it learns from.

        Words grow with the fourth root of the tokens and the state with their
        logarithm, so a network stays small beside the text that one task reads.
        """
        words = 12 * max(tokens, 1) ** 0.25
        per_class = 2 ** max(2, round(math.log2(words) / 2))
        return cls(per_class * math.ceil(words / per_class), per_class, rare, 4 * max(4, round(math.log10(max(tokens, 1)) - 3.5)))


@dataclass
class Lanes:
    """Documents laid end to end in lanes, the longest lane first; each lane is read on its own."""

    tokens: np.ndarray
    inputs: np.ndarray
    carry: np.ndarray
    base: np.ndarray
    length: np.ndarray
    documents: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, documents: list[np.ndarray], end: int) -> Lanes:
        """Documents are never empty, as each has an end token ``end``.

        Few tokens are laid in few lanes, so that a network still learns in many steps.
        """
        count = min(LANES, len(documents), 1 + sum(map(len, documents)) // (WINDOWS * STEPS))
        lanes: list[list[int]] = [[] for _ in range(count)]
        loads = [(0, lane) for lane in range(count)]
        for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
            load, lane = heapq.heappop(loads)
            lanes[lane].append(i)
            heapq.heappush(loads, (load + len(documents[i]), lane))
        length = np.zeros(count, np.int64)
        for load, lane in loads:
            length[lane] = load
        by_length = np.argsort(-length, kind="stable")
        order = np.array([i for lane in by_length for i in lanes[lane]])
        tokens = np.concatenate([documents[i] for i in order]).astype(np.int64)
        sizes = np.array([len(documents[i]) for i in order])
        starts = np.cumsum(sizes) - sizes
        inputs = np.roll(tokens, 1)
        inputs[starts] = end
        carry = np.ones(len(tokens), np.float32)
        carry[starts] = 0
        length = length[by_length]
        return cls(tokens, inputs, carry, np.cumsum(length) - length, length, order, starts)


def pieces(documents: list[np.ndarray]) -> list[np.ndarray]:
    """Documents to learn from, long ones in pieces.

    In lanes of their own, the ends of long documents would be read last and alone, and
    the network would forget everything else over them.
    """
    return [d[at : at + PIECE * STEPS] for d in documents for at in range(0, len(d), PIECE * STEPS)]


class GatedNetwork:
    """Parameters live in one vector, so that tasks can send and average them."""

    def __init__(self, shape: Shape, vector: np.ndarray | None = None):
        self.words, self.per_class, self.state = shape.words, shape.per_class, shape.state
        self.groups = shape.words // shape.per_class
        inputs, classes = shape.words + shape.rare, self.groups + shape.rare
        shapes = {
            "embed": (inputs, 3 * self.state), "recur": (self.state, 3 * self.state),
            "to_class": (self.state, classes), "class_bias": (classes,),
            "to_word": (self.groups, self.state, self.per_class), "word_bias": (self.groups, self.per_class),
        }
        sizes = [int(np.prod(s)) for s in shapes.values()]
        if vector is None:
            random = np.random.default_rng(0)
            vector = random.standard_normal(sum(sizes)) * 0.1
        self.vector = np.array(vector, np.float32)
        self.gradient = np.zeros_like(self.vector)
        ends = np.cumsum(sizes)
        for name, dims, size, end in zip(shapes, shapes.values(), sizes, ends):
            setattr(self, name, self.vector[end - size : end].reshape(dims))
            setattr(self, f"d_{name}", self.gradient[end - size : end].reshape(dims))
        self.moments = None

    def start_from(self, counts: np.ndarray) -> None:
        """Biases that give every token the share it has in ``counts``, whatever came before."""
        counts = counts + 0.5
        by_word = counts[: self.words].reshape(self.groups, self.per_class)
        self.to_class[:] = self.to_word[:] = 0
        self.class_bias[:] = np.log(np.concatenate((by_word.sum(1), counts[self.words :])) / counts.sum())
        self.word_bias[:] = np.log(by_word / by_word.sum(1, keepdims=True))

    def _output(self, states: np.ndarray, targets: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probabilities of the targets and, to learn, the gradient at the states."""
        single = targets < self.words
        classes = np.where(single, targets // self.per_class, targets - self.words + self.groups)
        rows = np.arange(len(targets))
        scores = states @ self.to_class + self.class_bias
        chosen = scores[rows, classes]  # states are within 1, so that scores stay small enough for exp
        np.exp(scores, out=scores)
        sums = scores.sum(1)
        found = chosen - np.log(sums)
        change = None
        if learn:
            scores /= sums[:, None]
            scores[rows, classes] -= 1
            self.d_to_class += states.T @ scores
            self.d_class_bias += scores.sum(0)
            change = scores @ self.to_class.T
        order = np.argsort(np.where(single, classes, self.groups), kind="stable")
        ends = np.searchsorted(np.where(single, classes, self.groups)[order], np.arange(self.groups + 1))
        for group in range(self.groups):
            at = order[ends[group] : ends[group + 1]]
            if not len(at):
                continue
            own, word = states[at], targets[at] % self.per_class
            scores = own @ self.to_word[group] + self.word_bias[group]
            places = np.arange(len(at))
            chosen = scores[places, word]
            np.exp(scores, out=scores)
            sums = scores.sum(1)
            found[at] += chosen - np.log(sums)
            if learn:
                scores /= sums[:, None]
                scores[places, word] -= 1
                self.d_to_word[group] += own.T @ scores
                self.d_word_bias[group] += scores.sum(0)
                change[at] += scores @ self.to_word[group].T
        return found, change

    def read(self, lanes: Lanes, rate: float = 0.0) -> np.ndarray:
        """Natural log-probability of every token; the state is carried from window to window.

        With a ``rate`` the network learns from each window after it has read it. Where
        only the longest documents go on, windows hold few tokens and count for less.
        """
        learn = rate > 0
        found = np.zeros(len(lanes.tokens), np.float32)
        state = np.zeros((len(lanes.base), self.state), np.float32)
        size = self.state
        for begin in range(0, int(lanes.length[0]), STEPS):
            active = int(np.searchsorted(-lanes.length, -begin, side="left"))
            steps = min(STEPS, int(lanes.length[0]) - begin)
            at = lanes.base[:active] + np.arange(begin, begin + steps)[:, None]
            real = np.arange(begin, begin + steps)[:, None] < lanes.length[:active]
            at = np.where(real, at, lanes.base[:active])
            inputs, carry = lanes.inputs[at], lanes.carry[at][:, :, None]
            given = self.embed[inputs]
            state = state[:active]
            olds, gates, news, parts, states = [], [], [], [], np.empty((steps, active, size), np.float32)
            for t in range(steps):
                old = state * carry[t]
                part = old @ self.recur
                gate = _sigmoid(given[t, :, : 2 * size] + part[:, : 2 * size])
                new = np.tanh(given[t, :, 2 * size :] + gate[:, size:] * part[:, 2 * size :])
                state = states[t] = new + gate[:, :size] * (old - new)
                if learn:
                    olds.append(old), gates.append(gate), news.append(new), parts.append(part[:, 2 * size :])
            kept = states[real]
            found[at[real]], change = self._output(kept, lanes.tokens[at[real]], learn)
            if learn:
                changes = np.zeros_like(states)
                changes[real] = change
                self._back(changes, carry, inputs, olds, gates, news, parts)
                self._step(len(kept), rate * len(kept) / (STEPS * len(lanes.base)))
        return found

    def _back(self, changes, carry, inputs, olds, gates, news, parts) -> None:
        """Back-propagation through the steps of one window."""
        size = self.state
        to_given = np.empty((*inputs.shape, 3 * size), np.float32)
        to_part = np.empty_like(to_given)
        later = np.zeros_like(changes[0])
        for t in reversed(range(len(changes))):
            change = changes[t] + later
            update, reset, new = gates[t][:, :size], gates[t][:, size:], news[t]
            to_new = change * (1 - update) * (1 - new * new)
            to_given[t, :, :size] = change * (olds[t] - new) * update * (1 - update)
            to_given[t, :, size : 2 * size] = to_new * parts[t] * reset * (1 - reset)
            to_given[t, :, 2 * size :] = to_new
            to_part[t, :, : 2 * size] = to_given[t, :, : 2 * size]
            to_part[t, :, 2 * size :] = to_new * reset
            later = (change * update + to_part[t] @ self.recur.T) * carry[t]
        self.d_recur += np.concatenate(olds).T @ to_part.reshape(-1, 3 * size)
        flat = inputs.ravel()
        order = np.argsort(flat, kind="stable")
        used, starts = np.unique(flat[order], return_index=True)
        self.d_embed[used] += np.add.reduceat(to_given.reshape(-1, 3 * size)[order], starts)

    def _step(self, tokens: int, rate: float) -> None:
        """One step of Adam with the mean gradient of a window."""
        if self.moments is None:
            self.moments = [np.zeros_like(self.vector), np.zeros_like(self.vector), 0]
        mean, square, count = self.moments
        self.gradient /= tokens
        norm = float(np.sqrt(self.gradient @ self.gradient))
        self.gradient *= min(1.0, CLIP / max(norm, 1e-9))
        self.moments[2] = count = count + 1
        mean += (1 - DECAY) * (self.gradient - mean)
        square += (1 - SQUARE_DECAY) * (self.gradient * self.gradient - square)
        rate *= min(1.0, count / WARM_UP) * np.sqrt(1 - SQUARE_DECAY**count) / (1 - DECAY**count)
        self.vector -= rate * mean / (np.sqrt(square) + 1e-6)
        self.gradient[:] = 0
