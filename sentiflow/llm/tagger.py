"""A character tagger: bidirectional LSTM with CRF transitions, trained in numpy.

Texts are read in windows around digits and ``@`` signs, since every labelled
kind of span has one. Neighbouring windows overlap by half. Where they do, a
character's scores are the mean of both, weighted by its distance from the
windows' edges. Each unbroken run of windows is then decoded in one piece, so a
span is never cut at a window's edge. Tags are 0 for outside, ``1 + 2k`` for the
first and ``2 + 2k`` for a further character of kind ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK, CONTEXT = 32, 16
WINDOW = BLOCK + 2 * CONTEXT
HIDDEN, EMBEDDED = 16, 12
_SYMBOLS = 130


def code_points(text: str) -> np.ndarray:
    """Input numbers: ASCII as it is (0 is padding), other letters 128, other characters 129."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return np.where(points < 128, points, np.where(points < 0x2000, 128, 129)).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(inputs: np.ndarray, weights: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Outputs for inputs of shape (time, row, 4 * HIDDEN); the steps' inner values if ``keep``."""
    hidden = cell = np.zeros((inputs.shape[1], HIDDEN), dtype=np.float32)
    out, steps = np.empty((*inputs.shape[:2], HIDDEN), dtype=np.float32), []
    for t in range(len(inputs)):
        total = inputs[t] + hidden @ weights
        gates, new = _sigmoid(total[:, : 3 * HIDDEN]), np.tanh(total[:, 3 * HIDDEN :])
        enter, forget, leave = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        before, previous = cell, hidden
        cell = forget * cell + enter * new
        shown = np.tanh(cell)
        out[t] = hidden = leave * shown
        if keep:
            steps.append((enter, forget, leave, new, before, shown, previous))
    return out, steps


def _lstm_gradient(change: np.ndarray, weights: np.ndarray, steps: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and the recurrent weights."""
    inputs, recurrent = np.empty((*change.shape[:2], 4 * HIDDEN), dtype=np.float32), np.zeros_like(weights)
    hidden = cell = np.zeros(change.shape[1:], dtype=np.float32)
    for t in range(len(change) - 1, -1, -1):
        enter, forget, leave, new, before, shown, previous = steps[t]
        hidden = hidden + change[t]
        cell = cell + hidden * leave * (1 - shown**2)
        inputs[t] = np.concatenate([cell * new * enter * (1 - enter), cell * before * forget * (1 - forget), hidden * shown * leave * (1 - leave), cell * enter * (1 - new**2)], axis=1)
        recurrent += previous.T @ inputs[t]
        hidden, cell = inputs[t] @ weights.T, cell * forget
    return inputs, recurrent


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(x - most).sum(axis=axis))


@dataclass
class Tagger:
    parameters: dict[str, np.ndarray]

    def _emissions(self, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Tag scores of shape (time, row, tag)."""
        p = self.parameters
        embedded = p["symbols"][windows.T]
        ahead, first = _lstm(embedded @ p["ahead_in"] + p["ahead_bias"], p["ahead"], keep)
        back, second = _lstm((embedded @ p["back_in"] + p["back_bias"])[::-1], p["back"], keep)
        joined = np.concatenate([ahead, back[::-1]], axis=2)
        return joined @ p["out"] + p["out_bias"], (embedded, joined, first, second)

    def _gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the negative log-likelihood of the tags under the random field, per window."""
        p, tags = self.parameters, tags.T
        scores, (embedded, joined, first, second) = self._emissions(windows, keep=True)
        length, rows, _ = scores.shape
        moves = p["moves"]
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            forward[t] += _log_sum(forward[t - 1][:, :, None] + moves, 1)
            backward[-1 - t] = _log_sum(moves + (scores[-t] + backward[-t])[:, None, :], 2)
        total = _log_sum(forward[-1], 1)
        change = np.exp(forward + backward - total[:, None]).astype(np.float32)
        np.put_along_axis(change, tags[:, :, None], np.take_along_axis(change, tags[:, :, None], 2) - 1, 2)
        pairs = np.exp(forward[:-1, :, :, None] + moves + (scores[1:] + backward[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        inner = change @ p["out"].T
        ahead, ahead_weights = _lstm_gradient(inner[:, :, :HIDDEN], p["ahead"], first)
        back, back_weights = _lstm_gradient(inner[::-1, :, HIDDEN:], p["back"], second)
        back = back[::-1]
        flat = lambda x: x.reshape(-1, x.shape[-1])
        symbols = np.zeros_like(p["symbols"])
        np.add.at(symbols, windows.T.reshape(-1), flat(ahead @ p["ahead_in"].T + back @ p["back_in"].T))
        found = {
            "symbols": symbols, "moves": pairs, "out": flat(joined).T @ flat(change), "out_bias": flat(change).sum(0),
            "ahead": ahead_weights, "ahead_in": flat(embedded).T @ flat(ahead), "ahead_bias": flat(ahead).sum(0),
            "back": back_weights, "back_in": flat(embedded).T @ flat(back), "back_bias": flat(back).sum(0),
        }
        return {name: value / rows for name, value in found.items()}

    @staticmethod
    def fit(windows: np.ndarray, tags: np.ndarray, n_tags: int, steps: int = 600, rows: int = 64, rate: float = 0.02) -> Tagger:
        """Train on windows and tags of shape (row, WINDOW), with Adam steps on random rows.

        Without windows the tagger finds nothing.
        """
        rng = np.random.default_rng(7)
        shapes = {
            "symbols": (_SYMBOLS, EMBEDDED), "moves": (n_tags, n_tags), "out": (2 * HIDDEN, n_tags), "out_bias": (n_tags,),
            "ahead": (HIDDEN, 4 * HIDDEN), "ahead_in": (EMBEDDED, 4 * HIDDEN), "ahead_bias": (4 * HIDDEN,),
            "back": (HIDDEN, 4 * HIDDEN), "back_in": (EMBEDDED, 4 * HIDDEN), "back_bias": (4 * HIDDEN,),
        }
        model = Tagger({name: rng.normal(0, 0.2, shape).astype(np.float32) * (len(shape) > 1) for name, shape in shapes.items()})
        model.parameters["out_bias"][0] = 2
        mean = {name: np.zeros_like(value) for name, value in model.parameters.items()}
        square = {name: np.zeros_like(value) for name, value in model.parameters.items()}
        for step in range(1, steps + 1 if len(windows) else 1):
            chosen = rng.integers(0, len(windows), rows)
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for name, change in model._gradients(windows[chosen], tags[chosen]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * change
                square[name] = 0.99 * square[name] + 0.01 * change**2
                model.parameters[name] = (model.parameters[name] - pace * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return model

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest tags of each run of characters, one run after another.

        ``scores`` holds the runs' tag scores in the same order. All runs are
        stepped through together, the longest first, so that those still going
        on are always the first rows.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        going = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        best, origins = scores[starts], np.zeros(scores.shape, dtype=np.uint8)
        for t in range(1, lengths[0]):
            n = going[t]
            reached = best[:n, :, None] + self.parameters["moves"]
            origins[starts[:n] + t] = reached.argmax(axis=1)
            best[:n] = reached.max(axis=1) + scores[starts[:n] + t]
        tags, last = np.zeros(len(scores), dtype=np.uint8), best.argmax(axis=1).astype(np.uint8)
        for t in range(lengths[0] - 1, -1, -1):
            at = starts[: going[t]] + t
            tags[at] = last[: going[t]]
            last[: going[t]] = origins[at, tags[at]]
        return tags

    @staticmethod
    def blocks(points: np.ndarray) -> np.ndarray:
        """Numbers of the blocks with a digit or ``@``, and of their neighbours."""
        near = np.unique(np.flatnonzero(((points >= 48) & (points < 58)) | (points == 64)) // BLOCK)
        around = np.unique(np.concatenate([near - 1, near, near + 1]))
        return around[(around >= 0) & (around * BLOCK < len(points))]

    @staticmethod
    def windows(values: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The blocks' values with ``CONTEXT`` more on either side, 0 beyond the text."""
        padded = np.concatenate([np.zeros(CONTEXT, dtype=values.dtype), values, np.zeros(WINDOW, dtype=values.dtype)])
        return padded[blocks[:, None] * BLOCK + np.arange(WINDOW)]

    def _run_scores(self, windows: np.ndarray, run: np.ndarray, at_once: int) -> np.ndarray:
        """Tag scores of every character of the runs; ``run`` numbers the run of each window.

        A run of n windows has n + 1 halves: each window adds to two of them.
        """
        halves = np.zeros((len(windows) + run[-1] + 1, BLOCK, len(self.parameters["moves"])), dtype=np.float32)
        weights = np.zeros((len(halves), BLOCK, 1), dtype=np.float32)
        rising = ((np.arange(BLOCK, dtype=np.float32) + 0.5) / BLOCK)[:, None]
        for a in range(0, len(windows), at_once):
            scores = self._emissions(windows[a : a + at_once])[0].transpose(1, 0, 2)
            first = np.arange(a, a + len(scores)) + run[a : a + at_once]
            for half, weight, part in ((first, rising, scores[:, :BLOCK]), (first + 1, rising[::-1], scores[:, BLOCK:])):
                halves[half] += weight * part
                weights[half] += weight
        return (halves / weights).reshape(-1, halves.shape[2])

    def spans(self, texts: list[str], at_once: int = 4096) -> Iterator[list[tuple[int, int, int]]]:
        """(start, kind, end) of the spans in each text, in order."""
        held, size = [], 0
        for text in texts:
            points = code_points(text)
            held.append((points, self.blocks(points)))
            size += len(held[-1][1])
            if size >= at_once:
                yield from self._spans(held, at_once)
                held, size = [], 0
        yield from self._spans(held, at_once)

    def _spans(self, texts: list[tuple[np.ndarray, np.ndarray]], at_once: int) -> Iterator[list[tuple[int, int, int]]]:
        counts = np.array([len(blocks) for _, blocks in texts], dtype=np.int64)
        if not counts.sum():
            yield from ([] for _ in texts)
            return
        blocks, text = np.concatenate([b for _, b in texts]), np.repeat(np.arange(len(texts)), counts)
        begins = np.concatenate([[True], (np.diff(blocks) != 1) | (np.diff(text) != 0)])
        run = np.cumsum(begins) - 1
        lengths = (np.bincount(run) + 1) * BLOCK
        tags = self.decode(self._run_scores(np.concatenate([self.windows(*x) for x in texts if len(x[1])]), run, at_once), lengths)
        at = np.arange(len(tags)) + np.repeat(blocks[begins] * BLOCK - CONTEXT - (np.cumsum(lengths) - lengths), lengths)
        cuts = np.searchsorted(np.repeat(text[begins], lengths), np.arange(len(texts) + 1))
        for (points, _), a, b in zip(texts, cuts[:-1], cuts[1:], strict=True):
            yield self._joined(len(points), at[a:b], tags[a:b].astype(np.int64))

    @staticmethod
    def _joined(length: int, at: np.ndarray, tag: np.ndarray) -> list[tuple[int, int, int]]:
        """The spans of a text from the tags of some of its characters."""
        used = (tag > 0) & (at >= 0) & (at < length)
        at, tag = at[used], tag[used]
        if not len(at):
            return []
        kind = (tag - 1) // 2
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(kind) != 0) | (tag[1:] % 2 == 1)]))
        ends = np.append(starts[1:], len(at)) - 1
        return [(int(at[a]), int(kind[a]), int(at[b]) + 1) for a, b in zip(starts, ends, strict=True)]
