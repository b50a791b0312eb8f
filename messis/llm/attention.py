"""A small causal self-attention model over subword ids, trained and evaluated in NumPy.

One layer suffices here, so queries, keys, values and the residual input are rows of learnt tables. Each
position attends to itself and the positions up to REACH before it, by content and by distance. The next subword is
predicted in two steps, a group and a member of it. The most frequent subwords are members of their own; the rest share
the last members and are told apart by their frequency.
"""

from __future__ import annotations

from copy import copy
from functools import lru_cache

import numpy as np

#: Width of the vectors, positions looked back on, known input ids, groups that start or continue a word, members of each.
WIDTH, REACH, INPUTS, STARTS, CONTINUATIONS, MEMBERS = 16, 8, 8192, 8, 12, 64
#: Blocks of REACH positions in a training step, and its rate.
BATCH, RATE = 1024, 0.02
_NEVER = np.float32(-1e9)


@lru_cache(maxsize=1)
def _distances() -> tuple[np.ndarray, np.ndarray]:
    """Distance from each of REACH queries back to each of 2 * REACH keys, and whether it may look there."""
    back = np.arange(REACH)[:, None] + REACH - np.arange(2 * REACH)
    return np.clip(back, 0, REACH), (back >= 0) & (back <= REACH)


def _exp(x: np.ndarray) -> np.ndarray:
    """Exponentials in place, kept in range."""
    np.minimum(x, np.float32(80), out=x)
    return np.exp(x, out=x)


def _sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which is short: a product with ones is faster than a reduction."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], np.float32)).reshape(*x.shape[:-1], 1)


def _contexts(x: np.ndarray) -> np.ndarray:
    """Each block but the first with the one before it, as a view of ``x`` (blocks, REACH, width)."""
    return np.lib.stride_tricks.as_strided(x, (len(x) - 1, 2 * REACH, x.shape[2]), x.strides)


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of REACH positions for sequences of the given sizes.

    Returns the place of each position in the padded blocks, and whether each block continues the one before it. A
    block is scored with the one before it as context, so windows overlap and each position is scored once.
    """
    blocks = -(-sizes // REACH)
    first = np.cumsum(blocks) - blocks
    place = np.repeat(first * REACH - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
    goes_on = np.ones(int(blocks.sum()), bool)
    goes_on[first[sizes > 0]] = False
    return place, goes_on


def _by_group(classes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order of the positions by group, and the groups that occur with their places in this order."""
    group = (classes // MEMBERS).astype(np.int16)
    cuts = np.concatenate(([0], np.cumsum(np.bincount(group, minlength=STARTS + CONTINUATIONS))))
    return np.argsort(group, kind="stable"), [(g, slice(cuts[g], cuts[g + 1])) for g in range(len(cuts) - 1) if cuts[g + 1] > cuts[g]]


class AttentionModel:
    """Predicts ids from those before them; ``starts`` tells which ids begin a word, ``counts`` how often each occurs in training."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, starts: np.ndarray, end: int, rounds: int = 800, seed: int = 0) -> None:
        """Fit to sequences of the given sizes by ``rounds`` steps."""
        self._prepare(np.bincount(ids, minlength=len(starts)), starts, end, seed)
        learner, blocks = Learner(self), len(windows(sizes)[1])
        steps = max(1, -(-blocks // BATCH))
        for done in range(0, rounds, steps):
            learner.learn(ids, sizes, RATE * min(1.0, 2 * (1 - done / rounds)))

    @classmethod
    def untrained(cls, counts: np.ndarray, starts: np.ndarray, end: int, seed: int = 0) -> AttentionModel:
        """A model to be trained on sequences in which the ids occur that often."""
        model = cls.__new__(cls)
        model._prepare(counts, starts, end, seed)
        return model

    def _prepare(self, counts: np.ndarray, starts: np.ndarray, end: int, seed: int) -> None:
        counts = counts.astype(np.float64)
        self.end, self.inputs = end, np.where(starts, 0, 1).astype(np.int32)
        common = np.argsort(-counts, kind="stable")[: INPUTS - 2]
        self.inputs[common] = np.arange(2, len(common) + 2)
        self.classes = np.zeros(len(starts), np.int32)
        for own, base, number in ((starts, 0, STARTS), (~starts, STARTS, CONTINUATIONS)):
            order = np.flatnonzero(own)
            order = order[np.argsort(-counts[order], kind="stable")]
            self.classes[order] = MEMBERS * base + np.minimum(np.arange(len(order)), MEMBERS * number - 1)
        smooth = counts + 0.1
        self.share = np.log(smooth / np.bincount(self.classes, smooth)[self.classes]).astype(np.float32)
        rng = np.random.default_rng(seed)
        groups = STARTS + CONTINUATIONS
        mass = np.bincount(self.classes, smooth, groups * MEMBERS).reshape(groups, MEMBERS) + 1e-3
        shapes = (0.3, (INPUTS, 4 * WIDTH)), (0.1, REACH + 1), (0.3, (WIDTH, groups)), (0.3, (groups, WIDTH, MEMBERS))
        self.weights = [rng.normal(0, size, shape).astype(np.float32) for size, shape in shapes]
        self.weights += [np.log(mass.sum(1) / mass.sum()).astype(np.float32), np.log(mass / mass.sum(1, keepdims=True)).astype(np.float32)]

    def copy(self) -> AttentionModel:
        """A model whose weights can be trained apart from this one's."""
        model = copy(self)
        model.weights = [w.copy() for w in self.weights]
        return model

    def move(self, changes: np.ndarray) -> None:
        """Average what learners that began with these weights have changed, given the sum of their ``changes``.

        Each row of the table is averaged by how often the learners used it, so what one of them alone has seen is kept.
        """
        table, *others = self.weights
        used, rest = changes[table.size : table.size + INPUTS], changes[table.size + INPUTS :]
        table += changes[: table.size].reshape(table.shape) / np.maximum(used, 1)[:, None]
        for w in others:
            w += rest[: w.size].reshape(w.shape) / max(used.sum(), 1)
            rest = rest[w.size :]

    def _blocks(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Padded inputs (each id's predecessor, the end mark at first), the places of the ids, and which blocks go on."""
        place, goes_on = windows(sizes)
        before = np.empty_like(ids)
        before[1:] = ids[:-1]
        before[(np.cumsum(sizes) - sizes)[sizes > 0]] = self.end
        inputs = np.zeros(len(goes_on) * REACH, np.int32)
        inputs[place] = self.inputs[before]
        return inputs.reshape(-1, REACH), place, goes_on

    def score(self, ids: np.ndarray, sizes: np.ndarray, batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each id given those before it, and of the event that a word starts there."""
        inputs, place, goes_on = self._blocks(ids, sizes)
        hidden = np.empty((inputs.size, WIDTH), np.float32)
        table, near, head, members, bias, shares = self.weights
        back, seen = _distances()
        near = np.where(seen, near[back], _NEVER)
        inputs = np.concatenate([np.zeros((1, REACH), np.int32), inputs])
        for at in range(0, len(goes_on), batch):
            rows = table.take(inputs[at : at + batch + 1], 0)
            queries, keys, values, rest = np.split(rows, 4, axis=2)
            looks = (queries[1:] * np.float32(WIDTH**-0.5)) @ _contexts(keys).transpose(0, 2, 1)
            looks += near
            _exp(looks)[~goes_on[at : at + batch], :, :REACH] = 0
            out = looks @ _contexts(values)
            out /= _sums(looks)
            out += rest[1:]
            hidden[at * REACH : at * REACH + out.size // WIDTH] = out.reshape(-1, WIDTH)
        classes = self.classes[ids]
        order, groups = _by_group(classes)
        hidden, classes = hidden.take(place[order], 0), classes[order]
        scores, starts = np.empty(len(ids), np.float32), np.empty(len(ids), np.float32)
        kinds = np.ones((STARTS + CONTINUATIONS, 2), np.float32)
        kinds[STARTS:, 0] = 0
        for group, own in groups:
            for at in range(own.start, own.stop, 4096):
                part = slice(at, min(at + 4096, own.stop))
                logits = hidden[part] @ head + bias
                picked = logits[:, group].copy()
                sums = np.log(_exp(logits) @ kinds)
                starts[part] = sums[:, 0] - sums[:, 1]
                logits = hidden[part] @ members[group] + shares[group]
                picked += logits[np.arange(len(logits)), classes[part] % MEMBERS]
                scores[part] = picked - sums[:, 1] - np.log(_sums(_exp(logits))[:, 0])
        found = np.empty((2, len(ids)), np.float32)
        found[0, order], found[1, order] = scores, starts
        return found[0] + self.share[ids], found[1]


class Learner:
    """Adam on the cross-entropy of a model's classes. Only rows of the table that a step uses are moved by it."""

    def __init__(self, model: AttentionModel) -> None:
        self.model, self.steps, self.before = model, 0, [w.copy() for w in model.weights]
        self.moments = [[np.zeros_like(w), np.zeros_like(w)] for w in model.weights]
        #: How often each row of the table was used.
        self.used = np.zeros(INPUTS, np.int64)

    def learn(self, ids: np.ndarray, sizes: np.ndarray, rate: float) -> None:
        """Go once over sequences of the given sizes, with a lower rate for batches that are not full."""
        inputs, place, goes_on = self.model._blocks(ids, sizes)
        self.used += np.bincount(inputs.ravel()[place], minlength=INPUTS)
        targets = np.full(inputs.size, -1, np.int32)
        targets[place] = self.model.classes[ids]
        inputs = np.concatenate([np.zeros((1, REACH), np.int32), inputs])
        cuts = np.linspace(0, len(goes_on), max(1, -(-len(goes_on) // BATCH)) + 1).astype(int)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                self._step(inputs[a : b + 1], targets[a * REACH : b * REACH], goes_on[a:b], rate * min(1.0, 2 * (b - a) / BATCH))

    def changes(self) -> np.ndarray:
        """Changes of the weights times how often they were used, in a form that can be added up."""
        table, *others = (w - b for w, b in zip(self.model.weights, self.before, strict=True))
        return np.concatenate([(table * self.used[:, None]).ravel(), self.used, *(w.ravel() * self.used.sum() for w in others)]).astype(np.float32)

    def _step(self, inputs: np.ndarray, wanted: np.ndarray, goes_on: np.ndarray, rate: float) -> None:
        """``inputs`` begins with the block before the first."""
        table, near, head, members, bias, shares = self.model.weights
        back, seen = _distances()
        scale = np.float32(WIDTH**-0.5)
        rows = table.take(inputs, 0)
        queries, keys, values, rest = np.split(rows, 4, axis=2)
        queries, keys, values = queries[1:] * scale, _contexts(keys), _contexts(values)
        looks = queries @ keys.transpose(0, 2, 1)
        looks += np.where(seen, near[back], _NEVER)
        _exp(looks)[~goes_on, :, :REACH] = 0
        looks /= _sums(looks)
        flat = looks @ values
        flat += rest[1:]

        known = np.flatnonzero(wanted >= 0)
        order, groups = _by_group(wanted[known])
        known = known[order]
        wanted = wanted[known]
        each = np.float32(1 / len(known))
        own = flat.reshape(-1, WIDTH).take(known, 0)
        error = _exp(own @ head + bias)
        error *= each / _sums(error)
        error[np.arange(len(known)), wanted // MEMBERS] -= each
        d_own = error @ head.T
        d_members, d_shares = np.zeros_like(members), np.zeros_like(shares)
        for group, at in groups:
            inner = _exp(own[at] @ members[group] + shares[group])
            inner *= each / _sums(inner)
            inner[np.arange(len(inner)), wanted[at] % MEMBERS] -= each
            d_own[at] += inner @ members[group].T
            d_members[group], d_shares[group] = own[at].T @ inner, np.ones(len(inner), np.float32) @ inner

        d_hidden = np.zeros_like(flat)
        d_hidden.reshape(-1, WIDTH)[known] = d_own
        d_looks = d_hidden @ values.transpose(0, 2, 1)
        d_looks -= np.einsum("ijk,ijk->ij", d_looks, looks)[..., None]
        d_looks *= looks
        d_rows = np.empty_like(rows)
        d_rows[0] = 0
        np.multiply(d_looks @ keys, scale, out=d_rows[1:, :, :WIDTH])
        d_rows[1:, :, 3 * WIDTH :] = d_hidden
        for i, d in ((1, d_looks.transpose(0, 2, 1) @ queries), (2, looks.transpose(0, 2, 1) @ d_hidden)):
            d_rows[1:, :, i * WIDTH : (i + 1) * WIDTH] = d[:, REACH:]
            d_rows[:-1, :, i * WIDTH : (i + 1) * WIDTH] += d[:, :REACH]
        where = inputs.ravel().astype(np.int16)
        order = np.argsort(where, kind="stable")
        where = where[order]
        heads = np.flatnonzero(np.diff(where, prepend=-1))
        # two neighbouring numbers are added at once, as the parts of a complex one
        d_table = np.add.reduceat(d_rows.reshape(-1, 4 * WIDTH).take(order, 0).view(np.complex64), heads).view(np.float32)
        d_near = np.bincount(back[seen], d_looks.sum(0)[seen], REACH + 1).astype(np.float32)

        self.steps += 1
        every = slice(None)
        changes = (where[heads], d_table), (every, d_near), (every, own.T @ error), (every, d_members), (every, np.ones(len(own), np.float32) @ error), (every, d_shares)
        for w, (at, d), (mean, square) in zip(self.model.weights, changes, self.moments, strict=True):
            m, v = mean[at], square[at]
            m += np.float32(0.1) * (d - m)
            d *= d
            v += np.float32(0.01) * (d - v)
            mean[at], square[at] = m, v
            step = v / np.float32(1 - 0.99**self.steps)
            np.sqrt(step, out=step)
            step += np.float32(1e-8)
            np.divide(m, step, out=step)
            step *= np.float32(rate / (1 - 0.9**self.steps))
            w[at] -= step
