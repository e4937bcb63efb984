"""A small causal self-attention model over subword ids, in numpy.

Every id has input vectors of its own, added to those of its class, and an output of its own: the
model gives the group of a class, the class within it, and for ids that share a class the branch
and the leaf of the id, each from the context.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from parley.llm.learning import Adam

#: Classes of ids in groups of MEMBERS; the model gives the group first, then the class within it.
GROUPS, MEMBERS = 32, 16
CLASSES = GROUPS * MEMBERS
#: The last SHARED classes hold many ids each, at most FORK branches of FORK leaves.
SHARED, FORK = 128, 32
#: Width of the attention head, and ids in a block; an id sees its block and the one before.
WIDTH, SPAN = 16, 16
#: Weights trained as a whole, then tables trained row by row; the counted ones follow.
DENSE, TABLES = 6, 3
#: How far batches grow while a task trains; a large one costs half as much an id.
GROWTH = 16
#: Occurrences that the frequencies of all classes together stand for beside the counted pairs.
PRIOR = 20.0
#: Class of the input where there is no id. As an id, it follows the vocabulary.
PAD = CLASSES


class Places(NamedTuple):
    """Class of every id (PAD for the one after them), its leaf among those of all shared classes (-1: it has
    a class of its own), its frequency, and how many of the first groups hold exactly the ids that begin a word
    or end a text."""
    of: np.ndarray
    leaf: np.ndarray
    frequency: np.ndarray
    openers: int


class Weights(NamedTuple):
    """Query, key and value of every input class and weight by distance; what the attention head adds to the
    logits of the groups and to those of the members of each group; the logits of the branches of each
    shared class and of the leaves of each branch from the head and a bias (last row); what every id adds to
    the query, key and value of its class (nothing where there is no id); and what the last input adds to the
    logits of groups and members, which is counted and not trained."""
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    out_group: np.ndarray
    out: np.ndarray
    branch: np.ndarray
    leaf: np.ndarray
    own: np.ndarray
    last_group: np.ndarray
    last: np.ndarray

    @classmethod
    def start(cls, places: Places, pairs: np.ndarray | None = None) -> Weights:
        """Without context every id has its frequency, given how often each class follows each input class (``pairs``)."""
        rng = np.random.default_rng(11)
        table = [rng.normal(0, 0.3, (CLASSES + 1, WIDTH)).astype(np.float32) for _ in range(3)]
        frequency = np.bincount(places.of[:-1], places.frequency, CLASSES) + 1e-9
        following = np.tile(frequency, (CLASSES + 1, 1)) * PRIOR
        if pairs is not None:
            following += pairs
        groups = following.reshape(-1, GROUPS, MEMBERS).sum(axis=2)
        members = following / np.repeat(groups, MEMBERS, axis=1)
        groups /= groups.sum(axis=1, keepdims=True)
        rare = places.leaf >= 0
        leaves = np.bincount(places.leaf[rare], places.frequency[rare], SHARED * FORK * FORK).reshape(-1, FORK)
        deep = []
        for f in (leaves.sum(axis=1).reshape(-1, FORK), leaves):
            w = np.zeros((len(f), WIDTH + 1, FORK), np.float32)
            w[:, -1] = np.log(np.maximum(f / np.maximum(f.sum(axis=1, keepdims=True), 1e-30), 1e-30))
            deep.append(w)
        return cls(*table, np.zeros(2 * SPAN, np.float32), np.zeros((WIDTH, GROUPS), np.float32),
                   np.zeros((WIDTH, CLASSES), np.float32), *deep, np.zeros((len(places.of), 3 * WIDTH), np.float32),
                   *(np.log(f).astype(np.float32) for f in (groups, members)))

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self])

    def filled(self, values: np.ndarray) -> Weights:
        parts = np.split(values.astype(np.float32), np.cumsum([w.size for w in self])[:-1])
        return Weights(*(p.reshape(w.shape) for p, w in zip(parts, self)))


#: Distance from each place of a block to each place of the two blocks it sees; later places are out of sight.
_APART = SPAN + np.arange(SPAN)[:, None] - np.arange(2 * SPAN)[None, :]
_SEEN = _APART >= 0
#: numpy has a quicker exp2 than exp.
_LOG2E = np.float32(np.log2(np.e))


def windows(ids: np.ndarray, sizes: np.ndarray, end: int, pad: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts (consecutive runs of ``ids`` of the given ``sizes``) into blocks.

    Returns what each block sees (the block before, then its own inputs), its targets, and the place
    of every id among the targets. The input of a place is the id before it; a text starts
    after an ``end``.
    """
    blocks = -(-sizes // SPAN)
    first = np.cumsum(blocks) - blocks
    begin = np.cumsum(sizes) - sizes
    place = np.arange(len(ids)) + np.repeat(first * SPAN - begin, sizes)
    inputs, targets = np.full(blocks.sum() * SPAN, pad), np.full(blocks.sum() * SPAN, -1)
    targets[place] = ids
    before = np.concatenate(([end], ids[:-1]))
    before[begin[sizes > 0]] = end
    inputs[place] = before
    inputs = inputs.reshape(-1, SPAN)
    earlier = np.vstack([np.full((1, SPAN), pad), inputs[:-1]])
    earlier[first[sizes > 0]] = pad
    return np.hstack([earlier, inputs]), targets.reshape(-1, SPAN), place


class _Heads(NamedTuple):
    """Weights have the place seen before the place that sees."""
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    head: np.ndarray


def _turned(stack: np.ndarray, factor: np.ndarray | float = 1) -> np.ndarray:
    """A scaled copy of a stack of matrices with rows and columns swapped."""
    out = np.empty((len(stack), stack.shape[2], stack.shape[1]), np.float32)
    return np.multiply(stack.transpose(0, 2, 1), np.float32(factor), out=out)


def _exp(logits: np.ndarray) -> np.ndarray:
    """In place."""
    logits *= _LOG2E
    return np.exp2(logits, out=logits)


def _inputs(w: Weights, places: Places, ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
    """Queries, and keys with values, of the given ids."""
    rows = np.hstack([w.query, w.key, w.value]).take(places.of[ids], axis=0) + w.own[ids]
    return np.ascontiguousarray(rows[:, :WIDTH]), np.ascontiguousarray(rows[:, WIDTH:])


def _attend(w: Weights, inputs: tuple[np.ndarray, np.ndarray], seen: np.ndarray, padding: np.ndarray) -> _Heads:
    """Attention of every place of a block over the rows ``seen`` of the inputs; ``padding`` has no weight."""
    query, both = inputs[0].take(seen[:, SPAN:], axis=0), inputs[1].take(seen, axis=0)
    key, value = both[:, :, :WIDTH], both[:, :, WIDTH:]
    weight = key @ _turned(query, _LOG2E)
    np.exp2(weight, out=weight)
    by_distance = np.where(_SEEN, np.exp(w.distance)[np.maximum(_APART, 0)], np.float32(0)).T
    flat = weight.reshape(len(seen), -1)
    flat *= by_distance.ravel()
    short = np.flatnonzero(padding.any(axis=1))
    weight[short] *= ~padding[short][:, :, None]
    total = (np.ones((1, 2 * SPAN), np.float32) @ weight).reshape(-1, SPAN, 1)
    return _Heads(query, key, value, weight, total, (weight.transpose(0, 2, 1) @ value) / total)


class _Members(NamedTuple):
    """Targets in the order of their groups: where each stands, where each group begins, heads and logits."""
    order: np.ndarray
    edges: list[int]
    head: np.ndarray
    logits: np.ndarray


def _logits(w: Weights, last: np.ndarray, head: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, _Members]:
    """Logits of all groups, and of the members of each target's group."""
    group = own // MEMBERS
    order = np.argsort(group.astype(np.uint8), kind="stable")
    edges = [0, *np.cumsum(np.bincount(group, minlength=GROUPS)).tolist()]
    sorted_head = head.take(order, axis=0)
    members = w.last.reshape(-1, MEMBERS).take((last * GROUPS + group)[order], axis=0)
    for g, (a, b) in enumerate(zip(edges, edges[1:])):
        members[a:b] += sorted_head[a:b] @ w.out[:, g * MEMBERS:(g + 1) * MEMBERS]
    groups = head @ w.out_group
    groups += w.last_group.take(last, axis=0)
    return groups, _Members(order, edges, sorted_head, members)


def _with_one(head: np.ndarray) -> np.ndarray:
    return np.hstack([head, np.ones((len(head), 1), np.float32)])


def _deep(w: Weights, leaf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the branches of each target's class and the leaves of its branch: row, weights and the one that is hit."""
    return [(node, table.take(node, axis=0), hit % FORK) for table, node, hit in (
        (w.branch, leaf // FORK**2, leaf // FORK), (w.leaf, leaf // FORK, leaf))]


def _log_share(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Changes the logits to their exponentials."""
    hit = logits[np.arange(len(chosen)), chosen]
    return hit - np.log(_exp(logits) @ np.ones(logits.shape[1], np.float32))


def log_probabilities(w: Weights, places: Places, seen: np.ndarray,
                      targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of every target given what comes before it; 0 where there is none.

    The second array has that of the target being any id that begins a word or ends the text.
    """
    found, opening = np.zeros(targets.shape, np.float32), np.zeros(targets.shape, np.float32)
    inputs, pad = _inputs(w, places, slice(None)), len(places.of) - 1
    begins = (np.arange(GROUPS) < places.openers).astype(np.float32)
    for at in range(0, len(seen), 256):
        part, real = seen[at:at + 256], targets[at:at + 256]
        flat = np.maximum(real, 0).ravel()
        own, leaf = places.of.take(flat), places.leaf.take(flat)
        head = _attend(w, inputs, part, part == pad).head.reshape(-1, WIDTH)
        groups, members = _logits(w, places.of.take(part[:, SPAN:]).ravel(), head, own)
        logs = _log_share(groups, own // MEMBERS)
        logs[members.order] += _log_share(members.logits, own[members.order] % MEMBERS)
        opens = np.log((groups @ begins) / (groups @ np.ones(GROUPS, np.float32)))
        rare = np.flatnonzero(leaf >= 0)
        with_one = _with_one(head[rare])[:, None]
        for _, table, hit in _deep(w, leaf[rare]):
            logs[rare] += _log_share((with_one @ table)[:, 0], hit)
        found[at:at + 256] = np.where(real >= 0, logs.reshape(real.shape), 0)
        opening[at:at + 256] = np.where(real >= 0, opens.reshape(real.shape), 0)
    return found, opening


def _errors(logits: np.ndarray, chosen: np.ndarray, weight: np.float32) -> np.ndarray:
    """Shares less 1 for the chosen ones, times ``weight``, in place of the logits."""
    shares = _exp(logits)
    shares *= (weight / (shares @ np.ones(shares.shape[1], np.float32)))[:, None]
    shares[np.arange(len(chosen)), chosen] -= weight
    return shares


class Rows(NamedTuple):
    """Gradients of some rows of a table; the others have none."""
    at: np.ndarray
    values: np.ndarray


def _sums(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of each key below ``n``, as differences of running sums in the order of keys.

    Products with a triangle of ones give the running sums within every SPAN rows.
    """
    order = np.argsort(keys.astype(np.uint16) if n <= 1 << 16 else keys, kind="stable")
    width = rows.shape[1]
    running = np.zeros((-(-len(keys) // SPAN) + 1, SPAN, width), np.float32)
    padded = np.concatenate([order, np.zeros(-len(order) % SPAN, order.dtype)])
    np.matmul(np.tri(SPAN, dtype=np.float32), rows.take(padded, axis=0).reshape(-1, SPAN, width), out=running[1:])
    before = np.cumsum(running[:-1, -1], axis=0, dtype=np.float64)
    last = np.cumsum(np.bincount(keys, minlength=n)) - 1 + SPAN
    total = running.reshape(-1, width).take(last, axis=0) + before.take(np.maximum(last // SPAN - 1, 0), axis=0)
    return np.diff(total, axis=0, prepend=0).astype(np.float32)


def _row_products(keys: np.ndarray, left: np.ndarray, right: np.ndarray) -> Rows:
    """Sum of the outer products of the rows of ``left`` and ``right`` for each key."""
    order = np.argsort(keys, kind="stable")
    keys, left, right = keys[order], left[order], right[order]
    begin = np.flatnonzero(np.diff(keys, prepend=-1))
    values = np.empty((len(begin), left.shape[1], right.shape[1]), np.float32)
    for i, (a, b) in enumerate(zip(begin.tolist(), [*begin[1:].tolist(), len(keys)])):
        np.dot(left[a:b].T, right[a:b], out=values[i])
    return Rows(keys[begin], values)


def gradients(w: Weights, places: Places, ids: np.ndarray, targets: np.ndarray) -> list[np.ndarray | Rows]:
    """Gradients of the mean negative log probability of the targets, for all weights that are trained."""
    pad = len(places.of) - 1
    present = np.zeros(pad + 1, bool)
    present[ids] = True
    some = np.flatnonzero(present)
    number = np.zeros(pad + 1, np.int64)
    number[some] = np.arange(len(some))
    seen = number.take(ids)
    own = _attend(w, _inputs(w, places, some), seen, ids == pad)
    real, flat = targets.ravel() >= 0, np.maximum(targets, 0).ravel()
    target, leaf, head = places.of.take(flat), places.leaf.take(flat), own.head.reshape(-1, WIDTH)
    groups, members = _logits(w, places.of.take(ids[:, SPAN:]).ravel(), head, target)
    share = np.float32(1 / max(real.sum(), 1))
    d_groups = _errors(groups, target // MEMBERS, share)
    d_members = _errors(members.logits, target[members.order] % MEMBERS, share)
    d_groups[~real] = 0
    d_members[~real[members.order]] = 0
    d_sorted, d_out = np.empty_like(head), np.empty_like(w.out)
    for g, (a, b) in enumerate(zip(members.edges, members.edges[1:])):
        columns = slice(g * MEMBERS, (g + 1) * MEMBERS)
        np.dot(d_members[a:b], w.out[:, columns].T, out=d_sorted[a:b])
        d_out[:, columns] = members.head[a:b].T @ d_members[a:b]
    back = np.empty_like(members.order)
    back[members.order] = np.arange(len(back))
    d_head = d_groups @ w.out_group.T
    d_head += d_sorted.take(back, axis=0)
    rare, deep = np.flatnonzero((leaf >= 0) & real), []
    with_one = _with_one(head[rare])
    for node, table, hit in _deep(w, leaf[rare]):
        d = _errors((with_one[:, None] @ table)[:, 0], hit, share)
        d_head[rare] += (table[:, :-1] @ d[:, :, None])[:, :, 0]
        deep.append(_row_products(node, with_one, d))
    d_head = d_head.reshape(own.head.shape) / own.total
    d_score = own.value @ _turned(d_head)
    d_score -= np.einsum("bij,bij->bi", d_head, own.head)[:, None]
    d_score *= own.weight
    d_both = np.empty((*seen.shape, 2 * WIDTH), np.float32)
    np.matmul(d_score, own.query, out=d_both[:, :, :WIDTH])
    np.matmul(own.weight, d_head, out=d_both[:, :, WIDTH:])
    by_distance = np.bincount(np.maximum(_APART, 0).ravel(), d_score.sum(axis=0).T.ravel(), 2 * SPAN)
    d_own = np.hstack([_sums(seen[:, SPAN:].ravel(), (d_score.transpose(0, 2, 1) @ own.key).reshape(-1, WIDTH), len(some)),
                       _sums(seen.ravel(), d_both.reshape(-1, 2 * WIDTH), len(some))])
    d_own[some == pad] = 0
    by_class = _sums(places.of[some], d_own, CLASSES + 1)
    return [*(by_class[:, k:k + WIDTH] for k in range(0, 3 * WIDTH, WIDTH)), by_distance.astype(np.float32),
            head.T @ d_groups, d_out, *deep, Rows(some, d_own)]


def train(w: Weights, places: Places, parts: Iterable[tuple[np.ndarray, np.ndarray]], rate: float = 0.025,
          batch: int = 32, row_rate: float = 0.2) -> tuple[Weights, list[np.ndarray]]:
    """One pass over all parts (seen, targets) in turn, the blocks of each in shuffled order.

    Steps shrink with the root of their number, so that the pass may be of any length; batches grow
    to GROWTH times ``batch``. Tables with a row for each id or branch take Adagrad steps in the rows that
    a batch touches. Returns the weights and how many batches touched each row of those tables.
    """
    w, rng = Weights(*(x.copy() for x in w)), np.random.default_rng(13)
    dense, tables = list(w[:DENSE]), w[DENSE:DENSE + TABLES]
    adam = Adam(dense, rate)
    squares, touched = [np.ones_like(x) for x in tables], [np.zeros(len(x), np.float32) for x in tables]
    for seen, targets in parts:
        order, at = rng.permutation(len(seen)), 0
        while at < len(order):
            rows = order[at:at + batch * min(1 + adam.step // 50, GROWTH)]
            at += len(rows)
            found = gradients(w, places, seen.take(rows, axis=0), targets.take(rows, axis=0))
            adam.rate = rate / np.sqrt(1 + adam.step / 100)
            adam.update(found[:DENSE])
            n_targets = np.float32((targets[rows] >= 0).sum())
            for table, square, n, (row, g) in zip(tables, squares, touched, found[DENSE:]):
                g *= n_targets
                sums = square.take(row, axis=0)
                sums += g * g
                square[row] = sums
                g /= np.sqrt(sums, out=sums)
                g *= row_rate
                table[row] = table.take(row, axis=0) - g
                n[row] += 1
    return w, touched
