"""Forests of decision trees, evaluated on whole columns of rows.

A tree is cut into parts of up to eight splits.  The outcomes of a part's splits
make up one byte per row, and what the part's leaves add to the result is looked up
under that byte, so a row costs a few array operations per tree instead of a walk.
"""

from __future__ import annotations

import re
import sys

import numpy as np
from pyspark import cloudpickle

# Ship this module's code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_SPLITS = 8  # their outcomes fill a byte; a leaf behind more splits has a part of its own


def cut_tree(splits: dict[int, tuple[int, float]], leaves: list[tuple]) -> list[tuple]:
    """The parts ``(tests, outputs, tables)`` of one tree.

    ``splits`` gives each split's feature and threshold.  A leaf is ``(conditions,
    table, outputs)``: bit k of its pattern says whether all ``(split, goes left)``
    in ``conditions[k]`` hold, and it adds ``table[pattern]`` to ``outputs``.
    """
    groups: list[tuple[list[int], list[tuple]]] = []
    for leaf in leaves:
        used = [split for group in leaf[0] for split, _ in group]
        joined = list(dict.fromkeys([*groups[-1][0], *used])) if groups else []
        if groups and len(joined) <= PART_SPLITS:
            groups[-1] = joined, [*groups[-1][1], leaf]
        else:
            groups.append((list(dict.fromkeys(used)), [leaf]))
    return [_part(splits, used, members) for used, members in groups]


def _part(splits: dict[int, tuple[int, float]], used: list[int], leaves: list[tuple]) -> tuple:
    outcomes = np.arange(1 << len(used))
    goes_left = {split: (outcomes >> bit & 1).astype(bool) for bit, split in enumerate(used)}
    outputs = sorted({output for leaf in leaves for output in leaf[2]})
    tables = np.zeros((len(outputs), len(outcomes)))
    for conditions, table, added in leaves:
        pattern = np.zeros(len(outcomes), np.int64)
        for bit, group in enumerate(conditions):
            holds = np.ones(len(outcomes), bool)
            for split, left in group:
                holds &= goes_left[split] == left
            pattern |= holds.astype(np.int64) << bit
        for column, output in enumerate(added):
            tables[outputs.index(output)] += table[pattern, column]
    return [splits[split] for split in used], outputs, tables


def evaluate(parts: list[tuple], columns: np.ndarray, outputs: int) -> np.ndarray:
    """The sums of all parts as (outputs x rows), for the rows whose features are ``columns`` (features x rows)."""
    rows = columns.shape[1]
    out, holds = np.zeros((outputs, rows)), np.empty(rows, bool)
    for tests, added, tables in parts:
        code = np.zeros(rows, np.uint8 if len(tests) <= PART_SPLITS else np.int64)
        for feature, threshold in reversed(tests):
            np.less_equal(columns[feature], threshold, out=holds)
            code += code
            code |= holds.view(np.uint8)
        at = code.astype(np.intp)
        for output, table in zip(added, tables):
            out[output] += table.take(at, mode="clip")  # no code lies outside, and clipping is faster than checking
    return out


_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|(Else)|Predict: (\S+)|Tree \d+ \(weight (\S+)\)")


def margin_parts(description: str) -> list[tuple]:
    """Parts that add up an ensemble's margin, from the ``toDebugString`` of an MLlib model whose splits all compare numbers."""
    trees: list[tuple[dict, list]] = []
    weight, path = 1.0, []
    for line in description.splitlines():
        found = _LINE.match(line.strip())
        if not found:
            continue
        feature, threshold, other, value, tree = found.groups()
        if tree:
            weight, path = float(tree), []
            trees.append(({}, []))
        elif feature:
            splits = trees[-1][0]
            path.append((len(splits), True))
            splits[len(splits)] = int(feature), float(threshold)
        elif other:
            # The right branch belongs to the innermost split whose left one is complete.
            while not path[-1][1]:
                path.pop()
            path[-1] = path[-1][0], False
        else:
            trees[-1][1].append(([list(path)], np.array([[0.0], [weight * float(value)]]), [0]))
    return [part for splits, leaves in trees for part in cut_tree(splits, leaves)]
