"""Regularised boosted regression trees on binned features, many fits side by side in one job.

With squared error, a tree depends on its rows only through how many there are, and the sum of their
labels, for each combination of binned features. Spark therefore learns the bins, deals every row to the
fits that train on it, and folds the rows into these cells. However long the table, a fit has at most
``bins`` cells for each numeric feature, multiplied, and that for each category, so one task grows all of
its trees. Tuning, refitting and leaving groups out are just more fits of the same job.

Splits and leaves follow second-order boosting: a leaf with residual sum G of n rows is worth G / (n + penalty),
and a split gains what its two sides' G^2 / (n + penalty) exceed that of the whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bladewear.functions.physics import nan_to_null

NODES = "fit string, tree int, node int, feature int, threshold double, category string, value double, rows long, gain double"
LEAF = -1
# Rows explained at once: each is held against every leaf.
EXPLAINED = 256


@dataclass(frozen=True)
class Boosting:
    """Number of trees, learning rate, penalty on the leaves, and the most bins of a numeric feature."""

    trees: int = 100
    rate: float = 0.1
    penalty: float = 1.0
    bins: int = 32


def cells(rows: DataFrame, numeric: Sequence[str], category: str, label: str, bins: int) -> DataFrame:
    """Rows and label sums per fit and combination of binned features, with the fit's bin edges.

    ``rows`` has an array column ``fits`` of (fit, depth), the fits that a row trains. Edges are approximate
    quantiles of the fit's own rows, so a fit learns nothing from others. Labels are summed as decimals:
    the same rows give the same sums in any order.
    """
    quantiles = [k / bins for k in range(1, bins)]
    dealt = rows.select(F.explode("fits").alias("of"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(numeric)],
                        F.col(category).cast("string").alias("category"), F.col(label).cast("decimal(38,12)").alias("label")).select("of.*", "*").drop("of")
    names = [f"x{i}" for i in range(len(numeric))]
    edges = dealt.groupBy("fit").agg(*[F.array_distinct(F.percentile_approx(x, quantiles, 10_000)).alias(f"edges_{x}") for x in names])
    placed = dealt.join(edges, "fit").withColumns({x: F.size(F.filter(f"edges_{x}", lambda edge: edge < F.col(x))) for x in names})
    return placed.groupBy("fit", "depth", *names, "category").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("double").alias("labels"), *[F.first(f"edges_{x}").alias(f"edges_{x}") for x in names])


def _best_splits(idx: np.ndarray, count: int, codes: list[np.ndarray], widths: list[int], n: np.ndarray, g: np.ndarray, penalty: float) -> tuple[np.ndarray, ...]:
    """Per node the gain, feature and place of its best split; the last feature is a category, split one against the rest."""
    total_n, total_g = np.bincount(idx, n, count), np.bincount(idx, g, count)
    worth = lambda gs, ns: gs * gs / (ns + penalty)
    gain, feature, place = np.zeros(count), np.full(count, LEAF), np.zeros(count, dtype=np.int64)
    for f, (code, width) in enumerate(zip(codes, widths)):
        left_n, left_g = (np.bincount(idx * width + code, w, count * width).reshape(count, width) for w in (n, g))
        if f < len(codes) - 1:
            left_n, left_g = left_n.cumsum(axis=1), left_g.cumsum(axis=1)
        right_n, right_g = total_n[:, None] - left_n, total_g[:, None] - left_g
        gains = np.where((left_n > 0.5) & (right_n > 0.5), worth(left_g, left_n) + worth(right_g, right_n) - worth(total_g, total_n)[:, None], 0.0)
        best = gains.argmax(axis=1)
        found = gains[np.arange(count), best]
        better = found > gain * (1 + 1e-9) + 1e-9
        gain, feature, place = np.where(better, found, gain), np.where(better, f, feature), np.where(better, best, place)
    return gain, feature, place, total_n, total_g


def grow(table: pd.DataFrame, numeric: int, boosting: Boosting) -> pd.DataFrame:
    """All trees of one fit from its cells, as a table of nodes; node 1 is a root and node i has the children 2i and 2i + 1.

    Tree 0 is the mean label alone. Inner nodes keep their split and what it gained, all nodes their rows.
    """
    names = [f"x{i}" for i in range(numeric)]
    table = table.sort_values([*names, "category"]).reset_index(drop=True)
    edges = [np.asarray(table[f"edges_{x}"].iloc[0], dtype=float) for x in names]
    category, categories = pd.factorize(table["category"], sort=True)
    # A missing category is one that no split names.
    codes = [*(table[x].to_numpy() for x in names), np.where(category < 0, len(categories), category)]
    widths = [*(len(e) + 1 for e in edges), len(categories) + 1]
    n, labels = table["rows"].to_numpy(dtype=float), table["labels"].to_numpy()
    mean = labels.sum() / n.sum()
    predicted = np.full(len(n), mean)
    nodes = [(0, 1, LEAF, None, None, mean, int(n.sum()), 0.0)]
    for tree in range(1, boosting.trees + 1):
        g, node, open_ = labels - n * predicted, np.ones(len(n), dtype=np.int64), np.arange(len(n))
        for level in range(int(table["depth"].iloc[0]) + 1):
            here, idx = np.unique(node[open_], return_inverse=True)
            gain, feature, place, total_n, total_g = _best_splits(idx, len(here), [c[open_] for c in codes], widths, n[open_], g[open_], boosting.penalty)
            if level == table["depth"].iloc[0]:
                feature[:] = LEAF
            values = boosting.rate * total_g / (total_n + boosting.penalty)
            for k, f in enumerate(feature.tolist()):
                split = (None, None) if f == LEAF else (float(edges[f][place[k]]), None) if f < numeric else (None, categories[place[k]])
                nodes.append((tree, int(here[k]), f, *split, values[k] if f == LEAF else 0.0, int(round(total_n[k])), gain[k] if f != LEAF else 0.0))
            done = feature[idx] == LEAF
            predicted[open_[done]] += values[idx[done]]
            open_, idx = open_[~done], idx[~done]
            if not len(open_):
                break
            code = np.stack([c[open_] for c in codes])[feature[idx], np.arange(len(open_))]
            right = np.where(feature[idx] < numeric, code > place[idx], code != place[idx])
            node[open_] = 2 * node[open_] + right
    grown = pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "category", "value", "rows", "gain"])
    return grown.assign(fit=table["fit"].iloc[0])[[c.split()[0] for c in NODES.split(", ")]]


def fit_trees(rows: DataFrame, numeric: Sequence[str], category: str, label: str, boosting: Boosting = Boosting()) -> DataFrame:
    """The nodes of every fit's trees (see :func:`grow`), for rows with an array ``fits`` of (fit, depth).

    The number of partitions is set, since cells are few but take long: merged into one task, the fits would wait for each other.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folded = cells(rows, numeric, category, label, boosting.bins).repartition(partitions, "fit")
    return folded.groupBy("fit").applyInPandas(lambda table: grow(table, len(numeric), boosting), NODES)


class Forest:
    """The trees of some fits, ready to score rows. Nodes are no more than trees times two to the power of depth plus one."""

    def __init__(self, nodes: pd.DataFrame, numeric: Sequence[str], category: str):
        self.nodes, self.numeric, self.category = nodes, list(numeric), category
        self.categories = sorted(c for c in nodes["category"].unique() if isinstance(c, str))
        self.trees = {fit: self._arrays(part) for fit, part in nodes.groupby("fit")}

    def _arrays(self, part: pd.DataFrame) -> tuple[np.ndarray, ...]:
        shape = part["tree"].max() + 1, part["node"].max() + 1
        at = part["tree"].to_numpy(), part["node"].to_numpy()
        feature, split, value = np.full(shape, LEAF), np.zeros(shape), np.zeros(shape)
        feature[at], value[at] = part["feature"], part["value"]
        split[at] = np.where(part["feature"] == len(self.numeric), self._codes(part["category"]), part["threshold"].fillna(0.0).astype(float))
        return feature, split, value

    def _codes(self, categories: pd.Series) -> np.ndarray:
        return pd.Categorical(categories, categories=self.categories).codes

    def inputs(self, columns: Sequence[pd.Series]) -> np.ndarray:
        """One row of numbers per row of a table; a category that no split names counts as other."""
        return np.column_stack([*(c.to_numpy(dtype=float) for c in columns[:-1]), self._codes(columns[-1])])

    def predict(self, fit: str, x: np.ndarray) -> np.ndarray:
        """The sum of the trees' leaves that each row of :meth:`inputs` reaches; NaN for an unknown fit. A missing number goes right."""
        if fit not in self.trees:
            return np.full(len(x), np.nan)
        total, every = np.zeros(len(x)), np.arange(len(x))
        for feature, split, value in zip(*self.trees[fit]):
            node = np.ones(len(x), dtype=np.int64)
            while (inner := feature[node] != LEAF).any():
                f, s = feature[node], split[node]
                right = np.where(f < len(self.numeric), ~(x[every, f] <= s), x[every, f] != s)
                node = np.where(inner, 2 * node + right, node)
            total += value[node]
        return total

    def prediction(self, fit: Column) -> Column:
        """The prediction of each row by the fit that ``fit`` names; NULL where there is no such fit."""

        @F.pandas_udf("double")
        def score(fits: pd.Series, *columns: pd.Series) -> pd.Series:
            x, result = self.inputs(columns), np.full(len(fits), np.nan)
            for name in fits.dropna().unique():
                mine = (fits == name).to_numpy()
                result[mine] = self.predict(name, x[mine])
            return pd.Series(result)

        return nan_to_null(score(fit, *self._columns()))

    def _columns(self) -> list[Column]:
        return [*(F.col(c).cast("double") for c in self.numeric), F.col(self.category).cast("string")]

    def boxes(self, fit: str) -> tuple[np.ndarray, ...]:
        """Every leaf of a fit: what its path demands of each feature, the share of training rows that pass by chance, and its value.

        Demands on a number are bounds (above, up to); on the category, which codes pass, the last being other.
        """
        part = self.nodes[self.nodes["fit"] == fit]
        rows = {(t, i): n for t, i, n in zip(part["tree"], part["node"], part["rows"])}
        k, codes = len(self.numeric), len(self.categories) + 1
        found = []
        feature, split, value = self.trees[fit]
        waiting = [(t, 1, np.tile([-np.inf, np.inf], (k, 1)), np.ones(codes, dtype=bool), np.ones(k + 1)) for t in range(len(feature))]
        while waiting:
            t, i, bounds, passes, chance = waiting.pop()
            f, s = feature[t, i], split[t, i]
            if f == LEAF:
                found.append((bounds, passes, chance, value[t, i]))
                continue
            for child in (0, 1):
                b, p, c = bounds.copy(), passes.copy(), chance.copy()
                c[f] *= rows[t, 2 * i + child] / rows[t, i]
                if f == k:
                    p &= (np.arange(codes) != s) == bool(child)
                elif child:
                    b[f, 0] = max(b[f, 0], s)
                else:
                    b[f, 1] = min(b[f, 1], s)
                waiting.append((t, 2 * i + child, b, p, c))
        return tuple(np.array(column) for column in zip(*found))

    def explain(self, fit: str, x: np.ndarray) -> tuple[float, np.ndarray]:
        """The output with no feature known, and for every row each feature's Shapley value: its mean effect over all orders of becoming known.

        A leaf counts as far as a row meets its demands on the known features, times the share of training
        rows that passed the splits on the others. So a leaf's parts depend only on which demands a row
        meets, and are tabled once for every such pattern.
        """
        bounds, passes, chance, value = self.boxes(fit)
        k = len(self.numeric) + 1
        met = (np.arange(2 ** k)[:, None] >> np.arange(k)) & 1
        tabled = np.zeros((len(value), 2 ** k, k))
        for f in range(k):
            others = [o for o in range(k) if o != f]
            for size in range(k):
                for known in combinations(others, size):
                    share = factorial(size) * factorial(k - size - 1) / factorial(k)
                    product = value[:, None] * share * (met[None, :, f] - chance[:, f, None])
                    for o in others:
                        product = product * (met[None, :, o] if o in known else chance[:, o, None])
                    tabled[:, :, f] += product
        parts = np.zeros((len(x), k))
        for first in range(0, len(x), EXPLAINED):
            some = x[first:first + EXPLAINED]
            pattern = passes[:, some[:, -1].astype(int)].T.astype(np.int64) << (k - 1)
            for f in range(k - 1):
                above = ~(some[:, f, None] <= bounds[None, :, f, 0])
                up_to = (some[:, f, None] <= bounds[None, :, f, 1]) | np.isinf(bounds[None, :, f, 1])
                pattern |= (above & up_to).astype(np.int64) << f
            parts[first:first + EXPLAINED] = tabled[np.arange(len(value)), pattern].sum(axis=1)
        return float((value * chance.prod(axis=1)).sum()), parts

    def reasons(self, fit: str) -> Column:
        """Per row a structure of base_value and an array ``parts``, one number per feature in order, the category last."""

        @F.pandas_udf("base_value double, parts array<double>")
        def explained(*columns: pd.Series) -> pd.DataFrame:
            base, parts = self.explain(fit, self.inputs(columns))
            return pd.DataFrame({"base_value": base, "parts": list(parts)})

        return explained(*self._columns())
