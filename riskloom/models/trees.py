"""Additive tree ensembles: loading from a table or a saved MLlib model, and scoring in SQL."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted, sql_array, sql_sum, sql_string_array

MAX_NODES = 500_000

# Leaf values have nine decimal places, so they sum exactly as integer multiples of this unit.
LEAF_UNIT = Decimal("1e-9")


@dataclass(frozen=True)
class Leaf:
    cover: float
    value: Decimal | float

    @property
    def units(self) -> int:
        return round(Decimal(self.value) / LEAF_UNIT)


@dataclass(frozen=True)
class Split:
    """An internal tree node.

    A row goes left if its value is at most ``threshold`` or in ``categories``; nulls go left if
    ``missing_left`` is set. ``cover`` is the total sample weight expected at the node.
    """

    cover: float
    feature: str
    left: Leaf | Split
    right: Leaf | Split
    threshold: float | None = None
    categories: tuple[str, ...] = ()
    missing_left: bool = False


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble whose output is the sum of one leaf value per tree."""

    trees: tuple[Leaf | Split, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> TreeEnsemble:
        """Load ``(tree_id, nodes)`` rows, where node 1 is the root and node n has children 2n and 2n + 1."""
        rows = _collect_nodes(table.selectExpr("tree_id", "inline(nodes)"))
        nodes = {(row.tree_id, row.node_no): row for row in rows}

        def build_node(tree_id: int, node_id: int) -> Leaf | Split:
            node = nodes[tree_id, node_id]
            if node.feature is None:
                return Leaf(node.cover, node.leaf_value)
            return Split(
                node.cover,
                node.feature,
                build_node(tree_id, 2 * node_id),
                build_node(tree_id, 2 * node_id + 1),
                threshold=None if node.threshold is None else float(node.threshold),
                categories=tuple(
                    value for value in node.categories or () if value is not None
                ),
                missing_left=bool(node.missing_left),
            )

        return cls(
            tuple(
                build_node(tree_id, 1)
                for tree_id in sorted({row.tree_id for row in rows})
            )
        )

    @classmethod
    def from_saved_nodes(
        cls, nodes_df: DataFrame, features: Sequence[str], weights: Sequence[float]
    ) -> TreeEnsemble:
        """Load the ``data`` table of saved MLlib regression trees, scaling leaf predictions by the tree weights."""
        nodes = {
            (row.treeID, row.id): row
            for row in _collect_nodes(nodes_df.select("treeID", "nodeData.*"))
        }

        def build_node(tree_id: int, node_id: int) -> Leaf | Split:
            node = nodes[tree_id, node_id]
            cover = node.impurityStats[0]
            if node.leftChild < 0:
                return Leaf(cover, weights[tree_id] * node.prediction)
            left = build_node(tree_id, node.leftChild)
            right = build_node(tree_id, node.rightChild)
            [threshold] = node.split.leftCategoriesOrThreshold
            return Split(
                cover, features[node.split.featureIndex], left, right, threshold
            )

        return cls(tuple(build_node(tree_id, 0) for tree_id in range(len(weights))))

    def splits(self) -> Iterator[Split]:
        stack = list(self.trees)
        while stack:
            if isinstance(node := stack.pop(), Split):
                stack += [node.left, node.right]
                yield node

    @cached_property
    def features(self) -> list[str]:
        """Sorted names of the columns used in any split."""
        return sorted({split.feature for split in self.splits()})

    def margin(self) -> Column:
        """Return the exact sum of the leaf values that a row reaches, as ``decimal(22,9)``."""
        # Whole-stage code generation would put all trees into one method, too large for the JVM to compile.
        # Adding a lambda (here one that returns 0) makes Spark generate a small method per branch instead.
        units_sql = sql_sum(
            ["transform(array(0L), zero -> zero)[0]", *map(_tree_to_sql, self.trees)]
        )
        return F.expr(f"CAST({units_sql} * {LEAF_UNIT:f}BD AS DECIMAL(22,9))")

    def for_numpy(self, leaf_value_fn: Callable[[Leaf], float]) -> tuple[Column, list]:
        """Return :attr:`features` as an ``array<double>`` column, and the trees encoded as built-in types.

        Categories are encoded as integer codes, leaves as ``leaf_value_fn(leaf)``, and splits as ``(feature
        index, threshold, category codes, missing_left, children)``, where each child is paired with its cover
        fraction. Executors can use this encoding without importing this package.
        """
        vocabulary = sorted(
            {value for split in self.splits() for value in split.categories}
        )
        categorical = {
            split.feature for split in self.splits() if split.threshold is None
        }
        feature_exprs = [
            (
                f"array_position({sql_string_array(vocabulary)}, {quoted(name)})"
                if name in categorical
                else quoted(name)
            )
            for name in self.features
        ]

        def encode_node(node: Leaf | Split) -> float | tuple:
            if isinstance(node, Leaf):
                return leaf_value_fn(node)
            codes = [vocabulary.index(value) + 1 for value in node.categories]
            children = [
                (encode_node(child), child.cover / node.cover)
                for child in (node.left, node.right)
            ]
            return (
                self.features.index(node.feature),
                node.threshold,
                codes,
                node.missing_left,
                children,
            )

        array_sql = sql_array(f"double({expr})" for expr in feature_exprs)
        return F.expr(f"CAST({array_sql} AS ARRAY<DOUBLE>)"), [
            encode_node(tree) for tree in self.trees
        ]


def _collect_nodes(nodes_df: DataFrame) -> list[Row]:
    rows = nodes_df.take(MAX_NODES + 1)
    if len(rows) > MAX_NODES:
        raise ValueError(f"a tree model may have at most {MAX_NODES} nodes")
    return rows


def _tree_to_sql(node: Leaf | Split) -> str:
    if isinstance(node, Leaf):
        return f"{node.units}L"
    column = quoted(node.feature)
    left = _tree_to_sql(node.left)
    right = _tree_to_sql(node.right)
    if node.threshold is not None:
        # Doubles distinguish any two decimals of up to 15 digits, so this comparison is exact.
        goes_left = f"CAST({column} AS DOUBLE) <= {node.threshold!r}D"
    else:
        goes_left = f"array_contains({sql_string_array(node.categories)}, {column})"
    # A null satisfies neither the condition nor its negation, so the child that takes nulls is the else branch.
    return (
        f"if(NOT {goes_left}, {right}, {left})"
        if node.missing_left
        else f"if({goes_left}, {left}, {right})"
    )
