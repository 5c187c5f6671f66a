"""Score text quality with a sparse ensemble of rules.

A random forest of shallow trees learns labels from text statistics.  The
condition on the way to each of its nodes becomes a rule, logistic regression
with an L1 penalty weighs the rules and leaves most out, and the rest are
compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.statistics import shares
from reelhouse.session import checkpoint_dir

_NODE = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def features() -> dict[str, Column]:
    """What rules may test: the signs of poor text and the text's length."""
    return shares() | {"words": F.log1p(F.col("n_words"))}


@dataclass
class RuleEnsemble:
    """Weighted rules; each is a list of (feature, at most or above, threshold) that must all hold."""

    intercept: float
    rules: list[tuple[tuple[tuple[str, str, float], ...], float]] = field(default_factory=list)

    def score(self) -> Column:
        """Probability of label 1 as an expression over text statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[tuple[str, str, float], ...]) -> Column:
    known, met = features(), F.lit(True)
    for name, side, threshold in rule:
        met = met & ((known[name] <= threshold) if side == "<=" else (known[name] > threshold))
    return met


def _paths(tree: str, names: list[str]) -> list[tuple[tuple[str, str, float], ...]]:
    """Conditions on the way to every node, from a tree's printed form, in which deeper nodes are indented."""
    found, way = [], []
    for line in tree.splitlines():
        if node := _NODE.match(line):
            indent, feature, side, threshold = node.groups()
            way = [step for step in way if step[0] < len(indent)] + [(len(indent), (names[int(feature)], side, float(threshold)))]
            found.append(tuple(condition for _, condition in way))
    return found


def fit_rule_ensemble(labelled: DataFrame, label: str, rows: int = 50_000, trees: int = 10, depth: int = 3,
                      penalty: float = 1e-4, seed: int = 42) -> RuleEnsemble:
    """Learn a 0/1 ``label`` from text statistics.

    Rows with a null label teach nothing.  The forest sees a random sample of
    about ``rows`` rows; the rules are weighed on the same rows, counted by
    which rules hold.  With one label only, every text gets its share among
    the labels (kept off 0 and 1 by one row of each), or 0.5 without labels.
    """
    checkpoint_dir(labelled.sparkSession)
    known = features()
    names = list(known)
    usable = labelled.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(F.col(label).cast("int")).count().collect()}
    if len(counts) < 2:
        return RuleEnsemble(log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)))
    drawn = (usable.sample(min(1.0, rows / sum(counts.values())), seed)
             .select(F.col(label).cast("double").alias("label"), *[c.alias(n) for n, c in known.items()]).checkpoint())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(drawn))
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree.toDebugString, names)})

    def met(rule) -> Column:
        fine = F.lit(True)
        for name, side, threshold in rule:
            fine = fine & ((F.col(name) <= threshold) if side == "<=" else (F.col(name) > threshold))
        return fine.cast("double")

    columns = [f"rule{i}" for i in range(len(rules))]
    held = drawn.select("label", F.array(*map(met, rules)).alias("held")).groupBy("label", "held").count()
    held = held.select("label", F.col("count").cast("double").alias("weight"),
                       *[F.col("held")[i].alias(c) for i, c in enumerate(columns)]).coalesce(1).checkpoint()
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, weightCol="weight", maxIter=50, standardization=False)
    model = lasso.fit(VectorAssembler(inputCols=columns, outputCol="features").transform(held))
    return RuleEnsemble(float(model.intercept), [(r, float(w)) for r, w in zip(rules, model.coefficients) if w])
