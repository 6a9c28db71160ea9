"""Linear models over numeric features and categorical features of any cardinality."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from freightloom.functions.columns import with_columns, named
from freightloom.functions.numbers import safe_divide
from freightloom.operators.joins import SaltingStrategy, lookup_join
from freightloom.operators.ordered import assign_range_blocks, running_totals
from freightloom.sources.store import Store

FOLDS = 4
# Smooth each target encoding toward the global mean, with a prior weight of this many examples.
PRIOR_EXAMPLES = 20
RIDGE_PENALTY = 1e-5
# Huber loss is robust to outliers without having to transform the labels.
_ESTIMATORS = {
    "binomial": lambda: GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=1e-3
    ),
    "huber": lambda: LinearRegression(loss="huber", regParam=RIDGE_PENALTY, tol=1e-5),
}


@dataclass(frozen=True)
class LinearModel:
    """A linear model specification. The fitted model is saved in a store under ``name``.

    ``label`` and ``numbers`` are SQL expressions; ``numbers`` must never be null. Each entry in
    ``categories`` is a list of columns, target-encoded as one effect: the category's mean label
    minus the global mean. Encodings are stored as tables and joined, so millions of suppliers
    need no in-memory dictionary. Training examples use out-of-fold encodings to prevent target
    leakage.
    """

    name: str
    family: str
    example_id: str
    label: str
    without_examples: float
    numbers: Mapping[str, str]
    categories: Mapping[str, list[str]] = field(default_factory=dict)

    def train(self, store: Store, train_df: DataFrame) -> None:
        """Fit the model and publish it together with its target encoding tables."""
        train_df = with_columns(
            train_df,
            label=f"double({self.label})",
            _fold=f"int(pmod(xxhash64({self.example_id}), {FOLDS}))",
        )
        label_mean, label_varies = train_df.selectExpr(
            "avg(label)", "min(label) < max(label)"
        ).first()
        if not label_varies:
            constant = self.without_examples if label_mean is None else label_mean
            store.publish([], **{self.name: {"constant": constant}})
            return
        encodings = store.write_all(
            {
                self._table(name): _effects(train_df, keys, label_mean)
                for name, keys in self.categories.items()
            }
        )
        encoded_df = self._with_features(train_df, store.read_all(encodings))
        features = encoded_df.select("label", "features")
        pipeline = Pipeline(stages=[_ESTIMATORS[self.family]()])
        try:
            model = pipeline.fit(features.persist())
        finally:
            features.unpersist()
        path = f"{self.name}/{uuid.uuid4().hex}"
        model.save(f"{store.folder}/{path}")
        store.publish(encodings.values(), **{self.name: {"path": path}})

    def score(self, store: Store, df: DataFrame) -> DataFrame:
        """Load the published model and add ``prediction``. Unseen categories are encoded as 0."""
        metadata = store.notes[self.name]
        if "constant" in metadata:
            return df.withColumn("prediction", lit(float(metadata["constant"])))
        model = PipelineModel.load(f"{store.folder}/{metadata['path']}")
        scored = model.transform(
            self._with_features(with_columns(df, _fold=str(FOLDS)), store)
        )
        return scored.selectExpr(*df.columns, "prediction")

    def _table(self, category: str) -> str:
        return f"{self.name}_{category}_effects"

    def _with_features(
        self, df: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        salting = SaltingStrategy(df, self.example_id)
        for name, keys in self.categories.items():
            joined = lookup_join(
                df, tables[self._table(name)], keys, nulls_match=True, spread=salting
            )
            df = with_columns(
                joined, **{f"_{name}": "coalesce(effects[_fold], 0)"}
            ).drop("effects")
        features = (*self.numbers.values(), *(f"_{name}" for name in self.categories))
        features_sql = ", ".join(f"double({feature})" for feature in features)
        return df.withColumn(
            "features", array_to_vector(expr(f"array({features_sql})"))
        )


def _effects(train_df: DataFrame, keys: list[str], label_mean: float) -> DataFrame:
    """Compute each category's out-of-fold target encodings, followed by its full-data encoding."""
    encoding_exprs = (
        f"""sum(if(_fold = {fold}, 0, label - {label_mean}D))
            / (count_if(_fold != {fold}) + {PRIOR_EXAMPLES})"""
        for fold in range(FOLDS + 1)
    )
    return train_df.groupBy(*keys).agg(
        *named(effects=f"array({', '.join(encoding_exprs)})")
    )


def classifier_quality(scored: DataFrame, label: str, probability: str) -> DataFrame:
    """Return one row with the counts, Brier score and exact ROC AUC of the labelled rows."""
    score_stats = (
        scored.filter(f"{label} IS NOT NULL")
        .groupBy(probability)
        .agg(
            *named(
                hits=f"sum({label})",
                misses=f"sum(1 - {label})",
                squared_error=f"sum(pow({probability} - {label}, 2))",
            )
        )
    )
    blocks = assign_range_blocks(score_stats, [], [probability])
    ranked = running_totals(blocks, [], [probability], misses_so_far="misses")
    return with_columns(ranked, outranked="misses_so_far - misses / 2").agg(
        *named(
            examples="coalesce(sum(hits + misses), 0)",
            positives="coalesce(sum(hits), 0)",
            brier_score=safe_divide("sum(squared_error)", "sum(hits + misses)"),
            area_under_roc=safe_divide(
                "sum(hits * outranked)", "double(sum(hits)) * sum(misses)"
            ),
        )
    )
