"""Click models that combine a feature encoder and a network, which are fitted, saved and applied together."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, arrow_udf, lit

from clickwise.encoding.encoder import FeatureEncoder, get_input_columns
from clickwise.encoding.feature_sets import FeatureSet, MixedFeatures
from clickwise.encoding.vectors import FEATURES
from clickwise.errors import InputError
from clickwise.execution import cached, run_timed
from clickwise.functions.metrics import DECISION_THRESHOLD, predicted_class
from clickwise.functions.sql import with_column_exprs, quoted
from clickwise.models.lbfgs import train_merged
from clickwise.models.network import READOUTS, Network
from clickwise.models.spec import REGULARIZED, NetworkSpec
from clickwise.models.training import TENTH, Fit, train_networks
from clickwise.operators.random_order import RandomOrder
from clickwise.operators.sampling import allocate_fold_sizes
from clickwise.schema import SEED, ColumnRoles
from clickwise.stages import FittedStage, Stage

CROSS_FIT_FOLDS = 5


def score_networks(
    df: DataFrame, encoder: FeatureEncoder, networks: Sequence[Network]
) -> DataFrame:
    """Add a ``scores`` array with each network's click probability, in order. Rows are encoded only once."""
    reader = encoder.reader()
    encoded_df = encoder.with_inputs(df)

    @arrow_udf("array<double>")
    def score_batch(*inputs: pa.Array) -> pa.Array:
        chunks = [
            np.column_stack([net.scores(matrix) for net in networks])
            for matrix in reader.in_slices(inputs)
        ]
        values = np.concatenate([np.empty((0, len(networks))), *chunks])
        offsets = np.arange(0, values.size + 1, len(networks), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), from_pandas=True)
        )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    scored_df = encoded_df.withColumn(
        "scores", score_batch.asNondeterministic()(*get_input_columns(encoded_df))
    )
    return scored_df.drop(*get_input_columns(encoded_df))


@dataclass(eq=False)
class ClickModel(FittedStage):
    """Adds ``score``, the click probability, and ``prediction``, which is 1 when the score exceeds ``threshold``.

    Requires no shuffle and supports streaming DataFrames. Both columns are null if an encoded feature is
    missing. ``validation_scores`` holds the evaluation metric for each training epoch or iteration.
    """

    encoder: FeatureEncoder
    network: Network
    validation_scores: Sequence[float] = ()
    training_rows: int | None = None
    threshold: float = DECISION_THRESHOLD

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = with_column_exprs(
            score_networks(df, self.encoder, [self.network]), {"score": "scores[0]"}
        )
        return with_column_exprs(
            scored_df, {"prediction": predicted_class("score", self.threshold)}
        ).drop("scores")


class StratifiedFolds:
    """Splits deduplicated, labelled rows into ``n_folds`` stratified folds, and each fold into ten buckets.

    The first bucket can be held out for early stopping, and pairs of buckets form the cross-fitting folds.
    The input is read several times, so it should be cached.
    """

    def __init__(
        self, rows: DataFrame, features: FeatureSet, n_folds: int, seed: int = SEED
    ):
        self.features, self.seed = features, seed
        order = RandomOrder(
            rows,
            features.roles.key,
            features.roles.label,
            seed,
            "training parts",
            distinct_keys=True,
        )
        fold_sizes = allocate_fold_sizes(order.sizes, n_folds)
        bucket_sizes = {label: [] for label in order.sizes}
        self.sizes = []
        for fold in range(n_folds):
            class_counts = Counter(
                {label: sizes[fold] for label, sizes in fold_sizes.items()}
            )
            self.sizes.append(class_counts.total())
            for label, sizes in allocate_fold_sizes(class_counts, 10).items():
                bucket_sizes[label] += sizes
        self._rows = order.cut_several({"_test_fold": fold_sizes, TENTH: bucket_sizes})

    def rows_of(self, fold: int) -> DataFrame:
        return self._rows.where(f"_test_fold = {fold}")

    def training_set(self, test_fold: int | None = None) -> "TrainingSet":
        """Build a training set from all folds, excluding ``test_fold`` if given, and fit the encoder on it."""
        size = sum(size for fold, size in enumerate(self.sizes) if fold != test_fold)
        if not size:
            raise InputError("There are no labelled rows to train on")
        # Wrapping the fold index in an array keeps the literal out of the generated code, so all folds can reuse it.
        rows = self._rows.where(
            f"NOT array_contains(array({-1 if test_fold is None else test_fold}), _test_fold)"
        )
        rows = with_column_exprs(
            rows, {"_fold": f"{TENTH} % {CROSS_FIT_FOLDS}", TENTH: f"{TENTH} % 10"}
        )
        encoder = self.features.with_folds("_fold", CROSS_FIT_FOLDS).fit(rows)
        return TrainingSet(rows, size, encoder, self.features.roles, self.seed)


@dataclass
class TrainingSet:
    """Labelled rows and the encoder fitted on them, reusable for training multiple networks."""

    rows: DataFrame
    size: int
    encoder: FeatureEncoder
    roles: ColumnRoles
    seed: int

    @staticmethod
    def prepare(
        rows: DataFrame, features: FeatureSet, seed: int = SEED
    ) -> "TrainingSet":
        """Build a training set from all ``rows``, which must be deduplicated and should be cached."""
        return StratifiedFolds(rows, features, 1, seed).training_set()

    def fit(self, specs: Sequence[NetworkSpec]) -> Iterator[Fit]:
        """Train all ``specs``, yielding each fit as it completes. Equivalent specs share a fit."""
        if adam_specs := [spec for spec in specs if spec.solver == "adam"]:
            encoder = self.encoder.for_training_rows()
            yield from train_networks(
                self.rows, self.size, encoder, adam_specs, self.roles, self.seed
            )
        if merged_specs := [spec for spec in specs if spec.solver == "merged-l-bfgs"]:
            yield from self._fit_merged(merged_specs)
        if mllib_specs := [spec for spec in specs if spec.solver in ("l-bfgs", "gd")]:
            yield from self._fit_built_in(mllib_specs)

    def model(self, fit: Fit) -> ClickModel:
        return ClickModel(self.encoder, fit.network, fit.validation_scores, self.size)

    def _fit_merged(self, specs: Sequence[NetworkSpec]) -> Iterator[Fit]:
        train = partial(
            train_merged,
            self.rows,
            self.encoder.for_training_rows(),
            label=self.roles.label,
        )
        for spec, equivalent_specs in _group_specs_by_fit(specs).items():
            (network, losses), seconds = run_timed(
                partial(train, self._untrained(spec), spec.sized_for(self.size))
            )
            yield Fit(equivalent_specs, network, tuple(losses), seconds)

    def _untrained(self, spec: NetworkSpec) -> Network:
        """Return a network with the initial weights of Spark's MLP, which depend only on the layer sizes and seed."""
        layer_sizes = [len(self.encoder.feature_names()), *spec.hidden_layers, 2]
        dummy_cols = {
            FEATURES: array_to_vector(array_repeat(lit(0.0), layer_sizes[0])),
            "label": lit(0.0),
        }
        mlp = MultilayerPerceptronClassifier(
            layers=layer_sizes, maxIter=0, seed=self.seed
        )
        weights = mlp.fit(
            self.rows.sparkSession.range(0, 1, 1, 1).withColumns(dummy_cols)
        ).weights
        return Network(
            layer_sizes, spec.activation, READOUTS[spec.output], weights.toArray()
        )

    def _fit_built_in(self, specs: Sequence[NetworkSpec]) -> Iterator[Fit]:
        # The solver averages over blocks of adjacent rows, so a reproducible fit requires a deterministic row order.
        key = quoted(self.roles.key)
        sorted_df = self.rows.repartition(
            specs[0].sized_for(self.size).shards, key
        ).sortWithinPartitions(key)
        encoded_df = self.encoder.for_training_rows().transform(sorted_df)
        with cached(
            encoded_df.selectExpr(
                FEATURES, f"DOUBLE({quoted(self.roles.label)}) AS label"
            )
        ) as train_df:
            for spec, equivalent_specs in _group_specs_by_fit(specs).items():
                layer_sizes = [
                    len(self.encoder.feature_names()),
                    *spec.hidden_layers,
                    2,
                ]
                mlp = MultilayerPerceptronClassifier(
                    layers=layer_sizes, solver=spec.solver, seed=self.seed
                )
                mlp.setParams(
                    stepSize=spec.step_size, maxIter=spec.max_iter, tol=spec.tolerance
                )
                mlp_model, seconds = run_timed(partial(mlp.fit, train_df))
                network = Network(
                    layer_sizes,
                    spec.activation,
                    READOUTS[spec.output],
                    mlp_model.weights.toArray(),
                )
                yield Fit(
                    equivalent_specs,
                    network,
                    tuple(mlp_model.summary().objectiveHistory[1:]),
                    seconds,
                )


def _group_specs_by_fit(
    specs: Sequence[NetworkSpec],
) -> dict[NetworkSpec, list[NetworkSpec]]:
    """Group full-batch specs that produce the same fit. ``step_size`` is ignored for L-BFGS, which chooses its own."""
    groups: dict[NetworkSpec, list[NetworkSpec]] = {}
    for spec in specs:
        groups.setdefault(
            spec if spec.solver == "gd" else replace(spec, step_size=1.0), []
        ).append(spec)
    return groups


@dataclass(eq=False)
class ClickClassifier(Stage):
    """Fits the encoders in ``features`` and then the network defined by ``spec`` on deduplicated, labelled rows.

    A ``Pipeline`` would train the network on rows encoded with their own labels. This estimator uses
    cross-fitted encodings to avoid that target leakage.
    """

    features: FeatureSet = field(default_factory=MixedFeatures)
    spec: NetworkSpec = REGULARIZED
    seed: int = SEED

    def _fit(self, rows: DataFrame) -> ClickModel:
        training_set = TrainingSet.prepare(rows, self.features, self.seed)
        [fit] = training_set.fit([self.spec])
        return training_set.model(fit)
