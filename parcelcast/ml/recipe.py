"""Preprocessing recipes: the fitted state that transforms an order's features into model inputs."""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame

from parcelcast.features.matrix import FEATURES
from parcelcast.ml.encoding import (
    Levels,
    fit_levels,
    indicator_arrays,
    indicator_names,
    one_hot_encode,
)
from parcelcast.ml.expansion import interaction_features, power_features
from parcelcast.ml.scaling import Scaling, fit_scaling, apply_scaling
from parcelcast.ml.selection import (
    SelectionConfig,
    score_and_select,
    selected_features,
    top_correlated_features,
    drop_low_variance_features,
)
from parcelcast.ml.target import TargetTransform
from parcelcast.ml.vectors import assemble_feature_vector
from parcelcast.operators.reshape import Measures, measures_from_columns

NUM_CROSSED_FEATURES = 10
NUM_POLYNOMIAL_FEATURES = 5


@dataclass(frozen=True)
class Recipe:
    """Optional preprocessing steps, listed in the order they are applied.

    Applying a recipe is a projection that requires no fitting, and its state is small enough to save as JSON.
    """

    numeric: Sequence[str] = FEATURES
    levels: Levels = field(default_factory=dict)
    selected: Sequence[str] | None = None
    crossed: Sequence[str] = ()
    powered: Sequence[str] = ()
    degree: int = 3
    scaling: Scaling = field(default_factory=dict)
    target: TargetTransform = field(default_factory=TargetTransform)

    @cached_property
    def inputs(self) -> Measures:
        """Model inputs keyed by name, as expressions over the feature and categorical columns."""
        inputs = measures_from_columns(self.numeric) | one_hot_encode(self.levels)
        if self.selected is not None:
            inputs = {name: inputs[name] for name in self.selected}
        inputs |= interaction_features(inputs, self.crossed)
        inputs |= power_features(inputs, self.powered, self.degree)
        return apply_scaling(inputs, self.scaling)

    @cached_property
    def vector(self) -> Column:
        """The assembled feature vector. Indicators are built as one array per column if no later step affects them."""
        is_encoding_only = not (self.crossed or self.powered or self.scaling)
        if is_encoding_only and list(self.inputs) == [
            *self.numeric,
            *indicator_names(self.levels),
        ]:
            return assemble_feature_vector(
                measures_from_columns(self.numeric), *indicator_arrays(self.levels)
            )
        return assemble_feature_vector(self.inputs)

    def scaled_on(self, df: DataFrame) -> "Recipe":
        """Return a copy with scaling fitted on `df`. This recipe must not already include scaling."""
        return replace(self, scaling=fit_scaling(df, self.inputs))

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, state: dict) -> "Recipe":
        return cls(**{**state, "target": TargetTransform(**state["target"])})


def fit_encoded_recipe(df: DataFrame) -> Recipe:
    """Fit a recipe with all numeric features and indicators left unscaled, which is sufficient for tree models."""
    return Recipe(levels=fit_levels(df))


def fit_scaled_recipe(df: DataFrame) -> Recipe:
    """Fit a recipe that scales all numeric features and indicators, as regularised linear models require."""
    return fit_encoded_recipe(df).scaled_on(df)


def fit_full_recipe(
    df: DataFrame,
    selection: SelectionConfig = SelectionConfig(),
    num_crossed: int = NUM_CROSSED_FEATURES,
    num_polynomial: int = NUM_POLYNOMIAL_FEATURES,
) -> Recipe:
    """Fit encoding, variance filtering, feature selection, interactions, powers, scaling and the target transform."""
    base_recipe = fit_encoded_recipe(df)
    candidates = drop_low_variance_features(df, base_recipe.inputs)
    selected = selected_features(score_and_select(df, candidates, selection))
    inputs = {name: candidates[name] for name in selected}
    crossed_names = top_correlated_features(df, inputs, num_crossed)
    inputs |= interaction_features(inputs, crossed_names)
    poly_names = top_correlated_features(df, inputs, num_polynomial)
    inputs |= power_features(inputs, poly_names, base_recipe.degree)
    scaling = fit_scaling(df, inputs)
    target = TargetTransform.fit(df)
    return replace(
        base_recipe,
        selected=selected,
        crossed=crossed_names,
        powered=poly_names,
        scaling=scaling,
        target=target,
    )


def sanitize_column_names(inputs: Measures) -> dict[str, Column]:
    """Give the inputs table-safe names that contain only word characters and are unique ignoring case."""
    columns = {}
    for name, expr in inputs.items():
        safe_name = re.sub(r"\W", "_", name)
        while safe_name.lower() in columns:
            safe_name += "_"
        columns[safe_name.lower()] = (safe_name, expr)
    return dict(columns.values())


def as_columns(inputs: Measures) -> list[Column]:
    return [expr.alias(name) for name, expr in sanitize_column_names(inputs).items()]
