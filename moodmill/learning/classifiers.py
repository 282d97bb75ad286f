"""Training and default hyperparameters for the three classifiers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from moodmill.learning.forest import ForestSettings, fit_forest
from moodmill.learning.linear import HINGE, LOGISTIC, LinearSettings, fit_linear
from moodmill.models.classifiers import LOGREG, RANDFOREST, SVC, THRESHOLDS, Classifier

Settings = LinearSettings | ForestSettings

# Default hyperparameters, used unless tuned values are provided.
STANDARD_SETTINGS: dict[str, Settings] = {
    LOGREG: LinearSettings(
        LOGISTIC, max_iter=1000, elastic_net=0.5, threshold=THRESHOLDS[LOGREG]
    ),
    RANDFOREST: ForestSettings(num_trees=40, max_depth=7, impurity="gini"),
    SVC: LinearSettings(HINGE, max_iter=150, threshold=THRESHOLDS[SVC]),
}


def fit_classifiers(
    examples_df: DataFrame, num_features: int, settings: Mapping[str, Settings]
) -> dict[str, Classifier]:
    """Fit the named classifiers. Linear models share scans and release their cache before any forest is trained."""
    linear_settings = {
        name: params
        for name, params in settings.items()
        if isinstance(params, LinearSettings)
    }
    linear_fits = (
        dict(
            zip(
                linear_settings,
                fit_linear(examples_df, num_features, list(linear_settings.values())),
            )
        )
        if linear_settings
        else {}
    )
    return {
        name: (
            linear_fits[name].model
            if name in linear_fits
            else fit_forest(examples_df, settings[name])
        )
        for name in settings
    }
