"""Get the positive class (label 1) probability from an externally trained classifier.

With classes 0 and 1, the positive class is normally second. However, an external model may order its classes by
frequency, or may have learnt an unexpected label such as -1 as an extra class. Its second probability is then that of
label 0 (no cure).
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POSITIVE_LABEL_STRINGS = ("1", "1.0", "true")


def positive_class_index(classes: Sequence) -> int:
    """Return the index of label 1 in `classes`, which may be numbers, booleans or their string forms."""
    for index, label in enumerate(classes):
        if str(label).lower() in _POSITIVE_LABEL_STRINGS:
            return index
    raise ValueError(
        f"The model's classes {list(map(str, classes))} don't include the label 1"
    )


def validate_classifier(classifier: object, n_features: int) -> None:
    """Raise ValueError if the classifier's attributes show it can't predict P(label 1) from `n_features` features."""
    if not callable(getattr(classifier, "predict_proba", None)):
        raise ValueError(f"A {type(classifier).__name__} has no predict_proba")
    if (
        n_fitted_features := getattr(classifier, "n_features_in_", n_features)
    ) != n_features:
        raise ValueError(
            f"The classifier was fitted on {n_fitted_features} inputs, but its manifest lists {n_features}"
        )
    positive_class_index(getattr(classifier, "classes_", (0, 1)))


def _align_feature_names(classifier: object, features: pd.DataFrame) -> pd.DataFrame:
    """Rename and reorder columns to match the classifier's `feature_names_in_`, if only case and order differ."""
    fitted_names = list(map(str, getattr(classifier, "feature_names_in_", ())))
    input_names = features.columns.str.lower()
    if sorted(map(str.lower, fitted_names)) != sorted(input_names):
        return features
    return features.set_axis(input_names, axis=1)[
        list(map(str.lower, fitted_names))
    ].set_axis(fitted_names, axis=1)


def predict_positive_proba(classifier: object, features: pd.DataFrame) -> np.ndarray:
    """Return the `predict_proba` column for label 1, defaulting to the second column if `classes_` is missing."""
    positive_index = positive_class_index(getattr(classifier, "classes_", (0, 1)))
    return np.asarray(
        classifier.predict_proba(_align_feature_names(classifier, features)), np.float64
    )[:, positive_index]
