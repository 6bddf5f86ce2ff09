"""Column expressions that derive predicted classes and alerts from class probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    get,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from flowsift.schema import BENIGN

CONFIDENCE_THRESHOLD = 0.7
MEDIUM_SEVERITY = 0.7
HIGH_SEVERITY = 0.9


def most_probable_class(
    classes: Column | str = "classes", probabilities: Column | str = "probabilities"
) -> Column:
    """Return the class with the highest probability, breaking ties by code-point order regardless of array order."""
    candidates = zip_with(
        probabilities, classes, lambda prob, name: struct(-prob, name.alias("name"))
    )
    return array_min(candidates)["name"]


def most_probable_code(probabilities: Column | str = "probabilities") -> Column:
    """Return the zero-based argmax of the probabilities, taking the first index on ties."""
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")


def probability_of(class_name: Column, default: float = 0.0) -> Column:
    """Look up a class probability by name, returning ``default`` if the class is not in the row's ``classes``."""
    position = (array_position("classes", class_name) - 1).cast("int")
    return coalesce(get("probabilities", position), lit(default))


def probabilities_for(classes: Sequence[str], default: float = 0.0) -> Column:
    """Reorder a row's probabilities to match ``classes``. Unrolled per class because lambdas do not support codegen."""
    return array(*[probability_of(lit(name), default) for name in classes]).cast(
        "array<double>"
    )


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def normalize_probabilities(values: Column) -> Column:
    """Scale the values to sum to 1, falling back to a uniform distribution if their sum is 0."""

    def normalize(total: Column) -> Column:
        return transform(
            values, lambda x: when(total > 0, x / total).otherwise(1 / size(values))
        )

    return aggregate(values, lit(0.0), lambda acc, x: acc + x, normalize)


def is_attack(threshold: float = CONFIDENCE_THRESHOLD) -> Column:
    """Check whether the predicted class is an attack with a confidence of at least ``threshold``."""
    return (col("confidence") >= threshold) & (col("predicted_attack_type") != BENIGN)


def severity() -> Column:
    """Map confidence to 'High', 'Medium' or 'Low' severity, or null for benign traffic."""
    confidence = col("confidence")
    level = (
        when(confidence >= HIGH_SEVERITY, "High")
        .when(confidence >= MEDIUM_SEVERITY, "Medium")
        .otherwise("Low")
    )
    return when(col("predicted_attack_type") != BENIGN, level)
