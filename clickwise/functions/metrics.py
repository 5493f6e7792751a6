"""SQL expressions for binary classification metrics, with class 1 as the positive class."""

from clickwise.functions.sql import literal, quoted

DECISION_THRESHOLD = 0.5

# (actual, predicted) class for each confusion matrix cell.
CONFUSION_CELLS = {
    "true_negative": (0, 0),
    "false_positive": (0, 1),
    "false_negative": (1, 0),
    "true_positive": (1, 1),
}


def is_binary(*columns: str) -> str:
    """Build a predicate that all ``columns`` are 0 or 1."""
    return " AND ".join(f"{quoted(column)} IN (0, 1)" for column in columns)


def predicted_class(score_col: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Build an expression that is 1 if the score is strictly above ``threshold``, else 0."""
    return f"INT({quoted(score_col)} > {literal(float(threshold))})"


def confusion_counts(
    actual: str = "y_true", predicted: str = "y_pred"
) -> dict[str, str]:
    """Return a count expression for each confusion matrix cell."""
    return {
        cell: f"count_if({quoted(actual)} = {actual_label} AND {quoted(predicted)} = {predicted_label})"
        for cell, (actual_label, predicted_label) in CONFUSION_CELLS.items()
    }


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


# Computed from the four confusion counts; a zero denominator gives 0.
METRIC_EXPRS = {
    "accuracy": _safe_divide(
        "true_positive + true_negative", " + ".join(CONFUSION_CELLS)
    ),
    "precision": _safe_divide("true_positive", "true_positive + false_positive"),
    "recall": _safe_divide("true_positive", "true_positive + false_negative"),
    "f1": _safe_divide(
        "2 * true_positive", "2 * true_positive + false_positive + false_negative"
    ),
}


def smoothed_rate(row_count: str, positives: str, prior: str) -> str:
    """Build SQL for a category's click rate, shrunk towards the global rate ``prior`` (Micci-Barreca, 2001).

    The category rate gets more weight with more rows and lower label variance. Falls back to the prior
    when the weight is undefined, e.g. for an empty category. All arguments are SQL expressions.
    """
    rate = f"try_divide({positives}, {row_count})"
    scaled_variance = f"({row_count}) * (({prior}) * (1 - ({prior})))"
    weight = f"try_divide({scaled_variance}, {scaled_variance} + {rate} * (1 - {rate}))"
    return f"coalesce({weight} * {rate} + (1 - {weight}) * ({prior}), DOUBLE({prior}))"
