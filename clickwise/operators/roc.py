"""ROC curves and the areas under them, for any number of models or other groups at once.

A row is *scored* if its actual class is 0 or 1 and its score is neither null nor NaN. Rows are first
counted per distinct score, which absorbs ties, and the distinct scores are then walked in bands (see
``operators.ordering``), so no task sees all of a large model's scores.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from clickwise.functions.sql import aggregate, derive, over, quoted
from clickwise.operators.ordering import (
    CELL,
    ROWS_BEFORE,
    even_edges,
    in_bands,
    quantile_edges,
)
from clickwise.operators.sketches import (
    count_of,
    merged_sketches,
    quantile_sketch,
    quantiles_of,
)

BY_MODEL = ("model_name",)

# Reports on a saved model count scores that agree to this many decimals as tied: beyond that they may differ
# with the hardware.
SCORE_DECIMALS = 9

_CLASSES = ("_positives", "_negatives")
_FALLING = "threshold DESC"
_ROWS_THROUGH = "UNBOUNDED PRECEDING AND CURRENT ROW"


def _threshold(score: str) -> str:
    return f"nanvl(DOUBLE({quoted(score)}), NULL)"


def _score_counts(
    predictions: DataFrame,
    by: Sequence[str],
    actual: str,
    score: str,
    also: Mapping[str, str] | None = None,
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Scored ``_positives`` and ``_negatives`` per group and ``threshold``, in bands of falling score."""
    measures = {
        "_positives": f"count_if({quoted(actual)} = 1 AND threshold IS NOT NULL)",
        "_negatives": f"count_if({quoted(actual)} = 0 AND threshold IS NOT NULL)",
        **(also or {}),
    }
    counts = aggregate(
        derive(predictions, {"threshold": _threshold(score)}),
        [*by, "threshold"],
        measures,
    )
    return in_bands(
        counts,
        by,
        "threshold",
        edges or quantile_edges(predictions, score),
        descending=True,
    )


def _merge_steps(
    steps: DataFrame, by: Sequence[str], order: str, also: Sequence[str] = ()
) -> DataFrame:
    """Merge consecutive stretches of a curve, adding up ``_wins``: pairs in which the positive is ahead."""
    ahead = f"sum(_positives) {over(by, order, _ROWS_THROUGH)} - _positives"
    credited = derive(steps, {"_wins": f"_wins + DOUBLE(_negatives) * ({ahead})"})
    return aggregate(
        credited, by, {name: f"sum({name})" for name in (*_CLASSES, "_wins", *also)}
    )


_TIES_COUNT_HALF = {"_wins": "DOUBLE(_positives) * _negatives / 2"}
_AREA = "try_divide(_wins, DOUBLE(_positives) * _negatives)"


def roc_auc(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    actual: str = "y_true",
    score: str = "y_score",
    also: Mapping[str, str] | None = None,
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Each group's exact chance that a positive outscores a negative, ties counting half.

    ``roc_auc`` is null unless both classes are scored. ``also`` names counts or sums over the group's
    rows to compute in the same pass. ``edges`` spares the scan that finds the bands.
    """
    also = also or {}
    steps = derive(
        _score_counts(predictions, by, actual, score, also, edges), _TIES_COUNT_HALF
    )
    bands = _merge_steps(steps, ["_band", *by], _FALLING, list(also))
    groups = _merge_steps(bands, by, "_band", list(also))
    return groups.selectExpr(*map(quoted, [*by, *also]), f"{_AREA} AS roc_auc")


def fresh_roc_auc(
    predictions: DataFrame,
    by: Sequence[str],
    also: Mapping[str, str] | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """``roc_auc`` of probabilities that are computed on the fly. Equally wide bands let them be read only once.

    The scores are compared exactly, or rounded to ``decimals``.
    """
    if decimals is not None:
        predictions = derive(
            predictions, {"_rounded": f"rint(y_score * 1e{decimals}) / 1e{decimals}"}
        )
    score = "y_score" if decimals is None else "_rounded"
    return roc_auc(
        predictions,
        by,
        score=score,
        also=also,
        edges=even_edges(predictions.sparkSession),
    )


def scored_classes(actual: str = "y_true", score: str = "y_score") -> dict[str, str]:
    """Aggregates that count the scored rows of each class."""
    return {
        name: f"count_if({quoted(actual)} = {label} AND {_threshold(score)} IS NOT NULL)"
        for name, label in (("positives", 1), ("negatives", 0))
    }


def _walk_bands(steps: DataFrame) -> DataFrame:
    """What each step's own band can tell: its place, the counts so far, and whether the next step is alike."""
    within = over(CELL, _FALLING)
    so_far = over(CELL, _FALLING, _ROWS_THROUGH)
    walked = steps.selectExpr(
        *CELL,
        "threshold",
        *_CLASSES,
        f"row_number() {within} AS _place",
        f"sum(_positives) {so_far} AS _true",
        f"sum(_negatives) {so_far} AS _false",
        f"lead(_positives) {within} IS NULL AS _is_last",
        f"_positives <=> lead(_positives) {within} AND _negatives <=> lead(_negatives) {within} AS _repeats",
    )
    return walked.selectExpr("*", f"_place - sum(INT(_repeats)) {so_far} AS _corner_no")


def _link_bands(walked: DataFrame) -> DataFrame:
    """One row per band with what its steps need to know about the group's other bands."""
    own = {
        **{name: f"sum({name})" for name in _CLASSES},
        **{f"_first{name}": f"max(IF(_place = 1, {name}, NULL))" for name in _CLASSES},
        **{f"_last{name}": f"max(IF(_is_last, {name}, NULL))" for name in _CLASSES},
        "_wins": "sum(_negatives * (_true - _positives / 2))",
        "_steps": "count(*)",
        "_corners": "count_if(NOT _repeats)",
        "_first_repeats": "bool_or(_place = 1 AND _repeats)",
    }
    ordered = over(["_group"], "_band")
    whole = over(["_group"])
    earlier = over(["_group"], "_band", ROWS_BEFORE)
    neighbours = {
        "_last_repeats": " AND ".join(
            f"_last{name} <=> lead(_first{name}) {ordered}" for name in _CLASSES
        ),
        **{
            f"{name}_before": f"coalesce(sum({name}) {earlier}, 0)"
            for name in (*_CLASSES, "_steps")
        },
    }
    return derive(aggregate(walked, CELL, own), neighbours).selectExpr(
        *CELL,
        *neighbours,
        *(f"sum({name}) {whole} AS {name}_total" for name in _CLASSES),
        f"sum(_wins + DOUBLE(_negatives) * _positives_before) {whole} AS _wins_total",
        f"coalesce(sum(_corners - INT(_last_repeats)) {earlier}, 0) AS _corners_before",
        f"first(IF(_steps = 1, _last_repeats, _first_repeats)) {ordered} AS _top_repeats",
    )


def _numbered_points(linked: DataFrame, thin: bool) -> DataFrame:
    if not thin:
        return linked.selectExpr("*", "_steps_before + _place AS point_no")
    is_top = "_steps_before + _place = 1"
    corners = linked.filter(f"{is_top} OR NOT IF(_is_last, _last_repeats, _repeats)")
    return corners.selectExpr(
        "*",
        f"IF({is_top}, 1, _corners_before + _corner_no + INT(_top_repeats)) AS point_no",
    )


def roc_curve(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    actual: str = "y_true",
    score: str = "y_score",
    thin: bool = False,
    with_area: bool = False,
) -> DataFrame:
    """Each group's origin, ``point_no`` 0, and then one point per distinct score from the highest down.

    ``thin`` keeps only the corners, leaving out a point in the middle of two equal steps unless it is the
    highest; that changes neither shape nor area. ``with_area`` repeats ``roc_auc`` on every point.
    """
    walked = _walk_bands(
        _score_counts(predictions, by, actual, score).filter(
            "_positives + _negatives > 0"
        )
    )
    numbered = _numbered_points(walked.join(_link_bands(walked), CELL), thin)
    point = """struct(point_no, threshold,
        _positives_before + _true AS true_positive, _negatives_before + _false AS false_positive)"""
    origin = "struct(0L AS point_no, DOUBLE(NULL) AS threshold, 0L AS true_positive, 0L AS false_positive)"
    points = numbered.selectExpr(
        "*",
        f"explode(IF(point_no = 1, array({origin}, {point}), array({point}))) AS point",
    )
    return points.selectExpr(
        *(f"_group.{quoted(name)}" for name in by),
        "point.*",
        "try_divide(point.true_positive, _positives_total) AS tpr",
        "try_divide(point.false_positive, _negatives_total) AS fpr",
        *(
            [
                "try_divide(_wins_total, DOUBLE(_positives_total) * _negatives_total) AS roc_auc"
            ]
            if with_area
            else []
        ),
    )


def approx_roc_auc(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    actual: str = "y_true",
    score: str = "y_score",
    points: int = 1000,
) -> DataFrame:
    """Each group's ROC AUC to within about ``2 / points``, from one scan and a shuffle of sketches.

    Either class is represented by ``points`` evenly spaced quantiles of its scores. Since these follow
    ranks rather than values, the bound holds for tied and tightly clustered scores too.
    """
    shares = [(point + 0.5) / points for point in range(points)]
    sketches = {
        name: quantile_sketch(
            f"IF({quoted(actual)} = {label}, {_threshold(score)}, NULL)", 1 / points
        )
        for name, label in (("_high", 1), ("_low", 0))
    }
    group = [*by, "positives", "negatives"]
    both = f"concat({quantiles_of('_high', shares)}, {quantiles_of('_low', shares)})"
    stand_ins = merged_sketches(predictions, by, sketches).selectExpr(
        *map(quoted, by),
        f"{count_of('_high')} AS positives",
        f"{count_of('_low')} AS negatives",
        f"posexplode_outer({both}) AS (_place, threshold)",
    )
    classes = {
        "_positives": f"count_if(_place < {points})",
        "_negatives": f"count_if(_place >= {points})",
    }
    steps = derive(
        aggregate(stand_ins, [*group, "threshold"], classes), _TIES_COUNT_HALF
    )
    return _merge_steps(steps, group, _FALLING).selectExpr(
        *map(quoted, group), f"{_AREA} AS approx_auc"
    )
