"""What all fitted encoders from log rows to features have in common."""

from abc import abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from clickwise.encoding.matrices import MatrixReader, get_raw_input_exprs
from clickwise.encoding.slots import Slots, get_feature_names
from clickwise.encoding.vectors import FEATURES, assemble
from clickwise.errors import require_columns
from clickwise.functions.calendar import add_time_features, get_source_columns
from clickwise.functions.sql import quoted
from clickwise.schema import ROLES
from clickwise.stages import FittedStage

_INPUT = "_network_input"


def get_input_columns(frame: DataFrame) -> list[str]:
    """The columns that ``with_inputs`` has added."""
    return [name for name in frame.columns if name.startswith(_INPUT)]


@dataclass(eq=False)
class FeatureEncoder(FittedStage):
    """A fitted mapping from log rows to feature vectors; ``transform`` adds them as ``features``.

    Networks bypass the vector objects: ``with_inputs`` adds a few compact columns, which ``reader``
    expands inside a task. Time features that a frame lacks are derived from its ``hour`` column.
    """

    hour: str = field(default=ROLES.hour, kw_only=True)

    @abstractmethod
    def sources(self) -> list[str]:
        """The columns that the features are made from."""

    @abstractmethod
    def layout(self) -> list[Slots]:
        """What fills the vector, in order, from the columns of ``_joined``."""

    def _joined(self, frame: DataFrame) -> DataFrame:
        """``frame`` with whatever must be looked up in tables that are too long to be part of the layout."""
        return frame

    def for_training_rows(self) -> "FeatureEncoder":
        """The encoder to use on the very rows that this one was fitted on."""
        return self

    def feature_names(self) -> list[str]:
        return get_feature_names(self.layout())

    def with_inputs(self, frame: DataFrame) -> DataFrame:
        """``frame`` with the ``input_columns`` that ``reader`` takes."""
        joined = self._joined(self._with_sources(frame))
        inputs = [
            f"{value} AS {_INPUT}{place}"
            for place, value in enumerate(get_raw_input_exprs(joined, self.layout()))
        ]
        return joined.selectExpr(*map(quoted, frame.columns), *inputs)

    def reader(self) -> MatrixReader:
        """What turns those columns into a feature matrix. Unlike the encoder, it can be sent to tasks."""
        return MatrixReader(self.layout())

    def _transform(self, frame: DataFrame) -> DataFrame:
        assembled = assemble(self._joined(self._with_sources(frame)), self.layout())
        return assembled.selectExpr(
            *map(quoted, dict.fromkeys([*frame.columns, FEATURES]))
        )

    def _with_sources(self, frame: DataFrame) -> DataFrame:
        absent = [name for name in self.sources() if name not in frame.columns]
        require_columns(
            frame, get_source_columns(absent, self.hour), "The input of the model"
        )
        return add_time_features(frame, absent, self.hour)
