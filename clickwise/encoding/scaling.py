"""Scale numeric columns by their training standard deviation, without centring, to preserve sparsity."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickwise.functions.sql import with_column_exprs, literal, quoted
from clickwise.stages import FittedStage, Stage

STDDEV_TYPES = ("sample", "population")


@dataclass(eq=False)
class StdDevScaler(Stage):
    """Computes each column's sample and population standard deviation, ignoring nulls and NaNs."""

    columns: Sequence[str]
    convention: str = "sample"

    def _fit(self, df: DataFrame) -> "DeviationScalerModel":
        if self.convention not in STDDEV_TYPES:
            raise ValueError(
                f"The convention must be one of {STDDEV_TYPES}, not {self.convention!r}"
            )

        def build_stddev_expr(name: str) -> str:
            value = f"nanvl(DOUBLE({quoted(name)}), NULL)"
            # Floating-point error can give a constant column a small non-zero standard deviation.
            return f"IF(min({value}) < max({value}), array(stddev_samp({value}), stddev_pop({value})), array(0D, 0D))"

        stats = (
            df.selectExpr(*map(build_stddev_expr, self.columns)).first()
            if self.columns
            else ()
        )
        stddevs = {
            name: dict(zip(STDDEV_TYPES, pair, strict=True))
            for name, pair in zip(self.columns, stats, strict=True)
        }
        return DeviationScalerModel(stddevs, self.convention)


@dataclass(eq=False)
class DeviationScalerModel(FittedStage):
    """Adds ``<column>_scaled``, preserving nulls."""

    deviations: Mapping[str, Mapping[str, float]]
    convention: str

    def expression(self, column: str, convention: str | None = None) -> str:
        """Return a SQL expression that divides the column by its standard deviation.

        If the standard deviation is 0, 'sample' returns 0, matching Spark's ``StandardScaler``,
        while 'population' leaves the value unchanged.
        """
        convention = convention or self.convention
        value_expr = f"DOUBLE({quoted(column)})"
        stddev = self.deviations[column][convention]
        if stddev > 0:
            return f"{value_expr} / {literal(stddev)}"
        return (
            f"IF({value_expr} IS NULL, NULL, 0D)"
            if convention == "sample"
            else value_expr
        )

    def both_conventions(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Unpivot to one row per input row and column, with the raw, sample-scaled and population-scaled values."""
        stack_args = ", ".join(
            ", ".join(
                [
                    literal(name),
                    f"DOUBLE({quoted(name)})",
                    *(self.expression(name, c) for c in STDDEV_TYPES),
                ]
            )
            for name in self.deviations
        )
        output_cols = "column_name, raw_value, sample_scaled, population_scaled"
        return df.selectExpr(
            *map(quoted, keep),
            f"stack({len(self.deviations)}, {stack_args}) AS ({output_cols})",
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_column_exprs(
            df, {f"{name}_scaled": self.expression(name) for name in self.deviations}
        )
