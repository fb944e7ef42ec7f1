"""Pipeline stages that route chosen columns through other stages.

* :class:`ColumnStage` fits any vector stage (``StandardScaler``, ``MinMaxScaler``,
  ``MaxAbsScaler``, ...) on a list of numeric columns and writes the results back
  in place under the same names.
* :class:`FunctionStage` turns a DataFrame-to-DataFrame function into a stateless
  stage; :func:`sql_stage` gives the persistable form of a pure projection.
* :func:`column_pipeline` routes groups of columns through chains of stages and
  assembles their named outputs into one feature vector, dropping or passing on
  the remaining columns.

All of them are ordinary ``pyspark.ml`` stages, so they sit in a ``Pipeline``,
fit on the training split only and apply unchanged to new rows or a stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ColumnStage(Estimator):
    """Fit ``stage`` (with ``inputCol``/``outputCol`` on vectors) on ``columns``; the
    fitted model replaces each column's values with the stage's output."""

    def __init__(self, columns: Sequence[str], stage):
        super().__init__()
        self.columns, self.stage = list(columns), stage

    def _fit(self, dataset: DataFrame) -> "ColumnStageModel":
        missing = [c for c in self.columns if c not in dataset.columns]
        if missing:
            raise ValueError(f"unknown columns {missing}")
        tag = uuid.uuid4().hex[:8]
        vin, vout = f"_in_{tag}", f"_out_{tag}"
        assembler = VectorAssembler(inputCols=self.columns, outputCol=vin, handleInvalid="keep")
        inner = self.stage.copy().setInputCol(vin).setOutputCol(vout)
        fitted = Pipeline(stages=[assembler, inner]).fit(
            dataset.select(*[F.col(c).cast("double") for c in self.columns]))
        return ColumnStageModel(self.columns, fitted, vin, vout)


class ColumnStageModel(Model):
    def __init__(self, columns: list[str], fitted: PipelineModel, vin: str, vout: str):
        super().__init__()
        self.columns, self.fitted, self.vin, self.vout = columns, fitted, vin, vout

    @property
    def inner(self):
        """The fitted inner stage (for its statistics, e.g. ``mean`` and ``std``)."""
        return self.fitted.stages[-1]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.fitted.transform(dataset.withColumns({c: F.col(c).cast("double") for c in self.columns}))
        values = vector_to_array(F.col(self.vout))
        return out.withColumns({c: values[i] for i, c in enumerate(self.columns)}).drop(self.vin, self.vout)


class FunctionStage(Transformer):
    """A stateless stage applying ``func`` (DataFrame -> DataFrame) with ``df.transform``."""

    def __init__(self, func: Callable[[DataFrame], DataFrame]):
        super().__init__()
        self.func = func

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.transform(self.func)


def sql_stage(select_list: str) -> SQLTransformer:
    """A projection stage that can be saved with its pipeline: ``SELECT <select_list> FROM __THIS__``."""
    return SQLTransformer(statement=f"SELECT {select_list} FROM __THIS__")


def column_pipeline(groups: Sequence[tuple[Sequence[str], Sequence]], output_col: str = "features",
                    remainder: str = "drop", keep: Sequence[str] = ()) -> Pipeline:
    """Route each group of columns through its chain of stages (column stages such
    as ``Imputer`` act on the columns in place, vector stages such as
    ``StandardScaler`` are wrapped in :class:`ColumnStage`), then assemble every
    group's columns, in group order, into ``output_col``.

    ``remainder="passthrough"`` also assembles the numeric columns named in
    ``keep``, unchanged; ``"drop"`` leaves every other column out of the vector.
    """
    if remainder not in ("drop", "passthrough"):
        raise ValueError("remainder is 'drop' or 'passthrough'")
    stages, names = [], []
    for columns, chain in groups:
        for stage in chain:
            stages.append(_on_columns(stage, list(columns)))
        names.extend(columns)
    if remainder == "passthrough":
        names.extend(c for c in keep if c not in names)
    stages.append(VectorAssembler(inputCols=names, outputCol=output_col, handleInvalid="keep"))
    return Pipeline(stages=stages)


def _on_columns(stage, columns: list[str]):
    """Stages with ``inputCols`` (such as ``Imputer``) act on the columns in place;
    stages with a single vector ``inputCol`` are wrapped in :class:`ColumnStage`;
    other stages (functions, SQL) are used as they are."""
    if stage.hasParam("inputCols") and stage.hasParam("outputCols"):
        return stage.copy().setInputCols(columns).setOutputCols(columns)
    if stage.hasParam("inputCol") and stage.hasParam("outputCol"):
        return ColumnStage(columns, stage)
    return stage
