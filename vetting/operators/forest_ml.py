"""The isolation forest as a ``pyspark.ml`` Estimator and Model, so it can sit in a Pipeline.

``IsolationForestDetector(inputCols=[...], keyCols=[...]).fit(df)`` returns an
:class:`IsolationForestDetectorModel` whose ``transform`` adds
``anomaly_score`` and ``anomaly``.  Models save and load with the usual
``model.write().save(path)`` and ``IsolationForestDetectorModel.load(path)``,
alone or in a ``PipelineModel``: every parameter in the metadata of
``pyspark.ml``, and the forest with its offset in a folder beside it.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from vetting.operators.forest import IsolationForest, IsolationForestModel


class _ForestParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "numeric feature columns; NULL and NaN read as 0",
                      typeConverter=TypeConverters.toListString)
    keyCols = Param(Params._dummy(), "keyCols", "columns that tell rows apart; their seeded hash draws the samples",
                    typeConverter=TypeConverters.toListString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    sampleSize = Param(Params._dummy(), "sampleSize", "rows per tree, at most", typeConverter=TypeConverters.toInt)
    contamination = Param(Params._dummy(), "contamination", "expected share of anomalies",
                          typeConverter=TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "random seed", typeConverter=TypeConverters.toInt)
    exactOffset = Param(Params._dummy(), "exactOffset", "exact (true) or sketched (false) score offset",
                        typeConverter=TypeConverters.toBoolean)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(numTrees=100, sampleSize=256, contamination=0.01, seed=42, exactOffset=True)


class IsolationForestDetector(Estimator, _ForestParams):
    def __init__(self, *, inputCols: list[str], keyCols: list[str], numTrees: int = 100, sampleSize: int = 256,
                 contamination: float = 0.01, seed: int = 42, exactOffset: bool = True) -> None:
        super().__init__()
        self._set(inputCols=inputCols, keyCols=keyCols, numTrees=numTrees, sampleSize=sampleSize,
                  contamination=contamination, seed=seed, exactOffset=exactOffset)

    def _fit(self, dataset: DataFrame) -> IsolationForestDetectorModel:
        forest = IsolationForest(
            self.getOrDefault(self.inputCols), self.getOrDefault(self.keyCols), n_trees=self.getOrDefault(self.numTrees),
            sample_size=self.getOrDefault(self.sampleSize), contamination=self.getOrDefault(self.contamination),
            seed=self.getOrDefault(self.seed), exact_offset=self.getOrDefault(self.exactOffset))
        return self._copyValues(IsolationForestDetectorModel(forest.fit(dataset)))


class IsolationForestDetectorModel(Model, _ForestParams, MLWritable, MLReadable):
    def __init__(self, forest: IsolationForestModel) -> None:
        super().__init__()
        self.forest = forest

    @property
    def offset(self) -> float | None:
        return self.forest.offset

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.forest.transform(dataset)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, instance: IsolationForestDetectorModel) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.forest.save(self.sparkSession, f"{path}/forest")


class _ModelReader(MLReader):
    def load(self, path: str) -> IsolationForestDetectorModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = IsolationForestDetectorModel(IsolationForestModel.load(self.sparkSession, f"{path}/forest"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
