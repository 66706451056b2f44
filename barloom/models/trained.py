"""Trained classifiers with their input encoders, and model bundle persistence."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.models.bundle import ModelBundle
from barloom.models.candidates import CANDIDATES
from barloom.models.encoding import InputEncoder, Moments, with_default_fold
from barloom.models.examples import Examples, Fit, Learner
from barloom.models.logistic import Logistic
from barloom.models.pipelines import PipelineClassifier
from barloom.params import FeatureParams, LabelParams
from barloom.sources.filesystem import Folder, TemporaryFolder

MANIFEST = "manifest.json"

_ARRAYS, _PIPELINE = "arrays.npz", "pipeline"
_FAMILIES = {type(learner).__name__: type(learner) for learner in CANDIDATES.values()}


@dataclass(frozen=True)
class TrainedClassifier:
    """A ``VectorClassifier`` that applies the training-time encoding to rows and scores them with its learner."""

    learner: Learner
    encoder: InputEncoder
    fit: Fit
    vector_names: Sequence[str] | None = None

    @property
    def classes(self) -> list[str]:
        """The actions seen in training, in alphabetical order."""
        return self.encoder.moments.classes

    @property
    def feature_columns(self) -> list[str]:
        """The input names in their stored order."""
        return self.encoder.input_names

    def on_vectors(self, names: Sequence[str]) -> TrainedClassifier:
        """Return a copy that scores pre-assembled vectors, which may encode a symbol by its flag or its profile."""
        return replace(self, vector_names=list(names))

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` in the order of ``classes``."""
        names = self.vector_names
        encoded_df = (
            self.encoder.encode(df)
            if names is None
            else self.encoder.encode_vectors(df, names)
        )
        return self.learner.with_probabilities(self.fit, encoded_df)


@contextmanager
def trainer(
    train: DataFrame, n_folds: int = 1
) -> Iterator[Callable[[Learner], TrainedClassifier]]:
    """Encode and cache the training data once, and yield a function that fits any learner on it."""
    encoder = InputEncoder.fit(train, n_folds)
    with Examples.cache(
        encoder.encode_training(train), encoder.moments, len(encoder.input_names)
    ) as examples:

        def fit(learner: Learner) -> TrainedClassifier:
            # With a single class, fall back to logistic regression: its softmax always predicts that class.
            learner = learner if len(encoder.moments.classes) > 1 else Logistic()
            return TrainedClassifier(learner, encoder, learner.fit(examples))

        yield fit


def save_bundle(bundle: ModelBundle, path: str) -> None:
    """Save a trained or imported bundle.

    The manifest references the model files and is written last, so an interrupted save never exposes a partial bundle.
    """
    if isinstance(bundle.classifier, PipelineClassifier):
        model_folder = _new_model_folder(SparkSession.active(), path)
        bundle.classifier.model.save(f"{model_folder.path}/{_PIPELINE}")
        _publish_manifest(bundle, model_folder, {"family": PipelineModel.__name__})
    else:
        save_fold_bundles({0: (bundle, path)})


def save_fold_bundles(bundles: Mapping[int, tuple[ModelBundle, str]]) -> None:
    """Save the given folds of one classifier as separate bundles at their paths, using one write job per table."""
    first_bundle, first_path = next(iter(bundles.values()))
    classifier = first_bundle.classifier
    moments = first_bundle.classifier.encoder.moments
    tables = {
        "profiles": classifier.encoder.profiles.drop("without_part"),
        **classifier.fit.tables,
    }
    spark = tables["profiles"].sparkSession
    schemas = {}
    staging_folder = TemporaryFolder(spark, first_path)
    for name, table in tables.items():
        table.filter(col("fold").isin(*bundles)).write.partitionBy("fold").parquet(
            f"{staging_folder.path}/{name}"
        )
        schemas[name] = table.drop("fold").schema.toDDL()
    for fold, (bundle, path) in bundles.items():
        model_folder = _new_model_folder(spark, path)
        buffer = io.BytesIO()
        for name in tables:
            staging_folder.hand_over(f"{name}/fold={fold}", model_folder, name)
        np.savez_compressed(
            buffer,
            **{name: array[[fold]] for name, array in classifier.fit.arrays.items()},
        )
        model_folder.publish(_ARRAYS, buffer.getvalue())
        metadata = {
            "family": type(classifier.learner).__name__,
            "settings": asdict(classifier.learner),
            "moments": asdict(moments.of_fold(fold)),
            "tables": schemas,
        }
        _publish_manifest(bundle, model_folder, metadata)
    staging_folder.discard()


def has_bundle(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a fully written bundle."""
    return Folder(spark, path).exists(MANIFEST)


def load_bundle(
    spark: SparkSession, path: str, version: int | None = None
) -> ModelBundle:
    """Load the self-contained bundle stored at ``path``."""
    if not has_bundle(spark, path):
        raise FileNotFoundError(f"The bundle in {path} has no {MANIFEST}")
    manifest = Folder(spark, path).read_json(MANIFEST)
    model_folder = Folder(spark, f"{path}/{manifest['model_files']}")
    if model_folder.exists(_PIPELINE):
        model = PipelineModel.load(f"{model_folder.path}/{_PIPELINE}")
        classifier = PipelineClassifier(
            model, manifest["feature_columns"], manifest["classes"]
        )
    elif model_folder.exists(_ARRAYS):
        classifier = _load_classifier(model_folder, manifest)
    else:
        raise FileNotFoundError(f"The bundle in {path} has no model")
    feature_params = FeatureParams(**manifest["feature_params"])
    label_params = LabelParams(**manifest["label_params"])
    return ModelBundle(
        classifier, feature_params, label_params, version, manifest["dataset_info"]
    )


def _load_classifier(model_folder: Folder, manifest: dict) -> TrainedClassifier:
    tables = {
        name: with_default_fold(
            model_folder.spark.read.schema(schema).parquet(
                f"{model_folder.path}/{name}"
            )
        )
        for name, schema in manifest["tables"].items()
    }
    encoder = InputEncoder(Moments(**manifest["moments"]), tables.pop("profiles"))
    fit = Fit(dict(np.load(io.BytesIO(model_folder.read(_ARRAYS)))), tables)
    return TrainedClassifier(
        _FAMILIES[manifest["family"]](**manifest["settings"]), encoder, fit
    )


def _new_model_folder(spark: SparkSession, path: str) -> Folder:
    return Folder(spark, f"{path}/model-{uuid.uuid4().hex[:12]}")


def _publish_manifest(
    bundle: ModelBundle, model_folder: Folder, metadata: dict
) -> None:
    bundle_path, _, folder_name = model_folder.path.rpartition("/")
    manifest = metadata | {
        "feature_columns": list(bundle.classifier.feature_columns),
        "classes": list(bundle.classifier.classes),
        "feature_params": asdict(bundle.feature_params),
        "label_params": asdict(bundle.label_params),
        "dataset_info": dict(bundle.dataset_info),
        "model_files": folder_name,
    }
    Folder(model_folder.spark, bundle_path).publish_json(MANIFEST, manifest)
