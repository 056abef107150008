"""Keeping a fitted model, so that one fit can score every later batch of documents.

A model's arrays are rows of a Parquet table in numpy's own format. Spark can write that to any
store, and loading it runs no code. Each save is a new version that counts only once it is whole.
"""

import io
from collections.abc import Callable
from dataclasses import asdict, astuple
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from railtide.llm.kneser_ney import KneserNeyModel
from railtide.llm.language_id import LanguageModel
from railtide.llm.lattice import PieceTrie
from railtide.llm.toxicity_network import Architecture, ToxicityNetwork
from railtide.llm.trigrams import Sharding, Vocabulary
from railtide.llm.whitening import Whitening
from railtide.sources.versions import ManifestStore

Model = TypeVar("Model", KneserNeyModel, LanguageModel, ToxicityNetwork, Whitening)
Arrays = dict[str, np.ndarray]

_NETWORK_PARTS = ("weights", "keys", "tables")


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Make ``model`` the one that ``load_model`` finds in ``folder``."""
    arrays = _model_to_arrays(model)
    versions = ManifestStore(spark, folder)
    name = versions.next_name()
    rows = pa.table(
        {"name": list(arrays), "content": list(map(_as_bytes, arrays.values()))}
    )
    spark.createDataFrame(rows).write.parquet(f"{versions.root}/{name}/arrays")
    if isinstance(model, KneserNeyModel):
        model.tables.write.parquet(f"{versions.root}/{name}/counts")
    versions.commit(name, {"kind": type(model).__name__})


def load_model(spark: SparkSession, kind: type[Model], folder: str) -> Model:
    """The model last saved in ``folder``. The counts of an n-gram model stay on the cluster."""
    versions = ManifestStore(spark, folder)
    manifest = versions.current()
    if manifest is None or manifest.get("kind") != kind.__name__:
        raise FileNotFoundError(f"No {kind.__name__} has been saved in {folder}")

    def read(table: str) -> DataFrame:
        return spark.read.parquet(f"{versions.root}/{manifest['version']}/{table}")

    arrays = {
        name: np.load(io.BytesIO(content)) for name, content in read("arrays").collect()
    }
    if kind is KneserNeyModel:
        return _restore_ngram_model(arrays, read("counts"))
    if kind is Whitening:
        return Whitening(
            **{name: own if own.ndim else own.item() for name, own in arrays.items()}
        )
    return (
        _restore_language_model(arrays)
        if kind is LanguageModel
        else _restore_toxicity_network(arrays)
    )


def load_or_fit_model(
    spark: SparkSession,
    kind: type[Model],
    folder: str | None,
    fit: Callable[[], Model | None],
) -> Model | None:
    """The model in ``folder``, fitted and saved first if it is missing. No folder saves nothing."""
    if folder and ManifestStore(spark, folder).current():
        return load_model(spark, kind, folder)
    model = fit()
    if folder and model is not None:
        save_model(spark, model, folder)
    return model


def _model_to_arrays(model: Model) -> Arrays:
    if isinstance(model, Whitening):
        return {name: np.asarray(value) for name, value in asdict(model).items()}
    if isinstance(model, KneserNeyModel):
        return {
            "words": model.vocabulary.frequent,
            "words_by_shape": model.vocabulary.words_by_shape,
            "unigram_sums": model.unigram_sums,
            "discounts": np.stack([model.discounts[order] for order in (1, 2, 3)]),
            "loads": model.loads,
        }
    if isinstance(model, LanguageModel):
        pieces = model.trie.pieces()
        return {
            "languages": np.array(model.languages, str),
            "log_priors": model.log_priors,
            "log_probabilities": model.log_probabilities,
            "piece_bytes": np.frombuffer(b"".join(pieces), np.uint8),
            "piece_ends": np.cumsum(list(map(len, pieces))),
        }
    arrays = {"architecture": np.array(astuple(model.architecture))}
    for part in _NETWORK_PARTS:
        arrays |= {
            f"{part}/{name}": values for name, values in getattr(model, part).items()
        }
    return arrays


def _restore_ngram_model(arrays: Arrays, counts: DataFrame) -> KneserNeyModel:
    if "unigram_sums" not in arrays:
        raise ValueError(
            "This n-gram model was saved without its rarer words; fit it again"
        )
    vocabulary = Vocabulary(arrays["words"], arrays["words_by_shape"])
    loads = arrays["loads"]
    sharding = Sharding(len(loads))
    discounts = dict(enumerate(arrays["discounts"], start=1))
    return KneserNeyModel(
        vocabulary, sharding, arrays["unigram_sums"], discounts, loads, counts
    )


def _restore_language_model(arrays: Arrays) -> LanguageModel:
    trie = PieceTrie(
        list(map(bytes, np.split(arrays["piece_bytes"], arrays["piece_ends"][:-1])))
    )
    languages = arrays["languages"].tolist()
    return LanguageModel(
        languages, arrays["log_priors"], arrays["log_probabilities"], trie
    )


def _restore_toxicity_network(arrays: Arrays) -> ToxicityNetwork:
    parts = {part: {} for part in _NETWORK_PARTS}
    for path, values in arrays.items():
        part, _, name = path.partition("/")
        if name:
            parts[part][name] = values
    return ToxicityNetwork(Architecture(*arrays["architecture"].tolist()), **parts)


def _as_bytes(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
