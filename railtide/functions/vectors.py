"""Build MLlib vectors from array columns without leaving the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructType

_SPARSE_VECTOR_TYPE = 0


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending ``indices`` and their ``values``, without densifying."""
    fields = lit(_SPARSE_VECTOR_TYPE).alias("type"), lit(size).alias("size")
    vector_struct = struct(*fields, indices.alias("indices"), values.alias("values"))
    # Spark cannot cast the underlying struct to VectorUDT, so round-trip through JSON.
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def with_vector_metadata(
    vector: Column, name: str, size: int, **notes: list[int]
) -> Column:
    """Alias a vector column and attach size metadata, so MLlib need not run a job to infer it."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}, **notes})


def get_vector_size(df: DataFrame, name: str) -> int:
    return df.schema[name].metadata["ml_attr"]["num_attrs"]


def get_vector_layout(df: DataFrame, name: str) -> tuple[int, int, int, int]:
    """Return the vector size and ``one_hot`` metadata: start index, width, max nonzeros per row."""
    metadata = df.schema[name].metadata
    size = (
        metadata.get("ml_attr", {}).get("num_attrs") or df.select(name).first()[0].size
    )
    return size, *metadata.get("one_hot", (0, 0, 0))
