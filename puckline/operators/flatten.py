"""Flatten nested struct columns into top-level columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(dtype: T.DataType, path: list[str]):
    if isinstance(dtype, T.StructType):
        for field in dtype.fields:
            yield from _leaves(field.dataType, path + [field.name])
    else:
        yield path


def flatten_structs(df: DataFrame, prefix: str = "", sep: str = "_") -> DataFrame:
    """Every leaf of the nested structs becomes a column named by its path joined with ``sep``.

    Lists (and maps) are leaves and stay whole; ``prefix`` is put before every name. The result
    is one ``select`` of field references, so Catalyst still prunes unused leaves at the scan.
    """
    cols = []
    for path in _leaves(df.schema, []):
        ref = F.col(path[0])
        for name in path[1:]:
            ref = ref.getField(name)
        cols.append(ref.alias(prefix + sep.join(path)))
    return df.select(*cols)
