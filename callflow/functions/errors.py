"""What becomes of records that a decoder cannot read.

Decoders mark every record with ``error``, a reason or null. The caller chooses what follows: ``drop`` leaves bad
records out, ``keep`` returns them too, with their reason in ``error``, and ``fail`` ends the job at the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLICIES = ("drop", "keep", "fail")


def apply_policy(marked: DataFrame, on_error: str = "drop") -> DataFrame:
    """The rows of ``marked`` that the policy returns; ``error`` stays only with ``keep``."""
    if on_error not in POLICIES:
        raise ValueError(f"on_error is one of {', '.join(POLICIES)}, not {on_error!r}")
    if on_error == "keep":
        return marked
    if on_error == "fail":
        stop = F.raise_error(F.concat(F.lit("bad record: "), F.col("error"))).cast("boolean")
        return marked.where(F.when(F.col("error").isNotNull(), stop).otherwise(True)).drop("error")
    return marked.where(F.col("error").isNull()).drop("error")
