"""Transformers and what happens when they fail.

A transformer maps one message to one message and may fail.  It returns two
columns: the new message (NULL on failure) and an error text (NULL on
success).  Transform-error modes:

* ``quarantine`` (default): failed messages are not delivered; they go to a
  quarantine table with their original bytes and the reason.
* ``forward``: deliver whatever the transformer returned for a failure (the
  empty string), never the original message.
* ``null_literal``: deliver the four-letter text ``null`` for a failure.
* ``fail``: stop the job at the first failed message.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from ..functions import json as J
from ..functions.text import raw_string

TRANSFORM_MODES = ("forward", "quarantine", "null_literal", "fail")
# What the JSON transformer returns for a message it cannot transform.
FAILED_OUTPUT = ""


class Transformer:
    """Message to message; ``apply(payload) -> (value, error)`` as Columns.

    ``transform(df, payload)`` adds ``_value`` and ``reason`` to ``df``;
    transformers that need helper columns (to share one parse between the
    value and the error) override it.
    """

    def apply(self, payload: Column) -> tuple[Column, Column]:
        raise NotImplementedError

    def transform(self, df: DataFrame, payload: str) -> DataFrame:
        value, error = self.apply(F.col(payload))
        return df.withColumn("_value", value).withColumn("reason", error)


@dataclass
class JsonAppend(Transformer):
    """Set top-level fields on JSON object messages.

    ``fields`` maps a key to JSON text (a constant, parsed once) or to a Column
    computed per message (cast to a JSON value).  Non-object messages fail
    with their reason (``empty``, ``not_utf8``, ``not_object``, ``not_json``).
    With no fields the message is re-serialised compactly with sorted keys.
    """
    fields: Mapping[str, str | Column] = field(default_factory=dict)
    escape_html: bool = False

    def _text(self, obj: Column) -> Column:
        values = {k: (J.json_literal(v) if isinstance(v, str) else J.as_variant(v))
                  for k, v in self.fields.items()}
        text = J.to_text(J.set_fields(obj, values))
        return J.html_escape(text) if self.escape_html else text

    def apply(self, payload: Column) -> tuple[Column, Column]:
        return self._text(J.parse_object_bytes(payload)), J.invalid_reason(payload)

    def transform(self, df: DataFrame, payload: str) -> DataFrame:
        p = F.col(payload)
        g = df.withColumn("_guard", J.guard_parse(p))
        return (g.withColumn("_value", self._text(J.object_of(F.col("_guard"), p)))
                .withColumn("reason", J.reason_of(F.col("_guard"), p)).drop("_guard"))


@dataclass
class ColumnTransformer(Transformer):
    """A user transformer written as Column expressions over the message text."""
    fn: Callable[[Column], tuple[Column, Column]]

    def apply(self, payload: Column) -> tuple[Column, Column]:
        return self.fn(payload)


@dataclass
class PythonTransformer(Transformer):
    """A user function ``str -> str`` run in Arrow batches; an exception is a failure.

    The message is decoded as UTF-8 (U+FFFD for invalid sequences).  Use a
    Column expression instead whenever one can say the same thing.
    """
    fn: Callable[[str], str]

    def apply(self, payload: Column) -> tuple[Column, Column]:
        user = self.fn

        @pandas_udf(StructType([StructField("value", StringType()), StructField("error", StringType())]))
        def run(s: pd.Series) -> pd.DataFrame:
            values, errors = [], []
            for x in s:
                try:
                    values.append(user(x))
                    errors.append(None)
                except Exception as e:
                    values.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            return pd.DataFrame({"value": values, "error": errors})

        r = run(F.make_valid_utf8(raw_string(payload)))
        return r["value"], r["error"]


@dataclass
class Transformed:
    delivered: DataFrame
    quarantined: DataFrame
    errors: DataFrame


def apply_transform(df: DataFrame, payload: str, transformer: Transformer | None,
                    mode: str = "quarantine", out_col: str = "value", store: str | None = None) -> Transformed:
    """Run ``transformer`` on ``df[payload]``; split by the transform-error mode.

    ``delivered`` carries every input column plus ``failed`` and ``out_col``;
    in ``quarantine`` mode ``quarantined`` holds the failed rows with their
    original payload and ``reason`` (in other modes it is empty).  ``errors``
    holds them in every mode, for a log of what failed.  Transformed messages are
    written to the new folder ``store``, if given, so that several readers don't repeat the transform.
    """
    if mode not in TRANSFORM_MODES:
        raise ValueError(f"transform_errors must be one of {TRANSFORM_MODES}, got {mode!r}")
    if transformer is None:
        out = df.withColumn("failed", F.lit(False)).withColumn(out_col, F.col(payload))
        none = out.limit(0).withColumn("reason", F.lit(None).cast("string"))
        return Transformed(out, none, none)
    t = transformer.transform(df, payload)
    # Counting outcomes here also keeps the split below from being pushed
    # under the transform, which would evaluate it a second time in the filter.
    t = t.observe(f"transform_{id(t)}", F.count(F.lit(1)).alias("n_messages"),
                  F.count("reason").alias("n_failed"))
    t = t.withColumn("failed", F.col("reason").isNotNull() | F.col("_value").isNull())
    t = t.withColumn("reason", F.when(F.col("failed"), F.coalesce(F.col("reason"), F.lit("failed"))))
    if store:
        t.write.parquet(store)
        t = df.sparkSession.read.schema(t.schema).parquet(store)
    failed_rows = t.filter(F.col("failed")).drop("_value")
    quarantined = failed_rows if mode == "quarantine" else failed_rows.filter(F.lit(False))
    if mode == "quarantine":
        delivered = t.filter(~F.col("failed"))
        delivered = delivered.withColumn(out_col, F.col("_value"))
    elif mode == "forward":
        delivered = t.withColumn(out_col, F.when(F.col("failed"), F.lit(FAILED_OUTPUT)).otherwise(F.col("_value")))
    elif mode == "null_literal":
        delivered = t.withColumn(out_col, F.when(F.col("failed"), F.lit("null")).otherwise(F.col("_value")))
    else:
        delivered = t.withColumn(out_col, F.when(
            F.col("failed"), F.raise_error(F.concat(F.lit("transform failed: "), F.col("reason"))))
            .otherwise(F.col("_value")))
    return Transformed(delivered.drop("_value", "reason"), quarantined, failed_rows)
