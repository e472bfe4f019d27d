"""Feature pipeline fitted on training rows only.

Numeric features are filled with the training median (exact) and scaled to [0, 1] by the
training minimum and maximum; text features are one-hot encoded with the training
vocabulary, a NULL or unseen value giving all zeros. The fitted pieces are ordinary
Spark ML stages (``SQLTransformer`` with the fitted constants, ``StringIndexer``,
``OneHotEncoder``, ``VectorAssembler``), so a saved ``PipelineModel`` carries them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

from rxspark.operators import clean, stats


def _num_sql(c: str, median, lo, hi) -> str:
    fill = "CAST(NULL AS DOUBLE)" if median is None else repr(float(median))
    x = f"coalesce(CAST(`{c}` AS DOUBLE), {fill})"
    if lo is None or hi is None or hi == lo:
        return f"CASE WHEN {x} IS NULL THEN 0.0 ELSE 0.0 END AS `{c}__s`"
    return f"coalesce(({x} - {float(lo)!r}) / {float(hi) - float(lo)!r}, 0.0) AS `{c}__s`"


def fit_feature_stages(train: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> tuple[list, list[str]]:
    """Fitted feature stages and the feature names, from training rows only."""
    med = stats.exact_quantiles(train, numeric, (0.5,)) if numeric else {}
    rng = clean.min_max(train, numeric) if numeric else {}
    sql = SQLTransformer(statement="SELECT *, " + ", ".join(
        _num_sql(c, med[c][0.5], *rng[c]) for c in numeric) + " FROM __THIS__") if numeric else None
    stages = [sql] if sql else []
    names = list(numeric)
    if text:
        idx = StringIndexer(inputCols=list(text), outputCols=[f"{c}__i" for c in text],
                            handleInvalid="keep", stringOrderType="alphabetAsc").fit(train)
        ohe = OneHotEncoder(inputCols=[f"{c}__i" for c in text], outputCols=[f"{c}__o" for c in text],
                            dropLast=True, handleInvalid="error")
        idx_out = idx.transform(train)
        ohe_model = ohe.fit(idx_out)
        stages += [idx, ohe_model]
        for c, labels in zip(text, idx.labelsArray):
            names += [f"{c}_{v}" for v in labels]
    assembler = VectorAssembler(inputCols=[f"{c}__s" for c in numeric] + [f"{c}__o" for c in text],
                                outputCol="features", handleInvalid="keep")
    stages.append(assembler)
    return stages, names


def feature_model(train: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> tuple[PipelineModel, list[str]]:
    stages, names = fit_feature_stages(train, numeric, text)
    return PipelineModel(stages=stages), names
