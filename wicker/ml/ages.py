"""Predicting missing ages in the human table from place and name.

A prediction is the overall median age plus what the row's place adds, plus what its name adds to that.
Each effect is the median of what is still unexplained, drawn towards zero where few rows support it (the
median minimises absolute error). Which of the two columns help is decided on a validation slice of the
training rows. Rows are split by a hash of the row key; one fifth is held out for the reported error.

Ages have at most three digits and effects are taken from whole years, so a median's buffer holds at most
about 2,000 distinct values however many rows a group has.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.functions.fields import is_ascii_digits
from wicker.operators import keyed as K
from wicker.plans.keyed_tables import HUMAN_COLUMNS, kv_cells
from wicker.session import checkpoint_root
from wicker.sources.store import VersionedFolder

# An effect is drawn towards zero as if by so many rows without one.
PRIOR_ROWS = 20
CANDIDATES = [(), ("place",), ("name",), ("place", "name")]


@dataclass
class AgeModel:
    """The overall median and, per column in order, a table of its values' ``effect`` in years."""

    overall: float | None
    effects: dict[str, DataFrame]


def rows_of(cells: DataFrame) -> DataFrame:
    """Rows ``row_key, name, age, place`` of human cells with a parsed ``label`` age."""
    rows = K.latest_rows(cells, HUMAN_COLUMNS)
    return rows.withColumn("label", F.when(is_ascii_digits(F.col("age"), 3), F.col("age").cast("double")))


def human_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`rows_of` the stored human table."""
    return rows_of(kv_cells(spark, data_dir).where(F.col("tbl") == "human"))


def _add_effect(rows: DataFrame, column: str, effect: DataFrame) -> DataFrame:
    added = F.col("predicted_age") + F.coalesce("effect", F.lit(0.0))
    return rows.join(effect, column, "left").withColumn("predicted_age", added).drop("effect")


def fit(train: DataFrame, columns: tuple[str, ...]) -> AgeModel:
    """Learn the effects of ``columns`` one after the other."""
    overall = train.agg(F.median("label")).first()[0]
    rows = train.withColumn("predicted_age", F.lit(overall).cast("double"))
    effects = {}
    for column in columns:
        n = F.count(F.lit(1))
        own = F.median(F.col("label") - F.round("predicted_age"))
        effects[column] = rows.where(F.col(column).isNotNull()).groupBy(column).agg((own * n / (n + PRIOR_ROWS)).alias("effect"))
        rows = _add_effect(rows, column, effects[column])
    return AgeModel(overall, effects)


def predict(model: AgeModel, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``predicted_age`` from 0 to 120; null where no age at all was known to learn from."""
    out = rows.withColumn("predicted_age", F.lit(model.overall).cast("double"))
    for column, effect in model.effects.items():
        out = _add_effect(out, column, effect)
    bounded = F.least(F.greatest("predicted_age", F.lit(0.0)), F.lit(120.0))
    return out.withColumn("predicted_age", F.when(F.col("predicted_age").isNotNull(), bounded))


def _error(model: AgeModel, rows: DataFrame) -> float:
    value = predict(model, rows).agg(F.avg(F.abs(F.col("predicted_age") - F.col("label")))).first()[0]
    return float("inf") if value is None else float(value)


def impute_ages(rows: DataFrame) -> tuple[DataFrame, dict]:
    """Predictions for the rows without a usable age, and the report of the error on held-out rows."""
    checkpoint_root(rows.sparkSession)
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("row_key"), F.lit(5))).checkpoint()
    labelled = rows.where(F.col("label").isNotNull())
    train, held_out = labelled.where(F.col("_bucket") != 0), labelled.where(F.col("_bucket") == 0)
    check = train.where(F.col("_bucket") == 1)
    errors = {columns: _error(fit(train.where(F.col("_bucket") != 1), columns), check) for columns in CANDIDATES}
    columns = min(errors, key=errors.get)
    mean_age = train.agg(F.avg("label")).first()[0]
    mean_error = held_out.agg(F.avg(F.abs(F.col("label") - F.lit(mean_age)))).first()[0]
    report = {
        "columns": list(columns),
        "held_out_rows": held_out.count(),
        "held_out_mae": _error(fit(train, columns), held_out),
        "mean_baseline_mae": float(mean_error or 0.0),
    }
    # The reported error belongs to this model, trained without the held-out rows.
    return predict(fit(train, columns), rows.where(F.col("label").isNull())).select("row_key", "predicted_age"), report


def age_imputation(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """:func:`impute_ages` over the stored human table."""
    return impute_ages(human_rows(spark, data_dir))


def run_age_imputation_job(cells: DataFrame, output_root: str, report_root: str) -> tuple[str, str]:
    """Publish predicted ages, and the held-out error as one line of JSON."""
    predictions, report = impute_ages(rows_of(cells))
    line = cells.sparkSession.createDataFrame([(json.dumps(report),)], "value string")
    return VersionedFolder(output_root).publish_parquet(predictions), VersionedFolder(report_root).publish_text(line)


def age_imputation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ages for human rows without one."""
    return age_imputation(spark, data_dir)[0]
