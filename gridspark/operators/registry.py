"""Model registry: train and save versioned models, score the next local day.

Layout under a registry folder: ``trees`` the nodes of all models' trees, by
training run; ``registry`` one row for each zone and version, written after its
trees; ``receipts`` the insert-only prediction receipts; ``score_runs`` and
``score_metrics`` what each scoring run covered and predicted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.timeutil import day_hours, local_day, local_midnight
from gridspark.operators import features as feat
from gridspark.operators.monitoring import latest_model_version
from gridspark.operators.tables import exists
from gridspark.session import ensure_spark_checkpointing

REGISTRY_SCHEMA = ("price_area string, model_version string, trained_rows long, trained_at timestamp, "
                   "means map<string, double>, run string")


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    if exists(spark, f"{folder}/registry"):
        return spark.read.schema(REGISTRY_SCHEMA).parquet(f"{folder}/registry")
    return spark.createDataFrame([], REGISTRY_SCHEMA)
