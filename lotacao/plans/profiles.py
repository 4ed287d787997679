"""Profiles over time: the closed year's grouping saved as a model, and every closed year placed in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotacao.operators import clustering, rollup
from lotacao.operators.clustering import ENTITY, FEATURES
from lotacao.plans.grouping import Grouping
from lotacao.plans.landed import LandedData

YEARLY = "indicadores_anuais"
MODEL = "modelo_perfis"
PLACEMENTS = "perfis_por_ano"


def group_model(annual: DataFrame, assignments: DataFrame) -> DataFrame:
    """One row per group: its name, its mean features, and the scaling (means and deviations) of all grouped entities."""
    scaling = clustering.complete_entities(annual).agg(
        F.array(*[F.avg(f) for f in FEATURES]).alias("medias"), F.array(*[F.stddev_pop(f) for f in FEATURES]).alias("desvios")
    )
    groups = assignments.groupBy("cluster_nome").agg(F.array(*[F.avg(f) for f in FEATURES]).alias("centro"))
    return groups.join(F.broadcast(scaling))  # one row of scaling


def placed(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``rows`` with the name of the group whose mean is nearest, by the model's scaling; a constant feature counts as 0."""
    def scaled(values, group):
        return F.array(*[F.when(F.lit(sd) > 0, (v - F.lit(mean)) / F.lit(sd)).otherwise(0.0)
                         for v, mean, sd in zip(values, group["medias"], group["desvios"])])

    near = []
    for group in model.collect():  # one row per group
        here, centre = scaled(map(F.col, FEATURES), group), scaled(map(F.lit, group["centro"]), group)
        near.append(F.struct(clustering.squared_distance(here, centre).alias("d2"), F.lit(group["cluster_nome"]).alias("nome")))
    return rows.withColumn("cluster_nome", F.array_min(F.array(*near))["nome"])


def run_profile_history_job(data: LandedData, output_location: str) -> DataFrame:
    """Write the model and every entity's profile in every closed year; returns the profiles.

    Entities of the model's own year keep their fitted group; other years are placed, never refitted.
    ``cluster_anterior`` is the profile of the year before.
    """
    spark, out = data.spark, output_location.rstrip("/")
    data.fact.write.mode("overwrite").parquet(f"{out}/fato_mensal")
    rollup.yearly_indicators(spark.read.parquet(f"{out}/fato_mensal")).write.mode("overwrite").parquet(f"{out}/{YEARLY}")
    yearly = clustering.complete_entities(spark.read.parquet(f"{out}/{YEARLY}"))

    annual = yearly.filter(F.col("ano") == data.year)
    assignments = Grouping(annual).assignments
    group_model(annual, assignments).write.mode("overwrite").parquet(f"{out}/{MODEL}")

    columns = [*ENTITY, "ano", *FEATURES, "cluster_nome"]
    others = placed(yearly.filter(F.col("ano") != data.year), spark.read.parquet(f"{out}/{MODEL}"))
    profiles = assignments.withColumn("ano", F.lit(data.year)).select(columns).unionByName(others.select(columns))
    before = profiles.select(*ENTITY, (F.col("ano") + 1).alias("ano"), F.col("cluster_nome").alias("cluster_anterior"))
    profiles.join(before, [*ENTITY, "ano"], "left").write.mode("overwrite").parquet(f"{out}/{PLACEMENTS}")
    return spark.read.parquet(f"{out}/{PLACEMENTS}").select(*columns, "cluster_anterior")
