"""Alerts for entity-months whose completeness flag turns as exports land.

Each entity code has state of its own: the winning export of each metric, and the flags that the entity's months had
when its last day ended. A batch reads and writes the state of the entities that its exports name, and no other. The
turns of a day are those between its end and the end of the entity's day before; a later batch of the same day
replaces what an earlier one wrote for the entity, so the bounds of batches never show.
"""

from __future__ import annotations

import statistics
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from lotacao.functions.numbers import locale_double
from lotacao.operators.quality import DEFAULT_THRESHOLD
from lotacao.sources import landing, monthly_reports
from lotacao.streaming.ingest import landing_stream

ADMISSIONS = "aih_aprovadas"
TURN = "struct<ent_nome:string,competencia:string,competencia_suspeita:boolean>"
TURNS_SCHEMA = f"ent_cod bigint, dia date, viradas array<{TURN}>"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_PARTITIONS = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FlagTurns(StatefulProcessor):
    """The flags of one entity code's months, and how they turn from day to day."""

    def __init__(self, threshold: float):
        self.threshold = threshold

    def init(self, handle) -> None:
        self.exports = handle.getMapState(
            "exportacoes", "ent_nome string, metrica string",
            "path string, linha int, repetida boolean, meses array<string>, valores array<double>")
        self.settled = handle.getValueState("fechadas", f"dia date, marcas array<{TURN}>")

    def _flags(self, exports: dict) -> dict[tuple[str, str], bool]:
        """The flag of each name and month: admissions missing, or below the threshold of the median over all months."""
        admissions = {
            (name, month): value for (name, metric), e in exports.items() if metric == ADMISSIONS and not e[2]
            for month, value in zip(e[3], e[4], strict=True) if value is not None
        }
        median = statistics.median(admissions.values()) if admissions else None

        def suspect(value: float | None) -> bool:
            return value is None or (median != 0 and value / median < self.threshold)

        months = {(name, month) for (name, _), e in exports.items() for month in e[3]}
        return {key: suspect(admissions.get(key)) for key in months}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        exports = {tuple(k): tuple(v) for k, v in self.exports.iterator()}
        day, settled = self.settled.get() if self.settled.exists() else (None, [])
        settled = {(name, month): flag for name, month, flag in settled}
        lines = sorted(rows, key=lambda r: (r.dia, r.path, r.linha))
        for this_day in sorted({r.dia for r in lines}):
            if day is not None and this_day > day:
                settled |= self._flags(exports)
            day = this_day
            for r in lines:
                held = exports.get((r.ent_nome, r.metrica))
                if r.dia == this_day and (held is None or r.path >= held[0]):
                    # Two lines of one export for an entity leave it without values for the metric.
                    again = held is not None and r.path == held[0] and r.linha != held[1]
                    exports[r.ent_nome, r.metrica] = r.path, r.linha, again, r.meses, r.valores
                    self.exports.updateValue((r.ent_nome, r.metrica), exports[r.ent_nome, r.metrica])
            turned = [(*k, flag) for k, flag in sorted(self._flags(exports).items()) if settled.get(k, flag) != flag]
            yield Row(ent_cod=key[0], dia=this_day, viradas=turned)
        self.settled.update((day, [(*k, flag) for k, flag in settled.items()]))

    def close(self) -> None:
        pass


def entity_lines(files: DataFrame) -> DataFrame:
    """Kept lines of the metric exports with the day that they landed, their months and, for admissions, the values."""
    lines = monthly_reports.kept_lines(monthly_reports.metric_lines(landing.routed_files(files)))
    values = F.transform("meses", lambda m: F.when(F.col("metrica") == ADMISSIONS, locale_double(F.try_element_at(F.col("celulas"), m["pos"]))))
    return lines.select("ent_cod", "ent_nome", "metrica", "path", "linha", F.to_date("modified").alias("dia"),
                        F.col("meses.competencia").alias("meses"), values.alias("valores"))


def start_flag_alerts(spark: SparkSession, landing_dir: str, log_root: str, checkpoint: str, files_per_batch: int = 100,
                      threshold: float = DEFAULT_THRESHOLD) -> StreamingQuery:
    """Start the alert stream over a landing folder; a restart with the same checkpoint neither loses nor repeats an alert."""

    def write(turns: DataFrame, epoch: int) -> None:
        turns.write.mode("overwrite").parquet(f"{log_root}/lote={epoch}")

    turns = entity_lines(landing_stream(spark, landing_dir, files_per_batch)).groupBy("ent_cod").transformWithState(
        FlagTurns(threshold), TURNS_SCHEMA, "Update", "None")
    settings = {
        STATE_STORE: ROCKSDB,  # the only store that keeps several states for a key
        # Each batch opens and commits every partition of the state, however few entities it names.
        STATE_PARTITIONS: str(min(int(spark.conf.get(STATE_PARTITIONS)), 2 * spark.sparkContext.defaultParallelism)),
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return turns.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", checkpoint).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def flag_alerts(spark: SparkSession, log_root: str) -> DataFrame:
    """Every turn: ent_cod, ent_nome, competencia, dia and the new competencia_suspeita."""
    log = spark.read.schema(f"{TURNS_SCHEMA}, lote long").parquet(log_root)
    last = log.groupBy("ent_cod", "dia").agg(F.max_by("viradas", "lote").alias("viradas"))
    return last.select("ent_cod", "dia", F.inline("viradas")).select("ent_cod", "ent_nome", "competencia", "dia", "competencia_suspeita")
