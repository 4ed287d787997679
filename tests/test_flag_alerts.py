"""Alerts over made-up exports that land on several days, in batches that don't follow the days."""

import datetime as dt
import os

from lotacao.operators import quality
from lotacao.plans.landed import LandedData
from lotacao.streaming import flags
from tests.helpers import landed, monthly_export

ADMISSIONS, BEDS = ("Morbidade Hospitalar do SUS", "AIH aprovadas"), ("Leitos de internação", "Quantidade SUS")
MONTHS = [f"2025/{m}" for m in ("Jan", "Fev", "Mar", "Abr", "Mai")]
# day, path, kind, and per entity its values by month
EXPORTS = [
    (1, "a/1.csv", ADMISSIONS, {1: [10, 10, 10, 2], 2: [5, 5, 5]}),
    (1, "a/9.csv", BEDS, {1: [3, 3, 3, 3, 3], 2: [3, 3, 3, 3]}),
    (2, "a/2.csv", ADMISSIONS, {1: [10, 10, 10, 9, 1]}),
    (2, "a/3.csv", ADMISSIONS, {1: [10, 10, 10, 3, 9]}),
    (2, "a/4.csv", ADMISSIONS, {2: [5, 5, 1, 5]}),
    (4, "a/35.csv", ADMISSIONS, {1: [10, "-", 10, 9, 9]}),
    (4, "a/0.csv", ADMISSIONS, {1: [1, 1, 1, 1, 1], 2: [1, 1, 1]}),
    (5, "a/5.csv", ADMISSIONS, {1: [10, 8, 10, 9], 2: [5, 5, 5, 5]}),
]


def text(kind, values):
    width = max(map(len, values.values()))
    rows = [f"110000000{e} Nome{e};" + ";".join(map(str, v)) for e, v in values.items()]
    return monthly_export(*kind, MONTHS[:width], rows)


def lay_out(folder, exports):
    for n, (day, path, kind, values) in enumerate(exports):
        os.makedirs(f"{folder}/a", exist_ok=True)
        with open(f"{folder}/{path}", "w", encoding="utf-8") as file:
            file.write(text(kind, values))
        moment = dt.datetime(2026, 7, day, 9, n, tzinfo=dt.timezone.utc).timestamp()
        os.utime(f"{folder}/{path}", (moment, moment))


def expected(spark):
    turns, last = [], {}
    for day in sorted({e[0] for e in EXPORTS}):
        files = landed(spark, [(p, text(k, v), "utf-8", 0) for d, p, k, v in EXPORTS if d <= day])
        for r in quality.flag_incomplete(LandedData(spark, landed=files).aligned).collect():
            key = r.ent_cod, r.ent_nome, r.competencia
            if last.get(key, r.competencia_suspeita) != r.competencia_suspeita:
                turns.append((*key, dt.date(2026, 7, day), r.competencia_suspeita))
            last[key] = r.competencia_suspeita
    return sorted(turns)


def test_alerts_equal_the_flags_day_by_day(spark, scratch_dir):
    # A restart in the middle of a day; batches of three files.
    for upto in (4, len(EXPORTS)):
        lay_out(f"{scratch_dir}/landing", EXPORTS[:upto])
        query = flags.start_flag_alerts(spark, f"{scratch_dir}/landing", f"{scratch_dir}/log", f"{scratch_dir}/checkpoint", files_per_batch=3)
        query.processAllAvailable()
        query.stop()
    found = sorted(tuple(r) for r in flags.flag_alerts(spark, f"{scratch_dir}/log").collect())
    assert found == expected(spark) and len(found) > 4


def test_a_batch_leaves_other_entities_alone(spark, scratch_dir):
    lay_out(f"{scratch_dir}/landing", EXPORTS)
    query = flags.start_flag_alerts(spark, f"{scratch_dir}/landing", f"{scratch_dir}/log", f"{scratch_dir}/checkpoint", files_per_batch=1)
    query.processAllAvailable()
    query.stop()
    log = spark.read.parquet(f"{scratch_dir}/log")
    assert sorted((r.lote, r.ent_cod % 10) for r in log.collect()) == sorted((n, e) for n, export in enumerate(EXPORTS) for e in export[3])


def test_a_batch_opens_few_partitions_of_the_state(spark, scratch_dir):
    lay_out(f"{scratch_dir}/landing", EXPORTS[:2])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = flags.start_flag_alerts(spark, f"{scratch_dir}/landing", f"{scratch_dir}/log", f"{scratch_dir}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        query.processAllAvailable()
        query.stop()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [name for name in os.listdir(f"{scratch_dir}/checkpoint/state/0") if name.isdigit()]
    assert 0 < len(partitions) <= 2 * spark.sparkContext.defaultParallelism
