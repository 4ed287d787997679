"""Landed export files: listing, decoding, header sniffing and routing by content.

A landed file is one row ``(path, modified, length, content)``, exactly as
Spark's ``binaryFile`` source returns it. Files are never routed by name: the
first two lines decide the dataset and the metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotacao.functions.ordering import with_position
from lotacao.functions.text import computed_once, decoded_text, strip_blanks, text_lines

LANDED_SCHEMA = "path string, modified timestamp, length bigint, content binary"

# The ten monthly metrics, in delivery order.
METRICS = [
    "aih_aprovadas",
    "internacoes",
    "dias_permanencia",
    "media_permanencia",
    "valor_total",
    "obitos",
    "leitos_int_sus",
    "leitos_int_exist",
    "leitos_comp_sus",
    "leitos_comp_exist",
]
POPULATION = "populacao"

# Routing rules on lower-cased first and second lines.
POPULATION_TITLES = ["tabela 6579", "população residente"]
ADMISSIONS_SOURCE = "morbidade hospitalar"
ADMISSIONS_PREFIXES = {
    "aih aprovadas": "aih_aprovadas",
    "internações": "internacoes",
    "dias permanência": "dias_permanencia",
    "média permanência": "media_permanencia",
    "valor total": "valor_total",
    "óbitos": "obitos",
}
BEDS_SOURCE = "leitos"
INTENSIVE_CARE_SOURCE = "complementares"
BED_PREFIXES = {"quantidade sus": "sus", "quantidade existente": "exist"}


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, recursively, as raw bytes with path and landing time."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"),
            F.col("modificationTime").alias("modified"),
            F.col("length"),
            F.col("content"),
        )
    )


def read_landed_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed-file table stored as Parquet with the ``binaryFile`` columns.

    ``modified`` is typed as a session-zone timestamp, as ``binaryFile`` gives it.
    A table stored in fewer splits than the cluster has cores (a few large row
    groups) is spread over the cores first, since parsing is CPU-bound; large
    tables already have far more splits and are left as read.
    """
    files = spark.read.parquet(path).select(
        "path", F.col("modified").cast("timestamp").alias("modified"), "length", "content"
    )
    parallelism = spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism)
    return files


def landed_files(*tables: DataFrame) -> DataFrame:
    """Union of landed-file tables, keeping the four landed columns."""
    out = None
    for t in tables:
        t = t.select("path", "modified", "length", "content")
        out = t if out is None else out.unionByName(t)
    return out


def csv_files(files: DataFrame) -> DataFrame:
    """Files whose path ends with the exact, case-sensitive suffix '.csv'."""
    return files.filter(F.col("path").endswith(".csv"))


def discover_files(files: DataFrame) -> DataFrame:
    """Every landed .csv export with size, landing time and its position in path order."""
    listed = csv_files(files).select("path", "length", "modified")
    return with_position(listed, ["path"])


def with_lines(files: DataFrame) -> DataFrame:
    """Add ``lines``: the decoded text split into lines (LF, trailing CR removed)."""
    return computed_once(files, files.columns, {"lines": text_lines(decoded_text("content"))})


def sniff_headers(files: DataFrame) -> DataFrame:
    """First two lines of every .csv export, trimmed; null when the file is shorter."""
    lined = with_lines(csv_files(files))
    return lined.select(
        "path",
        strip_blanks(F.try_element_at("lines", F.lit(1))).alias("linha1"),
        strip_blanks(F.try_element_at("lines", F.lit(2))).alias("linha2"),
    )


def route_on(first: Column, second: Column) -> Column:
    """Metric name from the first two lines, first rule that matches; null when unrelated.

    Both lines are lower-cased (Unicode) before matching.
    """
    l1 = F.lower(first)
    l2 = F.lower(second)
    population = None
    for title in POPULATION_TITLES:
        cond = l1.contains(title)
        population = cond if population is None else population | cond
    rule = F.when(population, F.lit(POPULATION))
    admissions = l1.contains(ADMISSIONS_SOURCE)
    for prefix, metric in ADMISSIONS_PREFIXES.items():
        rule = rule.when(admissions & l2.startswith(prefix), F.lit(metric))
    intensive = l1.contains(BEDS_SOURCE) & l1.contains(INTENSIVE_CARE_SOURCE)
    ward = l1.contains(BEDS_SOURCE) & ~l1.contains(INTENSIVE_CARE_SOURCE)
    for prefix, kind in BED_PREFIXES.items():
        rule = rule.when(intensive & l2.startswith(prefix), F.lit(f"leitos_comp_{kind}"))
        rule = rule.when(ward & l2.startswith(prefix), F.lit(f"leitos_int_{kind}"))
    return rule.otherwise(F.lit(None).cast("string"))


def route_files(files: DataFrame) -> DataFrame:
    """Each .csv export classified as one of ten metrics, population, or null."""
    return sniff_headers(files).select("path", route_on(F.col("linha1"), F.col("linha2")).alias("metrica"))


def routed_files(files: DataFrame) -> DataFrame:
    """Decoded .csv exports with their route: path, modified, length, lines, metrica.

    The content bytes are dropped here, so later stages carry only the lines.
    """
    lined = with_lines(csv_files(files)).drop("content")
    first = strip_blanks(F.try_element_at("lines", F.lit(1)))
    second = strip_blanks(F.try_element_at("lines", F.lit(2)))
    heads = computed_once(lined, lined.columns, {"_l1": first, "_l2": second})
    return heads.withColumn("metrica", route_on(F.col("_l1"), F.col("_l2"))).drop("_l1", "_l2")
