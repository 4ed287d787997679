"""The grouping lineage: standardised features, the k-means fit, names and assignments."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotacao.operators import clustering
from lotacao.plans.workspace import shared_root


class Grouping:
    """Clustering of an annual table, fitted once and reused by every output."""

    def __init__(self, annual: DataFrame, k: int = clustering.DEFAULT_K,
                 restarts: int = clustering.DEFAULT_RESTARTS, seed: int = clustering.DEFAULT_SEED,
                 ks: tuple = ()):
        """``ks`` adds other numbers of groups to fit in the same passes (a sweep)."""
        self.annual_source = annual
        self.ks = tuple(sorted(set(ks) | {k}))
        self.k = k
        self.restarts = restarts
        self.seed = seed

    @cached_property
    def annual(self) -> DataFrame:
        return self.annual_source.cache()

    @cached_property
    def standardized(self) -> DataFrame:
        return clustering.standardize_features(self.annual).cache()

    @cached_property
    def points(self) -> DataFrame:
        """Standardised points, checkpointed to the shared folder.

        Every k-means pass re-reads them; a reliable checkpoint cuts the
        lineage back to the exports, so a lost executor costs a re-read of
        one small table, not a re-parse.
        """
        shared_root(self.annual_source.sparkSession)
        return clustering.with_z(self.standardized).checkpoint(eager=True)

    @cached_property
    def fit(self) -> clustering.KMeansResult:
        return clustering.fit_kmeans(self.points, self.ks, self.restarts, self.seed)

    @cached_property
    def labelled(self) -> DataFrame:
        """Points with their group; with fewer points than groups all stay unclustered."""
        if self.points.count() < self.k:
            return self.points.limit(0).withColumn("cluster", F.lit(0))
        return clustering.assign(self.points, self.fit.centres[self.k]).cache()

    @cached_property
    def labels(self) -> DataFrame:
        return self.labelled.select("ent_cod", "ent_nome", "cluster")

    @cached_property
    def means(self) -> DataFrame:
        return clustering.cluster_means(self.labels, self.annual)

    @cached_property
    def names(self) -> DataFrame:
        return clustering.name_clusters(self.means, self.k)

    @cached_property
    def assignments(self) -> DataFrame:
        return clustering.cluster_assignments(self.labels, self.annual, self.k).cache()

    def release(self) -> None:
        """Free the cached tables once every output is written."""
        for name in ("annual", "standardized", "labelled", "assignments"):
            if name in self.__dict__:
                self.__dict__.pop(name).unpersist()
