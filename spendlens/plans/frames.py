"""Lazily built intermediate frames shared by the calibration and month-close jobs.

Each property is a plain DataFrame definition; nothing runs until an action.
Jobs that publish several outputs can ``persist`` the cube and daily series
so the raw ledger is scanned once.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from spendlens.config import DEFAULT, Config
from spendlens.operators import association as assoc_ops
from spendlens.operators import backtest as backtest_ops
from spendlens.operators import daily as daily_ops
from spendlens.operators import ledger as ledger_ops
from spendlens.operators import monthly as monthly_ops
from spendlens.operators import patterns as pattern_ops
from spendlens.operators import split as split_ops
from spendlens.operators import trend as trend_ops
from spendlens.sources import sheets, sinks
from spendlens.sources.tables import read_raw_ledger, read_table, table_path


class LedgerFrames:
    """The typed ledger and everything derived from it, for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg: Config = DEFAULT, raw: DataFrame | None = None,
                 root: str | None = None):
        """``root`` is the output folder in which ``store_typed`` keeps the typed ledger."""
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self._raw = raw
        self._root = root

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else read_raw_ledger(self.spark, self.data_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _typed_path(self) -> str | None:
        """Where the typed form of these raw files belongs, or None without an output folder.

        The folder is named for the files and the rules, so a ledger typed from older files is never read.
        """
        root = self._root or (sinks.output_root(self.spark, self.data_dir) if sinks.has_root(self.spark) else None)
        if self._raw is not None or root is None:
            return None
        stamp = sinks.source_stamp(self.spark, table_path(self.data_dir, "raw_ledger"))
        rules = hashlib.sha256(repr(self.cfg.excluded_categories).encode()).hexdigest()[:8]
        return f"{root}/typed_ledger/source={stamp}-{rules}"

    def store_typed(self) -> LedgerFrames:
        """Write the typed ledger, partitioned by month, and return frames that read it."""
        typed = ledger_ops.clean_ledger(self.raw, self.cfg, extra=("loaded_at",))
        sinks.write_version(ledger_ops.with_month(typed), self._typed_path(), "month")
        return LedgerFrames(self.spark, self.data_dir, self.cfg, root=self._root)

    @cached_property
    def stored(self) -> DataFrame | None:
        """The typed ledger with its ``month``, if these very raw files were ingested before."""
        path = self._typed_path()
        return sinks.read_version(self.spark, path) if path else None

    @cached_property
    def typed(self) -> DataFrame:
        return self.typed_loaded.drop("loaded_at")

    @cached_property
    def typed_loaded(self) -> DataFrame:
        if self.stored is not None:
            return self.stored.select(*ledger_ops.TYPED_COLUMNS, "loaded_at")
        return ledger_ops.clean_ledger(self.raw, self.cfg, extra=("loaded_at",))

    def months(self, first: Column, last: Column) -> DataFrame:
        """Typed rows for jobs that look at the months from ``first`` to ``last`` only.

        A stored ledger reads just those months' partitions. Raw files have to be read whole, so the
        rows of other months come along; the jobs pass over them.
        """
        if self.stored is None:
            return self.typed
        return self.stored.filter(monthly_ops.months_between(first, last)).select(*ledger_ops.TYPED_COLUMNS)

    def last_month(self, as_of) -> tuple[DataFrame, DataFrame]:
        """Summary and category ranking of the month before ``as_of``."""
        start, _ = monthly_ops.previous_month(as_of)
        rows = self.months(start, start)
        ledgers = self.ledgers if self.stored is not None else None
        return monthly_ops.monthly_summary(rows, as_of, ledgers), monthly_ops.category_ranking(rows, as_of)

    @cached_property
    def cube(self) -> DataFrame:
        """The spend cube, kept in memory (spilling to disk) because most outputs read it twice.

        It is far smaller than the raw ledger, so keeping it saves a second scan
        and parse of the raw files; lost blocks are recomputed from lineage.
        """
        return split_ops.spend_cube(self.typed).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def thresholds(self) -> DataFrame:
        """One row per ledger, computed once because every split of routine and large spending reads it.

        A checkpoint also ends its plan here. Kept in memory, it would stand in full inside the plans of
        all that follows, and Spark would spend longer on describing those than on running them.
        """
        return self._kept(split_ops.large_threshold(self.cube, self.cfg))

    def _kept(self, found: DataFrame) -> DataFrame:
        return found.checkpoint() if self.spark.sparkContext.getCheckpointDir() else found

    @cached_property
    def classified(self) -> DataFrame:
        return split_ops.classify(self.cube, self.thresholds)

    @cached_property
    def daily(self) -> DataFrame:
        """One row per ledger and day; kept because features, trend, folds and patterns all read it."""
        return daily_ops.daily_totals(self.classified).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def features(self) -> DataFrame:
        return daily_ops.feature_table(self.daily, self.cfg)

    @cached_property
    def model_frame(self) -> DataFrame:
        return daily_ops.model_frame(self.daily, self.cfg)

    @cached_property
    def fold_rows(self) -> DataFrame:
        """Model-frame rows per fold; kept because the three forecasters all read them."""
        return backtest_ops.fold_rows(self.model_frame, self.cfg).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def ridge(self) -> tuple[DataFrame, DataFrame]:
        """Predictions and coefficients; the fits, one row per fold, are kept because both are read from them."""
        return backtest_ops.ridge_results(self._kept(backtest_ops.ridge_fit(self.fold_rows, self.cfg)))

    @cached_property
    def frequent(self) -> DataFrame:
        return assoc_ops.frequent_categories(self.classified, self.cfg)

    @cached_property
    def matrix(self) -> DataFrame:
        return assoc_ops.category_matrix(self.classified, self.frequent)

    @cached_property
    def standardized(self) -> DataFrame:
        return assoc_ops.day_standardize(self.matrix)

    @cached_property
    def cells(self) -> DataFrame:
        """Non-zero day x category cells; kept because each correlation reads them several times."""
        return assoc_ops.sparse_cells(self.classified, self.frequent).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def corr(self) -> DataFrame:
        return assoc_ops.category_corr(self.cells, self.frequent)

    @cached_property
    def lagged(self) -> DataFrame:
        return assoc_ops.lagged_corr(self.cells, self.frequent, self.cfg)

    @cached_property
    def clusters(self) -> DataFrame:
        """Each day's pattern, fitted once: profiles, names and metrics read the labels several times."""
        return self._kept(pattern_ops.cluster_days(assoc_ops.day_vectors(self.cells, self.frequent), self.cfg))

    @cached_property
    def cluster_profile(self) -> DataFrame:
        return pattern_ops.cluster_profile(self.clusters, self.cells, self.frequent, self.cfg)

    @cached_property
    def assigned(self) -> DataFrame:
        model = pattern_ops.centroid_model(sheets.centroid_sheet_read(self.table("sheet_centroids")))
        day_amounts = daily_ops.habitual_by_day(self.classified, ("category",))
        return pattern_ops.assign_pattern(day_amounts, self.daily, model)

    @cached_property
    def components(self) -> DataFrame:
        return trend_ops.stl_decompose(self.daily, self.cfg)

    @cached_property
    def trend(self) -> DataFrame:
        return trend_ops.trend_params(self.components, self.cfg)

    @cached_property
    def ledgers(self) -> DataFrame:
        rows = self.raw if self.stored is None else self.stored
        return rows.select("ledger_id").distinct()

    def materialize(self) -> LedgerFrames:
        """Checkpoint the shared per-day intermediates so later outputs stop re-reading the raw ledger.

        Must be called before any derived frame is built. The checkpoint goes
        to the cluster's shared ``spark.checkpoint.dir`` and survives the loss
        of an executor.
        """
        self.__dict__["classified"] = self.classified.checkpoint(eager=True)
        self.__dict__["daily"] = self.daily.checkpoint(eager=True)
        return self

    def materialize_models(self) -> LedgerFrames:
        """Checkpoint the decomposition that several published tables share; ``ridge`` and ``clusters`` keep themselves."""
        self.__dict__["components"] = self.components.checkpoint(eager=True)
        return self
