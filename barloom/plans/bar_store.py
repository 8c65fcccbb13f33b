"""Load and read a bar family's tables, with results independent of job and run order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, substring, when

from barloom.functions.markets import target_of
from barloom.operators.recency import recency_rank
from barloom.operators.upsert import upsert_bars
from barloom.sources.landed import Feed
from barloom.sources.progress import RunProgress
from barloom.sources.warehouse import BarFamily


def with_default_lineage(day_bars: DataFrame) -> DataFrame:
    """Add null lineage columns to stored bars. They have no source page, so any landed bar takes precedence."""
    return day_bars.withColumns(
        {"page_id": lit(None).cast("long"), "position": lit(None).cast("int")}
    )


class BarStore:
    def __init__(self, spark: SparkSession, output_dir: str, family: BarFamily):
        self.family, self.output_dir = family, output_dir
        self.table = family.table(spark, output_dir)

    def load(
        self, bars: DataFrame, history: Feed | None = None, revise: bool = True
    ) -> None:
        """Upsert bars and audit the affected period partitions. If ``revise`` is false, only insert new bars.

        ``history`` is a mixed-market day table used to backfill missing bars, once per fingerprint of its files.
        """
        spark = self.table.spark
        spec = self.table.layout
        incoming = self._routed(bars)
        progress = RunProgress(
            spark, self.output_dir, history and history.folder.fingerprint()
        )
        needs_backfill = (
            history is not None
            and history.folder.exists()
            and not progress.is_done(self.family.table_name)
        )
        if needs_backfill:
            incoming = incoming.union(
                self._routed(with_default_lineage(history.read()))
            )

        def merge_bars(stored: DataFrame, updates: DataFrame) -> DataFrame:
            return spec.filed(upsert_bars(stored, updates, spec.key, revise))

        self.table.merge(incoming, merge_bars, audit=True)
        if needs_backfill:
            progress.record(self.family.table_name)

    def _routed(self, bars: DataFrame) -> DataFrame:
        period = substring(self.family.time, 1, self.family.period_digits)
        partition_value = when(period.rlike(r"\A[0-9]+\z"), period).otherwise("0")
        routed = bars.withColumns(
            {"target": target_of("market_type"), "period": partition_value}
        )
        return routed.select(*self.table.layout.columns)

    def read(self, predicate: Column | None = None, *extra_columns: str) -> DataFrame:
        """Read bars matching ``predicate``, ranked by recency per stock code and market (1 is the latest).

        Ranks count back in time, so ``predicate`` can prune earlier partitions without changing the remaining ranks.
        """
        bars = (
            self.table.read()
            if predicate is None
            else self.table.read().filter(predicate)
        )
        rank = recency_rank(["target", "stock_code", "market_type"], self.family.time)
        return bars.withColumn(self.family.number, rank).select(
            *self.family.shown.columns, *extra_columns
        )
