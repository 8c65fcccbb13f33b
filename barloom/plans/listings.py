"""Jobs that plan data harvests from the per-market stock code lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.functions.markets import target_of
from barloom.operators import universe
from barloom.plans.harvest import DAY_WARRANTS
from barloom.session import checkpoint_dataframe, resolve_output_dir
from barloom.sources.landed import read_feeds
from barloom.sources.tables import TableSpec
from barloom.sources.warehouse import open_table

# The order in which a full harvest processes the markets.
MARKET_ORDER = ("8", "50", "30", "10", "0", "3")

RESUME_TABLE = "resume_positions"
RESUME_LAYOUT = TableSpec(
    {"market_type": "string", "resume_at": "bigint"}, key=("market_type",)
)


def code_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry in the market code lists with its ordinal, stock name and target table."""
    code_lists, instruments = read_feeds(spark, data_dir, "code_lists", "instruments")
    codes_with_names = universe.with_stock_names(
        universe.explode_with_ordinals(code_lists), instruments
    )
    return codes_with_names.withColumn("target", target_of("market_type"))


def harvest_work_list(
    spark: SparkSession,
    data_dir: str,
    markets: Sequence[str] = MARKET_ORDER,
    start_ordinal: int = 3,
) -> DataFrame:
    """Build ordered work lists for a daily bar harvest: ``all`` codes, and the codes the accounts ``traded``."""
    code_lists, instruments, executions = read_feeds(
        spark, data_dir, "code_lists", "instruments", "executions"
    )
    scope = universe.HarvestScope(markets, start_ordinal=start_ordinal)
    return universe.build_work_lists(
        code_lists,
        instruments,
        scope,
        DAY_WARRANTS,
        {"all": None, "traded": executions},
    )


def harvest_restart_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bar_kind: str = "day",
) -> DataFrame:
    """Return the codes the last run did not finish, and save the ordinal at which each market resumes."""
    code_lists, pages = read_feeds(spark, data_dir, "code_lists", "bar_pages")
    progress = checkpoint_dataframe(
        universe.get_last_run_progress(
            code_lists, pages.filter(col("bar_kind") == bar_kind)
        )
    )
    resume_table = open_table(
        spark,
        resolve_output_dir(spark, output_dir),
        f"{RESUME_TABLE}_{bar_kind}",
        RESUME_LAYOUT,
    )
    resume_table.replace(universe.get_resume_positions(progress))
    return (
        progress.filter(~col("finished"))
        .join(resume_table.read(), "market_type")
        .select("market_type", "ordinal", "stock_code", "attempted", "resume_at")
    )


def code_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that are delisted, were never harvested or have stale data."""
    return universe.coverage(
        *read_feeds(spark, data_dir, "code_lists", "instruments", "day_bars")
    )
