"""Settings, stub shop and output folder that replace a deployment's own during trial runs."""

from datetime import datetime

from pyspark.sql import SparkSession

from tillbridge.settings import SyncSettings
from tillbridge.sources.output import OutputFolder
from tillbridge.sources.protocol import dry_run
from tillbridge.sources.shop import Shop
from tillbridge.sources.tables import TableSource
from tillbridge.sources.workspace import new_folder_path

# A dry run returns placeholder ids for new categories, which must not propagate to products.
TRIAL_SYNC_SETTINGS = SyncSettings(fill_category_ids=False)

# A fixed run time and run id keep trial results deterministic.
RUN_TIME = datetime(2024, 7, 5)
RUN_ID = RUN_TIME.date().isoformat()


def create_trial_folder(spark: SparkSession, job_name: str) -> OutputFolder:
    """Return a new, empty output folder for the job."""
    return OutputFolder(spark, new_folder_path(spark, job_name))


def create_trial_shop(tables: TableSource) -> Shop:
    """Create a stub shop from the landed snapshot. It accepts every request and needs no rate limiting."""
    return Shop(
        dry_run,
        tables.read("shop_products"),
        parallel_requests=tables.spark.sparkContext.defaultParallelism,
    )
