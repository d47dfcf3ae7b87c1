"""Streaming queries over landed dispatch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import fresh_work_path
from gridlens.sources.tables import SCHEMAS
from gridlens.streaming.ingest import ingest_increments


def ingest_price_increments(spark: SparkSession, base_dir: str, archive_path: str | None = None,
                            checkpoint_path: str | None = None) -> DataFrame:
    """Fold the regional dispatch files of ``base_dir`` into a price archive as a stream; return the archive.

    Without explicit paths a fresh archive and checkpoint are made under the work folder.
    """
    run = fresh_work_path(spark, "price_ingest")
    return ingest_increments(
        spark, base_dir, archive_path or f"{run}/archive", checkpoint_path or f"{run}/checkpoint",
        SCHEMAS["region_dispatch"], glob="region_dispatch*.parquet")


# the archive after folding every file: each distinct row of region_dispatch once
INGESTED_ARCHIVE_SQL = "SELECT DISTINCT settlementdate, regionid, intervention, rrp, totaldemand FROM region_dispatch"
