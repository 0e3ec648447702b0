"""Jobs over stored audio (``audio_files``) and download requests (``downloads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxlake.operators import assets as AS
from voxlake.plans.common import utc
from voxlake.session import run_folder
from voxlake.sources.event_files import event_variants
from voxlake.sources.tables import read_table


def audio_asset_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Catalog of stored audio with size label, media type, format and size gate."""
    utc(spark)
    return AS.audio_asset_inventory(read_table(spark, root, "audio_files"))


def audio_storage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily files, bytes and too-small files of stored audio."""
    utc(spark)
    return AS.audio_storage_daily(read_table(spark, root, "audio_files"))


def serve_downloads(spark: SparkSession, root: str) -> DataFrame:
    """The answer to every download request: found with type and size, or 404."""
    utc(spark)
    return AS.serve_downloads(read_table(spark, root, "downloads"), read_table(spark, root, "audio_files"))


def download_hit_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily download requests and how many found their file."""
    utc(spark)
    return AS.download_hit_rate_daily(read_table(spark, root, "downloads"),
                                      read_table(spark, root, "audio_files"))


def top_downloaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested download names, found or not."""
    utc(spark)
    return AS.top_downloaded_files(read_table(spark, root, "downloads"),
                                   read_table(spark, root, "audio_files"), 10)


def overwritten_audio(spark: SparkSession, root: str) -> DataFrame:
    """Events whose download now plays a later event's speech, because both drew one file name."""
    utc(spark)
    return AS.overwritten_audio(event_variants(read_table(spark, root, "event_files"), keep=("folder",)))


def free_audio_storage(spark: SparkSession, root: str, budget: int | None = None) -> DataFrame:
    """The stored audio to delete so that ``budget`` bytes suffice (half of all by default), least recently used first."""
    utc(spark)
    out = run_folder(spark, "free_audio_storage")
    used = AS.last_uses(read_table(spark, root, "audio_files"), read_table(spark, root, "downloads"))
    AS.in_order_of_use(used).write.parquet(out)
    return AS.files_to_delete(spark.read.parquet(out), budget)
