"""Daily rent and interest totals over listings that arrive late, repeated and out of order.

The stream keeps one key per listing it has counted, for good, so a copy never
counts twice however late it comes, and totals per day and number of
bedrooms, which take late listings in. Both live in the stream's checkpoint.
Each batch appends the totals that it changed, with its number; the latest
entry of a day is the valid one, so a batch that is written again after a
failure changes nothing.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.session import path_exists, run_folder
from quarry.sources.ingest import CREATED_FORMAT
from quarry.sources.tables import LISTINGS

KEYS = ["day", "bedrooms"]
TOTALS = ["n", "n_high", "price_min", "price_mean", "price_max"]
TOTALS_SCHEMA = ("day date, bedrooms int, n long, n_high long, price_min double, price_mean double, "
                 "price_max double, batch long")

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on disk beside the executor instead of in its heap, since the counted keys grow with the listings.
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _disk_state(spark: SparkSession):
    """Streams started inside keep their state on disk, unless the session names a store itself."""
    named = spark.conf.get(STATE_STORE, "")
    if "HDFSBacked" in named or not named:
        spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        yield
    finally:
        if named:
            spark.conf.set(STATE_STORE, named)
        else:
            spark.conf.unset(STATE_STORE)


def daily_totals(listings: DataFrame) -> DataFrame:
    """Totals per day of ``created`` and bedrooms, each listing_id counted once; also for streams.

    Prices are added as decimals, so the mean does not depend on their order.
    """
    price = F.col("price").cast("decimal(28,6)")
    return (
        listings.select("listing_id", F.to_date(F.to_timestamp_ntz("created", F.lit(CREATED_FORMAT))).alias("day"),
                        "bedrooms", "price", "interest_level")
        .dropDuplicates(["listing_id"])
        .groupBy(*KEYS).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("interest_level") == "high").alias("n_high"),
            F.min("price").alias("price_min"), (F.sum(price).cast("double") / F.count("price")).alias("price_mean"),
            F.max("price").alias("price_max"))
    )


def start_daily_market(spark: SparkSession, source: str, totals_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1000, available_now: bool = False) -> StreamingQuery:
    """Start or continue the stream over the Parquet files that ``source`` names.

    A stopped stream goes on where it was when started again with the same
    folders. ``available_now`` processes the files present and stops.
    """
    stream = spark.readStream.schema(LISTINGS).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(totals_dir)

    writer = daily_totals(stream).writeStream.outputMode("update").foreachBatch(write_changes) \
        .option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _disk_state(spark):
        return writer.start()


def current_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The valid totals: for every day and number of bedrooms those of the latest batch that changed them."""
    if not path_exists(spark, totals_dir):
        return spark.createDataFrame([], TOTALS_SCHEMA).drop("batch")
    written = spark.read.schema(TOTALS_SCHEMA).parquet(totals_dir)
    latest = written.groupBy(*KEYS).agg(F.max_by(F.struct(*TOTALS), "batch").alias("latest"))
    return latest.select(*KEYS, "latest.*")


def daily_market_stream(spark: SparkSession, base: str) -> DataFrame:
    """Rent and interest totals per day and bedrooms, after the whole listings table has passed as a stream."""
    folder = run_folder(spark, "daily_market")
    # A stream takes a single file only by a pattern, and a folder either way.
    query = start_daily_market(spark, f"{base.rstrip('/')}/listings.parque[t]", f"{folder}/totals", f"{folder}/progress",
                               available_now=True)
    query.awaitTermination()
    return current_totals(spark, f"{folder}/totals")


DAILY_MARKET_STREAM_SQL = """WITH distinct_listings AS (SELECT DISTINCT ON (listing_id) * FROM listings)
SELECT CAST(strptime(created, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, bedrooms, count(*) AS n,
       count(*) FILTER (interest_level = 'high') AS n_high,
       min(price) AS price_min, avg(price) AS price_mean, max(price) AS price_max
FROM distinct_listings GROUP BY ALL"""
