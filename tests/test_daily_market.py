"""The daily market stream: same totals for any cut, order and restart."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.sources.tables import LISTINGS, read_table
from quarry.streaming.market import current_totals, daily_totals, start_daily_market


def as_set(totals):
    return {tuple(r) for r in totals.collect()}


def run(spark, root, files_per_batch=1000):
    query = start_daily_market(spark, os.path.join(root, "in", "*"), os.path.join(root, "totals"), os.path.join(root, "progress"),
                               files_per_batch, available_now=True)
    query.awaitTermination()


@pytest.mark.parametrize("seed,files,files_per_batch", [(1, 1, 1), (2, 7, 2), (3, 12, 1000)])
def test_totals_do_not_depend_on_cut_order_or_restart(spark, data_root, seed, files, files_per_batch):
    listings = read_table(spark, os.path.join(data_root, "sf0.001"), "listings")
    expected = as_set(daily_totals(listings))
    root = tempfile.mkdtemp(prefix="quarry-market-test-")
    # Every file also repeats a tenth of all listings, wherever they were before.
    dealt = listings.withColumn("file", F.pmod(F.hash("listing_id", F.lit(seed)), F.lit(files))).persist()
    order = list(range(files))
    random.Random(seed).shuffle(order)
    for i, file in enumerate(order):
        repeats = listings.filter(F.pmod(F.hash("listing_id", F.lit(seed + i)), F.lit(10)) == 0)
        part = dealt.filter(F.col("file") == file).drop("file").unionByName(repeats).orderBy(F.rand(seed))
        part.write.parquet(os.path.join(root, "in", f"part{i}"))
        if i == files // 2:
            run(spark, root, files_per_batch)
    run(spark, root, files_per_batch)
    got = current_totals(spark, os.path.join(root, "totals"))
    assert as_set(got) == expected
    assert got.agg(F.sum("n")).first()[0] == listings.select("listing_id").distinct().count()


def test_a_batch_written_twice_counts_once(spark, data_root):
    listings = read_table(spark, os.path.join(data_root, "sf0.001"), "listings")
    root = tempfile.mkdtemp(prefix="quarry-market-test-")
    listings.write.parquet(os.path.join(root, "in", "part"))
    run(spark, root)
    totals = os.path.join(root, "totals")
    before = as_set(current_totals(spark, totals))
    # As after a failure between writing a batch and noting it as done.
    spark.read.parquet(totals).persist().write.mode("append").parquet(totals)
    assert as_set(current_totals(spark, totals)) == before == as_set(daily_totals(listings))


def test_no_listings(spark):
    root = tempfile.mkdtemp(prefix="quarry-market-test-")
    spark.createDataFrame([], LISTINGS).write.parquet(os.path.join(root, "in", "part"))
    run(spark, root)
    assert current_totals(spark, os.path.join(root, "totals")).count() == 0
