"""Clean question files as they arrive.

A file-source stream feeds micro-batches to ``foreachBatch``. Each batch is
deduplicated on ``qid``, rows whose key the sink already holds are dropped
(so a batch replayed after a failure adds nothing twice), the full cleaning
chain is applied with the rule table of ``rules_base``, and the result is
appended to a Parquet sink. Progress lives in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.questions import clean_text_column, with_stage_rules
from quarry.session import path_exists
from quarry.sources.ingest import split_marker
from quarry.sources.tables import QUESTIONS


def clean_batch(spark: SparkSession, batch: DataFrame, rules_base: str, sink_dir: str) -> DataFrame:
    rows = batch.dropDuplicates(["qid"])
    if path_exists(spark, sink_dir):
        rows = rows.join(spark.read.parquet(sink_dir).select("qid"), "qid", "left_anti")
    rows, names = with_stage_rules(rows.withColumn("split", split_marker("target")), spark, rules_base)
    return rows.select("qid", "target", "split", clean_text_column("question_text", names).alias("text"))


def start_question_cleaning(spark: SparkSession, source_dir: str, rules_base: str, sink_dir: str,
                            checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Start the stream; ``available_now`` processes the files present and stops."""
    stream = spark.readStream.schema(QUESTIONS).parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clean_batch(spark, batch, rules_base, sink_dir).write.mode("append").parquet(sink_dir)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def cleaned_count(spark: SparkSession, sink_dir: str) -> int:
    return spark.read.parquet(sink_dir).agg(F.count(F.lit(1))).first()[0]
