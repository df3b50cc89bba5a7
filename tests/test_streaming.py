import os
import tempfile

from quarry.streaming.cleaning import start_question_cleaning


def test_stream_cleans_and_skips_repeats(spark, data_root):
    root = tempfile.mkdtemp(prefix="quarry-stream-test-")
    source, sink, ckpt = (os.path.join(root, d) for d in ("in", "out", "ckpt"))
    # Made-up questions for the test, including a repeated key across files.
    first = spark.createDataFrame([("a1", "Whyis  it 5kg?", 1), ("a2", "sooooo   good", None)],
                                  "qid string, question_text string, target int")
    second = spark.createDataFrame([("a1", "Whyis  it 5kg?", 1), ("a3", "café…", 0)],
                                   "qid string, question_text string, target int")
    first.write.parquet(os.path.join(source, "part1"))
    rules_base = os.path.join(data_root, "sf0.001")
    query = start_question_cleaning(spark, os.path.join(source, "*"), rules_base, sink, ckpt, available_now=True)
    query.awaitTermination()
    second.write.parquet(os.path.join(source, "part2"))
    query = start_question_cleaning(spark, os.path.join(source, "*"), rules_base, sink, ckpt, available_now=True)
    query.awaitTermination()
    out = {r["qid"]: r["text"] for r in spark.read.parquet(sink).collect()}
    assert sorted(out) == ["a1", "a2", "a3"]
    assert out["a2"] == "soo good"
    assert "5 kg" in out["a1"] and "  " not in out["a1"]
    assert out["a3"].startswith("cafe")
