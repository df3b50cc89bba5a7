import json
import os
import tempfile

from pyspark.sql import types as T
from quarry.sources.column_json import read_column_json
from quarry.sources.tables import LISTINGS, read_table


def test_column_json_round_trip(spark, sf001):
    rows = read_table(spark, sf001, "listings").dropDuplicates(["listing_id"]).orderBy("listing_id").limit(40) \
        .toPandas()
    folder = tempfile.mkdtemp(prefix="quarry-json-")
    for part, chunk in enumerate([rows.iloc[:25], rows.iloc[25:]]):
        doc = {}
        for col in rows.columns:
            if col == "interest_level" and part == 1:
                continue  # the second file plays a test file without labels
            doc[col] = {str(i): (v.tolist() if hasattr(v, "tolist") else v)
                        for i, v in zip(chunk.index, chunk[col])}
        with open(os.path.join(folder, f"part{part}.json"), "w") as fh:
            json.dump(doc, fh)
    got = read_column_json(spark, folder, LISTINGS, "listing_id").orderBy("listing_id").toPandas()
    assert list(got.columns) == [f.name for f in LISTINGS.fields]
    assert got.listing_id.tolist() == rows.listing_id.tolist()
    assert got.price.tolist() == rows.price.tolist()
    assert [list(x) for x in got.features] == [list(x) for x in rows.features]
    assert got.interest_level.iloc[25:].isna().all()
    assert got.interest_level.iloc[:25].tolist() == rows.interest_level.iloc[:25].tolist()


def test_column_json_with_many_rows_in_one_file(spark):
    # Made-up rows: some lack a tag list, and one id has a price only, so it is no row.
    n = 50_000
    doc = {"id": {str(i): i for i in range(n)}, "price": {str(i): i / 2 for i in range(n + 1)},
           "tags": {str(i): [str(i)] for i in range(0, n, 2)}}
    folder = tempfile.mkdtemp(prefix="quarry-json-")
    with open(os.path.join(folder, "rows.json"), "w") as fh:
        json.dump(doc, fh)
    schema = T.StructType.fromDDL("id long, price double, tags array<string>, label string")
    got = read_column_json(spark, folder, schema, "id", "row")
    assert got.columns == ["id", "price", "tags", "label", "row_file", "row"]
    wrong = "row != string(id) OR price != id / 2 OR label IS NOT NULL OR NOT tags <=> IF(id % 2 = 0, array(row), NULL)"
    assert got.count() == got.select("id").distinct().count() == n
    assert got.filter(wrong).isEmpty()


def test_column_json_in_blocks_smaller_than_a_column(spark, tmp_path):
    # Made-up texts full of marks that mean something outside strings; one is longer than a block.
    texts = ['a, "b": {', "]}, \\", '\\"', "é😀,\n", "", "x," * 3000, '","note":{"1":"', "[[,"]
    rows = {str(i): texts[i % 8] for i in range(900)}
    doc = {"id": {r: int(r) for r in rows}, "no,te": rows, "other": 5, "tags": {r: [t, "{"] for r, t in reversed(rows.items())}}
    (tmp_path / "a.json").write_text(json.dumps(doc, indent=1))
    (tmp_path / "b.json").write_text(json.dumps(doc | {"no,te": {}}, ensure_ascii=False))
    # One document in three files.
    for name, part in {"c0": '{"id":{"7":1,\n', "c1": '"8":2},"tags":{\n', "c2": '"8":["z"]}}\n'}.items():
        (tmp_path / f"{name}.json").write_text(part)
    schema = T.StructType.fromDDL("id long, `no,te` string, tags array<string>")
    sizes = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in sizes:
            spark.conf.set(k, "5000")
        read = read_column_json(spark, str(tmp_path), schema, "id", "row")
        got = {(r["row_file"][-7:-5].strip("/"), r["row"]): (r["id"], r["no,te"], r["tags"]) for r in read.collect()}
    finally:
        for k, v in sizes.items():
            spark.conf.set(k, v)
    want = {(f, r): (int(r), t if f == "a" else None, [t, "{"]) for f in "ab" for r, t in rows.items()}
    assert got == want | {("c0", "7"): (1, None, None), ("c0", "8"): (2, None, ["z"])}
