"""File sources round-trip the tables they are written from."""

import json
import uuid

from pyspark.sql import functions as F

from loglens.session import configure, scratch_path
from loglens.sources.logs import read_log_lines, stream_log_directory
from loglens.sources.regions import read_map_features, read_regions
from loglens.sources.tables import read_table
from loglens.streaming.ingest import forwarded_lines, start_line_forwarding


def _dir(spark):
    configure(spark)
    return scratch_path(spark, "source-tests", uuid.uuid4().hex)


def test_region_csv_round_trip(spark, small):
    regions = read_table(spark, small, "regions")
    out = _dir(spark)
    (regions.coalesce(1).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(out))
    back = read_regions(spark, out)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, regions.collect()), key=str)


def test_geojson_features_round_trip(spark, small, tmp_path):
    features = read_table(spark, small, "map_features").collect()
    by_file = {}
    for r in features:
        props = {"adcode": r.adcode, "name": r.name, "center": r.center, "centroid": r.centroid}
        by_file.setdefault(r.map_file, []).append(
            {"type": "Feature", "properties": props, "geometry": {"type": "Point", "coordinates": [0, 0]}})
    for name, feats in by_file.items():
        target = tmp_path / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(json.dumps({"type": "FeatureCollection", "features": feats}, ensure_ascii=False, indent=1))
    back = read_map_features(spark, str(tmp_path))
    got = sorted((r.map_file.split(str(tmp_path) + "/")[-1], r.adcode, r.name, r.center, r.centroid)
                 for r in back.collect())
    want = sorted((r.map_file, r.adcode, r.name, r.center, r.centroid) for r in features)
    assert got == want


def test_log_folder_text_sources(spark, tmp_path):
    # Made-up log folder: a live file, a partial upload, a backup copy and a nested file.
    files = {"a.log": "l1\nl2\n", "b.log.filepart": "p1\n", "backup/c.log": "c1\n", "sub/d.log": "d1\n"}
    for name, text in files.items():
        target = tmp_path / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(text)
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.value) for r in read_log_lines(spark, str(tmp_path)).collect())
    assert got == [("a.log", "l1"), ("a.log", "l2"), ("d.log", "d1")]
    out = _dir(spark)
    q = (stream_log_directory(spark, str(tmp_path)).writeStream.format("parquet")
         .option("path", f"{out}/lines").option("checkpointLocation", f"{out}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.read.parquet(f"{out}/lines").select(F.col("value")).collect()
    assert sorted(r.value for r in streamed) == ["d1", "l1", "l2"]


def test_folder_lines_are_forwarded_once_with_their_numbers(spark, tmp_path):
    # Made-up log folder; the long file is read in several blocks.
    long = [f"line {i} {'x' * (i % 50)}" for i in range(1, 4001)]
    files = {"a/long.log": long, "b/c/short.log": ["same", "", "same"], "backup/old.log": ["old"], "d.log.filepart": ["cut"]}
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    out, size = _dir(spark), spark.conf.get("spark.sql.files.maxPartitionBytes")

    def forward():
        start_line_forwarding(stream_log_directory(spark, str(tmp_path)), out).awaitTermination()
        return sorted((r.file_path.split(str(tmp_path) + "/")[-1], r.line_no, r.line)
                      for r in forwarded_lines(spark, out).collect())

    def numbered(*names):
        return [(name, i, line) for name in sorted(names) for i, line in enumerate(files[name], 1)]

    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert forward() == numbered("a/long.log", "b/c/short.log")
        files["e.log"] = ["new"]
        (tmp_path / "e.log").write_text("new")
        assert forward() == numbered("a/long.log", "b/c/short.log", "e.log")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_encoded_log_files(spark, tmp_path):
    from loglens.sources.legacy import legacy_log_ingest, read_encoded_logs
    configure(spark)
    # Made-up legacy log file: one GB2312 line, one UTF-8 line, a blank line, CRLF endings.
    good = '192.0.2.1 - - [05/Mar/2024:09:04:01 +0800] "GET / HTTP/1.1" 200 100 mid_1 user_1 reg online 广东省 深圳市'
    content = good.encode("gb2312") + b"\r\n" + "广东省".encode("utf-8") + b"\r\n\r\nlast"
    (tmp_path / "gw").mkdir()
    (tmp_path / "gw" / "behavior-20240305.log").write_bytes(content)
    lines = read_encoded_logs(spark, str(tmp_path))
    rows = {r.line_no: r for r in legacy_log_ingest(lines).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].status == "valid" and rows[1].city == "深圳市"
    assert rows[2].status == "undecodable"
    assert rows[3].status == "rejected" and rows[3].line == ""
    assert rows[4].line == "last"
