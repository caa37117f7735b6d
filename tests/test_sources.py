"""Table sources: no CSV line is lost, and paths are looked up on any file system."""

from __future__ import annotations

import pytest

from flowlens.plans import detectors
from flowlens.sources.tables import BAD_LINE, load_first_available, read_packets, read_table


def test_malformed_csv_lines_are_kept_or_quarantined(spark, tmp_path):
    path, bad = str(tmp_path / "flows.csv"), str(tmp_path / "bad")
    # Made-up lines: two good ones, one with a cell too few, one with a cell too many.
    (tmp_path / "flows.csv").write_text('a,b,c\n1,"x, ""y""",N/A\n2,z\n3,u,v,w\n4,,q\n')
    assert sorted(r["a"] for r in read_table(spark, path).collect()) == ["1", "2", "3", "4"]
    good = read_table(spark, path, quarantine=bad)
    assert [tuple(r) for r in good.orderBy("a").collect()] == [("1", 'x, "y"', "N/A"), ("4", None, "q")]
    assert good.select("b").count() == 2
    assert sorted(r[BAD_LINE] for r in spark.read.parquet(bad).collect()) == ["2,z", "3,u,v,w"]


def test_packet_csv_lines_carry_their_file(spark, tmp_path):
    (tmp_path / "capture1.csv").write_text(
        "No,Time,Source_MAC,Destination_MAC,Source_IP,Destination_IP,Source_Port,Destination_Port,Protocol,Length,Info\n"
        "1,2024-01-01 00:00:00,a,b,10.0.0.1,10.0.0.2,1,2,TCP,60,x\n")
    row = read_packets(spark, str(tmp_path / "capture1.csv")).first()
    assert (row["No"], row["Source_IP"], row["Source_File"]) == (1, "10.0.0.1", "capture1.csv")


def test_first_available_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    found = load_first_available(spark, [str(tmp_path / "absent.csv"), f"file:{tmp_path}/t.parquet"])
    assert found.count() == 3
    with pytest.raises(FileNotFoundError):
        load_first_available(spark, [str(tmp_path / "absent.csv")])


def test_alert_board_cache_is_reused_until_scores_change(spark, data_root, tmp_path):
    folder = tmp_path / "in"
    for name in ("score_exports", "cic_flows", "ctu_flows"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    cache = f"file:{tmp_path}/cache"
    first = detectors.cached_alert_board(spark, str(folder), cache, 5).inputFiles()
    assert detectors.cached_alert_board(spark, str(folder), cache, 5).inputFiles() == first
    spark.read.parquet(f"{data_root}/sf0.001/score_exports.parquet").write.mode("overwrite").parquet(
        f"{folder}/score_exports.parquet")
    assert detectors.cached_alert_board(spark, str(folder), cache, 5).inputFiles() != first
