"""Reading real files: yearly CSV text with a header per file, and the station text file.

The file contents are made up for the tests.
"""

import os
import uuid

from stationlake.plans.lake import Lake
from stationlake.sources import parse_station_lines, read_csv_files, read_station_file

HEADER = "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME"


def _local_dir(spark) -> str:
    root = Lake.fresh(spark, "test-files").root
    path = root.removeprefix("file:")
    os.makedirs(path, exist_ok=True)
    return path


def test_csv_files_drop_each_header_and_keep_text(spark):
    d = _local_dir(spark)
    with open(f"{d}/2025.csv", "w") as f:
        f.write("\n".join([HEADER, "USX00000001,20250101,TMAX,12,,,W,0700",
                           '"USX00000002",20250101,PRCP,3']) + "\n")
    with open(f"{d}/2025_02.csv", "w") as f:
        f.write("\n".join([HEADER, "USX00000003,20250201,SNOW,,T, ,X,0030"]) + "\n")
    rows = {r.station_id: r for r in read_csv_files(spark, d, with_file_name=True).collect()}
    assert sorted(rows) == ["USX00000001", "USX00000002", "USX00000003"]
    assert rows["USX00000001"].obs_time == "0700" and rows["USX00000001"].data_value == 12
    assert rows["USX00000002"].s_flag is None
    assert rows["USX00000003"].q_flag == " " and rows["USX00000003"].data_value is None
    assert rows["USX00000003"].file_name == "2025_02.csv"


def test_station_text_file(spark):
    d = _local_dir(spark)
    name = f"stations-{uuid.uuid4().hex[:6]}.txt"
    with open(f"{d}/{name}", "w", encoding="utf-8") as f:
        f.write("USW00000001  40.7789  -73.9692   39.6 NY ALPHA PARK\n")
        f.write("SHORT\n")
        f.write("ITQ00000048  40.9849   16.3088   91.8    Çabella\n")
    lines = read_station_file(spark, f"{d}/{name}")
    order = [r.line for r in lines.orderBy("line_no").collect()]
    assert order[1] == "SHORT"
    parsed = {r.station_id: r.station_name for r in parse_station_lines(lines).collect()}
    assert parsed == {"USW00000001": "ALPHA PARK", "ITQ00000048": "Çabella"}
