import datetime as dt
import json
import os
import tempfile

import pytest

from trailwatch.operators.cleaning import clean_activity
from trailwatch.sources import files


def _folder():
    return tempfile.mkdtemp(prefix="trailwatch-files-")


def test_csv_files_bind_by_name_and_reject_missing_columns(spark):
    folder = _folder()
    # Made-up upload with a reordered header, quoting and missing tokens.
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("status,user_id,timestamp,action,resource,ip_address,location,data_volume_mb\n")
        fh.write('Failed, u1 ,2024-01-01 06:00:00,PutObject,"a, ""b""",192.0.2.1,NA,-\n')
        fh.write("SUCCESS,u2,2024-01-01 07:00:00,Get,x,192.0.2.2,Oslo,12.5\n")
    rows = {r.user_id: r for r in files.ingest(spark, folder).collect()}
    assert rows[" u1 "].resource == 'a, "b"' and rows[" u1 "].location == "unknown"
    assert rows[" u1 "].status == "failed" and rows[" u1 "].data_volume_mb == 0.0
    assert rows["u2"].data_volume_mb == 12.5 and rows["u2"].status == "success"
    bad = _folder()
    with open(os.path.join(bad, "b.csv"), "w") as fh:
        fh.write("username,timestamp,action,resource,ip_address,location,data_volume_mb\nx,y,z,r,i,l,1\n")
    with pytest.raises(files.MissingColumnsError, match="user_id, status"):
        files.ingest(spark, bad)


def test_each_csv_file_is_bound_by_its_own_header(spark):
    folder = _folder()
    # Made-up uploads: another column order, a column more, a day-first time.
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("user_id,timestamp,action,resource,ip_address,location,data_volume_mb,status\n"
                 "u1,2024-01-01 06:00:00,Get,x,192.0.2.1,Oslo,1.5,success\n")
    with open(os.path.join(folder, "b 1.csv"), "w") as fh:
        fh.write("status,team,data_volume_mb,user_id,timestamp,action,resource,ip_address,location\n"
                 "failed, red ,2.0,u2,31/01/2024 09:15,Put,y,192.0.2.2,Rome\n")
    open(os.path.join(folder, "empty.csv"), "w").close()
    raw = files.ingest(spark, folder)
    assert {(r.user_id, r.status, r.data_volume_mb, r.team) for r in raw.collect()} == {
        ("u1", "success", 1.5, None), ("u2", "failed", 2.0, " red ")}
    cleaned = {r.user_id: r for r in clean_activity(raw, ("dd/MM/yyyy HH:mm",)).collect()}
    assert cleaned["u2"].timestamp == dt.datetime(2024, 1, 31, 9, 15) and cleaned["u2"].team == "red"
    assert cleaned["u1"].team == "unknown" and [r.user_id for r in clean_activity(raw).collect()] == ["u1"]
    with open(os.path.join(folder, "c.csv"), "w") as fh:
        fh.write("user_id\nu3\n")
    with pytest.raises(files.MissingColumnsError, match="timestamp, action.*\n.*c.csv"):
        files.ingest(spark, folder)


def test_cloudtrail_files(spark):
    folder = _folder()
    doc = {"Records": [{"userIdentity": {"userName": "ops"}, "eventTime": "2024-01-01T23:30:00Z",
                        "eventName": "GetObject", "requestParameters": {"bucketName": "logs"},
                        "sourceIPAddress": "192.0.2.1", "awsRegion": "ap-south-1"}]}
    with open(os.path.join(folder, "t1.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    with open(os.path.join(folder, "t2.json"), "w") as fh:
        fh.write("{}")
    rows = files.ingest(spark, folder, "cloudtrail").collect()
    assert [(r.user_id, r.resource, r.location, r.status) for r in rows] == [
        ("ops", '{"bucketName":"logs"}', "ap-south-1", "success")]
    assert files.read_cloudtrail(spark, folder).count() == 1
    # A made-up truncated document.
    with open(os.path.join(folder, "t3.json"), "w") as fh:
        fh.write('{"Records": [')
    with pytest.raises(ValueError):
        files.ingest(spark, folder, "cloudtrail")
