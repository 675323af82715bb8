"""Coverage reports on small tables made for the test."""

from stormlake.operators.coverage import swapped_header_impact
from stormlake.schemas import RAW_COLUMNS
from stormlake.sources.feed import read_landing_csv


def line(file_id, **fields):
    base = {"data": "2020-01-05", "hora": "10:00", "station_code": "A1", "region": "SE", "state": "SP", "latitude": "1",
            "longitude": "2", "temp_ar_bulbo_seco_c": "20", "umidade_rel_pct": "50"} | fields
    return (file_id, *(base.get(c) for c in RAW_COLUMNS))


def test_each_misread_delivery_is_judged_alone(spark):
    swapped = [RAW_COLUMNS[1], RAW_COLUMNS[0], *RAW_COLUMNS[2:]]
    files = spark.createDataFrame([(1, "a.csv", swapped), (2, "a.csv", swapped), (3, "b.csv", RAW_COLUMNS), (4, "c.csv", swapped)],
                                  "file_id long, file_path string, header array<string>")
    lines = [line(1), line(1), line(1, data="n/a"), line(2), line(2, umidade_rel_pct="500"), line(3)]
    feed = spark.createDataFrame(lines, ", ".join(["file_id long", *(f"{c} string" for c in RAW_COLUMNS)]))
    found = {r.file_id: (r.input_rows, r.valid_rows, r.clean_rows) for r in swapped_header_impact(feed, files).collect()}
    assert found == {1: (3, 2, 1), 2: (2, 2, 1), 4: (0, 0, 0)}


def test_landing_paths_are_read_back_as_written(spark, scratch):
    name = "são paulo/a 1+1%20.csv"
    import os
    os.makedirs(f"{scratch}/in/são paulo")
    with open(f"{scratch}/in/{name}", "w") as out:
        out.write(",".join(RAW_COLUMNS) + "\n" + ",".join("1" for _ in RAW_COLUMNS) + "\n")
    assert [r.source_file for r in read_landing_csv(spark, f"{scratch}/in", f"{scratch}/in").collect()] == [name]


def test_large_files_are_split_unless_fields_hold_line_feeds(spark, scratch):
    import os
    os.makedirs(f"{scratch}/in")
    row = ["1"] * len(RAW_COLUMNS)
    with open(f"{scratch}/in/a.csv", "w", newline="") as out:
        out.write(",".join(RAW_COLUMNS) + "\n")
        out.writelines(",".join([str(i), '"2020-01-05\r"', *row[2:]]) + "\n" for i in range(2000))
    lines = read_landing_csv(spark.newSession(), f"{scratch}/in")
    lines.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    assert lines.rdd.getNumPartitions() > 2
    assert lines.count() == 2000 and {r.data for r in lines.select("data").distinct().collect()} == {"2020-01-05\r"}
    with open(f"{scratch}/in/a.csv", "w", newline="") as out:
        out.write(",".join(RAW_COLUMNS) + "\n" + ",".join(["7", '"2020-\n01-05"', *row[2:]]) + "\n")
    assert [r.data for r in read_landing_csv(spark, f"{scratch}/in", multi_line=True).collect()] == ["2020-\n01-05"]
    assert read_landing_csv(spark, f"{scratch}/in").count() == 2
