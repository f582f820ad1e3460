"""CSV files read with inferred types: by many tasks where lines are records, and always the same rows."""

from __future__ import annotations

import pytest

from tidemark.sources.csv import CSV_OPTIONS, csv_scan_inferred


def read_whole(spark, path):
    return spark.read.options(**CSV_OPTIONS, inferSchema="true", nullValue="").option("header", "true").csv(path)


def test_many_tasks_share_a_large_file(spark, scratch):
    path = f"{scratch}/people.csv"
    with open(path, "w") as f:
        f.write("id,name,note\n")
        f.writelines(f'{i},"Name, {i}","said ""{i}"""\n' for i in range(20_000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        table = csv_scan_inferred(spark, path)
        assert table.rdd.getNumPartitions() >= 5
        assert table.schema == read_whole(spark, path).schema
        assert sorted(map(tuple, table.collect())) == [(i, f"Name, {i}", f'said "{i}"') for i in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("text", [
    'a,b\n1,"two\nlines"\n2,x\n',
    'a,b\n1,"""quoted""\nand ""on"""\n2,"x, y"\n',
    'a,b\r\n1,x\r\n2,y\r\n',
    'a,b\r\n1,x\r\n2,y',
    'a,b\n1,x\ry\n2,z\n',
    'a,b\n1,x\na,b\n2,y\n',
    'a\nx\n  \ny\n',
    'a,b\n1,5" pipe\n2,""\n\n3,NA\n',
    'a,b\n1,5" pipe\n2,"6"" pipe"\n3,"',
    'a,b\n',
])
def test_same_rows_as_the_file_read_whole(spark, scratch, text):
    """The files are made up for this test."""
    path = f"{scratch}/odd.csv"
    with open(path, "w", newline="") as f:
        f.write(text)
    got, expected = csv_scan_inferred(spark, path), read_whole(spark, path)
    assert got.schema == expected.schema
    assert got.collect() == expected.collect()
