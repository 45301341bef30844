"""CSV exports: columns by name, exact text, and the same data lake as from Parquet.  All rows are made up for the tests."""

import os
import tempfile

import pytest

from marketops.plans import operations
from marketops.sources.readers import read_csv, read_table
from marketops.sources.schemas import CLIENT_ACCOUNTS
from marketops.sources.sinks import write_csv
from tests.conftest import data_dir

TEXTS = ["Spain", " Spain ", "", None, 'say "hi"', '"', "a,b", "two\nlines", "two\r\nlines", "\r", "\\", '\\"', "\\N", "null", "NaN",
         "Côte d’Ivoire", "#x", "'", "\t"]


def written(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w", newline="", encoding="utf-8") as file:
        file.write(text)
    return folder


def test_text_survives_exactly(spark):
    rows = [(i, None if i % 3 == 0 else i, t) for i, t in enumerate(TEXTS)]
    path = write_csv(spark.createDataFrame(rows, CLIENT_ACCOUNTS).repartition(3), tempfile.mkdtemp(prefix="csv-") + "/t.csv")
    assert sorted(tuple(r) for r in read_csv(spark, path, CLIENT_ACCOUNTS).collect()) == sorted(rows)
    assert read_csv(spark, path, CLIENT_ACCOUNTS).count() == len(rows)


def test_columns_are_matched_by_name(spark):
    path = written('country,note,client_id,age\n"Spain, ""ES""",x,1,\n,,2,40\n')
    assert [tuple(r) for r in read_csv(spark, path, CLIENT_ACCOUNTS).collect()] == [(1, None, 'Spain, "ES"'), (2, 40, None)]


def test_missing_columns_and_bad_values_fail(spark):
    with pytest.raises(ValueError, match="age"):
        read_csv(spark, written("client_id,Age,country\n1,2,x\n"), CLIENT_ACCOUNTS)
    with pytest.raises(Exception, match="MALFORMED|CANNOT_PARSE"):
        read_csv(spark, written("client_id,age,country\n1,old,x\n"), CLIENT_ACCOUNTS).collect()


def test_listed_words_read_as_missing(spark):
    found = read_csv(spark, written("client_id,age,country\n1,2,NA\n2,3,\n3,4,Peru\n"), CLIENT_ACCOUNTS, null_tokens=["NA"])
    assert [r.country for r in found.collect()] == [None, None, "Peru"]


def test_data_lake_is_the_same_from_csv(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    for name in operations.EXPORTS:
        table = read_table(spark, data_dir("odd"), name)
        write_csv(table.select(*reversed(table.columns)), f"{folder}/{name}.csv")
    built = [sorted(operations.datalake_build(spark, source, operations.Lake(spark, f"lake_from_{i}", tempfile.mkdtemp(prefix="lake-")))
                    .collect()) for i, source in enumerate((data_dir("odd"), folder))]
    assert built[0] == built[1] and len(built[0]) == 19
    logs = [spark.table(f"lake_from_{i}.network_log") for i in (0, 1)]
    assert logs[0].exceptAll(logs[1]).count() == 0 and logs[0].count() == logs[1].count()


def test_import_report_equals_the_exports(spark):
    report = {(r.table, r.column): r for r in operations.import_report(spark, data_dir("odd")).collect()}
    for name in operations.EXPORTS:
        table = read_table(spark, data_dir("odd"), name).toPandas()
        for i, column in enumerate(table.columns):
            r = report[name, column]
            assert (r.position, r.rows, r.nulls, r.distinct_values) == (i + 1, len(table), table[column].isna().sum(), table[column].nunique())
