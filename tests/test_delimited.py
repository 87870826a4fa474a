"""CSV delivery: an exact round trip of difficult values, and malformed records set apart with a reason."""

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.sources.delimited import csv_fields, load_csv, write_csv_records

SCHEMA = "id bigint, note string, amount double, at timestamp"
NOON = dt.datetime(2026, 1, 2, 12, 0, 0, 123456)
TEXTS = [None, "", " ", "  both ends ", "a,b", 'say "hi"', '"', '""', "two\nlines", "\n", "cr\rlf\r\n", "\\", 'back\\"slash', "żółć 😀", "null", "#x", "\t"]


def _write(spark, rows, path, rows_per_file=1_000_000, extra=()):
    df = spark.createDataFrame(rows, SCHEMA)
    records = df.select(F.array_join(F.array(*csv_fields(df.schema).values()), ",").alias("record"))
    if extra:
        records = records.union(spark.createDataFrame([(r,) for r in extra], "record string"))
    write_csv_records(records, df.columns, path, rows_per_file)


def test_every_value_survives(spark, tmp_path):
    numbers = [None, 0.1 + 0.2, -0.0, 1e300, 5e-324, math.inf, -math.inf, 11952629.08]
    rows = [(i, text, numbers[i % len(numbers)], NOON if i % 3 else None) for i, text in enumerate(TEXTS)]
    for name, per_file in (("one", 1_000), ("several", 4)):
        _write(spark, rows + [(99, "nan", math.nan, NOON)], str(tmp_path / name), per_file)
        found = load_csv(spark, str(tmp_path / name), StructType.fromDDL(SCHEMA)).orderBy("id").collect()
        assert [tuple(r)[:4] for r in found[:-1]] == rows and math.isnan(found[-1].amount)
        assert all(r.reason is None and r.record is None for r in found)


def test_malformed_records_are_set_apart(spark, tmp_path):
    # Deliberately damaged records, made up for this test.
    bad = {'1,"short",2.0': "field_count", '2,"long",2.0,2026-01-02 00:00:00,x': "field_count",
           '3,"word",many,2026-01-02 00:00:00': "bad_value", '4,"month",2.0,2026-13-45': "bad_value",
           '5,"mark",12d,2026-01-02 00:00:00': "bad_value", '6,"line\nbreak",2.0': "field_count"}
    _write(spark, [(7, "fine", 1.0, NOON)], str(tmp_path / "in"), extra=list(bad))
    found = load_csv(spark, str(tmp_path / "in"), StructType.fromDDL(SCHEMA)).collect()
    assert {r.record.rstrip("\n"): r.reason for r in found if r.reason} == bad
    assert [(r.id, r.note) for r in found if not r.reason] == [(7, "fine")]
    assert {r.id for r in found} == set(range(1, 8))
