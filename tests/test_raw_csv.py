"""Raw CSV exports read back into the bottle and cast tables without loss."""

import os
import tempfile

from pyspark.sql import functions as F

from tidemark.sources import raw
from tidemark.sources.tables import read_table


def _write_csv(df, mapping, path):
    out = df.select(*[F.col(name).cast("string").alias(h) for h, (name, _) in mapping.items()])
    (out.coalesce(1).write.option("header", True).option("encoding", raw.ENCODING)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def test_bottle_and_cast_round_trip(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="tidemark-csv-")
    bottles = read_table(spark, small_dir, "bottle_samples")
    casts = read_table(spark, small_dir, "cast_headers")
    _write_csv(bottles, raw.BOTTLE_COLUMNS, os.path.join(scratch, "bottle"))
    _write_csv(casts.orderBy("line_no"), raw.CAST_COLUMNS, os.path.join(scratch, "cast"))
    got = raw.read_bottle_csv(spark, os.path.join(scratch, "bottle"))
    assert got.exceptAll(bottles).isEmpty() and bottles.exceptAll(got).isEmpty()
    gc = raw.read_cast_csv(spark, os.path.join(scratch, "cast")).drop("line_no")
    # CSV does not tell an empty field from a missing one: empty text reads as NULL.
    want = casts.drop("line_no").select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                          if t == "string" else F.col(c) for c, t in casts.drop("line_no").dtypes])
    assert gc.exceptAll(want).isEmpty() and want.exceptAll(gc).isEmpty()


def test_bad_numbers_become_null(spark):
    scratch = tempfile.mkdtemp(prefix="tidemark-csv-")
    path = os.path.join(scratch, "cast.csv")
    # Made-up export lines: one valid cast and one with malformed numbers.
    with open(path, "w", encoding=raw.ENCODING) as fh:
        fh.write("Cst_Cnt,Sta_ID,Date,Time,Month,Lat_Dec,Lon_Dec\n")
        fh.write("1,090.0 028.0,3/1/1949,,3,32.5,-117.5\n")
        fh.write("x,090.0 028.0,3/2/1949,10:00:00,three,n/a,-117.5\n")
    rows = raw.read_cast_csv(spark, path).orderBy("line_no").collect()
    assert rows[0].cast_id == 1 and rows[0].month == 3 and rows[0].cast_time is None
    assert rows[1].cast_id is None and rows[1].month is None and rows[1].lat_dec is None
