"""CSV and zipped-CSV sources on small archives built by the test."""

import os
import uuid
import zipfile

from pyspark.sql import types as T
from reelrank.sources.tables import read_table, write_table

SCHEMA = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()),
                       T.StructField("genres", T.StringType())])

# Made-up catalogue rows: quotes, commas, a line break inside quotes, other scripts,
# a quoted empty title (empty string) and an unquoted empty title (null).
MEMBER_A = ('movie_id,title,genres\n'
            '1,"Say ""Hi"", Bob (1999)",Comedy|Drama\n'
            '2,"Two\nLines (2001)",Drama\n'
            '3,"Tövbe Sokağı ",(no genres listed)\n')
MEMBER_B = ('movie_id,title,genres\n'
            '4,"",Horror\n'
            '5,,\n')


def _archive(folder, name, members):
    with zipfile.ZipFile(os.path.join(folder, name), "w") as zf:
        for member, text in members.items():
            zf.writestr(member, text)


def test_named_table_is_replaced_not_doubled(spark):
    name = f"rated_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(1, 4.0), (2, 3.5)], "user_id bigint, rating double")
    write_table(rows, name)
    write_table(rows, name)
    assert sorted(spark.table(name).collect()) == sorted(rows.collect())
    assert read_table(spark, name).count() == 2
