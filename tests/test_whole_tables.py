"""Tables saved as folders, columns without values and workbooks that break off."""

import io
import zipfile

from conftest import folder
from pyspark.sql import functions as F

from cardiokit.operators import profile


def test_column_without_values_is_described(spark):
    rows = spark.read.parquet(f"{folder('sf0.001')}/heart_rows.parquet").withColumn("chol", F.lit(None).cast("int"))
    described = {r.feature: r for r in profile.describe_numeric(rows).collect()}
    assert described["chol"]["count"] == 0 and described["chol"]["mean"] is None
    assert described["age"]["count"] > 0
