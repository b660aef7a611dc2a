"""Spark's cell typing agrees with the plain-Python rules on random cells."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brute_import import typed
from staylens.functions.cells import empty_to_null, typed_cell

KINDS = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType()}
cells = st.text(alphabet="0123456789$,.eE+- tfrua", max_size=12) | st.sampled_from(
    ["2019-07-14", "2019-02-30", "t", "true", "False", "NaN", "1e400", "9223372036854775807", "9223372036854775808", "$1,200.00"]
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cells, min_size=1, max_size=200))
def test_spark_typing_matches_python(spark, raw):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(raw)], "i int, cell string")
    exprs = [typed_cell(empty_to_null(F.col("cell")), t).alias(k) for k, t in KINDS.items()]
    for row in df.select("i", *exprs).collect():
        for kind in KINDS:
            want = typed(raw[row.i], kind)
            got = row[kind]
            if isinstance(want, float) and got is not None:
                assert abs(got - want) <= 1e-9 * max(1.0, abs(want)), (raw[row.i], kind, got, want)
            else:
                assert got == want, (raw[row.i], kind, got, want)
