import math
import random

from spokeline.operators.features import lower_medians


def test_medians_of_whole_numbers_and_nothing(spark):
    df = spark.createDataFrame([(3, None), (1, None), (2, None), (9, None)], "a int, b int")
    assert lower_medians(df, ["a", "b"]) == {"a": 2.0, "b": None}
    assert lower_medians(df.limit(0), ["a"]) == {"a": None}
