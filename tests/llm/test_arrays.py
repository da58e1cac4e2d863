from itertools import accumulate

from pyspark.sql import functions as F

from tickerloom.llm.arrays import exclusive_scan


def test_exclusive_scan_matches_accumulate_across_block_boundaries(spark):
    def step(state, value):
        return (state * 31 + value) % 1009

    arrays = [list(range(n)) for n in (*range(60), 1000, 5000)]
    df = spark.createDataFrame(
        [(values,) for values in [*arrays, None]], "values array<int>"
    )
    actual = df.select(exclusive_scan(F.col("values"), F.lit(7), step)).collect()
    expected = [list(accumulate(values, step, initial=7))[:-1] for values in arrays]
    assert [states for (states,) in actual] == [*expected, None]
