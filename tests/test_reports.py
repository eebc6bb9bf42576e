from pyspark.sql import functions as F
from pyspark.sql import Window
from sentiflow.operators.sequence import sequence_number


def test_sequence_number_matches_row_number(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 4), i, rnd.randint(0, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "g long, id long, k long").repartition(5)
    got = {r.id: r.seq for r in sequence_number(df, ["g"], ["k", "id"]).collect()}
    w = Window.partitionBy("g").orderBy("k", "id")
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want
