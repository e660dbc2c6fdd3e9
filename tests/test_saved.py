import time

from ledgerline.saved import saved


def test_saving_leaves_no_shuffled_data_behind(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = shuffled()
    groups = spark.range(10_000).selectExpr("id % 100 AS k").groupBy("k").count()
    kept = saved(groups, "groups")
    until = time.time() + 10  # files go in the background
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert kept.count() == 100
