"""Work folders live under the shared folder the session names."""

from __future__ import annotations

from sessionstream.config import checkpointed, shared_folder, work_folder


def test_work_folders_are_new_and_under_the_shared_folder(spark):
    base = shared_folder(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = work_folder(spark, "job"), work_folder(spark, "job")
    assert first.startswith(base + "/job-") and second.startswith(base + "/job-") and first != second


def test_checkpointed_frames_keep_their_rows(spark):
    df = spark.range(100).withColumnRenamed("id", "n")
    assert sorted(r.n for r in checkpointed(df).collect()) == list(range(100))
